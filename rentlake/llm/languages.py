"""Language identification by unigram pieces, summed over all segmentations of a word.

Each language has a probability for every piece of a fixed public vocabulary, learned from
all texts labelled with it. A word's likelihood is the sum over all ways to build it from
pieces, found by a forward pass over its bytes. A text's is the product over its words.
Words are runs of letters and marks, of any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rentlake.llm.tokens import pieces, rank_file
from rentlake.llm.words import BYTE_CODE, Spans, Words, chunks, span_hashes, split_words

#: Likelihoods are rescaled after so many bytes, before they leave the range of a double.
RESCALED = 16
#: Added to every piece's count, so that an unseen piece is unlikely but possible.
SMOOTHING = 0.5
UNKNOWN = "und"
#: How much less likely than by chance each piece of an unknown language is taken to be.
DOUBT = 8
CACHED_WORDS = 500_000
#: Text that is looked through at once; pieces at every place of it take a hundred times as much memory.
PART_BYTES = 1_000_000


@lru_cache(maxsize=1)
def _vocabulary(ranks: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of all beginnings of the pieces that words can hold, and which are pieces; every single byte is one."""
    whole = {p.strip() for p in pieces(ranks)}
    whole = {p for p in whole if p and all(97 <= b <= 122 or b >= 128 for b in p)} | {bytes([i]) for i in range(256)}
    parts = sorted({p[:i] for p in whole for i in range(1, len(p) + 1)})
    stops = np.cumsum([len(p) for p in parts])
    codes = BYTE_CODE[np.frombuffer(b"".join(parts), np.uint8)]
    names = span_hashes(codes, np.concatenate([[0], stops[:-1]]), stops)
    order = np.argsort(names)
    return names[order], np.array([p in whole for p in parts])[order]


def _letters(texts: pa.Array) -> pa.Array:
    """Lower-case texts with all but letters and their marks as spaces."""
    return pc.replace_substring_regex(pc.utf8_lower(texts.fill_null("")), r"[^\pL\pM]+", " ")


def _pieces_in(words: Words, starts: np.ndarray, stops: np.ndarray, vocabulary: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, ...]:
    """All pieces in some words: the word, the place in it, the length and the piece's number."""
    names, whole = vocabulary
    # Most substrings begin no piece: a small table of leading hash bits tells before the search.
    maybe = np.zeros(1 << 22, bool)
    maybe[names >> np.uint64(42)] = True
    size = stops - starts
    word = np.repeat(np.arange(len(size)), size)
    base = np.cumsum(size) - size
    place = np.arange(len(word)) - base[word]
    # Only the bytes of these words are hashed, not the whole text around them.
    spans = Spans(BYTE_CODE[words.raw[starts[word] + place]])
    found, length = [], 0
    while len(word):
        length += 1
        at = base[word] + place
        name = spans.hashes(at, at + length)
        likely = np.flatnonzero(maybe[name >> np.uint64(42)])
        piece = np.minimum(np.searchsorted(names, name[likely]), len(names) - 1)
        same = names[piece] == name[likely]
        piece, likely = piece[same], likely[same]
        word, place = word[likely], place[likely]
        full = whole[piece]
        found.append((word[full], place[full], np.full(int(full.sum()), length), piece[full]))
        longer = place + length < size[word]
        word, place = word[longer], place[longer]
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int),) * 4


def _likelihoods(words: Words, starts: np.ndarray, stops: np.ndarray, vocabulary: tuple[np.ndarray, np.ndarray], chances: np.ndarray) -> np.ndarray:
    """The logarithm of each word's likelihood in every language, over all its segmentations."""
    word, place, length, piece = _pieces_in(words, starts, stops, vocabulary)
    size = stops - starts
    base = np.cumsum(size + 1) - size - 1
    forward, scale = np.zeros((int((size + 1).sum()), chances.shape[1])), np.zeros((len(size), chances.shape[1]))
    forward[base] = 1
    order = np.argsort(place, kind="stable")
    begin, piece = (base[word] + place)[order], piece[order]
    end = begin + length[order]
    steps = np.searchsorted(place[order], np.arange(int(size.max(initial=0)) + 1))
    ahead, open_ = np.arange(int(length.max(initial=0))), np.arange(len(size))
    for i, (a, b) in enumerate(zip(steps[:-1].tolist(), steps[1:].tolist())):
        if i and i % RESCALED == 0:
            open_ = open_[size[open_] > i]
            by = forward[base[open_] + i]
            scale[open_] += np.log(by)
            row, step = np.nonzero(i + ahead <= size[open_][:, None])
            forward[base[open_][row] + i + step] /= by[row]
        forward[end[a:b]] += forward[begin[a:b]] * chances[piece[a:b]]
    return np.log(forward[base + size]) + scale


def _count_pieces(ranks: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, total = _vocabulary(ranks), {}
        for batch in batches:
            for part in chunks(batch, "text", PART_BYTES):
                words = split_words(_letters(part.column("text")))
                text = words.text_of_word()
                _, where, of = np.unique(words.hashes, return_index=True, return_inverse=True)
                langs = part.column("lang").dictionary_encode()
                lang = langs.indices.to_numpy()[text]
                weight = np.zeros((len(langs.dictionary), len(where)))
                np.add.at(weight, (lang, of), 1)
                word, _, _, piece = _pieces_in(words, words.starts[where], words.stops[where], vocabulary)
                for i, name in enumerate(langs.dictionary.to_pylist()):
                    total[name] = total.get(name, 0) + np.bincount(piece, weight[i, word], len(vocabulary[0]))
        for name, counts in total.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(counts[at])], ["lang", "piece", "n"])

    return run


def learn_languages(docs: DataFrame, tokenizer_dir: str | None = None) -> dict[str, np.ndarray]:
    """Piece probabilities of each language in ``lang``, from every row of ``docs`` that has one and a text.

    Their size is that of the vocabulary times the number of languages, whatever the input.
    """
    ranks = rank_file(tokenizer_dir)
    counts = docs.where("lang is not null and text is not null").select("lang", "text").mapInArrow(_count_pieces(ranks), "lang string, piece long, n double")
    table = counts.groupBy("lang", "piece").agg(F.sum("n").alias("n")).toArrow()
    (_, whole), model = _vocabulary(ranks), {}
    for lang in sorted(table.column("lang").unique().to_pylist()):
        own = table.filter(pc.equal(table.column("lang"), lang))
        seen = np.where(whole, SMOOTHING, 0)
        seen[own.column("piece").to_numpy()] += own.column("n").to_numpy()
        model[lang] = seen / seen.sum()
    return model


def with_unknown(model: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """The model with ``und`` as one more language, in which all pieces are equally likely, and each unlikely.

    It wins where a text resembles none of the learned languages, but not for a few rare words.
    """
    if not model:
        return model
    whole = np.any([*model.values()], axis=0)
    return model | {UNKNOWN: whole / whole.sum() / DOUBT}


def identify_languages(model: dict[str, np.ndarray], tokenizer_dir: str | None = None):
    """A column function from text to ``lang_pred`` and ``score``, the language's share of the likelihood.

    A null text or one without any letter is ``und`` with score 0, as are all texts if
    nothing was learned. Equal likelihoods give the first language by name.
    """
    ranks, names = rank_file(tokenizer_dir), list(model)
    chances = np.stack([*model.values()], axis=1) if model else None

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = _vocabulary(ranks)
        known, values = np.zeros(0, np.uint64), np.zeros((0, len(names)))
        for batch in batches:
            out = []
            for part in chunks(pa.RecordBatch.from_arrays([batch], ["text"]), "text", PART_BYTES):
                texts = part.column("text")
                letters = pc.match_substring_regex(texts, r"\pL").fill_null(False).to_numpy(zero_copy_only=False) & bool(names)
                if not names:
                    out += [(UNKNOWN, 0.0)] * len(texts)
                    continue
                words = split_words(_letters(texts))
                hashes, where, of = np.unique(words.hashes, return_index=True, return_inverse=True)
                new = ~np.isin(hashes, known)
                likely = _likelihoods(words, words.starts[where[new]], words.stops[where[new]], vocabulary, chances)
                if len(known) > CACHED_WORDS:
                    keep = np.isin(known, hashes)
                    known, values = known[keep], values[keep]
                place = np.searchsorted(known, hashes[new])  # both are sorted
                known, values = np.insert(known, place, hashes[new]), np.insert(values, place, likely, axis=0)
                sums = np.zeros((len(words.hashes) + 1, len(names)))
                np.cumsum(values[np.searchsorted(known, hashes)][of], axis=0, out=sums[1:])
                total = sums[words.first[1:]] - sums[words.first[:-1]]
                best = total.argmax(axis=1)
                share = 1 / np.exp(np.maximum(total - total.max(axis=1, keepdims=True), -700)).sum(axis=1)
                out += [(names[b], float(s)) if ok else (UNKNOWN, 0.0) for b, s, ok in zip(best, share, letters)]
            yield pa.array([{"lang_pred": a, "score": b} for a, b in out], pa.struct([("lang_pred", pa.string()), ("score", pa.float64())]))

    return F.arrow_udf(score, StructType().add("lang_pred", "string").add("score", "double"))
