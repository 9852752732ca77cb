"""Removal of word passages that an earlier document already holds.

Passages are found by recompression. In rounds, every document's words are rewritten
into ever longer symbols: runs of one symbol become a symbol, then neighbouring pairs
whose sides fit become a symbol. A symbol's name is a hash of what it stands for, so all
tasks give equal text equal names without exchanging a dictionary, and a symbol depends
on a few neighbouring words only. Every window of words thus holds the same inner
symbols wherever it occurs. One of them, the one with the smallest name on the highest
level, is the window's anchor; neighbouring windows mostly share theirs, and travel to
the comparison as one row under the anchor's name. Windows are equal if their 64-bit
hashes are; the anchor's name only brings them together, so that 32 bits do for it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructType

from rentlake.llm.words import byte_spans, chunks, mix, shingle_hashes, span_hashes, split_words

ROUNDS = 2
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_NO_ID = np.iinfo(np.int64).max
#: Pairs of 32-bit numbers share a column, as these rows are most of what travels: ``name`` is the anchor's name and the
#: text's version, ``place`` the number of repeated windows and the first window's word. ``windows`` has eight bytes for each hash.
_ANCHORS = "doc long, name long, place long, windows binary"
_REPEATS = "doc long, version int, span long"


class _Symbols:
    """Symbols of one level: names, first words, and the words that fix each of them."""

    def __init__(self, names, begin, low, high):
        self.names, self.begin, self.low, self.high = names, begin, low, high

    def merge_runs(self) -> _Symbols:
        """Equal neighbours become one symbol; both ends of the run must be seen to know it."""
        first = np.flatnonzero(np.concatenate([[True], self.names[1:] != self.names[:-1]]))
        last = np.concatenate([first[1:], [len(self.names)]]) - 1
        count = (last - first).astype(np.uint64)
        names = np.where(count > 0, mix(self.names[first] + count * np.uint64(0x9E3779B97F4A7C15)), self.names[first])
        before, after = np.maximum(first - 1, 0), np.minimum(last + 1, len(self.names) - 1)
        return _Symbols(names, self.begin[first], self.low[before], self.high[after])

    def merge_pairs(self, level: int) -> _Symbols:
        """A symbol of the left side joins a following one of the right side."""
        n = len(self.names)
        left = (mix(self.names + np.uint64(level)) & np.uint64(1)).astype(bool)
        joined = np.zeros(n, bool)  # with the next one
        joined[:-1] = left[:-1] & ~left[1:]
        first = np.flatnonzero(~np.concatenate([[False], joined[:-1]]))
        pair = joined[first]
        other = np.minimum(first + 1, n - 1)
        names = np.where(pair, mix(self.names[first] * np.uint64(3) + mix(self.names[other])), self.names[first])
        # A single symbol stays single because of its neighbour on the side where it could have joined.
        low = np.where(left[first], self.low[first], self.low[np.maximum(first - 1, 0)])
        high = np.where(left[first], self.high[other], self.high[first])
        return _Symbols(names, self.begin[first], low, high)


def _anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of words, the first and last word that fix its anchor symbol."""
    n, place = len(words) - window + 1, np.arange(len(words))
    level = _Symbols(words, place, place, place)
    levels = [level]
    for i in range(ROUNDS):
        level = (level.merge_runs() if i == 0 else level).merge_pairs(i)
        levels.append(level)
    low, high, open_ = np.zeros(n, np.int64), np.zeros(n, np.int64), np.ones(n, bool)
    for level in reversed(levels):
        at = np.flatnonzero(open_)
        if not len(at):
            break
        first = np.searchsorted(level.low, at)
        last = np.searchsorted(level.high, at + window) - 1
        best, chosen = np.full(len(at), np.iinfo(np.uint64).max, np.uint64), np.full(len(at), -1)
        rank = mix(level.names ^ np.uint64(0x5DEECE66D))
        for step in range(window):
            symbol = first + step
            inside = symbol <= last
            if not inside.any():
                break
            name = rank[np.minimum(symbol, len(rank) - 1)]
            better = inside & ((name < best) | (chosen < 0))
            best, chosen = np.where(better, name, best), np.where(better, symbol, chosen)
        found = chosen >= 0
        low[at[found]], high[at[found]] = level.low[chosen[found]], level.high[chosen[found]]
        open_[at[found]] = False
    return low, high


def _later_copies(windows: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which windows also occur under a smaller document id among these."""
    order = np.lexsort((docs, windows))
    w, d = windows[order], docs[order]
    head = np.concatenate([[True], w[1:] != w[:-1]])
    smallest = d[np.flatnonzero(head)][np.cumsum(head) - 1]
    out = np.zeros(len(windows), bool)
    out[order] = d > smallest
    return out


def _find_anchors(window: int):
    """Rows of neighbouring windows under their anchor; repeats inside one group of texts are settled here."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                words = split_words(part.column("text"))
                text = words.text_of_word()
                # A mark between texts keeps windows and symbols from reaching across them.
                place = np.arange(len(text)) + text + 1
                size = len(text) + part.num_rows + 1
                stream = mix(np.arange(size, dtype=np.uint64) + np.uint64(1 << 60))
                stream[place] = words.hashes
                owner = np.full(size, -1)
                owner[place] = text
                if size < window:
                    continue
                low, high = _anchors(stream, window)
                begin = owner[: size - window + 1]
                here = np.flatnonzero((begin >= 0) & (begin == owner[window - 1 :]))
                if not len(here):
                    continue
                whole = shingle_hashes(stream, window)[here]
                low, high, of = low[here], high[here], owner[here]
                ids = part.column("doc").fill_null(_NO_ID).to_numpy(zero_copy_only=False)
                versions = part.column("version").to_numpy(zero_copy_only=False)
                docs = ids[of]
                known = _later_copies(whole, docs)
                start = here - 1 - of - words.first[of]
                cut = np.ones(len(here), bool)
                # A settled run needs no anchor: only its place counts.
                cut[1:] = (np.diff(of) != 0) | (np.diff(known) != 0) | (~known[1:] & (np.diff(low) != 0))
                rows = np.flatnonzero(cut)
                count = np.diff(np.concatenate([rows, [len(here)]]))
                key = np.where(known[rows], mix(whole[rows] + docs[rows].astype(np.uint64)), span_hashes(stream, low[rows], high[rows] + 1))
                size_of = np.concatenate([[0], np.cumsum(np.where(known[rows], 0, count) * 8)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    pa.array(docs[rows]), pa.array((key.view(np.int64) >> 32 << 32) | versions[of[rows]].view(np.uint32)),
                    pa.array((np.where(known[rows], count, 0) << 32) | start[rows]),
                    pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(size_of), pa.py_buffer(whole[~known])]),
                ], ["doc", "name", "place", "windows"])

    return run


def _find_repeats(window: int):
    """Word spans that a smaller document id holds too. Rows come sorted by anchor and document.

    Between batches only the last anchor's first windows are kept.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        for batch in batches:
            if not batch.num_rows:
                continue
            doc, both, place = (batch.column(c).to_numpy() for c in ("doc", "name", "place"))
            key, version = both >> 32, both.astype(np.int32)
            repeated, start = place >> 32, place & 0xFFFFFFFF
            raw, bounds = byte_spans(batch.column("windows"))
            name, count = raw.view(np.uint64), np.diff(bounds) // 8
            row = np.repeat(np.arange(len(key)), count)
            first = np.cumsum(count) - count
            at = start[row] + np.arange(len(row)) - first[row]
            all_names, all_docs = np.concatenate([seen[0], name]), np.concatenate([seen[1], doc[row]])
            later = _later_copies(all_names, all_docs)
            of_last = np.concatenate([np.full(len(seen[0]), len(row) == 0 or key[0] == key[-1]), key[row] == key[-1]])
            keep = of_last & ~later
            names, where = np.unique(all_names[keep], return_index=True)
            seen = (names, all_docs[keep][where])
            hit = np.flatnonzero(later[len(all_names) - len(name) :])
            whole = np.flatnonzero(repeated)
            out_row, begin = np.concatenate([row[hit], whole]), np.concatenate([at[hit], start[whole]])
            stop = np.concatenate([at[hit] + window, start[whole] + repeated[whole] + window - 1])
            if not len(out_row):
                continue
            # Neighbouring windows of one row make one span.
            cut = np.ones(len(out_row), bool)
            cut[1:] = (np.diff(out_row) != 0) | (np.diff(begin) != 1)
            head = np.flatnonzero(cut)
            tail = np.concatenate([head[1:], [len(out_row)]]) - 1
            yield pa.RecordBatch.from_arrays([
                pa.array(doc[out_row[head]]), pa.array(version[out_row[head]]), pa.array((begin[head] << 32) | stop[tail]),
            ], ["doc", "version", "span"])

    return run


@F.arrow_udf(BinaryType())
def _packed(texts: pa.Array) -> pa.Array:
    """Each text compressed, after its length in eight bytes; texts travel so."""
    codec = pa.Codec("zstd", compression_level=9)
    raw = (x.as_py().encode() if x.is_valid else None for x in texts)
    return pa.array([None if x is None else len(x).to_bytes(8, "little") + codec.compress(x, asbytes=True) for x in raw], pa.binary())


def _unpack(packed: pa.Array) -> list[bytes | None]:
    codec = pa.Codec("zstd")
    values = (x.as_py() for x in packed)
    return [None if x is None else codec.decompress(x[8:], int.from_bytes(x[:8], "little"), asbytes=True) for x in values]


@F.arrow_udf(StringType())
def _unpacked(packed: pa.Array) -> pa.Array:
    return pa.array(_unpack(packed), pa.binary()).cast(pa.string())


def _left(text: bytes, gone: np.ndarray) -> bytes:
    """The text without the marked words and the space behind each."""
    places = np.array([m.start() for m in _WORD.finditer(text)] + [len(text)])
    edge = np.flatnonzero(np.diff(np.concatenate([[0], gone.astype(int), [0]])))
    keep = np.concatenate([[0], places[edge], [len(text)]])
    return b"".join(text[a:b] for a, b in zip(keep[::2], keep[1::2]))


@F.arrow_udf(StructType().add("n_words", "long").add("n_removed", "long").add("kept", "string"))
def _cut(packed: pa.Array, spans: pa.Array, keep_spacing: pa.Array) -> pa.Array:
    """Each text without the words in its spans, the rest joined by single spaces or spaced as it was."""
    totals, removed, kept = [], [], []
    for text, cuts, spaced in zip(_unpack(packed), spans, keep_spacing.to_pylist()):
        words = (text or b"").split()
        gone = np.zeros(len(words) + 1, np.int64)
        if cuts.is_valid and len(cuts.values):
            np.add.at(gone, cuts.values.to_numpy() >> 32, 1)
            np.add.at(gone, cuts.values.to_numpy() & 0xFFFFFFFF, -1)
            gone = np.cumsum(gone)
            words = [w for w, g in zip(words, gone[:-1].tolist()) if not g]
        totals.append(len(gone) - 1)
        removed.append(len(gone) - 1 - len(words))
        kept.append((_left(text or b"", gone[:-1] > 0) if spaced else b" ".join(words)).decode())
    return pa.StructArray.from_arrays([pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["n_words", "n_removed", "kept"])


def remove_repeated_passages(docs: DataFrame, window: int = 13, doc_id: str = "doc_id", text: str = "text", keep_spacing: bool = False) -> DataFrame:
    """Each document with ``n_words``, ``n_removed`` and ``kept``, its text without repeated passages.

    A word goes if it lies in ``window`` consecutive words that also start somewhere in a
    document with a smaller id; the input alone decides, not what is left. Null and empty
    texts have no words. Rows with the same id never remove each other's words, and a null
    id counts as larger than any other. The words of ``kept`` are joined by single spaces, or
    with ``keep_spacing`` stand as in the text. Columns named like the three results are replaced.
    """
    results = ("n_words", "n_removed", "kept")
    others = [c for c in docs.columns if c.lower() not in (*results, text.lower())]
    source = docs.select(F.struct(F.lit(0), *others).alias("row"), F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text")).withColumn("version", F.hash("text"))
    anchors = source.select("doc", "version", "text").mapInArrow(_find_anchors(window), _ANCHORS)
    anchor = F.shiftright("name", 32)
    spans = anchors.repartition(anchor).sortWithinPartitions(anchor, "doc").mapInArrow(_find_repeats(window), _REPEATS)
    spans = spans.groupBy("doc", "version").agg(F.collect_list("span").alias("spans")).select(F.col("doc").alias("of_doc"), F.col("version").alias("of_version"), "spans")
    source = source.select("row", F.coalesce("doc", F.lit(_NO_ID)).alias("doc"), "version", _packed("text").alias("packed"))
    joined = source.join(spans, (F.col("doc") == F.col("of_doc")) & (F.col("version") == F.col("of_version")), "left")
    kept = joined.select("row", "packed", _cut("packed", "spans", F.lit(keep_spacing)).alias("result"))
    columns = [F.col("row")[c].alias(c) if c in others else _unpacked("packed").alias(c) for c in docs.columns if c.lower() not in results]
    return kept.select(*columns, "result.*")
