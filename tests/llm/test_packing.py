"""Packing: every token id in one piece, no overlap, little padding, and the tokenizer's own ids."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from rentlake.llm.packing import pack_documents, packing_patterns


def test_pieces_fill_sequences(spark):
    rnd = random.Random(1)
    texts = [" ".join(rnd.choice(["the", "naïve", "x1", "日本", "\n\n", "don't", "<|endoftext|>"]) for _ in range(rnd.randrange(400))) for _ in range(200)]
    rows = [*enumerate([*texts, "", None, texts[0], "a" * 5000, "x" + " " * 3000 + "y", "\n" * 2500, " \u00a0" * 900 + "<|endoftext|>" + "\t" * 1500 + "\nz"])]
    size = 64
    found = defaultdict(list)
    used = defaultdict(list)
    for r in pack_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), size).collect():
        found[r.doc_id].append(r)
        used[r.sequence_id].append((r.offset, r.length))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        pieces = sorted(found[doc], key=lambda r: r.start)
        assert [r.start for r in pieces] == list(np.cumsum([0] + [r.length for r in pieces[:-1]])) and sum(r.length for r in pieces) == len(ids)
        assert all(r.doc_tokens == len(ids) and r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes()) for r in pieces)
    for pieces in used.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= size
    assert sum(n for p in used.values() for _, n in p) > 0.97 * size * len(used)
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_patterns_use_every_length():
    counts = {100: 7, 60: 5, 41: 3, 40: 9, 1: 50}
    patterns = packing_patterns(counts, 100)
    assert all(sum(p) <= 100 for p, _ in patterns)
    assert {n: sum(k * p.count(n) for p, k in patterns) for n in counts} == counts


def test_a_million_spaces(spark):
    assert pack_documents(spark.createDataFrame([(1, "a" + " " * 1_000_000)], "doc_id long, text string")).count() > 0
