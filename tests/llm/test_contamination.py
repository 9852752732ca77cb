"""Short benchmark items, passages with edits at any place, and monotonous texts."""

import random
import time

import pyarrow as pa
from pyspark.sql import functions as F

from rentlake.llm.contamination import _Index, benchmark_passages


def test_short_items_match_as_whole_words(spark):
    items = [(1, "Who wrote Faust?"), (2, "水的沸点是多少"), (3, "who wrote"), (4, "?"), (5, "Who wrote Faust")]
    docs = [(0, "He asked: who  wrote\nFAUST? Nobody knew."), (1, "who wrote Fausts"), (2, "问：水的沸点是多少？"), (3, None), (4, ""), (5, "Who"), (6, "wrote Faust")]
    found = benchmark_passages(spark.createDataFrame(items, "item_id long, text string"))
    rows = spark.createDataFrame(docs, "doc_id long, text string").coalesce(1).select("doc_id", found("text").alias("found")).collect()
    assert {r.doc_id: [(f.item_id, f.edits) for f in r.found] for r in rows} == {0: [(1, 0), (3, 0), (5, 0)], 1: [(3, 0)], 2: [(2, 0)], 3: [], 4: [], 5: [], 6: []}


def test_passages_with_up_to_six_edits_are_found():
    rnd = random.Random(11)
    letters = "abcdefghijklmnopqrstuvwxyz"
    text = lambda n: "".join(rnd.choices(letters, k=n))
    items = [text(400) for _ in range(20)]
    index = _Index([*range(20)], items)
    for edits in range(7):
        docs = []
        for item in items:
            start = rnd.randrange(300)
            passage = [*item[start : start + 100]]
            for place in sorted(rnd.sample(range(100), edits), reverse=True):
                kind = rnd.randrange(3)
                passage[place : place + (kind < 2)] = "" if kind == 0 else text(1)
            docs.append(text(200) + "".join(passage) + text(200))
        found = index.search(pa.array(docs))
        assert [sorted(f) for f in found] == [[i] for i in range(20)] and all(e <= edits for f in found for e in f.values())


def test_monotonous_texts_take_little_time():
    noise = "qwertzuiopasdfghjklyxcvbnm"
    index = _Index([1, 2, 3], ["0" * 60, noise + "0" * 300 + noise, "ab" * 200])
    begin = time.perf_counter()
    found = index.search(pa.array(["0" * 300, "0" * 100_000, "x " + "ab" * 50_000, "0" * 45 + noise * 20, noise[::-1] + "0" * 30 + noise]))
    assert [sorted(f) for f in found] == [[1, 2], [1, 2], [3], [], []]
    assert time.perf_counter() - begin < 5
