"""Benchmark passages and license notices in texts built for the tests."""

import random

import numpy as np
from pyspark.sql import functions as F

from rentlake.llm.contamination import benchmark_passages, fewest_edits
from rentlake.llm.licenses import TEMPLATES, find_licenses


def distance(a, b):
    """Fewest edits between ``a`` and any part of ``b``."""
    row = [0] * (len(b) + 1)
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j - 1] + (x != y), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_alignment_matches_the_full_table():
    rnd = random.Random(9)
    for _ in range(200):
        a = [rnd.randrange(3) for _ in range(rnd.randrange(1, 15))]
        b = [rnd.randrange(3) for _ in range(rnd.randrange(0, 25))]
        region = np.full(len(a) + 60, -1)
        region[len(a) : len(a) + len(b)] = b
        assert fewest_edits(np.array([a]), region[None]).tolist() == [distance(a, b)]


def test_edited_passages_are_found(spark):
    rnd = random.Random(4)
    word = lambda: "".join(rnd.choices("abcdefghij", k=rnd.randrange(2, 9)))
    items = [" ".join(word() for _ in range(n)) for n in (12, 30, 60)]
    filler = lambda n: " ".join(word() for _ in range(n))
    edited = items[1][:20] + "XY" + items[1][21:60] + items[1][61:]
    docs = [(0, filler(300)), (1, f"{filler(50)}\n{items[0].upper()}. {filler(50)}"), (2, filler(20) + " " + edited), (3, items[2][40:200]), (4, None), (5, ""), (6, " ".join(items)), (7, items[2][:60] + filler(90))]
    benchmark = spark.createDataFrame([*enumerate(items), (8, None), (9, ""), (10, "too short"), (None, items[0])], "item_id long, text string")
    found = benchmark_passages(benchmark)
    rows = spark.createDataFrame(docs, "doc_id long, text string").select("doc_id", F.col("text"), found("text").alias("found")).collect()
    assert {r.doc_id: [f.item_id for f in r.found] for r in rows} == {0: [], 1: [0], 2: [1], 3: [2], 4: [], 5: [], 6: [0, 1, 2], 7: []}
    assert benchmark_passages(benchmark.limit(0)) is not None


def test_notices_are_found_whole_texts_over(spark):
    filler = " ".join(f"word{i}" for i in range(3000))
    docs = [(i, f"{filler}\n{t.upper()}\n{filler}") for i, t in enumerate(TEMPLATES.values())]
    docs += [(120, filler + " license"), (121, None), (122, ""), (123, "Released under the"), (124, "Released under\n the MIT  license"), (124, "Released under\n the MIT  license")]
    docs += [(125, TEMPLATES["BSD"].replace("modification", "changes"))]
    found = find_licenses(spark.createDataFrame(docs, "doc_id long, text string").withColumn("words", F.lit(1))).collect()
    names = {}
    for r in found:
        names.setdefault(r.doc_id, []).append(r.license)
    for i, name in enumerate(TEMPLATES):
        assert name in names[i]
    assert set(names) == {*range(len(TEMPLATES)), 124} and names[124] == ["MIT", "MIT"]
    assert find_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
