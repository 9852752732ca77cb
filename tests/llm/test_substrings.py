"""Passage removal against a direct search for every window of words."""

import random
import re

from rentlake.llm.substrings import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, window):
    ids = [float("inf") if i is None else i for i, _ in rows]
    words = [WORD.findall(t or "") for _, t in rows]
    first = {}
    for i, w in zip(ids, words):
        for k in range(len(w) - window + 1):
            key = tuple(w[k : k + window])
            first[key] = min(first.get(key, i), i)
    out = []
    for (raw, _), i, w in zip(rows, ids, words):
        gone = set()
        for k in range(len(w) - window + 1):
            if first[tuple(w[k : k + window])] < i:
                gone.update(range(k, k + window))
        out.append((raw, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out, key=str)


def check(spark, rows, window=13):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = remove_repeated_passages(docs, window).select("doc_id", "n_words", "n_removed", "kept").collect()
    assert sorted(map(tuple, found), key=str) == brute_force(rows, window)


def test_random_texts_with_shared_passages(spark):
    rnd = random.Random(5)
    passages = [[rnd.choice("ab cd ef gh é i j k l m".split()) for _ in range(rnd.randint(10, 60))] for _ in range(12)]
    rows = []
    for i in range(150):
        words = []
        for _ in range(rnd.randint(0, 4)):
            words += [str(rnd.randint(0, 99)) for _ in range(rnd.randint(0, 9))]
            p = rnd.choice(passages)
            a = rnd.randint(0, len(p) - 5)
            words += p[a : a + rnd.randint(5, 40)]
        rows.append((rnd.randint(0, 120), rnd.choice([" ", "\n", " \t"]).join(words)))
    check(spark, rows)


def test_runs_and_periods(spark):
    texts = ["ha " * 40, "x " + "ha " * 14 + "y", "a b " * 20, "b a " * 9, "a b c " * 12, "z " + "a b c " * 6, "ha " * 13, "ha " * 12]
    check(spark, [(i, t) for i, t in enumerate(texts)])
    check(spark, [(9 - i, t) for i, t in enumerate(texts)])


def test_odd_rows(spark):
    line = " ".join(f"w{i}" for i in range(15))
    nbsp = line.replace(" ", " ")
    rows = [(1, line), (1, line), (1, line + " more"), (None, line), (None, line), (2, None), (3, ""), (4, " \n"), (5, nbsp), (6, nbsp), (7, line), (0, "w0")]
    check(spark, rows)
    check(spark, rows, window=3)
    check(spark, [(2, "word " * 3 + " ".join(map(str, range(60_000)))), (1, " ".join(map(str, range(100, 50_000))))])


def test_windows_with_half_a_hash_in_common(spark):
    same = "one two three four five six seven eight nine ten eleven twelve"
    pairs = [("n57351", "n256158"), ("n314088", "n509886"), ("n326838", "n572588")]  # the upper 32 bits of their windows' hashes agree
    check(spark, [(i, f"{same} {word}") for i, word in enumerate(w for pair in pairs for w in pair)])


def test_clashing_columns_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b", "x", 5, "k")], "doc_id long, text string, doc string, n_words int, spans string")
    assert remove_repeated_passages(docs).columns == ["doc_id", "text", "doc", "spans", "n_words", "n_removed", "kept"]
    assert remove_repeated_passages(docs).first()["n_words"] == 2
    assert remove_repeated_passages(docs.limit(0)).count() == 0
