"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

import numpy as np
import pyarrow as pa

from rentlake.llm.graph import components
from rentlake.llm.near_duplicates import FILED, VALUES, _close_pairs, _entries, _sign, near_duplicate_groups, without_near_duplicates


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))}


def brute_force(rows, size):
    """Smallest id reachable over links between any two rows."""
    sets = [shingles(t, size) for _, t in rows]
    label = [float("inf") if i is None else i for i, _ in rows]
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and label[j] < label[i] and 100 * len(a & b) >= 80 * len(a | b):
                    label[i], changed = label[j], True
    return sorted(((i, len(s), None if x == float("inf") else x, i == x or (i is None and x == float("inf"))) for (i, _), s, x in zip(rows, sets, label)), key=str)


def check(spark, rows, size=4):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = near_duplicate_groups(docs, size).select("doc_id", "n_shingles", "component_id", "kept").collect()
    assert sorted(map(tuple, found), key=str) == brute_force(rows, size)


def edited(rnd, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rnd.randrange(len(words))] = f"new{rnd.randrange(9999)}"
    return " ".join(words)


def test_copies_at_all_distances(spark):
    rnd = random.Random(3)
    rows = []
    for _ in range(12):
        base = [f"w{rnd.randrange(300)}" for _ in range(rnd.choice([30, 100, 200]))]
        rows += [(rnd.randrange(10**6), edited(rnd, base, rnd.randrange(len(base) // 12))) for _ in range(25)]
    rows += [(10**6 + i, edited(rnd, rows[0][1].split(), 1)) for i in range(10)]
    check(spark, rows)


def test_copies_among_texts_with_a_common_passage(spark):
    """Links are found among hundreds of short texts that share a passage but are no copies."""
    rnd = random.Random(5)
    passage = [f"p{i}" for i in range(30)]
    rows = []
    for i in range(330):
        own = [f"w{rnd.randrange(10**6)}" for _ in range(rnd.randrange(12, 30))]
        rows += [(3 * i + j, " ".join(passage + own + [f"end{j}"] * j)) for j in range(1 + (i % 4 == 0))]
    check(spark, rows)


def test_close_pairs_of_parts_cut_by_batches():
    rnd = np.random.default_rng(2)
    values = rnd.integers(0, 2**16, (6, VALUES)).astype(np.uint16)[rnd.integers(0, 6, 60)]
    part, name = np.sort(rnd.integers(0, 4, 60)), np.arange(60)
    rows = pa.RecordBatch.from_pydict({"part": part, "size": np.full(60, 9), "class": name, "cluster": name, "group": name // 2, "signature": [v.tobytes() for v in values]})
    expected = {(a, b) for b in range(60) for a in range(b) if part[a] == part[b] and a // 2 != b // 2 and (values[a] == values[b]).all()}
    for size in (1, 7, 60):
        found = _close_pairs(80)(iter([rows.slice(i, size) for i in range(0, 60, size)]))
        assert sorted((a, b) for batch in found for a, b in zip(*batch.to_pydict().values())) == sorted(expected)


def test_only_texts_that_may_link_are_paired_and_once():
    """Versions of one text with about half in common are told from copies before their texts are read."""
    rnd = random.Random(9)
    base = [f"w{i}" for i in range(150)]
    texts = [edited(rnd, base, 14) for _ in range(150)]
    texts += [f"{text} end" for text in texts[:20]]
    docs = pa.RecordBatch.from_pydict({"doc": range(len(texts)), "version": range(len(texts)), "text": texts})
    signature = next(_sign(4)(iter([docs]))).column("signature")
    name = np.arange(len(texts))
    entries = next(_entries(iter([pa.RecordBatch.from_pydict({"class": name, "signature": signature})])))
    entry, of = (c.to_numpy() for c in entries.columns)
    order = np.argsort(entry, kind="stable")
    entry, of = entry[order], of[order]
    same = np.full(len(of), 9)
    rows = pa.RecordBatch.from_pydict({"part": entry, "size": same, "class": of, "cluster": of, "group": of, "signature": signature.take(pa.array(of)), "entry": entry & 63, "block": np.full(len(of), -1)})
    assert set(rows.column("entry").to_pylist()) == set(range(FILED))
    found = [pair for batch in _close_pairs(80, once=True)(iter([rows])) for pair in zip(*batch.to_pydict().values())]
    sets = [shingles(t, 4) for t in texts]
    linked = {(a, b) for b in name for a in range(b) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    assert len(found) == len(set(found)) and linked <= set(found) and len(linked) >= 20
    assert len(found) < len(texts) * 5


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "one"), (5, "ONE"), (6, "one two three"), (7, "One two three"), (7, "other words stand here now"), (8, "other words stand here now"), (None, "one"), (None, "alone here"), (None, None), (9, "É a b c d"), (10, "é a b c d"), (4, "one")]
    check(spark, rows)
    check(spark, rows[:3])
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as version", "2 as doc", "3 as row")
    kept = without_near_duplicates(docs, 4)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect() if r.doc_id) == [(1, None), (2, ""), (3, " \n"), (4, "one"), (6, "one two three"), (7, "other words stand here now"), (9, "É a b c d"), (10, "é a b c d")]
    assert without_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chains_and_hubs(spark):
    chain = [(i, i + 1) for i in range(40)]
    hub = [(100, i) for i in range(101, 180)]
    links = spark.createDataFrame(chain[::-1] + hub + [(7, 7), (None, 3), (200, 190)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found.pop(40) == 0 and found.pop(179) == 100 and found[200] == 190
    assert components(links.limit(0)).count() == 0
