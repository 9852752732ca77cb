"""Quality measures against plain Python, and verdicts on hosts."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rentlake.llm.quality import MEASURES, judge_documents, measures

WORD = re.compile("[^\x20\x09-\x0d]+")


def plain(text):
    words = WORD.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
    return [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines), len(lines) - len(set(lines)), len(covered)]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.none() | st.text(alphabet="ab# \n\r\t č𝄞", max_size=40), max_size=5))
def test_measures(texts):
    found = measures(pa.array(texts, pa.string()))
    assert [[int(found[m][i]) for m in MEASURES] for i in range(len(texts))] == [plain(t) for t in texts]


def text(i, symbols=False):
    """Sixty different words, with a symbol after every fifth one if asked for."""
    return " ".join(f"word{i}x{k}" + (" #" if symbols and k % 5 == 0 else "") for k in range(60))


def test_hosts(spark):
    rows = [(1000 + i, f"host{i % 60}", text(i, i // 60 % 10 == 0)) for i in range(1200)]  # a tenth is full of symbols
    rows += [(200 + i, "bad", text(i, i % 10 > 0)) for i in range(40)]  # nine in ten are
    rows += [(300, "small", text(1, True)), (301, None, text(1)), (302, None, None), (303, "host1", ""), (304, "host2", "too short")]
    table = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, source string, text string, kept int")
    got = judge_documents(table)
    assert got.columns[:2] == ["doc_id", "source"] and got.columns.count("kept") == 1
    got = {r.doc_id: r for r in got.collect()}
    assert len(got) == len(rows)
    assert {i for i, r in got.items() if r.base_failed} == {302, 303, 304}
    # One failing document says little about a small host; forty say enough about another.
    assert {i for i, r in got.items() if not r.kept} == {302, 303, 304} | set(range(200, 240))
    assert got[300].host_rate < 0.5 and got[301].host_rate is None


def test_empty_table(spark):
    assert judge_documents(spark.createDataFrame([], "doc_id long, source string, text string")).count() == 0
