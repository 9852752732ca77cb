"""Quality rules for documents, and verdicts on whole hosts from how often their documents fail them.

A rule that fails on many documents of a host says something about the host's other
documents too. Small hosts show chance more than quality, so each host's failure rate is
drawn towards the usual one: the rates of all hosts give a beta distribution, which stands
in for documents that a small host lacks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlake.llm.storage import checkpointed
from rentlake.llm.words import BYTE_CODE, byte_spans, chunks, shingle_hashes, span_hashes, split_words

SYMBOLS = "#*$%&|<>"
#: Words of a repeated run.
RUN = 3
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
#: A document fails where one of these holds.
BASE_RULES = {"few_words": "n_words < 50", "repeated_words": "100 * n_repeat_words > 50 * n_words"}
#: Weaker signs that count only by how common they are on a host.
HOST_RULES = {
    **BASE_RULES,
    "symbols": "10 * n_symbols > n_words",
    "word_length": "word_chars < 3 * n_words or word_chars > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
}
#: A host is rejected if its documents fail one rule more often than this.
MAX_RATE = 0.5


def _per_text(marks: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many marks are set between each two neighbouring places of ``first``."""
    return np.diff(np.concatenate([[0], np.cumsum(marks)])[first])


def _again(names: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which names occur more than once in their text, and which of them aren't the first."""
    order = np.lexsort((names, text))  # stable, so equal names keep their order
    same = (names[order][1:] == names[order][:-1]) & (text[order][1:] == text[order][:-1])
    again, later = np.zeros(len(names), bool), np.zeros(len(names), bool)
    again[order] = np.concatenate([same, [False]]) | np.concatenate([[False], same]) if len(names) else False
    later[order[1:]] = same
    return again, later


def measures(texts: pa.Array) -> dict[str, np.ndarray]:
    """The values of ``MEASURES`` for each text."""
    texts = texts.fill_null("")
    words, (raw, at) = split_words(texts), byte_spans(texts)
    inside = np.zeros(len(raw) + 1, np.int64)
    np.add.at(inside, words.starts, 1)
    np.add.at(inside, words.stops, -1)
    inside = np.cumsum(inside)[:-1].astype(bool)
    # Lines end at a line feed or with their text.
    stops = np.unique(np.concatenate([np.flatnonzero(raw == 0x0A), at[1:]]))
    starts = np.minimum(np.concatenate([[0], stops[:-1]]), len(raw))
    starts = starts + (raw[np.minimum(starts, max(len(raw) - 1, 0))] == 0x0A if len(raw) else 0)
    starts = np.minimum(starts, stops)
    filled = np.concatenate([[0], np.cumsum(inside)])
    line = np.flatnonzero(filled[stops] > filled[starts])
    starts, stops = starts[line], stops[line]
    line_text = np.searchsorted(at, starts, "right") - 1
    _, repeated = _again(span_hashes(BYTE_CODE[raw], starts, stops), line_text)
    # Words of a run of three that the text holds twice or more.
    text, covered = words.text_of_word(), np.zeros(len(words.hashes), bool)
    if len(text) >= RUN:
        run = np.flatnonzero(text[RUN - 1 :] == text[: len(text) - RUN + 1])
        twice, _ = _again(shingle_hashes(words.hashes, RUN)[run], text[run])
        for i in range(RUN):
            covered[run[twice] + i] = True
    return {
        "n_words": np.diff(words.first),
        "word_chars": _per_text(inside & ((raw & 0xC0) != 0x80), at),
        "n_symbols": _per_text(np.isin(raw, np.frombuffer(SYMBOLS.encode(), np.uint8)), at),
        "n_lines": np.bincount(line_text, minlength=len(texts)),
        "n_dup_lines": np.bincount(line_text[repeated], minlength=len(texts)),
        "n_repeat_words": _per_text(covered, words.first),
    }


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch, "text"):
            found = measures(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("row"), part.column("host"), *(pa.array(found[m], pa.int64()) for m in MEASURES)], ["row", "host", *MEASURES])


def _prior(hosts: DataFrame, rules: list[str]) -> dict[str, tuple[float, float]]:
    """For each rule the usual failure rate and how many documents' weight it has, by the moments of the hosts' rates."""
    sums = [F.sum("n").alias("docs"), F.sum(F.col("n") * F.col("n")).cast("double").alias("squares"), F.count("*").alias("hosts")]
    for r in rules:
        sums += [F.sum(r).alias(r), F.sum(F.col(r) * F.col(r) / F.col("n")).alias(f"{r}_spread")]
    total, out = hosts.agg(*sums).first(), {}
    for r in rules:
        rate = (total[r] or 0) / (total["docs"] or 1)
        chance, others = rate * (1 - rate), total["hosts"] - 1
        room = total["docs"] - total["squares"] / total["docs"] - others if total["docs"] else 0
        # The share of the spread between hosts that chance doesn't explain; without any, all hosts are alike.
        alike = (total[f"{r}_spread"] - total["docs"] * rate * rate - chance * others) / (chance * room) if chance * room > 0 else 0
        alike = min(max(alike, 1e-6), 1.0)
        out[r] = (rate, 1 / alike - 1)
    return out


def host_verdicts(failures: DataFrame, rules: list[str], max_rate: float = MAX_RATE) -> DataFrame:
    """``host``, ``host_docs``, ``host_rate`` and ``host_failed`` from a table of documents with a 0/1 column per rule.

    ``host_rate`` is the host's highest failure rate among the rules, each drawn towards the rate of all hosts.
    """
    hosts = checkpointed(failures.where("host is not null").groupBy("host").agg(F.count("*").alias("n"), *(F.sum(r).alias(r) for r in rules)))
    rates: list[Column] = [(F.col(r) + F.lit(rate * weight)) / (F.col("n") + F.lit(weight)) for r, (rate, weight) in _prior(hosts, rules).items()]
    worst = F.array_max(F.array(*rates))
    return hosts.select("host", F.col("n").alias("host_docs"), worst.alias("host_rate"), (worst > max_rate).alias("host_failed"))


def judge_documents(docs: DataFrame, host: str = "source", text: str = "text") -> DataFrame:
    """The rows of ``docs`` without ``text``, with its measures, ``base_failed``, the host's rate and ``kept``.

    A document is kept if it passes the base rules and its host isn't rejected. Null and empty
    texts have no words and fail. Documents without a host are judged by themselves. Repeated
    rows count each. Columns named like the results are replaced.
    """
    results = (*MEASURES, "base_failed", "host_docs", "host_rate", "kept")
    others = [c for c in docs.columns if c.lower() not in (*results, text.lower())]
    rows = docs.select(F.struct(F.lit(0).alias("_"), *others).alias("row"), F.col(host).cast("string").alias("host"), F.col(text).alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    measured = checkpointed(rows.mapInArrow(_measure, f"row {kind}, host string, " + ", ".join(f"{m} long" for m in MEASURES)))
    hosts = host_verdicts(measured.select("host", *(F.expr(rule).cast("int").alias(name) for name, rule in HOST_RULES.items())), [*HOST_RULES])
    failed = F.expr(" or ".join(f"({rule})" for rule in BASE_RULES.values()))
    judged = measured.join(hosts, "host", "left").withColumn("base_failed", failed)
    judged = judged.withColumn("kept", ~F.col("base_failed") & ~F.coalesce("host_failed", F.lit(False)))
    return judged.select(*(F.col("row")[c].alias(c) for c in others), *results)
