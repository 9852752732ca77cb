"""Expectations: named row predicates that are counted, never used to drop rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def _pred(p: Column | str) -> Column:
    return F.expr(p) if isinstance(p, str) else p


def quality_report(df: DataFrame, rules: Mapping[str, Column | str]) -> DataFrame:
    """One row per rule: ``rule``, ``passed``, ``failed``.

    A row passes when the predicate is true; false and NULL both fail. One
    aggregate over the input computes every rule at once.
    """
    aggs = []
    for i, (name, p) in enumerate(rules.items()):
        aggs.append(F.count_if(F.coalesce(_pred(p), F.lit(False))).alias(f"p{i}"))
    aggs.append(F.count(F.lit(1)).alias("n"))
    counts = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("rule"), F.col(f"p{i}").alias("passed"), (F.col("n") - F.col(f"p{i}")).alias("failed"))
            for i, name in enumerate(rules)
        ]
    )
    return counts.select(F.inline(rows))


def expect(df: DataFrame, rules: Mapping[str, Column | str], name: str = "expectations") -> tuple[DataFrame, Observation]:
    """Attach counters for ``rules`` to ``df`` without changing its rows.

    Returns the observed DataFrame and an ``Observation`` whose ``get`` gives
    ``rows`` and ``<rule>_failed`` once an action on the DataFrame has run. In a
    micro-batch this reports per batch.
    """
    obs = Observation(name)
    metrics = [F.count(F.lit(1)).alias("rows")]
    for rule, p in rules.items():
        metrics.append(F.count_if(~F.coalesce(_pred(p), F.lit(False))).alias(f"{rule}_failed"))
    return df.observe(obs, *metrics), obs
