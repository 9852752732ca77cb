"""Least squares over any number of rows: one aggregate of products, solved on the driver."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The products of all pairs of predictors go to the driver, so their number has a bound.
MAX_PREDICTORS = 2_000


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of the products of all pairs of columns over a task's rows, by position in the matrix."""
    total = None
    for batch in batches:
        rows = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
        total = rows.T @ rows + (0 if total is None else total)
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "product"])


def with_fitted(rows: DataFrame, target: str, group: str, numbers: Sequence[str], levels: Sequence[str], into: str = "fitted") -> DataFrame:
    """Add the least-squares fit of ``target`` on ``numbers``, with a constant for every value of ``group`` and of ``levels``.

    Text compares exactly, and NULL is a value of its own; ``numbers`` have none. The constants
    of the groups are taken out first, by comparing each row with its group's means, so that
    any number of groups will do and the errors of each group sum to zero. Predictors may
    depend on each other: the fit is unique even where the coefficients aren't. ``rows`` is
    read several times. An empty table stays empty.
    """
    predictors: list[Column] = [F.col(c).cast("double") for c in numbers]
    for level in levels:
        values = [r[0] for r in rows.select(level).distinct().limit(MAX_PREDICTORS + 1).collect()]
        predictors += [F.col(level).eqNullSafe(F.lit(v)).cast("double") for v in values]
    if len(predictors) > MAX_PREDICTORS:
        raise ValueError(f"more than {MAX_PREDICTORS} predictors")
    names = ["y", *(f"x{i}" for i in range(len(predictors)))]
    columns = [c.alias(n) for c, n in zip([F.col(target).cast("double"), *predictors], names)]
    # A hash of the group would do, but a marked text keeps NULL apart from all values.
    mark = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    means = rows.select(mark.alias("of"), *columns).groupBy("of").agg(*(F.avg(n).alias(f"mean_{n}") for n in names))
    both = rows.select(F.struct(*rows.columns).alias("row"), mark.alias("of"), *columns).join(means, "of")
    centred = both.select(*((F.col(n) - F.col(f"mean_{n}")).alias(n) for n in names))
    sums = centred.mapInArrow(_products, "place long, product double").groupBy("place").agg(F.sum("product").alias("product")).collect()
    products = np.zeros(len(names) ** 2)
    for r in sums:
        products[r["place"]] = r["product"]
    products = products.reshape(len(names), len(names))
    weights = np.linalg.lstsq(products[1:, 1:], products[1:, 0], rcond=1e-10)[0]
    terms = [f"({float(w)!r}D * ({n} - mean_{n}))" for w, n in zip(weights, names[1:])]
    return both.select("row.*", F.expr(" + ".join(["mean_y", *terms])).alias(into))
