"""Near-duplicate vectors by p-stable hashing.

Vectors are scaled to length 1, projected on random directions, and the projections cut
into steps of equal width. Vectors whose steps agree in all directions of a table share a
bucket. Buckets are compared exactly in blocks, and only counts and spanning links leave a
block, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.llm.graph import components
from rentlake.llm.storage import checkpointed
from rentlake.llm.words import mix

#: At cosine 0.9 two vectors share a step with probability 0.82, and one of 40 buckets with 0.98; at 0.95, nearly always.
TABLES, DIRECTIONS, WIDTH = 40, 12, 2.0
#: Vectors in a block of a large bucket, and about as many from small buckets that are compared in one call.
BLOCK = 512


def _unit(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors of the rows that have a direction, and which rows these are. Lengths must agree."""
    rows = [np.asarray(x.values.to_numpy(zero_copy_only=False), float) if x.is_valid else np.zeros(0) for x in column]
    size = max(map(len, rows), default=0)
    good = np.array([len(r) == size > 0 and bool(np.isfinite(r).all() and r.any()) for r in rows], bool)
    stack = np.stack([r for r, g in zip(rows, good) if g]) if good.any() else np.zeros((0, size))
    stack = stack / np.abs(stack).max(axis=1, keepdims=True) if len(stack) else stack
    return stack / np.linalg.norm(stack, axis=1, keepdims=True), np.flatnonzero(good)


def _buckets(unit: np.ndarray) -> np.ndarray:
    """Each vector's bucket in every table; vectors of different lengths never share one."""
    rng = np.random.default_rng(97)
    directions = rng.standard_normal((unit.shape[1], TABLES * DIRECTIONS))
    steps = np.floor((unit @ directions + rng.uniform(0, WIDTH, TABLES * DIRECTIONS)) / WIDTH).astype(np.int64).view(np.uint64).reshape(len(unit), TABLES, DIRECTIONS)
    out = np.tile(np.arange(TABLES, dtype=np.uint64) + np.uint64(TABLES * unit.shape[1]), (len(unit), 1))
    for i in range(DIRECTIONS):
        out = mix(out * np.uint64(1_000_003) + steps[:, :, i])
    return out


def _file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.list_value_length(batch.column("vector"))
        for size in pc.unique(sizes):
            part = batch.filter(pc.equal(sizes, size))
            unit, rows = _unit(part.column("vector"))
            if len(rows):
                name = np.repeat(part.column("class").to_numpy()[rows], TABLES)
                yield pa.RecordBatch.from_arrays([pa.array(_buckets(unit).view(np.int64).ravel()), pa.array(name), pa.array(np.full(len(name), unit.shape[1], np.int32))], ["bucket", "class", "size"])


def _compare(least: float):
    """Link counts and spanning links within buckets of a pair of blocks; a pair of vectors counts in its first common table only."""

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        left, bucket, name, copies = (rows.column(c).to_numpy() for c in ("left", "bucket", "class", "copies"))
        unit, _ = _unit(rows.column("vector").combine_chunks())
        codes = _buckets(unit)
        a, b = np.flatnonzero(left), np.flatnonzero(~left)
        if not len(b):  # a block with itself
            b = a
        near = unit[a] @ unit[b].T >= least
        near &= (bucket[a][:, None] == bucket[b][None, :]) & (name[a][:, None] != name[b][None, :])
        x, y = np.nonzero(near)
        table = np.argmax(codes[a[x]] == codes[b[y]], axis=1)
        first = codes[a[x], table].view(np.int64) == bucket[a[x]]
        x, y = a[x[first]], b[y[first]]
        label = np.arange(len(name))
        while True:  # smallest row reachable over the links of this pair of blocks
            before = label.copy()
            np.minimum.at(label, x, label[y])
            np.minimum.at(label, y, label[x])
            label = label[label]
            if (before == label).all():
                break
        count = np.bincount(x, copies[y], len(name))
        if a is not b:
            count += np.bincount(y, copies[x], len(name))
        kept = np.flatnonzero(count)
        return pa.table({"class": name[kept], "links": count[kept].astype(np.int64), "to": name[label[kept]]}, pa.schema([("class", pa.int64()), ("links", pa.int64()), ("to", pa.int64())]))

    return run


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.9, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors of the same length are linked if their cosine in double precision is at least ``cosine``. Null, zero
    and empty vectors and those with null or non-finite parts link with nothing. Rows with the
    same id count as separate vectors; null ids never name a component of others.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(embedding).alias("vector"))
    bad = F.col("vector").isNull() | F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) | ~F.exists("vector", lambda x: x != 0)
    rows = rows.withColumn("class", F.when(~bad, F.xxhash64("vector")))
    # Equal vectors are one class; they link with each other as well.
    classes = checkpointed(rows.where("class is not null").groupBy("class").agg(F.count("*").alias("copies"), F.first("vector").alias("vector")))
    filed = classes.select("class", "vector").mapInArrow(_file, "bucket long, class long, size int")
    sizes = filed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = filed.join(sizes, "bucket").withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int")).withColumn("block", F.pmod(F.xxhash64("class"), "blocks").cast("int"))
    members = checkpointed(members)
    bins = max(1, members.where("blocks = 1").count() // BLOCK)
    # Small buckets of equally long vectors share a bin. Every pair of a large bucket's blocks meets once, under the smaller and the larger number.
    home = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("bucket"), F.lit(bins))).otherwise(F.col("bucket"))
    members = members.withColumn("home", F.struct((F.col("blocks") == 1).alias("small"), "size", home.alias("name")))
    pairs = members.select("home", "bucket", "class", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    pairs = pairs.select("home", "bucket", "class", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), (F.col("block") <= F.col("other")).alias("left"))
    found = checkpointed(pairs.join(classes, "class").groupBy("home", "i", "j").applyInArrow(_compare(cosine), "class long, links long, to long"))
    groups = components(found, "class", "to")
    links = found.groupBy("class").agg(F.sum("links").alias("links"))
    known = classes.select("class", "copies").join(links, "class", "left").join(groups.withColumnRenamed("node", "class"), "class", "left").select(F.col("class").alias("of"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "class").alias("group"))
    joined = rows.select("id", "class").join(known, F.col("class") == F.col("of"), "left")
    first = joined.where("group is not null").groupBy(F.col("group").alias("of_group")).agg(F.min("id").alias("first"))
    joined = joined.join(first, F.col("group") == F.col("of_group"), "left")
    component = F.when(F.col("group").isNull(), F.col("id")).otherwise(F.col("first"))
    return joined.select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))
