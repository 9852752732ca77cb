"""Packing documents into training sequences: shortest pack first over the length histogram.

Texts become token ids, cut at multiples of the sequence length. Only the histogram of
piece lengths goes to the driver, at most one count per length. It places lengths from the
longest to the shortest, each into the packs with the most room, and keeps counts of
packing patterns instead of single packs. Pieces then find their place by length and rank.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rentlake.llm.storage import checkpointed
from rentlake.llm.tokens import encode, rank_file

_PIECES = StructType().add("doc", "long").add("start", "long").add("length", "long").add("ids_crc32", "long").add("doc_tokens", "long").add("task", "integer").add("rank", "long")


def _cut(ranks: bytes, size: int, end: int):
    """Tokenize texts and cut them; a piece's rank counts the equally long pieces before it in its task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, task = np.zeros(size + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text")):
                ids = np.array([*encode(ranks, text.as_py() or ""), end], "<u4")
                for start in range(0, len(ids), size):
                    piece = ids[start : start + size]
                    rows.append((doc, start, len(piece), zlib.crc32(piece.tobytes()), len(ids), task, int(seen[len(piece)])))
                    seen[len(piece)] += 1
            columns = list(zip(*rows)) or [()] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if n == "task" else pa.int64()) for c, n in zip(columns, _PIECES.names)], _PIECES.names)

    return run


def packing_patterns(counts: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of piece lengths that share a sequence, and how many sequences have each."""
    packs: dict[int, dict[tuple[int, ...], int]] = defaultdict(dict)  # by the room left
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = max((r for r, held in packs.items() if held and r >= length), default=None)
            if room is None:
                pattern, n, room = (), left, size
            else:
                pattern, open_ = packs[room].popitem()
                n = min(left, open_)
                if open_ > n:
                    packs[room][pattern] = open_ - n
            grown = (*pattern, length)
            packs[room - length][grown] = packs[room - length].get(grown, 0) + n
            left -= n
    return sorted((pattern, n) for held in packs.values() for pattern, n in held.items())


def _places(patterns: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows of length, first rank, first sequence and offset, sorted; each holds for as many ranks as its pattern has sequences."""
    rows, used, sequence = [], defaultdict(int), 0
    for pattern, n in patterns:
        offset = 0
        for length in pattern:
            rows.append((length, used[length], sequence, offset))
            used[length] += n
            offset += length
        sequence += n
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack_documents(docs: DataFrame, size: int = 2048, end: int = 1, tokenizer_dir: str | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of a document, with its ``sequence_id`` and ``offset`` there.

    ``start`` and ``length`` count the document's token ids, ``ids_crc32`` is a checksum of
    the piece's ids, ``doc_tokens`` the document's number of ids with the closing one, ``end``.
    A null text counts as empty and has the closing id only. Rows with equal or null ids are
    packed like any others. An empty table gives no rows.
    """
    ranks = rank_file(tokenizer_dir)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"))
    pieces = checkpointed(rows.mapInArrow(_cut(ranks, size, end), _PIECES))
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = _places(packing_patterns(counts, size))
    keys = places[:, 0] * 2**44 + places[:, 1]

    @F.arrow_udf(StructType().add("sequence_id", "long").add("offset", "long"))
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = length.to_numpy(), rank.to_numpy()
        at = places[np.searchsorted(keys, length * 2**44 + rank, "right") - 1]
        return pa.StructArray.from_arrays([pa.array(at[:, 2] + rank - at[:, 1]), pa.array(at[:, 3])], ["sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    per_task = per_task.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    ranked = pieces.join(per_task, ["length", "task"]).withColumn("place", place("length", F.col("rank") + F.col("before")))
    return ranked.select(F.col("doc").alias("doc_id"), "start", "length", "ids_crc32", "doc_tokens", "place.*")
