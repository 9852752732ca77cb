"""The flag vocabularies and municipality slices, read from their small tables.

Both tables are configuration, not data: a few dozen rows that do not grow
with the listings. They are read to the driver once to name the output
columns and views, behind a size check so that a wrong input fails loudly
instead of flooding the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound on configuration rows read to the driver.
MAX_CONFIG_ROWS = 10_000
# Column name for the pivoted flag whose vocabulary row publishes no column.
UNPUBLISHED_FLAG = {"Za nepušače": "non_smokers"}


def _bounded_collect(df: DataFrame, what: str) -> list:
    rows = df.limit(MAX_CONFIG_ROWS + 1).collect()
    if len(rows) > MAX_CONFIG_ROWS:
        raise ValueError(f"{what} has more than {MAX_CONFIG_ROWS} rows; it is configuration, not data")
    return rows


@dataclass(frozen=True)
class Tag:
    name: str
    kind: str
    fact_column: str | None
    position: int

    @property
    def flag_column(self) -> str:
        """Column of the flag in the pivot: the published name, else a fixed stand-in."""
        if self.fact_column is not None:
            return self.fact_column
        return UNPUBLISHED_FLAG.get(self.name, "flag_" + str(self.position))


@dataclass(frozen=True)
class Vocabulary:
    tags: tuple[Tag, ...]

    @classmethod
    def from_table(cls, df: DataFrame) -> Vocabulary:
        rows = _bounded_collect(df.select("tag_name", "tag_kind", "fact_column", "position"), "tag_vocabulary")
        return cls(tuple(Tag(r.tag_name, r.tag_kind, r.fact_column, int(r.position)) for r in rows))

    def of_kind(self, kind: str) -> list[Tag]:
        return sorted((t for t in self.tags if t.kind == kind), key=lambda t: t.position)

    def pivot_entries(self, kind: str) -> list[tuple[str, str]]:
        """(tag name, flag column) for every tag of ``kind``, published or not."""
        return [(t.name, t.flag_column) for t in self.of_kind(kind)]

    def published_entries(self, kind: str) -> list[tuple[str, str]]:
        """(tag name, fact column) for the tags of ``kind`` that the fact view shows."""
        return [(t.name, t.fact_column) for t in self.of_kind(kind) if t.fact_column is not None]

    def published(self) -> dict[str, list[tuple[str, str]]]:
        """The published entries of both kinds."""
        return {kind: self.published_entries(kind) for kind in ("additional", "other")}

    def fact_flag_columns(self) -> list[str]:
        return [c for entries in self.published().values() for _, c in entries]

    def names_df(self, spark, kind: str) -> DataFrame:
        return spark.createDataFrame([(t.name,) for t in self.of_kind(kind)], "tag_name string")


@dataclass(frozen=True)
class Slices:
    entries: tuple[tuple[str, str], ...]

    @classmethod
    def from_table(cls, df: DataFrame) -> Slices:
        rows = _bounded_collect(df.select("location", "slice_name").orderBy(F.col("slice_name")), "location_slices")
        return cls(tuple((r.location, r.slice_name) for r in rows))
