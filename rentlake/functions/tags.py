"""Tag lists: JSON text in a cell, read as an array of names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAG_LIST_TYPE = "array<string>"


def tag_list(text: Column | str) -> Column:
    """The cell's text read as a JSON array of strings.

    Single-quoted strings are accepted, ``null`` items stay NULL and numbers
    become their text. NULL, non-array and malformed text (``Lift, Klima``, or
    anything after the closing bracket) give NULL, so exploding it yields no row.
    """
    c = F.col(text) if isinstance(text, str) else text
    # Read as the only item of an outer list: text after the closing bracket then spoils the whole.
    outer = F.from_json(F.concat(F.lit("["), c, F.lit("]")), f"array<{TAG_LIST_TYPE}>", {"allowSingleQuotes": "true", "mode": "PERMISSIVE"})
    return F.when(F.size(outer) == 1, outer[0])


def explode_tags(text: Column | str) -> Column:
    """One row per element of the tag list; empty and unreadable lists give none."""
    return F.explode(tag_list(text))
