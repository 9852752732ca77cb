"""Names and values as Spark SQL text."""

from __future__ import annotations


def sql_string(value: str) -> str:
    """A Spark SQL string literal holding ``value`` exactly."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_ident(name: str) -> str:
    """A quoted identifier; dotted names are quoted part by part."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))
