"""Calendar attributes of a date column.

All are built-in expressions, so a calendar of any length is one projection.
Day names come from Spark's English formatter, independent of the JVM locale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(d: Column | str) -> Column:
    """``yyyyMMdd`` as an int, e.g. 20240229."""
    return F.date_format(_col(d), "yyyyMMdd").cast("int")


def day_of_week_num(d: Column | str) -> Column:
    """Sunday 1 to Saturday 7."""
    return F.dayofweek(_col(d))


def is_weekend(d: Column | str) -> Column:
    """True on Saturday and Sunday."""
    return day_of_week_num(d).isin(1, 7)


def is_weekday(d: Column | str) -> Column:
    """True Monday to Friday."""
    return ~is_weekend(d)


def month_year(d: Column | str) -> Column:
    """English month name and year, e.g. ``March 2026``."""
    return F.concat(F.date_format(_col(d), "MMMM"), F.lit(" "), F.year(_col(d)).cast("string"))


def quarter_year(d: Column | str) -> Column:
    """Quarter label, e.g. ``Q1 2026``."""
    return F.concat(F.lit("Q"), F.quarter(_col(d)).cast("string"), F.lit(" "), F.year(_col(d)).cast("string"))


def calendar_columns(d: Column | str) -> list[Column]:
    """The calendar attributes of ``d`` in the calendar table's column order, without the audit stamp.

    ``week_of_year`` is the ISO week, shown beside the calendar year: 2024-12-30
    is week 1 of year 2024.
    """
    c = _col(d)
    return [
        c.alias("date"),
        date_key(c).alias("date_key"),
        F.year(c).alias("year"),
        F.month(c).alias("month"),
        F.dayofmonth(c).alias("day_of_month"),
        F.date_format(c, "EEEE").alias("day_of_week"),
        F.date_format(c, "EEE").alias("day_of_week_abbr"),
        day_of_week_num(c).alias("day_of_week_num"),
        F.date_format(c, "MMMM").alias("month_name"),
        month_year(c).alias("month_year"),
        F.quarter(c).alias("quarter"),
        quarter_year(c).alias("quarter_year"),
        F.weekofyear(c).alias("week_of_year"),
        F.dayofyear(c).alias("day_of_year"),
        is_weekday(c).alias("is_weekday"),
        is_weekend(c).alias("is_weekend"),
    ]
