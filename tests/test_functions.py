"""Column functions on small rows built here, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rentlake.functions import calendar_columns, tag_list


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


PRICES = [
    ("1.200 €", 1200, "€"),
    ("12.5 €", 125, "€"),
    ("-50 €", -50, "€"),
    ("450,50 €", None, "€"),
    ("3.000.000.000 €", None, "€"),
    ("450", 450, None),
    ("Po dogovoru", None, "dogovoru"),
    ("650 €", None, None),  # a no-break space is not a separator
    ("450  €", 450, ""),
    ("12\n €", None, "€"),
    ("", None, None),
    (None, None, None),
]


AREAS = [("60 m2", 60.0, "m2"), ("45,5 m2", 45.5, "m2"), ("1.200 m2", 1.2, "m2"), ("1.200,5 m2", None, "m2"), ("m2", None, None), (None, None, None)]


TIMES = [
    ("05.03.2026. u 14:30", dt.datetime(2026, 3, 5, 14, 30)),
    ("05.03.2026. 14:30", dt.datetime(2026, 3, 5, 14, 30)),
    ("05.03.2026 u 14:30", None),
    ("5.3.2026. u 14:30", None),
    ("31.02.2026. u 10:00", None),
    ("Danas u 14:30", None),
    ("05.03.2026. u 24:00", None),
    ("05.03.2026. u 14:30\n", None),
    (None, None),
]


SLUGS = [
    ("Za pušače", "za_pusace"),
    ("Nije stan u kući", "nije_stan_u_kuci"),
    ("Lođa", "lodja"),
    ("LOĐA", "lodja"),
    (" Video  nadzor ", "video_nadzor"),
    ("Klima!", "klima_"),
    ("\tLift", "_lift"),
    ("Лифт", "_"),
    ("Garaža", "garaz_a"),
    (None, None),
]


TAG_LISTS = [
    ('["Depozit", "Duplex"]', ["Depozit", "Duplex"]),
    ("['Lift', 'Klima']", ["Lift", "Klima"]),
    ('["Lift", "Lift", null]', ["Lift", "Lift", None]),
    ('["Klima ", 5]', ["Klima ", "5"]),
    ("[]", []),
    ("Lift, Klima", None),
    ("['Lift', None]", None),
    ('{"a": 1}', None),
    ('["Lift"] x', None),
    ('["Lift"], ["Klima"]', None),
    ("", None),
    (None, None),
]


def test_tag_list(spark):
    assert one_column(spark, [t for t, _ in TAG_LISTS], tag_list) == [e for _, e in TAG_LISTS]


def test_calendar_columns(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 30),), (dt.date(2026, 3, 1),)], "d date")
    rows = df.select(*calendar_columns("d")).collect()
    assert rows[0].week_of_year == 1 and rows[0].year == 2024 and rows[0].date_key == 20241230
    sunday = rows[1]
    assert (sunday.day_of_week, sunday.day_of_week_abbr, sunday.day_of_week_num) == ("Sunday", "Sun", 1)
    assert (sunday.month_year, sunday.quarter_year, sunday.is_weekend, sunday.is_weekday) == ("March 2026", "Q1 2026", True, False)
