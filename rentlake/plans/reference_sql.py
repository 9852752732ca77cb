"""Reference SQL for the batch jobs, written for DuckDB over the same source tables.

Each ``*_SQL`` constant states in a second engine what one job returns, over
views named after the source tables (``raw_postings``, ``landing_files``,
``tag_vocabulary``, ``location_slices``, ``events``). The tests run a job on
Spark and its constant on DuckDB and compare the rows. The statements are
written from the jobs' definitions, with brute-force plans where that is
simplest (self-joins for pairs, plain windows for versions), so they check
the Spark plans rather than repeat them.

Jobs whose output holds a processing time have a ``*_PAYLOAD_SQL`` constant
instead, which leaves those columns out.
"""

from __future__ import annotations

# ---------------------------------------------------------------- expressions over raw_postings


def _token(col: str, i: int) -> str:
    return f"string_split({col}, ' ')[{i}]"


def _slug(x: str) -> str:
    trimmed = f"regexp_replace(trim({x}, ' '), '\\s+', ' ', 'g')"
    return f"regexp_replace(replace(translate(lower({trimmed}), 'čćšž', 'ccsz'), 'đ', 'dj'), '[^a-z0-9]+', '_', 'g')"


def _tag_list(x: str) -> str:
    # Single-quoted lists are turned into JSON before parsing; anything that is
    # not a JSON array gives NULL, so unnesting it yields no row.
    quoted = f"CASE WHEN regexp_full_match({x}, '(?s)\\[\\s*''.*') THEN replace({x}, '''', '\"') ELSE {x} END"
    return f"CASE WHEN json_valid({quoted}) AND json_type({quoted}) = 'ARRAY' THEN from_json({quoted}, '[\"VARCHAR\"]') END"


_PRICE_TEXT = f"replace({_token('Price', 1)}, '.', '')"
PRICE_AMOUNT = f"CASE WHEN regexp_full_match({_PRICE_TEXT}, '-?[0-9]+') THEN try_cast({_PRICE_TEXT} AS INTEGER) END"
CURRENCY = _token("Price", 2)
_AREA_TEXT = f"replace({_token('Area', 1)}, ',', '.')"
AREA_AMOUNT = f"CASE WHEN regexp_full_match({_AREA_TEXT}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN try_cast({_AREA_TEXT} AS DOUBLE) END"
MEASUREMENT_UNIT = _token("Area", 2)
_TIME_TEXT = "replace(PostingDate, ' u ', ' ')"
POSTING_DATETIME = (
    f"CASE WHEN regexp_full_match({_TIME_TEXT}, '[0-9]{{2}}[.][0-9]{{2}}[.][0-9]{{4}}[.] [0-9]{{2}}:[0-9]{{2}}') "
    f"THEN try_strptime({_TIME_TEXT}, '%d.%m.%Y. %H:%M') END"
)
FLOOR_TOTAL = "CASE WHEN regexp_full_match(FloorTotal, '-?[0-9]+') THEN try_cast(FloorTotal AS INTEGER) END"

# The 20 columns of a raw listing file, in standard header order.
STANDARD = (
    "PostingId, Title, City, Location, Microlocation, PostingDate, Price, Street, Type, Rooms, Area, "
    "Poster, Heating, Furnished, Floor, FloorTotal, PaymentType, Additional, Other, Description"
)

# Published flag columns of each tag list, in fact-view order.
ADDITIONAL_FLAGS = [
    "deposit", "salon_style", "for_students", "smoker_friendly", "pet_friendly", "penthouse", "duplex",
    "loft", "not_last_floor", "for_workers", "not_house", "immediately_usable",
]
OTHER_FLAGS = [
    "loggia", "elevator", "video_surveillance", "french_balcony", "terrace", "intercom", "phone", "basement",
    "air_conditioning", "garage", "hot_water", "internet", "with_garden", "cable_tv", "fireplace", "parking",
]
# The one 'additional' vocabulary tag without a published column gets this pivot column.
UNPUBLISHED_ADDITIONAL_FLAG = "non_smokers"

LISTING_COLUMNS = (
    "id, title, city, location, microlocation, street, type, rooms, poster, heating, furnished, floor, "
    "floor_total, payment_type, description"
)
SILVER_PAYLOAD = f"{LISTING_COLUMNS}, price_amount, currency, area_amount, measurement_unit, posting_datetime"

FACT_CALENDAR = ("2025-01-01", "2026-06-30")
AS_OF_DAY = "2026-03-31"

# ---------------------------------------------------------------- common table expressions

_CTES: dict[str, tuple[str, tuple[str, ...]]] = {}


def _cte(name: str, body: str, *deps: str) -> None:
    _CTES[name] = (body, deps)


def _with(final: str, *names: str) -> str:
    """``final`` preceded by the named CTEs and everything they depend on, in order."""
    order: list[str] = []

    def visit(n: str) -> None:
        if n in order:
            return
        for d in _CTES[n][1]:
            visit(d)
        order.append(n)

    for n in names:
        visit(n)
    if not order:
        return final
    return "WITH " + ",\n".join(f"{n} AS (\n{_CTES[n][0]}\n)" for n in order) + "\n" + final


_cte(
    "rec",
    """SELECT r.*, l.scrape_date, l.arrived_at, CAST(l.arrived_at AS DATE) AS arrival_date
FROM raw_postings r LEFT JOIN landing_files l ON r.file_name = l.file_name""",
)
_cte(
    "staged",
    f"""SELECT PostingId AS id, Title AS title, City AS city, Location AS location, Microlocation AS microlocation,
  Street AS street, Type AS type, Rooms AS rooms, Poster AS poster, Heating AS heating, Furnished AS furnished,
  Floor AS floor, {FLOOR_TOTAL} AS floor_total, PaymentType AS payment_type, Description AS description,
  arrived_at AS bronze_ingest_datetime, {PRICE_AMOUNT} AS price_amount, {CURRENCY} AS currency,
  {AREA_AMOUNT} AS area_amount, {MEASUREMENT_UNIT} AS measurement_unit, {POSTING_DATETIME} AS posting_datetime,
  arrival_date, scrape_date, file_name, row_no
FROM rec""",
    "rec",
)


def _latest(source: str, where: str = "TRUE") -> str:
    return f"""SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY arrival_date DESC, file_name DESC, row_no DESC) AS rn
  FROM {source} WHERE id IS NOT NULL AND {where}
) WHERE rn = 1"""


_cte("cur", _latest("staged"), "staged")
_cte("cur_as_of", _latest("staged", f"arrival_date <= DATE '{AS_OF_DAY}'"), "staged")

for _kind, _col in (("additional", "Additional"), ("other", "Other")):
    _cte(
        f"bridge_{_kind}",
        f"""SELECT posting_id, sha256({_slug('name')}) AS {_kind}_tag_id, name AS {_kind}_tag_name
FROM (SELECT PostingId AS posting_id, unnest({_tag_list(_col)}) AS name FROM raw_postings)""",
    )

_cte(
    "flags_additional",
    "SELECT b.posting_id,\n  "
    + ",\n  ".join(f"MAX(CASE WHEN v.fact_column = '{c}' THEN 1 END) AS {c}" for c in ADDITIONAL_FLAGS[:7])
    + f",\n  MAX(CASE WHEN v.tag_name IS NOT NULL AND v.fact_column IS NULL THEN 1 END) AS {UNPUBLISHED_ADDITIONAL_FLAG},\n  "
    + ",\n  ".join(f"MAX(CASE WHEN v.fact_column = '{c}' THEN 1 END) AS {c}" for c in ADDITIONAL_FLAGS[7:])
    + """
FROM bridge_additional b
LEFT JOIN tag_vocabulary v ON v.tag_kind = 'additional' AND v.tag_name = b.additional_tag_name
GROUP BY b.posting_id""",
    "bridge_additional",
)
_cte(
    "flags_other",
    "SELECT b.posting_id,\n  "
    + ",\n  ".join(f"MAX(CASE WHEN v.fact_column = '{c}' THEN 1 END) AS {c}" for c in OTHER_FLAGS)
    + """
FROM bridge_other b
LEFT JOIN tag_vocabulary v ON v.tag_kind = 'other' AND v.tag_name = b.other_tag_name
GROUP BY b.posting_id""",
    "bridge_other",
)
def _calendar(start: str, end: str) -> str:
    return f"""SELECT CAST(d AS DATE) AS date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
  CAST(day(d) AS INTEGER) AS day_of_month, strftime(d, '%A') AS day_of_week,
  CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week_num,
  strftime(d, '%B') || ' ' || CAST(year(d) AS VARCHAR) AS month_year,
  dayofweek(d) NOT IN (0, 6) AS is_weekday, dayofweek(d) IN (0, 6) AS is_weekend
FROM range(DATE '{start}', DATE '{end}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)"""


_cte("calendar_dimension", _calendar(*FACT_CALENDAR))
FACT_COLUMNS = (
    "id, title, posting_date, type, city, location, microlocation, street, price_amount, currency, area_amount, "
    "measurement_unit, rooms, poster, heating, furnished, floor, floor_total, payment_type, description, "
    "year, month, day_of_month, day_of_week, month_year, is_weekday, is_weekend, "
    + ", ".join(ADDITIONAL_FLAGS + OTHER_FLAGS)
)
_cte(
    "fact",
    """SELECT p.id, p.title, CAST(p.posting_datetime AS DATE) AS posting_date, p.type, p.city, p.location,
  p.microlocation, p.street, p.price_amount, p.currency, p.area_amount, p.measurement_unit, p.rooms, p.poster,
  p.heating, p.furnished, p.floor, p.floor_total, p.payment_type, p.description,
  c.year, c.month, c.day_of_month, c.day_of_week, c.month_year, c.is_weekday, c.is_weekend,
  """
    + ", ".join(f"a.{c}" for c in ADDITIONAL_FLAGS)
    + ",\n  "
    + ", ".join(f"o.{c}" for c in OTHER_FLAGS)
    + """
FROM cur p
JOIN calendar_dimension c ON CAST(p.posting_datetime AS DATE) = c.date
LEFT JOIN flags_additional a ON a.posting_id = p.id
LEFT JOIN flags_other o ON o.posting_id = p.id""",
    "cur",
    "calendar_dimension",
    "flags_additional",
    "flags_other",
)
_cte("priced", "SELECT * FROM fact WHERE currency = '€' AND price_amount > 0", "fact")
_cte(
    "versions",
    f"""SELECT PostingId, file_name, row_no, arrival_date, {PRICE_AMOUNT} AS price_amount,
  {POSTING_DATETIME} AS posting_datetime
FROM rec WHERE PostingId IS NOT NULL""",
    "rec",
)
_cte(
    "rescued",
    f"""SELECT r.file_name, r.row_no, json_object(
    COALESCE(list_filter(string_split(l.header, '\t'), lambda h: lower(h) = 'floortotal')[1], 'FloorTotal'),
    r.FloorTotal,
    COALESCE(list_filter(string_split(l.header, '\t'), lambda h: lower(h) = 'agency')[1], 'Agency'),
    r.Agency
  ) AS all_values,
  r.FloorTotal IS NOT NULL AND {FLOOR_TOTAL} IS NULL AS bad_floor_total,
  r.Agency IS NOT NULL AS has_agency
FROM raw_postings r JOIN landing_files l ON r.file_name = l.file_name""",
)

# ---------------------------------------------------------------- parsing

PARSE_PRICE_SQL = f"SELECT file_name, row_no, Price AS price, {PRICE_AMOUNT} AS price_amount, {CURRENCY} AS currency FROM raw_postings"

PARSE_AREA_SQL = (
    f"SELECT file_name, row_no, Area AS area, {AREA_AMOUNT} AS area_amount, {MEASUREMENT_UNIT} AS measurement_unit FROM raw_postings"
)

PARSE_POSTING_TIME_SQL = f"""SELECT file_name, row_no, PostingDate AS posting_date_text, {POSTING_DATETIME} AS posting_datetime,
  CAST({POSTING_DATETIME} AS DATE) AS posting_date
FROM raw_postings"""

TAG_SLUG_KEY_SQL = f"SELECT tag_name, tag_kind, {_slug('tag_name')} AS tag_slug, sha256({_slug('tag_name')}) AS tag_id FROM tag_vocabulary"

PRICE_QUALITY_REPORT_SQL = f"""SELECT 'valid_price' AS rule,
  count(*) FILTER (WHERE ({PRICE_AMOUNT}) >= 0) AS passed,
  count(*) FILTER (WHERE ({PRICE_AMOUNT}) IS NULL OR ({PRICE_AMOUNT}) < 0) AS failed
FROM raw_postings"""

UNPARSED_VALUES_REPORT_SQL = f"""SELECT field, raw_value, count(*) AS rows FROM (
  SELECT 'price_amount' AS field, Price AS raw_value FROM raw_postings WHERE Price IS NOT NULL AND ({PRICE_AMOUNT}) IS NULL
  UNION ALL SELECT 'area_amount', Area FROM raw_postings WHERE Area IS NOT NULL AND ({AREA_AMOUNT}) IS NULL
  UNION ALL SELECT 'posting_datetime', PostingDate FROM raw_postings WHERE PostingDate IS NOT NULL AND ({POSTING_DATETIME}) IS NULL
  UNION ALL SELECT 'floor_total', FloorTotal FROM raw_postings WHERE FloorTotal IS NOT NULL AND ({FLOOR_TOTAL}) IS NULL
) GROUP BY field, raw_value"""


def _with_text(col: str) -> str:
    return f"CASE WHEN regexp_matches({col}, '[^\\x20\\x09-\\x0D]') THEN 1 END"


_USABLE = {"PostingId": "PostingId", "Price": PRICE_AMOUNT, "Area": AREA_AMOUNT, "PostingDate": POSTING_DATETIME, "FloorTotal": FLOOR_TOTAL}
_cte(
    "cells",
    "\nUNION ALL ".join(
        f"SELECT l.scrape_date, '{c}' AS column_name, count(r.file_name) AS records, "
        f"count({_USABLE.get(c) or _with_text(c)}) AS usable"
        " FROM landing_files l LEFT JOIN raw_postings r USING (file_name) GROUP BY l.scrape_date"
        for c in STANDARD.split(", ")
    ),
)
SCRAPE_HEALTH_BY_DAY_SQL = _with(
    "SELECT d.scrape_date, d.column_name, d.records, d.usable, sum(b.usable) / nullif(sum(b.records), 0) AS usual_share,\n"
    "  d.records = 0 OR coalesce(d.usable / nullif(d.records, 0) < usual_share / 2, FALSE) AS alarm\n"
    "FROM cells d LEFT JOIN cells b ON b.column_name = d.column_name AND b.scrape_date BETWEEN d.scrape_date - 28 AND d.scrape_date - 1\n"
    "GROUP BY d.scrape_date, d.column_name, d.records, d.usable",
    "cells",
)

NULL_KEY_QUARANTINE_SQL = "SELECT file_name, row_no, 'null_id' AS reason FROM raw_postings WHERE PostingId IS NULL"

# ---------------------------------------------------------------- silver

CLEAN_POSTINGS_PAYLOAD_SQL = _with(
    f"SELECT {LISTING_COLUMNS}, bronze_ingest_datetime, price_amount, currency, area_amount, measurement_unit, posting_datetime FROM staged",
    "staged",
)

CURRENT_POSTINGS_PAYLOAD_SQL = _with(
    f"SELECT {LISTING_COLUMNS}, bronze_ingest_datetime, price_amount, currency, area_amount, measurement_unit, posting_datetime FROM cur",
    "cur",
)

SILVER_AS_OF_DAY_PAYLOAD_SQL = _with(
    f"SELECT {LISTING_COLUMNS}, bronze_ingest_datetime, price_amount, currency, area_amount, measurement_unit, posting_datetime FROM cur_as_of",
    "cur_as_of",
)

_SILVER_COMPARED = [c.strip() for c in SILVER_PAYLOAD.split(",")]
SILVER_CHANGE_FEED_SQL = _with(
    f"""SELECT 'insert' AS change_type, {', '.join('a.' + c for c in _SILVER_COMPARED)}
FROM cur a WHERE a.id NOT IN (SELECT id FROM cur_as_of)
UNION ALL
SELECT 'delete', {', '.join('b.' + c for c in _SILVER_COMPARED)}
FROM cur_as_of b WHERE b.id NOT IN (SELECT id FROM cur)
UNION ALL
SELECT 'update_preimage', {', '.join('b.' + c for c in _SILVER_COMPARED)}
FROM cur_as_of b JOIN cur a ON a.id = b.id
WHERE {' OR '.join(f'a.{c} IS DISTINCT FROM b.{c}' for c in _SILVER_COMPARED)}
UNION ALL
SELECT 'update_postimage', {', '.join('a.' + c for c in _SILVER_COMPARED)}
FROM cur_as_of b JOIN cur a ON a.id = b.id
WHERE {' OR '.join(f'a.{c} IS DISTINCT FROM b.{c}' for c in _SILVER_COMPARED)}""",
    "cur",
    "cur_as_of",
)

_cte(
    "days",
    """SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id, arrival_date ORDER BY file_name DESC, row_no DESC) AS rn FROM staged WHERE id IS NOT NULL
) WHERE rn = 1""",
    "staged",
)
_DIFFERS = " OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in _SILVER_COMPARED)
_DAY_BEFORE = "b.id = a.id AND b.arrival_date = (SELECT max(c.arrival_date) FROM days c WHERE c.id = a.id AND c.arrival_date < a.arrival_date)"
LISTING_CHANGE_LOG_SQL = _with(
    f"""SELECT a.arrival_date AS arrival_day, 'insert' AS change_type, {', '.join('a.' + c for c in _SILVER_COMPARED)}
FROM days a WHERE a.arrival_date = (SELECT min(c.arrival_date) FROM days c WHERE c.id = a.id)
UNION ALL
SELECT a.arrival_date, 'update_preimage', {', '.join('b.' + c for c in _SILVER_COMPARED)} FROM days a JOIN days b ON {_DAY_BEFORE} WHERE {_DIFFERS}
UNION ALL
SELECT a.arrival_date, 'update_postimage', {', '.join('a.' + c for c in _SILVER_COMPARED)} FROM days a JOIN days b ON {_DAY_BEFORE} WHERE {_DIFFERS}""",
    "days",
)

# ---------------------------------------------------------------- listing history

LISTING_LIFECYCLE_SQL = _with(
    f"""SELECT PostingId, min(scrape_date) AS first_seen, max(scrape_date) AS last_seen,
  CAST(count(DISTINCT scrape_date) AS INTEGER) AS scrape_days, count(*) AS records,
  CAST(count(DISTINCT {PRICE_AMOUNT}) AS INTEGER) AS distinct_prices
FROM rec WHERE PostingId IS NOT NULL GROUP BY PostingId""",
    "rec",
)

PRICE_CHANGES_SQL = _with(
    """SELECT PostingId, file_name, row_no, previous_price, price_amount FROM (
  SELECT PostingId, file_name, row_no, price_amount,
    lag(price_amount) OVER w AS previous_price, row_number() OVER w AS pos
  FROM versions WINDOW w AS (PARTITION BY PostingId ORDER BY arrival_date, file_name, row_no)
) WHERE pos > 1 AND previous_price IS DISTINCT FROM price_amount""",
    "versions",
)

POSTING_DATE_RENEWALS_SQL = _with(
    """SELECT PostingId, file_name, row_no, previous_datetime, posting_datetime,
  posting_datetime < previous_datetime AS moved_back
FROM (
  SELECT PostingId, file_name, row_no, posting_datetime,
    lag(posting_datetime) OVER w AS previous_datetime, row_number() OVER w AS pos
  FROM versions WINDOW w AS (PARTITION BY PostingId ORDER BY arrival_date, file_name, row_no)
) WHERE pos > 1 AND previous_datetime IS DISTINCT FROM posting_datetime""",
    "versions",
)

DAILY_LISTING_ACTIVITY_SQL = _with(
    """SELECT d.scrape_date,
  (SELECT count(*) FROM rec r WHERE r.scrape_date = d.scrape_date) AS records,
  (SELECT count(DISTINCT PostingId) FROM rec r WHERE r.scrape_date = d.scrape_date) AS listings,
  (SELECT count(*) FROM (SELECT PostingId, min(scrape_date) AS f FROM rec WHERE PostingId IS NOT NULL GROUP BY PostingId) x
    WHERE x.f = d.scrape_date) AS new_listings
FROM (SELECT DISTINCT scrape_date FROM landing_files) d""",
    "rec",
)

STALE_LISTINGS_SQL = _with(
    """SELECT c.id, c.location, c.price_amount, s.last_seen,
  CAST(datediff('day', s.last_seen, (SELECT max(scrape_date) FROM landing_files)) AS INTEGER) AS days_unseen
FROM cur c JOIN (SELECT PostingId, max(scrape_date) AS last_seen FROM rec GROUP BY PostingId) s ON s.PostingId = c.id
WHERE datediff('day', s.last_seen, (SELECT max(scrape_date) FROM landing_files)) >= 14""",
    "cur",
    "rec",
)

LISTING_DURATION_HISTOGRAM_SQL = _with(
    """SELECT c.location, CAST(datediff('day', s.first_seen, s.last_seen) AS INTEGER) AS days, count(*) AS listings,
  count(*) FILTER (WHERE datediff('day', s.last_seen, (SELECT max(scrape_date) FROM landing_files)) >= 14) AS withdrawn
FROM cur c JOIN (
  SELECT PostingId, min(scrape_date) AS first_seen, max(scrape_date) AS last_seen FROM rec GROUP BY PostingId
) s ON s.PostingId = c.id
GROUP BY ALL""",
    "cur",
    "rec",
)

_cte(
    "day_version",
    """SELECT *, lag(scrape_date) OVER (PARTITION BY id ORDER BY scrape_date) AS previous_day FROM (
  SELECT *, row_number() OVER (PARTITION BY id, scrape_date ORDER BY arrival_date DESC, file_name DESC, row_no DESC) AS rn
  FROM staged WHERE id IS NOT NULL
) WHERE rn = 1""",
    "staged",
)
LISTING_HISTORY_SQL = _with(
    f"""SELECT {', '.join('d.' + c for c in _SILVER_COMPARED)}, d.scrape_date AS valid_from,
  CAST(lead(d.scrape_date) OVER (PARTITION BY d.id ORDER BY d.scrape_date) - INTERVAL 1 DAY AS DATE) AS valid_to
FROM day_version d LEFT JOIN day_version p ON p.id = d.id AND p.scrape_date = d.previous_day
WHERE {' OR '.join(f'd.{c} IS DISTINCT FROM p.{c}' for c in _SILVER_COMPARED)}""",
    "day_version",
)

DUPLICATE_RAW_ROWS_SQL = f"""SELECT arg_min(file_name, file_name || chr(1) || lpad(CAST(row_no AS VARCHAR), 12, '0')) AS first_file_name,
  CAST(arg_min(row_no, file_name || chr(1) || lpad(CAST(row_no AS VARCHAR), 12, '0')) AS INTEGER) AS first_row_no,
  PostingId, count(*) AS copies, count(DISTINCT file_name) AS files
FROM raw_postings
GROUP BY {STANDARD}, Agency
HAVING count(*) >= 2"""

_STANDARD_LIST = "[" + ", ".join(f"'{c.strip()}'" for c in STANDARD.split(",")) + "]"
LANDING_FILE_AUDIT_SQL = f"""SELECT l.file_name, l.scrape_date,
  CAST(datediff('day', l.scrape_date, CAST(l.arrived_at AS DATE)) AS INTEGER) AS days_late,
  CAST(floor(epoch(l.arrived_at - l.modified_at) / 86400) AS INTEGER) AS mtime_lag_days,
  COALESCE(n.records, 0) AS records,
  list_sort(list_filter({_STANDARD_LIST}, lambda s: NOT list_contains(list_transform(string_split(l.header, '\t'), lambda h: lower(h)), lower(s)))) AS missing_columns,
  list_sort(list_filter(string_split(l.header, '\t'), lambda h: NOT list_contains(list_transform({_STANDARD_LIST}, lambda s: lower(s)), lower(h)))) AS extra_columns,
  list_filter(list_transform(string_split(l.header, '\t'), lambda h: lower(h)), lambda h: list_contains(list_transform({_STANDARD_LIST}, lambda s: lower(s)), h))
    <> list_filter(list_transform({_STANDARD_LIST}, lambda s: lower(s)), lambda s: list_contains(list_transform(string_split(l.header, '\t'), lambda h: lower(h)), s)) AS reordered
FROM landing_files l LEFT JOIN (SELECT file_name, count(*) AS records FROM raw_postings GROUP BY file_name) n ON n.file_name = l.file_name"""

# ---------------------------------------------------------------- tags


def _dimension(kind: str) -> str:
    return _with(
        f"""SELECT {kind}_tag_name, {_slug(kind + '_tag_name')} AS {kind}_tag_slug, {kind}_tag_id
FROM (SELECT DISTINCT {kind}_tag_name, {kind}_tag_id FROM bridge_{kind})""",
        f"bridge_{kind}",
    )


DIM_ADDITIONAL_TAGS_SQL = _dimension("additional")
DIM_OTHER_TAGS_SQL = _dimension("other")
BRIDGE_ADDITIONAL_TAGS_SQL = _with("SELECT * FROM bridge_additional", "bridge_additional")
BRIDGE_OTHER_TAGS_SQL = _with("SELECT * FROM bridge_other", "bridge_other")
PIVOT_ADDITIONAL_FLAGS_SQL = _with("SELECT * FROM flags_additional", "flags_additional")
PIVOT_OTHER_FLAGS_SQL = _with("SELECT * FROM flags_other", "flags_other")

CURRENT_TAGS_BRIDGE_SQL = _with(
    f"""SELECT posting_id, tag_kind, tag_name, sha256({_slug('tag_name')}) AS tag_id FROM (
  SELECT id AS posting_id, 'additional' AS tag_kind, unnest({_tag_list('Additional')}) AS tag_name FROM latest
  UNION ALL
  SELECT id, 'other', unnest({_tag_list('Other')}) FROM latest
)""",
    "rec",
).replace(
    "WITH ",
    """WITH latest AS (
SELECT * EXCLUDE (rn) FROM (
  SELECT *, PostingId AS id, row_number() OVER (PARTITION BY PostingId ORDER BY CAST(l.arrived_at AS DATE) DESC, r.file_name DESC, row_no DESC) AS rn
  FROM raw_postings r JOIN landing_files l USING (file_name) WHERE PostingId IS NOT NULL
) WHERE rn = 1
),
""",
    1,
)

_cte(
    "all_bridges",
    """SELECT 'additional' AS tag_kind, posting_id, additional_tag_id AS tag_id, additional_tag_name AS tag_name FROM bridge_additional
UNION ALL
SELECT 'other', posting_id, other_tag_id, other_tag_name FROM bridge_other""",
    "bridge_additional",
    "bridge_other",
)

BRIDGE_TAGS_STREAM_SQL = _with("SELECT tag_kind, posting_id, tag_id, tag_name FROM all_bridges", "all_bridges")

TAG_VARIANTS_REPORT_SQL = _with(
    f"""SELECT tag_kind, tag_id, min({_slug('tag_name')}) AS tag_slug, list_sort(list(DISTINCT tag_name)) AS names,
  CAST(count(DISTINCT tag_name) AS INTEGER) AS name_count
FROM all_bridges WHERE tag_name IS NOT NULL
GROUP BY tag_kind, tag_id HAVING count(DISTINCT tag_name) >= 2""",
    "all_bridges",
)

UNKNOWN_TAGS_REPORT_SQL = _with(
    """SELECT tag_kind, tag_name, count(*) AS occurrences, count(DISTINCT posting_id) AS postings
FROM all_bridges b
WHERE tag_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM tag_vocabulary v WHERE v.tag_kind = b.tag_kind AND v.tag_name = b.tag_name)
GROUP BY tag_kind, tag_name""",
    "all_bridges",
)

TAG_COOCCURRENCE_SQL = _with(
    """SELECT x.other_tag_name AS tag_a, y.other_tag_name AS tag_b, count(DISTINCT x.posting_id) AS listings
FROM listed x JOIN listed y ON x.posting_id = y.posting_id AND x.other_tag_name < y.other_tag_name
GROUP BY x.other_tag_name, y.other_tag_name""",
    "bridge_other",
).replace(
    "\nSELECT x.",
    """,
listed AS (
SELECT DISTINCT posting_id, other_tag_name FROM bridge_other
WHERE posting_id IS NOT NULL AND other_tag_name IN (SELECT tag_name FROM tag_vocabulary WHERE tag_kind = 'other')
)
SELECT x.""",
    1,
)

# ---------------------------------------------------------------- gold

FACT_POSTINGS_SQL = _with(f"SELECT {FACT_COLUMNS} FROM fact", "fact")


DELIVERY_TRACE_SQL = _with(
    """SELECT l.file_name, count(r.file_name) AS records, count(*) FILTER (r.file_name IS NOT NULL AND r.PostingId IS NULL) AS null_ids,
  count(r.PostingId) - any_value((SELECT count(*) FROM cur c WHERE c.file_name = l.file_name)) AS superseded,
  any_value((SELECT count(*) FROM cur c WHERE c.file_name = l.file_name)) AS kept,
  any_value((SELECT count(*) FROM cur c WHERE c.file_name = l.file_name AND c.id IN (SELECT id FROM fact))) AS published
FROM landing_files l LEFT JOIN raw_postings r ON r.file_name = l.file_name GROUP BY l.file_name""",
    "cur",
    "fact",
)


def fact_postings_sql(calendar_start: str, calendar_end: str) -> str:
    """The fact view over ``raw_postings`` and ``landing_files`` with another calendar."""
    default = f"{_calendar(*FACT_CALENDAR)}"
    return FACT_POSTINGS_SQL.replace(default, _calendar(calendar_start, calendar_end), 1)

LOCATION_SLICES_SQL = _with(
    f"SELECT s.slice_name, {', '.join('f.' + c.strip() for c in FACT_COLUMNS.split(','))} FROM fact f JOIN location_slices s ON f.location = s.location",
    "fact",
)

FACT_DROPPED_LISTINGS_SQL = _with(
    f"""SELECT id, location, posting_datetime,
  CASE WHEN posting_datetime IS NULL THEN 'no_date' ELSE 'out_of_range' END AS reason
FROM cur
WHERE posting_datetime IS NULL
   OR CAST(posting_datetime AS DATE) < DATE '{FACT_CALENDAR[0]}'
   OR CAST(posting_datetime AS DATE) > DATE '{FACT_CALENDAR[1]}'""",
    "cur",
)

VRACAR_LIFT_LISTINGS_SQL = _with(
    """SELECT id, title, price_amount, currency, COALESCE(elevator = 1, false) AS has_lift
FROM fact WHERE location IN (SELECT location FROM location_slices WHERE slice_name = 'vracar')""",
    "fact",
)

UNMATCHED_LOCATIONS_SQL = _with(
    """SELECT location, count(*) AS listings FROM fact f
WHERE NOT EXISTS (SELECT 1 FROM location_slices s WHERE s.location = f.location)
GROUP BY location""",
    "fact",
)

FLAG_COUNTS_BY_LOCATION_SQL = _with(
    "\nUNION ALL\n".join(
        f"SELECT location, '{c}' AS fact_column, count(*) FILTER (WHERE {c} = 1) AS listings FROM fact GROUP BY location"
        for c in ADDITIONAL_FLAGS + OTHER_FLAGS
    ),
    "fact",
)

RENT_PER_SQM_BY_LOCATION_SQL = _with(
    """SELECT location, count(*) AS listings, avg(price_amount) AS avg_price, avg(price_amount / area_amount) AS avg_price_per_sqm
FROM priced WHERE area_amount > 0 GROUP BY location""",
    "priced",
)

RENT_PER_SQM_TREND_SQL = _with(
    """SELECT location, CAST(year(scrape_date) AS INTEGER) AS year, CAST(month(scrape_date) AS INTEGER) AS month,
  count(DISTINCT id) AS listings, count(*) AS versions, median(price_amount / area_amount) AS median_price_per_sqm
FROM (
  SELECT DISTINCT id, scrape_date, location, price_amount, area_amount FROM staged
  WHERE id IS NOT NULL AND currency = '€' AND price_amount > 0 AND area_amount > 0
) GROUP BY ALL""",
    "staged",
)

_cte("offers", "SELECT id, area_amount AS area, " + ", ".join(f"trim(regexp_replace(lower({c}), '[\\x20\\x09-\\x0D]+', ' ', 'g')) AS {c}" for c in ("location", "street", "floor")) + " FROM cur", "cur")
_cte("addressed", "SELECT * FROM offers WHERE location <> '' AND street <> '' AND floor <> '' AND area IS NOT NULL", "offers")
_cte(
    "chained",
    """SELECT a.*, (SELECT count(DISTINCT s.area) FROM addressed s WHERE s.location = a.location AND s.street = a.street AND s.floor = a.floor
    AND s.area <= a.area AND NOT EXISTS (SELECT 1 FROM addressed p WHERE p.location = s.location AND p.street = s.street AND p.floor = s.floor
      AND p.area < s.area AND s.area - p.area <= 2)) AS chain
FROM addressed a""",
    "addressed",
)
UNIQUE_FLATS_SQL = _with(
    """SELECT id, min(id) OVER flat AS flat_id, count(*) OVER flat AS listings FROM chained WINDOW flat AS (PARTITION BY location, street, floor, chain)
UNION ALL SELECT id, id, 1 FROM offers WHERE id NOT IN (SELECT id FROM addressed)""",
    "chained",
)

COMPARABLE_LISTINGS_SQL = _with(
    """SELECT id, CAST(rank AS INTEGER) AS rank, comparable_id, area_difference, comparable_price FROM (
  SELECT a.id, b.id AS comparable_id, abs(a.area_amount - b.area_amount) AS area_difference, b.price_amount AS comparable_price,
    row_number() OVER (PARTITION BY a.id ORDER BY abs(a.area_amount - b.area_amount), b.posting_date DESC, b.id) AS rank
  FROM priced a JOIN priced b ON a.location = b.location AND a.rooms = b.rooms AND a.id <> b.id
  WHERE a.area_amount > 0 AND b.area_amount > 0
) WHERE rank <= 5""",
    "priced",
)

TOP_EXPENSIVE_PER_LOCATION_SQL = _with(
    """SELECT location, CAST(rank AS INTEGER) AS rank, id, price_amount, area_amount FROM (
  SELECT location, id, price_amount, area_amount,
    row_number() OVER (PARTITION BY location ORDER BY price_amount DESC, id ASC) AS rank
  FROM priced WHERE location IS NOT NULL
) WHERE rank <= 10""",
    "priced",
)

MONTHLY_LISTING_SUMMARY_SQL = _with(
    """SELECT location, year, month, any_value(month_year) AS month_year, count(*) AS listings,
  count(*) FILTER (WHERE currency = '€' AND price_amount > 0) AS priced,
  avg(price_amount) FILTER (WHERE currency = '€' AND price_amount > 0) AS avg_price,
  min(price_amount) FILTER (WHERE currency = '€' AND price_amount > 0) AS min_price,
  max(price_amount) FILTER (WHERE currency = '€' AND price_amount > 0) AS max_price,
  count(*) FILTER (WHERE is_weekend) AS weekend_postings
FROM fact GROUP BY location, year, month""",
    "fact",
)

WEEKDAY_POSTING_COUNTS_SQL = _with(
    """SELECT c.day_of_week_num, c.day_of_week, count(*) AS listings
FROM fact f JOIN calendar_dimension c ON f.posting_date = c.date
GROUP BY c.day_of_week_num, c.day_of_week""",
    "fact",
    "calendar_dimension",
)

POSTER_MIX_BY_LOCATION_SQL = _with(
    """SELECT location, poster, count(*) AS listings,
  count(*) / (SELECT count(*) FROM fact g WHERE g.location IS NOT DISTINCT FROM f.location) AS share
FROM fact f GROUP BY location, poster""",
    "fact",
)

# ---------------------------------------------------------------- bronze views of the raw records

RESCUE_OFF_SCHEMA_SQL = _with(
    """SELECT file_name, row_no,
  CAST(CASE
    WHEN bad_floor_total AND has_agency THEN all_values
    WHEN bad_floor_total THEN json_object(json_keys(all_values)[1], all_values->>json_keys(all_values)[1])
    ELSE json_object(json_keys(all_values)[2], all_values->>json_keys(all_values)[2])
  END AS VARCHAR) AS rescued_data
FROM rescued WHERE bad_floor_total OR has_agency""",
    "rescued",
)

RESCUED_FIELD_REPORT_SQL = _with(
    """SELECT field_name, count(*) AS rows, count(DISTINCT file_name) AS files FROM (
  SELECT file_name, json_keys(all_values)[1] AS field_name FROM rescued WHERE bad_floor_total
  UNION ALL
  SELECT file_name, json_keys(all_values)[2] FROM rescued WHERE has_agency
) GROUP BY field_name""",
    "rescued",
)

BRONZE_CHANGE_FEED_SQL = _with(
    f"""SELECT 'insert' AS change_type, file_name, row_no, {STANDARD}
FROM rec WHERE arrival_date > DATE '{AS_OF_DAY}'""",
    "rec",
)

WRITE_SIZED_BRONZE_SQL = f"SELECT file_name, row_no, {STANDARD}, Agency FROM raw_postings"

# ---------------------------------------------------------------- keyed events

_cte(
    "latest_event",
    """SELECT event_id, ts, user_id, event_type, value, props FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST, event_id DESC) AS rn
  FROM events WHERE user_id IS NOT NULL
) WHERE rn = 1""",
)
_cte("cutoff", "SELECT min(ts) + (max(ts) - min(ts)) / 2 AS cutoff FROM events")
_cte(
    "latest_early_event",
    """SELECT event_id, ts, user_id, event_type, value, props FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST, event_id DESC) AS rn
  FROM events WHERE user_id IS NOT NULL AND ts < (SELECT cutoff FROM cutoff)
) WHERE rn = 1""",
    "cutoff",
)

LATEST_EVENT_PER_USER_SQL = _with("SELECT * FROM latest_event", "latest_event")

# Upserting the late events into the early state gives the latest event overall,
# since every late event is at least as new as every early one.
UPSERT_EVENTS_BATCH_SQL = LATEST_EVENT_PER_USER_SQL

_EVENT_COLUMNS = ["event_id", "ts", "user_id", "event_type", "value", "props"]
_EVENT_DIFF = " OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in _EVENT_COLUMNS)
EVENTS_CHANGE_FEED_SQL = _with(
    f"""SELECT 'insert' AS change_type, a.* FROM latest_event a WHERE a.user_id NOT IN (SELECT user_id FROM latest_early_event)
UNION ALL
SELECT 'delete', b.* FROM latest_early_event b WHERE b.user_id NOT IN (SELECT user_id FROM latest_event)
UNION ALL
SELECT 'update_preimage', b.* FROM latest_early_event b JOIN latest_event a ON a.user_id = b.user_id WHERE {_EVENT_DIFF}
UNION ALL
SELECT 'update_postimage', a.* FROM latest_early_event b JOIN latest_event a ON a.user_id = b.user_id WHERE {_EVENT_DIFF}""",
    "latest_event",
    "latest_early_event",
)


def by_job() -> dict[str, str]:
    """Reference SQL keyed by the name of the job it describes (jobs with processing times left out)."""
    return {
        "parse_price": PARSE_PRICE_SQL,
        "parse_area": PARSE_AREA_SQL,
        "parse_posting_time": PARSE_POSTING_TIME_SQL,
        "tag_slug_key": TAG_SLUG_KEY_SQL,
        "price_quality_report": PRICE_QUALITY_REPORT_SQL,
        "unparsed_values_report": UNPARSED_VALUES_REPORT_SQL,
        "scrape_health_by_day": SCRAPE_HEALTH_BY_DAY_SQL,
        "null_key_quarantine": NULL_KEY_QUARANTINE_SQL,
        "silver_change_feed": SILVER_CHANGE_FEED_SQL,
        "listing_lifecycle": LISTING_LIFECYCLE_SQL,
        "price_changes": PRICE_CHANGES_SQL,
        "posting_date_renewals": POSTING_DATE_RENEWALS_SQL,
        "daily_listing_activity": DAILY_LISTING_ACTIVITY_SQL,
        "stale_listings": STALE_LISTINGS_SQL,
        "listing_duration_histogram": LISTING_DURATION_HISTOGRAM_SQL,
        "listing_history": LISTING_HISTORY_SQL,
        "rent_per_sqm_trend": RENT_PER_SQM_TREND_SQL,
        "duplicate_raw_rows": DUPLICATE_RAW_ROWS_SQL,
        "landing_file_audit": LANDING_FILE_AUDIT_SQL,
        "dim_additional_tags": DIM_ADDITIONAL_TAGS_SQL,
        "dim_other_tags": DIM_OTHER_TAGS_SQL,
        "bridge_additional_tags": BRIDGE_ADDITIONAL_TAGS_SQL,
        "bridge_other_tags": BRIDGE_OTHER_TAGS_SQL,
        "pivot_additional_flags": PIVOT_ADDITIONAL_FLAGS_SQL,
        "pivot_other_flags": PIVOT_OTHER_FLAGS_SQL,
        "current_tags_bridge": CURRENT_TAGS_BRIDGE_SQL,
        "tag_variants_report": TAG_VARIANTS_REPORT_SQL,
        "unknown_tags_report": UNKNOWN_TAGS_REPORT_SQL,
        "tag_cooccurrence": TAG_COOCCURRENCE_SQL,
        "delivery_trace": DELIVERY_TRACE_SQL,
        "fact_postings": FACT_POSTINGS_SQL,
        "location_slices": LOCATION_SLICES_SQL,
        "materialize_fact_postings": FACT_POSTINGS_SQL,
        "fact_dropped_listings": FACT_DROPPED_LISTINGS_SQL,
        "vracar_lift_listings": VRACAR_LIFT_LISTINGS_SQL,
        "unmatched_locations": UNMATCHED_LOCATIONS_SQL,
        "flag_counts_by_location": FLAG_COUNTS_BY_LOCATION_SQL,
        "rent_per_sqm_by_location": RENT_PER_SQM_BY_LOCATION_SQL,
        "top_expensive_per_location": TOP_EXPENSIVE_PER_LOCATION_SQL,
        "unique_flats": UNIQUE_FLATS_SQL,
        "comparable_listings": COMPARABLE_LISTINGS_SQL,
        "monthly_listing_summary": MONTHLY_LISTING_SUMMARY_SQL,
        "weekday_posting_counts": WEEKDAY_POSTING_COUNTS_SQL,
        "poster_mix_by_location": POSTER_MIX_BY_LOCATION_SQL,
        "rescue_off_schema": RESCUE_OFF_SCHEMA_SQL,
        "rescued_field_report": RESCUED_FIELD_REPORT_SQL,
        "bronze_change_feed": BRONZE_CHANGE_FEED_SQL,
        "write_sized_bronze": WRITE_SIZED_BRONZE_SQL,
        "latest_event_per_user": LATEST_EVENT_PER_USER_SQL,
        "upsert_events_batch": UPSERT_EVENTS_BATCH_SQL,
        "events_change_feed": EVENTS_CHANGE_FEED_SQL,
    }
