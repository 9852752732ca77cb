"""Analyst reports over the listings lake: history, prices, tags, quality and coverage.

Each report is one DataFrame plan over the source tables folder. None of them
collects data or sends a whole group to one task: per-listing windows are
split by file (see ``value_changes``), top-k keeps a partial limit per map
task, and tag pairs are counted per distinct tag set, whose number is bounded
by the vocabulary, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from rentlake.functions import text
from rentlake.operators.latest import latest_per_key
from rentlake.operators.regression import with_fitted
from rentlake.operators.transitions import value_changes
from rentlake.plans import listings, silver
from rentlake.plans.schema import STANDARD_COLUMNS
from rentlake.sources.catalog import new_location, read_table


def priced() -> Column:
    """A priced listing: rent in euro, above zero."""
    return (F.col("currency") == "€") & (F.col("price_amount") > 0)


# Days without a sighting after which a listing counts as probably withdrawn.
STALE_AFTER_DAYS = 14
# Days before a scrape day that tell how many usable values are usual.
HEALTH_DAYS = 28
# Square metres by which the floor areas of two offers of one flat may differ.
SAME_AREA = 2
# Relative standard deviation of the distinct-count sketch (5% is the promise).
DISTINCT_RSD = 0.01
# Rank accuracy of the quartile sketch: 1/QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000


def _dated_records(spark: SparkSession, tables: str) -> DataFrame:
    return listings.bronze_records(spark, tables)


# ---------------------------------------------------------------- listing history


def listing_lifecycle(spark: SparkSession, tables: str) -> DataFrame:
    """Per listing: first and last scrape day, days seen, records and distinct prices."""
    rec = _dated_records(spark, tables).where(F.col("PostingId").isNotNull())
    return rec.groupBy("PostingId").agg(
        F.min("scrape_date").alias("first_seen"),
        F.max("scrape_date").alias("last_seen"),
        F.count_distinct("scrape_date").cast("int").alias("scrape_days"),
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(text.price_amount("Price")).cast("int").alias("distinct_prices"),
    )


def _versions(spark: SparkSession, tables: str) -> DataFrame:
    return _dated_records(spark, tables).where(F.col("PostingId").isNotNull())


def price_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Every change of a listing's asking price between consecutive versions."""
    v = _versions(spark, tables).withColumn("price_amount", text.price_amount("Price"))
    out = value_changes(v, "PostingId", "price_amount", "file_name", ["arrival_date", "file_name"], "row_no", "previous_price")
    return out.select("PostingId", "file_name", "row_no", "previous_price", "price_amount")


def posting_date_renewals(spark: SparkSession, tables: str) -> DataFrame:
    """Every change of a listing's posting time between consecutive versions."""
    v = _versions(spark, tables).withColumn("posting_datetime", text.posting_timestamp("PostingDate"))
    out = value_changes(v, "PostingId", "posting_datetime", "file_name", ["arrival_date", "file_name"], "row_no", "previous_datetime")
    return out.select(
        "PostingId",
        "file_name",
        "row_no",
        "previous_datetime",
        "posting_datetime",
        (F.col("posting_datetime") < F.col("previous_datetime")).alias("moved_back"),
    )


def daily_listing_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Per scrape day: records, listings seen and listings seen for the first time."""
    rec = _dated_records(spark, tables)
    days = read_table(spark, tables, "landing_files").select("scrape_date").distinct()
    per_day = rec.groupBy("scrape_date").agg(F.count(F.lit(1)).alias("records"), F.count_distinct("PostingId").alias("listings"))
    first = rec.where(F.col("PostingId").isNotNull()).groupBy("PostingId").agg(F.min("scrape_date").alias("scrape_date"))
    new = first.groupBy("scrape_date").agg(F.count(F.lit(1)).alias("new_listings"))
    out = days.join(per_day, "scrape_date", "left").join(new, "scrape_date", "left")
    return out.select("scrape_date", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("records", "listings", "new_listings")])


def _sightings(spark: SparkSession, tables: str) -> DataFrame:
    """Per listing: current location and price, first and last scrape day, and days without a sighting since."""
    rec = _versions(spark, tables).withColumn("price_amount", text.price_amount("Price"))
    current = F.max_by(F.struct("Location", "price_amount"), F.struct(*listings.VERSION_ORDER))
    seen = rec.groupBy(F.col("PostingId").alias("id")).agg(current.alias("current"), F.min("scrape_date").alias("first_seen"), F.max("scrape_date").alias("last_seen"))
    # The reference day is a scalar subquery: one aggregate, evaluated once, not joined.
    ref_day = read_table(spark, tables, "landing_files").select(F.max("scrape_date")).scalar()
    return seen.select(
        "id", F.col("current.Location").alias("location"), "current.price_amount", "first_seen", "last_seen", F.datediff(ref_day, F.col("last_seen")).alias("days_unseen")
    )


def stale_listings(spark: SparkSession, tables: str) -> DataFrame:
    """Current listings not seen by the scraper for two weeks or more."""
    return _sightings(spark, tables).where(F.col("days_unseen") >= STALE_AFTER_DAYS).drop("first_seen")


def listing_duration_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Per current location and days between first and last sighting: listings, and those probably withdrawn since."""
    days = F.datediff("last_seen", "first_seen").alias("days")
    withdrawn = F.count_if(F.col("days_unseen") >= STALE_AFTER_DAYS)
    return _sightings(spark, tables).groupBy("location", days).agg(F.count(F.lit(1)).alias("listings"), withdrawn.alias("withdrawn"))


def approx_distinct_listings_by_location(spark: SparkSession, tables: str) -> DataFrame:
    """Records and an estimate of distinct listings per raw location text."""
    raw = read_table(spark, tables, "raw_postings")
    return raw.groupBy("Location").agg(
        F.count(F.lit(1)).alias("records"), F.approx_count_distinct("PostingId", DISTINCT_RSD).alias("approx_listings")
    )


# ---------------------------------------------------------------- rents


def rent_per_sqm_by_location(spark: SparkSession, tables: str) -> DataFrame:
    """Average rent and rent per square metre of current priced listings per location."""
    fact = listings.fact_frame(spark, tables).where(priced() & (F.col("area_amount") > 0))
    return fact.groupBy("location").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("price_amount").alias("avg_price"),
        F.avg(F.col("price_amount") / F.col("area_amount")).alias("avg_price_per_sqm"),
    )


def rent_per_sqm_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Per location and scrape month: median rent per square metre over every version seen, replaced ones included.

    Repeated records and re-deliveries of one scrape day count once. The exact median keeps
    the distinct rents per square metre of a group with their counts, not its rows.
    """
    parsed = _versions(spark, tables).select(
        "PostingId", "scrape_date", F.col("Location").alias("location"),
        text.price_amount("Price").alias("price_amount"), text.currency("Price").alias("currency"), text.area_amount("Area").alias("area_amount"),
    )
    seen = parsed.where(priced() & (F.col("area_amount") > 0)).drop("currency").distinct()
    return seen.groupBy("location", F.year("scrape_date").alias("year"), F.month("scrape_date").alias("month")).agg(
        F.count_distinct("PostingId").alias("listings"),
        F.count(F.lit(1)).alias("versions"),
        F.median(F.col("price_amount") / F.col("area_amount")).alias("median_price_per_sqm"),
    )


def rent_quantiles_by_location(spark: SparkSession, tables: str) -> DataFrame:
    """Rent quartiles per location and posting month from current priced listings.

    ``percentile_approx`` keeps a bounded sketch per group with partial
    aggregation, returns prices present in the group, and its rank error is
    at most a ten-thousandth of the group size.
    """
    fact = listings.fact_frame(spark, tables).where(priced())
    q = F.percentile_approx("price_amount", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    out = fact.groupBy("location", "year", "month").agg(F.count(F.lit(1)).alias("listings"), q.alias("q"))
    return out.select("location", "year", "month", "listings", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(("p25", "p50", "p75"))])


def top_expensive_per_location(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ``k`` most expensive current priced listings per location (a top-k report).

    ``row_number() <= k`` gets a partial limit before the shuffle, so each
    map task sends at most ``k`` rows per location.
    """
    fact = listings.fact_frame(spark, tables).where(priced() & F.col("location").isNotNull())
    w = Window.partitionBy("location").orderBy(F.col("price_amount").desc(), F.col("id").asc())
    ranked = fact.select("location", "id", "price_amount", "area_amount").withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("location", F.col("rank").cast("int").alias("rank"), "id", "price_amount", "area_amount")


def monthly_listing_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per location and posting month: listings, priced listings and their price range, weekend postings."""
    fact = listings.fact_frame(spark, tables)
    priced_price = F.when(priced(), F.col("price_amount"))
    out = fact.groupBy("location", "year", "month", "month_year").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(priced()).alias("priced"),
        F.avg(priced_price).alias("avg_price"),
        F.min(priced_price).alias("min_price"),
        F.max(priced_price).alias("max_price"),
        F.count_if(F.col("is_weekend")).alias("weekend_postings"),
    )
    return out.select("location", "year", "month", "month_year", "listings", "priced", "avg_price", "min_price", "max_price", "weekend_postings")


def weekday_posting_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Fact listings per day of the week they were posted."""
    fact = listings.fact_frame(spark, tables)
    cal = silver.calendar(spark, *listings.FACT_CALENDAR).select(F.col("date").alias("posting_date"), "day_of_week_num", F.col("day_of_week").alias("dow"))
    joined = fact.select("posting_date").join(F.broadcast(cal), "posting_date")
    return joined.groupBy("day_of_week_num", F.col("dow").alias("day_of_week")).agg(F.count(F.lit(1)).alias("listings"))


# ---------------------------------------------------------------- flags and tags


def flag_counts_by_location(spark: SparkSession, tables: str) -> DataFrame:
    """Per location and published flag: fact listings with the flag set, zeros included."""
    vocab = listings.vocabulary(spark, tables)
    cols = vocab.fact_flag_columns()
    fact = listings.fact_frame(spark, tables)
    counts = fact.groupBy("location").agg(*[F.count_if(F.col(c) == 1).alias(c) for c in cols])
    return counts.unpivot("location", cols, "fact_column", "listings")


def tag_cooccurrence(spark: SparkSession, tables: str) -> DataFrame:
    """Listings that ever had each pair of listed 'other' amenities together.

    Equal sets of listed tags are counted before they are expanded into pairs, so
    the expansion is bounded by the vocabulary, not by the number of listings.
    """
    listed = read_table(spark, tables, "tag_vocabulary").where(F.col("tag_kind") == "other").select(F.col("tag_name").alias("other_tag_name"))
    bridge = listings.bridge_frame(spark, tables, "other").where(F.col("posting_id").isNotNull())
    sets = bridge.join(listed, "other_tag_name", "left_semi").groupBy("posting_id").agg(F.array_sort(F.collect_set("other_tag_name")).alias("tags"))
    counted = sets.groupBy("tags").agg(F.count(F.lit(1)).alias("n"))
    first = counted.select("n", "tags", F.posexplode("tags").alias("i", "tag_a"))
    pairs = first.select("n", "tag_a", F.explode(F.slice("tags", F.col("i") + 2, F.size("tags"))).alias("tag_b"))
    return pairs.groupBy("tag_a", "tag_b").agg(F.sum("n").alias("listings"))


def _bridges_with_kind(spark: SparkSession, tables: str) -> DataFrame:
    parts = [
        listings.bridge_frame(spark, tables, kind).select(F.lit(kind).alias("tag_kind"), "posting_id", F.col(f"{kind}_tag_name").alias("tag_name"))
        for kind in ("additional", "other")
    ]
    return parts[0].unionByName(parts[1])


def unknown_tags_report(spark: SparkSession, tables: str) -> DataFrame:
    """Raw tag names that match no vocabulary entry of their list: occurrences and postings."""
    vocab = read_table(spark, tables, "tag_vocabulary").select("tag_kind", "tag_name")
    rows = _bridges_with_kind(spark, tables).where(F.col("tag_name").isNotNull())
    unknown = rows.join(vocab, ["tag_kind", "tag_name"], "left_anti")
    return unknown.groupBy("tag_kind", "tag_name").agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("posting_id").alias("postings"))


def tag_variants_report(spark: SparkSession, tables: str) -> DataFrame:
    """Tag ids shared by several distinct raw names, with the names sorted by code point."""
    raw = read_table(spark, tables, "raw_postings")
    parts = []
    for kind in ("additional", "other"):
        dim = silver.tag_dimension(raw, kind)
        parts.append(dim.select(F.lit(kind).alias("tag_kind"), F.col(f"{kind}_tag_id").alias("tag_id"), F.col(f"{kind}_tag_slug").alias("tag_slug"), F.col(f"{kind}_tag_name").alias("name")))
    dims = parts[0].unionByName(parts[1]).where(F.col("name").isNotNull())
    out = dims.groupBy("tag_kind", "tag_id").agg(F.first("tag_slug").alias("tag_slug"), F.array_sort(F.collect_set("name")).alias("names"))
    out = out.withColumn("name_count", F.size("names"))
    return out.where(F.col("name_count") >= 2).select("tag_kind", "tag_id", "tag_slug", "names", "name_count")


# ---------------------------------------------------------------- quality and coverage


def unparsed_values_report(spark: SparkSession, tables: str) -> DataFrame:
    """Each non-NULL raw text that fails to parse as price, area, posting time or floor count."""
    raw = read_table(spark, tables, "raw_postings")
    def cell(field: str, raw_text, parsed):
        return F.struct(F.lit(field).alias("field"), raw_text.alias("raw_value"), parsed.isNull().alias("failed"))

    floor_text = F.col("FloorTotal").cast("string")
    fields = F.array(
        cell("price_amount", F.col("Price"), text.price_amount("Price")),
        cell("area_amount", F.col("Area"), text.area_amount("Area")),
        cell("posting_datetime", F.col("PostingDate"), text.posting_timestamp("PostingDate")),
        cell("floor_total", floor_text, text.strict_int(floor_text)),
    )
    cells = raw.select(F.inline(fields)).where(F.col("raw_value").isNotNull() & F.col("failed"))
    return cells.groupBy("field", "raw_value").agg(F.count(F.lit(1)).alias("rows"))


def scrape_health_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Per scrape day and column: records, how many have a usable value, and an alarm where far fewer do than usual.

    Usual is the share over all records of the ``HEALTH_DAYS`` days before. A day without
    records raises an alarm for every column. The window runs over one row per day and column.
    """
    parsed = {
        "PostingId": F.col("PostingId"), "Price": text.price_amount("Price"), "Area": text.area_amount("Area"),
        "PostingDate": text.posting_timestamp("PostingDate"), "FloorTotal": text.strict_int(F.col("FloorTotal").cast("string")),
    }
    usable = [F.count(parsed[c] if c in parsed else F.when(F.col(c).rlike(r"[^\x20\x09-\x0D]"), 1)).alias(c) for c in STANDARD_COLUMNS]
    counts = _dated_records(spark, tables).groupBy("scrape_date").agg(F.count(F.lit(1)).alias("records"), *usable)
    days = read_table(spark, tables, "landing_files").select("scrape_date").distinct().join(counts, "scrape_date", "left").na.fill(0)
    cells = days.unpivot(["scrape_date", "records"], STANDARD_COLUMNS, "column_name", "usable")
    before = Window.partitionBy("column_name").orderBy(F.unix_date("scrape_date")).rangeBetween(-HEALTH_DAYS, -1)
    cells = cells.withColumn("usual_share", F.try_divide(F.sum("usable").over(before), F.sum("records").over(before)))
    fewer = F.try_divide("usable", "records") < F.col("usual_share") / 2
    return cells.select("scrape_date", "column_name", "records", "usable", "usual_share", ((F.col("records") == 0) | F.coalesce(fewer, F.lit(False))).alias("alarm"))


def duplicate_raw_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of two or more records with identical content (20 columns and any extra ones).

    Rows are grouped by a digest of their JSON form, so that no description is
    shuffled: NULL equals NULL and text compares exactly.
    """
    raw = read_table(spark, tables, "raw_postings")
    content = [c for c in raw.columns if c not in ("file_name", "row_no")]
    groups = raw.groupBy(F.sha2(F.to_json(F.struct(*content)), 256).alias("digest")).agg(
        F.first("PostingId").alias("PostingId"),
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("file_name").alias("files"),
        F.min(F.struct("file_name", "row_no")).alias("first"),
    )
    return groups.where(F.col("copies") >= 2).select(
        F.col("first.file_name").alias("first_file_name"), F.col("first.row_no").alias("first_row_no"), "PostingId", "copies", "files"
    )


def landing_file_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Per delivered file: lateness, modification-time lag, header drift and record count."""
    landing = read_table(spark, tables, "landing_files")
    raw = read_table(spark, tables, "raw_postings")
    counts = raw.groupBy("file_name").agg(F.count(F.lit(1)).alias("records"))
    std = F.array(*[F.lit(c) for c in STANDARD_COLUMNS])
    std_lower = F.array(*[F.lit(c.lower()) for c in STANDARD_COLUMNS])
    header = F.split("header", "\t")
    header_lower = F.transform(header, lambda h: F.lower(h))
    present = F.filter(header_lower, lambda h: F.array_contains(std_lower, h))
    expected = F.filter(std_lower, lambda s: F.array_contains(header_lower, s))
    # Both times are wall-clock values without a zone; the difference is taken without one too.
    lag_seconds = F.timestamp_diff("SECOND", F.col("modified_at"), F.col("arrived_at"))
    out = landing.join(counts, "file_name", "left").select(
        "file_name",
        "scrape_date",
        F.datediff(F.to_date("arrived_at"), F.col("scrape_date")).alias("days_late"),
        F.floor(lag_seconds / 86400).cast("int").alias("mtime_lag_days"),
        F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
        F.array_sort(F.filter(std, lambda s: ~F.array_contains(header_lower, F.lower(s)))).alias("missing_columns"),
        F.array_sort(F.filter(header, lambda h: ~F.array_contains(std_lower, F.lower(h)))).alias("extra_columns"),
        (present != expected).alias("reordered"),
    )
    return out


def unmatched_locations(spark: SparkSession, tables: str) -> DataFrame:
    """Fact locations that fall into no municipality slice, NULL included, with listing counts."""
    cfg = read_table(spark, tables, "location_slices").select(F.col("location").alias("slice_location"))
    fact = listings.fact_frame(spark, tables)
    rest = fact.join(cfg, fact["location"] == cfg["slice_location"], "left_anti")
    return rest.groupBy("location").agg(F.count(F.lit(1)).alias("listings"))



def poster_mix_by_location(spark: SparkSession, tables: str) -> DataFrame:
    """Per location and poster kind (agency, owner, investor; NULL a group): fact listings and their share.

    The share is of all fact listings of the same location. One aggregate,
    then a window over the few (location, poster) rows of each location.
    """
    fact = listings.fact_frame(spark, tables)
    counts = fact.groupBy("location", "poster").agg(F.count(F.lit(1)).alias("listings"))
    total = F.sum("listings").over(Window.partitionBy("location"))
    return counts.select("location", "poster", "listings", (F.col("listings") / total).alias("share"))


def unique_flats(spark: SparkSession, tables: str) -> DataFrame:
    """Each current listing's flat: those of one location, street and floor whose floor areas form a chain.

    Neighbours in the order of area belong together if they differ by at most ``SAME_AREA``,
    so a flat ends at a wider gap, and no pairs are compared. Listings of equal area are
    counted before the gaps are looked for. Without a full address or area, a listing is a
    flat of its own.
    """
    place = ["location", "street", "floor"]
    plain = {c: F.trim(F.regexp_replace(F.lower(c), r"[\x20\x09-\x0D]+", " ")) for c in place}
    offers = listings.current_postings_frame(spark, tables).select("id", *[F.nullif(plain[c], F.lit("")).alias(c) for c in place], F.col("area_amount").alias("area"))
    sizes = offers.dropna(subset=[*place, "area"]).groupBy(*place, "area").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    by_area = Window.partitionBy(*place).orderBy("area")
    sizes = sizes.withColumn("gap", F.when(F.col("area") - F.lag("area").over(by_area) > SAME_AREA, 1).otherwise(0))
    flat = Window.partitionBy(*place, "chain")
    sizes = sizes.withColumn("chain", F.sum("gap").over(by_area)).select(*place, "area", F.min("first").over(flat).alias("flat"), F.sum("n").over(flat).alias("n"))
    found = offers.join(sizes, [*place, "area"], "left")
    return found.select("id", F.coalesce("flat", "id").alias("flat_id"), F.coalesce("n", F.lit(1)).cast("long").alias("listings"))


def comparable_listings(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """For each priced listing the ``k`` others of its location and number of rooms that are closest in floor area.

    Equal differences rank by later posting date, then by id. No group of listings is
    compared in pairs: of each distinct area only the first ``k + 1`` listings can be among
    anyone's ``k``, and only those of the ``k`` next smaller and larger areas.
    """
    in_calendar = F.to_date("posting_datetime").between(*(F.lit(d).cast("date") for d in listings.FACT_CALENDAR))
    whole = priced() & (F.col("area_amount") > 0) & F.col("location").isNotNull() & F.col("rooms").isNotNull()
    flats = listings.current_postings_frame(spark, tables).where(in_calendar & whole)
    flats = flats.select("id", "location", "rooms", F.col("area_amount").alias("area"), "price_amount", (-F.unix_date(F.to_date("posting_datetime"))).alias("age"))
    size = ["location", "rooms", "area"]
    first = flats.withColumn("n", F.row_number().over(Window.partitionBy(*size).orderBy("age", "id"))).where(F.col("n") <= k + 1)
    sizes = first.groupBy(*size).agg(F.collect_list(F.struct("area", "age", "id", "price_amount")).alias("flats"))
    around = Window.partitionBy("location", "rooms").orderBy("area").rowsBetween(-k, k)
    sizes = sizes.select(*size, F.flatten(F.collect_list("flats").over(around)).alias("near"))
    others = F.transform(
        F.filter("near", lambda f: f["id"] != F.col("id")),
        lambda f: F.struct(F.abs(f["area"] - F.col("area")).alias("area_difference"), f["age"].alias("age"), f["id"].alias("id"), f["price_amount"].alias("price")),
    )
    ranked = flats.join(sizes, size).select("id", F.posexplode(F.slice(F.array_sort(others), 1, k)).alias("place", "other"))
    return ranked.select(
        "id", (F.col("place") + 1).alias("rank"), F.col("other.id").alias("comparable_id"), "other.area_difference", F.col("other.price").alias("comparable_price")
    )


# ---------------------------------------------------------------- estimates


def rent_estimate(spark: SparkSession, tables: str) -> DataFrame:
    """What each priced listing should cost for its size, municipality, rooms, furniture and amenities.

    The logarithm of the rent is fitted by least squares; ``price_ratio`` below 1 means
    cheaper than comparable flats. Within a municipality the ratios even out.
    """
    flags = listings.vocabulary(spark, tables).fact_flag_columns()
    known = listings.fact_frame(spark, tables).where(priced() & (F.col("area_amount") > 0))
    sizes = [F.ln("price_amount").alias("log_price"), F.ln("area_amount").alias("log_area")]
    rows = known.select("id", "location", "price_amount", "rooms", "furnished", *sizes, *(F.coalesce(f"`{c}`", F.lit(0)).alias(f"flag{i}") for i, c in enumerate(flags)))
    # The fit goes through the rows several times.
    stored = new_location(spark, "rent_estimate")
    rows.write.parquet(stored)
    fit = with_fitted(spark.read.parquet(stored), "log_price", "location", ["log_area", *(f"flag{i}" for i in range(len(flags)))], ["rooms", "furnished"])
    expected = fit.withColumn("expected_price", F.exp("fitted"))
    return expected.select("id", "location", "price_amount", "expected_price", (F.col("price_amount") / F.col("expected_price")).alias("price_ratio"))


# ---------------------------------------------------------------- lineage


def trace_records(files: DataFrame, records: DataFrame, kept: DataFrame, published: DataFrame) -> DataFrame:
    """What became of each file's records: ``records``, ``null_ids``, ``superseded``, ``kept`` and ``published``.

    ``records`` has the ``file_name`` and listing ``id`` of every record, ``kept`` the ``id``
    and ``file_name`` of the record that each current listing comes from, ``published`` the
    ``id`` of each listing in the fact view.
    """
    delivered = records.groupBy("file_name").agg(F.count("*").alias("records"), F.count_if(F.col("id").isNull()).alias("null_ids"))
    shown = published.select("id", F.lit(1).alias("shown"))
    fates = kept.join(shown, "id", "left").groupBy("file_name").agg(F.count("*").alias("kept"), F.count("shown").alias("published"))
    rows = files.select("file_name").join(delivered, "file_name", "left").join(fates, "file_name", "left").na.fill(0)
    return rows.select("file_name", "records", "null_ids", (F.col("records") - F.col("null_ids") - F.col("kept")).alias("superseded"), "kept", "published")


def delivery_trace(spark: SparkSession, tables: str) -> DataFrame:
    """Per delivered file: how many of its records lack an id, were superseded, are current, and are published."""
    records = read_table(spark, tables, "raw_postings").select("file_name", F.col("PostingId").alias("id"))
    staged = listings.staged_postings(spark, tables, keep=listings.VERSION_ORDER)
    kept = latest_per_key(staged, ["id"], listings.VERSION_ORDER).select("id", "file_name")
    return trace_records(read_table(spark, tables, "landing_files"), records, kept, listings.fact_frame(spark, tables))
