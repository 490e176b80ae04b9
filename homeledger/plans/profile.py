"""Profiles of the raw extracts: shapes, schemas, missing values, categories, repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.operators import profiling, quality
from homeledger.plans.common import residential_extract
from homeledger.plans.sqlparts import date_sql, pct_sql, residential_sql, rounded_pct_sql
from homeledger.schema import DATE_COLUMNS, FEEDS, LAYOUTS, LISTING, RESIDENTIAL, SOLD, Feed
from homeledger.sources.tables import read_extract


def _both(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def _tag(df: DataFrame, feed: Feed) -> DataFrame:
    return df.select(F.lit(feed.name).alias("feed"), "*")


def table_shapes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and columns of each feed before and after the residential filter, one scan per feed."""
    frames = []
    for feed in FEEDS:
        df = read_extract(spark, base_dir, feed)
        counts = df.agg(F.count(F.lit(1)).alias("all"), F.count_if(F.col("PropertyType") == RESIDENTIAL).alias("residential"))
        long = counts.select(F.inline(F.array(
            F.struct(F.lit("all").alias("stage"), F.col("all").alias("rows")),
            F.struct(F.lit("residential").alias("stage"), F.col("residential").alias("rows")),
        )))
        frames.append(long.select(F.lit(feed.name).alias("feed"), "stage", "rows", F.lit(len(df.columns)).cast("long").alias("columns")))
    return _both(frames)


TABLE_SHAPES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{feed.name}' AS feed, '{stage}' AS stage, count(*) AS rows, {len(LAYOUTS[feed.name])}::BIGINT AS columns "
    f"FROM {feed.table}{where}"
    for feed in FEEDS
    for stage, where in (("all", ""), ("residential", " WHERE PropertyType = 'Residential'"))
)


def schema_profile_sold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position, name, type and non-null count of every column of residential sold rows."""
    return profiling.schema_profile(residential_extract(spark, base_dir, SOLD))


def schema_profile_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position, name, type and non-null count of every column of residential listing rows."""
    return profiling.schema_profile(residential_extract(spark, base_dir, LISTING))


def _layout_union(feed: Feed, body, table_sql: str | None = None, suffix: str = "") -> str:
    source = table_sql or residential_sql(feed.table)
    return "\nUNION ALL\n".join(
        f"SELECT {body(i, name, dtype)} FROM {source}{suffix}" for i, (name, dtype) in enumerate(LAYOUTS[feed.name])
    )


def _schema_sql(feed: Feed) -> str:
    return _layout_union(
        feed, lambda i, c, t: f"{i + 1}::INTEGER AS position, '{c}' AS column_name, '{t}' AS data_type, count({c}) AS non_null"
    )


def schema_profile_all_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position, name, type and non-null count of every column over all property types, per feed."""
    sold, listing = (
        profiling.schema_profile(read_extract(spark, base_dir, feed)).select(F.lit(feed.name).alias("feed"), "*") for feed in (SOLD, LISTING)
    )
    return sold.unionByName(listing)


SCHEMA_PROFILE_ALL_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{feed.name}' AS feed, {i + 1}::INTEGER AS position, '{c}' AS column_name, '{t}' AS data_type, count({c}) AS non_null FROM {feed.table}"
    for feed in (SOLD, LISTING)
    for i, (c, t) in enumerate(LAYOUTS[feed.name])
)


def distinct_property_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """The distinct property types of each feed exactly as stored, null included."""
    sold, listing = (
        read_extract(spark, base_dir, feed).select(F.lit(feed.name).alias("feed"), F.col("PropertyType").alias("property_type")) for feed in (SOLD, LISTING)
    )
    return sold.unionByName(listing).distinct()


DISTINCT_PROPERTY_TYPES_SQL = """SELECT DISTINCT 'sold' AS feed, PropertyType AS property_type FROM sold_extract
UNION ALL SELECT DISTINCT 'listing', PropertyType FROM listing_extract"""

SCHEMA_PROFILE_SOLD_SQL = _schema_sql(SOLD)
SCHEMA_PROFILE_LISTING_SQL = _schema_sql(LISTING)


def _missing_sql(feed: Feed) -> str:
    def body(i, c, t):
        nulls = f"count(*) FILTER (WHERE {c} IS NULL)"
        return (
            f"'{c}' AS \"column\", {nulls} AS null_count, {pct_sql(nulls, 'count(*)')} AS null_pct, "
            f"coalesce({pct_sql(nulls, 'count(*)')} > 90, false) AS gt_90pct_missing"
        )

    return _layout_union(feed, body)


MISSING_REPORT_SOLD_SQL = _missing_sql(SOLD)
MISSING_REPORT_LISTING_SQL = _missing_sql(LISTING)


def _sparse_sql(feed: Feed) -> str:
    def body(i, c, t):
        pct = pct_sql(f"count(*) FILTER (WHERE {c} IS NULL)", "count(*)")
        core = "true" if c in feed.core_columns else "false"
        plain = f"coalesce({pct} > 90, false)"
        return (
            f"'{feed.name}' AS feed, '{c}' AS \"column\", {pct} AS null_pct, {core} AS is_core, "
            f"{plain} AS dropped_plain, {plain} AND NOT {core} AS dropped_sparing"
        )

    return _layout_union(feed, body)


SPARSE_COLUMN_DECISIONS_SQL = _sparse_sql(SOLD) + "\nUNION ALL\n" + _sparse_sql(LISTING)


def _presence_sql(feed: Feed) -> str:
    return _layout_union(
        feed,
        lambda i, c, t: (
            f"'{feed.name}' AS feed, source_file, '{c}' AS \"column\", count(*) AS rows, count({c}) AS non_null, "
            f"count({c}) = 0 AS absent"
        ),
        table_sql=feed.table,
        suffix=" GROUP BY source_file",
    )


FILE_COLUMN_PRESENCE_SQL = _presence_sql(SOLD) + "\nUNION ALL\n" + _presence_sql(LISTING)


def missing_report_sold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per column of residential sold rows, flagging columns over 90% missing."""
    return profiling.missing_report(residential_extract(spark, base_dir, SOLD))


def missing_report_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per column of residential listing rows, flagging columns over 90% missing."""
    return profiling.missing_report(residential_extract(spark, base_dir, LISTING))


def property_type_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per PropertyType value as stored (null included) in each feed: the bar-chart data."""
    frames = []
    for feed in FEEDS:
        counts = read_extract(spark, base_dir, feed).groupBy("PropertyType").agg(F.count(F.lit(1)).alias("row_count"))
        frames.append(counts.select(F.lit(feed.name).alias("feed"), F.col("PropertyType").alias("property_type"), "row_count"))
    return _both(frames)


PROPERTY_TYPE_COUNTS_SQL = """
SELECT 'sold' AS feed, PropertyType AS property_type, count(*) AS row_count FROM sold_extract GROUP BY PropertyType
UNION ALL
SELECT 'listing', PropertyType, count(*) FROM listing_extract GROUP BY PropertyType"""


def residential_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of residential and all other rows in each feed, to 2 decimals."""
    return _both([_tag(profiling.category_share(read_extract(spark, base_dir, feed)), feed) for feed in FEEDS])


def _share_sql(feed: str, table: str) -> str:
    return f"""SELECT '{feed}' AS feed, total_rows, residential_rows, other_rows,
       {rounded_pct_sql('residential_rows', 'total_rows')} AS residential_pct, {rounded_pct_sql('other_rows', 'total_rows')} AS other_pct
FROM (SELECT count(*) AS total_rows, count(*) FILTER (WHERE PropertyType = 'Residential') AS residential_rows,
             count(*) - count(*) FILTER (WHERE PropertyType = 'Residential') AS other_rows FROM {table})"""


RESIDENTIAL_SHARE_SQL = _share_sql("sold", "sold_extract") + "\nUNION ALL\n" + _share_sql("listing", "listing_extract")


def sparse_column_decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed and column: null share and whether the plain and core-sparing sparse drops remove it."""
    return _both([_tag(quality.sparse_decisions(residential_extract(spark, base_dir, feed), feed.core_columns), feed) for feed in FEEDS])


def duplicate_column_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each repeated ``_1`` column of residential listings equals its original on every row."""
    return quality.duplicate_column_report(residential_extract(spark, base_dir, LISTING), LISTING.copy_pairs)


def _dup_sql() -> str:
    parts = [
        f"""SELECT '{x}' AS original, '{x}_1' AS copy, count(*) FILTER (WHERE {x} IS DISTINCT FROM {x}_1) AS differing_rows,
       count(*) FILTER (WHERE {x} IS DISTINCT FROM {x}_1) = 0 AS identical FROM {residential_sql('listing_extract')}"""
        for x in LISTING.copy_pairs
    ]
    return "\nUNION ALL\n".join(parts)


DUPLICATE_COLUMN_REPORT_SQL = _dup_sql()


def unparseable_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed and date column: missing values, present text that is no date, and valid dates."""
    return _both([_tag(quality.unparseable_dates(residential_extract(spark, base_dir, feed)), feed) for feed in FEEDS])


def _dates_sql() -> str:
    parts = []
    for feed in FEEDS:
        for c in DATE_COLUMNS:
            parts.append(
                f"""SELECT '{feed.name}' AS feed, '{c}' AS "column", count(*) FILTER (WHERE {c} IS NULL) AS null_values,
       count(*) FILTER (WHERE {c} IS NOT NULL AND {date_sql(c)} IS NULL) AS bad_values,
       count(*) FILTER (WHERE {date_sql(c)} IS NOT NULL) AS valid_values FROM {residential_sql(feed.table)}"""
            )
    return "\nUNION ALL\n".join(parts)


UNPARSEABLE_DATES_SQL = _dates_sql()


def file_column_presence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed, monthly file and column: the file's rows and the column's present values."""
    return _both([_tag(profiling.file_column_presence(read_extract(spark, base_dir, feed)), feed) for feed in FEEDS])


def repeated_rows_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed: rows, distinct rows, copies, distinct listing keys and keys on more than one row."""
    return _both([_tag(profiling.repeated_rows(read_extract(spark, base_dir, feed)), feed) for feed in FEEDS])


def _repeat_sql(feed: str, table: str) -> str:
    return f"""SELECT '{feed}' AS feed, r.rows, d.distinct_rows, r.rows - d.distinct_rows AS copies, k.distinct_keys, k.repeated_keys
FROM (SELECT count(*) AS rows FROM {table}) r,
     (SELECT count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM {table})) d,
     (SELECT count(*) AS distinct_keys, count(*) FILTER (WHERE c > 1) AS repeated_keys
      FROM (SELECT ListingKey, count(*) AS c FROM {table} WHERE ListingKey IS NOT NULL GROUP BY ListingKey)) k"""


REPEATED_ROWS_REPORT_SQL = _repeat_sql("sold", "sold_extract") + "\nUNION ALL\n" + _repeat_sql("listing", "listing_extract")


def approx_distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed and column: exact non-null count and estimated distinct non-null values (within a few percent)."""
    return _both([_tag(profiling.approx_distinct_counts(read_extract(spark, base_dir, feed)), feed) for feed in FEEDS])


def late_extract_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per monthly file: rows dated before or after the file's own month, and rows with no date."""
    return _both([_tag(quality.late_rows(read_extract(spark, base_dir, feed), feed.month_date_column), feed) for feed in FEEDS])


def _late_sql(feed: Feed) -> str:
    rm = f"strftime({date_sql(feed.month_date_column)}, '%Y-%m')"
    fm = "NULLIF(replace(regexp_extract(source_file, '([0-9]{4})_([0-9]{2})', 0), '_', '-'), '')"
    return f"""SELECT '{feed.name}' AS feed, source_file, count(*) AS rows, count(*) FILTER (WHERE rm < fm) AS earlier,
       count(*) FILTER (WHERE rm > fm) AS later, count(*) FILTER (WHERE rm IS NULL) AS no_date
FROM (SELECT source_file, {rm} AS rm, {fm} AS fm FROM {feed.table}) GROUP BY source_file"""


LATE_EXTRACT_ROWS_SQL = _late_sql(SOLD) + "\nUNION ALL\n" + _late_sql(LISTING)


def ingest_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows read per monthly file and residential rows, with a total row per feed (null file)."""
    frames = [read_extract(spark, base_dir, feed).select(F.lit(feed.name).alias("feed"), "source_file", "PropertyType") for feed in FEEDS]
    return audit_rows(_both(frames))


def audit_rows(tagged: DataFrame) -> DataFrame:
    """Per feed and file, plus a per-feed total, from rows tagged with their feed."""
    return (
        tagged.rollup("feed", "source_file")
        .agg(
            F.count(F.lit(1)).alias("rows_read"),
            F.count_if(F.col("PropertyType") == RESIDENTIAL).alias("residential_rows"),
            F.grouping_id().alias("_level"),
        )
        .filter(F.col("_level") < 3)
        .select("feed", "source_file", "rows_read", "residential_rows")
    )


INGEST_AUDIT_SQL = """
SELECT feed, source_file, count(*) AS rows_read, count(*) FILTER (WHERE PropertyType = 'Residential') AS residential_rows
FROM (SELECT 'sold' AS feed, source_file, PropertyType FROM sold_extract
      UNION ALL SELECT 'listing', source_file, PropertyType FROM listing_extract)
GROUP BY GROUPING SETS ((feed, source_file), (feed))"""
