"""Mortgage-rate jobs: the monthly series, the rate join and its checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.operators import rates
from homeledger.operators.filters import number_rows
from homeledger.plans.common import enriched_feed, monthly_rates_table, residential_extract
from homeledger.plans.sqlparts import MONTHLY_RATES_BODY, date_sql, enriched_sql, pct_sql, residential_sql
from homeledger.schema import FEEDS, LAYOUTS, LISTING, MONTH_KEY, RATE_COLUMN, SOLD
from homeledger.plans.pipeline import FeedPipeline
from homeledger.session import new_run_dir
from homeledger.sources.sinks import write_table
from homeledger.sources.tables import read_rates_raw


def monthly_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean weekly 30-year fixed rate per calendar month, rounded half-even to 3 decimals.

    Writes the monthly table, and beside it the weekly rows that lack a usable date or rate, with the reason.
    """
    path = new_run_dir(spark, "monthly_rates")
    raw = read_rates_raw(spark, base_dir)
    write_table(rates.weekly_rate_rejects(raw).coalesce(1), f"{path}/rejected_weeks")
    write_table(rates.monthly_average(raw).coalesce(1), f"{path}/monthly_rates")
    return spark.read.parquet(f"{path}/monthly_rates")


MONTHLY_RATES_SQL = MONTHLY_RATES_BODY


def weekly_rate_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed weekly series behind the monthly means: every kept week's date and rate, repeats included."""
    return rates.load_rate_series(read_rates_raw(spark, base_dir))


WEEKLY_RATE_SERIES_SQL = f"""
SELECT d AS date, CAST(r AS DOUBLE) AS rate_30yr_fixed
FROM (SELECT {date_sql('observation_date')} AS d,
             CASE WHEN regexp_full_match(rate, '([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN TRY_CAST(rate AS DECIMAL(24,8)) END AS r
      FROM rate_weekly_raw)
WHERE d IS NOT NULL AND r IS NOT NULL"""


def weekly_rate_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly rate rows quarantined for lacking a usable date or rate."""
    return rates.weekly_rate_rejects(read_rates_raw(spark, base_dir))


WEEKLY_RATE_REJECTS_SQL = f"""
SELECT observation_date, rate, CASE WHEN d IS NULL AND r IS NULL THEN 'both' WHEN d IS NULL THEN 'date' ELSE 'rate' END AS reason
FROM (SELECT observation_date, rate, {date_sql('observation_date')} AS d,
             CASE WHEN regexp_full_match(rate, '([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN TRY_CAST(rate AS DECIMAL(24,8)) END AS r
      FROM rate_weekly_raw)
WHERE d IS NULL OR r IS NULL"""


PREVIEW_ORDER = (MONTH_KEY, "key_date", "ListingKey", "source_file", "price")


def preview_head(spark: SparkSession, base_dir: str) -> DataFrame:
    """The enriched rows of each feed numbered in a fixed order, so that any first n rows are a repeatable spot check."""
    numbered = []
    for feed in FEEDS:
        rows = enriched_feed(spark, base_dir, feed).select(
            F.col(feed.month_date_column).alias("key_date"), MONTH_KEY, F.col(feed.price_column).alias("price"), RATE_COLUMN, "ListingKey", "source_file"
        )
        numbered.append(number_rows(rows, PREVIEW_ORDER, new_run_dir(spark, f"preview_{feed.name}")).select(F.lit(feed.name).alias("feed"), "*"))
    return numbered[0].unionByName(numbered[1])


PREVIEW_HEAD_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{feed.name}' AS feed,
       row_number() OVER (ORDER BY year_month NULLS FIRST, {feed.month_date_column} NULLS FIRST, ListingKey, source_file, {feed.price_column} NULLS FIRST) AS position,
       {feed.month_date_column} AS key_date, year_month, {feed.price_column} AS price, rate_30yr_fixed, ListingKey, source_file
FROM {enriched_sql(feed.table, feed.month_date_column)}"""
    for feed in FEEDS
)


def latest_monthly_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five latest months of the monthly rate series, ranked from the oldest of them."""
    return rates.latest_rates(monthly_rates_table(spark, base_dir), 5)


LATEST_MONTHLY_RATES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY year_month) AS INTEGER) AS rank, year_month, weeks, rate_30yr_fixed
FROM (SELECT * FROM ({MONTHLY_RATES_BODY}) ORDER BY year_month DESC LIMIT 5)"""


def _enrich(spark: SparkSession, base_dir: str, feed) -> DataFrame:
    pipeline = FeedPipeline(spark, feed, new_run_dir(spark, f"enrich_{feed.name}"))
    return pipeline.enrich(residential_extract(spark, base_dir, feed), read_rates_raw(spark, base_dir))


def enrich_sold_with_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every residential sold row with its CloseDate month and that month's mortgage rate.

    Writes the monthly rates, the enriched table, the join row check and the
    months left without a rate, and returns the written table.
    """
    return _enrich(spark, base_dir, SOLD)


def enrich_listing_with_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every residential listing row with its ListingContractDate month and that month's mortgage rate.

    Writes the monthly rates, the enriched table, the join row check and the
    months left without a rate, and returns the written table.
    """
    return _enrich(spark, base_dir, LISTING)


ENRICH_SOLD_WITH_RATES_SQL = f"SELECT * FROM {enriched_sql('sold_extract', 'CloseDate')}"
ENRICH_LISTING_WITH_RATES_SQL = f"SELECT * FROM {enriched_sql('listing_extract', 'ListingContractDate')}"


def _per_feed(spark: SparkSession, base_dir: str, build) -> DataFrame:
    frames = [build(enriched_feed(spark, base_dir, feed)).select(F.lit(feed.name).alias("feed"), "*") for feed in FEEDS]
    return frames[0].unionByName(frames[1])


def rate_join_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed: enriched rows, rows without a rate, rows without a month, and the no-rate share."""
    return _per_feed(spark, base_dir, rates.join_coverage)


def _feeds_sql(body) -> str:
    return (
        body("sold", enriched_sql("sold_extract", "CloseDate"))
        + "\nUNION ALL\n"
        + body("listing", enriched_sql("listing_extract", "ListingContractDate"))
    )


RATE_JOIN_COVERAGE_SQL = _feeds_sql(
    lambda feed, t: f"""SELECT '{feed}' AS feed, rows, no_rate, no_month, {pct_sql('no_rate', 'rows')} AS no_rate_pct FROM
  (SELECT count(*) AS rows, count(*) FILTER (WHERE rate_30yr_fixed IS NULL) AS no_rate,
          count(*) FILTER (WHERE year_month IS NULL) AS no_month FROM {t})"""
)


def unmatched_rate_months(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed, months (and the null month) of enriched rows that found no rate, with row counts."""
    return _per_feed(spark, base_dir, rates.unmatched_months)


UNMATCHED_RATE_MONTHS_SQL = _feeds_sql(
    lambda feed, t: f"SELECT '{feed}' AS feed, year_month, count(*) AS rows FROM {t} WHERE rate_30yr_fixed IS NULL GROUP BY year_month"
)


def unmatched_rate_rows_sold(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first five enriched sold rows without a rate, by month, date text and keys."""
    return rates.unmatched_rows(enriched_feed(spark, base_dir, SOLD), "CloseDate", 5)


UNMATCHED_RATE_ROWS_SOLD_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY year_month NULLS FIRST, CloseDate NULLS FIRST, ListingKey NULLS FIRST, source_file NULLS FIRST) AS INTEGER) AS rank,
       ListingKey, source_file, CloseDate, year_month, rate_30yr_fixed
FROM (SELECT * FROM {enriched_sql('sold_extract', 'CloseDate')} WHERE rate_30yr_fixed IS NULL
      ORDER BY year_month NULLS FIRST, CloseDate NULLS FIRST, ListingKey NULLS FIRST, source_file NULLS FIRST LIMIT 5)"""


def unmatched_rate_rows_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every enriched listing row without a rate, with its date and month, to see why it has none."""
    enriched = enriched_feed(spark, base_dir, LISTING).where(F.col("rate_30yr_fixed").isNull())
    return enriched.select("ListingKey", "source_file", "ListingContractDate", "year_month", "rate_30yr_fixed")


UNMATCHED_RATE_ROWS_LISTING_SQL = f"""
SELECT ListingKey, source_file, ListingContractDate, year_month, rate_30yr_fixed
FROM {enriched_sql('listing_extract', 'ListingContractDate')} WHERE rate_30yr_fixed IS NULL"""


def join_row_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed: rows and columns before and after the rate join, showing no row was lost or added."""
    frames = []
    monthly = monthly_rates_table(spark, base_dir)
    for feed in FEEDS:
        before = residential_extract(spark, base_dir, feed)
        after = rates.enrich_with_rates(before, monthly, feed.month_date_column)
        frames.append(rates.join_row_check(before, after).select(F.lit(feed.name).alias("feed"), "*"))
    return frames[0].unionByName(frames[1])


def rate_month_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest and latest month key of each enriched feed."""
    return _per_feed(spark, base_dir, rates.month_range)


RATE_MONTH_RANGE_SQL = _feeds_sql(
    lambda feed, t: f"SELECT '{feed}' AS feed, min(year_month) AS first_month, max(year_month) AS last_month FROM {t}"
)

JOIN_ROW_CHECK_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{feed.name}' AS feed, b.n AS rows_before, a.n AS rows_after, {len(LAYOUTS[feed.name])}::BIGINT AS columns_before,
       {len(LAYOUTS[feed.name]) + 2}::BIGINT AS columns_after, b.n = a.n AS rows_equal
FROM (SELECT count(*) AS n FROM {residential_sql(feed.table)}) b,
     (SELECT count(*) AS n FROM {enriched_sql(feed.table, feed.month_date_column)}) a"""
    for feed in FEEDS
)
