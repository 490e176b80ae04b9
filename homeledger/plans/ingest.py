"""Ingest jobs: all monthly files of a feed into one table, and its residential rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.plans.pipeline import FeedPipeline
from homeledger.plans.sqlparts import residential_sql
from homeledger.schema import LAYOUTS, LISTING, SOLD, Feed
from homeledger.session import new_run_dir, resumable_dir
from homeledger.sources.sinks import write_table
from homeledger.sources.tables import read_extract, read_rates_raw


def _ingest(spark: SparkSession, base_dir: str, feed: Feed) -> DataFrame:
    extract = read_extract(spark, base_dir, feed)
    return FeedPipeline(spark, feed, resumable_dir(spark, f"ingest_{feed.name}", extract)).ingest(extract)


def ingest_sold_extracts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Combine every monthly sold file, write the combined and residential tables, return the residential rows."""
    return _ingest(spark, base_dir, SOLD)


def ingest_listing_extracts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Combine every monthly listing file, write the combined and residential tables, return the residential rows."""
    return _ingest(spark, base_dir, LISTING)


INGEST_SOLD_EXTRACTS_SQL = f"SELECT * FROM {residential_sql('sold_extract')}"
INGEST_LISTING_EXTRACTS_SQL = f"SELECT * FROM {residential_sql('listing_extract')}"


def combined_extracts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the combined table of each feed, all property types included, and return both aligned by column name."""
    combined = []
    for feed in (LISTING, SOLD):
        path = new_run_dir(spark, f"combined_{feed.name}")
        write_table(read_extract(spark, base_dir, feed), path)
        combined.append(spark.read.parquet(path).select(F.lit(feed.name).alias("feed"), "*"))
    return combined[0].unionByName(combined[1], allowMissingColumns=True)


_SOLD_COLUMNS = {name for name, _ in LAYOUTS[SOLD.name]}
COMBINED_EXTRACTS_SQL = "SELECT 'listing' AS feed, * FROM listing_extract\nUNION ALL\nSELECT 'sold', {} FROM sold_extract".format(
    ", ".join(name if name in _SOLD_COLUMNS else "NULL" for name, _ in LAYOUTS[LISTING.name])
)


def _profile(spark: SparkSession, base_dir: str, feed: Feed) -> DataFrame:
    extract = read_extract(spark, base_dir, feed)
    return FeedPipeline(spark, feed, resumable_dir(spark, f"profile_{feed.name}", extract)).profile(extract)


def profile_sold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every profiling report of the sold feed, and its residential table without sparse columns, which is returned."""
    return _profile(spark, base_dir, SOLD)


def profile_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every profiling report of the listing feed, and its residential table without sparse columns, which is returned."""
    return _profile(spark, base_dir, LISTING)


def _end_to_end(spark: SparkSession, base_dir: str, feed: Feed) -> DataFrame:
    inputs = read_extract(spark, base_dir, feed), read_rates_raw(spark, base_dir)
    return FeedPipeline(spark, feed, resumable_dir(spark, f"end_to_end_{feed.name}", *inputs)).run(*inputs)


def sold_end_to_end(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw sold extracts and rates to the analysis-ready sold table, stage by stage."""
    return _end_to_end(spark, base_dir, SOLD)


def listing_end_to_end(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw listing extracts and rates to the analysis-ready listing table, stage by stage."""
    return _end_to_end(spark, base_dir, LISTING)
