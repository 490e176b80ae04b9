"""Inputs shared by the jobs: residential extracts, monthly rates, enriched feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homeledger.operators.filters import residential
from homeledger.operators.rates import enrich_with_rates, monthly_average
from homeledger.schema import Feed
from homeledger.sources.tables import read_extract, read_rates_raw


def residential_extract(spark: SparkSession, base_dir: str, feed: Feed) -> DataFrame:
    """Residential rows of a feed's landed table; the filter is pushed into the Parquet scan."""
    return residential(read_extract(spark, base_dir, feed))


def monthly_rates_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly mortgage-rate series computed from the landed weekly table (one row per month)."""
    return monthly_average(read_rates_raw(spark, base_dir))


def enriched_feed(spark: SparkSession, base_dir: str, feed: Feed) -> DataFrame:
    """Residential rows of a feed with their month key and monthly rate."""
    return enrich_with_rates(residential_extract(spark, base_dir, feed), monthly_rates_table(spark, base_dir), feed.month_date_column)
