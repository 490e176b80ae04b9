"""Streaming and incremental jobs over the landed extract tables.

Each run keeps its output, stream progress and manifest in a folder of its own
under the cluster's shared checkpoint folder. Where the session names the run
(``spark.homeledger.run``), a job called again takes up that folder and reads
only what it hasn't read yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from homeledger.functions.flags import FLAG_NAMES

from homeledger.plans.common import monthly_rates_table
from homeledger.plans.quality import FLAG_SUMMARY_LISTING_SQL
from homeledger.plans.sqlparts import enriched_sql, residential_sql
from homeledger.schema import LISTING, MONTH_KEY, RATE_COLUMN, SOLD, Feed
from homeledger.session import resumable_dir
from homeledger.sources.sinks import is_directory, path_exists
from homeledger.sources.tables import read_extract
from homeledger.streaming.incremental import ingest_new_files, read_ingested
from homeledger.streaming.stream import (
    extract_stream,
    flag_counts_long,
    start_flag_counts_stream,
    start_rate_enrichment_stream,
    start_residential_stream,
)


def _schema(spark: SparkSession, base_dir: str, feed: Feed) -> T.StructType:
    return read_extract(spark, base_dir, feed).schema


# Part files of a table folder taken per micro-batch: large enough that per-batch
# overhead stays small, bounded so that replaying a backlog never makes one huge batch.
PART_FILES_PER_TRIGGER = 1000


def _stream(spark: SparkSession, base_dir: str, feed: Feed) -> DataFrame:
    """The landed table of a feed as a stream: its folder of part files, or the single file itself."""
    path = f"{base_dir.rstrip('/')}/{feed.table}.parquet"
    schema = _schema(spark, base_dir, feed)
    if is_directory(spark, path):
        return extract_stream(spark, path, schema, pattern="*.parquet", files_per_trigger=PART_FILES_PER_TRIGGER)
    return extract_stream(spark, base_dir, schema, pattern=f"{feed.table}.parquet")


def stream_listing_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the listing extract, append its residential rows, and return the output table."""
    run = resumable_dir(spark, "stream_listing_ingest")
    start_residential_stream(_stream(spark, base_dir, LISTING), f"{run}/table", f"{run}/checkpoint")
    return spark.read.schema(_schema(spark, base_dir, LISTING)).parquet(f"{run}/table")


def stream_listing_flag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running true counts of the twelve flags over the residential rows of the listing stream."""
    run = resumable_dir(spark, "stream_listing_flag_counts")
    start_flag_counts_stream(_stream(spark, base_dir, LISTING), f"{run}/counts", f"{run}/checkpoint")
    schema = ", ".join(f"{name} bigint" for name in FLAG_NAMES)
    if not path_exists(spark, f"{run}/counts"):
        return flag_counts_long(spark.createDataFrame([tuple(0 for _ in FLAG_NAMES)], schema))
    return flag_counts_long(spark.read.schema(schema).parquet(f"{run}/counts"))


def stream_sold_rate_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enrich the residential rows of the sold stream with the static monthly rate as they arrive."""
    run = resumable_dir(spark, "stream_sold_rate_enrichment")
    start_rate_enrichment_stream(
        _stream(spark, base_dir, SOLD), monthly_rates_table(spark, base_dir), SOLD.month_date_column, f"{run}/table", f"{run}/checkpoint"
    )
    schema = T.StructType(
        _schema(spark, base_dir, SOLD).fields
        + [T.StructField(MONTH_KEY, T.StringType()), T.StructField(RATE_COLUMN, T.DoubleType())]
    )
    return spark.read.schema(schema).parquet(f"{run}/table")


def _incremental(spark: SparkSession, base_dir: str, feed: Feed) -> DataFrame:
    run = resumable_dir(spark, f"incremental_{feed.name}_ingest")
    landed = read_extract(spark, base_dir, feed)
    table, manifest = f"{run}/table", f"{run}/manifest"
    ingest_new_files(spark, landed, table, manifest)
    ingest_new_files(spark, landed, table, manifest)
    return read_ingested(spark, table, landed.schema)


def incremental_sold_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Take newly landed sold files into the residential table; the second pass is a rerun that adds nothing."""
    return _incremental(spark, base_dir, SOLD)


def incremental_listing_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Take newly landed listing files into the residential table; the second pass is a rerun that adds nothing."""
    return _incremental(spark, base_dir, LISTING)


# Check SQL: once every file has passed, each job equals its batch counterpart.
STREAM_LISTING_INGEST_SQL = f"SELECT * FROM {residential_sql('listing_extract')}"
INCREMENTAL_LISTING_INGEST_SQL = STREAM_LISTING_INGEST_SQL
INCREMENTAL_SOLD_INGEST_SQL = f"SELECT * FROM {residential_sql('sold_extract')}"
STREAM_SOLD_RATE_ENRICHMENT_SQL = f"SELECT * FROM {enriched_sql('sold_extract', 'CloseDate')}"
STREAM_LISTING_FLAG_COUNTS_SQL = FLAG_SUMMARY_LISTING_SQL
