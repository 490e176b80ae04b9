"""Structured Streaming over landed monthly extract files.

New files in a landing folder are read as a stream (``maxFilesPerTrigger``
files per micro-batch). Progress lives in the checkpoint folder: a restart
resumes after the last committed batch, and the file sink's own log makes
the appended output exactly-once, so no row is lost or written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from homeledger.functions.flags import FLAG_GROUPS, FLAG_NAMES, quality_flag_columns
from homeledger.operators.filters import residential
from homeledger.operators.rates import enrich_with_rates


def extract_stream(
    spark: SparkSession, source_dir: str, schema: StructType, pattern: str = "*.parquet", files_per_trigger: int = 1
) -> DataFrame:
    """Files matching ``pattern`` in ``source_dir`` as a stream with a fixed schema.

    One file per micro-batch suits a landing folder of monthly files; a folder
    of part files takes many per batch.
    """
    return (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", pattern)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source_dir)
    )


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
    return query


def start_residential_stream(stream: DataFrame, out_dir: str, checkpoint_dir: str, wait: bool = True) -> StreamingQuery:
    """Append the residential rows of every micro-batch to a Parquet table."""
    query = (
        residential(stream)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start(out_dir)
    )
    return _run(query, wait)


def start_rate_enrichment_stream(
    stream: DataFrame, monthly_rates: DataFrame, date_column: str, out_dir: str, checkpoint_dir: str, wait: bool = True
) -> StreamingQuery:
    """Append residential rows enriched with the (static, broadcast) monthly rate as they arrive."""
    enriched = enrich_with_rates(residential(stream), monthly_rates, date_column)
    query = (
        enriched.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start(out_dir)
    )
    return _run(query, wait)


def flag_counts_stream(stream: DataFrame) -> DataFrame:
    """Running true counts of the twelve flags over the residential rows of a stream (one state row)."""
    flags = quality_flag_columns(dates_typed=False, available=stream.columns)
    return residential(stream).agg(*[F.count_if(flags[name]).alias(name) for name in FLAG_NAMES])


def start_flag_counts_stream(stream: DataFrame, out_dir: str, checkpoint_dir: str, wait: bool = True) -> StreamingQuery:
    """Keep the running flag counts in the checkpointed state and overwrite ``out_dir`` with them each batch.

    The state store carries the counts across restarts; each batch's output
    replaces the previous one, so replaying a batch after a failure is harmless.
    """

    def publish(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(out_dir)

    query = (
        flag_counts_stream(stream)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    return _run(query, wait)


def flag_counts_long(counts: DataFrame) -> DataFrame:
    """The one-row flag counts as one row per flag with its group."""
    structs = [F.struct(F.lit(g).alias("flag_group"), F.lit(n).alias("flag"), F.col(n).alias("true_count")) for g, n in FLAG_GROUPS]
    return counts.select(F.inline(F.array(*structs)))
