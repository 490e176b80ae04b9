"""Incremental, restartable ingest of monthly files into the residential table.

The target table is partitioned by ``source_file``. New files are written
with dynamic partition overwrite, so each file's rows land as one partition
in one job commit: a file is taken whole or not at all, and offering a file
again replaces its partition with the same rows instead of adding them
twice. A manifest table records finished files so reruns skip them without
reading their rows; it is appended only after the data commit, so a stop
between the two just means the file is rewritten, identically, next time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from homeledger.operators.filters import residential
from homeledger.sources.csv import list_files, scan_files, source_name
from homeledger.sources.sinks import path_exists
from homeledger.sources.tables import apply_layout

MANIFEST_SCHEMA = "source_file string, committed_at timestamp"


def done_files(spark: SparkSession, manifest_dir: str) -> DataFrame:
    """Files already committed, as a one-column table."""
    if not path_exists(spark, manifest_dir):
        return spark.createDataFrame([], MANIFEST_SCHEMA).select("source_file")
    return spark.read.schema(MANIFEST_SCHEMA).parquet(manifest_dir).select("source_file").distinct()


def ingest_new_files(
    spark: SparkSession,
    landed: DataFrame,
    table_dir: str,
    manifest_dir: str,
    keep: Callable[[DataFrame], DataFrame] = residential,
    files_per_commit: int | None = None,
    file_column: str = "source_file",
) -> list[str]:
    """Append the kept rows of every landed file not yet in the manifest; return the files taken.

    Only file names reach the driver, never rows. By default all new files go
    in one job (one scan of the landed data, one commit); ``files_per_commit``
    splits a large backlog into several bounded commits instead.
    """
    offered = landed.select(file_column).distinct()
    done = done_files(spark, manifest_dir).withColumnRenamed("source_file", file_column)
    new = [r[0] for r in offered.join(done, file_column, "left_anti").collect()]
    new.sort()
    step = files_per_commit or max(len(new), 1)
    for start in range(0, len(new), step):
        chunk = new[start : start + step]
        rows = keep(landed.filter(F.col(file_column).isin(chunk)))
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(file_column)
            .parquet(table_dir)
        )
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        spark.createDataFrame([(f, now) for f in chunk], MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(manifest_dir)
    return new


def ingest_new_csv_files(
    spark: SparkSession,
    landing_dir: str,
    layout: Sequence[tuple[str, str]],
    table_dir: str,
    manifest_dir: str,
    pattern: str = "*.csv",
    keep: Callable[[DataFrame], DataFrame] = residential,
) -> list[str]:
    """Take the CSV files of a landing folder that the manifest lacks; return their names.

    The folder is listed and compared with the manifest before any data is
    read, so each run scans only newly landed files. New files are read by
    header, typed by ``layout`` and committed as in ``ingest_new_files``.
    """
    done = {r[0] for r in done_files(spark, manifest_dir).collect()}
    new_paths = [p for p in list_files(spark, landing_dir, pattern) if source_name(p) not in done]
    if not new_paths:
        return []
    landed = apply_layout(scan_files(spark, new_paths), layout)
    return ingest_new_files(spark, landed, table_dir, manifest_dir, keep=keep)


def read_ingested(spark: SparkSession, table_dir: str, schema: StructType, columns: Sequence[str] | None = None) -> DataFrame:
    """The ingested table with the input's column order; empty when nothing was written yet."""
    columns = list(columns or schema.fieldNames())
    if not path_exists(spark, table_dir):
        return spark.createDataFrame([], schema).select(*columns)
    return spark.read.schema(schema).parquet(table_dir).select(*columns)
