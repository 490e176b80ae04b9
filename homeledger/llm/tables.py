"""Helpers that the corpus operators share: stored intermediate tables, small lookup tables, carried columns."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.session import new_run_dir


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` to the shared work folder, with the writer's ``options``, and read it back.

    Later steps start from the table, so a lost executor costs no recomputation of the steps before it.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def few_rows_at_once(df: DataFrame, rows: int = 1000) -> DataFrame:
    """Have the session hand Python functions ``rows`` rows at a time: with whole texts, Spark's 10,000 fill a worker."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
    return df


def lookup(spark: SparkSession, rows: Iterable[dict], schema: str) -> DataFrame:
    """A small table of rows made on the driver, as a plain expression without Python or RDD code."""
    text = json.dumps(list(rows))
    return spark.range(1).select(F.inline(F.from_json(F.lit(text), f"array<struct<{schema}>>")))


def carried(df: DataFrame, *replaced: str) -> DataFrame:
    """``df`` without the columns that an operator is about to add, so its results win over clashing names."""
    taken = {name.lower() for name in replaced}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])
