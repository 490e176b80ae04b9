"""Landed tables: one Parquet table per extract and one for the rate series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.functions.numbers import parse_number, parse_whole
from homeledger.schema import LAYOUTS, RATES_TABLE, Feed


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_extract(spark: SparkSession, base_dir: str, feed: Feed) -> DataFrame:
    """All monthly files of a feed as one table, with ``source_file`` per row.

    Part files align by column name; a column that only some of them have is null in the rows of the others.
    """
    return spark.read.option("mergeSchema", "true").parquet(f"{base_dir.rstrip('/')}/{feed.table}.parquet")


def read_rates_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """The weekly rate series as landed: two text columns."""
    return read_table(spark, base_dir, RATES_TABLE)


def apply_layout(df: DataFrame, layout: Sequence[tuple[str, str]]) -> DataFrame:
    """Type a text table (as read from CSV) by a declared layout.

    Known columns come first in layout order: numbers are shape-checked and
    cast (``3.0`` is a valid whole number; ``1,000``, ``NaN`` and ``1d`` become
    null), and a known column absent from every file is added as null.
    Columns the layout does not name pass through unchanged after them.
    """
    present = set(df.columns)
    known = []
    for name, dtype in layout:
        if name not in present:
            known.append(F.lit(None).cast(dtype).alias(name))
            continue
        col = F.col(f"`{name}`")
        if dict(df.dtypes)[name] != "string" or dtype == "string":
            known.append(col.cast(dtype).alias(name))
        elif dtype in ("bigint", "int"):
            known.append(parse_whole(col, dtype).alias(name))
        else:
            known.append(parse_number(col).cast(dtype).alias(name))
    names = {name for name, _ in layout}
    return df.select(*known, *[F.col(f"`{c}`") for c in df.columns if c not in names])


def feed_layout(feed: Feed) -> tuple[tuple[str, str], ...]:
    return LAYOUTS[feed.name]
