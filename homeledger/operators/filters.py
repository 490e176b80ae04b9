"""Row filters and projections."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homeledger.schema import RESIDENTIAL
from homeledger.sources.sinks import write_table

_COMPARISONS = {">": operator.gt, "<": operator.lt, "=": operator.eq, "==": operator.eq}


def filter_category(df: DataFrame, column: str = "PropertyType", value: str = RESIDENTIAL) -> DataFrame:
    """Keep rows whose ``column`` equals ``value`` exactly (case and spaces count; null is dropped)."""
    return df.filter(F.col(column) == F.lit(value))


def residential(df: DataFrame, value: str = RESIDENTIAL) -> DataFrame:
    """Residential rows: ``PropertyType`` exactly ``'Residential'``."""
    return filter_category(df, "PropertyType", value)


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*[F.col(f"`{c}`") for c in columns])


def select_existing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Project the listed columns that exist, in the listed order."""
    present = set(df.columns)
    return df.select(*[F.col(f"`{c}`") for c in columns if c in present])


def rename_by_position(df: DataFrame, names: Sequence[str]) -> DataFrame:
    return df.toDF(*names)


def drop_null_rows(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    return df.dropna(how="any", subset=list(subset))


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Raise ``KeyError`` naming the first required column that is absent."""
    for c in columns:
        if c not in df.columns:
            raise KeyError(c)
    return df


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Union all rows by column name; a column absent from a frame is null there and duplicates stay."""
    if not frames:
        raise ValueError("nothing to union")
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def sort_descending(df: DataFrame, column: str, tie_breakers: Sequence[str] = ()) -> DataFrame:
    """Sort a report by ``column`` descending, missing values last, then by the tie breakers."""
    return df.orderBy(F.desc_nulls_last(column), *[F.asc_nulls_last(c) for c in tie_breakers])


def preview_head(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in the given order (nulls first), as a top-k rather than a full sort."""
    return df.orderBy(*[F.asc_nulls_first(c) for c in order_by]).limit(n)


def number_rows(df: DataFrame, order_by: Sequence[str], path: str) -> DataFrame:
    """Add ``position``, the place of each row in the given order (nulls first), counted from 1 without gaps.

    The rows are sorted by range into many tasks and written to ``path`` with their place in the task. The sizes of all
    tasks before then give the place in the table, so no task sees more than its range.
    """
    order = [F.asc_nulls_first(c) for c in order_by]
    # the id holds the task in its upper bits and the row's number within the task in the lower 33
    write_table(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id()), path)
    task = F.shiftright("_place", 33)
    placed = df.sparkSession.read.parquet(path).withColumn("_task", task)
    sizes = placed.groupBy("_task").agg(F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_task")) - F.col("_rows")
    offsets = F.broadcast(sizes.select("_task", before.alias("_before")))  # a row for each task
    position = F.col("_before") + F.col("_place") - F.shiftleft("_task", 33) + 1
    return placed.join(offsets, "_task").select(position.alias("position"), *[F.col(f"`{c}`") for c in df.columns])


def preview_tail(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """The last ``n`` rows in the given order, returned in ascending order."""
    last = df.orderBy(*[F.desc_nulls_last(c) for c in order_by]).limit(n)
    return last.orderBy(*[F.asc_nulls_first(c) for c in order_by])


def filter_by_comparison(df: DataFrame, left: str, op: str, right: str) -> DataFrame:
    """Keep rows where ``left op right`` holds; a null on either side excludes the row."""
    if op not in _COMPARISONS:
        raise ValueError(f"unsupported comparison {op!r}")
    return df.filter(_COMPARISONS[op](F.col(left), F.col(right)))
