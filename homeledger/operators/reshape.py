"""Turning one wide aggregate row into a long report.

Per-column reports are computed as one wide aggregate over the table, so the
job count does not grow with the column count and the data is scanned once.
The single result row is then spread into one row per column with ``inline``
on the executors; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def metric_name(i: int, metric: str) -> str:
    return f"m{i}__{metric}"


def wide_to_long(
    df: DataFrame,
    columns: Sequence[str],
    metrics: dict[str, Callable[[Column], Column]],
    fields: dict[str, Callable[[Callable[[str], Column]], Column]] | None = None,
    label: str = "column",
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """Aggregate ``metrics`` for every column in one pass, then emit one row per column.

    ``metrics`` maps a metric name to a function from the input column to an
    aggregate. ``fields`` maps output names to functions of a getter that
    returns a metric of the current column; by default each metric is output
    as is. ``extra`` holds further whole-table aggregates that every output
    row can read through the getter under their own names.
    """
    aggs = []
    for i, c in enumerate(columns):
        col = F.col(f"`{c}`")
        for name, fn in metrics.items():
            aggs.append(fn(col).alias(metric_name(i, name)))
    for name, expr in (extra or {}).items():
        aggs.append(expr.alias(name))
    wide = df.agg(*aggs)
    if fields is None:
        fields = {name: (lambda name: (lambda get: get(name)))(name) for name in metrics}
    structs = []
    for i, c in enumerate(columns):
        def get(metric: str, i: int = i) -> Column:
            if extra and metric in extra:
                return F.col(metric)
            return F.col(metric_name(i, metric))

        structs.append(
            F.struct(F.lit(c).alias(label), *[fn(get).alias(out) for out, fn in fields.items()])
        )
    return wide.select(F.inline(F.array(*structs)))


def values_long(df: DataFrame, columns: Sequence[str], label: str = "column", value: str = "value") -> DataFrame:
    """One row per input row and column, with the value as double (nulls kept)."""
    typed = df.select(*[F.col(f"`{c}`").cast("double").alias(c) for c in columns])
    return typed.unpivot([], list(columns), label, value)
