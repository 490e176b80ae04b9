"""Numeric distributions of the key fields.

Every per-column report starts from one value-count table: each column's
values are unpivoted and counted per (column, value). That is one scan of the
data and one shuffle of distinct values, combined on every task first, so a
value or column holding a third of all rows costs one partial count per task.
Quantiles, moments, fences, whiskers, histogram bins and kernel sums are then
computed on that table, which is bounded by the value domain rather than by
the row count, and the reports that need per-column constants join it to a
statistics table with exactly one row per column (broadcast).

Branches read the count table unfiltered (every aggregate over it ignores the
null value), so its shuffle is computed once and reused by each branch.

Quantiles are exact and linearly interpolated at position ``p * (n - 1)`` of
the sorted non-null values. Values are first counted by their leading binary
digits; only those that share the digits of a wanted rank are then sorted, so
no task holds all distinct values of a column. The ``approx_*`` variants use
``percentile_approx``, which needs no shuffle of values.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homeledger.functions.numbers import rounded_percent
from homeledger.operators.reshape import values_long, wide_to_long

SUMMARY_LEVELS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
SUMMARY_NAMES = ("p01", "p05", "p25", "p50", "p75", "p95", "p99")


def _num(c: Column) -> Column:
    return c.cast("double")


def value_counts_by_column(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column, value, cnt)``: rows per distinct value of each column, the null value included.

    A table that already holds these counts is taken as it is. Written once, it serves every report of this module.
    """
    if df.columns == ["column", "value", "cnt"]:
        return df.where(F.col("column").isin(*columns))
    return values_long(df, columns).groupBy("column", "value").agg(F.count(F.lit(1)).alias("cnt"))


def _coarse(v: Column) -> Column:
    """``v`` rounded to 11 binary digits, which never changes the order of two values.

    ``c - (c - v)`` does it for any double small enough for the product; the rest, NaN included, stays as it is.
    """
    c = v * F.lit(2.0**42 + 1)
    return F.when(F.abs(v) < F.lit(2.0**960), c - (c - v)).otherwise(v)


def _all_equal(left: DataFrame, right: DataFrame, names: Sequence[str]) -> Column:
    return reduce(operator.and_, [left[f"`{name}`"].eqNullSafe(right[f"`{name}`"]) for name in names])


def percentiles_from_counts(counts: DataFrame, keys: Sequence[str], levels: Sequence[float], value: str = "value", count: str = "cnt") -> DataFrame:
    """Per group: ``rows`` (null values included), ``n`` (non-null) and ``q``, the exact percentiles at ``levels``.

    Ranks are first looked up among rounded values, of which a group has some thousands at most for each power of two
    its values span, then exactly among the values that were rounded to the ones found.
    """
    v, c = F.col(f"`{value}`"), F.col(count)
    whole = Window.partitionBy(*keys)
    so_far = whole.orderBy("_coarse").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = F.when(F.col("_coarse").isNotNull(), F.col("_held")).otherwise(0)
    ranks = [F.lit(float(p)) * (F.col("n") - 1) for p in levels]
    wanted = F.array(*[f(r).cast("long") for r in ranks for f in (F.floor, F.ceil)])
    coarse = (
        counts.withColumn("_coarse", _coarse(v))
        .groupBy(*keys, "_coarse")
        .agg(F.sum(c).alias("_held"))
        .select(*keys, "_coarse", F.sum("_held").over(whole).alias("rows"), F.sum(held).over(whole).alias("n"), F.sum(held).over(so_far).alias("_upto"), held.alias("_held"))
        .withColumn("_before", F.col("_upto") - F.col("_held"))
        .where((F.col("n") == 0) | F.exists(wanted, lambda r: (r >= F.col("_before")) & (r < F.col("_upto"))))
        .drop("_upto", "_held")
    )
    if list(keys) == ["column"]:
        coarse = F.broadcast(coarse)  # two rows at most for each column and level
    fine = counts.withColumn("_coarse", _coarse(v))
    found = fine.join(coarse, _all_equal(fine, coarse, [*keys, "_coarse"])).select(
        *[fine[f"`{k}`"] for k in keys], coarse["_coarse"], "rows", "n", "_before", v.alias("_value"), c.alias("_cnt")
    )
    last = F.col("_before") + F.sum("_cnt").over(Window.partitionBy(*keys, "_coarse").orderBy("_value").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = found.withColumn("_last", last).withColumn("_first", F.col("_last") - F.col("_cnt"))

    def at(rank: Column) -> Column:
        return F.max(F.when((rank >= F.col("_first")) & (rank < F.col("_last")), F.col("_value")))

    sides = [at(f(r)).alias(f"_{i}{side}") for i, r in enumerate(ranks) for side, f in (("a", F.floor), ("b", F.ceil))]
    picked = placed.groupBy(*keys).agg(F.max("rows").alias("rows"), F.max("n").alias("n"), *sides)
    q = [
        F.when(F.col(f"_{i}a") == F.col(f"_{i}b"), F.col(f"_{i}a")).otherwise((F.ceil(r) - r) * F.col(f"_{i}a") + (r - F.floor(r)) * F.col(f"_{i}b"))
        for i, r in enumerate(ranks)
    ]
    return picked.select(*keys, "rows", "n", F.when(F.col("n") > 0, F.array(*q)).alias("q"))


def exact_percentiles(long: DataFrame, keys: Sequence[str], levels: Sequence[float], value: str = "value") -> DataFrame:
    """Exact percentiles of ``value`` per group of ``keys``, computed from value counts.

    Returns the keys, ``rows`` (all rows of the group), ``n`` (non-null
    values) and ``q``, the array of percentiles at ``levels`` (null when
    ``n`` is 0). Groups are those present in ``long``.
    """
    counts = long.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_cnt"))
    return percentiles_from_counts(counts, keys, levels, value, "_cnt")


def column_percentiles(df: DataFrame, columns: Sequence[str], levels: Sequence[float]) -> DataFrame:
    """``exact_percentiles`` of every listed column, one row per column."""
    return percentiles_from_counts(value_counts_by_column(df, columns), ["column"], levels)


def column_moments(counts: DataFrame) -> DataFrame:
    """Per column of a value-count table: rows, n, min, max, mean and sample standard deviation.

    The deviation is taken around the mean in a second pass over the count
    table (not the data), which keeps it accurate for large prices.
    """
    v, c = F.col("value"), F.col("cnt")
    first = counts.groupBy("column").agg(
        F.sum(c).alias("rows"),
        F.coalesce(F.sum(F.when(v.isNotNull(), c)), F.lit(0)).alias("n"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.sum(v * c).alias("_sum"),
    )
    first = first.withColumn("mean", F.when(F.col("n") > 0, F.col("_sum") / F.col("n"))).drop("_sum")
    spread = (
        counts.join(F.broadcast(first.select("column", F.col("mean").alias("_m"))), "column")
        .groupBy("column")
        .agg(F.sum(c * (v - F.col("_m")) * (v - F.col("_m"))).alias("_ss"))
    )
    out = first.join(spread, "column", "left")
    std = F.when(F.col("n") > 1, F.sqrt(F.col("_ss") / (F.col("n") - 1)))
    return out.select("column", "rows", "n", "min", "max", "mean", std.alias("std"))


def _with_all_columns(spark_df: DataFrame, columns: Sequence[str], per_column: DataFrame) -> DataFrame:
    names = spark_df.sparkSession.createDataFrame([(i, c) for i, c in enumerate(columns)], "_pos int, column string")
    return F.broadcast(names).join(per_column, "column", "left").orderBy("_pos").drop("_pos")


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample standard deviation, min, quartiles and max per column."""
    counts = value_counts_by_column(df, columns)
    quartiles = percentiles_from_counts(counts, ["column"], [0.25, 0.5, 0.75]).select("column", "q")
    out = column_moments(counts).join(quartiles, "column", "left")
    return _with_all_columns(df, columns, out).select(
        "column",
        F.coalesce("n", F.lit(0)).alias("n"),
        "mean",
        "std",
        "min",
        F.col("q")[0].alias("q25"),
        F.col("q")[1].alias("q50"),
        F.col("q")[2].alias("q75"),
        "max",
    )


def percentile_summary(
    df: DataFrame, columns: Sequence[str], levels: Sequence[float] = SUMMARY_LEVELS, names: Sequence[str] = SUMMARY_NAMES
) -> DataFrame:
    """Min, the given percentiles and max per column, exact (min and max are the 0th and 100th percentiles)."""
    q = column_percentiles(df, columns, [0.0, *levels, 1.0]).select("column", "q")
    picks = [F.col("q")[0].alias("min")] + [F.col("q")[i + 1].alias(name) for i, name in enumerate(names)]
    return _with_all_columns(df, columns, q).select("column", *picks, F.col("q")[len(levels) + 1].alias("max"))


def approx_percentile_summary(
    df: DataFrame,
    columns: Sequence[str],
    levels: Sequence[float] = SUMMARY_LEVELS,
    names: Sequence[str] = SUMMARY_NAMES,
    accuracy: int = 10000,
) -> DataFrame:
    """As ``percentile_summary`` with fixed memory: min and max exact, the rest
    within ``1/accuracy`` of the exact rank. One scan, no shuffle of values."""
    fields = {"min": lambda get: get("min")}
    for i, name in enumerate(names):
        fields[name] = (lambda i: lambda get: get("q")[i])(i)
    fields["max"] = lambda get: get("max")
    return wide_to_long(
        df,
        columns,
        {
            "min": lambda c: F.min(_num(c)),
            "max": lambda c: F.max(_num(c)),
            "q": lambda c: F.percentile_approx(_num(c), list(levels), accuracy),
        },
        fields=fields,
    )


def mean_and_median(df: DataFrame, column: str) -> DataFrame:
    """Count, mean and exact median of one column, nulls skipped."""
    counts = value_counts_by_column(df, [column])
    median = percentiles_from_counts(counts, ["column"], [0.5]).select("column", F.col("q")[0].alias("median"))
    out = column_moments(counts).join(median, "column", "left")
    return _with_all_columns(df, [column], out).select(F.coalesce("n", F.lit(0)).alias("n"), "mean", "median")


def _bounds_from_counts(counts: DataFrame, k: float) -> DataFrame:
    q = percentiles_from_counts(counts, ["column"], [0.25, 0.5, 0.75])
    stats = q.select("column", "rows", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    return stats.select(
        "column",
        "rows",
        "n",
        "q1",
        "median",
        "q3",
        iqr.alias("iqr"),
        (F.col("q1") - F.lit(k) * iqr).alias("lower_fence"),
        (F.col("q3") + F.lit(k) * iqr).alias("upper_fence"),
    )


def iqr_bounds(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> DataFrame:
    """Per column: rows (nulls included), n, q1, median, q3, iqr and the fences at ``k * iqr``."""
    return _bounds_from_counts(value_counts_by_column(df, columns), k)


def _fence_pass(counts: DataFrame, bounds: DataFrame) -> DataFrame:
    """Outlier count and whiskers per column: the value counts joined to that column's fences."""
    lo, hi, v, c = F.col("lower_fence"), F.col("upper_fence"), F.col("value"), F.col("cnt")
    joined = counts.join(F.broadcast(bounds.select("column", "lower_fence", "upper_fence")), "column")
    return joined.groupBy("column").agg(
        F.coalesce(F.sum(F.when((v < lo) | (v > hi), c)), F.lit(0)).alias("outlier_count"),
        F.min(F.when(v >= lo, v)).alias("lower_whisker"),
        F.max(F.when(v <= hi, v)).alias("upper_whisker"),
    )


def _fenced(df: DataFrame, columns: Sequence[str], k: float) -> DataFrame:
    counts = value_counts_by_column(df, columns)
    bounds = _bounds_from_counts(counts, k)
    out = bounds.join(_fence_pass(counts, bounds), "column", "left")
    out = out.withColumn("outlier_count", F.coalesce("outlier_count", F.lit(0)).cast("long"))
    return _with_all_columns(df, columns, out)


def outlier_rates(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> DataFrame:
    """Fences and the share of all rows (nulls included) strictly outside them, to 2 decimals."""
    out = _fenced(df, columns, k)
    return out.select(
        "column",
        "q1",
        "q3",
        "iqr",
        "lower_fence",
        "upper_fence",
        F.coalesce("outlier_count", F.lit(0)).cast("long").alias("outlier_count"),
        rounded_percent("outlier_count", "rows", 2).alias("outlier_pct"),
    )


def boxplot_stats(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers (furthest values within the fences) and outlier count per column."""
    out = _fenced(df, columns, k)
    return out.select(
        "column",
        "q1",
        "median",
        "q3",
        "lower_whisker",
        "upper_whisker",
        F.coalesce("outlier_count", F.lit(0)).cast("long").alias("outlier_count"),
    )


def outlier_rows(df: DataFrame, column: str, k: float = 1.5) -> DataFrame:
    """Rows whose value lies strictly outside the column's fences; nulls and fence values excluded.

    The fences are a scalar subquery that Catalyst plans once beside the scan.
    """
    c = _num(F.col(column))
    bounds = iqr_bounds(df, [column], k)
    fences = bounds.select(F.struct(F.col("lower_fence").alias("lo"), F.col("upper_fence").alias("hi"))).scalar()
    return df.filter((c < fences["lo"]) | (c > fences["hi"]))


def suspicious_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Negative count, zero count (either sign of zero), min and max per column; one scan, no shuffle."""
    if df.columns == ["column", "value", "cnt"]:
        v = F.col("value")
        found = df.groupBy("column").agg(
            F.sum(F.when(v < 0, F.col("cnt")).otherwise(0)).alias("negative_count"),
            F.sum(F.when(v == 0, F.col("cnt")).otherwise(0)).alias("zero_count"),
            F.min(v).alias("min"),
            F.max(v).alias("max"),
        )
        zero = F.lit(0).cast("long")
        return _with_all_columns(df, columns, found).select(
            "column", F.coalesce("negative_count", zero).alias("negative_count"), F.coalesce("zero_count", zero).alias("zero_count"), "min", "max"
        )
    return wide_to_long(
        df,
        columns,
        {
            "negative_count": lambda c: F.count_if(_num(c) < 0),
            "zero_count": lambda c: F.count_if(_num(c) == 0),
            "min": lambda c: F.min(_num(c)),
            "max": lambda c: F.max(_num(c)),
        },
    )


def _histogram_stats(counts: DataFrame) -> DataFrame:
    quartiles = percentiles_from_counts(counts, ["column"], [0.25, 0.75]).select(
        "column", (F.col("q")[1] - F.col("q")[0]).alias("iqr")
    )
    first = counts.groupBy("column").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("cnt"))), F.lit(0)).alias("n"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.sum(F.col("value") * F.col("cnt")).alias("_sum"),
    )
    stats = first.filter(F.col("n") > 0).withColumn("mean", F.col("_sum") / F.col("n")).drop("_sum").join(quartiles, "column")
    n = F.col("n").cast("double")
    r = F.col("max") - F.col("min")
    width = F.least(
        F.greatest(F.lit(2.0) * F.col("iqr") / F.cbrt(n), r / (F.lit(2.0) * F.sqrt(n))),
        r / (F.log(n) / F.log(F.lit(2.0)) + F.lit(1.0)),
    )
    bins = F.when(r == 0, F.lit(1)).otherwise(F.ceil(r / width)).cast("int")
    return (
        stats.withColumn("bins", bins)
        .withColumn("origin", F.when(r == 0, F.col("min") - F.lit(0.5)).otherwise(F.col("min")))
        .withColumn("step", F.when(r == 0, F.lit(1.0)).otherwise(r / F.col("bins")))
    )


def histogram(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Equal-width histogram per column with the automatic bin rule.

    Width ``w = min(max(2*iqr/n^(1/3), r/(2*sqrt(n))), r/(log2(n) + 1))`` and
    ``k = ceil(r/w)`` bins over ``[min, max]``; bin ``b`` spans
    ``[min + (b-1)*r/k, min + b*r/k)`` and the last bin holds the maximum. A
    constant column gets one bin ``[v - 0.5, v + 0.5]``. Empty bins are kept.
    Distinct values, not rows, are assigned to bins, and at most
    ``2*sqrt(n) + 1`` bins per column exist.
    """
    counts = value_counts_by_column(df, columns)
    stats = _histogram_stats(counts)
    small = F.broadcast(stats.select("column", "bins", "origin", "step"))
    v = F.col("value")
    raw = (F.floor((v - F.col("origin")) / F.col("step")) + 1).cast("int")
    clamped = F.least(F.greatest(raw, F.lit(1)), F.col("bins"))

    def start(b: Column) -> Column:
        return F.col("origin") + (b - 1).cast("double") * F.col("step")

    # greatest() and least() skip nulls, so the null value is kept out explicitly
    fixed = F.when(v.isNull(), F.lit(None)).otherwise(
        F.when(v < start(F.col("b0")), F.col("b0") - 1)
        .when((F.col("b0") < F.col("bins")) & (v >= start(F.col("b0") + 1)), F.col("b0") + 1)
        .otherwise(F.col("b0"))
    )
    per_bin = (
        counts.join(small, "column")
        .withColumn("b0", clamped)
        .withColumn("bin", fixed)
        .groupBy("column", "bin")
        .agg(F.sum("cnt").alias("count"))
    )
    all_bins = stats.select("column", "n", "mean", "origin", "step", F.explode(F.sequence(F.lit(1), F.col("bins"))).alias("bin"))
    out = all_bins.join(per_bin, ["column", "bin"], "left").withColumn("count", F.coalesce("count", F.lit(0)).cast("long"))
    return out.select(
        "column",
        "bin",
        start(F.col("bin")).alias("bin_start"),
        (F.col("origin") + F.col("bin").cast("double") * F.col("step")).alias("bin_end"),
        "count",
        (F.col("count") / (F.col("n") * F.col("step"))).alias("density"),
        "mean",
    )


# Beyond 40 bandwidths a Gaussian kernel term is exp(-800), which is 0.0 in
# double precision, so skipping those grid points leaves every sum unchanged.
KERNEL_CUTOFF = 40.0


def kde_curve(df: DataFrame, columns: Sequence[str], points: int = 200) -> DataFrame:
    """Gaussian kernel density on ``points`` even grid points from min to max per column.

    Bandwidth ``h = s * n^(-1/5)`` (Scott). Each distinct value is spread only
    to the grid points within ``KERNEL_CUTOFF`` bandwidths, weighted by its
    count: a bounded band rather than a product with the whole grid. Columns
    with ``n < 2`` or zero spread give no rows.
    """
    counts = value_counts_by_column(df, columns)
    stats = column_moments(counts).filter((F.col("n") >= 2) & (F.col("std") > 0))
    stats = stats.withColumn("h", F.col("std") * F.pow(F.col("n").cast("double"), F.lit(-0.2))).withColumn(
        "step", (F.col("max") - F.col("min")) / F.lit(points - 1)
    )
    small = F.broadcast(stats.select("column", "min", "step", "h"))
    v = F.col("value")
    reach = F.lit(KERNEL_CUTOFF) * F.col("h")
    # greatest() and least() skip nulls, so the null value gets an empty band explicitly
    lo = F.when(v.isNotNull(), F.greatest(F.ceil((v - reach - F.col("min")) / F.col("step")) + 1, F.lit(1))).cast("int")
    hi = F.when(v.isNotNull(), F.least(F.floor((v + reach - F.col("min")) / F.col("step")) + 1, F.lit(points))).cast("int")
    x = F.col("min") + (F.col("point") - 1).cast("double") * F.col("step")
    sums = (
        counts.join(small, "column")
        .withColumn("lo", lo)
        .withColumn("hi", hi)
        .filter(F.col("lo") <= F.col("hi"))
        .withColumn("point", F.explode(F.sequence("lo", "hi")))
        .withColumn("z", (x - v) / F.col("h"))
        .groupBy("column", "point")
        .agg(F.sum(F.col("cnt") * F.exp(F.lit(-0.5) * F.col("z") * F.col("z"))).alias("kernel_sum"))
    )
    grid = stats.select("column", "n", "min", "step", "h", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
    out = grid.join(sums, ["column", "point"], "left")
    norm = F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi))
    return out.select(
        "column",
        "point",
        x.alias("x"),
        (F.coalesce("kernel_sum", F.lit(0.0)) / norm).alias("density"),
    )
