"""Data-quality flags, column decisions and the cleaning step.

Cleaning marks rows and removes none. Column decisions (sparse non-core
columns, repeated-header copies equal to their original) are data-dependent,
so one aggregate measures every column and copy pair at once; only that one
schema-sized row reaches the driver before the cleaned plan is built.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeledger.functions.dates import parse_date
from homeledger.functions.flags import FLAG_GROUPS, FLAG_NAMES, geo_checks, quality_flag_columns
from homeledger.functions.numbers import coerce_numeric, percent
from homeledger.schema import COPY_SUFFIX, DATE_COLUMNS, NUMERIC_COLUMNS, SPARSE_THRESHOLD_PCT, Feed


def add_quality_flags(df: DataFrame, dates_typed: bool = False, geo_variant: str = "regional") -> DataFrame:
    """Append the never-null boolean flags (twelve, or thirteen with ``geo_variant="strict"``)."""
    return df.withColumns(quality_flag_columns(dates_typed, df.columns, geo_variant))


def quality_flags(df: DataFrame, keys: Sequence[str] = ("source_file", "ListingKey")) -> DataFrame:
    """The twelve flags of every row with its identifying columns."""
    flags = quality_flag_columns(dates_typed=False, available=df.columns)
    return df.select(*keys, *[flags[name].alias(name) for name in FLAG_NAMES])


def flag_summary(flagged: DataFrame) -> DataFrame:
    """True count of each flag in one aggregate, one row per flag with its group."""
    wide = flagged.agg(*[F.count_if(F.col(name)).alias(name) for name in FLAG_NAMES])
    structs = [F.struct(F.lit(g).alias("flag_group"), F.lit(n).alias("flag"), F.col(n).alias("true_count")) for g, n in FLAG_GROUPS]
    return wide.select(F.inline(F.array(*structs)))


def geo_check_counts(df: DataFrame) -> DataFrame:
    """Rows failing each coordinate check, including the tight box and the on-Earth check."""
    checks = geo_checks()
    wide = df.agg(*[F.count_if(expr).alias(name) for name, expr in checks.items()])
    structs = [F.struct(F.lit(name).alias("check"), F.col(name).alias("rows_failing")) for name in checks]
    return wide.select(F.inline(F.array(*structs)))


def unparseable_dates(df: DataFrame, columns: Sequence[str] = DATE_COLUMNS) -> DataFrame:
    """Per date column: nulls, present text that is no date, and valid dates."""
    aggs = []
    for i, c in enumerate(columns):
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"null{i}"),
            F.count_if(F.col(c).isNotNull() & parse_date(c).isNull()).alias(f"bad{i}"),
            F.count_if(parse_date(c).isNotNull()).alias(f"ok{i}"),
        ]
    wide = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"null{i}").alias("null_values"),
            F.col(f"bad{i}").alias("bad_values"),
            F.col(f"ok{i}").alias("valid_values"),
        )
        for i, c in enumerate(columns)
    ]
    return wide.select(F.inline(F.array(*structs)))


def present_pairs(df: DataFrame, originals: Sequence[str], suffix: str = COPY_SUFFIX) -> list[tuple[str, str]]:
    cols = set(df.columns)
    return [(x, x + suffix) for x in originals if x in cols and x + suffix in cols]


def _pair_values(df: DataFrame, original: str, copy: str, typed_dates: bool) -> tuple[Column, Column]:
    a, b = F.col(f"`{original}`"), F.col(f"`{copy}`")
    if typed_dates and original in DATE_COLUMNS:
        a = a if dict(df.dtypes)[original] != "string" else parse_date(a)
        b = b if dict(df.dtypes)[copy] != "string" else parse_date(b)
    return a, b


def duplicate_column_report(
    df: DataFrame, originals: Sequence[str], suffix: str = COPY_SUFFIX, typed_dates: bool = False
) -> DataFrame:
    """Per present pair ``X``/``X_1``: rows where they differ (null equals null) and whether none do."""
    pairs = present_pairs(df, originals, suffix)
    aggs = []
    for i, (x, y) in enumerate(pairs):
        a, b = _pair_values(df, x, y, typed_dates)
        aggs.append(F.count_if(~a.eqNullSafe(b)).alias(f"d{i}"))
    if not pairs:
        return df.sparkSession.createDataFrame([], "original string, copy string, differing_rows bigint, identical boolean")
    wide = df.agg(*aggs)
    structs = [
        F.struct(F.lit(x).alias("original"), F.lit(y).alias("copy"), F.col(f"d{i}").alias("differing_rows"), (F.col(f"d{i}") == 0).alias("identical"))
        for i, (x, y) in enumerate(pairs)
    ]
    return wide.select(F.inline(F.array(*structs)))


def sparse_decisions(df: DataFrame, core: Sequence[str], threshold_pct: float = SPARSE_THRESHOLD_PCT) -> DataFrame:
    """Per column: null share, whether it is core, and whether the plain and core-sparing drops remove it."""
    core_set = list(core)
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("nulls")) for i, c in enumerate(df.columns)]
    long = wide.select("_rows", F.inline(F.array(*structs)))
    null_pct = percent("nulls", "_rows")
    is_core = F.col("column").isin(core_set)
    plain = F.coalesce(null_pct > F.lit(threshold_pct), F.lit(False))
    return long.select(
        "column",
        null_pct.alias("null_pct"),
        is_core.alias("is_core"),
        plain.alias("dropped_plain"),
        (plain & ~is_core).alias("dropped_sparing"),
    )


@dataclass
class CleaningPlan:
    """What cleaning will drop, decided from one measuring aggregate."""

    rows: int
    columns_before: int
    sparse: list[str] = field(default_factory=list)
    duplicates: list[str] = field(default_factory=list)
    pair_report: list[tuple[str, str, int]] = field(default_factory=list)
    null_pct: dict[str, float | None] = field(default_factory=dict)

    @property
    def dropped(self) -> list[str]:
        return self.sparse + self.duplicates

    @property
    def columns_after(self) -> int:
        return self.columns_before - len(self.dropped) + len(FLAG_NAMES)


def plan_cleaning(
    df: DataFrame,
    core: Sequence[str],
    originals: Sequence[str] = (),
    threshold_pct: float = SPARSE_THRESHOLD_PCT,
    suffix: str = COPY_SUFFIX,
) -> CleaningPlan:
    """Measure null shares and copy-pair differences in one aggregate and decide the drops.

    Sparse first: a non-core column strictly above the threshold goes. Then a
    surviving ``X_1`` copy goes when it equals its surviving ``X`` on every
    row, null equal to null, dates compared after typing both.
    """
    pairs = present_pairs(df, originals, suffix)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)]
    for j, (x, y) in enumerate(pairs):
        a, b = _pair_values(df, x, y, typed_dates=True)
        aggs.append(F.count_if(~a.eqNullSafe(b)).alias(f"d{j}"))
    row = df.agg(*aggs).first()
    rows = row["_rows"]
    core_set = set(core)
    null_pct = {c: (100 * row[f"n{i}"] / rows if rows else None) for i, c in enumerate(df.columns)}
    sparse = [c for c in df.columns if c not in core_set and null_pct[c] is not None and null_pct[c] > threshold_pct]
    kept = set(df.columns) - set(sparse)
    report = [(x, y, row[f"d{j}"]) for j, (x, y) in enumerate(pairs)]
    duplicates = [y for x, y, d in report if d == 0 and x in kept and y in kept]
    return CleaningPlan(rows, len(df.columns), sparse, duplicates, report, null_pct)


def drop_sparse_columns(df: DataFrame, threshold_pct: float = SPARSE_THRESHOLD_PCT) -> DataFrame:
    """Drop every column strictly more than ``threshold_pct`` percent null (one measuring job)."""
    return df.drop(*plan_cleaning(df, core=(), threshold_pct=threshold_pct).sparse)


def drop_sparse_noncore(df: DataFrame, core: Sequence[str], threshold_pct: float = SPARSE_THRESHOLD_PCT) -> DataFrame:
    """As ``drop_sparse_columns``, but never drop a ``core`` column."""
    return df.drop(*plan_cleaning(df, core=core, threshold_pct=threshold_pct).sparse)


def drop_duplicate_columns(df: DataFrame, originals: Sequence[str], suffix: str = COPY_SUFFIX) -> DataFrame:
    """Drop each ``X_1`` copy equal to ``X`` on every row (null equals null, dates compared typed)."""
    plan = plan_cleaning(df, core=df.columns, originals=originals, suffix=suffix)
    return df.drop(*plan.duplicates)


def apply_cleaning(df: DataFrame, plan: CleaningPlan) -> DataFrame:
    """Drop the planned columns, type the dates and any numbers that are still text, append the flags."""
    kept = df.drop(*plan.dropped)
    text = {c for c, t in kept.dtypes if t == "string"}
    typed = kept.withColumns({c: parse_date(c) for c in DATE_COLUMNS if c in text})
    typed = coerce_numeric(typed, [c for c in NUMERIC_COLUMNS if c in text])
    return add_quality_flags(typed, dates_typed=True)


def clean(df: DataFrame, feed: Feed, threshold_pct: float = SPARSE_THRESHOLD_PCT) -> tuple[DataFrame, CleaningPlan]:
    """The analysis-ready table of a feed and the plan that made it."""
    plan = plan_cleaning(df, feed.core_columns, feed.copy_pairs, threshold_pct)
    return apply_cleaning(df, plan), plan


def cleaning_audit_rows(feed_name: str, plan: CleaningPlan, rows_after: int | None = None) -> list[tuple]:
    """Audit rows for one feed: one per dropped column, or one with a null column when none was dropped."""
    rows_after = plan.rows if rows_after is None else rows_after
    base = (plan.rows, rows_after, plan.columns_before, plan.columns_after)
    out = [(feed_name, c, "sparse", *base) for c in plan.sparse]
    out += [(feed_name, c, "duplicate", *base) for c in plan.duplicates]
    return out or [(feed_name, None, None, *base)]


def copy_pair_rows(plan: CleaningPlan) -> list[tuple]:
    """Each repeated-header copy with its original, the rows in which they differ, and whether they are equal."""
    return [(copy, original, differing, differing == 0) for original, copy, differing in plan.pair_report]


COPY_PAIR_SCHEMA = "column string, original string, differing_rows bigint, equal boolean"

CLEANING_AUDIT_SCHEMA = (
    "feed string, column string, reason string, rows_before bigint, rows_after bigint, columns_before bigint, columns_after bigint"
)


def any_flag(names: Sequence[str] = FLAG_NAMES) -> Column:
    return reduce(lambda a, b: a | b, [F.col(n) for n in names])


def county_scorecard(flagged: DataFrame, key: str = "CountyOrParish") -> DataFrame:
    """Per county (null as its own group): rows, rows with any flag, and their share."""
    return (
        flagged.groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(any_flag()).alias("flagged_rows"))
        .select(key, "rows", "flagged_rows", percent("flagged_rows", "rows").alias("flagged_pct"))
    )


def late_rows(df: DataFrame, date_column: str, file_column: str = "source_file") -> DataFrame:
    """Per monthly file: rows, rows dated before or after the file's month, and rows with no date.

    The file month is the ``yyyy_MM`` in the file name.
    """
    found = F.regexp_extract(F.col(file_column), r"([0-9]{4})_([0-9]{2})", 0)
    file_month = F.when(found != "", F.regexp_replace(found, "_", "-"))
    row_month = F.date_format(parse_date(date_column), "yyyy-MM")
    return (
        df.select(file_column, file_month.alias("_fm"), row_month.alias("_rm"))
        .groupBy(file_column)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("_rm") < F.col("_fm")).alias("earlier"),
            F.count_if(F.col("_rm") > F.col("_fm")).alias("later"),
            F.count_if(F.col("_rm").isNull()).alias("no_date"),
        )
    )
