"""Weekly mortgage rates, their monthly means, and the rate join.

The rate series has one row per month, and a ``yyyy-MM`` key has at most
12 * 10,000 values, so the monthly table has a fixed upper bound whatever
the size of the extracts. That bound is what makes broadcasting it to the
fact-table scan safe: the extracts are never shuffled for the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homeledger.functions.dates import month_key, parse_date
from homeledger.functions.numbers import is_plain_decimal, percent
from homeledger.schema import MONTH_KEY, RATE_COLUMN

# Rates with up to twelve digits before the point and twelve after it are averaged as exact decimals. Their sum has ten
# more digits, so no number of weeks makes it overflow.
RATE_DECIMAL = "decimal(24,12)"


def typed_weekly(raw: DataFrame, date_column: str = "observation_date", rate_column: str = "rate") -> DataFrame:
    """The raw series with its parsed date (``_date``), its rate (``_rate``) and that as an exact decimal (``_exact``).

    A damaged row may hold a rate of any number of digits. One too long for the exact decimal still has its ``_rate``.
    """
    usable = is_plain_decimal(rate_column)
    return raw.select(
        F.col(date_column).alias("observation_date"),
        F.col(rate_column).alias("rate"),
        parse_date(date_column).alias("_date"),
        F.when(usable, F.col(rate_column).try_cast("double")).alias("_rate"),
        F.when(usable, F.col(rate_column).try_cast(RATE_DECIMAL)).alias("_exact"),
    )


def weekly_rate_rejects(raw: DataFrame, date_column: str = "observation_date", rate_column: str = "rate") -> DataFrame:
    """Rows lacking a usable date or rate, with the raw text and the reason."""
    t = typed_weekly(raw, date_column, rate_column)
    no_date, no_rate = F.col("_date").isNull(), F.col("_rate").isNull()
    reason = F.when(no_date & no_rate, "both").when(no_date, "date").otherwise("rate")
    return t.filter(no_date | no_rate).select("observation_date", "rate", reason.alias("reason"))


def load_rate_series(raw: DataFrame, names: Sequence[str] = ("date", RATE_COLUMN)) -> DataFrame:
    """Name the two columns by position, type them and drop rows lacking either value."""
    named = raw.toDF(*names)
    t = typed_weekly(named, names[0], names[1])
    return t.filter(F.col("_date").isNotNull() & F.col("_rate").isNotNull()).select(
        F.col("_date").alias(names[0]), F.col("_rate").alias(names[1])
    )


def monthly_average(raw: DataFrame, date_column: str = "observation_date", rate_column: str = "rate") -> DataFrame:
    """Mean weekly rate per calendar month, exact in decimal, rounded half-even to 3 decimals.

    Every kept row counts, so a repeated week counts twice; months without a
    kept row are absent. A month with a rate too long for an exact decimal gets
    the mean of its rates as doubles.
    """
    t = typed_weekly(raw, date_column, rate_column).filter(F.col("_date").isNotNull() & F.col("_rate").isNotNull())
    return t.groupBy(month_key("_date").alias(MONTH_KEY)).agg(
        F.count(F.lit(1)).alias("weeks"),
        F.when(F.count("_exact") == F.count("_rate"), F.bround(F.avg("_exact"), 3).cast("double")).otherwise(F.avg("_rate")).alias(RATE_COLUMN),
    )


def add_month_key(df: DataFrame, date_column: str) -> DataFrame:
    return df.withColumn(MONTH_KEY, month_key(parse_date(date_column)))


def enrich_with_rates(df: DataFrame, monthly: DataFrame, date_column: str) -> DataFrame:
    """Add ``year_month`` of ``date_column`` and that month's rate to every row.

    A left join on the broadcast monthly table: rows are neither lost nor
    multiplied (months are unique in the series), and a missing month or date
    gives a null rate with no carry-forward.
    """
    keyed = add_month_key(df, date_column)
    rates = F.broadcast(monthly.select(MONTH_KEY, RATE_COLUMN))
    joined = keyed.join(rates, MONTH_KEY, "left")
    return joined.select(*[F.col(f"`{c}`") for c in df.columns], MONTH_KEY, RATE_COLUMN)


def join_coverage(enriched: DataFrame) -> DataFrame:
    """Rows, rows without a rate, rows without a month, and the no-rate percentage."""
    counts = enriched.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(RATE_COLUMN).isNull()).alias("no_rate"),
        F.count_if(F.col(MONTH_KEY).isNull()).alias("no_month"),
    )
    return counts.select("*", percent("no_rate", "rows").alias("no_rate_pct"))


def unmatched_months(enriched: DataFrame) -> DataFrame:
    """Months (the null month included) of rows that found no rate, with row counts."""
    return enriched.filter(F.col(RATE_COLUMN).isNull()).groupBy(MONTH_KEY).agg(F.count(F.lit(1)).alias("rows"))


def unmatched_rows(enriched: DataFrame, date_column: str, n: int = 5, tie_breakers: Sequence[str] = ("ListingKey", "source_file")) -> DataFrame:
    """The first ``n`` rows without a rate by month, date text and keys (nulls first), ranked."""
    order = [F.asc_nulls_first(MONTH_KEY), F.asc_nulls_first(date_column)] + [F.asc_nulls_first(c) for c in tie_breakers]
    cols = [*tie_breakers, date_column, MONTH_KEY, RATE_COLUMN]
    top = enriched.filter(F.col(RATE_COLUMN).isNull()).select(*cols).orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", *cols)


def month_range(enriched: DataFrame) -> DataFrame:
    """Earliest and latest non-null month key."""
    return enriched.agg(F.min(MONTH_KEY).alias("first_month"), F.max(MONTH_KEY).alias("last_month"))


def latest_rates(monthly: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` latest months of the series, ranked from the oldest of them."""
    top = monthly.orderBy(F.desc(MONTH_KEY)).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.asc(MONTH_KEY))))
    return ranked.select("rank", MONTH_KEY, "weeks", RATE_COLUMN)


JOIN_CHECK_SCHEMA = "rows_before bigint, rows_after bigint, columns_before bigint, columns_after bigint, rows_equal boolean"


def join_row_check(before: DataFrame, after: DataFrame) -> DataFrame:
    """Row and column counts before and after the rate join, in one aggregate per side.

    Rows with and without a rate are counted apart: a plain row count needs no column of the rates, and the optimizer
    would answer it without the join that is to be checked.
    """
    joined_rows = F.count(RATE_COLUMN) + F.count_if(F.col(RATE_COLUMN).isNull())
    b = before.agg(F.count(F.lit(1)).alias("rows_before")).withColumn("_k", F.lit(1))
    a = after.agg(joined_rows.alias("rows_after")).withColumn("_k", F.lit(1))
    return b.join(a, "_k").select(
        "rows_before",
        "rows_after",
        F.lit(len(before.columns)).cast("long").alias("columns_before"),
        F.lit(len(after.columns)).cast("long").alias("columns_after"),
        (F.col("rows_before") == F.col("rows_after")).alias("rows_equal"),
    )
