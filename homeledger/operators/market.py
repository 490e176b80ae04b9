"""Market questions: sale price against list price, medians by county and month."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homeledger.functions.dates import month_key, parse_date
from homeledger.functions.flags import quality_flag_columns
from homeledger.functions.numbers import percent
from homeledger.operators.distributions import exact_percentiles
from homeledger.schema import MONTH_KEY, RATE_COLUMN


def price_comparison(df: DataFrame, price: str = "ClosePrice", other: str = "ListPrice") -> DataFrame:
    """Share of rows whose ``price`` is above, below or equal to ``other``.

    Only rows with both prices count, so the three shares sum to 100.
    """
    a, b = F.col(price), F.col(other)
    counts = df.agg(
        F.count_if(a.isNotNull() & b.isNotNull()).alias("complete_pairs"),
        F.count_if(a > b).alias("above_count"),
        F.count_if(a < b).alias("below_count"),
        F.count_if(a == b).alias("at_count"),
    )
    return counts.select(
        "*",
        percent("above_count", "complete_pairs").alias("above_pct"),
        percent("below_count", "complete_pairs").alias("below_pct"),
        percent("at_count", "complete_pairs").alias("at_pct"),
    )


def price_change_share(df: DataFrame, price: str = "ListPrice", original: str = "OriginalListPrice") -> DataFrame:
    """Share of all rows whose price was raised, reduced or unchanged; rows with a null price are in none."""
    a, b = F.col(price), F.col(original)
    counts = df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(a > b).alias("raised_count"),
        F.count_if(a < b).alias("reduced_count"),
        F.count_if(a == b).alias("unchanged_count"),
    )
    return counts.select(
        "*",
        percent("raised_count", "total_rows").alias("raised_pct"),
        percent("reduced_count", "total_rows").alias("reduced_pct"),
        percent("unchanged_count", "total_rows").alias("unchanged_pct"),
    )


def date_consistency_counts(df: DataFrame) -> DataFrame:
    """Rows whose transaction dates are out of order; a missing date leaves its pair uncounted."""
    close = parse_date("CloseDate")
    listed = parse_date("ListingContractDate")
    purchase = parse_date("PurchaseContractDate")
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(close < listed).alias("close_before_listing"),
        F.count_if(close < purchase).alias("close_before_purchase"),
        F.count_if(purchase < listed).alias("purchase_before_listing"),
    )


def grouped_median(
    df: DataFrame, key: str, value: str, approximate: bool = False, accuracy: int = 10000, name: str = "median_price"
) -> DataFrame:
    """Count and median of ``value`` per non-null ``key``.

    Exact by default: rows are counted per (key, value) first, so a county
    holding a large share of rows is spread over every reducer, and its
    median runs over one entry per distinct price. ``approximate`` bounds the
    memory per group with ``percentile_approx``: the mean of its lower and
    upper middle values, which is the exact median while a group is small
    enough for the sketch to be exact, and within ``n/accuracy`` ranks of the
    middle beyond that.
    """
    v = F.col(value).cast("double")
    keyed = df.filter(F.col(key).isNotNull())
    if approximate:
        middle = F.percentile_approx(v, [0.5, 0.5 + 1e-9], accuracy)
        return keyed.groupBy(key).agg(F.count(v).alias("n"), ((middle[0] + middle[1]) / 2).alias(name))
    q = exact_percentiles(keyed.select(key, v.alias("value")), [key], [0.5])
    return q.select(key, "n", F.col("q")[0].alias(name))


def top_k(df: DataFrame, value: str, key: str, k: int = 10) -> DataFrame:
    """The ``k`` rows with the highest ``value`` (nulls last, ties by ``key``), ranked from 1."""
    order = [F.desc_nulls_last(value), F.asc_nulls_last(key)]
    top = df.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", key, value)


def county_days_on_market(df: DataFrame, key: str = "CountyOrParish") -> DataFrame:
    """Rows, non-null days on market and their median per non-null county."""
    dom = F.col("DaysOnMarket").cast("double")
    q = exact_percentiles(df.filter(F.col(key).isNotNull()).select(key, dom.alias("value")), [key], [0.5])
    return q.select(key, "rows", "n", F.col("q")[0].alias("median_dom"))


def monthly_median_with_rate(df: DataFrame, date_column: str, price: str, monthly_rates: DataFrame) -> DataFrame:
    """Per month of ``date_column``: rows, median price and that month's mortgage rate.

    Rows are aggregated by month first and the few monthly results are then
    joined to the broadcast rate series, rather than joining every row.
    """
    keyed = df.withColumn(MONTH_KEY, month_key(parse_date(date_column))).filter(F.col(MONTH_KEY).isNotNull())
    q = exact_percentiles(keyed.select(MONTH_KEY, F.col(price).cast("double").alias("value")), [MONTH_KEY], [0.5])
    per_month = q.select(MONTH_KEY, "rows", F.col("q")[0].alias("median_price"))
    rates = F.broadcast(monthly_rates.select(MONTH_KEY, RATE_COLUMN))
    return per_month.join(rates, MONTH_KEY, "left").select(MONTH_KEY, "rows", "median_price", RATE_COLUMN)


INVALID_FLAGS = ("invalid_closeprice_flag", "invalid_livingarea_flag", "invalid_dom_flag", "invalid_bedrooms_flag", "invalid_bathrooms_flag")


def county_month_report(sales: DataFrame, monthly: DataFrame, county: str = "CountyOrParish") -> DataFrame:
    """Sales, median prices, days on market, price change on the year and mortgage rate per county and month.

    ``sales`` are enriched rows; those with an invalid value, without a county or without a month are left out. The
    change compares the median with that of the same county's month a year before, null if there is none.
    """
    flags = quality_flag_columns(False, sales.columns)
    valid = sales.where(~reduce(operator.or_, [flags[name] for name in INVALID_FLAGS])).where(F.col(county).isNotNull() & F.col(MONTH_KEY).isNotNull())
    measures = {
        "median_close_price": F.col("ClosePrice"),
        "median_price_per_sqft": F.try_divide("ClosePrice", "LivingArea"),
        "median_dom": F.col("DaysOnMarket"),
        "median_close_to_list": F.when(F.col("ListPrice") > 0, F.try_divide("ClosePrice", "ListPrice")),
    }
    long = valid.select(county, MONTH_KEY, F.inline(F.array(*[F.struct(F.lit(name).alias("measure"), m.alias("value")) for name, m in measures.items()])))
    medians = exact_percentiles(long, [county, MONTH_KEY, "measure"], [0.5])
    per_month = medians.groupBy(county, MONTH_KEY).agg(
        F.max("rows").alias("sales"), *[F.max(F.when(F.col("measure") == name, F.col("q")[0])).alias(name) for name in measures]
    )
    # each month also goes to the month a year later, where it is the price to compare with
    price = F.col("median_close_price")
    later = F.concat(F.lpad((F.substring(MONTH_KEY, 1, 4).cast("int") + 1).cast("string"), 4, "0"), F.substring(MONTH_KEY, 5, 3))
    row = F.struct("sales", *measures)
    both = F.array(
        F.struct(F.col(MONTH_KEY).alias("month"), row.alias("row"), F.lit(None).cast("double").alias("before")),
        F.struct(later.alias("month"), F.lit(None).alias("row"), price.alias("before")),
    )
    compared = per_month.select(county, F.inline(both)).groupBy(county, "month").agg(F.max("row").alias("row"), F.max("before").alias("before"))
    report = compared.where(F.col("row").isNotNull()).select(
        county, F.col("month").alias(MONTH_KEY), "row.*", (100 * (F.try_divide("row.median_close_price", "before") - 1)).alias("yoy_pct")
    )
    rates = F.broadcast(monthly.select(MONTH_KEY, RATE_COLUMN))
    return report.join(rates, MONTH_KEY, "left").select(county, MONTH_KEY, "sales", *measures, "yoy_pct", RATE_COLUMN)
