"""Market reports: price against list price, county and monthly medians."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homeledger.operators import market
from homeledger.operators.filters import filter_by_comparison
from homeledger.plans.common import enriched_feed, monthly_rates_table, residential_extract
from homeledger.plans.sqlparts import MONTHLY_RATES_BODY, date_sql, month_sql, pct_sql, residential_sql
from homeledger.schema import LISTING, SOLD, Feed


def _price_comparison_sql(table: str) -> str:
    return f"""
SELECT complete_pairs, above_count, below_count, at_count,
       {pct_sql('above_count', 'complete_pairs')} AS above_pct, {pct_sql('below_count', 'complete_pairs')} AS below_pct,
       {pct_sql('at_count', 'complete_pairs')} AS at_pct
FROM (SELECT count(*) FILTER (WHERE ClosePrice IS NOT NULL AND ListPrice IS NOT NULL) AS complete_pairs,
             count(*) FILTER (WHERE ClosePrice > ListPrice) AS above_count,
             count(*) FILTER (WHERE ClosePrice < ListPrice) AS below_count,
             count(*) FILTER (WHERE ClosePrice = ListPrice) AS at_count
      FROM {residential_sql(table)})"""


def close_vs_list_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of residential sales that closed above, below or at the list price."""
    return market.price_comparison(residential_extract(spark, base_dir, SOLD), "ClosePrice", "ListPrice")


def listing_close_vs_list_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same comparison over the closed residential listings of the listing feed."""
    return market.price_comparison(residential_extract(spark, base_dir, LISTING), "ClosePrice", "ListPrice")


CLOSE_VS_LIST_PRICE_SQL = _price_comparison_sql("sold_extract")
LISTING_CLOSE_VS_LIST_PRICE_SQL = _price_comparison_sql("listing_extract")


def list_price_change_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of residential listings whose price was raised, reduced or unchanged from the original."""
    return market.price_change_share(residential_extract(spark, base_dir, LISTING))


LIST_PRICE_CHANGE_SHARE_SQL = f"""
SELECT total_rows, raised_count, reduced_count, unchanged_count,
       {pct_sql('raised_count', 'total_rows')} AS raised_pct, {pct_sql('reduced_count', 'total_rows')} AS reduced_pct,
       {pct_sql('unchanged_count', 'total_rows')} AS unchanged_pct
FROM (SELECT count(*) AS total_rows,
             count(*) FILTER (WHERE ListPrice > OriginalListPrice) AS raised_count,
             count(*) FILTER (WHERE ListPrice < OriginalListPrice) AS reduced_count,
             count(*) FILTER (WHERE ListPrice = OriginalListPrice) AS unchanged_count
      FROM {residential_sql('listing_extract')})"""


def date_consistency_sold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Residential sold rows whose transaction dates are out of order."""
    return market.date_consistency_counts(residential_extract(spark, base_dir, SOLD))


def date_consistency_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Residential listing rows whose transaction dates are out of order."""
    return market.date_consistency_counts(residential_extract(spark, base_dir, LISTING))


def _date_consistency_sql(table: str) -> str:
    c, l, p = date_sql("CloseDate"), date_sql("ListingContractDate"), date_sql("PurchaseContractDate")
    return f"""
SELECT count(*) AS rows, count(*) FILTER (WHERE {c} < {l}) AS close_before_listing,
       count(*) FILTER (WHERE {c} < {p}) AS close_before_purchase, count(*) FILTER (WHERE {p} < {l}) AS purchase_before_listing
FROM {residential_sql(table)}"""


DATE_CONSISTENCY_SOLD_SQL = _date_consistency_sql("sold_extract")
DATE_CONSISTENCY_LISTING_SQL = _date_consistency_sql("listing_extract")


def _county_median(spark: SparkSession, base_dir: str, feed: Feed, approximate: bool = False) -> DataFrame:
    return market.grouped_median(residential_extract(spark, base_dir, feed), "CountyOrParish", feed.price_column, approximate)


def county_median_close_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median ClosePrice per county of residential sold rows."""
    return _county_median(spark, base_dir, SOLD)


def county_median_list_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median ListPrice per county of residential listing rows."""
    return _county_median(spark, base_dir, LISTING)


def approx_county_median_close_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median ClosePrice per county with bounded memory per county (rank error under 1/10,000)."""
    return _county_median(spark, base_dir, SOLD, approximate=True)


def top_counties_close_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten counties with the highest median residential ClosePrice."""
    return market.top_k(county_median_close_price(spark, base_dir), "median_price", "CountyOrParish", 10)


def top_counties_list_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten counties with the highest median residential ListPrice."""
    return market.top_k(county_median_list_price(spark, base_dir), "median_price", "CountyOrParish", 10)


def _county_median_sql(table: str, price: str) -> str:
    return f"""SELECT CountyOrParish, count({price}) AS n, quantile_cont({price}, 0.5) AS median_price
FROM {residential_sql(table)} WHERE CountyOrParish IS NOT NULL GROUP BY CountyOrParish"""


COUNTY_MEDIAN_CLOSE_PRICE_SQL = _county_median_sql("sold_extract", "ClosePrice")
COUNTY_MEDIAN_LIST_PRICE_SQL = _county_median_sql("listing_extract", "ListPrice")


def _top_sql(inner: str) -> str:
    return f"""SELECT CAST(row_number() OVER (ORDER BY median_price DESC NULLS LAST, CountyOrParish ASC) AS INTEGER) AS rank,
       CountyOrParish, median_price
FROM ({inner}) ORDER BY median_price DESC NULLS LAST, CountyOrParish ASC LIMIT 10"""


TOP_COUNTIES_CLOSE_PRICE_SQL = _top_sql(COUNTY_MEDIAN_CLOSE_PRICE_SQL)
TOP_COUNTIES_LIST_PRICE_SQL = _top_sql(COUNTY_MEDIAN_LIST_PRICE_SQL)


def sold_above_list_rows(spark: SparkSession, base_dir: str, op: str = ">") -> DataFrame:
    """Residential sold rows that closed above their list price (``op`` may also be ``<`` or ``=``)."""
    return filter_by_comparison(residential_extract(spark, base_dir, SOLD), "ClosePrice", op, "ListPrice")


SOLD_ABOVE_LIST_ROWS_SQL = f"SELECT * FROM {residential_sql('sold_extract')} WHERE ClosePrice > ListPrice"


def county_median_days_on_market(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and median days on market per county of residential sold rows."""
    return market.county_days_on_market(residential_extract(spark, base_dir, SOLD))


COUNTY_MEDIAN_DAYS_ON_MARKET_SQL = f"""
SELECT CountyOrParish, count(*) AS rows, count(DaysOnMarket) AS n, quantile_cont(DaysOnMarket, 0.5) AS median_dom
FROM {residential_sql('sold_extract')} WHERE CountyOrParish IS NOT NULL GROUP BY CountyOrParish"""


def _monthly_median(spark: SparkSession, base_dir: str, feed: Feed) -> DataFrame:
    return market.monthly_median_with_rate(
        residential_extract(spark, base_dir, feed), feed.month_date_column, feed.price_column, monthly_rates_table(spark, base_dir)
    )


def monthly_median_close_price_with_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per CloseDate month: residential sales, their median ClosePrice and the month's mortgage rate."""
    return _monthly_median(spark, base_dir, SOLD)


def monthly_median_list_price_with_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ListingContractDate month: residential listings, their median ListPrice and the month's rate."""
    return _monthly_median(spark, base_dir, LISTING)


def _monthly_median_sql(table: str, date_col: str, price: str) -> str:
    return f"""
SELECT a.year_month, a.rows, a.median_price, m.rate_30yr_fixed
FROM (SELECT {month_sql(date_col)} AS year_month, count(*) AS rows, quantile_cont({price}, 0.5) AS median_price
      FROM {residential_sql(table)} GROUP BY 1) a
LEFT JOIN ({MONTHLY_RATES_BODY}) m ON a.year_month = m.year_month
WHERE a.year_month IS NOT NULL"""


MONTHLY_MEDIAN_CLOSE_PRICE_WITH_RATE_SQL = _monthly_median_sql("sold_extract", "CloseDate", "ClosePrice")
MONTHLY_MEDIAN_LIST_PRICE_WITH_RATE_SQL = _monthly_median_sql("listing_extract", "ListingContractDate", "ListPrice")


def county_month_market_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly report per county: sales, median prices and days on market, change on the year, mortgage rate."""
    return market.county_month_report(enriched_feed(spark, base_dir, SOLD), monthly_rates_table(spark, base_dir))


COUNTY_MONTH_MARKET_REPORT_SQL = f"""
WITH months AS (
  SELECT CountyOrParish, year_month, count(*) AS sales, median(ClosePrice) AS median_close_price, median(ClosePrice / nullif(LivingArea, 0)) AS median_price_per_sqft,
         median(DaysOnMarket) AS median_dom, median(ClosePrice / ListPrice) FILTER (WHERE ListPrice > 0) AS median_close_to_list
  FROM (SELECT *, {month_sql('CloseDate')} AS year_month FROM {residential_sql('sold_extract')})
  WHERE CountyOrParish IS NOT NULL AND year_month IS NOT NULL AND coalesce(ClosePrice > 0, true) AND coalesce(LivingArea > 0, true)
        AND coalesce(DaysOnMarket >= 0, true) AND coalesce(BedroomsTotal >= 0, true) AND coalesce(BathroomsTotalInteger >= 0, true)
  GROUP BY 1, 2)
SELECT a.*, 100 * (a.median_close_price / b.median_close_price - 1) AS yoy_pct, m.rate_30yr_fixed
FROM months a
LEFT JOIN months b ON a.CountyOrParish = b.CountyOrParish AND a.year_month = strftime(strptime(b.year_month, '%Y-%m') + INTERVAL 1 YEAR, '%Y-%m')
LEFT JOIN ({MONTHLY_RATES_BODY}) m ON a.year_month = m.year_month"""
