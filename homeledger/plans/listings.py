"""Listing jobs: current state, history, both feeds against each other, supply and the offices' market shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homeledger.operators import comparables, listings
from homeledger.plans.common import residential_extract
from homeledger.plans.quality import flag_predicates_sql
from homeledger.plans.sqlparts import date_sql, residential_sql
from homeledger.schema import LISTING, SOLD
from homeledger.sources.tables import read_extract


def current_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest known state of every residential listing, with the number of its appearances."""
    return listings.current_listings(residential_extract(spark, base_dir, LISTING))


_DAYS = f"SELECT *, {date_sql('ContractStatusChangeDate')}::DATE AS status_date, {date_sql('ListingContractDate')}::DATE AS list_day FROM {residential_sql('listing_extract')}"

_CURRENT = f"""SELECT * FROM (
  SELECT *, count(*) OVER (PARTITION BY ListingKey) AS appearances,
         row_number() OVER (PARTITION BY ListingKey ORDER BY source_file DESC NULLS LAST, status_date DESC NULLS LAST, StandardStatus DESC NULLS LAST,
                            ListPrice DESC NULLS LAST, CountyOrParish DESC NULLS LAST, list_day DESC NULLS LAST) AS place
  FROM ({_DAYS})) WHERE place = 1"""

CURRENT_LISTINGS_SQL = f"SELECT ListingKey, appearances, source_file, status_date, StandardStatus, ListPrice, CountyOrParish FROM ({_CURRENT})"


def listing_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every status and price that a residential listing went through, with each price change."""
    return listings.listing_history(residential_extract(spark, base_dir, LISTING))


LISTING_HISTORY_SQL = f"""
WITH files AS (
  SELECT ListingKey, source_file, StandardStatus, ListPrice, row_number() OVER (PARTITION BY ListingKey ORDER BY source_file) AS file_no
  FROM (SELECT *, row_number() OVER (PARTITION BY ListingKey, source_file ORDER BY status_date DESC NULLS LAST, StandardStatus DESC NULLS LAST,
                                     ListPrice DESC NULLS LAST) AS place FROM ({_DAYS})) WHERE place = 1),
changes AS (
  SELECT a.*, b.ListPrice AS old_price FROM files a LEFT JOIN files b ON a.ListingKey = b.ListingKey AND b.file_no = a.file_no - 1
  WHERE b.ListingKey IS NULL OR a.StandardStatus IS DISTINCT FROM b.StandardStatus OR a.ListPrice IS DISTINCT FROM b.ListPrice),
states AS (SELECT *, lead(file_no) OVER (PARTITION BY ListingKey ORDER BY file_no) AS next_no FROM changes)
SELECT s.ListingKey, CAST(row_number() OVER (PARTITION BY s.ListingKey ORDER BY s.file_no) AS INTEGER) AS state_no, s.source_file AS first_file,
       (SELECT max(f.source_file) FROM files f WHERE f.ListingKey = s.ListingKey AND f.file_no < coalesce(s.next_no, 1000000000)) AS last_file,
       s.StandardStatus, s.ListPrice, s.ListPrice - s.old_price AS price_change, s.next_no IS NULL AS is_current
FROM states s"""


def reconcile_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both feeds matched by listing key: closed listings without a sale, and sales without a closed listing."""
    return listings.reconcile_feeds(read_extract(spark, base_dir, LISTING), read_extract(spark, base_dir, SOLD))


RECONCILE_FEEDS_SQL = """
SELECT ListingKey, listing_rows, closed_rows, sold_rows,
       CASE WHEN listing_rows = 0 THEN 'no_listing' WHEN closed_rows > 0 AND sold_rows > 0 THEN 'matched' WHEN closed_rows > 0 THEN 'closed_unsold'
            WHEN sold_rows > 0 THEN 'sold_unclosed' ELSE 'open' END AS outcome
FROM (SELECT coalesce(l.ListingKey, s.ListingKey) AS ListingKey, coalesce(l.n, 0) AS listing_rows, coalesce(l.closed, 0) AS closed_rows, coalesce(s.n, 0) AS sold_rows
      FROM (SELECT ListingKey, count(*) AS n, count(*) FILTER (WHERE StandardStatus = 'Closed') AS closed FROM listing_extract GROUP BY 1) l
      FULL JOIN (SELECT ListingKey, count(*) AS n FROM sold_extract GROUP BY 1) s ON l.ListingKey = s.ListingKey)"""


def county_month_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Housing supply per county and month: new listings, homes for sale at its end, and how many months they last."""
    return listings.county_month_inventory(
        residential_extract(spark, base_dir, LISTING), residential_extract(spark, base_dir, SOLD), read_extract(spark, base_dir, LISTING)
    )


COUNTY_MONTH_INVENTORY_SQL = f"""
WITH now AS (SELECT * FROM ({_CURRENT}) WHERE CountyOrParish IS NOT NULL),
months AS (SELECT DISTINCT strptime(regexp_extract(source_file, '[0-9]{{4}}_[0-9]{{2}}'), '%Y_%m')::DATE AS m FROM listing_extract
           WHERE regexp_extract(source_file, '[0-9]{{4}}_[0-9]{{2}}') <> ''),
grid AS (SELECT CountyOrParish, m FROM (SELECT DISTINCT CountyOrParish FROM now), months),
sales AS (SELECT CountyOrParish, date_trunc('month', {date_sql('CloseDate')})::DATE AS m, count(DISTINCT ListingKey) AS n FROM {residential_sql('sold_extract')} GROUP BY 1, 2)
SELECT g.CountyOrParish, strftime(g.m, '%Y-%m') AS year_month,
       count(*) FILTER (WHERE date_trunc('month', list_day) = g.m) AS new_listings,
       count(*) FILTER (WHERE list_day <= last_day(g.m) AND (StandardStatus = 'Active' OR status_date > last_day(g.m))) AS active_listings,
       coalesce(any_value(s.n), 0) AS closed_sales,
       count(*) FILTER (WHERE list_day <= last_day(g.m) AND (StandardStatus = 'Active' OR status_date > last_day(g.m))) / any_value(s.n) AS months_of_supply
FROM grid g JOIN now USING (CountyOrParish) LEFT JOIN sales s ON s.CountyOrParish = g.CountyOrParish AND s.m = g.m
GROUP BY g.CountyOrParish, g.m"""


def office_market_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Brokerage offices of each county and year ranked by the value of the home sales they handled."""
    return listings.office_market_share(residential_extract(spark, base_dir, SOLD))


OFFICE_MARKET_SHARE_SQL = f"""
WITH sales AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ListingKey ORDER BY source_file DESC NULLS LAST, day DESC, ClosePrice DESC, CountyOrParish DESC,
                                              ListOfficeName DESC NULLS LAST, BuyerOfficeName DESC NULLS LAST) AS place
                 FROM (SELECT *, {date_sql('CloseDate')}::DATE AS day FROM {residential_sql('sold_extract')})
                 WHERE ClosePrice > 0 AND CountyOrParish IS NOT NULL AND day IS NOT NULL) WHERE place = 1),
sides AS (SELECT CountyOrParish, year(day) AS year, ListOfficeName AS office, 1 AS l, 0 AS b, ClosePrice FROM sales
          UNION ALL SELECT CountyOrParish, year(day), BuyerOfficeName, 0, 1, ClosePrice FROM sales),
offices AS (SELECT CountyOrParish, year, office, count(*) FILTER (WHERE l = 1) AS list_sides, count(*) FILTER (WHERE b = 1) AS buyer_sides, sum(ClosePrice) AS volume
            FROM sides WHERE office IS NOT NULL GROUP BY 1, 2, 3)
SELECT CountyOrParish, CAST(year AS INTEGER) AS year, office, list_sides, buyer_sides, volume,
       100 * volume / sum(volume) OVER (PARTITION BY CountyOrParish, year) AS share_pct,
       CAST(rank() OVER (PARTITION BY CountyOrParish, year ORDER BY volume DESC) AS INTEGER) AS market_rank
FROM offices"""


def comparable_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every active home on the market, the nearest similar sales of the last year and the price they suggest."""
    current = listings.current_listings(residential_extract(spark, base_dir, LISTING), ("LivingArea", "Latitude", "Longitude"))
    sales = comparables.recent_sales(residential_extract(spark, base_dir, SOLD), read_extract(spark, base_dir, SOLD))
    return comparables.comparable_sales(current.where("StandardStatus = 'Active'"), sales)


_UNFLAGGED = " AND ".join(f"NOT coalesce({predicate}, false)" for predicate in flag_predicates_sql().values())

COMPARABLE_SALES_SQL = f"""
WITH subjects AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ListingKey ORDER BY source_file DESC NULLS LAST, status_date DESC NULLS LAST,
                                              StandardStatus DESC NULLS LAST, ListPrice DESC NULLS LAST, CountyOrParish DESC NULLS LAST,
                                              LivingArea DESC NULLS LAST, Latitude DESC NULLS LAST, Longitude DESC NULLS LAST) AS place FROM ({_DAYS}))
  WHERE place = 1 AND StandardStatus = 'Active'),
newest AS (SELECT max(strptime(nullif(regexp_extract(source_file, '[0-9]{{4}}_[0-9]{{2}}'), ''), '%Y_%m'))::DATE AS m FROM sold_extract),
sales AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ListingKey ORDER BY day DESC, ClosePrice DESC, LivingArea DESC, Latitude DESC, Longitude DESC) AS place
                 FROM (SELECT *, {date_sql('CloseDate')}::DATE AS day FROM {residential_sql('sold_extract')} WHERE {_UNFLAGGED}), newest
                 WHERE ClosePrice IS NOT NULL AND LivingArea IS NOT NULL AND day <= last_day(m) AND day >= m - INTERVAL 11 MONTH) WHERE place = 1),
pairs AS (
  SELECT a.ListingKey, a.LivingArea AS area, s.ListingKey AS sale_key, s.day AS close_date, s.ClosePrice AS close_price, s.ClosePrice / s.LivingArea AS per_area,
         2 * 6371 * asin(sqrt(pow(sin(radians(s.Latitude - a.Latitude) / 2), 2)
                              + cos(radians(a.Latitude)) * cos(radians(s.Latitude)) * pow(sin(radians(s.Longitude - a.Longitude) / 2), 2))) AS distance_km
  FROM subjects a JOIN sales s ON a.ListingKey <> s.ListingKey AND 5 * abs(s.LivingArea - a.LivingArea) <= a.LivingArea
                              AND abs(s.Latitude - a.Latitude) < 0.1),
nearest AS (SELECT *, row_number() OVER (PARTITION BY ListingKey ORDER BY distance_km, sale_key) AS position FROM pairs WHERE distance_km <= 10)
SELECT ListingKey, CAST(position AS INTEGER) AS position, sale_key, distance_km, close_date, close_price,
       area * median(per_area) OVER (PARTITION BY ListingKey) AS estimated_price
FROM nearest WHERE position <= 10"""
