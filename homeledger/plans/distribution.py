"""Distribution reports of the nine key numeric fields, per feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.operators import distributions as dist
from homeledger.plans.common import residential_extract
from homeledger.plans.sqlparts import per_column_union, residential_sql, rounded_pct_sql
from homeledger.schema import KEY_NUMERIC_COLUMNS, LISTING, SOLD, Feed

COLS = KEY_NUMERIC_COLUMNS


def _describe(spark: SparkSession, base_dir: str, feed: Feed) -> DataFrame:
    return dist.describe_numeric(residential_extract(spark, base_dir, feed), COLS)


def describe_numeric_sold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of the key fields of residential sold rows."""
    return _describe(spark, base_dir, SOLD)


def describe_numeric_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of the key fields of residential listing rows."""
    return _describe(spark, base_dir, LISTING)


def _describe_sql(table: str) -> str:
    return per_column_union(
        residential_sql(table),
        lambda c: (
            f"count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS std, min({c}) AS min, "
            f"quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75, max({c}) AS max"
        ),
    )


DESCRIBE_NUMERIC_SOLD_SQL = _describe_sql("sold_extract")
DESCRIBE_NUMERIC_LISTING_SQL = _describe_sql("listing_extract")


def percentile_summary_sold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Min, 1/5/25/50/75/95/99th percentiles and max of the key fields of residential sold rows."""
    return dist.percentile_summary(residential_extract(spark, base_dir, SOLD), COLS)


def percentile_summary_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Min, 1/5/25/50/75/95/99th percentiles and max of the key fields of residential listing rows."""
    return dist.percentile_summary(residential_extract(spark, base_dir, LISTING), COLS)


def _percentile_sql(table: str) -> str:
    levels = ", ".join(f"quantile_cont({{c}}, {p}) AS {n}" for p, n in zip(dist.SUMMARY_LEVELS, dist.SUMMARY_NAMES))
    return per_column_union(residential_sql(table), lambda c: f"min({c}) AS min, " + levels.format(c=c) + f", max({c}) AS max")


PERCENTILE_SUMMARY_SOLD_SQL = _percentile_sql("sold_extract")
PERCENTILE_SUMMARY_LISTING_SQL = _percentile_sql("listing_extract")


def approx_percentile_summary_sold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percentile summary of residential sold rows with bounded memory (rank error under 1/10,000)."""
    return dist.approx_percentile_summary(residential_extract(spark, base_dir, SOLD), COLS)


def iqr_outlier_rates_sold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Interquartile fences and the share of residential sold rows outside them."""
    return dist.outlier_rates(residential_extract(spark, base_dir, SOLD), COLS)


def iqr_outlier_rates_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Interquartile fences and the share of residential listing rows outside them."""
    return dist.outlier_rates(residential_extract(spark, base_dir, LISTING), COLS)


def _fences_sql(table: str, body: str) -> str:
    parts = []
    for c in COLS:
        parts.append(
            f"""SELECT '{c}' AS "column", {body.format(c=c)} FROM (
  SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence, med, rows
  FROM (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS med, quantile_cont({c}, 0.75) AS q3, count(*) AS rows
        FROM {residential_sql(table)})
) f, LATERAL (SELECT count(*) FILTER (WHERE {c} < f.lower_fence OR {c} > f.upper_fence) AS outlier_count,
                     min({c}) FILTER (WHERE {c} >= f.lower_fence) AS lower_whisker,
                     max({c}) FILTER (WHERE {c} <= f.upper_fence) AS upper_whisker
              FROM {residential_sql(table)}) o"""
        )
    return "\nUNION ALL\n".join(parts)


_RATES_BODY = "q1, q3, iqr, lower_fence, upper_fence, outlier_count, " + rounded_pct_sql("outlier_count", "rows") + " AS outlier_pct"
IQR_OUTLIER_RATES_SOLD_SQL = _fences_sql("sold_extract", _RATES_BODY)
IQR_OUTLIER_RATES_LISTING_SQL = _fences_sql("listing_extract", _RATES_BODY)

_BOX_BODY = "q1, med AS median, q3, lower_whisker, upper_whisker, outlier_count"


def boxplot_stats_sold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier count behind the box plots of residential sold rows."""
    return dist.boxplot_stats(residential_extract(spark, base_dir, SOLD), COLS)


def boxplot_stats_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier count behind the box plots of residential listing rows."""
    return dist.boxplot_stats(residential_extract(spark, base_dir, LISTING), COLS)


BOXPLOT_STATS_SOLD_SQL = _fences_sql("sold_extract", _BOX_BODY)
BOXPLOT_STATS_LISTING_SQL = _fences_sql("listing_extract", _BOX_BODY)


def suspicious_values_sold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Negative and zero counts, min and max of the key fields of residential sold rows."""
    return dist.suspicious_values(residential_extract(spark, base_dir, SOLD), COLS)


def suspicious_values_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Negative and zero counts, min and max of the key fields of residential listing rows."""
    return dist.suspicious_values(residential_extract(spark, base_dir, LISTING), COLS)


def _suspicious_sql(table: str) -> str:
    return per_column_union(
        residential_sql(table),
        lambda c: f"count(*) FILTER (WHERE {c} < 0) AS negative_count, count(*) FILTER (WHERE {c} = 0) AS zero_count, min({c}) AS min, max({c}) AS max",
    )


SUSPICIOUS_VALUES_SOLD_SQL = _suspicious_sql("sold_extract")
SUSPICIOUS_VALUES_LISTING_SQL = _suspicious_sql("listing_extract")


def histogram_sold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Equal-width histograms with density and mean of the key fields of residential sold rows."""
    return dist.histogram(residential_extract(spark, base_dir, SOLD), COLS)


def histogram_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Equal-width histograms with density and mean of the key fields of residential listing rows."""
    return dist.histogram(residential_extract(spark, base_dir, LISTING), COLS)


def _histogram_sql(table: str) -> str:
    parts = []
    for c in COLS:
        parts.append(
            f"""(WITH s AS (
  SELECT *, CASE WHEN r = 0 THEN mn - 0.5 ELSE mn END AS origin, CASE WHEN r = 0 THEN 1.0 ELSE r / bins END AS step
  FROM (
    SELECT *, CASE WHEN r = 0 THEN 1 ELSE CAST(ceil(r / least(greatest(2.0 * iqr / cbrt(n::DOUBLE), r / (2.0 * sqrt(n::DOUBLE))),
                                                          r / (ln(n::DOUBLE) / ln(2.0) + 1.0))) AS INTEGER) END AS bins
    FROM (SELECT count({c}) AS n, min({c}) AS mn, max({c}) - min({c}) AS r, avg({c}) AS mean,
                 quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25) AS iqr
          FROM {residential_sql(table)}) WHERE n > 0
  )
), v AS (
  SELECT x, least(greatest(CAST(floor((x - origin) / step) AS BIGINT) + 1, 1), bins) AS b0, origin, step, bins
  FROM (SELECT {c} AS x FROM {residential_sql(table)} WHERE {c} IS NOT NULL), s
), binned AS (
  SELECT CASE WHEN x < origin + (b0 - 1) * step THEN b0 - 1
              WHEN b0 < bins AND x >= origin + b0 * step THEN b0 + 1 ELSE b0 END AS bin, count(*) AS cnt
  FROM v GROUP BY 1
), allb AS (SELECT unnest(range(1, bins + 1)) AS bin FROM s)
SELECT '{c}' AS "column", allb.bin::INTEGER AS bin, s.origin + (allb.bin - 1) * s.step AS bin_start,
       s.origin + allb.bin * s.step AS bin_end, coalesce(binned.cnt, 0) AS count,
       coalesce(binned.cnt, 0) / (s.n * s.step) AS density, s.mean
FROM allb LEFT JOIN binned ON allb.bin = binned.bin, s)"""
        )
    return "\nUNION ALL\n".join(parts)


HISTOGRAM_SOLD_SQL = _histogram_sql("sold_extract")
HISTOGRAM_LISTING_SQL = _histogram_sql("listing_extract")


def kde_curve_sold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaussian kernel density curves on a 200-point grid of the key fields of residential sold rows."""
    return dist.kde_curve(residential_extract(spark, base_dir, SOLD), COLS)


def kde_curve_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaussian kernel density curves on a 200-point grid of the key fields of residential listing rows."""
    return dist.kde_curve(residential_extract(spark, base_dir, LISTING), COLS)


def _kde_sql(table: str) -> str:
    parts = []
    for c in COLS:
        parts.append(
            f"""SELECT '{c}' AS "column", g.point::INTEGER AS point, s.mn + (g.point - 1) * s.step AS x,
       sum(exp(-0.5 * pow((s.mn + (g.point - 1) * s.step - v.{c}) / s.h, 2))) / (s.n * s.h * sqrt(2 * pi())) AS density
FROM (SELECT n, mn, (mx - mn) / 199 AS step, sd * pow(n::DOUBLE, -0.2) AS h FROM
        (SELECT count({c}) AS n, min({c}) AS mn, max({c}) AS mx, stddev_samp({c}) AS sd FROM {residential_sql(table)})
      WHERE n >= 2 AND sd > 0) s
CROSS JOIN (SELECT unnest(range(1, 201)) AS point) g
CROSS JOIN (SELECT {c} FROM {residential_sql(table)} WHERE {c} IS NOT NULL) v
GROUP BY g.point, s.mn, s.step, s.n, s.h"""
        )
    return "\nUNION ALL\n".join(parts)


KDE_CURVE_SOLD_SQL = _kde_sql("sold_extract")
KDE_CURVE_LISTING_SQL = _kde_sql("listing_extract")


def close_price_outlier_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Residential sold rows whose ClosePrice lies strictly outside the interquartile fences."""
    return dist.outlier_rows(residential_extract(spark, base_dir, SOLD), "ClosePrice")


CLOSE_PRICE_OUTLIER_ROWS_SQL = f"""
SELECT r.* FROM {residential_sql('sold_extract')} r,
  (SELECT quantile_cont(ClosePrice, 0.25) AS q1, quantile_cont(ClosePrice, 0.75) AS q3 FROM {residential_sql('sold_extract')}) q
WHERE r.ClosePrice < q.q1 - 1.5 * (q.q3 - q.q1) OR r.ClosePrice > q.q3 + 1.5 * (q.q3 - q.q1)
"""


def price_mean_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and median price of residential rows: ClosePrice for sold, ListPrice for listing."""
    frames = []
    for feed in (SOLD, LISTING):
        stats = dist.mean_and_median(residential_extract(spark, base_dir, feed), feed.price_column)
        frames.append(stats.select(F.lit(feed.name).alias("feed"), F.lit(feed.price_column).alias("price_column"), "n", "mean", "median"))
    return frames[0].unionByName(frames[1])


PRICE_MEAN_MEDIAN_SQL = f"""
SELECT 'sold' AS feed, 'ClosePrice' AS price_column, count(ClosePrice) AS n, avg(ClosePrice) AS mean, quantile_cont(ClosePrice, 0.5) AS median
FROM {residential_sql('sold_extract')}
UNION ALL
SELECT 'listing', 'ListPrice', count(ListPrice), avg(ListPrice), quantile_cont(ListPrice, 0.5) FROM {residential_sql('listing_extract')}
"""
