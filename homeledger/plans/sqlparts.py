"""Fragments for the DuckDB check SQL that tests compare the jobs with.

The SQL runs over views named after the landed tables (``sold_extract``,
``listing_extract``, ``rate_weekly_raw``).
"""

from __future__ import annotations

from homeledger.schema import KEY_NUMERIC_COLUMNS


def residential_sql(table: str) -> str:
    return f"(SELECT * FROM {table} WHERE PropertyType = 'Residential')"


def date_sql(col: str) -> str:
    """The date rule: ``yyyy-MM-dd`` with an optional `` hh:mm:ss``, naming a real day."""
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?"
    return f"(CASE WHEN regexp_full_match({col}, '{pattern}') THEN TRY_CAST({col} AS TIMESTAMP) END)"


def month_sql(col: str) -> str:
    return f"strftime({date_sql(col)}, '%Y-%m')"


def pct_sql(part: str, whole: str) -> str:
    return f"(100 * ({part}) / NULLIF({whole}, 0))"


def rounded_pct_sql(part: str, whole: str, digits: int = 2) -> str:
    """``100 * part / whole`` rounded half-even on integers."""
    scale = 10**digits
    n = f"(({part}) * {100 * scale})"
    d = f"NULLIF({whole}, 0)"
    return (
        f"((({n} // {d}) + CASE WHEN 2 * ({n} % {d}) > {d} OR (2 * ({n} % {d}) = {d} AND ({n} // {d}) % 2 = 1) "
        f"THEN 1 ELSE 0 END)::DOUBLE / {scale})"
    )


MONTHLY_RATES_BODY = f"""
SELECT strftime(d, '%Y-%m') AS year_month, count(*) AS weeks,
       round_even(sum(CAST(r * 100000000 AS HUGEINT))::DOUBLE / (count(*) * 100000), 0) / 1000 AS rate_30yr_fixed
FROM (
  SELECT {date_sql('observation_date')} AS d,
         CASE WHEN regexp_full_match(rate, '([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN TRY_CAST(rate AS DECIMAL(24,8)) END AS r
  FROM rate_weekly_raw
) WHERE d IS NOT NULL AND r IS NOT NULL
GROUP BY 1
"""


def enriched_sql(table: str, date_col: str) -> str:
    return f"""(SELECT e.*, m.rate_30yr_fixed FROM
  (SELECT *, {month_sql(date_col)} AS year_month FROM {residential_sql(table)}) e
  LEFT JOIN ({MONTHLY_RATES_BODY}) m ON e.year_month = m.year_month)"""


def per_column_union(table_sql: str, select_for: callable, columns=KEY_NUMERIC_COLUMNS) -> str:
    """One SELECT per column over the same table, stacked."""
    return "\nUNION ALL\n".join(f"SELECT '{c}' AS \"column\", {select_for(c)} FROM {table_sql}" for c in columns)
