"""Transaction dates arrive as text; these expressions type them.

A value is a date when it is ``yyyy-MM-dd``, optionally followed by
`` hh:mm:ss``, and names a real calendar day and time. Anything else (empty
text, ``not-a-date``, ``2024-02-30``, a bare year, ``TBD``) is no date and
becomes null. The shape check comes first because Spark's own cast also
accepts a bare ``2025`` or ``2024-1-2``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def _as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_date(col: Column | str) -> Column:
    """Text to ``timestamp_ntz``; null for anything that is no date."""
    c = _as_column(col)
    return F.when(c.rlike(DATE_TEXT_PATTERN), c.try_cast("timestamp_ntz"))


def is_date(col: Column | str) -> Column:
    """True when the text is a date by the rule above, false otherwise (never null)."""
    return F.coalesce(parse_date(col).isNotNull(), F.lit(False))


def month_key(col: Column | str) -> Column:
    """Calendar month of a timestamp as ``yyyy-MM`` text, which sorts as time."""
    return F.date_format(_as_column(col), "yyyy-MM")


def month_label(col: Column | str) -> Column:
    """A month key as text for export; a missing month stays null (never the text ``NaT``)."""
    return month_key(col)


def coerce_dates(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Type the listed text columns that exist; absent columns are skipped."""
    present = [c for c in columns if c in df.columns]
    text = {c for c, t in df.dtypes if t == "string"}
    return df.withColumns({c: parse_date(F.col(c)) for c in present if c in text})
