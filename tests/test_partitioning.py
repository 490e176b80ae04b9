"""Results do not depend on how the input is partitioned."""

import pytest

from homeledger.operators import distributions, market, profiling, quality
from homeledger.operators.filters import residential
from homeledger.schema import KEY_NUMERIC_COLUMNS, SOLD
from homeledger.sources.tables import read_extract

REPORTS = {
    "describe": lambda df: distributions.describe_numeric(df, KEY_NUMERIC_COLUMNS),
    "percentiles": lambda df: distributions.percentile_summary(df, KEY_NUMERIC_COLUMNS),
    "fences": lambda df: distributions.outlier_rates(df, KEY_NUMERIC_COLUMNS),
    "histogram": lambda df: distributions.histogram(df, ["ClosePrice", "DaysOnMarket"]),
    "county_median": lambda df: market.grouped_median(df, "CountyOrParish", "ClosePrice"),
    "repeats": lambda df: profiling.repeated_rows(df),
    "flags": lambda df: quality.flag_summary(quality.add_quality_flags(df)),
    "missing": lambda df: profiling.missing_report(df),
}


def _rows(df):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect())


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_is_partition_independent(spark, sf001, name):
    df = residential(read_extract(spark, sf001, SOLD))
    base = _rows(REPORTS[name](df))
    assert _rows(REPORTS[name](df.repartition(7))) == base
    assert _rows(REPORTS[name](df.coalesce(1))) == base
