"""Table profiles: shapes, schemas, missing values, categories, repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeledger.functions.numbers import percent, rounded_percent
from homeledger.operators.reshape import wide_to_long
from homeledger.schema import RESIDENTIAL, SPARSE_THRESHOLD_PCT


def table_shape(df: DataFrame) -> DataFrame:
    """Row and column counts."""
    return df.agg(F.count(F.lit(1)).alias("rows")).withColumn("columns", F.lit(len(df.columns)).cast("long"))


def schema_profile(df: DataFrame) -> DataFrame:
    """Position, name, type and non-null count of every column (empty text is not null)."""
    aggs = [F.count(F.col(f"`{c}`")).alias(f"n{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.col(f"n{i}").alias("non_null"),
        )
        for i, field in enumerate(df.schema.fields)
    ]
    return wide.select(F.inline(F.array(*structs)))


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column, with the table's row count."""
    return wide_to_long(
        df,
        df.columns,
        {"null_count": lambda c: F.count_if(c.isNull())},
        fields={"null_count": lambda get: get("null_count"), "rows": lambda get: get("rows")},
        extra={"rows": F.count(F.lit(1))},
    )


def missing_report(df: DataFrame, threshold_pct: float = SPARSE_THRESHOLD_PCT) -> DataFrame:
    """``column``, ``null_count``, ``null_pct`` and whether it is strictly above the threshold.

    The percentage is over all rows; rows come by descending percentage.
    """
    counts = null_counts(df)
    return (
        counts.select(
            "column",
            "null_count",
            percent("null_count", "rows").alias("null_pct"),
        )
        .withColumn("gt_90pct_missing", F.coalesce(F.col("null_pct") > F.lit(threshold_pct), F.lit(False)))
        .orderBy(F.desc_nulls_last("null_pct"), F.asc("column"))
    )


def sparse_columns(df: DataFrame, threshold_pct: float = SPARSE_THRESHOLD_PCT) -> DataFrame:
    """Columns whose null share is strictly above the threshold."""
    return missing_report(df, threshold_pct).filter("gt_90pct_missing").select("column", "null_pct")


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of a column, null included."""
    return df.select(column).distinct()


def value_counts(df: DataFrame, column: str, dropna: bool = False) -> DataFrame:
    """Frequency per value, descending; the null group is kept unless ``dropna``."""
    src = df.filter(F.col(column).isNotNull()) if dropna else df
    return src.groupBy(column).agg(F.count(F.lit(1)).alias("count")).orderBy(F.desc("count"), F.asc_nulls_last(column))


def category_share(df: DataFrame, column: str = "PropertyType", value: str = RESIDENTIAL) -> DataFrame:
    """Rows equal to ``value`` and all others (null included), with shares rounded to 2 decimals."""
    counts = df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col(column) == F.lit(value)).alias("residential_rows"),
    ).withColumn("other_rows", F.col("total_rows") - F.col("residential_rows"))
    return counts.select(
        "total_rows",
        "residential_rows",
        "other_rows",
        rounded_percent("residential_rows", "total_rows", 2).alias("residential_pct"),
        rounded_percent("other_rows", "total_rows", 2).alias("other_pct"),
    )


def file_column_presence(df: DataFrame, file_column: str = "source_file") -> DataFrame:
    """Per file and column: the file's rows, the column's non-null values, and whether none are present.

    One grouped aggregate on the file name (map-side combined), then spread to
    one row per column.
    """
    per_file = df.groupBy(file_column).agg(
        F.count(F.lit(1)).alias("rows"), *[F.count(F.col(f"`{c}`")).alias(f"n{i}") for i, c in enumerate(df.columns)]
    )
    structs = [F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("non_null")) for i, c in enumerate(df.columns)]
    return per_file.select(file_column, "rows", F.inline(F.array(*structs))).select(
        file_column, "column", "rows", "non_null", (F.col("non_null") == 0).alias("absent")
    )


def repeated_rows(df: DataFrame, key: str = "ListingKey") -> DataFrame:
    """Rows, distinct rows, copies, distinct keys and keys on more than one row; exact.

    Rows are grouped by every column (nulls equal, zero of either sign equal),
    which is the one full-row shuffle an exact distinct count needs, with
    copies removed map-side first. The distinct rows are then grouped by key,
    so the second shuffle carries one row per distinct row and partial
    aggregation absorbs a hot key.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    per_row = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = per_row.groupBy(F.col(f"`{key}`")).agg(
        F.sum("_copies").alias("_key_rows"), F.count(F.lit(1)).alias("_key_distinct_rows")
    )
    return per_key.agg(
        F.coalesce(F.sum("_key_rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum("_key_distinct_rows"), F.lit(0)).cast("long").alias("distinct_rows"),
        F.count(F.col(f"`{key}`")).alias("distinct_keys"),
        F.count_if(F.col(f"`{key}`").isNotNull() & (F.col("_key_rows") > 1)).alias("repeated_keys"),
    ).select("rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("copies"), "distinct_keys", "repeated_keys")


def approx_distinct_counts(df: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct non-null values per column, with exact non-null counts.

    One wide aggregate keeps a HyperLogLog sketch of each column's 64-bit
    value hashes (``2^lg_config_k`` buckets, about 0.8% relative error at the
    default), so every task sends on a single row of compact sketches.
    Negative zero is folded into zero first so doubles are counted by value.
    """
    types = dict(df.dtypes)

    def hashed(name: str):
        c = F.col(f"`{name}`")
        if types[name] in ("double", "float"):
            c = F.when(c == 0, F.lit(0.0)).otherwise(c)
        return F.when(c.isNotNull(), F.xxhash64(c))

    aggs = []
    for i, name in enumerate(df.columns):
        sketch = F.hll_sketch_agg(hashed(name), lg_config_k)
        aggs += [F.count(F.col(f"`{name}`")).alias(f"n{i}"), F.hll_sketch_estimate(sketch).cast("double").alias(f"d{i}")]
    structs = [
        F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("non_null"), F.coalesce(f"d{i}", F.lit(0.0)).alias("distinct_estimate"))
        for i, c in enumerate(df.columns)
    ]
    return df.agg(*aggs).select(F.inline(F.array(*structs)))
