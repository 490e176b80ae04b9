"""CSV copies of typed tables for use elsewhere, which read back as they were."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from homeledger.sources.sinks import observed

#: One dialect for both directions: a null is an empty field, an empty text is a pair of quotes.
_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
#: What the reader calls an empty field before it makes it null; it must differ from an empty text, and from all others.
_NOTHING = "\0 no value \0"


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read exported files with the types of the table that they came from."""
    return spark.read.options(**_DIALECT, emptyValue="", nullValue=_NOTHING, multiLine=True, mode="FAILFAST", enforceSchema=False).schema(schema).csv(path)


def _checksum(df: DataFrame) -> Column:
    """A sum over all rows that changes with any value, but not with the order of rows."""
    values = [part for c in df.columns for part in (F.col(f"`{c}`").isNull(), F.col(f"`{c}`"))]
    return F.sum(F.xxhash64(*values).cast("decimal(38,0)"))


def export_csv(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Write ``df`` to the new folder ``path`` as CSV files with a header, and return what is read back from them.

    Rows and values are counted on their way to the files and again in the files; a difference is an error. A file is
    read by one task, since texts may hold line breaks, so no file gets more than ``rows_per_file`` rows.
    """
    counted, written = observed(df, checksum=_checksum(df))
    counted.write.options(**_DIALECT, emptyValue='""', nullValue="", maxRecordsPerFile=rows_per_file).csv(path)
    back = read_export(df.sparkSession, path, df.schema)
    rows, checksum = back.agg(F.count(F.lit(1)), _checksum(back)).first()
    expected = written.get
    if (rows, checksum) != (expected["rows"], expected["checksum"]):
        raise ValueError(f"{path} holds other rows than were written: {rows} instead of {expected['rows']}, or changed values")
    return back
