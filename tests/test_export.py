"""Exported CSV files read back as the tables that they came from."""

import datetime
import os

import pytest
from homeledger.sources import export


def test_every_value_survives_the_export(spark, scratch):
    # made-up texts that CSV files often lose
    texts = [None, "", " ", " a ", "NA", "null", "007", 'say "hi"', '"', '""', "a,b", "back\\slash", '\\"', "two\nlines", "two\r\nlines", "old\rmac", "\n", "é 東京 🙂", "#x", "\t"]
    day = datetime.datetime(2024, 2, 29, 23, 59, 59, 123456)
    rows = [(t, 0.1 + i * 1e-17 if i else -1.5e300, 2**53 + i, None if i % 3 else day, bool(i % 2), t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "a string, b double, c long, d timestamp_ntz, e boolean, `f.g` string")
    back = export.export_csv(df, os.path.join(scratch, "out"), rows_per_file=3)
    assert back.schema == df.schema
    assert sorted(map(tuple, back.collect()), key=lambda r: r[2]) == rows


def test_changed_values_are_an_error(spark, scratch, monkeypatch):
    read = export.read_export
    monkeypatch.setattr(export, "read_export", lambda *a: read(*a).selectExpr("id + 1 AS id"))
    with pytest.raises(ValueError, match="changed values"):
        export.export_csv(spark.range(3), os.path.join(scratch, "out"))
