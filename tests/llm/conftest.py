import pytest


@pytest.fixture(scope="session")
def table(spark):
    """Make a table from rows that a test states, in a few partitions."""
    return lambda rows, schema: spark.createDataFrame(rows, schema).repartition(3)
