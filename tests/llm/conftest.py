import pytest


@pytest.fixture
def rows(spark):
    """Make a table of the given rows, spread over several partitions."""

    def make(data, schema, parts=3):
        return spark.createDataFrame(data, schema).repartition(parts)

    return make
