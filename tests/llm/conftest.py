import pytest


@pytest.fixture(scope="session")
def frame(spark):
    """Small made-up tables from rows and a schema."""
    return spark.createDataFrame
