"""Spark session settings for the text operator tests."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.support import settings


@pytest.fixture
def spark(spark: SparkSession) -> Iterator[SparkSession]:
    """Yield the shared session with fewer shuffle partitions, since each one costs a Python task."""
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        yield spark
