"""Use fewer shuffle partitions for the corpus operator tests, since their datasets are tiny."""

from __future__ import annotations

import pytest

from tests.support import settings


@pytest.fixture(scope="module")
def spark(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        yield spark
