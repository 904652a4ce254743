"""Shared fixtures for the Spark session, lakehouse, object store and test tables."""

from __future__ import annotations

import pytest

from lakeops import Lakehouse, ObjectStore, build_session
from tests.awkward_tables import EDGE_CASE_TABLES, write_tables
from tests.support import data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": 8,
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.enabled": False,
        "spark.ui.showConsoleProgress": False,
        "spark.sql.ui.retainedExecutions": 10,
    }
    session = build_session("lakeops-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def lake(spark):
    return Lakehouse.sandbox(spark)


@pytest.fixture
def store(spark, tmp_path):
    return ObjectStore(spark, tmp_path, tasks=3)


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def tables(request, spark, tmp_path_factory):
    """Return a folder of standard tables, parametrized over realistic, edge-case and empty data."""
    if request.param == "sample":
        return data_folder("sf0.01")
    folder = tmp_path_factory.mktemp(request.param)
    write_tables(folder, EDGE_CASE_TABLES if request.param == "awkward" else {})
    return str(folder)
