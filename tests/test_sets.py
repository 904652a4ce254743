"""Tests for ``IN`` and ``NOT IN`` filters with SQL null semantics."""

from __future__ import annotations

import time
from datetime import datetime, timedelta

import pytest

from lakeops import in_set, not_in_set
from lakeops.session import create_literal_df
from tests.support import assert_rows, get_executed_plan, settings

VALUES = [1, 1, 2, None]
MANY_VALUES = list(range(2, 1010))


def column(spark, values, name="v"):
    return create_literal_df(spark, [(value,) for value in values], f"{name} int")


@pytest.mark.parametrize("form", ["list", "generator", "frame"])
@pytest.mark.parametrize(
    ("members", "inside", "outside"),
    [
        ([1, 1, 7], [1, 1], [2]),
        ([1, None], [1, 1], []),
        ([None], [], []),
        ([], [], VALUES),
        (MANY_VALUES, [2], [1, 1]),
        ([*MANY_VALUES, None], [2], []),
    ],
)
def test_follows_sql_null_semantics(spark, form, members, inside, outside):
    convert = {
        "list": list,
        "generator": iter,
        "frame": lambda m: column(spark, m, "member"),
    }[form]
    df = column(spark, VALUES)
    assert_rows(in_set(df, "v", convert(members)), zip(inside))
    assert_rows(not_in_set(df, "v", convert(members)), zip(outside))


def test_in_set_rejects_string_and_multi_column_dataframe(spark):
    with pytest.raises(TypeError):
        in_set(spark.range(1), "id", "abc")
    with pytest.raises(ValueError, match="one column"):
        in_set(spark.range(1), "id", spark.sql("SELECT 1, 2"))


def test_large_set_is_not_broadcast(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        filtered_df = not_in_set(column(spark, VALUES), "v", column(spark, MANY_VALUES))
        assert "Broadcast" not in get_executed_plan(filtered_df)


@pytest.fixture
def machine_in_new_york():
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setenv("TZ", "EST5EDT")
        time.tzset()
        yield
    time.tzset()


@pytest.mark.parametrize("n_members", [1, 1000, 1001])
def test_timestamps_match_regardless_of_set_size(spark, machine_in_new_york, n_members):
    members = [datetime(2024, 1, 1) + timedelta(days=n) for n in range(n_members)]
    df = spark.sql("SELECT TIMESTAMP_NTZ '2024-01-01 00:00:00' AS at")
    assert (
        in_set(df, "at", members).count(),
        not_in_set(df, "at", members).count(),
    ) == (1, 0)
