"""Track the lifecycle state transitions of job runs from a stream of status polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lead
from pyspark.sql.streaming import StreamingQuery

from lakeops.operators.joins import latest_per_key
from lakeops.sources.lakehouse import Lakehouse, Name
from lakeops.sources.load_tables import UpsertTable
from lakeops.streaming.triggers import Interval, start_stateful_stream

_KEYS = ["job_run_id", "life_cycle_state"]
_RUN_ID_RANGE_EXPRS = ["min(job_run_id)", "max(job_run_id)"]


def start_run_transitions_stream(
    lake: Lakehouse,
    polls_df: DataFrame,
    table: Name = "run_transitions",
    interval: Interval = None,
) -> StreamingQuery:
    """Start a stream that upserts entry and exit time, next state and poll count per run and state.

    Polls may be duplicated, out of order or arbitrarily late, so every poll stays in the state
    store. A late poll can reorder a run's states, so each micro-batch recomputes all transitions
    for its runs. It reads only the target files that cover the ID range of those runs.
    """
    states_df = (
        polls_df.select(*_KEYS, "polled_at")
        .dropDuplicates(["job_run_id", "polled_at"])
        .groupBy(*_KEYS)
        .agg(F.min("polled_at").alias("entered_at"), count("*").alias("n_polls"))
    )
    target = UpsertTable(lake, table, _KEYS, "load_no")
    target.prepare(with_next_state(states_df).schema)

    def upsert_transitions(updates_df: DataFrame, batch_id: int) -> None:
        in_run_id_range = col("job_run_id").between(
            *updates_df.selectExpr(*_RUN_ID_RANGE_EXPRS).first()
        )
        existing_df = target.read().filter(in_run_id_range).select(*updates_df.columns)
        existing_df = existing_df.join(updates_df, "job_run_id", "left_semi")
        latest_df = latest_per_key(
            existing_df.unionByName(updates_df), _KEYS, "n_polls"
        )
        target.upsert(with_next_state(latest_df), batch_id)

    return start_stateful_stream(
        states_df, upsert_transitions, lake.state_folder(str(target.name)), interval
    )


def with_next_state(states_df: DataFrame) -> DataFrame:
    """Add ``next_state`` and ``left_at`` to a DataFrame with one row per run and state."""
    run_window = Window.partitionBy("job_run_id").orderBy("entered_at")
    return states_df.withColumns(
        {
            "next_state": lead("life_cycle_state").over(run_window),
            "left_at": lead("entered_at").over(run_window),
        }
    )
