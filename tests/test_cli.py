"""Tests for the CLI, run in-process with the shared Spark session."""

from __future__ import annotations

import uuid

import pytest

from lakeops.cli import main, get_builtin_jobs
from lakeops.session import create_literal_df
from tests.awkward_tables import EDGE_CASE_TABLES, write_tables
from tests.support import data_folder, read_files, collect_rows, write_files


@pytest.fixture
def lakeops(spark, tmp_path):
    """Return a function that runs CLI commands against an isolated schema."""
    common_args = ["--schema", f"cli_{uuid.uuid4().hex}", "--root", tmp_path / "lake"]
    return lambda *args: main([str(arg) for arg in (*args, *common_args)])


def test_help_describes_all_builtin_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    help_text = capsys.readouterr().out
    assert "usage_per_folder" in get_builtin_jobs()
    assert all(f"{name}\n    " in help_text for name in get_builtin_jobs())


def test_job_output_table_can_be_queried(lakeops, spark, tmp_path):
    assert (
        lakeops("run", "runs_per_job", data_folder("sf0.001"), "--output-table", "runs")
        == 0
    )
    query = "SELECT count(*) AS n, ? AS note FROM runs"
    assert lakeops("sql", query, "it's bound", "--output", tmp_path / "result") == 0
    assert collect_rows(spark.read.parquet(str(tmp_path / "result"))) == [
        (20, "it's bound")
    ]


def test_job_retains_tables_only_with_keep_flag(lakeops, spark, tmp_path):
    write_tables(tmp_path, EDGE_CASE_TABLES)
    fetch_counts = []
    for n, options in enumerate([[], ["--keep"], ["--keep"]]):
        lakeops(
            "run",
            "measure_new_models",
            tmp_path,
            *options,
            "--output",
            tmp_path / str(n),
        )
        served_df = spark.read.parquet(str(tmp_path / str(n)))
        fetch_counts.append(served_df.filter("served_from = 'bucket'").count())
    assert fetch_counts == [2, 2, 0]
    assert not spark.catalog.listDatabases("sandbox_*")


def test_copy_skips_existing_files_and_sync_updates_them(lakeops, tmp_path, capsys):
    write_files(tmp_path, {"from/a": b"new", "from/b/c": b"", "to/a": b"old"})
    assert lakeops("copy", tmp_path / "from", tmp_path / "to") == 0
    assert read_files(tmp_path / "to") == {"a": b"old", "b/c": b""}
    assert lakeops("sync", tmp_path / "from", tmp_path / "to") == 0
    assert read_files(tmp_path / "to") == read_files(tmp_path / "from")
    capsys.readouterr()
    lakeops("list", tmp_path / "to", "b")
    assert "b/c" in capsys.readouterr().out


def test_upload_continues_past_missing_file_and_exits_nonzero(lakeops, spark, tmp_path):
    write_files(tmp_path, {"disk/a": b"a"})
    schema = "upload_id int, local_path string, object_key string"
    tasks_df = create_literal_df(spark, [(1, "a", "x"), (2, "absent", "y")], schema)
    tasks_df.write.parquet(str(tmp_path / "tasks"))
    assert (
        lakeops("upload", tmp_path / "tasks", tmp_path / "disk", tmp_path / "bucket")
        == 1
    )
    assert read_files(tmp_path / "bucket") == {"x": b"a"}


def test_ingest_resumes_and_status_reports_each_run(lakeops, spark, tmp_path):
    write_files(tmp_path, {"landing/run/a.csv": "id\n1\n2\nx\n"})
    for folder in ("run", "run/"):
        lakeops(
            "ingest",
            tmp_path / "landing",
            folder,
            "t",
            "--format=csv",
            "--columns=id int",
        )
    lakeops("status", "--output", tmp_path / "status")
    status_df = spark.read.parquet(str(tmp_path / "status"))
    assert collect_rows(status_df, "start_no", "n_rows", "n_rejected") == [
        (1, 2, 1),
        (2, 0, 0),
    ]


def test_invalid_request_exits_with_error_message(lakeops, capsys):
    with pytest.raises(SystemExit) as exc_info:
        lakeops("sql", "SELECT 1 AS n", "--output-table", "a.b.c.d")
    assert exc_info.value.code == 2
    assert "a.b.c.d" in capsys.readouterr().err
