"""Small edge-case datasets for the standard tables.

All rows, keys and corrupt files here are synthetic test data.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from lakeops.session import to_struct_type
from lakeops.sources.datasets import SCHEMAS

LARGE_INT = 2**62 + 1
MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
JANUARY = datetime(2024, 1, 20, 10, 30, 0, 123456)
MID_FEBRUARY = datetime(2024, 2, 15)
# This local time does not exist in North America: it falls in the daylight saving time gap.
MARCH = datetime(2024, 3, 10, 2, 30, 0, 1)


def write_tables(folder: Path, rows_by_table: Mapping[str, list[tuple]]) -> None:
    """Write every standard table as Parquet. Tables missing from ``rows_by_table`` are empty."""
    for table, schema in SCHEMAS.items():
        struct_type = to_struct_type(schema)
        records = [
            dict(zip(struct_type.names, row, strict=True))
            for row in rows_by_table.get(table, [])
        ]
        arrow_table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
        pq.write_table(arrow_table, folder / f"{table}.parquet")


def parquet_bytes(row_group_size: int | None = None, **columns) -> bytes:
    """Serialize the given columns to Parquet bytes."""
    sink = pa.BufferOutputStream()
    pq.write_table(pa.table(columns), sink, row_group_size=row_group_size)
    return sink.getvalue().to_pybytes()


def partially_corrupt_parquet() -> bytes:
    """Build a Parquet file with one ``id`` column, a valid footer and a corrupt second row group."""
    valid_bytes = parquet_bytes(row_group_size=100_000, id=range(200_000))
    offset = (
        pq.read_metadata(pa.BufferReader(valid_bytes))
        .row_group(1)
        .column(0)
        .data_page_offset
    )
    return valid_bytes[:offset] + b"\xff" * 64 + valid_bytes[offset + 64 :]


def result(task_id: int, attempt: int = 1, **overrides) -> tuple:
    """Build a ``task_results`` row from defaults and ``overrides``."""
    defaults = {
        "asset_id": 1,
        "step": "render",
        "status": "SUCCESS",
        "finished_at": JANUARY,
        "duration_ms": 1000,
        "gpu_load": 0.5,
        "error_text": None,
        "run_id": "nightly",
        "worker": "gpu-01",
        "input_bytes": 2048,
        "output_key": None,
        "reported_at": overrides.get("finished_at") or JANUARY,
    }
    return (task_id, attempt, *(defaults | overrides).values())


def make_asset(asset_id: int, **overrides) -> tuple:
    """Build an ``assets`` row from defaults and ``overrides``."""
    defaults = {
        "owner_id": 7,
        "parent_id": None,
        "title": "Kettle",
        "category": "props",
        "tags": ["b", "a"],
        "bbox": {"x": 1.5, "y": 2.0, "z": 0.1},
        "face_count": 100,
        "price": Decimal("9.99"),
        "props": '{"origin": {"tool": "lathe"}}',
        "model_key": "data/assets/a/model.obj",
        "created_date": date(2024, 2, 29),
        "updated_at": MARCH,
    }
    return (asset_id, *(defaults | overrides).values())


_RESULTS = [
    result(1, status="FAILURE", error_text='no "wood_12" in 3 sets\r\nline 2\n'),
    result(1, status="FAILURE", error_text='no "wood_12" in 3 sets\r\nline 2\n'),
    result(
        1, 2, finished_at=MID_FEBRUARY, status=None, duration_ms=None, gpu_load=None
    ),
    result(1, 3, finished_at=MARCH, run_id="Nightly", output_key="gone.bin"),
    result(
        2, 2, asset_id=LARGE_INT, step=None, status="FAILURE", error_text='"woodX ٣'
    ),
    result(
        2,
        1,
        asset_id=LARGE_INT,
        step=None,
        reported_at=MARCH,
        duration_ms=-1,
        error_text="",
    ),
    result(3, asset_id=None, status="FAILURE", finished_at=None, duration_ms=2**40),
    result(4, asset_id=None, output_key="gone.bin", finished_at=MARCH, step=None),
    result(5, asset_id=99, status="success", reported_at=JANUARY + 24 * HOUR),
    result(
        6, asset_id=99, reported_at=JANUARY + 24 * HOUR + MICROSECOND, input_bytes=0
    ),
    result(7, asset_id=2, reported_at=JANUARY - HOUR, status="FAILURE", worker=None),
    result(8, asset_id=2, reported_at=JANUARY - HOUR - MICROSECOND, input_bytes=-5),
    result(
        9,
        finished_at=datetime(2024, 2, 1, 0, 59),
        reported_at=datetime(2024, 1, 31, 23, 59),
    ),
    result(10, finished_at=datetime(2024, 1, 31), reported_at=datetime(2024, 2, 1)),
    result(
        11,
        step="convert",
        output_key="data/assets/a/model.obj",
        finished_at=MARCH + HOUR,
    ),
    result(
        LARGE_INT,
        finished_at=MARCH,
        worker="new",
        input_bytes=None,
        output_key="",
        step="",
    ),
    result(12, finished_at=datetime(1960, 1, 1), reported_at=MARCH, status="FAILURE"),
]

_ASSETS = [
    make_asset(1, title="  \tΟΔΟΣ 🧊 ", tags=["é", "", None, "Z", "é", "🧊", "\uffee"]),
    make_asset(
        2,
        parent_id=1,
        face_count=900,
        props='{"origin": {"tool": 5}}',
        tags=[],
        owner_id=None,
    ),
    make_asset(
        3,
        parent_id=2,
        props='{"origin": {"tool": "x"}} x',
        tags=[None],
        category="décor",
    ),
    make_asset(
        4,
        parent_id=4,
        props="",
        bbox={"x": None, "y": None, "z": None},
        category="Décor",
    ),
    make_asset(
        5, parent_id=6, props='[{"origin": {"tool": "x"}}]', category="tiles\\floors"
    ),
    make_asset(
        6, parent_id=5, model_key="data/assets/a", created_date=date(2024, 1, 1)
    ),
    make_asset(
        7, parent_id=5, model_key="data/assets/[a]/*.obj", category='12" figures'
    ),
    make_asset(
        8, parent_id=404, model_key="data/assets/a/empty.obj", price=Decimal("0.00")
    ),
    make_asset(
        9, model_key="../data/assets/a/model.obj", price=Decimal("-99999999.99")
    ),
    make_asset(-1, parent_id=3, model_key="deleted.obj", props='{"origin": "tool"}'),
    (LARGE_INT, *[None] * 12),
]

_JSON_LINES = [
    '{"task_id": 1, "attempt": 1, "step": "é\\n\\"", "finished_at": "2024-03-10T02:30:00.1"}',
    '{"task_id": 1, "attempt": 1, "step": "é\\n\\"", "finished_at": "2024-03-10T02:30:00.1"}',
    ' \t{"task_id": 9223372036854775807, "gpu_load": 1, "duration_ms": -1, "error_text": ""} ',
    '{"gpu_load": 0.30000000000000004, "Task_Id": 5, "": null, "a.b": {"task_id": [1, "x"]}}',
    '{"gpu_load": 1e-3, "queue": 3, "status": null, "error_text": "a\u2028b"}',
    "{}",
    "",
    "   ",
    "\t",
    '{"task_id": 9223372036854775808}',
    '{"attempt": 2147483648}',
    '{"task_id": "1"}',
    '{"task_id": 1.5}',
    '{"task_id": true}',
    '{"step": 5}',
    '{"step": ["render"]}',
    '{"gpu_load": "0.5"}',
    '{"finished_at": "2024-02-30T00:00:00"}',
    '{"finished_at": "2024-02-01 00:00:00"}',
    '{"finished_at": "2024-02-01T24:00:00"}',
    '{"finished_at": "2024-02-01T00:00:00Z"}',
    '{"finished_at": "2024-02-01T00:00:00.1234567"}',
    '{"finished_at": 1700000000}',
    '{"task_id": 1} trailing',
    '{"task_id": 1}{"task_id": 2}',
    '{"task_id": 1},{"task_id": 2}',
    '{"task_id": 1}]',
    '[{"task_id": 1}]',
    "{'task_id': 1}",
    '{"task_id": 01}',
    '{"task_id": 1',
    "null",
    "42",
]

_CSV_HEADER = (
    "task_id,attempt,asset_id,step,status,finished_at,duration_ms,gpu_load,error_text"
)
_CSV_RECORDS = [
    _CSV_HEADER,
    '1,1,2,render,FAILURE,2024-03-10T02:30:00.000001,5,0.25,"a,b\r\nc ""d""\n"',
    '2,1,,"", x ,,-1,1,D:\\scratch\\',
    ',,,,,,,,""',
    "",
    '"3","1","2","#","\\","2024-01-01T00:00:00","5",".5","\\"',
    "4,1,2,render",
    "5,1,2,render,SUCCESS,,5,0.5,,",
    "6, 1,2,render,SUCCESS,,5,0.5,",
    "7,2147483648,2,render,SUCCESS,,5,0.5,",
    "8,1,2,render,SUCCESS,2024-02-30T00:00:00,5,0.5,",
    "9,1,2,render,SUCCESS,,12.5,0.5,",
    "10,1,2,render,SUCCESS,,5,NaN,",
    '11,1,2,render,SUCCESS,,5,0.5,"50%\r"',
    "," * 21_000,
    " ",
    _CSV_HEADER,
]

_RECORD_FILE = parquet_bytes(
    queue=["bulk", None],
    finished_at=[MARCH, None],
    task_id=[LARGE_INT, None],
    step=["", "rig"],
)

_LANDING_FILES = [
    ("runs/a/all.json", JANUARY, "\n".join(_JSON_LINES).encode()),
    (
        "runs/a/x=1/100% +[1]{a,b}*?#.json",
        MARCH,
        "\r\n".join([*_JSON_LINES, ""]).encode(),
    ),
    (
        "runs/a/12:30/at 12:30:00.json",
        MID_FEBRUARY,
        b'{"task_id": 2, "queue": "bulk"}\n',
    ),
    ("runs/a/a%20b/模型\\é.json", MID_FEBRUARY + MICROSECOND, b'{"task_id": 3}\n'),
    ("runs/a-old/early.json", MID_FEBRUARY - MICROSECOND, b'{"task_id": 4}\n'),
    ("runs/[a]/in.json/deep.json", JANUARY, b'{"task_id": 5}\n'),
    ("runs/a/empty.json", JANUARY, b""),
    ("runs/a/upper.JSON", JANUARY, b'{"task_id": 6}\n'),
    ("runs/a/_x=1/hidden.json", JANUARY, b'{"task_id": 7}\n'),
    ("runs/a/_metadata.json", JANUARY, b'{"task_id": 8}\n'),
    ("runs/a/.hidden.json", JANUARY, b'{"task_id": 9}\n'),
    ("runs/a/unix.csv", JANUARY, "\n".join(_CSV_RECORDS).encode()),
    ("runs/a/a b+c%/dos [1].csv", MARCH, "\r\n".join(["", *_CSV_RECORDS, ""]).encode()),
    ("runs/a/header.csv", JANUARY, _CSV_HEADER.encode()),
    ("runs/a/numbers.csv", JANUARY, b"\r\n1,1,1,,,,1,1,\r\n2,2,2,,,,2,2,\r\n"),
    ("runs/a/empty.csv", JANUARY, b""),
    ("runs/a/a b+c%20/12:30.parquet", JANUARY, _RECORD_FILE),
    ("runs/a/strangers.parquet", JANUARY, parquet_bytes(queue=["bulk"])),
    ("runs/a/cut.parquet", JANUARY, _RECORD_FILE[:-9]),
    ("runs/a/empty.parquet", MARCH, b""),
    ("runs/a/log.txt", JANUARY, "one\r\n\r\n\n \ttwo\u2028\x0c \nsame\nsame".encode()),
    ("runs/a/marked.txt", JANUARY, "\ufefffirst\nlast\r".encode()),
    ("runs/a/blank.txt", JANUARY, b"\n"),
    ("runs/b/empty.txt", JANUARY, b""),
    ("runs/b/junk.orc", JANUARY, b"ORC, but not really"),
]

_INGEST_JOBS = [
    (
        1,
        "a",
        "runs/a",
        "a-results",
        None,
        None,
        None,
        None,
        None,
        JANUARY,
        MID_FEBRUARY,
    ),
    (2, "a", "runs/a/", "A.results", "", "", "", "text", "", MARCH, None),
    (
        3,
        "a",
        "runs/a/",
        "é 🧊",
        "raw data",
        "other",
        "now and then",
        "csv",
        "pool",
        JANUARY,
        None,
    ),
    (4, "a", "runs/a/", "fast", None, None, "1 minute", "parquet", None, JANUARY, None),
    (5, "a", "runs/a/", "sheets", None, None, None, "JSON", "pool", JANUARY, None),
    (6, "[a]", "runs/[a]", "", None, None, None, "json", None, JANUARY, None),
    (7, "b", "runs/b", "x" * 300, None, None, None, "orc", None, JANUARY, None),
    (8, "c", "runs/c", "nothing_yet", None, None, None, "json", None, JANUARY, None),
    (9, "d", "", "nowhere", None, None, None, "json", None, JANUARY, None),
    (10, "d", "runs/b/../a", "nowhere", None, None, None, "json", None, JANUARY, None),
    (11, "e", "runs/a/all.json", "file", None, None, None, "json", None, JANUARY, None),
    (12, "f", "runs/a/_x=1", "hidden", None, None, None, "json", None, JANUARY, None),
]

_RUN_POLLS = [
    (1, 1, JANUARY, "PENDING", None, 0, 0),
    (1, 1, JANUARY + MICROSECOND, "RUNNING", None, 1710037800001, None),
    (1, 1, JANUARY + MICROSECOND, "RUNNING", None, 1710037800001, None),
    (1, 1, MID_FEBRUARY, "PENDING", None, 1710037800001, 0),
    (1, 1, MARCH, "TERMINATED", "SUCCESS", 1710037800001, 1710037800006),
    (2, 1, JANUARY, "TERMINATED", "SUCCESS", 5, 9),
    (2, 2, MARCH, "SKIPPED", None, -1, None),
    (3, None, MARCH, "running", "FAILED", 9, 5),
    (4, 404, MARCH, "INTERNAL_ERROR", None, 1, 1),
]

_OBJECTS = {
    "top.json": b'{"name": "Top", "faces": 1.5, "rigged": "yes", "materials": {}}',
    "data/assets/a/model.obj": b"v 1\r\nv 1\nvn 1\n v 1\nV 1\n\nf 1\nf \nf",
    "data/assets/a/empty.obj": b"",
    "data/assets/a/meta.json": (
        b'{\n"name": "A", "faces": 12,\n"rigged": true, "materials": [1, null]}'
    ),
    "data/assets/a/_cut.json": b'{"name": "A"',
    "data/assets/[a]/*.obj": b"v 1\n",
    "data/assets/a b/.50% #1?:\\\n模型.bin.gz": bytes(range(256)),
    "data/assets_old/x": b"x",
    "data/processed/counts.csv": (
        b'Id,id ,"a,""b""",ID_,,\r\n1,,3\r\n\r\n1,,3\n"4",-5,""\n1,2\n1,x,3'
    ),
    "data/processed/blank.csv": b"\na,b,c\n1,2,3\n9223372036854775808,1,1\n",
    "data/processed/empty.csv": b"",
    "data/processed_old/_SUCCESS": b"",
    "data/processed.csv": '"two\nlines",🧊,é\n7,8,9'.encode(),
    "data/analytics/user_metrics/_hidden.parquet": parquet_bytes(
        credits=[0.5], owner_id=[LARGE_INT]
    ),
    "data/analytics/user_metrics/d=1/other.parquet": parquet_bytes(other=[1, 2]),
    "data/analytics/user_metrics/cut.parquet": parquet_bytes(owner_id=[1])[:-3],
    "data/analytics/user_metrics/empty.parquet": b"",
}

_REQUESTED_KEYS = [
    *_OBJECTS,
    *(
        None,
        "",
        "/",
        "d",
        "data",
        "data/",
        "data/assets/a",
        "data/assets/a/",
        "data/assets_ol",
    ),
    *(
        "/top.json",
        "./top.json",
        "top.json/",
        "top.json/x",
        "TOP.json",
        "top.json ",
        "x" * 300,
    ),
    *(
        "data//assets/a/model.obj",
        "data/assets/a/*",
        "deleted.obj",
        "deleted.csv",
        "deleted.json",
    ),
]

_REQUESTS = [
    (JANUARY + n * HOUR * 40, None, operation, key, update_cache)
    for n, key in enumerate(_REQUESTED_KEYS)
    for operation in ("get", "exists", "dir_exists", "list")
    for update_cache in (None, n % 2 == 0 or str(key).endswith(".csv"))
]

_CACHE_ENTRIES = [
    (-5, "data/assets/a/model.obj", MARCH, b"v old\n"),
    (0, "data/assets/a/model.obj", JANUARY, b""),
    (3, "top.json", JANUARY, _OBJECTS["top.json"].replace(b"Top", b"Old")),
    (4, "data/assets_old/x", JANUARY, b"x"),
    (5, "deleted.obj", JANUARY, b"f 1\n"),
    (6, "deleted.csv", JANUARY, b"a,b,c\n1,2,3\n"),
    (7, "deleted.json", JANUARY, b"{}"),
    (LARGE_INT, "data/processed/counts.csv", JANUARY, b"a,b,c\n0,0,0\n"),
]

_LOCAL_FILES = {
    "out/one": b"1",
    "out/two": b"22",
    "out/.empty": b"",
    "mirror/data/assets/a/model.obj": _OBJECTS["data/assets/a/model.obj"].upper(),
    "mirror/data/assets/a/empty.obj": b"",
    "mirror/data/assets_old/x": b"longer",
    "mirror/_new/é": b"",
    "mirror_old/x": b"x",
}

_UPLOAD_TASKS = [
    (9, "out/one", "new/a", None),
    (1, "out/missing", "new/a", True),
    (2, "out/two", "new/a", False),
    (3, "out/one", "new/b", False),
    (4, "out/.empty", "new/b", True),
    (5, "out/two", "new/b", False),
    (6, "out/one", "top.json", None),
    (7, "out", "data/assets_old/x", True),
    (8, None, "new/c", True),
    (10, "out/one", "../outside", True),
    (11, None, None, True),
    (12, "out/../out/one", "new/d", True),
    (13, "out/two", "data/assets/a/empty.obj", True),
    (14, "out/one", "new/e/", True),
]

_TABLE_NAMES = [
    *(
        None,
        "",
        ".",
        "..",
        "...",
        "t",
        "T",
        "t ",
        "s.t",
        "s-t",
        "S_T",
        "c.s.t",
        "a.b.c.d",
        "s.",
    ),
    *("`s.t`", "É", "é", "🧊", "t' OR '1'='1", "a\nb", "\u212a"),
]

_TABLE_REQUESTS = [
    (name, *arguments)
    for name in _TABLE_NAMES
    for arguments in ((None, None), ("", ""), ("s", None), ("S", "c"))
]

EDGE_CASE_TABLES = {
    "task_results": _RESULTS,
    "assets": _ASSETS,
    "landing_files": _LANDING_FILES,
    "ingest_jobs": _INGEST_JOBS,
    "run_polls": _RUN_POLLS,
    "catalog_tables": [
        ("main", "silver", "t", "MANAGED", MARCH),
        ("main", "silver", "T", "VIEW", None),
        ("main", "silver", "é", "MANAGED", datetime(1, 1, 1)),
        ("main", "silver", "k", "MANAGED", datetime(9999, 12, 31, 23, 59, 59, 999999)),
        ("c", "s", "t", "EXTERNAL", JANUARY),
    ],
    "table_requests": [(n, *request) for n, request in enumerate(_TABLE_REQUESTS)],
    "bucket_objects": [(key, len(body), MARCH, body) for key, body in _OBJECTS.items()],
    "object_requests": [(-n, *request) for n, request in enumerate(_REQUESTS)],
    "cache_entries": _CACHE_ENTRIES,
    "local_files": [(path, JANUARY, body) for path, body in _LOCAL_FILES.items()],
    "upload_tasks": _UPLOAD_TASKS,
}
