"""Tests that compare strict JSON parsing with the standard library on randomly corrupted lines."""

from __future__ import annotations

import json
import random

from lakeops.operators.records import parse_json_lines
from lakeops.session import to_struct_type, create_literal_df
from lakeops.sources.datasets import RECORD_SCHEMA
from tests.brute_force import parse_json_line

# This record and the mutations applied to it are synthetic test data.
RECORD = {
    "task_id": 922337203685477580,
    "attempt": 214748364,
    "step": "é\n",
    "finished_at": "2024-02-29T23:59:59.5",
    "gpu_load": 0.25,
    "error_text": None,
    "more": {"tags": [1, "a", True]},
}
JSON_FRAGMENTS = [
    *'{}[]",:\\ \t0189.-+e',
    "null",
    "true",
    "NaN",
    "\\u00e9",
    "/**/",
    "'",
    "\0",
    "",
]


def generate_malformed_lines(n_lines):
    rng = random.Random(0)
    for _ in range(n_lines):
        line = json.dumps(dict(rng.sample(list(RECORD.items()), rng.randint(1, 3))))
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(line) + 1)
            line = (
                line[:pos] + rng.choice(JSON_FRAGMENTS) + line[pos + rng.randrange(2) :]
            )
        yield line


def test_parsing_corrupted_lines_matches_standard_library(spark):
    lines_df = create_literal_df(
        spark, zip(generate_malformed_lines(20_000)), "raw_line string"
    )
    field_names = to_struct_type(RECORD_SCHEMA).names
    seen_reasons = set()
    for row in parse_json_lines(lines_df, RECORD_SCHEMA).collect():
        reason, record, extra = parse_json_line(row.raw_line, RECORD_SCHEMA)
        seen_reasons.add(reason)
        assert row.reason == reason, row.raw_line
        if reason is None:
            assert tuple(row[name] for name in field_names) == record, row.raw_line
            rescued = json.loads(row.rescued or "{}")
            assert json.dumps(rescued, sort_keys=True) == json.dumps(
                extra, sort_keys=True
            )
    assert seen_reasons == {None, "malformed", "wrong_type"}


def test_rescued_data_preserves_numeric_literals(spark):
    extra = '"more":{"a":[1.0,-0,1e400,0.1234567890123456789012345678901234567890],"task_id":"1"}'
    lines_df = create_literal_df(
        spark, [(f'{{"task_id": 1, {extra}}}',)], "raw_line string"
    )
    assert parse_json_lines(lines_df, RECORD_SCHEMA).first().rescued == f"{{{extra}}}"
