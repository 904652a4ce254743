"""Tests comparing prefix and folder lookups with brute-force results on near-identical keys."""

from __future__ import annotations

import random
from itertools import product

import pytest
from pyspark.sql.functions import col

from lakeops.functions.keys import is_safe, is_safe_key, uri_to_key
from lakeops.operators.inventory import folders_exist, list_prefixes
from lakeops.session import create_literal_df
from lakeops.sources.object_store import INVENTORY_SCHEMA
from tests.support import assert_rows

TEXTS = [
    "".join(chars) for length in range(6) for chars in product("a🧊/.", repeat=length)
]
KEYS = random.Random(0).sample([text for text in TEXTS if is_safe(text)], 150)


@pytest.fixture(scope="module")
def inventory(spark):
    return create_literal_df(spark, [(key, 1, None) for key in KEYS], INVENTORY_SCHEMA)


@pytest.fixture(scope="module")
def asked(spark):
    return create_literal_df(spark, zip(TEXTS), "object_key string")


def test_list_prefixes_returns_matching_keys(asked, inventory):
    listing_df = list_prefixes(asked.union(asked), inventory).select(
        "prefix", "object_key"
    )
    assert_rows(
        listing_df,
        [(text, key) for text in TEXTS for key in KEYS if key.startswith(text)],
    )


def test_folders_exist_counts_objects_per_folder(asked, inventory):
    def count_objects(folder):
        return sum(key.startswith(folder.removesuffix("/") + "/") for key in KEYS)

    counts_df = folders_exist(asked, inventory).select("object_key", "n_objects")
    assert_rows(counts_df, [(text, count_objects(text)) for text in TEXTS])


def test_scalar_and_column_key_validation_agree(asked):
    validated_df = asked.withColumn("safe", is_safe_key(col("object_key")))
    assert_rows(validated_df, [(text, is_safe(text)) for text in TEXTS])
    assert all(map(is_safe, ["a", "...", ".a/b.", "a b/_c"]))
    assert not any(map(is_safe, [None, "", "/a", "a/", "a//b", "./a", "a/.."]))


@pytest.mark.parametrize("root_path", ["", "/in", "/in/coming"])
def test_uri_to_key_handles_all_uri_formats(spark, root_path):
    base_uris = ["file:", "file://", "s3a://bucket", "hdfs://name-node:8020"]
    keys = {"a/b+c:d": "a/b+c:d", "a%20b/+%25": "a b/+%"}
    uris = [
        (f"{base_uri}{root_path}/{encoded}",)
        for base_uri in base_uris
        for encoded in keys
    ]
    keys_df = create_literal_df(spark, uris, "uri string").select(
        uri_to_key(col("uri"), root_path)
    )
    assert_rows(keys_df, list(zip(keys.values())) * len(base_uris))
