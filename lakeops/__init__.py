"""Common lakehouse operations as Spark jobs: SQL, tables, objects, caching and file ingestion."""

import sys

from pyspark import cloudpickle

from lakeops.operators.batches import assign_batches, map_batches, process_batches
from lakeops.operators.sets import in_set, not_in_set
from lakeops.session import build_session
from lakeops.sources.cache import ObjectCache
from lakeops.sources.file_cache import FileCache
from lakeops.sources.lakehouse import Lakehouse
from lakeops.sources.object_store import ObjectStore, ObjectTable, read_objects
from lakeops.streaming.jobs import IngestOptions

__all__ = [
    "FileCache",
    "IngestOptions",
    "Lakehouse",
    "ObjectCache",
    "ObjectStore",
    "ObjectTable",
    "assign_batches",
    "build_session",
    "in_set",
    "map_batches",
    "not_in_set",
    "process_batches",
    "read_objects",
]

# Pickle the few functions that run in Python tasks by value, so that executors do not need
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
