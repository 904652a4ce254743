"""Registry of persisted ingestion job definitions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lakeops.errors import JobNotFound
from lakeops.session import create_literal_df
from lakeops.sources.datasets import SCHEMAS
from lakeops.sources.lakehouse import Lakehouse, Name
from lakeops.streaming.jobs import DEFAULT_FORMAT, SERVERLESS, IngestJob, define_jobs
from lakeops.streaming.triggers import Interval
