"""Exceptions raised by lakeops. Spark exceptions propagate to the caller unchanged."""


class LakeopsError(Exception):
    """Base class for all lakeops exceptions."""


class InvalidTableName(LakeopsError, ValueError):
    """A table name has more than three dot-separated parts."""


class InvalidWriteMode(LakeopsError, ValueError):
    """The save mode is not supported by Spark."""


class TableNotFound(LakeopsError, LookupError):
    """The table or view does not exist in the catalog."""


class TableAlreadyExists(LakeopsError):
    """The target table of a create-only write already exists."""


class ColumnMismatch(LakeopsError, ValueError):
    """A DataFrame's columns do not match those of the target table."""


class UnsafeKey(LakeopsError, ValueError):
    """A key has an empty, ``.`` or ``..`` segment, which could allow path traversal."""


class InvalidJobConfig(LakeopsError, ValueError):
    """An ingestion job's configuration is invalid."""


class JobNotFound(LakeopsError, LookupError):
    """No ingestion job or job run exists with the given ID."""
