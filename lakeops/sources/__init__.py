"""Data sources and sinks: catalog tables, object stores and the object cache."""
