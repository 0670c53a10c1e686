"""Target table names derived from topic names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def table_name_for_topic(topic: str) -> str:
    """The default table name of a topic: every '.' and '-' becomes '_'; case is kept."""
    return topic.replace(".", "_").replace("-", "_")


def table_name_col(topic: Column) -> Column:
    """Column form of :func:`table_name_for_topic`."""
    return F.translate(topic, ".-", "__")
