"""Locate the landed tables of a data folder: ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from tidemark.schemas import ENVELOPE


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one landed table."""
    return spark.read.parquet(table_path(data_dir, name))


def load_topic(spark: SparkSession, data_dir: str, name: str = "order_topic") -> DataFrame:
    """Batch read of landed topic messages with the envelope columns.

    Record times stored without a zone (``TIMESTAMP_NTZ``) are read as UTC wall-clock time,
    never in the session's time zone.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*[_as_envelope(df, f.name, f.dataType) for f in ENVELOPE.fields])


def _as_envelope(df: DataFrame, name: str, data_type):
    column = df[name]
    if isinstance(df.schema[name].dataType, TimestampNTZType):
        column = F.convert_timezone(F.lit("UTC"), F.current_timezone(), column)
    return column.cast(data_type).alias(name)
