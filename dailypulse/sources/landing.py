"""The collector's landing folder: raw request bodies with their arrival time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dailypulse.schemas import APP_LOGS
from dailypulse.sources.tables import stream_files


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """Raw bodies, unparsed and untrimmed, with a fixed two-column schema."""
    return spark.read.schema(APP_LOGS).parquet(path)


def stream_landing(spark: SparkSession, folder: str, glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """New landing files as a stream, in arrival order, with the fixed schema."""
    return stream_files(spark, APP_LOGS, folder, glob, max_files_per_trigger)
