"""Read the activity tables with fixed schemas.

Reading with an explicit schema skips inference, keeps types stable (a string
day partition would otherwise come back as DATE) and lets Parquet prune columns
and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dailypulse.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One of the activity tables under ``base_dir``, with its fixed schema."""
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name])
    return reader.parquet(table_path(base_dir, name))


def stream_files(spark: SparkSession, schema: str, folder: str, glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet files below ``folder`` as a stream, or only those of the tables in it that
    ``glob`` matches.  A table is one file or a folder of files."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A stream takes the path of a single file only as a pattern, which the braces make of any name.
    return reader.parquet(f"{folder.rstrip('/')}/{{{glob}}}" if glob else folder)
