"""Run a function of this package over a DataFrame's Arrow batches."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame

import dailypulse


@lru_cache(maxsize=1)
def package_archive() -> str:
    """A zip file with the source of this package."""
    package = Path(dailypulse.__file__).parent
    target = tempfile.mkdtemp(prefix="dailypulse-package-") + "/dailypulse-package"
    return shutil.make_archive(target, "zip", package.parent, package.name)


@lru_cache(maxsize=8)
def send_package(application: str, context) -> None:
    context.addPyFile(package_archive())


def map_batches(
    df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """``df.mapInArrow``, after sending this package to the executors, which may lack it."""
    context = df.sparkSession.sparkContext
    send_package(context.applicationId, context)
    return df.mapInArrow(function, schema)
