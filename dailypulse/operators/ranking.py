"""Positions in a total order, computed without funnelling rows into one task.

``row_number()`` over a window with no partition moves every row to a single
task.  Instead rows are range partitioned on the composite key (including the
unique tie-break, so a heavily tied score is still split across ranges), each
range is numbered on its own, and a range's first position is the number of
rows in the ranges before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dailypulse.operators.joins import join_bounded
from dailypulse.workspace import new_dir


def with_position(
    df: DataFrame,
    order: list[str],
    pos_col: str = "pos",
    rows_per_range: int = 1_000_000,
    pos_type: str = "int",
) -> DataFrame:
    """Add the 0-based position of each row under ascending ``order``, nulls last.

    ``order`` must be total (end with a unique column).  Rows are range
    partitioned on the order (Spark samples the bounds), sorted within each
    range, and numbered there; a range's first position is the number of rows
    in the ranges before it.  The
    numbered rows are written once and the ranges counted on that copy, because
    a second shuffle would sample other bounds.
    """
    cols = [F.asc_nulls_last(c) for c in order]
    n = df.count()
    ranges = max(1, -(-n // rows_per_range))
    pid = F.spark_partition_id()
    # monotonically_increasing_id holds the partition id above bit 33 and the
    # row's index within its partition below it.
    local = F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33)
    ranged = (
        df.repartitionByRange(ranges, *cols)
        .sortWithinPartitions(*cols)
        .withColumn("__range", pid)
        .withColumn("__local", local)
    )
    path = new_dir(df.sparkSession, "positions")
    ranged.write.parquet(path)
    ranged = df.sparkSession.read.schema(ranged.schema).parquet(path)
    sizes = ranged.groupBy("__range").agg(F.count(F.lit(1)).alias("__n"))
    starts = sizes.select(
        "__range",
        (F.sum("__n").over(Window.orderBy("__range")) - F.col("__n")).alias("__start"),
    )
    return (
        join_bounded(ranged, starts, "__range", ranges)
        .withColumn(pos_col, (F.col("__start") + F.col("__local")).cast(pos_type))
        .drop("__range", "__local", "__start")
    )


def with_previous(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    bucket: Column,
    values: list[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add the previous row's ``values`` within ``keys`` under ascending ``order``.

    A plain ``lag`` over ``partitionBy(keys)`` sorts a whole key in one task, and
    one key (a topic partition, a retried body) may hold a large share of the
    rows.  ``bucket`` must never decrease along ``order`` (for example the day of
    the first order column): rows are lagged inside (keys, bucket), and the first
    row of a bucket takes the last row of the nearest earlier non-empty bucket,
    found on a per-bucket summary that is small.
    """
    b = df.withColumn("__b", bucket)
    inner = Window.partitionBy(*keys, "__b").orderBy(*order)
    lagged = b.withColumn("__rn", F.row_number().over(inner))
    for v in values:
        lagged = lagged.withColumn(prefix + v, F.lag(v).over(inner))
    last = b.groupBy(*keys, "__b").agg(
        F.max_by(F.struct(*values), F.struct(*order)).alias("__last")
    )
    carried = last.select(
        *keys, "__b",
        F.lag("__last").over(Window.partitionBy(*keys).orderBy("__b")).alias("__carry"),
    )
    joined = lagged.join(carried, [*keys, "__b"], "left")
    for v in values:
        joined = joined.withColumn(
            prefix + v,
            F.when(F.col("__rn") == 1, F.col("__carry")[v]).otherwise(F.col(prefix + v)),
        )
    return joined.drop("__b", "__rn", "__carry")
