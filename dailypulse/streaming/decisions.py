"""What a watermarked stream decides about each launch of a recorded topic.

The topic comes in slices of broker time, one micro-batch each (``dailypulse.streaming.slices``).
The stream emits each device and day once, refuses launches that are too late, and forgets a
device and day once the watermark has passed them.  Every micro-batch writes one folder with
the launches that it emitted and all records that it read, beside the watermark in force.
A batch that runs again replaces its folder, and a restarted run goes on after the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dailypulse.streaming.dau import first_seen

PARSED = (
    "partition INT, offset BIGINT, record_time TIMESTAMP, route STRING, mid STRING, uid STRING, ar STRING, ch STRING, "
    "vc STRING, ts BIGINT, reject STRING, dt STRING, hr STRING, event_time TIMESTAMP"
)
DECISIONS = f"{PARSED}, emitted BOOLEAN, watermark BIGINT, batch BIGINT"
LATENESS_MS = 26 * 3_600_000
IS_LATE = "coalesce(ts < watermark, false)"
IS_VALID = "reject IS NULL AND NOT emitted"


def read_decisions(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(DECISIONS).option("basePath", root).parquet(root)


def emitted(decisions: DataFrame) -> DataFrame:
    return decisions.filter("emitted")


def read_records(decisions: DataFrame) -> DataFrame:
    """Every record that the stream read; copies of one count once."""
    return decisions.filter("NOT emitted").dropDuplicates(["partition", "offset"])


def valid(decisions: DataFrame) -> DataFrame:
    return read_records(decisions).filter(F.col("reject").isNull())


def refused(decisions: DataFrame) -> DataFrame:
    """Valid launches below the watermark of their micro-batch."""
    return valid(decisions).filter(IS_LATE)


class Sink:
    """Writes micro-batches and knows the newest launch of those before."""

    def __init__(self, root: str):
        self.root, self.newest, self.started = root, None, False

    def __call__(self, batch: DataFrame, number: int) -> None:
        if not self.started:
            before = read_decisions(batch.sparkSession, self.root).filter(F.col("batch") < number)
            self.newest, self.started = before.filter(IS_VALID).agg(F.max("ts")).first()[0], True
        mark = None if self.newest is None else self.newest - LATENESS_MS
        seen = Observation()
        rows = batch.withColumn("watermark", F.lit(mark).cast("bigint")).observe(seen, F.max(F.when(F.expr(IS_VALID), F.col("ts"))).alias("newest"))
        rows.write.mode("overwrite").parquet(f"{self.root}/batch={number}")
        self.newest = max((t for t in (self.newest, seen.get["newest"]) if t is not None), default=None)


def run(spark: SparkSession, source: str, files: int, out: str) -> DataFrame:
    """Work through the slices of parsed launches below ``source``, of ``files`` files each, and
    return all decisions of the run in ``out``.  State is kept in as many parts as a slice has files."""
    root = f"{out}/decisions"
    spark.createDataFrame([], DECISIONS).drop("batch").write.mode("ignore").parquet(f"{root}/batch=-1")
    options = {"maxFilesPerTrigger": files, "recursiveFileLookup": "true"}
    parsed = spark.readStream.schema(PARSED).options(**options).parquet(source)
    read = parsed.withColumn("emitted", F.lit(False))
    stream = first_seen(parsed).withColumn("emitted", F.lit(True)).unionByName(read, allowMissingColumns=True)
    settings = {
        "spark.sql.shuffle.partitions": str(files),
        # Refuse what the watermark has passed by the start of a batch, as state is forgotten, and not a batch later.
        "spark.sql.streaming.statefulOperator.allowMultiple": "false",
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        query = (
            stream.writeStream.foreachBatch(Sink(root)).option("checkpointLocation", f"{out}/checkpoint")
            .trigger(availableNow=True).start()
        )
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    query.awaitTermination()
    return read_decisions(spark, root)
