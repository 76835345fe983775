"""A daily table and an offset ledger that only the newest run of a job can change.

When a job is restarted, its old run may still be at work on a node that was thought lost.
Each run therefore takes a number from the store.  Taking one also notes the last batch that
every earlier run has committed, and readers ignore all that those runs write later.  An old
run that asks first is refused; one that asked just before it was replaced writes in vain.
So offsets never move back, and no row appears twice.

A batch first writes its rows and then commits its offsets.  Rows without a commit are left
out once another run has taken over, which reads their records again.
"""

from __future__ import annotations

import logging
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailypulse import storage
from dailypulse.operators.daily_table import newest
from dailypulse.operators.joins import join_small
from dailypulse.operators.offsets import LEDGER_KEY
from dailypulse.schemas import DAILY_COLUMNS, DAU_WRITES, OFFSET_LEDGER, struct_of

log = logging.getLogger(__name__)

COMMITS = f"run_id INT, {OFFSET_LEDGER}"
# Which batches count for readers: those of ``of_run`` up to ``last_batch``, or all if that is null.
RUNS = "run_id INT, of_run INT, last_batch BIGINT"
REFUSED = "run_id INT, batch_id BIGINT, step STRING, newest_run INT, refused_at TIMESTAMP"


class GuardedStore:
    """The store below ``root``, which all runs of a job share."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        for name, schema in (("commits", COMMITS), ("runs", RUNS), ("refused", REFUSED)):
            spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{root}/{name}/none")
        no_rows = spark.createDataFrame([], DAU_WRITES).drop("run_id", "batch_id")
        no_rows.write.mode("ignore").parquet(storage.version_path(f"{root}/table", 0, -1))

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(f"{self.root}/{name}")

    def load(self, ledger: DataFrame) -> None:
        """Start from the commits of an existing ledger, as run 0."""
        ledger.select(F.lit(0).alias("run_id"), *struct_of(OFFSET_LEDGER).names).write.mode("overwrite").parquet(f"{self.root}/commits/0")
        self._announce(0, [(0, 0, None)])

    def _announce(self, run_id: int, counting: list[tuple]) -> None:
        """Write the entry of a run in one file, so that it appears as a whole or not at all."""
        entry = self.spark.createDataFrame(counting, RUNS).coalesce(1)
        entry.write.parquet(f"{self.root}/runs/{run_id}-{uuid.uuid4().hex}")

    def newest_run(self) -> int:
        """Number of the run that may write, or -1 before the first."""
        found = self._read("runs", RUNS).agg(F.max("run_id")).first()[0]
        return -1 if found is None else found

    def take_over(self) -> int:
        """Start a new run, shut out all others and return its number."""
        run_id = self.newest_run()
        alone = False
        while not alone:
            run_id += 1
            done = self.commits().groupBy("run_id").agg(F.max("batch_id")).collect()
            self._announce(run_id, [(run_id, run, last) for run, last in done if run != run_id] + [(run_id, run_id, None)])
            # Of two runs that start at once and take the same number, at least one goes on to the next.
            mine = self._read("runs", RUNS).filter((F.col("run_id") == run_id) & (F.col("of_run") == run_id))
            alone = mine.count() == 1
        return run_id

    def _counting(self, rows: DataFrame) -> DataFrame:
        """``rows`` with a run_id and batch_id, less those of runs that had been replaced by then."""
        limits = self._read("runs", RUNS).filter(F.col("run_id") == self.newest_run())
        # Two entries for one run exist only while two runs start at once.
        limits = limits.groupBy(F.col("of_run").alias("run_id")).agg(F.min("last_batch").alias("last_batch"))
        known = join_small(rows, limits, "run_id")
        return known.filter(F.col("last_batch").isNull() | (F.col("batch_id") <= F.col("last_batch"))).select(*rows.columns)

    def commits(self) -> DataFrame:
        """Every commit that counts, with its run."""
        return self._counting(self._read("commits", COMMITS))

    def rows(self) -> DataFrame:
        """Every row of the daily table that counts, with its version."""
        return self._counting(storage.read_versions(self.spark, f"{self.root}/table"))

    def restored(self) -> DataFrame:
        """Where the next run starts, per topic, group and partition: at the newest run's latest
        commit, whatever the clocks of the runs said."""
        order = F.struct("run_id", "committed_at", "batch_id", "until_offset")
        return newest(self.commits(), LEDGER_KEY, order, [*LEDGER_KEY, "until_offset"])

    def _admits(self, run_id: int, batch_id: int, step: str) -> bool:
        current = self.newest_run()
        if run_id == current:
            return True
        log.warning("refused: run %s wanted to %s in batch %s, but run %s has taken over", run_id, step, batch_id, current)
        attempt = [(run_id, batch_id, step, current, datetime.now(timezone.utc))]
        self.spark.createDataFrame(attempt, REFUSED).coalesce(1).write.mode("append").parquet(f"{self.root}/refused/{run_id}")
        return False

    def write(self, rows: DataFrame, run_id: int, batch_id: int) -> bool:
        """Write the daily rows of one batch, replacing an earlier attempt.  False if refused."""
        if not self._admits(run_id, batch_id, "write rows"):
            return False
        storage.write_version(rows.select(*DAILY_COLUMNS), f"{self.root}/table", run_id, batch_id)
        return True

    def commit(self, ranges: DataFrame, run_id: int, batch_id: int) -> bool:
        """Commit the offset ranges of one batch: topic, group_id, partition, from_offset and
        until_offset.  False if refused."""
        if not self._admits(run_id, batch_id, "commit offsets"):
            return False
        stamped = ranges.withColumns({
            "run_id": F.lit(run_id), "batch_id": F.lit(batch_id).cast("bigint"), "committed_at": F.lit(datetime.now(timezone.utc)),
        })
        stamped.select(*struct_of(COMMITS).names).write.mode("overwrite").parquet(f"{self.root}/commits/{run_id}-{batch_id}")
        return True

    def refused(self) -> DataFrame:
        """Attempts of replaced runs to write or commit."""
        return self._read("refused", REFUSED)
