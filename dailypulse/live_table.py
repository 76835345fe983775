"""The daily table of a live job, compacted while the job goes on writing.

Each micro-batch writes a version of its own.  A compaction merges all versions but the
newest, which may still be written again, and then adds one row to the manifest.  That row
switches readers from the merged versions to their copy.  Up to then they see the old
versions and afterwards the copy, so a stop at any point loses nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailypulse import storage
from dailypulse.operators.daily_table import KEY, newest
from dailypulse.schemas import DAU_WRITES, VERSION_COLUMNS

COLUMNS = [field.split()[0] for field in DAU_WRITES.split(", ")]
MANIFEST = "compaction BIGINT, run_id INT, batch_id BIGINT"
# The manifest's first row: nothing is merged yet.
NO_VERSION = (0, -1, -1)


def later_than(run_id: int, batch_id: int) -> Column:
    """Whether a version is newer than the given one."""
    return (F.col("run_id") > run_id) | ((F.col("run_id") == run_id) & (F.col("batch_id") > batch_id))


def is_version(run_id: int, batch_id: int) -> Column:
    return (F.col("run_id") == run_id) & (F.col("batch_id") == batch_id)


def newest_two(writes: DataFrame) -> tuple[tuple[int, int] | None, tuple[int, int] | None]:
    """The newest version but one and the newest, each None if there is none."""
    last = F.max(F.struct("run_id", "batch_id"))
    current = writes.agg(last).first()[0]
    before = current and writes.filter(~later_than(*current) & ~is_version(*current)).agg(last).first()[0]
    return before and tuple(before), current and tuple(current)


class LiveTable:
    """A daily table below ``root``, which its writers, readers and compactions share."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.own: set[tuple[int, int]] = set()
        spark.createDataFrame([NO_VERSION], MANIFEST).coalesce(1).write.mode("ignore").parquet(f"{root}/manifest/compaction=0")
        spark.createDataFrame([], DAU_WRITES).write.mode("ignore").parquet(self._folder(*NO_VERSION[1:]))

    def _folder(self, run_id: int, batch_id: int) -> str:
        return f"{self.root}/versions/{run_id}-{batch_id}"

    def _put(self, rows: DataFrame, run_id: int, batch_id: int) -> None:
        self.own.add((run_id, batch_id))
        rows.select(*COLUMNS).write.mode("overwrite").parquet(self._folder(run_id, batch_id))

    def write(self, rows: DataFrame, run_id: int, batch_id: int) -> None:
        """Upsert the rows of one micro-batch; writing it again replaces its first attempt."""
        version = {"run_id": F.lit(run_id), "batch_id": F.lit(batch_id).cast("bigint"), "write_seq": F.monotonically_increasing_id()}
        self._put(rows.withColumns(version), run_id, batch_id)

    def load(self, writes: DataFrame) -> None:
        """Take over rows that have versions already: the newest as one that may be written
        again, all others together."""
        end, current = newest_two(writes)
        if end:
            self._put(writes.filter(~later_than(*end)), *end)
        if current:
            self._put(writes.filter(later_than(*end) if end else F.lit(True)), *current)

    def merged(self) -> tuple[int, int, int]:
        """Number of the newest compaction and the last version that it holds."""
        rows = self.spark.read.schema(MANIFEST).option("recursiveFileLookup", "true").parquet(f"{self.root}/manifest")
        return tuple(rows.agg(F.max(F.struct("compaction", "run_id", "batch_id"))).first()[0])

    def _copy(self, compaction: int) -> DataFrame:
        if not compaction:
            return self.spark.createDataFrame([], DAU_WRITES)
        return storage.read_by_day(self.spark, f"{self.root}/merged-{compaction}", DAU_WRITES).select(*COLUMNS)

    def read(self) -> DataFrame:
        """Every row that the table holds, with its version.  ``daily_table.resolve`` gives its newest rows."""
        compaction, *last = self.merged()
        return self._copy(compaction).unionByName(self._since(last))

    def _since(self, last: list[int]) -> DataFrame:
        versions = self.spark.read.schema(DAU_WRITES).option("recursiveFileLookup", "true").parquet(f"{self.root}/versions")
        return versions.filter(later_than(*last))

    def compact(self) -> None:
        """Merge all versions but the newest into one copy, in few files for each day."""
        compaction, *last = self.merged()
        end, _ = newest_two(self._since(last))
        if end is None:
            return
        rows = self._copy(compaction).unionByName(self._since(last).filter(~later_than(*end)))
        copy = newest(rows, KEY, F.struct(*VERSION_COLUMNS), COLUMNS)
        storage.write_by_day(copy, f"{self.root}/merged-{compaction + 1}")
        entry = self.spark.createDataFrame([(compaction + 1, *end)], MANIFEST).coalesce(1)
        entry.write.mode("overwrite").parquet(f"{self.root}/manifest/compaction={compaction + 1}")

    def clear_merged(self) -> int:
        """Empty the folders of merged versions that this object wrote itself, and return their number.

        Call it once the readers that started before the last compaction are done."""
        _, *last = self.merged()
        done = {version for version in self.own if version <= tuple(last)}
        for version in sorted(done):
            self.spark.createDataFrame([], DAU_WRITES).write.mode("overwrite").parquet(self._folder(*version))
        self.own -= done
        return len(done)
