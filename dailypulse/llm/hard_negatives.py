"""Hard negatives for training an embedding model, by angular triangle filtering.

Vectors are packed into windows of rows that lie close together.  A window stores the range
of its angles to a few reference directions and of its norms.  An anchor's own angles then
bound its angle to every row of the window (triangle inequality on the sphere), and with the
norms its score.  Only windows whose bounds overlap the scores looked for are multiplied out,
in exact integers.

Anchors are a query set: they go through in rounds of bounded size, each against all windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dailypulse.llm.staging import written
from dailypulse.llm.workers import map_batches
from dailypulse.workspace import new_dir

SCALE = 256
# Products of two vectors this long stay below 2**52, so that doubles hold every score exactly.
LONGEST = 2.0**26
EXACT_SINGLE = 2.0**24

DIRECTIONS = 16
DIRECTION_SAMPLE = 512
WINDOW_ROWS = 1024
ROWS_SORTED_TOGETHER = 65_536
ANCHORS_PER_ROUND = 20_000
ANCHORS_AT_ONCE = 1024

# What rounding may add to an angle, and to a score for each unit of norm.
ANGLE_SLACK = 1e-6
SCORE_SLACK = 1e-9
NONE = np.iinfo(np.int64).min

WINDOW_SCHEMA = (
    "ids binary, labels binary, vectors binary, near array<double>, far array<double>, shortest double, longest double"
)
FOUND_SCHEMA = "anchor_id bigint, slot int, other_id bigint, score bigint"


def scaled(embeddings: pa.Array, dims: int) -> np.ndarray:
    """``floor(256 * x)`` of each component, one row for each vector, short vectors filled with 0."""
    lengths = np.diff(embeddings.offsets.to_numpy())
    out = np.zeros((len(embeddings), dims))
    out[np.arange(dims) < lengths[:, None]] = np.floor(SCALE * embeddings.flatten().to_numpy(zero_copy_only=False).astype(float))
    return out


def angles(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Angle of each vector to each unit direction; a right angle for vectors without length."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.arccos(np.clip(vectors @ directions.T / np.where(norms > 0, norms, 1), -1, 1))


def spread_directions(vectors: np.ndarray, count: int = DIRECTIONS) -> np.ndarray:
    """Up to ``count`` unit vectors out of a sample, each as far as can be from those before it."""
    norms = np.linalg.norm(vectors, axis=1)
    units = vectors[norms > 0] / norms[norms > 0, None]
    if not len(units):
        return np.zeros((0, vectors.shape[1]))
    chosen = [0]
    closest = units @ units[0]
    while len(chosen) < min(count, len(units)):
        chosen.append(int(np.argmin(closest)))
        closest = np.maximum(closest, units @ units[chosen[-1]])
    return units[chosen]


def pack_windows(dims: int, directions: np.ndarray, window_rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sorts rows by label, closest direction and angle to it, and cuts them into windows."""

    def pack(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        ids, labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
        vectors = scaled(table["embedding"].combine_chunks(), dims)
        norms, turned = np.linalg.norm(vectors, axis=1), angles(vectors, directions)
        closest = turned.argmin(axis=1) if len(directions) else np.zeros(len(ids), int)
        order = np.lexsort((turned.min(axis=1, initial=np.pi), closest, labels))
        windows = []
        for start in range(0, len(order), window_rows):
            rows = order[start : start + window_rows]
            rows = rows[np.argsort(ids[rows])]
            windows.append((
                ids[rows].astype("<i8").tobytes(), labels[rows].astype("<i8").tobytes(), vectors[rows].astype("<i4").tobytes(),
                turned[rows].min(axis=0), turned[rows].max(axis=0), norms[rows].min(), norms[rows].max(),
            ))
        names = [field.split()[0] for field in WINDOW_SCHEMA.split(", ")]
        types = [pa.binary()] * 3 + [pa.list_(pa.float64())] * 2 + [pa.float64()] * 2
        return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(zip(*windows), types)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= ROWS_SORTED_TOGETHER:
                yield pack(pa.Table.from_batches(held))
                held = []
        if sum(b.num_rows for b in held):
            yield pack(pa.Table.from_batches(held))

    return run


class Anchors:
    """One round of anchors, with the best rows found so far for each of their ranges.

    ``low`` and ``high`` have a column for each range of scores that an anchor looks for.
    """

    def __init__(self, ids, labels, vectors, directions, low, high, keep: int, same_label: bool):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.norms, self.turned = np.linalg.norm(vectors, axis=1), angles(vectors, directions)
        self.low, self.high, self.keep, self.same_label = low, high, keep, same_label
        self.scores = np.full((*low.shape, keep), NONE)
        self.found = np.full((*low.shape, keep), NONE)

    def bounds(self, window: dict) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest score that each anchor can have with a row of the window."""
        near, far = np.array(window["near"]), np.array(window["far"])
        least = np.maximum(near - self.turned, self.turned - far).max(axis=1, initial=0) - ANGLE_SLACK
        most = np.minimum(self.turned + far, 2 * np.pi - self.turned - near).min(axis=1, initial=np.pi) + ANGLE_SLACK
        top, bottom = np.cos(np.clip(least, 0, np.pi)), np.cos(np.clip(most, 0, np.pi))
        short, long = window["shortest"], window["longest"]
        slack = 1 + SCORE_SLACK * self.norms * long
        return (
            self.norms * np.where(bottom > 0, short, long) * bottom - slack,
            self.norms * np.where(top > 0, long, short) * top + slack,
        )

    def search(self, window: dict) -> None:
        """Score the window for the anchors that may find a better row in it."""
        labels = np.frombuffer(window["labels"], "<i8")
        least, greatest = self.bounds(window)
        wanted = (greatest[:, None] >= np.maximum(self.low, self.scores[:, :, -1])) & (least[:, None] <= self.high)
        if self.same_label:
            wanted &= ((self.labels >= labels.min()) & (self.labels <= labels.max()))[:, None]
        anchors = np.flatnonzero(wanted.any(axis=1))
        if not len(anchors):
            return
        ids = np.frombuffer(window["ids"], "<i8")
        vectors = np.frombuffer(window["vectors"], "<i4").reshape(len(ids), -1)
        kind = np.float32 if self.norms.max() * window["longest"] < EXACT_SINGLE else np.float64
        columns = vectors.T.astype(kind)
        for start in range(0, len(anchors), ANCHORS_AT_ONCE):
            part = anchors[start : start + ANCHORS_AT_ONCE]
            scores = (self.vectors[part].astype(kind) @ columns).astype(np.int64)
            fits = self.labels[part, None] == labels
            fits = fits & (self.ids[part, None] != ids) if self.same_label else ~fits
            # Rows are in order of id, so this key puts smaller ids first among equal scores.
            keys = np.where(fits, scores * len(ids) + np.arange(len(ids))[::-1], NONE)
            for k in range(self.low.shape[1]):
                some = wanted[part, k]
                inside = (scores[some] >= self.low[part[some], k, None]) & (scores[some] <= self.high[part[some], k, None])
                self.merge(part[some], k, np.where(inside, keys[some], NONE), ids)

    def merge(self, anchors: np.ndarray, k: int, keys: np.ndarray, ids: np.ndarray) -> None:
        if keys.shape[1] > self.keep:
            keys = np.partition(keys, -self.keep, axis=1)[:, -self.keep :]
        none = keys == NONE
        scores = np.where(none, NONE, keys // len(ids))
        found = np.where(none, NONE, ids[len(ids) - 1 - keys % len(ids)])
        scores = np.concatenate([self.scores[anchors, k], scores], axis=1)
        found = np.concatenate([self.found[anchors, k], found], axis=1)
        # ~x turns the order of whole numbers around without overflow.
        order = np.lexsort((found, ~scores), axis=1)[:, : self.keep]
        self.scores[anchors, k] = np.take_along_axis(scores, order, axis=1)
        self.found[anchors, k] = np.take_along_axis(found, order, axis=1)

    def results(self) -> pa.RecordBatch:
        anchor, slot, place = np.nonzero(self.scores != NONE)
        columns = [self.ids[anchor], slot.astype(np.int32), self.found[anchor, slot, place], self.scores[anchor, slot, place]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "slot", "other_id", "score"])


def best_rows(windows: DataFrame, anchors: dict, keep: int) -> DataFrame:
    """The ``keep`` best rows of all windows for each anchor and range, with their ``rank``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Anchors(**anchors, keep=keep)
        for batch in batches:
            for window in batch.to_pylist():
                held.search(window)
        yield held.results()

    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "other_id")
    found = map_batches(windows, run, FOUND_SCHEMA)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= keep)


def usable(rows: DataFrame) -> DataFrame:
    """Rows with a label and a whole, finite vector, one for each id."""
    real = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + F.floor(SCALE * x.cast("double")) ** 2))
    rows = rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & real).filter(length < LONGEST)
    one = rows.groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("bigint").alias("label"), "embedding")).alias("row"))
    return one.select("vec_id", "row.label", F.col("row.embedding").cast("array<double>").alias("embedding"))


def mine(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
    share: tuple[int, int] = (50, 95), anchors_per_round: int = ANCHORS_PER_ROUND, window_rows: int = WINDOW_ROWS,
) -> DataFrame:
    """Rows of other labels that score almost as high with an anchor as one of its own label.

    Takes ``vec_id``, ``embedding`` and ``label``; other columns are left out.  A score is the
    inner product of two vectors after each component x becomes ``floor(256 * x)``.  Higher
    scores come first, ties by smaller ``vec_id``.  The positives of a row for which
    ``is_anchor`` holds are its best rows of the same label.  For each of them, the negatives
    are the best rows of other labels with a score between ``share`` percent of the positive's.

    Rows without id or label, with a null or non-finite component, or longer than 262,144
    take no part.  Of rows with one id, that with the smallest label and vector counts.
    Shorter vectors are filled with zeros.  Returns ``anchor_id``, ``positive_id``, ``rank``
    from 1, ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    spark = rows.sparkSession
    vectors = written(usable(rows), "vectors")
    dims = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    sample = vectors.select("embedding").orderBy(F.xxhash64("vec_id")).limit(DIRECTION_SAMPLE).toArrow()
    directions = spread_directions(scaled(sample["embedding"].combine_chunks(), dims))
    windows = written(map_batches(vectors, pack_windows(dims, directions, window_rows), WINDOW_SCHEMA), "vector-windows")

    chosen = written(vectors.filter(is_anchor), "anchors")
    rounds = max(1, -(-chosen.count() // anchors_per_round))
    out = new_dir(spark, "hard-negatives")
    for number in range(rounds):
        part = chosen.filter(F.pmod(F.xxhash64("vec_id"), F.lit(rounds)) == number).orderBy("vec_id").toArrow()
        ids = part["vec_id"].to_numpy()
        anchors = {
            "ids": ids, "labels": part["label"].to_numpy(), "directions": directions,
            "vectors": scaled(part["embedding"].combine_chunks(), dims),
        }
        any_score = {"low": np.full((len(ids), 1), NONE), "high": np.full((len(ids), 1), np.iinfo(np.int64).max)}
        own = written(best_rows(windows, anchors | any_score | {"same_label": True}, positives), "positives")

        # An anchor without a positive in some place looks for nothing there.
        low, high = np.full((len(ids), positives), 1), np.full((len(ids), positives), 0)
        found = own.select("anchor_id", "rank", "score").toArrow()
        place = np.searchsorted(ids, found["anchor_id"].to_numpy()), found["rank"].to_numpy() - 1
        score = found["score"].to_numpy()
        low[place], high[place] = -(-share[0] * score // 100), share[1] * score // 100
        others = best_rows(windows, anchors | {"low": low, "high": high, "same_label": False}, negatives)
        named = own.select("anchor_id", (F.col("rank") - 1).alias("slot"), F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score"))
        others.join(named, ["anchor_id", "slot"]).select(
            "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score"),
        ).write.mode("append").parquet(out)
    return spark.read.schema(
        "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    ).parquet(out)
