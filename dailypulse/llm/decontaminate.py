"""Documents that hold passages of benchmark items, words changed here and there included.

Both sides are cut into spaced seeds: hashes of the words at the places that a fixed mask
marks, so that a changed word at an unmarked place does no harm.  Each shared seed lines
up a document with an item, and the words around it are then compared place by place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailypulse.llm.bitmaps import bitmap_of, may_match
from dailypulse.llm.staging import written
from dailypulse.operators.joins import join_bounded, join_small

# Places of the words that a seed hashes.  In any 13 places where 11 agree, at least one run
# of the long mask agrees in full.  Items under 13 words have the short masks, of which at
# least one run agrees in any 5 to 12 places where enough do.
LONG_MASKS = ((0, 1, 3, 6, 7),)
SHORT_MASKS = ((0, 1, 2, 3), (0, 1, 2, 4), (0, 1, 3, 4), (0, 2, 3, 4))
WINDOW = 13
SIMILARITY = 0.8
MIN_WORDS = 5
# Most seeds of a benchmark to broadcast, with their places.
BROADCAST_SEEDS = 1_000_000


def word_hashes(text: Column) -> Column:
    """Hashes of the words of ``text``: runs of letters and digits, in lower case."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def seeds(texts: DataFrame, name: str, masks: tuple[tuple[int, ...], ...]) -> DataFrame:
    """``name``, ``place`` and ``seed`` for each mask at each of the hashed ``words``.  A mask
    that reaches past the end gives none."""
    placed = texts.select(name, "words", F.posexplode_outer("words").alias("place", "first"))
    marked = [
        F.when(F.get("words", F.col("place") + mask[-1]).isNotNull(),
               F.xxhash64(F.lit(str(mask)), "first", *(F.get("words", F.col("place") + k) for k in mask[1:])))
        for mask in masks
    ]
    return placed.select(name, "place", F.explode_outer(F.array(*marked)).alias("seed")).filter("seed is not null")


def agreement() -> Column:
    """The most places that agree in a window, when word ``shift`` of the document stands
    beside the first of the item.  Null if no whole window has words on both sides."""
    ours, theirs = F.greatest("shift", F.lit(0)), F.greatest(-F.col("shift"), F.lit(0))
    both = F.least(F.size("words") - ours, F.size("item_words") - theirs)
    same = F.zip_with(
        F.slice("words", ours + 1, both), F.slice("item_words", theirs + 1, both), lambda a, b: (a == b).cast("int")
    )
    sums = F.transform(
        F.sequence(F.lit(1), both - F.col("window") + 1),
        lambda start: F.aggregate(F.slice(same, start, F.col("window")), F.lit(0), lambda total, s: total + s),
    )
    return F.when(both >= F.col("window"), F.array_max(sums))


def find_leaks(docs: DataFrame, benchmark: DataFrame, broadcast_seeds: int = BROADCAST_SEEDS) -> DataFrame:
    """Pairs of a document and a benchmark item that share a passage.

    A passage is 13 words in a row, or the whole item if it has 5 to 12, of which at least
    0.8 agree place by place.  Takes ``doc_id`` and ``text`` of ``docs`` and ``item_id`` and
    ``text`` of ``benchmark``; other columns are left out.  Returns ``doc_id``, ``item_id`` and
    the number of ``agreeing`` words in the best window of ``window`` words.  Null and empty
    texts share nothing, repeated rows give one pair, and rows without an id count as one
    document.

    Documents are cut once, whatever the size of the benchmark.  Up to ``broadcast_seeds`` of
    its seeds are broadcast.  Beyond that a bitmap of them is, and only seeds of documents that
    pass it are shuffled to meet those of the benchmark.
    """
    items = benchmark.select("item_id", word_hashes(F.col("text")).alias("words")).filter(F.size("words") >= MIN_WORDS)
    is_short = F.size("words") < WINDOW
    item_seeds = written(
        seeds(items.filter(is_short), "item_id", SHORT_MASKS).union(seeds(items.filter(~is_short), "item_id", LONG_MASKS))
        .withColumnRenamed("place", "item_place"),
        "benchmark-seeds",
    )
    # Documents are cut only by the masks that some item has.
    kinds = {row[0] for row in items.select(is_short).distinct().collect()}
    masks = (SHORT_MASKS if True in kinds else ()) + (LONG_MASKS if kinds != {True} else ())
    texts = docs.select("doc_id", word_hashes(F.col("text")).alias("words"))
    cut, n_seeds = seeds(texts, "doc_id", masks), item_seeds.count()
    if n_seeds > broadcast_seeds:
        cut = may_match(cut, written(bitmap_of(item_seeds, "seed"), "seed-bitmap"), "seed")
    found = join_bounded(cut, item_seeds, "seed", n_seeds, max_rows=broadcast_seeds)
    hits = written(found.select("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("shift")).distinct(), "seed-hits")

    suspects = hits.select(F.col("doc_id").alias("suspect")).distinct()
    is_suspect = F.col("doc_id").eqNullSafe(F.col("suspect"))
    suspect_words = join_small(docs.select("doc_id", "text"), suspects, is_suspect).select(
        "suspect", word_hashes(F.col("text")).alias("words")
    )
    aligned = (
        hits.join(items.withColumnRenamed("words", "item_words"), "item_id")
        .join(suspect_words, is_suspect)
        .withColumn("window", F.least(F.lit(WINDOW), F.size("item_words")))
    )
    return (
        aligned.groupBy("doc_id", "item_id")
        .agg(F.max(agreement()).alias("agreeing"), F.max("window").alias("window"))
        .filter(F.col("agreeing") >= F.ceil(F.col("window") * SIMILARITY))
    )
