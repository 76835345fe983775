"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailypulse.llm.staging import written
from dailypulse.operators.joins import join_bounded

# Most links of a graph whose smallest neighbours are broadcast.
BROADCAST_LINKS = 100_000


def connected_components(links: DataFrame, broadcast_links: int = BROADCAST_LINKS) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has columns ``a`` and ``b`` of one ordered type.  Returns ``node`` and
    ``component`` for each node with a link to another.  Two steps alternate until nothing
    changes: each node ties its larger neighbours to its smallest neighbour, then its
    smaller ones and itself.  Trees get flat in a few rounds even where links form long
    chains.  Smallest neighbours come from an aggregate that combines rows before it
    shuffles, so a node with very many links is no burden.  Up to ``broadcast_links`` links
    meet them by a broadcast, which takes half the shuffles.  Each round is written to the
    shared folder.
    """
    links = written(
        links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = state(links)
    while True:
        n_links, is_small = before[0], before[0] <= broadcast_links
        # To the smallest neighbour, for links that lead up from a node.
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("b"), F.least("a", "least").alias("least"))
        large = join_bounded(links, least, "b", n_links, max_rows=broadcast_links).select("a", F.col("least").alias("b"))
        # A join that needs no shuffle is sooner done twice than its result shuffled.
        large = large if is_small else large.distinct()
        # To the smallest neighbour, for links that lead down and the node itself.
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = join_bounded(large, least, "a", n_links, max_rows=broadcast_links).select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        links = written(small.filter("a != b").distinct(), "links")
        after = state(links)
        if after == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = after


def state(links: DataFrame) -> tuple:
    """The number of links and a checksum of them."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
