"""Allow or block pages by rules on their addresses, and by links where no rule speaks.

Trust spreads along links from hosts that rules allow, as a personalised PageRank over the
graph of hosts: each host divides what it has among its links.  Distrust spreads against the
links, to hosts that link to what rules block.  It is the chance that a walk from the host
meets a blocked page, so it depends on where the host's own links lead, and not on how many
other hosts link to the same place.  A host is blocked if distrust outweighs trust by enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailypulse.llm.staging import written
from dailypulse.llm.text import ascii_lower
from dailypulse.operators.joins import join_small

LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*((?:[a-z][a-z0-9+.-]*:)?//[^"'\s>]+)"""


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, in lower case, and path of a url; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return ascii_lower(F.regexp_extract(url, pattern, 1)), F.regexp_extract(url, pattern, 2)


def apply_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``pages`` with the longest fitting ``rule`` and its ``verdict``, null without one.

    ``rules`` has ``rule`` (host, slash and start of path) and ``verdict``.  A rule fits its host
    and all subdomains.  Each page looks up its host and the domains above it.
    """
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    places = pages.select("host", "path").distinct()
    split = rules.select("rule", "verdict", F.substring_index("rule", "/", 1).alias("domain"), F.expr("substr(rule, instr(rule, '/'))").alias("start"))
    fitting = (
        join_small(places.select("host", "path", F.explode(domains).alias("domain")), split, "domain")
        .filter(F.startswith("path", "start"))
        .groupBy("host", "path").agg(F.max_by(F.struct("rule", "verdict"), F.struct(F.length("rule"), "rule")).alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )
    return pages.join(fitting, ["host", "path"], "left")


def spread(seeds: DataFrame, links: DataFrame, damping: float, tolerance: float, most: Column) -> DataFrame:
    """``host`` and ``rank``, after the ranks of ``seeds`` have moved along ``links``, which each round reads again.

    ``seeds`` has ``host`` and ``rank``, ``links`` has ``source``, ``target`` and the ``share`` of the
    source's rank that the target gets.  The unit is the rank of a full seed that nothing
    links to, which does not change with the size of the graph.  Each round passes on what
    the last one brought, until all later rounds together could bring no host more than
    ``tolerance``.  Hosts elsewhere in the graph can thus add rounds, but take no rank away.

    ``most`` aggregates the moving ranks to what one host can get of them at most: their sum
    if the shares of each source add up to 1, their maximum if those of each target add up to 1 or less.
    """
    moving = written(seeds, "ranks")
    parts, left = [moving], moving.agg(most).first()[0] or 0.0
    while left * damping / (1 - damping) > tolerance:
        moving = written(
            moving.join(links, moving.host == links.source)
            .groupBy(F.col("target").alias("host")).agg(F.sum(F.col("rank") * F.col("share") * damping).alias("rank")),
            "ranks",
        )
        parts.append(moving)
        left = moving.agg(most).first()[0] or 0.0
    total = parts[0]
    for part in parts[1:]:
        total = total.union(part)
    return written(total.groupBy("host").agg(F.sum("rank").alias("rank")), "ranks")


def shares(links: DataFrame) -> DataFrame:
    """``links`` with the ``share`` that each is of all links of its host ``from``."""
    out = links.groupBy("from").agg(F.sum("n").alias("all"))
    return links.join(out, "from").select("from", "to", (F.col("n") / F.col("all")).alias("share"))


def judge_pages(pages: DataFrame, rules: DataFrame, damping: float = 0.85, tolerance: float = 0.01, threshold: float = 0.5) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the host's ``trust`` and ``distrust``.

    Takes ``page_id``, ``url`` and ``html``; other columns are left out.  A host is a seed of
    trust, or of distrust, to the share of its pages that rules allow, or block.  Where no rule
    fits, a page is blocked if its host's distrust exceeds its trust by ``threshold`` or more,
    that is by half of what a wholly blocked host has from itself; pages of unknown hosts
    are allowed.  Links within a host count for nothing.  Null urls have an empty host and
    path, null html has no links, and repeated rows stay.
    """
    host, path = url_parts(F.col("url"))
    judged = written(apply_rules(pages.select("page_id", host.alias("host"), path.alias("path")), rules), "rule-verdicts")
    target = url_parts(F.concat(F.lit("x:"), F.regexp_replace("link", r"^[A-Za-z][A-Za-z0-9+.-]*:", "")))[0]
    links = written(
        pages.select(host.alias("from"), F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("link"))
        .select("from", target.alias("to")).filter("from != to and from != '' and to != ''")
        .groupBy("from", "to").agg(F.count(F.lit(1)).alias("n")),
        "host-links",
    )
    by_host = written(
        judged.filter("host != ''").groupBy("host").agg(
            F.avg(F.coalesce(F.col("verdict") == "allow", F.lit(False)).cast("int")).alias("allowed"),
            F.avg(F.coalesce(F.col("verdict") == "block", F.lit(False)).cast("int")).alias("blocked"),
        ),
        "host-rules",
    )
    onward = written(shares(links).withColumnsRenamed({"from": "source", "to": "target"}), "links-onward")
    trust = spread(by_host.filter("allowed > 0").select("host", F.col("allowed").alias("rank")), onward, damping, tolerance, F.sum("rank"))
    seeds = by_host.filter("blocked > 0").select("host", F.col("blocked").alias("rank"))
    # A walk ends at the first blocked page, so a host gets distrust from its links only for its other pages.
    back = written(
        onward.join(seeds, F.col("source") == F.col("host"), "left").select(
            F.col("target").alias("source"), F.col("source").alias("target"), (F.col("share") * (1 - F.coalesce("rank", F.lit(0.0)))).alias("share")
        ),
        "links-back",
    )
    distrust = spread(seeds, back, damping, tolerance, F.max("rank"))
    scores = trust.withColumnRenamed("rank", "trust").join(distrust.withColumnRenamed("rank", "distrust"), "host", "full")
    found = F.when(F.col("distrust") - F.col("trust") >= threshold, "block").otherwise("allow")
    return (
        judged.join(scores, "host", "left").fillna(0.0, ["trust", "distrust"])
        .select("page_id", "host", "path", "rule", F.coalesce("verdict", found).alias("verdict"), "trust", "distrust")
    )
