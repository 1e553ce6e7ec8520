"""Connected components of a link table, computed with joins and minima.

Alternates two steps that rewire links towards the smallest id of each
neighbourhood (large-star and small-star, Kiveris et al., "Connected Components
in MapReduce and Beyond", 2014) until every node links to the smallest id of its
component.  A node with very many links is one row per link throughout: minima
are combined before the shuffle, and adaptive execution splits its join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import materialize


def _towards_minimum(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step over links ``(a, b)`` with ``a > b``."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
    large = (
        both.where(F.col("b") > F.col("a"))
        .join(lowest, "a")
        .select(F.col("b").alias("a"), F.col("low").alias("b"))
        .distinct()
    )
    lowest = large.groupBy("a").agg(F.min("b").alias("low"))
    return (
        large.join(lowest, "a")
        .select(F.when(F.col("b") > F.col("low"), F.col("b")).otherwise(F.col("a")).alias("a"), F.col("low").alias("b"))
        .distinct()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links``: its smallest reachable id.

    The two columns of ``links`` are the linked ids.  Links of an id with
    itself, repeated links and links with NULL are ignored; an id without any
    other link isn't listed.
    """
    a, b = (F.col(c).cast("long") for c in links.columns[:2])
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    links, before = materialize(links), None
    while True:
        stars = links.select(
            F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")
        ).first()
        if stars == before or not stars["n"]:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            )
        before = stars
        links = materialize(_towards_minimum(links))
