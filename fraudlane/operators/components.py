"""Connected components of a link table, by alternating large-star and small-star rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlane.sources.sinks import stored


def _attach_minimum(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with m, the smallest of u and all its neighbours.

    The minimum is a map-side combined aggregate, so a node with very many neighbours is never gathered in one
    task. Dealing the minima anew lets both sides of the join come straight from a shuffle, which is what adaptive
    execution needs to split such a node there too.
    """
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return edges.join(least.repartition("u", "m"), "u")


def _round(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    large = _attach_minimum(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
    low = large.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    tied = _attach_minimum(low)
    return (
        tied.select(F.col("v").alias("u"), F.col("m").alias("v"))
        .union(tied.select("u", F.col("m").alias("v")))
        .where("u <> v")
        .distinct()
    )


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Smallest id reachable from every linked id: columns ``id`` and ``component_id``.

    ``left`` and ``right`` hold the two ids of a link, numbers or texts. Ids without a link to another id do not
    appear. Every round is written to the shared folder; rounds stop when the links no longer
    change, after a number that grows with the logarithm of the longest chain.
    """
    links = stored(
        edges.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v")).where("u <> v").distinct(), "links"
    )
    seen = None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark[0] == 0 or mark == seen:
            break
        seen = mark
        links = stored(_round(links), "links")
    roots = links.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct()
    return links.select(F.col("u").alias("id"), F.col("v").alias("component_id")).union(roots)
