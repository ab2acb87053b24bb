"""Groups of rows connected by links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkdex.llm.common import stored


def connected(links: DataFrame) -> DataFrame:
    """(``id``, ``component``) of every linked id; the component is its
    smallest id.

    ``links`` holds pairs (``id``, ``other``) in any order.  Each pass points
    the neighbours of an id, and then its parents, at the smallest of them,
    until nothing moves; long chains halve with every pass.  Neighbours are
    reduced to a minimum, never gathered, so an id with a great many links is
    no burden.
    """
    parents = links.filter("id != other").select(
        F.greatest("id", "other").alias("id"), F.least("id", "other").alias("other")
    )
    parents, state = stored(parents.distinct(), "links"), None
    while True:
        now = parents.agg(F.count("id"), F.sum(F.xxhash64("id", "other").cast("decimal(38,0)"))).first()
        if now == state:
            return parents.select("id", F.col("other").alias("component")).union(
                parents.select(F.col("other").alias("id"), F.col("other").alias("component")).distinct()
            )
        state = now
        both = parents.union(parents.select("other", "id"))
        least = both.groupBy("id").agg(F.least("id", F.min("other")).alias("least"))
        large = both.join(least, "id").filter("other > id").select(F.col("other").alias("id"), F.col("least").alias("other"))
        large = large.distinct()
        least = large.groupBy("id").agg(F.min("other").alias("least"))
        small = large.join(least, "id")
        moved = small.select("id", F.col("least").alias("other")).union(
            small.filter("other != least").select(F.col("other").alias("id"), F.col("least").alias("other"))
        )
        parents = stored(moved.distinct(), "links")
