"""Ways along the links of a resolved link graph."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkdex import session as S
from linkdex.operators import rank as RK
from linkdex.operators import ranking as R
from linkdex.sources import storage

# Scores grow by a factor of at most the largest number of links of a page in
# each half round; scaling them now and then keeps them in range.
SCALED_EVERY = 3

# Links whose neighbours a single task finds.
TASK_LINKS = 100_000


def clicks_to_target(pages: DataFrame, edges: DataFrame, target: str | int | None) -> DataFrame:
    """(page, clicks, next_page): the fewest clicks from each of ``pages`` to
    ``target``, and the page to click first.

    The search runs backwards from the target, one click a round, until a
    round reaches no new page.  A round shuffles the pages found last to meet
    the edges, which stay in place.  Of several first clicks that are equally
    short, the first in code-point order is given.  Clicks are null where no
    path exists; the target itself has 0 and no next page.  Pages are given by
    name or by number.
    """
    spark = edges.sparkSession
    backwards = edges.filter("src != dst").select(
        F.col("dst").alias("src"), F.col("src").alias("dst"), F.lit(1.0).alias("w")
    )
    steps = RK.prepare_weights(spark, backwards, backwards.select(F.col("src").alias("node")).limit(0))
    found_dir = S.scratch_dir(spark, "clicks")
    kind = pages.schema["page"].dataType.simpleString()
    pair = f"node {kind}, next_page {kind}"
    schema = f"{pair}, clicks int"
    found = spark.createDataFrame([(target, None)], pair)
    clicks = 0
    while True:
        path = f"{found_dir}/clicks={clicks}"
        storage.write_table(found, path)
        latest = spark.read.schema(pair).parquet(path)
        if latest.isEmpty():
            break
        reached = spark.read.schema(schema).parquet(found_dir)
        arrived = RK.along_edges(latest.select("node"), steps).groupBy("dst").agg(F.min("src").alias("next_page"))
        found = arrived.withColumnRenamed("dst", "node").join(reached.select("node"), "node", "left_anti")
        clicks += 1
    steps.table.unpersist()
    reached = spark.read.schema(schema).parquet(found_dir).withColumnRenamed("node", "page")
    return pages.select("page").join(reached, "page", "left").select("page", "clicks", "next_page")


def hubs_and_authorities(edges: DataFrame, rounds: int = 10) -> DataFrame:
    """(node, hub, authority) of every page that a link leaves or reaches.

    A page is a good authority when good hubs link to it, and a good hub when
    it links to good authorities.  Both scores feed each other for ``rounds``
    rounds and end scaled to a sum of squares of 1.  Repeated links count once
    and self links don't count.  The edges are kept twice, by source and by
    destination, so a round moves scores only.
    """
    spark = edges.sparkSession
    edges = edges.filter("src != dst").select("src", "dst", F.lit(1.0).alias("w"))
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    nodes = storage.materialize(spark, nodes, "linked-pages")
    there = RK.prepare_weights(spark, edges, nodes)
    back = RK.prepare_weights(spark, edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "w"), nodes)

    def scaled(scores: DataFrame, name: str) -> DataFrame:
        sums = storage.materialize(spark, scores, name)
        length = sums.agg(F.sqrt(F.sum(F.col("rank") * F.col("rank")))).first()[0]
        return sums.select("node", (F.col("rank") / F.lit(length)).alias("rank"))

    hubs = authorities = nodes.withColumn("rank", F.lit(1.0))
    for i in range(1, 1 + (0 if nodes.isEmpty() else rounds)):
        authorities = RK.propagate(hubs, there, damping=1.0)
        if i == rounds:
            authorities = scaled(authorities, "authorities")
        hubs = RK.propagate(authorities, back, damping=1.0)
        if i % SCALED_EVERY == 0 or i == rounds:
            hubs = scaled(hubs, "hubs")
    there.table.unpersist()
    back.table.unpersist()
    return hubs.withColumnRenamed("rank", "hub").join(authorities.withColumnRenamed("rank", "authority"), "node")


def names_nearby(links: DataFrame, reach: int) -> DataFrame:
    """(src, dst, other): each link with the names of the ``reach`` links after it.

    A link becomes up to ``reach`` rows, so the number of tasks follows the
    number of links, and each task holds the rows of its own pages only.
    """
    tasks = max(links.sparkSession.sparkContext.defaultParallelism, math.ceil(links.count() / TASK_LINKS))
    following = Window.partitionBy("src").orderBy("pos").rowsBetween(1, reach)
    near = links.repartition(tasks, "src").withColumn("others", F.collect_set("dst").over(following))
    return near.select("src", "dst", F.explode("others").alias("other"))


def related_pages(links: DataFrame, k: int = 10, reach: int = 10, min_pages: int = 2) -> DataFrame:
    """(page, pos, related, pages, score): the ``k`` names most often linked
    close to each name.

    ``links`` holds (src, pos, dst) per link.  Two names are close on a page
    when links to them stand at most ``reach`` places apart, counting the
    links given.  ``pages`` counts the pages where they are; it must be
    ``min_pages`` or more.  ``score`` relates it to the pages linking to
    either name: pages / sqrt(a * b).  Each link meets only those that follow
    it closely, so a page costs no more than ``reach`` rows a link.
    """
    spark = links.sparkSession
    links = storage.materialize(spark, links, "resolved-links")
    pairs = (
        names_nearby(links, reach)
        .filter("dst != other")
        .select("src", F.least("dst", "other").alias("a"), F.greatest("dst", "other").alias("b"))
        .distinct()
        .groupBy("a", "b")
        .agg(F.count("src").alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )
    pairs = storage.materialize(spark, pairs, "close-names")
    linking = links.select("src", "dst").distinct().groupBy("dst").agg(F.count("src").alias("n"))
    linking = storage.materialize(spark, linking.filter(F.col("n") >= min_pages), "linking-pages")
    both = pairs.select(F.col("a").alias("page"), F.col("b").alias("related"), "pages").union(
        pairs.select("b", "a", "pages")
    )
    both = S.lookup_join(both, linking.select(F.col("dst").alias("page"), F.col("n").alias("a")), "page", "inner")
    both = S.lookup_join(both, linking.select(F.col("dst").alias("related"), F.col("n").alias("b")), "related", "inner")
    scored = both.withColumn("score", F.col("pages") / F.sqrt(F.col("a").cast("double") * F.col("b")))
    order = [F.desc(F.round("score", R.TIE_DECIMALS)), F.asc("related")]
    return R.top_k_per_group(scored, ["page"], order, k).select("page", "pos", "related", "pages", "score")
