"""Groups of pages that can all reach one another by links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkdex import session as S
from linkdex.operators import link_paths as LP
from linkdex.operators import rank as RK
from linkdex.sources import storage


def strong_groups(pages: DataFrame, edges: DataFrame) -> DataFrame:
    """(page, group_page): the first page, in code-point order, of each page's group.

    Every page learns the first page that reaches it and the first page that
    it reaches.  Where both are the same page, the two are in one group, and
    so is everyone else with that answer.  Other groups lie whole among pages
    with equal answers, so only links between such pages are looked at again.
    A page on no cycle stays its own group.
    """
    spark = edges.sparkSession
    open_edges = storage.materialize(spark, edges.filter("src != dst").select("src", "dst").distinct(), "open-links")
    groups = None
    while not open_edges.isEmpty():
        ends = _first_ends(open_edges)
        settled = ends.filter("before = after").select(F.col("page"), F.col("before").alias("group_page"))
        groups = settled if groups is None else groups.union(settled)
        left = ends.filter("before != after").select("page", F.struct("before", "after").alias("answer"))
        by_src = left.select(F.col("page").alias("src"), F.col("answer").alias("a"))
        by_dst = left.select(F.col("page").alias("dst"), F.col("answer").alias("b"))
        again = S.lookup_join(S.lookup_join(open_edges, by_src, "src", "inner"), by_dst, "dst", "inner")
        open_edges = storage.materialize(spark, again.filter("a = b").select("src", "dst"), "open-links")
    if groups is None:
        return pages.select("page", F.col("page").alias("group_page"))
    return pages.select("page").join(groups, "page", "left").select("page", F.coalesce("group_page", "page").alias("group_page"))


def _first_ends(edges: DataFrame) -> DataFrame:
    """(page, before, after): the first page that reaches each page and the
    first that it reaches, itself included.

    In each round, pages whose answer changed tell their neighbours.  Every
    page also takes over the answer of the page it has found, so long ways
    take few rounds.  The edges stay in place.
    """
    spark = edges.sparkSession
    # Both directions in one table: w is 1 along a link and -1 against it.
    both = edges.select("src", "dst", F.lit(1.0).alias("w")).union(edges.select("dst", "src", F.lit(-1.0)))
    steps = RK.prepare_weights(spark, both, both.select(F.col("src").alias("node")).limit(0))
    page = F.col("src")
    state = both.select(page.alias("page"), page.alias("before"), page.alias("after"), F.lit(True).alias("changed"))
    state = storage.materialize(spark, state.distinct(), "first-ends")
    while not state.filter("changed").isEmpty():
        told = RK.along_edges(state.filter("changed").select(F.col("page").alias("node"), "before", "after"), steps)
        told = told.groupBy(F.col("dst").alias("page")).agg(
            F.min(F.when(F.col("w") > 0, F.col("before"))).alias("told_before"),
            F.min(F.when(F.col("w") < 0, F.col("after"))).alias("told_after"),
        )
        new = state.drop("changed").join(told, "page", "left")
        new = new.withColumns({"old": F.struct("before", "after"), "before": F.least("before", "told_before"), "after": F.least("after", "told_after")})
        for end in ("before", "after"):
            further = state.filter(F.col(end) != F.col("page")).select(F.col("page").alias(end), F.col(end).alias("further"))
            new = S.lookup_join(new, further, end).withColumn(end, F.coalesce("further", end)).drop("further")
        changed = F.struct("before", "after") != F.col("old")
        state = storage.materialize(spark, new.select("page", "before", "after", changed.alias("changed")), "first-ends")
    steps.table.unpersist()
    return state


def strongly_connected_pages(pages: DataFrame, edges: DataFrame) -> DataFrame:
    """(page, group_page, size, to_core, from_core) of all ``pages``.

    ``edges`` are links (src, dst) between them.  The core is the largest
    group, the first by name among equals; ``to_core`` tells whether links
    lead from the page to the core, ``from_core`` whether they lead back.
    """
    spark = edges.sparkSession
    # Pages are numbered in the order of their names, so that all rounds move
    # and store numbers only.
    names = pages.select("page").orderBy("page").withColumn("number", F.monotonically_increasing_id())
    names = storage.materialize(spark, names, "page-numbers")
    pages, edges = names.select(F.col("number").alias("page")), edges.select("src", "dst")
    for end in ("src", "dst"):
        edges = S.lookup_join(edges, names.toDF(end, "number"), end, "inner").drop(end).withColumnRenamed("number", end)
    edges = storage.materialize(spark, edges, "numbered-links")
    groups = storage.materialize(spark, strong_groups(pages, edges), "strong-groups")
    sizes = storage.materialize(spark, groups.groupBy("group_page").agg(F.count("page").alias("size")), "group-sizes")
    largest = sizes.orderBy(F.desc("size"), F.asc("group_page")).first()
    core = largest["group_page"] if largest else None
    # Links between groups are all that is left to follow.
    by_src, by_dst = groups.toDF("src", "from"), groups.toDF("dst", "to")
    between = S.lookup_join(S.lookup_join(edges.select("src", "dst"), by_src, "src", "inner"), by_dst, "dst", "inner")
    between = storage.materialize(spark, between.filter("from != to").select("from", "to").distinct(), "group-links")
    places = sizes.withColumnRenamed("group_page", "page")
    for name, links in (("to_core", between.toDF("src", "dst")), ("from_core", between.select("to", "from").toDF("src", "dst"))):
        reached = LP.clicks_to_target(places, links, core).select("page", F.col("clicks").isNotNull().alias(name))
        places = places.join(reached, "page")
    places = places.join(names.toDF("group_name", "page"), "page").withColumnRenamed("page", "group_page")
    out = S.lookup_join(groups, storage.materialize(spark, places, "group-places"), "group_page", "inner")
    out = out.drop("group_page").withColumnRenamed("group_name", "group_page").withColumnRenamed("page", "number")
    out = out.join(names, "number")
    return out.select("page", "group_page", "size", "to_core", "from_core")
