"""The page-to-page link graph.

Links name a page in many ways: with a label or a section, with underscores,
in another spelling of the first letter or the namespace, or by the name of a
redirect.  Here every link leads to the page itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkdex import session as S
from linkdex.functions import text as T
from linkdex.operators import ingest as IG
from linkdex.sources import storage

# A site has a few dozen namespaces; a longer list is some other table.
MAX_NAMESPACES = 10_000


@dataclass(frozen=True)
class LinkGraph:
    """Stored tables of a resolved link graph."""

    edges: DataFrame  # src, dst, links, dst_exists
    pages: DataFrame  # page, redirect (null on ordinary pages), names (of its links, in order)
    redirects: DataFrame  # page, end (null where the chain runs into a loop)
    loops: DataFrame  # page: redirects that lead back to themselves

    @property
    def ordinary_pages(self) -> DataFrame:
        return self.pages.filter("redirect IS NULL").select("page")


def namespace_aliases(namespaces: DataFrame) -> Column:
    """The namespace list as a constant map from prefix to canonical prefix."""
    rows = namespaces.select("prefix", F.coalesce("canonical", "prefix")).limit(MAX_NAMESPACES + 1).collect()
    if len(rows) > MAX_NAMESPACES:
        raise ValueError(f"more than {MAX_NAMESPACES} namespaces")
    known = dict(map(tuple, rows))
    entries = [F.lit(x) for pair in known.items() for x in pair]
    return F.create_map(*entries).cast("map<string,string>")


def newest_pages(dump_lines: DataFrame, aliases: Column) -> DataFrame:
    """(page, redirect, names) of the newest revision of every page.

    Titles that name the same page are one page.  The text is parsed where it
    is read, and each task sends one revision of a page at most.
    """
    body = T.body("line")
    rows = IG.revisions(
        dump_lines,
        names=T.page_names(T.clean_links(T.raw_links("line")), aliases),
        redirect=F.when(
            body.rlike(r"(?i)\A#REDIRECT"), F.get(T.page_names(T.clean_links(T.raw_links(body)), aliases), 0)
        ),
    )
    page = T.canonical_name(T.plain_name(F.col("title")), aliases)
    newest = (
        rows.withColumn("page", page)
        .filter("page != ''")
        .groupBy("page")
        .agg(F.max(F.struct(*IG.NEWER, "redirect", "names")).alias("newest"))
    )
    return newest.select("page", "newest.redirect", "newest.names")


def redirect_ends(redirects: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Where redirects (page, redirect) end: (page, end), and the pages on loops.

    In each pass a redirect takes over the place that its own target has
    reached, so the steps covered double.  When a pass settles no further
    chain and the places reached stay as many, all others go round in loops,
    and the places they have reached are the loops.
    """
    spark = redirects.sparkSession
    state = redirects.select("page", F.col("redirect").alias("to"))
    before = None
    while True:
        ahead = state.select(F.col("page").alias("to"), F.col("to").alias("next"))
        moved = S.lookup_join(state, ahead, "to").select(
            "page", F.coalesce("next", "to").alias("to"), F.when(F.col("next").isNotNull(), F.col("to")).alias("via")
        )
        state = storage.materialize(spark, moved, "redirects")
        now = state.agg(F.count("via"), F.count_distinct("via")).first()
        if now[0] == 0 or now == before:
            break
        before = now
    ends = state.select("page", F.when(F.col("via").isNull(), F.col("to")).alias("end"))
    return ends, state.filter("via IS NOT NULL").select(F.col("via").alias("page")).distinct()


def resolved_links(pages: DataFrame, redirects: DataFrame) -> DataFrame:
    """(src, pos, dst) per link of an ordinary page, in the order of its line.

    Redirects are followed to their end; links into a redirect loop are left
    out, so positions may have gaps.
    """
    links = pages.filter("redirect IS NULL").select(
        F.col("page").alias("src"), F.posexplode("names").alias("pos", "page")
    )
    followed = S.lookup_join(links, redirects.withColumn("redirected", F.lit(True)), "page")
    dst = F.when(F.col("redirected"), F.col("end")).otherwise(F.col("page"))
    return followed.select("src", "pos", dst.alias("dst")).filter("dst IS NOT NULL")


def resolve_link_graph(spark: SparkSession, dump_lines: DataFrame, namespaces: DataFrame, out_dir: str) -> LinkGraph:
    """Build the link graph of a dump and write its tables below ``out_dir``:
    ``edges``, ``pages``, ``redirects`` and ``redirect_loops``."""

    def written(df: DataFrame, name: str) -> DataFrame:
        storage.write_table(df, f"{out_dir}/{name}")
        return storage.read_table(spark, f"{out_dir}/{name}")

    pages = written(newest_pages(dump_lines, namespace_aliases(namespaces)), "pages")
    ends, loops = redirect_ends(pages.filter("redirect IS NOT NULL"))
    redirects, loops = written(ends, "redirects"), written(loops, "redirect_loops")
    links = resolved_links(pages, redirects).groupBy("src", "dst").agg(F.count("pos").alias("links"))
    existing = pages.select(F.col("page").alias("dst"), F.lit(True).alias("dst_exists"))
    edges = S.lookup_join(links, existing, "dst").select(
        "src", "dst", "links", F.coalesce("dst_exists", F.lit(False)).alias("dst_exists")
    )
    return LinkGraph(written(edges, "edges"), pages, redirects, loops)
