"""Link-graph operators over the raw-dialect adjacency.

Edges are link occurrences of titled corpus lines.  Counts that depend on
repeats (link occurrences, records) use the deduplicated corpus; set-valued
results (node sets) skip the line-key shuffle, since a copied line cannot add
a distinct value.  Aggregations keyed by a link target are planned with
partial aggregation, and distinct counts are split by Spark into an
aggregation on (key, value) first, so a hub target drawing a large share of
all links is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkdex.functions import text as T
from linkdex.operators import corpus as C


def link_edges(dump_lines: DataFrame) -> DataFrame:
    """One row per link occurrence of a record, with the record's out-degree."""
    records = C.adjacency_raw(dump_lines)
    return records.select(
        "dump_file",
        "line_no",
        F.posexplode("links").alias("pos", "dst"),
        F.col("title").alias("src"),
        F.size("links").alias("out_degree"),
    ).select("dump_file", "line_no", "pos", "src", "dst", "out_degree")


def _edges(dump_lines: DataFrame) -> DataFrame:
    """(src, dst) per link occurrence of the corpus."""
    return link_edges(dump_lines).select("src", "dst")


def _raw_pairs(dump_lines: DataFrame) -> DataFrame:
    """(title, links) of titled non-blank lines, copies not removed."""
    rows = C.non_blank(dump_lines).select(
        T.raw_title("line").alias("title"), T.raw_links("line").alias("links")
    )
    return rows.filter(F.col("title").isNotNull())


def raw_titles(dump_lines: DataFrame) -> DataFrame:
    """Distinct raw titles of non-blank lines."""
    return C.non_blank(dump_lines).select(T.raw_title("line").alias("title")).filter(
        F.col("title").isNotNull()
    ).distinct()


def graph_nodes(dump_lines: DataFrame) -> DataFrame:
    """Every node of the raw graph: titles and link targets, targets without a
    page included.  Comparison is exact."""
    pairs = _raw_pairs(dump_lines)
    names = pairs.select(
        F.explode(F.array_union(F.array("title"), F.coalesce("links", F.array()))).alias("node")
    )
    return names.distinct()


def in_link_counts(dump_lines: DataFrame) -> DataFrame:
    """Per link target: link occurrences and distinct linking titles."""
    return _edges(dump_lines).groupBy(F.col("dst").alias("target")).agg(
        F.count(F.lit(1)).cast("long").alias("links"),
        F.count_distinct("src").cast("long").alias("sources"),
    )


def dangling_targets(dump_lines: DataFrame) -> DataFrame:
    """Red links: targets equal to no raw title, with their in-link counts."""
    counts = in_link_counts(dump_lines)
    titles = raw_titles(dump_lines)
    return counts.join(titles, counts.target == titles.title, "left_anti")


def orphan_titles(dump_lines: DataFrame) -> DataFrame:
    """Titles no link points to, with their number of corpus lines."""
    records = C.adjacency_raw(dump_lines)
    per_title = records.groupBy("title").agg(F.count(F.lit(1)).cast("long").alias("records"))
    targets = _raw_pairs(dump_lines).select(F.explode("links").alias("dst")).distinct()
    return per_title.join(targets, per_title.title == targets.dst, "left_anti")


def self_link_pages(dump_lines: DataFrame) -> DataFrame:
    """Titles linking to themselves, with the number of such link occurrences."""
    e = _edges(dump_lines).filter(F.col("src") == F.col("dst"))
    return e.groupBy(F.col("src").alias("title")).agg(
        F.count(F.lit(1)).cast("long").alias("self_links")
    )


def reciprocal_links(dump_lines: DataFrame) -> DataFrame:
    """Pairs of distinct nodes linking each other, with edge counts each way.

    Each edge is keyed by its unordered pair, so one aggregation finds both
    directions; no self-join of the edge table is needed.
    """
    e = _edges(dump_lines).filter(F.col("src") != F.col("dst"))
    keyed = e.select(
        F.least("src", "dst").alias("a"),
        F.greatest("src", "dst").alias("b"),
        (F.col("src") < F.col("dst")).alias("forward"),
    )
    pairs = keyed.groupBy("a", "b").agg(
        F.count_if("forward").cast("long").alias("ab"),
        F.count_if(~F.col("forward")).cast("long").alias("ba"),
    )
    return pairs.filter((F.col("ab") > 0) & (F.col("ba") > 0))


def category_sizes(dump_lines: DataFrame) -> DataFrame:
    """Per 'Category:' target: distinct linking pages and link occurrences."""
    e = _edges(dump_lines).filter(F.col("dst").startswith("Category:"))
    return e.groupBy(F.col("dst").alias("category")).agg(
        F.count_distinct("src").cast("long").alias("pages"),
        F.count(F.lit(1)).cast("long").alias("links"),
    )


def out_degree_distribution(dump_lines: DataFrame) -> DataFrame:
    """Number of records per out-degree, 0 included."""
    records = C.adjacency_raw(dump_lines)
    return records.groupBy(F.size("links").cast("int").alias("out_degree")).agg(
        F.count(F.lit(1)).cast("long").alias("records")
    )


def dedupe_adjacency(adjacency: DataFrame) -> DataFrame:
    """One link list per title: the greatest, element-wise in code-point order
    with a list before its extensions (Spark's array ordering)."""
    return adjacency.groupBy("title").agg(F.max("links").alias("links"))


# A redirect page's body starts with #REDIRECT (any case) and a link.
REDIRECT = r"(?is)<text[^>]*>[\x00-\x20]*#REDIRECT[\x00-\x20]*\[\[(.*?)\]\]"


def redirect_targets(dump_lines: DataFrame) -> DataFrame:
    """Redirect pages with their target and the links that land on them.

    One row per distinct (raw title, target) of a redirect line; ``in_links``
    counts raw link occurrences whose target is the redirect's title -- links
    that reach the page only through the redirect.
    """
    pairs = C.non_blank(dump_lines).select(
        T.raw_title("line").alias("title"), T.first_match("line", REDIRECT).alias("target")
    ).filter(F.col("title").isNotNull() & F.col("target").isNotNull()).distinct()
    arriving = _edges(dump_lines).groupBy(F.col("dst").alias("title")).agg(
        F.count(F.lit(1)).alias("in_links")
    )
    out = pairs.join(arriving, "title", "left")
    return out.select("title", "target", F.coalesce("in_links", F.lit(0)).cast("long").alias("in_links"))
