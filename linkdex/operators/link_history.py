"""Which links each revision of a page added or removed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkdex import session as S
from linkdex.functions import text as T
from linkdex.operators import corpus as C
from linkdex.operators import ingest as IG
from linkdex.sources import storage

REVISION_ORDER = ["rev_ts", "rev_id", "dump_file", "line_no"]


def link_history(dump_lines: DataFrame, parts: int | None = None) -> DataFrame:
    """(title, rev_id, rev_ts, dump_file, line_no, link, change) per link that a
    revision has and the title's revision before it had not ('added'), or the
    other way round ('removed').

    Revisions are put in order over the whole dump and cut into ``parts``
    ranges (by default as many as Spark's shuffles), so a title with very many
    revisions is spread over several tasks.  Within a range each revision
    looks back at its neighbour; the first one of a title in a range looks at
    the title's last revision in an earlier range, of which there is one a
    range.
    """
    spark = dump_lines.sparkSession
    links = F.array_sort(F.array_distinct(T.clean_links(T.raw_links("line"))))
    rows = IG.revisions(dump_lines, links=links).drop("line_hash").dropDuplicates(C.LINE_KEY)
    cuts = ["title", *REVISION_ORDER]
    ranged = rows.repartitionByRange(parts, *cuts) if parts else rows.repartitionByRange(*cuts)
    ranged = storage.materialize(spark, ranged.withColumn("part", F.spark_partition_id()), "ordered-revisions")

    revision = F.struct(*REVISION_ORDER, "links")
    last = ranged.groupBy("title", "part").agg(F.max(revision).alias("last"))
    earlier = Window.partitionBy("title").orderBy("part")
    carried = last.select("title", "part", F.lag("last.links").over(earlier).alias("carried"))
    # Only titles that cross from one range into the next have a row here.
    carried = storage.materialize(spark, carried.filter("carried IS NOT NULL"), "carried-links")

    within = Window.partitionBy("title", "part").orderBy(*REVISION_ORDER)
    placed = ranged.withColumns({"before": F.lag("links").over(within), "place": F.row_number().over(within)})
    first = placed.join(S.broadcast_if_small(carried.withColumn("place", F.lit(1))), ["title", "part", "place"], "left")
    before = F.coalesce("before", "carried", F.array().cast("array<string>"))

    def changes(kind: str, links: Column) -> Column:
        return F.transform(links, lambda x: F.struct(x.alias("link"), F.lit(kind).alias("change")))

    changed = F.concat(
        changes("added", F.array_except("links", before)), changes("removed", F.array_except(before, F.col("links")))
    )
    return first.select("title", *REVISION_ORDER, F.explode(changed).alias("c")).select(
        "title", "rev_id", "rev_ts", "dump_file", "line_no", "c.link", "c.change"
    )
