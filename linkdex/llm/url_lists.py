"""URL block lists that change over time.

A list names domains and URL prefixes, each with the dates on which it was
added and removed.  Every capture is judged by the entries that were active
when it was fetched, not by today's list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkdex import session as S


def url_keys(url: str = "url") -> Column:
    """What a list entry may name of a URL, null for URLs without a host.

    These are the host, its parent domains, and the host with each prefix of
    the path that ends at a slash, or the whole path.  Scheme, user, port,
    query and fragment don't count; hosts are lower-case.
    """
    bare = F.regexp_replace(F.trim(url), r"(?i)^[a-z][a-z0-9+.-]*://|[?#].*$", "")
    host = F.lower(F.regexp_extract(bare, r"^(?:[^/@]*@)?([^/:]*)", 1))
    host = F.regexp_replace(host, r"\.$", "")
    labels = F.split(host, r"\.")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    steps = F.split(F.regexp_extract(bare, r"^[^/]*(/.*)$", 1), "(?<=/)")
    paths = F.transform(steps, lambda _, i: F.concat(host, F.array_join(F.slice(steps, 1, i + 1), "")))
    return F.when(host != "", F.array_distinct(F.array_union(domains, paths)))


def active_periods(entries: DataFrame) -> DataFrame:
    """(pattern, active_from, active_to) from dated changes of a list.

    ``entries`` holds pattern, changed_at and listed.  An entry counts from
    its date until the pattern's next change; ``active_to`` is null while it
    lasts.  Of several changes at one time, a removal counts.  Changes without
    a pattern or date are not used.
    """
    changes = (
        entries.filter("pattern is not null and changed_at is not null")
        .groupBy(F.lower("pattern").alias("pattern"), "changed_at")
        .agg(F.min(F.coalesce("listed", F.lit(False))).alias("listed"))
    )
    following = F.lead("changed_at").over(Window.partitionBy("pattern").orderBy("changed_at"))
    return changes.withColumn("active_to", following).filter("listed").select("pattern", F.col("changed_at").alias("active_from"), "active_to")


def judge_captures(captures: DataFrame, entries: DataFrame, key: str = "page_id", url: str = "url", at: str = "fetched_at") -> DataFrame:
    """(``key``, blocked, pattern, active_from) of every capture.

    ``pattern`` is the longest entry that was active when the capture was
    fetched, null if none was.  Captures without a host or date are never
    blocked.  Rows that repeat a key are one capture, blocked if one of them is.
    """
    periods = S.broadcast_if_small(active_periods(entries))
    named = captures.select(F.col(key).alias("key"), F.col(at).alias("at"), F.explode_outer(url_keys(url)).alias("name"))
    during = (F.col("at") >= F.col("active_from")) & (F.col("active_to").isNull() | (F.col("at") < F.col("active_to")))
    hits = named.join(periods, (F.lower("name") == F.col("pattern")) & during, "left")
    best = F.max(F.when(F.col("pattern").isNotNull(), F.struct(F.length("pattern"), "pattern", "active_from"))).alias("best")
    return hits.groupBy("key").agg(best).select(
        F.col("key").alias(key), F.col("best").isNotNull().alias("blocked"), "best.pattern", "best.active_from"
    )
