"""Search-log sessions: consecutive searches of one session token with no
pause longer than a gap (30 minutes by default) form one session.

Sessions are numbered without ordering a token's searches in one task.
Within one minute two searches are at most 60 seconds apart, so only the
first search of a (token, minute) bucket can open a session.  Each bucket is
summarised (first and last time, count); a window over a token's buckets --
at most one row per minute of the log's time span, however many searches
the token made -- finds the openings and numbers the sessions; every search
takes its bucket's session number by a salted join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linkdex import session as S

GAP_SECONDS = 30 * 60
_MINUTE_US = 60_000_000


def query_log_sessions(
    queries: DataFrame,
    zero_hit_ids: DataFrame,
    gap_seconds: int = GAP_SECONDS,
    bucket_rows: int = S.HOT_KEY_ROWS,
) -> DataFrame:
    """(session_id, session_no, started_at, ended_at, queries, zero_hit).

    ``zero_hit_ids`` holds the query_id of every search with words that match
    no index term; ``zero_hit`` counts them per session.
    """
    q = queries.select(
        "session_id",
        "query_id",
        "asked_at",
        F.unix_micros("asked_at").alias("us"),
    ).withColumn("minute", F.floor(F.col("us") / F.lit(_MINUTE_US)).cast("long"))
    buckets = q.groupBy("session_id", "minute").agg(F.min("us").alias("first"), F.max("us").alias("last"))
    by_time = Window.partitionBy("session_id").orderBy("minute")
    opens = (F.lag("last").over(by_time).isNull()) | (
        F.col("first") - F.lag("last").over(by_time) > F.lit(gap_seconds * 1_000_000)
    )
    buckets = buckets.withColumn("opens", opens.cast("int"))
    numbered = buckets.select(
        "session_id",
        "minute",
        F.sum("opens").over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int").alias(
            "session_no"
        ),
    )
    keyed_q = q.withColumn("bucket", F.struct("session_id", "minute"))
    keyed_b = numbered.select(F.struct("session_id", "minute").alias("bucket"), "session_no")
    tagged = S.skew_safe_join(keyed_q, keyed_b, "bucket", bucket_rows=bucket_rows)
    zero = zero_hit_ids.select("query_id", F.lit(1).alias("zero"))
    tagged = tagged.join(zero, "query_id", "left")
    return tagged.groupBy("session_id", "session_no").agg(
        F.min("asked_at").alias("started_at"),
        F.max("asked_at").alias("ended_at"),
        F.count(F.lit(1)).cast("long").alias("queries"),
        F.coalesce(F.sum("zero"), F.lit(0)).cast("long").alias("zero_hit"),
    )
