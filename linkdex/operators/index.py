"""TF-IDF inverted index over page bodies.

    tf(t, d)    = occurrences of term t over all indexed lines of title d
    wf(t, d)    = 1 + log10(tf)
    df(t)       = titles whose terms include t
    idf(t)      = log10(1 + floor(N / df))        (integer division)
    tfidf(t, d) = wf * idf

N counts non-blank corpus lines, untitled and bodiless ones included.  Only
lines with a literal title and a closed <text> element are indexed.  Terms
keep case, accents and punctuation runs.

Scale notes: a page text is far smaller than its postings, so texts are
brought together by title and counted where they arrive; no posting is shuffled
for tf.  A title with very many lines is dealt over several tasks, whose counts
are then added.  df is a count over the tf rows with partial aggregation.  The
IDF table has a row per term; its most common terms, which have nearly all
postings, are broadcast, so that only the postings of rare terms are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linkdex import session as S
from linkdex.functions import text as T
from linkdex.operators import corpus as C
from linkdex.sources import storage


# Lines of one title whose terms a single task counts.
HOT_TITLE_LINES = 1_000

# Characters of page lines whose terms a single task counts.  A count may hold
# some 30 bytes for each, next to a micro-batch that is kept in memory.
TASK_CHARS = 4_000_000

# Postings that a single task brings together by term.
TASK_POSTINGS = 500_000


def indexed_lines(dump_lines: DataFrame) -> DataFrame:
    """(dump_file, line_no, title, body) of distinct lines with a literal title
    and a body; the body is stripped of link brackets and entities."""
    return C.strip_markup(dump_lines)


def tokenize(dump_lines: DataFrame) -> DataFrame:
    """One row per term occurrence: (dump_file, line_no, pos, title, term)."""
    pages = indexed_lines(dump_lines)
    return pages.select(
        "dump_file", "line_no", "title", F.posexplode(T.tokens("body")).alias("pos", "term")
    ).select("dump_file", "line_no", F.col("pos").cast("int"), "title", "term")


def _titled_lines(dump_lines: DataFrame) -> DataFrame:
    """(dump_file, line_no, line, title) of rows with a literal title (copies
    still present)."""
    return dump_lines.select(*C.LINE_KEY, "line", F.explode(T.match_to_explode("line", T.CLEAN_TITLE)).alias("title"))


def _bodies(lines: DataFrame, keys: list[str]) -> DataFrame:
    return lines.select(*C.LINE_KEY, *keys, F.explode(T.match_to_explode("line", T.BODY)).alias("body"))


def _count_terms(bodies: DataFrame, keys: list[str], tasks: int) -> DataFrame:
    """(term, title, tf) of bodies dealt out by ``keys``, copies of a line once.

    Copies agree in the keys, so one shuffle serves both the removal of copies
    and the count.  A title dealt over several tasks has a row from each.
    """
    lines = bodies.repartition(tasks, *keys).dropDuplicates([*keys, *C.LINE_KEY])
    terms = lines.select(*keys, F.explode(T.tokens(T.strip_markup("body"))).alias("term"))
    tf = terms.groupBy(*keys, "term").agg(F.count(F.lit(1)).cast("long").alias("tf"))
    return tf.select("term", "title", "tf")


def _distinct_terms(bodies: DataFrame, keys: list[str], tasks: int) -> DataFrame:
    """(term, title) of bodies dealt out by ``keys``, each term once per deal.

    A copy of a line adds no term, so copies need not be told apart.
    """
    texts = bodies.repartition(tasks, *keys).groupBy(*keys).agg(F.collect_set("body").alias("bodies"))
    terms = F.flatten(F.transform("bodies", lambda body: T.tokens(T.strip_markup(body))))
    return texts.select(F.explode(F.array_distinct(terms)).alias("term"), "title")


def _by_title(
    dump_lines: DataFrame, terms_of: Callable[[DataFrame, list[str], int], DataFrame], bucket_lines: int
) -> tuple[DataFrame, DataFrame | None]:
    """``terms_of`` the bodies of ordinary titles, and of titles with so many
    lines that each is dealt over several tasks (None without such titles)."""
    lines = _titled_lines(dump_lines)
    spark = dump_lines.sparkSession
    sizes = lines.groupBy("title").agg(F.count(F.lit(1)).alias("lines"), F.sum(F.length("line")).alias("chars"))
    sizes = storage.materialize(spark, sizes, "title-sizes")
    hot = S.hot_keys(sizes, "title", "lines", bucket_rows=bucket_lines)
    # The number of tasks follows the text, so that each counts in memory.
    chars = sizes.agg(F.sum("chars")).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(chars / TASK_CHARS))
    if hot is None:
        return terms_of(_bodies(lines, ["title"]), ["title"], tasks), None
    few = _bodies(lines.join(hot, "title", "left_anti"), ["title"])
    many = S.salt_big_side(lines.join(hot, "title", "left_semi"), "title", hot, spread=C.LINE_KEY)
    keys = ["title", "salt"]
    return terms_of(few, ["title"], tasks), terms_of(_bodies(many, keys), keys, tasks)


def term_frequency(dump_lines: DataFrame, bucket_lines: int = HOT_TITLE_LINES) -> DataFrame:
    """(term, title, tf, wf) over all corpus lines of each title."""
    tf, many = _by_title(dump_lines, _count_terms, bucket_lines)
    if many is not None:
        tf = tf.unionByName(many.groupBy("term", "title").agg(F.sum("tf").alias("tf")))
    return tf.withColumn("wf", F.lit(1.0) + F.log10("tf"))


def add_counts(tf: DataFrame, postings: int) -> DataFrame:
    """(term, title, tf) of ``postings`` counts, those of the same term and title added.

    Few counts have a partner, so none are added before the shuffle: a task
    would hold all that it has read and send hardly less.  The number of tasks
    follows the postings, so that each adds its own in memory.
    """
    tasks = max(tf.sparkSession.sparkContext.defaultParallelism, math.ceil(postings / TASK_POSTINGS))
    dealt = tf.select("term", "title", "tf").repartition(tasks, "term", "title")
    return dealt.groupBy("term", "title").agg(F.sum("tf").cast("long").alias("tf"))


def titles_per_term(dump_lines: DataFrame, bucket_lines: int = HOT_TITLE_LINES) -> DataFrame:
    """(term, df) of the dump: ``document_frequency`` without counting how often
    a title uses a term."""
    terms, many = _by_title(dump_lines, _distinct_terms, bucket_lines)
    return document_frequency(terms if many is None else terms.unionByName(many.distinct()))


def document_frequency(tf: DataFrame) -> DataFrame:
    """(term, df): titles holding each term, from the tf table."""
    return tf.groupBy("term").agg(F.count(F.lit(1)).cast("long").alias("df"))


def idf_column(n: int) -> F.Column:
    """log10(1 + floor(N / df)) with integer division, as a column on ``df``."""
    return F.log10(F.lit(1) + F.expr(f"CAST({int(n)} AS BIGINT) div df"))


def inverse_doc_frequency(dump_lines: DataFrame, n: int | None = None) -> DataFrame:
    """(term, df, idf) of every term of the dump."""
    if n is None:
        n = C.count_documents(dump_lines).first()["n"]
    return titles_per_term(dump_lines).withColumn("idf", idf_column(n))


def _least_common_df(dfs: DataFrame, most: int) -> int | None:
    """The least df so that at most ``most`` terms have that df or more."""
    # A row for each df that occurs, which are few.
    sizes = dfs.groupBy("df").agg(F.count(F.lit(1)).alias("terms"))
    so_far = F.sum("terms").over(Window.orderBy(F.desc("df")))
    return sizes.select("df", so_far.alias("so_far")).filter(F.col("so_far") <= most).agg(F.min("df")).first()[0]


def tfidf_weights(tf: DataFrame, n: int, bucket_rows: int = S.HOT_KEY_ROWS) -> DataFrame:
    """Join each posting with its term's IDF: (term, title, tfidf).

    The IDF of the most common terms is broadcast, as many as a broadcast may
    hold, and their postings stay where they are.  All other terms are rare, so
    only few postings are shuffled to be joined by term.  df is exactly the
    number of tf rows of a term, so the hot-term list comes from the df table
    itself: should terms of this rest have more postings than one task's budget,
    they are salted by title on the tf side and replicated on the idf side.
    """
    dfs = storage.materialize(tf.sparkSession, document_frequency(tf), "document-frequency")
    idf = dfs.withColumn("idf", idf_column(n))
    weighted = ["term", "title", (F.col("wf") * F.col("idf")).alias("tfidf")]
    if dfs.count() <= S.BROADCAST_MAX_ROWS:
        return tf.join(F.broadcast(idf), "term").select(*weighted)
    least = _least_common_df(dfs, S.BROADCAST_MAX_ROWS)
    common = None
    if least is not None:
        sent = F.broadcast(idf.filter(F.col("df") >= least))
        common = tf.join(sent, "term").select(*weighted)
        tf = tf.join(sent.select("term"), "term", "left_anti")
        dfs, idf = dfs.filter(F.col("df") < least), idf.filter(F.col("df") < least)
    hot = S.hot_keys(dfs, "term", "df", bucket_rows=bucket_rows)
    postings = S.salt_big_side(tf, "term", hot, spread=["title"])
    rare = postings.join(S.salt_small_side(idf, "term", hot), ["term", "salt"]).select(*weighted)
    return rare if common is None else common.unionByName(rare)


def build_index(dump_lines: DataFrame, bucket_rows: int = S.HOT_KEY_ROWS) -> DataFrame:
    """The TF-IDF index of a dump: one (term, title, tfidf) per posting.

    The term-frequency table is written once below the checkpoint root: the
    hot-term check, df and the final join all read it, so the bodies are
    tokenized a single time.  Each task writes its titles' postings in term
    order, which the index keeps for all but rare terms.
    """
    spark = dump_lines.sparkSession
    n = C.count_documents(dump_lines).first()["n"]
    ordered = term_frequency(dump_lines).sortWithinPartitions("term", "title")
    tf = storage.materialize(spark, ordered, "term-frequency")
    return tfidf_weights(tf, n, bucket_rows)


def posting_lists(tf: DataFrame, terms: list[str] | None = None) -> DataFrame:
    """(term, postings): all (title, wf) of a term, ordered by title.

    A posting list holds one entry per title of its term, so a common term's
    list grows with the corpus; pass ``terms`` to invert only the terms you
    browse or export.  The filter is applied before the shuffle.  To export
    the lists of a whole dump, use ``posting_chunks``.
    """
    if terms is not None:
        tf = tf.filter(F.col("term").isin(list(terms)))
    return _listed(tf, ["term"])


def posting_chunks(tf: DataFrame, chunk_rows: int = 100_000) -> DataFrame:
    """(term, chunk, postings): posting lists in pieces of bounded size.

    A term under more than ``chunk_rows`` titles is dealt over several chunks
    by a hash of the title, so no row and no task holds a whole common term.
    Postings are ordered by title within a chunk.
    """
    hot = S.hot_keys(document_frequency(tf), "term", "df", bucket_rows=chunk_rows)
    if hot is None:
        # A constant chunk as a key would make the postings move twice.
        return _listed(tf, ["term"]).select("term", F.lit(0).alias("chunk"), "postings")
    dealt = S.salt_big_side(tf, "term", hot, spread=["title"])
    return _listed(dealt.withColumnRenamed("salt", "chunk"), ["term", "chunk"])


def _listed(tf: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and ``postings``, the (title, wf) of each key in order.

    Lists are begun only where all postings of a key arrive.  Begun before the
    shuffle, they would hardly be shorter, and each task would have to sort all
    that it has read.  The number of tasks follows the postings, so that each
    lists its own in memory.  ``tf`` is read twice and should be stored.
    """
    tasks = max(tf.sparkSession.sparkContext.defaultParallelism, math.ceil(tf.count() / TASK_POSTINGS))
    dealt = tf.select(*keys, "title", "wf").repartition(tasks, *keys)
    return dealt.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("title", "wf"))).alias("postings"))


def index_summary(dump_lines: DataFrame) -> DataFrame:
    """One row of size figures: lines, indexed lines, titles, tokens, terms,
    postings."""
    n = C.count_documents(dump_lines)
    pages = indexed_lines(dump_lines)
    page_stats = pages.agg(
        F.count(F.lit(1)).cast("long").alias("indexed_lines"),
        F.count_distinct("title").cast("long").alias("titles"),
    )
    # Added up by term first, so that no posting is stored or shuffled.
    per_term = term_frequency(dump_lines).groupBy("term").agg(F.sum("tf").alias("tf"), F.count(F.lit(1)).alias("df"))
    term_stats = per_term.agg(
        F.coalesce(F.sum("tf"), F.lit(0)).cast("long").alias("tokens"),
        F.count(F.lit(1)).cast("long").alias("terms"),
        F.coalesce(F.sum("df"), F.lit(0)).cast("long").alias("postings"),
    )
    out = n.select(F.col("n").alias("n_lines")).crossJoin(page_stats).crossJoin(term_stats)
    return out.select("n_lines", "indexed_lines", "titles", "tokens", "terms", "postings")


def top_terms_by_df(dump_lines: DataFrame, k: int = 100) -> DataFrame:
    """The k terms under the most titles; ties by term in code-point order."""
    return titles_per_term(dump_lines).orderBy(F.desc("df"), F.asc("term")).limit(k)


def title_term_stats(dump_lines: DataFrame) -> DataFrame:
    """Per indexed title: term occurrences and distinct terms (0 when none)."""
    titles = indexed_lines(dump_lines).select("title").distinct()
    tf = term_frequency(dump_lines)
    per_title = tf.groupBy("title").agg(
        F.sum("tf").cast("long").alias("tokens"), F.count(F.lit(1)).cast("long").alias("terms")
    )
    out = titles.join(per_title, "title", "left")
    return out.select(
        "title",
        F.coalesce("tokens", F.lit(0)).cast("long").alias("tokens"),
        F.coalesce("terms", F.lit(0)).cast("long").alias("terms"),
    )
