"""What the corpus, graph, rank, index, search and loading jobs return,
stated in DuckDB SQL.

Each constant states in plain SQL what one operator returns, over views named
after the input tables (``dump_lines``, ``search_queries``, ``namespaces``).
The test suite runs them in DuckDB and compares with the Spark operators.
They are written for clarity, not speed: link occurrences are kept one per
row, rounds are separate CTEs and nothing is salted.
"""

from linkdex.functions.text import TOKEN

# Shared CTEs: the corpus (one row per line key), non-blank lines, the raw and
# clean parses, and the indexed bodies.
_BASE = rf"""
corpus AS (
  SELECT dump_file, line_no, any_value(line) AS line, any_value(batch_at) AS batch_at
  FROM dump_lines GROUP BY dump_file, line_no),
nb AS (
  SELECT * FROM corpus WHERE line IS NOT NULL AND regexp_matches(line, '[^\x00-\x20]')),
raw AS (
  SELECT dump_file, line_no,
         regexp_extract_all(line, '(?s)<title.*?>(.*?)</title>', 1)[1] AS title,
         regexp_extract_all(line, '(?s)\[\[(.*?)\]\]', 1) AS links
  FROM nb),
rec AS (SELECT * FROM raw WHERE title IS NOT NULL),
occ AS (
  SELECT dump_file, line_no, title AS src, unnest(links) AS dst,
         generate_subscripts(links, 1) - 1 AS pos, len(links) AS d
  FROM rec),
cln AS (
  SELECT dump_file, line_no,
         regexp_replace(regexp_extract_all(line, '(?s)<title>(.*?)</title>', 1)[1],
                        '^[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS title,
         list_filter(
           list_transform(regexp_extract_all(line, '(?s)\[\[(.*?)\]\]', 1),
                          lambda x: regexp_replace(replace(x, '[[', ''), '^[\x00-\x20]+|[\x00-\x20]+\z', '', 'g')),
           lambda x: x <> '') AS links
  FROM nb),
ib AS (
  SELECT dump_file, line_no,
         regexp_extract_all(line, '(?s)<title>(.*?)</title>', 1)[1] AS title,
         regexp_extract_all(line, '(?s)<text.*?>(.*?)</text>', 1)[1] AS body
  FROM nb),
pages AS (
  SELECT dump_file, line_no, title, regexp_replace(body, '\[\[|\]\]|&lt|&gt', ' ', 'g') AS body
  FROM ib WHERE title IS NOT NULL AND body IS NOT NULL),
toks AS (
  SELECT dump_file, line_no, title, unnest(regexp_extract_all(body, '{TOKEN}', 0)) AS term FROM pages),
tf AS (SELECT term, title, count(*) AS tf, 1 + log10(count(*)) AS wf FROM toks GROUP BY term, title),
dn AS (SELECT count(*) AS n FROM nb),
idf AS (
  SELECT term, count(*) AS df, log10(1 + (SELECT n FROM dn) // count(*)) AS idf FROM tf GROUP BY term),
idx AS (SELECT term, title, wf * idf AS tfidf FROM tf JOIN idf USING (term))
"""


# Raw dialect, rounds 0..10: r0 = m/N per title; later rounds per occurrence.
_RAW_ROUNDS = (
    """,
raw_nodes AS (SELECT title AS node FROM rec UNION SELECT dst FROM occ),
r0 AS MATERIALIZED (
  SELECT title AS node, count(*) / (SELECT n FROM dn)::DOUBLE AS rank FROM rec GROUP BY title)"""
    + "".join(
        f""",
r{i} AS MATERIALIZED (
  SELECT v.node, 0.15 + 0.85 * coalesce(s.s, 0) AS rank
  FROM raw_nodes v LEFT JOIN (
    SELECT o.dst, sum(r.rank / o.d) AS s FROM occ o JOIN r{i - 1} r ON o.src = r.node GROUP BY o.dst) s
  ON s.dst = v.node)"""
        for i in range(1, 11)
    )
)

# Clean dialect, rounds 0..10: every record seeds 1/N in round 1; later
# rounds use each title's greatest link list.
_CLEAN_ROUNDS = (
    """,
cn AS (SELECT count(DISTINCT title) AS n FROM cln),
crec AS (SELECT * FROM cln WHERE title IS NOT NULL AND len(links) > 0),
cocc1 AS (SELECT title AS src, unnest(links) AS dst, len(links) AS d FROM crec),
ckeep AS (SELECT title, max(links) AS links FROM crec GROUP BY title),
cocc2 AS (SELECT title AS src, unnest(links) AS dst, len(links) AS d FROM ckeep),
clean_nodes AS (SELECT title AS node FROM crec UNION SELECT dst FROM cocc1),
c0 AS MATERIALIZED (SELECT DISTINCT title AS node, 1.0 / (SELECT n FROM cn)::DOUBLE AS rank FROM crec)"""
    + "".join(
        f""",
c{i} AS MATERIALIZED (
  SELECT v.node, 0.15 + 0.85 * coalesce(s.s, 0) AS rank
  FROM clean_nodes v LEFT JOIN (
    SELECT o.dst, sum(r.rank / o.d) AS s FROM {'cocc1' if i == 1 else 'cocc2'} o
    JOIN c{i - 1} r ON o.src = r.node GROUP BY o.dst) s
  ON s.dst = v.node)"""
        for i in range(1, 11)
    )
)


def _q(select: str, extra: str = "", source: str = "dump_lines", prefix: str = "") -> str:
    base = _BASE.replace("FROM dump_lines GROUP BY", f"FROM {source} GROUP BY")
    return "WITH " + prefix + base.strip() + extra + "\n" + select.strip()


NON_BLANK_LINES = _q("SELECT dump_file, line_no, line FROM nb")
COUNT_DOCUMENTS = _q("SELECT count(*)::BIGINT AS n FROM nb")
COUNT_TITLES = _q("SELECT count(DISTINCT title)::BIGINT AS n FROM cln")
EXTRACT_TITLES_RAW = _q("SELECT dump_file, line_no, title FROM raw")
EXTRACT_TITLES_CLEAN = _q(
    "SELECT dump_file, line_no, regexp_extract_all(line, '(?s)<title>(.*?)</title>', 1)[1] AS title FROM nb"
)
EXTRACT_LINKS = _q("SELECT dump_file, line_no, links FROM raw")
CLEAN_LINKS = _q("SELECT dump_file, line_no, links FROM cln")
ADJACENCY_RAW = _q("SELECT dump_file, line_no, title, links FROM rec")
ADJACENCY_CLEAN = _q(
    "SELECT dump_file, line_no, title, links FROM cln WHERE title IS NOT NULL AND len(links) > 0"
)
EXTRACT_BODY = _q("SELECT dump_file, line_no, title, body FROM ib WHERE title IS NOT NULL")
STRIP_MARKUP = _q("SELECT dump_file, line_no, title, body FROM pages")
TOKENIZE = _q(
    """SELECT dump_file, line_no, (generate_subscripts(t, 1) - 1)::INT AS pos, title, unnest(t) AS term
       FROM (SELECT dump_file, line_no, title, regexp_extract_all(body, '"""
    + TOKEN
    + """', 0) AS t FROM pages)"""
)
LINK_EDGES = _q(
    "SELECT dump_file, line_no, pos::INT AS pos, src, dst, d::INT AS out_degree FROM occ"
)
GRAPH_NODES = _q("SELECT title AS node FROM rec UNION SELECT dst FROM occ")
IN_LINK_COUNTS = _q(
    "SELECT dst AS target, count(*)::BIGINT AS links, count(DISTINCT src)::BIGINT AS sources FROM occ GROUP BY dst"
)
OUT_DEGREE_DISTRIBUTION = _q(
    "SELECT len(links)::INT AS out_degree, count(*)::BIGINT AS records FROM rec GROUP BY 1"
)
DANGLING_TARGETS = _q(
    """SELECT dst AS target, count(*)::BIGINT AS links, count(DISTINCT src)::BIGINT AS sources
       FROM occ WHERE dst NOT IN (SELECT title FROM rec) GROUP BY dst"""
)
ORPHAN_TITLES = _q(
    """SELECT title, count(*)::BIGINT AS records FROM rec
       WHERE title NOT IN (SELECT dst FROM occ) GROUP BY title"""
)
SELF_LINK_PAGES = _q(
    "SELECT src AS title, count(*)::BIGINT AS self_links FROM occ WHERE src = dst GROUP BY src"
)
RECIPROCAL_LINKS = _q(
    """SELECT a.src AS a, a.dst AS b, a.n::BIGINT AS ab, b.n::BIGINT AS ba
       FROM (SELECT src, dst, count(*) AS n FROM occ GROUP BY ALL) a
       JOIN (SELECT src, dst, count(*) AS n FROM occ GROUP BY ALL) b ON a.src = b.dst AND a.dst = b.src
       WHERE a.src < a.dst"""
)
DUPLICATE_TITLES = _q(
    """SELECT r.title, count(*)::BIGINT AS lines, count(DISTINCT n.line)::BIGINT AS texts
       FROM rec r JOIN nb n USING (dump_file, line_no) GROUP BY r.title HAVING count(*) >= 2"""
)
CATEGORY_SIZES = _q(
    """SELECT dst AS category, count(DISTINCT src)::BIGINT AS pages, count(*)::BIGINT AS links
       FROM occ WHERE starts_with(dst, 'Category:') GROUP BY dst"""
)
DEDUPE_ADJACENCY = _q(
    """SELECT title, max(links) AS links FROM cln
       WHERE title IS NOT NULL AND len(links) > 0 GROUP BY title"""
)
INIT_RANKS_RAW = _q("SELECT node, rank FROM r0", _RAW_ROUNDS)
INIT_RANKS_CLEAN = _q("SELECT node, rank FROM c0", _CLEAN_ROUNDS)
RANK_CONTRIBUTIONS = _q(
    """SELECT o.dump_file, o.line_no, o.pos::INT AS pos, o.dst AS node, r.rank / o.d AS share
       FROM occ o JOIN r0 r ON o.src = r.node""",
    _RAW_ROUNDS,
)
UPDATE_RANKS = _q("SELECT node, rank FROM r1", _RAW_ROUNDS)
LINK_RANK_ROUND_TRACE = _q(
    " UNION ALL ".join(f"SELECT {i}::INT AS round, node, rank FROM r{i}" for i in range(11)),
    _RAW_ROUNDS,
)
LINK_RANK_RAW = _q(
    "SELECT node AS title, rank AS score FROM r10 ORDER BY rank DESC, node LIMIT 100", _RAW_ROUNDS
)
LINK_RANK_CLEAN = _q("SELECT node AS title, rank AS score FROM c10 ORDER BY rank DESC, node", _CLEAN_ROUNDS)
TOP_K_WITH_TIES = _q(
    """SELECT node AS title, rank AS score FROM r10
       WHERE round(rank, 9) >= (SELECT min(r) FROM (
         SELECT round(rank, 9) AS r FROM r10 ORDER BY r DESC LIMIT 100))
       ORDER BY rank DESC, node""",
    _RAW_ROUNDS,
)
RANK_DIALECT_DIFF = _q(
    """SELECT coalesce(a.node, b.node) AS node, a.rank AS raw_score, b.rank AS clean_score
       FROM r10 a FULL OUTER JOIN c10 b ON a.node = b.node""",
    _RAW_ROUNDS + _CLEAN_ROUNDS,
)
_NS = """,
ns_nodes AS (
  SELECT r.node, r.rank,
         CASE WHEN m.prefix IS NULL THEN '(main)' ELSE coalesce(m.canonical, m.prefix) END AS ns
  FROM r10 r LEFT JOIN namespaces m
    ON strpos(r.node, ':') > 0 AND split_part(r.node, ':', 1) = m.prefix)"""
NAMESPACE_RANK_SUMMARY = _q(
    """SELECT ns, count(*)::BIGINT AS nodes, sum(rank) AS score_sum, max(rank) AS score_max
       FROM ns_nodes GROUP BY ns""",
    _RAW_ROUNDS + _NS,
)
TOP_PAGES_PER_NAMESPACE = _q(
    """SELECT ns, pos::INT AS pos, node, rank AS score FROM (
         SELECT ns, node, rank,
                row_number() OVER (PARTITION BY ns ORDER BY round(rank, 9) DESC, node) AS pos
         FROM ns_nodes) WHERE pos <= 10""",
    _RAW_ROUNDS + _NS,
)
TERM_FREQUENCY = _q("SELECT term, title, tf::BIGINT AS tf, wf FROM tf")
INVERSE_DOC_FREQUENCY = _q("SELECT term, df::BIGINT AS df, idf FROM idf")
BUILD_INDEX = _q("SELECT term, title, tfidf FROM idx")
INDEX_SUMMARY = _q(
    """SELECT (SELECT n FROM dn)::BIGINT AS n_lines,
              (SELECT count(*) FROM pages)::BIGINT AS indexed_lines,
              (SELECT count(DISTINCT title) FROM pages)::BIGINT AS titles,
              (SELECT count(*) FROM toks)::BIGINT AS tokens,
              (SELECT count(DISTINCT term) FROM tf)::BIGINT AS terms,
              (SELECT count(*) FROM tf)::BIGINT AS postings"""
)
TOP_TERMS_BY_DF = _q("SELECT term, df::BIGINT AS df FROM idf ORDER BY df DESC, term LIMIT 100")
TITLE_TERM_STATS = _q(
    """SELECT p.title, coalesce(s.tokens, 0)::BIGINT AS tokens, coalesce(s.terms, 0)::BIGINT AS terms
       FROM (SELECT DISTINCT title FROM pages) p
       LEFT JOIN (SELECT title, sum(tf) AS tokens, count(*) AS terms FROM tf GROUP BY title) s USING (title)"""
)
TOP_KEYWORDS_PER_TITLE = _q(
    """SELECT title, pos::INT AS pos, term, tfidf FROM (
         SELECT title, term, tfidf,
                row_number() OVER (PARTITION BY title ORDER BY round(tfidf, 9) DESC, term) AS pos
         FROM idx) WHERE pos <= 5"""
)
_QWORDS = """,
qw AS (
  SELECT q.query_id, q.query, unnest(string_split(
           regexp_replace(q.query, '^[\\x00-\\x20]+|[\\x00-\\x20]+\\z', '', 'g'), ' ')) AS word
  FROM search_queries q WHERE q.query IS NOT NULL),
qwords AS (SELECT * FROM qw WHERE word <> '')"""
_ONE_QUERY = """,
sq AS (SELECT string_split(
         regexp_replace('the der der que', '^[\\x00-\\x20]+|[\\x00-\\x20]+\\z', '', 'g'), ' ') AS l),
sw AS (SELECT generate_subscripts(l, 1) - 1 AS qpos, unnest(l) AS word FROM sq),
hits AS (SELECT w.qpos, i.term, i.title, i.tfidf FROM sw w JOIN idx i ON i.term = w.word WHERE w.word <> '')"""
MATCH_TERMS = _q("SELECT qpos::INT AS qpos, term, title, tfidf FROM hits", _ONE_QUERY)
SEARCH = _q(
    "SELECT title, sum(tfidf) AS score FROM hits GROUP BY title ORDER BY score DESC, title", _ONE_QUERY
)
SEARCH_WITH_RANK = _q(
    """SELECT h.title, h.score, r.rank AS link_rank
       FROM (SELECT title, sum(tfidf) AS score FROM hits GROUP BY title) h
       LEFT JOIN r10 r ON r.node = h.title ORDER BY h.score DESC, h.title""",
    _RAW_ROUNDS + _ONE_QUERY,
)
BATCH_SEARCH = _q(
    """SELECT query_id, pos::INT AS pos, title, score FROM (
         SELECT w.query_id, i.title, sum(i.tfidf) AS score,
                row_number() OVER (PARTITION BY w.query_id ORDER BY round(sum(i.tfidf), 9) DESC, i.title) AS pos
         FROM qwords w JOIN idx i ON i.term = w.word
         GROUP BY w.query_id, i.title) WHERE pos <= 10""",
    _QWORDS,
)
ZERO_HIT_QUERIES = _q(
    """SELECT query_id, any_value(query) AS query, count(*)::INT AS words FROM qwords
       GROUP BY query_id
       HAVING NOT bool_or(word IN (SELECT term FROM idf))""",
    _QWORDS,
)
QUERY_WORD_HITS = _q(
    """SELECT w.word, count(*)::BIGINT AS uses, coalesce(any_value(i.df), 0)::BIGINT AS df
       FROM qwords w LEFT JOIN idf i ON i.term = w.word GROUP BY w.word""",
    _QWORDS,
)
INDEX_ROUND_TRIP = BUILD_INDEX
INDEX_TEXT_ROUND_TRIP = _q(
    "SELECT term, title, tfidf FROM idx WHERE strpos(term, '##&&##') = 0 AND strpos(title, chr(9)) = 0"
)
RANKING_ROUND_TRIP = _q(
    """SELECT row_number() OVER (ORDER BY rank DESC, node)::BIGINT AS pos, node AS title, rank AS score
       FROM c10""",
    _CLEAN_ROUNDS,
)

# --- loading ---------------------------------------------------------------------

_REASON = r"""
CASE WHEN line IS NULL OR NOT regexp_matches(line, '[^\x00-\x20]') THEN 'blank'
     WHEN regexp_extract_all(line, '(?s)<title.*?>(.*?)</title>', 1)[1] IS NULL THEN 'no_title' END"""

INGEST_DUMP_LINES = _q(
    """SELECT dump_file, line_no, line, batch_at, regexp_extract_all(line, '(?s)<title.*?>(.*?)</title>', 1)[1] AS title
       FROM corpus WHERE """
    + _REASON
    + " IS NULL"
)
LOAD_NEW_DUMP_FILES = INGEST_DUMP_LINES
QUARANTINE_REPORT = (
    "WITH keyed AS (SELECT dump_file, line_no, count(*) AS copies, any_value("
    + _REASON
    + """) AS reason FROM dump_lines GROUP BY dump_file, line_no)
SELECT dump_file, reason, count(*)::BIGINT AS lines FROM keyed WHERE reason IS NOT NULL GROUP BY ALL
UNION ALL
SELECT dump_file, 'repeat', sum(copies - 1)::BIGINT FROM keyed GROUP BY dump_file HAVING sum(copies - 1) > 0"""
)
MANIFEST_RECONCILE = """
WITH d AS (
  SELECT dump_file, count(DISTINCT line_no) AS delivered, count(*) - count(DISTINCT line_no) AS repeats,
         max(line_no) AS max_line_no
  FROM dump_lines GROUP BY dump_file)
SELECT coalesce(m.dump_file, d.dump_file) AS dump_file, m.lines_declared::BIGINT AS lines_declared,
       coalesce(d.delivered, 0)::BIGINT AS lines_delivered, coalesce(d.repeats, 0)::BIGINT AS repeat_rows,
       d.max_line_no::BIGINT AS max_line_no,
       CASE WHEN m.dump_file IS NULL THEN 'unlisted'
            WHEN coalesce(d.delivered, 0) = 0 THEN 'missing'
            WHEN d.delivered < m.lines_declared THEN 'short'
            WHEN d.delivered > m.lines_declared THEN 'over' ELSE 'ok' END AS status
FROM dump_manifest m FULL OUTER JOIN d ON m.dump_file = d.dump_file"""
UPSERT_LATEST_REVISIONS = _q(
    """SELECT title, rev_id, rev_ts, dump_file, line_no, line FROM (
         SELECT *, row_number() OVER (PARTITION BY title ORDER BY rev_ts DESC, rev_id DESC,
                                      dump_file DESC, line_no DESC) AS rn
         FROM (SELECT regexp_extract_all(line, '(?s)<title.*?>(.*?)</title>', 1)[1] AS title,
                      TRY_CAST(nullif(regexp_replace(
                        regexp_extract_all(line, '(?s)<revision>.*?<id>(.*?)</id>', 1)[1], '[^0-9]', '', 'g'), '')
                        AS BIGINT) AS rev_id,
                      TRY_CAST(regexp_extract_all(line, '(?s)<timestamp>(.*?)</timestamp>', 1)[1] AS TIMESTAMPTZ)
                        AS rev_ts,
                      dump_file, line_no, line
               FROM nb)
         WHERE title IS NOT NULL AND rev_id IS NOT NULL AND rev_ts IS NOT NULL)
       WHERE rn = 1"""
)
APPROX_TERM_DF_QUANTILES_MAX = _q("SELECT max(df)::BIGINT AS df FROM idf")

_SNAPSHOT_SOURCE = (
    "snap AS (SELECT dump_file, line_no, line, NULL AS batch_at FROM (" + UPSERT_LATEST_REVISIONS + ")),\n"
)
LINK_RANK_SNAPSHOT = _q(
    "SELECT node AS title, rank AS score FROM c10 ORDER BY rank DESC, node",
    _CLEAN_ROUNDS,
    source="snap",
    prefix=_SNAPSHOT_SOURCE,
)
BUILD_INDEX_SNAPSHOT = _q("SELECT term, title, tfidf FROM idx", source="snap", prefix=_SNAPSHOT_SOURCE)
LINES_PER_BATCH_HOUR = _q(
    """SELECT date_trunc('hour', batch_at) AS hour, count(*)::BIGINT AS lines,
              sum(len(regexp_extract_all(line, '(?s)\\[\\[(.*?)\\]\\]', 1)))::BIGINT AS links
       FROM nb GROUP BY 1"""
)

LINK_RANK_CONVERGENCE = _q(
    " UNION ALL ".join(
        f"""SELECT {i}::INT AS round, count(c.rank)::BIGINT AS nodes, sum(c.rank) AS rank_total,
       sum(abs(coalesce(c.rank, 0) - coalesce(p.rank, 0))) AS l1_change,
       count(*) FILTER (WHERE abs(coalesce(c.rank, 0) - coalesce(p.rank, 0)) > 1e-6)::BIGINT AS moved
FROM r{i} c FULL OUTER JOIN r{i - 1} p ON c.node = p.node"""
        for i in range(1, 11)
    ),
    _RAW_ROUNDS,
)
REDIRECT_TARGETS = _q(
    r"""SELECT r.title, r.target, coalesce(e.n, 0)::BIGINT AS in_links FROM (
         SELECT DISTINCT regexp_extract_all(line, '(?s)<title.*?>(.*?)</title>', 1)[1] AS title,
                regexp_extract_all(line, '(?is)<text[^>]*>[\x00-\x20]*#REDIRECT[\x00-\x20]*\[\[(.*?)\]\]', 1)[1]
                  AS target
         FROM nb) r
       LEFT JOIN (SELECT dst, count(*) AS n FROM occ GROUP BY dst) e ON e.dst = r.title
       WHERE r.title IS NOT NULL AND r.target IS NOT NULL"""
)
QUERY_LOG_SESSIONS = _q(
    """SELECT session_id, session_no::INT AS session_no, min(asked_at) AS started_at, max(asked_at) AS ended_at,
              count(*)::BIGINT AS queries, count(z.query_id)::BIGINT AS zero_hit
       FROM (
         SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(asked_at) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
                     OVER (PARTITION BY session_id ORDER BY asked_at, query_id ROWS UNBOUNDED PRECEDING) AS session_no
         FROM (SELECT session_id, query_id, asked_at,
                      lag(asked_at) OVER (PARTITION BY session_id ORDER BY asked_at, query_id) AS prev
               FROM search_queries)) s
       LEFT JOIN (SELECT query_id FROM qwords GROUP BY query_id
                  HAVING NOT bool_or(word IN (SELECT term FROM idf))) z USING (query_id)
       GROUP BY session_id, session_no""",
    _QWORDS,
)
