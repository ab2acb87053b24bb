"""Link analysis and keyword search over wiki dumps, as Spark DataFrame jobs.

The package turns raw dump lines (one page revision per line) into a link graph
ranked by an iterative link-based score, and into a TF-IDF inverted index that
answers ranked keyword queries.  Every operator is a DataFrame-to-DataFrame
function built from Spark SQL expressions, so Catalyst plans, prunes and
pushes down the work.

Layout:

* ``functions`` -- column expressions: blank tests, title, link and body
  extraction, markup stripping, tokenizing, query splitting.
* ``sources``   -- dump readers and the stored forms of indexes and rankings.
* ``operators`` -- corpus, graph, rank, index, search, ingest and sketch jobs.
* ``plans``     -- end-to-end jobs that take input and output paths.
* ``streaming`` -- Structured Streaming versions of the ingest and index jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
