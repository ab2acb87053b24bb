"""Search sessions against a brute-force sessionizer."""

from __future__ import annotations

import datetime
import random

from linkdex.operators import query_log as QL


def brute_sessions(rows, gap=datetime.timedelta(minutes=30)):
    out = {}
    by_token = {}
    for qid, ts, token in rows:
        by_token.setdefault(token, []).append((ts, qid))
    for token, items in by_token.items():
        items.sort()
        no, prev = 0, None
        for ts, qid in items:
            if prev is None or ts - prev > gap:
                no += 1
            prev = ts
            out.setdefault((token, no), []).append(ts)
    return {k: (min(v), max(v), len(v)) for k, v in out.items()}


def test_sessions_match_brute_force(spark):
    # Made-up search log for the test: one token with most of the rows, gaps
    # just under, at and just over 30 minutes, equal times and late rows.
    rng = random.Random(5)
    base = datetime.datetime(2025, 3, 1, 23, 50)
    rows, qid = [], 0
    for token, n in (("hot", 400), ("a", 30), ("b", 5)):
        t = base
        for _ in range(n):
            t += datetime.timedelta(
                seconds=rng.choice([0, 5, 59, 61, 1799, 1800, 1801, 3600, 7200])
            )
            qid += 1
            rows.append((qid, t, token))
    rows.append((qid + 1, base - datetime.timedelta(days=3), "hot"))
    df = spark.createDataFrame(
        [(q, ts, tok, "x") for q, ts, tok in rows],
        "query_id bigint, asked_at timestamp, session_id string, query string",
    )
    zero = spark.createDataFrame([(1,), (2,)], "query_id bigint")
    expected = brute_sessions(rows)
    for bucket_rows in (QL.S.HOT_KEY_ROWS, 3):
        got = QL.query_log_sessions(df, zero, bucket_rows=bucket_rows).collect()
        assert {(r.session_id, r.session_no): (r.started_at, r.ended_at, r.queries) for r in got} == expected
        assert sum(r.zero_hit for r in got) == 2
