"""Physical plans: filters reach the Parquet scan, no Python runs inside the
jobs, and rank rounds never move the edge table."""

from __future__ import annotations

from linkdex import session as S
from linkdex.operators import rank as RK
from tests.conftest import lines_df, page


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scan_lines(text: str) -> list[str]:
    return [ln for ln in text.splitlines() if "FileScan" in ln]


def test_rounds_do_not_reshuffle_edges(spark):
    lines = [page(f"P{i}", f"[[P{(i + 1) % 30}]] [[P{(i * 7) % 30}]] [[Hub]]") for i in range(30)]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for bucket_rows in (S.HOT_KEY_ROWS, 2):
            problem = RK.raw_problem(spark, lines_df(spark, lines), bucket_rows=bucket_rows)
            text = plan(RK.propagate(problem.seed, problem.later))
            join_side = text.split("ShuffledHashJoin", 1)[1]
            edges_branch = join_side.split("InMemoryTableScan", 1)[0]
            assert "Exchange" not in edges_branch.split("\n", 2)[1], text
            problem.first.table.unpersist()
            problem.later.table.unpersist()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
