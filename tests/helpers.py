"""Comparison helpers: DuckDB over the same parquet tables, order-free row equality."""

import math
import os

import duckdb

TABLES = ("collisions", "collision_export_lines", "collision_revisions")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    return v


def normalized(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same_rows(got, expected):
    a, b = normalized(got), normalized(expected)
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(
            f"{len(a)} rows vs {len(b)} expected; only in result: {list(sa - sb)[:3]}; "
            f"only expected: {list(sb - sa)[:3]}")


def shuffled_columns(df) -> list[dict[str, str]]:
    """The columns that each exchange of the planned query sends, with their types, the last exchange first."""
    plan = df._jdf.queryExecution().executedPlan()
    open_, found = [plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan], []
    while open_:
        node = open_.pop()
        if node.nodeName() == "Exchange":
            sent = [node.output().apply(i) for i in range(node.output().size())]
            found.append({column.name(): column.dataType().simpleString() for column in sent})
        open_ += [node.children().apply(i) for i in range(node.children().size())]
    return found


def joined_rows(df) -> int:
    """How many rows leave the joins of a query that has run."""
    open_, joined = [df._jdf.queryExecution().executedPlan()], 0
    while open_:
        node = open_.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            open_.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            open_.append(node.plan())
        elif node.nodeName().endswith("Join"):
            joined += node.metrics().apply("numOutputRows").value()
        open_ += [node.children().apply(i) for i in range(node.children().size())]
    return joined
