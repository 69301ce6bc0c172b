"""Connected components against hand-known groups, and reports' row order."""

from crashwise import jobs
from crashwise.operators.graph import connected_components


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(1, 400).selectExpr("id as src", "(id * 1) + 1 as dst")
    nodes = spark.range(1, 403).withColumnRenamed("id", "node")
    found = {r["node"]: r["component"] for r in connected_components(nodes, chain).collect()}
    assert found == {n: 1 if n <= 400 else n for n in range(1, 403)}


def test_reports_come_sorted(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    weekly = [(r[0], r[1]) for r in jobs.sort_weekly(spark, tables).collect()]
    factors = [r[0] for r in jobs.sort_factors(spark, tables).collect()]
    boroughs = [(r["Year"], r["Week"], r["Borough"]) for r in jobs.sort_borough_weekly(spark, tables).collect()]
    for rows in (weekly, [f for f in factors if f is not None], boroughs):
        assert len(rows) > 5 and rows == sorted(rows)


def test_long_keys_keep_every_digit(spark):
    from crashwise import schema as S
    from crashwise.sources.export_lines import scan_inferred
    rows = [(i + 2, "made-up.csv", i + 2, "," * 23 + key + "," * 5) for i, key in enumerate(["9007199254740993", "7"])]
    lines = spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string")
    assert {r[S.UNIQUE_KEY] for r in scan_inferred(lines).collect()} == {9007199254740993, 7}
