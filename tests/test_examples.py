"""Small hand-worked inputs, read through real CSV files, with exact expected reports."""

import pytest

from crashwise import schema as S
from crashwise.operators.cleaning import clean_records
from crashwise.plans import reports as R
from crashwise.sources.csv_files import read_collision_csv
from tests.helpers import assert_same_rows


def _csv_line(date, borough, injured, killed, factors, key):
    fields = [""] * 29
    fields[0] = date or ""
    fields[1] = "11:00"
    fields[2] = borough or ""
    fields[10] = "" if injured is None else str(injured)
    fields[11] = "" if killed is None else str(killed)
    for i in range(12, 18):
        fields[i] = "0"
    for i, f in enumerate(factors):
        fields[18 + i] = f or ""
    fields[23] = key or ""
    return ",".join(fields)


def _clean_from_csv(spark, tmp_path, rows):
    path = tmp_path / "export.csv"
    path.write_text(S.EXPORT_HEADER + "\n" + "\n".join(_csv_line(*r) for r in rows) + "\n\n")
    return clean_records(read_collision_csv(spark, str(path)))


# Made-up records: (date, borough, injured, killed, factors, key).  One is repeated, one has no
# borough, factors repeat within a record or leave its first slot empty, and there are two years.
TWO_TOWNS = [
    ("03/04/2014", "HARBOR", 2, 0, ["ICE"], "h-1"),
    ("03/05/2014", "HARBOR", 0, 1, [None, "ICE", "ICE"], "h-2"),
    ("03/05/2014", "HARBOR", 0, 1, [None, "ICE", "ICE"], "h-2"),
    ("03/09/2014", None, 1, 0, ["FOG", "ICE"], "h-3"),
    ("03/10/2014", "HARBOR", 5, 2, ["FOG"], "h-4"),
    ("07/20/2015", "MILLS", 0, 0, ["DUSK"], "m-1"),
    ("07/26/2015", "MILLS", 4, 0, [None, None, "DUSK", "FOG"], "m-2"),
]

EDGE_CASES = [
    ("01/02/2012", "NORTH", 0, 2, ["X"], "1"),
    ("12/31/2012", "NORTH", 0, 1, ["X"], "2"),
    ("01/01/2016", "NORTH", None, 2, ["Y"], "3"),
    ("01/01/2017", "NORTH", 4, None, ["Z"], "4"),
    (None, "NORTH", 0, 5, ["X"], "5"),
    ("06/15/2016", "NORTH", 3, 1, ["W"], "6"),
    ("06/15/2016", "NORTH", 3, 1, [None, None, None, None, "W"], "6"),
    ("06/15/2016", None, None, None, [None, None, None, "w"], None),
    ("06/16/2016", None, None, None, ["w"], None),
]

NS = S.BOROUGH_NOT_SPECIFIED


def test_weekly_reports_of_two_towns(spark, tmp_path):
    clean = _clean_from_csv(spark, tmp_path, TWO_TOWNS)
    assert_same_rows(R.borough_weekly_stats(clean).collect(), [
        ("HARBOR", "2014", 10, 3, 2, 2, 2, 2 / 3),
        (NS, "2014", 10, 1, 0, 1, 0, 0.0),
        ("HARBOR", "2014", 11, 1, 1, 5, 2, 1.0),
        ("MILLS", "2015", 30, 2, 0, 4, 0, 0.0),
    ])
    assert_same_rows(R.weekly_lethal_accidents(clean).collect(), [("2014", 10, 2), ("2014", 11, 1), ("2015", 30, 0)])


def test_factor_report_of_two_towns(spark, tmp_path):
    clean = _clean_from_csv(spark, tmp_path, TWO_TOWNS)
    assert_same_rows(R.factor_severity(clean).collect(), [
        ("ICE", 3, 1, 25.0, 25.0),
        ("FOG", 3, 1, 100 * 2 / 12, 25.0),
        ("DUSK", 2, 0, 0.0, 0.0),
    ])


def test_edge_cases(spark, tmp_path):
    clean = _clean_from_csv(spark, tmp_path, EDGE_CASES)
    assert sorted(map(tuple, R.borough_weekly_stats(clean).collect()), key=repr) == sorted([
        ("NORTH", "2012", 1, 2, 2, 0, 3, 1.0),
        (NS, "2016", 24, 2, 0, None, None, 0.0),
        ("NORTH", "2016", 24, 2, 2, 6, 2, 1.0),
        ("NORTH", "2016", 53, 1, 1, None, 2, 1.0),
        ("NORTH", "2017", 52, 1, 0, 4, None, 0.0),
    ], key=repr)
    assert sorted(map(tuple, R.weekly_lethal_accidents(clean).collect())) == [
        ("2012", 1, 2), ("2016", 24, 2), ("2016", 53, 1), ("2017", 52, 0)]
    for report in (R.factor_severity, R.factor_severity_deterministic):
        assert sorted(map(tuple, report(clean).collect()), key=repr) == sorted([
            ("W", 1, 1, 25.0, 50.0),
            ("X", 2, 2, 100.0, 50.0),
            ("Y", 1, 1, 200.0, 50.0),
            ("Z", 1, 0, None, 0.0),
            ("w", 1, 0, None, 0.0),
        ], key=repr)


def test_week_keys_pair_calendar_year_with_iso_week(spark):
    df = spark.createDataFrame([("2012-12-31",), ("2016-01-01",), ("2017-01-01",)], "d string")
    df = df.selectExpr("CAST(d AS DATE) AS Date")
    keys = R.with_week_keys(df).select(S.YEAR, S.WEEK).collect()
    assert [tuple(r) for r in keys] == [("2012", 1), ("2016", 53), ("2017", 52)]


@pytest.mark.parametrize("rows", [TWO_TOWNS, EDGE_CASES])
def test_weekly_report_equals_reaggregated_borough_report(spark, tmp_path, rows):
    clean = _clean_from_csv(spark, tmp_path, rows)
    direct = sorted(map(tuple, R.weekly_lethal_accidents(clean).collect()))
    via = sorted(map(tuple, R.weekly_lethal_from_borough_weekly(R.borough_weekly_stats(clean)).collect()))
    assert direct == via
