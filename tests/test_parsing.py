"""Parsing rules for export lines: dates, times, numbers, quoting and field counts."""

import csv
import datetime as dt
import io
import os
import random

from pyspark.sql import functions as F

from crashwise import schema as S
from crashwise.functions import fold_text
from crashwise.plans import exports as X
from crashwise.sources.csv_files import read_collision_csv
from crashwise.sources.export_lines import field, scan_inferred, scan_typed, split_fields
from tests.helpers import assert_same_rows


def _lines(spark, lines):
    # One export file made up for the test: its header, then the given lines.
    header = [(1, "f.csv", 1, dt.datetime(2017, 2, 1), S.EXPORT_HEADER)]
    body = [(i + 2, "f.csv", i + 2, dt.datetime(2017, 2, 1), line) for i, line in enumerate(lines)]
    return spark.createDataFrame(header + body, "line_id long, file_name string, line_no int, "
                                                "exported_at timestamp_ntz, line string")


def test_dates(spark):
    texts = ["03/04/2021", "3/4/2021", "02/30/2021", "2021-03-04", "", "12/31/12345", "1/1/16"]
    got = {r["line_id"]: r["Date"] for r in X.parse_dates(_lines(spark, [t + ",1:00" for t in texts])).collect()}
    assert [got[i + 2] for i in range(len(texts))] == [
        dt.date(2021, 3, 4), dt.date(2021, 3, 4), None, None, None, None, None]


def test_times(spark):
    texts = ["0:05", "9:30", "12:30", "13:45", "24:05", "9:5", "009:30", ""]
    got = {r["line_id"]: r["Time"] for r in X.parse_times(_lines(spark, ["01/01/2016," + t for t in texts])).collect()}
    assert [got[i + 2] for i in range(len(texts))] == [
        dt.datetime(1970, 1, 1, 0, 5), dt.datetime(1970, 1, 1, 9, 30), dt.datetime(1970, 1, 1, 12, 30),
        dt.datetime(1970, 1, 1, 13, 45), None, None, None, None]


def test_fields_quotes_and_counts(spark):
    base = ["01/02/2016", "9:40", "NORTH ", "N/A", "41.5", "x", '"(1, 2)"', '""', '"say ""hi"""', " "]
    line = ",".join(base + [""] * 19)
    short = "01/02/2016,9:40,EAST"
    long = line + ",extra,fields"
    rows = {r["line_id"]: r for r in scan_typed(_lines(spark, [line, short, long])).collect()}
    r = rows[2]
    assert r[S.BOROUGH] == "NORTH "
    assert r[S.ZIP_CODE] is None and r[S.LATITUDE] == 41.5 and r[S.LONGITUDE] is None
    assert r[S.LOCATION] == "(1, 2)" and r[S.ON_STREET] is None
    assert r[S.CROSS_STREET] == 'say "hi"' and r[S.OFF_STREET] == " "
    assert rows[3][S.BOROUGH] == "EAST" and rows[3][S.UNIQUE_KEY] is None
    assert rows[4][S.BOROUGH] == "NORTH "


def test_quarantine_reasons(spark):
    good = ["01/02/2016", "9:40", "NORTH"] + ["1"] * 26
    cases = {
        2: ",".join(good),
        3: ",".join(good[:20]),
        4: ",".join(["02/30/2016"] + good[1:]),
        5: ",".join(good[:3] + ["N/A"] + good[4:]),
        6: ",".join(good[:1] + ["24:05"] + good[2:]),
        7: ",".join(good[:4] + ['"1,5"'] + good[5:]),
    }
    lines = _lines(spark, [cases[i] for i in sorted(cases)])
    got = {r["line_id"]: r["reason"] for r in X.quarantine_bad_lines(lines).collect()}
    assert got == {3: "field_count", 4: "bad_date", 5: "bad_number", 6: "bad_time", 7: "bad_number"}


def test_blank_lines_and_header_are_not_data(spark):
    lines = _lines(spark, ["", "01/02/2016,9:40"])
    assert [r["line_id"] for r in scan_typed(lines).collect()] == [3]


def test_csv_files_load_like_their_lines(spark, data_dir, tmp_path):
    tables = os.path.join(data_dir, "odd")
    lines = spark.read.parquet(os.path.join(tables, "collision_export_lines.parquet"))
    first = lines.agg(F.min("file_name")).first()[0]
    one_file = lines.where(F.col("file_name") == first)
    text = [r["line"] for r in one_file.orderBy("line_no").collect()]
    path = tmp_path / "export.csv"
    path.write_text("\n".join(text) + "\n", encoding="utf-8")
    from_file = read_collision_csv(spark, str(path))
    from_lines = scan_typed(one_file).drop("line_id")
    assert_same_rows(from_file.collect(), from_lines.collect())


def test_inferred_types(spark):
    # Made-up records: zip codes with one N/A, clean coordinates, dates in one form.
    rows = ["03/04/2016,9:40,EAST,30001,41.5,-72.25," + ",".join(["1"] * 23),
            "03/05/2016,10:40,WEST,N/A,41.25,-72.5," + ",".join(["2"] * 23)]
    types = dict((f.name, f.dataType.simpleString()) for f in scan_inferred(_lines(spark, rows)).schema.fields)
    assert types[S.DATE] == "date"
    assert types[S.TIME] == "string"
    assert types[S.ZIP_CODE] == "string"
    assert types[S.LATITUDE] == "double" and types[S.LONGITUDE] == "double"
    assert types[S.PERSONS_INJURED] == "int"
    assert types[S.OFF_STREET] == "int"


def test_split_round_trips_random_fields(spark):
    rng = random.Random(11)
    alphabet = ["a", "B", " ", ",", '"', "7", "-", "\u00a0", "\u2013", "(", ")"]
    rows, lines = [], []
    for _ in range(400):
        fields = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 6))) for _ in range(29)]
        buffer = io.StringIO()
        csv.writer(buffer, quoting=csv.QUOTE_MINIMAL, lineterminator="").writerow(fields)
        rows.append(fields)
        lines.append(buffer.getvalue())
    df = split_fields(_lines(spark, lines), keep=["line_id"])
    got = {r[0]: list(r[1:]) for r in df.select("line_id", *[field(n) for n in S.REPORT_COLUMNS]).collect()}
    for i, fields in enumerate(rows):
        assert got[i + 2] == [f if f != "" else None for f in fields]


def test_fold_text_matches_python_white_space_rules(spark):
    rng = random.Random(5)
    # Letters, dashes and a range of Unicode white space (and a zero-width space, which is not white space).
    alphabet = ["a", "B", "x", "-", "\u2013", " ", "\t", "\n", "\u00a0", "\u2003", "\u3000", "\u202f",
                "\x1c", "\u2009", "\u200b", "\u0085"]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 10))) for _ in range(500)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r[0]: r[1] for r in df.select("i", fold_text("t")).collect()}
    assert all(got[i] == " ".join(t.split()).lower() for i, t in enumerate(texts))


def test_resent_files_edge_rules(spark):
    # Export files made up for the test: a.csv, b.csv and c.csv share a body (b and c
    # exported at the same time, so the name decides), d.csv differs in one line,
    # e.csv and f.csv have only a header (equal, empty bodies).
    t1, t2 = dt.datetime(2017, 1, 1), dt.datetime(2017, 1, 2)
    body = ["x,1", "", "y,2"]
    files = {"a.csv": (t1, body), "b.csv": (t2, body), "c.csv": (t2, body),
             "d.csv": (t1, ["x,1", "", "y,3"]), "e.csv": (t1, []), "f.csv": (t2, [])}
    rows, line_id = [], 0
    for name, (at, lines) in files.items():
        for no, text in enumerate(["HEADER", *lines], start=1):
            line_id += 1
            rows.append((line_id, name, no, at, text))
    df = spark.createDataFrame(rows, "line_id long, file_name string, line_no int, "
                                     "exported_at timestamp_ntz, line string")
    got = sorted(tuple(r) for r in X.resent_export_files(df).collect())
    assert got == [("b.csv", "a.csv", 3), ("c.csv", "a.csv", 3), ("f.csv", "e.csv", 0)]


def test_export_file_audit_rules(spark):
    # Export files made up for the test: one with a byte-order mark before a correct
    # header, one with a wrong header; each has a blank line and one bad line.
    good = ",".join(["01/02/2016", "9:40", "NORTH"] + ["1"] * 26)
    bad = ",".join(["02/30/2016", "9:40", "NORTH"] + ["1"] * 26)
    at = dt.datetime(2017, 2, 1)
    files = {"bom.csv": ["\ufeff" + S.EXPORT_HEADER, good, "", bad],
             "odd.csv": [S.EXPORT_HEADER.lower(), good, good, "", bad]}
    rows, line_id = [], 0
    for name, lines in files.items():
        for no, text in enumerate(lines, start=1):
            line_id += 1
            rows.append((line_id, name, no, at, text))
    df = spark.createDataFrame(rows, "line_id long, file_name string, line_no int, "
                                     "exported_at timestamp_ntz, line string")
    got = {r["file_name"]: tuple(r)[2:] for r in X.export_file_audit(df).collect()}
    assert got == {"bom.csv": (4, 2, 1, True, True, 1), "odd.csv": (5, 3, 1, False, False, 1)}
