"""Alerts on silent folders over made-up deliveries that arrive out of order, with a restart."""

import datetime

from crashwise.streaming import silence
from crashwise.streaming.reports import read_export_line_stream

START = datetime.datetime(2016, 5, 1, 12)


def test_alerts_are_raised_once_and_withdrawn(spark, tmp_path):
    def land(number, deliveries):
        rows = [(i, name, 1, START + datetime.timedelta(days=day), "x") for i, (name, day) in enumerate(deliveries)]
        spark.createDataFrame(rows, "line_id long, file_name string, line_no int, exported_at timestamp_ntz, line string").write.parquet(
            f"{tmp_path}/landing/batch={number}")

    def follow():
        query = silence.start_silence_alerts(read_export_line_stream(spark, f"{tmp_path}/landing"), f"{tmp_path}/store", f"{tmp_path}/checkpoint")
        query.processAllAvailable()
        query.stop()
        return sorted((r["Folder"], (r["LastExportAt"] - START).days, (r["AlertAt"] - START).days)
                      for r in silence.read_silences(spark, f"{tmp_path}/store").collect())

    land(0, [("a/x/1.csv", 0), ("a/x/1.csv", 0), ("b/1.csv", 0), ("top.csv", 13)])
    assert follow() == [("a/x", 0, 7), ("b", 0, 7)]
    land(1, [("a/x/2.csv", 7), ("a/x/3.csv", 14), ("b/2.csv", 8), ("B/1.csv", 20)])
    assert follow() == [("b", 0, 7), ("b", 8, 15)]
    land(2, [("b/0.csv", 5), ("b/0_resend.csv", 5)])
    assert follow() == [("b", 8, 15)]
    assert follow() == [("b", 8, 15)]
    log = sorted((r["Batch"], r["Folder"], (r["LastExportAt"] - START).days, r["Raised"])
                 for r in silence.read_alert_log(spark, f"{tmp_path}/store").collect())
    raised = [entry[1:3] for entry in log if entry[3]]
    assert len(raised) == len(set(raised)) and {("a/x", 0), ("b", 0), ("b", 8)} <= set(raised)
    assert {entry[1:3] for entry in log if not entry[3]} >= {("a/x", 0), ("b", 0)}
