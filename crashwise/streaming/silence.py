"""Alerts on export folders that have stopped delivering files, raised while export lines stream in.

The state is, for each folder and span of `days` days, the first and the last
delivery: deliveries within such a span are never a silence apart.  It is merged
by minimum and maximum, so files may arrive in any order and more than once,
and it grows with the calendar, not with the files.  Each batch writes a new
version of the state and the alerts that it raised or withdrew.  A replayed
batch starts from the version before it and repeats no alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashwise.io import latest_version, read_latest_version, write_version

SILENCE_DAYS = 7


def delivery_spans(lines: DataFrame, days: int = SILENCE_DAYS) -> DataFrame:
    """First and last delivery of each folder (a file's name before its last slash) and span of days."""
    folder = F.when(F.col("file_name").contains("/"), F.regexp_replace("file_name", "/[^/]*$", "")).otherwise("")
    span = F.floor(F.datediff(F.col("exported_at").cast("date"), F.lit("1970-01-01").cast("date")) / days)
    return (lines.groupBy(folder.alias("Folder"), span.alias("Span"))
            .agg(F.min("exported_at").alias("First"), F.max("exported_at").alias("Last")))


def merge_spans(old: DataFrame, new: DataFrame) -> DataFrame:
    return old.unionByName(new).groupBy("Folder", "Span").agg(F.min("First").alias("First"), F.max("Last").alias("Last"))


def standing_alerts(spans: DataFrame, days: int = SILENCE_DAYS) -> DataFrame:
    """One row for each delivery that no other of its folder followed within `days` days."""
    latest = spans.agg(F.max("Last")).first()[0]
    following = F.coalesce(F.lead("First").over(Window.partitionBy("Folder").orderBy("Span")), F.lit(latest).cast("timestamp_ntz"))
    alert_at = F.col("Last") + F.expr(f"INTERVAL '{days}' DAY")
    return (spans.withColumn("following", following).where(F.col("following") > alert_at)
            .select("Folder", F.col("Last").alias("LastExportAt"), alert_at.alias("AlertAt")))


def start_silence_alerts(lines: DataFrame, store_dir: str, checkpoint_dir: str, days: int = SILENCE_DAYS) -> StreamingQuery:
    def update(batch: DataFrame, batch_id: int) -> None:
        spark, keys = batch.sparkSession, ["Folder", "LastExportAt", "AlertAt"]
        old, new = read_latest_version(spark, f"{store_dir}/spans", before=batch_id), delivery_spans(batch, days)
        now = spark.read.parquet(write_version(new if old is None else merge_spans(old, new), f"{store_dir}/spans", batch_id))
        raised = standing_alerts(now, days)
        events = raised.withColumn("Raised", F.lit(True))
        if old is not None:
            before = standing_alerts(old, days)
            events = (raised.join(before, keys, "left_anti").withColumn("Raised", F.lit(True))
                      .unionByName(before.join(raised, keys, "left_anti").withColumn("Raised", F.lit(False))))
        write_version(events, f"{store_dir}/alerts", batch_id)

    return (lines.select("file_name", "exported_at").writeStream.queryName("silence_alerts")
            .option("checkpointLocation", checkpoint_dir).foreachBatch(update).start())


def read_silences(spark: SparkSession, store_dir: str, days: int = SILENCE_DAYS) -> DataFrame:
    """The alerts that stand after all deliveries so far."""
    spans = read_latest_version(spark, f"{store_dir}/spans")
    if spans is None:
        raise FileNotFoundError(f"no deliveries in {store_dir}")
    return standing_alerts(spans, days)


def read_alert_log(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every alert in the order of batches (`Batch`), `Raised` or withdrawn."""
    log, newest = None, latest_version(spark, f"{store_dir}/alerts")
    while newest is not None:
        rows = spark.read.parquet(newest[1]).withColumn("Batch", F.lit(newest[0]))
        log = rows if log is None else log.unionByName(rows)
        newest = latest_version(spark, f"{store_dir}/alerts", before=newest[0])
    if log is None:
        raise FileNotFoundError(f"no alerts in {store_dir}")
    return log


SILENT_EXPORT_ALERTS_SQL = """
WITH d AS (SELECT DISTINCT CASE WHEN contains(file_name, '/') THEN regexp_replace(file_name, '/[^/]*$', '') ELSE '' END AS folder,
                  exported_at FROM collision_export_lines),
n AS (SELECT *, coalesce(lead(exported_at) OVER (PARTITION BY folder ORDER BY exported_at),
                         (SELECT max(exported_at) FROM d)) AS following FROM d)
SELECT folder, exported_at, exported_at + INTERVAL 7 DAY FROM n WHERE following > exported_at + INTERVAL 7 DAY
"""
