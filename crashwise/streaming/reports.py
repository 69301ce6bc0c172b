"""Streaming reports over arriving export lines.

The input is any streaming DataFrame with the export-line columns
(`schema.EXPORT_LINE_SCHEMA`), for example files landing in a folder
(`read_export_line_stream`).  Lines are parsed and cleaned exactly as in the
batch load.  Aggregations run in complete mode without a watermark: late
records (crashes dated long before their export) still count in their own
week, and the state is one row per report group, which is bounded by the
calendar and the few boroughs and factors.  The factor report keeps one state
row per (collision, factor) pair in a streaming aggregation, whose partial
step combines repeated copies of a pair inside each task before the shuffle,
and adds only the pairs new in a batch to versioned per-factor totals, so a
pair seen in an earlier batch is never counted again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashwise import schema as S
from crashwise.functions import parse_date_text
from crashwise.io import read_latest_version, write_version
from crashwise.operators.factors import factor_mentions, worst_pair_aggregates, worst_pair_columns
from crashwise.plans import exports as X
from crashwise.plans import reports as R
from crashwise.sources.export_lines import field, is_data_line, split_fields


def read_export_line_stream(spark: SparkSession, folder: str, bytes_per_batch: int = 1 << 30) -> DataFrame:
    """Export lines from parquet files landing in `folder`, oldest files first.

    A batch takes the files that have arrived, up to about `bytes_per_batch`:
    each batch has its own cost for state and results, which many small files
    would otherwise multiply.
    """
    return (spark.readStream.schema(S.EXPORT_LINE_SCHEMA)
            .option("maxBytesPerTrigger", bytes_per_batch)
            .option("recursiveFileLookup", "true")
            .parquet(folder))


def _version_sink(result_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # A complete-mode batch holds the whole report; it becomes the next version.
        write_version(batch, result_dir, batch_id)
    return write


def _start_complete(report: DataFrame, result_dir: str, checkpoint_dir: str, name: str) -> StreamingQuery:
    return (report.writeStream.queryName(name)
            .outputMode("complete")
            .option("checkpointLocation", checkpoint_dir)
            .foreachBatch(_version_sink(result_dir))
            .start())


def weekly_lethal_stream(lines: DataFrame) -> DataFrame:
    return R.weekly_lethal_accidents(X.load_export_files(lines))


def borough_weekly_stream(lines: DataFrame) -> DataFrame:
    return R.borough_weekly_stats(X.load_export_files(lines))


def factor_pair_stream(lines: DataFrame) -> DataFrame:
    """Distinct (collision key, factor) pairs, with the batch that first saw each.

    A streaming aggregation per pair: its partial step combines repeated
    copies of a pair inside each task before the shuffle, and its state
    remembers every pair ever seen.  `first_seen` is the earliest batch time
    of the pair and `batch_time` the current batch's time (Spark fixes one
    timestamp per micro-batch and reuses it when a batch is replayed).  A pair
    is new in a batch exactly when its earliest and latest batch times are both
    the current one, also where the clock steps back between batches.  The `_worst_*` columns hold
    the pair's greatest (killed, injured) seen so far.
    """
    mentions = factor_mentions(X.load_export_files(lines)).withColumn("_seen", F.current_timestamp())
    return (mentions.groupBy(S.UNIQUE_KEY, S.FACTOR)
            .agg(F.min("_seen").alias("first_seen"), F.max("_seen").alias("last_seen"),
                 *worst_pair_aggregates(F.col(S.NUMBER_KILLED), F.col(S.NUMBER_INJURED)))
            .withColumn("batch_time", F.current_timestamp()))


def new_pair_totals(pairs: DataFrame) -> DataFrame:
    """Per-factor sums over the pairs first seen in this batch."""
    killed, injured = worst_pair_columns()
    fresh = (pairs.where((F.col("first_seen") == F.col("batch_time")) & (F.col("last_seen") == F.col("batch_time")))
             .select(S.FACTOR, injured.alias(S.NUMBER_INJURED), killed.alias(S.NUMBER_KILLED)))
    return R.factor_totals(fresh)


def add_totals(previous: DataFrame, new: DataFrame) -> DataFrame:
    """Add per-factor totals; sums stay null while every input is null."""
    both = previous.unionByName(new)
    return both.groupBy(S.FACTOR).agg(
        F.sum(S.NUMBER_ACCIDENTS).alias(S.NUMBER_ACCIDENTS), F.sum(S.NUMBER_LETHAL).alias(S.NUMBER_LETHAL),
        F.sum(S.SUM_INJURED).alias(S.SUM_INJURED), F.sum(S.SUM_KILLED).alias(S.SUM_KILLED))


def start_weekly_lethal(lines: DataFrame, result_dir: str, checkpoint_dir: str) -> StreamingQuery:
    return _start_complete(weekly_lethal_stream(lines), result_dir, checkpoint_dir, "weekly_lethal")


def start_borough_weekly(lines: DataFrame, result_dir: str, checkpoint_dir: str) -> StreamingQuery:
    return _start_complete(borough_weekly_stream(lines), result_dir, checkpoint_dir, "borough_weekly")


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_disk_state_store(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB on local disk rather than in executor memory.

    The factor stream remembers every (collision, factor) pair ever seen, so
    its state grows with the data.  The provider is chosen only when the
    session still uses the default; a checkpoint must keep the provider it
    was created with.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def start_factor_severity(lines: DataFrame, result_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Keep per-factor totals of distinct pairs; each batch adds only its new pairs.

    Totals are a versioned table under `result_dir/totals`; version k is
    version k-1 plus batch k's new pairs, so a replayed batch writes the same
    version again.  Read the report with `read_factor_severity`.
    """
    prefer_disk_state_store(lines.sparkSession)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = read_latest_version(spark, f"{result_dir}/totals", before=batch_id)
        new = new_pair_totals(batch)
        write_version(new if previous is None else add_totals(previous, new), f"{result_dir}/totals", batch_id)

    return (factor_pair_stream(lines).writeStream.queryName("factor_severity")
            .outputMode("update")
            .option("checkpointLocation", checkpoint_dir)
            .foreachBatch(write)
            .start())


def read_factor_severity(spark: SparkSession, result_dir: str) -> DataFrame:
    """The factor report from the newest committed totals."""
    return R.severity_columns(read_result(spark, f"{result_dir}/totals"))


def wall_clock_instant(ts: str) -> F.Column:
    """A time-zone-free timestamp read as UTC wall-clock time, as an instant.

    Event-time windows and watermarks need instants; reading the wall clock
    as UTC keeps one-day windows aligned with calendar days whatever the
    session time zone.
    """
    seconds = (F.unix_date(F.to_date(ts)).cast("long") * 86400 + F.hour(ts) * 3600
               + F.minute(ts) * 60 + F.second(ts))
    return F.timestamp_seconds(seconds)


def arrival_counts_stream(lines: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per calendar day of export: data lines, dated lines and late lines.

    Windows are days of `exported_at`, and update mode emits each day's counts
    as lines arrive.  The state is one row per day, so no watermark drops days
    that arrive late.
    """
    timed = lines.withColumn("_event", wall_clock_instant("exported_at"))
    split = split_fields(timed, keep=["line_no", "exported_at", "_event", "line"])
    data = is_data_line()
    date = F.when(data, parse_date_text(field(S.DATE)))
    late = F.datediff(F.to_date("exported_at"), date) > late_after_days
    day_start = F.unix_seconds(F.col("w.start"))
    return (split.groupBy(F.window("_event", "1 day").alias("w"))
            .agg(F.count_if(data).alias("data_lines"),
                 F.count(date).alias("dated_lines"),
                 F.count_if(late).alias("late_lines"))
            .select(F.date_from_unix_date(F.floor(day_start / 86400).cast("int")).alias("export_day"),
                    "data_lines", "dated_lines", "late_lines"))


def start_arrival_counts(lines: DataFrame, result_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Upsert each batch's updated days into a versioned result table."""
    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_snapshot(batch, batch_id, result_dir, ["export_day"])
    return (arrival_counts_stream(lines).writeStream.queryName("arrival_counts")
            .outputMode("update")
            .option("checkpointLocation", checkpoint_dir)
            .foreachBatch(write)
            .start())


def upsert_snapshot(batch: DataFrame, batch_id: int, result_dir: str, keys: list[str]) -> None:
    """Write version `batch_id` = previous version with the batch's rows replacing equal keys.

    The new version is built only from versions before `batch_id`, so a
    replayed batch writes an identical version.  The batch is kept while it is
    merged, as its state would otherwise be read and updated for each use.
    """
    previous = read_latest_version(batch.sparkSession, result_dir, before=batch_id)
    if previous is None:
        write_version(batch, result_dir, batch_id)
        return
    batch.persist()
    try:
        write_version(previous.join(batch.select(*keys), keys, "left_anti").unionByName(batch), result_dir, batch_id)
    finally:
        batch.unpersist()


def read_result(spark: SparkSession, result_dir: str) -> DataFrame:
    """The newest version of a streaming result table."""
    latest = read_latest_version(spark, result_dir)
    if latest is None:
        raise FileNotFoundError(f"no committed result under {result_dir}")
    return latest


def load_arrived_export_files(lines: DataFrame, target_dir: str, checkpoint_dir: str) -> None:
    """Clean every export line that arrived since the last run and append it to `target_dir`.

    Runs the stream with an available-now trigger: each call processes all
    files present when it starts, then stops.  The checkpoint records which
    files were read and the parquet sink's metadata log records which output
    files were committed, so a stopped run started again neither loses nor
    repeats rows.  Read the result with `spark.read.parquet(target_dir)`.
    """
    query = (X.load_export_files(lines).writeStream.queryName("export_load")
             .format("parquet")
             .option("path", target_dir)
             .option("checkpointLocation", checkpoint_dir)
             .outputMode("append")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
