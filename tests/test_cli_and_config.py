"""The command-line entry point and the recommended settings."""

import os

from crashwise.__main__ import available_jobs, main
from crashwise.config import ADVISORY_PARTITION_BYTES, recommended_conf


def test_cli_runs_a_job(spark, data_dir, tmp_path):
    out = str(tmp_path / "weekly")
    main(["weekly_lethal_accidents", os.path.join(data_dir, "sf0.001"), out])
    assert spark.read.parquet(out).count() > 0
    assert "borough_weekly_stats" in available_jobs() and "_cleaned" not in available_jobs()


def test_partitions_follow_input_size():
    small = recommended_conf(1 << 20, 8)
    big = recommended_conf(1000 * ADVISORY_PARTITION_BYTES, 8)
    assert small["spark.sql.shuffle.partitions"] == "24"
    assert big["spark.sql.shuffle.partitions"] == "1000"
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
