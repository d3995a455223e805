"""The work folder: found without cluster settings, changed at run time, never shared by two sources. Also shuffles sized by the source."""

from __future__ import annotations

import pathlib

from tidemart.session import BYTES_PER_PARTITION, SHARED_DIR, kept_dir, new_run_dir, shared_dir, size_shuffles
from tidemart.sources.store import TableStore


def test_local_session_writes_tables_without_any_setting(spark):
    folder = shared_dir(spark)
    assert folder == shared_dir(spark)
    store = TableStore(spark, new_run_dir(spark, "session-test"))
    store.write("numbers", spark.range(3))
    assert store.row_count("numbers") == 3 and store.root.startswith(folder)


def test_work_folder_can_change_at_run_time(spark, tmp_path):
    before = shared_dir(spark)
    spark.conf.set(SHARED_DIR, str(tmp_path))
    assert shared_dir(spark) == str(tmp_path)
    spark.conf.set(SHARED_DIR, before)


def test_sources_with_alike_paths_keep_their_own_tables(spark):
    assert kept_dir(spark, "job", "/data/a-b") != kept_dir(spark, "job", "/data/a/b")
    assert kept_dir(spark, "job", "/data/a-b") == kept_dir(spark, "job", "/data/a-b")


def test_written_tables_are_compressed_with_zstd(spark, tmp_path):
    TableStore(spark, str(tmp_path)).write("numbers", spark.range(3))
    files = list(pathlib.Path(tmp_path).rglob("part-*.parquet"))
    assert files and all(f.name.endswith(".zstd.parquet") for f in files)


def test_shuffles_start_with_more_partitions_for_larger_sources(spark):
    plan = lambda: spark.range(9).selectExpr("id % 3 AS k").groupBy("k").count()._jdf.queryExecution().executedPlan().toString()
    size_shuffles(spark, 50 * BYTES_PER_PARTITION)
    assert ", 50)" in plan()
    size_shuffles(spark, 0)
    assert ", 8)" in plan()
