"""Streaming jobs: results equal the batch models, and a restart neither loses nor repeats rows."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemart.plans.models import Warehouse
from tidemart.sources.raw import Sources
from tidemart.streaming import jobs as stream
from tidemart.streaming.late import order_counts_with_late_cutoff, stream_order_counts_with_late_cutoff
from tidemart.streaming.results import BATCH, newest, run


def land(df, folder, stamp, years):
    for y in years:
        part = df.where(F.year(stamp) == y)
        part.coalesce(1).write.parquet(os.path.join(folder, f"y{y}"))


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_fact_stream_restarts_without_loss_or_double_counting(spark):
    src = Sources(spark, data_dir("sf0.001"))
    root = tempfile.mkdtemp(prefix="stream-test-")
    items, orders = src.raw("orderitems"), src.raw("shop_orders")
    landing = {"orderitems": os.path.join(root, "items"), "shop_orders": os.path.join(root, "orders")}
    years = sorted({r[0] for r in items.select(F.year("ingested_at")).union(orders.select(F.year("ingested_at"))).distinct().collect()})
    half = len(years) // 2
    land(items, landing["orderitems"], "ingested_at", years[:half])
    land(orders, landing["shop_orders"], "ingested_at", years[:half])
    globs = {k: v + "/*" for k, v in landing.items()}
    first = stream.stream_order_items_fact(spark, globs, root).count()
    land(items, landing["orderitems"], "ingested_at", years[half:])
    land(orders, landing["shop_orders"], "ingested_at", years[half:])
    final = stream.stream_order_items_fact(spark, globs, root)
    expected = Warehouse(src).fct_order_items
    assert first <= final.count()
    assert bag(final) == bag(expected)
    again = stream.stream_order_items_fact(spark, globs, root)
    assert bag(again) == bag(expected)


def fed_in_three_runs(src, feeds, run):
    """The job's result after the feeds landed in three parts, with a run after each and one without news."""
    root = tempfile.mkdtemp(prefix="stream-parts-")
    landing = {name: os.path.join(root, "landing", name, "*") for name in feeds}
    edges = ["0001-01-01", "2018-06-01", "2021-06-01", "9999-01-01"]
    for part, (low, high) in enumerate(zip(edges, edges[1:])):
        for name in feeds:
            stamp = F.coalesce("updated_at" if name == "shoppers" else "ingested_at", F.lit("2000-01-01").cast("timestamp_ntz"))
            rows = src.raw(name).where((stamp >= F.lit(low).cast("timestamp_ntz")) & (stamp < F.lit(high).cast("timestamp_ntz")))
            rows.write.parquet(os.path.join(root, "landing", name, f"part{part}"))
        run(landing, root)
    return run(landing, root)


def test_late_cutoff_stream_equals_one_pass(spark):
    src = Sources(spark, data_dir("odd"))
    streamed = fed_in_three_runs(src, ["shop_orders"], lambda landing, root: stream_order_counts_with_late_cutoff(spark, landing, root))
    orders = src.raw("shop_orders")
    assert bag(streamed) == bag(order_counts_with_late_cutoff(orders))
    assert bag(streamed) == late_counts_row_by_row(orders)


def late_counts_row_by_row(orders):
    """Follow the rows in landing order with a running watermark."""
    rows = [(r["ingested_at"], r["order_date"], r["order_id"]) for r in orders.collect() if r["order_date"]]
    kept, dropped = {}, Counter()
    for at, date, order in rows:
        seen = [d for t, d, _ in rows if t < at]
        kept.setdefault(date, set())
        if seen and (max(seen) - date).days > 7:
            dropped[date] += 1
        else:
            kept[date].add(order)
    return Counter((date, len(ids), dropped[date]) for date, ids in kept.items())


def test_repeated_batches_change_nothing_and_a_new_checkpoint_starts_anew(spark, tmp_path):
    source, root = str(tmp_path / "feed"), str(tmp_path / "job")
    spark.createDataFrame([(1, 5), (2, 6)], "id long, v int").write.parquet(source + "/a")
    counted = lambda: spark.readStream.schema("id long, v int").parquet(source + "/*").groupBy("id").agg(F.sum("v").alias("v"))
    results = run(counted(), root, lambda rows: rows)
    assert bag(newest(spark, results, "id")) == {(1, 5): 1, (2, 6): 1}
    spark.createDataFrame([(2, 1)], "id long, v int").write.parquet(source + "/b")
    assert run(counted(), root, lambda rows: rows) == results
    # Made to look as if Spark had repeated the last batch after a stop.
    last = spark.read.parquet(results).where(f"{BATCH} = 1")
    spark.createDataFrame(last.collect(), last.schema).write.mode("append").parquet(results)
    assert bag(newest(spark, results, "id")) == {(1, 5): 1, (2, 7): 1}
    os.rename(os.path.join(root, "checkpoint"), os.path.join(root, "lost"))
    again = run(counted(), root, lambda rows: rows)
    assert again != results and bag(newest(spark, again, "id")) == {(1, 5): 1, (2, 7): 1}


def test_newest_rows_are_shuffled_by_their_key_alone(spark, tmp_path):
    rows = [(1, 5, 0), (1, 6, 1), (1, 6, 1), (2, 7, 0), (2, 8, 0), (2, 8, 0)]
    spark.createDataFrame(rows, f"id long, v int, {BATCH} long").write.parquet(str(tmp_path / "results"))
    once, all_rows = (newest(spark, str(tmp_path / "results"), "id", once) for once in (True, False))
    for df in (once, all_rows):
        assert df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert bag(once) == {(1, 6): 1, (2, 7): 1, (2, 8): 1} and bag(all_rows) == {(1, 6): 2, (2, 7): 1, (2, 8): 2}


def test_state_has_two_partitions_a_core_and_the_session_keeps_its_settings(spark, tmp_path):
    spark.createDataFrame([(1,), (2,), (1,)], "k int").write.parquet(str(tmp_path / "in"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 60)
    try:
        counts = spark.readStream.schema("k int").parquet(str(tmp_path / "in")).groupBy("k").count()
        results = run(counts, str(tmp_path / "out"), lambda rows: rows)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "60"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, newest(spark, results, "k").collect())) == [(1, 2), (2, 1)]
    stores = [d for d in os.listdir(tmp_path / "out" / "checkpoint" / "state" / "0") if d.isdigit()]
    assert len(stores) == 2 * spark.sparkContext.defaultParallelism
