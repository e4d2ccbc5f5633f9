"""Streaming restarts, the resumable pipeline, published files, and ranking equivalence."""

import json
import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from siteledger.config import Settings
from siteledger.operators.ranking import exact_median, rank_rows
from siteledger.streaming import panel_streams as S


def _split_panel(src: str, folder: str, parts: int) -> list[str]:
    """Cut the panel into ``parts`` files (rows shuffled) so it can arrive in several batches."""
    table = pq.read_table(src)
    order = list(range(table.num_rows))
    random.Random(7).shuffle(order)
    table = table.take(order)
    step = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), name)
        names.append(name)
    return names


@pytest.fixture()
def panel_parts(root, tmp_path):
    staging = tmp_path / "staging"
    staging.mkdir()
    return _split_panel(os.path.join(root, "odd", "installation_years.parquet"), str(staging), 4), tmp_path


def test_changelog_sink_skips_replayed_batch(spark, tmp_path):
    sink = S.ChangelogSink(str(tmp_path / "log"))
    df = spark.createDataFrame([(2025, 1, 1, 1, 0, 0)], S.TOTALS_SCHEMA)
    sink(df, 0)
    sink(df.withColumn("n_rows", F.lit(99).cast("long")), 0)
    latest = sink.latest(spark, ("period_year",), S.TOTALS_COLUMNS, S.TOTALS_SCHEMA).first()
    assert latest.n_rows == 1 and list(sink.completed(spark)) == [0]


@pytest.mark.parametrize("rows_per_bucket", [1, 7, 1000])
def test_bucketed_rank_equals_plain_window(spark, rows_per_bucket):
    rnd = random.Random(rows_per_bucket)
    data = [(f"id{i:04d}", rnd.choice(["a", "b", "c", "d"]), float(rnd.randint(1, 20))) for i in range(400)]
    df = spark.createDataFrame(data, "id string, g string, v double")
    s = Settings(rank_rows_per_bucket=rows_per_bucket)
    got = rank_rows(df, [("v", True), ("id", False)], ("g",), "r", running_sum="v", running_col="cum", settings=s)
    w = Window.partitionBy("g").orderBy(F.col("v").desc(), F.col("id"))
    want = df.select(
        "id", "g", "v",
        F.row_number().over(w).alias("r"),
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
    )
    assert sorted(got.select("id", "g", "v", "r", "cum").collect()) == sorted(want.collect())
    med = {r.g: r.m for r in exact_median(df, "v", "id", ("g",), "m", s).collect()}
    import statistics

    for g in "abcd":
        assert med[g] == statistics.median([v for _, gg, v in data if gg == g])
