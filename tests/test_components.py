"""Connected components and the clusters and counts built on them, against union-find and plain counting."""

import random

from pyspark.sql import functions as F
from tables import  year

from siteledger.functions.components import connected_components
from siteledger.operators import explore, exports
from siteledger.operators.exports import write_selection_csvs


def smallest_members(edges):
    parent = {v: v for e in edges for v in e}

    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in edges:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {v: find(v) for v in parent}


def test_components_equal_union_find(spark):
    rng = random.Random(3)
    edges, start = [], 0
    for _ in range(250):  # many small random graphs, a shuffled chain and a star, side by side
        n = rng.randint(2, 9)
        ids = rng.sample(range(start, start + 1000), n)
        edges += [(rng.choice(ids), rng.choice(ids)) for _ in range(rng.randint(1, 10))]
        start += 1000
    chain = rng.sample(range(start, start + 400), 400)
    edges += list(zip(chain, chain[1:])) + [(start + 1000, start + 1000 + i) for i in range(300)]
    rng.shuffle(edges)
    got = {r.v: r.label for r in connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert got == smallest_members(edges)
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_selection_files_grow_with_the_rows(spark, tmp_path):
    columns = [F.lit(1).alias("selection_id"), F.col("id").cast("string").alias("id"), F.col("id").cast("double").alias("mt_2025")]
    write_selection_csvs(spark.range(400).select(*columns), str(tmp_path / "out"), rows_per_task=10)
    assert len(list((tmp_path / "out").glob("selection_id=1/*.csv"))) > 30


def test_selection_rows_move_before_their_numbers_become_decimals(spark, tmp_path, monkeypatch):
    plans, ready = [], exports.csv_ready
    monkeypatch.setattr(exports, "csv_ready", lambda t: plans.append(t._jdf.queryExecution().logical().toString()) or ready(t))
    rows = spark.createDataFrame([(1, "a", 1e-6), (1, "b", None), (1, "c", 2.5), (1, "d", 2.5), (2, "a", 1e-6)], "selection_id bigint, id string, mt_2025 double")
    write_selection_csvs(rows, str(tmp_path / "out"), rows_per_task=2)
    assert "RepartitionByExpression" in plans[0]
    files = sorted((tmp_path / "out").glob("selection_id=1/*.csv"))
    assert [line for f in files for line in f.read_text().splitlines()[1:]] == ["c,2.500000", "d,2.500000", "a,0.000001", "b,"]


def test_panel_rows_are_summed_before_they_are_dealt_out_to_selections(spark):
    selected = spark.createDataFrame([(1, "XX_1"), (2, "XX_1"), (3, "XX_1"), (3, "XX_2")], "selection_id bigint, installation_id string")
    sites = spark.createDataFrame([("XX", k, f"XX_{k}") for k in (1, 2, 3)], "registry_code string, installation_identifier bigint, installation_id string")
    rows = [("XX", 1, 2024, 5, 7, True), ("XX", 1, 2024, 5, 0, None), ("XX", 2, 2024, 0, None, False), ("XX", 2, 2013, None, 3, None), ("XX", 3, 2024, 9, 9, True), ("XX", 1, 2005, 1, 1, True)]
    clean = spark.createDataFrame(rows, "registry_code string, installation_identifier bigint, yr int, em bigint, alloc bigint, ex boolean")
    years = explore.selection_years(selected, sites, clean)
    assert sorted(map(tuple, years.collect()), key=lambda r: r[:2]) == [(1, 2024, 10, 7, 2, 1), (2, 2024, 10, 7, 2, 1), (3, 2013, None, 3, 0, 0), (3, 2024, 10, 7, 2, 1)]
    plan = years._jdf.queryExecution().optimizedPlan().toString()  # read from the result down to the scans
    assert plan.index("explode(selections") < plan.index("Aggregate [selections") < plan.index("Join Inner")
