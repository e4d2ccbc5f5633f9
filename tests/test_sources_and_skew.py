"""Sources (CSV panel, missing assignment) and a site that holds a third of all panel rows."""

import os

import pyarrow.csv as pcsv
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from siteledger.operators import classify, exports
from crosscheck import compare
from siteledger.plans.model import SiteModel
from siteledger.sources.tables import read_assignment, read_panel
from tables import site, write_folder, year


def test_csv_panel_reads_like_parquet(spark, root, tmp_path):
    src = os.path.join(root, "odd", "installation_years.parquet")
    table = pq.read_table(src)
    # Columns in another order: a CSV binds by name, never by position.
    table = table.select(["period_year", "excluded", "registry_code", "allocation", "installation_identifier", "verified_emissions"])
    path = str(tmp_path / "panel.csv")
    pcsv.write_csv(table, path)
    got = read_panel(spark, path)
    want = read_panel(spark, src).toPandas()
    assert not compare(got, want)


def test_site_table_without_assignment_file(spark, root):
    m = SiteModel.from_dir(spark, os.path.join(root, "sf0.001"))
    t = exports.site_table(classify.with_rank(m.sites), read_assignment(spark, None))
    assert t.where(F.col("nuts2").isNotNull()).count() == 0
    assert t.count() == m.extract.count() and len(t.columns) == 45


def _hot_panel() -> list[dict]:
    # Made-up panel: DE_1 repeats its years until it holds a third of all rows.
    pan = [year("DE", i, y, 1000 * i + y % 7, 500 * i) for i in range(1, 31) for y in range(2005, 2026)]
    return pan + [year("DE", 1, 2005 + k % 21, 1000 + k % 50, 10) for k in range(len(pan) // 2)]


@pytest.fixture(scope="module")
def hot(tmp_path_factory):
    reg = [site("DE", i) for i in range(1, 31)]
    return write_folder(str(tmp_path_factory.mktemp("hot")), reg, _hot_panel())


def test_hot_site_is_reduced_before_the_shuffle(spark, hot):
    m = SiteModel.from_dir(spark, hot)
    plan = m.extract._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan and "partial_count" in plan
    # Narrow panel rows are dealt by site first; both steps of the fold follow there, so that no task holds the wide
    # states of sites that others hold too, and a hot site is one row before the join or any other shuffle.
    fold = plan[plan.index("partial_max"):]
    assert "REPARTITION_BY_COL" in fold and "REPARTITION_BY_COL" not in plan[:plan.index("partial_max")]
    assert plan.count("Exchange hashpartitioning") <= plan.count("Scan parquet")


def test_region_context_fails_without_its_inputs(spark, root, tmp_path):
    from siteledger.sources.tables import InputTables, MissingInputError

    base = InputTables.from_dir(spark, os.path.join(root, "sf0.001"))
    for missing in ("regions_path", "cubes_path"):
        tables = InputTables.from_dir(spark, os.path.join(root, "sf0.001"))
        setattr(tables, missing, str(tmp_path / "absent.parquet"))
        with pytest.raises(MissingInputError):
            SiteModel(tables).region_context.collect()
    assert base.regions.count() > 0
