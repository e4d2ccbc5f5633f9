"""Reports, allocation, selections and audits on six plants whose figures are worked out by hand."""

import json

import pytest
from tables import polygon, site, write_folder, year

from siteledger.plans import queries as Q

M = 1_000_000
# Made-up plants: two that emit throughout, one closed, one that never emitted, one new, one that left.
REGISTRY = [
    site("DE", 1, installation_name="  Padded name ", account_holder_name='Quote "Q", Ltd', lat="10.0", lon="10.0"),
    site("DE", 2, activity_type_code="29", installation_name="Two\nlines", account_holder_name="", lat="10.0", lon="10.1"),
    site("FR", 1, activity_type_code="24", permit_revocation_date="2021-05-01", lat="30.0", lon="30.0"),
    site("FR", 2, activity_type_code="35", lat="30.0", lon="30.5"),
    site("FR", 3, lat="50.0", lon="10.0"),
    site("DE", 3, activity_type_code="99", lat="50.0", lon="10.0"),
]
PANEL = [
    year("DE", 1, 2013, 10 * M), *[year("DE", 1, y, 8 * M) for y in (2021, 2022, 2023)], year("DE", 1, 2024, 6 * M), year("DE", 1, 2025, 4 * M, M),
    year("DE", 2, 2013, 2 * M), *[year("DE", 2, y, 2 * M) for y in (2021, 2022, 2023, 2024)], year("DE", 2, 2025, 3 * M, 4 * M),
    year("FR", 1, 2013, M), year("FR", 1, 2020, M // 2),
    year("FR", 2, 2025, -1, -1),
    year("FR", 3, 2025, M, 2 * M), year("FR", 3, 2025, M, 2 * M),
    year("DE", 3, 2020, M // 5), year("DE", 3, 2021, -1, ex=True),
    year("XX", 9, 2025, 7), year("XX", 9, 2025, None),
]
SELECTIONS = [(1, "All", None, None), (2, "Germany", "country", "DE"), (3, "Nothing", "country", "ZZ"), (4, "Region", "nuts2", "DE11"), (5, "Two chips", "country", "DE"), (5, "Two chips", "sector", "Power & heat")]
BOX = polygon([[[9, 9], [11, 9], [11, 11], [9, 11], [9, 9]]])


def cube(values):
    codes = {c: i for i, c in enumerate(values)}
    return {"id": ["geo", "time"], "size": [len(codes), 1], "dimension": {"geo": {"category": {"index": codes}}, "time": {"category": {"index": {"2023": 0}}}}, "value": {str(i): v for i, v in enumerate(values.values())}}


@pytest.fixture(scope="module")
def six(tmp_path_factory):
    cubes = [("gdp_nuts2", cube({"DE11": 500.0})), ("pop_nuts2", cube({"DE11": 7000.0})), ("ghg_national", cube({"DE": 70.0, "FR": 10.0}))]
    return write_folder(
        str(tmp_path_factory.mktemp("six")), REGISTRY, PANEL, regions=[("DE11", "DE", BOX)], cubes=cubes, selections=SELECTIONS,
        comparisons=[(1, "a", 2, 1), (2, "b", 4, 3), (3, "c", 5, 5)], areas=[(1, BOX), (2, polygon([[[0, 0], [1, 0], [1, 1], [0, 0]]]))],
    )


def rows(df, *columns):
    """Rows as a set of tuples, floats rounded to nine digits."""
    return {tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in (df.select(*columns) if columns else df).collect()}


EXPECTED = {
    Q.classify_sites: {
        ("DE_1", "Power & heat", "reporting", None, 1), ("DE_2", "Cement & lime", "reporting", None, 2), ("DE_3", "Other", "stopped", None, None),
        ("FR_1", "Iron, steel & metals", "closed", 2021, None), ("FR_2", "Pulp & paper", "never", None, None), ("FR_3", "Power & heat", "reporting", None, 3),
    },
    Q.allocation_summary: {(7.0, 3, 2)},
    Q.allocation_by_sector: {("Cement & lime", 4.0, 3.0), ("Power & heat", 3.0, 5.0), *((s, None, None) for s in ("Iron, steel & metals", "Other", "Pulp & paper"))},
    Q.allocation_vs_emissions: {*((y, 10 * M, None, None, None) for y in (2021, 2022, 2023)), (2024, 8 * M, None, None, None), (2025, 9 * M, 9 * M, 100.0, 0)},
    Q.project_phaseout: {(2026, 0.975, 3.9, 3.0, 6.9), (2030, 0.515, 2.06, 3.0, 5.06), (2034, 0.0, 0.0, 3.0, 3.0)},
    Q.area_cards: {(1, 2, 7.0, 87.5, -30.0, 5.0, 71.428571429, 0), (2, 0, None, None, None, None, None, 0)},
    Q.compare_context: {
        (1, "national_share_pct", 10.0, None, None), (2, "t_per_inhabitant", 1000.0, None, None), (2, "t_per_meur_gdp", 14000.0, None, None),
        (2, "national_share_pct", None, None, None), (3, "national_share_pct", None, None, None),
        *((c, m, None, None, None) for c in (1, 3) for m in ("t_per_inhabitant", "t_per_meur_gdp")),
    },
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_figures(spark, six, job):
    assert rows(job(spark, six)) == EXPECTED[job]


def test_selection_figures(spark, six):
    alloc = rows(Q.selection_allocation(spark, six).where("year = 2025"))
    assert alloc == {(1, 2025, 9 * M, 9 * M, 100.0, 0), *((s, 2025, 7 * M, 5 * M, 71.428571429, -2 * M) for s in (2, 4)), (5, 2025, 4 * M, M, 25.0, -3 * M)}
    phase = rows(Q.selection_phaseout(spark, six).where("year = 2030"))
    assert phase == {(1, 2030, 2.06, 3.0, 5.06), (2, 2030, 2.06, 1.0, 3.06), (3, 2030, 0.0, 0.0, 0.0), (4, 2030, 2.06, 1.0, 3.06), (5, 2030, 0.0, 1.0, 1.0)}
    pairs = rows(Q.compare_yearly_series(spark, six).where("year IN (2013, 2020)"))
    assert pairs == {(1, 2013, 12 * M, 13 * M, M), (1, 2020, M // 5, 7 * M // 10, M // 2), (2, 2013, 12 * M, None, None), (3, 2013, 10 * M, 10 * M, 0)}


def test_map_layer_labels(spark, six):
    got = {r[0]: r for r in Q.build_map_layer(spark, six).collect()}
    assert got["FR_1"]["Status"] == "Closed (permit revoked)" and got["FR_2"]["Sector"] == "No reported emissions"
    assert got["DE_1"]["Emitter rank"] == "Top 20" and got["FR_2"]["Emitter rank"] == "No 2025 emissions"


def test_report_lines_cover_every_selection(spark, six):
    lines = rows(Q.build_selection_reports(spark, six))
    assert (5, "filter", "DE", "country", None) in lines and (3, "figures", None, "mt_2025", None) in lines
    assert {(2, "figures", None, "installations", 3.0), (2, "sector", "Cement & lime", "mt_2025", 3.0), (2, "largest", "DE_1", "mt_2025", 4.0)} <= lines
    assert {(2, "allocation", "2025", "allocated_t", 5.0 * M), (2, "phaseout", "2030", "total_mt", 3.06), (2, "year", "2013", "tonnes", 12.0 * M)} <= lines
    assert not [r for r in lines if r[0] == 1 and r[1] == "filter"]


def test_every_site_has_a_status_in_every_year(spark, six):
    got = {(r.installation_id, r.year): r.status for r in Q.yearly_status(spark, six).collect()}
    assert len(got) == 6 * 7  # the panel has seven reporting years
    assert [got[i, 2025] for i in ("DE_1", "DE_3", "FR_1", "FR_2")] == ["reporting", "stopped", "closed", "never"]
    assert got["FR_1", 2020] == "reporting" and got["FR_3", 2024] == "never"
