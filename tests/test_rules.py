"""Hand-computed cases for the domain rules, geometry edge cases and the gates that must fail."""

import pytest
from pyspark.sql import functions as F

from siteledger.operators.explore import select_sites
from siteledger.plans import queries as Q
from tables import multipolygon, polygon, site, write_folder, year

# Registry codes, ids and figures below are made up for the tests.
HAND_REGISTRY = [
    site("DE", 1),
    site("DE", 2, permit_revocation_date="2025-03-01"),
    site("PL", 1),
    site("PL", 5),
    site("DE", 3),
    site("DE", 4, permit_revocation_date="2021-02-01"),
    site("PL", 2),
    site("PL", 3),
    site("PL", 4),
    site("DE", 5, lat="n/a"),
    site("DE", 6, universo_estacionarias=False),
]
HAND_PANEL = [
    year("DE", 1, 2021, 1_000_000),
    year("DE", 1, 2022, -1),
    year("DE", 1, 2023, 2_000_000),
    year("DE", 1, 2024, 1_400_000),
    year("DE", 1, 2025, 1_200_000, 300_000),
    year("DE", 2, 2023, 500_000),
    year("DE", 2, 2025, 550_000, 0),
    year("PL", 1, 2021, 500_000),
    year("PL", 1, 2022, 0),
    year("PL", 1, 2025, 550_000, 600_000),
    year("PL", 5, 2025, 400),
    year("DE", 3, 2020, 20_000),
    year("DE", 3, 2021, -1, ex=True),
    year("DE", 4, 2020, 30_000),
    year("PL", 2, 2020, 10_000),
    year("PL", 2, 2025, 0),
    year("PL", 3, 2024, -1),
    year("PL", 3, 2025, 0, 5_000),
    year("DE", 5, 2025, 9_000),
    year("DE", 6, 2025, 9_000),
]


@pytest.fixture(scope="module")
def hand(tmp_path_factory):
    return write_folder(str(tmp_path_factory.mktemp("hand")), HAND_REGISTRY, HAND_PANEL)


def by_id(df, key="installation_id"):
    return {r[key]: r for r in df.collect()}


def test_classes_and_ranks(spark, hand):
    c = by_id(Q.classify_sites(spark, hand))
    assert [c[i].status for i in ("DE_1", "DE_2", "DE_3", "DE_4", "PL_2", "PL_3", "PL_4")] == [
        "reporting", "closed", "stopped", "closed", "stopped", "never", "never",
    ]
    assert [c[i].rank_2025 for i in ("DE_1", "DE_2", "PL_1", "PL_5")] == [1, 2, 3, 4]
    assert c["PL_2"].rank_2025 is None and c["DE_4"].revoked_year == 2021


# Square (0,0)-(4,4) with a hole (1,1)-(2,2); points are (lon, lat).
SQUARE_WITH_HOLE = polygon([[[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]], [[1, 1], [2, 1], [2, 2], [1, 2], [1, 1]]])
GEOMETRY_SITES = {
    "AA_1": (3, 3, "AA11", "inside"),
    "AA_2": (3, 1, "AA11", "inside"),
    "AA_3": (1.5, 1.5, None, None),
    "AA_4": (0, 2, "AA11", "nearest_5km"),
    "AA_5": (4, 2, "AA11", "nearest_5km"),
    "AA_6": (4.03, 2, "AA11", "nearest_5km"),
    "AA_7": (4.04, 4.04, None, None),
    "AA_8": (-8.5, -3.5, "BB11", "inside"),
    "AA_9": (-6.5, -1.5, None, None),
    "AA_10": (20.5, 10.5, "CC11", "inside"),
    "AA_11": (30.5, 10.5, "CC11", "inside"),
    "AA_12": (25.5, 10.5, None, None),
}
GEOMETRY_REGIONS = [
    ("AA11", "AA", SQUARE_WITH_HOLE),
    # Concave L: (-10,-4) .. (-6,-4) .. (-6,-3) .. (-9,-3) .. (-9,-1) .. (-10,-1)
    ("BB11", "BB", polygon([[[-10, -4], [-6, -4], [-6, -3], [-9, -3], [-9, -1], [-10, -1], [-10, -4]]])),
    ("CC11", "CC", multipolygon([[[[20, 10], [21, 10], [21, 11], [20, 11], [20, 10]]], [[[30, 10], [31, 10], [31, 11], [30, 11], [30, 10]]]])),
]


@pytest.fixture(scope="module")
def geo(tmp_path_factory):
    reg = [site("AA", int(k.split("_")[1]), lat=str(y), lon=str(x)) for k, (x, y, _, _) in GEOMETRY_SITES.items()]
    pan = [year("AA", int(k.split("_")[1]), 2025, 100) for k in GEOMETRY_SITES]
    return write_folder(str(tmp_path_factory.mktemp("geo")), reg, pan, regions=GEOMETRY_REGIONS)


def test_offshore_distances(spark, geo):
    got = {r.id: (r.n_candidates, r.nearest, r.distance) for r in Q.offshore_candidates(spark, geo).collect()}
    assert got["AA_4"] == (1, "AA11", 0.0) and got["AA_5"] == (1, "AA11", 0.0)
    assert got["AA_6"][2] == pytest.approx(0.03)
    assert "AA_7" not in got and "AA_3" not in got


def test_cube_shapes(spark, tmp_path):
    def cube(ids, sizes, geo_index, values):
        dims = {d: {"category": {"index": {"x": 0}}} for d in ids}
        dims["geo"] = {"category": {"index": geo_index}}
        return {"id": ids, "size": sizes, "dimension": dims, "value": values}

    cubes = [
        ("ok", cube(["freq", "geo", "time"], [1, 3, 1], {"AA11": 0, "AA12": 1, "AA13": 2}, {"0": 1.5, "2": 0})),
        ("two_years", cube(["geo", "time"], [3, 2], {"AA11": 0}, {"0": 1.0})),
        ("time_first", cube(["time", "geo"], [1, 3], {"AA11": 0}, {"0": 1.0})),
    ]
    folder = write_folder(str(tmp_path), [site("AA", 1)], [year("AA", 1, 2025, 1)], cubes=cubes)
    rows = {(r.source_key, r.geo): r.value for r in Q.flatten_stat_cubes(spark, folder).collect()}
    assert rows == {("ok", "AA11"): 1.5, ("ok", "AA13"): 0.0}
    rejected = {r.source_key: r.reason for r in Q.rejected_stat_cubes(spark, folder).collect()}
    assert rejected == {"two_years": "dimension time has size 2", "time_first": "time is not the last dimension"}


def test_selection_rules(spark, tmp_path):
    reg = [site("DE", 1), site("DE", 2, activity_type_code="6"), site("PL", 1, account_holder_name="Op A")]
    pan = [year("DE", 1, 2025, 2_000_000), year("DE", 2, 2025, 50_000), year("PL", 1, 2025, 700_000)]
    sels = [
        (1, "all", None, None),
        (2, "DE or PL cement", "country", "DE"),
        (2, "DE or PL cement", "country", "PL"),
        (2, "DE or PL cement", "sector", "Cement & lime"),
        (3, "band", "min_mt", "0.5"),
        (3, "band", "max_mt", "1"),
        (4, "case", "holder", "OP A"),
        (5, "unknown field", "colour", "red"),
    ]
    folder = write_folder(str(tmp_path), reg, pan, selections=sels)
    got = sorted((r.selection_id, r.installation_id) for r in Q.select_sites(spark, folder).collect())
    assert got == [(1, "DE_1"), (1, "DE_2"), (1, "PL_1"), (2, "DE_2"), (3, "PL_1")]
    k = {r.selection_id: r for r in Q.selection_kpis(spark, folder).collect()}
    assert k[4].installations == 0 and k[4].mt_2025 is None and k[1].share_pct == pytest.approx(100.0)


def test_selection_of_ten_thousand_chips(spark):
    """Long lists of plants and holders, crossed with another field, against a plain loop over the sites."""
    sites = [(f"S{i}", f"H{i % 700}", None if i % 11 == 0 else f"R{i % 5}", "DE" if i % 3 else "PL", "Steel", "active", "top", i * 1000)
             for i in range(12_000)]
    attrs = spark.createDataFrame(
        sites, "installation_id string, account_holder string, nuts2 string, country string, sector string, status string, "
        "rank_tier string, em_2025_t long")
    chips = [(1, "plant", f"S{i}") for i in range(0, 20_000, 2)] + [(1, "country", "DE"), (1, "nuts2", "R1"), (1, "nuts2", "R2")]
    chips += [(2, "holder", f"H{i}") for i in range(0, 700, 7)] + [(2, "holder", None), (2, "max_mt", "6"), (2, "country", "PL")]
    chips += [(3, "country", None), (3, "sector", "Steel"), (4, "plant", "S5"), (4, "plant", "S5"), (4, "sector", "Steel")]
    selections = spark.createDataFrame(chips, "selection_id int, field string, value string")
    columns = {"plant": 0, "holder": 1, "nuts2": 2, "country": 3, "sector": 4}
    expected = set()
    for number in range(1, 5):
        rules = {}
        for _, field, value in (c for c in chips if c[0] == number):
            rules.setdefault(field, set()).add(value)
        limit = float(min(rules.pop("max_mt", {"inf"})))
        for s in sites:
            if s[7] / 1e6 <= limit and all(s[columns[f]] is not None and s[columns[f]] in v for f, v in rules.items()):
                expected.add((number, s[0]))
    got = [tuple(r) for r in select_sites(attrs, selections).collect()]
    assert len(got) == len(set(got)) and set(got) == expected
    assert {n for n, _ in expected} == {1, 2, 4}
