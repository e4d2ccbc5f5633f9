"""Cell covers against tests of every edge, and search through each term's rarest substring."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from siteledger.operators.cover import cover_part, crossed
from siteledger.operators.search import rarest_grams, search_entities

PAD = 0.05


def ring(*points):
    return np.array([(*a, *b) for a, b in zip(points, points[1:] + points[:1])], float)


def distance(edges, x, y):
    """Least distance of a point to some edges."""
    a, b = edges[:, :2], edges[:, 2:]
    along = b - a
    share = np.clip(((np.array([x, y]) - a) * along).sum(axis=1) / np.maximum((along**2).sum(axis=1), 1e-300), 0, 1)
    return np.hypot(*(a + share[:, None] * along - (x, y)).T).min()


SHAPES = {
    "world": ring((-180, -90), (180, -90), (180, 90), (-180, 90)),
    "corners on cell borders": ring((0, 0), (8, 0), (8, 8), (4, 2), (0, 8)),
    "with a hole": np.concatenate([ring((-3, -3), (9, -3), (9, 9), (-3, 9)), ring((1, 1), (1, 5), (5, 5), (5, 1))]),
    "many edges": ring(*[((10 + 3 * (i % 2)) * np.cos(i / 40 * np.pi), (10 + 3 * (i % 2)) * np.sin(i / 40 * np.pi)) for i in range(80)]),
}


@pytest.mark.parametrize("name", SHAPES)
def test_cells_answer_like_all_edges(name):
    edges = SHAPES[name]
    cells = {c[:3]: c[3:] for c in cover_part(edges, 0.5, PAD)}
    rng = random.Random(2)
    low, high = edges.min() - 1, edges.max() + 1
    points = [(rng.uniform(low, high), rng.uniform(low, high)) for _ in range(3000)]
    points += [(rng.randint(-6, 18) / 2, rng.randint(-6, 18) / 2) for _ in range(500)]  # on corners of cells
    points += [(x + dx, y + dy) for x, y in edges[:, :2] for dx in (-0.04, 0, 0.04) for dy in (-0.04, 0, 0.04)]
    for x, y in points:
        found = [cells[k] for i in range(4) if (k := (i, int(np.floor(x / (0.5 * 4**i))), int(np.floor(y / (0.5 * 4**i))))) in cells]
        assert len(found) <= 1
        inside, away = crossed(edges, x, y).sum() % 2, distance(edges, x, y)
        if not found:
            assert not inside and away >= PAD
            continue
        settled, near, beside = found[0]
        assert (settled + crossed(edges[near], x, y).sum() + crossed(edges[beside], x, y).sum()) % 2 == inside
        if away < PAD:
            assert distance(edges[near], x, y) == away


def test_a_world_wide_area_needs_few_cells_and_most_have_no_edges():
    cells = list(cover_part(SHAPES["world"], 0.5, 0.0))
    assert len(cells) < 1000
    assert sum(4 ** (2 * c[0]) for c in cells if not len(c[4]) and not len(c[5])) > 0.8 * sum(4 ** (2 * c[0]) for c in cells)


def test_terms_meet_entities_by_their_rarest_part(spark):
    names = [f"Installation {i}" for i in range(200)] + ["Installation Zwickau", "Öl & Gas", "AB", None]
    rows = [("plant", f"XX_{i}", n, 1, 0.5) for i, n in enumerate(names)]
    entities = spark.createDataFrame(rows, "kind string, key string, label string, sites bigint, mt_2025 double")
    texts = ["installation zwickau", "installation", " AB ", "ö", "zw", "installation nowhere", "", None, "x" * 3000]
    terms = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "term_id bigint, term string")
    clean = terms.where("trim(term) <> ''").select(F.lower(F.trim("term")).alias("term"))
    chosen = {r.term: r.entities for r in rarest_grams(entities, clean).collect()}
    assert chosen["installation zwickau"] == 1 and chosen["installation"] == 201  # not the 201 that begin alike
    assert "installation nowhere" not in chosen
    found = {(r.term, r.key) for r in search_entities(entities, terms).collect()}
    expected = {(t, k) for t in {x.strip().lower() for x in texts if x and x.strip()} for _, k, n, _, _ in rows if t in (n or "").lower() or t in k.lower()}
    assert found == expected


def test_entities_are_dealt_by_substrings_only(spark):
    entities = spark.createDataFrame([("plant", "XX_1", "Öl\0Gas", 1, 0.5)], "kind string, key string, label string, sites bigint, mt_2025 double")
    terms = spark.createDataFrame([(i, t) for i, t in enumerate(("gas", "l\0g", "s\0x", "x"))], "term_id bigint, term string")
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to be sent to every task
    try:
        found = search_entities(entities, terms)
        keys = re.findall(r"hashpartitioning\((\w+)", found._jdf.queryExecution().executedPlan().toString())
        assert set(keys) == {"gram"}  # by their lengths, all would meet in two or three tasks
        assert sorted(r.term for r in found.collect()) == ["gas", "l\0g", "x"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
