"""Point-in-polygon and nearest-polygon joins over GeoJSON region geometry.

Spark has no spatial predicates, so the joins are composed from built-ins:

1. Each geometry is parsed into parts (outer ring plus holes), each with one array of edges from all its rings.
2. Each part is covered by cells of several sizes (``cover.py``), and points meet the cells that hold them
   through an equi-join, never a cartesian product. A cell carries the edges that matter to its points.
3. A point is inside a part when a ray crosses an odd number of its edges (which handles holes) and the
   point lies on none of them: points on a boundary are not inside.
4. Distance to a part is the least planar distance to any of its edges, so 0 on a boundary.

Spark sends the cells to every task where their size on disk allows it; the points are then not shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.config import ASSIGNED_INSIDE, ASSIGNED_NEAREST, DEFAULT, Settings
from siteledger.operators.cover import LEVELS, cover_parts

_MULTIPOLYGON = "array<array<array<array<double>>>>"

_EDGES = """flatten(transform(filter(rings, r -> size(r) >= 2), r -> transform(sequence(0, size(r) - 1), i ->
    named_struct('x1', r[i][0], 'y1', r[i][1],
                 'x2', r[(i + 1) % size(r)][0], 'y2', r[(i + 1) % size(r)][1]))))"""

# Crossings of the ray from (px, py) towards +x, division-free.
_CROSSINGS = """aggregate(concat(near, beside), settled, (acc, e) -> acc + IF(
    ((e.y1 > py) <> (e.y2 > py)) AND (
      (e.y2 > e.y1 AND (px - e.x1) * (e.y2 - e.y1) < (e.x2 - e.x1) * (py - e.y1)) OR
      (e.y2 < e.y1 AND (px - e.x1) * (e.y2 - e.y1) > (e.x2 - e.x1) * (py - e.y1))), 1, 0))"""

# Whether (px, py) lies exactly on some edge.
_ON_EDGE = """exists(near, e ->
    (e.x2 - e.x1) * (py - e.y1) = (e.y2 - e.y1) * (px - e.x1)
    AND px BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
    AND py BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2))"""

# Least distance from (px, py) to the near edges, each edge clamped; zero-length edges are guarded.
_DISTANCE = """array_min(transform(near, e -> sqrt(
    pow(px - (e.x1 + coalesce(greatest(0D, least(1D, try_divide((px - e.x1) * (e.x2 - e.x1) + (py - e.y1) * (e.y2 - e.y1),
        (e.x2 - e.x1) * (e.x2 - e.x1) + (e.y2 - e.y1) * (e.y2 - e.y1)))), 0D) * (e.x2 - e.x1)), 2) +
    pow(py - (e.y1 + coalesce(greatest(0D, least(1D, try_divide((px - e.x1) * (e.x2 - e.x1) + (py - e.y1) * (e.y2 - e.y1),
        (e.x2 - e.x1) * (e.x2 - e.x1) + (e.y2 - e.y1) * (e.y2 - e.y1)))), 0D) * (e.y2 - e.y1)), 2))))"""


def polygon_parts(shapes: DataFrame, key: str, geometry: str = "geometry") -> DataFrame:
    """``(key, edges)`` for each part of GeoJSON Polygon or MultiPolygon text.

    A Polygon is wrapped in one more bracket level so both types parse with one schema.
    """
    t = F.col(f"{geometry}.type")
    c = F.col(f"{geometry}.coordinates")
    text = F.when(t == "Polygon", F.concat(F.lit("["), c, F.lit("]"))).when(t == "MultiPolygon", c)
    parts = shapes.select(F.col(key).alias("key"), F.explode(F.from_json(text, _MULTIPOLYGON)).alias("rings"))
    return parts.select("key", F.expr(_EDGES).alias("edges")).where(F.size("edges") > 0)


def point_part_matches(
    points: DataFrame,
    parts: DataFrame,
    pad: float,
    settings: Settings = DEFAULT,
    with_distance: bool = True,
    keep_all: bool = False,
) -> DataFrame:
    """Per point and candidate part: ``(id, key, inside, dist)``.

    ``points`` has ``id``, ``px`` (longitude) and ``py`` (latitude). Candidates are the parts that hold the
    point or may lie within ``pad`` of it. With ``keep_all`` a point without candidates keeps rows with NULL
    ``key``. ``dist`` is there only for points not inside, and exact where it is below ``pad``.
    """
    cells = cover_parts(parts, settings.grid_cell_deg, pad)
    size = F.lit(settings.grid_cell_deg) * F.pow(F.lit(4.0), F.col("level"))
    p = points.select("id", "px", "py", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("level"))
    p = p.withColumns({"cx": F.floor(F.col("px") / size).cast("int"), "cy": F.floor(F.col("py") / size).cast("int")})
    met = p.join(cells, ["level", "cx", "cy"], "left" if keep_all else "inner")
    inside = F.coalesce((F.expr(_CROSSINGS) % 2 == 1) & ~F.expr(_ON_EDGE), F.lit(False))
    met = met.select("id", "key", "px", "py", "near", inside.alias("inside"))
    dist = F.when(~F.col("inside"), F.expr(_DISTANCE)) if with_distance else F.lit(None).cast("double")
    return met.select("id", "key", "inside", dist.alias("dist"))


def _per_point(matches: DataFrame, max_deg: float) -> DataFrame:
    """Per point, from its candidate parts: the regions containing it (distinct), their least code,
    the regions within the limit, and the nearest one as (distance, code), ties to the smaller code.

    One grouped aggregation by point; the per-point sets are bounded by the regions near one point.
    """
    near = ~F.col("inside") & (F.col("dist") < max_deg)
    return matches.groupBy("id").agg(
        F.size(F.collect_set(F.when(F.col("inside"), F.col("key")))).alias("n_inside"),
        F.min(F.when(F.col("inside"), F.col("key"))).alias("inside_key"),
        F.size(F.collect_set(F.when(near, F.col("key")))).alias("n_candidates"),
        F.min(F.when(near, F.struct(F.col("dist").alias("d"), F.col("key").alias("k")))).alias("nearest"),
    )


def site_points(sites: DataFrame) -> DataFrame:
    return sites.select(F.col("installation_id").alias("id"), F.col("lon").alias("px"), F.col("lat").alias("py"))


def assign_regions(sites: DataFrame, regions: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """``(id, nuts2, nuts2_method)`` for every site: the containing region, else the nearest within the limit.

    A site inside two regions makes the job fail when its row is evaluated (``raise_error``), before
    any fallback is applied to it. Equal distances go to the smaller code.
    """
    parts = polygon_parts(regions, "nuts_id")
    matches = point_part_matches(site_points(sites), parts, settings.nearest_max_deg, settings, keep_all=True)
    j = _per_point(matches, settings.nearest_max_deg)
    overlap = F.col("n_inside") > 1
    nuts2 = (
        F.when(overlap, F.raise_error(F.concat(F.lit("site lies inside more than one region: "), F.col("id"))))
        .when(F.col("n_inside") == 1, F.col("inside_key"))
        .otherwise(F.col("nearest.k"))
    )
    method = (
        F.when(F.col("n_inside") == 1, F.lit(ASSIGNED_INSIDE))
        .when(F.col("nearest").isNotNull(), F.lit(ASSIGNED_NEAREST))
    )
    return j.select("id", nuts2.cast("string").alias("nuts2"), method.alias("nuts2_method"))


def region_overlaps(sites: DataFrame, regions: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Sites inside two or more regions, with the codes sorted; checked before any fallback."""
    parts = polygon_parts(regions, "nuts_id")
    m = point_part_matches(site_points(sites), parts, 0.0, settings, with_distance=False)
    g = m.where(F.col("inside")).groupBy("id").agg(F.sort_array(F.collect_set("key")).alias("nuts2_codes"))
    return g.select("id", F.size("nuts2_codes").alias("n_regions"), "nuts2_codes").where(F.col("n_regions") >= 2)


def check_no_overlap(sites: DataFrame, regions: DataFrame, settings: Settings = DEFAULT) -> None:
    """Raise when any site lies inside more than one region."""
    bad = region_overlaps(sites, regions, settings).limit(5).collect()
    if bad:
        raise ValueError(f"sites inside more than one region: {[(r.id, r.nuts2_codes) for r in bad]}")


def offshore_candidates(sites: DataFrame, regions: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Sites inside no region but within the limit of at least one: count, nearest and its distance."""
    parts = polygon_parts(regions, "nuts_id")
    per = _per_point(point_part_matches(site_points(sites), parts, settings.nearest_max_deg, settings), settings.nearest_max_deg)
    return per.where((F.col("n_inside") == 0) & (F.col("n_candidates") > 0)).select(
        "id",
        F.col("n_candidates").cast("int").alias("n_candidates"),
        F.col("nearest.k").alias("nearest"),
        F.col("nearest.d").alias("distance"),
    )


def sites_in_areas(sites: DataFrame, areas: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """``(area_id, installation_id)`` for each site inside each drawn area; areas may overlap."""
    parts = polygon_parts(areas, "area_id")
    m = point_part_matches(site_points(sites), parts, 0.0, settings, with_distance=False)
    return m.where(F.col("inside")).select(F.col("key").alias("area_id"), F.col("id").alias("installation_id")).distinct()


# DuckDB cross-check SQL: every point against every edge of every shape, with no grid or boxes.
def _shape_edges_sql(table: str, key: str) -> str:
    return f"""shapes AS (
  SELECT {key} AS key, CAST(CASE WHEN geometry.type = 'Polygon' THEN '[' || geometry.coordinates || ']'
                                 WHEN geometry.type = 'MultiPolygon' THEN geometry.coordinates END
                            AS DOUBLE[][][][]) AS mp FROM {table}),
parts AS (SELECT key, unnest(mp) AS rings, unnest(range(len(mp))) AS part FROM shapes),
rings AS (SELECT key, part, unnest(rings) AS ring FROM parts),
edges AS (
  SELECT key, part, ring[i][1] AS x1, ring[i][2] AS y1, ring[(i % len(ring)) + 1][1] AS x2,
         ring[(i % len(ring)) + 1][2] AS y2
  FROM (SELECT key, part, ring, unnest(range(1, len(ring) + 1)) AS i FROM rings WHERE len(ring) >= 2)),
pts AS (SELECT installation_id AS id, lon AS px, lat AS py FROM extract),
pe AS (
  SELECT p.id, e.key, e.part,
    sum(CASE WHEN ((e.y1 > p.py) <> (e.y2 > p.py)) AND (
          (e.y2 > e.y1 AND (p.px - e.x1) * (e.y2 - e.y1) < (e.x2 - e.x1) * (p.py - e.y1)) OR
          (e.y2 < e.y1 AND (p.px - e.x1) * (e.y2 - e.y1) > (e.x2 - e.x1) * (p.py - e.y1))) THEN 1 ELSE 0 END) AS crossings,
    bool_or((e.x2 - e.x1) * (p.py - e.y1) = (e.y2 - e.y1) * (p.px - e.x1)
            AND p.px BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
            AND p.py BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS on_edge,
    min(sqrt(pow(p.px - (e.x1 + t * (e.x2 - e.x1)), 2) + pow(p.py - (e.y1 + t * (e.y2 - e.y1)), 2))) AS dist
  FROM pts p, (SELECT *, 0.0 AS t0 FROM edges) e,
       LATERAL (SELECT coalesce(greatest(0.0, least(1.0, ((p.px - e.x1) * (e.x2 - e.x1) + (p.py - e.y1) * (e.y2 - e.y1))
                 / NULLIF((e.x2 - e.x1) * (e.x2 - e.x1) + (e.y2 - e.y1) * (e.y2 - e.y1), 0))), 0.0) AS t)
  GROUP BY p.id, e.key, e.part),
pr AS (
  SELECT id, key, bool_or(crossings % 2 = 1 AND NOT on_edge) AS inside,
         min(dist) FILTER (WHERE NOT (crossings % 2 = 1 AND NOT on_edge)) AS dist
  FROM pe GROUP BY id, key),
pp AS (
  SELECT id, count(*) FILTER (WHERE inside) AS n_inside, min(key) FILTER (WHERE inside) AS inside_key,
         count(*) FILTER (WHERE NOT inside AND dist < 0.05) AS n_candidates,
         arg_min(key, (dist, key)) FILTER (WHERE NOT inside AND dist < 0.05) AS nearest,
         min(dist) FILTER (WHERE NOT inside AND dist < 0.05) AS nearest_dist
  FROM pr GROUP BY id)"""


def _crosscheck_sql() -> dict[str, str]:
    def q(table: str, key: str, body: str) -> str:
        return "WITH " + _shape_edges_sql(table, key) + "\n" + body

    return {
        "assign_site_regions": q(
            "nuts_regions",
            "nuts_id",
            """SELECT x.id, CASE WHEN n_inside = 1 THEN inside_key WHEN n_inside = 0 THEN nearest END AS nuts2,
       CASE WHEN n_inside = 1 THEN 'inside' WHEN n_inside = 0 AND nearest IS NOT NULL THEN 'nearest_5km' END AS nuts2_method
FROM pts x LEFT JOIN pp USING (id)""",
        ),
        "region_overlap_check": q(
            "nuts_regions",
            "nuts_id",
            """SELECT id, CAST(count(*) AS INTEGER) AS n_regions, list_sort(list(key)) AS nuts2_codes
FROM pr WHERE inside GROUP BY id HAVING count(*) >= 2""",
        ),
        "offshore_candidates": q(
            "nuts_regions",
            "nuts_id",
            """SELECT id, CAST(n_candidates AS INTEGER) AS n_candidates, nearest, nearest_dist AS distance
FROM pp WHERE n_inside = 0 AND n_candidates > 0""",
        ),
        "sites_in_area": q(
            "drawn_areas",
            "area_id",
            "SELECT key AS area_id, id AS installation_id FROM pr WHERE inside",
        ),
    }


SPATIAL_CROSSCHECK_SQL = _crosscheck_sql()


def assignment_ctes_sql() -> str:
    """CTEs ending in ``assignment(id, nuts2, nuts2_method)``, to follow the extract CTEs."""
    return (
        _shape_edges_sql("nuts_regions", "nuts_id")
        + """,
assignment AS (
  SELECT x.id, CASE WHEN n_inside = 1 THEN inside_key WHEN n_inside = 0 THEN nearest END AS nuts2,
         CASE WHEN n_inside = 1 THEN 'inside' WHEN n_inside = 0 AND nearest IS NOT NULL THEN 'nearest_5km' END AS nuts2_method
  FROM pts x LEFT JOIN pp USING (id))"""
    )
