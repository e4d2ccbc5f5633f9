"""Regional and national context: statistics documents, the region context and the intensities.

Statistics documents are JSON-stat datasets. Flattening is a job over any number of documents: each
document is parsed with a map-typed schema, checked for shape, and its geo index exploded, so no
document ever passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.config import (
    ASSIGNED_NEAREST,
    GDP_SOURCE,
    INVENTORY_CODE_ALIASES,
    INVENTORY_SOURCE,
    POP_SOURCE,
)
from siteledger.functions.columns import pct, ratio, to_mt

_JSONSTAT = (
    "struct<id:array<string>,size:array<int>,value:map<string,double>,"
    "dimension:map<string,struct<category:struct<index:map<string,int>>>>>"
)


def _parsed(cubes: DataFrame) -> DataFrame:
    d = F.from_json("document", _JSONSTAT)
    return cubes.select("source_key", d.alias("d"))


def _rejection_reason() -> F.Column:
    """Why a parsed document is not one-dimensional in geo with time last; NULL when accepted."""
    ids, sizes = F.col("d.id"), F.col("d.size")
    dims = F.arrays_zip(ids.alias("dim"), sizes.alias("n"))
    too_big = F.filter(dims, lambda x: (x["dim"] != "geo") & (x["n"] != 1))
    first_big = F.element_at(too_big, 1)
    return (
        F.when(F.col("d").isNull() | ids.isNull() | sizes.isNull(), F.lit("document does not parse as JSON-stat"))
        .when(F.size(ids) != F.size(sizes), F.lit("id and size lists differ in length"))
        .when(F.element_at(ids, -1) != "time", F.lit("time is not the last dimension"))
        .when(
            F.size(too_big) > 0,
            F.concat(F.lit("dimension "), first_big["dim"], F.lit(" has size "), first_big["n"].cast("string")),
        )
        .when(~F.array_contains(ids, "geo"), F.lit("no geo dimension"))
        .when(F.col("d.value").isNull(), F.lit("value is not an object keyed by position"))
    )


def rejected_cubes(cubes: DataFrame) -> DataFrame:
    """``(source_key, reason)`` for every document that is not accepted."""
    p = _parsed(cubes).select("source_key", _rejection_reason().alias("reason"))
    return p.where(F.col("reason").isNotNull())


def flatten_stat_cubes(cubes: DataFrame) -> DataFrame:
    """``(source_key, geo, value)``: one row per geo code whose position has a value; zeros kept."""
    p = _parsed(cubes).where(_rejection_reason().isNull())
    idx = p.select("source_key", "d.value", F.explode(F.col("d.dimension")["geo"]["category"]["index"]).alias("geo", "pos"))
    key = F.col("pos").cast("string")
    return idx.where(F.map_contains_key("value", key)).select(
        "source_key", "geo", F.element_at("value", key).cast("double").alias("value")
    )


def national_inventory(flat: DataFrame, source: str = INVENTORY_SOURCE) -> DataFrame:
    """Two-letter country codes of the inventory, recoded to registry codes (EL to GR, UK to GB)."""
    g = F.col("geo")
    code = g
    for src, dst in INVENTORY_CODE_ALIASES.items():
        code = F.when(g == src, F.lit(dst)).otherwise(code)
    return flat.where((F.col("source_key") == source) & (F.length(g) == 2)).select(
        code.alias("country"), F.col("value").alias("ghg_mt_2023")
    )


def _source_values(flat: DataFrame, source: str, name: str) -> DataFrame:
    return flat.where(F.col("source_key") == source).select(F.col("geo").alias("nuts2"), F.col("value").alias(name))


def region_context(assignment: DataFrame, regions: DataFrame, flat: DataFrame) -> DataFrame:
    """Name, country, GDP and population of each region holding at least one site; NULL when missing.

    The region and statistics tables are bounded by the number of regions; the joins are by exact
    code, and nothing is filled from other years, documents or levels.
    """
    used = assignment.where(F.col("nuts2").isNotNull()).select("nuts2").distinct()
    names = regions.select(
        F.col("nuts_id").alias("nuts2"), F.col("name_latn").alias("name"), F.col("cntr_code").alias("country")
    )
    gdp = _source_values(flat, GDP_SOURCE, "gdp_meur_2023")
    pop = _source_values(flat, POP_SOURCE, "pop_2024")
    return (
        used.join(names, "nuts2", "left")
        .join(gdp, "nuts2", "left")
        .join(pop, "nuts2", "left")
        .select("nuts2", "name", "country", "gdp_meur_2023", "pop_2024")
    )


def region_coverage(assignment: DataFrame, context: DataFrame) -> DataFrame:
    """Sites, assigned, assigned by fallback, regions used, and used regions lacking GDP or population."""
    a = assignment.agg(
        F.count(F.lit(1)).alias("installations"),
        F.count("nuts2").alias("assigned_to_nuts2"),
        F.count_if(F.col("nuts2_method") == ASSIGNED_NEAREST).alias("assigned_by_nearest"),
        F.count_distinct("nuts2").alias("regions_with_installations"),
    )
    missing = context.agg(
        F.sort_array(F.collect_list(F.when(F.col("gdp_meur_2023").isNull(), F.col("nuts2")))).alias("g"),
        F.sort_array(F.collect_list(F.when(F.col("pop_2024").isNull(), F.col("nuts2")))).alias("p"),
    )
    return a.select(
        "*",
        F.coalesce(missing.select("g").scalar(), F.array().cast("array<string>")).alias("regions_missing_gdp"),
        F.coalesce(missing.select("p").scalar(), F.array().cast("array<string>")).alias("regions_missing_pop"),
    )


def regional_intensity(sites: DataFrame, assignment: DataFrame, context: DataFrame) -> DataFrame:
    """Per region of the context: report-year tonnes per inhabitant and per million euro of GDP."""
    per = (
        sites.select("installation_id", "em_2025_t")
        .join(assignment.select(F.col("id").alias("installation_id"), "nuts2"), "installation_id", "inner")
        .groupBy("nuts2")
        .agg(F.count(F.lit(1)).alias("sites"), F.sum("em_2025_t").alias("em_2025_t"))
    )
    j = context.select("nuts2", "gdp_meur_2023", "pop_2024").join(per, "nuts2", "left")
    return j.select(
        "nuts2",
        F.coalesce(F.col("sites"), F.lit(0)).alias("sites"),
        "em_2025_t",
        ratio("em_2025_t", "pop_2024").alias("t_per_inhabitant"),
        ratio("em_2025_t", "gdp_meur_2023").alias("t_per_meur_gdp"),
    )


def national_share(sites: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per registry country: report-year site tonnage as a share of the national inventory."""
    g = sites.groupBy("country").agg(to_mt(F.sum("em_2025_t")).alias("mt_2025"))
    inv = inventory.groupBy("country").agg(F.max("ghg_mt_2023").alias("inventory_mt"))
    j = g.join(inv, "country", "left")
    return j.select("country", "mt_2025", "inventory_mt", pct("mt_2025", "inventory_mt").alias("share_pct"))


# DuckDB cross-check SQL for the statistics and context jobs.
FLATTEN_STAT_CUBES_SQL = """
WITH docs AS (SELECT source_key, CAST(document AS JSON) AS d FROM stat_cubes),
shape AS (
  SELECT source_key, d, from_json(d->'id', '["VARCHAR"]') AS ids, from_json(d->'size', '["INTEGER"]') AS sizes
  FROM docs),
accepted AS (
  SELECT * FROM shape
  WHERE ids[-1] = 'time' AND len(ids) = len(sizes) AND list_contains(ids, 'geo')
    AND len(list_filter(range(1, len(ids) + 1), lambda i: ids[i] <> 'geo' AND sizes[i] <> 1)) = 0),
maps AS (
  SELECT source_key,
         CAST(d->'dimension'->'geo'->'category'->'index' AS MAP(VARCHAR, INTEGER)) AS idx,
         CAST(d->'value' AS MAP(VARCHAR, DOUBLE)) AS vals
  FROM accepted),
pos AS (SELECT source_key, vals, unnest(map_entries(idx)) AS e FROM maps)
SELECT source_key, e.key AS geo, vals[CAST(e.value AS VARCHAR)] AS value
FROM pos WHERE map_contains(vals, CAST(e.value AS VARCHAR))"""


def _crosscheck_sql() -> dict[str, str]:
    from siteledger.functions.sqltext import pct, ratio
    from siteledger.operators.classify import SITES_CTES
    from siteledger.operators.spatial import assignment_ctes_sql

    flat = "flat AS (" + FLATTEN_STAT_CUBES_SQL.strip() + ")"
    inv = """inventory AS (
  SELECT CASE geo WHEN 'EL' THEN 'GR' WHEN 'UK' THEN 'GB' ELSE geo END AS country, value AS ghg_mt_2023
  FROM flat WHERE source_key = 'ghg_national' AND length(geo) = 2)"""
    ctx = """ctx AS (
  SELECT u.nuts2, r.name_latn AS name, r.cntr_code AS country, g.value AS gdp_meur_2023, p.value AS pop_2024
  FROM (SELECT DISTINCT nuts2 FROM assignment WHERE nuts2 IS NOT NULL) u
  LEFT JOIN nuts_regions r ON r.nuts_id = u.nuts2
  LEFT JOIN (SELECT geo, value FROM flat WHERE source_key = 'gdp_nuts2') g ON g.geo = u.nuts2
  LEFT JOIN (SELECT geo, value FROM flat WHERE source_key = 'pop_nuts2') p ON p.geo = u.nuts2)"""
    inten = f"""intensity AS (
  SELECT c.nuts2, coalesce(x.sites, 0) AS sites, x.em AS em_2025_t,
         {ratio('x.em', 'c.pop_2024')} AS t_per_inhabitant, {ratio('x.em', 'c.gdp_meur_2023')} AS t_per_meur_gdp
  FROM ctx c LEFT JOIN (SELECT a.nuts2, count(*) AS sites, sum(s.em_2025_t) AS em
                        FROM sites s JOIN assignment a ON a.id = s.installation_id GROUP BY a.nuts2) x USING (nuts2))"""
    share = f"""share AS (
  SELECT g.country, g.mt AS mt_2025, i.ghg_mt_2023 AS inventory_mt, {pct('g.mt', 'i.ghg_mt_2023')} AS share_pct
  FROM (SELECT country, sum(em_2025_t) / 1e6 AS mt FROM sites GROUP BY country) g
  LEFT JOIN inventory i USING (country))"""
    alloc = """alloc AS (SELECT s.installation_id, max(p.alloc) AS alloc_t FROM panel p JOIN sites s ON s.rc = p.rc AND s.iid = p.iid
          WHERE p.yr = 2025 AND p.alloc > 0 GROUP BY s.installation_id)"""

    def cards(group: str, source: str) -> str:
        return f"""SELECT {group}, count(*) AS installations, sum(em_2025_t) / 1e6 AS mt_2025,
       {pct('sum(em_2025_t)', '(SELECT sum(em_2025_t) FROM sites)')} AS share_pct,
       {pct('sum(em_2025_t) FILTER (WHERE change_vs_2021_23_pct IS NOT NULL) - sum(em_base_2021_23_t) FILTER (WHERE change_vs_2021_23_pct IS NOT NULL)',
            'sum(em_base_2021_23_t) FILTER (WHERE change_vs_2021_23_pct IS NOT NULL)')} AS change_pct,
       sum(alloc_t) / 1e6 AS alloc_mt, {pct('sum(alloc_t)', 'sum(em_2025_t)')} AS coverage_pct,
       count(*) FILTER (WHERE status = 'closed') AS closures
FROM {source} GROUP BY {group}"""

    def q(*ctes: str, body: str) -> str:
        return "WITH " + SITES_CTES.strip() + ",\n" + ",\n".join(ctes) + "\n" + body

    spatial_ctes = assignment_ctes_sql()
    return {
        "flatten_stat_cubes": FLATTEN_STAT_CUBES_SQL,
        "national_inventory": "WITH " + flat + ",\n" + inv + "\nSELECT * FROM inventory",
        "region_coverage": q(
            spatial_ctes,
            flat,
            ctx,
            body="""SELECT count(*) AS installations, count(nuts2) AS assigned_to_nuts2,
       count(*) FILTER (WHERE nuts2_method = 'nearest_5km') AS assigned_by_nearest,
       count(DISTINCT nuts2) AS regions_with_installations,
       coalesce((SELECT list_sort(list(nuts2)) FROM ctx WHERE gdp_meur_2023 IS NULL), []) AS regions_missing_gdp,
       coalesce((SELECT list_sort(list(nuts2)) FROM ctx WHERE pop_2024 IS NULL), []) AS regions_missing_pop
FROM assignment""",
        ),
        "regional_intensity": q(spatial_ctes, flat, ctx, inten, body="SELECT * FROM intensity"),
        "national_share": q(flat, inv, share, body="SELECT * FROM share"),
        "country_cards": q(
            flat,
            inv,
            share,
            alloc,
            body=f"""SELECT c.*, sh.inventory_mt, sh.share_pct AS national_share_pct
FROM ({cards('country', 'sites s LEFT JOIN alloc USING (installation_id)')}) c LEFT JOIN share sh USING (country)""",
        ),
        "region_cards": q(
            spatial_ctes,
            flat,
            ctx,
            inten,
            alloc,
            body=f"""SELECT c.*, i.t_per_inhabitant, i.t_per_meur_gdp
FROM ({cards('nuts2', 'sites s JOIN assignment a ON a.id = s.installation_id AND a.nuts2 IS NOT NULL LEFT JOIN alloc USING (installation_id)')}) c
LEFT JOIN intensity i USING (nuts2)""",
        ),
    }


CONTEXT_CROSSCHECK_SQL = _crosscheck_sql()
