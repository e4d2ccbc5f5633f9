"""The wide per-site table and the map feeds derived from it."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.sources.sinks import CSV_WRITE
from siteledger.config import DEFAULT, Settings
from siteledger.functions.columns import lenient_year, round_half_away, to_mt

SITE_TABLE_COLUMNS = (
    "id", "name", "holder", "lei", "country", "nuts2", "city", "postal_code", "activity", "activity_code",
    "nace", "permit_id", "sector", "status", "rank", "first_year", "last_year", "revoked_year", "n_years",
    "mt_last", "mt_2025", "mt_2024", "mt_base", "chg", "alloc_2025", "a2021", "a2022", "a2023", "a2024",
    "excluded_2025", "lat", "lon",
    "y2013", "y2014", "y2015", "y2016", "y2017", "y2018", "y2019", "y2020", "y2021", "y2022", "y2023",
    "y2024", "y2025",
)

# Columns written as Mt with 6 decimals in CSV.
MT_COLUMNS = ("mt_last", "mt_2025", "mt_2024", "mt_base", "alloc_2025", "a2021", "a2022", "a2023", "a2024") + tuple(
    f"y{y}" for y in range(2013, 2026)
)


def site_table(ranked_sites: DataFrame, assignment: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The 45-column per-site table: identity, classes, rank, measures in Mt, allocation, region, trajectory.

    Mt keep tonne precision (6 decimals); change has 1 decimal and coordinates 5.
    """
    a = assignment.select(F.col("id").alias("installation_id"), "nuts2")
    s = ranked_sites.join(a, "installation_id", "left")

    def mt6(c: str) -> F.Column:
        return round_half_away(to_mt(c), 6)

    t0, t1 = settings.trajectory_years
    a0, a1 = settings.allocation_years
    ry = settings.report_year
    return s.select(
        F.col("installation_id").alias("id"),
        F.col("installation_name").alias("name"),
        F.col("account_holder").alias("holder"),
        F.col("holder_lei").alias("lei"),
        "country",
        "nuts2",
        "city",
        "postal_code",
        "activity",
        "activity_code",
        "nace",
        "permit_id",
        "sector",
        "status",
        F.col("rank_2025").cast("int").alias("rank"),
        lenient_year("year_first_emissions").alias("first_year"),
        F.col("em_last_year").cast("int").alias("last_year"),
        "revoked_year",
        F.col("n_years_with_emissions").cast("int").alias("n_years"),
        mt6("em_last_value_t").alias("mt_last"),
        mt6("em_2025_t").alias("mt_2025"),
        mt6("em_2024_t").alias("mt_2024"),
        mt6("em_base_2021_23_t").alias("mt_base"),
        round_half_away("change_vs_2021_23_pct", 1).alias("chg"),
        mt6(f"_a{ry}").alias("alloc_2025"),
        *[mt6(f"_a{y}").alias(f"a{y}") for y in range(a0, a1)],
        F.col(f"_excluded_{ry}").alias("excluded_2025"),
        round_half_away("lat", 5).alias("lat"),
        round_half_away("lon", 5).alias("lon"),
        *[mt6(f"_y{y}").alias(f"y{y}") for y in range(t0, t1 + 1)],
    )


def csv_ready(table: DataFrame) -> DataFrame:
    """Mt as plain decimals with 6 places and coordinates with 5, never in exponent form."""
    out = []
    for c in table.columns:
        if c in MT_COLUMNS:
            out.append(F.col(c).cast("decimal(20,6)").alias(c))
        elif c in ("lat", "lon"):
            out.append(F.col(c).cast("decimal(12,5)").alias(c))
        elif c == "chg":
            out.append(F.col(c).cast("decimal(20,1)").alias(c))
        else:
            out.append(F.col(c))
    return table.select(*out)


def marker_metrics(table: DataFrame) -> DataFrame:
    """Per drawn site (tonnage > 0 and both coordinates): radius, clamped change and revocation class.

    The largest tonnage and the revocation-year range are scalar subqueries over the table.
    """
    drawn = table.where((F.col("mt_2025") > 0) & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    top = drawn.agg(F.max("mt_2025")).scalar()
    lo = table.agg(F.min("revoked_year")).scalar()
    hi = table.agg(F.max("revoked_year")).scalar()
    ry = F.col("revoked_year")
    cls = F.when(hi == lo, F.lit(1)).otherwise(
        F.least(F.lit(5), (F.lit(1) + F.floor(F.lit(5) * (ry - lo) / (hi - lo))).cast("int"))
    )
    return drawn.select(
        "id",
        F.col("mt_2025").alias("mt"),
        F.sqrt(F.col("mt_2025") / top).alias("radius"),
        # least/greatest skip NULLs, so the missing change is tested first.
        F.when(F.col("chg").isNull(), F.lit(-999.0))
        .otherwise(F.greatest(F.lit(-50.0), F.least(F.lit(50.0), F.col("chg"))))
        .alias("chg_clamped"),
        F.when(ry.isNotNull(), cls).cast("int").alias("revoked_class"),
    )


def point_features(table: DataFrame, markers: DataFrame) -> DataFrame:
    """One GeoJSON Point feature per drawn site, as JSON text with NULL text written as null."""
    j = markers.join(table.select("id", "name", "holder", "country", "lat", "lon"), "id", "inner")
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("Point").alias("type"), F.array("lon", "lat").alias("coordinates")).alias("geometry"),
        F.struct(
            F.col("name").alias("n"),
            F.col("holder").alias("h"),
            F.col("country").alias("c"),
            F.col("mt"),
            F.col("radius").alias("r"),
            F.col("chg_clamped").alias("chg"),
        ).alias("properties"),
    )
    return j.select("id", F.to_json(feature, {"ignoreNullFields": "false"}).alias("feature"))


_DECIMAL_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


# DuckDB cross-check SQL for the site table and the marker metrics.
def _crosscheck_sql() -> dict[str, str]:
    from siteledger.functions.sqltext import mt, rnd
    from siteledger.operators.classify import SITES_CTES
    from siteledger.operators.spatial import assignment_ctes_sql

    years = range(2013, 2026)
    pivots = ",\n         ".join(
        [f"max(em) FILTER (WHERE yr = {y}) AS t{y}" for y in years]
        + [f"max(alloc) FILTER (WHERE yr = {y} AND alloc > 0) AS al{y}" for y in range(2021, 2026)]
        + ["bool_or(ex) FILTER (WHERE yr = 2025) AS ex2025"]
    )
    fy = "trim(r.year_first_emissions)"
    table = (
        "WITH "
        + SITES_CTES.strip()
        + ",\n"
        + assignment_ctes_sql()
        + f""",
piv AS (SELECT rc, iid, {pivots} FROM panel GROUP BY rc, iid),
site_table AS (
  SELECT r.installation_id AS id, r.installation_name AS name, r.account_holder AS holder, r.holder_lei AS lei,
         r.country, a.nuts2, r.city, r.postal_code, r.activity, r.activity_code, r.nace, r.permit_id, r.sector, r.status,
         r.rank_2025 AS rank,
         CASE WHEN regexp_full_match({fy}, '{_DECIMAL_RE}') AND abs(CAST({fy} AS DOUBLE)) < 1e9
              THEN CAST(floor(CAST({fy} AS DOUBLE)) AS INTEGER) END AS first_year,
         r.em_last_year AS last_year, r.revoked_year, r.n_years_with_emissions AS n_years,
         {rnd(mt('r.em_last_value_t'), 6)} AS mt_last, {rnd(mt('r.em_2025_t'), 6)} AS mt_2025,
         {rnd(mt('r.em_2024_t'), 6)} AS mt_2024, {rnd(mt('r.em_base_2021_23_t'), 6)} AS mt_base,
         {rnd('r.change_vs_2021_23_pct', 1)} AS chg, {rnd(mt('p.al2025'), 6)} AS alloc_2025,
         {", ".join(f"{rnd(mt(f'p.al{y}'), 6)} AS a{y}" for y in range(2021, 2025))},
         p.ex2025 AS excluded_2025, {rnd('r.lat', 5)} AS lat, {rnd('r.lon', 5)} AS lon,
         {", ".join(f"{rnd(mt(f'p.t{y}'), 6)} AS y{y}" for y in years)}
  FROM ranked r LEFT JOIN assignment a ON a.id = r.installation_id LEFT JOIN piv p ON p.rc = r.rc AND p.iid = r.iid)
"""
    )
    return {
        "build_site_table": table + "SELECT * FROM site_table",
        "marker_metrics": table
        + """, drawn AS (SELECT * FROM site_table WHERE mt_2025 > 0 AND lat IS NOT NULL AND lon IS NOT NULL),
lim AS (SELECT min(revoked_year) AS lo, max(revoked_year) AS hi FROM site_table)
SELECT id, mt_2025 AS mt, sqrt(mt_2025 / (SELECT max(mt_2025) FROM drawn)) AS radius,
       CASE WHEN chg IS NULL THEN -999.0 ELSE greatest(-50.0, least(50.0, chg)) END AS chg_clamped,
       CASE WHEN revoked_year IS NULL THEN NULL WHEN lim.hi = lim.lo THEN 1
            ELSE CAST(least(5, 1 + floor(5.0 * (revoked_year - lim.lo) / (lim.hi - lim.lo))) AS INTEGER) END AS revoked_class
FROM drawn, lim""",
    }


EXPORTS_CROSSCHECK_SQL = _crosscheck_sql()


def write_selection_csvs(rows: DataFrame, path: str, rows_per_task: int = 200_000) -> None:
    """One CSV folder per selection (``selection_id=<id>/``), rows by ``mt_2025`` descending, NULLs last.

    The rows are range-partitioned on (selection, tonnage, id), so even a selection holding every site is
    written by many tasks, whose number grows with the rows; within a selection's folder the part files follow
    that order, and each part has its own header. Mt are written as plain decimals with 6 places; they become
    decimals, which are wider, once the rows are in place.
    """
    order = [F.col("selection_id").asc(), F.col("mt_2025").desc_nulls_last(), F.col("id").asc()]
    n = max(1, math.ceil(rows.count() / rows_per_task))
    out = csv_ready(rows.repartitionByRange(n, *order).sortWithinPartitions(*order))
    out.write.mode("errorifexists").partitionBy("selection_id").options(**CSV_WRITE).csv(path)
