"""Hexagonal hotspot cells: sites binned into hexagons of about 20 km to read clusters as systems.

Positions are projected with the sinusoidal equal-area projection (x = R lon cos(lat), y = R lat, in
km), then binned into pointy-top hexagons with axial coordinates and cube rounding. Every step is a
column expression, and the cells are a grouped aggregate keyed by the two axial coordinates. The
projection is planar, so a cluster that straddles longitude 180 falls into cells on both sides of it;
cell centres are reported with longitudes in [-180, 180).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.config import EARTH_RADIUS_KM
from siteledger.functions.columns import to_mt


def hex_cells(sites: DataFrame, width_km: float = 20.0) -> DataFrame:
    """Per hexagon with sites: axial ``q``, ``r``, centre, sites, emitters, tonnage, sectors, largest site."""
    size = width_km / math.sqrt(3.0)  # centre-to-vertex of a pointy-top hexagon of that width
    lat_r, lon_r = F.radians("lat"), F.radians("lon")
    x = F.lit(EARTH_RADIUS_KM) * lon_r * F.cos(lat_r)
    y = F.lit(EARTH_RADIUS_KM) * lat_r
    fq = (F.lit(math.sqrt(3.0) / 3.0) * x - F.lit(1.0 / 3.0) * y) / size
    fr = (F.lit(2.0 / 3.0) * y) / size
    p = sites.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "installation_id", "sector", "em_2025_t", fq.alias("fq"), fr.alias("fr")
    )
    fs = -F.col("fq") - F.col("fr")
    rq, rr, rs = F.round("fq"), F.round("fr"), F.round(fs)
    dq, dr, ds = F.abs(rq - F.col("fq")), F.abs(rr - F.col("fr")), F.abs(rs - fs)
    q = F.when((dq > dr) & (dq > ds), -rr - rs).otherwise(rq)
    r = F.when((dq > dr) & (dq > ds), rr).when(dr > ds, -rq - rs).otherwise(rr)
    cells = p.select("installation_id", "sector", "em_2025_t", q.cast("long").alias("q"), r.cast("long").alias("r"))
    em = F.col("em_2025_t")
    g = cells.groupBy("q", "r").agg(
        F.count(F.lit(1)).alias("sites"),
        F.count_if(em > 0).alias("emitters_2025"),
        to_mt(F.sum(em)).alias("mt_2025"),
        F.count_distinct("sector").alias("sectors"),
        F.min(F.when(em > 0, F.struct((-em).alias("k"), F.col("installation_id").alias("id")))).alias("_top"),
    )
    cy = F.lit(1.5) * size * F.col("r")
    cx = F.lit(math.sqrt(3.0)) * size * (F.col("q") + F.col("r") / 2.0)
    clat = F.degrees(cy / EARTH_RADIUS_KM)
    raw_lon = F.degrees(cx / (F.lit(EARTH_RADIUS_KM) * F.cos(cy / EARTH_RADIUS_KM)))
    clon = F.pmod(raw_lon + F.lit(180.0), F.lit(360.0)) - F.lit(180.0)
    return g.select(
        F.concat_ws(":", F.col("q").cast("string"), F.col("r").cast("string")).alias("cell_id"),
        "q",
        "r",
        clat.alias("center_lat"),
        clon.alias("center_lon"),
        "sites",
        "emitters_2025",
        "mt_2025",
        "sectors",
        F.col("_top.id").alias("largest_site"),
    )
