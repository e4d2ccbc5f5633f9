"""Sector, status, revocation year and 2025 rank of every extract site, and the labelled map layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.config import DEFAULT, Settings
from siteledger.functions.columns import (
    map_sector_label,
    rank_tier_of,
    revoked_year_of,
    round_half_away,
    sector_of,
    status_label_of,
    status_of,
    to_mt,
)
from siteledger.operators.ranking import rank_rows


def with_classes(extract: DataFrame) -> DataFrame:
    """Adds ``sector``, ``status`` and ``revoked_year``; no ranking, so no extra pass over the data."""
    return extract.select(
        "*",
        sector_of("activity_code").alias("sector"),
        status_of("permit_revocation_date", "em_2025_t", "em_last_value_t").alias("status"),
        revoked_year_of("permit_revocation_date").alias("revoked_year"),
    )


def rank_emitters(sites: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Rank of every site emitting in the report year: 1..n by tonnes descending, ties by id.

    Returns ``installation_id``, ``rank``, ``em_2025_t``.
    """
    emitters = sites.where(F.col("em_2025_t") > 0).select("installation_id", "em_2025_t")
    return rank_rows(
        emitters, [("em_2025_t", True), ("installation_id", False)], (), "rank", settings=settings
    ).select("installation_id", "rank", "em_2025_t")


def with_rank(sites: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Adds ``rank_2025``, NULL for sites not emitting in the report year."""
    ranks = rank_emitters(sites, settings).select("installation_id", F.col("rank").alias("rank_2025"))
    return sites.join(ranks, "installation_id", "left")


def classify_sites(ranked_sites: DataFrame) -> DataFrame:
    return ranked_sites.select("installation_id", "sector", "status", "revoked_year", "rank_2025")


def map_layer(ranked_sites: DataFrame) -> DataFrame:
    """The 20 display-labelled columns of the map layer.

    A site that never emitted gets the sector label "No reported emissions" and a last value of 0.
    """
    return ranked_sites.select(
        F.col("installation_id").alias("Installation ID"),
        F.col("installation_name").alias("Installation"),
        F.col("account_holder").alias("Account holder"),
        F.col("country").alias("Country"),
        F.col("city").alias("City"),
        map_sector_label(
            F.when(F.col("sector") == "Power & heat", F.lit("Power & heat (combustion)")).otherwise(
                F.col("sector")
            ),
            "em_last_value_t",
        ).alias("Sector"),
        F.col("activity").alias("ETS activity"),
        rank_tier_of("rank_2025").alias("Emitter rank"),
        status_label_of("status").alias("Status"),
        F.col("em_last_year").cast("int").alias("Last year reported"),
        F.col("revoked_year").alias("Permit revoked (year)"),
        round_half_away(to_mt(F.coalesce(F.col("em_last_value_t"), F.lit(0.0))), 3).alias("CO2 last year (Mt)"),
        round_half_away(to_mt("em_2025_t"), 3).alias("CO2 2025 (Mt)"),
        round_half_away(to_mt("em_2024_t"), 3).alias("CO2 2024 (Mt)"),
        round_half_away(to_mt("em_base_2021_23_t"), 3).alias("CO2 baseline 2021-23 (Mt)"),
        round_half_away("change_vs_2021_23_pct", 1).alias("CO2 change vs 2021-23 (%)"),
        F.col("n_years_with_emissions").cast("int").alias("Years reporting"),
        F.col("coord_source").alias("Coordinate source"),
        F.col("lat").alias("latitude"),
        F.col("lon").alias("longitude"),
    )


# Check SQL starts from finished views: ``extract`` (with the panel key as ``rc`` and ``iid``), ``panel`` (cleaned)
# and ``site_classes`` (sector, status, revoked_year, rank_2025, rank_tier), each checked on cases of its own.
SITES_CTES = """
sites AS (SELECT e.*, c.* EXCLUDE (installation_id) FROM extract e JOIN site_classes c USING (installation_id)),
ranked AS (SELECT * FROM sites)
"""


def _with_sites(body: str) -> str:
    return "WITH " + SITES_CTES.strip() + "\n" + body
