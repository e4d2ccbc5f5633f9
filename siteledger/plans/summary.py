"""The nested summary and context documents, assembled from bounded report sections.

Each section is an aggregate DataFrame; it becomes one struct (one-row sections) or one ordered array
of structs (small multi-row sections) through a scalar subquery, and the document is a single row of
those columns. No section is joined to another, and only the finished row is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.config import DEFAULT, Settings
from siteledger.operators import allocation, concentration, context, reports
from siteledger.plans.model import SiteModel


def one(df: DataFrame) -> Column:
    """A one-row DataFrame as a struct column."""
    return df.select(F.struct(*df.columns).alias("s")).scalar()


def rows(df: DataFrame, *keys: Column) -> Column:
    """A small DataFrame as an array of structs, ordered by ``keys`` (ascending; negate for descending)."""
    ordered = df.select(F.struct(*[k.alias(f"k{i}") for i, k in enumerate(keys)]).alias("o"), F.struct(*df.columns).alias("r"))
    # A global collect_list over no rows is an empty array, so an empty section stays [].
    return ordered.agg(F.transform(F.sort_array(F.collect_list(F.struct("o", "r"))), lambda x: x["r"])).scalar()


def _desc_nulls_last(c: str) -> list[Column]:
    return [F.col(c).isNull(), -F.col(c)]


def summary_document(spark: SparkSession, m: SiteModel, settings: Settings = DEFAULT) -> DataFrame:
    """Totals, concentration, curve, top sites, sectors, countries, series, closures, cohort, status,
    change, allocation, trend and the heavy-industry group, as one row."""
    tot = reports.totals(m.extract)
    sections = {
        "source": F.struct(
            tot.select("extract_as_of").scalar().alias("extract_as_of"),
            F.lit(f"2005-{settings.report_year}").alias("emissions_years"),
        ),
        "totals": one(tot.drop("extract_as_of")),
        "concentration": rows(concentration.concentration(m.extract, settings), F.col("top_n")),
        "lorenz": rows(concentration.lorenz_curve(m.extract, settings), F.col("rank")),
        "top20": rows(concentration.top_sites(m.sites, settings), F.col("rank")),
        "sectors": rows(reports.sector_breakdown(m.sites), *_desc_nulls_last("mt_2025"), F.col("sector")),
        "countries": rows(reports.top_countries(m.extract, settings), F.col("position")),
        "series": rows(reports.yearly_series(m.scoped_panel, settings), F.col("year")),
        "revoked_by_year": rows(reports.closures_by_year(m.sites, settings), F.col("year")),
        "last_year_hist": rows(reports.last_year_histogram(m.extract, settings), F.col("year")),
        "spike_2020": one(reports.exit_cohort(m.extract, m.clean, settings)),
        "status": rows(reports.status_counts(m.sites), -F.col("n"), F.col("status")),
        "change_vs_baseline": F.struct(
            one(reports.change_summary(m.extract, settings)).alias("overall"),
            rows(reports.change_by_sector(m.sites), *_desc_nulls_last("delta_mt"), F.col("sector")).alias("by_sector"),
        ),
        "allocation_2025": F.struct(
            one(allocation.allocation_summary(m.sites_alloc)).alias("overall"),
            rows(allocation.allocation_by_sector(m.sites_alloc), *_desc_nulls_last("em_mt"), F.col("sector")).alias("by_sector"),
        ),
        "trend": one(reports.long_run_trend(m.extract, m.scoped_panel, settings)),
        "hard_to_abate_core": F.struct(
            F.array(*[F.lit(s) for s in settings.heavy_sectors]).alias("sectors"),
            one(reports.sector_group_summary(m.sites, settings)).alias("figures"),
        ),
    }
    return spark.range(1).select(*[c.alias(k) for k, c in sections.items()])


def context_document(spark: SparkSession, m: SiteModel) -> DataFrame:
    """Sources, region coverage, regions keyed by code, national inventory and phase-out factors."""
    ctx = m.region_context
    cubes = m.tables.cubes.select("source_key", "title", "downloaded")
    regions = ctx.agg(
        F.map_from_entries(
            F.sort_array(F.collect_list(F.struct("nuts2", F.struct("name", "country", "gdp_meur_2023", "pop_2024"))))
        )
    ).scalar()
    inventory = m.inventory.agg(F.map_from_entries(F.sort_array(F.collect_list(F.struct("country", "ghg_mt_2023"))))).scalar()
    factors = m.tables.phaseout.agg(F.sort_array(F.collect_list(F.struct("year", "factor")))).scalar()
    return spark.range(1).select(
        rows(cubes, F.col("source_key")).alias("sources"),
        one(context.region_coverage(m.assignment, ctx)).alias("region_coverage"),
        regions.alias("regions"),
        inventory.alias("national_inventory"),
        factors.alias("phaseout_factors"),
    )
