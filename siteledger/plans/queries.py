"""Named jobs over a folder of inputs: each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` holds one ``<table>.parquet`` per input (see ``InputTables.from_dir``). Each job builds
its own lazy plan; gates that must fail before anything is published run as small aggregate jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.operators import (
    allocation,
    classify,
    context,
    explore,
    exports,
    hotspots,
    search,
    selection_reports,
    spatial,
    yearly,
)
from siteledger.plans import summary
from siteledger.plans.model import SiteModel
from siteledger.session import ensure_checkpoint_dir, run_folder
from siteledger.sources.tables import InputTables
from siteledger.streaming import panel_streams


def _model(spark: SparkSession, base_dir: str) -> SiteModel:
    """The shared tables of one input folder, for jobs that read the extract several times (gates,
    ranking cut points, subqueries): the extract and assignment are materialized once."""
    return SiteModel.from_dir(spark, base_dir, materialize=True)


def _single(spark: SparkSession, base_dir: str) -> SiteModel:
    """The shared tables for jobs that read the extract once: one plan, nothing materialized, so
    Catalyst can also drop the panel fold when a job needs no measure from it."""
    return SiteModel.from_dir(spark, base_dir, materialize=False)


def _with_columns(spark: SparkSession, base_dir: str, *columns: str) -> SiteModel:
    """As :func:`_model`, with only these columns of the extract, so that the panel is folded for no others."""
    m = _single(spark, base_dir)
    ensure_checkpoint_dir(spark)
    return SiteModel(m.tables, m.settings, extract=m.extract.select(*columns).checkpoint(), materialize=True)


# --- extract and classification ---------------------------------------------------------------


def classify_sites(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sector, status, revocation year and report-year rank of every extract site."""
    return classify.classify_sites(_model(spark, base_dir).ranked)


def rank_emitters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gap-free global rank of every site emitting in the report year, largest first, ties by id."""
    m = _model(spark, base_dir)
    return classify.rank_emitters(m.extract, m.settings)


def build_map_layer(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 display-labelled columns of the map layer, one row per extract site."""
    return classify.map_layer(_model(spark, base_dir).ranked)


# --- reports ----------------------------------------------------------------------------------


# --- allocation -------------------------------------------------------------------------------


def allocation_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report-year free allocation: allocated tonnage, sites allocated and sites in surplus."""
    return allocation.allocation_summary(_model(spark, base_dir).sites_alloc)


def allocation_by_sector(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sector, report-year free allocation against report-year emissions."""
    return allocation.allocation_by_sector(_single(spark, base_dir).sites_alloc)


def allocation_vs_emissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per year of the allocation window: emitted against allocated tonnes, coverage and balance."""
    return allocation.allocation_vs_emissions(_single(spark, base_dir).scoped_panel)


def allocation_vs_emissions_by_sector(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sector and year of the allocation window: emitted against allocated tonnes."""
    return allocation.allocation_vs_emissions(_single(spark, base_dir).scoped_panel, ("sector",))


def project_phaseout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Free allocation projected over the phase-out years, covered sectors scaled by each year's factor."""
    m = _single(spark, base_dir)
    return allocation.project_phaseout(m.sites_alloc, m.tables.phaseout)


def phaseout_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """The phase-out projection per registry country."""
    m = _single(spark, base_dir)
    return allocation.project_phaseout(m.sites_alloc, m.tables.phaseout, ("country",))


# --- regions ----------------------------------------------------------------------------------


def region_overlap_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sites that lie inside more than one region, with the region codes."""
    m = _model(spark, base_dir)
    return spatial.region_overlaps(m.eligible, m.tables.regions, m.settings)


def offshore_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sites inside no region but near one: candidate count, nearest region and its distance."""
    m = _model(spark, base_dir)
    return spatial.offshore_candidates(m.eligible, m.tables.regions, m.settings)


def sites_in_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sites inside each area drawn on the map."""
    m = _model(spark, base_dir)
    return spatial.sites_in_areas(m.eligible, m.tables.areas, m.settings)


# --- statistics and context -------------------------------------------------------------------


def flatten_stat_cubes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted statistics documents flattened to (source, geo, value) rows."""
    return _model(spark, base_dir).flat_cubes


def rejected_stat_cubes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics documents that are not one-dimensional in geo, with the reason."""
    return context.rejected_cubes(_model(spark, base_dir).tables.cubes)


def national_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """National greenhouse gas inventory per registry country code."""
    return _model(spark, base_dir).inventory


def region_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coverage of the region assignment and the used regions lacking GDP or population."""
    m = _model(spark, base_dir)
    return context.region_coverage(m.assignment, m.region_context)


def regional_intensity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per region holding sites: report-year tonnes per inhabitant and per million euro of GDP."""
    m = _model(spark, base_dir)
    return context.regional_intensity(m.extract, m.assignment, m.region_context)


def national_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per registry country: report-year site tonnage as a share of the national inventory."""
    m = _single(spark, base_dir)
    return context.national_share(m.extract, m.inventory)


def country_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answer figures for every registry country, with its share of the national inventory."""
    m = _model(spark, base_dir)
    cards = explore.group_cards(m.sites_alloc, "country")
    share = context.national_share(m.extract, m.inventory).select(
        "country", "inventory_mt", F.col("share_pct").alias("national_share_pct")
    )
    return cards.join(share, "country", "left")


def region_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answer figures for every region holding sites, with its intensities."""
    m = _model(spark, base_dir)
    a = m.assignment.select(F.col("id").alias("installation_id"), "nuts2")
    cards = explore.group_cards(m.sites_alloc.join(a, "installation_id", "inner"), "nuts2")
    intensity = context.regional_intensity(m.extract, m.assignment, m.region_context).select(
        "nuts2", "t_per_inhabitant", "t_per_meur_gdp"
    )
    return cards.join(intensity, "nuts2", "left")


# --- selections and explorer ------------------------------------------------------------------


def select_sites(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every saved map selection resolved to the sites it selects."""
    return _model(spark, base_dir).selected


def selection_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answer figures per saved selection: sites, tonnage, share, change, allocation, coverage, closures."""
    return _model(spark, base_dir).kpis


def breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per selection: count, tonnage and share by sector, country, operator and region."""
    m = _model(spark, base_dir)
    return explore.breakdown(m.selected, m.site_attrs)


def compare_selections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both sides of every listed comparison, figure by figure, with the difference."""
    m = _model(spark, base_dir)
    return explore.compare_selections(m.kpis, m.tables.comparisons)


def compare_breakdowns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paired breakdown bars of both sides of every listed comparison."""
    m = _model(spark, base_dir)
    return explore.compare_breakdowns(explore.breakdown(m.selected, m.site_attrs), m.tables.comparisons)


def viewport(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per selection: the box to frame, sites drawn at continental zoom, and all sites counted."""
    m = _model(spark, base_dir)
    return explore.viewport(m.selected, m.extract, m.tables.selections, m.settings)


def selection_yearly_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per selection and trajectory year: reported tonnes, emitting and excluded rows of its sites."""
    m = _model(spark, base_dir)
    return explore.selection_yearly_series(m.selection_years, m.settings)


def selection_top_sites(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per selection: its 20 largest report-year emitters."""
    m = _model(spark, base_dir)
    return explore.selection_top_sites(m.selected, m.sites, m.settings)


def selection_allocation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per selection and year: emitted against freely allocated tonnes of its sites, coverage and balance."""
    m = _model(spark, base_dir)
    return explore.selection_allocation(m.selection_years, m.settings)


def selection_phaseout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per selection, its free allocation under the phase-out of covered sectors."""
    m = _model(spark, base_dir)
    return explore.selection_phaseout(m.selected, m.sites_alloc, m.tables.selections, m.tables.phaseout, m.settings)


def area_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answer figures for every area drawn on the map."""
    m = _model(spark, base_dir)
    return explore.area_cards(spatial.sites_in_areas(m.eligible, m.tables.areas, m.settings), m.sites_alloc, m.tables.areas)


def compare_yearly_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paired yearly tonnes of both sides of every comparison."""
    m = _model(spark, base_dir)
    return explore.compare_yearly_series(explore.selection_yearly_series(m.selection_years, m.settings), m.tables.comparisons)


def compare_context(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tonnes per inhabitant and per GDP, and national share, of comparison sides that are one region or country."""
    m = _model(spark, base_dir)
    intensity = context.regional_intensity(m.extract, m.assignment, m.region_context)
    return explore.compare_context(m.tables.selections, m.tables.comparisons, intensity, context.national_share(m.extract, m.inventory))


def build_selection_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lines of every selection's one-page report, also written as one document per selection."""
    m = _model(spark, base_dir)
    m.__dict__["selected"] = m.selected.checkpoint()  # read by every section
    m.__dict__["selection_years"] = m.selection_years.checkpoint()  # one pass over the panel for series and allocation
    lines = selection_reports.report_lines(
        m.tables.selections,
        m.kpis,
        explore.breakdown(m.selected, m.site_attrs),
        explore.selection_yearly_series(m.selection_years, m.settings),
        explore.selection_allocation(m.selection_years, m.settings),
        explore.selection_phaseout(m.selected, m.sites_alloc, m.tables.selections, m.tables.phaseout, m.settings),
        explore.selection_top_sites(m.selected, m.sites, m.settings),
    ).checkpoint()
    selection_reports.write_reports(lines, m.tables.selections, run_folder(spark, "selection-reports"))
    return lines


def search_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Search-box terms matched to countries, regions, operators and plants, with their sites and tonnage."""
    m = _with_columns(spark, base_dir, "installation_id", "installation_name", "country", "account_holder", "em_2025_t")
    ents = search.entities(m.extract, m.assignment, m.tables.regions)
    return search.search_entities(ents, m.tables.terms, m.settings)


def operator_portfolio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per operator of record: plants, countries, tonnage and largest plant."""
    return explore.operator_portfolio(_single(spark, base_dir).extract)


def site_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-site card: changes, allocation coverage and balance, and ranks overall, in country and in sector."""
    m = _model(spark, base_dir)
    return explore.site_cards(m.sites_alloc, m.settings)


# --- exports ----------------------------------------------------------------------------------


def marker_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per drawn site: tonnage, marker radius, clamped change and revocation-year class."""
    return exports.marker_metrics(_model(spark, base_dir).site_table)


# --- neighbourhoods ---------------------------------------------------------------------------


# --- streams ----------------------------------------------------------------------------------


def stream_site_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-site profiles kept current while the panel file is read as a stream."""
    run = run_folder(spark, "site-profiles")
    return panel_streams.run_site_profiles(
        spark, base_dir, f"{run}/state", f"{run}/changelog", pattern="installation_years*.parquet"
    )


def stream_yearly_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-year panel totals kept current while the panel file is read as a stream."""
    run = run_folder(spark, "yearly-totals")
    return panel_streams.run_yearly_totals(
        spark, base_dir, f"{run}/state", f"{run}/changelog", pattern="installation_years*.parquet"
    )


# --- pipeline, documents and planned views ----------------------------------------------------


def build_summary_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The summary document as one row of nested sections."""
    return summary.summary_document(spark, _model(spark, base_dir))


def build_context_document(spark: SparkSession, base_dir: str) -> DataFrame:
    """The region context document as one row."""
    return summary.context_document(spark, _model(spark, base_dir))


def hotspot_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sites aggregated into hexagons of about 20 km, to read clusters as systems."""
    return hotspots.hex_cells(_single(spark, base_dir).sites)


def yearly_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status, rank, baseline and change of every site recomputed for every reporting year."""
    m = _single(spark, base_dir)
    return yearly.yearly_status(m.clean, m.sites, m.settings)
