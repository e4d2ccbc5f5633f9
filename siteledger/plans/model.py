"""Lazily built DataFrames shared by the jobs of one set of inputs.

Nothing here runs a Spark job when created: each property only declares a plan. Jobs that share a
subplan (the panel fold, the extract) get identical plans, which Spark reuses within one query through
exchange reuse. Pipelines that want to share them across queries persist them explicitly.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.config import DEFAULT, Settings
from siteledger.operators import classify, context, explore, exports, extract, spatial
from siteledger.operators.extract import SITE_KEY
from siteledger.session import ensure_checkpoint_dir
from siteledger.sources.tables import InputTables


class SiteModel:
    """The derived tables of one registry, panel and context inputs."""

    def __init__(
        self,
        tables: InputTables,
        settings: Settings = DEFAULT,
        extract: DataFrame | None = None,
        assignment: DataFrame | None = None,
        materialize: bool = False,
    ):
        """``extract`` and ``assignment`` replace the derived tables, e.g. with published ones read back.

        With ``materialize`` the extract and the assignment are written once to the session's shared
        checkpoint folder (``checkpoint()``), so a job that reads them several times (gates, ranking
        cut points, scalar subqueries) folds the panel once, and a lost executor does not refold it.
        """
        self.tables = tables
        self.settings = settings
        self.materialize = materialize
        if extract is not None:
            self.__dict__["extract"] = extract
        if assignment is not None:
            self.__dict__["assignment"] = assignment

    @classmethod
    def from_dir(cls, spark: SparkSession, base: str, settings: Settings = DEFAULT, materialize: bool = False) -> "SiteModel":
        return cls(InputTables.from_dir(spark, base), settings, materialize=materialize)

    @property
    def spark(self) -> SparkSession:
        return self.tables.spark

    def _kept(self, df: DataFrame) -> DataFrame:
        if not self.materialize:
            return df
        ensure_checkpoint_dir(self.spark)
        return df.checkpoint(eager=True)

    @cached_property
    def clean(self) -> DataFrame:
        """Panel rows with the sentinel cleaned to NULL."""
        return extract.clean_panel(self.tables.panel, self.settings)

    @cached_property
    def years(self) -> DataFrame:
        """One row per panel site and year (panel-only sites included)."""
        return extract.site_years(self.clean)

    @cached_property
    def extract(self) -> DataFrame:
        """The unpublished extract with its internal key columns."""
        return self._kept(extract.build_extract(self.tables.registry, self.tables.panel, self.settings))

    @cached_property
    def eligible(self) -> DataFrame:
        """Stationary geolocated registry rows: exactly the extract's rows, without the panel fold."""
        return extract.eligible_sites(self.tables.registry)

    @cached_property
    def assignment(self) -> DataFrame:
        """``(id, nuts2, nuts2_method)`` for every extract site."""
        return self._kept(spatial.assign_regions(self.eligible, self.tables.regions, self.settings))

    @cached_property
    def sites(self) -> DataFrame:
        """Extract plus sector, status and revocation year."""
        return classify.with_classes(self.extract)

    @cached_property
    def ranked(self) -> DataFrame:
        """Classified sites plus the report-year rank (runs the sampling for the cut points)."""
        return classify.with_rank(self.sites, self.settings)

    @cached_property
    def scoped_panel(self) -> DataFrame:
        """Cleaned panel rows of extract sites, repeats kept, with the site's id, sector and country."""
        return self.clean.join(
            self.sites.select(*SITE_KEY, "installation_id", "sector", "country"), list(SITE_KEY), "inner"
        )

    @cached_property
    def scoped_years(self) -> DataFrame:
        """Site-year rows of extract sites, with the site's sector and country."""
        return self.years.join(
            self.sites.select(*SITE_KEY, "installation_id", "sector", "country"), list(SITE_KEY), "inner"
        )

    @cached_property
    def sites_alloc(self) -> DataFrame:
        """Classified sites with ``alloc_t``: the largest positive report-year allocation, else NULL."""
        return self.sites.withColumn("alloc_t", F.col(f"_a{self.settings.report_year}"))

    @cached_property
    def flat_cubes(self) -> DataFrame:
        """Accepted statistics documents flattened to ``(source_key, geo, value)``."""
        return context.flatten_stat_cubes(self.tables.cubes)

    @cached_property
    def inventory(self) -> DataFrame:
        return context.national_inventory(self.flat_cubes)

    @cached_property
    def region_context(self) -> DataFrame:
        return context.region_context(self.assignment, self.tables.regions, self.flat_cubes)

    @cached_property
    def site_attrs(self) -> DataFrame:
        """Per-site attributes that map selections test."""
        return explore.selection_site_attributes(self.ranked, self.assignment)

    @cached_property
    def selected(self) -> DataFrame:
        """``(selection_id, installation_id)`` of every saved selection."""
        return explore.select_sites(self.site_attrs, self.tables.selections, self.settings)

    @cached_property
    def selection_years(self) -> DataFrame:
        """Emissions, allocation and exclusions per saved selection and panel year."""
        return explore.selection_years(self.selected, self.extract, self.clean, self.settings)

    @cached_property
    def kpis(self) -> DataFrame:
        return explore.selection_kpis(self.selected, self.sites_alloc, self.tables.selections)

    @cached_property
    def site_table(self) -> DataFrame:
        """The 45-column per-site table."""
        return exports.site_table(self.ranked, self.assignment, self.settings)
