"""Readers for the raw inputs.

Every reader selects its columns by name, so that Parquet column pruning and predicate pushdown reach
the scan, and fails naming every missing required column instead of failing on the first one.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REGISTRY_COLUMNS = (
    "installation_id",
    "registry_code",
    "installation_identifier",
    "installation_name",
    "activity_type_code",
    "activity_type",
    "permit_identifier",
    "permit_revocation_date",
    "city",
    "postal_code",
    "year_of_first_emissions",
    "year_of_last_emissions",
    "account_holder_name",
    "holder_lei",
    "nace_actividad",
    "lat_ets_verified",
    "lon_ets_verified",
    "coord_source",
    "universo_estacionarias",
    "as_of",
    "fuente_base",
)

PANEL_SCHEMA = T.StructType(
    [
        T.StructField("registry_code", T.StringType()),
        T.StructField("installation_identifier", T.LongType()),
        T.StructField("period_year", T.IntegerType()),
        T.StructField("verified_emissions", T.LongType()),
        T.StructField("allocation", T.LongType()),
        T.StructField("excluded", T.BooleanType()),
    ]
)
PANEL_COLUMNS = tuple(f.name for f in PANEL_SCHEMA.fields)

REGION_COLUMNS = ("nuts_id", "levl_code", "cntr_code", "name_latn", "geometry")
CUBE_COLUMNS = ("source_key", "title", "downloaded", "document")
PHASEOUT_COLUMNS = ("year", "factor")
SELECTION_COLUMNS = ("selection_id", "label", "field", "value")
COMPARISON_COLUMNS = ("comparison_id", "label", "a_selection_id", "b_selection_id")
AREA_COLUMNS = ("area_id", "label", "geometry")
TERM_COLUMNS = ("term_id", "term")

ASSIGNMENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("nuts2", T.StringType()),
        T.StructField("nuts2_method", T.StringType()),
    ]
)


class MissingColumnsError(ValueError):
    """Raised when an input lacks required columns; the message lists all of them."""


class MissingInputError(FileNotFoundError):
    """Raised when a required input file does not exist."""


def require_columns(df: DataFrame, required: tuple[str, ...], what: str) -> DataFrame:
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns: {', '.join(missing)}")
    return df.select(*required)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system, local or distributed."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def _read_parquet(spark: SparkSession, path: str, required: tuple[str, ...], what: str) -> DataFrame:
    if not path_exists(spark, path):
        raise MissingInputError(f"{what} not found: {path}")
    return require_columns(spark.read.parquet(path), required, what)


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """Registry of installations, one row per installation."""
    return _read_parquet(spark, path, REGISTRY_COLUMNS, "registry")


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    """Yearly panel of reported emissions and free allocation, from Parquet or CSV with header.

    CSV columns are read as text and bound by name before casting, since a CSV schema binds by position.
    """
    if not path_exists(spark, path):
        raise MissingInputError(f"panel not found: {path}")
    if path.lower().endswith(".csv"):
        raw = spark.read.csv(path, header=True, escape='"', inferSchema=False)
        raw = require_columns(raw, PANEL_COLUMNS, "panel")
        return raw.select(
            *[
                F.col(f.name).try_cast(f.dataType).alias(f.name)
                if f.dataType != T.BooleanType()
                else F.lower(F.trim(F.col(f.name))).try_cast("boolean").alias(f.name)
                for f in PANEL_SCHEMA.fields
            ]
        )
    return _read_parquet(spark, path, PANEL_COLUMNS, "panel")


def read_regions(spark: SparkSession, path: str) -> DataFrame:
    return _read_parquet(spark, path, REGION_COLUMNS, "regions")


def read_stat_cubes(spark: SparkSession, path: str) -> DataFrame:
    return _read_parquet(spark, path, CUBE_COLUMNS, "statistics documents")


def read_phaseout_factors(spark: SparkSession, path: str) -> DataFrame:
    return _read_parquet(spark, path, PHASEOUT_COLUMNS, "phase-out factors")


def read_selections(spark: SparkSession, path: str) -> DataFrame:
    return _read_parquet(spark, path, SELECTION_COLUMNS, "map selections")


def read_comparisons(spark: SparkSession, path: str) -> DataFrame:
    return _read_parquet(spark, path, COMPARISON_COLUMNS, "comparisons")


def read_drawn_areas(spark: SparkSession, path: str) -> DataFrame:
    return _read_parquet(spark, path, AREA_COLUMNS, "drawn areas")


def read_search_terms(spark: SparkSession, path: str) -> DataFrame:
    return _read_parquet(spark, path, TERM_COLUMNS, "search terms")


def read_assignment(spark: SparkSession, path: str | None) -> DataFrame:
    """Region assignment CSV; a missing file gives an empty table so that regions come out NULL."""
    if path is None or not path_exists(spark, path):
        return spark.createDataFrame([], ASSIGNMENT_SCHEMA)
    raw = spark.read.csv(path, header=True, escape='"', schema=ASSIGNMENT_SCHEMA)
    return raw.select(
        "id",
        F.when(F.col("nuts2") != "", F.col("nuts2")).alias("nuts2"),
        F.when(F.col("nuts2_method") != "", F.col("nuts2_method")).alias("nuts2_method"),
    )


@dataclass
class InputTables:
    """Paths of the raw inputs, read on first use.

    ``from_dir`` expects one ``<name>.parquet`` per table in a folder.
    """

    spark: SparkSession
    registry_path: str
    panel_path: str
    regions_path: str | None = None
    cubes_path: str | None = None
    phaseout_path: str | None = None
    selections_path: str | None = None
    comparisons_path: str | None = None
    areas_path: str | None = None
    terms_path: str | None = None
    _cache: dict = field(default_factory=dict, repr=False)

    @classmethod
    def from_dir(cls, spark: SparkSession, base: str) -> "InputTables":
        def p(name: str) -> str:
            return os.path.join(base, f"{name}.parquet") if "://" not in base else f"{base.rstrip('/')}/{name}.parquet"

        return cls(
            spark=spark,
            registry_path=p("installations"),
            panel_path=p("installation_years"),
            regions_path=p("nuts_regions"),
            cubes_path=p("stat_cubes"),
            phaseout_path=p("phaseout_factors"),
            selections_path=p("map_selections"),
            comparisons_path=p("comparisons"),
            areas_path=p("drawn_areas"),
            terms_path=p("search_terms"),
        )

    def _get(self, key: str, reader, path: str | None) -> DataFrame:
        if key not in self._cache:
            if path is None:
                raise MissingInputError(f"no path given for {key}")
            self._cache[key] = reader(self.spark, path)
        return self._cache[key]

    @property
    def registry(self) -> DataFrame:
        return self._get("registry", read_registry, self.registry_path)

    @property
    def panel(self) -> DataFrame:
        return self._get("panel", read_panel, self.panel_path)

    @property
    def regions(self) -> DataFrame:
        return self._get("regions", read_regions, self.regions_path)

    @property
    def cubes(self) -> DataFrame:
        return self._get("cubes", read_stat_cubes, self.cubes_path)

    @property
    def phaseout(self) -> DataFrame:
        return self._get("phaseout", read_phaseout_factors, self.phaseout_path)

    @property
    def selections(self) -> DataFrame:
        return self._get("selections", read_selections, self.selections_path)

    @property
    def comparisons(self) -> DataFrame:
        return self._get("comparisons", read_comparisons, self.comparisons_path)

    @property
    def areas(self) -> DataFrame:
        return self._get("areas", read_drawn_areas, self.areas_path)

    @property
    def terms(self) -> DataFrame:
        return self._get("terms", read_search_terms, self.terms_path)
