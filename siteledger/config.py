"""Domain constants and tunable defaults.

Every job takes its thresholds from a :class:`Settings` instance so that the same code can run a
different reporting year or baseline window. The defaults describe the 2025 reporting cycle of the
emissions trading registry: emissions are compared with the 2021-2023 baseline, trajectories start in
2013 and closures are counted from 2005.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Panel value that means "not reported"; it becomes NULL, while 0 stays a real zero.
SENTINEL = -1

# Activity codes of the registry grouped into sectors; any other code, or NULL, is "Other".
SECTOR_CODES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Power & heat", ("1", "20")),
    ("Refineries & coke", ("2", "3", "21", "22")),
    ("Iron, steel & metals", ("4", "5", "23", "24", "25", "26", "27", "28")),
    ("Cement & lime", ("6", "29", "30")),
    ("Chemicals", ("37", "38", "39", "40", "41", "42", "43", "44")),
    ("Pulp & paper", ("9", "35", "36")),
    ("Glass, ceramics & minerals", ("7", "8", "31", "32", "33", "34")),
)
OTHER_SECTOR = "Other"
SECTORS: tuple[str, ...] = tuple(name for name, _ in SECTOR_CODES) + (OTHER_SECTOR,)

# Label the validation profile uses for the first sector.
POWER_LABEL_LONG = "Power & heat (combustion)"

# Site statuses, in the order in which the rules are tried.
STATUSES = ("closed", "reporting", "never", "stopped")

# Display labels of the map layer.
STATUS_LABELS = {
    "closed": "Closed (permit revoked)",
    "reporting": "Reporting in 2025",
    "never": "Never reported",
    "stopped": "Stopped reporting (not revoked)",
}
NO_EMISSIONS_SECTOR_LABEL = "No reported emissions"
RANK_TIER_CUTS = (20, 100, 500)
RANK_TIER_OTHER = "Other emitter 2025"
RANK_TIER_NONE = "No 2025 emissions"

# Group of heavy-industry sectors summarised together.
HEAVY_INDUSTRY_SECTORS = ("Cement & lime", "Iron, steel & metals", "Refineries & coke")

# Sectors whose free allocation is phased out by the border-adjustment factors.
PHASEOUT_COVERED_SECTORS = ("Cement & lime", "Iron, steel & metals")

# Mean Earth radius used for great-circle distances, in km.
EARTH_RADIUS_KM = 6371.0088

# Country codes of the statistics documents that differ from registry codes.
INVENTORY_CODE_ALIASES = {"EL": "GR", "UK": "GB"}

# Statistics documents consumed by the region context.
GDP_SOURCE = "gdp_nuts2"
POP_SOURCE = "pop_nuts2"
INVENTORY_SOURCE = "ghg_national"

ASSIGNED_INSIDE = "inside"
ASSIGNED_NEAREST = "nearest_5km"

# Top-k cut-offs of the concentration report.
CONCENTRATION_KS = (20, 100, 500, 1000, 2000, 4000)


@dataclass(frozen=True)
class Settings:
    """Parameters of the jobs, with the defaults of the 2025 reporting cycle."""

    report_year: int = 2025
    previous_year: int = 2024
    baseline_years: tuple[int, int] = (2021, 2023)
    trajectory_years: tuple[int, int] = (2013, 2025)
    allocation_years: tuple[int, int] = (2021, 2025)
    closure_years: tuple[int, int] = (2005, 2026)
    last_year_hist_years: tuple[int, int] = (2013, 2024)
    cohort_year: int = 2020
    sentinel: int = SENTINEL
    change_threshold_pct: float = 10.0
    top_sites_k: int = 20
    top_countries_k: int = 10
    concentration_ks: tuple[int, ...] = CONCENTRATION_KS
    lorenz_step: int = 50
    lorenz_head: int = 20
    nearest_max_deg: float = 0.05
    grid_cell_deg: float = 0.5
    neighbour_km: float = 25.0
    outlier_max_km: float = 1000.0
    viewport_min_mt: float = 0.1
    covered_sectors: tuple[str, ...] = field(default=PHASEOUT_COVERED_SECTORS)
    heavy_sectors: tuple[str, ...] = field(default=HEAVY_INDUSTRY_SECTORS)
    # Rows per bucket of the distributed ranking; buckets are sorted independently.
    rank_rows_per_bucket: int = 200_000


DEFAULT = Settings()
