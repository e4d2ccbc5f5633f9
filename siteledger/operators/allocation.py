"""Free allocation against emissions, and its projected phase-out.

``alloc_t`` of a site is its largest positive report-year allocation (``SiteModel.alloc``); a site
without one has none. Surplus compares raw tonnes, strictly, and needs positive emissions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.config import DEFAULT, Settings
from siteledger.functions.columns import pct, round_half_away, to_mt


def _alloc_mt_sum(c: str = "alloc_t") -> F.Column:
    """Sum of per-site allocations in Mt rounded to tonne precision, then to 1 decimal."""
    return round_half_away(F.sum(round_half_away(to_mt(c), 6)), 1)


def allocation_summary(sites_alloc: DataFrame) -> DataFrame:
    a = sites_alloc.where(F.col("alloc_t").isNotNull())
    return a.agg(
        _alloc_mt_sum().alias("alloc_mt"),
        F.count(F.lit(1)).alias("installations_with_allocation"),
        F.count_if((F.col("em_2025_t") > 0) & (F.col("alloc_t") > F.col("em_2025_t"))).alias(
            "installations_surplus"
        ),
    )


def allocation_by_sector(sites_alloc: DataFrame) -> DataFrame:
    return sites_alloc.groupBy("sector").agg(
        _alloc_mt_sum().alias("alloc_mt"),
        round_half_away(to_mt(F.sum("em_2025_t")), 1).alias("em_mt"),
    )


def allocation_vs_emissions(scoped: DataFrame, by: tuple[str, ...] = (), settings: Settings = DEFAULT) -> DataFrame:
    """Per year of the allocation window (and per ``by``): emitted against allocated tonnes."""
    y0, y1 = settings.allocation_years
    g = (
        scoped.where(F.col("yr").between(y0, y1))
        .groupBy(*by, F.col("yr").alias("year"))
        .agg(F.sum("em").alias("emitted_t"), F.sum(F.when(F.col("alloc") > 0, F.col("alloc"))).alias("allocated_t"))
    )
    return g.select(
        *by,
        F.col("year").cast("int").alias("year"),
        F.col("emitted_t").cast("long"),
        F.col("allocated_t").cast("long"),
        pct("allocated_t", "emitted_t").alias("coverage_pct"),
        (F.col("allocated_t") - F.col("emitted_t")).cast("long").alias("balance_t"),
    )


def project_phaseout(
    sites_alloc: DataFrame, factors: DataFrame, by: tuple[str, ...] = (), settings: Settings = DEFAULT
) -> DataFrame:
    """Allocation per factor year: covered sectors times the year's factor (not compounded), the rest flat.

    The factors table is a schedule of one row per year; it reaches each grouped row as one small
    array from a scalar subquery, so no join with site-level rows is needed.
    """
    covered = F.col("sector").isin(*settings.covered_sectors)
    mt = to_mt("alloc_t")
    sums = sites_alloc.groupBy(*by).agg(
        F.coalesce(F.sum(F.when(covered, mt)), F.lit(0.0)).alias("_c"),
        F.coalesce(F.sum(F.when(~covered, mt)), F.lit(0.0)).alias("_o"),
    )
    f = factors.select(F.col("year").cast("int").alias("year"), F.col("factor").cast("double").alias("factor"))
    schedule = f.agg(F.sort_array(F.collect_list(F.struct("year", "factor")))).scalar()
    x = sums.select(*by, "_c", "_o", F.explode(schedule).alias("f"))
    return x.select(
        *by,
        F.col("f.year").alias("year"),
        *([F.col("f.factor").alias("factor")] if not by else []),
        (F.col("_c") * F.col("f.factor")).alias("covered_mt"),
        F.col("_o").alias("other_mt"),
        (F.col("_c") * F.col("f.factor") + F.col("_o")).alias("total_mt"),
    )
