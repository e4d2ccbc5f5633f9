"""Status, rank and baseline recomputed for every reporting year (the year selector's data).

For a reporting year Y: the value is the site's largest cleaned emission of Y; the baseline is the mean
of its positive values in years Y-4 to Y-2 (2021-2023 for 2025); the change needs both positive; the
status is closed when the permit was revoked in Y or earlier (or at an unreadable date), reporting when
the Y value is positive, never when no positive value exists up to Y, else stopped; the rank orders the
sites emitting in Y. The panel is folded once, into one row per site that lists its years, and only these
rows are kept; site-years exist from there on to the result. The per-year rank uses the distributed
ranking and carries the rest of the row along, so no year is gathered into one task or joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.config import DEFAULT, Settings
from siteledger.operators.extract import SITE_KEY, baseline_change, site_years
from siteledger.operators.ranking import rank_rows
from siteledger.session import run_folder


def _histories(clean: DataFrame, sites: DataFrame) -> DataFrame:
    """Per site: when its permit was revoked, its first emitting year and its panel years with their measures."""
    listed = site_years(clean).groupBy(*SITE_KEY).agg(
        F.collect_list(F.struct(F.col("yr").cast("int").alias("yr"), "em_max", "pos_sum", "n_pos")).alias("history"),
        F.min(F.when(F.col("em_max") > 0, F.col("yr"))).alias("first_emitting"),
    )
    revoked = F.col("permit_revocation_date").isNotNull().alias("revoked")
    return sites.select(*SITE_KEY, "installation_id", revoked, "revoked_year").join(listed, list(SITE_KEY), "left").drop(*SITE_KEY)


def yearly_status(clean: DataFrame, sites: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """``(year, installation_id, em_t, status, rank, base_t, change_pct)`` for every site and reporting year.

    The years are those of the sites' panel rows. A site without a row in a year has NULL tonnes and still a status.
    """
    spark = sites.sparkSession
    path = run_folder(spark, "site-histories")
    _histories(clean, sites).write.parquet(path)
    kept = spark.read.parquet(path)
    years = kept.select(F.explode("history.yr").alias("yr")).distinct().agg(F.array_sort(F.collect_set("yr"))).scalar()

    year = F.col("year")
    total = lambda rows, of: F.aggregate(rows, F.lit(0).cast("bigint"), lambda s, x: s + F.coalesce(x[of], F.lit(0)))
    t = kept.select("*", F.explode(years).alias("year")).select(
        "*",
        F.get(F.filter("history", lambda x: x["yr"] == year), F.lit(0))["em_max"].cast("double").alias("em_t"),
        F.filter("history", lambda x: x["yr"].between(year - 4, year - 2)).alias("base"),
    )
    revoked = F.col("revoked") & (F.col("revoked_year").isNull() | (F.col("revoked_year") <= year))
    status = (
        F.when(revoked, F.lit("closed"))
        .when(F.col("em_t") > 0, F.lit("reporting"))
        .when(F.col("first_emitting") <= year, F.lit("stopped"))
        .otherwise(F.lit("never"))
    )
    base_n = total(F.col("base"), "n_pos")
    base_t = F.when(base_n > 0, total(F.col("base"), "pos_sum").cast("double") / base_n)
    t = t.select("year", "installation_id", "em_t", status.alias("status"), base_t.alias("base_t"))
    emitting = F.coalesce(F.col("em_t") > 0, F.lit(False))
    ranked = rank_rows(t.where(emitting), [("em_t", True), ("installation_id", False)], ("year",), "rank", settings=settings)
    every = ranked.unionByName(t.where(~emitting).withColumn("rank", F.lit(None).cast("int")))
    return every.select("year", "installation_id", "em_t", "status", "rank", "base_t", baseline_change("em_t", "base_t").alias("change_pct"))
