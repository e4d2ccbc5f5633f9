"""The data of the one-page report of every saved selection, as lines of one table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteledger.operators.explore import KPI_COLUMNS


def _lines(table: DataFrame, section: str | Column, item: str | None, metrics: tuple[str, ...]) -> DataFrame:
    """One line per row and metric; NULL figures keep their line."""
    figures = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]))
    name = F.lit(section) if isinstance(section, str) else section
    key = F.col(item).cast("string") if item else F.lit(None).cast("string")
    return table.select("selection_id", name.alias("section"), key.alias("item"), figures.alias("f")).select("selection_id", "section", "item", "f.*")


def report_lines(selections: DataFrame, kpis: DataFrame, breakdown: DataFrame, series: DataFrame, allocation: DataFrame, phaseout: DataFrame, largest: DataFrame) -> DataFrame:
    """``(selection_id, section, item, metric, value)``: filters, figures, breakdowns, series, allocation, phase-out, largest sites."""
    chips = selections.where(F.col("field").isNotNull()).select(
        "selection_id", F.lit("filter").alias("section"), F.col("value").alias("item"), F.col("field").alias("metric"), F.lit(None).cast("double").alias("value")
    )
    return reduce(DataFrame.union, [
        chips,
        _lines(kpis, "figures", None, KPI_COLUMNS),
        _lines(breakdown, F.col("dimension"), "group_value", ("n", "mt_2025", "share_pct")),
        _lines(series, "year", "year", ("tonnes",)),
        _lines(allocation, "allocation", "year", ("emitted_t", "allocated_t")),
        _lines(phaseout, "phaseout", "year", ("total_mt",)),
        _lines(largest, "largest", "installation_id", ("mt_2025",)),
    ])


def write_reports(lines: DataFrame, selections: DataFrame, path: str) -> None:
    """One report document per selection: a folder ``selection_id=<id>`` of JSON lines with the selection's label.

    NULL figures are written. Rows are dealt out by selection and section, so that one selection with very
    many operators is written by several tasks.
    """
    labels = selections.groupBy("selection_id").agg(F.min("label").alias("label"))
    rows = lines.join(labels, "selection_id").repartition("selection_id", "section").sortWithinPartitions("selection_id", "section", "item", "metric")
    rows.write.mode("errorifexists").partitionBy("selection_id").option("ignoreNullFields", False).json(path)
