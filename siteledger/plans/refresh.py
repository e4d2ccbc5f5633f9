"""Keeps the extract up to date as panel files arrive, without folding earlier files again.

The history of every site is kept as a table of maxima, sums and counts, those that the extract publishes. A new file is folded on its own and
merged into that table, whose size follows the number of sites, not of panel rows. Each merge publishes a new
version, and its marker records which files it holds. So a file that arrives again is recognised, and a
refresh that stopped midway starts over from the last finished version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.config import DEFAULT, Settings
from siteledger.operators import extract
from siteledger.sources import sinks


def content_key(panel: DataFrame) -> str:
    """A key of a file's rows that does not depend on their order; equal for equal files."""
    row = F.struct(*sorted(panel.columns))
    parts = [F.count(F.lit(1)), *[F.sum(F.xxhash64(row, F.lit(seed)).cast("decimal(38,0)")) for seed in (1, 2)]]
    return "_".join(map(str, panel.agg(*parts).first()))


class ExtractRefresh:
    """The published extract in ``folder``, and the state from which it is brought up to date.

    One refresh may run at a time: a version is published once, so the second of two would fail.
    """

    def __init__(self, spark: SparkSession, registry: DataFrame, folder: str, settings: Settings = DEFAULT):
        self.spark, self.registry, self.settings = spark, registry, settings
        self.pub = sinks.Publisher(spark, folder)

    def refresh(self, panel: DataFrame) -> DataFrame:
        """Merges one panel file and publishes the extract; returns it as published.

        A file that was merged before changes nothing. Files may come in any order. The extract is checked
        before it is published (see :func:`siteledger.operators.extract.gate_extract`); after a failed
        check the earlier one stays in place.
        """
        versions = self.pub.names("state-")
        merged = self.pub.info(versions[-1])["files"] if versions else []
        key = content_key(panel)
        if key not in merged:
            rows = extract.measured_rows(extract.clean_panel(panel, self.settings), self.settings, yearly=False)
            state = extract.history_state(rows, self.settings, yearly=False)
            if versions:
                state = extract.merge_states(self.spark.read.parquet(self.pub.path(versions[-1])), state)
            versions.append(f"state-{len(versions):06d}")
            self.pub.publish(versions[-1], lambda p: sinks.write_parquet(state, p), files=[*merged, key])
        return self._publish(versions[-1])

    def _publish(self, version: str) -> DataFrame:
        built = extract.extract_of(self.registry, self.spark.read.parquet(self.pub.path(version)), self.settings)

        def write(path: str) -> None:
            sinks.write_parquet(extract.published_columns(built), path, [F.col("installation_id").asc()])
            extract.gate_extract(self.spark.read.parquet(path))

        return self.spark.read.parquet(self.pub.publish(version.replace("state-", "extract-"), write))

    def current(self) -> DataFrame:
        """The extract published last."""
        return self.spark.read.parquet(self.pub.path(self.pub.names("extract-")[-1]))
