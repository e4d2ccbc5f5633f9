"""Structured Streaming jobs over panel rows that arrive as appended files, in any order or batching.

Both jobs are stateful streaming aggregations in update mode. Every micro-batch's changed rows go to a
changelog sink: one fresh attempt folder per batch, written with Spark's commit protocol. A batch that
is replayed after a restart finds its completed attempt and is skipped, and readers only take attempts
with a ``_SUCCESS`` marker, so a stop at any point neither loses nor counts a row twice. The current
result is the latest changelog row per key.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from siteledger.config import DEFAULT, Settings
from siteledger.operators.extract import SITE_KEY, clean_panel
from siteledger.sources.tables import PANEL_SCHEMA

PROFILE_COLUMNS = (
    "registry_code",
    "installation_identifier",
    "em_2024_t",
    "em_2025_t",
    "em_last_year",
    "n_years_with_emissions",
    "em_base_2021_23_t",
    "em_last_value_t",
)
TOTALS_COLUMNS = ("period_year", "n_rows", "n_emitting", "tonnes", "n_not_reported", "n_excluded")


def read_panel_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Panel rows as a stream of appended Parquet files in ``folder`` matching ``pattern``."""
    r = spark.readStream.schema(PANEL_SCHEMA).option("basePath", folder)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(f"{folder.rstrip('/')}/{pattern}")


def site_profile_aggregation(panel_stream: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Running per-site history profile; the state holds one small buffer per site.

    The last positive value is the maximum of (year, value) over positive rows: the latest year, and
    the largest value within it.
    """
    c = clean_panel(panel_stream, settings)
    em, yr = F.col("em"), F.col("yr")
    b0, b1 = settings.baseline_years
    in_base = yr.between(b0, b1) & (em > 0)
    g = c.groupBy(*SITE_KEY).agg(
        F.max(F.when(yr == settings.previous_year, em)).alias("_e24"),
        F.max(F.when(yr == settings.report_year, em)).alias("_e25"),
        F.max(F.when(em > 0, yr)).alias("_last_year"),
        F.count_if(em > 0).alias("_n_pos"),
        F.sum(F.when(in_base, em)).alias("_base_sum"),
        F.count_if(in_base).alias("_base_n"),
        F.max(F.when(em > 0, F.struct(yr.alias("y"), em.alias("v")))).alias("_last"),
    )
    return g.select(
        *SITE_KEY,
        F.col("_e24").cast("double").alias("em_2024_t"),
        F.col("_e25").cast("double").alias("em_2025_t"),
        F.col("_last_year").cast("int").alias("em_last_year"),
        F.col("_n_pos").cast("int").alias("n_years_with_emissions"),
        F.when(F.col("_base_n") > 0, F.col("_base_sum").cast("double") / F.col("_base_n")).alias("em_base_2021_23_t"),
        F.col("_last.v").cast("double").alias("em_last_value_t"),
    )


def yearly_totals_aggregation(panel_stream: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Running per-year totals of the panel, repeats and panel-only sites counted."""
    c = clean_panel(panel_stream, settings)
    return c.groupBy(F.col("yr").alias("period_year")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("em") > 0).alias("n_emitting"),
        F.sum("em").alias("tonnes"),
        F.count_if(F.col("em_raw") == settings.sentinel).alias("n_not_reported"),
        F.count_if(F.col("ex")).alias("n_excluded"),
    )


@dataclass
class ChangelogSink:
    """``foreachBatch`` sink that appends each micro-batch's updated rows exactly once.

    Layout: ``<path>/batch_id=<n>/attempt=<uuid>/``. An attempt is complete when its ``_SUCCESS``
    marker exists; nothing is ever deleted or overwritten.
    """

    path: str

    def _fs(self, spark: SparkSession):
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return jvm, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def completed(self, spark: SparkSession) -> dict[int, str]:
        """Batch id to the folder of one complete attempt."""
        jvm, fs = self._fs(spark)
        pattern = jvm.org.apache.hadoop.fs.Path(f"{self.path.rstrip('/')}/batch_id=*/attempt=*/_SUCCESS")
        found = fs.globStatus(pattern) or []
        out: dict[int, str] = {}
        for st in found:
            attempt = st.getPath().getParent()
            batch = int(attempt.getParent().getName().split("=", 1)[1])
            out.setdefault(batch, attempt.toString())
        return out

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id in self.completed(spark):
            return
        target = f"{self.path.rstrip('/')}/batch_id={batch_id}/attempt={uuid.uuid4().hex}"
        batch.withColumn("_batch_id", F.lit(batch_id).cast("long")).write.mode("errorifexists").parquet(target)

    def latest(self, spark: SparkSession, key: tuple[str, ...], columns: tuple[str, ...], schema: str) -> DataFrame:
        """The current result: for each key, its row from the latest batch that changed it."""
        paths = sorted(self.completed(spark).values())
        if not paths:
            return spark.createDataFrame([], schema)
        rows = spark.read.parquet(*paths)
        value = F.struct(*[F.col(c) for c in columns if c not in key])
        g = rows.groupBy(*key).agg(F.max_by(value, F.col("_batch_id")).alias("_v"))
        return g.select(*key, "_v.*").select(*columns)


PROFILE_SCHEMA = (
    "registry_code string, installation_identifier bigint, em_2024_t double, em_2025_t double, "
    "em_last_year int, n_years_with_emissions int, em_base_2021_23_t double, em_last_value_t double"
)
TOTALS_SCHEMA = (
    "period_year int, n_rows bigint, n_emitting bigint, tonnes bigint, n_not_reported bigint, n_excluded bigint"
)


def start_changelog_query(aggregated: DataFrame, state_dir: str, out_dir: str, name: str, available_now: bool = True) -> StreamingQuery:
    """Run a streaming aggregation into a changelog sink; progress is kept in ``state_dir``."""
    w = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", state_dir)
        .foreachBatch(ChangelogSink(out_dir))
        .queryName(name)
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def run_site_profiles(spark: SparkSession, folder: str, state_dir: str, out_dir: str, pattern: str = "*.parquet",
                      files_per_batch: int | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Process every panel file available now, then return the current per-site profiles."""
    q = start_changelog_query(
        site_profile_aggregation(read_panel_stream(spark, folder, pattern, files_per_batch), settings),
        state_dir, out_dir, f"site_profiles_{uuid.uuid4().hex[:8]}",
    )
    q.awaitTermination()
    return ChangelogSink(out_dir).latest(spark, SITE_KEY, PROFILE_COLUMNS, PROFILE_SCHEMA)


def run_yearly_totals(spark: SparkSession, folder: str, state_dir: str, out_dir: str, pattern: str = "*.parquet",
                      files_per_batch: int | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Process every panel file available now, then return the current per-year totals."""
    q = start_changelog_query(
        yearly_totals_aggregation(read_panel_stream(spark, folder, pattern, files_per_batch), settings),
        state_dir, out_dir, f"yearly_totals_{uuid.uuid4().hex[:8]}",
    )
    q.awaitTermination()
    return ChangelogSink(out_dir).latest(spark, ("period_year",), TOTALS_COLUMNS, TOTALS_SCHEMA)
