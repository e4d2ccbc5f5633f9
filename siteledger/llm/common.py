"""Helpers the corpus operators share: word rule, text passes over Arrow batches, samples, staging."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from siteledger.session import run_folder

# A word is a run of anything but space, tab, line feed, vertical tab, form feed and carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    """Number of words in a text as a long; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z only; every other character stays."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def is_held_out(doc_id: Column) -> Column:
    """True for the quarter of the documents that no model may learn from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def unit_hash(*keys: Column) -> Column:
    """A repeatable pseudo-random number in [0, 1) drawn from the keys."""
    return F.pmod(F.xxhash64(*keys), F.lit(1 << 40)) / F.lit(float(1 << 40))


def class_sample(df: DataFrame, label: str, per_class: int, seed: int = 7) -> DataFrame:
    """About ``per_class`` rows of each value of ``label`` (all rows of a rarer class), the same on every run.

    Rows with a NULL label are never taken. The class counts come to the driver: a classifier's classes
    are part of the model, which is held there anyway.
    """
    counts = df.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    if not counts:
        return df.limit(0)
    share = F.create_map(*[F.lit(x) for r in counts for x in (r[0], min(1.0, per_class / r[1]))])
    return df.where(F.col(label).isNotNull() & (unit_hash(F.col("doc_id"), F.lit(seed)) < share[F.col(label)]))


def arrow_types(schema: str) -> dict[str, pa.DataType]:
    """Arrow types of the columns of a DDL schema, by name."""
    return {f.name: to_arrow_type(f.dataType) for f in StructType.fromDDL(schema)}


def map_texts(docs: DataFrame, rows: Callable[[list[str | None]], Iterator[tuple]], schema: str, *, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One output row per document: its key, then the values that ``rows`` yields for its whole text.

    ``rows`` gets the texts of a slice of an Arrow batch and yields one tuple per text, in order.
    Slices are small, so that a task's Python memory follows its longest texts, not its row count.
    """
    types = arrow_types(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                columns = list(zip(*rows(part.column(1).to_pylist())))
                if columns:
                    yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, columns, types.values())], [key, *types])

    key_type = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"{key} {key_type}, {schema}")


def staged(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once to the shared checkpoint folder and reads it back.

    Later steps then read only the columns they need, Spark knows the table's size when it picks a join,
    and a lost executor costs a re-read instead of a recomputation.
    """
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
