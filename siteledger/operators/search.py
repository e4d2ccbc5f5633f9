"""Search-box matching of terms against countries, regions, operators and plants.

A term matches an entity when the trimmed, lower-cased term is a substring of the entity's
lower-cased label or key. Substring search cannot be an equi-join as it stands, so entity texts are
indexed by their substrings of three characters (or as many as a shorter term has), and each term joins on
the one of its own that the fewest entities have; the candidates are then verified with ``contains``. Every
match contains all of the term's substrings, so none is lost, and a term that begins like many names meets
only the few that share its rarest part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteledger.config import DEFAULT, Settings
from siteledger.functions.columns import to_mt
from siteledger.session import ensure_checkpoint_dir, run_folder

GRAM = 3
_MARK = "\0"


def normalise_terms(terms: DataFrame) -> DataFrame:
    """Distinct non-blank terms, trimmed of white space (Unicode included) and lower-cased."""
    t = F.lower(F.regexp_replace(F.col("term"), r"(?U)^\s+|\s+$", ""))
    return terms.select(t.alias("term")).where(F.col("term").isNotNull() & (F.length("term") > 0)).distinct()


def entities(sites: DataFrame, assignment: DataFrame, regions: DataFrame) -> DataFrame:
    """``(kind, key, label, sites, mt_2025)`` for every country, region, operator and plant with sites."""
    em = F.sum("em_2025_t")
    countries = sites.groupBy("country").agg(F.count(F.lit(1)).alias("sites"), em.alias("_e")).select(
        F.lit("country").alias("kind"), F.col("country").alias("key"), F.col("country").alias("label"), "sites", "_e"
    )
    a = assignment.where(F.col("nuts2").isNotNull()).select(F.col("id").alias("installation_id"), "nuts2")
    per_region = sites.join(a, "installation_id", "inner").groupBy("nuts2").agg(
        F.count(F.lit(1)).alias("sites"), em.alias("_e")
    )
    names = regions.select(F.col("nuts_id").alias("nuts2"), F.col("name_latn").alias("label"))
    regions_e = per_region.join(names, "nuts2", "left").select(
        F.lit("region").alias("kind"), F.col("nuts2").alias("key"), "label", "sites", "_e"
    )
    operators = (
        sites.where(F.col("account_holder").isNotNull())
        .groupBy("account_holder")
        .agg(F.count(F.lit(1)).alias("sites"), em.alias("_e"))
        .select(F.lit("operator").alias("kind"), F.col("account_holder").alias("key"), F.col("account_holder").alias("label"), "sites", "_e")
    )
    plants = sites.select(
        F.lit("plant").alias("kind"),
        F.col("installation_id").alias("key"),
        F.col("installation_name").alias("label"),
        F.lit(1).cast("long").alias("sites"),
        F.col("em_2025_t").alias("_e"),
    )
    return countries.unionByName(regions_e).unionByName(operators).unionByName(plants).select(
        "kind", "key", "label", "sites", to_mt("_e").alias("mt_2025")
    )


def _grams(texts: DataFrame, text: str, sizes: Column) -> DataFrame:
    """The rows once for each distinct substring (``gram``) of ``text`` that has one of the given lengths."""
    size, start = F.col("_size"), F.col("_start")
    rows = texts.withColumn("_size", F.explode(sizes)).where(F.length(text) >= size)
    rows = rows.withColumn("_start", F.explode(F.sequence(F.lit(1), F.length(text) - size + 1))).withColumn("gram", F.substring(text, start, size))
    return rows.where(F.call_function("instr", F.col(text), F.col("gram")) == start).drop("_size", "_start")


def _indexed(entity_rows: DataFrame, grams: DataFrame) -> DataFrame:
    """Entities once for each of the wanted substrings (``gram``) that their label or key has; ``grams`` adds its columns.

    The lengths are looked up as one value. As a join they would be two or three keys, each with all entities in one task.
    """
    sizes = grams.agg(F.collect_set(F.length("gram"))).scalar()
    text = F.concat_ws(_MARK, F.lower("label"), F.lower("key"))
    return _grams(entity_rows.withColumn("text", text), "text", sizes).join(grams, "gram")


def rarest_grams(entity_rows: DataFrame, terms: DataFrame) -> DataFrame:
    """``(term, gram, entities)``: of each term's substrings, the one that the fewest entities have, and how many do.

    Terms with a substring that no entity has are left out: they match nothing.
    """
    grams = _grams(terms.select("term"), "term", F.array(F.least(F.length("term"), F.lit(GRAM))))
    found = _indexed(entity_rows, grams.select("gram").distinct()).groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
    rated = grams.join(found, "gram", "left").select("term", F.struct(F.coalesce("n", F.lit(0)).alias("n"), "gram").alias("g"))
    return rated.groupBy("term").agg(F.min("g").alias("g")).where("g.n > 0").select("term", "g.gram", F.col("g.n").alias("entities"))


def search_entities(entity_rows: DataFrame, terms: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """``(term, kind, key, label, sites, mt_2025)`` for each distinct normalised term and matched entity."""
    spark = entity_rows.sparkSession
    ensure_checkpoint_dir(spark)
    entity_rows = entity_rows.checkpoint()  # counted first, then searched
    # Written as a table, whose size Spark knows: where it is small, the substrings of all entities need no shuffle.
    folder = run_folder(spark, "search-terms")
    rarest_grams(entity_rows, normalise_terms(terms)).write.parquet(folder)
    met = _indexed(entity_rows, spark.read.parquet(folder).select("gram", "term")).where(F.contains(F.col("text"), F.col("term")))
    # A term may hold the mark between label and key, and only then has to be looked up in each of them.
    hit = [F.coalesce(F.contains(F.lower(c), F.col("term")), F.lit(False)) for c in ("label", "key")]
    return met.where(~F.contains(F.col("term"), F.lit(_MARK)) | hit[0] | hit[1]).select("term", "kind", "key", "label", "sites", "mt_2025")


# DuckDB cross-check SQL: every normalised term against every entity, with plain ``contains``.
def _crosscheck_sql() -> str:
    from siteledger.operators.spatial import assignment_ctes_sql

    return (
        "WITH "
        + "sites AS (SELECT * FROM extract)"
        + ",\n"
        + assignment_ctes_sql()
        + r""",
terms AS (
  SELECT DISTINCT lower(regexp_replace(term, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS term
  FROM search_terms WHERE term IS NOT NULL),
ents AS (
  SELECT 'country' AS kind, country AS key, country AS label, count(*) AS sites, sum(em_2025_t) / 1e6 AS mt_2025
  FROM sites GROUP BY country
  UNION ALL
  SELECT 'region', a.nuts2, max(r.name_latn), count(*), sum(s.em_2025_t) / 1e6
  FROM sites s JOIN assignment a ON a.id = s.installation_id LEFT JOIN nuts_regions r ON r.nuts_id = a.nuts2
  WHERE a.nuts2 IS NOT NULL GROUP BY a.nuts2
  UNION ALL
  SELECT 'operator', account_holder, account_holder, count(*), sum(em_2025_t) / 1e6
  FROM sites WHERE account_holder IS NOT NULL GROUP BY account_holder
  UNION ALL
  SELECT 'plant', installation_id, installation_name, 1, em_2025_t / 1e6 FROM sites)
SELECT t.term, e.kind, e.key, e.label, e.sites, e.mt_2025
FROM terms t, ents e
WHERE t.term <> '' AND (coalesce(contains(lower(e.label), t.term), false) OR coalesce(contains(lower(e.key), t.term), false))"""
    )


SEARCH_ENTITIES_SQL = _crosscheck_sql()
