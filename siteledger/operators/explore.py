"""Saved map selections and the answers built on them: KPIs, breakdowns, comparisons and exports.

A selection is the set of chips ``(selection_id, field, value)`` sharing an id. Within a field the
values are alternatives (OR); across fields all must hold (AND); ``min_mt`` and ``max_mt`` bound the
report-year tonnage. A selection whose only chip has a NULL field selects every site.

Resolution never pairs every site with every selection: each selection is joined to the sites through
one "lead" field (its most selective categorical field) by an equi-join against the table of its
chips. Where it constrains more fields, the sites so found meet the chips again on every field, and those
that satisfy as many fields as the selection constrains stay. The work grows with the chips. A
selection without categorical fields is joined through a constant pseudo-field every site carries.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siteledger.config import DEFAULT, Settings
from siteledger.operators.allocation import allocation_vs_emissions, project_phaseout
from siteledger.operators.extract import SITE_KEY
from siteledger.operators.ranking import rank_rows
from siteledger.functions.columns import pct, rank_tier_of, to_mt

# Categorical chip fields in lead preference order (most selective first), and the site column each
# compares with.
CHIP_FIELDS = (
    ("plant", "installation_id"),
    ("holder", "account_holder"),
    ("nuts2", "nuts2"),
    ("country", "country"),
    ("sector", "sector"),
    ("status", "status"),
    ("rank_tier", "rank_tier"),
)
RANGE_FIELDS = ("min_mt", "max_mt")
_ANY = "*"


def selection_site_attributes(ranked_sites: DataFrame, assignment: DataFrame) -> DataFrame:
    """Per site, every attribute a chip can test, plus the report-year tonnage."""
    a = assignment.select(F.col("id").alias("installation_id"), "nuts2")
    return ranked_sites.join(a, "installation_id", "left").select(
        "installation_id",
        "account_holder",
        "nuts2",
        "country",
        "sector",
        "status",
        rank_tier_of("rank_2025").alias("rank_tier"),
        "em_2025_t",
    )


def selection_rules(selections: DataFrame) -> DataFrame:
    """Per selection: its lead field, how many categorical fields it constrains, and its tonnage bounds.

    A row is of fixed size, however many chips the selection has. Selections with an unknown field are left out.
    """
    f = F.col("field")
    mt_value = F.trim("value").try_cast("double")
    known = [name for name, _ in CHIP_FIELDS] + list(RANGE_FIELDS)
    uses = {name: F.count_if(f == name) > 0 for name in known}
    return (
        selections.groupBy("selection_id")
        .agg(
            F.coalesce(*[F.when(uses[name], F.lit(name)) for name, _ in CHIP_FIELDS], F.lit(_ANY)).alias("lead"),
            reduce(lambda a, b: a + b, [uses[name].cast("int") for name, _ in CHIP_FIELDS]).alias("n_fields"),
            uses["min_mt"].alias("has_min_mt"),
            F.min(F.when(f == "min_mt", mt_value)).alias("min_mt"),
            uses["max_mt"].alias("has_max_mt"),
            F.max(F.when(f == "max_mt", mt_value)).alias("max_mt"),
            F.count_if(~f.isin(*known)).alias("n_unknown"),
        )
        .where("n_unknown = 0")
        .drop("n_unknown")
    )


def select_sites(site_attrs: DataFrame, selections: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """``(selection_id, installation_id)`` for every site each selection selects.

    ``site_attrs`` holds each site once.
    """
    rules = selection_rules(selections)
    chips = selections.select("selection_id", "field", "value").where(F.col("value").isNotNull()).distinct()
    lead_chips = rules.join(
        chips.withColumnRenamed("field", "lead"), ["selection_id", "lead"], "left"
    ).withColumn("value", F.when(F.col("lead") == _ANY, F.lit(_ANY)).otherwise(F.col("value")))

    fields = F.array(*[F.struct(F.lit(name).alias("field"), F.col(c).cast("string").alias("value")) for name, c in CHIP_FIELDS])
    any_field = F.array(F.struct(F.lit(_ANY).alias("field"), F.lit(_ANY).alias("value")))
    sites = site_attrs.select("installation_id", to_mt("em_2025_t").alias("mt"), fields.alias("fields"))
    keyed = sites.select("*", F.inline(F.concat("fields", any_field))).withColumnRenamed("field", "lead")
    mt = F.col("mt")
    met = keyed.join(lead_chips, ["lead", "value"], "inner").where(
        (~F.col("has_min_mt") | (mt >= F.col("min_mt"))) & (~F.col("has_max_mt") | (mt <= F.col("max_mt")))
    )

    pair = ["selection_id", "installation_id"]
    settled = met.where("n_fields <= 1").select(pair)
    tested = met.where("n_fields > 1").select(*pair, "n_fields", F.inline("fields"))
    satisfied = tested.join(chips, ["selection_id", "field", "value"], "inner").groupBy(pair)
    return settled.unionByName(
        satisfied.agg(F.count(F.lit(1)).alias("n"), F.first("n_fields").alias("n_fields")).where("n = n_fields").select(pair)
    )


def selection_ids(selections: DataFrame) -> DataFrame:
    return selections.select("selection_id").distinct()


def kpi_figures(members: DataFrame, group: str, total_em) -> DataFrame:
    """The answer figures per group of sites; ``members`` carries the site columns and ``alloc_t``.

    ``total_em`` is the report-year tonnage of all sites (a column or scalar subquery).
    """
    has_chg = F.col("change_vs_2021_23_pct").isNotNull()
    g = members.groupBy(group).agg(
        F.count(F.lit(1)).alias("installations"),
        F.sum("em_2025_t").alias("_e"),
        F.sum(F.when(has_chg, F.col("em_2025_t"))).alias("_ce"),
        F.sum(F.when(has_chg, F.col("em_base_2021_23_t"))).alias("_cb"),
        F.sum("alloc_t").alias("_a"),
        F.count_if(F.col("status") == "closed").alias("closures"),
    )
    return g.select(
        group,
        "installations",
        to_mt("_e").alias("mt_2025"),
        pct("_e", total_em).alias("share_pct"),
        pct(F.col("_ce") - F.col("_cb"), "_cb").alias("change_pct"),
        to_mt("_a").alias("alloc_mt"),
        pct("_a", "_e").alias("coverage_pct"),
        "closures",
    )


KPI_COLUMNS = ("installations", "mt_2025", "share_pct", "change_pct", "alloc_mt", "coverage_pct", "closures")


def answer_cards(members: DataFrame, sites_alloc: DataFrame, groups: DataFrame, group: str) -> DataFrame:
    """The answer figures for every row of ``groups``; ``members`` lists the sites of each.

    A group without sites has 0 installations, 0 closures and NULL for the other figures.
    """
    total = sites_alloc.agg(F.sum("em_2025_t")).scalar()
    k = kpi_figures(members.join(sites_alloc, "installation_id", "inner"), group, total)
    counts = ("installations", "closures")
    return groups.join(k, group, "left").select(
        group, *[F.coalesce(c, F.lit(0)).alias(c) if c in counts else F.col(c) for c in KPI_COLUMNS]
    )


def selection_kpis(selected: DataFrame, sites_alloc: DataFrame, selections: DataFrame) -> DataFrame:
    """Answer figures per selection id."""
    return answer_cards(selected, sites_alloc, selection_ids(selections), "selection_id")


def area_cards(in_areas: DataFrame, sites_alloc: DataFrame, areas: DataFrame) -> DataFrame:
    """Answer figures per drawn area, over the sites inside it; a site in several areas counts in each."""
    return answer_cards(in_areas, sites_alloc, areas.select("area_id"), "area_id")


BREAKDOWN_DIMENSIONS = (("sector", "sector"), ("country", "country"), ("holder", "account_holder"), ("nuts2", "nuts2"))


def breakdown(selected: DataFrame, site_attrs: DataFrame) -> DataFrame:
    """Per selection, dimension and value (NULL its own group): count, tonnage and share of the selection."""
    m = selected.join(site_attrs, "installation_id", "inner")
    dims = F.explode(
        F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(c).alias("group_value")) for d, c in BREAKDOWN_DIMENSIONS])
    )
    x = m.select("selection_id", "em_2025_t", dims.alias("d")).select("selection_id", "em_2025_t", "d.*")
    g = x.groupBy("selection_id", "dimension", "group_value").agg(
        F.count(F.lit(1)).alias("n"), F.sum("em_2025_t").alias("_e")
    )
    tot = m.groupBy("selection_id").agg(F.sum("em_2025_t").alias("_t"))
    return g.join(tot, "selection_id", "inner").select(
        "selection_id",
        "dimension",
        "group_value",
        "n",
        to_mt("_e").alias("mt_2025"),
        pct("_e", "_t").alias("share_pct"),
    )


def compare_selections(kpis: DataFrame, comparisons: DataFrame) -> DataFrame:
    """One row per comparison and figure: A, B and B - A."""
    metric = F.explode(
        F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("v")) for m in KPI_COLUMNS])
    )
    long = kpis.select("selection_id", metric.alias("m")).select("selection_id", "m.metric", "m.v")
    a = long.select(F.col("selection_id").alias("a_selection_id"), "metric", F.col("v").alias("a_value"))
    b = long.select(F.col("selection_id").alias("b_selection_id"), "metric", F.col("v").alias("b_value"))
    c = comparisons.select("comparison_id", "a_selection_id", "b_selection_id")
    j = c.join(a, "a_selection_id", "inner").join(b, ["b_selection_id", "metric"], "inner")
    return j.select(
        "comparison_id", "metric", "a_value", "b_value", (F.col("b_value") - F.col("a_value")).alias("diff")
    )


def compare_breakdowns(bd: DataFrame, comparisons: DataFrame) -> DataFrame:
    """Paired breakdown bars of both sides of each comparison; absent on a side gives 0 sites."""
    sides = comparisons.select(
        "comparison_id",
        F.explode(
            F.array(
                F.struct(F.lit("a").alias("side"), F.col("a_selection_id").alias("selection_id")),
                F.struct(F.lit("b").alias("side"), F.col("b_selection_id").alias("selection_id")),
            )
        ).alias("s"),
    ).select("comparison_id", "s.side", "s.selection_id")
    j = sides.join(bd, "selection_id", "inner")
    is_a, is_b = F.col("side") == "a", F.col("side") == "b"
    g = j.groupBy("comparison_id", "dimension", "group_value").agg(
        F.coalesce(F.sum(F.when(is_a, F.col("n"))), F.lit(0)).alias("a_n"),
        F.coalesce(F.sum(F.when(is_b, F.col("n"))), F.lit(0)).alias("b_n"),
        F.max(F.when(is_a, F.col("mt_2025"))).alias("a_mt"),
        F.max(F.when(is_b, F.col("mt_2025"))).alias("b_mt"),
    )
    return g.withColumn("diff_mt", F.col("b_mt") - F.col("a_mt"))


def viewport(selected: DataFrame, sites: DataFrame, selections: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per selection: box to frame, sites drawn at continental zoom, and all sites counted."""
    m = selected.join(sites.select("installation_id", "lat", "lon", "em_2025_t"), "installation_id", "inner")
    g = m.groupBy("selection_id").agg(
        F.min("lat").alias("lat_min"),
        F.max("lat").alias("lat_max"),
        F.min("lon").alias("lon_min"),
        F.max("lon").alias("lon_max"),
        F.count_if(F.col("em_2025_t") >= settings.viewport_min_mt * 1e6).alias("drawn"),
        F.count(F.lit(1)).alias("total"),
    )
    out = selection_ids(selections).join(g, "selection_id", "left")
    return out.select(
        "selection_id",
        "lat_min",
        "lat_max",
        "lon_min",
        "lon_max",
        F.coalesce("drawn", F.lit(0)).alias("drawn"),
        F.coalesce("total", F.lit(0)).alias("total"),
    )


def selection_years(selected: DataFrame, sites: DataFrame, clean: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per selection and year of a trajectory or allocation: ``em``, ``alloc`` (positive only), ``n_emitting`` and ``n_excluded`` over the rows of its sites.

    Panel rows are summed for each set of selections that some site belongs to, and only these sums are dealt out to
    the selections. So a site that belongs to many of them has its panel rows read once.
    """
    sets = selected.groupBy("installation_id").agg(F.sort_array(F.collect_list("selection_id")).alias("selections"))
    members = sites.select(*SITE_KEY, "installation_id").join(sets, "installation_id").drop("installation_id")
    count = lambda condition: F.when(condition, 1).otherwise(0)
    em, alloc = F.col("em"), F.col("alloc")
    sums = {"em": em, "alloc": F.when(alloc > 0, alloc), "n_emitting": count(em > 0), "n_excluded": count(F.col("ex"))}
    # Sites are few beside their panel rows, so these need not be sorted to meet them.
    rows = clean.where(F.col("yr").between(*settings.trajectory_years) | F.col("yr").between(*settings.allocation_years))
    of_sets = rows.join(members.hint("shuffle_hash"), list(SITE_KEY)).groupBy("selections", "yr").agg(*[F.sum(c).alias(n) for n, c in sums.items()])
    return of_sets.select(F.explode("selections").alias("selection_id"), "yr", *sums).groupBy("selection_id", "yr").agg(*[F.sum(n).alias(n) for n in sums])


def selection_yearly_series(years: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per selection and trajectory year: tonnes, emitting and excluded rows of its sites, from :func:`selection_years`."""
    return years.where(F.col("yr").between(*settings.trajectory_years)).select(
        "selection_id", F.col("yr").cast("int").alias("year"), F.col("em").cast("long").alias("tonnes"), "n_emitting", "n_excluded"
    )


def selection_allocation(years: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per selection and year of the allocation window: emitted against allocated tonnes, from :func:`selection_years`."""
    return allocation_vs_emissions(years, ("selection_id",), settings)


def selection_phaseout(selected: DataFrame, sites_alloc: DataFrame, selections: DataFrame, factors: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per selection, its free allocation projected over the phase-out years; zeros for an empty selection."""
    members = selection_ids(selections).join(selected, "selection_id", "left")
    members = members.join(sites_alloc.select("installation_id", "sector", "alloc_t"), "installation_id", "left")
    return project_phaseout(members, factors, ("selection_id",), settings)


def compare_yearly_series(series: DataFrame, comparisons: DataFrame) -> DataFrame:
    """The yearly tonnes of both sides of every comparison, and B - A; a year appears if either side has it."""
    sides = comparisons.select("comparison_id", F.explode(F.array(*[
        F.struct(F.lit(s).alias("side"), F.col(f"{s}_selection_id").alias("selection_id")) for s in ("a", "b")
    ])).alias("s")).select("comparison_id", "s.*")
    of = lambda s: F.max(F.when(F.col("side") == s, F.col("tonnes"))).alias(f"{s}_tonnes")
    both = sides.join(series.select("selection_id", "year", "tonnes"), "selection_id").groupBy("comparison_id", "year").agg(of("a"), of("b"))
    return both.withColumn("diff_tonnes", F.col("b_tonnes") - F.col("a_tonnes"))


def compare_context(selections: DataFrame, comparisons: DataFrame, intensity: DataFrame, national: DataFrame) -> DataFrame:
    """Context figures of comparisons: intensities of a side that is one region, national share of one that is one country.

    A side is one region or one country if its selection has a single chip and that names it. Every
    comparison has a row for each figure, with NULL where a side is not of that kind.
    """
    chips = selections.where(F.col("field").isNotNull()).select("selection_id", "field", "value").distinct()
    single = chips.groupBy("selection_id").agg(F.count(F.lit(1)).alias("n"), F.min("field").alias("field"), F.min("value").alias("value")).where("n = 1")
    figures = [("nuts2", "t_per_inhabitant", intensity), ("nuts2", "t_per_meur_gdp", intensity), ("country", "share_pct", national)]
    known = reduce(DataFrame.union, [
        table.select(F.lit(field).alias("field"), F.col(field).alias("value"), F.lit("national_share_pct" if c == "share_pct" else c).alias("metric"), F.col(c).alias("v"))
        for field, c, table in figures
    ])
    side = single.join(known, ["field", "value"]).select("selection_id", "metric", "v")
    out = comparisons.select("comparison_id", "a_selection_id", "b_selection_id", F.explode(F.array(*map(F.lit, ("t_per_inhabitant", "t_per_meur_gdp", "national_share_pct")))).alias("metric"))
    for s in ("a", "b"):
        out = out.join(side.toDF(f"{s}_selection_id", "metric", f"{s}_value"), [f"{s}_selection_id", "metric"], "left")
    return out.select("comparison_id", "metric", "a_value", "b_value", (F.col("b_value") - F.col("a_value")).alias("diff"))


def selection_top_sites(selected: DataFrame, sites: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per selection, its k largest report-year emitters.

    The per-selection row-number filter is planned with a group limit before the shuffle, so a
    selection holding most sites still ships only k rows per input partition.
    """
    k = settings.top_sites_k
    m = selected.join(
        sites.where(F.col("em_2025_t") > 0).select("installation_id", "installation_name", "country", "sector", "em_2025_t"),
        "installation_id",
        "inner",
    )
    w = Window.partitionBy("selection_id").orderBy(F.col("em_2025_t").desc(), F.col("installation_id").asc())
    r = m.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
    return r.select(
        "selection_id",
        F.col("position").cast("int"),
        "installation_id",
        F.col("installation_name").alias("name"),
        "country",
        "sector",
        to_mt("em_2025_t").alias("mt_2025"),
    )


def operator_portfolio(sites: DataFrame) -> DataFrame:
    """Per operator name as exact text: plants, countries, tonnage and largest emitting plant.

    The largest plant is the minimum of (-tonnes, id), which breaks equal tonnage to the smaller id and
    aggregates partially before the shuffle, so an operator running many plants stays cheap.
    """
    em = F.col("em_2025_t")
    best = F.min(F.when(em > 0, F.struct((-em).alias("k"), F.col("installation_id").alias("id"))))
    return (
        sites.where(F.col("account_holder").isNotNull())
        .groupBy(F.col("account_holder").alias("holder"))
        .agg(
            F.count(F.lit(1)).alias("plants"),
            F.count_distinct("country").alias("countries"),
            to_mt(F.sum(em)).alias("mt_2025"),
            best.alias("_best"),
        )
        .select("holder", "plants", "countries", "mt_2025", F.col("_best.id").alias("largest_plant"))
    )


def group_cards(sites_alloc: DataFrame, group: str) -> DataFrame:
    """The answer figures for every value of ``group`` at once (each value is one selection)."""
    total = sites_alloc.agg(F.sum("em_2025_t")).scalar()
    return kpi_figures(sites_alloc.where(F.col(group).isNotNull()), group, total)



def site_cards(sites_alloc: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per-site card: changes against the previous year and the baseline, coverage, balance and ranks.

    Ranks overall, within the country and within the sector come from the distributed ranking, so a
    sector holding most sites is still split across many tasks.
    """
    order = [("em_2025_t", True), ("installation_id", False)]
    emitters = sites_alloc.where(F.col("em_2025_t") > 0).select("installation_id", "country", "sector", "em_2025_t")
    overall = rank_rows(emitters, order, (), "rank", settings=settings).select("installation_id", "rank")
    in_country = rank_rows(emitters, order, ("country",), "rank_in_country", settings=settings).select(
        "installation_id", "rank_in_country"
    )
    in_sector = rank_rows(emitters, order, ("sector",), "rank_in_sector", settings=settings).select(
        "installation_id", "rank_in_sector"
    )
    e, p, a = F.col("em_2025_t"), F.col("em_2024_t"), F.col("alloc_t")
    base = sites_alloc.select(
        F.col("installation_id"),
        F.when((e > 0) & (p > 0), F.lit(100.0) * (e - p) / p).alias("chg_vs_2024_pct"),
        F.col("change_vs_2021_23_pct").alias("chg_vs_base_pct"),
        F.when(a.isNotNull() & (e > 0), F.lit(100.0) * a / e).alias("coverage_pct"),
        (a - e).cast("double").alias("balance_t"),
    )
    out = base.join(overall, "installation_id", "left").join(in_country, "installation_id", "left")
    out = out.join(in_sector, "installation_id", "left")
    return out.select(
        F.col("installation_id").alias("id"),
        "chg_vs_2024_pct",
        "chg_vs_base_pct",
        "coverage_pct",
        "balance_t",
        "rank",
        "rank_in_country",
        "rank_in_sector",
    )


def ranked_in_country(sites: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Report-year emitters with their rank within their country."""
    emitters = sites.where(F.col("em_2025_t") > 0).select("installation_id", "country", "em_2025_t")
    return rank_rows(
        emitters, [("em_2025_t", True), ("installation_id", False)], ("country",), "rank_in_country", settings=settings
    )


# DuckDB cross-check SQL: selections resolved by brute force over every (selection, site) pair.
def _crosscheck_sql() -> dict[str, str]:
    from siteledger.functions.sqltext import pct
    from siteledger.operators.classify import SITES_CTES
    from siteledger.operators.spatial import assignment_ctes_sql

    cat = ", ".join(f"'{n}'" for n, _ in CHIP_FIELDS)
    known = cat + ", 'min_mt', 'max_mt'"
    attr = "CASE f.field " + " ".join(f"WHEN '{n}' THEN CAST(a.{c} AS VARCHAR)" for n, c in CHIP_FIELDS) + " END"
    base = (
        "WITH "
        + SITES_CTES.strip()
        + ",\n"
        + assignment_ctes_sql()
        + f""",
attrs AS (
  SELECT r.installation_id, r.account_holder, g.nuts2, r.country, r.sector, r.status,
         r.rank_tier,
         r.em_2025_t, r.em_base_2021_23_t, r.change_vs_2021_23_pct, r.lat, r.lon,
         r.installation_name, r.rc, r.iid
  FROM ranked r LEFT JOIN assignment g ON g.id = r.installation_id),
alloc AS (SELECT s.installation_id, max(p.alloc) AS alloc_t FROM panel p JOIN sites s ON s.rc = p.rc AND s.iid = p.iid
          WHERE p.yr = 2025 AND p.alloc > 0 GROUP BY s.installation_id),
chips AS (SELECT DISTINCT selection_id, field, value FROM map_selections),
sel AS (SELECT DISTINCT selection_id FROM map_selections),
selected AS (
  SELECT s.selection_id, a.installation_id FROM sel s, attrs a
  WHERE NOT EXISTS (SELECT 1 FROM chips c WHERE c.selection_id = s.selection_id AND c.field IS NOT NULL
                    AND c.field NOT IN ({known}))
    AND NOT EXISTS (
      SELECT 1 FROM (SELECT DISTINCT field FROM chips c WHERE c.selection_id = s.selection_id AND c.field IN ({cat})) f
      WHERE NOT EXISTS (SELECT 1 FROM chips c2 WHERE c2.selection_id = s.selection_id AND c2.field = f.field
                        AND c2.value = {attr}))
    AND (NOT EXISTS (SELECT 1 FROM chips c WHERE c.selection_id = s.selection_id AND c.field = 'min_mt')
         OR EXISTS (SELECT 1 FROM chips c WHERE c.selection_id = s.selection_id AND c.field = 'min_mt'
                    AND a.em_2025_t / 1e6 >= TRY_CAST(trim(c.value) AS DOUBLE)))
    AND (NOT EXISTS (SELECT 1 FROM chips c WHERE c.selection_id = s.selection_id AND c.field = 'max_mt')
         OR EXISTS (SELECT 1 FROM chips c WHERE c.selection_id = s.selection_id AND c.field = 'max_mt'
                    AND a.em_2025_t / 1e6 <= TRY_CAST(trim(c.value) AS DOUBLE)))),
kpis AS (
  SELECT s.selection_id, count(x.installation_id) AS installations,
         sum(a.em_2025_t) / 1e6 AS mt_2025,
         {pct('sum(a.em_2025_t)', '(SELECT sum(em_2025_t) FROM sites)')} AS share_pct,
         {pct('sum(a.em_2025_t) FILTER (WHERE a.change_vs_2021_23_pct IS NOT NULL) - sum(a.em_base_2021_23_t) FILTER (WHERE a.change_vs_2021_23_pct IS NOT NULL)',
              'sum(a.em_base_2021_23_t) FILTER (WHERE a.change_vs_2021_23_pct IS NOT NULL)')} AS change_pct,
         sum(al.alloc_t) / 1e6 AS alloc_mt,
         {pct('sum(al.alloc_t)', 'sum(a.em_2025_t)')} AS coverage_pct,
         count(*) FILTER (WHERE a.status = 'closed') AS closures
  FROM sel s LEFT JOIN selected x USING (selection_id)
  LEFT JOIN attrs a ON a.installation_id = x.installation_id
  LEFT JOIN alloc al ON al.installation_id = x.installation_id
  GROUP BY s.selection_id),
bd AS (
  SELECT x.selection_id, d.dimension, d.group_value, count(*) AS n, sum(a.em_2025_t) / 1e6 AS mt_2025,
         {pct('sum(a.em_2025_t)', 'max(t.tot)')} AS share_pct
  FROM selected x JOIN attrs a USING (installation_id)
  JOIN (SELECT x2.selection_id, sum(a2.em_2025_t) AS tot FROM selected x2 JOIN attrs a2 USING (installation_id)
        GROUP BY x2.selection_id) t USING (selection_id),
  LATERAL (SELECT * FROM (VALUES ('sector', a.sector), ('country', a.country), ('holder', a.account_holder),
                                 ('nuts2', a.nuts2)) v(dimension, group_value)) d
  GROUP BY x.selection_id, d.dimension, d.group_value)
"""
    )
    metrics = ["installations", "mt_2025", "share_pct", "change_pct", "alloc_mt", "coverage_pct", "closures"]
    unpivot_a = " UNION ALL ".join(
        f"SELECT c.comparison_id, '{m}' AS metric, CAST(ka.{m} AS DOUBLE) AS a_value, CAST(kb.{m} AS DOUBLE) AS b_value "
        "FROM comparisons c JOIN kpis ka ON ka.selection_id = c.a_selection_id JOIN kpis kb ON kb.selection_id = c.b_selection_id"
        for m in metrics
    )
    return {
        "select_sites": base + "SELECT selection_id, installation_id FROM selected",
        "selection_kpis": base + "SELECT * FROM kpis",
        "breakdown": base + "SELECT * FROM bd",
        "compare_selections": base + f"SELECT *, b_value - a_value AS diff FROM ({unpivot_a})",
        "compare_breakdowns": base
        + """SELECT c.comparison_id, b.dimension, b.group_value,
       coalesce(sum(b.n) FILTER (WHERE side = 'a'), 0) AS a_n, coalesce(sum(b.n) FILTER (WHERE side = 'b'), 0) AS b_n,
       max(b.mt_2025) FILTER (WHERE side = 'a') AS a_mt, max(b.mt_2025) FILTER (WHERE side = 'b') AS b_mt,
       max(b.mt_2025) FILTER (WHERE side = 'b') - max(b.mt_2025) FILTER (WHERE side = 'a') AS diff_mt
FROM (SELECT comparison_id, 'a' AS side, a_selection_id AS selection_id FROM comparisons
      UNION ALL SELECT comparison_id, 'b', b_selection_id FROM comparisons) c
JOIN bd b USING (selection_id)
GROUP BY c.comparison_id, b.dimension, b.group_value""",
        "viewport": base
        + """SELECT s.selection_id, min(a.lat) AS lat_min, max(a.lat) AS lat_max, min(a.lon) AS lon_min, max(a.lon) AS lon_max,
       count(*) FILTER (WHERE a.em_2025_t >= 0.1 * 1e6) AS drawn, count(a.installation_id) AS total
FROM sel s LEFT JOIN selected x USING (selection_id) LEFT JOIN attrs a ON a.installation_id = x.installation_id
GROUP BY s.selection_id""",
        "selection_yearly_series": base
        + """SELECT x.selection_id, p.yr AS year, CAST(sum(p.em) AS BIGINT) AS tonnes,
       count(*) FILTER (WHERE p.em > 0) AS n_emitting, count(*) FILTER (WHERE p.ex) AS n_excluded
FROM selected x JOIN attrs a USING (installation_id) JOIN panel p ON p.rc = a.rc AND p.iid = a.iid
WHERE p.yr BETWEEN 2013 AND 2025 GROUP BY x.selection_id, p.yr""",
        "selection_top_sites": base
        + """SELECT * FROM (
  SELECT x.selection_id, CAST(row_number() OVER (PARTITION BY x.selection_id ORDER BY a.em_2025_t DESC, a.installation_id) AS INTEGER) AS position,
         a.installation_id, a.installation_name AS name, a.country, a.sector, a.em_2025_t / 1e6 AS mt_2025
  FROM selected x JOIN attrs a USING (installation_id) WHERE a.em_2025_t > 0) WHERE position <= 20""",
    }


EXPLORE_CROSSCHECK_SQL = _crosscheck_sql()


def _cards_crosscheck_sql() -> dict[str, str]:
    from siteledger.operators.classify import _with_sites

    def rank_in(part: str) -> str:
        return f"""CASE WHEN em_2025_t > 0 THEN CAST(row_number() OVER (PARTITION BY {part}
               ORDER BY CASE WHEN em_2025_t > 0 THEN 0 ELSE 1 END, em_2025_t DESC, installation_id) AS INTEGER) END"""

    alloc = """, alloc AS (SELECT s.installation_id, max(p.alloc) AS alloc_t FROM panel p JOIN sites s ON s.rc = p.rc AND s.iid = p.iid
          WHERE p.yr = 2025 AND p.alloc > 0 GROUP BY s.installation_id)
"""
    return {
        "site_cards": _with_sites(
            alloc
            + f"""SELECT installation_id AS id,
       CASE WHEN em_2025_t > 0 AND em_2024_t > 0 THEN 100.0 * (em_2025_t - em_2024_t) / em_2024_t END AS chg_vs_2024_pct,
       change_vs_2021_23_pct AS chg_vs_base_pct,
       CASE WHEN alloc_t IS NOT NULL AND em_2025_t > 0 THEN 100.0 * alloc_t / em_2025_t END AS coverage_pct,
       CAST(alloc_t - em_2025_t AS DOUBLE) AS balance_t,
       rank_2025 AS rank, {rank_in('country')} AS rank_in_country, {rank_in('sector')} AS rank_in_sector
FROM ranked LEFT JOIN alloc USING (installation_id)"""
        ),
        "operator_portfolio": _with_sites(
            """SELECT account_holder AS holder, count(*) AS plants, count(DISTINCT country) AS countries,
       sum(em_2025_t) / 1e6 AS mt_2025,
       arg_min(installation_id, (-em_2025_t, installation_id)) FILTER (WHERE em_2025_t > 0) AS largest_plant
FROM sites WHERE account_holder IS NOT NULL GROUP BY account_holder"""
        ),
    }


EXPLORE_CROSSCHECK_SQL.update(_cards_crosscheck_sql())
