"""URL filter: explicit allow and block rules first, a logistic regression on character n-grams for the rest.

Everything runs in the JVM: URL parts, rules and n-grams are SQL expressions, hashing and the regression
are Spark ML transformers.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.llm.common import ascii_lower

# (verdict, host, path): a rule covers its host and all subdomains where the path starts with the rule's.
DEFAULT_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

# Host names made up as training examples of unwanted sites: gambling, pills, adult, ad tracking, link farms, scams.
BLOCKED_NAMES = (
    "casino", "royal-casino-online", "casino24", "mega-jackpot", "slots-bonus", "lucky-slots", "poker-stars-club", "live-poker", "bet365-mirror", "sportsbetting",
    "betting-tips", "bets-today", "bingo-spins", "roulette-vip", "lotto-winner", "win-big-prizes", "free-spins", "freebonus",
    "diet-pills", "pills-online", "buy-viagra", "cialis-shop", "cheap-meds", "cheapdrugs", "pharma-discount", "no-prescription-rx", "weightloss-miracle",
    "adult-dating", "adultcams", "xxx-videos", "sexy-chat", "porn-tube", "free-porn", "escort-girls", "nude-pics", "hot-singles",
    "adserver", "ads-network", "popads", "banner-ads", "clicktracker", "track-pixel", "tracking-cdn", "ad-click", "affiliate-clicks",
    "link-farm", "seo-backlinks", "spam-links", "spammer", "content-mill", "article-spinner", "traffic-farm",
    "free-money", "easy-cash-loans", "payday-loans", "crypto-doubler", "free-iphone", "replica-watches", "cheap-replica-bags", "cheap-followers",
)
# Host names made up as training examples of ordinary sites.
WANTED_NAMES = (
    "encyclopedia", "city-library", "university", "science-news", "theatre", "weather", "gardening", "history-museum", "cooking", "open-source", "python-docs",
    "railways", "nation", "there", "therapy-notes", "thinking", "other", "northern-herald", "station", "handball", "bleeding-heart-flowers", "water-works",
    "fire-brigade", "local-council", "school-district", "mathematics", "physics-forum", "bird-watch", "travel-diary", "mountain-huts", "chess-club", "choir",
    "philosophy", "translation", "dictionary", "newspaper", "nature-reserve", "architecture", "linguistics", "astronomy", "photo-album", "harbour-tours",
    "wind-energy", "farmers-market", "apple-farm", "county-archive", "parliament", "orchestra", "bakery", "bicycle-repair", "knitting", "astrid-larsen",
    "jonathan-reed", "thornhill", "southwold", "heathland", "brightwater", "anderson-and-sons", "ministry-of-health", "hospital", "pharmacology-lectures",
    "free-software", "freedom-press", "winter-sports", "windows-help", "better-sleep", "alphabet", "advent-calendar", "address-book", "clickable-maps",
    "race-track-records", "soundtrack", "linked-data", "hyperlink-history", "money-museum", "caspian-sea", "pillars-of-rome", "spanish-course",
    "adult-education", "market-hall", "red-cross", "thunderstorm", "ethnography", "rhythm", "earthquake", "methods", "authors", "northwest", "growth", "lighthouse",
)
# Paths appear under both kinds of host, so that the model learns from names rather than from layouts.
_EXAMPLE_URLS = ("https://www.{}.example.com/en/17", "http://{}.example.net/de/2040.html", "https://blog.{}.example.org/fr/9/?page=2")


def example_urls(spark: SparkSession) -> DataFrame:
    """The built-in labelled URLs: ``url``, ``label`` (1 for unwanted)."""
    rows = [(u.format(n), y) for names, y in ((BLOCKED_NAMES, 1.0), (WANTED_NAMES, 0.0)) for n in names for u in _EXAMPLE_URLS]
    values = ", ".join(f"('{u}', {y}D)" for u, y in rows)
    return spark.sql(f"SELECT * FROM VALUES {values} AS t(url, label)")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for NULL and for a text without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    return ascii_lower(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules=DEFAULT_RULES) -> tuple[Column, Column]:
    """The longest rule that covers the URL, as ``host/path`` text, and its verdict; NULL where none does."""
    longest_first = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r))
    fits = [((host == h) | host.endswith("." + h)) & path.startswith(p) for _, h, p in longest_first]
    none = F.lit(None).cast("string")
    pick = lambda values: F.coalesce(*[F.when(f, F.lit(v)) for f, v in zip(fits, values)], none)
    return pick([h + p for _, h, p in longest_first]), pick([v for v, _, _ in longest_first])


def _grams(text: Column, tag: str, sizes: tuple[int, ...]) -> Column:
    """Tagged character n-grams of a text with its ends marked; a run of digits counts as one letter."""
    marked = F.concat(F.lit("^"), F.regexp_replace(text, "[0-9]+", "0"), F.lit("$"))

    def of_size(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(marked) - n + 1, F.lit(1)))
        return F.transform(starts, lambda at: F.concat(F.lit(tag), F.substring(marked, at, F.lit(n))))

    return F.flatten(F.array(*map(of_size, sizes)))


def _with_grams(urls: DataFrame) -> DataFrame:
    host, path = url_parts(F.col("url"))
    return urls.withColumn("grams", F.concat(_grams(host, "h", (3, 4, 5)), _grams(path, "p", (3,))))


def train_url_model(labelled: DataFrame, buckets: int = 1 << 16, regularisation: float = 0.001) -> PipelineModel:
    """Fits the regression on ``url`` and ``label`` (1 for unwanted). NULL labels are left out."""
    rows = _with_grams(labelled.select("url", "label").where(F.col("label").isNotNull()))
    steps = [HashingTF(numFeatures=buckets, binary=True, inputCol="grams", outputCol="features"), LogisticRegression(regParam=regularisation, standardization=False)]
    return Pipeline(stages=steps).fit(rows)


def filter_urls(pages: DataFrame, model: PipelineModel, rules=DEFAULT_RULES, key: str = "page_id", threshold: float = 0.6) -> DataFrame:
    """Judges every URL: ``key``, ``host``, ``path``, ``rule``, ``verdict`` (allow or block), ``block_score``.

    The verdict is that of the longest fitting rule, otherwise ``block`` where the model's probability
    reaches ``threshold``. The default is the lowest one with the best accuracy on names left out of training. A NULL URL, or one without ``://``, has empty parts, fits no rule and is judged
    by the model like any other. Repeated rows are judged alike; an empty table gives an empty result;
    other columns of ``pages`` are ignored.
    """
    scored = model.transform(_with_grams(pages.select(key, "url")))
    host, path = url_parts(F.col("url"))
    parts = scored.select(key, host.alias("host"), path.alias("path"), vector_to_array("probability")[1].alias("block_score"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("block_score") >= threshold, F.lit("block")).otherwise(F.lit("allow"))
    return parts.select(key, "host", "path", rule.alias("rule"), F.coalesce(verdict, learned).alias("verdict"), "block_score")
