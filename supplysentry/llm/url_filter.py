"""Allow or block URLs: by rules for hosts and paths, and elsewhere by a classifier of their letters.

Everything here is SQL expressions, the training of the logistic regression included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplysentry.llm.stored import written

ALLOW, BLOCK = "allow", "block"
# Letter sequences of this length are the features, hashed into so many buckets.
GRAM = 5
BUCKETS = 1 << 18

# Made-up sites, each under the domain .example, that a text corpus should leave out: gambling, pills, adult content, advertising, spam.
UNWANTED = """
casino-royal www.best-casino play.slots-casino www.win-big win-money poker-bets www.sports-bets free-bets-now
betting-tips free-pills www.pills-online cheap-meds cheap-pharmacy www.diet-pills buy-cheap-watches
adult-videos www.adult-chat xxx-adult hot-singles-adult www.ads-server ads-network banner-ads click-track
www.track-clicks spam-links www.link-farm spam-blog-farm seo-spam www.free-download-crack crack-keygen
m.casino blog.casino-games online-casino m.cheap-pills-shop blog.weight-loss-pills pills m.adult
blog.adult-dating live-adult-cams m.ads blog.popup-ads ads-exchange m.spam blog.spam-mails bulk-spam m.bets
blog.free-spins-win cheap-loans
""".split()

# Made-up ordinary sites.
WANTED = """
city-library www.weather-news blog.garden-notes www.history-museum university recipes www.train-times
local-news science-daily school-books m.football-results music-lessons travel-guide www.bird-watching
open-source-tools health-advice blog.old-maps m.theatre parliament www.law-review river-walks mountain-huts
m.film-reviews www.chess-club blog.astronomy www.farmers-market poetry bakery www.language-course town-council
blog.knitting m.encyclopedia www.archive forum.gardeners hospital www.observatory wiki blog.cycling
www.newspaper m.cinema statistics botany gathering www.northern-lights blog.the-other-side m.weather-radar
nation stationery blog.theatre-tickets www.together m.earth-science reading-room www.threshold blog.pathways
hiking www.physics-forum motion-pictures education blog.healthy-lunch m.thrift-stores www.tidal-tables
lighthouse blog.weaving www.trees-and-birds m.rational-choice heritage
""".split()

# Paths that both kinds have alike, so that the sites make the difference.
PATHS = ["/en/12", "/fr/3/", "/de/7.html", "/es/", "/news/21", "/index.html", ""]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (after the first ``://``, A-Z lower-cased) and path of a URL; both empty where there is no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    letters = "abcdefghijklmnopqrstuvwxyz"
    return F.translate(F.regexp_extract(text, pattern, 1), letters.upper(), letters), F.regexp_extract(text, pattern, 2)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``length, rule, verdict``, or null.

    A rule is a host and the beginning of a path, like ``example.org/news/``; it fits its
    host and all subdomains.  Rules are tried one by one, so the list should be short.
    """
    fits = []
    for rule, verdict in rules:
        domain, slash, beginning = rule.partition("/")
        inside = (host == domain) | host.endswith(f".{domain}")
        found = F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fits.append(F.when(inside & path.startswith(slash + beginning), found))
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<length int, rule string, verdict string>")


def url_features(host: Column, path: Column) -> Column:
    """The distinct buckets of all letter sequences of host and path; the first one, 0, is in every URL.

    Numbers are all read as 0: which page it is says nothing about the site.
    """
    def hashed(kind: str, text: Column) -> Column:
        # A look-ahead finds overlapping sequences in one pass, however long the text is.
        grams = F.regexp_extract_all(F.concat(F.lit("."), F.regexp_replace(text, "[0-9]+", "0"), F.lit(".")), F.lit(f"(?s)(?=(.{{{GRAM}}}))"), 1)
        return F.transform(grams, lambda g: (F.pmod(F.xxhash64(F.lit(kind), g), F.lit(BUCKETS - 1)) + 1).cast("int"))

    return F.array_distinct(F.concat(F.array(F.lit(0)), hashed("host", host), hashed("path", path)))


def default_examples(spark: SparkSession) -> DataFrame:
    """``url, unwanted``: the labelled URLs that come with this module."""
    rows = [(f"http://{site}.example{PATHS[i % len(PATHS)]}", label) for sites, label in ((UNWANTED, 1.0), (WANTED, 0.0)) for i, site in enumerate(sites)]
    return spark.createDataFrame(rows, "url string, unwanted double")


def fit(examples: DataFrame, steps: int = 1000, rate: float = 0.9, decay: float = 1e-4) -> list[float]:
    """Weights of a logistic regression, one per bucket, from ``url, unwanted`` (0 or 1).

    Gradient descent runs inside one expression over one row that holds all examples, so
    the table must be small: some thousand URLs.  Without examples all weights are 0.
    """
    rows = examples.where("url is not null and unwanted is not null").groupBy("url").agg(F.max("unwanted").cast("double").alias("label"))
    urls = rows.select("label", url_features(*url_parts(F.col("url"))).alias("buckets")).agg(F.sort_array(F.collect_list(F.struct("label", "buckets"))).alias("urls"))
    # Training sees only buckets that occur, by their place in ``known``, and for each the URLs that have it.
    urls = urls.withColumn("known", F.sort_array(F.array_distinct(F.flatten("urls.buckets"))))
    places = F.transform("urls", lambda u: F.struct(u["label"].alias("label"), F.transform(u["buckets"], lambda b: (F.array_position("known", b) - 1).cast("int")).alias("places")))
    urls = urls.withColumn("urls", places)
    having = lambda _, place: F.filter(F.sequence(F.lit(0), F.size("urls") - 1), lambda u: F.array_contains(F.col("urls")[u]["places"], place))
    # Stored, as the optimiser would otherwise work these lists out anew wherever the training looks at them.
    urls = written(written(urls).where("size(urls) > 0").withColumn("having", F.transform("known", having)))

    def step(weights: Column, _: Column) -> Column:
        margin = lambda u: F.aggregate(u["places"], F.lit(0.0), lambda total, place: total + weights[place])
        errors = F.transform("urls", lambda u: u["label"] - 1 / (1 + F.exp(-margin(u))))
        slope = lambda error, place: F.aggregate(F.col("having")[place], F.lit(0.0), lambda total, u: total + error[u]) / F.size("urls")
        moved = lambda error: F.transform(weights, lambda w, place: w * (1 - decay) + F.lit(rate) * slope(error, place))
        return F.transform(F.array(errors), moved)[0]

    start = F.transform("known", lambda _: F.lit(0.0))
    trained = urls.select("known", F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, step).alias("weights")).first()
    weights = [0.0] * BUCKETS
    for bucket, weight in zip(*trained) if trained else ():
        weights[bucket] = weight
    return weights


def unwanted_score(host: Column, path: Column, weights: list[float]) -> Column:
    """Probability from 0 to 1 that a URL is unwanted."""
    table = F.split(F.lit(" ".join(f"{w:.6g}" for w in weights)), " ").cast("array<double>")  # folded into a constant
    total = F.aggregate(url_features(host, path), F.lit(0.0), lambda total, bucket: total + table[bucket])
    return 1 / (1 + F.exp(-total))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], examples: DataFrame | None = None) -> DataFrame:
    """``page_id, host, path, rule, score, verdict`` for every row of ``pages`` (``page_id, url``).

    The longest fitting rule decides; where none fits, URLs that score 0.5 or more are
    blocked.  Null URLs and those without ``://`` have an empty host and path and are
    judged by these.  Repeated rows get equal results; other columns are not read.
    """
    weights = fit(default_examples(pages.sparkSession) if examples is None else examples)
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    scored = parts.withColumns({"found": matching_rule(F.col("host"), F.col("path"), rules), "score": unwanted_score(F.col("host"), F.col("path"), weights)})
    learnt = F.when(F.col("score") >= 0.5, BLOCK).otherwise(ALLOW)
    return scored.select("page_id", "host", "path", "found.rule", "score", F.coalesce("found.verdict", learnt).alias("verdict"))
