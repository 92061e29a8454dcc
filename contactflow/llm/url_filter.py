"""URL filter: fixed rules first, a logistic regression on character n-grams for the rest.

The labelled table may be as small as the one that ``labelled_urls`` makes.
Everything is an expression or a Spark ML transformer, so URLs never leave the
JVM. A rule names a host and the start of a path, such as ``example.net/en/``; it
fits the host and all its subdomains, and the longest fitting rule decides.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES = 1 << 14
GRAM = 3


#: Words in names of sites that a text corpus should leave out, and of ordinary sites.
UNWANTED = ("adult adserver ads banner bets betting casino cheap click clickbait crack darknet escort farm free gambling hookup jackpot "
            "keygen loans lotto nude payday pharmacy pills poker popup porn prize replica sex slots spam track tracker viagra warez win xxx").split()
ORDINARY = ("archive art bakery books cinema city clinic college docs family football forum garden gazette hiking history hotel kitchen "
            "lake library magazine maps market mountain museum music news notes observatory orchestra paper photo physics poems press railway "
            "recipes research river school science shop stories studio support teacher theatre travel university valley village weather wiki "
            "building cooking education election engineering evening fiction heritage housing method morning mother nation network "
            "nothing other painting reading station theory thermal thing thinking training weathering wellington writing").split()


class Rule(NamedTuple):
    verdict: str
    prefix: str


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null and for URLs without ``://``."""
    at = F.locate("://", F.coalesce(url, F.lit("")))
    rest = F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^([^/?#]*)", 1)
    return (F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def _fits(rule: Rule, host: Column, path: Column) -> Column:
    name, slash, start = rule.prefix.partition("/")
    return ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)


def _features(urls: DataFrame) -> DataFrame:
    """Counts of hashed three-character sequences of host and path, all digits alike."""
    marked = F.translate(F.concat(F.lit("^"), "host", F.lit("$"), "path", F.lit("$$")), string.digits, "0" * 10)
    grams = F.transform(F.sequence(F.lit(1), F.length("__url") - GRAM + 1), lambda i: F.col("__url").substr(i, F.lit(GRAM)))
    return (HashingTF(numFeatures=FEATURES, inputCol="__grams", outputCol="__features")
            .transform(urls.withColumn("__url", marked).withColumn("__grams", grams)).drop("__url", "__grams"))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """A small labelled table to start with: ``url`` and ``blocked``, made of words in site names.

    Unwanted words stand alone or in pairs, ordinary ones also beside a
    neighbour, and there are more of them, so that a name unlike any of these
    is allowed.
    """
    sites = [(True, x) for x in UNWANTED] + [(True, f"{x}-{y}") for x, y in zip(UNWANTED, UNWANTED[7:] + UNWANTED[:7], strict=True)]
    for step in range(1, 5):
        sites += [(False, f"{x}{'-' if step % 2 else ''}{y}") for x, y in zip(ORDINARY, ORDINARY[step:] + ORDINARY[:step], strict=True)]
    places = ("http://www.{}.com/", "https://{}.org/en/12", "https://blog.{}.net/fr/3456/", "http://m.{}.com/de/78.html", "https://{}.org/es/901")
    return spark.createDataFrame([(place.format(site), blocked) for blocked, site in sites for place in places], "url string, blocked boolean")


def filter_urls(pages: DataFrame, rules: list[Rule], labelled: DataFrame, id_col: str = "page_id",
                url_col: str = "url", most_labelled: int = 4000) -> DataFrame:
    """Per page: its id, ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``.

    ``labelled`` holds known URLs (``url``, ``blocked`` boolean), of which about
    ``most_labelled`` train the model, drawn by a hash. Without any labelled URL,
    what no rule blocks is allowed.
    """
    host, path = url_parts(F.col("url"))
    urls = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")).select("id", host.alias("host"), path.alias("path"))
    longest = sorted(rules, key=lambda r: -len(r.prefix))
    fitting = [(r, _fits(r, F.col("host"), F.col("path"))) for r in longest]
    none = F.lit(None).cast("string")
    ruled = urls.withColumns({
        "rule": F.coalesce(*(F.when(fits, F.lit(r.prefix)) for r, fits in fitting), none),
        "by_rule": F.coalesce(*(F.when(fits, F.lit(r.verdict)) for r, fits in fitting), none)})
    known = labelled.filter("blocked is not null").select(host.alias("host"), path.alias("path"), F.col("blocked").cast("double").alias("label"))
    total = known.count()
    draw = F.pmod(F.xxhash64("host", "path"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, most_labelled / max(total, 1)))
    sample = _features(known.filter(draw)).select("label", "__features").coalesce(1)
    if total and not sample.isEmpty():
        model = LogisticRegression(featuresCol="__features", regParam=0.01, maxIter=30, predictionCol="__blocked",
                                   rawPredictionCol="", probabilityCol="").fit(sample)
        judged = model.transform(_features(ruled))
    else:
        judged = ruled.withColumn("__blocked", F.lit(0.0))
    by_model = F.when(F.col("__blocked") > 0.5, "block").otherwise("allow")
    return judged.select(F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("by_rule", by_model).alias("verdict"))
