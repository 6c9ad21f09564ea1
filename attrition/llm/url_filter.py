"""URL filter: list rules first, then the likelier of two character models.

Rules name a host and the start of a path, and fit the host's subdomains as well. The longest fitting
rule decides. Its URLs also train the filter: a variable-order Markov model of the accepted URLs, and
one of the rejected. The mean log-likelihood difference per character decides all other URLs, against a
threshold calibrated on the trained ones.

In each model, the chance of a character after the ORDER characters before it is smoothed with the
chance after one character less, down to single characters and an even chance. Contexts never seen add
nothing, so the order varies with what is known. Everything is counted and joined per distinct string
of characters, in DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.llm.frames import nested, shared_folder, stored, unnested
from attrition.sources.tables import read_table

ORDER = 4
SMOOTHING = 2.0

# Verdict, host and start of the path.
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in ASCII lower case, and path; both empty without `://`."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), upper, lower)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits, or nulls."""
    name = verdict = F.lit(None).cast("string")
    for kind, rule_host, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(start)
        name = F.when(fits, F.lit(rule_host + start)).otherwise(name)
        verdict = F.when(fits, F.lit(kind)).otherwise(verdict)
    return name, verdict


def gram_scores(grams: DataFrame, order: int, smoothing: float) -> DataFrame:
    """Log-likelihood difference (accepted less rejected) of the last character of each gram.

    `grams` has distinct grams of order + 1 characters with their counts in both kinds of URL.
    """
    scored = grams.select("gram", F.lit(1 / 256).alias("allow"), F.lit(1 / 256).alias("block"))
    for size in range(1, order + 2):
        counts = grams.groupBy(F.substring("gram", order + 2 - size, size).alias("part")).agg(
            F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked"))
        totals = counts.groupBy(F.substring("part", 1, size - 1).alias("context")).agg(
            F.sum("allowed").alias("all_allowed"), F.sum("blocked").alias("all_blocked"))
        scored = scored.withColumn("part", F.substring("gram", order + 2 - size, size)).join(counts, "part")
        scored = scored.withColumn("context", F.substring("part", 1, size - 1)).join(totals, "context")
        allow = (F.col("allowed") + smoothing * F.col("allow")) / (F.col("all_allowed") + smoothing)
        block = (F.col("blocked") + smoothing * F.col("block")) / (F.col("all_blocked") + smoothing)
        scored = scored.select("gram", allow.alias("allow"), block.alias("block"))
    return scored.select("gram", F.log(F.col("allow") / F.col("block")).alias("difference"))


def filter_urls(df: DataFrame, url: str = "url", rules: Sequence[tuple[str, str, str]] = RULES,
                order: int = ORDER, smoothing: float = SMOOTHING) -> DataFrame:
    """All rows and columns of `df` with the verdict on `url`.

    Adds `host`, `path`, `rule` (such as `net/`, null where none fits), `score` (mean difference per
    character; null without host and path) and `verdict` (`allow` or `block`). Null and malformed URLs
    have an empty host and path, and are allowed, as nothing speaks against them. So is all else where
    the rules fit no accepted or no rejected URL. Repeated rows get equal verdicts. Columns with the
    results' names are replaced.
    """
    host, path = host_and_path(F.col(f"`{url}`"))
    rows = nested(df, host=host, path=path)
    rule, known = fitting_rule(F.col("host"), F.col("path"), rules)
    rows = rows.withColumns({"rule": rule, "known": known, "site": F.concat("host", "path")})

    folder = shared_folder(df.sparkSession)
    sites = rows.filter("site != ''").groupBy("site", "known").agg(F.count("*").alias("n"))
    padded = F.concat(F.lit("\n" * order), F.col("site"))
    pieces = sites.withColumn("gram", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("site")), lambda i: F.substring(padded, i, F.lit(order + 1)))))
    pieces = pieces.groupBy("site", "known", "n", "gram").agg(F.count("*").alias("times"))
    weight = F.col("n") * F.col("times")
    grams = pieces.groupBy("gram").agg(
        F.sum(F.when(F.col("known") == "allow", weight).otherwise(0)).alias("allowed"),
        F.sum(F.when(F.col("known") == "block", weight).otherwise(0)).alias("blocked"))
    model = stored(gram_scores(stored(grams, folder, "grams"), order, smoothing), folder, "model")
    scores = pieces.join(model, "gram").groupBy("site", "known", "n").agg(
        (F.sum(F.col("difference") * F.col("times")) / F.sum("times")).alias("score"))
    scores = stored(scores, folder, "scores")

    # Where the two kinds' scores, taken as normally distributed, are equally many deviations away.
    def spread(kind: str) -> tuple[Column, Column]:
        own, n = F.col("known") == kind, F.col("n")
        mean = F.sum(F.when(own, n * F.col("score"))) / F.sum(F.when(own, n))
        square = F.sum(F.when(own, n * F.col("score") * F.col("score"))) / F.sum(F.when(own, n))
        return mean, F.sqrt(F.greatest(square - mean * mean, F.lit(1e-9)))

    (allow, allow_spread), (block, block_spread) = spread("allow"), spread("block")
    threshold = scores.agg(((allow * block_spread + block * allow_spread) / (allow_spread + block_spread))).first()[0]
    by_site = scores.groupBy("site").agg(F.first("score").alias("score"))
    judged = rows.join(by_site, "site", "left")
    decided = F.when(F.col("score") < F.lit(threshold), "block").otherwise("allow")
    return unnested(judged, host=F.col("host"), path=F.col("path"), rule=F.col("rule"), score=F.col("score"),
                    verdict=F.coalesce("known", decided))


def page_url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per page, the host and path of its URL, the rule that fits and the verdict."""
    return filter_urls(read_table(spark, base_dir, "pages").select("page_id", "url")).select(
        "page_id", "host", "path", "rule", "verdict", "score")
