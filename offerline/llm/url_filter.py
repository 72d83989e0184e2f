"""Accept or reject URLs by rules and by a character language-model ratio.

URLs that a rule decides are the training data. For accepted and for rejected
URLs, character n-grams are counted over the whole table, and each becomes a
variable-order Markov model: every n-gram seen at least ``MIN_COUNT`` times is
kept, so the model grows with the table, and probabilities are smoothed with those of the next shorter context. A URL's score is the mean log
ratio of the two models per character, and the bar between accept and reject is
calibrated on the scores of the rule-decided URLs. Everything runs as DataFrame
expressions. The n-grams that make up at least ``COMMON_SHARE`` of the training
characters are at most ``MAX_ORDER / COMMON_SHARE`` rows and are sent to every
task; a URL's other n-grams meet the rest of the model in a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerline import session as sess

MAX_ORDER = 5
MIN_COUNT = 2
COMMON_SHARE = 1 / 20_000
SMOOTHING = 4.0
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
START, END = "\u0002", "\u0003"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host, its subdomains and every path that starts with ``path``."""

    host: str
    path: str
    allow: bool

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("org", "/", True),
    Rule("example.org", "/es/", False),
    Rule("example.org", "/en/1", False),
    Rule("com", "/fr/", True),
    Rule("com", "/de/", False),
)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """(name, allow) of the longest rule that fits, else nulls. Written as one
    expression, which suits lists of up to a few hundred rules."""
    name, allow = F.lit(None).cast("string"), F.lit(None).cast("boolean")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        name = F.when(fits, F.lit(rule.name)).otherwise(name)
        allow = F.when(fits, F.lit(rule.allow)).otherwise(allow)
    return name, allow


def grams(url: Column) -> Column:
    """All character n-grams of a URL up to ``MAX_ORDER``, with marks for its ends."""
    text = F.concat(F.lit(START), url, F.lit(END))

    def of_order(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.length(text) - (n - 1))
        return F.when(F.length(text) >= n, F.transform(starts, lambda i: F.substring(text, i, F.lit(n)))).otherwise(
            F.array().cast("array<string>")
        )

    return F.flatten(F.array(*[of_order(n) for n in range(1, MAX_ORDER + 1)]))


def train(labelled: DataFrame) -> DataFrame:
    """(gram, gain, common) from rows of (url, allow).

    ``gain`` is what a gram adds to the log ratio that its own suffix gives for
    its last character, so summing the gains of all of a URL's grams gives each
    character the ratio of its longest kept context.
    """
    counted = sess.materialize(
        labelled.select("allow", F.explode(grams(F.col("url"))).alias("gram")).groupBy("gram").agg(
            F.count_if("allow").cast("double").alias("yes"), F.count_if(~F.col("allow")).cast("double").alias("no")
        )
    )
    total = counted.filter(F.length("gram") == 1).agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"), F.count("*").alias("n")).first()
    yes, no, size = total["yes"] or 0.0, total["no"] or 0.0, total["n"] or 1
    kept = sess.materialize(counted.filter(F.col("yes") + F.col("no") >= MIN_COUNT).withColumn(
        "common", F.col("yes") + F.col("no") >= COMMON_SHARE * (yes + no)
    ))
    smooth = lambda n, base, of: (n + SMOOTHING * base) / (of + SMOOTHING)
    level = kept.filter(F.length("gram") == 1).select(
        "gram", "common", smooth(F.col("yes"), F.lit(1 / size), F.lit(yes)).alias("p"), smooth(F.col("no"), F.lit(1 / size), F.lit(no)).alias("q")
    ).withColumn("gain", F.log(F.col("p") / F.col("q")))
    model = level
    context = kept.select(F.col("gram").alias("context"), F.col("yes").alias("yes_of"), F.col("no").alias("no_of"))
    for n in range(2, MAX_ORDER + 1):
        shorter = level.select(F.col("gram").alias("suffix"), F.col("p").alias("p0"), F.col("q").alias("q0"))
        level = (
            kept.filter(F.length("gram") == n)
            .withColumn("context", F.substring("gram", 1, n - 1)).withColumn("suffix", F.substring("gram", 2, n - 1))
            .join(context, "context").join(shorter, "suffix")
            .select("gram", "common", "p0", "q0", smooth(F.col("yes"), F.col("p0"), F.col("yes_of")).alias("p"),
                    smooth(F.col("no"), F.col("q0"), F.col("no_of")).alias("q"))
            .withColumn("gain", F.log(F.col("p") / F.col("q")) - F.log(F.col("p0") / F.col("q0")))
        )
        model = model.unionByName(level.select("gram", "common", "p", "q", "gain"))
    return sess.materialize(model.select("gram", "gain", "common"))


def score_urls(urls: DataFrame, model: DataFrame) -> DataFrame:
    """(url, score) for distinct, non-null URLs: the mean log ratio per character."""
    # 128 bits stand for the URL, so that its text is not shuffled with each n-gram.
    keyed = urls.select("url", F.xxhash64("url").alias("k"), F.xxhash64(F.lit(1), "url").alias("l"))
    common = model.filter("common").select("gram", "gain")
    parts = keyed.select("k", "l", F.explode(grams(F.col("url"))).alias("gram")).join(F.broadcast(common), "gram", "left")
    rare = parts.filter("gain IS NULL").drop("gain").join(model.filter("NOT common").select("gram", "gain"), "gram")
    gains = parts.filter("gain IS NOT NULL").groupBy("k", "l").agg(F.sum("gain").alias("gain")).unionByName(
        rare.groupBy("k", "l").agg(F.sum("gain").alias("gain"))
    ).groupBy("k", "l").agg(F.sum("gain").alias("gain"))
    return keyed.join(gains, ["k", "l"], "left").select(
        "url", (F.coalesce("gain", F.lit(0.0)) / (F.length("url") + 1)).alias("score")
    )


def judge(pages: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, score) for rows of (page_id, url).

    Equal URLs get equal verdicts. A null URL is blocked unless a rule says
    otherwise, since there is nothing to fetch. If the rules accept or reject
    no URL at all, every other URL is allowed.
    """
    read = pages.select("page_id", F.col("url").cast("string"))
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    name, allow = longest_rule(F.col("host"), F.col("path"), rules)
    parsed = read.withColumns({"host": host, "path": path}).withColumns({"rule": name, "allow": allow})
    model = train(parsed.filter("url IS NOT NULL AND allow IS NOT NULL").select("url", "allow"))
    scored = sess.materialize(score_urls(parsed.filter("url IS NOT NULL").select("url").distinct(), model))
    judged = parsed.join(scored, "url", "left")
    side = {r["allow"]: r for r in judged.filter("score IS NOT NULL AND allow IS NOT NULL").groupBy("allow").agg(
        F.avg("score").alias("mean"), F.stddev_pop("score").alias("spread")
    ).collect()}
    bar = float("-inf")
    if len(side) == 2:
        # As many spreads above the mean of rejected URLs as below that of accepted ones.
        yes, no = side[True], side[False]
        width = yes["spread"] + no["spread"]
        share = no["spread"] / width if width else 0.5
        bar = no["mean"] + share * (yes["mean"] - no["mean"])
    passed = F.coalesce(F.col("allow"), F.coalesce(F.col("score") >= F.lit(bar), F.lit(False)))
    return judged.select(
        "page_id", "host", "path", "rule", F.when(passed, "allow").otherwise("block").alias("verdict"), "score"
    )


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every crawled page's URL."""
    return judge(spark.read.parquet(f"{tables_dir}/pages.parquet"))
