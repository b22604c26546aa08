"""URL filter: host rules first, then a ratio of two character language models.

Two smoothed variable-order Markov models are taught: one by sites whose host holds a word
known from unwanted sites, one by the other sites that no rule blocks. A site is a host with
a path in which digits are alike, so that hosts count by their variety, not by their pages.
A URL without a rule is judged by the difference of its site's log-likelihoods per character.
Hosts are dealt into folds, and each is judged by models that its own fold did not teach:
a host never vouches for itself, and the threshold is calibrated on honest ratios.
Everything is expressed with DataFrame functions.

Each character is predicted from the longest context that was taught. That estimate is
written as a sum of steps, one for every context length, so a site's ratio is the plain sum
of one weight per n-gram it holds: a join and an aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from winscore.llm.runtime import set_aside, written

#: n-grams of one character up to this many; the last character is the one predicted.
ORDER = 5
#: Weight of the shorter context's estimate in each smoothing step.
PRIOR = 2.0
ALPHABET = 64.0
START, END = "\x02", "\x03"
#: Parts that hosts are dealt into; each part is judged by models that the others taught.
FOLDS = 16
# Words in the host names of unwanted sites.
UNWANTED = ["adult", "ads", "bets", "casino", "pills", "porn", "spam", "viagra", "warez"]


@dataclass(frozen=True)
class HostRule:
    """``verdict`` for a host and its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = [
    HostRule("net", "/", "block"),
    HostRule("example.net", "/en/", "allow"),
    HostRule("example.com", "/de/", "block"),
    HostRule("org", "/fr/", "allow"),
]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def with_rules(urls: DataFrame, rules: list[HostRule]) -> DataFrame:
    """Add ``rule``, the longest rule that fits host and path, and its ``rule_verdict``."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.name)):
        in_host = (F.col("host") == r.host) | F.col("host").endswith("." + r.host)
        fits = in_host & F.col("path").startswith(r.path)
        name, verdict = F.when(fits, r.name).otherwise(name), F.when(fits, r.verdict).otherwise(verdict)
    return urls.withColumn("rule", name).withColumn("rule_verdict", verdict)


def url_site(host: Column, path: Column) -> Column:
    """Host and path, lower-cased, with every number as 0."""
    return F.regexp_replace(F.lower(F.concat(host, path)), "[0-9]+", "0")


def site_ngrams(site: Column) -> Column:
    """All n-grams of 1 to ``ORDER`` characters of a site between its start and end marks."""
    text = F.concat(F.lit(START * (ORDER - 1)), site, F.lit(END))
    ends = F.sequence(F.lit(ORDER), F.length(text))

    def ending_at(end: Column) -> Column:
        return F.array(*[F.substring(text, end - n + 1, F.lit(n)) for n in range(1, ORDER + 1)])

    return F.flatten(F.transform(ends, ending_at))


def _counts_without_fold(taught: DataFrame) -> DataFrame:
    """Per fold and n-gram, how often the sites of all other folds hold it: gram, fold, yes, no."""
    grams = taught.select("fold", F.explode(site_ngrams(F.col("site"))).alias("gram"), F.col("accepted").cast("int").alias("yes"))
    own = grams.groupBy("gram", "fold").agg(F.sum("yes").alias("yes"), F.sum(1 - F.col("yes")).alias("no"))
    by_fold = F.map_from_entries(F.collect_list(F.struct("fold", F.struct("yes", "no")))).alias("own")
    every = own.groupBy("gram").agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"), by_fold)
    every = every.select("*", F.explode(F.sequence(F.lit(0), F.lit(FOLDS - 1))).alias("fold"))
    left = [(F.col(c) - F.coalesce(F.expr(f"own[fold].{c}"), F.lit(0))).alias(c) for c in ("yes", "no")]
    return every.select("gram", "fold", *left).where("yes + no > 0")


def ngram_weights(taught: DataFrame) -> DataFrame:
    """What each n-gram adds to the log-ratio of the predicted character: fold, gram, weight.

    ``taught`` has one row per site with ``site``, ``fold`` and ``accepted``. In both models
    the estimate of a longer context is smoothed with that of the next shorter one; an
    n-gram's weight is the difference the longer context makes to the ratio.
    """
    counts = written(_counts_without_fold(taught), "url-ngrams")
    context = Window.partitionBy("fold", F.length("gram"), F.expr("left(gram, length(gram) - 1)"))
    totals = written(counts.select("*", *[F.sum(c).over(context).alias(f"{c}_context") for c in ("yes", "no")]), "url-contexts")
    levels = []
    for n in range(1, ORDER + 1):
        own = totals.where(F.length("gram") == n).withColumn("shorter", F.expr("substring(gram, 2)"))
        if n == 1:
            own = own.select("*", F.lit(1 / ALPHABET).alias("yes_below"), F.lit(1 / ALPHABET).alias("no_below"))
        else:
            below = levels[-1].select("fold", F.col("gram").alias("shorter"), F.col("p_yes").alias("yes_below"), F.col("p_no").alias("no_below"))
            own = own.join(below, ["fold", "shorter"])
        estimates = [
            ((F.col(c) + PRIOR * F.col(f"{c}_below")) / (F.col(f"{c}_context") + PRIOR)).alias(f"p_{c}") for c in ("yes", "no")
        ]
        levels.append(own.select("fold", "gram", "yes_below", "no_below", *estimates))
    step = F.log(F.col("p_yes") / F.col("p_no")) - F.log(F.col("yes_below") / F.col("no_below"))
    return written(reduce(DataFrame.union, levels).select("fold", "gram", step.alias("weight")), "url-weights")


def log_ratios(sites: DataFrame, weights: DataFrame) -> DataFrame:
    """Per distinct ``site`` and ``fold``: log-likelihood ratio per character, positive for accepted-looking sites."""
    grams = sites.select("site", "fold", F.explode(site_ngrams(F.col("site"))).alias("gram"))
    sums = grams.join(weights, ["fold", "gram"], "left").groupBy("site", "fold").agg(F.sum(F.coalesce("weight", F.lit(0.0))).alias("total"))
    return sums.select("site", "fold", (F.col("total") / (F.length("site") + 1)).alias("log_ratio"))


def _threshold(taught: DataFrame) -> float:
    """Between the mean ratios of accepted and rejected URLs, nearer to the kind that varies less."""
    found = {
        r["accepted"]: (r["mean"], r["spread"] + 1e-6)
        for r in taught.groupBy("accepted")
        .agg(F.avg("log_ratio").alias("mean"), F.stddev_pop("log_ratio").alias("spread"))
        .collect()
    }
    if len(found) < 2:
        return float("-inf")
    (accepted, wide_a), (rejected, wide_r) = found[True], found[False]
    return (accepted * wide_r + rejected * wide_a) / (wide_a + wide_r)


def judge_urls(pages: DataFrame, rules: list[HostRule] = RULES, unwanted: list[str] = UNWANTED) -> DataFrame:
    """The pages with host, path, rule, verdict and ``log_ratio``.

    ``verdict`` is the rule's, else ``allow`` where the log-likelihood ratio per character
    reaches the calibrated threshold. Without taught sites of both kinds there is nothing to
    compare, and URLs without a rule are allowed; so are URLs without a host, null ones
    included. Input columns with the names of added ones are replaced, and repeated rows are kept.
    """
    pages, renamed = set_aside(pages.drop("host", "path", "rule", "rule_verdict", "log_ratio", "verdict"), ["site", "fold"])
    ruled = with_rules(pages.withColumn("host", url_host(F.col("url"))).withColumn("path", url_path(F.col("url"))), rules)
    ruled = ruled.withColumn("site", url_site(F.col("host"), F.col("path"))).withColumn("fold", F.pmod(F.xxhash64("host"), F.lit(FOLDS)).cast("int"))
    bad = F.col("host").rlike(rf"(^|[.-])({'|'.join(unwanted)})([.-]|$)") if unwanted else F.lit(False)
    kind = F.when(bad, False).when(~F.col("rule_verdict").eqNullSafe(F.lit("block")), True)
    sites = ruled.where("host != ''").groupBy("site", "fold").agg(F.min(kind).alias("accepted"))
    sites = written(sites, "url-sites").repartition(int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")), "site")
    ratios = written(log_ratios(sites, ngram_weights(sites.where("accepted is not null"))), "url-ratios")
    threshold = _threshold(sites.where("accepted is not null").join(ratios, ["site", "fold"]))
    by_ratio = F.when(F.coalesce("log_ratio", F.lit(float("inf"))) >= threshold, "allow").otherwise("block")
    scored = ruled.join(ratios, ["site", "fold"], "left").withColumn("verdict", F.coalesce("rule_verdict", by_ratio))
    return scored.drop("site", "fold", "rule_verdict").withColumnsRenamed(renamed)


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule and verdict for the URL of every page of the folder."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "log_ratio")
