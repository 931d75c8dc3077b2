"""URL filtering by host and path rules, with a character language-model ratio where no rule fits.

URLs that a rule accepts or rejects are the examples for two smoothed variable-order Markov models
of characters.  Each model mixes the counts of a character after its last one, two, three and four
characters, longer contexts weighing more the oftener they were seen.  A URL without a rule is
judged by the difference of its log-likelihoods under both models, divided by its length.  The
threshold lies between the mean differences of accepted and rejected examples, nearer to the one
that spreads less.  Digits all count as ``0``.

The models count every string of up to five characters exactly.  What a character adds to the difference
depends on it and the four before it, so it is worked out once for each such run in the corpus and joined to the URLs.

Host: after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased.  Path: from
there up to ``?``, ``#`` or the end.  Both are empty where the url is null or has no ``://``.  An empty
URL, and every URL while examples of either kind are missing, is allowed unless a rule blocks it.  Repeated rows
stay, each with the same verdict.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.tables import read_table
from encore.operators.joins import lookup_join
from encore.sources.checkpoints import cut_lineage

#: Verdict and rule: a host with all its subdomains, then the start of the path.
RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
         ("block", "net/es/"), ("block", "net/fr/"))
ORDER = 5
SMOOTHING = 2.0
PAD = "^"


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host and the path of a URL; empty strings where there are none."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = _lower_ascii(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1))
    return host, F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def matched_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null where none does."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for says, text in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, start = text.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def _subject(host: Column, path: Column) -> Column:
    """What the models read: padded so that the first character has a context too.

    Characters beyond the basic plane all count as one, as patterns would take them for two.
    """
    text = F.regexp_replace(F.regexp_replace(F.concat(host, path), "[0-9]", "0"), r"[^\x{0}-\x{FFFF}]", "\uFFFD")
    return F.concat(F.lit(PAD * (ORDER - 1)), text, F.lit("$"))


def _grams(subject: Column) -> Column:
    """Every run of ``ORDER`` characters, found in one pass over the text."""
    return F.regexp_extract_all(subject, F.lit(f"(?s)(?=(.{{{ORDER}}}))"), F.lit(1))


def count_strings(examples: DataFrame) -> DataFrame:
    """``chars``, and how often they end a run of characters in accepted (``yes``) and in rejected (``no``) examples.

    ``examples`` has ``subject`` and boolean ``accepted``.  The empty string counts all characters.
    """
    grams = (examples.select("accepted", F.explode(_grams(F.col("subject"))).alias("gram")).groupBy("gram")
             .agg(F.count_if("accepted").alias("yes"), F.count_if(~F.col("accepted")).alias("no")))
    ends = F.array(*[F.right("gram", F.lit(k)) for k in range(ORDER + 1)])
    return grams.select(F.explode(ends).alias("chars"), "yes", "no").groupBy("chars").agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"))


def gram_ratios(grams: DataFrame, counts: DataFrame) -> DataFrame:
    """``gram`` and ``value``: the log-likelihood difference of its last character after the others, for distinct ``grams``."""
    orders = F.explode(F.sequence(F.lit(1), F.lit(ORDER))).alias("order")
    parts = grams.select("gram", orders).withColumn("chars", F.right("gram", F.col("order")))
    parts = parts.withColumn("context", F.left("chars", F.col("order") - 1))
    parts = lookup_join(parts, counts, "chars", "left")
    parts = lookup_join(parts, counts.toDF("context", "context_yes", "context_no"), "context", "left")
    kinds = [f"{context}{kind}" for kind in ("yes", "no") for context in ("", "context_")]
    each = parts.groupBy("gram").agg(*[
        F.coalesce(F.max(F.when(F.col("order") == k, F.col(kind))), F.lit(0)).alias(f"{kind}_{k}") for kind in kinds for k in range(1, ORDER + 1)])

    def probability(kind: str) -> Column:
        """Of the last character after those before it; a context counts as often as its own characters occur."""
        p = F.lit(1 / 256)
        for k in range(1, ORDER + 1):
            times, context = F.col(f"{kind}_{k}"), F.col(f"context_{kind}_{k}")
            p = (times + SMOOTHING * p) / (F.greatest(context, times) + SMOOTHING)
        return p

    return each.select("gram", F.log(probability("yes") / probability("no")).alias("value"))


def url_ratios(urls: DataFrame) -> DataFrame:
    """``url_key`` and ``ratio``: the mean log-likelihood difference of a URL's characters between accepted and rejected URLs.

    ``urls`` has ``url_key``, ``subject`` and ``says``, the verdict of a rule or null.
    """
    counts = cut_lineage(count_strings(urls.where("says IS NOT NULL").select("subject", (F.col("says") == "allow").alias("accepted"))))
    spelled = urls.select("url_key", F.explode(_grams(F.col("subject"))).alias("gram"))
    values = cut_lineage(gram_ratios(spelled.select("gram").distinct(), counts))
    # The characters of a URL are together, so their mean is nearly complete before anything is shuffled.
    return lookup_join(spelled, values, "gram").groupBy("url_key").agg(F.avg("value").alias("ratio"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` (null where none fits) and ``verdict`` of every page, and its ``ratio``."""
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, says = matched_rule(F.col("host"), F.col("path"), rules)
    parts = parts.select("*", rule.alias("rule"), says.alias("says"), _subject(F.col("host"), F.col("path")).alias("subject"))
    # Repeated rows have one key and the same ratio.
    parts = parts.withColumn("url_key", F.struct(F.xxhash64("page_id", "subject").alias("a"), F.hash("subject").alias("b")))
    judged = parts.drop("subject").join(cut_lineage(url_ratios(parts)), "url_key")
    spread = {r["says"]: r for r in judged.where("says IS NOT NULL").groupBy("says").agg(
        F.avg("ratio").alias("mean"), F.stddev_pop("ratio").alias("sd")).collect()}
    threshold = float("-inf")
    if len(spread) == 2:
        yes, no = spread["allow"], spread["block"]
        width = yes["sd"] + no["sd"]
        share = no["sd"] / width if width else 0.5
        threshold = no["mean"] + share * (yes["mean"] - no["mean"])
    method = F.when((F.col("ratio") >= threshold) | ((F.col("host") == "") & (F.col("path") == "")), "allow").otherwise("block")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("says", method).alias("verdict"), "ratio")


def url_verdicts(spark: SparkSession, path: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge_urls(read_table(spark, path, "pages"))
