"""Allow or block URLs by rules and, where none fits, by boosted trees.

The trees judge how a URL is written: its length, depth, digits, entropy,
parameters and how URLs with the same suffix were labelled.  They learn from
URLs that carry a label.  Everything here is a DataFrame expression or Spark's
own learner, so no row leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentia.llm.storage import stored

ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SAMPLE_URLS = 20_000
#: A labelled URL's suffix is judged by the labels of the other folds.
FOLDS = 5
FEATURES = ["url_length", "host_length", "depth", "digit_ratio", "entropy", "parameters", "suffix_blocked"]


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """After the first ``://`` up to a slash, question mark, hash or the end, in lower case; else empty."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """From the host's end up to a question mark, hash or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule for this host or a parent domain and this path; else null."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):  # the last one tested first
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        name = F.when(fits, F.lit(rule.name)).otherwise(name)
        verdict = F.when(fits, F.lit(rule.verdict)).otherwise(verdict)
    return name, verdict


def entropy(text: Column) -> Column:
    """Bits per character of a text's characters; 0 if empty."""
    size = F.length(text)
    letters = F.array_distinct(F.split(text, ""))
    shares = F.transform(letters, lambda c: (size - F.length(F.replace(text, c, F.lit("")))) / size)
    bits = F.aggregate(shares, F.lit(0.0), lambda total, p: total - p * F.log2(p))
    return F.when(size > 0, bits).otherwise(0.0)


def lexical_features(urls: DataFrame) -> DataFrame:
    """``urls`` (with url, host and path) and what the trees look at, but for the suffix statistics."""
    text = F.coalesce("url", F.lit(""))
    return urls.withColumns({
        "url_length": F.length(text),
        "host_length": F.length("host"),
        "depth": F.regexp_count("path", F.lit("/[^/]")),
        "digit_ratio": F.regexp_count(text, F.lit("[0-9]")) / F.greatest(F.length(text), F.lit(1)),
        "entropy": entropy(text),
        "parameters": F.regexp_count(text, F.lit("[?&][^?&#=]+=")),
        "suffix": F.substring_index("host", ".", -1),
    })


def suffix_labels(labelled: DataFrame) -> DataFrame:
    """Labelled and blocked URLs of each suffix, in all and by fold."""
    is_blocked = F.col("label") == BLOCK
    return labelled.groupBy("suffix").agg(
        F.count("*").alias("n"),
        F.count_if(is_blocked).alias("n_blocked"),
        F.array(*[F.count_if(F.col("fold") == i) for i in range(FOLDS)]).alias("by_fold"),
        F.array(*[F.count_if((F.col("fold") == i) & is_blocked) for i in range(FOLDS)]).alias("blocked_by_fold"),
    )


#: Share of blocked URLs of a suffix that nothing is known of.
NEUTRAL = 0.5


def with_suffix_labels(urls: DataFrame, suffixes: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``urls`` with the blocked share of their suffix, without the URL's own fold if it has one.

    Leaving out only the URL's own label would give that label away.  ``weights``
    make both labels count the same in all, whichever is more frequent.
    """

    def others(total: str, by_fold: str) -> Column:
        own = F.coalesce(F.get(F.col(by_fold), F.col("fold")), F.lit(0))
        return F.coalesce(F.col(total), F.lit(0)) - own

    blocked = others("n_blocked", "blocked_by_fold")
    allowed = (others("n", "by_fold") - blocked) * weights[ALLOW]
    blocked *= weights[BLOCK]
    return urls.join(suffixes, "suffix", "left").withColumn("suffix_blocked", (blocked + NEUTRAL) / (blocked + allowed + 1))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], label: Column | None = None, sample_urls: int = SAMPLE_URLS, seed: int = 11) -> DataFrame:
    """host, path, rule and verdict for every page_id.

    Needs ``page_id`` and ``url``; other columns are ignored unless ``label``
    uses them.  ``label`` gives allow, block or null for a URL and defaults to
    the verdict of its rule.  The trees learn from about ``sample_urls``
    labelled rows, chosen by a hash of page_id, and both labels weigh the same in all; what is known of a suffix comes
    from all labelled rows.  The longest rule that fits
    decides; else the trees do.  If the labels are all the same, so is the
    trees' verdict; without any it is allow.  A null url, or one without
    ``://``, has an empty host and path and is judged like any other.  Rows
    that repeat a page_id are judged one by one; an empty table gives an empty
    result.
    """
    parts = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), *([label.alias("label")] if label is not None else []))
    name, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    judged = parts.withColumns({"rule": name, "ruled": verdict})
    judged = judged.withColumn("label", F.col("label" if label is not None else "ruled"))
    fold = F.pmod(F.xxhash64("page_id", F.lit(seed + 1)), F.lit(FOLDS)).cast("int")
    judged = judged.withColumn("fold", F.when(F.col("label").isin(ALLOW, BLOCK), fold))
    labelled = judged.filter(F.col("label").isin(ALLOW, BLOCK))
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(counts) < 2:
        return judged.select("page_id", "host", "path", "rule", F.coalesce("ruled", F.lit(next(iter(counts), ALLOW))).alias("verdict"))

    weights = {name: sum(counts.values()) / 2 / n for name, n in counts.items()}
    share = min(1.0, sample_urls / sum(counts.values()))
    draw = F.pmod(F.xxhash64("page_id", F.lit(seed)), F.lit(1 << 20)) / (1 << 20)
    blocked = (F.col("label") == BLOCK).cast("double")
    sample = lexical_features(labelled.filter(draw < share)).withColumn("blocked", blocked).limit(2 * sample_urls)
    suffixes = stored(suffix_labels(lexical_features(labelled)), "url-suffixes")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    sample = with_suffix_labels(sample, suffixes, weights)
    # Seen once more without its suffix, each URL also teaches how to judge suffixes that no label has.
    sample = sample.unionByName(sample.withColumn("suffix_blocked", F.lit(NEUTRAL)))
    weight = F.when(F.col("label") == BLOCK, weights[BLOCK]).otherwise(weights[ALLOW])
    known = assembler.transform(sample).select("features", "blocked", weight.alias("weight")).coalesce(2).persist()
    trees = GBTClassifier(labelCol="blocked", weightCol="weight", maxIter=15, maxDepth=4, seed=seed, cacheNodeIds=False).fit(known)
    known.unpersist()

    rows = with_suffix_labels(lexical_features(judged), suffixes, weights)
    scored = trees.transform(assembler.transform(rows)).withColumn("block_score", vector_to_array("probability")[1])
    return scored.select(
        "page_id", "host", "path", "rule",
        F.coalesce("ruled", F.when(F.col("block_score") > 0.5, F.lit(BLOCK)).otherwise(F.lit(ALLOW))).alias("verdict"),
        "block_score",
    )
