"""Allow or block web addresses: host and path rules first, a learned classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of host
and path. It is fitted on a small table of labelled addresses and then judges
every address no rule covers.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosewise.llm.columns import ascii_lower, bind
from dosewise.llm.labelled_urls import labelled_urls

#: Labelled addresses the classifier learns from at most, and the size of its feature space. In a
#: smaller one, n-grams of harmless names fall on those of blocked ones.
TRAINING_ROWS = 20_000
FEATURES = 1 << 16
GRAM = 4


class Rule(NamedTuple):
    """``verdict`` for a host with its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


def host_of(url: Column) -> Column:
    """Host after the first ``://``, A-Z lower-cased; empty without ``://`` or for null."""
    return ascii_lower(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0))


def path_of(url: Column) -> Column:
    """Path after the host up to ``?``, ``#`` or the end; empty without ``://`` or for null."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """``struct(rule, verdict)`` of the longest rule that fits; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        hit = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, hit).otherwise(found)
    return found


def _grams(text: Column, mark: str) -> Column:
    """Character n-grams with a start and end sign, marked as host or path; all digits count as 0, as page numbers mean nothing."""
    return bind(
        F.split(F.concat(F.lit("^"), F.translate(text, "123456789", "0" * 9), F.lit("$$$")), ""),
        lambda c: F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(c) - GRAM, F.lit(0))),
            lambda i: F.concat(F.lit(mark), F.array_join(F.slice(c, i + 1, GRAM), "")),
        ),
    )


def _featured(df: DataFrame) -> DataFrame:
    return df.withColumn("_grams", F.concat(_grams(F.col("host"), "h"), _grams(F.col("path"), "p")))


def fit_url_classifier(labelled: DataFrame) -> PipelineModel | None:
    """Fit on ``labelled`` (host, path, blocked 0/1); None unless both classes occur.

    At most ``TRAINING_ROWS`` distinct addresses are used, chosen by hash so
    that reruns agree.
    """
    sample = (
        labelled.select("host", "path", F.col("blocked").cast("double").alias("blocked"))
        .where(F.col("blocked").isNotNull())
        .distinct()
        .orderBy(F.xxhash64("host", "path"), "host", "path", "blocked")
        .limit(TRAINING_ROWS)
    )
    ready = _featured(sample).cache()
    try:
        if ready.agg(F.count_distinct("blocked")).first()[0] < 2:
            return None
        hashed = HashingTF(inputCol="_grams", outputCol="_features", numFeatures=FEATURES, binary=True)
        regression = LogisticRegression(
            featuresCol="_features", labelCol="blocked", probabilityCol="_probability",
            rawPredictionCol="_raw", predictionCol="_predicted", maxIter=40, regParam=0.01,
        )
        return PipelineModel([hashed, regression.fit(hashed.transform(ready))])
    finally:
        ready.unpersist()


def filter_urls(pages: DataFrame, rules: list[Rule], labelled: DataFrame | None = None) -> DataFrame:
    """Judge every row of ``pages`` (page_id, url); other columns are ignored.

    Returns page_id, host, path, rule (the longest fitting rule, else null),
    verdict (``allow`` or ``block``) and block_score (the classifier's
    probability; null where a rule decides or nothing could be learned).
    ``labelled`` has host, path and blocked; by default it is the library's own
    table. Addresses that the rules decide are not learned from: they would
    only teach the rules' hosts and paths again. Null urls and urls without ``://``
    have an empty host and path and go to the classifier; without a
    classifier they are allowed. Repeated rows stay repeated.
    """
    url = F.col("url")
    parts = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path")).withColumn(
        "_hit", longest_rule(F.col("host"), F.col("path"), rules)
    )
    if labelled is None:
        labelled = pages.sparkSession.createDataFrame(
            labelled_urls(), "name string, host string, path string, blocked int"
        )
    model = fit_url_classifier(labelled)
    if model is None:
        scored = parts.withColumn("_p", F.lit(None).cast("double"))
    else:
        scored = model.transform(_featured(parts)).withColumn("_p", vector_to_array("_probability")[1])
    own = F.when(F.col("_p") > 0.5, "block").otherwise("allow")
    return scored.select(
        "page_id", "host", "path",
        F.col("_hit.rule").alias("rule"),
        F.coalesce(F.col("_hit.verdict"), own).alias("verdict"),
        F.when(F.col("_hit").isNull(), F.col("_p")).alias("block_score"),
    )
