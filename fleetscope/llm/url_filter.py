"""URL filter: rules for hosts and paths, and a classifier for the URLs that no rule settles."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.sources.tables import read_table

#: Verdict by rule: a host (with its subdomains), then the start of the path.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
#: Characters in a gram, and the number of hashed features.
GRAM = 3
FEATURES = 1 << 15
#: At most so many labelled URLs are used for training, those with the least hash.
TRAINING_URLS = 20_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_host_and_path(urls: DataFrame) -> DataFrame:
    """Add host (ASCII letters in lower case) and path; both are empty for a URL that is null or lacks ``://``."""
    part = lambda pattern: F.coalesce(F.regexp_extract("url", r"(?s)^.*?://" + pattern, 1), F.lit(""))
    return urls.withColumns({"host": F.translate(part("([^/?#]*)"), UPPER, LOWER), "path": part("[^/?#]*([^?#]*)")})


def matching_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits host and path, or null."""
    column = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        host, slash, path = rule.partition("/")
        fits = (F.col("host") == host) | F.endswith("host", F.lit("." + host))
        column = F.when(fits & F.startswith("path", F.lit(slash + path)), F.lit(rule)).otherwise(column)
    return column


def _features(urls: DataFrame) -> DataFrame:
    """Hashed character grams; those of the host and of the path are told apart by their first letter."""
    grams = lambda c, mark: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(c) - GRAM + 3, F.lit(1))), lambda i: F.concat(F.lit(mark), F.substring(F.concat(F.lit("^"), c, F.lit("$")), i, F.lit(GRAM)))
    )
    tokens = urls.withColumn("grams", F.concat(grams(F.col("host"), "h"), grams(F.col("path"), "p")))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features").transform(tokens)


def fit_url_classifier(labelled: DataFrame, most: int = TRAINING_URLS) -> LogisticRegressionModel:
    """Logistic regression on (url, verdict) rows, verdict being allow or block; other verdicts and repeats are ignored.

    With one class it always answers that class; without labels it allows everything.
    """
    urls = with_host_and_path(labelled.where("verdict IN ('allow', 'block')").select("url", "verdict"))
    chosen = urls.select("host", "path", "verdict").distinct().orderBy(F.xxhash64("host", "path"), "host", "path", "verdict").limit(most)
    if chosen.isEmpty():
        chosen = labelled.sparkSession.sql("SELECT '' AS host, '' AS path, 'allow' AS verdict")
    rows = _features(chosen).select("features", (F.col("verdict") == "allow").cast("double").alias("label"))
    return LogisticRegression(regParam=1e-3, maxIter=30).fit(rows)


def judge_urls(pages: DataFrame, model: LogisticRegressionModel, rules: dict[str, str] = RULES) -> DataFrame:
    """One row per page: page_id, host, path, rule (null if none fits), verdict (the rule's, else the model's).

    Null and malformed URLs have an empty host and path, and go to the model. Other columns are ignored.
    """
    urls = with_host_and_path(pages.select("page_id", "url")).withColumn("rule", matching_rule(rules))
    by_rule = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair))[F.col("rule")]
    by_model = F.when(F.col("prediction") == 1, "allow").otherwise("block")
    return model.transform(_features(urls)).select("page_id", "host", "path", "rule", F.coalesce(by_rule, by_model).alias("verdict"))


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on every page's URL. The rules label the training URLs: those that one of them settles."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    urls = with_host_and_path(pages).withColumn("rule", matching_rule(RULES)).where("rule IS NOT NULL")
    labelled = urls.select("url", F.create_map(*(F.lit(x) for pair in RULES.items() for x in pair))[F.col("rule")].alias("verdict"))
    return judge_urls(pages, fit_url_classifier(labelled))
