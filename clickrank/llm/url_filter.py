"""URL filter: domain rules first, then a classifier on hashed character n-grams.

Addresses that no rule fits are judged by a logistic regression over the
character n-grams of host and path, trained from a labelled table of site
names.  Splitting, hashing, training and scoring are all Spark SQL and
Spark ML, so nothing leaves the JVM.

Rules: the host runs from the first ``://`` to the next ``/``, ``?``, ``#`` or
the end, with A-Z lower-cased; the path runs on to ``?``, ``#`` or the end.  A
null address or one without ``://`` has an empty host and path, fits no rule
and is judged by the classifier like any other.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from pathlib import Path
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
GRAM_SIZES = (3, 4, 5)

#: Common kinds of sites that a text corpus leaves out, and ordinary ones (``site,unwanted``).
SITES_FILE = Path(__file__).with_name("labelled_sites.csv")


class Rule(NamedTuple):
    """``verdict`` for a host, its subdomains, and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def host_and_path(url: Column) -> tuple[Column, Column]:
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def known_sites(spark: SparkSession) -> DataFrame:
    """The site names that come with the library (``site, unwanted``)."""
    with SITES_FILE.open(newline="") as lines:
        return spark.createDataFrame([(row["site"], float(row["unwanted"])) for row in csv.DictReader(lines)], "site string, unwanted double")


def labelled_urls(sites: DataFrame) -> DataFrame:
    """Addresses to learn from (``url, unwanted``): all ``sites`` under the same endings and paths.

    Where ordinary sites are the larger part, an address that looks like neither is allowed.
    """
    endings = F.explode(F.array(*[F.lit(x) for x in (".com", ".net", ".org", ".example.com")]))
    paths = F.explode(F.array(*[F.lit(x) for x in ("", "/en/12", "/de/345.html", "/fr/6", "/es/78/", "/about")]))
    return (sites.select("site", "unwanted", endings.alias("ending")).select("*", paths.alias("path"))
            .select(F.concat(F.lit("https://www."), "site", "ending", "path").alias("url"), "unwanted"))


def _grams(host: Column, path: Column) -> Column:
    text = F.concat(F.lit("^"), host, path, F.lit("$"))

    def of_size(n: int) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - (n - 1), F.lit(1))),
                           lambda i: F.substr(text, i, F.lit(n)))

    return F.concat(*map(of_size, GRAM_SIZES))


def train(labelled: DataFrame, buckets: int = 1 << 14, regularisation: float = 0.01) -> PipelineModel:
    """Fit the classifier on ``url, unwanted`` (0 or 1)."""
    rows = labelled.select(_grams(*host_and_path(F.col("url"))).alias("grams"), "unwanted")
    return Pipeline(stages=[
        HashingTF(inputCol="grams", outputCol="features", numFeatures=buckets),
        LogisticRegression(featuresCol="features", labelCol="unwanted", predictionCol="blocked", regParam=regularisation,
                           maxIter=50),
    ]).fit(rows)


def judge_urls(pages: DataFrame, rules: Sequence[Rule], model: PipelineModel) -> DataFrame:
    """For each row of ``pages``: ``page_id, host, path, rule, verdict``.

    A rule fits its host and every subdomain when the path starts with the
    rule's path; the longest fitting rule wins and is returned as host and path,
    else ``rule`` is null and the classifier gives the verdict.
    """
    host, path = host_and_path(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    name, verdict = F.lit(None).cast("string"), F.when(F.col("blocked") == 1.0, BLOCK).otherwise(ALLOW)
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col("path").startswith(rule.path)
        name = F.when(fits, rule.host + rule.path).otherwise(name)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    scored = model.transform(split.withColumn("grams", _grams(F.col("host"), F.col("path"))))
    return scored.select("page_id", "host", "path", name.alias("rule"), verdict.alias("verdict"))
