"""Allow or block URLs: listed rules first, boosted trees for the rest.

A rule is a host and a path start, written together (``example.org/es/``).  It fits
its host and all subdomains if the URL's path begins with the rule's path; the
longest fitting rule decides.  URLs that a rule decides are the labelled examples
for gradient-boosted trees on lexical features, which judge all others.

A null URL and one without ``://`` has an empty host and path, fits no rule, and is
judged by the trees like any other.  Without both allowed and blocked examples there
is nothing to learn, and URLs without a rule are allowed.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.llm.columns import with_text_columns

SAMPLE_URLS = 20_000
ALLOW, BLOCK = "allow", "block"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z lower-cased) after the first ``://``, and the path that follows."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return lower, F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


_SPLIT = re.compile(r"^.*?://([^/?#]*)([^?#]*)(.*)$", re.S)


def _parts(url: str | None) -> tuple[str, str, str]:
    match = _SPLIT.match(url or "")
    return match.groups() if match else ("", "", url or "")


def _suffixes(url: str | None) -> tuple[str, str, str]:
    """Last host label, last two host labels, ending of the last path part."""
    host, path, _ = _parts(url)
    labels = host.lower().split(".")
    last = path.rstrip("/").rpartition("/")[2]
    return "h1 " + labels[-1], "h2 " + ".".join(labels[-2:]), "p " + re.sub(r"\d+", "0", last)[-6:]


def lexical_features(url: str | None, suffixes: dict[str, float], usual: float) -> list[float]:
    """Lengths, depth, digit ratio, entropy, parameter count and the share of blocked
    examples per suffix."""
    url = url or ""
    host, path, rest = _parts(url)
    size = max(len(url), 1)
    entropy = -sum(n / size * math.log2(n / size) for n in Counter(url).values())
    query = rest.partition("#")[0].lstrip("?")
    return [
        float(len(url)), float(len(host)), float(len(path)), float(path.count("/")), float(host.count(".")),
        float(host.count("-")), sum(c.isdigit() for c in url) / size, entropy,
        float(len([p for p in query.split("&") if p])), float("#" in rest),
        *[suffixes.get(s, usual) for s in _suffixes(url)],
    ]


class UrlTrees:
    """Boosted trees with their suffix statistics; ``trees`` is None if one verdict
    had no example."""

    def __init__(self, spark: SparkSession, examples: list[tuple[str | None, int]], rounds: int = 12, depth: int = 3):
        blocked, seen = Counter(), Counter()
        for url, label in examples:
            for suffix in _suffixes(url):
                seen[suffix] += 1
                blocked[suffix] += label
        self.usual = sum(label for _, label in examples) / max(len(examples), 1)
        self.suffixes = {s: (blocked[s] + 20 * self.usual) / (n + 20) for s, n in seen.items()}
        self.trees = None
        if 0 < self.usual < 1:
            rows = [(lexical_features(url, self.suffixes, self.usual), float(label)) for url, label in examples]
            table = spark.createDataFrame(rows, "features array<double>, label double")
            learner = GBTClassifier(maxIter=rounds, maxDepth=depth, seed=7)
            self.trees = learner.fit(table.withColumn("features", array_to_vector("features")))

    def judge(self, pages: DataFrame) -> DataFrame:
        """``pages`` with the column ``blocked`` (boolean)."""
        if self.trees is None:
            return pages.withColumn("blocked", F.lit(False))
        suffixes, usual = self.suffixes, self.usual

        def compute(urls):
            return [[lexical_features(url, suffixes, usual) for url in urls]]

        rows = with_text_columns(pages, "url", compute, "features array<double>")
        judged = self.trees.transform(rows.withColumn("features", array_to_vector("features")))
        return judged.withColumn("blocked", F.col("prediction") > 0.5).drop(
            "features", "rawPrediction", "probability", "prediction"
        )


def judge_urls(pages: DataFrame, rules: dict[str, str], sample: int = SAMPLE_URLS) -> DataFrame:
    """Per page: ``page_id``, ``host``, ``path``, ``rule`` (null if none fits) and
    ``verdict``.  The trees learn from about ``sample`` different URLs that a rule decides,
    picked by a hash of the URL from each verdict in proportion."""
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", "url").withColumns({"host": host, "path": path})
    ruled = parsed.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    blocking = F.col("rule").isin([r for r, verdict in rules.items() if verdict == BLOCK])
    labelled = ruled.where(F.col("rule").isNotNull()).select("url", blocking.cast("int").alias("label")).distinct()
    counts = {r.label: r.n for r in labelled.groupBy("label").agg(F.count("*").alias("n")).collect()}
    examples = []
    for label, n in sorted(counts.items()):
        share = math.ceil(sample * n / sum(counts.values()))  # at least one of each verdict
        examples += labelled.where(F.col("label") == label).orderBy(F.xxhash64("url"), "url").limit(share).collect()
    trees = UrlTrees(pages.sparkSession, [(r.url, r.label) for r in examples])
    decision = F.when(F.col("rule").isNotNull(), blocking).otherwise(F.col("blocked"))
    return trees.judge(ruled).select(
        "page_id", "host", "path", "rule", F.when(decision, F.lit(BLOCK)).otherwise(F.lit(ALLOW)).alias("verdict")
    )
