"""URL filtering: hand-written rules first, then logistic regression on hashed character n-grams of host and path.

Parsing, features, gradients and scores are all built-in Spark expressions. Classification takes a single scan of the
URLs and no shuffle, so it is unaffected by host skew.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.errors import InputError, require_choice, require_columns, require_count
from tillcast.llm.expressions import bind, lower_ascii
from tillcast.llm.sampling import hash_sample
from tillcast.runtime import checkpoint

ALLOW, BLOCK = "allow", "block"

# The weights are embedded in the query plan, so the bucket count is capped.
MAX_BUCKETS = 2**18

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_EXAMPLES_PER_TASK = 10_000
_MOMENTUM = 0.8
_FIXED_POINT_SCALE = 2.0**32


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on a lower-case host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        require_choice(self.verdict, (ALLOW, BLOCK), "verdict")

    @property
    def name(self) -> str:
        """The host and path together, such as ``example.org/es/``."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches a URL."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlTrainingSettings:
    """Training settings for the classifier, which uses a hash sample of at most ``max_examples`` labelled URLs."""

    ngram_sizes: Sequence[int] = (3, 4, 5)
    buckets: int = 2**14
    max_examples: int = 100_000
    steps: int = 16
    learning_rate: float = 0.3
    l2_penalty: float = 1e-5

    def __post_init__(self) -> None:
        if not 0 < self.buckets <= MAX_BUCKETS:
            raise InputError(
                f"The buckets must number from 1 to {MAX_BUCKETS}, not {self.buckets}."
            )
        for size in self.ngram_sizes:
            require_count(size, "n-gram size")
        require_count(self.max_examples, "number of examples")
        require_count(self.steps, "number of steps")


@dataclass(frozen=True)
class UrlClassifier:
    """Logistic regression with one weight per n-gram hash bucket, followed by the intercept."""

    ngram_sizes: Sequence[int]
    weights: Sequence[float]

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        settings: UrlTrainingSettings = UrlTrainingSettings(),
    ) -> Self:
        """Train on ``url`` and ``blocked`` using AdaGrad with momentum, aggregating each step's gradient in Spark.

        Rows with nulls are dropped and the rest are deduplicated. With no training examples, every URL scores 0.5.
        """
        examples_df, num_examples = _build_training_examples(labelled_df, settings)
        weights, squared_grad_sums, velocities = (
            [0.0] * (settings.buckets + 1) for _ in range(3)
        )
        for _ in range(settings.steps if num_examples else 0):
            for bucket, grad_sum in _gradient(examples_df, weights).items():
                grad = grad_sum / num_examples + settings.l2_penalty * weights[bucket]
                squared_grad_sums[bucket] += grad**2
                velocities[bucket] = _MOMENTUM * velocities[bucket] + grad / math.sqrt(
                    squared_grad_sums[bucket] + 1e-6
                )
                weights[bucket] -= settings.learning_rate * velocities[bucket]
        return cls(settings.ngram_sizes, weights)

    def score(self, host: Column, path: Column) -> Column:
        """Return the probability that a URL should be blocked."""
        ngrams = _hash_ngrams(host, path, self.ngram_sizes, len(self.weights) - 1)
        return bind(
            ngrams, lambda features: _predict_probability(features, self.weights)
        )


def classify_urls(
    pages: DataFrame, classifier: UrlClassifier, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Add or overwrite the ``host``, ``path``, ``rule``, ``score`` and ``verdict`` columns.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, ``rule`` is null and URLs
    scoring above 0.5 are blocked. A ``url`` that is null or lacks ``://`` has an empty host and path. Each verdict
    depends only on the row's full URL, so duplicates get the same result. Empty input produces empty output.
    """
    require_columns(pages, ["url"], "the pages")
    host, path = F.col("host"), F.col("path")
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    rule_names = [F.when(rule.fits(host, path), rule.name) for rule in sorted_rules]
    rule_verdicts = [
        F.when(rule.fits(host, path), rule.verdict) for rule in sorted_rules
    ]
    return (
        pages.withColumns(parse_host_and_path(F.col("url")))
        .withColumn("rule", F.coalesce(*rule_names, F.lit(None).cast("string")))
        .withColumn("score", classifier.score(host, path))
        .withColumn(
            "verdict",
            F.coalesce(
                *rule_verdicts, F.when(F.col("score") > 0.5, BLOCK), F.lit(ALLOW)
            ),
        )
    )


def parse_host_and_path(url: Column) -> dict[str, Column]:
    """Extract the ASCII-lower-cased host and the path after the first ``://``, excluding any query or fragment."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return {"host": lower_ascii(host), "path": path}


def _hash_ngrams(
    host: Column, path: Column, ngram_sizes: Sequence[int], num_buckets: int
) -> Column:
    def hash_component(name: str, component: Column) -> Column:
        padded = F.concat(F.lit("^"), component, F.lit("$"))
        ngrams = F.concat(
            *[
                F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{size}}}))."), 1)
                for size in ngram_sizes
            ]
        )
        return F.transform(
            ngrams, lambda ngram: F.pmod(F.hash(F.lit(name), ngram), num_buckets)
        )

    return F.array_union(hash_component("host", host), hash_component("path", path))


def _feature_value(features: Column) -> Column:
    """Return the value of each active feature after L2-normalising the URL's feature vector."""
    return 1 / F.sqrt(F.greatest(F.size(features), F.lit(1)))


def _predict_probability(features: Column, weights: Sequence[float]) -> Column:
    # Catalyst constant-folds the JSON into one array literal, which is far cheaper to build than a literal per weight.
    weight_array = F.from_json(F.lit(json.dumps(list(weights))), "array<double>")
    weight_sum = F.aggregate(
        features, F.lit(0.0), lambda acc, bucket: acc + F.get(weight_array, bucket)
    )
    return 1 / (1 + F.exp(-(weights[-1] + weight_sum * _feature_value(features))))


def _build_training_examples(
    labelled_df: DataFrame, settings: UrlTrainingSettings
) -> tuple[DataFrame, int]:
    require_columns(labelled_df, ("url", "blocked"), "the labelled URLs")
    distinct_df = (
        labelled_df.select(
            "url", F.col("blocked").cast("boolean").cast("int").alias("label")
        )
        .dropna()
        .distinct()
    )
    sample_df = checkpoint(
        hash_sample(distinct_df, settings.max_examples, "url", "label")
    )
    num_examples = sample_df.count()
    num_partitions = 1 + num_examples // _EXAMPLES_PER_TASK
    parsed_df = sample_df.repartition(num_partitions).withColumns(
        parse_host_and_path(F.col("url"))
    )
    features = _hash_ngrams(
        F.col("host"), F.col("path"), settings.ngram_sizes, settings.buckets
    )
    # Coalescing to the same partition count lets Spark skip each step's shuffle when there is a single partition.
    return (
        checkpoint(parsed_df.select(features.alias("features"), "label")).coalesce(
            num_partitions
        ),
        num_examples,
    )


def _gradient(examples_df: DataFrame, weights: Sequence[float]) -> dict[int, float]:
    """Sum the log-loss gradient per bucket. Fixed-point arithmetic makes the sums independent of row order."""
    features = F.col("features")
    intercept_index = len(weights) - 1
    error = (
        _predict_probability(features, weights) - F.col("label")
    ) * _FIXED_POINT_SCALE
    errors_df = examples_df.select(
        features, error.alias("error"), _feature_value(features).alias("value")
    )
    exploded_df = errors_df.select(
        "error",
        "value",
        F.explode(F.array_append(features, intercept_index)).alias("bucket"),
    )
    grad = F.col("error") * F.when(F.col("bucket") == intercept_index, 1.0).otherwise(
        F.col("value")
    )
    grad_sums_df = exploded_df.groupBy("bucket").agg(F.sum(grad.cast("long")))
    return {
        bucket: grad_sum / _FIXED_POINT_SCALE
        for bucket, grad_sum in grad_sums_df.collect()
    }
