"""Allow or block pages by URL, applying rules first and falling back to gradient-boosted trees.

The model uses only lexical URL features and the block rates of labelled URLs with the same suffixes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    flatten,
    get,
    greatest,
    ifnull,
    length,
    lit,
    log1p,
    log2,
    posexplode,
    regexp_count,
    regexp_extract,
    replace,
    sort_array,
    split,
    struct,
    substring_index,
    translate,
    when,
    zeroifnull,
)

from sentifold.functions.draws import random_int
from sentifold.llm.frames import salted_join, materialize_table
from sentifold.operators.sampling import bounded_sample
from sentifold.settings import TRAINING_SEED

ALLOW, BLOCK = "allow", "block"

# Pseudo-count of URLs used to smooth a suffix's block rate towards the overall rate.
PRIOR_WEIGHT = 10
N_LABEL_FOLDS = 5

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a rule's verdict is '{ALLOW}' or '{BLOCK}', not '{self.verdict}'"
            )

    @property
    def name(self) -> str:
        """The concatenated host and path."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches a URL's host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def with_host_and_path(df: DataFrame) -> DataFrame:
    """Add ``host`` (ASCII-lowercased) and ``path``, parsed from ``url``. Both are empty if it has no ``://``."""
    host, path = (
        regexp_extract(ifnull("url", lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    letters = "abcdefghijklmnopqrstuvwxyz"
    return df.withColumns(
        {"host": translate(host, letters.upper(), letters), "path": path}
    )


def with_matching_rule(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``host``, ``path``, the longest matching ``rule`` and its ``rule_verdict``. Ties go to the first rule."""
    matches = [
        when(rule.fits(col("host"), col("path")), lit([rule.name, rule.verdict]))
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    longest_match = coalesce(*matches, lit(None).cast("array<string>"))
    return with_host_and_path(df).withColumns(
        {"rule": longest_match[0], "rule_verdict": longest_match[1]}
    )


def entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy of a text, in bits."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - length(replace(text, character)) / length(text)
        return acc - probability * log2(probability)

    characters = array_remove(array_distinct(split(text, "")), "")
    return aggregate(characters, lit(0.0), add_entropy_term)


def lexical_features() -> dict[str, Column]:
    """Return numeric feature expressions over the ``url``, ``host`` and ``path`` columns."""

    def count_matches(column: Column | str, pattern: str) -> Column:
        return regexp_count(column, lit(pattern))

    def match_ratio(column: str, pattern: str) -> Column:
        return count_matches(column, pattern) / greatest(length(column), lit(1))

    query = regexp_extract("url", r"^[^?#]*\?([^#]*)", 1)
    return {
        "length": length("url"),
        "host_length": length("host"),
        "query_length": length(query),
        "host_depth": count_matches("host", r"[^.]+"),
        "path_depth": count_matches("path", r"[^/]+"),
        "digit_ratio": match_ratio("url", "[0-9]"),
        "host_digit_ratio": match_ratio("host", "[0-9]"),
        "n_host_hyphens": count_matches("host", "-"),
        "entropy": entropy(col("url")),
        "host_entropy": entropy(col("host")),
        "n_parameters": count_matches(query, "[^&;]+"),
    }


def _extract_suffixes(urls: DataFrame) -> DataFrame:
    """Return (url, ..., fold, kind, suffix) for a host's last one, two and three labels and a path's file extension."""
    suffixes = [substring_index("host", ".", -n_labels) for n_labels in (1, 2, 3)]
    extension = regexp_extract("path", r"\.([^./]*)\z", 1)
    return with_host_and_path(urls).select(
        *urls.columns,
        random_int(N_LABEL_FOLDS, "url").cast("int").alias("fold"),
        posexplode(array(*suffixes, extension)).alias("kind", "suffix"),
    )


def _target_encode_suffixes(labelled: DataFrame, block_rate: float) -> DataFrame:
    """Return (kind, suffix, by_fold) with each fold's out-of-fold smoothed block rate and log URL count.

    This prevents target leakage: a URL's own label never affects its features, so they are consistent between
    training and inference.
    """
    by_fold = []
    for fold in range(N_LABEL_FOLDS):
        out_of_fold = col("fold") != fold
        n_urls = count_if(out_of_fold)
        n_blocked = count_if(out_of_fold & col("blocked"))
        by_fold.append(
            array(
                (n_blocked + PRIOR_WEIGHT * block_rate) / (n_urls + PRIOR_WEIGHT),
                log1p(n_urls),
            )
        )
    return (
        _extract_suffixes(labelled)
        .groupBy("kind", "suffix")
        .agg(array(*by_fold).alias("by_fold"))
    )


@dataclass(frozen=True)
class UrlClassifier:
    """Statistics over all labelled URLs and a GBT model. ``trees`` is None unless the labels include both classes."""

    block_rate: float
    suffix_statistics: DataFrame
    trees: GBTClassificationModel | None = None

    @classmethod
    def fit(
        cls,
        labels: DataFrame,
        n_trees: int = 20,
        depth: int = 3,
        max_training_urls: int = 200_000,
        seed: int = TRAINING_SEED,
    ) -> "UrlClassifier":
        """Fit on (url, blocked). Rows with nulls are dropped, and a URL with conflicting labels counts as blocked.

        The suffix statistics cover all URLs; the trees are fitted on a sample of at most ``max_training_urls``.
        """
        valid_labels = labels.select("url", col("blocked").cast("boolean")).dropna()
        labelled = materialize_table(
            valid_labels.groupBy("url").agg(bool_or("blocked").alias("blocked"))
        )
        block_rate = labelled.agg(zeroifnull(avg(col("blocked").cast("int")))).first()[
            0
        ]
        untrained = cls(
            block_rate, materialize_table(_target_encode_suffixes(labelled, block_rate))
        )
        if block_rate in (0, 1):
            return untrained

        sample = materialize_table(
            bounded_sample(labelled, max_training_urls, seed, "url")
        )
        examples = untrained.with_features(sample).withColumn(
            "label", col("blocked").cast("double")
        )
        # MLlib samples split candidates per partition, so fix partitioning and order to be reproducible on any cluster.
        repartitioned = materialize_table(
            examples.repartition(1).sortWithinPartitions("url")
        ).coalesce(1)
        estimator = GBTClassifier(
            maxIter=n_trees,
            maxDepth=depth,
            stepSize=0.3,
            seed=seed,
            checkpointInterval=-1,
        )
        model = estimator.fit(
            repartitioned.withColumn("features", array_to_vector("features"))
        )
        return cls(block_rate, untrained.suffix_statistics, model)

    def with_features(self, urls: DataFrame) -> DataFrame:
        """Add a ``features`` array column. The URLs must be distinct."""
        joined = salted_join(
            _extract_suffixes(urls),
            self.suffix_statistics,
            ["kind", "suffix"],
            by="url",
            how="left",
        )
        statistics = coalesce(
            get("by_fold", "fold"), lit([float(self.block_rate), 0.0])
        ).alias("statistics")
        sorted_statistics = sort_array(collect_list(struct("kind", statistics)))[
            "statistics"
        ]
        aggregated = joined.groupBy(*urls.columns).agg(
            flatten(sorted_statistics).alias("features")
        )
        features = concat(array(*lexical_features().values()), "features")
        return with_host_and_path(aggregated).select(
            *urls.columns, features.alias("features")
        )

    def score(self, urls: DataFrame) -> DataFrame:
        """Return (url, block_score) with each URL's estimated block probability. The URLs must be distinct."""
        if self.trees is None:
            return urls.select("url", lit(float(self.block_rate)).alias("block_score"))
        vectors = self.with_features(urls.select("url")).withColumn(
            "features", array_to_vector("features")
        )
        return self.trees.transform(vectors).select(
            "url", vector_to_array("probability")[1].alias("block_score")
        )


def label_by_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return (url, blocked) for pages that match a rule, as training labels for classifying the unmatched pages."""
    blocked = (col("rule_verdict") == BLOCK).alias("blocked")
    return (
        with_matching_rule(pages.select("url"), rules).select("url", blocked).dropna()
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    classifier: UrlClassifier,
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each (page_id, url) row by its longest matching rule, or else block it if it scores above ``threshold``.

    A null URL is treated as empty. Duplicate rows and null ids are preserved; other columns are ignored.

    Returns (page_id, host, path, rule, verdict, block_score).
    """
    urls = pages.select("page_id", ifnull("url", lit("")).alias("url"))
    scores = classifier.score(materialize_table(urls.select("url").distinct()))
    model_verdict = when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    return with_matching_rule(
        salted_join(urls, scores, ["url"], by="page_id"), rules
    ).select(
        "page_id",
        "host",
        "path",
        "rule",
        coalesce("rule_verdict", model_verdict).alias("verdict"),
        "block_score",
    )
