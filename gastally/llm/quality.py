"""Score document quality from the document's text and its source site.

A logistic regression on n-gram and layout features gives each document a probability of being good. These
probabilities are modelled hierarchically: documents vary around a path mean, paths around a host mean, and
hosts around the corpus mean. The three variances are estimated from the corpus by the method of moments
(empirical Bayes, as in Jewell's hierarchical credibility model), and control how far a sparse path is
shrunk toward its host and a sparse host toward the corpus. The leave-one-out posterior mean of a
document's path then replaces the classifier's training prior.

Site statistics are only aggregated and joined back, so the corpus may be arbitrarily skewed toward one site.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gastally.functions.joins import join_skewed
from gastally.llm.frames import deduplicate_by_key
from gastally.llm.linear import fit_logistic_regression, sample_labelled_examples
from gastally.llm.text_features import FEATURE_NAMES, TextFeatureExtractor, count_ngrams
from gastally.session import run_concurrently
from gastally.storage import ScratchSpace

_URL_PATTERN = r"^(?:[a-z][a-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)[^/?#]*(?:/([^/?#]*)/)?"


@dataclass(frozen=True)
class VarianceComponents:
    """The corpus mean probability and its variance between hosts, between a host's paths, and within a path.

    The mean is Laplace-smoothed with one good and one poor document, so it is never 0 or 1.
    """

    mean: float
    hosts: float
    paths: float
    documents: float


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return a URL's host (without "www.") and its top-level directory, both lowercased."""
    return F.regexp_extract(F.lower(url), _URL_PATTERN, 1), F.regexp_extract(
        F.lower(url), _URL_PATTERN, 2
    )


@dataclass(frozen=True)
class QualityModel:
    wording: TextFeatureExtractor
    weights: np.ndarray
    """One weight per feature in ``FEATURE_NAMES``."""
    intercept: float
    trained_odds: float
    """The prior odds of a good document in the training examples."""

    def score(
        self, docs: DataFrame, site: tuple[Column, Column] | None = None
    ) -> DataFrame:
        """Score ``docs`` (doc_id, url, text), which may differ from the training corpus.

        Returns doc_id, host, path, text_score (the classifier alone), host_prior, path_prior, score and
        ``predicted`` (1 if score >= 0.5). Host and path come from ``parse_host_and_path``. For a corpus without
        URLs, pass any two-level source hierarchy as ``site``, such as publisher and series.

        A null text, URL, host or path is treated as empty, and texts are never truncated. Rows with a null id are
        dropped, rows are deduplicated by id, other columns are ignored, and empty input gives empty output.
        """
        host, path = (
            F.coalesce(level.cast("string"), F.lit(""))
            for level in site or parse_host_and_path(F.col("url"))
        )
        docs_with_site = docs.select(
            "doc_id", host.alias("host"), path.alias("path"), "text"
        )
        features = self.wording.features(F.col("text"))
        terms = F.zip_with(
            features, F.lit(self.weights.tolist()), lambda value, weight: value * weight
        )
        margin = F.aggregate(
            terms, F.lit(self.intercept), lambda acc, term: acc + term
        ).alias("margin")
        text_scores = deduplicate_by_key(
            docs_with_site,
            "doc_id",
            F.xxhash64("host", "path", "text"),
            "doc_id",
            "host",
            "path",
            margin,
        )
        text_scores = ScratchSpace(docs.sparkSession).stage(
            text_scores.withColumn("text_score", _sigmoid(F.col("margin"))), "judged"
        )

        score = _sigmoid(
            F.col("margin") - math.log(self.trained_odds) + F.log("path_odds")
        )
        scored = (
            with_site_priors(text_scores)
            .withColumn("score", score)
            .drop("margin", "path_odds")
        )
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 500_000,
    penalty: float = 0.01,
) -> QualityModel:
    """Train on at most ``max_examples`` of ``docs`` (doc_id, text) with ``labels`` (doc_id, quality: 1 good, 0 poor).

    Labels rarely cover gibberish formatted like prose, so a garbled copy of each good example is added as a
    synthetic negative. Null ids and labels are ignored, and a duplicate id counts once, as poor if any label is poor.
    Unless both classes are present, every text gets the smoothed fraction of good labels.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        examples = scratch.stage(
            sample_labelled_examples(docs, labels, "quality", F.min, max_examples),
            "examples",
        )
        num_poor, num_good = examples.agg(
            *(F.count_if(F.col("label") == label) for label in (0, 1))
        ).first()
        # N-gram counts that include a text leak its label, so featurize each fold with the other fold's counts.
        folds = [
            examples.where(F.pmod(F.xxhash64("text"), F.lit(2)) == fold_id)
            for fold_id in (0, 1)
        ]
        ngram_counts = run_concurrently(partial(count_ngrams, fold) for fold in folds)
        first_vectors, second_vectors = (
            _vectors(fold, TextFeatureExtractor.of(other_counts), num_poor > 0)
            for fold, other_counts in zip(folds, reversed(ngram_counts))
        )
        coefficients = fit_logistic_regression(
            scratch.stage(first_vectors.union(second_vectors), "vectors"),
            len(FEATURE_NAMES),
            penalty,
        )
    return QualityModel(
        TextFeatureExtractor.of(sum(ngram_counts)),
        *coefficients,
        (num_good + 1) / (num_poor + 1),
    )


def _vectors(
    examples: DataFrame, extractor: TextFeatureExtractor, include_garbled: bool
) -> DataFrame:
    """Return ``features`` and ``label`` per example, optionally adding garbled copies of good ones as negatives."""
    good_examples = examples.where(
        (F.col("label") == 1) & F.col("text").rlike(r"\p{L}") & F.lit(include_garbled)
    )
    features, garbled_features = (
        array_to_vector(extractor.features(F.col("text"), garbled))
        for garbled in (False, True)
    )
    return examples.select(features.alias("features"), "label").union(
        good_examples.select(garbled_features, F.lit(0))
    )


def with_site_priors(text_scores: DataFrame) -> DataFrame:
    """Add leave-one-out site priors to each row of ``text_scores`` (host, path, text_score; no nulls).

    ``host_prior`` is the host's posterior mean given its other paths. ``path_prior`` is the path's posterior mean
    given ``host_prior`` and its other documents, and ``path_odds`` is the same value as odds. Each posterior is a
    beta distribution with positive good and poor pseudo-counts, so a prior is never exactly 0 or 1.
    """
    scratch = ScratchSpace(text_scores.sparkSession)
    path_stats = text_scores.groupBy("host", "path").agg(
        F.count("*").cast("double").alias("n"),
        F.avg("text_score").alias("mean"),
        F.var_pop("text_score").alias("variance"),
    )
    path_stats = scratch.stage(path_stats, "paths")
    components = estimate_variance_components(path_stats)

    precision = 1 / (components.paths + components.documents / F.col("n"))
    host_stats = path_stats.groupBy("host").agg(
        F.sum(precision).alias("weight"),
        F.sum(precision * F.col("mean")).alias("total"),
    )
    other_path_sums = F.col("weight") - precision, F.col("total") - precision * F.col(
        "mean"
    )
    alpha, beta = _update_beta_counts(
        F.lit(components.mean),
        F.lit(1 - components.mean),
        *(components.hosts * x for x in other_path_sums),
    )
    # Effective sample size of the host prior, in documents, given the remaining uncertainty about the host.
    prior_strength = components.documents / F.greatest(
        components.paths + components.hosts / (alpha + beta), F.lit(1e-30)
    )
    counts = {
        "host_prior": alpha,
        "good": prior_strength * alpha,
        "poor": prior_strength * beta,
    }
    site_priors = join_skewed(path_stats, host_stats, ["host"]).select(
        "host",
        "path",
        "n",
        "mean",
        *((count / (alpha + beta)).alias(name) for name, count in counts.items()),
    )
    alpha, beta = _update_beta_counts(
        F.col("good"), F.col("poor"), F.expr("n - 1"), F.expr("n * mean - text_score")
    )
    posterior = {"path_prior": alpha / (alpha + beta), "path_odds": alpha / beta}
    return (
        join_skewed(text_scores, site_priors, ["host", "path"])
        .withColumns(posterior)
        .drop("n", "mean", "good", "poor")
    )


def _update_beta_counts(
    alpha: Column, beta: Column, trials: Column, successes: Column
) -> tuple[Column, Column]:
    """Return the updated beta pseudo-counts. Increments are clamped at 0 to guard against rounding errors."""
    return alpha + F.greatest(successes, F.lit(0)), beta + F.greatest(
        trials - successes, F.lit(0)
    )


def estimate_variance_components(path_stats: DataFrame) -> VarianceComponents:
    """Estimate the variance components by nested ANOVA on each path's ``n``, ``mean`` and ``variance``."""
    host_stats = path_stats.groupBy("host").agg(
        F.expr("count(*) AS paths"),
        F.expr("sum(n) AS n"),
        F.expr("sum(n * n) AS n2"),
        F.expr("sum(n * mean) AS total"),
        F.expr("sum(n * mean * mean) AS path_squares"),
        F.expr("sum(n * variance) AS within"),
    )
    sums = host_stats.agg(
        F.expr("count(*) AS hosts"),
        *[F.sum(name).alias(name) for name in host_stats.columns[1:]],
        F.expr("sum(total * total / n) AS host_squares"),
        F.expr("sum(n2 / n) AS path_size"),
        F.expr("sum(n * n) AS host_n2"),
    ).first()
    if not sums.hosts:
        return VarianceComponents(0.5, 0, 0, 1)

    def estimate_variance(sum_of_squares: float, dof: float) -> float:
        return max(0.0, sum_of_squares / dof) if dof > 1e-6 else 0.0

    doc_variance = max(estimate_variance(sums.within, sums.n - sums.paths), 1e-6)
    ss_between_paths = (
        sums.path_squares - sums.host_squares - (sums.paths - sums.hosts) * doc_variance
    )
    path_variance = estimate_variance(ss_between_paths, sums.n - sums.path_size)
    ss_between_hosts = (
        sums.host_squares - sums.total**2 / sums.n - (sums.hosts - 1) * doc_variance
    )
    ss_between_hosts -= (sums.path_size - sums.n2 / sums.n) * path_variance
    host_variance = estimate_variance(ss_between_hosts, sums.n - sums.host_n2 / sums.n)
    return VarianceComponents(
        (sums.total + 1) / (sums.n + 2), host_variance, path_variance, doc_variance
    )


def _sigmoid(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))
