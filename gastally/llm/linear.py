"""Fit logistic regression with Spark ML and return plain weights for use in tasks and column expressions."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gastally.llm.frames import deduplicate_by_key, num_partitions_for

# Each optimiser iteration runs a Spark job, so the task count should not greatly exceed the core count.
_EXAMPLES_PER_TASK = 20_000


def sample_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    label_agg: Callable[[str], Column],
    max_examples: int,
) -> DataFrame:
    """Return ``text`` and ``label`` for up to ``max_examples`` distinct documents whose ``label_col`` is 0 or 1.

    Documents are sampled by id hash. The limit allows the labels to be broadcast, which avoids shuffling the corpus.
    The aggregate function ``label_agg`` resolves multiple labels for the same id.
    """
    labels_df = labels.select("doc_id", F.col(label_col).cast("int").alias("mark"))
    labels_df = (
        labels_df.where("doc_id IS NOT NULL AND mark IN (0, 1)")
        .groupBy("doc_id")
        .agg(label_agg("mark").alias("label"))
    )
    labels_df = labels_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    examples_df = docs.select("doc_id", "text").join(F.broadcast(labels_df), "doc_id")
    return deduplicate_by_key(examples_df, "doc_id", F.xxhash64("text")).drop("doc_id")


def fit_logistic_regression(
    examples: DataFrame, num_features: int, l2_penalty: float, balanced: bool = False
) -> tuple[np.ndarray, float]:
    """Fit weights and an intercept to ``examples``: a ``features`` vector of size ``num_features`` and a 0/1 ``label``.

    ``l2_penalty`` times half the squared weights is added to the summed loss. ``balanced`` reweights the positives
    so that both classes have the same total weight. If there are no features or either class is missing, the
    weights are 0 and the intercept is the smoothed log-odds of the positive class.
    """
    num_rows, num_positives = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    num_negatives = num_rows - num_positives
    if not (num_features and num_positives and num_negatives):
        return np.zeros(num_features), math.log(
            (num_positives + 1) / (num_negatives + 1)
        )
    positive_weight = num_negatives / num_positives if balanced else 1.0
    weighted_df = examples.withColumn(
        "weight", F.when(F.col("label") == 1, positive_weight).otherwise(1.0)
    )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=l2_penalty / (num_negatives + num_positives * positive_weight),
        standardization=False,
        tol=1e-5,
    )
    num_partitions = max(
        num_partitions_for(num_rows, _EXAMPLES_PER_TASK),
        examples.sparkSession.sparkContext.defaultParallelism,
    )
    model = estimator.fit(weighted_df.coalesce(num_partitions))
    return model.coefficients.toArray(), model.intercept
