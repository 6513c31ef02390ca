"""Toxicity classifier over character n-grams scaled by naive Bayes log-count ratios.

See Wang and Manning, "Baselines and Bigrams" (2012). N-grams are extracted within words, so a stem is
recognized even with suffixes not seen in training. Term frequency is sublinear: an n-gram that occurs ``c``
times in a text has the value ``1 + ln c``. Naive Bayes counts provide each n-gram's log-count ratio and drive
feature selection; a logistic regression on the selected n-grams, scaled by their ratios, produces the score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gastally.llm.arrays import expand_ranges, group_into_lists, offsets
from gastally.llm.linear import fit_logistic_regression, sample_labelled_examples
from gastally.llm.text import (
    WHITESPACE,
    to_code_points,
    hash_ngrams,
    slice_by_bytes,
    split_words,
)
from gastally.storage import ScratchSpace

_NGRAM_ORDERS = (3, 4, 5, 6)
_HASH_BITS = 22
# Other symbols are kept inside words because they may be used as substitutes for letters.
_SEPARATORS = WHITESPACE + b'.,;:!?"()'


@dataclass(frozen=True)
class ToxicityModel:
    buckets: np.ndarray
    """Hash buckets of the n-grams selected as features."""
    ratios: np.ndarray
    """Naive Bayes log-count ratio of each bucket."""
    weights: np.ndarray
    intercept: float

    def probability(self, text: Column) -> Column:
        """Return the probability that the whole text is toxic. Null and empty texts are scored by the intercept alone."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            dot_products = [
                np.bincount(
                    rows, values * self.weights[columns], chunk.stop - chunk.start
                )
                for chunk, rows, columns, values in _scaled_features(
                    texts, self.buckets, self.ratios
                )
            ]
            return pa.array(
                np.exp(
                    -np.logaddexp(0, -(self.intercept + np.concatenate(dot_products)))
                )
            )

        # Mark as nondeterministic so Spark does not duplicate the UDF call in each expression that uses its result.
        return toxicity.asNondeterministic()(text)

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row of ``docs`` (doc_id, text), returning doc_id, score and ``predicted`` (1 if score >= 0.5).

        Rows are scored independently, so duplicates and null ids are preserved. Texts are never truncated, and
        null text is treated as empty. Other columns are ignored, and an empty input yields an empty result.
        """
        scored = docs.select("doc_id", self.probability(F.col("text")).alias("score"))
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 500_000,
    min_g_statistic: float = 12.0,
    penalty: float = 10.0,
) -> ToxicityModel:
    """Train on the rows of ``docs`` (doc_id, text) that are labelled 0 or 1 in ``labels`` (doc_id, toxic).

    At most ``max_examples`` labels are sampled by id hash; this limit allows them to be broadcast, which avoids
    shuffling the corpus. The model keeps every n-gram whose G statistic is at least ``min_g_statistic``;
    its size is bounded by the 2^22 hash buckets. Class weights are balanced.

    Null ids and labels are ignored. Examples are deduplicated by id and count as toxic if any label is toxic.
    If either class has no examples, every text is scored with the smoothed fraction of toxic examples.
    """

    def vectorize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, *features in _scaled_features(batch["text"], buckets, ratios):
                vectors = _to_sparse_vectors(
                    *features, chunk.stop - chunk.start, len(buckets)
                )
                yield pa.record_batch(
                    {"features": vectors, "label": batch["label"][chunk]}
                )

    with ScratchSpace(docs.sparkSession) as scratch:
        examples = scratch.stage(
            sample_labelled_examples(docs, labels, "toxic", F.max, max_examples),
            "examples",
        )
        counts = examples.mapInArrow(
            _count_ngrams_by_class, "bucket bigint, clean float, toxic float"
        )
        counts = counts.groupBy("bucket").agg(
            F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
        )
        buckets, ratios = _select_informative_ngrams(
            scratch.stage(counts, "counts"), min_g_statistic
        )
        vectors = examples.mapInArrow(
            vectorize, StructType().add("features", VectorUDT()).add("label", "integer")
        )
        model_params = fit_logistic_regression(
            scratch.stage(vectors, "vectors"), len(buckets), penalty, balanced=True
        )
    return ToxicityModel(buckets, ratios, *model_params)


def _ngram_counts(
    texts: pa.Array, bucket_to_column: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each n-gram's text index, bucket and sublinear count. ``bucket_to_column`` remaps buckets; -1 drops one."""
    words = split_words(texts, _SEPARATORS)
    ngrams, bounds = hash_ngrams(
        *to_code_points(words.vocabulary), _NGRAM_ORDERS, _HASH_BITS
    )
    if bucket_to_column is not None:
        ngrams = bucket_to_column[ngrams]
        ngrams, bounds = ngrams[ngrams >= 0], offsets(ngrams >= 0)[bounds]
    words_with_ngrams = np.flatnonzero((np.diff(bounds) > 0)[words.ids])
    word_indices, ngram_indices = expand_ranges(
        bounds[words.ids[words_with_ngrams]], bounds[words.ids[words_with_ngrams] + 1]
    )
    packed_keys, counts = np.unique(
        (words.texts_of(words_with_ngrams) << _HASH_BITS)[word_indices]
        | ngrams[ngram_indices],
        return_counts=True,
    )
    return (
        packed_keys >> _HASH_BITS,
        packed_keys & ((1 << _HASH_BITS) - 1),
        1 + np.log(counts),
    )


def _count_ngrams_by_class(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(2 << _HASH_BITS)
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"], 1 << 18):
            rows, ngrams, counts = _ngram_counts(batch["text"][chunk])
            np.add.at(
                totals, 2 * ngrams + batch["label"][chunk].to_numpy()[rows], counts
            )
    clean, toxic = totals.astype(np.float32).reshape(-1, 2).T
    seen_buckets = np.flatnonzero(clean + toxic)
    yield pa.record_batch(
        {
            "bucket": seen_buckets,
            "clean": clean[seen_buckets],
            "toxic": toxic[seen_buckets],
        }
    )


def _select_informative_ngrams(
    counts: DataFrame, min_g_statistic: float
) -> tuple[np.ndarray, np.ndarray]:
    """Select class-dependent buckets with a G-test and return them with their log-count ratios."""
    totals = (
        counts.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .first()
        .asDict()
    )
    if not all(totals.values()):
        return np.zeros(0, np.int64), np.zeros(0)
    class_shares = {
        label: total / sum(totals.values()) for label, total in totals.items()
    }
    bucket_total = F.col("clean") + F.col("toxic")
    g_statistic = sum(
        F.when(
            F.col(label) > 0,
            2 * F.col(label) * F.log(F.col(label) / (bucket_total * share)),
        ).otherwise(0)
        for label, share in class_shares.items()
    )
    # Smooth with one pseudo-count, split in proportion to class size, to shrink the ratios of rare n-grams toward 0.
    log_rates = {
        label: F.log(F.col(label) / share + 1) for label, share in class_shares.items()
    }
    selected = counts.where(g_statistic >= min_g_statistic)
    table = (
        selected.select(
            "bucket", (log_rates["toxic"] - log_rates["clean"]).alias("ratio")
        )
        .toArrow()
        .sort_by("bucket")
    )
    return table["bucket"].to_numpy(), table["ratio"].to_numpy()


def _scaled_features(
    texts: pa.Array, buckets: np.ndarray, ratios: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each chunk's slice of ``texts`` and its nonzero features in COO format, with rows relative to the chunk."""
    bucket_to_column = np.full(1 << _HASH_BITS, -1, np.int32)
    bucket_to_column[buckets] = np.arange(len(buckets))
    for chunk in slice_by_bytes(texts, 2 << 20):
        rows, columns, counts = _ngram_counts(texts[chunk], bucket_to_column)
        yield chunk, rows, columns, counts * ratios[columns]


def _to_sparse_vectors(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    num_rows: int,
    num_features: int,
) -> pa.Array:
    """Convert COO entries to the struct layout that Spark ML uses for sparse vectors."""
    fields = {
        "type": np.zeros(num_rows, np.int8),
        "size": np.full(num_rows, num_features, np.int32),
        "indices": group_into_lists(pa.array(columns, pa.int32()), rows, num_rows),
        "values": group_into_lists(pa.array(values), rows, num_rows),
    }
    return pa.record_batch(fields).to_struct_array()
