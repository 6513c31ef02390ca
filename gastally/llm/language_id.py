"""Language identification, with support for mixed-language text and languages not seen in training.

A word's script restricts its candidates to the languages that use that script. A naive Bayes model over
character n-grams scores the word for each candidate. The Viterbi algorithm then labels the words of a text
to maximise the sum of their scores minus a penalty for each language switch.

A second Viterbi pass labels runs of foreign words as ``und``: unknown languages, noise and encoded data.
These contain far more n-grams that are rare in their best-matching language than its training text does.
About thirty consecutive letters are needed to distinguish such a run from a few proper names.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gastally.llm.arrays import group_into_lists, offsets, segment_sums, run_start_mask
from gastally.llm.frames import unique_column_name
from gastally.llm.scripts import MARK, NUM_SCRIPTS, build_script_table, split_by_script
from gastally.llm.text import (
    SPAN_FIELDS,
    TokenizedTexts,
    to_code_points,
    hash_ngrams,
    rare_ngrams,
    slice_by_bytes,
)
from gastally.llm.viterbi import viterbi

UNDETERMINED = "und"
# Caps the size of the broadcast model at 170 MB.
MAX_LANGUAGES = 256

NGRAM_ORDERS = (1, 2, 3, 4)
HASH_BITS = 17
# Weight of the mean over all languages in each language's smoothed n-gram distribution.
_SMOOTHING = 0.02
# Assumed fraction of rare n-grams in foreign text, on top of a language's baseline rate.
_FOREIGN_SHARE = 0.2
# Names and loanwords also look foreign, so cap each word's foreign log-odds at this value per letter.
_FOREIGN_PER_LETTER = 0.4
_RESULT_SCHEMA = f"struct<lang: string, score: double, spans: array<struct<lang: string, {SPAN_FIELDS}>>>"


@dataclass(frozen=True)
class LanguageIdentifier:
    languages: list[str]
    """Sorted by amount of training text, descending. Scoring ties go to the earlier language."""
    log_probabilities: np.ndarray
    """Indexed by hashed n-gram and language."""
    writes: np.ndarray
    """Whether a language uses a script, indexed by script and language."""
    is_rare: np.ndarray
    """Indexed by hashed n-gram and language."""
    rare_shares: np.ndarray
    """Expected fraction of rare n-grams in unseen text, indexed by language."""

    def identify(self, docs: DataFrame, switch_penalty: float = 12.0) -> DataFrame:
        """Return doc_id, lang, score and spans for each row of ``docs`` (doc_id, text).

        Words are split at non-letters and script changes. ``spans`` groups the words into runs of one language
        or ``und``, with half-open word and UTF-8 byte offsets. ``lang`` is the trained language with the most
        letters in its spans, or the closest match if none has any. ``score``, from 0 to 1, is the fraction of all
        letters in that language's spans and scripts, times its probability relative to the others on those words.

        Null texts and texts without letters get ``und``, score 0 and no spans, as do all texts if the model has
        no languages. Rows are processed independently, so duplicate rows and null ids are preserved. Long
        texts are not truncated. Other columns are ignored, and empty input produces empty output.
        """
        labelled_df = docs.select(
            "doc_id", self._label(docs.sparkSession, switch_penalty).alias("language")
        )
        return labelled_df.select("doc_id", "language.*")

    def keep_identified(
        self,
        docs: DataFrame,
        allowed_languages: Collection[str] | None = None,
        min_score: float = 0.25,
        switch_penalty: float = 12.0,
    ) -> DataFrame:
        """Filter ``docs`` to rows in ``allowed_languages`` (default: all trained) scoring at least ``min_score``."""
        label_col = unique_column_name(docs, "language")
        languages = list(
            self.languages if allowed_languages is None else allowed_languages
        )
        is_accepted = F.col(label_col)["lang"].isin(languages) & (
            F.col(label_col)["score"] >= min_score
        )
        return (
            docs.withColumn(label_col, self._label(docs.sparkSession, switch_penalty))
            .where(is_accepted)
            .drop(label_col)
        )

    def _label(self, spark: SparkSession, switch_penalty: float) -> Column:
        broadcast_model = spark.sparkContext.broadcast(
            (vars(self), build_script_table())
        )
        # Memory use per chunk of texts grows with the number of languages.
        chunk_bytes = (12 << 20) // (8 + len(self.languages))

        @F.arrow_udf(_RESULT_SCHEMA)
        def label_languages(texts: pa.Array) -> pa.Array:
            model = LanguageIdentifier(**broadcast_model.value[0])
            script_table = broadcast_model.value[1]
            return pa.concat_arrays(
                [
                    _label(texts[chunk], model, script_table, switch_penalty)
                    for chunk in slice_by_bytes(texts, chunk_bytes)
                ]
            )

        # Mark the UDF nondeterministic so Spark does not inline it into a downstream filter and evaluate it twice.
        return label_languages.asNondeterministic()("text")


def train_language_identifier(
    docs: DataFrame, min_script_share: float = 0.05
) -> LanguageIdentifier:
    """Train on all rows of ``docs`` (text, lang), including duplicates, whose ``lang`` is neither null nor ``und``.

    A language uses the scripts that account for at least ``min_script_share`` of its letters. Languages whose
    texts have no letters are skipped. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    examples_df = docs.where(F.col("lang") != UNDETERMINED).select("text", "lang")
    if examples_df.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"A model holds at most {MAX_LANGUAGES} languages.")
    script_table = build_script_table()
    schema = "lang string, feature bigint, count double"
    counts_df = examples_df.mapInArrow(
        lambda batches: _count_features(batches, script_table), schema
    )
    counts_df = counts_df.groupBy("lang", "feature").agg(F.sum("count").alias("count"))
    per_language = counts_df.groupBy("lang").agg(
        F.collect_list(F.struct("feature", "count")).alias("cells"),
        F.sum("count").alias("all"),
    )
    per_language = per_language.toArrow().sort_by(
        [("all", "descending"), ("lang", "ascending")]
    )

    # Allocate at least one column so the array operations still work when there are no languages.
    counts = np.zeros(
        (NUM_SCRIPTS + (1 << HASH_BITS), max(len(per_language), 1)), np.float32
    )
    for language_index, feature_counts in enumerate(per_language["cells"]):
        counts[feature_counts.values.field("feature").to_numpy(), language_index] = (
            feature_counts.values.field("count").to_numpy()
        )
    script_shares, ngram_probs = (
        part / np.maximum(part.sum(axis=0, dtype=float), 1)
        for part in np.split(counts, [NUM_SCRIPTS])
    )
    background = ngram_probs.mean(axis=1, keepdims=True) + 1 / len(ngram_probs)
    log_probs = np.log((1 - _SMOOTHING) * ngram_probs + _SMOOTHING * background).astype(
        np.float32
    )
    is_rare, rare_shares = (
        np.stack(part, axis=-1)
        for part in zip(*map(rare_ngrams, counts[NUM_SCRIPTS:].T))
    )
    return LanguageIdentifier(
        per_language["lang"].to_pylist(),
        log_probs,
        script_shares >= min_script_share,
        is_rare,
        rare_shares,
    )


class _WordFeatures(NamedTuple):
    """Letter count, script and offsets into ``ngrams`` for each distinct word."""

    letters: np.ndarray
    scripts: np.ndarray
    ngrams: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, vocabulary: pa.Array, script_table: np.ndarray) -> _WordFeatures:
        code_points, bounds = to_code_points(vocabulary)
        char_scripts = script_table[code_points]
        word_scripts = np.maximum.reduceat(char_scripts, bounds[:-1])
        return cls(
            segment_sums(char_scripts > MARK, bounds),
            word_scripts,
            *hash_ngrams(code_points, bounds, NGRAM_ORDERS, HASH_BITS),
        )


def _count_features(
    batches: Iterable[pa.RecordBatch], script_table: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield each language's feature counts: letters per script, followed by n-grams per hash bucket."""
    totals = defaultdict(lambda: np.zeros(NUM_SCRIPTS + (1 << HASH_BITS)))
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in slice_by_bytes(texts, 1 << 20):
                words = split_by_script(texts[chunk], script_table)
                features = _WordFeatures.of(words.vocabulary, script_table)
                word_counts = np.bincount(words.ids)
                np.add.at(
                    totals[language], features.scripts, word_counts * features.letters
                )
                totals[language][NUM_SCRIPTS:] += np.bincount(
                    features.ngrams,
                    word_counts.repeat(np.diff(features.bounds)),
                    1 << HASH_BITS,
                )
    for language, counts in totals.items():
        feature_ids = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(feature_ids)),
                "feature": feature_ids,
                "count": counts[feature_ids],
            }
        )


def _score_words(
    features: _WordFeatures, model: LanguageIdentifier
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's log-likelihood per language, and its log-odds of being foreign versus its best language."""
    # The n-gram orders overlap, so average their evidence instead of summing it.
    scores = segment_sums(
        model.log_probabilities[features.ngrams], features.bounds
    ) / len(NGRAM_ORDERS)
    is_candidate = model.writes[features.scripts]
    scores = np.where(is_candidate, scores - scores.max(axis=1, keepdims=True), -np.inf)
    # A word in an unknown script gives no evidence for any language, so it takes its neighbours' label.
    scores[~is_candidate.any(axis=1)] = 0

    best_language = scores.argmax(axis=1)
    ngram_counts = np.diff(features.bounds)
    rare_counts = segment_sums(
        model.is_rare[features.ngrams, np.repeat(best_language, ngram_counts)],
        features.bounds,
    )
    rare_log_odds = np.log(
        1 - _FOREIGN_SHARE + _FOREIGN_SHARE / model.rare_shares[best_language]
    )
    foreign_log_odds = (
        rare_counts * rare_log_odds
        + (ngram_counts - rare_counts) * np.log(1 - _FOREIGN_SHARE)
    ) / len(NGRAM_ORDERS)
    return scores.astype(np.float32), np.minimum(
        foreign_log_odds, _FOREIGN_PER_LETTER * features.letters
    ).astype(np.float32)


def _detect_foreign_runs(
    foreign_log_odds: np.ndarray, words: TokenizedTexts, switch_penalty: float
) -> np.ndarray:
    """Return 1 for each word in a run of foreign text. A run incurs the switch penalty even at the start of a text."""
    log_odds = np.append(foreign_log_odds, foreign_log_odds - switch_penalty)
    is_first = np.zeros(len(words.ids) + 1, bool)
    is_first[words.bounds] = True
    score_indices = words.ids + is_first[:-1] * len(foreign_log_odds)
    return viterbi(
        np.column_stack([np.zeros_like(log_odds), log_odds]),
        score_indices,
        words.bounds,
        switch_penalty,
    )


def _label(
    texts: pa.Array,
    model: LanguageIdentifier,
    script_table: np.ndarray,
    switch_penalty: float,
) -> pa.StructArray:
    words = split_by_script(texts, script_table)
    features = _WordFeatures.of(words.vocabulary, script_table)
    scores, foreign_log_odds = _score_words(features, model)
    labels = viterbi(scores, words.ids, words.bounds, switch_penalty)
    is_foreign = _detect_foreign_runs(foreign_log_odds, words, switch_penalty)

    num_texts = len(texts)
    num_languages = scores.shape[1]
    row_indices = np.arange(num_texts)
    word_text_ids = np.repeat(np.arange(num_texts), np.diff(words.bounds))
    is_unknown = is_foreign | ~model.writes[features.scripts].any(axis=1)[words.ids]
    flat_indices = (is_unknown * num_texts + word_text_ids) * num_languages + labels
    known_letters, unknown_letters = np.bincount(
        flat_indices, features.letters[words.ids], 2 * num_texts * num_languages
    ).reshape(2, num_texts, num_languages)
    total_letters = (known_letters + unknown_letters).sum(axis=1)
    main_language = np.where(
        known_letters.any(axis=1, keepdims=True), known_letters, unknown_letters
    ).argmax(axis=1)
    labels = np.where(is_foreign, len(model.languages), labels)
    is_main_language = labels == main_language[word_text_ids]
    log_likelihoods = segment_sums(
        scores[words.ids[is_main_language]], offsets(is_main_language)[words.bounds]
    )
    confidence = np.exp(
        log_likelihoods[row_indices, main_language]
        - np.logaddexp.reduce(log_likelihoods, axis=1)
    )

    label_names = pa.array([*model.languages, UNDETERMINED])
    is_determined = (total_letters > 0) & bool(model.languages)
    is_span_start = run_start_mask(labels) | run_start_mask(word_text_ids)
    first_words, last_words = (
        np.flatnonzero(mask & is_determined[word_text_ids])
        for mask in (is_span_start, np.roll(is_span_start, -1))
    )
    spans = pa.record_batch(
        {"lang": label_names.take(labels[first_words])}
        | words.spans(first_words, last_words + 1)
    )
    return pa.record_batch(
        {
            "lang": label_names.take(
                np.where(is_determined, main_language, len(model.languages))
            ),
            "score": known_letters[row_indices, main_language]
            / np.maximum(total_letters, 1)
            * confidence,
            "spans": group_into_lists(
                spans.to_struct_array(), word_text_ids[first_words], num_texts
            ),
        }
    ).to_struct_array()
