import base64
import random
import time
from collections import Counter
from functools import cache
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from gastally.llm import queries
from gastally.llm.arrays import offsets
from gastally.llm.language_id import (
    HASH_BITS,
    MAX_LANGUAGES,
    NGRAM_ORDERS,
    train_language_identifier,
)
from gastally.llm.text import to_code_points, hash_ngrams
from gastally.llm.viterbi import viterbi
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    create_df,
    is_in_fold,
    generate_text,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (generate_text(seed, 200, language), language)
        for seed in range(5)
        for language in SYLLABLES
    ]
    rows += [
        rows[0],
        (None, "ka"),
        ("123", "digits"),
        ("unlabelled", None),
        ("unknown", "und"),
    ]
    return train_language_identifier(
        add_conflicting_columns(create_df(spark, rows, "text string, lang string"))
    )


def test_identifies_held_out_sample_documents(spark, corpus_dir, table):
    true_labels = {
        i: lang if any(map(str.isalpha, text)) else "und"
        for i, text, lang in table("documents", "doc_id", "text", "lang")
    }
    rows = queries.document_languages(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(
        0 <= row.score <= 1 and row.held_out == is_in_fold(row.doc_id, 5)
        for row in rows
    )
    assert all(
        (row.lang_pred == "und") == (true_labels[row.doc_id] == "und") for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.97
    )


@pytest.mark.parametrize("block", [1, 2, 512])
@pytest.mark.parametrize("penalty", [0, 0.7, 3, 100])
def test_viterbi_finds_optimal_path(penalty, block):
    rng = np.random.default_rng(8)
    doc_offsets = offsets(np.array([3, 0, 7, 1, 7, 5, 0]))
    scores = rng.normal(size=(9, 3))
    words = rng.integers(0, 9, doc_offsets[-1])
    scores[0, 1] = scores[1, :2] = -np.inf
    labels = viterbi(scores, words, doc_offsets, penalty, block)

    def score_path(doc_words, path):
        return scores[doc_words, list(path)].sum() - penalty * sum(
            a != b for a, b in pairwise(path)
        )

    for start, stop in pairwise(doc_offsets):
        best_score = max(
            score_path(words[start:stop], path)
            for path in product(range(3), repeat=stop - start)
        )
        assert score_path(words[start:stop], labels[start:stop]) == pytest.approx(
            best_score
        )


def test_viterbi_runtime_is_comparable_for_one_long_text_and_many_short_texts():
    rng = np.random.default_rng(9)
    scores = 3 * rng.normal(size=(1_000, 5))
    words = rng.integers(0, 1_000, 1_000_000)

    def measure_cpu_time(doc_offsets):
        start_time = time.process_time()
        viterbi(scores, words, np.array(doc_offsets), 12)
        return time.process_time() - start_time

    assert measure_cpu_time([0, len(words)]) <= 5 * measure_cpu_time(
        range(0, len(words) + 1, 400)
    )


def test_predictions_and_scores_match_brute_force_and_ignore_held_out_labels(
    spark, tmp_path
):
    rng, languages = random.Random(4), ["sv", "ka"]
    vocab = [
        *generate_text(1, 9, "ka").split(),
        *generate_text(1, 9, "sv").split(),
        "xyzzyqxwvq" * 4,
        "qwhxpqpwxy" * 2,
    ]
    rows = [
        (
            (i, " ".join(rng.choices(vocab, k=6)), "wrong")
            if is_in_fold(i, 5)
            else (i, generate_text(i, 30, lang), lang)
        )
        for i, lang in enumerate(languages * 60)
    ]
    create_df(spark, rows, "doc_id bigint, text string, lang string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    predictions = {
        row.doc_id: row
        for row in queries.document_languages(spark, str(tmp_path)).collect()
    }

    @cache
    def get_ngrams(word):
        return hash_ngrams(*to_code_points(pa.array([word])), NGRAM_ORDERS, HASH_BITS)[
            0
        ].tolist()

    training_words = [
        " ".join(text for _, text, label in rows if label == lang).split()
        for lang in languages
    ]
    ngram_counts = [
        Counter(n for word in words for n in get_ngrams(word))
        for words in training_words
    ]

    def sum_rare_counts(counts, threshold):
        return sum(count for count in counts.values() if count <= threshold)

    rare_thresholds = [
        max(
            t
            for t in {0, *counts.values()}
            if sum_rare_counts(counts, t) <= 0.02 * counts.total()
        )
        for counts in ngram_counts
    ]

    @cache
    def score_word(word):
        freqs = np.array(
            [
                [counts[n] / counts.total() for counts in ngram_counts]
                for n in get_ngrams(word)
            ]
        )
        log_likelihoods = np.log(
            0.98 * freqs + 0.02 * (freqs.mean(axis=1, keepdims=True) + 2.0**-HASH_BITS)
        ).sum(axis=0)
        counts = ngram_counts[log_likelihoods.argmax()]
        threshold = rare_thresholds[log_likelihoods.argmax()]
        rare_rate = (sum_rare_counts(counts, threshold + 1) + 1) / (counts.total() + 2)
        unknown_log_odds = sum(
            np.log(
                (0.2 + 0.8 * rare_rate) / rare_rate if counts[n] <= threshold else 0.8
            )
            for n in get_ngrams(word)
        )
        return (
            np.array([*log_likelihoods, 0, min(unknown_log_odds, 1.6 * len(word))]) / 4
        )

    def find_best_path(scores):
        paths = np.array(list(product(range(2), repeat=len(scores))))
        return paths[
            (
                scores[range(len(scores)), paths].sum(axis=1)
                - 12 * (np.diff(paths) != 0).sum(axis=1)
            ).argmax()
        ]

    for doc_id, words in ((i, text.split()) for i, text, _ in rows if is_in_fold(i, 5)):
        word_scores = np.array(list(map(score_word, words)))
        lengths = np.array(list(map(len, words)))
        word_scores[0, 3] -= 12
        path = find_best_path(word_scores[:, :2])
        is_known = find_best_path(word_scores[:, 2:]) == 0
        main_lang = np.bincount(
            path, lengths * is_known if is_known.any() else lengths, 2
        ).argmax()
        likelihoods = np.exp(
            word_scores[is_known & (path == main_lang), :2].sum(axis=0)
        )
        score = (
            lengths[is_known & (path == main_lang)].sum()
            / lengths.sum()
            * likelihoods[main_lang]
            / likelihoods.sum()
        )
        assert predictions[doc_id][2:4] == (
            languages[main_lang],
            pytest.approx(score, abs=1e-5),
        )


def test_breaks_ties_by_training_text_size_then_language_name(spark):
    text = generate_text(1, 300)
    for langs, expected_lang in ((["b", "a"], "a"), (["b", "a", "b"], "b")):
        model = train_language_identifier(documents(spark, [text] * len(langs), langs))
        assert model.identify(documents(spark, [text])).first()[1:3] == (
            expected_lang,
            pytest.approx(0.5),
        )


def test_rejects_unseen_languages_noise_and_encoded_data(spark, corpus_dir, table):
    # These texts are synthetic test data.
    unknown_texts = [
        "Hyvää huomenta, tänään järvellä on kaunis päivä ja menemme yhdessä kalastamaan ystävien kanssa.",
        "Habari za asubuhi, leo tunakwenda sokoni kununua matunda na mboga kwa ajili ya familia yetu.",
        "asdfghjkl qwertzuiop yxcvbnm sdfkjh wqeiur mnbvxc lkjhgf poiuzt",
        base64.b64encode(random.Random(1).randbytes(300)).decode(),
    ]
    known_text = table("documents", "text")[1][0]
    model = train_language_identifier(
        queries.read_table(spark, corpus_dir, "documents")
    )
    docs_df = documents(spark, [*unknown_texts, f"{known_text} {unknown_texts[0]}"])
    *rejected_rows, mixed_row = model.identify(docs_df).collect()
    assert all(row.lang in model.languages and row.score < 0.1 for row in rejected_rows)
    assert mixed_row.spans[-1].lang == "und"
    assert [row.doc_id for row in model.keep_identified(docs_df).collect()] == [
        len(unknown_texts)
    ]


def test_splits_words_on_non_letters_and_script_changes(spark):
    training_texts = {
        "cmn": "我们使用，处理数据。",
        "eng": "Spark configuration",
        "hin": "हिन्दी भाषा",
        "jpn": "日本語です",
    }
    model = train_language_identifier(
        documents(spark, list(training_texts.values()) * 3, list(training_texts))
    )
    text = "我们使用Spark，configuration处理数据«हिन्दी»日本語です"
    spans = model.identify(documents(spark, [text])).first().spans
    assert [
        (
            span.lang,
            span.stop_word,
            text.encode()[span.start_byte : span.stop_byte].decode(),
        )
        for span in spans
    ] == [
        ("cmn", 1, "我们使用"),
        ("eng", 3, "Spark，configuration"),
        ("cmn", 4, "处理数据"),
        ("hin", 5, "हिन्दी"),
        ("jpn", 6, "日本語です"),
    ]


def test_raises_on_too_many_languages(spark):
    langs = [str(i) for i in range(MAX_LANGUAGES + 1)]
    with pytest.raises(ValueError, match="at most 256"):
        train_language_identifier(documents(spark, langs, langs))


def test_segments_long_multilingual_text_without_truncation(spark, identifier):
    parts = [
        (language, generate_text(9, num_words, language))
        for language, num_words in [("sv", 40), ("ka", 30_000), ("zh", 1), ("sv", 20)]
    ]
    text = "; ".join(part for _, part in parts)
    row = identifier.identify(documents(spark, [text])).first()
    assert [
        (span.lang, text.encode()[span.start_byte : span.stop_byte].decode())
        for span in row.spans
    ] == parts
    assert (row.lang, row.score) == (
        "ka",
        pytest.approx(sum(map(str.isalpha, parts[1][1])) / sum(map(str.isalpha, text))),
    )


def test_switch_penalty_keeps_loanword_in_surrounding_span(spark, identifier):
    docs_df = documents(spark, [f"{generate_text(1, 20)} berg {generate_text(2, 20)}"])
    assert [
        len(identifier.identify(docs_df, penalty).first().spans)
        for penalty in (12, 0.5)
    ] == [1, 3]


def test_only_texts_without_letters_are_undetermined(spark, identifier):
    assert sorted(identifier.languages) == sorted(SYLLABLES)
    texts = [*EDGE_CASE_TEXTS, "— ² ½ € ٣", "ελληνικά", "日本語"]
    for text, row in zip(
        texts,
        identifier.identify(add_conflicting_columns(documents(spark, texts))).collect(),
    ):
        if any(map(str.isalpha, text or "")):
            assert row.lang in SYLLABLES and 0 <= row.score <= 1
        else:
            assert (row.lang, row.score, row.spans) == ("und", 0, [])


def test_filter_drops_unknown_scripts_and_unselected_languages(spark, identifier):
    rows = [
        (None, generate_text(1, 9)),
        (2, generate_text(2, 9)),
        (2, generate_text(2, 9)),
        (3, generate_text(3, 9, "sv")),
        (4, "ελληνικά"),
        (5, "7"),
        (6, None),
    ]
    docs_df = add_conflicting_columns(
        create_df(spark, rows, "doc_id bigint, text string")
    )
    assert identifier.keep_identified(docs_df).collect() == docs_df.collect()[:4]
    assert (
        identifier.keep_identified(docs_df, ["sv"]).collect() == docs_df.collect()[3:4]
    )


def test_empty_training_set_labels_all_texts_undetermined(spark):
    untrained_model = train_language_identifier(documents(spark, []))
    assert untrained_model.identify(documents(spark, [])).collect() == []
    assert untrained_model.identify(documents(spark, ["words", None])).collect() == [
        (0, "und", 0, []),
        (1, "und", 0, []),
    ]
