import math
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest

from gastally.llm import queries
from gastally.llm.text import to_code_points, hash_ngrams
from gastally.llm.toxicity import train_toxicity_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    is_in_fold,
    generate_text,
    add_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
# "Grobz" is a made-up insult used as the toxic term in these tests.
TEXTS = [
    generate_text(i, 60) + (f" Grobz{generate_text(i, 1)}!" if i % 4 == 0 else "")
    for i in range(120)
]
LABEL_ROWS = [(i, int(i % 4 == 0)) for i in range(120)]


@pytest.fixture(scope="module")
def model(spark):
    docs = add_conflicting_columns(documents(spark, TEXTS + EDGE_CASE_TEXTS))
    labels = [
        *LABEL_ROWS,
        *LABEL_ROWS[:9],
        (0, 0),
        (None, 1),
        (1, None),
        (2, 7),
        (120, 0),
        (121, 0),
        (999, 1),
    ]
    return train_toxicity_model(
        docs.union(docs.limit(5)),
        add_conflicting_columns(create_df(spark, labels, LABELS_SCHEMA)),
    )


def test_classifies_held_out_sample_documents_accurately(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    rows = queries.toxicity_scores(spark, data_dir).collect()
    assert len(rows) == queries.read_table(spark, data_dir, "documents").count()
    assert all(
        0 <= r.score <= 1
        and r.predicted == (r.score >= 0.5)
        and r.held_out == is_in_fold(r.doc_id, 5)
        for r in rows
    )
    true_labels = dict(
        queries.read_table(spark, data_dir, "labels")
        .select("doc_id", "toxic")
        .collect()
    )
    confusion_matrix = Counter(
        (true_labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in true_labels
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]


def test_counts_ratios_and_scores_match_brute_force_and_ignore_held_out_labels(
    spark, tmp_path
):
    def compute_sublinear_tf(text):
        words = pa.array(text.replace("!", " ").split())
        counts = Counter(
            hash_ngrams(*to_code_points(words), (3, 4, 5, 6), 22)[0].tolist()
        )
        return Counter(
            {bucket: 1 + math.log(count) for bucket, count in counts.items()}
        )

    train_labels = [(i, label) for i, label in LABEL_ROWS if not is_in_fold(i, 5)]
    model = train_toxicity_model(
        documents(spark, TEXTS), create_df(spark, train_labels, LABELS_SCHEMA)
    )
    class_counts = [
        sum(
            (
                compute_sublinear_tf(TEXTS[i])
                for i, label in train_labels
                if label == target
            ),
            Counter(),
        )
        for target in (0, 1)
    ]
    total_counts = class_counts[0] + class_counts[1]
    log_ratios = {}
    class_fractions = [counts.total() / total_counts.total() for counts in class_counts]
    for bucket, count in total_counts.items():
        clean_rate, toxic_rate = rates = [
            counts[bucket] / fraction
            for counts, fraction in zip(class_counts, class_fractions)
        ]
        if (
            sum(
                2 * counts[bucket] * math.log(rate / count)
                for counts, rate in zip(class_counts, rates)
                if rate
            )
            >= 12
        ):
            log_ratios[bucket] = math.log((toxic_rate + 1) / (clean_rate + 1))
    assert dict(zip(model.buckets.tolist(), model.ratios)) == pytest.approx(
        log_ratios, abs=1e-5
    )

    documents(spark, TEXTS).write.parquet(f"{tmp_path}/documents.parquet")
    flipped_labels = [
        (i, 1 - label if is_in_fold(i, 5) else label) for i, label in LABEL_ROWS
    ]
    create_df(spark, flipped_labels, LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    coefficients = dict(zip(model.buckets.tolist(), model.ratios * model.weights))
    margins = [
        model.intercept
        + sum(
            coefficients.get(bucket, 0) * tf
            for bucket, tf in compute_sublinear_tf(text).items()
        )
        for text in TEXTS
    ]
    scores = [
        row.score
        for row in queries.toxicity_scores(spark, str(tmp_path))
        .orderBy("doc_id")
        .collect()
    ]
    assert scores == pytest.approx(
        [1 / (1 + math.exp(-margin)) for margin in margins], abs=1e-4
    )


def test_feature_selection_does_not_cap_significant_ngrams(spark):
    insults = " ".join(f"grobz{i}" for i in range(2_000))
    docs = documents(
        spark,
        [insults if label else generate_text(i, 2_000) for i, label in LABEL_ROWS[:60]],
    )
    assert (
        len(
            train_toxicity_model(
                docs, create_df(spark, LABEL_ROWS, LABELS_SCHEMA)
            ).buckets
        )
        > 10_000
    )


def test_detects_toxic_stem_with_unseen_suffix_at_end_of_long_text(spark, model):
    long_text = generate_text(500, 400_000)
    texts = [
        long_text,
        f"{long_text} grobzheim, GROBZIAN",
        generate_text(501, 30),
        "you grobzest",
    ]
    assert [
        row.predicted for row in model.score(documents(spark, texts)).collect()
    ] == [0, 1, 0, 1]


def test_toxic_ngrams_have_large_positive_log_ratios(model):
    assert (model.ratios > 4).sum() >= len(
        [" gr", "gro", "rob", "obz", " gro", "grob", "robz"]
    )


def test_scores_every_edge_case_row(spark, model):
    rows = [(None, text) for text in EDGE_CASE_TEXTS] + [(1, "grobz")] * 2
    scored = model.score(
        add_conflicting_columns(create_df(spark, rows, "doc_id bigint, text string"))
    ).collect()
    assert [(row.doc_id, row.predicted) for row in scored] == [(None, 0)] * len(
        EDGE_CASE_TEXTS
    ) + [(1, 1)] * 2
    assert scored[0].score == scored[1].score > 0


def test_single_class_model_predicts_smoothed_prior_of_capped_sample(spark):
    docs = documents(spark, TEXTS)
    single_class_model = train_toxicity_model(
        docs,
        create_df(spark, [(i, 0) for i in range(120)], LABELS_SCHEMA),
        max_examples=8,
    )
    assert [
        row.score for row in single_class_model.score(docs).collect()
    ] == pytest.approx([0.1] * 120)


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert (
        train_toxicity_model(docs, create_df(spark, [], LABELS_SCHEMA))
        .score(docs)
        .collect()
        == []
    )
