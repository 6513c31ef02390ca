import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gastally.llm import queries, text_features
from gastally.llm.quality import (
    estimate_variance_components,
    train_quality_model,
    with_site_priors,
)
from gastally.llm.text import to_code_points, hash_ngrams
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    is_in_fold,
    generate_text,
    add_conflicting_columns,
)

DOCS_SCHEMA = "doc_id bigint, url string, text string"
LABELS_SCHEMA = "doc_id bigint, quality int"
ORIGINS_SCHEMA = "doc_id bigint, path string, host int, text string"
PATH_STATS_SCHEMA = "host int, path int, n double, mean double, variance double"


def train_and_score_quality(docs, labels, site=None):
    return train_quality_model(docs, labels).score(docs, site)


def estimate_spread_from_scores(scored_df):
    moments = (
        "count(*) AS n",
        "avg(text_score) AS mean",
        "var_pop(text_score) AS variance",
    )
    return estimate_variance_components(
        scored_df.groupBy("host", "path").agg(*map(F.expr, moments))
    )


def compute_conditional_expectations(scores, hosts, paths, components):
    """Return each score's expectation conditional on all other scores, using the full covariance matrix."""
    covariance = (hosts[:, None] == hosts) * (
        components.hosts + (paths[:, None] == paths) * components.paths
    )
    precision = np.linalg.inv(covariance + components.documents * np.eye(len(scores)))
    return scores - precision @ (scores - components.mean) / np.diag(precision)


def ngrams(text):
    return hash_ngrams(
        *to_code_points(pa.array(text.split())),
        text_features.NGRAM_ORDERS,
        text_features.HASH_BITS,
    )[0].tolist()


def layout(text):
    words = text.lower().split()
    lines = text.splitlines()
    char_predicates = (
        str.isupper,
        str.isdigit,
        "#$%&*+<=>@\\^_`{|}~".__contains__,
        "!?".__contains__,
    )
    fractions = [sum(map(predicate, text)) / len(text) for predicate in char_predicates]
    fractions += [
        np.mean([word.endswith(".") for word in words]),
        sum(a == b for a, b in pairwise(words)) / len(words),
    ]
    fractions += [1 - len(set(parts)) / len(parts) for parts in (words, lines)]
    return [
        *np.sqrt(fractions),
        *np.log1p([len(words), len(text) / len(words), len(words) / len(lines)]) / 10,
    ]


def test_features_posteriors_and_scores_match_brute_force_and_ignore_held_out_labels(
    spark, tmp_path
):
    rng = random.Random(5)
    sites = [f"{host}/{path}/" for host in "abcd" for path in "xy"]
    true_labels = [int(rng.random() < (1 + i % 8) / 9) for i in range(96)]
    suffixes = [["!", "$$", " 7", "\nKa\nKa\n", ".", ""], [".", "\n", "", "", "", "!"]]
    texts = [
        " ".join(w + rng.choice(suffixes[label]) for w in generate_text(i, 9).split())
        for i, label in enumerate(true_labels)
    ]
    documents(spark, texts, sources=sites).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels = [
        (i, 1 - label if is_in_fold(i, 5) else label)
        for i, label in enumerate(true_labels)
    ]
    create_df(spark, labels, LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    train_labels = [(i, label) for i, label in labels if not is_in_fold(i, 5)]
    model = train_quality_model(
        documents(spark, texts), create_df(spark, train_labels, LABELS_SCHEMA)
    )

    poor_counts, good_counts = (
        Counter(
            n for i, label in train_labels if label == target for n in ngrams(texts[i])
        )
        for target in (0, 1)
    )
    good_fraction = (good_counts.total() + 1) / (
        good_counts.total() + poor_counts.total() + 2
    )
    rare_threshold = max(
        n
        for n in {0, *good_counts.values()}
        if sum(c for c in good_counts.values() if c <= n) <= 0.02 * good_counts.total()
    )

    def compute_margin(text):
        log_ratios = [
            np.log(
                (good_counts[n] / good_fraction + 20)
                / (poor_counts[n] / (1 - good_fraction) + 20)
            )
            for n in ngrams(text)
        ]
        is_rare = [good_counts[n] <= rare_threshold for n in ngrams(text)]
        return model.intercept + model.weights @ [
            *layout(text),
            np.mean(log_ratios),
            np.mean(is_rare),
        ]

    scored_df = queries.quality_scores(spark, str(tmp_path))
    actual = scored_df.orderBy("doc_id").toPandas()
    odds = np.exp(list(map(compute_margin, texts)))
    assert actual.text_score.tolist() == pytest.approx(odds / (1 + odds), abs=1e-3)
    prior = compute_conditional_expectations(
        *(actual[name].to_numpy() for name in ("text_score", "host", "path")),
        estimate_spread_from_scores(scored_df),
    )
    assert actual.path_prior.tolist() == pytest.approx(prior)
    num_good_docs = sum(label for _, label in train_labels)
    odds *= (
        prior
        / (1 - prior)
        * (len(train_labels) - num_good_docs + 1)
        / (num_good_docs + 1)
    )
    assert actual.score.tolist() == pytest.approx(odds / (1 + odds), abs=1e-3)


def test_gibberish_with_good_layout_scores_low(spark, corpus_dir, table):
    rng = random.Random(1)
    good_ids = {
        i
        for i, label in table("labels", "doc_id", "quality")
        if label and is_in_fold(i, 5)
    }
    originals = [
        text for i, text in table("documents", "doc_id", "text") if i in good_ids
    ]
    # Synthetic noise generated for this test.
    noise = [
        re.sub(r"[^\W\dA-Z]", lambda _: rng.choice("bcdfghjklmnpqrstvwxz"), text)
        for text in originals
    ]
    docs = documents(spark, originals + noise).withColumn("url", F.lit("same.example"))
    scored_df = queries.standard_quality_model(spark, corpus_dir).score(docs)
    scores = [row.score for row in scored_df.orderBy("doc_id").collect()]
    assert all(
        after < min(before, 0.5)
        for before, after in zip(scores, scores[len(originals) :])
    )


def test_pages_are_scored_by_their_own_host_and_path(spark, corpus_dir, table):
    urls = dict(table("pages", "page_id", "url"))
    rows = queries.page_quality(spark, corpus_dir).collect()
    assert sorted(row.page_id for row in rows) == sorted(urls)
    assert all(
        row.host and row.host in urls[row.page_id].lower() and 0 < row.path_prior < 1
        for row in rows
    )
    assert len({row.path for row in rows}) > 1
    assert 0.6 < np.mean([row.predicted for row in rows]) < 0.98


def test_site_priors_are_never_exactly_zero_or_one(spark):
    rows = [(host, 0, float(host)) for host in (0, 1) for _ in range(500)]
    priors = with_site_priors(
        create_df(spark, rows, "host int, path int, text_score double")
    ).collect()
    assert all(0 < abs(row.path_prior - row.host) < 0.001 for row in priors)


def test_classifies_held_out_sample_documents_accurately(spark, corpus_dir, table):
    rows = queries.quality_scores(spark, corpus_dir).collect()
    assert sorted((row.doc_id,) for row in rows) == sorted(table("documents", "doc_id"))
    assert all(
        0 <= row.score <= 1 and row.held_out == is_in_fold(row.doc_id, 5)
        for row in rows
    )
    true_labels = dict(table("labels", "doc_id", "quality"))
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) >= 0.9


def test_recovers_variance_components_of_unbalanced_hierarchy(spark):
    rng, path_stats = np.random.default_rng(6), []
    for host, host_mean in enumerate(rng.normal(0.6, 0.1, 1_500)):
        for path, path_mean in enumerate(
            rng.normal(host_mean, 0.05, rng.integers(1, 6))
        ):
            scores = rng.normal(path_mean, 0.2, rng.integers(1, 40))
            path_stats.append(
                (
                    host,
                    path,
                    float(len(scores)),
                    float(scores.mean()),
                    float(scores.var()),
                )
            )
    components = estimate_variance_components(
        create_df(spark, path_stats, PATH_STATS_SCHEMA)
    )
    assert (
        components.mean,
        components.hosts,
        components.paths,
        components.documents,
    ) == pytest.approx((0.6, 0.1**2, 0.05**2, 0.2**2), rel=0.12)


def test_priors_match_leave_one_out_conditional_expectations(spark):
    rng = np.random.default_rng(7)
    hosts = rng.integers(0, 6, 80)
    paths = rng.integers(0, 3, 80)
    site_means = (
        0.5 + rng.normal(0, 0.15, 6)[hosts] + rng.normal(0, 0.08, (6, 3))[hosts, paths]
    )
    scores = site_means + rng.normal(0, 0.05, 80)
    scored_df = create_df(
        spark,
        list(zip(range(80), hosts.tolist(), paths.tolist(), scores.tolist())),
        "id int, host int, path int, text_score double",
    )
    components = estimate_spread_from_scores(scored_df)
    assert min(components.hosts, components.paths) > 0
    expected = compute_conditional_expectations(scores, hosts, paths, components)
    assert [
        row.path_prior for row in with_site_priors(scored_df).orderBy("id").collect()
    ] == pytest.approx(expected)


def test_site_prior_resolves_ambiguous_text_and_is_shrunk_for_sparse_sites(spark):
    # The sites and their spam are synthetic.
    labels_by_site = {
        "good.example/a": [1] * 30,
        "good.example/b": [1] * 30,
        "good.example/ads": [0] * 30,
    }
    labels_by_site |= {
        "spam.example/a": [0] * 30,
        "spam.example/b": [0] * 27 + [1] * 3,
        "sparse.example/a": [0],
    }
    pages = [
        (site, is_good)
        for site, site_labels in labels_by_site.items()
        for is_good in site_labels
    ]
    rows = [
        (
            i,
            f"https://www.{site}/{i}?x=/y/",
            generate_text(i, 50).replace(" ", " " if is_good else "$$ "),
        )
        for i, (site, is_good) in enumerate(pages)
    ]
    labels = [(i, is_good) for i, (_, is_good) in enumerate(pages)]
    test_sites = [
        "good.example/a",
        "new.example/a",
        "sparse.example/a",
        "good.example/ads",
    ]
    rows += [
        (1_000 + i, f"HTTP://user@{site.upper().replace('/', ':80/')}/", "Who knows.")
        for i, site in enumerate(test_sites)
    ]
    labels += [(1_000 + i, i % 2) for i in range(4)]
    scored = train_and_score_quality(
        create_df(spark, rows, DOCS_SCHEMA), create_df(spark, labels, LABELS_SCHEMA)
    )
    scored = scored.where("doc_id >= 1000").orderBy("doc_id").collect()
    assert [f"{row.host}/{row.path}" for row in scored] == test_sites
    assert len({row.text_score for row in scored}) == 1
    assert scored[0].score > 0.9 > scored[1].score > scored[2].score > scored[3].score


def test_site_hierarchy_accepts_any_two_columns(spark):
    origins = [("Web", 1), ("web", 1), ("www.web", None), ("a/b", 2), (None, 3)]
    docs = create_df(
        spark,
        [(i, *origin, "text") for i, origin in enumerate(origins)],
        ORIGINS_SCHEMA,
    )
    scored_df = train_and_score_quality(
        docs, create_df(spark, [], LABELS_SCHEMA), site=(F.col("path"), F.col("host"))
    )
    assert [(row.host, row.path) for row in scored_df.orderBy("doc_id").collect()] == [
        ("Web", "1"),
        ("web", "1"),
        ("www.web", ""),
        ("a/b", "2"),
        ("", "3"),
    ]


def test_edge_case_rows_without_valid_labels_score_one_half(spark):
    rows = [
        (i, [None, "", "::"][i % 3], text)
        for i, text in enumerate(
            [*EDGE_CASE_TEXTS, generate_text(0, 200_000), "x" * 500_000]
        )
    ]
    docs = add_conflicting_columns(
        create_df(spark, [*rows, *rows[:3], (None, None, "lost")], DOCS_SCHEMA)
    )
    scored = (
        train_and_score_quality(
            docs,
            add_conflicting_columns(
                create_df(spark, [(None, 1), (1, None)], LABELS_SCHEMA)
            ),
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.doc_id, row.score) for row in scored] == [
        (i, pytest.approx(0.5)) for i in range(len(rows))
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        train_and_score_quality(
            create_df(spark, [], DOCS_SCHEMA), create_df(spark, [], LABELS_SCHEMA)
        ).collect()
        == []
    )
