from collections import Counter
from itertools import pairwise

import pytest

import corpus_pipeline
from gastally.llm.queries import read_table
from gastally.storage import ScratchSpace
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    create_df,
    generate_text,
    add_conflicting_columns,
    tokenize_words,
)
from tests.llm.test_decontamination import brute_force_contamination
from tests.llm.test_mixing import compute_water_filling_targets
from tests.llm.test_sharding import assert_valid_shard_assignment
from tests.llm.test_simhash import find_connected_components, simhash


def run_stages_separately(spark, docs_df, data_dir):
    """Run the stages one at a time, check their schemas, and return the input rows and each stage's output rows."""
    stage_dfs = [docs_df]
    scratch = ScratchSpace(spark)
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(scratch.stage(stage(spark, stage_dfs[-1], data_dir), name))
    assert [df.dtypes for df in stage_dfs] == [docs_df.dtypes] * 5 + [
        [*docs_df.dtypes, ("shard", "int"), ("slot", "bigint")]
    ]
    return [df.orderBy("doc_id").collect() for df in stage_dfs]


def count_words_by_source(rows):
    return Counter(row.source for row in rows for _ in tokenize_words(row.text))


@pytest.fixture(scope="module")
def outputs(spark, corpus_dir):
    return run_stages_separately(
        spark, read_table(spark, corpus_dir, "documents"), corpus_dir
    )


def test_language_filter_drops_only_texts_without_letters(outputs):
    assert outputs[1] == [row for row in outputs[0] if any(map(str.isalpha, row.text))]


def test_deduplication_keeps_one_document_per_cluster(outputs):
    component_ids = find_connected_components(
        {row.doc_id: simhash(row.text) for row in outputs[1]}, 3
    )
    assert (
        outputs[1]
        != outputs[2]
        == [row for row in outputs[1] if component_ids[row.doc_id] == row.doc_id]
    )


def test_decontamination_drops_exactly_the_contaminated_documents(outputs, table):
    contamination = brute_force_contamination(
        [row.text for row in outputs[2]], table("benchmark", "item_id", "text"), 10
    )
    assert (
        outputs[2]
        != outputs[3]
        == [row for row, (_, hits, _) in zip(outputs[2], contamination) if not hits]
    )


def test_mixing_meets_source_targets(outputs):
    assert count_words_by_source(outputs[4]) == pytest.approx(
        compute_water_filling_targets(count_words_by_source(outputs[3])), abs=0.5
    )
    assert {row.doc_id for row in outputs[4]} <= {row.doc_id for row in outputs[3]}
    assert max(Counter(row.doc_id for row in outputs[4]).values()) == 2
    assert all(row.n_chars == len(row.text) for row in outputs[4])


def test_sharding_assigns_all_rows_to_balanced_shards(outputs):
    assert Counter(row[:-2] for row in outputs[5]) == Counter(map(tuple, outputs[4]))
    assert_valid_shard_assignment(outputs[5], "text")
    shard_bytes = [
        sum(len(row.text.encode()) + 1 for row in outputs[5] if row.shard == shard)
        for shard in range(8)
    ]
    assert max(shard_bytes) < 1.001 * min(shard_bytes)
    sorted_rows = sorted(outputs[5], key=lambda row: (row.shard, row.slot))
    assert (
        sum(row.doc_id == next_row.doc_id for row, next_row in pairwise(sorted_rows))
        <= 20
    )


def test_run_applies_all_stages(spark, corpus_dir, outputs):
    assert sorted(corpus_pipeline.run(spark, corpus_dir).collect()) == sorted(
        outputs[5]
    )


def test_failed_job_resumes_from_last_completed_stage(
    spark, corpus_dir, outputs, tmp_path, monkeypatch, capsys
):
    def fail_stage(*_):
        raise RuntimeError("This outage is made up for the test.")

    real_stages = corpus_pipeline.STAGES
    failing_stages = [(name, fail_stage) for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", real_stages[:2] + failing_stages[2:])
    with pytest.raises(RuntimeError, match="outage"):
        corpus_pipeline.build_corpus(spark, corpus_dir, str(tmp_path))
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + real_stages[2:])
    corpus_pipeline.main([corpus_dir, str(tmp_path)])
    *row_counts, shards_path = (
        line.partition(": ")[2] for line in capsys.readouterr().out.splitlines()
    )
    assert row_counts == [f"{len(rows)} rows" for rows in outputs[1:]]
    assert sorted(
        spark.read.parquet(shards_path).select(*outputs[5][0].asDict()).collect()
    ) == sorted(outputs[5])


def test_handles_edge_case_rows_and_preserves_extra_columns(spark, corpus_dir, table):
    leaked_text = table("benchmark", "text")[0][0]
    texts = [
        (1, generate_text(1, 50_000)),
        (2, generate_text(2, 30)),
        (2, generate_text(2, 30)),
        (None, generate_text(3, 30)),
        (4, None),
        (5, ""),
        (6, leaked_text),
    ]
    rows = [
        (doc_id, text, "en" if text == leaked_text else "ka", None, None)
        for doc_id, text in texts
    ]
    # The gibberish text is synthetic test data.
    rows += [
        (7, generate_text(7, 30), None, "web", None),
        (8, "qwxz vbqq zzxjq wqpfx jjqvz " * 5, "ka", "web", None),
    ]
    outputs = run_stages_separately(
        spark,
        add_conflicting_columns(create_df(spark, rows, DOCUMENTS_SCHEMA)),
        corpus_dir,
    )
    doc_ids_per_stage = [[row.doc_id for row in output] for output in outputs[1:]]
    assert doc_ids_per_stage == [
        [None, 1, 2, 2, 6, 7],
        [1, 2, 6, 7],
        [1, 2, 7],
        [1, 1, 2, 2, 7, 7],
        [1, 1, 2, 2, 7, 7],
    ]
    assert all(set(row[5:-2]) == {"mine"} for row in outputs[-1])


def test_empty_input_returns_empty_output(spark, corpus_dir):
    assert run_stages_separately(spark, documents(spark, []), corpus_dir) == [[]] * 6
