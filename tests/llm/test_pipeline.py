import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
    read_table_rows,
    write_corpus,
)

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, expected_ids):
    benchmark_text = generate_text(99, 25)
    long_text = generate_text(8, 40_000)
    # The email address and token are fake, and the second text is intentionally corrupted.
    texts = [
        generate_text(1, 400),
        generate_text(2, 400).replace(" ", "$$$ "),
        generate_text(1, 400),
        replace_random_words(generate_text(1, 400), 0, 2),
    ]
    texts += [
        f"{generate_text(3, 200)} {benchmark_text}",
        f"{generate_text(4, 200)} ada@mail.example token=madeup-madeup",
        long_text,
        None,
        "",
    ]
    rows = [(n, text, "en", "web", len(text or "")) for n, text in enumerate(texts)]
    data_dir = write_corpus(
        tmp_path, documents=[*rows, rows[0]], benchmark=[(1, benchmark_text)]
    )

    result_df = corpus_pipeline.run(spark, data_dir, output=str(tmp_path / "stages"))

    stage_dfs = [spark.read.parquet(str(tmp_path / "stages" / name)) for name in STAGES]
    ids_per_stage = [
        [doc_id for (doc_id,) in collect_sorted_rows(stage_df, "doc_id")]
        for stage_df in stage_dfs
    ]
    assert ids_per_stage == [
        [0, 0, 2, 3, 4, 5, 6],
        [0, 4, 5, 6],
        [0, 5, 6],
        [0, 5, 6],
        [0, 5, 6],
    ]
    assert all(
        stage_df.toArrow().schema == DOCUMENTS_SCHEMA for stage_df in stage_dfs[:-1]
    )
    expected_texts = {
        0: texts[0],
        5: f"{generate_text(4, 200)} [EMAIL] [SECRET]",
        6: long_text,
    }
    assert collect_by_id(stage_dfs[3], "text", "n_chars") == {
        n: (text, len(text)) for n, text in expected_texts.items()
    }
    assert collect_by_id(result_df, "token_ids", "round_trip") == {
        n: (expected_ids(text), True) for n, text in expected_texts.items()
    }


def test_empty_corpus_returns_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_preserves_conflicting_columns(
    spark, tmp_path, name
):
    conflicting_columns = (
        "kept",
        "spans",
        "contaminated",
        "sanitised_text",
        "n_words",
        "variant",
        "token_ids",
    )
    docs_df = documents(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (None, generate_text(1, 50)),
            (None, None),
            (20, generate_text(2, 50)),
        ],
    )
    docs_df = docs_df.withColumns(
        {column: lit("mine") for column in conflicting_columns}
    )
    result_df = STAGES[name](spark, docs_df, write_corpus(tmp_path))
    assert {(None,), (20,)} <= set(collect_sorted_rows(result_df, "doc_id"))
    if name != "byte_bpe":
        assert result_df.dtypes == docs_df.dtypes
        assert set(collect_sorted_rows(result_df, *conflicting_columns)) == {
            ("mine",) * len(conflicting_columns)
        }


@pytest.mark.parametrize("name", ["decontamination", "personal_data", "byte_bpe"])
def test_stage_uses_one_python_worker_per_task(spark, tmp_path, plan_of, name):
    result_df = STAGES[name](
        spark, documents(spark, [(1, generate_text(1, 50))]), write_corpus(tmp_path)
    )
    assert plan_of(result_df).count("EvalPython") == 1


def test_pipeline_retains_most_high_quality_sample_documents(spark, sample_dir):
    round_trip_by_id = collect_by_id(
        corpus_pipeline.run(spark, sample_dir), "round_trip"
    )
    high_quality_ids = [
        doc_id
        for doc_id, quality in read_table_rows(
            sample_dir, "labels", "doc_id", "quality"
        )
        if quality
    ]
    assert all(round_trip_by_id.values())
    assert sum(doc_id in round_trip_by_id for doc_id in high_quality_ids) > 0.8 * len(
        high_quality_ids
    )
