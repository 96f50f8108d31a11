"""Pipeline tests on a synthetic corpus with one case per stage, some deliberately corrupted."""

import random

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    create_documents_df,
    generate_words,
    with_conflicting_columns,
)

CLEAN_DOC_IDS = set(range(40))
LOW_QUALITY_DOC_IDS = set(range(100, 120))
EXACT_COPY, NEAR_COPY, QUOTING = 200, 201, 202


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(1)
    texts = {
        doc_id: " ".join(generate_words(rng, rng.randint(20, 400)))
        for doc_id in CLEAN_DOC_IDS
    }
    texts |= {
        doc_id: "$$$ ".join(generate_words(rng, rng.randint(20, 400)))
        for doc_id in LOW_QUALITY_DOC_IDS
    }
    benchmark_text = " ".join(generate_words(rng, 15))
    texts[1] = " ".join(generate_words(rng, 20_000))
    texts[EXACT_COPY] = texts[0].replace(" ", "", 1)
    texts[NEAR_COPY] = texts[1] + " more"
    texts[QUOTING] = " ".join([*generate_words(rng, 100), benchmark_text])
    labels = [
        (doc_id, int(doc_id in CLEAN_DOC_IDS))
        for doc_id in CLEAN_DOC_IDS | LOW_QUALITY_DOC_IDS
    ]
    tables = {
        "documents": create_documents_df(spark, [*texts.items(), (5, texts[5])]),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(
            [(1, benchmark_text)], "item_id long, text string"
        ),
    }
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_removes_expected_documents_and_preserves_columns(spark, corpus):
    docs_df = with_conflicting_columns(
        spark.read.parquet(f"{corpus}/documents.parquet")
    )
    input_rows = set(map(tuple, docs_df.collect()))
    remaining_ids = (
        CLEAN_DOC_IDS | LOW_QUALITY_DOC_IDS | {EXACT_COPY, NEAR_COPY, QUOTING}
    )
    removed_ids_by_stage = [LOW_QUALITY_DOC_IDS, {EXACT_COPY}, {NEAR_COPY}, {QUOTING}]
    for (_, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        docs_df, remaining_ids = (
            stage(spark, docs_df, corpus),
            remaining_ids - removed_ids,
        )
        output_rows = set(map(tuple, docs_df.collect()))
        assert docs_df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
        assert output_rows == {row for row in input_rows if row[0] in remaining_ids}
    assert {
        row.doc_id for row in corpus_pipeline.pack(spark, docs_df, corpus).collect()
    } == CLEAN_DOC_IDS


def test_full_pipeline_packs_each_clean_document_once(spark, corpus):
    first_chunks_df = corpus_pipeline.run(spark, corpus).filter("start = 0")
    assert sorted(row.doc_id for row in first_chunks_df.collect()) == sorted(
        CLEAN_DOC_IDS
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_empty_input_and_all_null_row(spark, corpus, name, stage):
    assert stage(spark, create_documents_df(spark, []), corpus).collect() == []
    output_rows = stage(
        spark, create_documents_df(spark, [(None, None)]), corpus
    ).collect()
    assert len(output_rows) == 1 or name == "quality_classifier"
