"""Tests that each corpus pipeline stage consumes the previous stage's output. Texts and toxic terms are synthetic."""

from collections import Counter

import corpus_pipeline
from larder.llm.tables import SCHEMAS
from larder.llm.token_files import TokenFolder
from larder.sources.literals import create_literal_df
from tests.llm.corpus import replace_words, generate_text


def write_corpus(spark, data_dir, **tables) -> str:
    for table, schema in SCHEMAS.items():
        create_literal_df(spark, tables.get(table, []), schema).coalesce(
            1
        ).write.parquet(f"{data_dir}/{table}.parquet")
    return str(data_dir)


def test_drops_toxic_duplicate_and_contaminated_documents_then_mixes_and_writes_shards(
    spark, tmp_path, monkeypatch
):
    clean = {doc_id: generate_text(doc_id, 60) for doc_id in range(200)} | {
        200: None,
        201: "",
    }
    toxic = {
        doc_id: f"{generate_text(doc_id, 30)} you snorfling grumbat"
        for doc_id in range(300, 360)
    }
    duplicates = {400: clean[0], 401: replace_words(clean[1], 59)}
    contaminated = {500: f"{generate_text(500, 40)} {generate_text(999, 20)}"}
    texts = clean | toxic | duplicates | contaminated
    data_dir = write_corpus(
        spark,
        tmp_path,
        documents=[
            (doc_id, text, None, "ab"[doc_id % 2], None)
            for doc_id, text in texts.items()
        ],
        labels=[(doc_id, None, int(doc_id in toxic)) for doc_id in texts],
        benchmark=[(1, generate_text(999, 20))],
    )
    stage_inputs = {}

    def spy_on_stage(name, stage):
        def record_input(spark, docs, *args):
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
            stage_inputs[name] = sorted(row.doc_id for row in docs.collect())
            return stage(spark, docs, *args)

        return name, record_input

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    index = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/shards").collect()

    assert stage_inputs["near_dedup"] == [*clean, *duplicates, *contaminated]
    assert stage_inputs["decontamination"] == [*clean, *contaminated]
    assert stage_inputs["mixing"] == [*clean]
    assert Counter("ab"[doc_id % 2] for doc_id in stage_inputs["token_shards"]) == {
        "a": 143,
        "b": 57,
    }
    assert {doc_id for row in index for doc_id in row.doc_ids} == set(
        stage_inputs["token_shards"]
    )
    assert len(list(TokenFolder(f"{tmp_path}/shards").sequences())) == len(index)


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).isEmpty()
