import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    VERY_LONG_ROW,
    create_documents_df,
    generate_text,
)
from tests.llm.test_toxicity import LABELS_SCHEMA, generate_toxic_text
from tests.support.compare import rows_of


def write_tables(spark, folder, rows, labels) -> str:
    create_documents_df(spark, rows, "lang", "source").write.parquet(
        f"{folder}/documents.parquet"
    )
    spark.createDataFrame(labels, LABELS_SCHEMA).write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


@pytest.fixture
def stage_inputs(monkeypatch) -> list:
    inputs = []

    def capture_input(stage):
        return lambda spark, docs, folder: inputs.append(docs) or stage(
            spark, docs, folder
        )

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    return inputs


def test_stages_drop_expected_documents_and_pack_the_rest(
    spark, tmp_path, stage_inputs
):
    toxic_ids = set(range(100, 400, 5))
    rows = [
        (i, generate_toxic_text(i) if i in toxic_ids else generate_text(i, 80), "aa")
        for i in range(100, 400)
    ]
    rows += [
        (500, generate_text(101, 80).upper()),
        (501, VERY_LONG_ROW[1] + " more"),
        VERY_LONG_ROW,
    ]
    labels = [(i, int(i in toxic_ids)) for i in range(100, 350)]
    pieces = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, rows + EDGE_CASE_ROWS, labels)
    )

    ids = [
        {row[0] for row in docs.select("doc_id").collect()}
        for docs in [*stage_inputs, pieces]
    ]
    removed = [before - after for before, after in zip(ids, ids[1:])]
    assert removed == [toxic_ids, {1, 2, 3, 8}, {500, 501}, set()]
    assert all(docs.dtypes == stage_inputs[0].dtypes for docs in stage_inputs)
    assert (
        pieces.filter("start = 0").count() == stage_inputs[-1].count() == len(ids[-1])
    )


def test_handles_empty_corpus(spark, tmp_path):
    assert (
        rows_of(corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], []))) == []
    )
