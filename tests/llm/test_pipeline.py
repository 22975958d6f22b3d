"""The stages together, on a corpus with one planted case for each. The abuse in it is made up for the test."""

import pytest
from pyspark import TaskContext

import corpus_pipeline
from staypower.sources.tables import create_local_df, table_path
from tests.llm.corpus import (
    sort_rows,
    create_documents_df,
    make_near_duplicate,
    junk,
    make_edge_case_rows,
    prose,
)

PASSAGE = prose("passage", 60)


def write_corpus(spark, folder, rows):
    docs_df = create_documents_df(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    docs_df.write.parquet(table_path(folder, "documents"))
    create_local_df(spark, [], "doc_id bigint, quality int, toxic int").write.parquet(
        table_path(folder, "labels")
    )
    return docs_df


def make_pipeline_rows():
    clean = [(seed, prose(seed)) for seed in range(100, 200)]
    low_quality = [(seed, junk(seed)) for seed in range(200, 212)]
    toxic = [
        (seed, f"{prose(seed)} Stupid worthless scum.") for seed in range(300, 312)
    ]
    duplicates = [(400, prose(100)), (401, make_near_duplicate(prose(101), 60))]
    with_shared_passage = [
        (500, f"{prose(500)}<{PASSAGE}>{prose(501)}"),
        (501, f"{prose(502)}({PASSAGE}){prose(503)}"),
    ]
    return (
        clean
        + low_quality
        + toxic
        + duplicates
        + with_shared_passage
        + make_edge_case_rows()
    )


def test_applies_each_stage_and_preserves_clean_documents(spark, tmp_path):
    docs_df = write_corpus(spark, tmp_path, make_pipeline_rows())
    pieces = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()

    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert [df.dtypes for df in stage_dfs] == [docs_df.dtypes] * 4
    assert [df.count() for df in stage_dfs] == [122, 110, 107, 107]
    expected = [(seed, prose(seed)) for seed in range(100, 200)] + list(
        set(make_edge_case_rows()[4:10])
    )
    expected += [
        (500, f"{prose(500)}<>{prose(501)}"),
        (501, f"{prose(502)}(){prose(503)}"),
    ]
    actual = stage_dfs[-1].select("doc_id", "text", "n_chars").collect()
    assert sort_rows(actual) == sort_rows((*row, len(row[1])) for row in expected)
    assert sort_rows(
        (piece.doc_id,) for piece in pieces if not piece.start
    ) == sort_rows(row[:1] for row in expected)


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[2:]])
def test_results_are_unchanged_by_task_retries(spark, stage):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("This failure is made up for the test")

    docs_df = create_documents_df(spark, make_pipeline_rows()).select("doc_id", "text")
    flaky_df = docs_df.mapInArrow(fail_first_attempt, docs_df.schema)
    assert sort_rows(stage(spark, flaky_df, "").collect()) == sort_rows(
        stage(spark, docs_df, "").collect()
    )
