import random

import pytest

import corpus_pipeline
from boxspark.llm.corpus import DOCUMENT_COLUMNS
from boxspark.session import run_concurrently
from boxspark.sources.literals import create_local_dataframe
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_prose,
)

BENCHMARK_ITEM = generate_prose(random.Random(17), 3)


@pytest.fixture
def tables(spark, tmp_path) -> str:
    benchmark = create_local_dataframe(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark.write.parquet(f"{tmp_path}/tables/benchmark.parquet")
    return f"{tmp_path}/tables"


def test_each_stage_removes_its_injected_defects(spark, tables, tmp_path, monkeypatch):
    rng = random.Random(18)
    clean = {doc_id: generate_prose(rng, 30) for doc_id in range(40)}
    clean[40] = generate_prose(rng, 30).replace("\n", " ")
    # Inject corrupted text, a long quotation, a near-duplicate and a leaked benchmark item.
    injected = {
        50: generate_prose(rng, 30).replace(" ", "$$$ "),
        51: f"{generate_prose(rng, 30)}\n{clean[0]}",
        52: f"Preface. {clean[40]}",
        53: f"{generate_prose(rng, 8)} {BENCHMARK_ITEM}",
    }
    rows = [*(clean | injected | EDGE_CASE_TEXTS).items(), (7, clean[7])]
    make_documents_df(spark, rows).write.parquet(f"{tables}/documents.parquet")

    tokens = collect_by_id(corpus_pipeline.run(spark, tables, str(tmp_path)))
    stages = dict(corpus_pipeline.STAGES)
    outputs = [spark.read.parquet(f"{tmp_path}/{name}.parquet") for name in stages]
    assert all(tuple(output.columns) == DOCUMENT_COLUMNS for output in outputs[:-1])
    stage_rows = [collect_by_id(output) for output in outputs]
    assert [{*ids} - {*clean} for ids in stage_rows] == [{51, 52, 53}] * 2 + [
        {51, 53},
        {51},
        {51},
    ]
    assert all(stage_rows[3][doc_id].text == text for doc_id, text in clean.items())
    assert (
        stage_rows[3][51].n_chars
        == len(stage_rows[3][51].text)
        < 0.75 * len(injected[51])
    )
    assert all(row.round_trip and row.ids for row in tokens.values())

    monkeypatch.delattr(corpus_pipeline, "judge_quality")
    assert collect_by_id(corpus_pipeline.run(spark, tables, str(tmp_path))) == tokens


@pytest.mark.parametrize(
    "rows, counts",
    [
        ([], [0] * 5),
        ([*EDGE_CASE_TEXTS.items(), (None, "a"), (9004, "one")], [0, 8, 7, 8, 9]),
    ],
)
def test_each_stage_handles_empty_and_edge_case_input(spark, tables, rows, counts):
    docs = make_documents_df(spark, rows)
    tasks = (
        lambda stage=stage: len(stage(spark, docs, tables).collect())
        for _, stage in corpus_pipeline.STAGES
    )
    assert run_concurrently(spark, *tasks) == counts
