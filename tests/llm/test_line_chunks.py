import random

import pytest
from pyspark.sql import functions as F

from boxspark.llm import line_chunks
from boxspark.llm.line_chunks import split_into_chunks, remove_repeated_chunks
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_prose,
    build_without_python_udfs,
)


@pytest.fixture(scope="module")
def corpus() -> dict:
    rng = random.Random(7)
    shared_passage = generate_prose(rng, 60)
    repeated_passage = generate_prose(rng, 30)
    # Cover a passage at varying offsets, one line shared by many texts, and repeats within a text.
    texts = {
        i: f"{generate_prose(rng, i)}\n{shared_passage}\n{generate_prose(rng, 3)}"
        for i in range(1, 21)
    }
    texts |= {
        i: f"{generate_prose(rng, 4)}\nMore.\n\n\n{generate_prose(rng, 4)}\n"
        for i in range(21, 41)
    }
    texts |= {
        41: f"{repeated_passage}\n{repeated_passage}",
        42: generate_prose(rng, 5000),
        43: "\n" * 50,
        44: "\n" * 50,
    }
    return texts | EDGE_CASE_TEXTS


def deduplicate_corpus_lines(spark, corpus: dict) -> dict:
    all_lines = {
        doc_id: text.split("\n") for doc_id, text in corpus.items() if text is not None
    }
    remaining = {doc_id: dict(enumerate(lines)) for doc_id, lines in all_lines.items()}
    chunks = split_into_chunks(
        make_documents_df(spark, corpus).select("doc_id", "text"), 3, 2, 2
    )
    seen = set()
    for doc_id, start, size, chunk in sorted(chunks.collect()):
        assert chunk.split("\n") == all_lines[doc_id][start : start + size]
        assert sum(bool(line.strip()) for line in chunk.split("\n")) >= 2
        for line_no in range(start, start + size) if chunk in seen else ():
            remaining[doc_id].pop(line_no, None)
        seen.add(chunk)
    return {
        doc_id: "\n".join(remaining[doc_id].values()) if doc_id in remaining else None
        for doc_id in corpus
    }


def test_removes_only_later_occurrences_of_duplicate_chunks(spark, corpus):
    docs = make_documents_df(spark, [*corpus.items(), (42, corpus[42])])
    result = build_without_python_udfs(spark, lambda: remove_repeated_chunks(docs))
    assert result.columns == [*docs.columns, "n_lines", "n_lines_removed"]
    actual = collect_by_id(result)
    assert {
        doc_id: row.text for doc_id, row in actual.items()
    } == deduplicate_corpus_lines(spark, corpus)

    assert all(40 <= actual[doc_id].n_lines_removed <= 60 for doc_id in range(2, 21))
    assert 15 <= actual[41].n_lines_removed <= 30
    for doc_id in {*corpus} - {*range(2, 21), 41}:
        assert (actual[doc_id].text, actual[doc_id].n_lines_removed) == (
            corpus[doc_id],
            0,
        )
    assert (actual[9001].n_lines, actual[42].n_lines, actual[42]["a.b"]) == (
        0,
        5000,
        "extra",
    )


def test_removes_all_lines_from_exact_duplicates(spark):
    rng = random.Random(8)
    originals = {doc_id: generate_prose(rng, 2 + doc_id % 20) for doc_id in range(60)}
    originals |= {
        doc_id: "\n" + generate_prose(rng, 9).replace("\n", "\n \n") + "\n"
        for doc_id in range(60, 80)
    }
    duplicates = {100 + doc_id: text for doc_id, text in originals.items()}
    actual = collect_by_id(
        remove_repeated_chunks(make_documents_df(spark, originals | duplicates))
    )
    assert {
        doc_id: row.text for doc_id, row in actual.items()
    } == originals | dict.fromkeys(duplicates, "")
    assert all(
        actual[doc_id].n_lines_removed == actual[doc_id].n_lines
        for doc_id in duplicates
    )


def test_fingerprint_collisions_do_not_remove_distinct_chunks(
    spark, corpus, monkeypatch
):
    original_repeated = line_chunks._repeated
    constant_fingerprint = {"print": F.lit(0)}
    monkeypatch.setattr(
        line_chunks,
        "_repeated",
        lambda df: original_repeated(df.withColumns(constant_fingerprint)),
    )
    actual = collect_by_id(remove_repeated_chunks(make_documents_df(spark, corpus)))
    assert {
        doc_id: row.text for doc_id, row in actual.items()
    } == deduplicate_corpus_lines(spark, corpus)
