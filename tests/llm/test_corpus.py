from boxspark.llm.corpus import ensure_unique_doc_ids
from tests.llm.texts import collect_by_id, make_documents_df


def test_deduplicates_documents_and_assigns_missing_ids(spark):
    rows = [(1, "short"), (1, "the longest"), (1, None), (2, None), (2, None)]
    docs = make_documents_df(spark, rows + [(None, "a"), (None, "a"), (None, "b")])
    deduplicated = ensure_unique_doc_ids(docs)
    actual = {doc_id: row.text for doc_id, row in collect_by_id(deduplicated).items()}
    assert deduplicated.columns == docs.columns
    assert (actual.pop(1), actual.pop(2)) == ("the longest", None)
    assert sorted(actual.values()) == ["a", "b"] and min(actual) >= 2**62


def test_returns_input_unchanged_when_ids_are_unique(spark):
    docs = make_documents_df(spark, {1: "same", 2: "same"})
    assert ensure_unique_doc_ids(docs) is docs
