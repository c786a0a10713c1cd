import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from boxspark.llm import reference_shards, substrings
from boxspark.llm.substrings import remove_repeated_spans
from boxspark.llm.suffix_automaton import build_automaton
from boxspark.storage import scratch_tables
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_id, make_documents_df, words


def compute_retained_words(
    corpus: dict, width: int
) -> dict[int, tuple[int, list[bytes]]]:
    words_by_id = {
        doc_id: tuple((text or "").encode().split()) for doc_id, text in corpus.items()
    }
    ngram_counts = Counter(
        w[i : i + width]
        for w in words_by_id.values()
        for i in range(len(w) - width + 1)
    )
    retained = {}
    for doc_id, doc_words in words_by_id.items():
        starts = (
            i
            for i in range(len(doc_words) - width + 1)
            if ngram_counts[doc_words[i : i + width]] > 1
        )
        duplicate_positions = {i + offset for i in starts for offset in range(width)}
        retained[doc_id] = len(doc_words), [
            word for i, word in enumerate(doc_words) if i not in duplicate_positions
        ]
    return retained


@pytest.fixture(scope="module")
def corpus() -> dict:
    rng = random.Random(3)
    source, hot_span, short_span, repeated_span = (
        words(rng, size) for size in (600, 50, 30, 40)
    )

    def add_random_padding(passage: list[str]) -> list[str]:
        return words(rng, rng.randint(0, 40)) + passage + words(rng, rng.randint(0, 40))

    texts = [
        add_random_padding(source[i : i + rng.randint(30, 90)])
        for i in range(0, 560, 20)
    ]
    texts += [add_random_padding(hot_span[rng.randint(0, 12) :]) for _ in range(120)]
    # The short span is below the 35-word threshold, but two occurrences reach it via a shared suffix.
    texts += [add_random_padding(short_span) for _ in range(60)] + [
        add_random_padding(short_span + repeated_span[:5]) for _ in "ab"
    ]
    texts += [
        add_random_padding(repeated_span) + repeated_span,
        ["la"] * 35,
        ["lo"] * 36,
        ["tic", "tac", "toe"] * 13,
    ]
    texts += [
        words(rng, 20_000) + source[:35],
        *[words(rng, 45)] * 40,
        *[hot_span[:34]] * 2,
    ]
    rng.shuffle(texts)
    joined_texts = (
        "".join(w + rng.choice([" ", " ", "\n", " \t"]) for w in text) for text in texts
    )
    return dict(enumerate(joined_texts, -10)) | EDGE_CASE_TEXTS


@pytest.mark.parametrize("width, broadcast_bytes", [(35, 1 << 20), (35, 0), (3, 300)])
def test_span_removal_matches_brute_force(
    spark, corpus, monkeypatch, width, broadcast_bytes
):
    monkeypatch.setattr(substrings, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(reference_shards, "LANE_READERS", 40)
    monkeypatch.setattr(reference_shards, "SECTION_WORDS", 30)
    docs_df = make_documents_df(spark, [*corpus.items(), (0, corpus[0])])
    rows_by_id = collect_by_id(remove_repeated_spans(docs_df, width))
    retained = {
        doc_id: (row.n_words, row.text.encode().split())
        for doc_id, row in rows_by_id.items()
    }
    assert retained == compute_retained_words(corpus, width)
    for doc_id, row in rows_by_id.items():
        assert row.n_removed == row.n_words - len(retained[doc_id][1])
        assert row.n_removed == sum(span.end - span.first for span in row.spans)
        assert row.spans or row.text == (corpus[doc_id] or "")


def count_reference_windows(spark, corpus: dict) -> Counter:
    """Count the 35-word windows used to build each shard's automaton."""
    shard_sizes = Counter()
    texts_df = make_documents_df(spark, corpus).select("doc_id", "text")
    with scratch_tables(spark) as store:
        for row in (
            reference_shards.route_windows(texts_df, 35, store)
            .filter("in_reference")
            .collect()
        ):
            shard_sizes[row.home, row.lanes] += row.last - row.first + 1
    return shard_sizes


def test_long_document_with_many_excerpts_is_split_across_shards(spark, monkeypatch):
    monkeypatch.setattr(reference_shards, "SECTION_WORDS", 500)
    long_doc = words(random.Random(4), 20_000)
    excerpts = {i + 1: " ".join(long_doc[i : i + 200]) for i in range(0, 20_000, 200)}
    shard_sizes = count_reference_windows(spark, {0: " ".join(long_doc)} | excerpts)
    assert shard_sizes.total() > 30_000 and max(shard_sizes.values()) < 1500


def test_periodic_text_builds_small_automaton(spark):
    corpus = {1: "la " * 50_000, 2: f"start {'tic tac toe ' * 10_000}end"}
    assert count_reference_windows(spark, corpus).total() < 100
    rows_by_id = collect_by_id(remove_repeated_spans(make_documents_df(spark, corpus)))
    assert (rows_by_id[1].text, rows_by_id[2].text) == ("", "start end")


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab", max_size=12), max_size=4), st.text("abc", max_size=15))
def test_matching_statistics_match_brute_force(passages, query):
    def count_occurrences(substring: str) -> int:
        return sum(
            text.startswith(substring, i) for text in passages for i in range(len(text))
        )

    expected = [
        max(
            (
                end - start
                for start in range(end)
                if count_occurrences(query[start:end]) > 1
            ),
            default=0,
        )
        for end in range(1, len(query) + 1)
    ]
    automaton = build_automaton(Counter(passages).items())
    assert list(automaton.matching_statistics(query)) == expected
