import random
import re

from boxspark.llm.decontamination import find_contamination
from boxspark.llm.phrase_index import build_postings, find_phrases
from boxspark.sinks.tables import write_table
from boxspark.sources.literals import create_local_dataframe
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    build_without_python_udfs,
    words,
)


def tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def test_contamination_matches_brute_force_ngram_search(spark, as_if_huge):
    rng = random.Random(8)
    long_item = words(rng, 40)
    short_item = words(rng, 5)
    items = [
        (10, long_item),
        (10, long_item),
        (9, long_item[20:35]),
        (2, short_item),
        (3, ["ÉÈ", "İß"]),
        (4, ["éè"]),
    ]
    items += [(5, ["la"] * 20), (None, ["one"]), (6, ["..."]), (7, ["never", "seen"])]
    items = [(item_id, " ".join(item)) for item_id, item in items] + [(8, None)]
    injected = [
        long_item,
        long_item[:12],
        long_item[3:16],
        long_item[:13] + long_item[14:],
    ]
    injected += [short_item[:4], short_item * 2, ["la"] * 14]
    texts = {
        i: ", ".join(words(rng, i) + snippet).title()
        for i, snippet in enumerate(injected)
    }
    texts |= {
        20 + extra: "_".join(long_item[:13] + words(rng, 247 + extra))
        for extra in (0, 1)
    }
    texts |= {30: " ".join(words(rng, 20_000) + long_item)} | EDGE_CASE_TEXTS

    def compute_expected_row(doc_id: int) -> tuple:
        tokens = tokenize(texts[doc_id])
        hit_positions = set()
        matched_ids = set()
        for item_id, item in ((key, tokenize(text)) for key, text in items):
            width = min(13, len(item))
            ngrams = {
                tuple(item[i : i + width]) for i in range(len(item) - width + 1)
            } - {()}
            for start in (
                i for i in range(len(tokens)) if tuple(tokens[i : i + width]) in ngrams
            ):
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
        return (
            doc_id,
            len(tokens),
            len(hit_positions),
            sorted(matched_ids - {None}),
            20 * len(hit_positions) >= len(tokens) > 0,
        )

    docs = make_documents_df(spark, [*texts.items(), (0, texts[0])])
    benchmark = create_local_dataframe(spark, items, "item_id long, text string")
    actual = collect_by_id(
        build_without_python_udfs(spark, lambda: find_contamination(docs, benchmark))
    )
    assert actual == {doc_id: compute_expected_row(doc_id) for doc_id in texts}
    assert (actual[20].contaminated, actual[21].contaminated, actual[1].n_hit) == (
        True,
        False,
        0,
    )


def test_stored_index_supports_phrase_and_proximity_queries(spark, tmp_path):
    texts = {
        1: "The quick fox.",
        2: "the quick brown fox",
        3: "the quick and so sly fox",
        4: "fox",
    }
    postings = write_table(
        build_postings(make_documents_df(spark, texts | {5: "the"})), str(tmp_path)
    )
    queries = [(1, ["the", "quick", "fox"]), (2, []), (3, None)]
    phrases = create_local_dataframe(
        spark, queries, "phrase_id long, terms array<string>"
    )
    assert find_phrases(postings, phrases).collect() == [(1, 1, [0, 1, 2])]
    proximity_matches = find_phrases(postings, phrases, slop=2)
    assert sorted(proximity_matches.collect()) == [(1, 1, [0, 1, 2]), (1, 2, [0, 1, 3])]
