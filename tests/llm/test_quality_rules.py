import random
import re
from collections import Counter

import pytest

from boxspark.llm.quality_rules import fit_label_model, judge_quality
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_prose,
    build_without_python_udfs,
)

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_base_counts(text: str) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for i in range(3)
        }
    )
    n_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len({*lines}),
        n_repeated,
        failed,
    )


def test_counts_are_exact_and_single_negative_vote_does_not_reject(spark):
    rng = random.Random(9)
    clean = {doc_id: generate_prose(rng, rng.randint(7, 40)) for doc_id in range(200)}
    clean[200] = generate_prose(rng, 3000)
    clean[201] = re.sub(
        r"\b\w{6,}", lambda match: match[0].upper(), generate_prose(rng, 20)
    )
    # Deliberately corrupted texts.
    corrupted = {
        doc_id: generate_prose(rng, 20).replace(" ", ["### ", " | "][doc_id % 2])
        for doc_id in range(300, 340)
    }
    corrupted |= {
        340: "a b c " * 30,
        341: "a a a a",
        342: "a b",
        343: "x\n \nx\n \nx\r\n#<>",
    }
    texts = clean | corrupted | EDGE_CASE_TEXTS

    actual = collect_by_id(
        build_without_python_udfs(
            spark, lambda: judge_quality(make_documents_df(spark, texts))
        )
    )
    for doc_id, row in actual.items():
        assert tuple(row[name] for name in BASE_COLUMNS) == compute_base_counts(
            texts[doc_id] or ""
        )
    assert {doc_id for doc_id, row in actual.items() if row.kept} == {*clean}
    assert actual[201].rules_against == ["capitals"] and not actual[300].base_failed


def test_keeps_all_rows_of_clean_corpus(spark):
    rng = random.Random(10)
    rows = [
        (i % 90 or None, generate_prose(rng, rng.randint(7, 20))) for i in range(100)
    ]
    assert [
        row.kept for row in judge_quality(make_documents_df(spark, rows * 2)).collect()
    ] == [True] * 200


def test_label_model_recovers_accuracies_without_labels():
    rng, pattern_counts = random.Random(11), Counter()
    sensitivities = (0.97, 0.9, 0.8, 0.99, 0.6)
    specificities = (0.8, 0.6, 0.9, 0.4, 0.4)
    for _ in range(40_000):
        label, accuracies = (
            (1, sensitivities) if rng.random() < 0.7 else (-1, specificities)
        )
        votes = (
            label if rng.random() < accuracy else -label for accuracy in accuracies
        )
        pattern_counts[tuple(vote * (rng.random() < 0.8) for vote in votes)] += 1
    model = fit_label_model(pattern_counts, 5)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.right_on_good + model.right_on_bad == pytest.approx(
        sensitivities + specificities, abs=0.03
    )
