"""Tests for PII detection. All addresses, numbers and keys are synthetic."""

import random
import re
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from boxspark.llm.bilstm import Network
from boxspark.llm.chain_crf import viterbi_decode, likelihood_gradients, may_be_inside
from boxspark.llm.pii import bootstrap_tagger, find_personal_data, train_tagger
from boxspark.llm.pii_examples import generate_examples
from boxspark.llm.pii_patterns import passes_luhn, find_pattern_spans
from boxspark.sources.literals import create_local_dataframe
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents_df, generate_prose


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(12)
    texts = {doc_id: generate_prose(rng, 9) for doc_id in range(300)}
    return bootstrap_tagger(make_documents_df(spark, texts | EDGE_CASE_TEXTS))


def find_expected_spans(text: str) -> list[tuple]:
    def extract_digits(value: str) -> str:
        return re.sub("[^0-9]", "", value)

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda ip: max(map(int, ip.split("."))) < 256),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda card: 11 < len(extract_digits(card)) < 20
            and passes_luhn(extract_digits(card)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda phone: 8 < len(extract_digits(phone)) < 16,
        ),
    }
    spans = (
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )
    return sorted(spans, key=lambda span: span[1])


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([*"a@._- +(é0", "1.2.", "256", "4242", "42424242", "x@y.z"])
    )
)
def test_linear_time_patterns_match_reference_regexes(fragments):
    assert find_pattern_spans("".join(fragments)) == find_expected_spans(
        "".join(fragments)
    )


def test_luhn():
    assert [passes_luhn(f"7992739871{check_digit}") for check_digit in range(10)] == [
        i == 3 for i in range(10)
    ]


def test_detects_held_out_spans_without_flagging_clean_text(tagger):
    passages = [generate_prose(random.Random(seed), 9) for seed in range(100, 400)]
    examples = generate_examples(passages, 400, seed=1)
    predictions = tagger.find([text for text, _ in examples])
    true_positives = sum(
        len({*spans} & {*predicted})
        for (_, spans), predicted in zip(examples, predictions)
    )
    assert true_positives > 0.93 * max(
        sum(len(spans) for _, spans in examples), sum(map(len, predictions))
    )
    assert not any(tagger.find(passages))


def test_detects_spans_across_window_boundaries(tagger):
    text = generate_prose(random.Random(13), 8)
    phone = " (415) 555-0132 "
    texts = [text[:pos] + phone + text[pos:] for pos in range(60, 300)]
    expected = [[("phone", pos + 1, pos + len(phone) - 1)] for pos in range(60, 300)]
    assert tagger.find(texts, window=160) == tagger.find(texts) == expected


def test_preserves_base_spans_and_adds_tagger_spans(spark, tagger):
    text = "🙂 write to ana@example.org or call (415) 555-0132 and pay with +4242 4242 4242 now"
    rows = [(1, text), (1, text), (None, text), *EDGE_CASE_TEXTS.items()]
    actual = find_personal_data(
        make_documents_df(spark, rows), tagger, masked=True
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        if row.doc_id in EDGE_CASE_TEXTS:
            assert (row.spans, row.text) == ([], EDGE_CASE_TEXTS[row.doc_id] or "")
        else:
            assert row.base_spans == [
                ("email", 11, 26),
                ("phone", 63, 78),
                ("card", 64, 78),
            ]
            assert (
                row.text
                == "🙂 write to <EMAIL> or call <PHONE> and pay with <PHONE> now"
            )


def test_empty_corpus_returns_no_rows(spark):
    docs = make_documents_df(spark, {})
    assert find_personal_data(docs, bootstrap_tagger(docs, 20, steps=2)).collect() == []


def test_tagger_learns_new_entity_type_from_labelled_spans(spark):
    rng = random.Random(14)
    rows = [(None, []), ("no spans", None)]
    for _ in range(200):
        prefix = generate_prose(rng, 1)
        badge = f"EMP-{rng.randrange(1000, 9999)}"
        span = {"kind": "badge", "start": len(prefix) + 1, "end": len(prefix) + 9}
        rows.append((f"{prefix} {badge} {generate_prose(rng, 1)}", [span, None]))
    schema = "text string, spans array<struct<kind string, start long, end long>>"
    trained_tagger = train_tagger(
        create_local_dataframe(spark, rows, schema), steps=120
    )
    assert trained_tagger.find(["it was for the. EMP-2041 Of it"]) == [
        [("badge", 16, 24)]
    ]


def path_score(scores: np.ndarray, transitions: np.ndarray, tags: tuple) -> float:
    return scores[range(len(tags)), tags].sum() + sum(
        transitions[pair] for pair in pairwise(tags)
    )


def test_decoding_only_candidate_segments_finds_optimal_path():
    rng = np.random.default_rng(15)
    for _ in range(30):
        scores, transitions = rng.normal([1.5, 0, 0], 3, (6, 3)), rng.normal(
            size=(3, 3)
        )
        padded = np.pad(scores, [(1, 1), (0, 0)])
        paths = product(range(3), repeat=6)
        expected = max(
            paths, key=lambda tags: path_score(padded, transitions, (0, *tags, 0))
        )
        candidates = np.flatnonzero(may_be_inside(scores, transitions))
        actual = np.zeros(6, int)
        chain_offsets = np.append(
            np.flatnonzero(np.diff(candidates, prepend=-2) > 1), len(candidates)
        )
        actual[candidates] = viterbi_decode(
            scores[candidates], chain_offsets, transitions
        )
        assert tuple(actual) == expected


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(16)
    network = Network.untrained(5, 3, 2, 3, rng)
    transitions = rng.normal(size=(3, 3))
    network.output[:] *= 10
    symbols = rng.integers(5, size=(4, 1))
    tags = rng.integers(3, size=(4, 1))

    def compute_loss() -> float:
        scores = network.scores(symbols, np.array([4]))[:, :, 0].astype(float)
        path_scores = [
            path_score(scores, transitions, path)
            for path in product(range(3), repeat=4)
        ]
        return np.logaddexp.reduce(path_scores) - path_score(
            scores, transitions, tuple(tags[:, 0])
        )

    scores, backward = network.differentiate(symbols)
    score_grad, transition_grad = likelihood_gradients(scores, transitions, tags)
    for parameter, gradient in zip(
        [*network, transitions], [*backward(score_grad), transition_grad]
    ):
        for index in np.ndindex(parameter.shape):
            parameter[index] += 0.005
            loss_plus = compute_loss()
            parameter[index] -= 0.01
            loss_minus = compute_loss()
            parameter[index] += 0.005
            assert gradient[index] == pytest.approx(
                (loss_plus - loss_minus) / 0.01, abs=2e-3
            )
