import random

import pytest
from pyspark.sql import functions as F

from boxspark.llm.site_quality import (
    extract_host,
    score_quality,
    extract_section,
    shrink_by_site,
)
from boxspark.sources.literals import create_local_dataframe
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_prose,
)

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def simulated(spark) -> tuple[dict, dict]:
    """Simulate sites and return each document's true label and its scores from weak evidence."""
    rng, rows, labels = random.Random(4), [], {}
    sites = [
        ("large", "good", 300, 0.97),
        ("large", "bad", 300, 0.03),
        ("spam", "all", 200, 0.02),
    ]
    for host in range(60):
        rate = min(max(rng.betavariate(1.2, 0.8), 0.05), 0.95)
        for path in range(4):
            path_rate = rng.betavariate(8 * rate, 8 * (1 - rate))
            sites.append(
                (f"host{host}", f"path{path}", rng.choice([1, 5, 30]), path_rate)
            )
    for host, path, count, rate in sites:
        for _ in range(count):
            labels[len(rows)] = rng.random() < rate
            # Exact log-likelihood ratio of two normal distributions 1.5 standard deviations apart.
            evidence = 1.5 * rng.gauss(0.75 if labels[len(rows)] else -0.75, 1)
            rows.append((len(rows), host, path, evidence))
    probes = [("large", "good"), ("large", "bad"), ("spam", "new"), ("unknown", "new")]
    rows += [(-i, *site, 0.0) for i, site in enumerate(probes, 1)]
    rows.append((-5, "lone", "page", -8.0))
    scored = create_local_dataframe(
        spark, rows, "doc_id long, host string, path string, evidence double"
    )
    return labels, collect_by_id(shrink_by_site(scored, 0.5))


def test_site_priors_improve_accuracy_over_text_only_scores(simulated):
    labels, scores = simulated

    def compute_accuracy(score_col: str) -> float:
        return sum(
            (scores[doc_id][score_col] >= 0.5) == is_good
            for doc_id, is_good in labels.items()
        ) / len(labels)

    assert compute_accuracy("p_good") > compute_accuracy("p_text") + 0.07


def test_neutral_evidence_falls_back_to_path_then_host_then_corpus_prior(simulated):
    good_path, bad_path, bad_host, unknown = (
        simulated[1][-i].p_good for i in range(1, 5)
    )
    assert bad_path < 0.2 < bad_host < unknown - 0.05
    assert 0.45 < unknown < 0.7 and good_path > 0.8


def test_single_document_site_shrinks_towards_corpus_prior(simulated):
    row = simulated[1][-5]
    assert (
        row.p_good < 0.01
        and 0.3 < row.path_rate < row.host_rate < simulated[1][-4].host_rate
    )


def test_classifies_held_out_documents_alongside_edge_case_rows(spark):
    rng = random.Random(5)
    # Deliberately corrupt every fourth text.
    corruptions = [
        lambda t: t.replace(" ", "### "),
        str.upper,
        lambda t: "buy now " * t.count(" "),
    ]
    texts = {doc_id: generate_prose(rng, rng.randint(3, 30)) for doc_id in range(400)}
    texts |= {
        doc_id: corruptions[doc_id % 3](texts[doc_id]) for doc_id in range(0, 400, 4)
    }
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)] + [
        (1, 1),
        (201, None),
        (None, 0),
    ]
    docs = make_documents_df(
        spark, [*(texts | EDGE_CASE_TEXTS).items(), (None, texts[1]), (399, texts[399])]
    )
    scores = score_quality(
        docs,
        create_local_dataframe(spark, labels, LABELS_SCHEMA),
        F.col("source"),
        F.col("lang"),
    )
    rows = scores.collect()
    assert len(rows) == docs.count() and all(0 <= row.p_good <= 1 for row in rows)
    held_out = [row for row in rows if row.doc_id in range(200, 400)]
    assert all(row.kept == (row.doc_id % 4 > 0) for row in held_out)


@pytest.mark.parametrize("texts", [{}, EDGE_CASE_TEXTS])
def test_keeps_all_documents_when_labels_are_empty(spark, texts):
    docs = make_documents_df(spark, texts)
    labels = create_local_dataframe(spark, [], LABELS_SCHEMA)
    scores = score_quality(docs, labels, F.col("source"), F.lit(None))
    assert [(row.kept, row.toxic) for row in scores.collect()] == [(True, False)] * len(
        texts
    )


def test_learned_toxic_terms_generalize_to_unlabelled_documents(spark):
    rng = random.Random(6)
    # Nonsense words stand in for real insults.
    insults = ["Grumpf!", "snarlk,", "BLÖRG", "zonkt", "(krazz)"]

    def make_text(is_toxic: bool) -> str:
        return " ".join(
            [
                generate_prose(rng, rng.randint(3, 20)),
                *rng.sample(insults, 2 * is_toxic),
            ]
        )

    texts = {doc_id: make_text(doc_id % 5 == 0) for doc_id in range(600)}
    # A third of the rows duplicate one toxic text; its benign words must not be learned as toxic.
    benign_text = generate_prose(rng, 10)
    duplicates = dict.fromkeys(range(1000, 1300), f"{benign_text} blörg grumpf")
    labels = [(doc_id, 1, int(doc_id % 5 == 0)) for doc_id in range(400)] + [
        (doc_id, 1, 1) for doc_id in duplicates
    ]
    labels += [(401, 1, None), (None, 0, 1), (9001, 0, 0), (9002, None, 0)]
    docs = make_documents_df(
        spark, texts | duplicates | EDGE_CASE_TEXTS | {601: benign_text}
    )
    labels = create_local_dataframe(spark, labels, f"{LABELS_SCHEMA}, toxic int")
    actual = collect_by_id(score_quality(docs, labels, F.col("source"), F.col("lang")))
    assert {doc_id for doc_id, row in actual.items() if row.toxic} == {
        *range(0, 600, 5),
        *duplicates,
    }


def test_random_labels_flag_no_documents_as_toxic(spark):
    rng = random.Random(7)
    docs = make_documents_df(
        spark, {doc_id: generate_prose(rng, 20) for doc_id in range(400)}
    )
    labels = [(doc_id, 1, int(rng.random() < 0.15)) for doc_id in range(400)]
    labels = create_local_dataframe(spark, labels, f"{LABELS_SCHEMA}, toxic int")
    assert (
        score_quality(docs, labels, F.col("source"), F.col("lang"))
        .filter("toxic")
        .isEmpty()
    )


def test_extracts_host_and_section_from_url(spark):
    urls = [
        ("https://WWW.Example.org/en/1?a=b#top",),
        ("http://b.example/page",),
        ("no url",),
    ]
    sites = create_local_dataframe(spark, urls, "url string").select(
        extract_host("url"), extract_section("url")
    )
    assert sites.collect() == [("example.org", "en"), ("b.example", ""), (None, None)]
