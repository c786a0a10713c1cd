import random
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from boxspark.llm import components, jaccard_join
from boxspark.llm.jaccard_join import near_duplicate_groups
from boxspark.llm.parity_sketch import Similarity, dense_sketches, shingle_sets
from boxspark.sources.literals import create_local_dataframe
from boxspark.storage import scratch_tables
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_id, make_documents_df, words


def build_shingles(text: str | None, width: int) -> set:
    tokens = (text or "").encode().lower().split()
    starts = range(max(len(tokens) - width + 1, 1)) if tokens else ()
    return {tuple(tokens[start : start + width]) for start in starts}


def find_connected_components(nodes, edges) -> dict:
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            merged = groups[src] | groups[dst]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def apply_random_edits(
    rng: random.Random, original: list[str], n_edits: int
) -> list[str]:
    edited = list(original)
    for _ in range(n_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + 1] = words(rng, rng.choice([1, 1, 2]))
    return edited


@pytest.fixture(scope="module")
def corpus() -> dict:
    rng, texts = random.Random(1), []
    for size in (3, 6, 9, 15, 24, 40, 70, 130, 400, 3000):
        original = words(rng, size)
        texts += [
            original[: round(size * ratio)] for ratio in (1, 1, 0.9, 0.86, 0.8, 0.7)
        ]
        texts += [
            apply_random_edits(rng, original, rng.randint(1, size // 35 + 1))
            for _ in range(4)
        ]
    # Add a large cluster near the threshold, a long chain, and unrelated texts sharing a passage.
    cluster_base = words(rng, 150)
    chain_base = words(rng, 400)
    passage = words(rng, 60)
    texts += [
        apply_random_edits(rng, cluster_base, rng.randint(0, 4)) for _ in range(150)
    ]
    texts += [chain_base[start : start + 100] for start in range(0, 300, 6)]
    texts += [passage + words(rng, rng.randint(3, 20)) for _ in range(40)]
    rng.shuffle(texts)
    return {i - 20: " ".join(text) for i, text in enumerate(texts)} | EDGE_CASE_TEXTS


@pytest.mark.parametrize("width, percent, tile", [(4, 85, 256), (5, 80, 12)])
def test_groups_match_all_pairs_comparison(
    spark, corpus, monkeypatch, width, percent, tile
):
    monkeypatch.setattr(jaccard_join, "TILE_DOCUMENTS", tile)
    shingles = {doc_id: build_shingles(text, width) for doc_id, text in corpus.items()}
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(shingles.items(), 2)
        if a and b and 100 * len(a & b) >= percent * (len(a) + len(b) - len(a & b))
    ]
    roots = find_connected_components(shingles, edges)
    assert 100 < sum(doc_id != root for doc_id, root in roots.items()) < len(roots) - 20

    docs = make_documents_df(spark, [*corpus.items(), (9004, "one")])
    actual = collect_by_id(near_duplicate_groups(docs, width, percent / 100))
    assert {
        doc_id: (row.n_shingles, row.component_id) for doc_id, row in actual.items()
    } == {doc_id: (len(shingles[doc_id]), roots[doc_id]) for doc_id in corpus}


def test_hamming_distance_never_exceeds_the_symmetric_difference(corpus):
    texts = [text for text in corpus.values() if text][:120]
    sketches = dense_sketches(*shingle_sets(pa.array(texts), 4))
    shingles = [build_shingles(text, 4) for text in texts]
    for (sketch_a, a), (sketch_b, b) in combinations(zip(sketches, shingles), 2):
        assert np.bitwise_count(sketch_a ^ sketch_b).sum() <= len(a ^ b)


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(17, 20)]
)
def test_shared_block_keys_exceed_slack_at_threshold(threshold):
    similarity = Similarity(1, threshold)
    for size in range(1, 200):
        superset = [f"w{size}-{i}" for i in range(int(size / threshold))]
        texts = pa.array([" ".join(superset[:size]), " ".join(superset)])
        (keys, offsets), slack = similarity.block_keys(*shingle_sets(texts, 1))
        shared_keys = np.intersect1d(keys[: offsets[1]], keys[offsets[1] :])
        parity = similarity.bands(size)[-1] % 2
        assert (shared_keys % 2 == parity).sum() > slack[:, parity].max()


def test_connected_components_span_multiple_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_PER_TASK", 150)
    rng = random.Random(2)
    path = rng.sample(range(60), 60)
    star_edges = [(500, node) for node in range(100, 250)]
    edges = [*pairwise(path), *star_edges, (7, 7), (600, 601), (601, 600)]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with scratch_tables(spark) as store:
        roots = components.connected_components(
            create_local_dataframe(spark, edges, "a long, b long"), store
        )
        assert sorted(roots.collect()) == sorted(
            (n, r) for n, r in expected.items() if n != r
        )
