"""Cluster near-duplicate documents with an exact n-gram Jaccard join on parity sketches.

1. Documents with identical shingle sets are represented by the one with the smallest id.
2. Sketches are split into blocks per size band. By the pigeonhole principle, two similar sets match
   on one of their rarest blocks, so documents are bucketed by those blocks.
3. Buckets with the same minimum document id are merged into a cell keyed by that id. Every similar
   pair shares at least one cell.
4. Tasks compare the members of a cell, filtering by Hamming distance and verifying on shingle sets.
   They skip pairs that are already connected and emit a spanning forest rather than all pairs.

Each cell is partitioned into tiles of bounded size. The first pass compares each document within a
single tile, which connects most of a large group in linear time. The second pass compares members
outside their cell's main component against the whole cell, so no connection is missed.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxspark.llm import arrays
from boxspark.llm.arrays import Batches
from boxspark.llm.components import connected_components
from boxspark.llm.corpus import select_id_and_text, ensure_unique_doc_ids
from boxspark.llm.parity_sketch import (
    Similarity,
    dense_sketches,
    set_digests,
    shingle_sets,
)
from boxspark.operators.distribution import prepare_for_skew_join
from boxspark.storage import Store, materialize, scratch_tables

# One side of a tile holds about this many shingles or this many documents, whichever is less.
SHINGLES_PER_TILE = 500_000
TILE_DOCUMENTS = 256

_SET_KEYS = ["n_shingles", "digest_1", "digest_2"]
_SKETCH_SCHEMA = "doc_id long, n_shingles long, digest_1 long, digest_2 long, keys array<long>, spare array<int>"


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, its group's smallest id.

    Two documents share an edge if the Jaccard similarity of their shingle sets is at least
    ``threshold``, and groups are the connected components. Text is split on ASCII whitespace, and
    A to Z are lowercased. A text shorter than a shingle is one shingle. Null or blank text has no
    shingles and forms a singleton group. Shingles are compared by their 64-bit hashes.
    """
    if shingle_words < 1 or not 0.01 <= threshold <= 1:
        raise ValueError(
            "shingle_words must be at least 1, and threshold between 0.01 and 1"
        )
    similarity = Similarity(
        shingle_words, Fraction(threshold).limit_denominator(10_000)
    )
    texts = select_id_and_text(ensure_unique_doc_ids(docs))
    with scratch_tables(docs.sparkSession) as store:
        sketches = store(
            texts.mapInArrow(
                partial(_compute_sketches, similarity=similarity), _SKETCH_SCHEMA
            )
        )
        doc_sets = store(_with_representatives(sketches))
        cells = store(
            _assign_cells(store(_select_rare_blocks(sketches, doc_sets, store)))
        )
        candidates = store(
            texts.join(cells.select("doc_id").distinct(), "doc_id", "left_semi")
        )

        def find_edges(tiles: DataFrame) -> DataFrame:
            members = candidates.join(tiles, "doc_id").repartition("cell", "tile")
            return members.sortWithinPartitions("cell", "tile", "doc_id").mapInArrow(
                partial(_link_tiles, similarity=similarity), "node long, root long"
            )

        roots = connected_components(find_edges(_build_initial_tiles(cells)), store)
        remaining_edges = find_edges(_build_remaining_tiles(cells, roots, store))
        roots = connected_components(roots.union(remaining_edges), store)
        grouped = doc_sets.join(roots, F.col("representative") == F.col("node"), "left")
        component_id = F.coalesce("root", "representative").alias("component_id")
        return materialize(grouped.select("doc_id", "n_shingles", component_id))


def _compute_sketches(batches: Batches, similarity: Similarity) -> Batches:
    for batch in arrays.limit_batch_bytes(batches):
        shingles, offsets = shingle_sets(batch["text"], similarity.width)
        keys, spare = similarity.block_keys(shingles, offsets)
        columns = {
            "doc_id": batch["doc_id"],
            **dict(zip(_SET_KEYS, [np.diff(offsets), *set_digests(shingles, offsets)])),
            "keys": arrays.list_array(*keys),
            "spare": arrays.list_array(spare.ravel(), np.arange(0, spare.size + 1, 2)),
        }
        yield pa.record_batch(columns)


def _with_group_aggregates(
    rows: DataFrame, keys: list[str], *aggregates: Column
) -> DataFrame:
    """Join per-group aggregates onto ``rows``. Unlike a window, the join can split skewed keys."""
    return rows.join(
        prepare_for_skew_join(rows.groupBy(*keys).agg(*aggregates), keys), keys
    )


def _with_representatives(sketches: DataFrame) -> DataFrame:
    doc_sets = _with_group_aggregates(
        sketches.drop("keys"), _SET_KEYS, F.min("doc_id").alias("first")
    )
    representative = "if(n_shingles = 0, doc_id, first) AS representative"
    return doc_sets.selectExpr("doc_id", "n_shingles", "spare", representative)


def _select_rare_blocks(
    sketches: DataFrame, doc_sets: DataFrame, store: Store
) -> DataFrame:
    """Select each representative's shared blocks, dropping the ``spare`` most frequent ones."""
    blocks = sketches.select("doc_id", F.explode("keys").alias("key"))
    shared_keys = store(blocks.groupBy("key").count().filter("count > 1"))
    keys_by_frequency = F.sort_array(F.collect_list(F.struct("count", "key")))["key"]
    prefix_length = F.greatest(F.size("keys") - F.col("spare")[F.col("odd")], F.lit(0))
    size_weight = F.least(F.col("n_shingles") / SHINGLES_PER_TILE, F.lit(1))
    weight = F.greatest(size_weight, F.lit(1 / TILE_DOCUMENTS))
    return (
        blocks.join(shared_keys, "key")
        .groupBy("doc_id", F.col("key").bitwiseAND(1).cast("int").alias("odd"))
        .agg(keys_by_frequency.alias("keys"))
        .join(doc_sets.filter("doc_id = representative"), "doc_id")
        .select(
            F.explode(F.slice("keys", 1, prefix_length)).alias("key"),
            "doc_id",
            # Cast to decimal so that sums do not depend on task completion order.
            weight.cast("decimal(12, 6)").alias("weight"),
        )
    )


def _assign_cells(blocks: DataFrame) -> DataFrame:
    """Return ``cell``, ``doc_id`` and ``weight``, the document's fraction of one side of a tile."""
    buckets = _with_group_aggregates(
        blocks, ["key"], F.min("doc_id").alias("cell"), F.count("*").alias("n")
    )
    return buckets.filter("n > 1").select("cell", "doc_id", "weight").distinct()


def _document_slice(slice_count_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(slice_count_col))


def _all_slices(slice_count_col: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(slice_count_col) - 1)


def _build_initial_tiles(cells: DataFrame) -> DataFrame:
    """Assign each document to one tile of its first cell, along with the cell's key document."""
    by_doc = cells.filter("cell != doc_id").groupBy("doc_id", "weight")
    n_slices = F.ceil(F.sum("weight")).cast("long").alias("slices")
    members = _with_group_aggregates(
        by_doc.agg(F.min("cell").alias("cell")), ["cell"], n_slices
    )
    member_id = F.explode(F.array("doc_id", "cell")).alias("member")
    return (
        members.select("cell", _document_slice("slices").alias("tile"), member_id)
        .distinct()
        .selectExpr(
            "cell", "tile", "member AS doc_id", "member AS component", "true AS outside"
        )
    )


def _build_remaining_tiles(
    cells: DataFrame, roots: DataFrame, store: Store
) -> DataFrame:
    """Build a tile grid per cell, pairing members outside its main component with all members."""
    members = store(
        cells.join(roots, F.col("doc_id") == F.col("node"), "left").select(
            *cells.columns, F.coalesce("root", "doc_id").alias("component")
        )
    )
    grids = (
        members.groupBy("cell", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("cell")
        .agg(
            F.max(F.struct("weight", "component"))["component"].alias("main"),
            F.ceil(F.sum("weight") - F.max("weight")).cast("long").alias("rows"),
            F.ceil(F.sum("weight")).cast("long").alias("columns"),
        )
        .filter("rows > 0")
    )
    doc_row = _document_slice("rows")
    doc_column = _document_slice("columns")
    column_tiles = F.transform(
        _all_slices("rows"), lambda row: row * F.col("columns") + doc_column
    )
    row_tiles = F.transform(
        _all_slices("columns"), lambda column: doc_row * F.col("columns") + column
    )
    tiles = F.when(F.col("outside"), F.array_union(column_tiles, row_tiles)).otherwise(
        column_tiles
    )
    return (
        members.join(prepare_for_skew_join(grids, ["cell"]), "cell")
        .withColumn("outside", F.col("component") != F.col("main"))
        .select(
            "cell", F.explode(tiles).alias("tile"), "doc_id", "component", "outside"
        )
    )


def _link_tiles(batches: Batches, similarity: Similarity) -> Batches:
    tiles = arrays.iter_row_groups(batches, "cell", "tile")
    edges = (
        edge
        for members in tiles
        for edge in _find_spanning_edges(list(members), similarity)
    )
    return arrays.to_long_batches(edges, ["node", "root"])


def _find_spanning_edges(
    members: list[dict], similarity: Similarity
) -> Iterator[tuple[int, int]]:
    """Yield enough verified edges to connect each ``outside`` member to all similar members."""
    shingles, offsets = shingle_sets(
        pa.array([row["text"] for row in members]), similarity.width
    )
    sets = np.split(shingles, offsets[1:-1])
    sizes = np.diff(offsets)
    sketches = dense_sketches(shingles, offsets)
    components = np.array([row["component"] for row in members])
    unvisited = np.ones(len(members), bool)
    for i in (idx for idx, row in enumerate(members) if row["outside"]):
        unvisited[i] = False
        candidates = np.flatnonzero(unvisited & (components != components[i]))
        distances = np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(
            axis=1, dtype=np.int64
        )
        for j in candidates[similarity.allows(distances, sizes[candidates] + sizes[i])]:
            if components[j] == components[i]:
                continue
            sym_diff_size = len(np.setxor1d(sets[i], sets[j], assume_unique=True))
            if similarity.allows(sym_diff_size, sizes[j] + sizes[i]):
                components[components == components[j]] = components[i]
                yield members[j]["doc_id"], members[i]["doc_id"]
