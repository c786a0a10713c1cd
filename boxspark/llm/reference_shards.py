"""Partition a corpus into reference shards so each window is matched against at most one shard.

Comparing every document with every shard would be quadratic. Instead, all occurrences of a window
are routed to the same shard, based only on the window's words:

* A window's anchor (minimizer) is the minimum hash of its n-grams, where n is about half the window
  width. Adjacent windows usually share an anchor, so there are ten times fewer anchors than words.
  A window whose anchor occurs only once cannot be a duplicate and needs no shard.
* All windows with the same anchor are routed to the shard of one document section containing that
  anchor, and are added to that shard's reference. A section has few anchors, which bounds the
  shard size.
* A hot anchor, with more than ``HOT_ANCHOR_THRESHOLD`` occurrences, would produce an unbounded
  shard. Its windows are grouped by their full hash instead, and only the first and last occurrence
  of each are added to the reference. These shards are split into lanes (sub-partitions) according
  to the number of occurrences, and the reference is replicated to each lane.

Hashes are used only for routing. The automata check for exact matches.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxspark.llm import arrays
from boxspark.llm.arrays import Batches
from boxspark.storage import Store

HOT_ANCHOR_THRESHOLD = 32
# Target number of occurrences of a single window per lane.
LANE_READERS = 256
# Long documents are split into sections of this many words, each with its own shard id.
SECTION_WORDS = 8192

SHARD_KEYS = ["home", "lanes"]


def route_windows(texts: DataFrame, width: int, store: Store) -> DataFrame:
    """Assign a shard to every window of ``width`` words that may be a duplicate.

    Each output row covers the windows of ``doc_id`` starting at word positions ``first`` through
    ``last``. ``home`` and ``lanes`` identify their shard, and ``in_reference`` indicates whether
    they are part of its reference.
    """
    schema = "anchor long, doc_id long, first int, last int, occurrences int"
    runs = store(texts.mapInArrow(partial(_anchor_runs, width=width), schema))
    anchors = runs.groupBy("anchor").agg(
        F.sum("occurrences").alias("total"), _shard_id_aggregate()
    )
    shard_id_expr = f"if(total > {HOT_ANCHOR_THRESHOLD}, NULL, home) AS home"
    anchor_shards = anchors.filter("total > 1").selectExpr("anchor", shard_id_expr)
    candidates = store(
        _merge_adjacent_runs(runs.join(store(anchor_shards), "anchor"), ["home"])
    )
    cold_runs = candidates.filter("home IS NOT NULL").selectExpr(
        "*", "1 AS lanes", "true AS in_reference"
    )
    return cold_runs.unionByName(
        _route_hot_anchors(texts, candidates.filter("home IS NULL"), width, store)
    )


def _route_hot_anchors(
    texts: DataFrame, runs: DataFrame, width: int, store: Store
) -> DataFrame:
    runs_agg = F.collect_list(F.struct("first", "last")).alias("runs")
    runs_by_doc = runs.groupBy("doc_id").agg(runs_agg)
    hash_windows = partial(_window_hashes, width=width)
    schema = "hash long, doc_id long, first int"
    windows = store(texts.join(runs_by_doc, "doc_id").mapInArrow(hash_windows, schema))

    # Pack (doc_id, first) into one number to keep the aggregation on Spark's fast path.
    position = F.col("doc_id").cast("decimal(19, 0)") * (1 << 31) + F.col("first")
    # Round up to a power of two so windows from the same passage usually get the same lane count.
    n_lanes = F.pow(2, F.ceil(F.log2(F.ceil(F.col("total") / LANE_READERS)))).cast(
        "int"
    )
    duplicate_hashes = (
        windows.groupBy("hash")
        .agg(
            F.count("*").alias("total"),
            _shard_id_aggregate(),
            F.min(position).alias("earliest"),
            F.max(position).alias("latest"),
        )
        .filter("total > 1")
        .withColumn("lanes", n_lanes)
    )
    routed = windows.join(store(duplicate_hashes), "hash").withColumns(
        {
            "last": F.col("first"),
            "in_reference": position.isin(F.col("earliest"), F.col("latest")),
        }
    )
    return _merge_adjacent_runs(routed, [*SHARD_KEYS, "in_reference"])


def _shard_id_aggregate() -> Column:
    """Return the aggregate for a group's shard id. Groups from one passage usually share an id."""
    return F.min(F.xxhash64("doc_id", F.floor(F.col("first") / SECTION_WORDS))).alias(
        "home"
    )


def _merge_adjacent_runs(runs: DataFrame, keys: list[str]) -> DataFrame:
    """Merge contiguous runs within a document that have the same values for ``keys``."""
    window_spec = Window.partitionBy("doc_id").orderBy("first")

    def can_merge(offset_fn, neighbour_col: str, current_col: str, step: int):
        condition = (
            offset_fn(neighbour_col)
            .over(window_spec)
            .eqNullSafe(F.col(current_col) + step)
        )
        for key in keys:
            condition &= offset_fn(key).over(window_spec).eqNullSafe(F.col(key))
        return condition

    is_start = ~can_merge(F.lag, "last", "first", -1)
    is_end = ~can_merge(F.lead, "first", "last", 1)
    last = F.when(F.col("closes"), F.col("last")).otherwise(
        F.lead("last").over(window_spec)
    )
    return (
        runs.withColumns({"opens": is_start, "closes": is_end})
        .filter("opens OR closes")
        .select("doc_id", "first", last.alias("last"), *keys, "opens")
        .filter("opens")
        .drop("opens")
    )


def _anchor_runs(batches: Batches, width: int) -> Batches:
    """Yield runs of consecutive windows sharing an anchor, with its approximate ``occurrences``.

    A run that may contain an internal repeat counts as at least two occurrences.
    """
    ngram_size = max(1, width * 4 // 9)
    ngrams_per_window = width - ngram_size + 1
    for batch in arrays.limit_batch_bytes(batches):
        words = arrays.Words(batch["text"])
        starts, offsets = words.windows(width)
        if not len(starts):
            continue
        ngram_hashes = arrays.sliding_reduce(words.hashes(), ngram_size)
        anchors = arrays.sliding_reduce(ngram_hashes, ngrams_per_window, np.minimum)[
            starts
        ]
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = anchors[1:] != anchors[:-1]
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        first = starts[bounds[:-1]]
        last = starts[bounds[1:] - 1]
        doc_indices = offsets.searchsorted(bounds[:-1], "right") - 1

        is_repeated = np.zeros(len(ngram_hashes), bool)
        for distance in range(1, ngrams_per_window + 1):
            is_repeated[:-distance] |= (
                ngram_hashes[distance:] == ngram_hashes[:-distance]
            )
        repeat_prefix_sums = arrays.lengths_to_offsets(is_repeated)
        may_repeat = (
            repeat_prefix_sums[last + ngrams_per_window] > repeat_prefix_sums[first]
        )
        columns = {
            "anchor": anchors[bounds[:-1]].view(np.int64),
            "doc_id": batch["doc_id"].take(doc_indices),
            "first": (first - words.offsets[doc_indices]).astype(np.int32),
            "last": (last - words.offsets[doc_indices]).astype(np.int32),
            "occurrences": 1
            + np.maximum(may_repeat, (last - first) // ngrams_per_window).astype(
                np.int32
            ),
        }
        yield pa.record_batch(columns)


def _window_hashes(batches: Batches, width: int) -> Batches:
    for batch in arrays.limit_batch_bytes(batches):
        words = arrays.Words(batch["text"])
        runs = batch["runs"].flatten()
        first = runs.field("first").to_numpy()
        last = runs.field("last").to_numpy()
        doc_indices = np.repeat(
            pc.list_parent_indices(batch["runs"]).to_numpy(), last - first + 1
        )
        positions = arrays.concat_ranges(first, last - first + 1)
        hashes = arrays.sliding_reduce(words.hashes(), width)[
            words.offsets[doc_indices] + positions
        ]
        columns = {
            "hash": hashes.view(np.int64),
            "doc_id": batch["doc_id"].take(doc_indices),
            "first": positions.astype(np.int32),
        }
        yield pa.record_batch(columns)
