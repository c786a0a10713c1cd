"""Remove long duplicate substrings using suffix automata built from reference shards.

``reference_shards`` decides which passages make up each shard and which must be matched against
it. Each shard's reference passages are built into a word-level suffix automaton. Streaming a query
passage through it yields matching statistics, and maximal spans meeting the threshold are removed.

The automata with the highest query volume relative to their size are broadcast, up to a total of
``BROADCAST_BYTES``, and queried without a shuffle. For the long tail of rarely queried shards,
shuffling queries to the task that builds the automaton is cheaper, and the only option at scale.
"""

import pickle
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxspark.llm import arrays
from boxspark.llm.arrays import Batches
from boxspark.llm.corpus import select_id_and_text, ensure_unique_doc_ids
from boxspark.llm.reference_shards import (
    HOT_ANCHOR_THRESHOLD,
    SHARD_KEYS,
    route_windows,
)
from boxspark.llm.suffix_automaton import SuffixAutomaton, build_automaton
from boxspark.sources.literals import create_local_dataframe
from boxspark.storage import materialize, scratch_tables

# Maximum total reference text for broadcast automata, which are about ten times the text's size.
BROADCAST_BYTES = 1 << 20

_SPAN_COLUMNS = ["doc_id", "first", "end"]
_SPAN_SCHEMA = "doc_id long, first long, end long"
_PASSAGE_SCHEMA = (
    "doc_id long, first int, home long, lanes int, in_reference boolean, text binary"
)


def remove_repeated_spans(docs: DataFrame, min_words: int = 35) -> DataFrame:
    """Return ``doc_id``, remaining ``text``, ``n_words``, ``n_removed`` and ``spans`` per document.

    A word is removed if it is part of a sequence of ``min_words`` words that also occurs elsewhere
    in the input, even in the same document. Every occurrence is removed, including the first. Words
    are split on ASCII whitespace and compared exactly. A span (``first``, ``end``) uses zero-based
    word offsets and is removed along with its trailing whitespace. Null text becomes empty text.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    texts = select_id_and_text(ensure_unique_doc_ids(docs))
    with scratch_tables(docs.sparkSession) as store:
        route = F.struct("first", "last", *SHARD_KEYS, "in_reference")
        routes = route_windows(texts, min_words, store).groupBy("doc_id")
        routed = texts.join(
            store(routes.agg(F.collect_list(route).alias("routes"))), "doc_id"
        )
        passages = store(
            routed.mapInArrow(
                partial(_extract_passages, width=min_words), _PASSAGE_SCHEMA
            )
        )

        hot_shards = F.broadcast(_select_broadcast_shards(passages))
        spans = _match_broadcast(
            passages.join(hot_shards, SHARD_KEYS, "left_semi"), min_words
        ).union(
            _match_salted(passages.join(hot_shards, SHARD_KEYS, "left_anti"), min_words)
        )
        doc_spans = spans.groupBy("doc_id").agg(
            F.collect_set(F.struct("first", "end")).alias("spans")
        )
        doc_spans = materialize(doc_spans)
    schema = (
        "doc_id long, text string, n_words long, n_removed long, "
        "spans array<struct<first long, end long>>"
    )
    return texts.join(doc_spans, "doc_id", "left").mapInArrow(_remove_spans, schema)


def _extract_passages(batches: Batches, width: int) -> Batches:
    """Emit one row per route, with the text covered by its windows."""
    for batch in arrays.limit_batch_bytes(batches):
        words, routes = arrays.Words(batch["text"]), batch["routes"].flatten()
        doc_indices = pc.list_parent_indices(batch["routes"]).to_numpy()
        first, last = (
            words.offsets[doc_indices] + routes.field(bound)
            for bound in ("first", "last")
        )
        columns = {
            "doc_id": batch["doc_id"].take(doc_indices),
            **{
                name: routes.field(name)
                for name in ("first", *SHARD_KEYS, "in_reference")
            },
            "text": pa.array(map(words.passage, first, last + width), pa.binary()),
        }
        yield pa.record_batch(columns)


def _select_broadcast_shards(passages: DataFrame) -> DataFrame:
    """Select hot shards to broadcast, up to ``BROADCAST_BYTES`` of reference text in total."""
    size = F.octet_length("text")
    shards = passages.groupBy(*SHARD_KEYS).agg(
        F.sum(size).alias("read"),
        F.sum(F.when(F.col("in_reference"), size)).alias("held"),
    )
    candidates = shards.filter(
        f"2 * read > {HOT_ANCHOR_THRESHOLD} * held AND held <= {BROADCAST_BYTES}"
    )
    ranked = candidates.orderBy(
        F.desc(F.col("read") / F.col("held")), *SHARD_KEYS
    ).limit(10_000)
    selected, remaining_bytes = [], BROADCAST_BYTES
    for home, lanes, _, reference_bytes in ranked.collect():
        if reference_bytes <= remaining_bytes:
            selected.append((home, lanes))
            remaining_bytes -= reference_bytes
    return create_local_dataframe(
        passages.sparkSession, selected, "home long, lanes int"
    )


def _match_broadcast(passages: DataFrame, min_words: int) -> DataFrame:
    def build_automata(batches: Batches) -> Batches:
        for rows in map(list, arrays.iter_row_groups(batches, *SHARD_KEYS)):
            serialized = pickle.dumps(tuple(_build_reference_automaton(rows)))
            yield pa.record_batch(
                {
                    "shard": [[rows[0][key] for key in SHARD_KEYS]],
                    "packed": [serialized],
                }
            )

    reference = (
        passages.filter("in_reference")
        .repartition(*SHARD_KEYS)
        .sortWithinPartitions(*SHARD_KEYS)
    )
    automaton_rows = reference.mapInArrow(
        build_automata, "shard array<long>, packed binary"
    ).collect()
    sc = passages.sparkSession.sparkContext
    automata = sc.broadcast(
        {tuple(shard): bytes(serialized) for shard, serialized in automaton_rows}
    )

    def match_partition(batches: Batches) -> Iterator[tuple]:
        for rows in arrays.iter_row_groups(batches, *SHARD_KEYS):
            first_row = next(rows)
            serialized = automata.value[tuple(first_row[key] for key in SHARD_KEYS)]
            automaton = SuffixAutomaton(*pickle.loads(serialized))
            yield from _find_repeated_spans(
                automaton, chain([first_row], rows), min_words
            )

    sorted_df = passages.sortWithinPartitions(*SHARD_KEYS)
    return sorted_df.mapInArrow(
        lambda batches: arrays.to_long_batches(match_partition(batches), _SPAN_COLUMNS),
        _SPAN_SCHEMA,
    )


def _match_salted(passages: DataFrame, min_words: int) -> DataFrame:
    def match_partition(batches: Batches) -> Iterator[tuple]:
        for rows in arrays.iter_row_groups(batches, *SHARD_KEYS, "lane"):
            # Reference rows sort first and are bounded in size; the remaining rows are streamed.
            buffered = []
            for row in rows:
                buffered.append(row)
                if not row["in_reference"]:
                    break
            automaton = _build_reference_automaton(
                row for row in buffered if row["in_reference"]
            )
            yield from _find_repeated_spans(automaton, chain(buffered, rows), min_words)

    salt_expr = (
        "if(in_reference, sequence(0, lanes - 1), array(pmod(hash(doc_id), lanes)))"
    )
    return (
        passages.withColumn("lane", F.explode(F.expr(salt_expr)))
        .repartition(*SHARD_KEYS, "lane")
        .sortWithinPartitions(*SHARD_KEYS, "lane", F.desc("in_reference"))
        .mapInArrow(
            lambda batches: arrays.to_long_batches(
                match_partition(batches), _SPAN_COLUMNS
            ),
            _SPAN_SCHEMA,
        )
    )


def _build_reference_automaton(reference_rows: Iterable[dict]) -> SuffixAutomaton:
    text_counts = Counter(row["text"] for row in reference_rows)
    return build_automaton((text.split(), count) for text, count in text_counts.items())


def _find_repeated_spans(
    automaton: SuffixAutomaton, query_rows: Iterable[dict], min_words: int
) -> Iterator[tuple]:
    @lru_cache(maxsize=16)
    def find_spans(text: bytes) -> list[tuple[int, int]]:
        return automaton.maximal_spans(text.split(), min_words)

    for row in query_rows:
        for first, end in find_spans(row["text"]):
            yield row["doc_id"], row["first"] + first, row["first"] + end


def _remove_spans(batches: Batches) -> Batches:
    span_type = pa.list_(pa.struct({"first": pa.int64(), "end": pa.int64()}))
    for batch in arrays.limit_batch_bytes(batches):
        words = arrays.Words(batch["text"])
        spans = [
            _merge_spans(raw_spans or []) for raw_spans in batch["spans"].to_pylist()
        ]
        keep_mask = np.ones(len(words.data), bool)
        for first_word, text_end, doc_spans in zip(
            words.offsets, words.text_offsets[1:], spans
        ):
            # Drop the trailing space that Words appends to every text.
            keep_mask[text_end - 1] = False
            for first, end in doc_spans:
                next_start = words.starts[first_word + end : first_word + end + 1]
                keep_mask[
                    words.starts[first_word + first] : min([text_end, *next_start])
                ] = False
        sizes = np.add.reduceat(keep_mask, words.text_offsets[:-1], dtype=np.int64)
        cleaned_texts = arrays.byte_strings(
            words.data[keep_mask], arrays.lengths_to_offsets(sizes)
        )
        columns = {
            "doc_id": batch["doc_id"],
            "text": cleaned_texts.cast(pa.string()),
            "n_words": words.counts,
            "n_removed": [
                sum(end - first for first, end in doc_spans) for doc_spans in spans
            ],
            "spans": pa.array(spans, span_type),
        }
        yield pa.record_batch(columns)


def _merge_spans(spans: list[dict]) -> list[tuple[int, int]]:
    merged = []
    for first, end in sorted((span["first"], span["end"]) for span in spans):
        if merged and first <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((first, end))
    return merged
