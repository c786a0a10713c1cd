"""SentencePiece encoding and decoding: unigram Viterbi over a double-array trie of the pieces.

Texts are encoded within their partitions, without a shuffle. The trie is built once and serialised
with the tasks; its size depends only on the vocabulary.
"""

from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxspark.llm import arrays
from boxspark.llm.arrays import Batches, Ragged
from boxspark.llm.corpus import select_id_and_text
from boxspark.llm.double_array import NONE, build_trie
from boxspark.llm.piece_model import Vocabulary

# An out-of-vocabulary character scores this much below the lowest-scoring piece.
UNKNOWN_PENALTY = 10.0
# Larger batches contain more duplicate words, which are segmented only once.
BATCH_BYTES = 4 << 20
LATTICE_BYTES = 1 << 16

# Byte length of a UTF-8 character, indexed by its leading byte; 0 for continuation bytes.
_UTF8_WIDTHS = np.repeat([1, 0, 2, 3, 4], [0x80, 0x40, 0x20, 0x10, 0x10])


class UnigramTokenizer:
    """Segment text into the pieces with the highest total log score.

    Out-of-vocabulary characters fall back to their UTF-8 bytes. So does a literal whitespace marker
    in the input, which keeps it from being decoded as a space. Every text round-trips exactly.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.trie = build_trie(vocabulary.matchable)
        self.scores = np.array(vocabulary.scores)
        self.byte_ids = np.array(vocabulary.byte_ids)
        self.dummy_prefix = vocabulary.dummy_prefix
        self.surfaces = arrays.text_bytes(pa.array(vocabulary.surfaces))
        min_score = min(
            (self.scores[piece] for piece in vocabulary.matchable.values()), default=0.0
        )
        self.unknown_score = min_score - UNKNOWN_PENALTY
        self.splits_at_spaces = not any(
            b" " in text.lstrip(b" ") for text in vocabulary.matchable
        )

    def segment(self, data: np.ndarray, offsets: np.ndarray) -> Ragged:
        """Run Viterbi on a batch of non-empty texts, breaking ties by the longest last piece."""
        lengths = np.diff(offsets)
        text_indices = np.repeat(np.arange(len(lengths)), lengths)
        starts, ends, pieces = self._lattice(data, offsets[text_indices + 1])

        # Process edges by end position within their text, shorter edges first.
        end_positions = ends - offsets[text_indices[starts]]
        order = end_positions.astype(np.min_scalar_type(lengths.max())).argsort(
            kind="stable"
        )
        starts = starts[order]
        ends = ends[order]
        pieces = pieces[order]
        scores = np.where(pieces == NONE, self.unknown_score, self.scores[pieces])
        # A text's start offset is also the previous text's end, so start all paths at node 0.
        sources = np.where(starts == offsets[text_indices[starts]], 0, starts)
        best_scores = np.append(0, np.full(len(data), -np.inf))
        for step in starmap(
            slice, pairwise(np.bincount(end_positions).cumsum().tolist())
        ):
            np.maximum.at(
                best_scores, ends[step], best_scores[sources[step]] + scores[step]
            )
        best_edges = np.flatnonzero(best_scores[sources] + scores == best_scores[ends])
        backpointers = np.zeros(len(best_scores), np.int64)
        np.maximum.at(backpointers, ends[best_edges], best_edges)

        ids = np.full(len(data), NONE, np.int32)
        path_edges = []
        nodes = offsets[1:]
        while len(nodes := nodes[nodes > 0]):
            path_edges.append(backpointers[nodes])
            nodes = sources[path_edges[-1]]
        path_edges = np.concatenate(path_edges)
        ids[starts[path_edges]] = pieces[path_edges]
        unknown = path_edges[pieces[path_edges] == NONE]
        fallback_positions = arrays.concat_ranges(
            starts[unknown], ends[unknown] - starts[unknown]
        )
        ids[fallback_positions] = self.byte_ids[data[fallback_positions]]
        return ids[ids != NONE], arrays.lengths_to_offsets(ids != NONE)[offsets]

    def encode(self, texts: pa.Array) -> Ragged:
        if self.dummy_prefix:
            prefixed = pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
            texts = pc.if_else(pc.equal(texts, ""), "", prefixed)
        data, offsets = arrays.text_bytes(texts)
        split_mask = np.zeros(len(data), bool)
        if self.splits_at_spaces:
            split_mask[1:] = (data[1:] == 0x20) & (data[:-1] != 0x20)
        return arrays.encode_in_parts((data, offsets), split_mask, self._segment_all)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode ids to text, skipping control pieces and replacing invalid UTF-8 with U+FFFD."""
        surfaces, starts = self.surfaces
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self.scores):
            raise ValueError("an id is outside the vocabulary")
        lengths = np.diff(starts)[ids]
        data = surfaces[arrays.concat_ranges(starts[ids], lengths)]
        texts = arrays.byte_strings(
            data, arrays.lengths_to_offsets(lengths)[offsets]
        ).to_pylist()
        prefix = b" " if self.dummy_prefix else b""
        decoded = [text.removeprefix(prefix).decode(errors="replace") for text in texts]
        return pa.array(decoded, pa.string())

    def _lattice(self, data: np.ndarray, limits: np.ndarray) -> list[np.ndarray]:
        """Return each edge's start, end and piece id, using ``NONE`` for unknown characters."""
        char_starts = np.flatnonzero(_UTF8_WIDTHS[data])
        edges = list(self.trie.prefixes(data, char_starts, limits[char_starts]))
        widths = _UTF8_WIDTHS[data]
        for starts, ends, _ in edges[:4]:
            widths[starts[ends - starts == widths[starts]]] = 0
        unknown = np.flatnonzero(widths)
        edges.insert(
            0, (unknown, unknown + widths[unknown], np.full(len(unknown), NONE))
        )
        return [np.concatenate(column) for column in zip(*edges)]

    def _segment_all(self, words: pa.Array) -> Ragged:
        ids = [np.empty(0, np.int32)]
        lengths = [np.empty(0, np.int64)]
        for chunk in arrays.limit_batch_bytes(
            [pa.record_batch({"text": words})], limit=LATTICE_BYTES
        ):
            chunk_ids, offsets = self.segment(*arrays.text_bytes(chunk["text"]))
            ids.append(chunk_ids)
            lengths.append(np.diff(offsets))
        return np.concatenate(ids), arrays.lengths_to_offsets(np.concatenate(lengths))


def encode_pieces(docs: DataFrame, tokenizer: UnigramTokenizer) -> DataFrame:
    """Encode each row, returning ``doc_id``, piece ``ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` is true if decoding the ids reproduces the text. Null or empty text produces no
    ids.
    """

    def encode(batches: Batches) -> Batches:
        for batch in arrays.limit_batch_bytes(batches, limit=BATCH_BYTES):
            id_lists = arrays.list_array(*tokenizer.encode(batch["text"]))
            encoded = batch.append_column("ids", id_lists)
            for chunk in arrays.limit_batch_bytes([encoded]):
                ids, offsets = _to_ragged(chunk["ids"])
                columns = {
                    "doc_id": chunk["doc_id"],
                    "ids": chunk["ids"],
                    "n_tokens": np.diff(offsets),
                    "round_trip": pc.equal(
                        tokenizer.decode(ids, offsets), chunk["text"]
                    ),
                }
                yield pa.record_batch(columns)

    schema = "doc_id long, ids array<int>, n_tokens long, round_trip boolean"
    return select_id_and_text(docs).mapInArrow(encode, schema)


def decode_pieces(encoded: DataFrame, tokenizer: UnigramTokenizer) -> DataFrame:
    """Decode rows of ``doc_id`` and ``ids`` into ``doc_id`` and ``text``.

    Null ids are skipped and null arrays decode to empty text. Out-of-vocabulary ids fail the job.
    """

    def decode(batches: Batches) -> Batches:
        for batch in batches:
            sizes = pc.list_value_length(batch["ids"]).to_numpy()
            for chunk in arrays.split_batch_by_size(batch, sizes):
                texts = tokenizer.decode(*_to_ragged(chunk["ids"]))
                yield pa.record_batch({"doc_id": chunk["doc_id"], "text": texts})

    ids = F.coalesce(F.array_compact(F.col("ids").cast("array<int>")), F.array())
    ids_df = encoded.select(F.col("doc_id").cast("long"), ids.alias("ids"))
    return ids_df.mapInArrow(decode, "doc_id long, text string")


def _to_ragged(lists: pa.ListArray) -> Ragged:
    return lists.flatten().to_numpy(), arrays.lengths_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )
