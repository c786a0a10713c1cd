"""Store a tokenised corpus as entropy-coded blocks, in ascending ``doc_id`` order.

    blocks/part-*    one row per block: ``start`` and ``stop`` (its token offsets within the
                     corpus), ``doc_ids``, their ``lengths``, and the rANS ``frame``
    table.json       the frequency table shared by all blocks; written last as the commit marker

Frames are stored in uncompressed Parquet files. Spark's commit protocol ensures that retried tasks
leave no orphaned files, and readers can skip blocks outside a requested token range.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxspark.llm import arrays
from boxspark.llm.arrays import Batches
from boxspark.llm.byte_bpe import TextEncoder
from boxspark.llm.corpus import select_id_and_text, ensure_unique_doc_ids
from boxspark.llm.rans import Coder, checksum, scale_counts
from boxspark.storage import materialize, publish_marker, read_marker, scratch_tables

# Target text size per block. Documents are never split across blocks.
BLOCK_TEXT_BYTES = 8 << 20

_DOCUMENT_FIELDS = "doc_ids array<long>, lengths array<long>"
_STAGED_SCHEMA = (
    f"offset long, size long, {_DOCUMENT_FIELDS}, seen map<int, long>, packed binary"
)
_BLOCK_SCHEMA = f"start long, stop long, {_DOCUMENT_FIELDS}, frame binary"


def write_tokens(
    docs: DataFrame,
    store_path: str,
    tokenizer_path: str,
    end_id: int,
    block_text_bytes: int = BLOCK_TEXT_BYTES,
) -> None:
    """Tokenise ``docs`` with a ``tokenizers`` file and write a new store at ``store_path``.

    ``end_id`` is appended to every document, so null or empty text yields only that token. Texts
    are range-partitioned by ``doc_id`` in one shuffle and tokenised once. The frequency table is
    computed from all tokens.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_path).read_text("utf-8")
    partitioned = select_id_and_text(ensure_unique_doc_ids(docs)).repartitionByRange(
        "doc_id"
    )
    shared = spark.sparkContext.broadcast({"definition": definition})
    stage = partial(_stage_blocks, shared=shared, end_id=end_id, limit=block_text_bytes)
    with scratch_tables(spark):
        staged = partitioned.sortWithinPartitions("doc_id").mapInArrow(
            stage, _STAGED_SCHEMA
        )
        staged = materialize(staged.withColumn("part", F.spark_partition_id()))

    # Both collects are small: one row per vocabulary id and one row per output file.
    token_counts = dict(
        staged.select(F.explode("seen")).groupBy("key").sum("value").collect()
    )
    part_sizes = dict(sorted(staged.groupBy("part").sum("size").collect()))
    counts = np.zeros(max([end_id, *token_counts]) + 1, np.int64)
    counts[list(token_counts)] = list(token_counts.values())
    frequencies = scale_counts(counts)
    starts = dict(
        zip(part_sizes, arrays.lengths_to_offsets(list(part_sizes.values())).tolist())
    )

    encode = partial(_encode_blocks, frequencies=frequencies, starts=starts)
    blocks = staged.drop("seen").mapInArrow(encode, _BLOCK_SCHEMA)
    # Rows are large, so the writer must check the row group size after every row.
    write_options = {
        "parquet.block.size": 32 << 20,
        "parquet.page.size.row.check.min": 1,
    }
    blocks.write.options(**write_options).parquet(
        f"{store_path}/blocks", compression="none"
    )
    metadata = {
        "end_id": end_id,
        "n_tokens": sum(part_sizes.values()),
        "frequencies": frequencies.tolist(),
    }
    publish_marker(spark, f"{store_path}/table.json", metadata)


def read_tokens(
    spark: SparkSession, store_path: str, with_ids: bool = True
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and ``ids`` per stored document.

    Blocks are decoded in parallel, and a corrupt block fails the job. If ``with_ids`` is false,
    every block is still decoded and verified, but the ``ids`` column is omitted.
    """
    frequencies = read_marker(spark, f"{store_path}/table.json")["frequencies"]

    def decode(batches: Batches) -> Batches:
        coder = Coder(frequencies)
        for block in _iter_rows(batches):
            ids, offsets = coder.decode(block["frame"]), arrays.lengths_to_offsets(
                block["lengths"]
            )
            columns = {
                "doc_id": block["doc_ids"],
                "start": block["start"] + offsets[:-1],
                "n_tokens": block["lengths"],
                "ids_crc32": [
                    checksum(ids[first:end]) for first, end in pairwise(offsets)
                ],
            }
            if with_ids:
                columns["ids"] = arrays.list_array(ids, offsets)
            yield pa.record_batch(columns)

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(f"{store_path}/blocks")
    return blocks.mapInArrow(
        decode, f"{schema}, ids array<int>" if with_ids else schema
    )


def read_token_range(
    spark: SparkSession, store_path: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens at offsets ``[start, stop)`` as one row of ``start`` and ``ids`` per block.

    Decoding begins at the last checkpoint before ``start``.
    """
    frequencies = read_marker(spark, f"{store_path}/table.json")["frequencies"]

    def decode(batches: Batches) -> Batches:
        coder = Coder(frequencies)
        for block in _iter_rows(batches):
            first = max(start, block["start"])
            ids = coder.decode(
                block["frame"], first - block["start"], stop - block["start"]
            )
            yield pa.record_batch({"start": [first], "ids": [ids]})

    blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(f"{store_path}/blocks")
    overlapping = blocks.filter((F.col("start") < stop) & (F.col("stop") > start))
    return overlapping.select("start", "frame").mapInArrow(
        decode, "start long, ids array<int>"
    )


def _get_cached_encoder(shared: Broadcast) -> TextEncoder:
    """Cache the encoder on the broadcast value, so a worker reuses its state across tasks."""
    if "encoder" not in shared.value:
        shared.value["encoder"] = TextEncoder(shared.value["definition"])
    return shared.value["encoder"]


def _stage_blocks(
    batches: Batches, shared: Broadcast, end_id: int, limit: int
) -> Batches:
    """Tokenise a sorted partition into blocks, kept as zstd until the frequency table is known."""
    encode, offset = _get_cached_encoder(shared), 0
    for batch in arrays.limit_batch_bytes(batches, limit=limit):
        ids, offsets = encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        counts = np.bincount(ids)
        unique_ids = np.flatnonzero(counts).astype(np.int32)
        block = {
            "offset": [offset],
            "size": [len(ids)],
            "doc_ids": [batch["doc_id"].to_numpy()],
            "lengths": [np.diff(offsets) + 1],
            "seen": pa.MapArray.from_arrays(
                [0, len(unique_ids)], unique_ids, counts[unique_ids]
            ),
            "packed": [_compress_ids(ids)],
        }
        yield pa.record_batch(block)
        offset += len(ids)


def _encode_blocks(
    batches: Batches, frequencies: np.ndarray, starts: dict[int, int]
) -> Batches:
    coder = Coder(frequencies)
    for staged in _iter_rows(batches):
        start = starts[staged["part"]] + staged["offset"]
        block = {
            "start": start,
            "stop": start + staged["size"],
            "doc_ids": staged["doc_ids"],
            "lengths": staged["lengths"],
            "frame": coder.encode(_decompress_ids(staged["packed"], staged["size"])),
        }
        yield pa.RecordBatch.from_pylist([block])


def _compress_ids(ids: np.ndarray) -> bytes:
    """Split ids into byte planes before compressing, since the high bytes are mostly zero."""
    planes = ids.astype("<i4").view(np.uint8).reshape(-1, 4).T
    return pa.compress(np.concatenate(planes), "zstd", asbytes=True)


def _decompress_ids(compressed: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(
        pa.decompress(compressed, 4 * count, "zstd"), np.uint8
    ).reshape(4, -1)
    return np.stack(list(planes), axis=1).view("<i4").ravel()


def _iter_rows(batches: Batches) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
