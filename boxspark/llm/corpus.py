"""Helpers for reading, normalizing and sampling corpus tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxspark.operators.ordering import keep_first

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# A table below this size per core may well be one row group, which a single task would read.
REPARTITION_BYTES = 4 * 1024 * 1024


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table, repartitioning it across all cores only if it is small."""
    df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    parallelism = spark.sparkContext.defaultParallelism
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        df.repartition(parallelism)
        if size_bytes <= parallelism * REPARTITION_BYTES
        else df
    )


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` with nulls replaced by empty strings."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def ensure_unique_doc_ids(docs: DataFrame) -> DataFrame:
    """Fill null ids and deduplicate ``docs`` on ``doc_id``.

    A null id is replaced with a surrogate key of at least 2**62, hashed from the text. Rows that
    share an id are versions of one document, and the one with the longest text is kept. If the ids
    are already unique and non-null, ``docs`` is returned unchanged after one scan of that column.
    """
    id_counts = docs.groupBy("doc_id").count()
    if id_counts.filter("doc_id IS NULL OR count > 1").count() == 0:
        return docs
    surrogate_id = F.shiftrightunsigned(F.xxhash64(text_or_empty()), 2).bitwiseOR(
        1 << 62
    )
    docs_with_ids = docs.withColumn("doc_id", F.coalesce("doc_id", surrogate_id))
    versions = docs_with_ids.select("doc_id", F.struct("*").alias("row"))
    order_by = [F.length("row.text").desc(), F.to_json("row")]
    return keep_first(versions, ["doc_id"], order_by).select("row.*")


def sample_training_rows(df: DataFrame, limit: int, *keys: str) -> DataFrame:
    """Sample at most ``limit`` rows by a hash of ``keys``, independent of partitioning.

    Rows are prefiltered, as otherwise every task would send its own top ``limit`` rows.
    """
    hash_fraction = F.shiftrightunsigned(F.xxhash64(*keys), 11) / 2.0**53
    sample_rate = (2 * limit + 50) / max(df.count(), 1)
    return (
        df.filter(hash_fraction < sample_rate)
        .orderBy(hash_fraction, *df.columns)
        .limit(limit)
    )
