"""Convert raw documents to training tokens: filter, deduplicate, decontaminate and tokenize.

Each stage takes the Spark session, the previous stage's output and the input table directory. All
stages except the last return the ``documents`` columns and drop any extra input columns. Null and
duplicate IDs are handled as described in ``boxspark.llm.corpus.ensure_unique_doc_ids``. Other nulls
pass through, and empty input produces empty output.
"""

from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxspark.llm.corpus import (
    DOCUMENT_COLUMNS,
    ensure_unique_doc_ids,
    read_corpus,
    get_tokenizer_path,
)
from boxspark.llm.decontamination import find_contamination
from boxspark.llm.jaccard_join import near_duplicate_groups
from boxspark.llm.jobs import PIECE_MODEL
from boxspark.llm.line_chunks import remove_repeated_chunks
from boxspark.llm.piece_model import read_vocabulary
from boxspark.llm.quality_rules import judge_quality
from boxspark.llm.unigram import UnigramTokenizer, encode_pieces
from boxspark.storage import exists, resolve_output_folder, publish_marker, read_marker


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null, empty and very short texts."""
    docs = _prepare_documents(docs)
    return _exclude_rejected(docs, judge_quality(docs).filter("NOT kept"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line chunks, keeping the first occurrence, and drop documents this leaves blank."""
    has_removed_lines = F.col("n_lines_removed") > 0
    return (
        remove_repeated_chunks(docs.select(*DOCUMENT_COLUMNS))
        .withColumn(
            "n_chars",
            F.when(has_removed_lines, F.length("text")).otherwise(F.col("n_chars")),
        )
        .filter(~has_removed_lines | F.col("text").rlike(r"\S"))
        .select(*DOCUMENT_COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the smallest ID in each connected component.

    Two documents are connected when their 5-word shingles have a Jaccard similarity of at least 0.8.
    """
    docs = _prepare_documents(docs)
    components_df = near_duplicate_groups(docs, shingle_words=5, threshold=0.8)
    return _exclude_rejected(docs, components_df.filter("doc_id != component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    docs = _prepare_documents(docs)
    benchmark_df = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _exclude_rejected(
        docs, find_contamination(docs, benchmark_df).filter("contaminated")
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token IDs, verified by a round-trip decode."""
    return encode_pieces(
        docs, UnigramTokenizer(read_vocabulary(get_tokenizer_path(PIECE_MODEL)))
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the final stage's output.

    Each stage writes ``<name>.parquet`` under ``out`` for the next stage to read, followed by a
    ``<name>.json`` marker pointing to that table. Rerunning with the same ``out`` resumes after the
    last completed stage. A partially written table is left in place, and the retry writes to a new
    table with a numeric suffix.
    """
    output_dir = resolve_output_folder(spark, out)
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        marker_path = f"{output_dir}/{name}.json"
        if not exists(spark, marker_path):
            candidates = chain([name], (f"{name}-{attempt}" for attempt in count(2)))
            table = next(
                table
                for table in candidates
                if not exists(spark, f"{output_dir}/{table}.parquet")
            )
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{table}.parquet")
            publish_marker(spark, marker_path, {"table": table})
        docs = read_corpus(spark, output_dir, read_marker(spark, marker_path)["table"])
    return docs


def _prepare_documents(docs: DataFrame) -> DataFrame:
    return ensure_unique_doc_ids(docs.select(*DOCUMENT_COLUMNS))


def _exclude_rejected(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    return docs.join(rejected_df.select("doc_id"), "doc_id", "left_anti")
