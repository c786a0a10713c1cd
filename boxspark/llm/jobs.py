"""Jobs that run each corpus operator with production settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxspark.llm.corpus import read_corpus, get_tokenizer_path
from boxspark.llm.decontamination import find_contamination
from boxspark.llm.jaccard_join import near_duplicate_groups
from boxspark.llm.line_chunks import remove_repeated_chunks
from boxspark.llm.main_text import default_extractor, extract_main_text
from boxspark.llm.piece_model import read_vocabulary
from boxspark.llm.pii import bootstrap_tagger, find_personal_data
from boxspark.llm.pii_patterns import KINDS
from boxspark.llm.quality_rules import judge_quality
from boxspark.llm.site_quality import score_quality
from boxspark.llm.substrings import remove_repeated_spans
from boxspark.llm.token_store import read_tokens, write_tokens
from boxspark.llm.unigram import UnigramTokenizer, encode_pieces
from boxspark.storage import resolve_output_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 2


def token_blocks(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents' token ids as entropy-coded blocks, and read back the metadata."""
    output_dir = f"{resolve_output_folder(spark, out)}/tokens"
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    write_tokens(read_corpus(spark, data_dir), output_dir, tokenizer_path, END_ID)
    return read_tokens(spark, output_dir, with_ids=False)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each stored web page, removing menus, ads, comments and markup."""
    pages = read_corpus(spark, data_dir, "pages")
    return extract_main_text(pages, default_extractor()).drop("marginals")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 13-gram overlap with the benchmark and the items it matches."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(read_corpus(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def line_chunk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate chunks of lines across the corpus, keeping the first occurrence."""
    return remove_repeated_chunks(read_corpus(spark, data_dir).select("doc_id", "text"))


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 4-word shingles and a Jaccard threshold of 0.85."""
    return near_duplicate_groups(
        read_corpus(spark, data_dir), shingle_words=4, threshold=0.85
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicate spans of 35+ words, and hash the retained text."""
    retained_text = F.trim(F.regexp_replace("text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    return remove_repeated_spans(read_corpus(spark, data_dir), min_words=35).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(retained_text, 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the PII spans in each document, with a count for each pattern-based PII type."""

    def format_spans(spans_col: str) -> Column:
        entries = F.transform(
            spans_col, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("base_spans", lambda span: span.kind == kind)).cast(
            "long"
        )

    docs = read_corpus(spark, data_dir)
    return find_personal_data(docs, bootstrap_tagger(docs)).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(format_spans("base_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def unigram_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids, with a round-trip decoding check."""
    tokenizer = UnigramTokenizer(
        read_vocabulary(get_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    )
    return encode_pieces(read_corpus(spark, data_dir), tokenizer)


def quality_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which documents pass the weighted vote of the quality rules, and which rules fail."""
    return judge_quality(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "p_good",
        F.array_join("rules_against", ",").alias("rules_against"),
    )


def site_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each document's quality and toxicity probabilities from its text and site.

    Documents have no URL, so ``source`` is used as the host and ``lang`` as the path.
    """
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return score_quality(
        read_corpus(spark, data_dir), labels, F.col("source"), F.col("lang")
    )
