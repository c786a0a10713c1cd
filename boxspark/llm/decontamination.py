"""Detect benchmark contamination in training documents using the positional index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxspark.llm.corpus import ensure_unique_doc_ids, text_or_empty
from boxspark.llm.phrase_index import build_postings, find_phrases, split_terms
from boxspark.storage import materialize, scratch_tables


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_hit_percent: int = 5,
    slop: int = 0,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` per document.

    Each n-gram of ``window`` words in a ``benchmark`` item (``item_id``, ``text``) is run as a
    phrase query. A shorter item is a single phrase, and empty or null items are skipped. Any word
    within a match is a hit, and a document is contaminated if hits make up at least
    ``min_hit_percent`` of its words. Duplicate items count once. Items with a null id produce hits
    but are omitted from ``item_ids``.

    Pass the stored ``postings`` of ``docs`` to reuse the index across benchmarks.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    docs = ensure_unique_doc_ids(docs)
    with scratch_tables(docs.sparkSession) as store:
        postings = store(build_postings(docs)) if postings is None else postings
        windows = _build_benchmark_windows(benchmark, window)
        distinct_phrases = windows.select("terms").distinct()
        phrases = store(
            distinct_phrases.withColumn("phrase_id", F.monotonically_increasing_id())
        )
        matches = find_phrases(postings, phrases, slop)

        word_counts = postings.groupBy("doc_id").agg(F.count("*").alias("n_words"))
        hit_counts = (
            matches.select("doc_id", F.explode("positions").alias("position"))
            .groupBy("doc_id")
            .agg(F.count_distinct("position").alias("n_hit"))
        )
        matched_items = (
            matches.join(windows.join(phrases, "terms"), "phrase_id")
            .groupBy("doc_id")
            .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
        )
        report = docs.select("doc_id")
        for aggregate in (word_counts, hit_counts, matched_items):
            report = report.join(aggregate, "doc_id", "left")
        result_columns = {
            "item_ids": F.coalesce("item_ids", F.array()),
            "contaminated": F.expr(
                f"n_hit > 0 AND 100 * n_hit >= {min_hit_percent} * n_words"
            ),
        }
        return materialize(
            report.fillna(0, ["n_words", "n_hit"]).withColumns(result_columns)
        )


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    items = benchmark.select("item_id", split_terms(text_or_empty()).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    windows = F.transform(starts, lambda start: F.slice("words", start, window))
    return items.filter(F.size("words") > 0).select(
        "item_id", F.explode(windows).alias("terms")
    )
