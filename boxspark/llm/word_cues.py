"""Learn cue words that indicate toxicity from labelled documents.

A cue is a word that is significantly overrepresented in toxic documents. Each document is assigned
to one of ``FOLDS`` folds and scored with cues learned from the other folds. This prevents label
leakage, so a classifier fitted on the labelled documents sees cue features that behave the same
way in training as on unseen texts.

Words are counted in Spark. Only the counts of the top ``MAX_CUES`` candidates are collected.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxspark.llm import arrays
from boxspark.llm.arrays import Batches, Ragged
from boxspark.llm.parity_sketch import shingle_sets
from boxspark.operators.ordering import keep_first
from boxspark.storage import Store

FOLDS = 10
MAX_CUES = 20_000

# A cue must be at least MIN_LIFT times as frequent in toxic texts, with a G-test statistic that is
# significant at p = 0.0001.
MIN_LIFT = 3
MIN_SIGNIFICANCE_SCORE = 15.1


@dataclass(frozen=True)
class Cues:
    """Word hashes and their log-lift weights per fold, with 0 where a word is not a cue."""

    words: np.ndarray
    weights: np.ndarray

    def features(self, texts: pa.Array) -> np.ndarray:
        """Compute cue count and cue weight features per text, both raw and length-normalised."""
        (words, offsets), minhashes = _hash_words_and_families(texts)
        cue_indices = (
            pc.index_in(words, value_set=pa.array(self.words)).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(cue_indices >= 0)
        text_indices = offsets.searchsorted(hits, "right") - 1
        weights = self.weights[cue_indices[hits], minhashes[text_indices] % FOLDS]

        total, count = (
            np.bincount(text_indices, values, len(texts))
            for values in (weights, weights > 0)
        )
        max_weight = np.zeros(len(texts))
        size = np.diff(offsets) + 1
        np.maximum.at(max_weight, text_indices, weights)
        cue_features = [
            np.log1p(total),
            np.log1p(count),
            np.log1p(total / np.sqrt(size)),
            np.sqrt(total / size),
            np.log(size) * (count > 0),
            max_weight,
        ]
        return np.stack(cue_features, axis=1)


def learn_cues(labelled: DataFrame, store: Store) -> Cues:
    """Learn cues from rows of ``doc_id``, non-null ``text`` and a boolean ``toxic`` label.

    Rows are deduplicated by ``family``; otherwise every word of a heavily duplicated text would
    become a cue. No cues are returned unless both toxic and non-toxic texts are present.
    """
    schema = "doc_id long, toxic boolean, family long, words array<long>"
    features_df = labelled.select("doc_id", "toxic", "text").mapInArrow(
        _extract_word_features, schema
    )
    examples = store(keep_first(features_df, ["family"], ["doc_id", "words"]))
    sizes = examples.groupBy(F.pmod("family", F.lit(FOLDS)), "toxic").agg(
        F.sum(F.size("words"))
    )
    totals = np.zeros((FOLDS, 2))
    for fold, toxic, size in sizes.collect():
        totals[fold, int(toxic)] = size
    if not totals.sum(axis=0).all():
        return Cues(np.empty(0, np.int64), np.empty((0, FOLDS), np.float32))

    cell_expr = f"2 * pmod(family, {FOLDS}) + int(toxic) AS cell"
    occurrences = examples.selectExpr("explode(words) AS word", "toxic", cell_expr)
    candidates = _select_candidate_cues(
        occurrences, float(totals[:, 1].sum() / totals.sum())
    )
    cell_counts = (
        occurrences.join(F.broadcast(candidates), "word")
        .groupBy("word", "cell")
        .count()
        .toArrow()
    )
    words, word_indices = np.unique(cell_counts["word"].to_numpy(), return_inverse=True)
    counts = np.zeros((len(words), 2 * FOLDS))
    counts[word_indices, cell_counts["cell"].to_numpy()] = cell_counts[
        "count"
    ].to_numpy()
    weights = _log_lift_weights(
        _out_of_fold_counts(counts.reshape(-1, FOLDS, 2)),
        _out_of_fold_counts(totals) + 1,
    )
    is_cue = weights.any(axis=1)
    return Cues(words[is_cue], weights[is_cue].astype(np.float32))


def _hash_words_and_families(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return each text's distinct word hashes and family, ignoring case and punctuation.

    The family is the MinHash of the text's five-word shingles, which near-duplicates usually share.
    """
    normalized = pc.replace_substring_regex(pc.utf8_lower(texts), "[[:punct:]]+", " ")
    words, offsets = shingle_sets(normalized, 1)
    shingles, shingle_offsets = shingle_sets(normalized, 5)
    minhashes = np.append(shingles.view(np.int64), 0)[shingle_offsets[:-1]] * (
        np.diff(shingle_offsets) > 0
    )
    return (words.view(np.int64), offsets), minhashes


def _extract_word_features(batches: Batches) -> Batches:
    for batch in arrays.limit_batch_bytes(batches):
        words, minhashes = _hash_words_and_families(batch["text"])
        with_family = batch.drop_columns("text").append_column(
            "family", pa.array(minhashes)
        )
        yield with_family.append_column("words", arrays.list_array(*words))


def _select_candidate_cues(occurrences: DataFrame, toxic_rate: float) -> DataFrame:
    """Select the ``MAX_CUES`` words most overrepresented in toxic texts, ranked by z-score."""
    counts = occurrences.groupBy("word").agg(
        F.count_if("toxic").alias("toxic"), F.count("*").alias("n")
    )
    score = (F.col("toxic") - toxic_rate * F.col("n")) / F.sqrt("n")
    candidates = counts.filter((F.col("toxic") > 1) & (score > 0))
    return candidates.orderBy(score.desc(), "word").limit(MAX_CUES).select("word")


def _out_of_fold_counts(counts: np.ndarray) -> np.ndarray:
    return counts.sum(axis=-2, keepdims=True) - counts


def _log_lift_weights(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return the log lift if large and significant, else 0. The last axis is (non-toxic, toxic)."""
    priors = totals / totals.sum(axis=-1, keepdims=True)
    expected = np.maximum(counts.sum(axis=-1, keepdims=True), 1) * priors
    g_statistic = 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=-1)
    rates = counts / priors + 1
    lift = rates[..., 1] / rates[..., 0]
    return np.log(lift) * ((lift >= MIN_LIFT) & (g_statistic >= MIN_SIGNIFICANCE_SCORE))
