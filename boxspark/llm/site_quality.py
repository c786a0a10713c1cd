"""Document quality scoring with hierarchical empirical Bayes over hosts and paths.

Each host's rate of good documents has a beta prior centred on the corpus rate, and each path's rate
has one centred on its host's rate. Prior strengths are estimated from the corpus. A document's
prior is the leave-one-out posterior mean of its path, which is updated with the classifier's
evidence from its text. Sparse sites therefore shrink towards the parent level, while sites with
many documents decide the cases where the text is ambiguous.

The model is applied to two targets: whether a text is well formed (from shape features) and whether
it is toxic (from word cues).

Text is scanned twice and never shuffled. Later stages use one narrow row per document, in grouped
aggregations (hot hosts are pre-aggregated within each task) and joins that Spark can split.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxspark.llm import arrays
from boxspark.llm.arrays import Batches
from boxspark.llm.corpus import text_or_empty, sample_training_rows
from boxspark.llm.text_classifier import (
    MAX_LABELLED,
    TextClassifier,
    fit_classifier,
    text_features,
)
from boxspark.llm.word_cues import Cues, learn_cues
from boxspark.storage import materialize, scratch_tables

# Bounds on prior strength, as document pseudo-counts. The maximum applies to homogeneous groups.
MIN_STRENGTH, MAX_STRENGTH = 1.0, 1e6
# Clip rates away from 0 and 1 so that strong text evidence can always override the site prior.
MIN_RATE = 0.01

_SITE_KEYS = ["host", "path"]


def extract_host(url: Column | str) -> Column:
    """Return the lowercase URL host without a leading ``www.``, or null if there is no host."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def extract_section(url: Column | str) -> Column:
    """Return the first directory in the URL path, or an empty string for a top-level page."""
    return F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]+)/", 1)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = 0.5,
    max_labelled: int = MAX_LABELLED,
) -> DataFrame:
    """Return the ``shrink_by_site`` columns and ``kept`` (``p_good >= threshold``) for each row.

    The classifier is trained on at most ``max_labelled`` documents from ``labels`` (``doc_id``,
    ``quality`` 0 or 1); labelled documents are scored like any other. Null labels are ignored and
    duplicate labels are averaged. Null hosts and paths are treated as empty strings.

    ``p_toxic`` and the ``toxic`` flag are appended, learned the same way from the ``toxic`` label
    (0 or 1). Toxic text can be well formed, so filter on ``kept AND NOT toxic`` to drop both
    low-quality and toxic documents. If the ``toxic`` label column is missing or does not contain
    both classes, the text contributes no evidence of toxicity.
    """
    site_docs = docs.select(
        F.col("doc_id").cast("long"),
        *(
            F.ifnull(key.cast("string"), F.lit("")).alias(n)
            for key, n in zip([host, path], _SITE_KEYS)
        ),
        text_or_empty().alias("text"),
    )
    toxic = F.col("toxic") if "toxic" in labels.columns else F.lit(None)
    schema = (
        "doc_id long, host string, path string, shape array<float>, cues array<float>"
    )
    with scratch_tables(docs.sparkSession) as store:
        quality_labels = store(_known(labels, F.col("quality"), max_labelled))
        non_toxic_labels = store(_known(labels, 1 - toxic.cast("double"), max_labelled))
        labelled_docs = site_docs.join(F.broadcast(non_toxic_labels), "doc_id")
        cues = learn_cues(
            labelled_docs.withColumn("toxic", F.col("quality") < 0.5), store
        )
        features_df = store(
            site_docs.mapInArrow(partial(_extract_features, cues=cues), schema)
        )

        def fit_model(features_col: str, train_labels: DataFrame) -> TextClassifier:
            train_df = features_df.join(F.broadcast(train_labels), "doc_id")
            return fit_classifier(
                train_df.withColumnRenamed(features_col, "features"), max_labelled
            )

        shape_model = fit_model("shape", quality_labels)
        cue_model = fit_model("cues", non_toxic_labels)
        evidence_cols = {
            "by_shape": shape_model.evidence(F.col("shape")),
            "evidence": cue_model.evidence(F.col("cues")),
        }
        scored_df = materialize(
            features_df.withColumns(evidence_cols).drop("shape", "cues")
        )
    scored_df = shrink_by_site(scored_df, cue_model.good_share).selectExpr(
        "doc_id", *_SITE_KEYS, "by_shape AS evidence", "1 - p_good AS p_toxic"
    )
    flag_cols = {"kept": F.col("p_good") >= threshold, "toxic": F.col("p_toxic") > 0.5}
    result_df = shrink_by_site(
        materialize(scored_df), shape_model.good_share
    ).withColumns(flag_cols)
    return result_df.select(
        *result_df.drop("p_toxic", "toxic").columns, "p_toxic", "toxic"
    )


def shrink_by_site(scored_df: DataFrame, good_share: float) -> DataFrame:
    """Add ``p_text``, ``host_rate``, ``path_rate`` and ``p_good`` using hierarchical shrinkage.

    ``scored_df`` must contain ``host``, ``path`` and ``evidence`` (a log-likelihood ratio).
    ``good_share`` is an initial estimate of the corpus-wide rate of good documents.

    ``p_text`` is the probability based on the text alone. It is a noisy estimate of the true label,
    so it is debiased and weighted as a fractional observation.
    """
    base_rate, reliability = _estimate_corpus_prior(scored_df, good_share)
    docs = scored_df.withColumn("p_text", _posterior(F.lit(base_rate)))
    doc_good = F.col("p_text") - (1 - reliability) * base_rate
    n, good = F.col("n"), F.col("good")

    def roll_up(
        groups: DataFrame, parent_keys: list[str], strength: float
    ) -> DataFrame:
        weight = _effective_weight(n, strength, reliability)
        sums = (
            F.zeroifnull(F.sum(weight * F.col(name))).alias(name)
            for name in ("n", "good")
        )
        return groups.groupBy(*parent_keys).agg(*sums)

    count_aggs = (reliability * F.count("*")).alias("n"), F.sum(doc_good).alias("good")
    path_stats = materialize(docs.groupBy(*_SITE_KEYS).agg(*count_aggs))
    path_strength = _estimate_prior_strength(
        path_stats, ["host"], base_rate, reliability
    )
    host_stats = materialize(roll_up(path_stats, ["host"], path_strength))
    host_strength = _estimate_prior_strength(host_stats, [], base_rate, reliability)
    corpus_stats = roll_up(host_stats, [], host_strength).first()
    host_prior = F.lit((corpus_stats.good + base_rate) / (corpus_stats.n + 1))

    # Leave each path out of its host, and each document out of its path, to avoid double counting.
    host_n = F.col("host_n")
    host_good = F.col("host_good")
    weight = _effective_weight(n, path_strength, reliability)
    path_prior = _shrink_rate(
        host_good - weight * good, host_n - weight * n, host_prior, host_strength
    )
    estimates = {
        "host_rate": _shrink_rate(host_good, host_n, host_prior, host_strength),
        "path_rate": _shrink_rate(good, n, path_prior, path_strength),
        "p_good": _posterior(
            _shrink_rate(good - doc_good, n - reliability, path_prior, path_strength)
        ),
    }
    site_stats = path_stats.join(host_stats.toDF("host", "host_n", "host_good"), "host")
    return (
        docs.join(site_stats, _SITE_KEYS)
        .withColumns(estimates)
        .select(*docs.columns, *estimates)
    )


def _known(labels: DataFrame, is_good: Column, limit: int) -> DataFrame:
    """Return ``doc_id`` and the mean label as ``quality`` for at most ``limit`` documents."""
    mean_labels = labels.groupBy("doc_id").agg(
        F.avg(is_good.cast("double")).alias("quality")
    )
    return sample_training_rows(mean_labels.dropna(), limit, "doc_id")


def _extract_features(batches: Batches, cues: Cues) -> Batches:
    def to_list_array(matrix: np.ndarray) -> pa.Array:
        offsets = np.arange(0, matrix.size + 1, matrix.shape[1])
        return arrays.list_array(matrix.astype(np.float32).ravel(), offsets)

    for batch in arrays.limit_batch_bytes(batches):
        shape_features = text_features(batch["text"])
        cue_features = cues.features(batch["text"])
        output = batch.drop_columns("text").append_column(
            "shape", to_list_array(shape_features)
        )
        yield output.append_column("cues", to_list_array(cue_features))


def _estimate_corpus_prior(
    scored_df: DataFrame, initial_rate: float
) -> tuple[float, float]:
    """Return the base rate of good documents and the reliability of the evidence.

    The base rate is fitted by expectation-maximisation over all rows. Reliability is the fraction
    of label variance explained by the evidence.
    """
    evidence_bin = F.round(F.least(F.greatest("evidence", F.lit(-30)), F.lit(30)), 1)
    histogram = scored_df.groupBy(evidence_bin).count().collect()
    bin_values, counts = np.array([*sorted(histogram), (0, 1)], float).T
    base_rate = initial_rate
    for _ in range(1000):
        p_good = 1 / (1 + (1 - base_rate) / base_rate * np.exp(-bin_values))
        base_rate = (counts @ p_good + initial_rate) / (counts.sum() + 1)
    reliability = (
        counts
        @ (p_good - base_rate) ** 2
        / counts.sum()
        / (base_rate * (1 - base_rate))
    )
    return float(base_rate), float(np.clip(reliability, 1e-6, 1))


def _clip_rate(estimate: Column) -> Column:
    return F.least(F.greatest(estimate, F.lit(MIN_RATE)), F.lit(1 - MIN_RATE))


def _shrink_rate(good: Column, n: Column, prior: Column, strength: float) -> Column:
    return _clip_rate((good + strength * prior) / (n + strength))


def _posterior(prior: Column) -> Column:
    return 0.5 + 0.5 * F.tanh((F.log(prior / (1 - prior)) + F.col("evidence")) / 2)


def _effective_weight(n: Column, strength: float, reliability: float) -> Column:
    """Return a document's weight in the parent-level estimate, relative to an independent one.

    Documents in a group are correlated, so down-weighting keeps a large path from dominating its
    host's estimate.
    """
    return (strength + 1) / (strength + 1 + n - reliability)


def _estimate_prior_strength(
    groups: DataFrame, parent_keys: list[str], base_rate: float, reliability: float
) -> float:
    """Estimate the strength of a beta prior by the method of moments.

    The estimate is based on the overdispersion among groups that share the same ``parent_keys``.
    """
    n, good = F.col("n"), F.col("good")
    total, rate = F.sum(n), F.sum(good) / F.sum(n)
    variance = _clip_rate(rate) * (1 - _clip_rate(rate))
    dof = F.count("*") - 1
    sampling_variance = reliability * variance + (1 - reliability) * base_rate * (
        1 - base_rate
    )
    excess = F.sum(good * good / n) - total * rate * rate - dof * sampling_variance
    max_excess = variance * (total - F.sum(n * n) / total - reliability * dof)
    # Beyond about ten documents, a group adds little information on between-group variance.
    # Down-weight large groups so that one huge host does not set the strength for all others.
    weight = F.avg(n) / (1 + F.avg(n) / 10) ** 2
    parent_stats = groups.groupBy(*parent_keys).agg(
        (weight * excess).alias("excess"), (weight * max_excess).alias("utmost")
    )
    excess, max_excess = parent_stats.agg(F.sum("excess"), F.sum("utmost")).first()
    if not max_excess or min(excess, max_excess) <= 1e-9:
        return MAX_STRENGTH
    return min(max(max_excess / excess - 1, MIN_STRENGTH), MAX_STRENGTH)
