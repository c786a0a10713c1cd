"""Logistic regression text classifier and surface features for quality scoring."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxspark.llm import arrays
from boxspark.llm.corpus import sample_training_rows

MAX_LABELLED = 100_000

# Byte classes whose proportions are used as features. All other bytes, notably non-ASCII letters,
# count as lowercase letters to avoid language bias.
_PUNCTUATION_GROUPS = (".", ",;:", "!?", "|", "#*$%&<>=~^_")
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    *_PUNCTUATION_GROUPS,
)
_BYTE_TO_CLASS = np.array(
    [
        next((i for i, chars in enumerate(_BYTE_CLASSES, 1) if chr(b) in chars), 0)
        for b in range(256)
    ]
)


@dataclass(frozen=True)
class TextClassifier:
    """Fitted logistic model. ``good_share`` is the fraction of positive training examples."""

    weights: tuple[float, ...]
    intercept: float
    good_share: float

    def evidence(self, features: Column) -> Column:
        """Return the log-likelihood ratio of good to bad: the log-odds minus the prior log-odds."""
        log_ratio = F.lit(
            self.intercept - float(np.log(self.good_share / (1 - self.good_share)))
        )
        for i, weight in enumerate(self.weights):
            log_ratio += features[i] * weight
        return log_ratio


def text_features(texts: pa.Array) -> np.ndarray:
    """Compute byte class proportions and length, word length and repetition features per text."""
    words = arrays.Words(texts)
    n_classes = len(_BYTE_CLASSES) + 1
    sizes = np.diff(words.text_offsets)
    word_counts = np.maximum(words.counts, 1)
    bins = (
        np.repeat(np.arange(len(sizes)) * n_classes, sizes) + _BYTE_TO_CLASS[words.data]
    )
    class_counts = np.bincount(bins, minlength=len(sizes) * n_classes).reshape(
        -1, n_classes
    )
    short_counts = np.diff(
        arrays.lengths_to_offsets(words.ends - words.starts <= 3)[words.offsets]
    )

    hashes = words.hashes()
    trigrams = arrays.sliding_reduce(hashes, 3)
    repeat_counts = []
    for first, count in zip(words.offsets, words.counts):
        ngrams = (
            hashes[first : first + count],
            trigrams[first : first + max(count - 2, 0)],
        )
        repeat_counts.append(
            [np.count_nonzero(np.diff(np.sort(values)) == 0) for values in ngrams]
        )
    repeated_words, repeated_trigrams = np.array(repeat_counts).T
    word_features = [
        np.log(word_counts),
        np.log(sizes / word_counts),
        short_counts / word_counts,
        np.log1p(word_counts - repeated_words) / np.log1p(word_counts),
        repeated_trigrams / word_counts,
    ]
    return np.hstack(
        [np.sqrt(class_counts / sizes[:, None]), np.stack(word_features, axis=1)]
    )


def fit_classifier(
    labelled: DataFrame, max_labelled: int = MAX_LABELLED
) -> TextClassifier:
    """Fit using Newton's method on rows of ``doc_id``, ``features`` and ``quality`` in [0, 1].

    At most ``max_labelled`` rows are sampled by a hash of the id. If the sample is empty or all
    its labels are the same, the classifier returns a log-likelihood ratio of zero.
    """
    labelled = labelled.select("doc_id", "features", "quality")
    sample = sample_training_rows(labelled, max_labelled, "doc_id").toArrow()
    labels = sample["quality"].to_numpy()
    prior = float((labels.sum() + 0.5) / (len(labels) + 1))
    if len(np.unique(labels)) < 2:
        return TextClassifier((), float(np.log(prior / (1 - prior))), prior)

    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(labels), -1)
    )
    mean = features.mean(axis=0, dtype=float)
    scale = features.std(axis=0, dtype=float) + 0.01
    inputs = np.hstack([(features - mean) / scale, np.ones((len(labels), 1))])
    coefs = np.zeros(inputs.shape[1])
    penalty = np.diag([1.0] * features.shape[1] + [1e-3])
    for _ in range(100):
        probs = 0.5 + 0.5 * np.tanh(inputs @ coefs / 2)
        hessian = (inputs.T * (probs * (1 - probs))) @ inputs + penalty
        step = np.linalg.solve(hessian, inputs.T @ (labels - probs) - penalty @ coefs)
        coefs += step
        if np.abs(step).max() < 1e-8:
            break
    weights = coefs[:-1] / scale
    return TextClassifier(
        tuple(weights.tolist()), float(coefs[-1] - weights @ mean), prior
    )
