"""Main content extraction from web pages using a graphical model over their DOM trees.

``dom`` parses a page into a tree, and ``tree_crf`` computes the probability that each text block is
main content. Pages are processed in batches within their input partitions, without a shuffle.
"""

from collections.abc import Sequence
from functools import cache
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxspark.llm import arrays
from boxspark.llm.arrays import Batches
from boxspark.llm.corpus import text_or_empty, sample_training_rows
from boxspark.llm.dom import build_page_forest, parse_page
from boxspark.llm.page_layouts import generate_pages
from boxspark.llm.tree_crf import content_marginals, fit_weights

MAX_TRAINING_PAGES = 1500
_BATCH_PAGES = 50


def train_extractor(
    labelled_pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> np.ndarray:
    """Fit model weights on pages with ``html`` and ``content`` (the texts of their main blocks).

    Drops rows containing nulls, then samples at most ``max_pages`` by a hash of the page.
    """
    valid_pages = labelled_pages.select("html", "content").dropna()
    sample = sample_training_rows(valid_pages, max_pages, "html").collect()
    if not sample:
        raise ValueError("there is no labelled page to train on")
    return _fit(sample)


@cache
def default_extractor() -> np.ndarray:
    """Return weights trained on synthetic pages with common layouts, for unlabelled crawls."""
    return _fit(generate_pages(MAX_TRAINING_PAGES))


def extract_main_text(
    pages: DataFrame, weights: np.ndarray, threshold: float = 0.5
) -> DataFrame:
    """Return ``page_id``, ``url``, ``text``, ``n_chars`` and block ``marginals`` for each page.

    ``text`` contains the blocks whose marginal exceeds ``threshold``, space-separated and in page
    order. It is empty if no block qualifies, e.g. for null or empty ``html``. Malformed markup is
    parsed on a best-effort basis. Null IDs and URLs stay null, and duplicate rows are preserved.
    """

    def extract(batches: Batches) -> Batches:
        for batch in arrays.limit_batch_bytes(batches, "html"):
            parsed = [parse_page(html) for html in batch["html"].to_pylist()]
            marginals = iter(
                content_marginals(weights, *build_page_forest(parsed)).tolist()
            )
            blocks = [
                [pair for pair in zip(page.texts, marginals) if pair[0]]
                for page in parsed
            ]
            texts = [
                " ".join(text for text, p in page if p > threshold) for page in blocks
            ]
            columns = {
                "page_id": batch["page_id"],
                "url": batch["url"],
                "text": texts,
                "n_chars": [len(text) for text in texts],
                "marginals": pa.array(
                    [[p for _, p in page] for page in blocks], pa.list_(pa.float32())
                ),
            }
            yield pa.record_batch(columns)

    inputs = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        text_or_empty("html").alias("html"),
    )
    schema = (
        "page_id long, url string, text string, n_chars long, marginals array<float>"
    )
    return inputs.mapInArrow(extract, schema)


def _fit(examples: Sequence[tuple[str, Sequence[str]]]) -> np.ndarray:
    batches = []
    for batch in batched(examples, _BATCH_PAGES):
        parsed = [parse_page(html) for html, _ in batch]
        is_content = []
        for page, (_, content) in zip(parsed, batch):
            content_texts = {" ".join(block.split()) for block in content if block} - {
                ""
            }
            is_content += [text in content_texts for text in page.texts]
        batches.append((*build_page_forest(parsed), np.array(is_content)))
    return fit_weights(batches)
