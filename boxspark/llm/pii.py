"""PII detection and masking using validated regex matches and a trained tagger for what they miss.

The tagger scans every character of each text within its input partition, without a shuffle. It has
only a few thousand parameters, which are serialized in the task closure.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxspark.llm import arrays
from boxspark.llm.arrays import Batches
from boxspark.llm.corpus import select_id_and_text, sample_training_rows
from boxspark.llm.pii_examples import generate_examples
from boxspark.llm.pii_patterns import find_pattern_spans
from boxspark.llm.span_tagger import Span, SpanTagger, fit_tagger

MAX_EXAMPLES = 5000
PASSAGE_CHARS = 600

_SPANS_TYPE = "array<struct<kind string, start long, end long>>"


def train_tagger(
    labelled_docs: DataFrame, max_examples: int = MAX_EXAMPLES, **fit_kwargs
) -> SpanTagger:
    """Train on rows of ``text`` and ``spans`` (``kind``, ``start``, ``end``, in code points).

    Samples at most ``max_examples`` rows by a hash of the text. Rows and spans containing nulls are
    dropped. ``fit_kwargs`` are passed to ``fit_tagger``.
    """
    valid_docs = labelled_docs.select("text", "spans").dropna()
    sample = sample_training_rows(valid_docs, max_examples, "text").collect()
    examples = [
        (text, [Span(s.kind, s.start, s.end) for s in spans if s and None not in s])
        for text, spans in sample
    ]
    return fit_tagger(examples, **fit_kwargs)


def bootstrap_tagger(
    docs: DataFrame, max_examples: int = MAX_EXAMPLES, **fit_kwargs
) -> SpanTagger:
    """Train without annotations, on ``max_examples`` passages of ``docs`` with synthetic PII."""
    texts = select_id_and_text(docs)
    n_starts = F.greatest(F.length("text") - PASSAGE_CHARS + 1, F.lit(1))
    start = (F.pmod(F.xxhash64("doc_id"), n_starts) + 1).cast("int")
    passages = texts.select(
        F.substring("text", start, PASSAGE_CHARS).alias("passage"), "doc_id"
    )
    sample = sample_training_rows(passages, max_examples, "doc_id").collect()
    return fit_tagger(
        generate_examples([row.passage for row in sample], max_examples), **fit_kwargs
    )


def find_personal_data(
    docs: DataFrame, tagger: SpanTagger, masked: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``base_spans`` (regex only) and ``spans`` (regex and tagger) per row.

    Spans use code point offsets and are sorted by start. Regex spans are always kept, even if they
    overlap a span of another kind. Adjacent tagger spans are merged, then added unless they are
    trivial or overlap a regex span. If ``masked`` is set, a ``text`` column is appended with each
    span replaced by ``<KIND>``. Null text is treated as empty.
    """
    span_type = pa.list_(
        pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    )

    def detect_pii(batches: Batches) -> Batches:
        for batch in arrays.limit_batch_bytes(batches, limit=8 * arrays.BATCH_BYTES):
            texts = batch["text"].to_pylist()
            base_spans = [find_pattern_spans(text) for text in texts]
            spans = list(map(_combine_spans, texts, base_spans, tagger.find(texts)))
            columns = {
                "doc_id": batch["doc_id"],
                "base_spans": pa.array(base_spans, span_type),
                "spans": pa.array(spans, span_type),
            }
            if masked:
                columns["text"] = list(map(mask, texts, spans))
            yield pa.record_batch(columns)

    schema = f"doc_id long, base_spans {_SPANS_TYPE}, spans {_SPANS_TYPE}"
    return select_id_and_text(docs).mapInArrow(
        detect_pii, f"{schema}, text string" if masked else schema
    )


def mask(text: str, spans: Sequence[Span]) -> str:
    """Replace ``spans``, which must be sorted by start, with ``<KIND>`` placeholders.

    Overlapping spans are merged and take the kind of the first.
    """
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _combine_spans(text: str, base: list[Span], tagged: list[Span]) -> list[Span]:
    if not tagged:
        return base
    covered = np.zeros(len(text), bool)
    for _, start, end in base:
        covered[start:end] = True
    extra_spans = [
        span
        for span in _merge_adjacent_spans(tagged)
        if _is_plausible_pii(text[span.start : span.end])
        and not covered[span.start : span.end].any()
    ]
    return sorted(base + extra_spans, key=lambda span: span.start)


def _is_plausible_pii(value: str) -> bool:
    """Reject very short values and runs of a single character, which cannot identify anyone."""
    return len(value) >= 4 and len(set(value)) >= 2


def _merge_adjacent_spans(spans: list[Span]) -> list[Span]:
    """Merge adjacent spans, keeping the kind of the longer one."""
    merged = []
    for span in spans:
        if merged and merged[-1].end == span.start:
            previous = merged.pop()
            longer = max(previous, span, key=lambda s: s.end - s.start)
            span = Span(longer.kind, previous.start, span.end)
        merged.append(span)
    return merged
