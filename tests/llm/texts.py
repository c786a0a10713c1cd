"""Synthetic text and document DataFrames with the edge cases that every operator must handle."""

import random
from collections.abc import Callable, Iterable

import pytest
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from boxspark.sources.literals import create_local_dataframe

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = {
    9001: None,
    9002: "",
    9003: " \t\n\x0b\x0c\r ",
    9004: "one",
    9005: "ONE",
    9006: "Ünï ÉÈ İß 漢字 🙂 no break ▁marker \x00nul\r\nline end",
    9007: "x" * 50_000,
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row count first size lines chunk removed key cell spans words kept n_words a.b".split()

_SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wa xe yo zu an".split()
_STOP_WORDS = "the of and to in is that it was for".split()


def words(rng: random.Random, count: int) -> list[str]:
    def generate_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(_STOP_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    return [generate_word() for _ in range(count)]


def generate_prose(rng: random.Random, n_lines: int) -> str:
    sentences = (" ".join(words(rng, rng.randint(8, 16))) for _ in range(n_lines))
    return "\n".join(f"{sentence.capitalize()}." for sentence in sentences)


def make_documents_df(spark: SparkSession, texts: dict | Iterable[tuple]) -> DataFrame:
    """Build a three-partition DataFrame from (id, text) pairs, with nulls and conflicting column names."""
    rows = [
        (
            doc_id,
            text,
            None if i % 5 == 0 else "en",
            None if i % 7 == 0 else "web",
            i or None,
        )
        for i, (doc_id, text) in enumerate(
            texts.items() if isinstance(texts, dict) else texts
        )
    ]
    extra_columns = (F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    return (
        create_local_dataframe(spark, rows, SCHEMA)
        .repartition(3)
        .select("*", *extra_columns)
    )


def collect_by_id(df: DataFrame) -> dict[int, Row]:
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def build_without_python_udfs(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Build a DataFrame and assert that no intermediate or final query plan uses Python UDFs."""
    df_class, plans = type(spark.range(0)), []
    original_write = df_class.write.fget
    original_checkpoint = df_class.checkpoint

    def record_plan(df: DataFrame) -> DataFrame:
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class, "write", property(lambda df: original_write(record_plan(df)))
        )
        patch.setattr(
            df_class, "checkpoint", lambda df: original_checkpoint(record_plan(df))
        )
        result_df = record_plan(build())
    assert not any(
        name in plan for plan in plans for name in ("Python", "Pandas", "Arrow")
    )
    return result_df
