"""Integration tests for the corpus jobs on the sample tables."""

import hashlib
import html
import re
from functools import partial

import duckdb
import pandas as pd
import pyarrow as pa
import pytest

from boxspark.llm import jobs, sql
from boxspark.session import run_concurrently
from tests.compare import assert_same_rows
from tests.llm.test_pii import find_expected_spans

JOBS_WITH_SQL = ("benchmark_contamination", "jaccard_groups", "substring_dedup")
JOBS_WITHOUT_SQL = (
    "page_main_text",
    "personal_data",
    "quality_votes",
    "site_quality",
    "token_blocks",
)


@pytest.fixture(scope="module")
def results(spark, medium_tables) -> dict[str, pa.Table]:
    def run_job(name: str) -> tuple[str, pa.Table]:
        return name, getattr(jobs, name)(spark, medium_tables).toArrow()

    return dict(
        run_concurrently(
            spark,
            *(partial(run_job, name) for name in JOBS_WITH_SQL + JOBS_WITHOUT_SQL),
        )
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(name, results, medium_tables):
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{medium_tables}/{table}.parquet'"
            )
        assert_same_rows(
            results[name], pa.table(connection.sql(sql.get_statement(name)))
        )


def test_page_main_text_extracts_article_text(results, medium_tables):
    pages = pd.read_parquet(f"{medium_tables}/pages.parquet")
    actual = results["page_main_text"].to_pandas().merge(pages, validate="1:1")
    assert len(actual) == len(pages)
    for page in actual.itertuples():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        assert page.text == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )


def test_reports_pii_spans_without_flagging_clean_text(results, medium_tables):
    docs = pd.read_parquet(f"{medium_tables}/documents.parquet")
    for row in (
        results["personal_data"].to_pandas().merge(docs, how="right").itertuples()
    ):
        base_spans = [
            ":".join(map(str, span)) for span in find_expected_spans(row.text)
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(base_spans)
        assert {*base_spans} <= {*row.spans.split(",")}
        assert re.search("[0-9@]", row.text) or not row.spans


def test_quality_predictions_match_labels(results, medium_tables):
    labels = pd.read_parquet(f"{medium_tables}/labels.parquet")
    rule_predictions = (
        results["quality_votes"].to_pandas().query("not base_failed").merge(labels)
    )
    for predictions in (
        rule_predictions,
        results["site_quality"].to_pandas().merge(labels),
    ):
        assert (predictions.kept == predictions.quality).mean() > 0.98


def test_flags_toxic_documents_with_few_false_positives(results, medium_tables):
    labels = pd.read_parquet(f"{medium_tables}/labels.parquet").rename(
        columns={"toxic": "label"}
    )
    flag_rates = (
        results["site_quality"].to_pandas().merge(labels).groupby("label").toxic.mean()
    )
    # With only about 50 toxic examples, the model learns just the most common toxic terms.
    assert flag_rates[1] > 0.55 and flag_rates[0] < 0.01


def test_document_token_offsets_are_contiguous(results):
    offsets = results["token_blocks"].to_pandas().sort_values("doc_id")
    assert (offsets.start == offsets.n_tokens.cumsum() - offsets.n_tokens).all()
