"""Check that pages are parsed in small batches to limit Python worker memory."""

import pyarrow as pa

from boxspark.operators import pages
from tests.builders import make_box_score, make_game_page, table


def test_splits_large_batch_into_smaller_batches():
    batches = list(pages._split_batches([pa.record_batch({"page_id": range(300)})]))
    assert max(map(len, batches)) == pages.BATCH_PAGES
    assert pa.Table.from_batches(batches)["page_id"].to_pylist() == list(range(300))


def test_scrapes_all_pages_and_preserves_session_batch_size(spark):
    config_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    original_batch_size = spark.conf.get(config_key)
    pages_df = table(
        spark,
        "game_pages",
        [make_game_page(n, str(n), make_box_score()) for n in range(300)],
    )
    assert (
        pages.scrape_and_materialize(pages_df.coalesce(1))
        .filter("reason IS NULL")
        .count()
        == 300
    )
    assert spark.conf.get(config_key) == original_batch_size
