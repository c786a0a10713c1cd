import numpy as np
import pytest

from boxspark.operators import describe
from boxspark.operators.correlation import compute_correlations
from boxspark.sources.literals import create_local_dataframe

COLUMN_NAMES = ("wide", "tied", "constant", "single", "empty", "partly_flat", "sparse")


@pytest.fixture(scope="module")
def columns():
    rng = np.random.default_rng(2)
    heavy_tailed = rng.standard_t(2, 600) + 1e6
    heavy_tailed[:3] = np.nan, np.inf, -np.inf
    in_first_third = np.arange(600) < 200
    values = (
        heavy_tailed,
        rng.integers(0, 4, 600) * 0.1,
        np.full(600, 0.1),
        np.where(np.arange(600) == 9, 2.5, np.nan),
        np.full(600, np.nan),
        np.where(in_first_third, 0.3, rng.normal(1e5, 1, 600)),
        np.where(in_first_third, heavy_tailed + rng.normal(size=600), np.nan),
    )
    return dict(zip(COLUMN_NAMES, values))


@pytest.fixture(scope="module")
def frame(spark, columns):
    rows = [
        *np.column_stack(list(columns.values())).tolist(),
        [None] * len(COLUMN_NAMES),
    ]
    return create_local_dataframe(
        spark, rows, ", ".join(f"{name} double" for name in COLUMN_NAMES)
    ).repartition(5)


def filter_finite(values):
    return values[np.isfinite(values)]


def test_summary_matches_numpy_when_partitioned(frame, columns, as_if_huge):
    stats = {
        row.metric: tuple(row)[1:]
        for row in describe.summary(frame, COLUMN_NAMES).collect()
    }
    assert stats.pop("empty") == (0, *[None] * 7)
    assert stats.pop("single") == (1, 2.5, None, *[2.5] * 5)
    assert stats["constant"][1:3] == (0.1, 0.0)
    for name, row in stats.items():
        x = filter_finite(columns[name])
        quartiles = np.quantile(x, (0, 0.25, 0.5, 0.75, 1))
        assert row == pytest.approx(
            (len(x), x.mean(), x.std(ddof=1), *quartiles), rel=1e-10
        )


def test_whiskers_end_at_most_extreme_values_within_iqr_fences(frame, columns):
    stats = {
        row.metric: tuple(row)[5:]
        for row in describe.compute_box_plot_stats(frame, COLUMN_NAMES).collect()
    }
    x = filter_finite(columns["wide"])
    q1, q3 = np.quantile(x, (0.25, 0.75))
    is_low_outlier = x < q1 - 1.5 * (q3 - q1)
    is_high_outlier = x > q3 + 1.5 * (q3 - q1)
    assert stats["wide"] == (
        x[~is_low_outlier].min(),
        x[~is_high_outlier].max(),
        is_low_outlier.sum(),
        is_high_outlier.sum(),
    )
    assert stats["empty"] == (None, None, 0, 0)


def test_histograms_keep_empty_bins_and_skip_empty_columns(frame):
    histograms_pdf = (
        describe.compute_histograms(frame, COLUMN_NAMES, 6)
        .toPandas()
        .sort_values("bin")
    )
    counts = histograms_pdf.groupby("metric").n.apply(list)
    assert "empty" not in counts
    assert counts["constant"] == [600, 0, 0, 0, 0, 0]
    assert [n > 0 for n in counts["tied"]] == [True, False, True, False, True, True]


def test_correlations_use_pairwise_complete_rows(spark, frame, columns):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "40")
    try:
        correlations = compute_correlations(frame, COLUMN_NAMES).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(correlations) == len(COLUMN_NAMES) ** 2
    for a, b, n, r in correlations:
        both_finite = np.isfinite(columns[a]) & np.isfinite(columns[b])
        x = columns[a][both_finite]
        y = columns[b][both_finite]
        has_variance = len(set(x)) > 1 and len(set(y)) > 1
        assert (n, r) == (
            len(x),
            pytest.approx(np.corrcoef(x, y)[0, 1]) if has_variance else None,
        )


def test_approximate_quantile_rank_error_is_below_one_percent(spark):
    df = spark.range(300_000).selectExpr(
        "1 AS season", "double(id) AS x", "double('nan') AS y"
    )
    x, y = sorted(describe.estimate_quantiles(df, "season", ["x", "y"]).collect())
    ranks = [300_000 * fraction for fraction in (1, 1 / 4, 1 / 3, 1 / 2, 2 / 3, 3 / 4)]
    assert tuple(x)[2:] == pytest.approx(ranks, abs=1500)
    assert tuple(y)[2:] == (0, *[None] * 5)
