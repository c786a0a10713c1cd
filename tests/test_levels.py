import numpy as np
import pytest
from pyspark.ml import PipelineModel

from boxspark.columns import LEVELS, LEVEL_FEATURES, LEVEL_SCORES
from boxspark.ml import classifiers
from boxspark.ml.levels import with_levels, with_test_flag
from boxspark.plans import levels
from boxspark.sources.tables import read_table
from tests.builders import collect_sorted_rows, table, write_tables
from tests.compare import assert_same_rows


def make_seasons(ratings, **stats):
    return [
        {"row_id": i, "val": val} | {name: values[i] for name, values in stats.items()}
        for i, val in enumerate(ratings)
    ]


def test_tied_ratings_share_a_level_and_missing_ratings_are_dropped(spark):
    rows = make_seasons([1.0, 1.0, 1.0, 4.0, 9.0, None, float("nan"), float("inf")])
    labelled_df = with_levels(table(spark, "player_seasons", rows))
    assert collect_sorted_rows(
        labelled_df, "val", "level", "level_code", "cut_low", "cut_high"
    ) == [
        *[(1.0, "bajo", 1, 1.0, 3.0)] * 3,
        (4.0, "alto", 0, 1.0, 3.0),
        (9.0, "alto", 0, 1.0, 3.0),
    ]


def test_stratified_split_holds_out_20_percent_regardless_of_row_order(spark):
    level_expr = "CASE WHEN id < 2 THEN 'alto' WHEN id < 15 THEN 'bajo' ELSE 'medio' END AS level"
    df = spark.range(500_015).selectExpr("id AS row_id", level_expr)
    test_df = with_test_flag(df).where("is_test")
    level_counts = collect_sorted_rows(
        test_df.groupBy("level").count(), "level", "count"
    )
    assert level_counts == [("bajo", 3), ("medio", 100_000)]
    assert test_df.selectExpr("avg(row_id)").first()[0] == pytest.approx(
        250_000, rel=0.01
    )
    assert (
        with_test_flag(df.repartition(3)).where("is_test").exceptAll(test_df).isEmpty()
    )


def test_missing_values_are_imputed_from_training_rows_only(spark, tmp_path):
    points = [None, float("nan"), *map(float, range(28))]
    tables_dir = write_tables(
        tmp_path, player_seasons=make_seasons(range(30), pts=points)
    )
    dataset_pdf = (
        levels.level_training_set(spark, tables_dir, tables_dir)
        .toPandas()
        .set_index("row_id")
    )
    train_mean = dataset_pdf.query("not is_test and row_id > 1").pts.mean()
    assert dataset_pdf.loc[[0, 1, 9], "pts"].tolist() == pytest.approx(
        [train_mean, train_mean, 7]
    )
    assert dataset_pdf.loc[[0, 9], "n_filled"].tolist() == [10, 9]
    fill_values = dict(spark.read.parquet(f"{tables_dir}/fill_values").collect())
    assert fill_values == pytest.approx(
        dict.fromkeys(LEVEL_FEATURES, 0) | {"pts": train_mean}
    )


@pytest.fixture(scope="module")
def trained(run_jobs):
    classifier_jobs = (
        getattr(levels, f"level_{name}") for name in classifiers.CLASSIFIERS
    )
    return run_jobs(*classifier_jobs, levels.level_model_comparison)


@pytest.mark.parametrize(
    ("name", "accuracy"),
    [("tree", 0.75), ("forest", 0.8), ("neural_net", 0.82), ("svm", 0.78)],
)
def test_classifier_meets_accuracy_threshold_on_test_set(
    spark, medium_tables, trained, name, accuracy
):
    predictions_df, output_dir = trained[getattr(levels, f"level_{name}")]
    predictions_pdf = predictions_df.toPandas()
    probabilities = predictions_pdf[list(LEVEL_SCORES)].to_numpy()
    np.testing.assert_allclose(probabilities.sum(axis=1), 1)
    assert predictions_pdf.predicted.tolist() == [
        LEVELS[code] for code in probabilities.argmax(axis=1)
    ]
    test_accuracy = (predictions_pdf.predicted == predictions_pdf.level)[
        predictions_pdf.is_test
    ].mean()
    assert test_accuracy >= accuracy
    report_df = spark.read.parquet(f"{output_dir}/{name}/class_report")
    assert report_df.where("label = 'accuracy'").first().f1 == pytest.approx(
        test_accuracy
    )

    raw_df = read_table(spark, medium_tables, "player_seasons").join(
        predictions_df, "row_id", "semi"
    )
    rescored_df = classifiers.predict(
        PipelineModel.load(f"{output_dir}/{name}/model"), raw_df.drop("val")
    )
    columns = ("row_id", "predicted", *LEVEL_SCORES)
    assert_same_rows(rescored_df.select(*columns), predictions_df.select(*columns))


def test_model_comparison_matches_saved_predictions(spark, trained):
    comparison_df, output_dir = trained[levels.level_model_comparison]
    comparison_rows = comparison_df.collect()
    predictions_by_model = (
        spark.read.parquet(f"{output_dir}/test_predictions").toPandas().groupby("model")
    )
    assert sorted(row.model for row in comparison_rows) == sorted(
        classifiers.CLASSIFIERS
    )
    for row in comparison_rows:
        predictions_pdf = predictions_by_model.get_group(row.model)
        assert (
            row.n_test == len(predictions_pdf) == pytest.approx(row.n_rows / 5, abs=2)
        )
        assert row.accuracy == pytest.approx(
            (predictions_pdf.actual == predictions_pdf.predicted).mean(), abs=5e-4
        )
        assert row.f1_macro >= 0.75
        assert min(row.auc_micro, row.auc_macro) >= 0.85


def test_feature_importance_ranks_points_high_and_defensive_rating_low(
    spark, medium_tables
):
    importance_pdf = levels.level_feature_importance(spark, medium_tables).toPandas()
    for _, model_pdf in importance_pdf.set_index("feature").groupby("model"):
        assert model_pdf.importance.sum() == pytest.approx(1)
        assert model_pdf.place["pts"] <= 2 and model_pdf.place["der"] > 3


def test_classifiers_handle_empty_class_caused_by_tied_ratings(spark):
    ratings = [0.0] * 40 + [9.0] * 10
    split = classifiers.Split.of(
        table(spark, "player_seasons", make_seasons(ratings, pts=ratings))
    )
    for name in ("tree", "svm"):
        predictions_df = classifiers.predict(
            classifiers.fit_classifier(name, split), split.rows
        )
        assert set(collect_sorted_rows(predictions_df, "level", "predicted")) == {
            ("alto", "alto"),
            ("bajo", "bajo"),
        }
