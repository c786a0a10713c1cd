import numpy as np
import pytest

from boxspark.columns import PROFILE_FEATURES
from boxspark.ml import separation
from boxspark.ml.blocks import Vectors
from boxspark.ml.kmeans import fit_kmeans
from boxspark.ml.models import Scaler, StoredModel
from boxspark.ml.separation import Clustering
from boxspark.ml.spectral import assign_spectral_clusters
from boxspark.operators.describe import compute_group_profiles
from boxspark.plans import profiles, season_files
from boxspark.sources.literals import create_local_dataframe
from boxspark.sources.tables import read_table
from tests.builders import read_csv_lines, collect_sorted_rows, write_tables


def make_points_df(spark, points, clusters=None):
    labels = np.zeros(len(points), int) if clusters is None else np.array(clusters)
    rows = list(
        zip(range(len(points)), labels.tolist(), *np.array(points, float).T.tolist())
    )
    return create_local_dataframe(
        spark, rows, "row_id bigint, cluster int, x double, y double"
    ).repartition(3)


def compute_pairwise_distances(left, right):
    return np.stack([np.linalg.norm(left - point, axis=1) for point in right], axis=1)


def silhouettes(distances, labels):
    membership = labels[:, None] == np.unique(labels)
    sizes = membership.sum(axis=0)
    sums = distances @ membership
    intra_dist = sums[membership] / np.maximum(membership @ sizes - 1, 1)
    inter_dist = np.where(membership, np.inf, sums / sizes).min(axis=1)
    return np.where(
        membership @ sizes > 1,
        (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist),
        0,
    )


def to_sorted_pandas(df, *keys):
    return df.toPandas().sort_values(list(keys or ["row_id"]), ignore_index=True)


def compute_z_scores(pdf, scaler):
    z = (pdf[list(scaler.names)].to_numpy(float) - scaler.means) / scaler.scales
    return np.where(np.isfinite(z), z, 0)


@pytest.fixture(scope="module")
def vectors(spark, medium_tables):
    features_pdf = to_sorted_pandas(profiles.profile_features(spark, medium_tables))
    return features_pdf[list(PROFILE_FEATURES)].to_numpy()


def test_constant_and_null_features_scale_to_zero(spark):
    rows = [(0.1, None, value) for value in (1.0, 3.0, None, float("inf"))] * 3
    df = create_local_dataframe(
        spark, rows, "a double, b double, c double"
    ).repartition(5)
    scaler = Scaler.fit(df, "abc")
    scaled = sorted(set(collect_sorted_rows(scaler.transform(df), *scaler.outputs)))
    np.testing.assert_allclose(scaled, [(0, 0, -(2**0.5)), (0, 0, 0), (0, 0, 2**0.5)])


def test_constant_columns_have_zero_variance_across_partitions(spark):
    columns = [f"c{i}" for i in range(1, 20)]
    constant_exprs = (
        f"{i / 10}D + 0 * id AS {name}" for i, name in enumerate(columns, 1)
    )
    df = spark.range(0, 148, numPartitions=3).selectExpr(
        "1 AS cluster", *constant_exprs
    )
    assert set(Scaler.fit(df, columns).scales) == {0}
    assert set(
        collect_sorted_rows(compute_group_profiles(df, "cluster", columns), "z")
    ) == {(None,)}


def test_kmeans_finds_rare_points_among_many_duplicates(spark):
    points = [(0, 0)] * 3000 + [(1, 0), (0, 2), (5, 5)]
    with Vectors.of(make_points_df(spark, points), "xy", 1) as cached_vectors:
        assert sorted(map(tuple, fit_kmeans(cached_vectors, 4, 3))) == sorted(
            set(points)
        )
        assert set(map(tuple, fit_kmeans(cached_vectors, 6, 3))) == set(points)


def test_spectral_clustering_separates_concentric_rings(spark):
    angles = np.random.default_rng(0).uniform(0, 2 * np.pi, 1500)
    radii = np.where(np.arange(1500) % 3, 3.0, 1.0) + np.sin(np.arange(1500)) / 4
    rings_df = make_points_df(
        spark, np.column_stack([np.cos(angles), np.sin(angles)]) * radii[:, None]
    )
    result_df = assign_spectral_clusters(rings_df, "xy", 2, 0).selectExpr(
        "row_id % 3 = 0 AS inner", "cluster"
    )
    assert sorted(row.cluster for row in result_df.distinct().collect()) == [0, 1]


def test_spectral_clustering_finds_small_distant_cluster(spark, tmp_path):
    rng = np.random.default_rng(2)
    true_labels = np.repeat(range(4), [6000, 6000, 6000, 12])
    centres = rng.normal(scale=[[4], [4], [4], [15]], size=(4, len(PROFILE_FEATURES)))
    points = rng.normal(centres[true_labels]).tolist()
    rows = [
        dict(zip(PROFILE_FEATURES, point), row_id=n) for n, point in enumerate(points)
    ]
    result_df = profiles.profile_spectral(
        spark, write_tables(tmp_path, player_seasons=rows)
    )
    label_pairs = {
        (true_labels[row_id], cluster)
        for row_id, cluster in collect_sorted_rows(result_df, "row_id", "cluster")
    }
    assert sorted(cluster for _, cluster in label_pairs) == [0, 1, 2, 3]


def test_silhouette_is_exact_for_small_datasets(spark):
    points = np.array([(0, 0), (0, 0), (1, 0), (4, 4), (5, 3), (9, 0.0)])
    labels = [0, 0, 0, 2, 2, 7]
    exact = silhouettes(compute_pairwise_distances(points, points), np.array(labels))
    result_df = Clustering(make_points_df(spark, points, labels), "xy").silhouettes()
    means = (exact.mean(), exact[:3].mean(), exact[3:5].mean(), 0)
    expected = list(zip((-1, 0, 2, 7), (6, 3, 2, 1), means))
    np.testing.assert_allclose(
        collect_sorted_rows(result_df, "cluster", "n", "silhouette"), expected
    )


def test_silhouette_estimate_is_robust_to_unsampled_outlier(spark, monkeypatch):
    monkeypatch.setattr(separation, "ANCHORS", 300)
    labels = np.arange(4000) % 2
    points = np.random.default_rng(1).normal(size=(4000, 2)) + 3 * labels[:, None]
    points[0] = 3000
    exact = silhouettes(compute_pairwise_distances(points, points), labels)
    result_df = Clustering(make_points_df(spark, points, labels), "xy").silhouettes()
    expected = [(-1, exact.mean()), (0, exact[::2].mean()), (1, exact[1::2].mean())]
    np.testing.assert_allclose(
        collect_sorted_rows(result_df, "cluster", "silhouette"), expected, atol=0.02
    )


def test_scores_are_undefined_for_single_cluster_or_zero_variance(spark):
    single_cluster = Clustering(make_points_df(spark, [(0, 0), (2, 0)]), "xy")
    assert (*single_cluster.scores(), single_cluster.squared_silhouette()) == (
        2,
        1,
        2.0,
        0.0,
        None,
        None,
        None,
    )
    assert collect_sorted_rows(
        single_cluster.silhouettes(), "cluster", "silhouette"
    ) == [(-1, None), (0, None)]
    zero_variance = Clustering(
        make_points_df(spark, [(0.1, 0.7)] * 9 + [(3, 0)] * 2, [0] * 9 + [1] * 2), "xy"
    )
    assert (*zero_variance.scores()[-2:], zero_variance.squared_silhouette()) == (
        None,
        0.0,
        1.0,
    )


def test_stored_model_scores_and_refit_match_brute_force(spark, medium_tables):
    model = StoredModel.load(read_table(spark, medium_tables, "model_store"), "roles")
    z = compute_z_scores(
        to_sorted_pandas(read_table(spark, medium_tables, "player_seasons")),
        model.scaler,
    )
    labels = compute_pairwise_distances(z, model.weights).argmin(axis=1)
    distances = compute_pairwise_distances(z, z)
    centroids = np.array([z[labels == c].mean(axis=0) for c in range(4)])
    dist_to_centroid = np.linalg.norm(z - centroids[labels], axis=1)
    within_ss = (dist_to_centroid**2).sum()
    between_ss = ((centroids[labels] - z.mean(axis=0)) ** 2).sum()
    scatter = np.array([dist_to_centroid[labels == c].mean() for c in range(4)])
    centroid_distances = compute_pairwise_distances(centroids, centroids) + np.diag(
        [np.inf] * 4
    )
    davies_bouldin_ratios = np.add.outer(scatter, scatter) / centroid_distances
    validity_indices = (
        between_ss / 3 / (within_ss / (len(z) - 4)),
        davies_bouldin_ratios.max(axis=1).mean(),
    )
    assert tuple(
        profiles.profile_quality(spark, medium_tables).first()
    ) == pytest.approx(
        (
            len(z),
            4,
            within_ss,
            between_ss,
            *validity_indices,
            silhouettes(distances**2, labels).mean(),
        )
    )
    estimate = (
        profiles.profile_silhouette(spark, medium_tables).where("cluster = -1").first()
    )
    assert estimate.silhouette == pytest.approx(
        silhouettes(distances, labels).mean(), abs=0.005
    )

    centres = model.weights
    for _ in range(20):
        assignments = compute_pairwise_distances(z, centres).argmin(axis=1)
        centres = np.array([z[assignments == c].mean(axis=0) for c in range(4)])
    refit_pdf = to_sorted_pandas(profiles.profile_refit(spark, medium_tables))
    assert refit_pdf.old_cluster.tolist() == labels.tolist()
    assert (
        refit_pdf.cluster.tolist()
        == compute_pairwise_distances(z, centres).argmin(axis=1).tolist()
    )
    np.testing.assert_allclose(
        refit_pdf.distance, compute_pairwise_distances(z, centres).min(axis=1)
    )


@pytest.fixture(scope="module")
def fitted(run_jobs):
    return run_jobs(
        profiles.profile_kmeans, profiles.profile_model_sweep, profiles.profile_test_set
    )


def test_kmeans_converges_to_four_compact_clusters(spark, vectors, fitted):
    result_df, output_dir = fitted[profiles.profile_kmeans]
    result_pdf = to_sorted_pandas(result_df)
    centres = StoredModel.load(
        spark.read.parquet(f"{output_dir}/profile_model"), "profiles"
    ).weights
    assert (
        result_pdf.cluster.tolist()
        == compute_pairwise_distances(vectors, centres).argmin(axis=1).tolist()
    )
    means = np.array([vectors[result_pdf.cluster == c].mean(axis=0) for c in range(4)])
    assert np.linalg.norm(means - centres, axis=1).max() <= 0.01
    assert (result_pdf.distance**2).sum() <= 0.52 * (vectors**2).sum()
    assert len(read_csv_lines(output_dir / "clustered_dataset")) == len(result_pdf) + 1


def test_model_sweep_scores_written_clusters_and_selects_best(spark, vectors, fitted):
    result_df, output_dir = fitted[profiles.profile_model_sweep]
    scores = result_df.collect()
    clusters_by_method = to_sorted_pandas(
        spark.read.parquet(f"{output_dir}/sweep_clusters")
    ).groupby("method")
    distances = compute_pairwise_distances(vectors, vectors)
    assert len(scores) == 3
    for row in scores:
        labels = clusters_by_method.get_group(row.method).cluster
        assert row.sizes == labels.value_counts().tolist() and len(row.sizes) == 4
        exact = silhouettes(distances, labels.to_numpy()).mean()
        assert row.silhouette == pytest.approx(exact, abs=0.005)
        assert row.silhouette > 0.1
        assert row.best == (row.silhouette == max(other.silhouette for other in scores))


def test_unseen_data_uses_scaler_pca_and_centroids_from_training(
    spark, medium_tables, vectors, fitted
):
    _, singular_values, components = np.linalg.svd(vectors, full_matrices=False)
    components = np.array(
        [component * np.sign(max(component, key=abs)) for component in components[:2]]
    )
    train_pca_pdf = to_sorted_pandas(profiles.profile_pca(spark, medium_tables))
    np.testing.assert_allclose(
        train_pca_pdf[["pc1", "pc2"]], vectors @ components.T, atol=1e-9
    )
    np.testing.assert_allclose(
        train_pca_pdf.share2, singular_values[1] ** 2 / (singular_values**2).sum()
    )

    keys = ("path", "row_index")
    result_df, output_dir = fitted[profiles.profile_test_set]
    predictions_pdf = to_sorted_pandas(result_df, *keys)
    model = StoredModel.load(
        spark.read.parquet(f"{output_dir}/profile_model"), "profiles"
    )
    test_pdf = to_sorted_pandas(
        season_files.build_test_set(spark, medium_tables), *keys
    )
    z = compute_z_scores(test_pdf, model.scaler)
    np.testing.assert_allclose(
        predictions_pdf[["pc1", "pc2"]], z @ components.T, atol=1e-9
    )
    np.testing.assert_allclose(
        predictions_pdf.distance,
        compute_pairwise_distances(z, model.weights).min(axis=1),
    )
    assert (
        predictions_pdf.n_filled.tolist()
        == test_pdf[list(PROFILE_FEATURES)].isna().sum(axis=1).tolist()
    )
