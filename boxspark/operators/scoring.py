"""Score submitted forms using the stored model that ``validate_forms`` joined to each."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxspark.functions import decisions

PREDICTION_COLUMNS = ("request_id", "model_key", "status", "code", "label", "value")


def with_scores(forms: DataFrame) -> DataFrame:
    """Add the model ``inputs``, ``scores`` and ``best`` score index; null for rejected requests.

    Clustering models score by squared distance to each centroid; other models use linear scores.
    """
    inputs = (
        "if(status = 'ok', transform(slots, slot -> values[slot - 1].number), NULL)"
    )
    scaled = """transform(inputs, (x, i) ->
        if(features[i].scale = 0, 0D, (x - features[i].mean) / features[i].scale))"""

    def sum_over_features(term: str, initial_value: str) -> str:
        return f"aggregate(zip_with(scaled, features, (z, f) -> {term}), {initial_value}, (a, b) -> a + b)"

    scores = f"""if(scaled IS NULL, NULL, transform(features[0].weights, (unused, c) ->
        if(kind = 'clustering', {sum_over_features("pow(z - get(f.weights, c), 2)", "0D")},
                                {sum_over_features("z * get(f.weights, c)", "get(intercepts, c)")})))"""
    best_index = f"""if(kind = 'clustering', {decisions.argmin("scores")},
                                       {decisions.argmax("scores")})"""
    steps = {"inputs": inputs, "scaled": scaled, "scores": scores, "best": best_index}
    for name, expr in steps.items():
        forms = forms.withColumn(name, F.expr(expr))
    return forms


def answers(forms: DataFrame) -> DataFrame:
    """Add ``code``, ``label`` and ``value`` for the predicted cluster, class or number."""
    code = "CASE kind WHEN 'clustering' THEN best WHEN 'classification' THEN get(classes, best) END"
    label = f"""CASE WHEN code IS NULL THEN NULL
                     WHEN kind = 'clustering' THEN {decisions.profile_name("code")}
                     ELSE {decisions.level_name("code")} END"""
    value = f"""CASE kind WHEN 'clustering' THEN sqrt(scores[best])
                     WHEN 'classification' THEN {decisions.softmax_probability("scores", "scores[best]")}
                     ELSE get(scores, 0) END"""
    scored = with_scores(forms).selectExpr("*", f"{code} AS code")
    return scored.selectExpr("*", f"{label} AS label", f"{value} AS value")


def get_rejected_requests(predictions: DataFrame) -> DataFrame:
    """Return the requests that were not scored, with the rejection reason."""
    rejected = predictions.filter("status != 'ok'")
    return rejected.selectExpr("request_id", "model_key", "status AS reason")


def get_class_probabilities(forms: DataFrame) -> DataFrame:
    """Return one row per scored classification request and class, with its probability."""
    classes_sql = "posexplode(if(best IS NULL, NULL, classes)) AS (index, code)"
    return (
        with_scores(forms.filter("kind = 'classification'"))
        .selectExpr("request_id", "scores", "best", classes_sql)
        .selectExpr(
            "request_id",
            "index + 1 AS position",
            "code",
            f"{decisions.level_name('code')} AS label",
            f"{decisions.softmax_probability('scores', 'get(scores, index)')} AS probability",
            "index = best AS predicted",
        )
    )


def compare_to_centre(forms: DataFrame, top_n: int) -> DataFrame:
    """Compare each clustering request's ``top_n`` largest inputs with its unscaled centroid."""
    comparisons_sql = """transform(inputs, (x, i) -> (
        0 - x AS descending, features[i].name AS metric, x AS player_value,
        features[i].mean + features[i].scale * get(features[i].weights, best) AS centre_value))"""
    top_features_sql = f"posexplode(slice(sort_array({comparisons_sql}), 1, {top_n})) AS (index, figure)"
    return (
        with_scores(forms.filter("kind = 'clustering'"))
        .selectExpr("request_id", "best AS cluster", top_features_sql)
        .selectExpr("request_id", "index + 1 AS place", "cluster", "figure.*")
        .drop("descending")
    )
