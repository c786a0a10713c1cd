"""Models with few parameters, applied to DataFrames as Spark SQL expressions."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxspark.functions import decisions
from boxspark.functions.numeric import double_literal, finite_or_null, stable_dispersion
from boxspark.functions.selecting import with_pushdown_barrier
from boxspark.sinks.tables import write_table
from boxspark.sources.literals import create_local_dataframe
from boxspark.sources.tables import SCHEMAS, require_columns


@dataclass(frozen=True)
class Scaler:
    """Standardises features to z-scores. Missing values and features with a scale of 0 map to 0."""

    names: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Scaler":
        """Compute each column's mean, and its population standard deviation after mean imputation."""
        means_sql = ", ".join(f"zeroifnull(avg({name}))" for name in columns)
        scales_sql = ", ".join(
            f"zeroifnull(sqrt({stable_dispersion('var_pop', name)} * try_divide(count({name}), count(*))))"
            for name in columns
        )
        finite_df = df.selectExpr(
            *(f"{finite_or_null(f'double({name})')} AS {name}" for name in columns)
        )
        stats = finite_df.selectExpr(
            f"array({means_sql})", f"array({scales_sql})"
        ).first()
        return cls(tuple(columns), tuple(stats[0]), tuple(stats[1]))

    @property
    def outputs(self) -> tuple[str, ...]:
        return tuple(f"z_{name}" for name in self.names)

    def formulas(self) -> list[str]:
        """Return the SQL expressions that compute the ``outputs`` columns."""
        exprs = []
        for name, output, mean, scale in zip(
            self.names, self.outputs, self.means, self.scales
        ):
            z_score = f"({finite_or_null(name)} - {double_literal(mean)}) / {double_literal(scale)}"
            exprs.append(
                f"coalesce({z_score}, 0D) AS {output}" if scale else f"0D AS {output}"
            )
        return exprs

    def transform(self, df: DataFrame) -> DataFrame:
        """Validate that ``df`` has every feature column, then add the ``outputs`` columns."""
        require_columns(df, self.names, "the model")
        return df.selectExpr("*", *self.formulas())

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = list(zip(self.names, self.means, self.scales))
        return create_local_dataframe(
            spark, rows, "feature string, mean double, scale double"
        )


@dataclass(frozen=True, eq=False)
class StoredModel:
    """One row of the model store. ``weights`` has a row per centre or class, in z-score space."""

    key: str
    kind: str
    scaler: Scaler
    weights: np.ndarray
    intercepts: list[float] | None = None
    classes: list[int] | None = None
    config: str | None = None

    @classmethod
    def load(cls, store_df: DataFrame, key: str) -> "StoredModel":
        row = store_df.filter(F.col("model_key") == key).first()
        if row is None or not row.features:
            raise LookupError(f"the model store holds no model {key!r}")
        names, means, scales, weights = zip(*row.features)
        scaler = Scaler(names, means, scales)
        weight_matrix = np.array(weights).T
        return cls(
            key,
            row.kind,
            scaler,
            weight_matrix,
            row.intercepts,
            row.classes,
            row.config,
        )

    def save(self, spark: SparkSession, path: str) -> DataFrame:
        """Write and return a model store with only this model, using a default form config if unset."""
        scaler = self.scaler
        features = list(
            zip(scaler.names, scaler.means, scaler.scales, self.weights.T.tolist())
        )
        fields = [
            {"id": name, "model_col": name, "default": mean}
            for name, mean, *_ in features
        ]
        config = self.config or json.dumps({"Model Name": self.key, "Metrics": fields})
        row = (self.key, config, self.kind, features, self.intercepts, self.classes)
        return write_table(
            create_local_dataframe(spark, [row], SCHEMAS["model_store"]), path
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the z-scores, the nearest centre as ``cluster`` and the ``distance`` to it."""
        squared_distances = squared_distances_sql(self.scaler.outputs, self.weights)
        return (
            self.scaler.transform(df)
            .selectExpr("*", with_pushdown_barrier({"_squares": squared_distances}))
            .selectExpr(
                "* EXCEPT (_squares)",
                f"{decisions.argmin('_squares')} AS cluster",
                "sqrt(array_min(_squares)) AS distance",
            )
        )

    def classify(self, df: DataFrame) -> DataFrame:
        """Add the most probable class as ``level``, and its ``probability``."""
        scores_sql = ", ".join(
            f"{double_literal(intercept)} + {dot_product_sql(self.scaler.outputs, weights)}"
            for intercept, weights in zip(self.intercepts, self.weights)
        )
        class_codes_sql = ", ".join(map(str, self.classes))
        predicted_code = f"get(array({class_codes_sql}), {decisions.argmax('_scores')})"
        return (
            self.scaler.transform(df)
            .selectExpr(
                *df.columns, with_pushdown_barrier({"_scores": f"array({scores_sql})"})
            )
            .selectExpr(
                *df.columns,
                f"{decisions.level_name(predicted_code)} AS level",
                f"{decisions.softmax_probability('_scores', 'array_max(_scores)')} AS probability",
            )
        )


def dot_product_sql(columns: Sequence[str], weights: Sequence[float]) -> str:
    """Build SQL for the dot product of the columns with constant weights."""
    return " + ".join(
        f"{name} * {double_literal(w)}" for name, w in zip(columns, weights)
    )


def squared_distances_sql(columns: Sequence[str], points: np.ndarray) -> str:
    """Build SQL for an array of the squared distances from the columns to each of ``points``."""
    distance_exprs = (
        " + ".join(
            f"pow({name} - {double_literal(x)}, 2)" for name, x in zip(columns, point)
        )
        for point in points
    )
    return f"array({', '.join(distance_exprs)})"
