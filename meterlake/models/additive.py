"""Linear models over numeric and categorical features, fitted with MLlib on aggregated trips and scored in plain SQL.

Trips with identical features are aggregated into one weighted row before fitting, so the cost of an optimizer pass does
not grow with the trip count. The result is a coefficient table with one effect per factor level, joined when scoring.

``factors`` maps each categorical feature name to its SQL expression.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.operators.lookup import Lookup
from meterlake.sources.literals import literal_table
from meterlake.sources.scratch import materialize_with_metric
from meterlake.sources.tables import Table

NULL_LEVEL = "(null)"

_INTERCEPT = "intercept"
_MODEL_SCHEMA = "term string, level string, effect double"


def factor_level_columns(factors: Mapping[str, str]) -> list[Column]:
    """Return one string column per factor, aliased to the factor's name. Null is treated as a separate level."""
    return [
        F.expr(f"coalesce(string({expr}), '{NULL_LEVEL}')").alias(name)
        for name, expr in factors.items()
    ]


@dataclass(frozen=True)
class AdditiveModel:
    """A coefficient table of ``effect`` per ``term`` and ``level``. The intercept and numeric terms have null levels."""

    effects: DataFrame

    @classmethod
    def fit(
        cls,
        estimator: LinearRegression | LogisticRegression,
        train_df: DataFrame,
        factors: Mapping[str, str],
        numeric_cols: Sequence[str],
        prior_weight: float,
        untrained: float,
    ) -> "AdditiveModel":
        """Fit on rows containing :func:`factor_level_columns`, ``numeric_cols``, a ``label`` and a ``weight``.

        A ridge penalty of strength ``prior_weight`` prevents overfitting on rare levels.
        If the training data is empty, return an intercept-only model with the value ``untrained``.
        """
        spark = train_df.sparkSession
        metrics = F.struct(F.sum("weight"), *(F.collect_set(name) for name in factors))
        train_df, (total_weight, *seen_levels) = materialize_with_metric(
            train_df, metrics
        )
        if not total_weight:
            return cls(
                literal_table(spark, [(_INTERCEPT, None, untrained)], _MODEL_SCHEMA)
            )
        terms = [
            (name, level)
            for name, levels in zip(factors, seen_levels)
            for level in sorted(levels)
        ]
        encoder = CountVectorizerModel.from_vocabulary(
            [f"{name}={level}" for name, level in terms], "terms", "levels"
        )
        assembler = VectorAssembler(
            inputCols=[*numeric_cols, "levels"], outputCol="features"
        )
        terms_df = train_df.withColumn(
            "terms", F.array(*(F.expr(f"'{name}=' || {name}") for name in factors))
        )
        estimator.setParams(
            weightCol="weight",
            regParam=prior_weight / total_weight,
            standardization=False,
        )
        model = estimator.fit(assembler.transform(encoder.transform(terms_df)))

        effect_keys = [*((name, None) for name in (_INTERCEPT, *numeric_cols)), *terms]
        effects = zip(
            effect_keys,
            [model.intercept, *model.coefficients.toArray().tolist()],
            strict=True,
        )
        return cls(
            literal_table(
                spark, [(*key, effect) for key, effect in effects], _MODEL_SCHEMA
            )
        )

    @classmethod
    def load(cls, table: Table) -> "AdditiveModel":
        """Load a model written by :meth:`save`."""
        return cls(table.read())

    def save(self, table: Table) -> None:
        """Save the effects as a plain table, overwriting its contents."""
        table.overwrite(self.effects)

    def with_total(self, df: DataFrame, factors: Iterable[str]) -> DataFrame:
        """Add the linear predictor ``total`` from the numeric and factor columns. Unseen levels contribute zero."""
        coefs = dict(
            self.effects.where("level IS NULL").select("term", "effect").collect()
        )
        total = sum(
            (coef * F.col(term) for term, coef in coefs.items() if term != _INTERCEPT),
            coefs[_INTERCEPT],
        )
        effects, joined = Lookup.of(self.effects), df
        for name in factors:
            factor_lookup = effects.where(F.col("term") == name).select(
                **{name: "level", f"{name}_effect": "effect"}
            )
            joined = factor_lookup.join_to(joined, [name])
            total = total + F.coalesce(f"{name}_effect", F.lit(0.0))
        return joined.select(*df.columns, F.lit(total).alias("total"))
