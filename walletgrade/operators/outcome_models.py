"""Models trained on liquidation outcomes: component weights, score calibration and a risk model.

The input is a score table with the ``later_liquidated`` label added by ``history.with_outcomes``.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletgrade.functions.numbers import sql_double
from walletgrade.operators.skew import Slices
from walletgrade.scorecard import COMPONENTS, REPAYMENT_PENALTY, Weights
from walletgrade.session import create_local_dataframe
from walletgrade.storage.scratch import stage
from walletgrade.storage.tables import Table

INTERCEPT = "intercept"

# SQL expressions for the risk model's predictors. All are in [0, 1] and relative to the population
# on their scoring date, so a model trained on one date can be applied to the next.
RISK_PREDICTORS = {
    "health": "health_score",
    "trust": "trust_score",
    "risk": "risk_score",
    "raw_score": "raw_score",
    "ever_liquidated": "ever_liquidated",
    "low_repayment": REPAYMENT_PENALTY.condition,
    "has_borrowed": "raw_borrows_usd > 0",
    "unpaid_share": "1 - greatest(repayment_ratio, 0D)",
}
_COMPONENT_PREDICTORS = {name: f"{name}_score" for name in COMPONENTS}


@dataclass(frozen=True)
class LogisticModel:
    """Coefficients and intercept of a logistic regression that predicts future liquidation."""

    coefficients: Mapping[str, float]

    @property
    def saw_both_outcomes(self) -> bool:
        """Whether the training data contained both classes.

        If not, the intercept is infinite and the model always predicts the observed class.
        """
        return math.isfinite(self.coefficients[INTERCEPT])

    @classmethod
    def fit(cls, outcomes: DataFrame, predictors: Mapping[str, str]) -> LogisticModel:
        """Fit an L2-regularised logistic regression.

        Minimises the summed log loss plus half the squared coefficients, excluding the intercept.
        """
        columns = [f"double({sql}) AS {name}" for name, sql in predictors.items()]
        labelled = outcomes.selectExpr("double(later_liquidated) AS label", *columns)
        training = stage(labelled, "training", {"positives": "count_if(label = 1)"})
        positives = training.measures["positives"]
        if positives in (0, training.rows):
            intercept = math.inf if positives else -math.inf
            return cls({INTERCEPT: intercept, **dict.fromkeys(predictors, 0.0)})
        # Spark minimises the mean loss, so the penalty is also divided by the number of wallets.
        estimator = LogisticRegression(
            regParam=1 / training.rows, standardization=False, tol=1e-8
        )
        assembler = VectorAssembler(inputCols=list(predictors), outputCol="features")
        model = estimator.fit(assembler.transform(training.frame))
        coefficients = zip(
            predictors, model.coefficients.toArray().tolist(), strict=True
        )
        return cls({INTERCEPT: model.intercept, **dict(coefficients)})

    def probability(self, predictors: Mapping[str, str]) -> Column:
        """Return a column expression for the predicted probability of liquidation."""
        terms = {INTERCEPT: "1", **predictors}
        logit = " + ".join(
            f"{sql_double(self.coefficients[name])} * double({sql})"
            for name, sql in terms.items()
        )
        return F.expr(f"1 / (1 + exp(-({logit})))")

    def save(self, spark: SparkSession, path: str) -> None:
        """Overwrite the table at ``path`` with the coefficients."""
        df = create_local_dataframe(
            spark, self.coefficients.items(), "term string, coefficient double"
        )
        Table(spark, path).replace(df.coalesce(1))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LogisticModel:
        """Load the model saved at ``path``."""
        return cls(dict(Table(spark, path).read().collect()))


def learn_weights(outcomes: DataFrame) -> tuple[DataFrame, Weights | None]:
    """Fit a model of *not* being liquidated and return its component coefficients and weights.

    Weights are the coefficients clipped at zero and normalised to sum to 1, or ``None`` if no
    coefficient is positive. Coefficients are also null unless both classes are present.
    """
    model = LogisticModel.fit(outcomes, _COMPONENT_PREDICTORS)
    # Negate the coefficients to model the opposite outcome.
    negated = {
        term: -value
        for term, value in model.coefficients.items()
        if model.saw_both_outcomes
    }
    clipped = {name: max(negated.get(name, 0.0), 0.0) for name in COMPONENTS}
    total = sum(clipped.values())
    weights = {name: value / total for name, value in clipped.items()} if total else {}
    rows = [(term, negated.get(term), weights.get(term)) for term in model.coefficients]
    schema = "term string, coefficient double, weight double"
    return create_local_dataframe(outcomes.sparkSession, rows, schema), weights or None


def calibrate_scores(outcomes: DataFrame) -> DataFrame:
    """Map each score to a liquidation probability using non-increasing isotonic regression."""
    by_score = outcomes.groupBy("score").agg(
        F.count("*").alias("wallets"),
        F.sum("later_liquidated").alias("later_liquidated"),
    )
    observed = stage(by_score, "outcomes-by-score")
    if not observed.rows:
        return observed.frame.withColumn("probability", F.lit(0.0))
    training = observed.frame.selectExpr(
        "*", "double(score) AS features", "later_liquidated / wallets AS label"
    )
    estimator = IsotonicRegression(
        isotonic=False, weightCol="wallets", predictionCol="probability"
    )
    return estimator.fit(training).transform(training).drop("features", "label")


def compare_rankings(predictions: DataFrame) -> DataFrame:
    """Compare ``probability`` and the baseline ``score`` as predictors of liquidation by ROC AUC.

    ``auc`` counts tied pairs as half and is null unless both classes are present.
    Concordant pairs are counted within each slice of the ranking, then across slice totals.
    """
    risk_by_ranking = "map('model', probability, 'score', -double(score))"
    class_counts = stage(
        predictions.selectExpr(
            "later_liquidated", f"explode({risk_by_ranking}) AS (ranking, danger)"
        )
        .groupBy("ranking", "danger")
        .agg(
            F.sum("later_liquidated").alias("bad"),
            F.expr("sum(1 - later_liquidated) AS good"),
        ),
        "tallies",
    )
    lower_risk_negatives = "sum(good) OVER (PARTITION BY slice, ranking ORDER BY danger) - good / 2 AS safer"
    prior_slice_negatives = (
        "double(sum(good) OVER (PARTITION BY ranking ORDER BY slice) - good) AS earlier"
    )
    return (
        Slices.of(class_counts.frame, ["ranking", "danger"], class_counts.rows)
        .one_per_task()
        .selectExpr("*", lower_risk_negatives)
        .groupBy("slice", "ranking")
        .agg(
            *map(
                F.expr,
                ("sum(bad) AS bad", "sum(good) AS good", "sum(bad * safer) AS pairs"),
            )
        )
        .selectExpr("*", prior_slice_negatives)
        .groupBy("ranking")
        .agg(
            F.expr("sum(bad + good) AS wallets"),
            F.expr("sum(bad) AS later_liquidated"),
            F.expr(
                "try_divide(sum(pairs + bad * earlier), double(sum(bad)) * sum(good)) AS auc"
            ),
        )
    )
