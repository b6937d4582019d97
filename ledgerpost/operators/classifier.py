"""Binary classification with Spark ML logistic regression."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerpost.operators.windows import build_global_group, running


def train(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> PipelineModel:
    """Fit a logistic regression to a boolean label. Requires at least one row and numeric, non-null features."""
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    regression = LogisticRegression(
        regParam=1e-3, maxIter=30, tol=1e-4, family="binomial"
    )
    return Pipeline(stages=[assembler, regression]).fit(
        train_df.withColumn("label", F.col(label_col).cast("double"))
    )


def probability(model: PipelineModel | None) -> Column:
    """Return the predicted probability as an expression that needs no feature vector, or 0.5 if there is no model."""
    if model is None:
        return F.lit(0.5)
    assembler, regression = model.stages
    weights = regression.coefficients.toArray().tolist()
    terms = [
        F.col(name) * weight for name, weight in zip(assembler.getInputCols(), weights)
    ]
    return 1 / (1 + F.exp(-sum(terms, F.lit(regression.intercept))))


def evaluate_predictions(
    predictions: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Return one row of metrics: row count, positive rate, mean probability, Brier score and ROC AUC."""
    label = F.col(label_col)
    score = F.col(probability_col)
    score_stats = predictions.groupBy(score.alias("step")).agg(
        F.count_if(label).alias("yes"),
        F.count_if(~label).alias("no"),
        F.sum(score).alias("expected"),
        F.sum(F.pow(score - label.cast("double"), 2)).alias("squared_error"),
    )
    ranked = (
        build_global_group(score_stats, ["step"])
        .with_columns(no_so_far=running(F.sum, F.col("no")))
        .rows
    )
    row_count = F.sum("yes") + F.sum("no")
    return ranked.withColumn("beaten", F.col("no_so_far") - F.col("no") / 2).agg(
        F.coalesce(row_count, F.lit(0)).alias("rows"),
        F.try_divide(F.sum("yes"), row_count).alias("outcome_share"),
        F.try_divide(F.sum("expected"), row_count).alias("mean_probability"),
        F.try_divide(F.sum("squared_error"), row_count).alias("brier_score"),
        F.try_divide(
            F.expr("sum(yes * beaten)"), F.expr("double(sum(yes)) * sum(no)")
        ).alias("area_under_roc"),
    )


def smoothed_rate(
    successes: Column, trials: Column, prior: Column | float, prior_weight: float
) -> Column:
    """Return ``successes / trials`` smoothed towards ``prior`` by ``prior_weight`` pseudo-counts. Nulls count as 0."""
    return (F.coalesce(successes, F.lit(0)) + prior * F.lit(prior_weight)) / (
        F.coalesce(trials, F.lit(0)) + prior_weight
    )


def log_odds(probability: Column) -> Column:
    clipped = F.least(F.greatest(probability, F.lit(1e-4)), F.lit(1 - 1e-4))
    return F.log(clipped / (1 - clipped))
