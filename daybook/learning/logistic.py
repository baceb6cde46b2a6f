"""Logistic regression with a fallback for empty or single-class training data."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_L2_PENALTY = 1e-3
# Floating-point sums across partitions vary slightly between runs; rounding keeps results reproducible.
_ROUNDING_DIGITS = 6


def fit_predict_probability(
    scoring_df: DataFrame, training_df: DataFrame, feature_columns: Sequence[str]
) -> DataFrame:
    """Fit a model on `training_df` and add the predicted `probability` of the boolean `label` to `scoring_df`.

    Iteratively reweighted least squares needs only a few passes over `training_df`, which should be
    materialized. If it does not contain both classes, every row is assigned its smoothed base rate.
    """
    total_count, positive_count = training_df.selectExpr(
        "count(*)", "count_if(label)"
    ).first()
    if positive_count in (0, total_count):
        return scoring_df.withColumn(
            "probability", F.lit((positive_count + 1) / (total_count + 2))
        )
    assembler = VectorAssembler(inputCols=list(feature_columns), outputCol="features")
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=_L2_PENALTY, predictionCol="probability", tol=1e-4
    )
    model = estimator.fit(
        assembler.transform(
            training_df.withColumn("label", F.col("label").cast("double"))
        )
    )
    scored = model.transform(assembler.transform(scoring_df))
    return scored.withColumn(
        "probability", F.round("probability", _ROUNDING_DIGITS)
    ).drop("features")
