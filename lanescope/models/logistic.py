"""Logistic regression, fitted by MLlib and applied as a plain column expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, lit, when

from lanescope.operators.materialize import materialize

LABEL_COLUMN = "label"


def fit_logistic_regression(
    examples: DataFrame,
    feature_columns: Sequence[str],
    reg_param: float = 0,
    tolerance: float = 1e-6,
) -> Column:
    """Fit a model of the boolean ``label`` and return its predicted probability as a column expression.

    The expression applies to any DataFrame that has the feature columns. It is null if the training set is empty.
    """
    if examples.isEmpty():
        return lit(None).cast("double")
    features = array_to_vector(
        array(*[col(name).cast("double") for name in feature_columns])
    )
    training_df = examples.select(
        features.alias("features"), col(LABEL_COLUMN).cast("double")
    )
    model = LogisticRegression(
        family="binomial", regParam=reg_param, tol=tolerance, maxIter=200
    ).fit(training_df)
    terms = [
        col(name).cast("double") * weight
        for name, weight in zip(feature_columns, model.coefficients.toArray().tolist())
    ]
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def evaluate_holdout(
    holdout_df: DataFrame, probability: Column, baseline: str
) -> DataFrame:
    """Evaluate a model on a labeled holdout set, returning one row with example and positive counts and the ROC AUC.

    ``baseline_auc`` is the AUC when the examples are ranked by the ``baseline`` column alone. An AUC is null unless
    both classes are present.
    """
    scores = {"model_auc": probability, "baseline_auc": col(baseline).cast("double")}
    scored_df = materialize(
        holdout_df.withColumns(scores).select(col(LABEL_COLUMN).cast("double"), *scores)
    )
    example_count = count("*")
    positive_count = count_if(col(LABEL_COLUMN) == 1)

    def compute_auc(score_column: str) -> Column:
        auc = BinaryClassificationEvaluator(rawPredictionCol=score_column).evaluate(
            scored_df.dropna(subset=score_column)
        )
        return when(
            (positive_count > 0) & (positive_count < count(score_column)), auc
        ).alias(score_column)

    return scored_df.agg(
        example_count.alias("examples"),
        positive_count.alias("positives"),
        *map(compute_auc, scores)
    )
