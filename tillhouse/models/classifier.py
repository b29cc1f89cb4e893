"""Training and evaluation helpers for binary classifiers."""

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, exp, lit

from tillhouse.functions.money import ratio
from tillhouse.operators.ordered import Ordered, running_sum
from tillhouse.scratch import stage


def fit_logistic_regression(
    df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression and return the predicted probability as a column expression over ``features``.

    If the training data doesn't contain both classes, no model can be fitted, so return the constant
    probability given by Laplace's rule of succession.
    """
    feature_array = array(*(feature.cast("double") for feature in features))
    train_df = stage(
        df.select(feature_array.alias("features"), label.cast("double").alias("label"))
    )
    row_count, positive_count = train_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if positive_count in (0, row_count):
        return lit((positive_count + 1) / (row_count + 2))
    vectors = train_df.withColumn("features", array_to_vector("features"))
    model = LogisticRegression(regParam=0.001, tol=1e-5).fit(vectors)
    terms = (
        feature * float(weight)
        for feature, weight in zip(features, model.coefficients.toArray())
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def compute_roc_auc(
    predictions: DataFrame, label_col: str, score_cols: Mapping[str, str]
) -> DataFrame:
    """Compute the exact ROC AUC of each named score column, as rows of ``measure`` and ``value``.

    AUC is the probability that a positive example scores higher than a negative one, with ties counting as half.
    """
    columns = [
        col(column).cast("double").alias(metric)
        for metric, column in score_cols.items()
    ]
    counts = (
        predictions.unpivot(label_col, columns, "measure", "score")
        .groupBy("measure", "score")
        .agg(
            count_if(label_col).alias("positives"),
            count_if(~col(label_col)).alias("negatives"),
        )
    )
    ranked = Ordered.of(counts, ["measure"], ["score"]).with_columns(
        negatives_so_far=running_sum("negatives")
    )
    u_statistic = F.sum(
        col("positives") * (col("negatives_so_far") - col("negatives") / 2)
    )
    return ranked.rows.groupBy("measure").agg(
        ratio(ratio(u_statistic, F.sum("positives")), F.sum("negatives")).alias("value")
    )
