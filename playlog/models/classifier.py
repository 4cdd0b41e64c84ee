"""Shared logistic regression classifier for binary predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit


def with_probability(
    df: DataFrame,
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    reg_param: float,
) -> DataFrame:
    """Add the ``probability`` of a boolean label using logistic regression on numeric features.

    If ``train_df`` lacks either class, no model can be fitted and every row gets the
    Laplace-smoothed base rate.
    """
    num_examples, num_positives = train_df.agg(count("*"), count_if(label_col)).first()
    if num_positives in (0, num_examples):
        return df.withColumn(
            "probability", lit((num_positives + 1) / (num_examples + 2))
        )
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    labeled_df = assembler.transform(train_df).withColumn(
        "label", col(label_col).cast("double")
    )
    model = LogisticRegression(
        probabilityCol="chances", regParam=reg_param, tol=1e-4
    ).fit(labeled_df)
    scored_df = model.transform(assembler.transform(df))
    return scored_df.select(
        *df.columns, vector_to_array("chances")[1].alias("probability")
    )
