"""Apply a scorer to sentence pairs."""

from typing import Protocol

from pyspark.sql import Column, DataFrame

from pairsim.functions.columns import quote_column_names


class Model(Protocol):
    """Interface shared by this package's fitted scorers and MLlib models."""

    def transform(self, dataset: DataFrame) -> DataFrame:
        """Add a `prediction` to every row."""


Scorer = Column | Model


def score_pairs(pairs: DataFrame, scorer: Scorer) -> DataFrame:
    """Add `prediction` using a column expression or a model. All input rows are preserved."""
    if isinstance(scorer, Column):
        return pairs.withColumn("prediction", scorer.cast("double"))
    unscored = pairs.drop("prediction")
    return scorer.transform(unscored).select(
        *quote_column_names(unscored.columns), "prediction"
    )
