"""Gradient-boosted trees from MLlib, for capturing feature interactions."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsim.defaults import SEED
from pairsim.functions.features import WORD_FEATURES
from pairsim.models.base import NothingToLearn, Round
from pairsim.operators.pairs import is_complete
from pairsim.sources.scratch import cached, use_shared_checkpoints


@dataclass(frozen=True)
class BoostedScorer:
    """Scores sentence pairs with an MLlib pipeline, using only its first `n_trees` trees."""

    pipeline: PipelineModel
    n_trees: int

    def transform(self, dataset: DataFrame) -> DataFrame:
        *feature_stages, gbt_model = self.pipeline.stages
        scored = PipelineModel(feature_stages).transform(dataset)
        if self.n_trees == gbt_model.getNumTrees:
            scored = gbt_model.transform(scored)
            score = F.col("prediction")
        else:
            score = F.lit(0.0)
            for index, tree, weight in zip(
                range(self.n_trees), gbt_model.trees, gbt_model.treeWeights
            ):
                scored = (
                    tree.setFeaturesCol("_features")
                    .setPredictionCol(f"_tree_{index}")
                    .transform(scored)
                )
                score += weight * F.col(f"_tree_{index}")
        return scored.select(
            *dataset.columns, F.when(is_complete(), score).alias("prediction")
        )

    def save(self, spark: SparkSession, folder: str) -> dict:
        self.pipeline.save(f"{folder}/pipeline")
        return {"n_trees": self.n_trees}

    @classmethod
    def load(cls, spark: SparkSession, folder: str, settings: dict) -> "BoostedScorer":
        return cls(PipelineModel.load(f"{folder}/pipeline"), **settings)


@dataclass(frozen=True)
class BoostedTrainer:
    """Trains gradient-boosted trees, adding one tree per round."""

    rounds: int = 5
    learning_rate: float = 0.3
    depth: int = 4
    seed: int = SEED
    features: Mapping[str, str] = field(default_factory=WORD_FEATURES.copy)

    def fit(self, train: DataFrame) -> list[Round]:
        use_shared_checkpoints(train.sparkSession)
        columns = ", ".join(
            f"coalesce({sql}, 0D) AS _{name}" for name, sql in self.features.items()
        )
        feature_stages = [
            SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__"),
            VectorAssembler(
                inputCols=[f"_{name}" for name in self.features], outputCol="_features"
            ),
        ]
        regressor = GBTRegressor(
            featuresCol="_features",
            lossType="absolute",
            maxIter=self.rounds,
            stepSize=self.learning_rate,
            maxDepth=self.depth,
            seed=self.seed,
        )
        with cached(
            PipelineModel(feature_stages).transform(train).select("_features", "label")
        ) as examples:
            if not examples.count():
                raise NothingToLearn
            gbt_model = regressor.fit(examples)
            losses = gbt_model.evaluateEachIteration(examples, "absolute")
        pipeline = PipelineModel([*feature_stages, gbt_model])
        return [
            Round(BoostedScorer(pipeline, n_trees), loss)
            for n_trees, loss in enumerate(losses, start=1)
        ]
