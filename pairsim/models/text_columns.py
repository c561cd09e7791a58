"""A scorer for records with any number of text columns, passed as a single `texts` array.

The additive model sums a curve for each text's length, curves for pairwise text overlap, and weights for a few
keywords. Columns holding a rater, topic or source can therefore contribute as much as columns holding sentences.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsim.functions.features import contains_word_feature, text_list_features
from pairsim.functions.numbers import round_metric
from pairsim.functions.text import words
from pairsim.models.additive import AdditiveScorer, AdditiveTrainer
from pairsim.models.base import Round

MAX_KEYWORDS = 32
MAX_KEYWORD_LENGTH = 100

# Records with a keyword must differ from the rest by this many standard errors, which under one word in a million does
# by chance. Its square is also the minimum record count, so a few outlier labels cannot produce a keyword.
KEYWORD_MIN_Z_SCORE = 5


@dataclass(frozen=True, kw_only=True)
class TextColumnsScorer(AdditiveScorer):
    """Additive scorer that stores the ordered source columns of `texts` and the other required input columns."""

    text_columns: Sequence[str]
    dropped_columns: Sequence[str]


def select_keywords(
    train: DataFrame, max_keywords: int = MAX_KEYWORDS
) -> list[tuple[int, str]]:
    """Return the (index in `texts`, word) pairs whose presence best predicts `label`, using all records.

    Labels are compared on a log scale to reduce the influence of outliers.
    """
    rows = train.select(
        "texts", (F.signum("label") * F.log1p(F.abs("label"))).alias("level")
    )
    n, mean, variance = rows.agg(
        F.count("*"), F.avg("level"), F.var_pop("level")
    ).first()
    if not variance:
        return []
    doc_freq = F.count("*")
    z_squared = F.try_divide(
        doc_freq * (F.avg("level") - mean) ** 2 * n, (n - doc_freq) * variance
    )
    ranked_keywords = (
        rows.select("level", F.posexplode("texts").alias("place", "text"))
        .select(
            "level", "place", F.explode(F.array_distinct(words("text"))).alias("word")
        )
        .filter(F.length("word") <= MAX_KEYWORD_LENGTH)
        .groupBy("place", "word")
        .agg(z_squared.alias("evidence"), doc_freq.alias("uses"))
        .filter(F.least("evidence", "uses") >= KEYWORD_MIN_Z_SCORE**2)
        .orderBy(round_metric("evidence").desc(), "place", "word")
    )
    return sorted((row.place, row.word) for row in ranked_keywords.take(max_keywords))


@dataclass(frozen=True)
class TextColumnsTrainer:
    """Trainer for records with `texts` and a finite `label`. `curves` sets the rounds, learning rate and knots."""

    text_columns: Sequence[str]
    dropped_columns: Sequence[str] = ()
    curves: AdditiveTrainer = AdditiveTrainer()
    max_cues: int = MAX_KEYWORDS

    def fit(self, train: DataFrame) -> list[Round]:
        keyword_features = {
            f"cue_{i}": contains_word_feature(*keyword)
            for i, keyword in enumerate(select_keywords(train, self.max_cues))
        }
        trainer = replace(
            self.curves,
            features=text_list_features(len(self.text_columns)) | keyword_features,
            straight=list(keyword_features),
        )
        column_config = {
            "text_columns": list(self.text_columns),
            "dropped_columns": list(self.dropped_columns),
        }
        return [
            Round(
                TextColumnsScorer(**vars(result.scorer), **column_config),
                result.train_loss,
            )
            for result in trainer.fit(train)
        ]
