"""Predict a basket's return probability with logistic regression on its itemsets, channel and size."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    exp,
    explode,
    format_string,
    lit,
    log2,
    lower,
    size,
    trim,
)

from cartloom.functions.itemsets import format_itemset
from cartloom.functions.thresholds import FractionLike
from cartloom.operators.containment import match_itemsets
from cartloom.operators.mining import mine_baskets
from cartloom.sources.tables import create_small_table
from cartloom.sources.versions import VersionedTable
from cartloom.staging import cached, checkpoint, lookup


@dataclass(frozen=True)
class ReturnModel:
    """Logistic model in which the log-odds of a return are the intercept plus the basket's feature weights."""

    weights: DataFrame
    """``feature``, its ``weight`` and, for itemset features, its ``items``."""

    intercept: float

    @classmethod
    def fit(
        cls,
        baskets: DataFrame,
        min_support: FractionLike,
        floor: int = 5,
        penalty: float = 0.6,
    ) -> ReturnModel:
        """Fit the model on baskets with a non-null ``returned`` label.

        L1 regularization keeps only the most predictive features. Its strength is
        ``penalty / sqrt(n_baskets)``, so it decreases along with the sampling noise.
        """
        with cached(baskets.filter(col("returned").isNotNull())) as labelled:
            mined = mine_baskets(labelled, min_support, floor=floor)
            n_returned = labelled.filter("returned").count()
            if 0 < n_returned < mined.n_baskets:
                features = _build_features(labelled, mined.itemsets, "returned")
                weights, intercept = _fit_logistic_regression(
                    features, penalty / math.sqrt(mined.n_baskets)
                )
            else:
                weights, intercept = [], math.log(
                    (n_returned + 1) / (mined.n_baskets - n_returned + 1)
                )
        itemsets = mined.itemsets.select(
            format_itemset("items").alias("feature"), "items"
        )
        weights_df = create_small_table(
            baskets.sparkSession, "feature string, weight double", weights
        )
        return cls(weights_df.join(itemsets, "feature", "left"), intercept)

    def save(self, path: str) -> None:
        """Save the model, including its itemsets, as a new version at ``path``."""
        VersionedTable(self.weights.sparkSession, path).commit(
            {"weights": self.weights}, intercept=self.intercept
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ReturnModel:
        """Load the latest model version from ``path``."""
        table = VersionedTable(spark, path)
        version = table.latest()
        return cls(table.read("weights", version), version.notes["intercept"])

    def score(self, baskets: DataFrame) -> DataFrame:
        """Predict the ``probability`` of a return for each basket."""
        itemsets = self.weights.select("items").dropna()
        log_odds = self.intercept + coalesce(F.sum("weight"), lit(0.0))
        return (
            _build_features(baskets, itemsets)
            .join(lookup(self.weights.drop("items")), "feature", "left")
            .groupBy("basket_id")
            .agg((1 / (1 + exp(-log_odds))).alias("probability"))
        )


def _build_features(
    baskets: DataFrame, itemsets: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return one row per basket and ``feature``: its matching itemsets, its channel and its size bucket."""
    matches = match_itemsets(
        baskets.select("basket_id", "items", *extra_cols), itemsets.select("items")
    )
    channel = concat_ws("=", lit("channel"), lower(trim("channel")))
    size_bucket = format_string("size=2^%d", F.floor(log2(size("items"))))
    basket_features = baskets.select(
        "basket_id", *extra_cols, explode(array(channel, size_bucket))
    )
    return matches.select(
        "basket_id", *extra_cols, format_itemset("items").alias("feature")
    ).union(basket_features)


def _fit_logistic_regression(
    features: DataFrame, reg_param: float
) -> tuple[list[tuple[str, float]], float]:
    """Fit an L1-regularized model and return the nonzero ``(feature, weight)`` pairs and the intercept."""
    label = col("returned").cast("int").alias("label")
    examples = checkpoint(
        features.groupBy("basket_id", label).agg(collect_list("feature").alias("words"))
    )
    n_features = examples.select(explode("words")).distinct().count()
    vectorizer = CountVectorizer(
        inputCol="words", outputCol="features", vocabSize=n_features
    ).fit(examples)
    regression = LogisticRegression(
        regParam=reg_param, elasticNetParam=1.0, maxIter=40, tol=1e-5
    )
    model = regression.fit(vectorizer.transform(examples))
    weights = zip(vectorizer.vocabulary, model.coefficients.toArray().tolist())
    return [(feature, weight) for feature, weight in weights if weight], model.intercept
