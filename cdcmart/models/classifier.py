"""A persisted logistic regression model with features defined as column expressions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit

from cdcmart.storage.scratch import eager_checkpoint, checkpoint_with_metric

MAX_EXAMPLES = 10_000_000


def as_vector(features: Sequence[Column]) -> Column:
    return array_to_vector(array(*(feature.cast("double") for feature in features)))


@dataclass(frozen=True)
class Classifier:
    """Binary classifier saved at `path`. `outcome` names the boolean label column, `probability` the output."""

    features: Sequence[Column]
    outcome: str
    probability: str
    path: str

    def train(self, train_df: DataFrame, max_examples: int = MAX_EXAMPLES) -> None:
        """Fit and save the model on exact feature values, downsampling to about `max_examples` if needed.

        Duplicate examples are aggregated into weighted rows before fitting. A pseudocount of 0.5 per
        class is added as a prior, which keeps the fit defined when examples are few or all identical.
        """
        feature_array = array(*(feature.cast("double") for feature in self.features))
        examples_df, row_count = checkpoint_with_metric(
            train_df.select(feature_array, col(self.outcome).cast("double")), count("*")
        )
        examples_df = examples_df.sample(
            min(1.0, max_examples / max(row_count, 1)), seed=0
        ).withColumn("weight", lit(1.0))
        zero_features = lit([0.0] * len(self.features))
        prior_df = train_df.sparkSession.range(0, 2, 1, 1).select(
            zero_features, col("id").cast("double"), lit(0.5)
        )
        weighted_df = eager_checkpoint(
            examples_df.union(prior_df)
            .toDF("cell", "label", "weight")
            .groupBy("cell", "label")
            .agg(F.sum("weight").alias("weight"))
            .sortWithinPartitions("cell", "label")
            .withColumn("features", array_to_vector(col("cell")))
        )
        LogisticRegression(weightCol="weight", regParam=1e-4, tol=1e-5, maxIter=50).fit(
            weighted_df
        ).save(self.path)

    def score(self, df: DataFrame) -> DataFrame:
        """Load the saved model and add its predicted probability to each row."""
        model = LogisticRegressionModel.load(self.path)
        scored_df = model.transform(df.withColumn("features", as_vector(self.features)))
        return scored_df.select(
            *df.columns, vector_to_array(col("probability"))[1].alias(self.probability)
        )

    def area_under_roc(self, scored_df: DataFrame) -> float:
        """Compute ROC AUC with probabilities rounded to three decimal places."""
        score = F.round(self.probability, 3)
        label = col(self.outcome).cast("double")
        counts_df = scored_df.groupBy(
            score.alias("rawPrediction"), label.alias("label")
        ).count()
        return BinaryClassificationEvaluator(weightCol="count", numBins=0).evaluate(
            counts_df
        )
