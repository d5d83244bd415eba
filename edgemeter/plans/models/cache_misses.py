"""Predict cache misses from features available before a request is served."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from edgemeter.schemas import MESSAGE_ID_COLUMNS, BLANK_VALUES
from edgemeter.sinks.reports import save_report
from edgemeter.sources.access_log import get_requests
from edgemeter.sources.tables import read_table
from edgemeter.workspace import materialize, new_folder

logger = logging.getLogger(__name__)

NUM_FEATURES = 1 << 16

# All request features are categorical and hashed, so unseen values need no special handling.
_FEATURE_EXPRESSIONS = {
    "policy": "concat_ws('|', cache_control, content_type)",
    "channel_policy": "concat_ws('|', sp_channel, cache_control, content_type)",
    "method": "request_method",
    "node": "device_node",
    "tier_policy": "concat_ws('|', substring_index(device_node, '-', 1), cache_control)",
    "variant": "concat_ws('|', contains(request_uri, '?'), http_range != '-', cache_control)",
    "folder": "concat_ws('|', host, substring_index(path, '/', 3))",
}


def build_labelled_requests(messages: DataFrame) -> DataFrame:
    """Build labelled examples from requests with a known cache outcome.

    Each row has the message ID, date, label (``missed``) and hashed features (``traits``).
    """
    features_sql = ", ".join(
        f"hash('{name}', {sql})" for name, sql in _FEATURE_EXPRESSIONS.items()
    )
    return (
        get_requests(messages)
        .filter((col("msec") > 0) & ~col("is_hit").isin(*BLANK_VALUES))
        .selectExpr(
            *MESSAGE_ID_COLUMNS,
            "record_date",
            "NOT cache_hit AS missed",
            f"array({features_sql}) AS traits",
        )
    )


def train(
    examples: DataFrame, model_dir: str, num_features: int = NUM_FEATURES
) -> None:
    """Fit a logistic regression that predicts ``missed`` and save it to a new directory.

    Requests with identical features and label are aggregated into one weighted row, so the
    optimizer iterates over distinct combinations instead of the full log. One featureless row per
    class is added as a prior, which keeps the fit well-defined when a class is absent.
    """
    prior = examples.sparkSession.range(0, 2, 1, 1).selectExpr("id = 1", "array()")
    weighted_examples = materialize(
        examples.select("missed", "traits")
        .union(prior)
        .groupBy("traits", col("missed").cast("double").alias("label"))
        .agg(count("*").alias("weight"))
    )
    hasher = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=num_features
    )
    classifier = LogisticRegression(
        weightCol="weight", regParam=1e-3, standardization=False, maxIter=30, tol=1e-4
    )
    Pipeline(stages=[hasher, classifier]).fit(weighted_examples).save(model_dir)


def score(examples: DataFrame, model_dir: str) -> DataFrame:
    """Apply the saved model and return each message ID, true label and ``miss_probability``."""
    model = PipelineModel.load(model_dir)
    probability = vector_to_array(col("probability"))[1].alias("miss_probability")
    return model.transform(examples).select(*MESSAGE_ID_COLUMNS, "missed", probability)


def compute_roc_auc(predictions: DataFrame) -> float:
    """Compute the area under the ROC curve, with cache misses as the positive class."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="miss_probability")
    return evaluator.evaluate(
        predictions.withColumn("label", col("missed").cast("double"))
    )


def cache_miss_classifier(
    spark: SparkSession, data_dir: str, first_scored_day: str = "2021-11-08"
) -> DataFrame:
    """Train on requests before ``first_scored_day`` and predict miss probabilities for the rest.

    The model is saved and reloaded, as it would be between separate training and scoring jobs. Its
    holdout ROC AUC is saved alongside it.
    """
    examples = materialize(
        build_labelled_requests(read_table(spark, data_dir, "access_log"))
    )
    is_training = col("record_date") < first_scored_day
    model_dir = new_folder(spark, "miss_model")
    train(examples.filter(is_training), model_dir)
    predictions = materialize(score(examples.filter(~is_training), model_dir))
    roc_auc = compute_roc_auc(predictions)
    save_report(
        spark.range(1).select(lit(roc_auc).alias("area_under_roc")),
        f"{model_dir}-quality",
    )
    logger.info("Held-out area under the ROC curve of %s: %.3f", model_dir, roc_auc)
    return predictions
