"""Helpers for training, saving and evaluating classifiers."""

import logging
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import FeatureHasher, IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmill.functions.codes import translate
from reachmill.sources.files import HadoopPath
from reachmill.sources.workspace import materialize

log = logging.getLogger(__name__)

# Spark's block k-means solver fails when duplicate points yield fewer than k initial centroids.
K_MEANS_SOLVER = "row"


def predict_probability(
    train_df: DataFrame,
    scoring_df: DataFrame,
    features: Sequence[str],
    label_col: str,
    folder: str,
) -> DataFrame:
    """Fit and save a logistic regression, and add the positive-class probability as ``chance``.

    All features are categorical, so the training data is aggregated to one weighted row per
    combination, and each optimiser iteration costs the same at any data volume. Unseen or null
    categories have zero weight. If the training data lacks either class of the 0/1 label, the
    mean label is used as a constant prediction.
    """
    weighted_df = materialize(train_df.groupBy(*features, label_col).count())
    (mean_label,) = weighted_df.selectExpr(
        f"coalesce(sum({label_col} * count) / sum(count), 0.0D)"
    ).first()
    if mean_label in (0.0, 1.0):
        _save_model(scoring_df.sparkSession, None, folder, constant=mean_label)
        return scoring_df.withColumn("chance", F.lit(mean_label))

    feature_cols = list(features)
    hasher = FeatureHasher(
        inputCols=feature_cols,
        categoricalCols=feature_cols,
        outputCol="features",
        numFeatures=1 << 14,
    )
    regression = LogisticRegression(
        labelCol=label_col, weightCol="count", regParam=1e-3, tol=1e-4
    )
    model = Pipeline(stages=[hasher, regression]).fit(weighted_df)
    _save_model(scoring_df.sparkSession, model, folder, features=feature_cols)
    # Score with the reloaded model. A freshly fitted regression references its session through its
    # training summary, and cannot be serialized once that session has observed metrics.
    model = PipelineModel.load(f"{folder}/model")
    probability = vector_to_array(F.col("probability"))[1].alias("chance")
    return model.transform(scoring_df).select(*scoring_df.columns, probability)


def predict_class(
    train_df: DataFrame,
    scoring_df: DataFrame,
    label_col: str,
    folder: str,
    feature_stages: Sequence[Transformer] = (),
    model_type: str = "multinomial",
) -> DataFrame:
    """Fit and save a naive Bayes model, and add the ``predicted`` label and its ``confidence``.

    ``feature_stages`` must produce the ``features`` column unless the input already has it. Labels
    are names from the lookups, so their cardinality is low. Training is a single aggregation.
    """
    labels = sorted(name for (name,) in train_df.select(label_col).distinct().collect())
    if len(labels) < 2:
        constant_label = labels[0] if labels else None
        _save_model(scoring_df.sparkSession, None, folder, constant=constant_label)
        return scoring_df.withColumns(
            {
                "predicted": F.lit(constant_label).cast("string"),
                "confidence": F.lit(1.0 if labels else None).cast("double"),
            }
        )

    label_index = translate(
        label_col, {name: float(index) for index, name in enumerate(labels)}
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=labels
    )
    classifier = NaiveBayes(
        labelCol="label_index", smoothing=0.01, modelType=model_type
    )
    stages = [*feature_stages, classifier, label_decoder]
    model = Pipeline(stages=stages).fit(train_df.withColumn("label_index", label_index))
    _save_model(scoring_df.sparkSession, model, folder, labels=labels)
    confidence = F.array_max(vector_to_array(F.col("probability"))).alias("confidence")
    return model.transform(scoring_df).select(
        *scoring_df.columns, "predicted", confidence
    )


def compute_ranking_metrics(
    scored: DataFrame, score_col: str, label_col: str
) -> dict[str, float | None]:
    """Compute the area under the ROC curve, the mean score and the mean label.

    Scores are binned to four decimal places, so at most 10,001 rows are collected to the driver.
    """
    bins = scored.groupBy(F.round(score_col, 4)).agg(
        F.count("*"), F.sum(label_col), F.sum(score_col)
    )
    num_rows = num_positives = 0
    concordant_pairs = score_sum = 0.0
    for _, bin_count, bin_positives, bin_score_sum in sorted(bins.collect()):
        concordant_pairs += bin_positives * (
            num_rows - num_positives + (bin_count - bin_positives) / 2
        )
        num_rows = num_rows + bin_count
        num_positives = num_positives + bin_positives
        score_sum = score_sum + bin_score_sum
    num_pairs = num_positives * (num_rows - num_positives)
    return {
        "rows": num_rows,
        "area_under_roc": concordant_pairs / num_pairs if num_pairs else None,
        "mean_score": score_sum / num_rows if num_rows else None,
        "mean_label": num_positives / num_rows if num_rows else None,
    }


def report_metrics(spark: SparkSession, folder: str, metrics: dict) -> None:
    """Log the metrics and write them to ``quality.json``."""
    HadoopPath(spark, f"{folder}/quality.json").write_json(metrics)
    log.info("held-out quality of %s: %s", folder, metrics)


def _save_model(
    spark: SparkSession, model: PipelineModel | None, folder: str, **metadata
) -> None:
    """Save the model, if any, and write its metadata to ``model.json``.

    ``trained`` records whether the saved model is from this run or a constant fallback was used.
    """
    if model is not None:
        model.write().overwrite().save(f"{folder}/model")
    HadoopPath(spark, f"{folder}/model.json").write_json(
        {"trained": model is not None, **metadata}
    )
