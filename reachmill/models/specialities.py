"""Classifiers that predict missing specialities for users and content.

Every fifth id is held out of training and scored along with the unlabelled rows to measure
prediction accuracy.
"""

from pyspark.ml.feature import HashingTF, Normalizer, RegexTokenizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmill.models.training import predict_class, report_metrics
from reachmill.operators.hot_keys import detect_hot_keys
from reachmill.operators.joins import join_skewed, get_lookup_dimension
from reachmill.operators.rows import drop_null_rows
from reachmill.plans import audience, content
from reachmill.settings import DEFAULTS, Settings
from reachmill.sources.parquet_files import replace_table
from reachmill.sources.tables import SourceLike, Sources
from reachmill.sources.workspace import materialize, resolve_output_folder

HOLDOUT_MODULUS = 5


def speciality_inference(
    spark: SparkSession,
    source: SourceLike,
    out: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Infer a reader's speciality from the specialities of the distinct items they read.

    Users without a speciality are excluded from the speciality reports; this predicts one for them.
    """
    sources = Sources.of(spark, source)
    folder = f"{resolve_output_folder(spark, out)}/speciality_inference"
    profiles = audience.load_profiles(sources, "speciality")
    users = materialize(
        _build_reading_features(sources, settings).join(profiles, "uid")
    )
    is_training = F.isnotnull("speciality") & ~_is_holdout("uid")
    predictions = predict_class(
        users.where(is_training), users.where(~is_training), "speciality", folder
    )
    output_df = predictions.selectExpr(
        "uid",
        "speciality AS known_speciality",
        "predicted AS predicted_speciality",
        "confidence",
    )
    saved = replace_table(output_df, f"{folder}/predictions")
    report_metrics(
        spark,
        folder,
        _compute_accuracy(saved, "known_speciality = predicted_speciality"),
    )
    return saved


def content_speciality_suggest(
    spark: SparkSession, source: SourceLike, out: str | None = None
) -> DataFrame:
    """Suggest a speciality for an item from the full text of its title and body.

    ``label_count`` is the number of specialities that the item already has.
    """
    sources = Sources.of(spark, source)
    folder = f"{resolve_output_folder(spark, out)}/content_speciality_suggest"
    labels = materialize(
        content.collect_speciality_sets(sources["content_terms"], sources["lookups"])
    )
    text = F.concat_ws(" ", "title", "body").alias("text")
    # Tokenization is the expensive step, so repartition to balance it regardless of file sizes.
    texts = (
        sources["content_items"]
        .select(*content.ITEM_KEY, text)
        .repartition(*content.ITEM_KEY)
    )
    items = texts.join(labels, content.ITEM_KEY, "left")
    is_training = F.isnotnull("specialities") & ~_is_holdout("content_id")
    train_df = items.where(is_training).withColumn(
        "speciality", F.explode("specialities")
    )
    # Use binary term frequencies and normalize each vector to unit length, so long bodies do not
    # outweigh the many items that have only a title.
    feature_stages = [
        RegexTokenizer(
            inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{M}\p{N}]+"
        ),
        HashingTF(inputCol="words", outputCol="seen", numFeatures=1 << 15, binary=True),
        Normalizer(inputCol="seen", outputCol="features"),
    ]
    # Complement naive Bayes does not favour the specialities that have the most text.
    scoring_df = items.where(~is_training)
    predictions = predict_class(
        train_df, scoring_df, "speciality", folder, feature_stages, "complement"
    )
    output_df = predictions.selectExpr(
        *content.ITEM_KEY,
        "CAST(coalesce(array_size(specialities), 0) AS bigint) AS label_count",
        "predicted AS suggested_speciality",
        "confidence",
        "array_contains(specialities, predicted) AS among_labels",
    )
    saved = replace_table(output_df, f"{folder}/suggestions")
    report_metrics(spark, folder, _compute_accuracy(saved, "among_labels"))
    return saved.drop("among_labels")


def _build_reading_features(sources: Sources, settings: Settings) -> DataFrame:
    """Build each reader's ``features`` vector of item counts per speciality, ordered by name."""
    speciality_lookup = drop_null_rows(
        get_lookup_dimension(sources["lookups"], "content_specialities", "id", "name"),
        "name",
    )
    names = sorted({row.name for row in speciality_lookup.collect()})
    item_specialities = content.collect_speciality_sets(
        sources["content_terms"], sources["lookups"]
    )
    items = (
        sources["content_items"]
        .select(*content.ITEM_KEY)
        .join(item_specialities, content.ITEM_KEY, "left")
    )
    views = content.extract_page_views(sources["user_activities"], settings.all_types)
    user_items = views.select(*content.ITEM_KEY, "uid").distinct()
    hot_keys = detect_hot_keys(views, content.ITEM_KEY)
    conditions = [
        *(F.array_contains("specialities", name) for name in names),
        F.isnull("specialities"),
    ]
    flags = {f"flag_{index}": condition for index, condition in enumerate(conditions)}
    flagged_items = items.withColumns(flags).drop("specialities")
    features = array_to_vector(F.array(*map(F.count_if, flags))).alias("features")
    return (
        join_skewed(user_items, flagged_items, content.ITEM_KEY, hot=hot_keys, by="uid")
        .groupBy("uid")
        .agg(features)
    )


def _is_holdout(id_col: str) -> Column:
    return F.col(id_col) % HOLDOUT_MODULUS == 0


def _compute_accuracy(predictions: DataFrame, is_correct: str) -> dict:
    metrics = predictions.selectExpr(
        f"count({is_correct}) AS rows", f"avg(int({is_correct})) AS accuracy"
    )
    return metrics.first().asDict()
