"""Naive Bayes error classifier on hashed tokens, trained on caller-supplied categories."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    avg,
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
    upper,
)

from martlet.operators.errors.records import error_category

# Feature hashing keeps the model size fixed regardless of vocabulary size.
_NUM_FEATURES = 2**15


def train_classifier(events: DataFrame) -> PipelineModel | None:
    """Fit a classifier on the labelled rows of deduplicated ``events``, or return None if none."""
    labelled = _with_tokens(events.filter(isnotnull("category"))).select(
        "category", "words"
    )
    indexer = StringIndexer(inputCol="category", outputCol="label").fit(labelled)
    if not indexer.labels:
        return None
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_category", labels=indexer.labels
    )
    classifier = NaiveBayes(smoothing=0.1, probabilityCol="", rawPredictionCol="")
    return Pipeline(stages=[hashing_tf, classifier, label_decoder]).fit(
        indexer.transform(labelled)
    )


def classify(events: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``predicted_category`` using only the error type and message. Requires no shuffle."""
    if model is None:
        return events.withColumn("predicted_category", lit(None).cast("string"))
    return model.transform(_with_tokens(events)).select(
        *events.columns, "predicted_category"
    )


def evaluate_classifier(predictions: DataFrame) -> DataFrame:
    """Return one row with the accuracy of the model and of the keyword rules on labelled events."""
    label = col("category")
    return predictions.filter(label.isNotNull()).agg(
        count("*").alias("held_out_rows"),
        avg((col("predicted_category") == label).cast("int")).alias("model_accuracy"),
        avg((error_category(lower("message")) == label).cast("int")).alias(
            "keyword_accuracy"
        ),
    )


def _with_tokens(events: DataFrame) -> DataFrame:
    """Add ``words``: the alphabetic tokens of the full message, plus a token for the error type."""
    # Normalise to uppercase: lowercasing would not match 'ß' to 'SS' in all-caps messages.
    text = upper(coalesce("message", lit("")))
    words = regexp_extract_all(text, lit(r"\p{L}+"), 0)
    return events.withColumn(
        "words", array_append(words, concat(lit("type:"), "error_type"))
    )
