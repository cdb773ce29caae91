"""Infer review sentiment from comment text, including for reviews without a score."""

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallhouse.model.catalog import open_model
from stallhouse.operators.keys import get_conflict_free_rows
from stallhouse.prediction.delivery import CUTOFF
from stallhouse.session import materialize

_TOKEN_PATTERN = r"[\p{L}\p{Nd}]+|\p{So}"
# Terms are hashed into this many features, so model size is independent of vocabulary size.
_FEATURE_COUNT = 2**16
_SMOOTHING = 0.05


def _with_term_features(reviews: DataFrame) -> DataFrame:
    """Add `features`: hashed binary indicators for the full message's words, emoji and bigrams."""
    tokens = F.regexp_extract_all(
        F.lower("review_comment_message"), F.lit(_TOKEN_PATTERN), 0
    )
    bigrams_df = NGram(n=2, inputCol="words", outputCol="pairs").transform(
        reviews.withColumn("words", tokens)
    )
    hashing_tf = HashingTF(
        numFeatures=_FEATURE_COUNT, binary=True, inputCol="terms", outputCol="features"
    )
    return hashing_tf.transform(
        bigrams_df.withColumn("terms", F.concat("words", "pairs"))
    )


def infer_sentiment(staged_reviews: DataFrame, cutoff: date) -> DataFrame:
    """Train on labelled reviews created before the cutoff and classify all other commented reviews.

    Review ids with conflicting rows are skipped. Without training data, all predictions are `Neutral`.
    """
    commented_reviews = staged_reviews.filter("has_review_comment").select(
        "review_id",
        "review_comment_message",
        "review_sentiment",
        "review_creation_date",
    )
    reviews = materialize(get_conflict_free_rows(commented_reviews, ["review_id"]))
    is_training = (
        f"review_creation_date < DATE '{cutoff}' AND review_sentiment != 'Unknown'"
    )
    train_df = reviews.filter(is_training)
    scoring_df = reviews.filter(f"({is_training}) IS NOT TRUE")
    classes = sorted(train_df.agg(F.collect_set("review_sentiment")).first()[0]) or [
        "Neutral"
    ]
    if len(classes) > 1:
        label = F.array_position(F.lit(classes), F.col("review_sentiment")) - 1
        labelled_df = _with_term_features(train_df).withColumn("label", label)
        model = NaiveBayes(smoothing=_SMOOTHING).fit(labelled_df)
        scoring_df = model.transform(_with_term_features(scoring_df))
    else:
        scoring_df = scoring_df.withColumn("prediction", F.lit(0))
    prediction = F.get(F.lit(classes), F.expr("INT(prediction)")).alias(
        "predicted_sentiment"
    )
    return scoring_df.select("review_id", "review_sentiment", prediction)


def review_comment_sentiment(
    spark: SparkSession, folder: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict sentiment from comment text for recent, undated and unscored reviews."""
    return infer_sentiment(open_model(spark, folder)["stg_reviews"], cutoff)
