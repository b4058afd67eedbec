"""Personal-versus-business classification learned from reviewer tags.

Labels: per tagged message the majority of its reviewers' answers; on a tie
the answer of the latest tag, then "personal".  Features: lower-cased letter
words of the body, hashed into a fixed-size presence vector, so the feature
space does not grow with the vocabulary.  Model: L2-regularised logistic
regression, trained with distributed L-BFGS passes over the labelled rows.

A share of the labelled messages is held out by a hash of the message id,
chosen without looking at labels; the hold-out accuracy is reported and the
model then scores every message.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailstats.functions import text as T
from mailstats.operators.joins import join_checked

HOLDOUT_SHARE = 0.25
NUM_FEATURES = 1 << 18
REG_PARAM = 0.1


def message_labels(tags: DataFrame) -> DataFrame:
    """One label per file_id: majority answer, ties to the latest tag, then true."""
    return tags.groupBy("file_id").agg(
        F.sum(F.col("personal").cast("int")).alias("n_true"),
        F.sum((~F.col("personal")).cast("int")).alias("n_false"),
        F.max(F.struct("tagged_at", "personal")).alias("latest"),
    ).select(
        F.col("file_id").alias("msg_id"),
        F.when(F.col("n_true") > F.col("n_false"), F.lit(True))
        .when(F.col("n_true") < F.col("n_false"), F.lit(False))
        .otherwise(F.col("latest.personal")).alias("label"),
    )


def _features(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    return messages.select(
        "msg_id", *(keep or []), F.lower(T.strip_headers(F.col("text"))).alias("body"),
        F.abs(F.xxhash64(F.lit(31), F.col("msg_id")).cast("double")).alias("split_key"))


def _pipeline() -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="body", outputCol="words", pattern="[^a-z]+", minTokenLength=2),
        HashingTF(inputCol="words", outputCol="features", numFeatures=NUM_FEATURES, binary=True),
        LogisticRegression(featuresCol="features", labelCol="y", regParam=REG_PARAM, maxIter=100),
    ])


@dataclass
class TrainedClassifier:
    model: PipelineModel
    holdout_accuracy: float | None
    n_train: int
    n_holdout: int


def train_personal_classifier(messages: DataFrame, tags: DataFrame,
                              holdout_share: float = HOLDOUT_SHARE) -> TrainedClassifier:
    """Fit on the labelled messages outside the hold-out and measure
    accuracy on the hold-out.  The hold-out boundary is an approximate
    quantile (1% rank error) of the split hash over labelled messages, so
    its share is within one point of ``holdout_share``."""
    # Labels cover a small share of messages: broadcast them after a size
    # check so message bodies are not shuffled to meet them.
    labelled = join_checked(_features(messages), message_labels(tags), "msg_id", "inner").withColumn(
        "y", F.col("label").cast("double"))
    cut = labelled.approxQuantile("split_key", [holdout_share], 0.01)
    if not cut:
        raise ValueError("no labelled messages to learn from")
    holdout = labelled.where(F.col("split_key") <= cut[0])
    train = labelled.where(F.col("split_key") > cut[0])
    model = _pipeline().fit(train)
    scored = model.transform(holdout).select(
        (F.col("prediction") == F.col("y")).cast("double").alias("ok"))
    stats = scored.agg(F.avg("ok").alias("acc"), F.count(F.lit(1)).alias("n")).first()
    return TrainedClassifier(model, stats["acc"], train.count(), stats["n"])


def score_messages(model: PipelineModel, messages: DataFrame,
                   keep: list[str] | None = None) -> DataFrame:
    """p_personal and the decision for every message."""
    scored = model.transform(_features(messages, keep))
    p = vector_to_array(F.col("probability"))[1]
    return scored.select("msg_id", *(keep or []), p.alias("p_personal"), (p >= 0.5).alias("personal"))


def personal_share(scores: DataFrame) -> DataFrame:
    """Per mailbox: messages, messages judged personal, and their share."""
    return (
        scores.groupBy("mailbox")
        .agg(F.count(F.lit(1)).alias("n_messages"),
             F.count(F.when(F.col("personal"), 1)).alias("n_personal"))
        .withColumn("share", F.col("n_personal") / F.col("n_messages"))
    )
