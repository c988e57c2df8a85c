"""Estimate the probability that any play was skipped, since only exports include the skip flag.

Plays are timestamped when they end, so the time since the previous play gives the duration. A
logistic regression combines this with target-encoded skip rates for the listener and the track.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spinledger.operators.history import PLAY_KEY, filter_dated_plays
from spinledger.operators.joins import skew_join
from spinledger.operators.sessions import micros_between, add_previous_play
from spinledger.session import checkpoint, run_concurrently

SKIP_REPORT_SCHEMA = "n_rated bigint, log_loss double, constant_log_loss double"

# Columns to target-encode by skip rate, with their data types.
TARGET_ENCODING_KEYS = {"listener_id": "bigint", "track_id": "string"}

# Pseudo-count of plays used to smooth each skip rate toward the overall rate.
PRIOR_PLAYS = 10

# Play duration thresholds in seconds. Each becomes a binary feature.
LENGTH_THRESHOLDS_SECONDS = (30, 60, 90, 120, 150, 210, 420, 1800)

_CONTEXT_FEATURES = [
    *(f"under_{seconds}s" for seconds in LENGTH_THRESHOLDS_SECONDS),
    "same_artist",
]
_FEATURES = [*_CONTEXT_FEATURES, *(f"{key}_habit" for key in TARGET_ENCODING_KEYS)]
_MIN_PROBABILITY = 1e-3


def build_play_features(history: DataFrame) -> DataFrame:
    """Build context features for dated plays. No feature is derived from the skip label."""
    # Rows less than a second apart are the same play from both sources, not a very short play.
    duration_flags = (
        f"seconds >= 1 AND seconds < {limit} AS under_{limit}s"
        for limit in LENGTH_THRESHOLDS_SECONDS
    )
    return (
        add_previous_play(filter_dated_plays(history), ["artist_name"])
        .withColumn("seconds", micros_between("previous.played_at", "played_at") / 1e6)
        .withColumn(
            "same_artist", F.col("artist_name") == F.col("previous.artist_name")
        )
        .selectExpr(
            "listener_id",
            "played_at",
            "track_id",
            "skipped",
            "same_artist",
            *duration_flags,
        )
    )


def compute_overall_skip_rate(plays: DataFrame) -> float:
    """Return the skip rate of labeled plays, smoothed to lie strictly between 0 and 1."""
    n_skipped, n_labeled = plays.agg(F.count_if("skipped"), F.count("skipped")).first()
    return (n_skipped + 0.5) / (n_labeled + 1)


@dataclass(frozen=True)
class SkipModel:
    """A fitted logistic regression and a target encoding table for each key column (`habits`)."""

    regression: LogisticRegressionModel
    habits: dict[str, DataFrame]

    @classmethod
    def fit(cls, features: DataFrame) -> "SkipModel":
        """Train on the rows from `build_play_features` where `skipped` is not null."""
        labeled = features.dropna(subset="skipped").withColumn(
            "label", F.col("skipped").cast("int")
        )
        overall_rate = compute_overall_skip_rate(labeled)
        n_skipped = F.col("n_skipped")
        n_labeled = F.col("n_rated")
        examples, encodings = labeled, {}
        for key in TARGET_ENCODING_KEYS:
            by_key = labeled.dropna(subset=key).groupBy(key)
            counts = by_key.agg(
                F.sum("label").alias("n_skipped"), F.count("*").alias("n_rated")
            )
            encodings[key] = counts.select(
                key,
                _smoothed_log_odds_ratio(n_skipped, n_labeled, overall_rate).alias(
                    f"{key}_habit"
                ),
            )
            # Exclude each training row from its own encoding to prevent target leakage.
            leave_one_out = _smoothed_log_odds_ratio(
                n_skipped - F.col("label"), n_labeled - 1, overall_rate
            )
            examples = skew_join(examples, counts, [key], PLAY_KEY).select(
                *examples.columns, leave_one_out.alias(f"{key}_habit")
            )
        # A prior of one featureless example per class keeps the fit defined for any history.
        prior = features.sparkSession.range(2, numPartitions=1).toDF("label")
        examples = examples.select("label", *_FEATURES).unionByName(
            prior, allowMissingColumns=True
        )
        # Rounded encodings make many examples identical, so deduplicate them and weight by count.
        weighted_examples = checkpoint(examples.groupBy(examples.columns).count())
        regression = LogisticRegression(
            regParam=1e-3, maxIter=30, tol=1e-4, weightCol="count"
        )
        return cls(regression.fit(_with_feature_vector(weighted_examples)), encodings)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SkipModel":
        """Load a model written by `save`."""
        encodings = {
            key: spark.read.schema(f"{key} {data_type}, {key}_habit double").parquet(
                f"{path}/{key}"
            )
            for key, data_type in TARGET_ENCODING_KEYS.items()
        }
        return cls(LogisticRegressionModel.load(f"{path}/regression"), encodings)

    def save(self, path: str) -> None:
        """Save the model to a directory, which must not already exist."""
        writes = [
            partial(encoding.write.parquet, f"{path}/{key}")
            for key, encoding in self.habits.items()
        ]
        spark = SparkSession.active()
        run_concurrently(
            spark, partial(self.regression.save, f"{path}/regression"), *writes
        )

    def score(self, features: DataFrame) -> DataFrame:
        """Predict a `skip_probability` strictly between 0 and 1 for each `build_play_features` row."""
        for key, encoding in self.habits.items():
            features = skew_join(features, encoding, [key], PLAY_KEY)
        probability = vector_to_array(F.col("probability"))[1]
        bounded = _MIN_PROBABILITY + (1 - 2 * _MIN_PROBABILITY) * probability
        return self.regression.transform(_with_feature_vector(features)).select(
            "listener_id",
            "played_at",
            "track_id",
            "skipped",
            bounded.alias("skip_probability"),
        )


def evaluate(scored: DataFrame, constant_rate: float) -> DataFrame:
    """Compute the mean log loss on labeled plays for the model and for a constant baseline."""

    def log_loss(probability: Column) -> Column:
        return F.avg(
            -F.log(F.when(F.col("skipped"), probability).otherwise(1 - probability))
        )

    return scored.dropna(subset="skipped").agg(
        F.count("*").alias("n_rated"),
        log_loss(F.col("skip_probability")).alias("log_loss"),
        log_loss(F.lit(constant_rate)).alias("constant_log_loss"),
    )


def _smoothed_log_odds_ratio(
    n_skipped: Column, n_labeled: Column, overall_rate: float
) -> Column:
    """Return the log ratio of the smoothed skip odds to the overall odds, rounded to one decimal."""
    odds = (n_skipped + PRIOR_PLAYS * overall_rate) / (
        n_labeled - n_skipped + PRIOR_PLAYS * (1 - overall_rate)
    )
    return F.bround(F.log(odds * (1 - overall_rate) / overall_rate), 1)


def _with_feature_vector(plays: DataFrame) -> DataFrame:
    """Add the `features` vector, filling nulls (such as an unseen track's encoding) with 0."""
    values = ", ".join(f"zeroifnull(double({name}))" for name in _FEATURES)
    return plays.withColumn("features", array_to_vector(F.expr(f"array({values})")))
