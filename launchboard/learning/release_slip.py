"""Predicting which announced releases will slip, from the first sight of each title."""

import json

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchboard.functions.dates import is_upcoming
from launchboard.functions.measures import log1p_count
from launchboard.functions.tags import GENRES, PLATFORMS, qualified_names
from launchboard.learning import features
from launchboard.storage.scratch import checkpointed

DEFAULT_PROBABILITY = 0.5

_FIRST_SEEN_COLUMNS = (
    "snapshot_date",
    "released",
    "tba",
    "added",
    PLATFORMS.column,
    GENRES.column,
)
# Divided by the number of examples, so that it fades as evidence grows. It applies to unscaled
# weights, which keeps those of rare tags near zero.
_L2_PENALTY = 10.0


def label_announcements(snapshots: DataFrame) -> DataFrame:
    """The first row of each title that was first seen as upcoming, and whether it ``slipped``.

    It slipped if any later row has a later date or none. That is unknown without a later row.
    """
    first = F.min_by(
        F.when(is_upcoming(), F.struct(*_FIRST_SEEN_COLUMNS)), "snapshot_date"
    )
    moved_back = F.bool_or(F.isnull("released")) | (
        F.max("released") > first["released"]
    )
    return (
        snapshots.groupBy("game_id")
        .agg(
            first.alias("first"), F.when(F.count("*") > 1, moved_back).alias("slipped")
        )
        .filter(F.isnotnull("first"))
        .select("game_id", "slipped", "first.*")
    )


def predict_slips(snapshots: DataFrame) -> DataFrame:
    """Each announced title's probability of slipping, by a logistic regression."""
    numbers = _numeric_features()
    titles = checkpointed(
        label_announcements(snapshots).select(
            "game_id",
            features.assign_split(F.isnotnull("slipped")).alias("split"),
            "slipped",
            F.col("slipped").cast("double").alias("label"),
            qualified_names(GENRES, PLATFORMS).alias("tokens"),
            *(value.cast("double").alias(name) for name, value in numbers.items()),
        )
    )
    training = features.filter_training_rows(titles)
    count, slip_rate = training.agg(F.count("*"), F.avg("label")).first()
    if not count or slip_rate in (0.0, 1.0):
        probability = F.lit(slip_rate if count else DEFAULT_PROBABILITY)
    else:
        titles = features.with_features(titles, numbers)
        regression = LogisticRegression(
            regParam=_L2_PENALTY / count, standardization=False, maxIter=30, tol=1e-4
        )
        model = regression.fit(features.filter_training_rows(titles))
        probability = F.round(_probability_expr(model), features.ROUNDING_DECIMALS)
    return titles.select(
        "game_id", "split", "slipped", probability.alias("slip_probability")
    )


def _probability_expr(model: LogisticRegressionModel) -> Column:
    """The model's formula. The model itself holds on to its session and may not serialize."""
    weights = F.from_json(
        F.lit(json.dumps(model.coefficients.toArray().tolist())), "array<double>"
    )
    sparse = F.unwrap_udt("features")
    terms = F.zip_with(
        sparse["indices"],
        sparse["values"],
        lambda index, value: F.get(weights, index) * value,
    )
    margin = F.aggregate(
        terms, F.lit(model.intercept), lambda total, term: total + term
    )
    return 1 / (1 + F.exp(-margin))


def _numeric_features() -> dict[str, Column]:
    lead_days = F.datediff("released", "snapshot_date")
    return {
        "is_tba": F.coalesce("tba", F.lit(False)),
        "log_lead_days": log1p_count(lead_days),
        "is_imminent": lead_days <= 30,
        # A title that appeared lately has had little time to slip.
        "first_seen": F.unix_date("snapshot_date"),
        # The last day of a month often stands in for "some time that quarter".
        "is_month_end": F.col("released") == F.last_day("released"),
        "log_platforms": log1p_count(F.size(PLATFORMS.names())),
        "log_added": log1p_count("added"),
    }
