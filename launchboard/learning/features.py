"""Train/test split and feature vector helpers shared by the models."""

from collections.abc import Iterable

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOLDOUT_MODULUS = 5
NUM_HASH_FEATURES = 1 << 14

# Partition sums are merged in arbitrary order, which adds floating-point noise to a fitted model.
ROUNDING_DECIMALS = 6


def assign_split(is_labelled: Column) -> Column:
    """Assign ``unlabelled`` if there is no label, ``test`` to every fifth id, else ``train``.

    The holdout depends only on the id, so a title never moves between train and test.
    """
    is_held_out = F.col("game_id") % HOLDOUT_MODULUS == 0
    return (
        F.when(~is_labelled, "unlabelled").when(is_held_out, "test").otherwise("train")
    )


def repartition_evenly(snapshot_df: DataFrame) -> DataFrame:
    """Repartition a snapshot across all tasks, since it has few files and training rescans it."""
    return snapshot_df.repartition("game_id")


def filter_training_rows(titles_df: DataFrame) -> DataFrame:
    """Return the titles in the training split."""
    return titles_df.filter(F.col("split") == "train")


def with_features(titles_df: DataFrame, numeric_cols: Iterable[str]) -> DataFrame:
    """Add a ``features`` vector of ``numeric_cols`` followed by binary hashed ``tokens``.

    Feature hashing keeps the model size fixed for any vocabulary without dropping tokens.
    """
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="flags", numFeatures=NUM_HASH_FEATURES, binary=True
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_cols, "flags"], outputCol="features"
    )
    return assembler.transform(hashing_tf.transform(titles_df))
