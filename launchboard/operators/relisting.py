"""Entity resolution for titles that have been listed under multiple ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchboard.operators.components import connected_components
from launchboard.operators.groups import top_n_per_group, join_skewed

IDENTIFYING_COLUMNS = ("slug", "background_image_url")
MAX_IDS_PER_VALUE = 5


def build_relisting_links(
    snapshots_df: DataFrame, max_ids: int = MAX_IDS_PER_VALUE
) -> DataFrame:
    """Build edges among ids that ever shared a slug or image, from each id to the smallest one.

    A value shared by more than ``max_ids`` titles is ignored, since it is a placeholder (such as a
    default image) and does not identify a title.
    """
    match_key = ["kind", "value"]
    identifiers_df = (
        snapshots_df.unpivot("game_id", list(IDENTIFYING_COLUMNS), *match_key)
        .filter(F.col("value") != "")
        .distinct()
    )
    # max_ids + 1 ids are enough to detect a placeholder, so its remaining ids are never collected.
    return (
        top_n_per_group(identifiers_df, match_key, ["game_id"], max_ids + 1, "place")
        .groupBy(*match_key)
        .agg(F.collect_list("game_id").alias("ids"))
        .filter(F.size("ids").between(2, max_ids))
        .select(F.explode("ids").alias("game_id"), F.array_min("ids").alias("least_id"))
    )


def find_relisted_groups(
    snapshots_df: DataFrame, max_ids: int = MAX_IDS_PER_VALUE
) -> DataFrame:
    """Return every id with the smallest id and the size of its connected component."""
    leaves_df = connected_components(build_relisting_links(snapshots_df, max_ids)).toDF(
        "game_id", "group_id"
    )
    groups_df = leaves_df.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    members_df = join_skewed(leaves_df, groups_df, ["group_id"]).unionByName(
        groups_df.withColumn("game_id", F.col("group_id"))
    )
    return (
        snapshots_df.select("game_id")
        .distinct()
        .join(members_df, "game_id", "left")
        .select(
            "game_id",
            F.coalesce("group_id", "game_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )
