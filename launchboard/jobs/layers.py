"""Build the model layers. Base and intermediate models are views; only marts are materialized."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchboard.operators import models, rankings
from launchboard.session import run_concurrently
from launchboard.storage.warehouse import Warehouse

LAYERS = ("base", "intermediate", "marts")


def build_base_models(games_df: DataFrame, runs_df: DataFrame) -> dict[str, DataFrame]:
    """Build the base models, keyed by name, from one date's base games and the ledger."""
    return {
        "base_games": games_df,
        "platform_bridge": models.platform_bridge(games_df),
        "genre_bridge": models.genre_bridge(games_df),
        "store_bridge": models.store_bridge(games_df),
        "base_runs": models.base_runs(runs_df),
    }


def build_intermediate_models(games_df: DataFrame) -> dict[str, DataFrame]:
    """Build the intermediate models, keyed by name, from one date's base games."""
    return {
        "release_cohorts": models.release_cohorts(games_df),
        "platform_summary": models.platform_summary(games_df),
        "genre_summary": models.genre_summary(games_df),
    }


def rebuild_marts(warehouse: Warehouse, games_df: DataFrame) -> dict[str, DataFrame]:
    """Fully refresh both marts from one date's base games and return the stored tables."""
    calendar_df, top_titles_df = run_concurrently(
        warehouse.spark,
        lambda: warehouse.calendar.rebuild(models.release_calendar(games_df)),
        lambda: warehouse.top_titles.rebuild(rankings.top_titles(games_df)),
    )
    return {"release_calendar": calendar_df, "top_titles": top_titles_df}


def read_latest_games(warehouse: Warehouse) -> DataFrame:
    """Return the base games for the latest snapshot date in the history table."""
    return models.base_games(warehouse.history.latest())


def build_layer(
    warehouse: Warehouse,
    layer: str,
    games_df: DataFrame | None = None,
    runs_df: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Build one layer and register each of its models as a temp view for ``spark.sql``.

    ``games_df`` (base games) and ``runs_df`` default to data from the warehouse's raw tables.
    """
    if layer not in LAYERS:
        raise ValueError(f"Unknown layer {layer!r}; choose from {', '.join(LAYERS)}.")
    games_df = read_latest_games(warehouse) if games_df is None else games_df
    if layer == "base":
        layer_models = build_base_models(
            games_df, warehouse.runs() if runs_df is None else runs_df
        )
    elif layer == "intermediate":
        layer_models = build_intermediate_models(games_df)
    else:
        layer_models = rebuild_marts(warehouse, games_df)
    for name, model_df in layer_models.items():
        model_df.createOrReplaceTempView(name)
    return layer_models


def read_stored_relations(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the raw tables and all models, keyed by name, without rebuilding any table."""
    games_df = read_latest_games(warehouse)
    runs_df = warehouse.runs()
    tables = {
        "game_snapshots": warehouse.history.read(),
        "ingestion_runs": runs_df,
        "fetch_attempts": warehouse.fetch_attempts.read(),
        "release_calendar": warehouse.calendar.read(),
        "top_titles": warehouse.top_titles.read(),
    }
    return (
        tables
        | build_base_models(games_df, runs_df)
        | build_intermediate_models(games_df)
    )


def register_views(warehouse: Warehouse) -> None:
    """Register each relation from :func:`read_stored_relations` as a temp view."""
    for name, df in read_stored_relations(warehouse).items():
        df.createOrReplaceTempView(name)


def compute_model_counts(layers: Mapping[str, Mapping[str, DataFrame]]) -> DataFrame:
    """Count the rows and distinct titles of every model in ``layers`` in a single aggregation."""
    labels, count_inputs = [], []
    for layer, layer_models in layers.items():
        for name, model_df in layer_models.items():
            has_game_id = "game_id" in model_df.columns
            game_id = F.col("game_id") if has_game_id else F.lit(None)
            count_inputs.append(model_df.select(F.lit(len(labels)), game_id, F.lit(1)))
            labels.append(
                F.struct(
                    F.lit(layer).alias("layer"),
                    F.lit(name).alias("model"),
                    F.lit("table" if layer == "marts" else "view").alias(
                        "materialized"
                    ),
                    F.lit(has_game_id).alias("has_titles"),
                )
            )
    # Add a zero-weight row per model so that empty models still appear in the result.
    model_ids_df = count_inputs[0].sparkSession.range(len(labels), numPartitions=1)
    count_inputs.append(
        model_ids_df.select(F.col("id").cast("int"), F.lit(None), F.lit(0))
    )
    return (
        reduce(DataFrame.union, count_inputs)
        .toDF("model_no", "game_id", "weight")
        .groupBy("model_no")
        .agg(
            F.sum("weight").alias("row_count"),
            F.count_distinct("game_id").alias("titles"),
        )
        .withColumn("label", F.get(F.array(*labels), "model_no"))
        .select(
            "label.layer",
            "label.model",
            "label.materialized",
            "row_count",
            F.when(F.col("label.has_titles"), F.col("titles")).alias("titles"),
        )
    )
