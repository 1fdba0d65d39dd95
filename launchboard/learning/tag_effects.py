"""Estimate the effect of each genre and platform on ratings, controlling for co-occurring tags.

The model is a ridge regression with one indicator per tag. Its normal equations need only the tag
co-occurrence counts, which take a single aggregation regardless of the number of titles.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from launchboard.functions.measures import positive_or_null
from launchboard.functions.tags import GENRES, PLATFORMS, qualified_names
from launchboard.operators.history import get_latest_title_rows
from launchboard.storage.scratch import checkpointed

L2_PENALTY = 10.0
MAX_ITERATIONS = 300

_TOLERANCE = 1e-10


def compute_adjusted_ratings(
    snapshots_df: DataFrame,
    l2_penalty: float = L2_PENALTY,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return each tag's raw mean rating and adjusted rating (the global mean plus its effect).

    ``l2_penalty`` shrinks the effects of rare tags towards zero, like adding that many average
    titles. Raises ``ArithmeticError`` if the solver does not converge within ``max_iterations``.
    """
    tag_sets_df = checkpointed(
        get_latest_title_rows(snapshots_df, "rating", GENRES.column, PLATFORMS.column)
        .filter(F.isnotnull(positive_or_null("rating")))
        .groupBy(qualified_names(GENRES, PLATFORMS).alias("tags"))
        .agg(F.count("*").alias("titles"), F.sum("rating").alias("rating_sum"))
    )
    global_mean = (
        tag_sets_df.agg(F.sum("rating_sum") / F.sum("titles")).first()[0] or 0.0
    )
    exploded_df = tag_sets_df.withColumn("tag", F.explode("tags"))
    tag_stats_df = checkpointed(
        exploded_df.groupBy("tag")
        .agg(F.sum("titles").alias("titles"), F.sum("rating_sum").alias("rating_sum"))
        .withColumn("excess", F.col("rating_sum") - F.col("titles") * global_mean)
    )
    ridge_term = F.when(F.col("tag") == F.col("other"), l2_penalty).otherwise(0.0)
    matrix_df = (
        exploded_df.withColumn("other", F.explode("tags"))
        .groupBy("tag", "other")
        .agg((F.sum("titles") + ridge_term).alias("weight"))
    )
    effects_df = _solve_conjugate_gradient(
        checkpointed(matrix_df), tag_stats_df, l2_penalty, max_iterations
    )
    kind_and_name = F.split("tag", ":", 2)
    return tag_stats_df.join(effects_df, "tag").select(
        kind_and_name[0].alias("kind"),
        kind_and_name[1].alias("tag_name"),
        "titles",
        (F.col("rating_sum") / F.col("titles")).alias("raw_rating"),
        (F.col("effect") + global_mean).alias("adjusted_rating"),
    )


def _solve_conjugate_gradient(
    matrix_df: DataFrame,
    tag_stats_df: DataFrame,
    l2_penalty: float,
    max_iterations: int,
) -> DataFrame:
    """Solve for each tag's ``effect`` using Jacobi-preconditioned conjugate gradients.

    The Chronopoulos and Gear (1989) variant computes both inner products together, so each
    iteration is a single query: a join, an aggregation and two observed metrics.
    """
    residual = F.col("residual")
    matvec = F.col("product")
    preconditioned = residual / F.col("diagonal")
    state_df = tag_stats_df.select(
        "tag",
        (F.col("titles") + l2_penalty).alias("diagonal"),
        F.col("excess").alias("residual"),
        *(F.lit(0.0).alias(name) for name in ("effect", "direction", "image")),
    )
    sum_exprs = [F.sum(name).alias(name) for name in (*state_df.columns[1:], "product")]
    inner_products = F.sum(preconditioned * residual).alias("error"), F.sum(
        preconditioned * matvec
    ).alias("curvature")
    errors, alpha = [], 1.0
    for _ in range(max_iterations):
        terms_df = matrix_df.join(
            state_df.select("tag", preconditioned).toDF("other", "scaled"), "other"
        )
        terms_df = terms_df.select(
            "tag", (F.col("weight") * F.col("scaled")).alias("product")
        )
        state_df = (
            state_df.unionByName(terms_df, allowMissingColumns=True)
            .groupBy("tag")
            .agg(*sum_exprs)
        )
        state_df = checkpointed(
            state_df.observe(observation := Observation(), *inner_products)
        )
        errors.append(observation.get["error"] or 0.0)
        if errors[-1] <= errors[0] * _TOLERANCE**2:
            return state_df.select("tag", "effect")
        beta = errors[-1] / errors[-2] if errors[:-1] else 0.0
        alpha = errors[-1] / (observation.get["curvature"] - beta * errors[-1] / alpha)
        direction = preconditioned + beta * F.col("direction")
        direction_matvec = matvec + beta * F.col("image")
        state_df = state_df.withColumns(
            {
                "effect": F.col("effect") + alpha * direction,
                "residual": residual - alpha * direction_matvec,
                "direction": direction,
                "image": direction_matvec,
            }
        ).drop("product")
    raise ArithmeticError(
        f"The tag effects did not converge in {max_iterations} iterations."
    )
