"""Exact parallel earliest-deadline-first scheduling of unit-time jobs with built-in Spark functions.

Based on Dekel and Sahni, "Binary Trees and Parallel Scheduling Algorithms" (1983). The result
matches the greedy schedule in which jobs, in deadline order, each take the first free slot at or
after their release time. The timeline is split recursively into intervals (the ``stretch`` column)
and subintervals (the ``part`` column), down to single slots.

A bottom-up pass finds the jobs released in each interval that must be carried over to the next,
even if none are carried in. After that only the capacity of an interval matters, so a top-down pass
assigns each interval's jobs to its subintervals by counting.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from launchboard.storage.scratch import materialize

_NUM_SUBINTERVALS = 16
# Counting for longer intervals is split across tasks. This value does not affect the results.
_SLOTS_PER_TASK = 1 << 16


def schedule_earliest_deadline_first(jobs: DataFrame, horizon: int) -> DataFrame:
    """Assign each job a ``slot`` at or after its ``release`` and before its ``deadline``.

    Ties on deadline are broken by ``lane``. A feasible schedule must exist, and no deadline may
    exceed ``horizon``.
    """
    lengths = [1]
    while lengths[-1] * _NUM_SUBINTERVALS < horizon:
        lengths.append(lengths[-1] * _NUM_SUBINTERVALS)

    # ``ready_<length>`` is the first interval of that length for which the job is eligible.
    df = jobs.withColumn("ready_1", F.col("release"))
    for length in lengths[:-1]:
        release_interval = int_div(F.col("release"), F.lit(length * _NUM_SUBINTERVALS))
        df = _assign_subinterval(df.withColumn("stretch", release_interval), length)
        is_carried_over = (F.col("part") == _NUM_SUBINTERVALS).cast("int")
        df = df.withColumn(
            f"ready_{length * _NUM_SUBINTERVALS}", F.col("stretch") + is_carried_over
        )

    df = df.withColumn("stretch", F.lit(0).cast("long"))
    for length in reversed(lengths):
        df = _assign_subinterval(df, length)
        df = df.withColumn(
            "stretch", F.col("stretch") * _NUM_SUBINTERVALS + F.col("part")
        )
    return df.select(*jobs.columns, F.col("stretch").alias("slot"))


def int_div(dividend: Column, divisor: Column) -> Column:
    """Perform integer division, which unlike ``/`` does not lose precision on large values."""
    return F.call_function("div", dividend, divisor)


def _assign_subinterval(jobs: DataFrame, length: int) -> DataFrame:
    """Add ``part``, the first eligible subinterval of the job's ``stretch`` with free capacity.

    Each subinterval has ``length`` slots. A job that fits in none gets ``_NUM_SUBINTERVALS``.
    """
    first_eligible = F.greatest(
        F.col(f"ready_{length}") - F.col("stretch") * _NUM_SUBINTERVALS, F.lit(0)
    )
    df = _with_higher_priority_counts(
        jobs.withColumn("first", first_eligible.cast("int")), length * _NUM_SUBINTERVALS
    )
    # A subinterval has capacity if its cumulative slack exceeds that of every earlier subinterval.
    cumulative_slack = [
        (i + 1) * length - F.col(f"rivals_{i}") for i in range(_NUM_SUBINTERVALS)
    ]
    max_prior_slack = F.array_max(
        F.slice(F.array(F.lit(0), *cumulative_slack), 1, F.col("first") + 1)
    )
    candidates = (
        F.when(slack > F.col("missed"), i) for i, slack in enumerate(cumulative_slack)
    )
    return df.withColumn("missed", max_prior_slack).select(
        *jobs.drop("part").columns,
        F.coalesce(*candidates, F.lit(_NUM_SUBINTERVALS)).alias("part"),
    )


def _with_higher_priority_counts(jobs: DataFrame, interval_length: int) -> DataFrame:
    """Add ``rivals_<i>``, the count of the interval's higher-priority jobs ready by subinterval i."""

    def preceding_window(keys: list[str], *order_by: str):
        return (
            Window.partitionBy(*keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    counts = {
        f"rivals_{i}": F.count_if(F.col("first") <= i) for i in range(_NUM_SUBINTERVALS)
    }
    if interval_length <= _SLOTS_PER_TASK:
        priority_window = preceding_window(["stretch"], "deadline", "lane")
        return jobs.withColumns(
            {name: count.over(priority_window) for name, count in counts.items()}
        )

    band = int_div(F.col("deadline"), F.lit(_SLOTS_PER_TASK))
    jobs = materialize(jobs.withColumn("band", band), "jobs")
    keys = ["stretch", "band"]
    priority_window, band_window = preceding_window(
        keys, "deadline", "lane"
    ), preceding_window(["stretch"], "band")
    prefix_sums = F.struct(
        *(F.sum(name).over(band_window).alias(name) for name in counts)
    )
    band_counts = jobs.groupBy(*keys).agg(
        *(count.alias(name) for name, count in counts.items())
    )
    return jobs.join(
        materialize(band_counts.select(*keys, prefix_sums.alias("before")), "bands"),
        keys,
    ).select(
        *jobs.columns,
        *(
            (count.over(priority_window) + F.zeroifnull(f"before.{name}")).alias(name)
            for name, count in counts.items()
        ),
    )
