"""Exact ranks and medians within peer groups, without one task per group.

A peer group (category and year) can hold a large share of all companies. The
values of each group are cut into slices at approximate quantiles (mergeable
sketches), ranked within (group, slice) by a window, and shifted by the
counts of the earlier slices of the group. Equal values always fall into the
same slice, so ranks with ties stay exact; no group is sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranked_in_groups(df: DataFrame, group: tuple[str, ...], value: str, slices: int = 32) -> DataFrame:
    """Rows of ``df`` with a non-null ``value``, plus their position within the group.

    Adds ``_n`` (non-null values in the group), ``_rank`` (1 + number of
    strictly smaller values) and ``_pos`` (1-based position in ascending
    order, ties in any order).
    """
    g = list(group)
    vals = df.filter(F.col(value).isNotNull())
    cuts = [i / slices for i in range(1, slices)]
    cut_values = F.percentile_approx(value, cuts, 10000) if cuts else F.array().cast("array<double>")
    bounds = vals.groupBy(*g).agg(F.count(F.lit(1)).alias("_n"), cut_values.alias("_cuts"))
    sliced = vals.join(bounds, g).withColumn(
        "_slice", F.size(F.filter(F.col("_cuts"), lambda cut: cut < F.col(value)))
    )
    counts = sliced.groupBy(*g, "_slice").agg(F.count(F.lit(1)).alias("_in_slice"))
    before = Window.partitionBy(*g).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_in_slice").over(before), F.lit(0))).drop("_in_slice")
    local = Window.partitionBy(*g, "_slice").orderBy(value)
    return (
        sliced.join(offsets, [*g, "_slice"])
        .withColumn("_rank", F.col("_offset") + F.rank().over(local))
        .withColumn("_pos", F.col("_offset") + F.row_number().over(local))
        .drop("_cuts", "_slice", "_offset")
    )


def exact_median(df: DataFrame, group: tuple[str, ...], value: str, name: str, slices: int = 32) -> DataFrame:
    """Median of ``value`` per group: the middle value, or the mean of the two middle ones."""
    ranked = ranked_in_groups(df, group, value, slices)
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.ceil((F.col("_n") + 1) / 2)
    middle = ranked.filter((F.col("_pos") == lo) | (F.col("_pos") == hi))
    return middle.groupBy(*group).agg((F.sum(value) / F.count(value)).alias(name))


def percent_rank_in_groups(df: DataFrame, group: tuple[str, ...], value: str, name: str, slices: int = 32) -> DataFrame:
    """``(rank - 1) / (n - 1)`` of each non-null value within its group, 0 when alone."""
    ranked = ranked_in_groups(df, group, value, slices)
    share = F.when(F.col("_n") == 1, F.lit(0.0)).otherwise((F.col("_rank") - 1) / (F.col("_n") - 1))
    return ranked.withColumn(name, share.cast("double")).drop("_n", "_rank", "_pos")


def median_of_others(df: DataFrame, group: tuple[str, ...], member: str, value: str, name: str, slices: int = 32) -> DataFrame:
    """Median of ``value`` over the rows of a group's other members, for each member that has a value.

    The group is ranked once. Without a member's own positions every later
    position moves up, so the middle of the rest is found by counting and looked
    up by its position; no member's peers are gathered. Members alone in their
    group give no row.
    """
    ranked = ranked_in_groups(df, group, value, slices)
    own = ranked.groupBy(*group, member).agg(F.sort_array(F.collect_list("_pos")).alias("_own"), F.first("_n").alias("_n"))
    rest = F.col("_n") - F.size("_own")

    def position(nth: Column) -> Column:
        return F.aggregate("_own", nth.cast("long"), lambda at, taken: F.when(taken <= at, at + 1).otherwise(at))

    middle = F.array(position(F.floor((rest + 1) / 2)), position(F.ceil((rest + 1) / 2)))
    wanted = own.filter(rest > 0).select(*group, member, F.explode(middle).alias("_pos"))
    found = wanted.join(ranked.select(*group, "_pos", value), [*group, "_pos"])
    return found.groupBy(*group, member).agg((F.sum(value) / F.count(value)).alias(name))
