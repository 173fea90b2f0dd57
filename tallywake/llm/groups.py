"""Skew-aware joins between rows and their per-group aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, md5, struct, to_json, unhex

MAX_BROADCAST_GROUPS = 100_000


def group_key(*columns: Column | str) -> Column:
    """Hash the columns into a null-safe, 16-byte composite key."""
    return unhex(md5(to_json(struct(*columns))))


def join_groups(df: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Inner join ``df`` with ``groups``, a materialized table with one narrow row per ``key``.

    Up to ``MAX_BROADCAST_GROUPS`` groups are broadcast in full. Beyond that, only groups whose
    ``size`` exceeds ``1 / MAX_BROADCAST_GROUPS`` of the total are broadcast, which keeps their
    count within the limit. The rest go through a shuffle join that has no hot keys.
    """
    n_groups, total_size = groups.agg(count("*"), F.sum(size)).first()
    if n_groups <= MAX_BROADCAST_GROUPS:
        return df.join(broadcast(groups), key)
    is_large = col(size) > total_size / MAX_BROADCAST_GROUPS
    large_groups = broadcast(groups.filter(is_large))
    shuffle_joined = df.join(large_groups, key, "anti").join(
        groups.filter(~is_large), key
    )
    return df.join(large_groups, key).unionByName(shuffle_joined)
