"""Compute group sizes and ids with a single shuffle of the rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from footfall.plans.joins import join_aggregate, get_shuffle_partitions
from footfall.plans.staging import materialize

# Group keys are hashed into this many slots, whose row counts are used to detect skew.
SLOTS = 16_384
# A slot is hot if its row count exceeds both HOT_ROWS and HOT_SHARES times the mean per slot.
HOT_ROWS = 100_000
HOT_SHARES = 8
# A task can sort up to TASK_ROWS in memory; fewer than MIN_TASK_ROWS do not justify a task.
TASK_ROWS = 2_000_000
MIN_TASK_ROWS = 50_000


@dataclass(frozen=True)
class Loads:
    """Partitioning and salting settings for grouping a table, derived from its row counts."""

    n_tasks: int
    hot_slots: list[int]
    n_parts: int
    """Number of parts that each group in a hot slot is split into."""

    @classmethod
    def of(cls, rows: DataFrame, by: Sequence[str]) -> "Loads":
        """Profile the key distribution of ``rows``. The result also applies to any subset."""
        slot_counts = dict(rows.groupBy(_hash_slot(by)).count().collect())
        n_rows = sum(slot_counts.values())
        hot_threshold = max(HOT_ROWS, HOT_SHARES * n_rows / SLOTS)
        min_tasks = min(
            get_shuffle_partitions(rows.sparkSession), n_rows // MIN_TASK_ROWS + 1
        )
        return cls(
            max(min_tasks, ceil(n_rows / TASK_ROWS)),
            [slot for slot, count in slot_counts.items() if count > hot_threshold],
            ceil(max(slot_counts.values(), default=1) / HOT_ROWS),
        )

    def part(self, by: Sequence[str], value_column: str) -> Column:
        """Return a row's salt, hashed from ``value_column``, or null if its group is not split."""
        return when(
            _hash_slot(by).isin(self.hot_slots),
            pmod(F.hash(value_column), self.n_parts),
        )


def build_numbered_groups(
    rows: DataFrame,
    by: Sequence[str],
    value_column: str,
    min_size: int = 1,
    loads: Loads | None = None,
    read_once: bool = False,
) -> DataFrame:
    """Materialize the distinct values of each group that has at least ``min_size`` of them.

    Returns ``(*by, number, size, value_column)``, where ``size`` is the group's distinct count and
    ``number`` is a compact, unique group id. The columns must not be null. Each group is collected
    in a single task unless it falls in a hot slot.

    :param loads: precomputed :class:`Loads`, if available; ``rows`` is then evaluated only once.
    :param read_once: skip materializing the result, unless hot groups require it.
    """
    loads = loads or Loads.of(rows, by)
    groups = collect_group_parts(rows, by, value_column, loads, min_size)
    if loads.hot_slots:
        groups = with_group_totals(materialize(groups), by).filter(
            f"size >= {min_size}"
        )
    elif not read_once:
        groups = materialize(groups)
    return groups.select(*by, "number", "size", explode("values").alias(value_column))


def collect_group_parts(
    rows: DataFrame,
    by: Sequence[str],
    value_column: str,
    loads: Loads,
    min_size: int = 1,
) -> DataFrame:
    """Collect the distinct values of each group, or of each salted part of a hot group.

    Returns ``(*by, is_split, number, size, values)``. Unsplit groups are filtered by ``min_size``
    and placed in partition ``pmod(xxhash64(*by), loads.n_tasks)``. Numbering is deterministic, so
    a recomputed partition gets the same ids.
    """
    salt = loads.part(by, value_column)
    base_partition = pmod(xxhash64(*by), loads.n_tasks)
    partition_id = ((base_partition + zeroifnull("_part")) % loads.n_tasks).cast("int")
    group_id_expr = (
        f"monotonically_increasing_id() % {1 << 33} * {loads.n_tasks} + _task AS number"
    )
    # Repartition first to avoid sorting for a map-side aggregation that would combine few rows.
    return (
        rows.select(*by, value_column, salt.alias("_part"))
        .withColumn("_task", partition_id)
        .repartitionById(loads.n_tasks, col("_task"))
        .groupBy(*by, "_part", "_task")
        .agg(collect_set(value_column).alias("values"))
        .withColumn("is_split", isnotnull("_part"))
        .filter(f"is_split OR size(values) >= {min_size}")
        .sortWithinPartitions(*by, "_part")
        .selectExpr(
            *by, "is_split", group_id_expr, "bigint(size(values)) AS size", "values"
        )
    )


def with_group_totals(parts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Replace each part's ``number`` and ``size`` with those of its whole group.

    ``parts`` must be the materialized output of :func:`collect_group_parts`.
    """
    split_parts = parts.filter("is_split")
    group_totals = split_parts.groupBy(*by).agg(
        expr("min(number) AS number"), expr("sum(size) AS size")
    )
    split_parts = materialize(
        join_aggregate(split_parts.drop("number", "size"), group_totals, list(by))
    )
    return parts.filter("NOT is_split").unionByName(split_parts)


def _hash_slot(by: Sequence[str]) -> Column:
    return pmod(xxhash64(*by), lit(SLOTS))
