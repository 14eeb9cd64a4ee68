"""Ranks and running totals that never send a whole table or group through one task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from footfall.plans.staging import materialize

SortOrder = Sequence[str | Column]

# monotonically_increasing_id() stores the row number in its low bits and the partition id above.
_ROW_BITS = 33


def top_per_group(
    df: DataFrame, by: Sequence[str], order: SortOrder, n: int, name: str = "position"
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in column ``name``.

    Spark plans this as a window group limit on both sides of the shuffle (for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so each task shuffles at most ``n`` rows
    per group.
    """
    position = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(name, position).filter(f"{name} <= {n}")


def with_row_number(
    df: DataFrame, order: SortOrder, name: str = "position"
) -> DataFrame:
    """Add a consecutive, 1-based global row number by ``order``, which should have no ties.

    Each range partition is numbered by its own task. Only partition sizes go to the driver.
    """
    sorted_df = materialize(
        df.orderBy(*order).withColumn("_row", monotonically_increasing_id())
    )
    position = _range_start(sorted_df) + F.expr(f"_row % {1 << _ROW_BITS}")
    return sorted_df.withColumn(name, position).drop("_row")


def with_running_totals(
    df: DataFrame,
    order: SortOrder,
    totals: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive cumulative sum column for each name and expression in ``totals``.

    Sums restart for each ``by`` group. Rows are range-partitioned and each partition is summed
    independently; a group that spans several partitions carries its subtotals forward.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*by, *order).withColumn("_range", spark_partition_id())
    )
    keys = [*by, "_range"]
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first group can have started earlier, leaving at most one row per partition.
    offsets = (
        partitioned_df.groupBy(*keys)
        .agg(*(F.sum(expr).alias(name) for name, expr in totals.items()))
        .select(
            *keys,
            *(
                F.sum(name).over(preceding_window).alias(f"_carried_{name}")
                for name in totals
            ),
        )
        .dropna(how="all", subset=[f"_carried_{name}" for name in totals])
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned_df.join(broadcast(offsets), keys, "left").select(
        *df.columns,
        *(
            (F.sum(expr).over(running_window) + zeroifnull(f"_carried_{name}")).alias(
                name
            )
            for name, expr in totals.items()
        ),
    )


def with_group_row_number(
    df: DataFrame, by: Sequence[str], order: SortOrder, name: str = "position"
) -> DataFrame:
    """Add a 1-based row number within each group. Scales to groups of any size."""
    return with_running_totals(df, order, {name: lit(1)}, by)


def _range_start(sorted_df: DataFrame) -> Column:
    """Return the global row number at which each row's range partition starts."""
    if len(sorted_df.inputFiles()) <= 1:
        return lit(1)
    partition_id = F.expr(f"int(shiftright(_row, {_ROW_BITS}))")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    starts = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=1
    )
    return F.expr(f"array({', '.join(f'{start}L' for start in starts)})")[partition_id]
