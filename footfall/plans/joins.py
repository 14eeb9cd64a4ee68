"""Joins that keep partitions balanced when join keys are skewed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from footfall.plans.staging import materialize

# Expected number of rows per tile (salt bucket) on the salted side of a join.
TILE_ROWS = 256
# Maximum number of rows that one task generates when exploding a single row.
_RUN_ROWS = 10_000


def join_aggregate(
    rows: DataFrame, aggregate: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join an aggregate with one row per key back to rows whose keys may be skewed.

    Adaptive execution splits a skewed partition only if both sides come directly from a shuffle,
    which an aggregate on the join key does not. Materializing the aggregate first ensures they do.
    """
    return rows.join(materialize(aggregate), on, how)


def join_aggregate_once(
    rows: DataFrame, aggregate: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Like :func:`join_aggregate`, but without materializing, for a result that is read only once.

    Coalescing to a higher partition count moves no rows, but hides the aggregate's partitioning
    from the planner, so the join shuffles both sides.
    """
    return rows.join(aggregate.coalesce(2**31 - 1), on, how)


def repartition_across_cores(rows: DataFrame, *columns: str) -> DataFrame:
    """Hash-partition rows across all cores before a step that is expensive for its input size.

    Adaptive execution sizes partitions by bytes read and would coalesce such input into few tasks.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *columns)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the larger of the session's shuffle partition count and its default parallelism."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 1)
    return max(configured, spark.sparkContext.defaultParallelism)


def tiled_join(
    probes: DataFrame, targets: DataFrame, on: list[str], size: str, salt: str
) -> DataFrame:
    """Run a salted many-to-many inner join that splits large groups into tiles across tasks.

    Both sides must have the column ``size``, their group's row count. Targets are assigned to tiles
    by a hash of their ``salt`` column and each probe is replicated to every tile of its group, so
    each match is produced exactly once. A small group is a single tile and adds no overhead.
    """
    n_tiles = f"int(ceil({size} / {TILE_ROWS}))"
    join_keys = [*on, "_tile"]
    probes = probes.withColumn("_tile", expr(f"explode(sequence(0, {n_tiles} - 1))"))
    targets = targets.withColumn("_tile", expr(f"pmod(hash({salt}), {n_tiles})"))
    salted_targets = repartition_across_cores(targets.drop(size), *join_keys).hint(
        "merge"
    )
    return (
        repartition_across_cores(probes.drop(size), *join_keys)
        .join(salted_targets, join_keys)
        .drop("_tile")
    )


def explode_range(rows: DataFrame, limit_column: str, name: str) -> DataFrame:
    """Repeat each row with ``name`` from 1 to its ``limit_column``, for joining to a ranked list.

    Long ranges are split into chunks that are exploded by different tasks.
    """
    chunks = rows.filter(f"{limit_column} > 0").withColumn(
        "_first", expr(f"explode(sequence(1L, bigint({limit_column}), {_RUN_ROWS}L))")
    )
    position = expr(
        f"explode(sequence(_first, least(_first + {_RUN_ROWS - 1}, {limit_column})))"
    )
    return (
        repartition_across_cores(chunks, *chunks.columns)
        .withColumn(name, position)
        .drop("_first", limit_column)
    )
