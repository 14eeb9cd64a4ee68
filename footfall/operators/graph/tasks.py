"""Dealing components of bounded size to tasks."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list, count, expr, sort_array, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.operators.graph import kernels
from footfall.plans.joins import repartition_across_cores
from footfall.plans.staging import materialize

cloudpickle.register_pickle_by_value(kernels)

# The most edges that are ever packed into one row for a task, some tens of megabytes.
TASK_EDGES = 500_000
# A component's roots are dealt to several tasks once roots times edges exceeds this.
TASK_VISITS = 2_000_000
# Each task gets at least this many roots, so that shipping the edges does not outweigh searching.
TASK_ROOTS = 16
# The most tasks that one packed component is copied to.
MAX_BLOCKS = 64


def split_by_size(
    edges: DataFrame, by: str = "component", is_costly: Column | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """The edges of the groups that fit into a task, and those of the others if there are any.

    :param is_costly: an aggregate that rules further groups out.
    """
    is_large = count("*") > TASK_EDGES
    verdict = (is_large if is_costly is None else is_large | is_costly).alias(
        "is_oversized"
    )
    oversized = edges.groupBy(by).agg(verdict).where("is_oversized").select(by)
    if oversized.isEmpty():
        return edges, None
    oversized = materialize(oversized)
    return edges.join(oversized, by, "anti"), materialize(
        edges.join(oversized, by, "semi")
    )


def pack(edges: DataFrame, by: Sequence[str] = ("component",)) -> DataFrame:
    """One row per group, its other columns in the array ``edges``. Sizes must have been checked.

    The array is sorted, so that a kernel breaks ties the same way in every run.
    """
    edge = struct(*(name for name in edges.columns if name not in by))
    return (
        repartition_across_cores(edges, *by)
        .groupBy(*by)
        .agg(sort_array(collect_list(edge)).alias("edges"))
    )


def assign_root_blocks(packed: DataFrame) -> DataFrame:
    """Repeat each packed component once per ``block`` of its ``roots``, or of all its nodes."""
    roots = (
        "roots" if "roots" in packed.columns else "array_union(edges.src, edges.dst)"
    )
    wanted = (
        f"ceil(size({roots}) * least(size(edges) / {TASK_VISITS}, 1 / {TASK_ROOTS}))"
    )
    n_blocks = expr(f"int(least({wanted}, {MAX_BLOCKS}))")
    blocks = packed.withColumn("n_blocks", n_blocks).withColumn(
        "block", expr("explode(sequence(0, n_blocks - 1))")
    )
    return repartition_across_cores(blocks, "component", "block")


def run_kernel(
    packed: DataFrame,
    kernel: Callable[..., kernels.Rows],
    schema: str,
    **options: object,
) -> DataFrame:
    """Apply a kernel to every packed row. The row's own columns may be named in ``schema`` too."""
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def as_batch(columns: dict) -> pa.RecordBatch:
        values = [columns[field.name] for field in arrow_schema]
        n_rows = next(
            len(value) for value in values if not isinstance(value, (str, int))
        )
        filled = [
            [value] * n_rows if isinstance(value, (str, int)) else value
            for value in values
        ]
        return pa.record_batch(filled, schema=arrow_schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for edges, settings in zip(
                batch["edges"], batch.drop_columns("edges").to_pylist()
            ):
                for columns in kernel(
                    kernels.PackedComponent(edges.values, settings), **options
                ):
                    yield as_batch(settings | columns)

    return packed.mapInArrow(apply, result_type)
