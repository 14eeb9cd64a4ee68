"""Jobs that run a standard query by name and maintain table stores."""

import inspect

from pyspark.sql import DataFrame, SparkSession

from footfall.queries import (
    deliveries,
    graph,
    itemsets,
    ratings,
    reviews,
    similarity,
    streams,
)
from footfall.sources.publishing import list_superseded_results
from footfall.sources.sinks import write_table
from footfall.sources.store import Store

QUERIES = {
    name: function
    for module in (reviews, deliveries, itemsets, similarity, ratings, graph, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def run_query(spark: SparkSession, name: str, tables: str, output: str) -> DataFrame:
    """Run a standard query on a directory of input tables and write its result as Parquet."""
    if name not in QUERIES:
        raise ValueError(
            f"unknown query {name!r}: choose one of {', '.join(sorted(QUERIES))}"
        )
    return write_table(QUERIES[name](spark, tables), output)


def rewrite_table(
    spark: SparkSession, store: str, name: str, buckets: int = 0
) -> DataFrame:
    """Rewrite a stored table to rebucket it or compact small files.

    If ``buckets`` is not set, a bucketed table gets one bucket per shuffle partition.
    """
    with Store(spark, store).commit() as commit:
        return commit.replace(
            name, commit.read(name), commit.bucket_columns(name), buckets
        )


def list_superseded(spark: SparkSession, path: str) -> None:
    """Print the obsolete directories of a store or publish destination for manual cleanup."""
    for directory in (
        list_superseded_results(spark, path) + Store(spark, path).superseded()
    ):
        print(directory)
