"""Duplicate detection over large numbers of hashes, using a batched shuffle.

Spark's per-row overhead makes one row per hash too expensive. A *packet* is a single shuffle row
holding all entries that one input batch sends to one partition.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from footfall.llm.arrays import (
    ColumnBatch,
    to_list_array,
    flatten_to_bytes,
    map_bounded_batches,
    concat_ranges,
    run_start_mask,
)
from footfall.llm.hashing import mix
from footfall.plans.joins import get_shuffle_partitions

# Target maximum number of hashes processed by one task.
HASHES_PER_TASK = 1_000_000

_SHUFFLE_BATCH_SCHEMA = """
    part int, hash array<bigint>, n_places array<tinyint>,
    node array<bigint>, number array<smallint>
"""


def find_duplicate_hashes(nodes: DataFrame, n_hashes: int) -> DataFrame:
    """Return ``(hash, node, number)`` for every occurrence of a duplicated hash.

    :param nodes: ``(node, hashes)``, with each node's 64-bit hashes (0-indexed) packed as bytes.
    :param n_hashes: estimated total number of hashes.
    """
    n_parts = max(
        get_shuffle_partitions(nodes.sparkSession),
        math.ceil(n_hashes / HASHES_PER_TASK),
    )
    packets = map_bounded_batches(
        nodes, partial(_partition_hashes, n_parts), _SHUFFLE_BATCH_SCHEMA, by="hashes"
    )
    partitions = packets.repartitionById(n_parts, "part").groupBy("part")
    return partitions.applyInArrow(
        _filter_duplicate_hashes, "hash bigint, node bigint, number smallint"
    )


def count_and_salt_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's occurrence count in this batch (capped at 2) and a salt.

    A hash seen twice here is already a known duplicate, and one unsalted occurrence is enough to
    match it against other batches. The rest are salted to spread hot keys across partitions.
    """
    order = hashes.argsort()
    is_first = run_start_mask(hashes[order])
    n_occurrences = np.full(len(hashes), 2, np.int8)
    n_occurrences[order[is_first & np.roll(is_first, -1)]] = 1
    salts = np.zeros(len(hashes), np.uint64)
    duplicate_indices = order[~is_first]
    salts[duplicate_indices] = mix(duplicate_indices.astype(np.uint64) + hashes.sum())
    return n_occurrences, salts


def to_shuffle_batches(
    partition_keys: np.ndarray, n_parts: int, columns: ColumnBatch
) -> ColumnBatch:
    """Group ``columns`` into lists, with one row per non-empty target partition (``part``)."""
    partition_ids = (partition_keys % n_parts).astype(np.min_scalar_type(n_parts))
    order = partition_ids.argsort(kind="stable")
    starts = np.flatnonzero(run_start_mask(partition_ids[order]))
    sizes = np.diff(starts, append=len(partition_ids))
    list_columns = {
        name: to_list_array(values[order], sizes) for name, values in columns.items()
    }
    return {"part": partition_ids[order[starts]], **list_columns}


def _partition_hashes(n_parts: int, rows: pa.RecordBatch) -> ColumnBatch:
    data, offsets = flatten_to_bytes(rows["hashes"])
    hashes = data.view(np.uint64)
    counts = np.diff(offsets) // hashes.itemsize
    n_occurrences, salts = count_and_salt_hashes(hashes)
    columns = {
        "hash": hashes.view(np.int64),
        "n_places": n_occurrences,
        "node": rows["node"].to_numpy().repeat(counts),
        "number": concat_ranges(0, counts).astype(np.int16),
    }
    return to_shuffle_batches(mix(hashes) + salts, n_parts, columns)


def _filter_duplicate_hashes(packets: pa.Table) -> pa.Table:
    column_names = ["hash", "node", "number", "n_places"]
    entries = pa.table({name: pc.list_flatten(packets[name]) for name in column_names})
    local_counts, _ = count_and_salt_hashes(entries["hash"].to_numpy().view(np.uint64))
    return entries.filter(
        np.maximum(local_counts, entries["n_places"]) > 1
    ).drop_columns("n_places")
