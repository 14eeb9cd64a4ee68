"""Near-duplicate detection by circulant MinHash (Li and Li 2022), LSH banding and exact Jaccard."""

import math
from fractions import Fraction
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    monotonically_increasing_id,
    row_number,
    struct,
)

from footfall.llm.arrays import (
    ColumnBatch,
    to_list_array,
    map_bounded_batches,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from footfall.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    materialize_with_cleanup,
    select_keyed_texts,
)
from footfall.llm.hashing import RabinKarp, mix, build_parity_sketch, hash_words
from footfall.llm.linking import Comparison, find_candidate_buckets, assign_components
from footfall.operators.graph.structure import join_node_attributes
from footfall.plans.joins import join_aggregate_once
from footfall.plans.staging import materialize

# Shingles are hashed into a universe of this size, on which the two permutations act.
UNIVERSE = 1 << 20
# Number of shingles per batch when looking up signature coordinates.
_STEP_SHINGLES = 512
# Buckets with more unresolved documents than this are split on rare shingles.
CROWDED_DOCUMENTS = 4096
RARE_SHINGLE_DOCUMENTS = 512


class CirculantMinHash:
    """MinHash variant that derives every signature coordinate from two permutations.

    The first permutation randomizes the set's elements. Coordinate ``k`` is the minimum over those
    elements of the second permutation, circularly shifted by ``k``, so each element's values are a
    contiguous slice of a lookup table.
    """

    def __init__(self, n_coordinates: int, seed: int):
        self.n_coordinates = n_coordinates
        self.seed = seed

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of a set of well-mixed hashes."""
        initial_permutation, shift_table = self._permutations
        elements = initial_permutation[(hashes % UNIVERSE).astype(np.int64)]
        min_values = np.full(self.n_coordinates, UNIVERSE, np.uint32)
        for start in range(0, len(elements), _STEP_SHINGLES):
            values = shift_table[elements[start : start + _STEP_SHINGLES]]
            np.minimum(min_values, values.min(axis=0), out=min_values)
        return min_values

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """The first permutation and a table of each element's values under shifts of the second."""
        rng = np.random.default_rng(self.seed)
        first, second = (rng.permutation(UNIVERSE).astype(np.uint32) for _ in range(2))
        wrapped = np.resize(second, UNIVERSE + self.n_coordinates - 1)
        return first, sliding_window_view(wrapped, self.n_coordinates)


def compute_min_bands(threshold: float, band_rows: int, miss_rate: float) -> int:
    """Return the fewest bands whose false negative rate at ``threshold`` is <= ``miss_rate``."""
    if threshold == 1:
        return 1
    return math.ceil(math.log(miss_rate) / math.log1p(-(threshold**band_rows)))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    band_rows: int = 6,
    miss_rate: float = 1e-6,
    seed: int = 0,
) -> DataFrame:
    """Cluster documents whose word shingle sets have Jaccard similarity of at least ``threshold``.

    Returns ``(DOC_KEY, doc_id, n_shingles, component_id, group_size, kept)`` for every row.
    Clusters are connected components, identified by their smallest document id. Exactly one row
    with that id is marked ``kept`` per cluster, even if rows or ids are duplicated. Only ASCII
    letters are lowercased. A text with fewer than ``shingle_words`` words is a single shingle; a
    null or blank text has no shingles and forms its own cluster.

    Every match is verified on the full sets of 64-bit shingle hashes. The number of bands is chosen
    so that a pair at the threshold is missed with probability at most ``miss_rate``; more similar
    pairs are missed far less often.

    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    if not (
        0 < threshold <= 1 and 0 < miss_rate < 1 and shingle_words > 0 and band_rows > 0
    ):
        raise ValueError(
            "threshold and miss_rate must be shares, and the sizes positive"
        )
    minhash = CirculantMinHash(
        compute_min_bands(threshold, band_rows, miss_rate) * band_rows, seed
    )
    compute_signatures = partial(
        _compute_signatures, RabinKarp(), shingle_words, minhash, band_rows
    )
    schema = f"{DOC_KEY_SCHEMA}, doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>"
    texts = select_keyed_texts(docs)

    def cluster_documents() -> DataFrame:
        signatures = map_bounded_batches(texts, compute_signatures, schema)
        rows = materialize(signatures.withColumn("row", monotonically_increasing_id()))
        # Deduplicate identical shingle sets into one node with a representative row.
        representative = F.min(
            struct(col("row").alias("node"), *DOC_KEY, "bands")
        ).alias("first")
        nodes = materialize(
            rows.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(representative)
            .select("digest", "first.*")
        )
        members = find_candidate_buckets(
            nodes.selectExpr("explode(bands) AS bucket", "node", "true AS is_indexed")
        )
        candidates = nodes.select("node", *DOC_KEY).join(
            members.select("node").distinct(), "node"
        )
        comparison = _build_jaccard_comparison(
            texts.join(candidates, DOC_KEY), shingle_words, threshold
        )
        return _select_canonical_rows(
            rows, assign_components(nodes.select("digest", "node"), members, comparison)
        )

    return materialize_with_cleanup(docs.sparkSession, cluster_documents)


def _build_jaccard_comparison(
    candidates: DataFrame, shingle_words: int, threshold: float
) -> Comparison:
    """Build an exact Jaccard ``Comparison`` for ``(node, text)`` rows, using integer arithmetic."""
    numerator, denominator = Fraction(threshold).limit_denominator().as_integer_ratio()
    sets = materialize(
        map_bounded_batches(
            candidates.select("node", "text").distinct(),
            partial(_compute_set_features, RabinKarp(), shingle_words),
            "node bigint, size bigint, features array<bigint>, sketch binary",
        )
    )

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        intersection_size_sql = (
            "bigint(size(array_intersect(src_features, dst_features)))"
        )
        return (
            join_node_attributes(pairs, sets, "size", "features")
            .filter(
                f"{denominator + numerator} * {intersection_size_sql} >= {numerator} * (src_size + dst_size)"
            )
            .select(pairs.columns)
        )

    slack_sql = (
        f"ceil(size * {denominator - numerator} / {denominator + numerator}) AS slack"
    )
    max_missing_sql = f"size * {denominator - numerator} div {denominator} AS reach"
    sketches = sets.selectExpr("node", "sketch", slack_sql)
    split_buckets = partial(
        _split_hot_buckets, sets.selectExpr("node", "features", max_missing_sql)
    )
    return Comparison(sketches, verify_pairs, CROWDED_DOCUMENTS, split_buckets)


def _split_hot_buckets(sets: DataFrame, crowds: DataFrame) -> DataFrame:
    """Split the hot buckets in ``crowds`` without losing matches, returning ``(bucket, node)``.

    Uses prefix filtering: a matching set lacks at most ``reach`` of a node's features, so the two
    share one of their ``reach + 1`` rarest features. Each rare feature in that prefix becomes a
    bucket. Only nodes with too few rare features also remain in their original hot buckets.
    """
    node_features = materialize(
        join_aggregate_once(
            sets, crowds.select("node").distinct(), "node", "semi"
        ).select("node", "reach", explode("features").alias("feature"))
    )
    rare_features = (
        node_features.groupBy("feature")
        .count()
        .filter(f"count <= {RARE_SHINGLE_DOCUMENTS}")
    )
    rarity_rank = row_number().over(
        Window.partitionBy("node").orderBy("count", "feature")
    )
    prefix_features = materialize(
        join_aggregate_once(node_features, rare_features, "feature")
        .withColumn("rarity", rarity_rank)
        .filter("rarity <= reach + 1")
    )
    fallback_members = crowds.join(
        prefix_features.filter("rarity > reach"), "node", "anti"
    ).select("bucket", "node")
    return fallback_members.union(
        prefix_features.filter("count > 1").select("feature", "node")
    )


def _select_canonical_rows(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add each row's cluster id, cluster size and ``kept`` from ``(digest, node, component)``."""
    clustered = materialize(
        rows.join(nodes, "digest", "left").selectExpr(
            *DOC_KEY,
            "doc_id",
            "n_shingles",
            "row",
            "coalesce(component, row) AS component",
        )
    )
    cluster_stats = clustered.groupBy("component").agg(
        expr("min(doc_id) AS component_id"),
        expr("count(*) AS group_size"),
        expr("min(struct(doc_id IS NULL, doc_id, text_key, row)).row AS kept_row"),
    )
    return join_aggregate_once(clustered, cluster_stats, "component").selectExpr(
        *DOC_KEY,
        "doc_id",
        "n_shingles",
        "component_id",
        "group_size",
        "row = kept_row AS kept",
    )


def _compute_shingle_sets(
    hasher: RabinKarp, shingle_words: int, texts: pa.Array
) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    word_hashes, n_words = hash_words(pc.ascii_lower(texts))
    widths = np.minimum(n_words, shingle_words)
    counts = np.where(n_words > 0, n_words - widths + 1, 0)
    starts = concat_ranges(lengths_to_offsets(n_words)[:-1], counts)
    shingles = mix(hasher.stretches(word_hashes[0], starts, widths.repeat(counts)))
    sorted_shingles = map(np.sort, np.split(shingles, counts.cumsum()[:-1]))
    return [hashes[run_start_mask(hashes)] for hashes in sorted_shingles]


def _compute_signatures(
    hasher: RabinKarp,
    shingle_words: int,
    minhash: CirculantMinHash,
    band_rows: int,
    rows: pa.RecordBatch,
) -> ColumnBatch:
    """Compute the size, digest and LSH band buckets of each text's shingle set."""
    sets = _compute_shingle_sets(hasher, shingle_words, rows["text"])
    n_bands = minhash.n_coordinates // band_rows
    signatures = np.concatenate([minhash.signature(hashes) for hashes in sets])
    band_indices = np.tile(np.arange(n_bands, dtype=np.uint64), len(sets))
    buckets = mix(hasher.windows(signatures, band_rows)[::band_rows]) + band_indices
    return {
        "n_shingles": [len(hashes) for hashes in sets],
        "digest": [xxhash.xxh3_128_digest(hashes) for hashes in sets],
        "bands": to_list_array(buckets.view(np.int64), [n_bands] * len(sets)),
    }


def _compute_set_features(
    hasher: RabinKarp, shingle_words: int, rows: pa.RecordBatch
) -> ColumnBatch:
    """Compute each text's full shingle set, along with its size and parity sketch."""
    sets = _compute_shingle_sets(hasher, shingle_words, rows["text"])
    sizes = [len(hashes) for hashes in sets]
    return {
        "size": sizes,
        "features": to_list_array(np.concatenate(sets).view(np.int64), sizes),
        "sketch": [build_parity_sketch(hashes) for hashes in sets],
    }
