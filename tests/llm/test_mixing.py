"""Test source mixing against iteratively computed reference targets and shard quotas."""

from collections import Counter

import pytest

from footfall.llm.mixing import assign_cyclic_weights, mix_sources, compute_shard_quotas
from tests.llm.corpus import build_doc_rows, generate_prose, tokenize
from tests.support import assert_rows_equal

ROWS = build_doc_rows(generate_prose(n, 20 + n * 37 % 400) for n in range(120)) + [
    (200, generate_prose(200, 900), "Z"),
    (201, "", "wordless"),
]
BLOCK, SHARD = 8, 100


def source_order(source: str | None) -> tuple:
    return source is None, source


@pytest.fixture(scope="module")
def draw(documents):
    docs = documents(ROWS)
    weights = assign_cyclic_weights(docs, (1, 2, 3))
    return lambda seed, n_partitions: mix_sources(
        docs.repartition(n_partitions),
        weights,
        block_words=BLOCK,
        shard_blocks=SHARD,
        seed=seed,
    )


@pytest.fixture(scope="module")
def mix(draw):
    return draw(seed=0, n_partitions=1)


@pytest.fixture(scope="module")
def sizes():
    sizes = Counter()
    for _, text, source in ROWS:
        sizes[source] += len(tokenize(text))
    return {source: sizes[source] for source in sorted(sizes, key=source_order)}


@pytest.fixture(scope="module")
def targets(sizes):
    weights = {source: n % 3 + 1 for n, source in enumerate(sizes)}
    capped = {}
    while True:
        rate = (sum(sizes.values()) - sum(capped.values())) / sum(weights.values())
        over_cap = [
            source
            for source, weight in weights.items()
            if weight * rate > 3 * sizes[source]
        ]
        if not over_cap:
            return {
                source: capped.get(source, weights.get(source, 0) * rate)
                for source in sizes
            }
        capped[over_cap[0]] = 3.0 * sizes[over_cap[0]]
        del weights[over_cap[0]]


def test_targets_are_capped_at_three_times_source_size(mix, sizes, targets):
    assert (
        2
        < sum(targets[source] == 3 * size for source, size in sizes.items())
        < len(sizes)
    )
    assert_rows_equal(
        mix.select("doc_id", "size", "source_size", "target"),
        [
            (doc_id, len(tokenize(text)), sizes[source], targets[source])
            for doc_id, text, source in ROWS
        ],
    )


def test_sampled_word_counts_match_targets_within_rounding(mix, targets):
    rows = mix.collect()
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source and row.size]
        sampling_rates = sorted(row.taken / row.size for row in source_rows)
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5
        assert sum(not rate.is_integer() for rate in sampling_rates) <= 1
        assert not sampling_rates or sampling_rates[-1] <= min(sampling_rates[0] + 1, 3)
    for row in rows:
        assert row.taken == sum(span.length for span in row.spans)
        assert all(
            0 <= span.start < span.start + span.length <= row.size for span in row.spans
        )


def test_block_size_is_respected_for_small_corpus(documents):
    docs, block_sizes = documents(ROWS), Counter()
    for row in mix_sources(docs, assign_cyclic_weights(docs, (1, 2, 3))).collect():
        for span in row.spans:
            block_sizes[row.source, span.block] += span.length
    partial_sources = [
        source for (source, _), size in block_sizes.items() if size != 2048
    ]
    assert max(block_sizes.values()) == 2048 and len(partial_sources) == len(
        set(partial_sources)
    )


def test_shard_quotas_match_sainte_lague_apportionment(mix, targets):
    n_blocks, quotas = Counter(), Counter()
    while pending := [
        source
        for source in targets
        if n_blocks[source] * BLOCK < round(targets[source])
    ]:
        next_source = max(
            pending, key=lambda source: targets[source] / (2 * n_blocks[source] + 1)
        )
        block_index = n_blocks.total()
        n_blocks[next_source] += 1
        quotas[block_index // SHARD, next_source] += 1
    assert_rows_equal(
        compute_shard_quotas(mix).drop("n_words"),
        [(*key, n) for key, n in quotas.items()],
    )


def test_sampling_depends_on_seed_but_not_partitioning(draw, mix):
    assert_rows_equal(draw(seed=0, n_partitions=5), mix)
    assert (
        not draw(seed=1, n_partitions=1)
        .select("doc_id", "taken")
        .exceptAll(mix.select("doc_id", "taken"))
        .isEmpty()
    )


def test_source_without_weight_is_not_sampled(documents, table):
    docs = documents([(1, "a b", "listed"), (2, "c d e f g h i j", "unlisted")])
    weights = table([("listed", 0.5), ("absent", 9.0)], "source string, weight double")
    mix = mix_sources(docs, weights)
    assert_rows_equal(
        mix.select("doc_id", "target", "taken"), [(1, 6.0, 6), (2, 0.0, 0)]
    )
