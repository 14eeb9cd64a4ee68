"""Jobs that mine frequent itemsets from files of user-business pairs."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.baskets import (
    collect_basket_items,
    build_baskets,
    build_large_baskets,
    build_large_state_baskets,
    index_business_listings,
)
from footfall.operators.itemset_upkeep import update_itemsets, initialize_itemsets
from footfall.operators.itemsets import (
    frequent_itemsets,
    sort_itemsets,
    decode_itemsets,
    find_son_candidates,
)
from footfall.plans.staging import materialize
from footfall.sources import schemas
from footfall.sources.deliveries import accepted, parse_rating_files
from footfall.sources.readers import read_csv_records, read_json_records, read_lines
from footfall.sources.sinks import write_json, write_table
from footfall.sources.store import Store


def mine_baskets(
    spark: SparkSession,
    case: int,
    support: int,
    pairs: str,
    output: str,
    chunks: int = 2,
) -> DataFrame:
    """Mine frequent sets of businesses (case 1) or users (case 2) with the two-pass SON algorithm.

    Writes the first-pass candidates to ``intermediate`` and the result to ``frequent``, as JSON
    lines sorted by size, then by items. Returns the candidates with their support counts.
    """
    baskets = build_baskets(read_csv_records(spark, pairs, schemas.PAIR), case)
    return _mine_in_two_passes(baskets, support, chunks, output)


def mine_large_baskets(
    spark: SparkSession,
    threshold: int,
    support: int,
    pairs: str,
    output: str,
    chunks: int = 2,
) -> DataFrame:
    """Mine frequent sets of businesses among users with more than ``threshold`` businesses.

    The output layout and return value match :func:`mine_baskets`.
    """
    return _mine_in_two_passes(
        _read_large_baskets(spark, threshold, pairs), support, chunks, output
    )


def store_large_baskets(
    spark: SparkSession, threshold: int, pairs: str, output: str
) -> DataFrame:
    """Write and return a table of the baskets with more than ``threshold`` businesses."""
    basket_items = collect_basket_items(_read_large_baskets(spark, threshold, pairs))
    return write_table(basket_items.toDF("user_id", "size", "business_ids"), output)


def mine_each_state(
    spark: SparkSession,
    threshold: int,
    support: int,
    pairs: str,
    businesses: str,
    output: str,
) -> DataFrame:
    """Mine every state's large baskets in one run and write the itemsets partitioned by state."""
    listings = index_business_listings(
        read_json_records(spark, businesses, schemas.BUSINESS)
    )
    baskets = build_large_state_baskets(
        read_csv_records(spark, pairs, schemas.PAIR), listings, threshold
    )
    frequent = frequent_itemsets(baskets, support, scope=["state"])
    frequent = materialize(decode_itemsets(frequent, listings, ["state"]))
    write_json(sort_itemsets(frequent, ["state"]), output, partition_by=["state"])
    return frequent


def refresh_itemsets(
    spark: SparkSession,
    threshold: int,
    support: int,
    lines: str,
    store: str,
    initial: str = "",
) -> DataFrame:
    """Add new ratings to the stored baskets and update the ``frequent`` itemsets of large baskets.

    ``initial`` is the path of the pairs used to bootstrap a new store. Updates are idempotent and
    independent of input order and batching. Returns the frequent itemsets with their support
    counts before and after the update.
    """
    table_store = Store(spark, store)
    parameters = {"threshold": threshold, "support": support}
    incoming_baskets = build_baskets(
        accepted(parse_rating_files(read_lines(spark, lines)))
    )
    if "frequent" not in table_store:
        initial_baskets = incoming_baskets.limit(0)
        if initial:
            pairs = read_csv_records(spark, initial, schemas.PAIR)
            initial_baskets = (
                pairs.select(*schemas.PAIR_KEY).dropna().toDF("basket", "item")
            )
        with table_store.commit(parameters=parameters) as commit:
            initialize_itemsets(commit, initial_baskets, threshold, support)
    if table_store.notes["parameters"] != parameters:
        raise ValueError(
            f"{store} was mined with other parameters: {table_store.notes['parameters']}"
        )
    with table_store.commit() as commit:
        return update_itemsets(commit, incoming_baskets, threshold, support)


def _read_large_baskets(spark: SparkSession, threshold: int, pairs: str) -> DataFrame:
    return build_large_baskets(read_csv_records(spark, pairs, schemas.PAIR), threshold)


def _mine_in_two_passes(
    baskets: DataFrame, support: int, chunks: int, output: str
) -> DataFrame:
    # A per-chunk support threshold of 1 would make every subset of every basket a candidate.
    if not 1 <= chunks < max(support, 2):
        raise ValueError(
            f"a support of {support} allows 1 to {max(support - 1, 1)} chunks"
        )
    candidates = materialize(find_son_candidates(materialize(baskets), support, chunks))
    frequent = candidates.filter(f"support >= {support}").drop("n_chunks")
    write_json(sort_itemsets(candidates), f"{output}/intermediate")
    write_json(sort_itemsets(frequent), f"{output}/frequent")
    return candidates
