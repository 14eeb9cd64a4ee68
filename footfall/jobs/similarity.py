"""Jobs that find businesses rated by similar sets of users."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import incremental, minhash
from footfall.operators.listings import merge_duplicate_ratings, find_duplicate_listings
from footfall.operators.overlap import KEY_PAIR, rename_pair_keys
from footfall.operators.recommend.matrix import clean_ratings
from footfall.operators.similarity import SIMILARITY_THRESHOLD, users_by_business
from footfall.plans.staging import materialize
from footfall.sources import schemas
from footfall.sources.deliveries import accepted, parse_rating_lines
from footfall.sources.readers import read_csv_records, read_json_records, read_lines
from footfall.sources.sinks import write_csv, write_table
from footfall.sources.store import Store


def find_similar_businesses(
    spark: SparkSession,
    ratings: str,
    output: str,
    threshold: float = SIMILARITY_THRESHOLD,
    bands: int = minhash.DEFAULT_LAYOUT.n_bands,
    rows: int = minhash.DEFAULT_LAYOUT.n_rows,
) -> None:
    """Find similar business pairs with MinHash LSH and write them as CSV, sorted by pair."""
    rater_sets = materialize(_read_business_raters(spark, ratings))
    pairs = minhash.similar_pairs(
        rater_sets, threshold, minhash.BandLayout(bands, rows)
    )
    write_csv(rename_pair_keys(pairs.orderBy(*KEY_PAIR), "business_id"), output)


def store_signatures(
    spark: SparkSession,
    ratings: str,
    store: str,
    hashes: int = minhash.DEFAULT_LAYOUT.n_hashes,
    seed: int = minhash.SEED,
) -> DataFrame:
    """Store each business's MinHash signature, saving the hash parameters as store metadata."""
    signatures = minhash.signatures(_read_business_raters(spark, ratings), hashes, seed)
    parameters = {
        "hash_function": minhash.HASH_FUNCTION,
        "n_hashes": hashes,
        "seed": seed,
    }
    with Store(spark, store).commit(**parameters) as commit:
        return commit.replace(
            "signatures", signatures.toDF("business_id", "n_users", "signature")
        )


def update_similar_pairs(
    spark: SparkSession, lines: str, store: str, initial: str = ""
) -> DataFrame:
    """Incrementally update the stored ``similar_pairs`` table with incoming ratings.

    ``initial`` is the path of the ratings used to bootstrap a new store. Returns the changed pairs.
    """
    table_store = Store(spark, store)
    incoming = users_by_business(accepted(parse_rating_lines(read_lines(spark, lines))))

    def apply_batch(rater_sets: DataFrame) -> None:
        with table_store.commit() as commit:
            incremental.refresh_similar_pairs(commit, rater_sets, SIMILARITY_THRESHOLD)

    def read_snapshot() -> tuple[DataFrame, DataFrame]:
        members = table_store.read("members", incremental.MEMBERS_SCHEMA)
        return members, table_store.read(
            "similar_pairs", incremental.SIMILAR_PAIRS_SCHEMA
        )

    if initial and "members" not in table_store:
        apply_batch(_read_business_raters(spark, initial))
    previous_snapshot = read_snapshot()
    apply_batch(incoming)
    return rename_pair_keys(
        incremental.diff_similar_pairs(*previous_snapshot, *read_snapshot()),
        "business_id",
    )


def merge_double_listings(
    spark: SparkSession,
    businesses: str,
    ratings: str,
    output: str,
    threshold: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Deduplicate business listings by name, city and rater similarity.

    Writes the ``retired`` table, which maps each duplicate id to its canonical id, the deduplicated
    ``businesses`` table, and the merged ``ratings`` as CSV. Returns the merged ratings with their
    sources.
    """
    listings = read_json_records(spark, businesses, schemas.BUSINESS)
    valid_ratings = materialize(
        clean_ratings(read_csv_records(spark, ratings, schemas.RATING))
    )
    duplicates = write_table(
        find_duplicate_listings(listings, valid_ratings, threshold), f"{output}/retired"
    )
    write_table(
        listings.join(duplicates, "business_id", "anti"), f"{output}/businesses"
    )
    merged = materialize(merge_duplicate_ratings(valid_ratings, duplicates))
    write_csv(merged.select(schemas.RATING.names), f"{output}/ratings")
    return merged


def _read_business_raters(spark: SparkSession, ratings: str) -> DataFrame:
    return users_by_business(read_csv_records(spark, ratings, schemas.RATING))
