"""Readers for the site's input data, in Parquet or the raw text formats.

A path may also refer to a table in a table store, such as ``store/ratings``, in which case the
latest committed version is read.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    from_csv,
    inline,
    min_by,
    monotonically_increasing_id,
    sha2,
    unhex,
)
from pyspark.sql.types import StructType

from footfall.plans.joins import join_aggregate
from footfall.plans.ordering import with_running_totals, with_group_row_number
from footfall.plans.staging import materialize
from footfall.sources import schemas
from footfall.sources.files import SharedPath
from footfall.sources.keyed import lookup, upsert
from footfall.sources.store import Store

_LEDGER_SCHEMA = "file_name string, digest binary, occurrence bigint, line_id bigint"


def table_path(folder: str, name: str) -> str:
    """Return the path of the Parquet table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def table_paths(folder: str, *names: str) -> list[str]:
    """Return the :func:`table_path` of each named table."""
    return [table_path(folder, name) for name in names]


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load the Parquet table ``name`` from ``folder`` using its declared schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
        table_path(folder, name)
    )


def load_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Load each named table with :func:`load_table`."""
    return [load_table(spark, folder, name) for name in names]


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether ``path``, or the first data file under it, has a ``.parquet`` extension."""
    if path.rstrip("/").endswith(".parquet"):
        return True
    return (SharedPath(spark, path).first_data_file() or "").endswith(".parquet")


def read_json_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read records from JSON Lines files, or from a Parquet copy."""
    source = _resolve_source(spark, path, schema)
    return spark.read.schema(schema).json(source) if isinstance(source, str) else source


def read_csv_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read records by column position from CSV files with headers, or from a Parquet copy."""
    source = _resolve_source(spark, path, schema)
    if isinstance(source, str):
        return parse_csv_records(
            select_lines_with_metadata(spark.read.text(source)), schema
        )
    return source


def read_lines(
    spark: SparkSession, path: str, ledger: Store | None = None
) -> DataFrame:
    """Read raw lines as ``(line_id, file_name, line)`` from a line table or from text files.

    Lines from text files get sequential IDs in file name order. A ``ledger`` keeps the IDs stable
    across runs: a line that was present when its file was last read keeps its ID even if it has
    moved, and new lines get IDs higher than all existing ones.
    """
    source = _resolve_source(spark, path, schemas.LINE)
    if not isinstance(source, str):
        return source
    lines = _assign_line_ids(select_lines_with_metadata(spark.read.text(source)))
    return lines if ledger is None else _reconcile_line_ids(materialize(lines), ledger)


def select_lines_with_metadata(text_df: DataFrame) -> DataFrame:
    """Select each line of a text scan with its source file path and block start offset."""
    return text_df.selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block",
        "value AS line",
    )


def parse_csv_records(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse records from the :func:`select_lines_with_metadata` output for complete CSV files.

    Files are often concatenated and repeat the header, so every line equal to its file's first
    line is dropped.
    """
    headers = (
        _add_block_row_index(lines.filter("block = 0"))
        .groupBy("file_name")
        .agg(min_by("line", "row").alias("line"))
    )
    data_lines = join_aggregate(lines, headers, ["file_name", "line"], "anti").filter(
        "line != ''"
    )
    record = from_csv("line", schema.simpleString(), {"escape": '"'})
    return data_lines.select(inline(array(record)))


def _resolve_source(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame | str:
    """Return a DataFrame for a store table or Parquet data, or ``path`` itself for text files."""
    root, _, name = path.rstrip("/").rpartition("/")
    if not root.endswith(":/") and SharedPath(spark, f"{root}/_commits").exists():
        return Store(spark, root).read(name).select(schema.names)
    return spark.read.schema(schema).parquet(path) if is_parquet(spark, path) else path


def _add_block_row_index(lines: DataFrame) -> DataFrame:
    """Add a ``row`` index column that increases within each file block."""
    return lines.withColumn("row", monotonically_increasing_id())


def _assign_line_ids(lines: DataFrame) -> DataFrame:
    """Assign sequential IDs from 0 to :func:`select_lines_with_metadata` output, in file order."""
    lines = materialize(_add_block_row_index(lines))
    block_stats = lines.groupBy("file_name", "block").agg(
        F.min("row").alias("first_row"), count("*").alias("n_lines")
    )
    block_ends = with_running_totals(
        block_stats, ["file_name", "block"], {"end": col("n_lines")}
    )
    return join_aggregate(lines, block_ends, ["file_name", "block"]).selectExpr(
        "end - n_lines + row - first_row AS line_id", "file_name", "line"
    )


def _reconcile_line_ids(lines: DataFrame, ledger: Store) -> DataFrame:
    """Reuse the IDs of previously seen lines and sync the ledger with the current file contents."""
    content_key = ["file_name", "digest"]
    ledger_key = [*content_key, "occurrence"]
    hashed_lines = lines.withColumn("digest", unhex(sha2("line", 256)))
    known_ids = lookup(ledger, "delivered_lines", lines, _LEDGER_SCHEMA).toDF(
        *ledger_key, "known_id"
    )
    next_line_id = ledger.notes.get("next_line_id", 0)
    joined = materialize(
        with_group_row_number(hashed_lines, content_key, ["line_id"], "occurrence")
        .join(known_ids, ledger_key, "full")
        .withColumn("line_id", coalesce("known_id", col("line_id") + next_line_id))
    )
    with ledger.commit(next_line_id=next_line_id + lines.count()) as commit:
        new_ids = joined.filter("known_id IS NULL").select(*ledger_key, "line_id")
        upsert(
            commit,
            "delivered_lines",
            new_ids,
            ledger_key,
            joined.filter("line IS NULL"),
            ["file_name"],
        )
    return joined.filter("line IS NOT NULL").select(schemas.LINE.names)
