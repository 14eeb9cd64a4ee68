"""Key-based lookups and upserts on stored tables, with bucket pruning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from footfall.plans.staging import materialize
from footfall.sources.store import Commit, TableSnapshot


def lookup(
    snapshot: TableSnapshot,
    table_name: str,
    keys: DataFrame,
    schema: StructType | str | None = None,
    columns: Sequence[str | Column] = ("*",),
) -> DataFrame:
    """Return the rows of a table that match ``keys`` on the table's bucket columns.

    If ``schema`` is given, a missing table is treated as empty. ``columns`` are projected before
    any shuffle and must include the join keys.
    """
    if table_name not in snapshot:
        return snapshot.read(table_name, schema).select(*columns)
    join_columns = snapshot.bucket_columns(table_name)
    keys = materialize(keys.select(join_columns).distinct())
    df = snapshot.read(
        table_name, buckets=snapshot.buckets_of(table_name, keys)
    ).select(*columns)
    return df.join(keys, join_columns, "semi").select(df.columns)


def upsert(
    commit: Commit,
    table_name: str,
    updates: DataFrame,
    key_columns: list[str],
    deleted: DataFrame | None = None,
    bucket_by: Sequence[str] = (),
) -> DataFrame:
    """Upsert ``updates`` on the non-null ``key_columns`` and delete the keys in ``deleted``.

    Each affected bucket is rewritten with its unchanged rows plus the updates. A new table is
    bucketed by ``bucket_by``, which must be a subset of ``key_columns`` and defaults to all of
    them. Returns the materialized ``updates``.
    """
    if table_name not in commit:
        return commit.replace(table_name, updates, bucket_by or key_columns)
    updates = materialize(updates)
    changed_keys = updates.select(key_columns)
    if deleted is not None:
        changed_keys = changed_keys.union(materialize(deleted.select(key_columns)))
    if buckets := commit.buckets_of(table_name, changed_keys):
        unchanged = commit.read(table_name, buckets=buckets).join(
            changed_keys, key_columns, "anti"
        )
        commit.replace_buckets(table_name, buckets, unchanged.unionByName(updates))
    return updates
