"""Parquet tables with atomic multi-table commits.

Every write goes to a new directory ``NAME/version=...``. A small manifest file, published last,
lists the directories that currently make up each table, so a job that fails midway leaves the
previous version intact. Reading a table is a plain scan of those directories. Files are never
overwritten or deleted, and a store supports only one writer at a time.

A table may be hash-partitioned into buckets on its key columns. Spark can then prune a scan to the
buckets containing given keys, and buckets can be replaced individually; see :mod:`.keyed`.
"""

import json
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.types import StructType

from footfall.plans.joins import get_shuffle_partitions
from footfall.sources.files import SharedPath


class TableSnapshot:
    """A view of a store's tables at a specific version."""

    def __init__(self, spark: SparkSession, path: str, tables: dict[str, dict]):
        self.spark = spark
        self.path = path
        self._tables = tables

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def folders(self, name: str) -> list[str]:
        """Return the paths of a table's data directories."""
        return [
            f"{self._home(name)}/{folder}" for folder in self._table(name)["folders"]
        ]

    def bucket_columns(self, name: str) -> list[str]:
        """Return the columns a table is bucketed by, or an empty list if it is not bucketed."""
        return self._table(name)["bucket_by"]

    def n_buckets(self, name: str) -> int:
        """Return the number of buckets in a bucketed table, including empty ones."""
        return self._table(name)["n_buckets"]

    def buckets_of(self, name: str, keys_df: DataFrame) -> set[int]:
        """Return the IDs of the buckets that the keys in ``keys_df`` hash to."""
        return {
            row[0]
            for row in keys_df.select(_bucket_id_expr(self._table(name)))
            .distinct()
            .collect()
        }

    def read(
        self,
        name: str,
        schema: StructType | str | None = None,
        buckets: Collection[int] | None = None,
    ) -> DataFrame:
        """Read a table or selected buckets. Given a ``schema``, a missing table reads as empty."""
        if name not in self and schema is not None:
            return self.spark.createDataFrame([], schema).limit(0)
        return self._scan(name, self.folders(name), buckets)

    def _table(self, name: str) -> dict:
        if name not in self:
            raise LookupError(f"no table {name!r} has been committed to {self.path}")
        return self._tables[name]

    def _home(self, name: str) -> str:
        return f"{self.path}/{self._table(name)['home']}"

    def _scan(
        self, name: str, folders: list[str], buckets: Collection[int] | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(self._table(name)["schema"])
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        df = self.spark.read.schema(schema).load(
            folders, "parquet", basePath=self._home(name)
        )
        if buckets is not None:
            df = df.filter(f"bucket IN ({', '.join(map(str, [-1, *buckets]))})")
        return df.select(schema.names)


class Store(TableSnapshot):
    """A directory of tables at its latest commit, with metadata that tracks job progress."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path.rstrip("/"), {})
        self.version = self._latest_version()
        self.notes: dict = {}
        """Commit metadata: the latest value of each key passed to :meth:`commit`."""
        if self.version:
            manifest = json.loads(self._pointer(self.version).read_text())
            self._tables = manifest["tables"]
            self.notes = manifest["notes"]

    @contextmanager
    def commit(self, **notes: object) -> Iterator["Commit"]:
        """Stage writes and publish them atomically if the block exits without an error."""
        tables = dict(self._tables)
        notes = self.notes | notes
        yield Commit(self, tables)
        if self._latest_version() != self.version:
            raise FileExistsError(f"another writer has committed to {self.path}")
        self._pointer(self.version + 1).publish_text(
            json.dumps({"tables": tables, "notes": notes})
        )
        self._tables, self.notes, self.version = tables, notes, self.version + 1

    def superseded(self) -> list[str]:
        """List old directories the latest commit no longer references, for the caller to delete."""
        referenced = {folder for name in self._tables for folder in self.folders(name)}
        referenced_parents = {folder.rsplit("/", 1)[0] for folder in referenced}
        candidates = []
        for name in SharedPath(self.spark, f"{self.path}/[^_]*").matching_names():
            for version in SharedPath(
                self.spark, f"{self.path}/{name}/version=*"
            ).matching_names():
                folder = f"{self.path}/{name}/{version}"
                if folder in referenced_parents:
                    buckets = SharedPath(
                        self.spark, f"{folder}/bucket=*"
                    ).matching_names()
                    candidates += [f"{folder}/{bucket}" for bucket in buckets]
                elif version < f"version={self.version + 1:010d}":
                    candidates.append(folder)
        return sorted(set(candidates) - referenced)

    def _latest_version(self) -> int:
        manifest_path = SharedPath(
            self.spark, f"{self.path}/_commits/*.json"
        ).last_match()
        return (
            int(manifest_path.rsplit("/", 1)[1].removesuffix(".json"))
            if manifest_path
            else 0
        )

    def _pointer(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.path}/_commits/{version:010d}.json")


class Commit(TableSnapshot):
    """The staged table state that :meth:`Store.commit` will publish.

    Each write returns a fresh scan of the rows it wrote.
    """

    def __init__(self, store: Store, tables: dict[str, dict]):
        super().__init__(store.spark, store.path, tables)
        self.store = store

    def replace(
        self,
        name: str,
        df: DataFrame,
        bucket_by: Sequence[str] = (),
        n_buckets: int = 0,
        is_dealt: bool = False,
    ) -> DataFrame:
        """Replace a table with ``df``. The bucket count defaults to the shuffle partition count.

        :param is_dealt: skip the shuffle because ``df`` is already mostly partitioned by bucket.
        """
        self._tables[name] = {
            "home": name,
            "schema": df.schema.jsonValue(),
            "bucket_by": list(bucket_by),
            "n_buckets": n_buckets or get_shuffle_partitions(self.spark),
        }
        return self._write(name, df, kept=[], is_dealt=is_dealt)

    def append(
        self, name: str, df: DataFrame, bucket_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append ``df`` to a table, creating the table if it does not exist."""
        if name not in self:
            return self.replace(name, df, bucket_by)
        return self._write(name, df, kept=self._tables[name]["folders"])

    def replace_buckets(
        self, name: str, buckets: Collection[int], df: DataFrame
    ) -> DataFrame:
        """Replace the contents of ``buckets`` with ``df``. Every row must hash to one of them."""
        folders = self._table(name)["folders"]
        retained = [
            folder for folder in folders if int(folder.rsplit("=", 1)[1]) not in buckets
        ]
        return self._write(name, df, retained)

    def drop(self, name: str) -> None:
        """Drop a table from the new version, if it exists."""
        self._tables.pop(name, None)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a table without moving its files, replacing any table named ``new_name``."""
        self._tables[new_name] = self._tables.pop(name)

    def _write(
        self, name: str, df: DataFrame, kept: list[str], is_dealt: bool = False
    ) -> DataFrame:
        table_meta = self._tables[name]
        version = f"version={self.store.version + 1:010d}-{uuid.uuid4().hex[:12]}"
        path = f"{self._home(name)}/{version}"
        new_folders = [version]
        if table_meta["bucket_by"]:
            bucketed_df = df.withColumn("bucket", _bucket_id_expr(table_meta))
            if not is_dealt:
                # Rebalance to write one file per small bucket and split buckets skewed by hot keys.
                bucketed_df = bucketed_df.hint("rebalance", "bucket")
            # Sorting by key improves compression, both on disk and in downstream shuffles.
            bucketed_df = bucketed_df.sortWithinPartitions(
                "bucket", *table_meta["bucket_by"]
            )
            bucketed_df.write.option("compression", "zstd").partitionBy(
                "bucket"
            ).parquet(path)
            buckets = SharedPath(self.spark, f"{path}/bucket=*").matching_names()
            new_folders = [f"{version}/{bucket}" for bucket in buckets]
        else:
            df.write.parquet(path)
        self._tables[name] = table_meta | {"folders": kept + new_folders}
        return self._scan(name, self.folders(name)[len(kept) :])


def _bucket_id_expr(table_meta: dict) -> Column:
    return pmod(xxhash64(*table_meta["bucket_by"]), table_meta["n_buckets"]).cast("int")
