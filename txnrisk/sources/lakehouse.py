"""Lakehouse tables with all-or-nothing replacement.

A :class:`Lakehouse` is one root folder plus one catalog database. Every table is a
catalog table whose location is a *version folder* under ``<root>/tables/<name>/``.
Replacing a table writes the new contents into a fresh version folder and, only after
Spark has committed every file there, points the catalog table at it. So:

* readers resolve the table either to the old folder or to the new one, never to a
  half-written folder;
* a failed or interrupted write leaves the old version as the current one (the
  unfinished folder is simply never referenced);
* a schema check before the write rejects contents whose column names, order or types
  differ from the table's.

Old version folders are kept; they are the table's history and what a reader that
resolved the table before a swap is still scanning.

Partitioned tables that rewrite single partitions in place use
:meth:`Lakehouse.create_partitioned` and :meth:`Lakehouse.overwrite_partitions`.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from txnrisk.sources.tables import read_table_path


class SchemaMismatchError(ValueError):
    """The contents to write do not have the target table's schema."""


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder: the session's ``spark.checkpoint.dir``, else the
    checkpoint folder set on its SparkContext. On a cluster it names storage every
    executor can reach."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("no shared folder: set spark.checkpoint.dir (or the SparkContext checkpoint dir)")
    return base


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's shared folder and continue from the written copy,
    so every later consumer (and any recomputation after a lost executor) reads the same
    rows instead of re-running a nondeterministic step."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint(eager=True)


def shared_root(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the cluster's shared folder."""
    base = shared_folder(spark)
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{base.rstrip('/')}/txnrisk/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def schema_signature(schema: StructType) -> list[tuple[str, str]]:
    """Column names and types in order; nullability is ignored."""
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(expected: StructType, actual: StructType, table: str) -> None:
    """Raise :class:`SchemaMismatchError` unless names, order and types agree."""
    if schema_signature(expected) != schema_signature(actual):
        raise SchemaMismatchError(
            f"schema of new contents for {table} differs from the table's: "
            f"table {schema_signature(expected)}, new {schema_signature(actual)}"
        )


class Lakehouse:
    """A root folder and a catalog database holding the pipeline's tables, all written and
    read in ``table_format`` (any file format that the session knows)."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None,
                 attach_existing: bool = True, table_format: str = "parquet"):
        self.spark = spark
        self.table_format = table_format
        self.root = root.rstrip("/")
        self._written: set[str] = set()
        digest = hashlib.sha1(self.root.encode()).hexdigest()[:16]
        self.database = database or f"txnrisk_{digest}"
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}/catalog'"
        )
        if attach_existing:
            self.attach()

    # -- tables found under the root -----------------------------------------------------
    def _list(self, path: str) -> list[tuple[str, bool]]:
        """Entries directly under ``path`` as (name, is_directory); empty if it is missing."""
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(path)
        fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(folder):
            return []
        return [(st.getPath().getName(), st.isDirectory()) for st in fs.listStatus(folder)]

    def attach(self) -> list[str]:
        """Register the tables found under the root that the catalog does not know yet (for
        example after a restart with an in-memory catalog). Each table points at its newest
        version folder that Spark committed (one holding ``_SUCCESS``); unfinished folders
        are never picked. Returns the names registered."""
        found = []
        for name, is_dir in self._list(self.path("tables")):
            if not is_dir or self.exists(name):
                continue
            versions = sorted((v for v, d in self._list(self.path("tables", name)) if d and v.startswith("v-")),
                              reverse=True)
            for version in versions:
                location = self.path("tables", name, version)
                if any(f == "_SUCCESS" for f, _ in self._list(location)):
                    self._register(name, location)
                    found.append(name)
                    break
        return found

    def _register(self, name: str, location: str, columns: str = "", partitioning: str = "") -> None:
        """Create the catalog table over files already written, with the partitions found there."""
        self.spark.sql(f"CREATE TABLE {self.qualified(name)} {columns} USING {self.table_format} {partitioning} "
                       f"LOCATION '{location}'")
        if any(column.isPartition for column in self.spark.catalog.listColumns(f"{self.database}.{name}")):
            self.spark.catalog.recoverPartitions(f"{self.database}.{name}")

    # -- names and paths -------------------------------------------------------------
    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def location(self, name: str) -> str:
        """The folder the table currently points at."""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}")
        return rows.filter("col_name = 'Location'").first()["data_type"]

    def read_version(self, location: str) -> DataFrame:
        """The rows of one version folder, whatever the table points at later."""
        return read_table_path(self.spark, location, self.table_format)

    def new_folder(self, *parts: str) -> str:
        """A new version folder under ``parts``; later ones sort after earlier ones."""
        millis = int(time.time() * 1000)
        return self.path(*parts, f"v-{millis:013d}-{uuid.uuid4().hex[:8]}")

    def folders_in(self, path: str) -> list[str]:
        """Names of the folders directly under ``path``."""
        return [name for name, is_folder in self._list(path) if is_folder]

    def _new_version_path(self, name: str) -> str:
        return self.new_folder("tables", name)

    def remove_former_versions(self, name: str) -> list[str]:
        """Remove the table's former version folders that this object wrote. Returns those that it did
        not write, which stay."""
        present = self.location(name).rstrip("/").rsplit("/", 1)[-1]
        former = [self.path("tables", name, v) for v in self.folders_in(self.path("tables", name)) if v != present]
        for version in self._written.intersection(former):
            folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(version)
            folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        return [version for version in former if version not in self._written]

    # -- whole-table replacement -------------------------------------------------------
    def overwrite_table(
        self,
        df: DataFrame,
        name: str,
        check: bool = True,
    ) -> DataFrame:
        """Replace the table's rows with ``df``; create the table if it does not exist.

        With ``check`` the new schema must equal the existing table's (names, order and
        types), else :class:`SchemaMismatchError` is raised before anything is written.
        Returns the table as now stored.
        """
        table = self.qualified(name)
        existed = self.exists(name)
        if existed and check:
            check_schema(self.read(name).schema, df.schema, table)
        version = self._new_version_path(name)
        df.write.format(self.table_format).mode("errorifexists").save(version)
        self._written.add(version)
        if existed:
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{version}'")
            self.spark.sql(f"REFRESH TABLE {table}")
        else:
            self._register(name, version)
        return self.read(name)

    def merge_into(self, source: DataFrame, name: str, key="TransactionID",
                   base: DataFrame | None = None) -> DataFrame:
        """Upsert ``source`` into the table by ``key`` (a column name or a list of them; nulls
        match nulls): matching rows are replaced, new keys inserted, other rows kept.
        ``source`` must hold one row per key. When the table does not exist yet, ``base``
        (if given) stands for its current rows, and the merged result creates it in one write.

        The merged contents are written as a new version, so a failed merge leaves the old
        table readable and running the same merge twice gives the same rows.
        """
        if not self.exists(name) and base is None:
            return self.overwrite_table(source, name)
        target = self.read(name) if self.exists(name) else base
        check_schema(target.schema, source.schema, self.qualified(name))
        keys = [key] if isinstance(key, str) else list(key)
        incoming = source.select(*[source[k].alias(f"_merge_{k}") for k in keys])
        cond = None
        for k in keys:
            term = target[k].eqNullSafe(incoming[f"_merge_{k}"])
            cond = term if cond is None else cond & term
        kept = target.join(incoming, on=cond, how="left_anti")
        return self.overwrite_table(kept.unionByName(source), name)

    def append(self, df: DataFrame, name: str) -> DataFrame:
        """Append rows to a log-style table, creating it when missing."""
        if not self.exists(name):
            return self.overwrite_table(df, name)
        check_schema(self.read(name).schema, df.schema, self.qualified(name))
        df.write.insertInto(self.qualified(name))
        self.spark.sql(f"REFRESH TABLE {self.qualified(name)}")
        return self.read(name)

    # -- partitioned tables ------------------------------------------------------------
    def create_partitioned(
        self, df: DataFrame, name: str, partition_by: list[str], max_records_per_file: int = 5_000_000,
    ) -> DataFrame:
        """Write ``df`` as a table with one folder per value of ``partition_by``, replacing the
        table of that name once all files are written.

        A null partition value gets a folder of its own and reads back as null. Rows are
        rebalanced by partition value: a small value is written by one task into one file, a
        large one is split over several tasks. Files hold at most ``max_records_per_file`` rows.
        """
        location = self._new_version_path(name)
        (df.hint("rebalance", *partition_by).write.format(self.table_format).partitionBy(*partition_by)
         .option("maxRecordsPerFile", max_records_per_file).mode("errorifexists").save(location))
        if self.exists(name):
            self.spark.sql(f"DROP TABLE {self.qualified(name)}")
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        keys = ", ".join(f"`{key}`" for key in partition_by)
        self._register(name, location, f"({columns})", f"PARTITIONED BY ({keys})")
        return self.read(name)

    def overwrite_partitions(self, df: DataFrame, name: str) -> DataFrame:
        """Replace only the partitions present in ``df``; other partitions stay as they are."""
        table = self.qualified(name)
        columns = self.read(name).columns
        check_schema(self.read(name).schema, df.select(columns).schema, table)
        key = "spark.sql.sources.partitionOverwriteMode"
        previous = self.spark.conf.get(key)
        self.spark.conf.set(key, "dynamic")
        try:
            df.select(columns).write.insertInto(table, overwrite=True)
        finally:
            self.spark.conf.set(key, previous)
        self.spark.sql(f"REFRESH TABLE {table}")
        return self.read(name)
