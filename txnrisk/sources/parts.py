"""Tables cut into parts, of which a merge rewrites only those it touches.

Each part's files lie in a folder of their own. A small catalog table names the folder that holds
each part at present. A merge writes the parts it touches to new folders and then replaces that
small table in one step, so readers see all of a merge or nothing of it, and the files of other
parts stay as they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txnrisk.sources.lakehouse import Lakehouse, check_schema, cut_lineage

_PART = "_part"


class PartedTable:
    """The table ``name`` of a lakehouse, with ``part`` giving each row's part as text of letters,
    digits, ``-`` and ``_``. There should be at most some thousand parts."""

    def __init__(self, lakehouse: Lakehouse, name: str, schema: StructType, part: Column):
        self.lakehouse, self.name, self.schema, self.part = lakehouse, name, schema, part
        self._folders_table = f"{name}_parts"

    def exists(self) -> bool:
        return self.lakehouse.exists(self._folders_table)

    def folders(self) -> dict[str, str]:
        """The folder that holds each part; parts without rows have none."""
        return dict(self.lakehouse.read(self._folders_table).select("Part", "Folder").collect())

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """The table's rows, or only those of ``parts``; other parts' files are not opened."""
        folders = self.folders()
        wanted = [folders[p] for p in sorted(folders if parts is None else set(parts) & set(folders))]
        spark = self.lakehouse.spark
        if not wanted:
            return spark.createDataFrame([], self.schema)
        return spark.read.format(self.lakehouse.table_format).schema(self.schema).load(wanted)

    def parts_of(self, rows: DataFrame) -> set[str]:
        return {r[0] for r in rows.select(self.part).distinct().collect()}

    def replace(self, rows: DataFrame, parts: Iterable[str] | None = None) -> None:
        """Make ``rows`` the only contents of ``parts``, or of the whole table. A part that gets no rows
        is gone. Large parts are written by several tasks."""
        check_schema(self.schema, rows.schema, self.name)
        version = self.lakehouse.new_folder("parts", self.name)
        rows.withColumn(_PART, self.part).hint("rebalance", _PART).write.format(self.lakehouse.table_format) \
            .partitionBy(_PART).save(version)
        written = {entry.removeprefix(f"{_PART}="): f"{version}/{entry}"
                   for entry in self.lakehouse.folders_in(version) if entry.startswith(f"{_PART}=")}
        if parts is not None:
            parts = set(parts)
            if not set(written) <= parts:
                raise ValueError(f"rows for {self.name} lie outside the parts to replace: {sorted(set(written) - parts)}")
            written |= {p: folder for p, folder in self.folders().items() if p not in parts}
        self.lakehouse.overwrite_table(
            self.lakehouse.spark.createDataFrame(sorted(written.items()), "Part string, Folder string"), self._folders_table)

    def merge(self, source: DataFrame, key: str = "TransactionID",
              before_commit: Callable[[DataFrame, DataFrame], None] | None = None) -> set[str]:
        """Upsert ``source`` (one row per key) and return the parts rewritten: those it has rows for, and
        those that held the rows it replaces. To find the latter, the key column of all parts is read.

        ``before_commit(replaced, source)`` is called with the old and new rows before readers see the merge.
        """
        source = cut_lineage(source)
        replaced = cut_lineage(self.read().join(source.select(key), key, "left_semi").select(self.schema.fieldNames()))
        touched = self.parts_of(source) | self.parts_of(replaced)
        if touched:
            if before_commit:
                before_commit(replaced, source)
            kept = self.read(touched).join(source.select(key), key, "left_anti")
            self.replace(kept.unionByName(source).select(self.schema.fieldNames()), touched)
        return touched
