"""Reading corpus tables and keeping intermediate results on shared storage."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.sources.lakehouse import shared_root


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of the folder ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to the cluster's shared folder and read back.

    Cuts lineage so that a lost executor does not repeat the work before this point, and
    gives Spark the true size of the result, from which it picks join strategies. The files
    stay in the shared folder after the run.
    """
    return _written(df, shared_root(df.sparkSession, "corpus"))


def _written(df: DataFrame, folder: str) -> DataFrame:
    path = f"{folder}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def stored_for_now(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Gives a function that works like ``stored``, but whose files are removed when the block ends.

    What is needed later must be stored by ``stored`` within the block. The files lie in a new
    folder of this block's own, so nothing else is removed.
    """
    folder = f"{shared_root(spark, 'corpus')}-{uuid.uuid4().hex}"
    try:
        yield lambda df: _written(df, folder)
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
