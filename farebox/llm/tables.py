"""Reading the corpus tables and storing intermediate results in the shared work folder."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from farebox.session import fresh_folder

# The folder that each stored table was written to.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared work folder and read it back.

    Later steps then start from files that every executor sees, so a lost
    executor costs no recomputation, and Spark knows the true size of the table
    when it picks a join.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that :func:`stored` has written, after their last use.

    What was derived from them must be stored itself by then.  The JVM then collects the plans of finished steps,
    which lets Spark delete their shuffle files.
    """
    for table in tables:
        jvm, path = table.sparkSession._jvm, _folders.pop(table)
        folder = jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(table.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)
        jvm.System.gc()
