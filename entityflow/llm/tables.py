"""Reading the text tables, and landing intermediate results in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from entityflow.session import run_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def release_shuffles(spark: SparkSession) -> None:
    """Lets Spark remove the shuffle files of finished jobs.

    It does so when their plans are collected as garbage, which a long run of
    large jobs on a quiet driver would otherwise reach only after its disks are full.
    """
    spark._jvm.System.gc()


class Scratch:
    """Landed tables of one computation, removed when it has landed its result."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder = spark, run_folder(spark, name)
        self.paths: dict[str, list[str]] = {}

    def land(self, df: DataFrame, name: str, by: str | None = None) -> DataFrame:
        """``df`` written and read back; with a folder for each value of the column ``by``, if given."""
        path = f"{self.folder}/{name}-{uuid.uuid4().hex}"
        df.write.option("compression", "zstd").parquet(path, partitionBy=by)
        release_shuffles(self.spark)
        self.paths.setdefault(name, []).append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self) -> None:
        """Removes everything landed here."""
        self._delete(self.folder)

    def remove_old(self, name: str, keep: int = 0) -> None:
        """Removes the tables landed under one name but for the last ``keep``."""
        landed = self.paths.get(name, [])
        while len(landed) > keep:
            self._delete(landed.pop(0))

    def remove_part(self, name: str, part: str) -> None:
        """Removes the folder ``part`` of the table last landed under ``name``."""
        self._delete(f"{self.paths[name][-1]}/{part}")

    def _delete(self, folder: str) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def land(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the cluster's shared folder and read back.

    This cuts the lineage: a lost executor costs the steps since the last
    landed table, and a result that two branches read is computed once.
    """
    spark = df.sparkSession
    path = f"{run_folder(spark, name)}/rows"
    df.write.option("compression", "zstd").parquet(path)
    release_shuffles(spark)
    return spark.read.schema(df.schema).parquet(path)
