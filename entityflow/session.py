"""Session-level helpers: where jobs may write intermediate and published data.

Jobs never pick a machine-local folder. Landed crawl stages, snapshots and
streaming progress live under the shared folder the cluster names in
``spark.checkpoint.dir`` (or the one set with ``SparkContext.setCheckpointDir``).
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises if none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc = spark.sparkContext
        root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared folder configured: set spark.checkpoint.dir (or SparkContext.setCheckpointDir)"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/entityflow/{job}/{uuid.uuid4().hex}"


def path_missing(error: AnalysisException) -> bool:
    """Whether a read failed only because nothing was written there yet."""
    return error.getCondition() == "PATH_NOT_FOUND"


def keep_repeated_keys(spark: SparkSession) -> None:
    """Let the session parse JSON objects that repeat a key, as JSON allows; the last value counts.

    Spark refuses such a document by default, and knows no option of a single query for it.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
