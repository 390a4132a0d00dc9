"""Loading the named input tables from a folder of Parquet files."""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Tables:
    """A folder of tables of which some come from elsewhere, such as delivered
    text files. Jobs take it in place of the folder."""

    folder: str
    frames: dict[str, DataFrame] = field(default_factory=dict)


def read_table(spark: SparkSession, root: str | Tables, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``, or the frame that ``root`` has for it.

    Parquet keeps column pruning and predicate pushdown available to every job,
    so a job that needs three columns of a wide table reads only those three.
    """
    if isinstance(root, Tables):
        if name in root.frames:
            return root.frames[name]
        root = root.folder
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def shared_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the cluster's shared checkpoint folder.

    The folder named by ``spark.checkpoint.dir`` is reachable from every
    executor, so state tables, stream checkpoints and model files written there
    survive the loss of any single machine. A new sub-folder is taken for every
    call so runs never share or clear each other's files.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for job state"
        )
    return os.path.join(base, "cellprint", f"{purpose}-{uuid.uuid4().hex[:12]}")
