"""Session-level settings the library reads but does not own.

Jobs that cut lineage (``DataFrame.checkpoint``), MLlib's ALS checkpointing and
streaming progress all need a folder on storage every executor can reach.  The
cluster names it in ``spark.checkpoint.dir``; it is read from the session and a
default is derived only when the setting is absent.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def state_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and streaming progress.

    Order of preference: ``spark.checkpoint.dir``, the SparkContext's
    checkpoint folder, then a ``_checkpoints`` folder inside the warehouse
    (the shared location managed tables already live in).  The SparkContext
    checkpoint folder is set to the result when it is not set yet, so MLlib
    and ``DataFrame.checkpoint`` can use it.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_state_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the state root for one run of a job."""
    return f"{state_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
