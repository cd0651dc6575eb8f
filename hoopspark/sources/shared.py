"""Tables that several jobs need, computed once for each state of their inputs."""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

import hoopspark
from hoopspark.session import checkpoint_root
from hoopspark.sources.paths import children, exists
from hoopspark.sources.tables import table_state


def shared_table(spark: SparkSession, data_dir: str, name: str, inputs: tuple[str, ...], build: Callable[[], DataFrame]) -> DataFrame:
    """The table ``name`` that ``build`` computes from the ``inputs`` in ``data_dir``.

    It is stored below ``spark.checkpoint.dir``, for other sessions too if the session names that
    folder. The next job reads it from there, as long as the input files have the same names, sizes
    and times of change. A new release of this package, a changed input or a cleaned
    folder leads to a new computation; a job that stops leaves nothing that others would read.
    """
    state = json.dumps([hoopspark.__version__, [table_state(data_dir, table) for table in inputs]])
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    folder = os.path.join(root, "hoopspark", "shared", f"{name}-{hashlib.sha256(state.encode()).hexdigest()[:32]}")
    for child in children(folder):
        if exists(os.path.join(folder, child, "_SUCCESS")):
            return spark.read.parquet(os.path.join(folder, child))
    path = os.path.join(folder, uuid.uuid4().hex)
    build().write.parquet(path)
    return spark.read.parquet(path)
