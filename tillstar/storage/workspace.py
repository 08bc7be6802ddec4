"""The cluster's shared work folder, named by ``spark.checkpoint.dir``."""

import re
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillstar.errors import JobError

_SETUP_LOCK = threading.Lock()

_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver JVM rather than on separate executors."""
    return re.fullmatch(r"local(\[.*])?", spark.sparkContext.master) is not None


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, making it the checkpoint directory if none is set.

    It may be left unconfigured only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    with _SETUP_LOCK:
        checkpoint_dir = sc.getCheckpointDir()
        folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
        if not folder:
            if not is_local_mode(spark):
                raise JobError(
                    "Set spark.checkpoint.dir to a folder that all executors share"
                )
            folder = tempfile.mkdtemp(prefix="tillstar-")
        if not checkpoint_dir:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_folder(spark)}/tillstar/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, so the result survives executor loss.

    Upstream shuffle files are no longer needed, so Spark is told to clean them up immediately.
    """
    shared_folder(rows.sparkSession)
    conf = rows.sparkSession.conf
    with _SETUP_LOCK:
        # A DataFrame captures the value of this setting when it is created.
        previous_value = conf.get(_RELEASE_SHUFFLES)
        conf.set(_RELEASE_SHUFFLES, "true")
        try:
            with_cleanup = rows.select("*")
        finally:
            conf.set(_RELEASE_SHUFFLES, previous_value)
    return with_cleanup.checkpoint()
