"""Session settings and the shared working folder that jobs write into."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for. AQE re-plans joins and coalesces small shuffle
# partitions at run time, and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "toponorm", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None, event_log_dir: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    ``event_log_dir`` makes Spark write its event log there, for stage and task times
    without a web UI.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if event_log_dir:
        conf["spark.eventLog.enabled"] = "true"
        conf["spark.eventLog.dir"] = event_log_dir
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs, as the cluster names it.

    It is read from the session (``spark.checkpoint.dir`` or the context's checkpoint
    folder). A job never invents a machine-local folder: on a cluster that folder would
    not be visible to every executor.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            spark.sparkContext.setCheckpointDir(folder)
    if not folder:
        raise ValueError(
            "No shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a location every executor can read and write.")
    return folder


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A location under the shared folder for a job's tables or streaming checkpoints."""
    return posixpath.join(shared_dir(spark), "toponorm", *parts)


def dataset_tag(data_dir: str) -> str:
    """A folder name that identifies a data folder: its base name and a digest of its path."""
    import hashlib

    normalized = data_dir.rstrip("/")
    digest = hashlib.sha1(normalized.encode("utf-8")).hexdigest()[:12]
    return f"{posixpath.basename(normalized) or 'root'}-{digest}"


def data_job_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Default location of a table a job derives from ``data_dir``.

    Stored dictionaries, match tables, outputs and streaming checkpoints of different data
    folders never share a location, so reusing a stored table or resuming a stream always
    refers to the same inputs.
    """
    return job_dir(spark, dataset_tag(data_dir), *parts)


def spread(df: DataFrame) -> DataFrame:
    """Deal rows evenly over all cores, for a step that costs much more than its rows weigh.
    A stream keeps the partitions of its micro-batches."""
    return df if df.isStreaming else df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def package_archive() -> str:
    """A zip of this package, built on the driver, to hand to Spark's Python file
    distribution (``SparkContext.addPyFile`` or ``spark-submit --py-files``)."""
    import os
    import tempfile
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="toponorm-pyfiles-"), "toponorm.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    return archive


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the executors' Python workers.

    Hands a zip of the package to ``SparkContext.addPyFile``, which is how Spark
    distributes Python code to a cluster (the same as ``spark-submit --py-files``). Does
    nothing when it was already shipped to this context.
    """
    sc = spark.sparkContext
    marker = "_toponorm_shipped"
    if getattr(sc, marker, False):
        return
    sc.addPyFile(package_archive())
    setattr(sc, marker, True)


def release_cached(spark: SparkSession) -> None:
    """Drop every table the jobs kept in memory or on local disk for reuse.

    Jobs keep small lookup sides and parsed pages once computed, for the steps that
    read them again. A long-running session that runs many jobs calls this between
    them; anything dropped is recomputed from its lineage if it is needed again. Tables that
    the user cached stay.
    """
    from toponorm.operators.joins import release_reused

    release_reused()
