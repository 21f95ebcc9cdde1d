"""Session settings and the shared working folder."""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``, or else from the checkpoint folder set
    on the context.  The executors write there, so it must be storage that all
    of them share; without one, the job stops here instead of losing files on
    single machines.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise ValueError("No shared work folder: set spark.checkpoint.dir to a folder that the driver and all "
                         "executors can write, when the session is built")
    return path.rstrip("/")


#: Applications whose executors have this package's code.
_SHIPPED: set[str] = set()


def package_archive() -> bytes:
    """This package's code as a zip file that Python can import from."""
    root, out = Path(__file__).parent, io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for path in sorted(root.rglob("*.py")):
            z.write(path, path.relative_to(root.parent))
    return out.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Send this package's code to the executors, once for each application.

    Python callbacks name the functions that they use, so executors must be able to import
    them.  The archive goes to the shared work folder; where none is set, the package must be
    installed on the executors or passed with ``--py-files``.  Reading a table by name does
    this, so only callers that bring their own DataFrames need to call it.
    """
    sc = spark.sparkContext
    shared = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared or sc.applicationId in _SHIPPED:
        return
    path = sc._jvm.org.apache.hadoop.fs.Path(f"{run_dir(spark, 'code')}/orderly.zip")
    out = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path, False)
    try:
        out.write(package_archive())
    finally:
        out.close()
    sc.addPyFile(path.toString())
    _SHIPPED.add(sc.applicationId)


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared working folder."""
    return f"{work_dir(spark)}/orderly/{job}/{uuid.uuid4().hex}"


def recommended_conf() -> dict[str, str]:
    """Settings the jobs are written for (adaptive execution, UTC, Arrow)."""
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app: str = "orderly") -> SparkSession:
    """A local session with the recommended settings, for tests and trials.

    All its tasks run on this machine, so a new temporary folder serves as the
    shared work folder where none is configured.
    """
    b = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in recommended_conf().items():
        b = b.config(k, v)
    b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
    b = b.config("spark.driver.memory", os.environ.get("ORDERLY_DRIVER_MEMORY", "8g"))
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.conf.get("spark.checkpoint.dir", None) and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="orderly-"))
    return spark


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared working folder and read it back.

    Used before plans that read the same derived rows several times (for
    example decoded messages feeding a summary and a window): the costly
    derivation runs once, and the lineage is cut, so a lost executor does not
    redo it.
    """
    path = run_dir(df.sparkSession, job)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
