"""Session helpers: table paths, the shared working folder, model-table broadcasts."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Model tables (profiles, lexicons) are broadcast only up to this size; larger
# ones fall back to a shuffled join.
BROADCAST_BYTES = 256 << 20


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job output.

    Read from ``spark.checkpoint.dir``.  A local session without one gets a private
    temporary folder; on a cluster the machines would not share it, so that is an error.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not conf_dir and not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    if not conf_dir:
        conf_dir = tempfile.mkdtemp(prefix="postpulse-")
        spark.conf.set("spark.checkpoint.dir", conf_dir)
        spark.sparkContext.setCheckpointDir(conf_dir)
    return conf_dir.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/postpulse/{name}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    The written table cuts the lineage: a lost executor costs a re-read of
    files, not the jobs before it, and several readers share one computation.
    What was shuffled for it is removed at once instead of at some later garbage collection.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    with settings(spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for the time of a ``with`` block, for example while a stream starts and copies them."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names a single file rather than a folder."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(target) and files.getFileStatus(target).isFile()


def checked_broadcast(df: DataFrame, row_bytes: int = 64, rows: int | None = None) -> DataFrame:
    """Broadcast a model table of ``rows`` rows of about ``row_bytes`` each if it fits.

    Unknown ``rows`` are counted, one cheap action on a small table.  Above
    ``BROADCAST_BYTES`` the table is returned as is and Spark plans a shuffled join.
    """
    rows = df.count() if rows is None else rows
    return F.broadcast(df) if rows * row_bytes <= BROADCAST_BYTES else df


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists; a missing path fails at load, before any job runs."""
    try:
        spark.read.format("binaryFile").load(path)
        return True
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def swap_file(spark: SparkSession, path: str, text: str) -> None:
    """Writes a small text file in one step: readers see the old content or the new one."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target, draft = hadoop.Path(path), hadoop.Path(f"{path}-{uuid.uuid4().hex}")
    out = draft.getFileSystem(conf).create(draft)
    out.write(bytearray(text.encode()))
    out.close()
    replace = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    replace[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(draft.getFileSystem(conf).getUri(), conf).rename(draft, target, replace)
