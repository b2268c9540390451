"""Written intermediate tables in the shared work folder, reused while their
inputs are unchanged.

A stored table's folder name carries a fingerprint of the raw files it was
built from (path, size and modification time of each, read through Hadoop's
FileSystem, so any shared filesystem works) and of the library's code. A job asking for the same table
over the same inputs reads the written copy instead of recomputing it; a
changed input gives a new fingerprint and a fresh build. Tables are written
completely before they are used, so an executor lost mid-job never leaves a
half-written table behind for later readers (Spark's commit protocol writes
``_SUCCESS`` last).
"""

from __future__ import annotations

import functools
import hashlib
import importlib.resources
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shipwise.session import fresh_dir, work_root
from shipwise.sources.tables import table_path


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def publish(spark: SparkSession, tmp: str, final: str) -> None:
    """Moves a folder this run has just written into its final place.

    Concurrent jobs may build the same stored table; each writes its own
    temporary folder and the first to finish is published. A later one finds
    the table in place and removes its own temporary copy."""
    fs, src = _hadoop_path(spark, tmp)
    _, dst = _hadoop_path(spark, final)
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if fs.exists(dst) or not fs.rename(src, dst):
        fs.delete(src, True)


def replace_with(spark: SparkSession, tmp: str, final: str) -> None:
    """Puts a folder this run has just written in place of ``final``. An older
    version is moved aside (kept, renamed ``<final>.replaced-<id>``), never
    deleted, and readers never see a half-written folder."""
    fs, dst = _hadoop_path(spark, final)
    if fs.exists(dst):
        _, aside = _hadoop_path(spark, f"{final}.replaced-{uuid.uuid4().hex}")
        fs.rename(dst, aside)
    publish(spark, tmp, final)


def build_once(spark: SparkSession, final: str, marker: str, write: Callable[[str], None]) -> None:
    """Runs ``write(folder)`` into a fresh temporary folder and publishes it
    as ``final``, unless ``final/marker`` already exists."""
    if exists(spark, f"{final}/{marker}"):
        return
    tmp = f"{final}.tmp-{uuid.uuid4().hex}"
    write(tmp)
    publish(spark, tmp, final)


@functools.cache
def code_version() -> str:
    """Hash of the library's source, so that a table built by other code is not reused."""
    package = importlib.resources.files("shipwise")
    sources = sorted(package.rglob("*.py")) if hasattr(package, "rglob") else []
    return hashlib.sha256(b"".join(source.read_bytes() for source in sources)).hexdigest()


def fingerprint(spark: SparkSession, tables_dir: str, tables: Sequence[str], extra: str = "") -> str:
    """Hash of every file of the listed raw tables (path, size, modification
    time) and of this library's code."""
    h = hashlib.sha256(f"{extra}:{code_version()}".encode())
    for name in sorted(tables):
        path = table_path(tables_dir, name)
        fs, p = _hadoop_path(spark, path)
        h.update(path.encode())
        if fs.exists(p):
            files = fs.listFiles(p, True)
            found = []
            while files.hasNext():
                file = files.next()
                found.append(f"{file.getPath()}:{file.getLen()}:{file.getModificationTime()}")
            h.update("\n".join(sorted(found)).encode())
    return h.hexdigest()[:16]


def store_dir(spark: SparkSession, kind: str, key: str) -> str:
    return f"{work_root(spark)}/shipwise/store/{kind}-{key}"


def stored_table(
    spark: SparkSession,
    kind: str,
    tables_dir: str,
    tables: Sequence[str],
    build: Callable[[], DataFrame],
    extra: str = "",
) -> DataFrame:
    """The table ``build()`` returns, written once per distinct input."""
    path = store_dir(spark, kind, fingerprint(spark, tables_dir, tables, extra))
    build_once(spark, path, "_SUCCESS", lambda tmp: build().write.parquet(tmp))
    return spark.read.parquet(path)


def written(df: DataFrame, kind: str) -> DataFrame:
    """``df`` written to a new work folder and read back, for a result that one job uses several times."""
    path = fresh_dir(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


# Independent small outputs are written by concurrent Spark jobs so that one
# job's tail does not leave the cluster idle; Spark schedules jobs from
# several threads side by side.
PARALLEL_WRITES = 4


def write_tables(
    spark: SparkSession, sections: dict[str, DataFrame | Callable[[], DataFrame]], out_dir: str
) -> DataFrame:
    """Writes each DataFrame to ``<out_dir>/<name>`` (Parquet), several at a
    time, and returns (report, n_rows, path) for every written table. A
    section may be given as a function building its DataFrame, so that
    sections whose building runs jobs of its own are built concurrently too."""
    from concurrent.futures import ThreadPoolExecutor

    def write(item: tuple[str, DataFrame | Callable[[], DataFrame]]) -> tuple[str, int, str]:
        name, section = item
        df = section() if callable(section) else section
        path = f"{out_dir}/{name}"
        df.write.parquet(path)
        return name, spark.read.parquet(path).count(), path

    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        rows = list(pool.map(write, sections.items()))
    return spark.createDataFrame(rows, "report string, n_rows bigint, path string")
