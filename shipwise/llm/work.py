"""Written intermediate results and size-checked broadcasts shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shipwise.session import fresh_dir

# Rows of up to a few dozen bytes that a broadcast may hold: under 100 MB.
MAX_BROADCAST_ROWS = 1_000_000


#: Makes Spark remove the shuffle files of a query when it ends, and not when the driver happens to collect garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Queries that are made and run in this block leave no shuffle files on the executors' disks."""
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.unset(FREE_SHUFFLES) if before is None else spark.conf.set(FREE_SHUFFLES, before)


def stored(df: DataFrame, kind: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later jobs read the files instead of repeating the work, and nothing is
    lost with an executor. The shuffle files of ``df`` are removed."""
    path = fresh_dir(df.sparkSession, f"llm/{kind}")
    with shuffles_freed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df``, marked for broadcast if it has at most ``max_rows`` rows.

    ``df`` is counted, so it should be a stored table of narrow rows. Above
    the bound the join is left to a shuffle."""
    return F.broadcast(df) if df.count() <= max_rows else df


def shipped(spark: SparkSession, value: Any) -> Callable[[], Any]:
    """A function that gives tasks ``value``, a model for example.

    The value travels with the code of its classes, so executors need not have
    this package. Each worker opens it once."""
    packed = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    def opened() -> Any:
        if not hasattr(packed, "opened"):
            packed.opened = cloudpickle.loads(packed.value)
        return packed.opened

    return opened


def replacing(df: DataFrame, text: str, new: str) -> tuple[DataFrame, list[str], StructType]:
    """Input and output of a task that turns one text column into new ones.

    Returns ``df`` with the text as its last column, the names of the other
    columns, and the schema of those followed by ``new``, a list of fields.
    New columns take the place of old ones with the same name."""
    added = StructType.fromDDL(new)
    others = [c for c in df.columns if c not in (text, *added.names)]
    rows = df.select(*[F.col(f"`{c}`") for c in others], F.col(text).cast("string"))
    return rows, others, StructType([*rows.schema.fields[:-1], *added.fields])
