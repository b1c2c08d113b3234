"""Steps that several text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxpulse.session import new_work_dir, shared_dir

#: Runs of anything but ASCII white space: a word of the word-counting operators.
WORD = r"[^\x20\x09-\x0D]+"
#: Characters that one step of a vectorised pass holds at once.
CHARS_AT_ONCE = 4_000_000

Batches = Iterator[pa.RecordBatch]

#: MB of texts that go to Python at once. By default 10,000 rows do, and whole
#: texts then take hundreds of MB beside an executor's heap.
TEXT_MB = 4

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def _step_settings(spark: SparkSession, batch_mb: int | None) -> Iterator[None]:
    """Delete the shuffle files of a step as soon as it ends, and bound the
    batches that it hands to Python.

    Nothing reads the files once its result is stored; by default those of all
    steps pile up on the executors' disks until the driver collects garbage.
    """
    settings = {_FREE_SHUFFLES: "true"} | ({_BATCH_BYTES: str(batch_mb << 20)} if batch_mb else {})
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def releasing(function: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """``function`` for ``mapInArrow``, but each task ends by giving the memory
    that Arrow keeps in reserve back to the system. Worker processes stay for
    later tasks, and what they hold is missing for whatever runs next."""

    def run(batches: Batches) -> Batches:
        yield from function(batches)
        pa.default_memory_pool().release_unused()

    return run


def stage(df: DataFrame, batch_mb: int | None = None) -> DataFrame:
    """Compute ``df`` now and keep it in the shared checkpoint folder.

    Later steps read the files, so lost executors cost no recomputation and
    both sides of a later join are shuffled, which lets adaptive execution
    split hot keys. Python functions in ``df`` get batches of ``batch_mb`` at most.
    """
    shared_dir(df.sparkSession)
    with _step_settings(df.sparkSession, batch_mb):
        return df.select("*").checkpoint()  # a new query: the settings count from its making on


def stage_large(df: DataFrame, batch_mb: int | None = None) -> DataFrame:
    """Like ``stage``, as compressed Parquet files: for tables of many rows, of
    which checkpoints take several times the space."""
    path = new_work_dir(df.sparkSession, "staged")
    with _step_settings(df.sparkSession, batch_mb):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, max_rows: int = 300_000) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows.

    For staged tables of a few numbers a row (counting them is cheap). Beyond
    the bound the join shuffles both sides.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def word_count(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def in_steps(texts: list[str], most: int = CHARS_AT_ONCE) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` with about ``most`` characters each; one longer
    text stands alone."""
    start = held = 0
    for i, text in enumerate(texts):
        if held and held + len(text) > most:
            yield start, i
            start, held = i, 0
        held += len(text)
    if start < len(texts):
        yield start, len(texts)
