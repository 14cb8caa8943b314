"""Memory of Python workers: what a batch of texts takes, and what they give back between tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import SparkSession

#: Texts handed to a Python worker at once. A single longer text comes alone.
BATCH_BYTES = 8 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batches(spark: SparkSession) -> None:
    """Let the session hand texts to Python workers in batches of ``BATCH_BYTES``, or what it has set if that is less.

    By the usual number of rows alone, a batch of long texts takes more memory than all that is done with it, on both sides.
    """
    given = spark.conf.get(_BATCH_SETTING, None) or ""
    if not given.isdigit() or not 0 < int(given) <= BATCH_BYTES:
        spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))


def give_back() -> None:
    """Return memory that was freed, but is still held by the process, to the machine."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def giving_back(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``run``, which handles the batches of a task, with :func:`give_back` after each batch and at the end.

    Workers live on from task to task and stage to stage, and each stage needs its memory at another time.
    """
    def one_by_one(batches: Iterator) -> Iterator:
        for batch in batches:
            yield batch
            del batch
            give_back()

    @wraps(run)
    def task(batches: Iterator) -> Iterator:
        try:
            yield from run(one_by_one(batches))
        finally:
            give_back()

    return task
