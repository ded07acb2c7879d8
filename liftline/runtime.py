"""Spark session setup, shared scratch storage, and execution helpers."""

from __future__ import annotations

import pickle
import re
import tempfile
import uuid
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from threading import Lock
from typing import Any, TypeVar
from weakref import WeakKeyDictionary, WeakValueDictionary

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Key = TypeVar("Key")
Result = TypeVar("Result")

# The streaming queries have no watermark, so their state must be able to grow beyond the JVM heap.
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # The JVM does not JIT-compile methods above this size, so skipping whole-stage codegen for them is faster.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    STATE_PROVIDER: ROCKSDB,
}

_result_cache: WeakKeyDictionary[Hashable, dict[Hashable, tuple[Lock, list]]] = (
    WeakKeyDictionary()
)


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config. The library also works with externally created sessions."""
    builder = SparkSession.builder.appName("liftline").config(
        map={**SESSION_DEFAULTS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def parallelism(spark: SparkSession) -> int:
    """Return the session's target parallelism. Under dynamic allocation, the current core count can understate it."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach: ``spark.checkpoint.dir``.

    Only a local session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can read and write"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="liftline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return (
        f"{get_checkpoint_dir(spark).rstrip('/')}/liftline/{label}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` so it is not recomputed by later actions or after executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def get_or_compute(
    source: Hashable, recipe: Hashable, compute: Callable[[], Result]
) -> Result:
    """Memoize a result derived from a materialized DataFrame or a model, computing it once even across threads.

    ``recipe`` is the cache key and must cover all other inputs. The entry is evicted when ``source`` is garbage
    collected.
    """
    lock, result = _result_cache.setdefault(source, {}).setdefault(recipe, (Lock(), []))
    with lock:
        if not result:
            result.append(compute())
    return result[0]


def get_row_count(df: DataFrame) -> int:
    """Return the row count of a materialized DataFrame, caching it on first use."""
    return get_or_compute(df, "size", df.count)


def cache_row_count(df: DataFrame, n_rows: int) -> DataFrame:
    """Cache a known row count so ``get_row_count`` can skip the scan."""
    get_or_compute(df, "size", lambda: n_rows)
    return df


@contextmanager
def while_needed(
    source: Hashable, recipe: Hashable, compute: Callable[[], Result]
) -> Iterator[Result]:
    """Memoize like ``get_or_compute``, but evict the result when the last ``with`` block using it exits."""
    cache_owner = get_or_compute(source, "in use", WeakValueDictionary).setdefault(
        recipe, partial(compute)
    )
    yield get_or_compute(cache_owner, recipe, cache_owner)


class PrePickledFunction:
    """A function serialized once with its closure, at construction, for reuse across many Spark jobs."""

    def __init__(self, func: Callable[..., Any]) -> None:
        self._function = func
        self._pickled = cloudpickle.dumps(func)

    def __call__(self, *args: Any) -> Any:
        return self._function(*args)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame of settings or keys, embedded in the plan so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def empty_like(df: DataFrame) -> DataFrame:
    """Return an empty static DataFrame with the columns of ``df``, which may be streaming."""
    columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in df.schema
    )
    return df.sparkSession.range(0).select(*columns).limit(0)


def run_in_parallel(
    spark: SparkSession, tasks: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Run independent tasks concurrently and return their results under the same keys.

    Fitting a tree model runs hundreds of short Spark jobs with idle time between them, which concurrent fits can use.
    If one task fails, the others still run to completion, so any output they save is preserved.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(task))
            for key, task in tasks.items()
        }
    return {key: future.result() for key, future in futures.items()}
