"""Spark session configuration and concurrent submission of independent jobs."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from contextvars import copy_context
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SQL_DEFAULTS = {
    # A nationwide scheme or a retail chain can account for a third of the rows. Without this setting, AQE
    # leaves a skewed key in one task whenever splitting it would add a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Late claims are never dropped, so streaming state grows without bound and must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every expression takes longer than building the plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A period close generates far more classes than the default codegen cache holds, and its jobs share many of them.
    "spark.sql.codegen.cache.maxEntries": "10000",
    "spark.sql.codegen.useIdInClassName": "false",
}

# Enables `release_unused_resources`. If unset, it is enabled only when the driver heap is below `_SMALL_HEAP_BYTES`.
RELEASE_UNUSED = "spark.claimsieve.releaseUnused"
_SMALL_HEAP_BYTES = 1 << 30


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply each setting in `SQL_DEFAULTS` that is not already set on the session."""
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create the Spark session. The master and resource sizing come from `spark-submit` or `settings`."""
    builder = SparkSession.builder.appName("claimsieve").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return apply_defaults(builder.getOrCreate())


def local_settings(cores: int, memory: str = "8g") -> dict[str, str]:
    """Return local-mode settings for `build_session`."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g",
        "spark.buffer.pageSize": "2m",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.showConsoleProgress": "false",
    }


def release_unused_resources(spark: SparkSession) -> bool:
    """Release resources held by finished jobs so that a long pipeline fits in a small container.

    Triggers garbage collection, because Spark only cleans up shuffle files and broadcasts after a GC.
    Also trims the native heap, as `-XX:TrimNativeHeapInterval` would, because the C allocator retains
    hundreds of MB after compiling many plans. Both steps pause the driver, so they are controlled by
    the `RELEASE_UNUSED` setting. Returns whether the cleanup ran.
    """
    jvm = spark._jvm
    is_small_heap = jvm.Runtime.getRuntime().maxMemory() < _SMALL_HEAP_BYTES
    if spark.conf.get(RELEASE_UNUSED, str(is_small_heap)).lower() != "true":
        return False
    gc.collect()
    jvm.System.gc()
    mbean_name = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    # The MBean server's implementation class is not public, so invoke it through its interface.
    methods = jvm.java.lang.Class.forName("javax.management.MBeanServer").getMethods()
    invoke = next(method for method in methods if method.getName() == "invoke")
    with suppress(Py4JJavaError):  # Older JVMs do not support this command.
        invoke.invoke(
            server,
            jvm.java.util.ArrayList(
                [mbean_name, "systemTrimNativeHeap", None, None]
            ).toArray(),
        )
    return True


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `func` to each item in a thread pool so that the resulting Spark jobs share the cluster."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
