"""Helpers that release memory between steps, so a long job does not stay at peak usage."""

import ctypes
import gc
import logging
import sys
from functools import cache

import pyarrow as pa
from py4j.java_gateway import JavaGateway
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_JVM_COMMANDS = "com.sun.management:type=DiagnosticCommand"

_log = logging.getLogger(__name__)


def release_memory() -> None:
    """Return freed memory that Arrow and glibc would otherwise retain to the operating system."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def cleanup_worker() -> None:
    """Reduce a Python worker's memory footprint and make it fast to reuse.

    Workers outlive their tasks and may sit idle alongside newer workers.
    """
    _freeze_gc()
    release_memory()


@cache
def _freeze_gc() -> None:
    """Freeze live objects so the GC that Spark runs after each task skips loaded libraries."""
    gc.collect()
    gc.freeze()


def trigger_spark_cleanup(spark: SparkSession) -> None:
    """Trigger cleanup of broadcasts and shuffle files that no DataFrame references any more.

    Spark only removes them after a garbage collection finds them unreachable, which can take half
    an hour. Memory used for query planning is also returned to the operating system.
    """
    # Spark retains its latest query, including that query's shuffles, until another one runs.
    spark.range(0).collect()
    gc.collect()
    release_memory()
    gateway = spark.sparkContext._gateway
    gateway.jvm.System.gc()
    _trim_jvm_native_heap(gateway)


def _trim_jvm_native_heap(gateway: JavaGateway) -> None:
    """Run the JVM's ``System.trim_native_heap`` diagnostic command, if supported."""
    jvm = gateway.jvm
    # The MBean server's class is not public, so look up the method on its interface.
    methods = jvm.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    arguments = gateway.new_array(jvm.Object, invoke_method.getParameterCount())
    arguments[0] = jvm.javax.management.ObjectName(_JVM_COMMANDS)
    arguments[1] = "systemTrimNativeHeap"
    mbean_server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    try:
        invoke_method.invoke(mbean_server, arguments)
    except Py4JJavaError as error:
        _log.debug("This JVM cannot trim its native heap: %s", error)
