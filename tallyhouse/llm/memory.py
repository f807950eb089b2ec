"""Limit the driver JVM's native memory usage over a long sequence of queries."""

from functools import cache

from py4j.java_gateway import JavaGateway, JavaObject
from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

_DIAGNOSTICS = "com.sun.management:type=DiagnosticCommand"


def release_freed_memory(spark: SparkSession) -> bool:
    """Release the driver JVM's freed native memory to the operating system, and return whether that succeeded.

    JIT-compiling Spark's planner uses hundreds of megabytes off-heap. The C allocator retains that memory afterwards,
    and it counts against a container's limit. This has the effect of ``-XX:TrimNativeHeapInterval`` in a session that
    was started without the flag. It is a no-op on a JVM that lacks the diagnostic command.
    """
    mbean_server = getattr(
        spark._jvm, "java.lang.management.ManagementFactory"
    ).getPlatformMBeanServer()
    arguments = spark.sparkContext._gateway.new_array(spark._jvm.Object, 4)
    arguments[0] = getattr(spark._jvm, "javax.management.ObjectName")(_DIAGNOSTICS)
    arguments[1] = "systemTrimNativeHeap"
    try:
        _get_invoke_method(spark.sparkContext._gateway).invoke(mbean_server, arguments)
    except Py4JError:
        return False
    return True


@cache
def _get_invoke_method(gateway: JavaGateway) -> JavaObject:
    """Look up ``MBeanServer.invoke`` by reflection, as Java's module system hides the implementing class from Py4J."""
    methods = gateway.jvm.Class.forName("javax.management.MBeanServer").getMethods()
    return next(method for method in methods if method.getName() == "invoke")
