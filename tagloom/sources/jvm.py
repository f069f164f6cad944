"""Java UDFs for functionality that is only available in JVM libraries.

Each UDF is a small class in the ``java`` directory. It is compiled on first use by Janino, which
Spark bundles for code generation, so there is nothing to build or install.
"""

import io
import threading
import weakref
import zipfile
from importlib import resources

from pyspark.sql import Column, SparkSession
from pyspark.sql.classic.column import _to_seq
from pyspark.sql.types import DataType

from tagloom.sources import storage

_udf_cache = weakref.WeakKeyDictionary()
_udf_cache_lock = threading.Lock()


def _compile_and_ship(spark: SparkSession, class_name: str):
    """Compile a Java class, ship it to the executors as a JAR and return an instance."""
    compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(
        (resources.files(__package__) / "java" / f"{class_name}.java").read_text(
            "utf-8"
        )
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr(
            f"tagloom/{class_name}.class",
            compiler.getBytecodes()[f"tagloom.{class_name}"],
        )
    spark._jsc.addJar(
        storage.write_scratch_file(
            spark, f"tagloom-{class_name}.jar", buffer.getvalue()
        )
    )
    return compiler.getClassLoader().loadClass(f"tagloom.{class_name}").newInstance()


def _as_udf(spark: SparkSession, java_function, n_args: int, return_type: DataType):
    """Wrap a Java function with ``functions.udf``, selecting the overload by reflection.

    The arguments also match the overload for untyped Scala closures, which Spark rejects, and
    Py4J would pick whichever the JVM happens to list first.
    """
    java_lang = spark._jvm.java.lang

    def to_java_array(element_type, *items):
        array = spark.sparkContext._gateway.new_array(element_type, len(items))
        array[:] = items
        return array

    def load_spark_class(name: str):
        return java_lang.Class.forName(f"org.apache.spark.sql.{name}")

    signature = load_spark_class(f"api.java.UDF{n_args}"), load_spark_class(
        "types.DataType"
    )
    overload = load_spark_class("functions").getMethod(
        "udf", to_java_array(java_lang.Class, *signature)
    )
    java_return_type = spark._jsparkSession.parseDataType(return_type.json())
    return overload.invoke(
        None, to_java_array(java_lang.Object, java_function, java_return_type)
    )


def call_java(
    spark: SparkSession, class_name: str, return_type: DataType, *cols: Column
) -> Column:
    """Apply the named Java UDF to the given columns."""
    with _udf_cache_lock:
        instances = _udf_cache.setdefault(spark.sparkContext, {})
        if class_name not in instances:
            instances[class_name] = _compile_and_ship(spark, class_name)
    udf = _as_udf(spark, instances[class_name], len(cols), return_type)
    return Column(udf.apply(_to_seq(spark.sparkContext, [col._jc for col in cols])))
