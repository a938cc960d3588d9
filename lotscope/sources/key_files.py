"""Line files that hold a set of keys, one per line.

The crawler keeps its healthy client keys this way.  Reading strips each line
of Unicode white space, drops blanks and repeats; writing emits the set in
ascending code-point order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lotscope.functions.text import strip_space
from lotscope.sources.tables import path_exists

KEY_SET = StructType([StructField("client_key", StringType(), True)])


def clean_key_set(lines: DataFrame, column: str = "client_key") -> DataFrame:
    """Distinct stripped non-empty keys from a column of lines."""
    keys = lines.select(strip_space(F.col(column)).alias("client_key"))
    return keys.filter(F.col("client_key").isNotNull() & (F.col("client_key") != "")).distinct()


def read_key_set(spark: SparkSession, path: str) -> DataFrame:
    """Read a line file as a key set; a missing file is the empty set."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], KEY_SET)
    return clean_key_set(spark.read.text(path).withColumnRenamed("value", "client_key"))


def write_key_set(keys: DataFrame, path: str) -> None:
    """Write keys as a sorted line file.

    The sort is range-partitioned, so the part files, read in name order,
    hold the keys in ascending code-point order; a small set ends up in a
    single part without being funnelled through one task first.
    """
    keys.select("client_key").orderBy("client_key").write.mode("errorifexists").text(path)
