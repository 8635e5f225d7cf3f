"""File listing and file pruning for scans."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILE_URI = "_metadata.file_path"
FILE_BUCKETS = 1 << 16


def build_file_filter(file_key: Column, keys_df: DataFrame) -> Column:
    """Build a predicate that prunes nearly all files not in the single-column ``keys_df``.

    ``file_key`` is an expression over ``_metadata``. Only hash buckets are collected, regardless
    of the number of files, so false positives are possible. Join on ``keys_df`` to remove them.
    """

    def hash_to_bucket(value: Column) -> Column:
        return F.pmod(F.hash(value), F.lit(FILE_BUCKETS))

    return hash_to_bucket(file_key).isin(
        keys_df.agg(F.collect_set(hash_to_bucket(keys_df[0]))).first()[0]
    )


def list_input_paths(scan: DataFrame) -> DataFrame:
    """Return the ``path`` of every file listed for a scan, including empty files Spark skips."""
    spark = scan.sparkSession
    jvm = scan.sparkSession.sparkContext._jvm
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    uri_dataset = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    path_sql = "regexp_replace(url_decode(replace(value, '+', '%2B')), '^([^/]+)///', '$1/') AS path"
    return DataFrame(uri_dataset.toDF(), spark).selectExpr(path_sql)
