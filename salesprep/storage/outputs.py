"""Idempotent writes that let an interrupted job resume.

An output folder belongs to one run of one job. Tables are written atomically and existing tables
are not recomputed, so rerunning the job with the same folder resumes it.
``salesprep.storage.runs`` rejects a folder whose run had different inputs or parameters.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesprep.execution import run_concurrently
from salesprep.functions.columns import column_by_name
from salesprep.storage.folders import Folder

# A DataFrame, or a function that builds one. Pass a function if building it triggers Spark jobs,
# so that a resumed run skips those too.
DataFrameOrFactory = DataFrame | Callable[[], DataFrame]


class Output(Folder):
    """The folder that holds the Parquet tables of one run."""

    @classmethod
    def at(cls, spark: SparkSession, path: str | None) -> Output:
        """Return the folder at ``path``, or an application-scoped scratch folder if it is None."""
        return cls.scratch(spark) if path is None else cls(spark, path)

    def read(self, name: str) -> DataFrame:
        """Read a stored table."""
        return self.spark.read.parquet(self.path_of(name))

    def table(self, name: str, data: DataFrameOrFactory) -> DataFrame:
        """Read the named table, building and writing it first if it does not exist."""
        if self.has(name):
            return self.read(name)
        df = _resolve_dataframe(data)
        self.publish(name, df.write.parquet)
        return self.spark.read.schema(df.schema).parquet(self.path_of(name))

    def tables(self, **tables: DataFrameOrFactory) -> dict[str, DataFrame]:
        """Like ``table``, but write several independent tables concurrently."""
        writes = [partial(self.table, name, data) for name, data in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def tables_by(
        self, name: str, data: DataFrameOrFactory, column: str, values: Sequence[str]
    ) -> DataFrame:
        """Like ``table``, but partition by ``column`` into one table ``name/value`` per value.

        All partitions are written in one pass and published atomically. Returns their union.
        """

        def write_partitions(path: str) -> None:
            df = _resolve_dataframe(data)
            staging = Folder(self.spark, path)
            df.withColumn("table", column_by_name(column)).write.partitionBy(
                "table"
            ).parquet(path)
            for value in values:
                if staging.has(f"table={value}"):
                    staging.move_in(staging.path_of(f"table={value}"), value)
                else:
                    df.limit(0).write.parquet(staging.path_of(value))

        self.publish(name, write_partitions)
        return self.spark.read.parquet(
            *[self.path_of(f"{name}/{value}") for value in values]
        )


def _resolve_dataframe(data: DataFrameOrFactory) -> DataFrame:
    return data if isinstance(data, DataFrame) else data()


def materialize(df: DataFrame) -> DataFrame:
    """Truncate a DataFrame's lineage by writing it to shared storage, safe from executor loss."""
    return Output.scratch(df.sparkSession).table("rows", df)


def read_parquet_paths(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read all Parquet files under ``paths``, returning an empty DataFrame if there are none."""
    if paths:
        return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
    empty_df = spark.range(0).filter(F.lit(False))
    return empty_df.select(F.lit(None).cast(schema).alias("row")).select("row.*")


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
