"""Test helpers for building small DataFrames and inspecting results."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from salesprep.operators.series import Series
from salesprep.storage.folders import Folder

INDEX_ORDER_SERIES = Series(order="i")


def make_series_df(
    spark: SparkSession, values: Sequence, data_type: str = "double"
) -> DataFrame:
    """Create a DataFrame with the values in ``v`` and their indices in ``i``."""
    convert = float if data_type == "double" else lambda value: value
    rows = [
        (i, None if value is None else convert(value)) for i, value in enumerate(values)
    ]
    return spark.createDataFrame(rows, f"i long, v {data_type}")


def column(df: DataFrame, name: str = "v", order_by: str = "i") -> list:
    """Collect one column's values, sorted by the ``order_by`` column."""
    return [row[name] for row in sorted(df.collect(), key=lambda row: row[order_by])]


def near(expected):
    """Match ``expected`` within an absolute tolerance of 1e-6. None only matches None."""
    return pytest.approx(expected, abs=1e-6)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_data_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of each committed Parquet file under a folder."""
    files = [path for path in folder.rglob("*.parquet") if "_staging" not in str(path)]
    return {path: path.stat().st_mtime_ns for path in files}


@contextmanager
def stopped_before(entry: str) -> Iterator[None]:
    """Inject a failure just before ``entry`` is committed and assert that the block raises it."""
    original_move_in = Folder.move_in

    def failing_move_in(folder: Folder, path: str, name: str) -> None:
        if folder.path_of(name).endswith(f"/{entry}"):
            raise RuntimeError("stopped by the test")
        original_move_in(folder, path, name)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the"
    ):
        patch.setattr(Folder, "move_in", failing_move_in)
        yield
