"""Compare Spark and DuckDB results, ignoring row order and floating-point rounding error."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

RELATIVE_TOLERANCE = 1e-9
ABSOLUTE_TOLERANCE = 1e-7


def run_sql(source: Path | str, sql: str) -> pa.Table:
    """Run DuckDB SQL over views of the Parquet tables in a folder."""
    with duckdb.connect() as connection:
        for path in Path(source).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows."""
    assert [(f.name, _format_type(f.type)) for f in actual.schema] == [
        (f.name, _format_type(f.type)) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        _assert_same_values(
            name, actual[name].combine_chunks(), expected[name].combine_chunks()
        )


def _format_type(data_type: pa.DataType) -> str:
    return (
        f"[{_format_type(data_type.value_type)}]"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _sort_table(table: pa.Table) -> pa.Table:
    exact_keys, float_keys = {}, {}
    for name, values in zip(table.column_names, table.columns):
        if pa.types.is_floating(values.type):
            float_keys[name] = values.cast(pa.float32(), safe=False)
        elif not pa.types.is_list(values.type):
            exact_keys[name] = values
    sort_keys = exact_keys | float_keys
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )


def _assert_same_values(name: str, actual: pa.Array, expected: pa.Array) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name} differs in its nulls"
    if pa.types.is_list(actual.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"{name} differs in length"
        _assert_same_values(name, actual.flatten(), expected.flatten())
    elif pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual.drop_null().to_numpy(),
            expected.drop_null().to_numpy(),
            rtol=RELATIVE_TOLERANCE,
            atol=ABSOLUTE_TOLERANCE,
            equal_nan=False,
            err_msg=name,
        )
    else:
        assert actual.equals(expected), f"{name} differs: {actual.diff(expected)[:500]}"
