"""Tests for reading CSV text, files and folders. All malformed files here are synthetic."""

import csv
import io
from datetime import date, datetime
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from salesprep.plans import deliveries, loading, preparation, preparation_sql
from salesprep.sizing import CHUNK_ROWS_SETTING
from salesprep.sources import catalog, records
from salesprep.sources.catalog import PRODUCT_SALES, STORES
from salesprep.sources.deliveries import read_deliveries
from salesprep.sources.inference import infer_table
from salesprep.sources.records import BadRecordError
from salesprep.sources.tables import read_table
from tests import odd_tables
from tests.comparison import assert_same_rows, run_sql
from tests.helpers import column

FIELDS = st.text('ab ,"\n\r\\é🍋', max_size=6)
TABLES = st.lists(st.lists(FIELDS, min_size=1, max_size=4), min_size=1, max_size=6)
WEEKLY_FILES = {
    "train.csv": "store,dept,date,weekly_sales\n1,1,2021-01-01,5\n",
    "test.csv": "store,dept,date\n1,1,2021-01-08\n",
    "features.csv": "store,date,cpi\n1,2021-01-01,200\n",
    "stores.csv": "store,store_size\n1,900\n1,big\n",
}


def create_files_df(spark, *contents, file_name="sales.csv"):
    rows = [
        (n, "drop", file_name, datetime(2025, 1, 1), text)
        for n, text in enumerate(contents)
    ]
    metadata_schema = (
        "file_id long, folder string, file_name string, received_at timestamp_ntz"
    )
    return spark.createDataFrame(rows, f"{metadata_schema}, content string")


def to_csv(rows, **dialect) -> str:
    buffer = io.StringIO(newline="")
    csv.writer(buffer, **dialect).writerows(rows)
    return buffer.getvalue()


def write_files(folder, files) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


@given(
    st.lists(TABLES, min_size=20, max_size=30),
    st.sampled_from(["\n", "\r\n"]),
    st.booleans(),
)
def test_csv_writer_output_round_trips(spark, tables, line_terminator, quote_all):
    quoting = csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    contents = [
        to_csv(table, lineterminator=line_terminator, quoting=quoting)
        for table in tables
    ]
    records_df = records.split_into_records(create_files_df(spark, *contents))
    actual_df = records_df.select("file_id", "record_number", "fields")
    expected = [
        (n, i, row) for n, table in enumerate(tables) for i, row in enumerate(table)
    ]
    assert sorted(map(tuple, actual_df.collect())) == expected


def test_large_field_with_escaped_quotes_is_not_truncated(spark):
    field = 'say "hi",\n' * 100_000
    records_df = records.split_into_records(
        create_files_df(spark, to_csv([["a", "b"], [field, "end"]]))
    )
    assert records_df.filter("record_number = 1").first().fields == [field, "end"]


def test_rejected_records_include_raw_text_and_reason(spark):
    content = (
        "\ufeff\r\ndate,quantity,quantity,note\r\n"
        '2025-01-01,"7",x,ok\r\n\r\n'
        "2025-01-02\r\n"
        '"NA",#N/A N/A\r\n'
        "2025-1-3, 7\r\n"
        "2025-01-04,9223372036854775808\r\n"
        "2025-01-05,1,2,3,"
    )
    files_df = create_files_df(spark, content, "Date\n2025-01-01", None)
    validated_df = records.validate_records(
        records.split_into_records(files_df), PRODUCT_SALES
    )
    valid_df = records.get_valid_records(validated_df, PRODUCT_SALES, "record_number")
    assert sorted(
        map(tuple, valid_df.select("record_number", "date", "quantity").collect())
    ) == [
        (1, date(2025, 1, 1), 7),
        (2, date(2025, 1, 2), None),
        (3, None, None),
    ]
    rejected_df = records.get_rejected_records(validated_df).drop(
        "folder", "file_name", "received_at"
    )
    assert sorted(map(tuple, rejected_df.collect())) == [
        (0, 4, "unfit_value", "date, quantity", "2025-1-3, 7"),
        (0, 5, "unfit_value", "quantity", "2025-01-04,9223372036854775808"),
        (0, 6, "overlong_record", "5 fields", "2025-01-05,1,2,3,"),
        (1, 0, "absent_column", "date", "Date"),
        (1, 1, "absent_column", "date", "2025-01-01"),
        (2, 0, "absent_column", "date", None),
    ]


@pytest.mark.parametrize("text", ["plain, text", 'two\r\n\n"lines"\n'])
def test_split_read_matches_whole_file_read(spark, tmp_path, monkeypatch, text):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    rows = [["n", "text"], *[[str(n), text * (n % 3)] for n in range(1500)]]
    write_files(
        tmp_path / "drop [1]", {"big.csv": "\ufeff\n" + to_csv(rows) + "\r\n\n"}
    )
    write_files(
        tmp_path / "drop 2", {"other.csv": to_csv(rows[::-1]), "small.csv": "a\n1\n"}
    )

    whole_file_df = records.split_into_records(read_deliveries(session, str(tmp_path)))
    monkeypatch.setattr("salesprep.sources.deliveries.WHOLE_FILE_BYTES", 100)
    files_df = read_deliveries(session, str(tmp_path))
    split_df = records.split_into_records(files_df)

    assert files_df.filter("content IS NULL").count() == 2
    assert (
        column(split_df.filter("file_name = 'big.csv'"), "fields", "record_number")
        == rows
    )
    assert_same_rows(split_df.toArrow(), whole_file_df.toArrow())


@pytest.mark.parametrize("block_bytes", [64, 300, 100_000])
def test_split_read_matches_whole_file_read_with_malformed_quotes(
    spark, tmp_path, monkeypatch, block_bytes
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    session.conf.set("spark.sql.files.maxPartitionNum", 8)
    session.conf.set(CHUNK_ROWS_SETTING, 40)
    tokens = ["a", "b", ",", ",", "\n", "\n", "\r\n", "\r", '"', '""', ',"', '12" thin']
    contents = ["".join(Random(n).choices(tokens, k=5 * n)) for n in range(1, 70)]
    contents += [
        'name\n"left open\n' + "row\n" * 200,
        'name\nPizza 12" thin\nx\n' * 9,
        "\n",
        "a\n\r",
    ]
    source = write_files(
        tmp_path, {f"{n}.csv": text for n, text in enumerate(contents)}
    )

    expected = records.split_into_records(read_deliveries(session, source)).toArrow()
    monkeypatch.setattr("salesprep.sources.deliveries.WHOLE_FILE_BYTES", 0)
    assert_same_rows(
        records.split_into_records(read_deliveries(session, source)).toArrow(), expected
    )


def test_oversized_record_is_rejected(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("salesprep.sources.deliveries.WHOLE_FILE_BYTES", 100)
    monkeypatch.setattr("salesprep.sources.large_csv.MAX_RECORD_BYTES", 100)
    source = write_files(
        tmp_path / "in", {"products.csv": 'product_id\n1\n"' + "9\n" * 99 + '"\n2\n'}
    )
    loaded_df = loading.load_product_files(spark, source, str(tmp_path / "out"))
    assert column(loaded_df, "product_id", "product_id") == [1, 2]
    rejected_df = spark.read.parquet(str(tmp_path / "out" / "rejects"))
    assert rejected_df.select("record_number", "reason").collect() == [
        (2, "oversized_record")
    ]


def test_empty_files_are_counted_and_hidden_folders_are_logged(spark, tmp_path, caplog):
    write_files(
        tmp_path / "drop é+1%", WEEKLY_FILES | {"test.csv": "", "sales.csv": ""}
    )
    write_files(tmp_path / "week" / "_c", WEEKLY_FILES)
    assert loading.load_store_dataset(spark, str(tmp_path)).count() == 3
    assert "week/_c is not read" in caplog.text
    report_df = deliveries.delivery_quality_report(spark, str(tmp_path))
    assert report_df.drop("file_id").collect() == [("sales.csv", False, 0, 0, 0, 0, 0)]


def test_job_results_match_for_csv_and_table_sources(spark, tmp_path):
    tables, files = odd_tables.build(), {}
    for table in catalog.ALL_TABLES:
        arrow_table = tables[table.name]
        values = [
            row.values() for row in arrow_table.select(list(table.columns)).to_pylist()
        ]
        files[table.file_name] = to_csv([table.columns, *values])
        if "row_id" in table.provenance:
            tables[table.name] = arrow_table.set_column(
                0, "row_id", pa.array(range(1, len(arrow_table) + 1))
            )
    csv_source = write_files(tmp_path / "raw files", files)
    table_source = odd_tables.write(tmp_path, tables)

    assert_same_rows(
        preparation.prepare_store_sales(spark, csv_source).toArrow(),
        run_sql(table_source, preparation_sql.PREPARE_STORE_SALES),
    )
    assert_same_rows(
        preparation.run_all_preparation(spark, csv_source).toArrow(),
        run_sql(table_source, preparation_sql.RUN_ALL_PREPARATION),
    )


def test_schema_is_inferred_for_undeclared_file(spark, tmp_path):
    source = write_files(
        tmp_path, {"visits.csv": "row_id,n,reason,price.eur\n7,2,TRUE,NA\n8,,false,-\n"}
    )
    visits_df = read_table(spark, source, infer_table(spark, source, "visits.csv"))
    assert [dtype for _, dtype in visits_df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "string",
    ]
    assert sorted(visits_df.collect()) == [(7, 2, True, None), (8, None, False, "-")]


@pytest.mark.parametrize(
    "job",
    [
        deliveries.prepare_open_schema_sales,
        loading.load_sales_files,
        loading.load_inventory_files,
        loading.load_product_files,
        loading.load_store_dataset,
        preparation.merge_sales_inventory,
        preparation.prepare_product_sales,
        preparation.prepare_store_sales,
    ],
)
def test_missing_file_raises(spark, tmp_path, job):
    with pytest.raises(FileNotFoundError):
        job(spark, write_files(tmp_path, {"stores.csv": "store\n1\n"}))


def test_read_table_raises_on_bad_record(spark, tmp_path):
    with pytest.raises(
        BadRecordError, match=r"stores.csv, record 2: unfit_value \(store_size\)"
    ):
        read_table(spark, write_files(tmp_path, WEEKLY_FILES), STORES)


def test_strict_load_fails_before_writing_and_lenient_load_saves_rejects(
    spark, tmp_path
):
    write_files(
        tmp_path / "in" / "store 1" / "monday",
        {"sales.csv": "date,quantity\n,1\n,tbc\n"},
    )
    source = str(tmp_path / "in")
    output = tmp_path / "out"
    with pytest.raises(BadRecordError, match="store 1/monday/sales.csv, record 2"):
        loading.load_sales_files(spark, source, str(output), strict=True)
    assert not output.exists()
    loaded_df = loading.load_sales_files(spark, source, str(output))
    assert [row.quantity for row in loaded_df.collect()] == [1]
    assert [
        row.record for row in spark.read.parquet(str(output / "rejects")).collect()
    ] == [",tbc"]


def test_invalid_folders_are_reported_and_skipped(spark, tmp_path, caplog):
    source = tmp_path / "in"
    write_files(source / "whole", WEEKLY_FILES)
    write_files(
        source / "keyless",
        WEEKLY_FILES | {"features.csv": "Store,date\n1,2021-01-01\n"},
    )
    write_files(source / "partial", {"train.csv": WEEKLY_FILES["train.csv"]})

    loading.load_store_dataset(spark, str(source), str(tmp_path / "loaded"))
    for table in catalog.WEEKLY_TABLES:
        stored_df = spark.read.parquet(str(tmp_path / "loaded" / table.name))
        assert (stored_df.columns, stored_df.count()) == (
            ["file_id", *table.columns],
            2,
        )
    assert "1 folder(s) lack" in caplog.text

    prepared_df = deliveries.prepare_delivered_store_sales(
        spark, str(source), str(tmp_path / "out")
    )
    assert prepared_df.select("folder", "cpi", "store_size").collect() == [
        ("whole", 200, 900)
    ]
    rejected_df = spark.read.parquet(str(tmp_path / "out" / "rejects"))
    assert {(row.folder, row.reason) for row in rejected_df.collect()} == {
        ("whole", "unfit_value"),
        ("keyless", "unfit_value"),
        ("keyless", "absent_column"),
        ("partial", "absent_file"),
    }
    assert "features.csv is unusable in 1 folder(s): absent_column" in caplog.messages
