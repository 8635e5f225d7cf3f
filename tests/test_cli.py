"""Test the command-line interface."""

from datetime import datetime

import pytest

from salesprep.cli import discover_jobs, main
from salesprep.storage.runs import StaleOutputError
from tests.helpers import column


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in discover_jobs())


def test_job_accepts_parameters_and_writes_output(
    spark, small_source, tmp_path, capsys
):
    main(["lag_features", small_source, "--output", str(tmp_path), "--lags", "[2, 52]"])
    output_df = spark.read.parquet(str(tmp_path / "lag_features"))
    assert output_df.columns[-2:] == ["weekly_sales_lag_2", "weekly_sales_lag_52"]
    assert "weekly_sales_lag_52" in capsys.readouterr().out
    with pytest.raises(StaleOutputError, match="lags was"):
        main(["lag_features", small_source, "--output", str(tmp_path), "--lags", "[3]"])


def test_job_that_writes_its_own_tables_receives_output_dir(
    spark, small_source, tmp_path
):
    main(
        [
            "fit_scalers",
            small_source,
            "--output",
            str(tmp_path),
            "--kinds",
            '["minmax"]',
        ]
    )
    assert [path.name for path in tmp_path.iterdir() if path.is_dir()] == [
        "minmax_scaler"
    ]


def test_prepares_csv_with_custom_file_name_date_format_and_columns(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "sales_2024.csv").write_text(
        "date,footfall,Footfall,year\n01/05/2024,10,a,1\n02/05/2024 08:30:00,NA,b,1\n"
        "03/05/2024,30,,1\n2024-05-04,99,c,1\n"
    )
    source = str(tmp_path / "in")
    format_args = ["--date-formats", '["dd/MM/yyyy"]']
    options = [
        "--output",
        str(tmp_path / "out"),
        "--file-names",
        '["sales_2024.csv"]',
        *format_args,
    ]
    main(["prepare_open_schema_sales", source, *options])
    prepared_df = spark.read.parquet(str(tmp_path / "out" / "prepared_sales"))
    assert sorted(
        prepared_df.select("date", "footfall", "Footfall_", "year", "year_").collect()
    ) == [
        (datetime(2024, 5, 1), 10, "a", 2024, 1),
        (datetime(2024, 5, 2, 8, 30), 20, "b", 2024, 1),
        (datetime(2024, 5, 3), 30, None, 2024, 1),
    ]
    profile_df = spark.read.parquet(str(tmp_path / "out" / "column_profile")).filter(
        "place = 1"
    )
    assert profile_df.select("data_type", "missing_values", "max").collect() == [
        ("double", 1, 30)
    ]
    assert (
        spark.read.parquet(str(tmp_path / "out" / "rejects")).first().record_number == 4
    )

    options = [
        "--output",
        str(tmp_path / "loaded"),
        "--file-name",
        "sales_2024.csv",
        *format_args,
    ]
    main(["load_sales_files", source, *options])
    loaded_df = spark.read.parquet(str(tmp_path / "loaded" / "product_sales"))
    assert [f"{day:%m-%d}" for day in column(loaded_df, "date", "date")] == [
        "05-01",
        "05-02",
        "05-03",
    ]
