"""Tests that forecast models beat their baselines on holdout data without target leakage."""

from datetime import date

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import functions as F

from salesprep.forecasting import weekly
from salesprep.forecasting.relative import build_robust_target
from salesprep.operators.joins import join_on
from salesprep.plans import forecasts
from salesprep.plans.retail_sql import DEPT_SALES, with_parsed_date
from salesprep.storage.outputs import Output
from tests import odd_tables
from tests.comparison import assert_same_rows, run_sql
from tests.helpers import column, make_series_df

HELD_OUT_WEEKS_SQL = f"""
    WITH used AS (
        SELECT row_id, store, dept, date, weekly_sales FROM {with_parsed_date(DEPT_SALES)}
        WHERE COLUMNS(['store', 'dept', 'date', 'weekly_sales']) IS NOT NULL)
    SELECT a.*, first(b.weekly_sales ORDER BY b.date DESC, b.row_id DESC) AS naive
    FROM used a JOIN used b ON a.store = b.store AND a.dept = b.dept AND b.date < a.date
    WHERE a.date >= '2022-06-01' GROUP BY ALL"""
HELD_OUT_SAMPLES_SQL = """
    SELECT store_id, product_id, row_number() OVER w - 1 AS sample_id,
           list(quantity::DOUBLE) OVER (w ROWS BETWEEN 30 FOLLOWING AND 36 FOLLOWING) AS y,
           avg(quantity) OVER (w ROWS BETWEEN CURRENT ROW AND 29 FOLLOWING) AS input_mean
    FROM product_sales WHERE COLUMNS(['store_id', 'product_id', 'date', 'quantity']) IS NOT NULL
    WINDOW w AS (PARTITION BY store_id, product_id ORDER BY date, row_id)
    QUALIFY len(y) = 7 AND lead(date, 30) OVER w >= '2024-08-01'"""


def write_scaled_tables(tmp_path, table_name: str, column_name: str, start_date) -> str:
    """Write the edge-case tables with one column's values tripled from `start_date` onward."""
    tables = odd_tables.build()
    table = tables[table_name]
    scaled_values = pc.if_else(
        pc.greater_equal(table["date"], start_date),
        pc.multiply(table[column_name], 3),
        table[column_name],
    )
    tables[table_name] = table.set_column(
        table.column_names.index(column_name), column_name, scaled_values
    )
    return odd_tables.write(tmp_path, tables)


def test_weekly_model_beats_naive_baseline(spark, medium_source, tmp_path):
    result = forecasts.train_weekly_sales_model(
        spark, medium_source, str(tmp_path)
    ).toArrow()
    assert_same_rows(
        result.drop_columns("predicted"), run_sql(medium_source, HELD_OUT_WEEKS_SQL)
    )
    errors = (
        result.to_pandas()[["predicted", "naive"]]
        .sub(result["weekly_sales"], axis=0)
        .abs()
    )
    assert len(errors) > 1000 and np.isfinite(errors.predicted).all()
    assert errors.predicted.mean() <= 0.7 * errors.naive.mean()

    rerun_df = forecasts.train_weekly_sales_model(spark, medium_source, str(tmp_path))
    assert_same_rows(rerun_df.toArrow(), result)


def test_weekly_model_has_no_target_leakage(spark, odd_source, tmp_path):
    result = forecasts.train_weekly_sales_model(spark, odd_source)
    assert_same_rows(
        result.drop("predicted").toArrow(), run_sql(odd_source, HELD_OUT_WEEKS_SQL)
    )
    perturbed_result = forecasts.train_weekly_sales_model(
        spark, write_scaled_tables(tmp_path, "dept_sales", "weekly_sales", "2022-09-02")
    )
    before, after = (
        df.where("date <= '2022-09-02'").select("row_id", "predicted").toArrow()
        for df in (result, perturbed_result)
    )
    assert before.num_rows > 20 and before["predicted"].null_count == 0
    assert_same_rows(after, before)


def test_demand_model_beats_input_mean_baseline(spark, medium_source, tmp_path):
    result = forecasts.train_multistep_demand_model(
        spark, medium_source, str(tmp_path)
    ).toArrow()
    expected = run_sql(medium_source, HELD_OUT_SAMPLES_SQL)
    assert_same_rows(
        result.drop_columns("predicted"), expected.drop_columns("input_mean")
    )
    errors = np.array(result["predicted"].to_pylist()) - np.array(
        result["y"].to_pylist()
    )
    baseline_errors = (
        np.array(expected["y"].to_pylist()) - expected["input_mean"].to_numpy()[:, None]
    )
    assert len(errors) > 5000
    assert np.abs(errors).mean() < 0.9 * np.abs(baseline_errors).mean()
    assert LinearRegressionModel.load(str(tmp_path / "demand_model")).numFeatures == 8


def test_demand_model_has_no_target_leakage(spark, odd_source, tmp_path):
    result = forecasts.train_multistep_demand_model(spark, odd_source)
    expected = run_sql(odd_source, HELD_OUT_SAMPLES_SQL).drop_columns("input_mean")
    assert_same_rows(result.drop("predicted").toArrow(), expected)
    perturbed_result = forecasts.train_multistep_demand_model(
        spark,
        write_scaled_tables(tmp_path, "product_sales", "quantity", date(2024, 8, 1)),
    )
    # Compare each series' first holdout sample, whose inputs all predate the scaled values.
    before, after = (
        df.groupBy("store_id", "product_id")
        .agg(F.min_by("predicted", "sample_id"))
        .toArrow()
        for df in (result, perturbed_result)
    )
    assert before.num_rows > 3
    assert_same_rows(after, before)


@pytest.mark.parametrize("tables", ["small_source", "odd_source"])
def test_horizon_forecast_covers_all_rows_and_is_recursive(
    request, spark, tables, tmp_path
):
    source = request.getfixturevalue(tables)
    result = forecasts.forecast_dept_horizon(spark, source, str(tmp_path))
    horizon = run_sql(source, f"FROM {with_parsed_date('dept_horizon')}")
    assert_same_rows(result.drop("forecast", "basis").toArrow(), horizon)
    assert np.isfinite(result.toPandas().forecast).all()

    model = weekly.load(Output(spark, tmp_path))
    future_df = spark.read.parquet(str(tmp_path / "future_weeks"))
    history_df = spark.read.parquet(str(tmp_path / "latest_history"))
    forecast_df = (
        result.where("basis = 'model'")
        .select(*weekly.WEEKLY_SERIES.columns, "forecast")
        .distinct()
    )
    weeks_df = join_on(
        join_on(forecast_df, future_df, weekly.WEEKLY_SERIES.columns),
        history_df,
        weekly.WEEKLY_SERIES.keys,
    )
    prior_forecasts = F.collect_list("forecast").over(
        weekly.WEEKLY_SERIES.window().rowsBetween(-99, -1)
    )
    rolling_history = F.reverse(
        F.slice(
            F.reverse(F.concat("history", prior_forecasts)), 1, weekly.HISTORY_WEEKS
        )
    )
    one_step_predictions = weekly.predict(
        model, weeks_df.withColumn("history", rolling_history)
    ).toPandas()
    assert len(one_step_predictions) > 20
    np.testing.assert_allclose(
        one_step_predictions.forecast, one_step_predictions.predicted, rtol=1e-9
    )


@pytest.mark.parametrize(
    "job",
    [
        forecasts.train_weekly_sales_model,
        forecasts.train_multistep_demand_model,
        forecasts.forecast_dept_horizon,
    ],
)
def test_empty_source_returns_empty_result(spark, empty_source, job):
    assert job(spark, empty_source).count() == 0


def test_horizon_forecast_beats_naive_baseline_in_backtest(
    spark, medium_source, tmp_path
):
    table_names = ("dept_sales", "store_features", "stores")
    is_future = pc.field("date") >= "2022-10-01"
    tables = {
        name: pq.read_table(f"{medium_source}/{name}.parquet") for name in table_names
    }
    horizon = (
        tables["dept_sales"].filter(is_future).drop_columns(["row_id", "weekly_sales"])
    )
    tables |= {
        "dept_sales": tables["dept_sales"].filter(~is_future),
        "dept_horizon": horizon,
    }
    forecast = forecasts.forecast_dept_horizon(
        spark, odd_tables.write(tmp_path, tables)
    ).toPandas()

    sales = run_sql(
        medium_source, f"FROM {with_parsed_date(DEPT_SALES)} ORDER BY date, row_id"
    ).to_pandas()
    sales = sales.dropna(subset=["store", "dept", "date", "weekly_sales"])
    last_observed = (
        sales[sales.date < date(2022, 10, 1)]
        .groupby(["store", "dept"])
        .weekly_sales.last()
    )
    scored = sales.merge(forecast, on=["store", "dept", "date"])
    scored = scored.join(
        last_observed.rename("naive"), on=["store", "dept"], how="inner"
    )
    mae = scored[["forecast", "naive"]].sub(scored.weekly_sales, axis=0).abs().mean()
    assert len(scored) > 1000 and mae.forecast < 0.65 * mae.naive


def test_robust_target_clips_and_downweights_outliers(spark):
    examples_df = make_series_df(spark, [-4, 0.5, 11]).withColumns(
        build_robust_target(F.col("v"), (-1.0, 2.0))
    )
    assert column(examples_df, "uplift") == [-1, 0.5, 2]
    assert column(examples_df, "weight") == [0.25, 1, 0.1]


def test_weekly_model_learns_holiday_effect_per_department_including_zero_baseline(
    spark, tmp_path
):
    weeks_df = spark.range(900).selectExpr(
        "1 AS store",
        "array(1, 129, 7)[id % 3] AS dept",
        "DATE '2018-01-05' + int(id DIV 3 * 7) AS date",
        "double(id DIV 3 % 5 = 0) AS holiday",
        "0D AS local_holiday",
        "0D AS markdown",
        "array(100 + 50 * holiday, 100 - 50 * holiday, holiday)[id % 3] AS weekly_sales",
    )
    weeks_df = weekly.with_history(weeks_df)
    predictions_df = weekly.predict(
        weekly.train(weeks_df, Output(spark, tmp_path)), weeks_df
    )
    holiday_means = dict(
        predictions_df.where("holiday = 1").groupBy("dept").avg("predicted").collect()
    )
    assert holiday_means[1] > 130 and holiday_means[129] < 70 and holiday_means[7] > 0.5
