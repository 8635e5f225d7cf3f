"""DuckDB reference query for the baseline backtest."""

from salesprep.plans.retail_sql import (
    STORE_DEPT_WINDOW,
    DEPT_SALES,
    with_parsed_date,
    numbered,
)

BASELINE_FORECAST_BACKTEST = f"""
    SELECT dept, method, count(*) AS scored_rows, avg(abs(forecast - weekly_sales)) AS mae,
           sqrt(avg((forecast - weekly_sales) ^ 2)) AS rmse
    FROM (SELECT dept, weekly_sales, lag(weekly_sales) OVER w AS lag_1,
                 avg(weekly_sales) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS mean_7,
                 avg(weekly_sales) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS mean_30
          FROM {numbered(with_parsed_date(DEPT_SALES), STORE_DEPT_WINDOW)}
          WINDOW w AS ({STORE_DEPT_WINDOW})
          QUALIFY position >= train_rows AND weekly_sales IS NOT NULL)
    UNPIVOT (forecast FOR method IN (lag_1, mean_7, mean_30))
    GROUP BY dept, method"""
