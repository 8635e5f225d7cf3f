"""DuckDB reference queries for the exact outlier jobs."""

from salesprep.plans.retail_sql import (
    DEPT_SALES,
    INVENTORY,
    STORE_PRODUCT_WINDOW,
    PRODUCT_SALES,
    DAILY_BASE_COLUMNS,
    STORE_FEATURES,
    clamp_to_bounds,
    forward_fill,
    is_out_of_bounds,
    with_iqr_bounds,
)


def _with_zscore_bounds(table: str, column: str, partition_clause: str = "") -> str:
    return f"""(
        SELECT *, if(varies, mean - 3 * std, NULL) AS lower_bound,
                  if(varies, mean + 3 * std, NULL) AS upper_bound
        FROM (SELECT *, avg({column}) OVER g AS mean, stddev_samp({column}) OVER g AS std,
                        min({column}) OVER g < max({column}) OVER g AS varies
              FROM {table} WINDOW g AS ({partition_clause})))"""


def _ffill_outliers(column: str, window: str) -> str:
    inlier_expr = f"if({is_out_of_bounds(column)}, NULL, {column}::DOUBLE)"
    return f"{forward_fill(inlier_expr, window)} AS {column}, {is_out_of_bounds(column)} AS was_outlier"


FLAG_OUTLIERS_IQR = f"""
    SELECT row_id, weekly_sales, lower_bound, upper_bound, {is_out_of_bounds("weekly_sales")} AS is_outlier
    FROM {with_iqr_bounds(DEPT_SALES, "weekly_sales")}"""

FLAG_OUTLIERS_ZSCORE = f"""
    SELECT row_id, revenue, if(varies, abs(revenue - mean) / std, NULL) AS z_score,
           coalesce(z_score > 3, false) AS is_outlier
    FROM {_with_zscore_bounds(PRODUCT_SALES, "revenue")}"""

REMOVE_OUTLIERS_IQR = f"""
    SELECT {DAILY_BASE_COLUMNS}, quantity
    FROM {with_iqr_bounds("product_sales", "quantity", "PARTITION BY product_id")}
    WHERE NOT {is_out_of_bounds("quantity")}"""

REMOVE_OUTLIERS_ZSCORE = f"""
    SELECT store_id, product_id, date, quantity, on_order, unit_cost, received_at
    FROM {_with_zscore_bounds(INVENTORY, "quantity")} WHERE NOT {is_out_of_bounds("quantity")}"""

CAP_OUTLIERS_IQR = f"""
    SELECT {DAILY_BASE_COLUMNS}, {clamp_to_bounds("revenue")} AS revenue
    FROM {with_iqr_bounds(PRODUCT_SALES, "revenue")}"""

CAP_OUTLIERS_ZSCORE = f"""
    SELECT row_id, store, dept, date, {clamp_to_bounds("weekly_sales")} AS weekly_sales
    FROM {_with_zscore_bounds(DEPT_SALES, "weekly_sales", "PARTITION BY store, dept")}"""

FFILL_OUTLIERS_IQR = f"""
    SELECT {DAILY_BASE_COLUMNS}, {_ffill_outliers("quantity", STORE_PRODUCT_WINDOW)}
    FROM {with_iqr_bounds("product_sales", "quantity", "PARTITION BY store_id, product_id")}"""

FFILL_OUTLIERS_ZSCORE = f"""
    SELECT row_id, store, date, {_ffill_outliers("temperature", "ORDER BY row_id")}
    FROM {_with_zscore_bounds(STORE_FEATURES, "temperature")}"""

_IQR_FLAGGED = f"""(
    SELECT store_id, quantity, q1, q3, {is_out_of_bounds("quantity")} AS by_iqr
    FROM {with_iqr_bounds("product_sales", "quantity", "PARTITION BY store_id")})"""
OUTLIER_SUMMARY_BY_STORE = f"""
    SELECT store_id, count(quantity) AS value_count, min(q1) AS q1, min(q3) AS q3,
           count(*) FILTER (by_iqr) AS iqr_outliers, min(mean) AS mean, min(std) AS std,
           count(*) FILTER ({is_out_of_bounds("quantity")}) AS zscore_outliers
    FROM {_with_zscore_bounds(_IQR_FLAGGED, "quantity", "PARTITION BY store_id")}
    GROUP BY store_id"""

_REMAINING_ROWS = """(
    SELECT * FROM passes
    QUALIFY NOT removed AND (pass = 0 OR bool_or(removed) OVER (PARTITION BY store, dept)))"""
REMOVE_OUTLIERS_UNTIL_STABLE = f"""
    WITH RECURSIVE passes AS (
        SELECT row_id, store, dept, weekly_sales, 0 AS pass, false AS removed FROM {DEPT_SALES}
        UNION ALL
        SELECT row_id, store, dept, weekly_sales, pass + 1, {is_out_of_bounds("weekly_sales")}
        FROM {_with_zscore_bounds(_REMAINING_ROWS, "weekly_sales", "PARTITION BY store, dept")})
    SELECT row_id, store, dept, weekly_sales, max(pass) FILTER (removed) AS removed_in_round
    FROM passes GROUP BY ALL"""
