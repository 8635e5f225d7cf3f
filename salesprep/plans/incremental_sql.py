"""DuckDB reference queries for the final state of the incrementally updated tables."""

from salesprep.plans.features_sql import over
from salesprep.plans.loading_sql import column_list, valid_records
from salesprep.plans.retail_sql import (
    STORE_PRODUCT_WINDOW,
    PRODUCT_SALES,
    DAILY_BASE_COLUMNS,
    lags,
    rolling,
)

REFRESH_FEATURES_INCREMENTALLY = over(
    "product_sales",
    STORE_PRODUCT_WINDOW,
    f"{DAILY_BASE_COLUMNS}, quantity",
    lags("quantity", [1, 7]),
    rolling("quantity", [7, 30], ["mean"]),
)

UPSERT_SALES_DELIVERIES = f"""
    WITH winners AS (
        SELECT NULL::BIGINT AS row_id, file_id, {column_list("sales.csv")}
        FROM {valid_records("sales.csv")}
        WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND date IS NOT NULL
        QUALIFY 1 = row_number() OVER (PARTITION BY store_id, product_id, date
                                       ORDER BY received_at DESC, file_id DESC, place DESC))
    SELECT row_id, NULL::BIGINT AS file_id, {column_list("sales.csv")}
    FROM {PRODUCT_SALES} ANTI JOIN winners USING (store_id, product_id, date)
    UNION ALL
    SELECT * FROM winners"""
