"""DuckDB reference query for the daily sales and inventory panel."""

from salesprep.plans.retail_sql import PRODUCT_SALES

DAILY_SALES_STOCK_PANEL = f"""
    WITH sales AS (
        FROM {PRODUCT_SALES} WHERE COLUMNS(['store_id', 'product_id', 'date']) IS NOT NULL
        QUALIFY 1 = row_number() OVER (PARTITION BY store_id, product_id, date
                                       ORDER BY received_at DESC, row_id DESC)),
    counts AS (
        FROM inventory WHERE COLUMNS(['store_id', 'product_id', 'date', 'quantity']) IS NOT NULL
        QUALIFY 1 = row_number() OVER (PARTITION BY store_id, product_id, date
                                       ORDER BY received_at DESC, quantity DESC)),
    calendar AS (
        SELECT store_id, product_id,
               unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
        FROM sales GROUP BY store_id, product_id),
    days AS (
        SELECT c.*, s.row_id IS NOT NULL AS has_sale, if(has_sale, s.quantity, 0) AS quantity,
               s.unit_price, i.quantity AS stock_quantity, i.date AS stock_date
        FROM calendar c LEFT JOIN sales s USING (store_id, product_id, date)
        ASOF LEFT JOIN counts i
            ON c.store_id = i.store_id AND c.product_id = i.product_id AND c.date >= i.date)
    SELECT * REPLACE (coalesce(
               last_value(unit_price IGNORE NULLS) OVER w,
               first_value(unit_price IGNORE NULLS)
                   OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS unit_price),
           lag(quantity, 7) OVER w AS quantity_lag_7,
           avg(quantity) OVER (w ROWS 6 PRECEDING) AS quantity_rolling_mean_7
    FROM days WINDOW w AS (PARTITION BY store_id, product_id ORDER BY date)"""
