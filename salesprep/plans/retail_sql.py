"""DuckDB SQL fragments shared by the other ``*_sql`` modules.

The reference queries define each job's expected result over views named after the input tables,
favouring simplicity over scalability. They share no code or constants with the jobs they verify.
"""

from collections.abc import Iterable

MARKDOWN_COLUMNS = ["markdown1", "markdown2", "markdown3", "markdown4", "markdown5"]
CONDITION_COLUMNS = ["temperature", "fuel_price", "cpi", "unemployment"]
DAILY_BASE_COLUMNS = "row_id, store_id, product_id, date"

DATE_ORDER = "ORDER BY date NULLS LAST, row_id"
STORE_PRODUCT_WINDOW = f"PARTITION BY store_id, product_id {DATE_ORDER}"
STORE_DEPT_WINDOW = f"PARTITION BY store, dept {DATE_ORDER}"


def expand_template(
    template: str, items: Iterable[object], separator: str = ", "
) -> str:
    """Substitute each item for ``{x}`` in the template and join the results."""
    return separator.join(template.replace("{x}", str(item)) for item in items)


def day(expr: str) -> str:
    """Return SQL that parses a strict yyyy-MM-dd date, yielding null for invalid input."""
    is_valid_format = f"regexp_full_match({expr}, '\\d\\d\\d\\d-\\d\\d-\\d\\d') AND {expr} NOT LIKE '0000%'"
    return f"CASE WHEN {is_valid_format} THEN try_cast({expr} AS DATE) END"


def null_safe_join_condition(left: str, right: str, *keys: str) -> str:
    """Return a join condition that treats null keys as equal."""
    return expand_template(
        f"{left}.{{x}} IS NOT DISTINCT FROM {right}.{{x}}", keys, " AND "
    )


def _nan_to_null(table: str, *columns: str) -> str:
    return f"(SELECT * REPLACE ({expand_template('if(isnan({x}), NULL, {x}) AS {x}', columns)}) FROM {table})"


def with_parsed_date(table: str) -> str:
    """Return a subquery that parses the table's ``date`` string column."""
    return f"(SELECT * REPLACE ({day('date')} AS date) FROM {table})"


DEPT_SALES = _nan_to_null("dept_sales", "weekly_sales")
STORE_FEATURES = _nan_to_null("store_features", *CONDITION_COLUMNS, *MARKDOWN_COLUMNS)
PRODUCT_SALES = _nan_to_null("product_sales", "unit_price", "discount", "revenue")
INVENTORY = _nan_to_null("inventory", "unit_cost")
PRODUCTS = _nan_to_null("products", "unit_price")

WITH_CONDITIONS = f"""(
    SELECT s.row_id, f.row_id AS features_row_id, s.* EXCLUDE (row_id),
           f.* EXCLUDE (row_id, store, date, is_holiday), f.is_holiday AS is_holiday_features
    FROM {with_parsed_date(DEPT_SALES)} s
    LEFT JOIN {with_parsed_date(STORE_FEATURES)} f ON {null_safe_join_condition("s", "f", "store", "date")})"""
WITH_STORES = f"""(
    SELECT w.row_id, w.features_row_id, m.row_id AS stores_row_id,
           w.* EXCLUDE (row_id, features_row_id), m.store_type, m.store_size
    FROM {WITH_CONDITIONS} w LEFT JOIN stores m ON {null_safe_join_condition("w", "m", "store")})"""
WITH_PRODUCTS = f"""(
    SELECT s.row_id, p.row_id AS products_row_id, s.store_id, s.product_id, s.date, s.quantity,
           s.unit_price AS unit_price_x, s.discount, s.revenue, s.promo_code, s.received_at,
           p.product_name, p.category, p.pack_size, p.unit_price AS unit_price_y, p.description
    FROM {PRODUCT_SALES} s LEFT JOIN {PRODUCTS} p ON {null_safe_join_condition("s", "p", "product_id")})"""
SALES_INVENTORY_JOIN_CONDITION = null_safe_join_condition(
    "s", "i", "store_id", "product_id", "date"
)

ZERO_FILLED_MARKDOWNS = expand_template("coalesce({x}, 0) AS {x}", MARKDOWN_COLUMNS)
CALENDAR_EXPRS = """year(date)::INT AS year, month(date)::INT AS month, week(date)::INT AS week,
    (isodow(date) - 1)::INT AS day_of_week, quarter(date)::INT AS quarter"""
DAILY_CALENDAR_EXPRS = (
    f"{CALENDAR_EXPRS}, coalesce(isodow(date) >= 6, false)::INT AS is_weekend"
)


def forward_fill(expr: str, window: str) -> str:
    """Return SQL for the last non-null value at or before the current row."""
    return f"last_value({expr} IGNORE NULLS) OVER ({window} ROWS UNBOUNDED PRECEDING)"


def backward_fill(expr: str, window: str) -> str:
    """Return SQL for the first non-null value at or after the current row."""
    frame = "ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING"
    return f"first_value({expr} IGNORE NULLS) OVER ({window} {frame})"


def forward_backward_fill(columns: Iterable[str], window: str) -> str:
    """Return SQL that forward-fills each column, then backward-fills any remaining nulls."""
    return expand_template(
        f"coalesce({forward_fill('{x}', window)}, {backward_fill('{x}', window)}) AS {{x}}",
        columns,
    )


def mean_fill(columns: Iterable[str], partition: str = "") -> str:
    """Return SQL that fills nulls in each column with the partition mean."""
    return expand_template(
        f"coalesce({{x}}::DOUBLE, avg({{x}}) OVER ({partition})) AS {{x}}", columns
    )


def standard_scale(expr: str, fit_expr: str, partition: str = "") -> str:
    """Return SQL scaling ``expr`` by the partition mean and population stddev of ``fit_expr``."""
    min_expr = f"min({fit_expr}) OVER ({partition})"
    max_expr = f"max({fit_expr}) OVER ({partition})"
    scale = f"if({min_expr} = {max_expr}, 1, stddev_pop({fit_expr}) OVER ({partition}))"
    return f"({expr} - avg({fit_expr}) OVER ({partition})) / {scale}"


def minmax_scale(expr: str, fit_expr: str, partition: str = "") -> str:
    """Return SQL scaling ``expr`` by the partition minimum and range of ``fit_expr``."""
    min_expr = f"min({fit_expr}) OVER ({partition})"
    max_expr = f"max({fit_expr}) OVER ({partition})"
    return f"({expr} - {min_expr}) / if({min_expr} = {max_expr}, 1, {max_expr} - {min_expr})"


def with_iqr_bounds(table: str, fit_expr: str, partition: str = "") -> str:
    """Return a subquery that adds the quartiles and IQR bounds of ``fit_expr`` per partition."""
    return f"""(
        SELECT *, q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
        FROM (SELECT *, quantile_cont(({fit_expr})::DOUBLE, 0.25) OVER ({partition}) AS q1,
                        quantile_cont(({fit_expr})::DOUBLE, 0.75) OVER ({partition}) AS q3
              FROM {table}))"""


def is_out_of_bounds(expr: str) -> str:
    """Return a non-nullable predicate for whether ``expr`` is strictly outside the bounds."""
    return f"coalesce({expr} < lower_bound OR {expr} > upper_bound, false)"


def clamp_to_bounds(expr: str) -> str:
    """Return SQL that clamps ``expr`` between ``lower_bound`` and ``upper_bound``."""
    is_below = f"{expr} < lower_bound"
    is_above = f"{expr} > upper_bound"
    return f"CASE WHEN {is_below} THEN lower_bound WHEN {is_above} THEN upper_bound ELSE {expr} END"


def lags(column: str, offsets: Iterable[int] = (1, 7, 14, 30)) -> str:
    """Return SQL for lag columns over the named window ``w``."""
    return expand_template(
        f"lag({column}, {{x}}) OVER w AS {column}_lag_{{x}}", offsets
    )


def rolling(
    column: str,
    window_sizes: Iterable[int] = (7, 14, 30),
    stats: Iterable[str] = ("mean", "std", "min", "max"),
) -> str:
    """Return SQL for rolling statistics over the named window ``w``."""
    agg_functions = {"mean": "avg", "std": "stddev_samp", "min": "min", "max": "max"}
    return ", ".join(
        f"{agg_functions[stat]}({column}::DOUBLE) OVER (w ROWS {window_size - 1} PRECEDING)"
        f" AS {column}_rolling_{stat}_{window_size}"
        for window_size in window_sizes
        for stat in stats
    )


def trend(column: str) -> str:
    """Return SQL for the 30-row regression slope over window ``w`` of a ``numbered`` table."""
    frame = "OVER (w ROWS 29 PRECEDING)"
    is_valid_frame = f"position > 0 AND count({column}) {frame} = count(*) {frame}"
    return f"if({is_valid_frame}, regr_slope({column}, position) {frame}, NULL) AS {column}_trend"


def numbered(table: str, window: str) -> str:
    """Return a subquery that adds a zero-based ``position`` and ``train_rows`` count per series."""
    unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    return f"""(
        SELECT *, row_number() OVER ({window}) - 1 AS position,
               floor(count(*) OVER ({window} {unbounded_frame}) * (1 - 0.2::DOUBLE)) AS train_rows
        FROM {table})"""
