"""DuckDB reference queries for the profiling jobs."""

from salesprep.plans.retail_sql import (
    DEPT_SALES,
    INVENTORY,
    PRODUCT_SALES,
    PRODUCTS,
    STORE_FEATURES,
    WITH_STORES,
    with_parsed_date,
    expand_template,
    null_safe_join_condition,
)

TABLES = {
    "dept_sales": (DEPT_SALES, "store, dept, date"),
    "dept_horizon": ("dept_horizon", "store, dept, date"),
    "store_features": (STORE_FEATURES, "store, date"),
    "stores": ("stores", "store"),
    "product_sales": (PRODUCT_SALES, "store_id, product_id, date"),
    "inventory": (INVENTORY, "store_id, product_id, date"),
    "products": (PRODUCTS, "product_id"),
}
COLUMN_TYPES = """(
    SELECT table_name, column_name,
           CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
               ELSE lower(data_type) END AS data_type,
           data_type IN ('BIGINT', 'DOUBLE') AS is_numeric
    FROM information_schema.columns)"""


def _null_counts(relation: str) -> str:
    return f"""(
        SELECT column_name, non_null_count, total - non_null_count AS missing_rows,
               100 * missing_rows / total AS missing_pct
        FROM (SELECT count(*) AS total, count(COLUMNS(*)) FROM {relation})
        UNPIVOT (non_null_count FOR column_name IN (COLUMNS(* EXCLUDE (total)))))"""


def _duplicate_counts(table_name: str, relation: str, distinct_columns: str) -> str:
    return f"""
        SELECT '{table_name}' AS table_name, count(*) AS total_rows,
               count(*) - (SELECT count(*) FROM (SELECT DISTINCT {distinct_columns} FROM {relation}))
                   AS duplicate_rows
        FROM {relation}"""


def _join_audit(
    join_name: str, left: str, right: str, join_type: str, *keys: str
) -> str:
    condition = null_safe_join_condition("l", "r", *keys)
    return f"""
        SELECT '{join_name}' AS join_name, count(*) AS left_rows,
               count(*) FILTER (partners = 0) AS unmatched_rows,
               count(*) FILTER (partners > 1) AS multiplied_rows,
               count(*) FILTER (partners > 0 AND ({expand_template("{x} IS NULL", keys, " OR ")}))
                   AS null_key_rows,
               (SELECT count(*) FROM {right} r ANTI JOIN {left} l ON {condition})
                   AS unused_right_rows,
               (SELECT count(*) FROM {left} l {join_type} JOIN {right} r ON {condition}) AS result_rows
        FROM (SELECT *, (SELECT count(*) FROM {right} r WHERE {condition}) AS partners
              FROM {left} l)"""


_ALL_NULL_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, * FROM {_null_counts(relation)}"
    for name, (relation, _) in TABLES.items()
)
_ALL_NUMERIC_VALUES = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, *
        FROM (SELECT try_cast(COLUMNS(*)::VARCHAR AS DOUBLE) FROM {relation})
        UNPIVOT (value FOR column_name IN (COLUMNS(*)))"""
    for name, (relation, _) in TABLES.items()
)

MISSING_VALUE_REPORT = f"""
    SELECT table_name, column_name, missing_rows, missing_pct
    FROM ({_ALL_NULL_COUNTS}) WHERE missing_rows > 0"""

MISSING_VALUE_ALERTS = f"""
    SELECT column_name, missing_rows, missing_pct FROM {_null_counts(WITH_STORES)}
    WHERE missing_rows > 0 AND missing_pct > 0.5 AND column_name NOT LIKE '%row_id'"""

DUPLICATE_ROW_COUNTS = " UNION ALL ".join(
    _duplicate_counts(name, relation, "COLUMNS(lambda c: c != 'row_id')")
    for name, (relation, _) in TABLES.items()
)
DUPLICATE_KEY_COUNTS = " UNION ALL ".join(
    _duplicate_counts(name, relation, key) for name, (relation, key) in TABLES.items()
)

SCHEMA_PROFILE = f"""
    SELECT table_name, column_name, data_type, is_numeric, non_null_count
    FROM ({_ALL_NULL_COUNTS}) JOIN {COLUMN_TYPES} USING (table_name, column_name)"""

NUMERIC_RANGES = f"""
    SELECT table_name, column_name, min(value) AS min, max(value) AS max, avg(value) AS mean,
           stddev_samp(value) AS std
    FROM {COLUMN_TYPES} LEFT JOIN ({_ALL_NUMERIC_VALUES}) USING (table_name, column_name)
    WHERE is_numeric AND column_name != 'row_id' AND table_name IN ({expand_template("'{x}'", TABLES)})
    GROUP BY 1, 2"""

SELECT_NUMERIC = f"""
    SELECT row_id, store_id, product_id, quantity, unit_price, discount, revenue
    FROM {PRODUCT_SALES}"""

STORE_QUALITY_REPORT = f"""
    SELECT store_id, count(*) AS total_rows,
           100 * count(*) FILTER (quantity IS NULL) / count(*) AS quantity_missing_pct,
           100 * count(*) FILTER (revenue IS NULL) / count(*) AS revenue_missing_pct,
           quantity_missing_pct > 0.5 OR revenue_missing_pct > 0.5 AS alert,
           count(*) - count(DISTINCT row(product_id, date)) AS duplicate_keys,
           min(revenue) AS revenue_min, max(revenue) AS revenue_max,
           avg(revenue) AS revenue_mean, stddev_samp(revenue) AS revenue_std
    FROM {PRODUCT_SALES} GROUP BY store_id"""

JOIN_MATCH_AUDIT = " UNION ALL ".join(
    [
        _join_audit(
            "features",
            with_parsed_date("dept_sales"),
            with_parsed_date("store_features"),
            "LEFT",
            "store",
            "date",
        ),
        _join_audit("stores", "dept_sales", "stores", "LEFT", "store"),
        _join_audit("products", "product_sales", "products", "LEFT", "product_id"),
        _join_audit(
            "inventory",
            "product_sales",
            "inventory",
            "",
            "store_id",
            "product_id",
            "date",
        ),
    ]
)
