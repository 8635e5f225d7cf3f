"""DuckDB reference queries for the jobs that process delivered files."""

from salesprep.plans.loading_sql import (
    COMPLETE_FOLDERS,
    PARSED_FILES,
    RECORDS,
    CAST_TEMPLATES,
    validated_records,
    valid_records,
)
from salesprep.plans.retail_sql import (
    CALENDAR_EXPRS,
    CONDITION_COLUMNS,
    DAILY_CALENDAR_EXPRS,
    ZERO_FILLED_MARKDOWNS,
    day,
    expand_template,
    forward_backward_fill,
    mean_fill,
    null_safe_join_condition,
)

IS_LATEST = "file_id IN (SELECT max(file_id) FROM csv_files GROUP BY folder, file_name)"


def _count_castable(type_name: str) -> str:
    return f"count({CAST_TEMPLATES[type_name].replace('{x}', 'fields[i]')})"


def _latest_valid_records(file_name: str, *required_columns: str) -> str:
    return f"(SELECT * FROM {valid_records(file_name, *required_columns)} WHERE {IS_LATEST})"


INFER_CSV_COLUMN_TYPES = f"""
    SELECT file_id, (i - 1)::INT AS position, header[i] AS column_name,
           count(*) - count(fields[i]) AS missing_values,
           CASE WHEN {_count_castable("int")} = count(*) THEN 'bigint'
                WHEN {_count_castable("real")} = count(fields[i]) THEN 'double'
                WHEN {_count_castable("flag")} = count(*) THEN 'boolean'
                ELSE 'string' END AS data_type
    FROM (SELECT *, generate_subscripts(header, 1) AS i FROM {RECORDS})
    WHERE file_name LIKE '%.csv' AND len(fields) <= len(header)
    GROUP BY 1, 2, 3"""

DELIVERY_QUALITY_REPORT = f"""
    WITH judged AS (
        SELECT *, NOT overlong AND NOT unfit AS sound
        FROM (FROM {validated_records("sales.csv")} UNION ALL BY NAME FROM {validated_records("inventory.csv")}))
    SELECT f.file_id, f.file_name,
           list_has_all(f.header, ['store_id', 'product_id', 'date']) AS has_keys,
           count(place) AS records,
           count(*) FILTER (overlong) AS overlong_records,
           count(*) FILTER (unfit AND NOT overlong) AS unfit_records,
           count(*) FILTER (sound AND (store_id IS NULL OR product_id IS NULL OR date IS NULL))
               AS missing_key_records,
           count(*) FILTER (sound) - count(DISTINCT row(store_id, product_id, date)) FILTER (sound)
               AS duplicate_key_records
    FROM {PARSED_FILES} f LEFT JOIN judged USING (file_id)
    WHERE f.file_name IN ('sales.csv', 'inventory.csv')
    GROUP BY 1, 2, 3"""

_WEEKLY_FILL_COLUMNS = [
    *("store", "dept", "date", "weekly_sales", "is_holiday"),
    *(*CONDITION_COLUMNS, "is_holiday_features", "store_type", "store_size"),
]
PREPARE_DELIVERED_STORE_SALES = f"""
    WITH keyless AS (
        SELECT folder FROM {PARSED_FILES}
        WHERE {IS_LATEST} AND CASE
            WHEN file_name IN ('train.csv', 'features.csv')
                THEN NOT list_has_all(header, ['store', 'date'])
            WHEN file_name = 'stores.csv' THEN NOT list_contains(header, 'store') END),
    joined AS (
        SELECT t.folder,
               row_number() OVER (PARTITION BY t.folder ORDER BY t.place, f.place, m.place) - 1
                   AS position,
               t.store, t.dept, {day("t.date")} AS date, t.weekly_sales, t.is_holiday,
               temperature, fuel_price, {ZERO_FILLED_MARKDOWNS}, cpi, unemployment,
               f.is_holiday AS is_holiday_features, store_type, store_size
        FROM {_latest_valid_records("train.csv")} t
        LEFT JOIN {_latest_valid_records("features.csv")} f ON {null_safe_join_condition("t", "f", "folder", "store")}
            AND {day("t.date")} IS NOT DISTINCT FROM {day("f.date")}
        LEFT JOIN {_latest_valid_records("stores.csv")} m ON {null_safe_join_condition("t", "m", "folder", "store")}
        WHERE t.folder IN {COMPLETE_FOLDERS} AND t.folder NOT IN (FROM keyless))
    SELECT *, {CALENDAR_EXPRS}
    FROM (SELECT * REPLACE (
              {forward_backward_fill(_WEEKLY_FILL_COLUMNS, "PARTITION BY folder ORDER BY position")})
          FROM joined)"""

_DAILY_FILL_COLUMNS = [
    "quantity",
    "unit_price_x",
    "discount",
    "revenue",
    "pack_size",
    "unit_price_y",
]
PREPARE_DELIVERED_PRODUCT_SALES = f"""
    SELECT * REPLACE ({mean_fill(_DAILY_FILL_COLUMNS, "PARTITION BY folder")}), {DAILY_CALENDAR_EXPRS}
    FROM (SELECT s.folder, store_id, s.product_id, date, quantity, s.unit_price AS unit_price_x,
                 discount, revenue, promo_code, product_name, category, pack_size,
                 p.unit_price AS unit_price_y, description
          FROM {_latest_valid_records("sales.csv", "date", "product_id")} s
          LEFT JOIN {_latest_valid_records("products.csv", "product_id")} p
              ON {null_safe_join_condition("s", "p", "folder", "product_id")})"""

_DATE_REGEX = r"(\d{4}-\d\d?-\d\d?|\d\d?/\d\d?/\d{4}|\d{8})( \d\d:\d\d:\d\d)?"
_DATE_FORMATS = expand_template(
    "'{x}', '{x} %H:%M:%S'", ["%Y-%m-%d", "%m/%d/%Y", "%Y%m%d"]
)
PREPARE_OPEN_SCHEMA_SALES = f"""
    WITH dated AS (
        SELECT *, fields[list_position(header, 'date')] AS written,
               if(regexp_full_match(written, '{_DATE_REGEX}'),
                  try_strptime(written, [{_DATE_FORMATS}]), NULL) AS date
        FROM {RECORDS}
        WHERE file_name IN ('sales.csv', 'sales.csv.bak') AND list_contains(header, 'date')),
    accepted AS (
        SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY place) - 1 AS position
        FROM dated WHERE len(fields) <= len(header) AND (written IS NULL OR year(date) > 0)),
    cells AS (
        SELECT file_id, position, date, n, header[n] AS name, fields[n] AS text,
               {CAST_TEMPLATES["real"].replace("{x}", "text")} AS number
        FROM (SELECT *, generate_subscripts(header, 1) AS n FROM accepted)
        WHERE list_position(header, header[n]) = n),
    typed AS (
        SELECT *, if(name = 'date', NULL, count(text) OVER c = count(number) OVER c) AS is_numeric,
               coalesce(number, avg(number) OVER c) AS filled
        FROM cells WINDOW c AS (PARTITION BY file_id, n))
    SELECT file_id, position, date,
           coalesce(list(name ORDER BY n) FILTER (is_numeric), []) AS numeric_names,
           coalesce(list(filled ORDER BY n) FILTER (is_numeric), []) AS numbers,
           coalesce(list(name ORDER BY n) FILTER (NOT is_numeric), []) AS text_names,
           coalesce(list(text ORDER BY n) FILTER (NOT is_numeric), []) AS texts,
           {DAILY_CALENDAR_EXPRS}
    FROM typed GROUP BY file_id, position, date"""
