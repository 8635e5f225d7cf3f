"""DuckDB reference queries for the loading jobs."""

from salesprep.plans.retail_sql import MARKDOWN_COLUMNS, day, expand_template

FILE_SCHEMAS = {
    "train.csv": "store int, dept int, date text, weekly_sales real, is_holiday flag",
    "test.csv": "store int, dept int, date text, is_holiday flag",
    "features.csv": "store int, date text, temperature real, fuel_price real, "
    f"{expand_template('{x} real', MARKDOWN_COLUMNS)}, cpi real, unemployment real, is_holiday flag",
    "stores.csv": "store int, store_type text, store_size int",
    "sales.csv": "store_id int, product_id int, date day, quantity int, unit_price real, "
    "discount real, revenue real, promo_code text",
    "inventory.csv": "store_id int, product_id int, date day, quantity int, on_order int, "
    "unit_cost real",
    "products.csv": "product_id int, product_name text, category text, pack_size int, "
    "unit_price real, description text",
}
CAST_TEMPLATES = {
    "int": r"if(regexp_full_match({x}, '-?\d+'), try_cast({x} AS BIGINT), NULL)",
    "real": r"""if(regexp_full_match({x}, '-?\d+(\.\d+)?([eE][-+]?\d+)?'),
                   try_cast({x} AS DOUBLE), NULL)""",
    "flag": "CASE lower({x}) WHEN 'true' THEN true WHEN 'false' THEN false END",
    "day": day("{x}"),
    "text": "{x}",
}
# Field values that are parsed as null.
NULL_MARKERS = """('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>',
    '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"""

PARSED_FILES = r"""(
    SELECT * EXCLUDE (content), coalesce(parsed[1], []) AS header
    FROM (SELECT *, [
              [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
               FOR field IN regexp_extract_all(
                   regexp_replace(line, '\r$', '') || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]
              FOR line IN regexp_extract_all(
                  regexp_replace(content, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\n])+')
              IF line != chr(13)] AS parsed
          FROM csv_files))"""
RECORDS = f"""(
    SELECT * EXCLUDE (written), [if(v IN {NULL_MARKERS}, NULL, v) FOR v IN written] AS fields
    FROM (SELECT * EXCLUDE (parsed), unnest(parsed[2:]) AS written,
                 generate_subscripts(parsed[2:], 1) AS place
          FROM {PARSED_FILES}))"""
COMPLETE_FOLDERS = """(
    SELECT folder FROM csv_files
    WHERE file_name IN ('train.csv', 'test.csv', 'features.csv', 'stores.csv')
    GROUP BY folder HAVING count(DISTINCT file_name) = 4)"""


def column_list(file_name: str) -> str:
    """Return the comma-separated column names in the schema for ``file_name``."""
    return ", ".join(
        column.split()[0] for column in FILE_SCHEMAS[file_name].split(", ")
    )


def validated_records(file_name: str) -> str:
    """Build a subquery that casts all ``file_name`` records and flags the invalid ones.

    ``overlong`` marks records with more fields than the header; ``unfit`` marks failed casts.
    """
    select_exprs, cast_failure_checks = [], []
    for name, data_type in map(str.split, FILE_SCHEMAS[file_name].split(", ")):
        raw_expr = f"fields[list_position(header, '{name}')]"
        cast_expr = CAST_TEMPLATES[data_type].replace("{x}", raw_expr)
        select_exprs.append(f"{cast_expr} AS {name}")
        cast_failure_checks.append(f"({raw_expr} IS NOT NULL AND {cast_expr} IS NULL)")
    return f"""(
        SELECT *, {", ".join(select_exprs)},
               len(fields) > len(header) AS overlong, {" OR ".join(cast_failure_checks)} AS unfit
        FROM {RECORDS} WHERE file_name = '{file_name}')"""


def valid_records(file_name: str, *required_columns: str) -> str:
    """Build a subquery of valid records from ``file_name`` files with the required columns."""
    header_filter = expand_template(
        " AND list_contains(header, '{x}')", required_columns, ""
    )
    return f"(SELECT * FROM {validated_records(file_name)} WHERE NOT overlong AND NOT unfit{header_filter})"


def _load_query(file_name: str, *required_columns: str) -> str:
    return f"SELECT file_id, {column_list(file_name)} FROM {valid_records(file_name, *required_columns)}"


LOAD_SALES_FILES = _load_query("sales.csv", "date")
LOAD_INVENTORY_FILES = _load_query("inventory.csv", "date")
LOAD_PRODUCT_FILES = _load_query("products.csv")
LOAD_STORE_DATASET = " UNION ALL BY NAME ".join(
    f"""SELECT file_id, file_name, {column_list(name)} FROM {valid_records(name)}
        WHERE folder IN {COMPLETE_FOLDERS}"""
    for name in ("train.csv", "test.csv", "features.csv", "stores.csv")
)
