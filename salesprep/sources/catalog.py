"""Schemas and source CSV file names for the seven tables in the two retail datasets."""

from collections.abc import Mapping
from dataclasses import dataclass

# Spend on the five types of promotional markdown. A missing value means no spend.
MARKDOWN_COLUMNS = ("markdown1", "markdown2", "markdown3", "markdown4", "markdown5")


@dataclass(frozen=True)
class Table:
    """Schema and ingestion settings for a table.

    ``columns`` maps each CSV column to its type: bigint, double, boolean, date or string.
    ``key`` is the business key, which may be duplicated or null in real data. If a header lacks
    a ``required`` column, the entire file is rejected. ``provenance`` lists the columns added at
    ingestion: ``row_id``, the row's position in its file, and ``received_at``, its arrival time.
    ``date_formats`` lists Spark datetime patterns for dates that are not strictly yyyy-MM-dd.
    """

    name: str
    file_name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    provenance: tuple[str, ...] = ("row_id",)
    date_formats: tuple[str, ...] = ()


DEPT_SALES = Table(
    "dept_sales",
    "train.csv",
    {
        "store": "bigint",
        "dept": "bigint",
        "date": "string",
        "weekly_sales": "double",
        "is_holiday": "boolean",
    },
    key=("store", "dept", "date"),
)
DEPT_HORIZON = Table(
    "dept_horizon",
    "test.csv",
    {"store": "bigint", "dept": "bigint", "date": "string", "is_holiday": "boolean"},
    key=("store", "dept", "date"),
    provenance=(),
)
STORE_FEATURES = Table(
    "store_features",
    "features.csv",
    {
        "store": "bigint",
        "date": "string",
        "temperature": "double",
        "fuel_price": "double",
        **dict.fromkeys(MARKDOWN_COLUMNS, "double"),
        "cpi": "double",
        "unemployment": "double",
        "is_holiday": "boolean",
    },
    key=("store", "date"),
)
STORES = Table(
    "stores",
    "stores.csv",
    {"store": "bigint", "store_type": "string", "store_size": "bigint"},
    key=("store",),
)
PRODUCT_SALES = Table(
    "product_sales",
    "sales.csv",
    {
        "store_id": "bigint",
        "product_id": "bigint",
        "date": "date",
        "quantity": "bigint",
        "unit_price": "double",
        "discount": "double",
        "revenue": "double",
        "promo_code": "string",
    },
    key=("store_id", "product_id", "date"),
    required=("date",),
    provenance=("row_id", "received_at"),
)
INVENTORY = Table(
    "inventory",
    "inventory.csv",
    {
        "store_id": "bigint",
        "product_id": "bigint",
        "date": "date",
        "quantity": "bigint",
        "on_order": "bigint",
        "unit_cost": "double",
    },
    key=("store_id", "product_id", "date"),
    required=("date",),
    provenance=("received_at",),
)
PRODUCTS = Table(
    "products",
    "products.csv",
    {
        "product_id": "bigint",
        "product_name": "string",
        "category": "string",
        "pack_size": "bigint",
        "unit_price": "double",
        "description": "string",
    },
    key=("product_id",),
)

WEEKLY_TABLES = (DEPT_SALES, DEPT_HORIZON, STORE_FEATURES, STORES)
DAILY_TABLES = (PRODUCT_SALES, INVENTORY, PRODUCTS)
ALL_TABLES = WEEKLY_TABLES + DAILY_TABLES
