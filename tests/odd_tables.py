"""Generate small input tables covering data quality edge cases. All content is synthetic.

The fact tables are skewed: one series holds about a third of the rows, and another large one has
null keys. The data includes nulls and NaN in every column, duplicate rows and keys, unparseable
dates, constant and all-null series, late-arriving rows and malformed files.
"""

import random
from collections.abc import Mapping
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from salesprep.sources import catalog

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
}
INVALID_DATES = [
    "2021-02-30",
    "07/03/2021",
    "2021-3-7",
    "",
    "0000-01-01",
    "2022-01-07\n",
    "٢٠٢٢-01-07",
]
MALFORMED_FIELDS = [
    "tbc",
    '"12,5"',
    " 7",
    "+7",
    "1.",
    "9223372036854775808",
    "NA",
    '"#N/A"',
    "",
    "1e2",
]
BIG_ID = 5_000_000_000


def build(seed: int = 7) -> dict[str, pa.Table]:
    """Generate all eight tables, keyed by name."""
    rng = random.Random(seed)
    generators = _build_row_generators(rng)
    row_counts = {
        "dept_sales": 900,
        "store_features": 260,
        "product_sales": 1500,
        "inventory": 500,
    }
    tables = {}
    for table in catalog.ALL_TABLES:
        count = row_counts.get(table.name, 60 if table is catalog.DEPT_HORIZON else 7)
        tables[table.name] = _build_arrow_table(
            rng, table, [generators[table.name]() for _ in range(count)]
        )
    return tables | {"csv_files": _generate_source_files(rng, generators)}


def write(folder: Path, tables: Mapping[str, pa.Table]) -> str:
    """Write each table to a single Parquet file and return the directory path."""
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def _build_row_generators(rng: random.Random) -> dict:
    def maybe_null(value, null_rate=0.06):
        return None if rng.random() < null_rate else value

    def make_amount(mean, null_rate=0.06):
        factor = rng.choices([1, 10, -1, 0, float("nan")], [94, 2, 1, 1, 2])[0]
        return maybe_null(round(rng.gauss(mean, mean / 8), 2) * factor, null_rate)

    def make_week_date(first_week, last_week):
        text = str(
            date(2021, 1, 1) + timedelta(weeks=rng.randint(first_week, last_week))
        )
        return maybe_null(
            rng.choice(INVALID_DATES) if rng.random() < 0.02 else text, 0.02
        )

    def make_flag():
        return maybe_null(rng.random() < 0.1)

    def make_dept_key():
        random_key = (maybe_null(rng.randint(1, 4)), maybe_null(rng.randint(1, 3)))
        return rng.choices([(1, 1), (None, None), random_key], [33, 7, 60])[0]

    def make_product_day_key():
        random_key = (
            maybe_null(rng.randint(1, 3)),
            maybe_null(BIG_ID + rng.randint(1, 4)),
        )
        series_key = rng.choices(
            [(1, BIG_ID + 1), (None, None), random_key], [33, 12, 55]
        )[0]
        return (
            *series_key,
            maybe_null(date(2023, 9, 1) + timedelta(rng.randint(0, 480)), 0.03),
        )

    def make_dept_sales_row():
        store, dept = make_dept_key()
        sales = {(2, 2): 0.1, (3, 3): None}.get((store, dept), make_amount(5000, 0.02))
        return store, dept, make_week_date(0, 104), sales, make_flag()

    def make_store_features_row():
        markdowns = [make_amount(900, 0.6) for _ in range(4)] + [None]
        measures = [
            make_amount(15),
            3.3,
            *markdowns,
            make_amount(200, 0.5),
            make_amount(7, 0.97),
        ]
        return (
            maybe_null(rng.randint(1, 3)),
            make_week_date(0, 117),
            *measures,
            make_flag(),
        )

    def make_product_sales_row():
        store, product, day = make_product_day_key()
        random_quantity = maybe_null(
            rng.choices([rng.randint(2, 12), 300, -4], [96, 2, 2])[0], 0.02
        )
        quantity = {(2, BIG_ID + 2): 3, (3, BIG_ID + 3): None}.get(
            (store, product), random_quantity
        )
        prices = make_amount(3, 0.5), make_amount(0.2, 0.9), make_amount(20, 0.02)
        return (
            store,
            product,
            day,
            quantity,
            *prices,
            maybe_null(rng.choice(["A", " a", ""]), 0.7),
        )

    def make_product_row():
        text = rng.choice(
            ['6" "tray", \\n', "two\r\n\nlines", "茶 🍋", '"', "x" * 30_000]
        )
        key = maybe_null(BIG_ID + rng.randint(1, 5), 0.2)
        return key, "tea", maybe_null("Dry"), maybe_null(6), make_amount(3), text

    return {
        "dept_sales": make_dept_sales_row,
        "dept_horizon": lambda: (
            *rng.choice([make_dept_key(), (1, 99)]),
            make_week_date(105, 117),
            make_flag(),
        ),
        "store_features": make_store_features_row,
        "stores": lambda: (
            maybe_null(rng.randint(2, 5), 0.2),
            maybe_null("A", 0.3),
            maybe_null(1200, 0.3),
        ),
        "product_sales": make_product_sales_row,
        "inventory": lambda: (
            *make_product_day_key(),
            maybe_null(rng.choices([rng.randint(-2, 60), 99999], [99, 1])[0]),
            maybe_null(0),
            make_amount(2),
        ),
        "products": make_product_row,
    }


def _build_arrow_table(
    rng: random.Random, table: catalog.Table, values: list[tuple]
) -> pa.Table:
    rows = [dict(zip(table.columns, row)) for row in values]
    fields = [(name, ARROW_TYPES[dtype]) for name, dtype in table.columns.items()]
    if "received_at" in table.provenance:
        fields.append(("received_at", pa.timestamp("us")))
        for row in rows:
            delay = timedelta(days=rng.choices([1, 15, 16, 60], [85, 5, 5, 5])[0])
            row["received_at"] = (
                datetime.combine(row["date"] or date(2024, 3, 9), time(2)) + delay
            )
    rows += rng.choices(rows, k=len(rows) // 20)
    if "row_id" in table.provenance:
        fields.insert(0, ("row_id", pa.int64()))
        rows = [row | {"row_id": 3 * index - 5} for index, row in enumerate(rows)]
    rng.shuffle(rows)
    return pa.Table.from_pylist(rows, pa.schema(fields))


def _generate_source_files(rng: random.Random, generators: dict) -> pa.Table:
    files = []
    for batch_number in range(40):
        for table in (
            catalog.WEEKLY_TABLES if batch_number % 2 else catalog.DAILY_TABLES
        ):
            for _ in range(rng.choices([0, 1, 2], [5, 80, 15])[0]):
                count = rng.randint(0, 3 if len(table.key) == 1 else 25)
                files.append(
                    {
                        "folder": f"drop {batch_number}",
                        "file_name": table.file_name
                        + rng.choices(["", ".bak"], [97, 3])[0],
                        "received_at": datetime(2025, 1, rng.randint(1, 4)),
                        "content": _generate_csv_content(
                            rng, table, [generators[table.name]() for _ in range(count)]
                        ),
                    }
                )
    rng.shuffle(files)
    return pa.Table.from_pylist(
        [{"file_id": index} | file for index, file in enumerate(files)]
    )


def _generate_csv_content(
    rng: random.Random, table: catalog.Table, rows: list[tuple]
) -> str | None:
    def format_field(value) -> str:
        text = "" if value is None else str(value)
        if rng.random() < 0.02:
            return rng.choice(MALFORMED_FIELDS)
        needs_quotes = rng.random() < 0.1 or any(char in text for char in ',"\n')
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    names = list(table.columns)
    header = rng.choices(
        [
            names,
            names[::-1] + ["batch"],
            names[:-1],
            names[1:],
            names + names[:1],
            names[:2],
        ],
        [70, 10, 8, 4, 6, 2],
    )[0]
    lines = [",".join(header).title() if rng.random() < 0.03 else ",".join(header)]
    for row in rows:
        fields = [format_field(dict(zip(names, row)).get(name, 1)) for name in header]
        (record,) = rng.choices([fields, fields[:2], fields + [""], []], [91, 3, 3, 3])
        lines.append(",".join(record))
    text = rng.choice(["", "\ufeff", "\n"]) + rng.choice(["\n", "\r\n"]).join(lines)
    return rng.choices([text, text + "\n", "", None], [30, 66, 2, 2])[0]
