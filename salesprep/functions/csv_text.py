"""Column expressions for parsing RFC 4180 CSV text.

Spark's CSV reader assumes one header for all files and a single null token, and does not report
why a record is malformed. Incoming files have varying headers and every rejected record needs
a reason, so they are parsed with these string functions instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesprep.functions.dates import ISO_DATE_PATTERN, parse_datetime

# Field values treated as null, whether quoted or not.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Validation regex for each data type. Strings need no validation.
TYPE_PATTERNS = {
    "bigint": r"\A-?[0-9]+\z",
    "double": r"\A-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z",
    "boolean": r"\A(?i:true|false)\z",
    "date": ISO_DATE_PATTERN,
}

BYTE_ORDER_MARK = "\ufeff"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_PREFIX = r'"(?:[^"]++|"")*+'
_QUOTED = rf'(?:{_QUOTED_PREFIX}")?+'
_FIELD = _QUOTED + r"(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_UNCLOSED_QUOTE = rf'\A(?:(?:{_QUOTED_PREFIX}"|(?!"))[^,]*+,)*+{_QUOTED_PREFIX}\z'


def split_records(content: Column) -> Column:
    """Split a file into records, preserving quoted line breaks and skipping unquoted empty lines.

    A quote opens a quoted field only if it starts the field and has a matching closing quote.
    """
    has_bom = content.startswith(BYTE_ORDER_MARK)
    text = F.when(has_bom, F.substr(content, F.lit(2))).otherwise(content)
    text = F.concat(text, F.lit("\n"))
    records = F.regexp_extract_all(text, F.lit(_RECORD), 0)
    lines = F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")
    return F.when(content.contains('"'), records).otherwise(F.array_remove(lines, ""))


def ends_inside_quotes(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE)


def has_unpaired_quote(line: Column) -> Column:
    """Check whether a line has an unescaped quote, which is required to open or close a field."""
    return F.replace(line, F.lit('""')).contains('"')


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields. Spaces and backslashes are treated literally."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_QUOTED}[^,]*+),"), 1
    )
    unquoted_fields = F.transform(raw_fields, _unquote)
    return F.when(record.contains('"'), unquoted_fields).otherwise(F.split(record, ","))


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unquoted).otherwise(field)


def missing_to_null_sql(field: str) -> str:
    """Return SQL that replaces missing-value tokens in a field with null."""
    tokens = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
    return f"if({field} IN ({tokens}), NULL, {field})"


def parse_value(text: str, data_type: str, date_formats: Sequence[str] = ()) -> Column:
    """Parse with ``parse_value_sql``, or ``parse_datetime`` for dates with ``date_formats``."""
    if date_formats and data_type == "date":
        return parse_datetime(F.expr(text), date_formats).cast("date")
    return F.expr(parse_value_sql(text, data_type))


def parse_value_sql(text: str, data_type: str) -> str:
    """Return SQL that casts text to ``data_type``, yielding null if its format is invalid."""
    if data_type == "string":
        return text
    return f"if({text} RLIKE r'{TYPE_PATTERNS[data_type]}', try_cast({text} AS {data_type}), NULL)"
