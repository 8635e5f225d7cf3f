"""Pass a small computed value of any type from one job to the next job's plan as a literal.

Spark itself serializes and parses the value as JSON, which avoids conversion to Python objects
and time zone shifts. The optimizer constant-folds the JSON back into a literal.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

# The default formats would drop the microseconds.
LOSSLESS_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def to_text(value: Column) -> Column:
    """Serialize a struct or array to JSON that ``parse_literal`` restores losslessly."""
    return F.to_json(value, LOSSLESS_FORMATS)


def parse_literal(text: str, data_type: ArrayType | StructType | str) -> Column:
    """Parse JSON produced by ``to_text`` into a constant column."""
    return F.from_json(F.lit(text), data_type, LOSSLESS_FORMATS)
