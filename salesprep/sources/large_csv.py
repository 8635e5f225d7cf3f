"""Parallel reading of arbitrarily large CSV files.

Spark's reader assigns a file with quoted line breaks to a single task. This module reads files
as lines instead, which makes them splittable. Whether a line ends inside quotes depends only on
its text and on whether it starts inside them. Each line therefore preserves, toggles or sets the
quote state, and the state after a line is the last value set, inverted once per toggle since.

Quoting rules match ``split_records``, so both code paths produce the same records.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesprep.functions.csv_text import ends_inside_quotes, has_unpaired_quote
from salesprep.operators.filling import fill_forward
from salesprep.operators.ordering import add_row_index, add_running_total
from salesprep.operators.series import Series
from salesprep.operators.series_features import Lags, add_series_features
from salesprep.sources.scans import FILE_URI, build_file_filter
from salesprep.storage.folders import as_pattern
from salesprep.storage.outputs import materialize, union_all

FILE_ORDER_SERIES = Series("uri", ("block", "line"))
RECORD_KEY = ["uri", "record_number"]
NOT_EMPTY = r"text NOT IN ('', '\r')"
# Two stray quotes can enclose any part of a file, so cap the record size that one task assembles.
MAX_RECORD_BYTES = 64 * 1024 * 1024


def read_large_files(root: str, uris: DataFrame) -> DataFrame:
    """Read the given files under ``root`` as rows of ``uri``, ``record_number`` and ``record``.

    ``record`` is null if the total size of its lines exceeds ``MAX_RECORD_BYTES``.
    """
    lines = _read_lines(root, uris)
    if lines.filter("opens").isEmpty():
        records = add_row_index(
            lines.filter(NOT_EMPTY), FILE_ORDER_SERIES, "record_number"
        )
    else:
        records = _merge_multiline_records(lines)
    stripped_text = F.regexp_replace("text", r"\r\z", "")
    return materialize(records.select(*RECORD_KEY, stripped_text.alias("record")))


def _read_lines(root: str, uris: DataFrame) -> DataFrame:
    """Read lines with their positions, materialized because positions depend on input splits."""
    scan = uris.sparkSession.read.text(
        as_pattern(root), lineSep="\n", recursiveFileLookup=True
    )
    return materialize(
        scan.filter(build_file_filter(F.col(FILE_URI), uris)).select(
            F.col(FILE_URI).alias("uri"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("line"),
            F.col("value").alias("text"),
            ends_inside_quotes(F.col("value")).alias("opens"),
        )
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    series = FILE_ORDER_SERIES.chunked(lines, back=1)
    flagged = materialize(
        _flag_record_starts(lines, series).filter(f"starts = 0 OR {NOT_EMPTY}")
    )
    numbered = materialize(
        add_running_total(flagged, series, "starts", "records_so_far").withColumn(
            "record_number", F.expr("records_so_far - 1")
        )
    )
    sizes = numbered.groupBy(*RECORD_KEY).agg(
        F.sum(F.octet_length("text") + 1).alias("bytes")
    )
    oversized = materialize(
        sizes.filter(F.col("bytes") - 1 > MAX_RECORD_BYTES).drop("bytes")
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "line", "text")))
    grouped = numbered.join(oversized, RECORD_KEY, "anti").groupBy(*RECORD_KEY)
    return union_all(
        [grouped.agg(F.array_join(sorted_lines["text"], "\n").alias("text")), oversized]
    )


def _flag_record_starts(lines: DataFrame, series: Series) -> DataFrame:
    """Add a ``starts`` flag: 1 if the previous line ends outside quotes, otherwise 0."""
    position = F.struct("block", "line")
    unpaired = lines.filter(has_unpaired_quote(F.col("text")))
    last_quotes = materialize(
        unpaired.groupBy("uri").agg(F.max(position).alias("last_quote"))
    )
    # An unclosed quote is literal text, so a file is outside quotes after its last unpaired quote.
    can_close = F.coalesce(position < F.col("last_quote"), F.lit(False))
    opens_quote = can_close & F.col("opens")
    stays_open = can_close & ends_inside_quotes(F.concat(F.lit('"'), "text"))
    transitions = lines.join(last_quotes, "uri", "left").select(
        *FILE_ORDER_SERIES.columns,
        "text",
        (opens_quote & ~stays_open).cast("int").alias("flips"),
        F.when(opens_quote == stays_open, opens_quote.cast("int")).alias("sets"),
    )
    toggle_counts = add_running_total(transitions, series, "flips", "flips_so_far")
    base_states = materialize(
        toggle_counts.withColumn("base", F.expr("sets + flips_so_far"))
    )
    end_states = fill_forward(base_states, series, ["base"]).withColumn(
        "inside", F.expr("(coalesce(base, 0) + flips_so_far) % 2")
    )
    return add_series_features(end_states, series, Lags("inside", [1])).selectExpr(
        *FILE_ORDER_SERIES.columns, "text", "1 - coalesce(inside_lag_1, 0) AS starts"
    )
