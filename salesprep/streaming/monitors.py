"""Streaming data quality reports. Rows may arrive in any order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesprep.operators.joins import join_on
from salesprep.operators.quality import ALERT_PERCENT, count_missing
from salesprep.storage.outputs import Output
from salesprep.storage.versioned import ChangeLog, VersionedTable
from salesprep.streaming.sinks import for_each_stateful_batch


def monitor_missing_values(
    stream: DataFrame,
    columns: Sequence[str],
    output_folder: Output,
    threshold: float = ALERT_PERCENT,
) -> DataFrame:
    """Update and return ``missing_values``, the missing-value rate per column and arrival day.

    The state is one row per calendar day, so no watermark is needed and no late rows are dropped.
    """
    dated_stream = stream.withColumn("received_day", F.to_date("received_at"))
    counts = count_missing(dated_stream, columns, ["received_day"], threshold)
    report = VersionedTable(output_folder.subfolder("missing_values"), counts.schema)
    for_each_stateful_batch(
        counts,
        output_folder,
        lambda df, batch_id: report.replace(batch_id, df),
        "complete",
    )
    return report.read()


def monitor_duplicates(
    stream: DataFrame,
    key: Sequence[str],
    group_by: Sequence[str],
    output_folder: Output,
) -> DataFrame:
    """Update and return ``duplicates``, the total and duplicate row counts per group.

    Duplicates may arrive arbitrarily far apart, so the state holds a count for every key,
    partitioned by key. Only group totals and duplicated keys are emitted to the ``copies`` table.
    """
    remaining_keys = [name for name in key if name not in group_by]
    state_key = [*group_by, "is_total", *remaining_keys]
    counts = (
        stream.withColumn("is_total", F.explode(F.lit([True, False])))
        .withColumns(
            {name: F.when(~F.col("is_total"), F.col(name)) for name in remaining_keys}
        )
        .groupBy(*state_key)
        .agg(F.count("*").alias("copies"))
        .filter("is_total OR copies > 1")
    )

    def summarise(df: DataFrame) -> DataFrame:
        return df.groupBy(*group_by).agg(
            F.expr("sum(if(is_total, copies, 0)) AS total_rows"),
            F.expr("sum(if(is_total, 0, copies - 1)) AS duplicate_rows"),
        )

    counts_log = ChangeLog(output_folder.subfolder("copies"), counts.schema, state_key)
    report = ChangeLog(
        output_folder.subfolder("duplicates"),
        summarise(counts_log.read()).schema,
        group_by,
    )

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        counts_log.upsert(batch_id, updates_df)
        updated_groups = updates_df.filter("is_total").select(*group_by)
        report.upsert(
            batch_id,
            join_on(summarise(counts_log.read()), updated_groups, group_by, "semi"),
        )

    for_each_stateful_batch(counts, output_folder, upsert_batch, "update")
    return report.read()
