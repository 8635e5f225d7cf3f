"""Tests for state retention, eviction and finalization in the streaming jobs."""

import os
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from salesprep.storage.folders import Folder
from salesprep.streaming.feeds import ArrivalFeed
from salesprep.streaming.sessions import create_stream_session
from tests import odd_tables
from tests.helpers import column

SCHEMAS = {name: table.schema for name, table in odd_tables.build().items()}
TWO_WEEKS = timedelta(days=14)
INSTANT = timedelta(microseconds=1)


def write_source_file(source_dir, table_name: str, rows: list[dict]) -> str:
    table_dir = source_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, SCHEMAS[table_name]), part_file)
    return str(source_dir)


def test_feed_delivers_rows_exactly_once_in_non_overlapping_batches(spark, tmp_path):
    events_df = spark.range(300).selectExpr(
        "id",
        "timestampadd(DAY, id * 7 % 10, TIMESTAMP_NTZ '2024-01-01') AS received_at",
    )
    feed = ArrivalFeed(Folder(spark, tmp_path), events_df, min_batches=4)
    batches = [feed.read(batch).collect() for batch in feed.deliver()]
    arrival_times = [{row.received_at for row in batch} for batch in batches]
    assert len(batches) == 4
    assert sorted(row.id for batch in batches for row in batch) == list(range(300))
    assert all(
        max(earlier) < min(later)
        for earlier, later in zip(arrival_times, arrival_times[1:])
    )

    feed_with_duplicates = ArrivalFeed(
        Folder(spark, tmp_path), events_df.union(events_df.filter("id IN (0, 7)"))
    )
    new_batches = [
        feed_with_duplicates.read(batch).collect()
        for batch in feed_with_duplicates.deliver()
    ][4:]
    assert [row.id for batch in new_batches for row in batch] == [0, 7]


def test_stream_session_inherits_config_without_modifying_parent(spark):
    parent_conf = {"spark.checkpoint.dir": "hdfs:///scratch"}
    parent_session = SparkSession(
        spark.sparkContext, spark.newSession()._jsparkSession, parent_conf
    )
    stream_session = create_stream_session(
        parent_session, {"spark.salesprep.example": "1"}
    )
    assert stream_session.conf.get("spark.checkpoint.dir") == "hdfs:///scratch"
    assert parent_session.conf.get("spark.salesprep.example", None) is None


def make_sale_event(day: int, row_id: int, **fields) -> dict:
    return {"row_id": row_id, "received_at": datetime(2024, 1, day), **fields}


def corrupt_parquet_rows(path) -> None:
    """Corrupt a Parquet file's row data, preserving its footer, size and modification time."""
    content = path.read_bytes()
    file_stat = path.stat()
    footer_size = 8 + int.from_bytes(content[-8:-4], "little")
    path.write_bytes(
        content[:4].ljust(len(content) - footer_size, b"\xff") + content[-footer_size:]
    )
    os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
