"""Incremental exact deduplication with stateful streaming.

The first stream reduces each new document to a ledger row: digest, id and locator (file and row
index). A second stream aggregates the ledger into keyed state in RocksDB, without a watermark,
so state never expires. For each digest the state holds the row count, the id and locator of the
row to keep, and the locator of the first row seen.

Digest matches are always checked for hash collisions: the texts at the new locators and at the
stored one are read back and compared byte for byte. Both the state and that comparison use
map-side aggregation, so a text shuffles one row per task regardless of its duplicate count.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesprep.functions.columns import column_by_name
from salesprep.llm.selection import keep_representatives, prefilter_by_keys, row_key
from salesprep.llm.tasks import text_or_empty
from salesprep.sources.scans import FILE_URI, build_file_filter
from salesprep.storage.outputs import Output, materialize
from salesprep.storage.runs import open_incremental_run
from salesprep.streaming import sinks
from salesprep.streaming.feeds import stream_parquet
from salesprep.streaming.sessions import create_stream_session

# Characters ignored when comparing texts.
WHITESPACE_CHARS = " \t\n\x0b\x0c\r"

STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Otherwise every partition preallocates 4 MB of disk, regardless of its state size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def deduplicate_files(
    spark: SparkSession,
    path: str,
    output: str | None = None,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    digest_bytes: int = 32,
) -> DataFrame:
    """Ingest new Parquet files at ``path`` and mark every row seen so far as kept or dropped.

    Returns the id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and the locator
    (``file``, ``row``). Texts are duplicates if they match after removing ASCII whitespace. The
    longest original text is kept, with ties broken by smallest id (nulls last) and then by
    locator, so each group keeps exactly one row even if rows repeat. Null text is treated as
    empty, long texts are not truncated, other columns are ignored, and empty input gives empty
    output.

    ``output`` persists the state between runs; ingested files must stay in place. The state is
    keyed by the first ``digest_bytes`` bytes of the SHA-256. A shorter digest reduces state size
    and makes collisions more likely, but does not change the result.
    """
    if not 1 <= digest_bytes <= 32:
        raise ValueError(f"digest_bytes must be from 1 to 32, not {digest_bytes}")
    corpus = _Corpus(spark, path, id_column, text_column, digest_bytes)
    columns = [id_column, text_column]
    out = open_incremental_run(
        spark, output, "deduplicate", columns=columns, digest_bytes=digest_bytes
    )
    session = create_stream_session(spark, STATE_STORE_CONFIG)
    ledger = sinks.append_to_table(
        corpus.arrivals(session), out.subfolder("ledger"), "rows"
    )
    ledger_stream = session.readStream.schema(ledger.schema).parquet(
        out.path_of("ledger/rows")
    )
    groups, collisions = _update_state(ledger_stream, corpus, out.subfolder("state"))

    decisions = ledger.join(groups, "digest")
    if not collisions.isEmpty():
        regrouped = _group_by_content(ledger.join(collisions, "digest", "semi"), corpus)
        decisions = decisions.join(collisions, "digest", "anti").unionByName(regrouped)
    return decisions.select(
        F.col("id").alias(id_column),
        F.col("keeper.id").alias("keep_id"),
        "group_size",
        (F.col("locator") == F.col("keeper.locator")).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
        "locator.*",
    )


def drop_exact_duplicates(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return the rows that ``deduplicate_files`` keeps, with all their columns.

    Locators reference files, so the texts are staged in shared storage while the stream runs.
    """
    spark = docs.sparkSession
    key = row_key(id_column, text_column)
    with Output.temporary(spark) as staging:
        staging.table(
            "texts",
            docs.select(key.alias("id"), text_or_empty(text_column).alias("text")),
        )
        decisions = deduplicate_files(
            spark, staging.path_of("texts"), staging.path, id_column="id"
        )
        return keep_representatives(docs, key, decisions)


class _Corpus:
    """Reads the documents' Parquet files, either as a stream or by locator lookup."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        id_column: str,
        text_column: str,
        digest_bytes: int,
    ) -> None:
        file_schema = spark.read.parquet(path).schema
        self.path = path
        self.schema = StructType([file_schema[id_column], file_schema[text_column]])
        self.id = column_by_name(id_column)
        self.text = text_or_empty(text_column)
        self.digest_bytes = digest_bytes
        self.locator = F.expr(f"struct({FILE_URI} AS file, _metadata.row_index AS row)")

    def digest(self, sha256: Column) -> Column:
        return F.substring(sha256, 1, self.digest_bytes).alias("digest")

    def arrivals(self, spark: SparkSession) -> DataFrame:
        doc_metadata = stream_parquet(spark, self.path, self.schema).select(
            self.id.alias("id"),
            F.length(self.text).alias("length"),
            _sha256(_content_bytes(self.text)).alias("sha256"),
            self.locator.alias("locator"),
            F.current_timestamp().alias("seen_at"),
        )
        return doc_metadata.select("*", self.digest(F.col("sha256")))

    def fetch(self, locators: DataFrame) -> DataFrame:
        """Return (locator, content) for a superset of these rows, scanning only their files."""
        docs = locators.sparkSession.read.schema(self.schema).parquet(self.path)
        rows = docs.filter(
            build_file_filter(F.col(FILE_URI), locators.select("locator.file"))
        ).select(self.locator.alias("locator"), self.text.alias("text"))
        candidates = prefilter_by_keys(rows, F.col("locator"), locators)
        return candidates.select(
            "locator", _content_bytes(F.col("text")).alias("content")
        )


def _content_bytes(text: Column) -> Column:
    for character in WHITESPACE_CHARS:
        text = F.replace(text, F.lit(character))
    return text.cast("binary")


def _sha256(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


def _dedup_aggregates() -> list[Column]:
    sort_key = F.struct(
        (-F.col("length")).alias("shortness"),
        F.isnull("id").alias("no_id"),
        "id",
        "locator",
    )
    return [F.count("*").alias("group_size"), F.min(sort_key).alias("keeper")]


def _update_state(
    ledger_stream: DataFrame, corpus: _Corpus, out: Output
) -> tuple[DataFrame, DataFrame]:
    """Run the stateful stream and return each digest's group and the digests with collisions."""
    first_seen = F.min(F.struct("seen_at", "locator")).alias("witness")
    state = ledger_stream.groupBy("digest").agg(*_dedup_aggregates(), first_seen)
    changes = state.select("digest", "group_size", "keeper", "witness.locator")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        sinks.append_batch(
            out, "collisions", batch_id, lambda: _find_hash_collisions(batch_df, corpus)
        )
        sinks.append_batch(
            out, "groups", batch_id, batch_df.filter("group_size > 0").drop("locator")
        )

    # Union state updates with new rows, so digest matches can be verified within a micro-batch.
    combined = changes.unionByName(
        ledger_stream.select("digest", "locator"), allowMissingColumns=True
    )
    sinks.for_each_stateful_batch(combined, out, write_batch, "update")

    history = sinks.read_batches(out, "groups", changes.drop("locator").schema)
    latest = history.groupBy("digest").agg(
        F.max(F.struct("group_size", "keeper")).alias("group")
    )
    collisions = sinks.read_batches(out, "collisions", changes.select("digest").schema)
    return materialize(latest.select("digest", "group.*")), collisions


def _find_hash_collisions(batch_df: DataFrame, corpus: _Corpus) -> DataFrame:
    """Return the digests matched in this micro-batch that map to multiple distinct contents."""
    matches = prefilter_by_keys(
        batch_df, F.col("digest"), batch_df.filter("group_size > 1").select("digest")
    )
    contents = corpus.fetch(matches.select("locator")).select("content").distinct()
    content_counts = contents.groupBy(corpus.digest(_sha256(F.col("content")))).count()
    return content_counts.filter("count > 1").select("digest")


def _group_by_content(ledger: DataFrame, corpus: _Corpus) -> DataFrame:
    """Add ``group_size`` and ``keeper`` to ledger rows, grouping by content instead of digest."""
    with_content = materialize(
        ledger.join(corpus.fetch(ledger.select("locator")), "locator")
    )
    groups = materialize(with_content.groupBy("content").agg(*_dedup_aggregates()))
    return with_content.join(groups, "content").drop("content")
