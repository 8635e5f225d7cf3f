"""Filter and deduplicate a few rows of a wide table without shuffling the rest."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesprep.functions.columns import column_by_name
from salesprep.storage.outputs import materialize

# The bitmap is at most 8 MB regardless of key count. Each row stores a page of 64-bit words.
BITMAP_BITS = 1 << 26
PAGE_WORDS = 64


def prefilter_by_keys(
    df: DataFrame, key: Column, keys_df: DataFrame, how: str = "semi"
) -> DataFrame:
    """Return rows whose key may be in the single-column ``keys_df``, or the rest with ``anti``.

    Uses a broadcast bitmap of hashed keys (a single-hash Bloom filter). There are no false
    negatives, but the false positive rate grows as the bitmap fills.
    """
    page, word, mask = _slot(keys_df[0])
    words_df = keys_df.groupBy(page.alias("_page"), word.alias("word")).agg(
        F.bit_or(mask).alias("bits")
    )
    sparse_page = F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias(
        "sparse"
    )
    dense_page_sql = f"transform(sequence(0, {PAGE_WORDS - 1}), n -> coalesce(try_element_at(sparse, n), 0))"
    bitmap_df = (
        words_df.groupBy("_page")
        .agg(sparse_page)
        .selectExpr("_page", f"{dense_page_sql} AS _bits")
    )

    page, word, mask = _slot(key)
    is_bit_set = (page == bitmap_df["_page"]) & (
        bitmap_df["_bits"][word].bitwiseAND(mask) != 0
    )
    return df.join(F.broadcast(bitmap_df), is_bit_set, how)


def row_key(id_column: str, text_column: str) -> Column:
    """Build a composite key that sorts by id (nulls last) and distinguishes texts sharing an id."""
    return F.struct(
        column_by_name(id_column).isNull().alias("is_null"),
        column_by_name(id_column).alias("value"),
        F.xxhash64(column_by_name(text_column)).alias("text_hash"),
    )


def keep_representatives(
    docs: DataFrame, key: Column, decisions_df: DataFrame
) -> DataFrame:
    """Return one row of ``docs`` per kept key. ``decisions_df`` has (id, kept) for every row."""
    affected_df = materialize(
        decisions_df.groupBy("id")
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows"))
        .filter("NOT kept OR rows > 1")
    )
    keys_df = affected_df.select("id")
    candidates_df = prefilter_by_keys(docs, key, keys_df).select(
        key.alias("id"), F.struct("*").alias("row")
    )
    deduplicated_df = candidates_df.dropDuplicates(["id"]).join(
        affected_df.filter("NOT kept"), "id", "anti"
    )
    return prefilter_by_keys(docs, key, keys_df, "anti").union(
        deduplicated_df.select("row.*")
    )


def _slot(key: Column) -> tuple[Column, Column, Column]:
    """Return a key's bitmap page, word offset within the page, and bit mask."""
    bit_index = F.pmod(F.xxhash64(key), F.lit(BITMAP_BITS)).cast("int")
    word_index = F.shiftright(bit_index, 6)
    mask = F.call_function("shiftleft", F.expr("1L"), bit_index % 64)
    return (
        F.call_function("div", word_index, F.lit(PAGE_WORDS)),
        word_index % PAGE_WORDS,
        mask,
    )
