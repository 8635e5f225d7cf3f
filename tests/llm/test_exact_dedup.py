"""Test streaming deduplication against reference SQL, across runs and with hash collisions."""

import os

import pytest
from pyspark.sql import functions as F

from salesprep.llm import deduplicate_files, drop_exact_duplicates, jobs
from salesprep.llm.jobs_sql import EXACT_DUPLICATE_GROUPS
from tests.comparison import assert_same_rows, run_sql
from tests.helpers import get_data_file_mtimes, stopped_before
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    collect_sorted_rows,
    write_documents,
)


def assert_matches_sql(decisions_df, source):
    expected = run_sql(source, EXACT_DUPLICATE_GROUPS)
    assert_same_rows(decisions_df.drop("file", "row").toArrow(), expected)


@pytest.mark.parametrize("tables", ["medium_source", "odd_corpus"])
def test_duplicate_groups_match_sql(request, spark, tables):
    source = request.getfixturevalue(tables)
    assert_matches_sql(jobs.exact_duplicate_groups(spark, source), source)


def test_state_persists_across_runs_and_failures(spark, tmp_path):
    source = str(tmp_path)
    folder = tmp_path / "documents.parquet"
    output = tmp_path / "out"
    write_documents(folder / "b 1.parquet", [(5, "ab"), (6, "cd"), (7, "e")])
    assert_matches_sql(jobs.exact_duplicate_groups(spark, source, str(output)), source)

    write_documents(folder / "a.parquet", [(9, "a b"), (1, "cd"), (2, "f")])
    with stopped_before("groups/batch=1"):
        jobs.exact_duplicate_groups(spark, source, str(output))
    assert_matches_sql(jobs.exact_duplicate_groups(spark, source, str(output)), source)

    mtimes_before = get_data_file_mtimes(output)
    assert_matches_sql(jobs.exact_duplicate_groups(spark, source, str(output)), source)
    assert get_data_file_mtimes(output) == mtimes_before
    assert any((output / "state" / "progress" / "state").rglob("*.changelog"))


def test_incremental_run_ingests_backdated_file(spark, tmp_path):
    folder = tmp_path / "documents.parquet"
    output = tmp_path / "out"
    write_documents(folder / "recent.parquet", [(1, "ab"), (2, "cd")])
    deduplicate_files(spark, str(folder), str(output))

    write_documents(folder / "backfill.parquet", [(3, "a b"), (4, "e")])
    os.utime(folder / "backfill.parquet", (1, 1))
    decisions_df = deduplicate_files(spark, str(folder), str(output))
    assert decisions_df.count() == 4
    assert_matches_sql(decisions_df, tmp_path)


def test_hash_collisions_are_resolved_by_byte_comparison(spark, tmp_path):
    folder = tmp_path / "documents.parquet"
    output = tmp_path / "out"
    for run in range(2):
        rows = [(n, f"text {n % 110}") for n in range(run * 70, run * 70 + 70)]
        write_documents(folder / f"{run}.parquet", rows)
        decisions_df = deduplicate_files(
            spark, str(folder), str(output), digest_bytes=1
        )
        assert_matches_sql(decisions_df, tmp_path)
        assert (
            spark.read.parquet(
                str(output / "state" / "collisions" / f"batch={run}")
            ).count()
            > 0
        )


def test_dedup_keeps_longest_text_then_smallest_id(spark):
    rows = [(n, "a b" if n % 3 else "ab") for n in range(3000)] + [
        (None, "a b"),
        (-1, "A b"),
    ]
    assert collect_sorted_rows(
        drop_exact_duplicates(make_documents_df(spark, rows))
    ) == [(-1, "A b"), (1, "a b")]


def test_dedup_preserves_columns_and_keeps_one_of_identical_rows(odd_docs, monkeypatch):
    monkeypatch.setattr("salesprep.llm.selection.BITMAP_BITS", 4)
    deduplicated_df = drop_exact_duplicates(
        odd_docs.withColumn("unhashable", F.expr("map(1, 2)"))
    )
    assert deduplicated_df.dtypes[:-1] == odd_docs.dtypes
    expected = {row for row in EDGE_CASE_ROWS if row[0] not in (1, 2)}
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "text")) == sort_rows(
        expected
    )


def test_empty_input(no_docs):
    assert drop_exact_duplicates(no_docs).collect() == []
