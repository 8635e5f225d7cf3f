"""Test that samples are bounded, deterministic and unbiased for rows with null ids."""

import pytest

from salesprep.llm.sampling import bounded_sample, bounded_sample_by_label
from tests.llm.corpora import collect_sorted_rows


@pytest.fixture(scope="module")
def rows(spark):
    """Return a DataFrame in which a third of the rows have a null id."""
    columns = [
        "if(id % 3 = 0, NULL, id) AS id",
        "string(id % 2) AS label",
        "string(id) AS text",
    ]
    return spark.range(9000).selectExpr(*columns)


def test_null_id_rows_are_sampled_proportionally(rows):
    sample = collect_sorted_rows(bounded_sample(rows, 300))
    assert (
        len(sample) == 300 and 70 < sum(row_id is None for row_id, _, _ in sample) < 130
    )
    assert collect_sorted_rows(bounded_sample(rows.repartition(5), 300)) == sample


def test_sample_is_stratified_by_label(rows):
    sample_df, labels = bounded_sample_by_label(rows, 150)
    assert sorted(labels) == ["0", "1"] and sample_df.columns == [*rows.columns, "rank"]
    sampled_rows = sample_df.collect()
    ranks = sorted((row.label, row.rank) for row in sampled_rows)
    assert ranks == [(label, rank) for label in "01" for rank in range(1, 151)]
    assert 70 < sum(row.id is None for row in sampled_rows) < 130


def test_null_id_rows_are_deduplicated(spark):
    duplicates_df = spark.range(9000).selectExpr(
        "bigint(NULL) AS id", "string(id % 2) AS text"
    )
    assert collect_sorted_rows(bounded_sample(duplicates_df, 5)) == [
        (None, "0"),
        (None, "1"),
    ]
