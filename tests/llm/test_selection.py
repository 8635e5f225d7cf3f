"""Test the bitmap prefilter that excludes most rows from a shuffle."""

from pyspark.sql import functions as F

from salesprep.llm.selection import prefilter_by_keys


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000)
    keys_df = spark.range(0, 200_000, 4)
    filtered_df = prefilter_by_keys(df, F.col("id"), keys_df)
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id % 4 = 0)", "count_if(id % 4 > 0)"
    ).first()
    assert true_positives == 50_000 and false_positives < 300
    assert (
        prefilter_by_keys(df, F.col("id"), keys_df, "anti").count()
        == 150_000 - false_positives
    )
