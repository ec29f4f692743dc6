from matchcast.llm.key_filter import KeyFilter
from tests.llm.corpus import get_executed_plan


def test_split_preserves_rows_with_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000).selectExpr(
        "struct(nullif(id, 0) AS id) AS key", "id % 2 = 0 AS listed"
    )
    matched_df, unmatched_df = KeyFilter.of(df.filter("listed"), "key").split(df)
    n_matched = matched_df.count()
    assert (
        unmatched_df.filter("listed").isEmpty()
        and n_matched + unmatched_df.count() == 200_000
        and n_matched < 100_100
    )
    assert "Exchange hashpartitioning" not in get_executed_plan(matched_df)
