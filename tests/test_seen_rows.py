import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from tillroll.operators.seen_rows import SeenRows, apply_bloom_filter


def make_orders_df(spark, *range_args):
    return spark.range(*range_args).selectExpr(
        "string(nullif(id, 0)) AS order_id", "1 AS amount"
    )


@pytest.mark.parametrize(("n_expected", "most_passed"), [(1000, 5000), (0, 20_000)])
def test_bloom_filter_has_bounded_false_positives_and_no_false_negatives(
    spark, n_expected, most_passed
):
    candidates = apply_bloom_filter(
        make_orders_df(spark, 20_000),
        make_orders_df(spark, 0, 20_000, 20),
        "order_id",
        n_expected,
    ).collect()
    assert {row.order_id for row in candidates} >= {
        None,
        *map(str, range(20, 20_000, 20)),
    }
    assert len(candidates) == len(set(candidates)) <= most_passed


def test_existing_key_with_different_values_is_new_even_on_batch_retry(spark, tmp_path):
    seen_rows = SeenRows(spark, str(tmp_path), F.lit("all"), "flat", "order_id")
    assert seen_rows.add(make_orders_df(spark, 500), 0).count() == 500
    batch_df = make_orders_df(spark, 0, 501, 50).union(
        make_orders_df(spark, 7, 8).withColumn("amount", F.lit(2))
    )
    for _ in range(2):
        assert_same_rows(seen_rows.add(batch_df, 1), [("500", 1), ("7", 2)])
