import pytest
from pyspark.sql import functions as F

from metricloom.llm.members import skew_join_groups
from tests.support import assert_rows_equal, make_df, collect_sorted_rows


@pytest.mark.parametrize("n_large", [0, 1, 2, 100])
def test_skew_join_matches_left_join_with_tied_group_sizes(spark, n_large):
    df = make_df(
        spark, "id bigint, digest string", list(enumerate([*"aaabbbcccde", None, None]))
    )
    groups_df = make_df(
        spark,
        "digest string, copies bigint",
        [("a", 3), ("b", 3), ("c", 3), ("d", 1), (None, 2), ("z", 9)],
    )
    assert_rows_equal(
        skew_join_groups(df, groups_df, "digest", "copies", n_large),
        collect_sorted_rows(df.join(groups_df, "digest", "left")),
    )


def test_hot_key_is_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    df = session.range(8_000, numPartitions=8).withColumn(
        "digest", F.col("id") * (F.col("id") % 2)
    )
    joined_df = skew_join_groups(
        df, df.groupBy("digest").count(), "digest", "count", n_large=1
    )
    partition_sizes = [
        size
        for _, size in joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("count"))
        .collect()
    ]
    assert sum(partition_sizes) == 8_000 and max(partition_sizes) < 1_500
