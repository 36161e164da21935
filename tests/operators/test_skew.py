import pytest
from pyspark.sql.functions import spark_partition_id

from tallymill.operators import skew
from tallymill.operators.skew import find_hot_keys, lookup_join, salted_join
from tests.support.compare import assert_same_rows
from tests.support.settings import LARGE_SCALE_SETTINGS
from tests.support.tables import create_df

SKEWED_KEYS = [0] * 400 + [None] * 100 + [7] * 30 + list(range(1, 50))


@pytest.fixture
def facts(spark):
    return create_df(
        spark,
        [(key, number) for number, key in enumerate(SKEWED_KEYS)],
        "key bigint, fact int",
    )


@pytest.fixture
def lookup(spark):
    rows = [(0, "a"), (0, "b"), (3, "c"), (None, "d"), (99, "e")]
    return create_df(spark, rows, "key int, label string")


def test_salt_bucket_count_scales_with_hot_key_size(facts, use_settings):
    use_settings(LARGE_SCALE_SETTINGS)
    assert_same_rows(find_hot_keys(facts, ["key"]), [(0, 40), (None, 10), (7, 4)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(facts, lookup, use_settings, how):
    use_settings(LARGE_SCALE_SETTINGS)
    assert_same_rows(
        salted_join(facts, lookup, ["key"], how), facts.join(lookup, "key", how)
    )


def test_hot_keys_beyond_the_limit_are_still_joined(
    facts, lookup, use_settings, monkeypatch
):
    use_settings(LARGE_SCALE_SETTINGS)
    monkeypatch.setattr(skew, "MAX_HEAVY_KEYS", 1)
    assert_same_rows(
        salted_join(facts, lookup, ["key"], "left"), facts.join(lookup, "key", "left")
    )


def test_hot_key_is_spread_across_all_partitions(facts, lookup, use_settings):
    use_settings(LARGE_SCALE_SETTINGS | {"spark.sql.adaptive.enabled": "false"})
    joined_df = lookup_join(facts, lookup, ["key"]).withColumn(
        "task", spark_partition_id()
    )
    assert {row.task for row in joined_df.collect() if row.key == 0} == {0, 1, 2, 3}


def test_lookup_join_salts_only_above_broadcast_threshold(
    facts, lookup, use_settings, capsys
):
    lookup_join(facts, lookup, ["key"]).explain()
    assert "_salt" not in capsys.readouterr().out
    use_settings({"spark.sql.autoBroadcastJoinThreshold": "10"})
    lookup_join(facts, lookup, ["key"]).explain()
    assert "_salt" in capsys.readouterr().out


def test_salted_join_rejects_full_outer_join(facts, lookup):
    with pytest.raises(ValueError, match="full"):
        salted_join(facts, lookup, ["key"], "full")


def test_slice_width_must_divide_a_day(spark, use_settings):
    use_settings({skew.SLICE_SETTING: "7000"})
    with pytest.raises(ValueError, match="divide a day"):
        skew.get_slice_width(spark)
