"""Tests for the key-range filters that prune rows before a merge. All data is synthetic."""

from breachlake.loading import loads
from breachlake.operators.frames import create_literal_df
from breachlake.operators.joins import filter_by_key_ranges
from tests.samples import make_sheet_rows, make_sheet_values


def test_dense_keys_use_single_range_predicate(spark):
    filtered_df = filter_by_key_ranges(
        spark.range(-50, 60_000), spark.range(0, 50_001, 10), "id"
    )
    condition = filtered_df._jdf.queryExecution().optimizedPlan().condition().sql()
    assert condition.count("<=") == 1
    assert filtered_df.count() == 50_001


def test_sparse_keys_use_one_range_per_key(spark):
    expected_keys = list(range(-20_000, 20_000, 400))
    keys_df = create_literal_df(
        spark, "id bigint", [(key,) for key in [*expected_keys, None]]
    )
    filtered_df = filter_by_key_ranges(spark.range(-30_000, 30_000), keys_df, "id")
    assert sorted(row.id for row in filtered_df.collect()) == expected_keys
