"""Tests that partition counts scale with table size to bound task size. All data is synthetic."""

import re
from datetime import date

import pytest

from breachlake import Model, specifications
from breachlake.operators import skew
from breachlake.quality import enforcement
from breachlake.schema import USER
from breachlake.scratch import Scratch
from breachlake.session import overridden
from tests.samples import UNKNOWN_ID, make_breach, make_exposure, make_user
from tests.support import (
    BROADCAST_LIMIT,
    JOBS,
    to_multiset,
    get_final_plan,
    rows_of,
    run_sql,
)

ROWS_PER_TASK = 12


@pytest.fixture(autouse=True)
def scaled_down(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", ROWS_PER_TASK)
    monkeypatch.setattr(skew, "HOT_ROWS", 20)
    with overridden(spark, {BROADCAST_LIMIT: "-1"}):
        yield


@pytest.fixture
def tasks(spark) -> int:
    return spark.sparkContext.defaultParallelism + 5


@pytest.fixture
def folder(folder_of, tasks) -> str:
    """Write exposures sized for ``tasks`` partitions, with duplicates, orphans and a hot breach key."""
    ids = range(1, 2 * tasks + 1)
    exposures = [
        row
        for n in ids
        for row in (
            make_exposure(1, n),
            make_exposure(1, n),
            make_exposure(1, n, notified=date(2026, 1, 1 + n % 28)),
            make_exposure(1, n, data_type=UNKNOWN_ID, notified=None),
            make_exposure(n, n, organization=1 + n % 2),
            make_exposure(UNKNOWN_ID + n % 5, n + 1),
        )
    ]
    return folder_of(
        brecha_seguridad=[make_breach(n) for n in ids],
        usuario=[make_user(n) for n in ids],
        brecha_usuario_tipo_dato=exposures,
    )


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of each intermediate DataFrame materialized during a test."""
    plans = []
    original_materialize = Scratch.materialize

    def materialize_spy(scratch: Scratch, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_materialize(scratch, df)

    monkeypatch.setattr(Scratch, "materialize", materialize_spy)
    return plans


def get_fixed_partition_counts(plan: str, key: str) -> set[int]:
    """Return the partition counts of shuffles with leading key ``key`` that AQE cannot coalesce."""
    shuffle_pattern = rf"hashpartitioning\({key}#[^)]*, (\d+)\), REPARTITION_BY_NUM"
    return set(map(int, re.findall(shuffle_pattern, plan)))


def verify_job_and_get_plan(spark, folder: str, job_name: str) -> str:
    """Assert that a job's output matches its reference SQL and return its final physical plan."""
    result_df = JOBS[job_name](spark, folder)
    _, expected = run_sql(folder, specifications.load_sql(job_name))
    assert expected and to_multiset(result_df.collect()) == to_multiset(expected)
    return get_final_plan(result_df)


def test_exposure_validation_scales_partition_count(
    spark, folder, tasks, written_plans
):
    verify_job_and_get_plan(spark, folder, "enforce_exposure_constraints")
    (plan,) = written_plans
    assert (
        get_fixed_partition_counts(plan, "id_usuario")
        == get_fixed_partition_counts(plan, "id_brecha_seguridad")
        == {tasks}
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skewed_join_spreads_hot_breach_key_across_partitions(spark, folder, how):
    model = Model.from_folder(spark, folder)
    join_key = "id_brecha_seguridad"
    duplicated_df = model.breaches.union(model.breaches).select(
        join_key, "codigo_brecha"
    )
    joined_df = model.with_parent(model.exposures, duplicated_df, join_key, how)
    rows = joined_df.selectExpr("*", "spark_partition_id()").collect()
    assert to_multiset(row[:-1] for row in rows) == to_multiset(
        model.exposures.join(duplicated_df, join_key, how).collect()
    )
    assert len({row[-1] for row in rows if row[join_key] == 1}) > 2


def test_user_exposure_summary_scales_partition_count(spark, folder, tasks):
    plan = verify_job_and_get_plan(spark, folder, "user_exposure_summary")
    assert get_fixed_partition_counts(plan, "id_usuario") == {tasks}
    assert plan.count("Exchange hashpartitioning") == 2


def test_missed_notification_deadlines_scales_partition_count(spark, folder, tasks):
    plan = verify_job_and_get_plan(spark, folder, "missed_notification_deadlines")
    assert get_fixed_partition_counts(plan, "id_usuario") == {tasks}


def test_unique_constraint_enforcement_scales_partition_count(
    model_of, tasks, scratch, written_plans
):
    valid_users = [make_user(n) for n in range(1, 3 * tasks)]
    duplicate_user = make_user(3 * tasks, code=valid_users[0][1])
    accepted_df, rejected_df = enforcement.enforce_table(
        model_of(usuario=[duplicate_user, *valid_users]), USER, scratch
    )
    assert sorted(rows_of(accepted_df)) == valid_users
    assert rows_of(rejected_df) == [(*duplicate_user, "repetida:codigo_usuario")]
    assert get_fixed_partition_counts("".join(written_plans), "columna") == {tasks}


def test_hot_key_is_partially_aggregated_before_shuffle(spark, tasks):
    skewed_df = spark.range(tasks * ROWS_PER_TASK).selectExpr("least(id, 5) AS valor")
    assert not get_fixed_partition_counts(
        get_final_plan(
            skew.group_by_high_cardinality_key(skewed_df, ["valor"]).count()
        ),
        "valor",
    )


def test_repeat_victims_scales_partition_count(spark, folder, tasks):
    plan = verify_job_and_get_plan(spark, folder, "repeat_victims")
    assert (
        get_fixed_partition_counts(plan, "id_usuario")
        == get_fixed_partition_counts(plan, "id_brecha_seguridad")
        == {tasks}
    )


def test_multi_date_pairs_scales_partition_count(spark, folder, tasks):
    assert get_fixed_partition_counts(
        verify_job_and_get_plan(spark, folder, "multi_date_pairs"), "id_usuario"
    ) == {tasks}


def test_victim_frequency_ranking_scales_partition_count(
    spark, folder, tasks, written_plans
):
    JOBS["approx_similar_breaches"](spark, folder)
    assert get_fixed_partition_counts("".join(written_plans), "member") == {tasks}


def test_rebuild_sheet_scales_partition_count(spark, folder, tasks):
    plan = verify_job_and_get_plan(spark, folder, "rebuild_sheet")
    for key in ("id_organizacion", "id_brecha_seguridad", "id_usuario"):
        assert get_fixed_partition_counts(plan, key) == {tasks}


@pytest.mark.parametrize(
    ("name", "key"),
    [
        ("key_violations", "id_brecha_seguridad"),
        ("foreign_key_violations", "id_usuario"),
    ],
)
def test_key_violation_audit_scales_partition_count(spark, folder, tasks, name, key):
    assert (
        max(
            get_fixed_partition_counts(
                verify_job_and_get_plan(spark, folder, name), key
            )
        )
        == tasks
    )
