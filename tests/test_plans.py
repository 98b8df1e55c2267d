"""Tests for physical plan properties that affect report scalability."""

from __future__ import annotations

import re

import pytest

from quayflow import session
from quayflow.functions.times import DAY
from quayflow.jobs import JOBS
from quayflow.plans.payments.basics import with_event_time
from quayflow.plans.payments.monitoring import count_high_risk
from quayflow.sources.feeds import CARD_RISK, PAYMENTS
from quayflow.sources.tables import read_table
from quayflow.streaming.settings import stream_settings


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain(name, **parameters):
        JOBS[name](spark, str(data_root / "sf0.001"), **parameters).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "approx_dwell_percentiles",
        "container_dwell_pairs",
        "container_journeys",
        "ship_visit_cargo",
        "stream_disorder_report",
    ],
)
def test_plan_has_no_python_udfs_cross_joins_or_unused_columns(plan_of, name):
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop|seal_number|msg_key", plan_of(name)
    )


def test_fallback_udf_is_vectorized_and_receives_only_unparsed_payloads(plan_of):
    plan = plan_of("topic_health_report")
    assert re.search(r"simplify_all\(.*CASE WHEN isnull\(_parsed", plan)
    assert not re.search("BatchEvalPython|Cartesian|NestedLoop|msg_key", plan)


def test_max_gap_adds_time_bucket_to_join_keys(plan_of):
    assert re.search(
        r"Left keys \[\d\]: \[container_id#\d+, _bucket",
        plan_of("container_dwell_pairs", max_gap=DAY),
    )


def test_cargo_aggregation_avoids_range_join(plan_of):
    assert set(re.findall("Join condition: (.*)", plan_of("ship_visit_cargo"))) == {
        "None"
    }


def test_risk_join_uses_pre_aggregation_without_exploding_inputs(
    spark, data_root, capsys
):
    payments_df, risk_df = (
        read_table(spark, str(data_root / "sf0.001"), feed)
        for feed in (PAYMENTS, CARD_RISK)
    )
    count_high_risk(with_event_time(payments_df), risk_df.hint("merge"), DAY).explain()
    _, join_subplan = capsys.readouterr().out.split("SortMergeJoin")
    assert "Generate" not in join_subplan and "partial_count" in join_subplan


def test_filters_are_pushed_down_to_scan(plan_of):
    assert re.search(
        r"PushedFilters: .*EqualTo\(event_type,UNLOAD\)",
        plan_of("container_dwell_pairs"),
    )


def test_review_queue_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 20, Partial", plan_of("card_daily_review_queue"))


def test_stream_settings_use_cache_compression(spark):
    with stream_settings(spark, on_local_disk=False):
        assert spark.conf.get("spark.sql.inMemoryColumnarStorage.compressed") == "true"


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    files = session.materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(path.startswith(f"file://{checkpoint_dir}/") for path in files)
