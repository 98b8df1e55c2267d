"""Test on-time totals for redundant passes over a batch and for edge cases. All scan events are synthetic."""

from __future__ import annotations

import pytest

from quayflow.operators import timeline
from quayflow.sources.feeds import PRODUCT_EVENTS
from quayflow.sources.tables import read_table
from quayflow.streaming.batches import Batch
from tests.compare import collect_rows
from tests.feeding import at

JOB = "product_on_time_totals"


def test_only_one_concurrent_write_reads_cached_events(port, monkeypatch):
    plans, original_deliver = [], Batch._deliver

    def deliver_spy(batch, outputs):
        plans.extend(
            df._jdf.queryExecution().executedPlan().toString()
            for df in outputs.values()
        )
        return original_deliver(batch, outputs)

    monkeypatch.setattr(Batch, "_deliver", deliver_spy)
    port.send(PRODUCT_EVENTS, "event_time", (at(70),), (at(1),), category="Food")
    assert collect_rows(port.run(JOB), "total_products", "late_products") == [
        (0, 1),
        (1, 0),
    ]
    assert sum("InMemoryTableScan" in plan for plan in plans) == 1


def test_events_are_sliced_without_size_estimation_pass(port, slicing, monkeypatch):
    calls = []
    original_assign_slices = timeline._assign_slices
    monkeypatch.delattr(timeline, "_estimate_sizes")
    monkeypatch.setattr(
        timeline,
        "_assign_slices",
        lambda *args: calls.append(args) or original_assign_slices(*args),
    )
    port.send(
        PRODUCT_EVENTS, "event_time", *[(at(1),), (at(70),)] * 20, category="Food"
    )
    assert collect_rows(port.run(JOB), "total_products", "late_products") == [
        (1, 19),
        (20, 0),
    ]
    assert len(calls) == 1


@pytest.mark.parametrize("batch_limit", [None, 1])
def test_handles_nulls_duplicates_and_empty_batches(port, slicing, batch_limit):
    port.send(PRODUCT_EVENTS)
    port.send(
        PRODUCT_EVENTS,
        "seq category event_time quantity",
        *[(1, "Food", at(1), 2), (2, None, at(65), 3)] * 2,
    )
    port.send(PRODUCT_EVENTS, "seq category event_time", (3, "Food", None))
    port.send(PRODUCT_EVENTS, "seq category event_time", (4, "", at(61)))
    fields = {
        name: name
        for name in "product_id container_id ship_id product_name status destination".split()
    }
    late_rows = (5, "Food", at(2)), (5, "Food", at(2)), (6, None, at(3))
    port.send(
        PRODUCT_EVENTS,
        "seq category event_time",
        *late_rows,
        quantity=7,
        weight_kg=0.5,
        time_text="",
        **fields,
    )

    assert collect_rows(port.run(JOB, {"batch_limit": batch_limit})) == [
        ("", at(60), at(120), 1, None, None, 0),
        ("Food", at(0), at(60), 2, 4, None, 2),
    ]
    source_df = read_table(port.spark, str(port.source), PRODUCT_EVENTS)
    assert collect_rows(port.read("late_products").drop("batch")) == collect_rows(
        source_df.where("seq >= 5")
    )


def test_crash_after_writing_late_events_does_not_duplicate_them(port, monkeypatch):
    def simulate_crash(*_):
        raise OSError("simulated crash")

    port.send(PRODUCT_EVENTS, "event_time", (at(70),), (at(1),), category="Food")
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(Batch, "_deliver", simulate_crash)
        port.run(JOB)
    port.send(PRODUCT_EVENTS, "event_time", (at(2),), category="Food")
    assert collect_rows(port.run(JOB), "total_products", "late_products") == [
        (0, 2),
        (1, 0),
    ]
    assert collect_rows(port.read("late_products"), "seq") == [(2,), (3,)]
