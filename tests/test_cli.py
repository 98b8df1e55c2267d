"""Tests for the command-line interface."""

from __future__ import annotations

import json
from datetime import timedelta

import pytest

from quayflow.cli import build_parser, duration, main, run_job
from quayflow.jobs import JOBS
from quayflow.sources.feeds import (
    CARD_RISK,
    CONTAINER_EVENTS,
    PAYMENTS,
    PRODUCT_EVENTS,
    TRUCK_EVENTS,
)
from tests.compare import collect_rows
from tests.feeding import at, millis


@pytest.fixture
def command(spark, port, capsys):
    """Provide a function that runs a CLI job on the `port` fixture's input and returns its stdout lines."""

    def run(job, *flags, write_output=True):
        path_args = [
            "--input",
            str(port.source),
            *(["--output", str(port.output)] if write_output else []),
        ]
        run_job(spark, build_parser().parse_args([job, *path_args, *flags]))
        return capsys.readouterr().out.splitlines()

    return run


def test_every_job_has_help(capsys):
    parser = build_parser()
    for args in [[], *([name] for name in JOBS)]:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([*args, "--help"])
        assert exc_info.value.code == 0 and "usage" in capsys.readouterr().out


def test_parses_durations():
    assert [duration(text) for text in ("250ms", "1.5h")] == [
        timedelta(seconds=0.25),
        timedelta(minutes=90),
    ]


@pytest.mark.parametrize(
    "flags", [["--size", "5"], ["--checkpoint", "somewhere"], ["--start", "middle"]]
)
def test_rejects_invalid_flags_before_spark_starts(flags):
    with pytest.raises(SystemExit) as exc_info:
        main(["container_throughput", "--input", "nowhere", *flags])
    assert exc_info.value.code == 2


def test_applies_job_parameters_and_prints_alerts(port, command):
    port.send(CONTAINER_EVENTS, "event_time", (at(1),), (at(2),), location_code="Y1")
    assert command(
        "yard_congestion_alerts", "--limit", "1", "--size", "1m", "--console"
    ) == [
        "[yard_congestion_alerts] Yard Y1 is congested: 2 events in the window ending 2026-03-07 00:01:00 UTC"
    ]


def test_prints_all_rows_without_output_path(port, command):
    in_port_events = [(f"C{number}", "IN_PORT", at()) for number in range(94)]
    port.send(
        CONTAINER_EVENTS,
        "container_id status event_time",
        *in_port_events,
        (None, None, at(days=2)),
    )
    assert len(command("port_overstays", write_output=False)) == 94
    assert command("port_overstays", "--console", "3", write_output=False)[3:] == [
        "[port_overstays] ... and more"
    ]


def test_prints_all_sentences_without_output_path(port, command):
    port.source.mkdir()
    (port.source / "text").write_text(
        " ".join(f"Sentence {number}." for number in range(100))
    )
    assert len(command("sentence_counts", write_output=False)) == 100


def test_prints_keyed_aggregate(port, command):
    port.send(
        PRODUCT_EVENTS,
        "product_id event_time",
        ("P", at(1)),
        ("P", at(2)),
        ("Q", at(1)),
    )
    assert len(command("latest_product_state", write_output=False)) == 2


def test_fraud_rules_are_configurable_via_flags(port, command, tmp_path):
    (tmp_path / "places.json").write_text(json.dumps({"here": [0, 0], "there": [0, 1]}))
    port.send(
        PAYMENTS,
        "location_code timestamp_ms",
        ("here", millis(0)),
        ("there", millis(60)),
        card_id="A",
    )
    assert (
        command(
            "card_fraud_scores",
            "--places",
            f"@{tmp_path}/places.json",
            "--travel-km",
            "100",
        )
        == []
    )
    [(message,)] = collect_rows(port.read("topics/fraud_payments"), "value")
    assert json.loads(message)["score"] == 50


def test_accepts_inline_risk_list(port, command):
    port.send(CARD_RISK, "card_id risk", ("B", "high"))
    port.send(
        PAYMENTS, "card_id", ("A",), ("A",), ("B",), (None,), timestamp_ms=millis()
    )
    [line] = command("high_risk_ratio", "--risks", '{"A": "high"}', write_output=False)
    assert json.loads(line.removeprefix("[high_risk_ratio] "))["fraud_ratio"] == 0.5


def test_writes_report_under_job_name(port, command):
    port.send(TRUCK_EVENTS, "event_time", (at(5),))
    command("truck_event_times")
    assert collect_rows(
        port.read("truck_event_times"), "resolved_time", "time_source"
    ) == [(at(5), "event")]


def test_text_jobs_run_without_paths(spark, capsys):
    run_job(spark, build_parser().parse_args(["sentence_counts"]))
    assert "[sentence_counts] 2\tAll clear!" in capsys.readouterr().out.splitlines()
