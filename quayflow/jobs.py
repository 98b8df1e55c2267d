"""Registry of jobs and reports, with access to their reference SQL."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from quayflow.plans.containers import deliveries, presence, traffic, weights
from quayflow.plans.inspections import clearance, results
from quayflow.plans.landside import shifts, trucks
from quayflow.plans.payments import (
    backtest,
    cards,
    chargebacks,
    holders,
    hot_spots,
    monitoring,
    networks,
    resends,
)
from quayflow.plans.port import feeds, tracking
from quayflow.plans.products import catalog, current, matching, quality, totals
from quayflow.plans.retail import funnel, interests, inventory, mall, tastes
from quayflow.plans.ships import berths, calls, changelog, loads
from quayflow.plans.text import counts
from quayflow.plans.topics import drift, flights, health, ingest

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        deliveries.undelivered_container_alerts,
        deliveries.yard_delivery_kpis,
        deliveries.container_dwell_pairs,
        deliveries.container_turnaround_pairs,
        deliveries.approx_dwell_percentiles,
        presence.in_port_running_count,
        presence.port_overstays,
        presence.yard_hourly_occupancy,
        traffic.container_throughput,
        traffic.container_event_spikes,
        traffic.yard_congestion_alerts,
        traffic.approx_yard_traffic,
        weights.ship_session_weights,
        weights.container_session_weights,
        clearance.clearance_sla,
        clearance.slow_inspection_alerts,
        results.inspection_failure_rate,
        results.latest_inspection_state,
        shifts.shift_durations,
        trucks.truck_dwell_times,
        trucks.truck_trip_stats,
        trucks.truck_event_times,
        cards.card_fraud_scores,
        cards.card_rule_alerts,
        cards.card_daily_review_queue,
        backtest.fraud_threshold_backtest,
        chargebacks.chargeback_model_scores,
        holders.account_fraud_alerts,
        holders.customer_fraud_alerts,
        hot_spots.approx_payment_hot_spots,
        monitoring.payments_with_risk,
        monitoring.high_risk_ratio,
        monitoring.fraud_genuine_windows,
        monitoring.fraud_label_arrival_counts,
        networks.card_rings,
        networks.card_risk_spread,
        resends.payment_resend_removal,
        feeds.port_kpi_feed,
        feeds.port_alert_feed,
        feeds.port_analytics,
        tracking.container_journeys,
        tracking.flagged_cargo_exposure,
        catalog.product_catalog_validation,
        current.latest_product_state,
        current.deduplicated_category_totals,
        matching.products_with_containers,
        matching.products_without_container,
        quality.product_quality_gate,
        quality.product_enrichment,
        totals.product_status_totals,
        totals.product_hierarchy_totals,
        totals.product_category_upserts,
        totals.warehouse_throughput,
        totals.product_on_time_totals,
        funnel.user_session_funnel,
        interests.category_recommendations,
        inventory.inventory_feed_ingest,
        inventory.inventory_movements,
        inventory.inventory_summary,
        inventory.equipment_summary,
        inventory.warehouse_stock_levels,
        mall.mall_daily_sales,
        mall.mall_late_day_restatement,
        tastes.learned_item_recommendations,
        berths.berth_daily_utilization,
        calls.port_window_metrics,
        calls.berth_window_stats,
        calls.berth_yearly_stats,
        calls.delayed_ships,
        calls.ship_turnaround_times,
        calls.ship_visit_cargo,
        changelog.ship_changelog_snapshot,
        changelog.ship_topic_snapshot,
        changelog.containers_with_ship_state,
        changelog.ship_version_history,
        loads.arrival_capacity_status,
        loads.ship_capacity_windows,
        loads.ship_yearly_containers,
        loads.ship_container_windows,
        counts.sentence_counts,
        counts.word_counts,
        drift.topic_schema_drift,
        flights.flight_feed_ingest,
        flights.airline_flight_counts,
        health.ship_feed_json_audit,
        health.topic_health_report,
        health.stream_disorder_report,
        ingest.ship_feed_replay,
        ingest.container_feed_strict_ingest,
        ingest.usable_message_archive,
    )
}


def writes_outputs(job: Job) -> bool:
    """Return whether the job accepts `Options` and writes its own outputs, unlike a report."""
    return "options" in inspect.signature(job).parameters


def get_reference_sql(job: Job) -> str | None:
    """Return the job's equivalent DuckDB SQL, if any. The query assumes default parameters and UTC."""
    package = job.__module__.rpartition(".")[0]
    sql_file = resources.files(package) / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
