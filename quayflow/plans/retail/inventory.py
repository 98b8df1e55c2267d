"""Inventory metrics derived from raw sale, return and shipment messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.functions.times import utc_date
from quayflow.operators.sequences import EVENT_ORDER
from quayflow.operators.timeline import Timeline, total
from quayflow.operators.windows import alias_columns
from quayflow.session import materialize
from quayflow.sources.feeds import TOPIC_MESSAGES
from quayflow.sources.payloads import Field, decode_lenient
from quayflow.sources.tables import read_table, repartition_if_few_splits
from quayflow.streaming.options import BACKLOG_OPTIONS, Options
from quayflow.streaming.run import Run

SALES, SHIPMENTS, RETURNS = STOCK_TOPICS = (
    "salestransactions",
    "inventoryupdates",
    "returns",
)

STOCK_MESSAGE_FIELDS = (
    Field("event_type", "string"),
    Field("warehouse_id", "string"),
    Field("product_id", "string"),
    Field("quantity", "int"),
    Field("event_time", "timestamp"),
)

_STOCK_KEYS = ("warehouse_id", "product_id")


def _quantity_where(column: str, value: str) -> Column:
    """Return the quantity where `column` equals `value`, otherwise 0."""
    return F.when(F.col(column) == value, F.col("quantity").cast("bigint")).otherwise(0)


def _shipment_direction() -> Column:
    """Return 1 for inbound shipments, -1 for outbound shipments, otherwise null."""
    shipment_type = F.when(F.col("topic") == SHIPMENTS, F.col("event_type"))
    return F.when(shipment_type == "shipment_received", 1).when(
        shipment_type == "shipment_sent", -1
    )


def with_movements(events: DataFrame) -> DataFrame:
    """Add `sold`, `returned` and `shipment_delta`. At most one is nonzero, depending on the topic."""
    direction = _shipment_direction().cast("bigint")
    return events.withColumns(
        {
            "sold": _quantity_where("topic", SALES),
            "returned": _quantity_where("topic", RETURNS),
            "shipment_delta": F.when(
                direction.isNotNull(), direction * F.col("quantity")
            ).otherwise(0),
        }
    )


def _aggregate_by_product(
    df: DataFrame, sold: Column, returned: Column, net: Column
) -> DataFrame:
    amounts = {"total_sold": sold, "total_returned": returned, "net_inventory": net}
    sums = (
        F.coalesce(F.sum(amount), F.lit(0)).alias(name)
        for name, amount in amounts.items()
    )
    return df.groupBy("product_id").agg(*sums, F.max("event_time").alias("last_update"))


def summarise_inventory(events: DataFrame) -> DataFrame:
    """Aggregate sales, returns and `net_inventory` (net sales plus net shipments) per product.

    `net_inventory` measures turnover, so a sale increases it. For stock on hand, see `compute_stock_levels`.
    """
    sold, returned = F.col("sold"), F.col("returned")
    return _aggregate_by_product(
        with_movements(events),
        sold,
        returned,
        sold - returned + F.col("shipment_delta"),
    )


def summarise_equipment(events: DataFrame) -> DataFrame:
    """Aggregate sales, returns and `net_inventory` (received minus sold) per equipment item."""
    sold, returned, received = (
        _quantity_where("event_type", event_type)
        for event_type in ("sold", "returned", "received")
    )
    return _aggregate_by_product(events, sold, returned, received - sold)


def get_stock_changes(events: DataFrame) -> DataFrame:
    """Return stock movements with their signed `change` to stock on hand, dropping incomplete rows."""
    topic = F.col("topic")
    direction = (
        F.when(topic == RETURNS, 1)
        .when(topic == SALES, -1)
        .otherwise(_shipment_direction())
    )
    change = (direction * F.col("quantity").cast("bigint")).alias("change")
    return events.select("seq", *_STOCK_KEYS, "event_time", change).dropna()


def compute_stock_levels(changes: DataFrame) -> DataFrame:
    """Compute net change, closing stock and lowest stock per warehouse, product and UTC day."""
    balances = (
        Timeline.of(changes, _STOCK_KEYS, EVENT_ORDER)
        .scan(balance=total(F.col("change")))
        .rows
    )
    return balances.groupBy(
        *_STOCK_KEYS, utc_date("event_time").alias("stock_day")
    ).agg(
        *alias_columns(
            net_change=F.sum("change"),
            closing_stock=F.max_by("balance", F.struct(*EVENT_ORDER)),
            lowest_stock=F.min("balance"),
        )
    )


def inventory_feed_ingest(
    spark: SparkSession,
    source: str,
    options: Options = BACKLOG_OPTIONS,
    *,
    pattern: str = "|".join(STOCK_TOPICS),
) -> DataFrame:
    """Ingest all stock topics whose names fully match `pattern` into one typed feed."""
    run = Run(spark, "inventory_feed_ingest", source, options)
    events = decode_lenient(run.messages(pattern=pattern), STOCK_MESSAGE_FIELDS)
    return run.append(
        events.select("seq", "topic", *(field.column for field in STOCK_MESSAGE_FIELDS))
    )


def inventory_movements(
    spark: SparkSession, source: str, options: Options = BACKLOG_OPTIONS
) -> DataFrame:
    """Convert raw sale, return and shipment messages to stock movements based on their topic."""
    run = Run(spark, "inventory_movements", source, options)
    movements = with_movements(
        decode_lenient(run.messages(*STOCK_TOPICS), STOCK_MESSAGE_FIELDS)
    )
    measures = ("sold", "returned", "shipment_delta")
    return run.append(
        movements.select("seq", "topic", "received_at", "product_id", *measures)
    )


def inventory_summary(
    spark: SparkSession, source: str, options: Options = BACKLOG_OPTIONS
) -> DataFrame:
    """Upsert sold, returned and net quantities per product into a keyed table."""
    run = Run(spark, "inventory_summary", source, options)
    events = decode_lenient(run.messages(*STOCK_TOPICS), STOCK_MESSAGE_FIELDS)
    return run.upsert(summarise_inventory(events), ["product_id"])


def equipment_summary(
    spark: SparkSession,
    source: str,
    options: Options = BACKLOG_OPTIONS,
    *,
    topic: str = "equipment",
) -> DataFrame:
    """Upsert sold, returned and net quantities per equipment item into a keyed table."""
    run = Run(spark, "equipment_summary", source, options)
    events = decode_lenient(run.messages(topic), STOCK_MESSAGE_FIELDS)
    return run.upsert(summarise_equipment(events), ["product_id"])


def warehouse_stock_levels(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily stock levels per warehouse and product."""
    messages = read_table(spark, source, TOPIC_MESSAGES).where(
        F.col("topic").isin(*STOCK_TOPICS)
    )
    events = decode_lenient(
        repartition_if_few_splits(messages, source, TOPIC_MESSAGES),
        STOCK_MESSAGE_FIELDS,
    )
    return compute_stock_levels(materialize(get_stock_changes(events), "shelf-changes"))
