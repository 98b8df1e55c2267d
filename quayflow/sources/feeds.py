"""Feed definitions: the schema, Kafka topics and JSON field names of each feed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayflow.functions.variants import as_epoch_millis, as_identifier
from quayflow.sources.payloads import (
    Field,
    decode_lenient,
    is_object,
    with_document,
    with_fields,
)

# `seq` is a message's arrival order within its feed; `received_at` is the broker's ingestion time.
ARRIVAL = (Field("seq", "bigint"), Field("received_at", "timestamp"))
TOPIC = Field("topic", "string")


@dataclass(frozen=True)
class Feed:
    """An input dataset, read from the table `<name>.parquet` or from JSON messages on `topics`.

    `fields` come from the message payload and `envelope` from broker metadata. If `changelog_key` is
    set, that column is taken from the message key, and a null payload is a tombstone for the key.
    """

    name: str
    fields: tuple[Field, ...]
    topics: tuple[str, ...] = ()
    envelope: tuple[Field, ...] = ARRIVAL
    changelog_key: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.envelope + self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{field.column} {field.type}" for field in self.envelope + self.fields
        )

    def decode(self, messages: DataFrame) -> DataFrame:
        """Decode raw messages into rows with the feed's schema."""
        key = self.changelog_key
        if key is None:
            return decode_lenient(messages, self.fields).select(self.columns)
        changelog_df = with_document(messages).withColumn(
            "is_delete", F.col("payload").isNull()
        )
        decoded_df = with_fields(
            changelog_df.where(F.col("is_delete") | is_object()), self.fields
        )
        return decoded_df.withColumn(key, F.coalesce("msg_key", key)).select(
            self.columns
        )


TOPIC_MESSAGES = Feed(
    "topic_messages", (TOPIC, Field("msg_key", "string"), Field("payload", "string"))
)

CONTAINER_EVENTS = Feed(
    "container_events",
    (
        Field("container_id", "string", "containerId"),
        Field("ship_id", "string", "shipId"),
        Field("container_size", "string", "size"),
        Field("weight_kg", "double", "weightKg"),
        Field("seal_number", "string", "sealNumber"),
        Field("event_type", "string", "eventType"),
        Field("location_code", "string", "location"),
        Field("status", "string"),
        Field("event_time", "timestamp", "timestamp"),
    ),
    topics=("containerEvent",),
)

SHIP_EVENTS = Feed(
    "ship_events",
    (
        Field("ship_id", "string", "shipId"),
        Field("imo_number", "string", "imoNumber"),
        Field("ship_name", "string", "name"),
        Field("flag", "string"),
        Field("capacity_teu", "int", "capacityTEU"),
        Field("total_containers", "int", "totalContainers"),
        Field("event_type", "string", "eventType"),
        Field("berth_id", "string", "berthId"),
        Field("arrival_time", "timestamp", "arrivalTime"),
        Field("departure_time", "timestamp", "departureTime"),
        Field("status", "string"),
        Field("event_time", "timestamp", "timestamp"),
    ),
    topics=("shipEvent",),
    envelope=(*ARRIVAL, Field("is_delete", "boolean")),
    changelog_key="ship_id",
)

PRODUCT_EVENTS = Feed(
    "product_events",
    (
        Field("product_id", "string", "productId"),
        Field("container_id", "string", "containerId"),
        Field("ship_id", "string", "shipId"),
        Field("product_name", "string", "name"),
        Field("category", "string"),
        Field("quantity", "int"),
        Field("weight_kg", "double", "weightKg"),
        Field("status", "string"),
        Field("destination", "string"),
        Field("time_text", "string", "timestamp"),
        Field("event_time", "timestamp", "timestamp"),
    ),
    topics=("productEvent",),
)

INSPECTION_EVENTS = Feed(
    "inspection_events",
    (
        Field("inspection_id", "string", "inspectionId"),
        Field("container_id", "string", "containerId"),
        Field("inspector_id", "string", "inspectorId"),
        Field("inspection_result", "string", "result"),
        Field("notes", "string"),
        Field("event_time", "timestamp", "timestamp"),
    ),
    topics=("inspectionEvent",),
)

TRUCK_EVENTS = Feed(
    "truck_events",
    (
        Field("truck_id", "string", "truckId"),
        Field("container_id", "string", "containerId"),
        Field("status", "string"),
        Field("departure_text", "string", "departureTime"),
        Field("arrival_text", "string", "arrivalTime"),
        Field("event_time", "timestamp", "timestamp"),
    ),
    topics=("truckEvent",),
)

STAFF_EVENTS = Feed(
    "staff_events",
    (
        Field("staff_id", "string", "staffId"),
        Field("event_type", "string", "eventType"),
        Field("event_time", "timestamp", "timestamp"),
    ),
    topics=("staffEvent",),
)

PAYMENTS = Feed(
    "payments",
    (
        Field("transaction_id", "string", aliases=("txn_id",), reader=as_identifier),
        Field("account_id", "string"),
        Field("customer_id", "string"),
        Field("card_id", "string", aliases=("card_number",)),
        Field("merchant_id", "string", aliases=("merchant",)),
        Field("merchant_category", "string"),
        Field("amount", "double"),
        Field("currency", "string"),
        Field("city", "string"),
        Field("location_code", "string", "location"),
        Field("ip_address", "string"),
        Field("event_type", "string"),
        Field(
            "timestamp_ms",
            "bigint",
            aliases=("ts", "timestamp"),
            reader=as_epoch_millis,
        ),
        Field("chargeback", "boolean"),
    ),
    topics=("transactions",),
)

MALL_RECEIPTS = Feed(
    "mall_receipts",
    (
        Field("floor_number", "int"),
        Field("shop_number", "int"),
        Field("transaction_id", "string"),
        Field("transaction_amount", "double"),
        Field("transaction_date", "timestamp_ntz"),
        Field("shop_type", "string"),
    ),
    topics=("mallFloor1", "mallFloor2", "mallFloor3", "mallFloor4", "mallFloor5"),
    envelope=(*ARRIVAL, TOPIC),
)

USER_ACTIVITY = Feed(
    "user_activity",
    (
        Field("user_id", "bigint"),
        Field("item_id", "bigint"),
        Field("event_type", "string"),
        Field("device", "string"),
        Field("location_code", "string", "location"),
        Field("event_time", "timestamp", "timestamp"),
    ),
    topics=("user_activity",),
)

CARD_RISK = Feed(
    "card_risk", (Field("card_id", "string"), Field("risk", "string")), envelope=()
)

ITEM_CATEGORIES = Feed(
    "item_categories",
    (Field("item_id", "bigint"), Field("category", "string")),
    envelope=(),
)
