"""Event schemas and allowed field values. Schemas are always declared, never inferred."""

from collections.abc import Iterable

# Event field names and types, in the order they appear in the log.
EVENT_FIELDS = {
    "event_id": "string",
    "event_type": "string",
    "user_id": "string",
    "session_id": "string",
    "city": "string",
    "product_id": "string",
    "category": "string",
    "price": "double",
    "quantity": "int",
    "order_id": "string",
    "order_total": "double",
    "delivery_status": "string",
    "event_time": "bigint",
    "event_time_iso": "string",
}

# An event missing any of these fields is invalid.
REQUIRED_FIELDS = ("event_id", "event_type", "event_time")

# Allowed values of event_type.
VIEW = "view"
ADD_TO_CART = "add_to_cart"
REMOVE_FROM_CART = "remove_from_cart"
PURCHASE = "purchase"
DELIVERY_UPDATE = "delivery_update"
SHOPPING_TYPES = (VIEW, ADD_TO_CART, REMOVE_FROM_CART, PURCHASE)
ORDER_TYPES = (PURCHASE, DELIVERY_UPDATE)
EVENT_TYPES = (*SHOPPING_TYPES, DELIVERY_UPDATE)

# Allowed values of delivery_status: the six stages in lifecycle order, plus the delayed status.
DELIVERY_STAGES = (
    "aprovado",
    "em_separacao",
    "enviado",
    "em_transito",
    "saiu_para_entrega",
    "entregue",
)
SHIPPED = "enviado"
DELIVERED = "entregue"
DELAYED = "atrasado"

# Default status reported for orders with no valid delivery update.
NO_STATUS = "sem_atualizacao"

LOG_LINE_SCHEMA = (
    "log_file string, byte_offset bigint, received_at timestamp, line string"
)
MESSAGE_SCHEMA = (
    "partition_no bigint, offset_no bigint, appended_at timestamp, payload string"
)

# Partition and offset uniquely identify a message.
MESSAGE_POSITION_COLUMNS = ("partition_no", "offset_no")


def event_schema(fields: Iterable[str] = EVENT_FIELDS) -> str:
    """Return the DDL schema string for the given event fields."""
    return ", ".join(f"{name} {EVENT_FIELDS[name]}" for name in fields)
