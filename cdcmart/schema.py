"""The captured tables: their fields, the source database's constraints and the stored layouts."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum

# A table's changes arrive on the topic `<prefix>.<table>`.
TOPIC_PREFIX = "bank.public"

FEED_SCHEMA = (
    "topic string, msg_partition int, msg_offset bigint, broker_time timestamp_ntz, "
    "msg_key string, msg_value binary"
)

# Rows of the feed that agree on these columns are copies of one message.
MESSAGE_KEY = ("topic", "msg_partition", "msg_offset")
# The order in which the broker received the messages of a topic.
FEED_ORDER = ("broker_time", "msg_partition", "msg_offset")
# The order in which the database made the changes. A missing lsn sorts first.
LOG_ORDER = ("lsn", *FEED_ORDER)
# The order in which raw rows arrived. Flat files come first, and an extract has the time at which it was taken.
ARRIVAL_ORDER = (*FEED_ORDER, "change_pos")


class FieldKind(Enum):
    """What a field holds, with its type in a row image and in a database extract."""

    ID = ("bigint", "bigint")
    TEXT = ("string", "string")
    MONEY = ("double", "decimal(18,2)")
    TIME = ("string", "timestamp_ntz")

    def __init__(self, image_type: str, extract_type: str) -> None:
        self.image_type = image_type
        self.extract_type = extract_type


@dataclass(frozen=True)
class Field:
    """A column of a source table and the rules that the source applies to it."""

    name: str
    kind: FieldKind
    required: bool = True
    max_length: int | None = None
    default: str | float | None = None
    accepted: tuple[str, ...] = ()


@dataclass(frozen=True)
class SourceTable:
    """A captured table.

    `key` is the name its id takes in the warehouse and in the tables that refer to it, and
    `label` is the field that best describes a row to a person.
    """

    name: str
    key: str
    label: str
    fields: tuple[Field, ...]
    parent: SourceTable | None = None

    @property
    def topic(self) -> str:
        return f"{TOPIC_PREFIX}.{self.name}"

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def value_columns(self) -> list[str]:
        """All columns but the id."""
        return self.columns[1:]

    @property
    def money(self) -> str | None:
        """The name of the table's money field, if it has one."""
        return next(
            (field.name for field in self.fields if field.kind is FieldKind.MONEY), None
        )

    @property
    def landed_schema(self) -> str:
        """The layout of a flat landed file: a row image and where it arrived."""
        image = ", ".join(
            f"{field.name} {field.kind.image_type}" for field in self.fields
        )
        return f"change_pos bigint, {image}, file_name string, landed_at timestamp_ntz"

    @property
    def extract_schema(self) -> str:
        return ", ".join(
            f"{field.name} {field.kind.extract_type}" for field in self.fields
        )


# The source's codes for the types and the statuses of transactions.
DEPOSIT, WITHDRAWAL, TRANSFER = TRANSACTION_TYPES = (
    "DEPOSIT",
    "WITHDRAWAL",
    "TRANSFER",
)
COMPLETED = "COMPLETED"
PENDING = "PENDING"
FAILED = "FAILED"
REVERSED = "REVERSED"

# The source's columns, with the length limits, defaults and accepted codes that it gives them.
CUSTOMERS = SourceTable(
    name="customers",
    key="customer_id",
    label="email",
    fields=(
        Field("id", FieldKind.ID),
        Field("first_name", FieldKind.TEXT, max_length=100),
        Field("last_name", FieldKind.TEXT, max_length=100),
        Field("email", FieldKind.TEXT, max_length=255),
        Field("created_at", FieldKind.TIME, required=False),
    ),
)

ACCOUNTS = SourceTable(
    name="accounts",
    key="account_id",
    label="account_type",
    parent=CUSTOMERS,
    fields=(
        Field("id", FieldKind.ID),
        Field("customer_id", FieldKind.ID),
        Field(
            "account_type",
            FieldKind.TEXT,
            max_length=50,
            accepted=("CHECKING", "SAVINGS"),
        ),
        Field("balance", FieldKind.MONEY, default=0.0),
        Field("currency", FieldKind.TEXT, max_length=3, default="USD"),
        Field("created_at", FieldKind.TIME, required=False),
    ),
)

TRANSACTIONS = SourceTable(
    name="transactions",
    key="transaction_id",
    label="txn_type",
    parent=ACCOUNTS,
    fields=(
        Field("id", FieldKind.ID),
        Field("account_id", FieldKind.ID),
        Field("txn_type", FieldKind.TEXT, max_length=50, accepted=TRANSACTION_TYPES),
        Field("amount", FieldKind.MONEY),
        Field("related_account_id", FieldKind.ID, required=False),
        Field("status", FieldKind.TEXT, max_length=20, default=COMPLETED),
        Field("created_at", FieldKind.TIME, required=False),
    ),
)

TABLES = (CUSTOMERS, ACCOUNTS, TRANSACTIONS)
