"""Generate small synthetic banking datasets for tests, in which nearly every row is an edge case.

Values are sampled from short lists and timestamps from a coarse grid, so ties, reverted values and gaps of
exactly 1 minute, 30 minutes, 1 day or 3 days are common. Account 7 is a hot key with about a third of the rows.
"""

from __future__ import annotations

import json
import random
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cdcmart.schema import (
    ACCOUNTS,
    CUSTOMERS,
    FEED_SCHEMA,
    TABLES,
    TRANSACTIONS,
    SourceTable,
)

LARGE_ID = 2**62 + 1
JANUARY = datetime(2026, 1, 1)
MARCH = datetime(2026, 3, 1)

IDS_BY_TABLE = {
    CUSTOMERS: [3] * 5 + [1, 2, 4, 5, 6, 8, -9, LARGE_ID],
    ACCOUNTS: [7] * 7 + [0, 1, 2, 3, 4, 5, 6, 8, 9, 10, -11, LARGE_ID],
    TRANSACTIONS: [5] * 40 + [*range(400), LARGE_ID],
}
VALUES_BY_COLUMN = {
    "first_name": [
        "Ana",
        "ana",
        "Zoé",
        "Zoé",
        "",
        None,
        "\U0001f600" * 100,
        "x" * 101,
    ],
    "last_name": ["Li", "Li", "Li ", None],
    "email": [
        "a@mail.example",
        " A@MAIL.example ",
        "É@mail.example",
        "é@mail.example",
        "",
        " ",
        None,
    ],
    "customer_id": [*IDS_BY_TABLE[CUSTOMERS], 99, None],
    "account_type": ["CHECKING"] * 3 + ["SAVINGS", "savings", "", None],
    "balance": [10.0, 10.0, 0.0, -0.0, -3.5, 0.004, 1.005, 2.675, 1e16, None],
    "currency": ["USD"] * 3 + ["EUR", "EURO", None],
    "account_id": [*IDS_BY_TABLE[ACCOUNTS], 1, 1, 1, 99, None],
    "txn_type": ["TRANSFER"] * 6
    + ["DEPOSIT", "WITHDRAWAL", "WITHDRAWAL", "Transfer", "y" * 51, None],
    "amount": [100.0] * 6
    + [90.0, 89.995, 89.994, 100.004, 100.005, 0.001, 0.0, -0.0, -2.675, 1e-7, None],
    "related_account_id": [7, 7, 7, 1, 1, 1, 2, 3, LARGE_ID, 99, None, None],
    "status": ["COMPLETED"] * 8
    + ["PENDING"] * 3
    + ["FAILED", "REVERSED", "completed", "z" * 21, None],
}
EDGE_CASE_TIMESTAMPS = [
    None,
    "infinity",
    "2026-02-30T10:00:00Z",
    "2026-02-03 10:00:00Z",
    "2026-02-03T24:00:00Z",
    "",
]
EDGE_CASE_FIELD_VALUES = [
    "n/a",
    "12",
    "-12",
    "12.0",
    "-12.50",
    "1e2",
    " 7",
    7.0,
    12.5,
    True,
    None,
    [1],
    {"id": 1},
    2**63,
]
MALFORMED_MESSAGES = [
    None,
    b"",
    b"null",
    b"12",
    b"[{}]",
    b"{}",
    b'{"payload":',
    b'{"payload":null}',
    b'{"payload":"retry"}',
    b'{"payload":{}}',
    b'{"Payload":{"after":{"id":1}}}',
    b'{"payload":null,"after":{"id":1}}',
    b'{"payload":{"after":{},"op":"d","before":{"id":2}}}',
    b'{"payload":{"after":"gone","op":"d","before":{"id":4}}}',
    b'{"payload":{"after":[1],"op":"u"}}',
    b'{"payload":{"after":{"note":null},"op":"d","before":{"id":1}}}',
    b'{"payload":{"after":{"id":1}}} and more',
    b'{"payload":{"after":{"id":1}}}]',
    b'{"payload":{"after":{"id":1,"email":"\xff"}}}',
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}


def write_dataset(output_dir: Path, name: str, ddl: str, rows: list[dict]) -> None:
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, ddl.split(", "))
        ]
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet")


def write_edge_case_datasets(output_dir: Path, seed: int = 1, size: int = 1) -> None:
    """Write all seven datasets as Parquet files. A `size` of 0 produces empty datasets."""
    rng = random.Random(seed)
    for table, num_rows in zip(TABLES, (60, 150, 900)):
        write_dataset(
            output_dir,
            f"landed_{table.name}",
            table.landed_schema,
            _generate_landing_rows(rng, table, num_rows * size),
        )
        write_dataset(
            output_dir,
            f"source_{table.name}",
            table.extract_schema,
            _generate_extract_rows(rng, table) if size else [],
        )
    write_dataset(
        output_dir,
        "change_feed",
        FEED_SCHEMA,
        _generate_feed_rows(rng, 700 * size) if size else [],
    )


def _random_timestamp(
    rng: random.Random, start: datetime, day_offsets: list[int]
) -> datetime:
    minutes = rng.choice([0, 0, 1, 10, 15, 30, 60, 61, 720, 1380, 1410, 1430])
    return start + timedelta(
        days=rng.choice(day_offsets),
        minutes=minutes,
        microseconds=rng.choice([0, 0, 0, 1, -1]),
    )


def _random_timestamp_string(
    rng: random.Random, timestamp: datetime, edge_case_rate: float
) -> str | None:
    if rng.random() < edge_case_rate:
        return rng.choice(EDGE_CASE_TIMESTAMPS)
    return timestamp.isoformat() + rng.choice(["Z"] * 8 + ["+02:00", "-05:00"])


def _generate_row_image(
    rng: random.Random, table: SourceTable, created_at: str | None
) -> dict:
    values = {
        column: rng.choice(VALUES_BY_COLUMN[column])
        for column in table.value_columns[:-1]
    }
    return {
        "id": rng.choice(IDS_BY_TABLE[table]) if rng.random() > 0.04 else None,
        **values,
        "created_at": created_at,
    }


def _generate_landing_rows(
    rng: random.Random, table: SourceTable, num_rows: int
) -> list[dict]:
    day_offsets = [1, 27, 28, 30, 31, 42, 44, 45, 55, 59]
    rows = []
    for landed_at in sorted(
        _random_timestamp(rng, JANUARY, day_offsets) for _ in range(num_rows)
    ):
        if table is TRANSACTIONS:
            created_at = _random_timestamp(
                rng,
                JANUARY,
                [day for day in day_offsets if day <= (landed_at - JANUARY).days + 1][
                    -3:
                ],
            )
        else:
            # This timestamp falls in a DST gap in the test session's time zone.
            created_at = datetime(2025, 3, 9, 2, 30) + timedelta(
                microseconds=rng.random() < 0.05
            )
        row = _generate_row_image(
            rng, table, _random_timestamp_string(rng, created_at, 0.03)
        )
        file_name = f"{table.name}/date={landed_at.date()}/{rng.randrange(2)}.parquet"
        change_pos = (len(rows) + rng.randrange(5)) * 10_000 + len(rows)
        rows.append(
            {
                **row,
                "change_pos": change_pos,
                "file_name": file_name,
                "landed_at": landed_at,
            }
        )
    return _add_duplicates(rng, rows)


def _generate_extract_rows(rng: random.Random, table: SourceTable) -> list[dict]:
    rows = []
    for row_id in sorted(set(IDS_BY_TABLE[table]) - {2, 6}) + [777]:
        row = {
            column: rng.choice([v for v in VALUES_BY_COLUMN[column] if v is not None])
            for column in table.value_columns[:-1]
        }
        if table.money:
            row[table.money] = Decimal(
                rng.choice(["10.00", "100.00", "-3.50", "9999999999999999.99"])
            )
        created_at = rng.choice(
            [
                None,
                datetime(2025, 3, 9, 2, 30),
                _random_timestamp(rng, JANUARY, [30, 31, 59]),
            ]
        )
        rows.append({"id": row_id, **row, "created_at": created_at})
    return rows


def _generate_cdc_envelope(
    rng: random.Random, table: SourceTable, sent_at: datetime
) -> dict:
    lag = timedelta(minutes=rng.choice([0, 0, 0, 10, 30, 1440, -1440, 1441]))
    image = _generate_row_image(
        rng, table, _random_timestamp_string(rng, sent_at - lag, 0.05)
    )
    if table is TRANSACTIONS:
        image["id"] = rng.choice([5] * 10 + [*range(380, 440), LARGE_ID])
        if sent_at.day >= 5:
            image["channel"] = rng.choice(["app", "branch", None])
    if rng.random() < 0.15:
        image[rng.choice([*image, "extra"])] = rng.choice(EDGE_CASE_FIELD_VALUES)
    if rng.random() < 0.05:
        del image[rng.choice(list(image))]
    op = rng.choice("cccuud" if table is TRANSACTIONS else "cuuurd")
    commit_ts_ms = (sent_at - lag - datetime(1970, 1, 1)) // timedelta(milliseconds=1)
    source = {
        "lsn": rng.choice([sent_at.day + rng.randrange(3)] * 8 + [None, "3"]),
        "ts_ms": commit_ts_ms,
    }
    return {
        "before": {"id": image.get("id")} if op == "d" else None,
        "after": None if op == "d" else image,
        "source": source if rng.random() > 0.03 else None,
        "op": op,
    }


def _generate_feed_rows(rng: random.Random, num_events: int) -> list[dict]:
    day_offsets = list(range(7))
    messages = [
        (rng.choice(TABLES).topic, _random_timestamp(rng, MARCH, day_offsets), value)
        for value in MALFORMED_MESSAGES
    ]
    messages.append(("heartbeat.bank", MARCH + timedelta(days=7, minutes=30), b"{}"))
    for _ in range(num_events):
        table = rng.choice([*TABLES, TRANSACTIONS])
        broker_time = _random_timestamp(rng, MARCH, day_offsets)
        envelope = _generate_cdc_envelope(rng, table, broker_time)
        value = json.dumps(
            envelope if rng.random() < 0.1 else {"payload": envelope},
            indent=rng.choice([None, 1]),
        )
        topic = table.topic if rng.random() > 0.02 else "bank.archive.accounts"
        for delay_hours in rng.choice(
            [[0]] * 12 + [[0, 0], [0, 72], [0, 73], [0, 48, 96]]
        ):
            if (
                delivered_at := broker_time + timedelta(hours=delay_hours)
            ) < MARCH + timedelta(days=7):
                messages.append((topic, delivered_at, value.encode()))

    offsets, rows = Counter(), []
    for topic, broker_time, value in sorted(messages, key=lambda message: message[1]):
        partition = rng.randrange(2)
        offsets[topic, partition] += rng.choice([1] * 9 + [2, 40])
        metadata = {
            "msg_partition": partition,
            "msg_offset": offsets[topic, partition],
            "broker_time": broker_time,
        }
        key = rng.choice([None, *(f'{{"id":{n}}}' for n in range(200))])
        rows.append({"topic": topic, **metadata, "msg_key": key, "msg_value": value})
    return _add_duplicates(rng, rows)


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, len(rows) // 10)
    rng.shuffle(rows)
    return rows
