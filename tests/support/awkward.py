"""Generate low-cardinality datasets that exercise ties, key collisions and boundary values.

All messages, including the malformed ones, are synthetic test data.
"""

from __future__ import annotations

import json
import random
from datetime import datetime
from pathlib import Path

from tests.support.builders import (
    DAY_SECONDS,
    format_exchange_time,
    make_frame,
    moment,
    make_record,
    write_rows,
)
from tickdock.sources.datasets import SCHEMAS, dataset_path
from tickdock.vocabulary import (
    DEFAULT_ROW_KEY,
    PAYLOAD_FIELDS,
    PRICE_TOPIC,
    QUOTE_TOPIC,
)

LISTED_SYMBOLS = [
    ("HOT", "north", "BTC", "USD"),
    ("B2", "south", "BTC", "USD"),
    ("B3", "north", "BTC", "USD"),
    ("E1", "east", "ETH", "BTC"),
    ("É2", "south", "BTC", "ETH"),
    ("F1", "east", "ETH", "FAR"),
    ("G1", "west", "GEM", "ORE"),
    ("NEVER", "west", "ORE", "USD"),
]
SYMBOLS = [*["HOT"] * 5, "B2", "B2", "B3", "E1", "É2", "F1", "G1", "unlisted"]
EDGE_CASE_SYMBOLS = [None, "", " HOT", "hot", "\U0001f600", "\uff5e"]
EDGE_CASE_TIMES = [
    "1969-12-31T23:59:59.9999999Z",
    "1970-01-01T00:00:00.0000000Z",
    "2023-02-29T00:00:00.0000000Z",
    "2024-13-01T00:00:00.0000000Z",
    "2024-03-01T24:00:00.0000000Z",
    "2024-03-01T00:00:60.0000000Z",
    "2024-03-01T00:00:00Z",
    "2024-03-01T00:00:00.0000000Z\n",
    DEFAULT_ROW_KEY,
]
BIDS = ["99", "99.5", "100.0", "100.50", "1.01E2"]
ASKS = ["100", "100.5", "101.0", "102", "1.025e2"]
EDGE_CASE_NUMBERS = [
    "0",
    "-1.5",
    "1000",
    "1E-05",
    "12345678.9",
    "12345678901234567890123",
]
EDGE_CASE_VALUES = [
    *EDGE_CASE_NUMBERS,
    "null",
    "true",
    '""',
    '"100"',
    '"n/a"',
    '[1, "a b"]',
    '{"v": 2.5}',
]
EDGE_CASE_TEXTS = [
    *EDGE_CASE_NUMBERS,
    None,
    "",
    "None",
    "True",
    " 100",
    "+1",
    "1.",
    "NaN",
    "1e999",
    "1d",
]
TOPICS = [QUOTE_TOPIC, QUOTE_TOPIC, QUOTE_TOPIC, PRICE_TOPIC, PRICE_TOPIC, "other"]


class _Generator(random.Random):
    def mostly(self, default: object, edge_cases: list) -> object:
        return self.choice(edge_cases) if self.random() < 0.08 else default

    def seconds(self) -> float:
        """Return a time offset near midnight, often within a microsecond of a 10-second boundary."""
        boundary = self.choice([0, 2 * DAY_SECONDS]) + 10 * self.randint(-30, 30)
        return boundary + self.choice(
            [0, 0, 0, 1e-6, -1e-6, round(self.uniform(0, 9), 6)]
        )

    def moment(self) -> datetime:
        return moment(self.seconds())

    def row_key(self) -> str:
        return self.mostly(
            format_exchange_time(self.seconds(), self.choice([0, 0, 9])),
            EDGE_CASE_TIMES,
        )

    def common_key(self) -> str:
        hot_key = format_exchange_time(10 * self.randint(0, 5))
        return self.choice([DEFAULT_ROW_KEY, hot_key, self.row_key()])

    def symbol(self) -> str | None:
        return self.mostly(self.choice(SYMBOLS), EDGE_CASE_SYMBOLS)

    def type(self) -> str | None:
        return self.mostly("quote", ["heartbeat", "trade", "Quote", "", None])

    def object_text(self) -> str:
        fields = {
            "time_exchange": json.dumps(self.row_key()),
            "ask_price": self.choice(ASKS),
            "ask_size": "0.25",
            "bid_price": self.choice(BIDS),
            "bid_size": "3",
            "symbol_id": json.dumps(self.symbol(), ensure_ascii=self.random() < 0.5),
            "sequence": self.mostly(
                str(self.randint(0, 3)), ["2.0", str(2**63 - 1), str(2**63)]
            ),
            "type": json.dumps(self.type()),
        }
        pairs = [pair for pair in fields.items() if self.random() > 0.02]
        while self.random() < 0.25:
            name = self.choice([*fields, "note", "Type", "ty\\u0070e"])
            pairs.insert(
                self.randint(0, len(pairs)), (name, self.choice(EDGE_CASE_VALUES))
            )
        whitespace = self.mostly(self.choice(["", " "]), ["\n", "\r\n", "\t"])
        return (
            "{"
            + f",{whitespace}".join(
                f'"{name}":{whitespace}{value}' for name, value in pairs
            )
            + "}"
        )

    def message(self) -> str:
        text = self.object_text()
        malformed = [
            text[:-1],
            text + text,
            f"{text} x",
            text.replace('"', "'"),
            "",
            " ",
            '{"a":NaN}',
        ]
        non_objects = [
            f"[{text}, 5, {self.object_text()}]",
            json.dumps(text),
            f"[[{text}]]",
            "null",
        ]
        return self.mostly(
            self.mostly(text, ['{"type":"heartbeat"}', "{}"]), malformed + non_objects
        )

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows_with_duplicates = rows + self.choices(rows, k=len(rows) // 8)
        return self.sample(rows_with_duplicates, len(rows_with_duplicates))


class _DatasetBuilder:
    """Build rows with one method per dataset, sharing a message pool so that audits find matches."""

    def __init__(self, seed: int):
        self.any = _Generator(seed)
        self.messages = [self.any.message() for _ in range(400)]

    def text(self) -> str:
        return self.any.choice(self.messages)

    def market_symbols(self) -> list[tuple]:
        return [(*symbol, None) for symbol in LISTED_SYMBOLS]

    def topic_log(self) -> list[tuple]:
        rng, records = self.any, {}
        for _ in range(600):
            topic = rng.choice(TOPICS)
            partition = rng.mostly(rng.choice([0, 0, 1]), range(9))
            offset = rng.choice([0, 65_500, 2**40]) + rng.randrange(80)
            payload = self.text().encode()
            value = rng.mostly(
                payload, [None, payload.replace(b"HOT", b"H\xff\xe2\x82T"), payload]
            )
            key = rng.choice([None, b"", b"k"])
            row = make_record(offset, value, partition, topic, rng.seconds(), key)
            records[topic, partition, offset] = row
        return rng.with_copies(list(records.values()))

    def feed_frames(self) -> list[tuple]:
        rng = self.any
        keys = {
            (rng.choice([1, *range(24)]), 65_520 + rng.randrange(40))
            for _ in range(350)
        }
        payloads = (rng.mostly(text := self.text(), [None, text, text]) for _ in keys)
        frames = [
            make_frame(*key, text, rng.seconds())
            for key, text in zip(sorted(keys), payloads)
        ]
        return rng.with_copies(frames)

    def feed_sessions(self) -> list[tuple]:
        rng = self.any

        def make_session(session_id: int) -> tuple:
            previous_id = rng.choice(
                [
                    None,
                    session_id - 1,
                    session_id - 1,
                    session_id - 1,
                    rng.randrange(32),
                ]
            )
            start_seconds = rng.seconds()
            closed_at = rng.mostly(
                moment(start_seconds + 10 * rng.randint(-1, 9)), [None]
            )
            subscription = (
                rng.choice([True, True, False, None]),
                rng.choice([["quote"], ["quote", "quote", "trade", None], [], None]),
                rng.choice([["BTC/USD"], ["btc/usd", "ETH/BTC"], [], None]),
            )
            producer = (rng.randrange(3), rng.choice(TOPICS))
            return (
                session_id,
                previous_id,
                *producer,
                moment(start_seconds),
                closed_at,
                rng.mostly(subscription, [None]),
            )

        return [make_session(session_id) for session_id in range(1, 30)]

    def consumer_commits(self) -> list[tuple]:
        rng = self.any

        def make_commit(commit_id: int) -> tuple:
            group_partition = (
                rng.choice(["keyed", "wide"]),
                rng.choice(TOPICS),
                rng.choice([0, 1, 2, 99]),
            )
            offset = rng.choice([0, 65_500, 2**40]) + rng.randrange(90)
            return (
                commit_id,
                *group_partition,
                offset,
                moment(round(rng.seconds(), -2)),
            )

        return [make_commit(commit_id) for commit_id in range(120)]

    def keyed_store(self) -> list[tuple]:
        rng = self.any

        def make_row(key: str) -> tuple:
            valid_numbers = (
                rng.choice(ASKS),
                rng.choice("123"),
                rng.choice(BIDS),
                rng.choice("123"),
            )
            numbers = [
                rng.mostly(text, [text, rng.choice(EDGE_CASE_TEXTS)])
                for text in valid_numbers
            ]
            return (
                key,
                *numbers,
                rng.symbol(),
                rng.mostly("7", EDGE_CASE_TEXTS),
                rng.type(),
            )

        return [
            make_row(key) for key in dict.fromkeys(rng.row_key() for _ in range(1200))
        ]

    def cell_puts(self) -> list[tuple]:
        rng = self.any

        def make_cell() -> tuple | None:
            column = rng.mostly(
                f"cf1:{rng.choice(PAYLOAD_FIELDS)}", [None, "cf2:note", "CF1:type"]
            )
            return rng.mostly(
                (column, rng.choice([None, "", "quote", "1", *BIDS])), [None]
            )

        def make_put(put_id: int) -> tuple:
            cells = rng.mostly([make_cell() for _ in range(rng.randrange(7))], [None])
            return (put_id, rng.common_key(), moment(round(rng.seconds(), -1)), cells)

        return [make_put(put_id) for put_id in range(200)]

    def stored_docs(self) -> list[tuple]:
        rng = self.any
        doc_ids = [
            "",
            "an id that the store made",
            *(f"msg_{i:08x}" for i in range(150)),
        ]
        return [
            (doc_id, rng.mostly(rng.choice(self.messages[:80]), [None]))
            for doc_id in doc_ids
        ]

    def doc_inserts(self) -> list[tuple]:
        rng = self.any
        doc_ids = (
            rng.mostly(f"msg_{rng.randrange(130, 170):08x}", [None, ""])
            for _ in range(120)
        )
        return [
            (i, doc_id, rng.choice(self.messages[:3]))
            for i, doc_id in enumerate(doc_ids)
        ]

    def sink_lines(self) -> list[tuple]:
        buckets = ["2024-03-01--00", "2024-03-01--01", "2024-03-02--00", "ö/%=*"]
        file_names = ["part-1", "part-10", "part-2", "part-3.inprogress"]
        paths = [
            "no folder",
            *(f"sink.log/{bucket}/{name}" for bucket in buckets for name in file_names),
        ]
        lines_by_path = {
            path: "\n".join(self.any.sample(self.messages, 9)).splitlines()
            for path in paths
        }
        lines = [
            (path, 2 * i + 1, line)
            for path in paths
            for i, line in enumerate(lines_by_path[path])
        ]
        return self.any.sample(lines, len(lines))

    def read_requests(self) -> list[tuple]:
        rng = self.any

        def make_request(request_id: int) -> tuple:
            key = rng.mostly(rng.common_key(), [None, "", " "])
            return (request_id, key, rng.symbol(), rng.mostly(rng.moment(), [None]))

        return [make_request(request_id) for request_id in range(200)]


def write_edge_case_data(data_dir: Path, seed: int) -> None:
    """Generate every dataset and write it to ``data_dir``."""
    builder = _DatasetBuilder(seed)
    for name in SCHEMAS:
        write_rows(dataset_path(str(data_dir), name), name, getattr(builder, name)())
