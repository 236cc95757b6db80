"""Generate a small edge-case dataset with many ties, boundary values, hot keys, nulls and conflicting duplicates.

All events and malformed lines are synthetic.
"""

import random
from datetime import timedelta
from pathlib import Path

from tests.support import EPOCH, START_MS, line, write_dataset
from vitrine.functions.clock import DAY, HOUR, MINUTE, SECOND
from vitrine.schema import DELIVERY_STAGES

EVENT_TYPES = (
    ["view"] * 8
    + ["add_to_cart"] * 6
    + ["purchase"] * 2
    + ["delivery_update"] * 4
    + ["remove_from_cart"] * 2
)
USERS = ["U1"] * 5 + ["U10", "U1#", "u1", "U2", "U3", "U4", "U5", "U6", "U7", "", None]
PRODUCTS = ["P0"] * 4 + [f"P{number}" for number in range(1, 9)] + ["", "É1", None]
CITIES = [
    " são PAULO ",
    "São Paulo",
    "d'oeste-mirim",
    "Recife\t",
    "águas  claras",
    "a b",
    "",
    None,
]
CATEGORIES = ["moda", " MODA ", "Áudio", "áudio", "casa\t", "", None]
STATUSES = [*DELIVERY_STAGES, "atrasado", "atrasado", "ATRASADO", "entregue ", "", None]
PRICES = [
    0.0,
    -5.0,
    0.1,
    33.335,
    66.67,
    66.66,
    100.0,
    100.01,
    199.99,
    200.0,
    12345678.9,
    None,
]

# Each event time sums one offset from each list, so events land on or near window and timer boundaries.
TIME_STEPS = [
    [day * DAY for day in (0, 1, 2, 3, 4, 6, 9)],
    [0, 0, HOUR, 14 * HOUR - 3 * MINUTE],
    [0, 0, 0, 20 * SECOND, 30 * SECOND, 2 * MINUTE, 3 * MINUTE, 5 * MINUTE, 6 * MINUTE],
    [0, 0, 0, 0, -1, 1, 10 * SECOND],
]


def _to_iso_date(millis: int) -> str:
    return (EPOCH + timedelta(milliseconds=millis)).date().isoformat()


def _random_event(rng: random.Random, index: int) -> dict:
    choice = rng.choice
    event_time = START_MS + sum(map(choice, TIME_STEPS))
    return {
        "event_id": choice([f"{rng.getrandbits(24):06x}-{index}"] * 40 + [None]),
        "event_type": choice(EVENT_TYPES * 2 + ["VIEW", "", None]),
        "user_id": choice(USERS),
        "session_id": choice(
            ["S0", f"S{rng.randrange(150)}", f"S{rng.randrange(150)}"] * 5 + [None]
        ),
        "city": choice(CITIES),
        "product_id": choice(PRODUCTS),
        "category": choice(CATEGORIES),
        "price": choice(PRICES),
        "quantity": choice([1, 1, 1, 2, 3, 0, -1, 40, None]),
        "order_id": choice(
            ["O0", f"O{rng.randrange(40)}", f"O{rng.randrange(40)}"] * 5 + [None]
        ),
        "order_total": choice([100.0, 100.0, 100.005, 200.0, None]),
        "delivery_status": choice(STATUSES),
        "event_time": choice([event_time] * 40 + [None]),
        "event_time_iso": None,
        "arrived": event_time
        + choice([0] * 6 + [10 * SECOND, 40 * SECOND, 3 * MINUTE, DAY]),
    }


def _maybe_corrupt(rng: random.Random, text: str) -> str:
    corruptions = [
        text[: rng.randrange(len(text))],
        "",
        "  ",
        "not json",
        f"[{text}]",
        f"  {text} ",
        "{}",
    ]
    return rng.choice([text] * 90 + corruptions)


def write_edge_case_dataset(output_dir: Path, seed: int, size: int = 1500) -> str:
    """Write all dataset tables to ``output_dir``, generating ``size`` historical and ``size`` recent events."""
    rng = random.Random(seed)
    history = [
        {**row, "dt": _to_iso_date(row["arrived"])}
        for row in (_random_event(rng, index) for index in range(size))
    ]
    duplicates = rng.sample(history, size // 10) + history[:1] * 50
    cross_partition_duplicates = [
        {
            **_random_event(rng, 0),
            "event_id": row["event_id"],
            "dt": _to_iso_date(row["arrived"] + rng.choice([-DAY, DAY])),
        }
        for row in rng.sample(history, size // 10)
    ]
    recent = [_random_event(rng, size + index) for index in range(size)] + rng.sample(
        history, size // 20
    )
    for row in rng.sample(recent[:size], size // 30):
        row[rng.choice(["price", "quantity", "event_time"])] = rng.choice(
            ["12", True, [1]]
        )
    # The latest event has only timestamps, but it still advances the watermark that closes windows.
    max_event_time = START_MS + sum(map(max, TIME_STEPS)) + 2 * MINUTE
    recent += [{"event_time": max_event_time, "arrived": max_event_time}] * 3

    def generate_messages() -> list[tuple[int, int, str]]:
        delivered = [
            row for row in recent for _ in range(rng.choice([1] * 18 + [0, 2]))
        ]
        return [
            (index, row["arrived"], _maybe_corrupt(rng, line(row)))
            for index, row in enumerate(delivered, 1)
        ]

    def to_timestamp(millis: int):
        return EPOCH + timedelta(milliseconds=millis)

    file_names = ["a.json"] * 6 + ["B.json"] * 6 + ["_open.json.tmp", ".hidden"]
    return write_dataset(
        output_dir,
        shop_events=[
            *history,
            *duplicates,
            *cross_partition_duplicates,
            {"dt": "2025-05-20"},
        ],
        raw_lines=[
            *(
                {
                    "file_name": rng.choice(file_names),
                    "line_no": index,
                    "dt": _to_iso_date(arrival_ms),
                    "line": text,
                }
                for index, arrival_ms, text in generate_messages()
            ),
            {
                "file_name": "_only.json.tmp",
                "line_no": 1,
                "dt": "2025-06-01",
                "line": line(history[0]),
            },
            {"file_name": "blank.json", "line_no": 1, "dt": "2025-06-02", "line": " "},
            {"file_name": "broken.json", "line_no": 1, "dt": "2025-06-03", "line": "{"},
        ],
        topic_messages=[
            {
                "partition_no": index % 3,
                "offset_no": 5_000_000_000 + index,
                "appended_at": to_timestamp(arrival_ms),
                "payload": text if index % 97 else None,
            }
            for index, arrival_ms, text in generate_messages()
        ],
        log_lines=[
            {
                "log_file": f"front{index % 2}/shop.log",
                "byte_offset": index,
                "received_at": to_timestamp(arrival_ms),
                "line": text,
            }
            for index, arrival_ms, text in generate_messages()
        ],
        products=[
            {
                "product_id": f"P{index}",
                "category": ["moda", "Áudio ", "unsold"][index // 5],
                "price": 100.0,
            }
            for index in (0, 1, 2, 3, 4, 5, 6, 9, 10, 11)
        ],
        shoppers=[
            {"user_id": f"U{index}", "city": CITIES[index]} for index in (1, 2, 3, 6, 7)
        ],
    )
