"""Input tables with edge-case rows for the jobs' rules.

All IDs and values, including the malformed ones, are synthetic.
"""

import random
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from meterlake.sources import dataset
from tests.rows import INF, NAN, make_arrow_table, at

IDS = (
    None,
    "",
    "SITE_00900001",
    "SITE_900001",
    "site_00900001",
    "SITE_7 ",
    "SITE_7\n",
    "é/=%",
)
VALUES = (
    None,
    NAN,
    INF,
    -INF,
    -1.0,
    0.0,
    0.0,
    2.5,
    2.5,
    7.0,
    9.0,
    499.999,
    500.0,
    65535.0,
)

# The last two timestamps are nonexistent or ambiguous in time zones with daylight saving time.
TIMES = (
    None,
    at(0),
    at(0, 15),
    at(0, 59, 59.999999),
    at(1),
    at(2, 0, 0.000001),
    at(23, 59, 59),
    at(48),
    datetime(2025, 12, 30, 18),
    datetime(2026, 1, 2, 6),
    datetime(1969, 12, 31, 23, 40),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 11, 2, 1, 30),
)

# The feed spans hours 70 to 73. These timestamps fall on or near its minute boundaries.
# The last two simulate clock resets.
FEED_TIMES = (
    *(
        None,
        at(70),
        at(70, 0, 59.999),
        at(70, 10),
        at(70, 20, 0.001),
        at(71),
        at(72, 49),
    ),
    *(datetime(1969, 12, 31, 23, 40), datetime(1900, 1, 1)),
)

SITES = [
    ("SITE_00900001", "ménage", "", NAN, at(1, 30)),
    ("site_00900001", "ménage", "alv", -1.0, None),
    ("", None, None, None, at(24)),
    ("é/=%", "usine ", "a/b=c%", INF, at(0)),
    ("SITE_00900002", "usine", "007", 0.0, at(0)),
]


def _make_edge_case_rows() -> dict[dataset.InputTable, list[tuple]]:
    choice = random.Random(7).choice

    def make_reading(timestamps: tuple = TIMES) -> tuple:
        return choice(IDS), choice(timestamps), choice(VALUES)

    indexes = (None, -1, 0, 288, 900_001, 1_000_000, 1_000_001, 9_999_999_999)
    arrival_times = (at(70, 1), at(70, 30), at(71, 5), at(72, 55), at(73, 30))
    return {
        dataset.READINGS: [make_reading() for _ in range(400)],
        dataset.SITES: SITES,
        dataset.UPDATES: [
            (*make_reading(), choice((None, -5, 1, 2, 2))) for _ in range(200)
        ],
        dataset.INDEXED_READINGS: [
            (*make_reading(), choice(indexes), choice(VALUES), choice(indexes))
            for _ in range(200)
        ],
        dataset.FEED: [
            (-i, choice(arrival_times), *make_reading(FEED_TIMES))
            for i in range(1, 200)
        ],
    }


def write_with_edge_cases(source_dir: str, target_dir: str) -> None:
    """Copy the input tables, appending edge-case rows to each."""
    for table, rows in _make_edge_case_rows().items():
        edge_cases = make_arrow_table(rows, table.schema)
        original = pq.read_table(table.path(source_dir)).cast(edge_cases.schema)
        pq.write_table(pa.concat_tables([original, edge_cases]), table.path(target_dir))
