"""Synthetic test tables. All rows, free-text notes and malformed extract lines are fictitious."""

import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from renewcast.sources.schemas import EXTRACT_LINES, OUTREACH_TABLES, SOURCE_TABLES

SCHEMAS = {**SOURCE_TABLES, **OUTREACH_TABLES, "extract_lines": EXTRACT_LINES}

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    " padded ",
    "a,b",
    'said "no"',
    '"',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "old\rmac",
    "dos\r\nline\r\n",
    "tab\there",
    "nul\x00byte",
    "#comment",
    "null",
    "süß 好吃 لذيذ 🙂",
    "long, " * 3_000,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
}
_TICK = timedelta(microseconds=1)


def write_table(path: Path, name: str, rows: Sequence[tuple]) -> None:
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in SCHEMAS[name].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write every table as Parquet. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


class _RandomGenerator(random.Random):
    def maybe(self, value, probability=0.95):
        return value if self.random() < probability else None

    def near(
        self, time: datetime, days: Sequence[int] = (0,), minutes: Sequence[int] = (0,)
    ):
        """Shift ``time`` by a randomly chosen offset, with up to one microsecond of jitter."""
        offset = timedelta(days=self.choice(days), minutes=self.choice(minutes))
        return time + offset + self.choice([0, 0, 0, -1, 1]) * _TICK

    def skewed(self, values: Sequence):
        """Return the first value with probability 1/3, otherwise a uniformly random one."""
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def with_repeats(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.choices(rows, k=len(rows) // 6)
        self.shuffle(rows)
        return rows


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate small tables with boundary values, nulls, ties, duplicates, orphans and hot keys."""
    rng = _RandomGenerator(seed)
    periods = _generate_periods(rng)
    orders = _generate_orders(rng, periods)

    def generate_child_rows(count: int, make_values) -> list[tuple]:
        parents = [rng.skewed(orders) for _ in range(count)] + [(-7, None)] * 3
        noon = timedelta(hours=12)
        rows = [
            (order[0], *make_values((order[1] or datetime(2024, 6, 1)) + noon))
            for order in parents
        ]
        return rng.with_repeats(rows)

    def random_feedback_time(noon: datetime):
        return rng.maybe(rng.near(noon, [0, 0, 1, 9, 19], [0, 16, 30, 720]))

    savings = [
        None,
        Decimal("0.00"),
        Decimal("-3.10"),
        Decimal("3.10"),
        Decimal("11.25"),
    ]
    ratings = [None, float("nan"), -1.0, 0.0, 1.0, 2.5, 3.0, 4.0, 4.5, 5.0]
    return {
        "subscriptions": [
            (1, Decimal("0.00")),
            (2, Decimal("42.00")),
            (6, Decimal("74.55")),
        ],
        "user_subscriptions": periods,
        "meal_orders": orders,
        "order_details": generate_child_rows(
            4_000,
            lambda _: (
                rng.choice([None, "ASAP", "asap", "asap ", "é"]),
                rng.choice(savings),
            ),
        ),
        "order_issue": generate_child_rows(
            500,
            lambda noon: (
                rng.choice([None, 1, 2, 3]),
                random_feedback_time(noon),
                rng.choice(EDGE_CASE_TEXTS),
            ),
        ),
        "meal_ratings": generate_child_rows(
            2_000,
            lambda noon: (
                rng.choice(ratings),
                random_feedback_time(noon),
                rng.choice(EDGE_CASE_TEXTS[:-1]),
            ),
        ),
        "order_histories": generate_child_rows(
            5_000,
            lambda noon: (
                rng.choice([None, -(2**31), 1, 2, 5, 5, 5, 5, 5, 5, 6, 7, 10]),
                rng.maybe(noon + timedelta(minutes=rng.choice([0, 0, 0, 5]))),
                rng.maybe(
                    rng.near(
                        noon, [0, 0, 0, 0, 1, 9], [-60, -15, 0, 15, 30, 45, 90, 720]
                    )
                ),
            ),
        ),
        "extract_lines": _generate_extract_lines(rng),
        **_generate_outreach_tables(rng, periods),
    }


def _generate_outreach_tables(
    rng: _RandomGenerator, periods: list[tuple]
) -> dict[str, list[tuple]]:
    def generate_rows(count: int, days: Sequence[int], values: Sequence) -> list[tuple]:
        parents = [rng.skewed(periods) for _ in range(count)] + [(-999, 0, None, None)]
        period_ends = [
            (period[0], period[3] or datetime(2024, 6, 20)) for period in parents
        ]
        rows = [
            (id_, rng.maybe(rng.near(end, days)), rng.choice(values))
            for id_, end in period_ends
        ]
        return rng.with_repeats(rows)

    offers = [
        None,
        "",
        " ",
        "none",
        "all",
        "Gift",
        " gift ",
        "gift\t",
        "Été",
        "été",
        'a,"b"',
    ]
    return {
        "outreach_flags": generate_rows(
            700, [-15, -10, -10, -5], [1, 1, 2, 3, None, *range(4, 30)]
        ),
        "outreach_contacts": generate_rows(500, [-26, -16, -15, -10, -5, 0, 1], offers),
    }


def _generate_periods(rng: _RandomGenerator) -> list[tuple]:
    anchor_dates = [
        datetime(2023, 1, 1),
        datetime(2023, 11, 5, 1, 30),
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 4, 20),
        datetime(2024, 5, 15),
        datetime(2024, 5, 20),
        *[datetime(2024, 6, day) for day in (4, 5, 5, 15, 15)],
    ]
    rows = [(2**40, 1, datetime(2024, 5, 14), datetime(2024, 6, 13), None, 0, 2, None)]
    for period_id in rng.sample(range(-50, 5_000), 500):
        start = rng.near(
            rng.choice(anchor_dates), [-92, -91, -41, -31, 0, 0, 0, 0, 1, 16]
        )
        end = rng.near(start, [-1, 0, 30, 30, 30, 30, 30, 31, 32, 200])
        cancelled_at = rng.near(start, [-4, -1, 3, 4, 9, 20, 25, 35, 40])
        rows.append(
            (
                period_id,
                rng.skewed(range(1, 140)),
                rng.maybe(start),
                rng.maybe(end),
                rng.maybe(cancelled_at, 0.25),
                rng.choice([0] * 12 + [1, 1, 2, None]),
                rng.choice([2] * 10 + [6, 6, 1, 99, None]),
                rng.maybe(rng.choice([101, 102]), 0.1),
            )
        )
    return rows


def _generate_orders(rng: _RandomGenerator, periods: list[tuple]) -> list[tuple]:
    rows = [(2**41, datetime(2024, 5, 20), 5, periods[0][0])]
    for order_id in rng.sample(range(100_000), 2_400):
        period = rng.skewed(periods)
        order_date = rng.near(
            period[2] or datetime(2024, 6, 1), [-1, 0, 1, 1, 7, 15, 20, 25, 30, 31, 45]
        )
        status = rng.choice([5] * 7 + [10, 6, 6, 7, 8, 1, None])
        period_id = rng.choice([period[0]] * 20 + [None, -999])
        rows.append((order_id, rng.maybe(order_date, 0.98), status, period_id))
    return rows


def _generate_extract_lines(rng: _RandomGenerator) -> list[tuple]:
    columns = list(SOURCE_TABLES["user_subscriptions"])
    raw_values = {
        "user_id": ["7"] * 12 + ["7.0", '"7"', "-007", "", " 7", "7.00", "9" * 19],
        "start_date": ["2024-01-31"] * 12
        + ["2024-01-31 00:00:00", "2023-02-29", "2024-1-31"],
        "end_date": ["2024-03-10 02:30:00"] * 16
        + ["", "2024-03-10 24:00:00", "0000-01-01"],
        "cancelled_at": [""] * 8 + ['""', "0001-01-01"],
        "is_trial": ["0"] * 16 + ["1", "2147483648"],
        "subscription_id": ["2"] * 4 + ["2.0", "6"],
        "promo_id": [""] * 16 + ["101.0", "٣"],
        "staff_note": ["", "plain", '"a, ""b""\nc"'] * 6
        + ['"open', 'mid"quote', '"x"y', "a\nb"],
    }
    rows = []
    for region in ("coast", "Coast/β"):
        for day in (9, 16, 17, 24):
            header = (
                rng.sample([*columns, "staff_note"], 9) if day != 17 else columns[:-1]
            )
            run_metadata = (
                region,
                f"manual__2024-06-{day:02}T15:00:00+00:00",
                datetime(2024, 6, day, 15),
            )
            for _ in range(60):
                fields = {
                    name: rng.choice(options) for name, options in raw_values.items()
                }
                fields["id"] = str(rng.skewed(range(25)))
                line = ",".join(fields[name] for name in header)
                malformed_lines = [None, "", line[:12], line + ",", ",".join(header)]
                rows.append(
                    (
                        *run_metadata,
                        ",".join(header),
                        rng.choice([line] * 20 + malformed_lines),
                    )
                )
    return [
        (line_id, *row)
        for line_id, row in zip(rng.sample(range(10_000), len(rows)), rows)
    ]
