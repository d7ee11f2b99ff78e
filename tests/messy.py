"""Generate small random source tables with frequent edge-case values. All data is synthetic.

Keys and dates are drawn from small pools to force collisions, and one hot key covers a third of each table.
"""

from datetime import UTC, date, datetime, timedelta
from random import Random

from tests.tables import TAB_UNITS

_DAYS = [
    None,
    *map(
        date.fromisoformat,
        [
            "2024-02-29",
            "2024-03-31",
            "2024-04-01",
            "2025-03-31",
            "2025-04-01",
            "2025-12-31",
        ],
    ),
    *map(
        date.fromisoformat,
        [
            "2026-04-30",
            "2026-05-01",
            "2026-05-30",
            "2026-05-31",
            "2026-06-01",
            "2026-06-05",
        ],
    ),
    *map(date.fromisoformat, ["2026-06-07", "2026-06-08", "2026-06-09", "2026-06-10"]),
]
_PARENTS = ["Restorative", "Removable", "Other"]
_UNITS = ["Implant", "Crown & Bridge", "Samples", "Nightguard", "Prothèse"]
_FAULTS = [
    None,
    "",
    " ",
    "Lab Fault",
    "Lab Fault ",
    "LAB FAULT",
    "Mislabeled",
    "Doctor Fault",
    "x" * 3000 + "Lab",
]
_SEGMENTS = [
    None,
    "",
    "University",
    " UNIVERSITY ",
    "University\t",
    "University\xa0",
    "Clinic",
    "clinic ",
    "Group",
]
_MONEY = [None, "0", "0.01", "-35.50", "119.99", "1204500.50"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  padded  ",
    "\ttabbed\t",
    "a,b",
    '"',
    '""',
    'say "ah", then "',
    "back\\slash\\",
    '\\"',
    "\\N",
    "NULL",
    "two\nlines",
    "\n",
    "return\r",
    "windows\r\nline",
    "\n\n# no comment\n",
    "#1",
    "﻿mark",
    "nul\x00byte",
    "50 µm \N{TOOTH}",
    'long, "quoted"\n' * 2000,
]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every source table, deterministically for a given seed."""
    rng = Random(seed)
    choice = rng.choice

    def random_dirty_value(clean_values: list[str]) -> str | None:
        value = clean_values[0] if rng.random() < 0.45 else choice(clean_values)
        dirty_variants = [None, "", "  ", f" {value} ", value.lower(), f"{value}\t"]
        return choice(dirty_variants) if rng.random() < 0.25 else value

    def random_key(prefix: str, cardinality: int) -> str | None:
        return random_dirty_value([f"{prefix}{i}" for i in range(cardinality)])

    def random_nullable_bool() -> bool | None:
        return choice([True, True, False, None])

    def random_load_time() -> datetime:
        start = choice(
            [datetime(2025, 4, 1), datetime(2026, 6, 1), datetime(2026, 6, 9, 12)]
        ).replace(tzinfo=UTC)
        return start + timedelta(
            microseconds=choice([-1, 0]), minutes=choice([0, 0, 59, 60, 1500])
        )

    def random_business_unit() -> dict:
        return {"l1": random_dirty_value(_PARENTS), "l2": random_dirty_value(_UNITS)}

    def generate_feed(**measures: list) -> list[dict]:
        def make_row() -> dict:
            measure_values = {
                name: choice(choices) for name, choices in measures.items()
            }
            return dict(
                day=choice(_DAYS),
                **random_business_unit(),
                **measure_values,
                location_id=choice([None, 1, 2]),
            )

        return generate_rows(60, make_row)

    def generate_rows(count: int, row_factory) -> list[dict]:
        rows = [row_factory() for _ in range(count)]
        return rows + rng.choices(rows, k=count // 5)

    counts = [None, 0, 1, 23, 25]
    return {
        "shipments": generate_rows(
            900,
            lambda: dict(
                case=random_key("C", 40),
                day=choice(_DAYS),
                account_id=random_key("A", 20),
                **random_business_unit(),
                is_shipped_case=random_nullable_bool(),
                on_time=random_nullable_bool(),
                is_remake=random_nullable_bool(),
                fault=choice(_FAULTS),
                tat=choice([None, -3, 0, 1, 5, 5, 12, 2**31 - 1]),
                loaded_at=random_load_time(),
            ),
        ),
        "invoices": generate_rows(
            400,
            lambda: dict(
                invoice_line_id=rng.randrange(100),
                day=choice(_DAYS),
                received=choice(_DAYS),
                case=random_key("C", 45),
                **random_business_unit(),
                line_revenue=choice(_MONEY),
                loaded_at=random_load_time(),
            ),
        ),
        "bookings": generate_rows(
            400,
            lambda: dict(
                line_id=rng.randrange(100),
                case=random_key("C", 50),
                received=choice(_DAYS),
                product_number=random_key("P", 25),
                price_net=choice(_MONEY),
                loaded_at=random_load_time(),
            ),
        ),
        "cases": generate_rows(
            100,
            lambda: dict(
                case=random_key("C", 35),
                flag=random_dirty_value(["Digital", "Analog"]),
                received=choice(_DAYS),
                remake_of=choice(
                    [None, " ", f"C{rng.randrange(40)}", f" C{rng.randrange(40)}"]
                ),
                instructions=choice(EDGE_CASE_TEXTS),
            ),
        ),
        "accounts": generate_rows(
            30,
            lambda: dict(
                account_number=random_dirty_value([f"A{i}" for i in range(1, 15)]),
                market_segment=choice(_SEGMENTS),
                loaded_at=random_load_time(),
            ),
        ),
        "products": generate_rows(
            60, lambda: dict(product_id=random_key("P", 22), **random_business_unit())
        ),
        "targets": [
            dict(
                tab_key=tab,
                metric=metric,
                range_name=range_name,
                target_value=choice([None, "0", "0.5", "1", "15"]),
            )
            for tab in [*TAB_UNITS, "retired"]
            for metric in ("revenue", "otd", "quality", "tat", "remake")
            for range_name in ("day", "week", "month", "quarter", "year")
            if rng.random() < 0.4
        ],
        "revenue_feed": generate_feed(
            revenue=_MONEY,
            invoice_count=counts,
            line_count=[1],
            qualifying_units=counts,
        ),
        "snapshot_revenue_feed": generate_feed(revenue=_MONEY),
        "otd_feed": generate_feed(
            shipped_case_count=[*counts, -1], on_time_case_count=counts
        ),
        "tat_feed": generate_feed(case_count=counts, tat_sum=[*counts, -7]),
        "holidays": generate_rows(
            8,
            lambda: dict(
                holiday_date=choice(_DAYS), holiday_name=choice([None, "Founders' Day"])
            ),
        ),
        "flag_changes": generate_rows(
            25,
            lambda: dict(
                change_id=rng.getrandbits(40),
                case=random_key("C", 45),
                flag=random_dirty_value(["Digital", "Analog"]),
                loaded_at=random_load_time(),
            ),
        ),
    }
