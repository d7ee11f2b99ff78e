"""Run the nightly pipeline as a single job and publish its results atomically."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.jobs.board import BOARD_TABLE
from labtally.jobs.load import ingest_source, ingest_shipments
from labtally.jobs.merge import refresh_bookings
from labtally.jobs.refresh import refresh
from labtally.jobs.serve import board_from_marts
from labtally.plans.marts.feeds import REVENUE_MART
from labtally.rules import DEFAULT_AS_OF, STANDARD_RULES, Rules
from labtally.session import run_in_parallel
from labtally.sources.deliveries import StagedDeliveries, loaded_by
from labtally.sources.schema import Table
from labtally.sources.scratch import ScratchDir
from labtally.sources.store import Store
from labtally.sources.warehouse import (
    ACCOUNTS,
    BOOKING_LINES,
    REVENUE_FEED,
    SHIPMENTS,
    Warehouse,
)

NIGHTLY_BOARDS = Table(
    "nightly_boards", {"as_of": "date", **BOARD_TABLE.columns}, partition="as_of"
)

_DRILL_NIGHTS = (date(2026, 6, 5), date(2026, 6, 8), DEFAULT_AS_OF)
_DRILL_LATE_ARRIVAL_DATE = date(2026, 6, 4)


def run_night(
    store: Store, warehouse: Warehouse, *, as_of: date, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Ingest new source files, update the fact table and the five board marts, and write the ``as_of`` board.

    The first run is a full build. A failed run publishes nothing, and reruns are idempotent. An existing
    board is never overwritten once a board for a later date has been written.
    """
    with store.change() as draft:

        def update_case_marts() -> None:
            ingest_shipments(draft, warehouse, rules=rules)
            refresh(draft, warehouse.reading({SHIPMENTS: draft}), rules=rules)

        run_in_parallel(
            store.spark,
            update_case_marts,
            lambda: refresh_bookings(draft, warehouse, rules=rules),
            lambda: ingest_source(
                draft,
                warehouse,
                REVENUE_FEED,
                {REVENUE_MART: REVENUE_MART.shape},
                rules,
            ),
        )

        board_dates = draft.partitions(NIGHTLY_BOARDS)
        if str(as_of) not in board_dates or str(as_of) == max(board_dates):
            board = board_from_marts(
                draft, warehouse, as_of=as_of, rules=rules, strict=True
            )
            draft.write_partitions(
                NIGHTLY_BOARDS, board.withColumn("as_of", F.lit(as_of))
            )
    return store.read(NIGHTLY_BOARDS).filter(F.col("as_of") == as_of)


def nightly_run(
    spark: SparkSession,
    data_dir: str,
    *,
    nights: Sequence[date] = _DRILL_NIGHTS,
    late_arrival_date: date = _DRILL_LATE_ARRIVAL_DATE,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Simulate a run for each of ``nights`` in a scratch store and return the resulting boards.

    Each run receives the shipments, booking lines and accounts loaded up to its date. Shipments loaded on
    ``late_arrival_date`` are delayed until the last run to simulate a slow writer.
    """
    store, is_delivered = Store(spark), F.lit(False)
    is_late = loaded_by(late_arrival_date) & ~loaded_by(
        late_arrival_date - timedelta(days=1)
    )
    with ScratchDir(spark, "deliveries") as scratch:
        deliveries = StagedDeliveries(
            Warehouse(spark, data_dir), scratch, SHIPMENTS, BOOKING_LINES, ACCOUNTS
        )
        for run_date in sorted(nights):
            is_due, is_delivered = loaded_by(run_date) & ~is_delivered, loaded_by(
                run_date
            )
            deliveries.deliver(
                is_due | is_late if run_date == max(nights) else is_due & ~is_late,
                SHIPMENTS,
            )
            run_night(
                store,
                deliveries.deliver(is_due, BOOKING_LINES, ACCOUNTS),
                as_of=run_date,
                rules=rules,
            )
    return store.read(NIGHTLY_BOARDS)
