"""Prepare sources for the marts: a date-partitioned fact table and a deduplicated case master."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.columns import CASE, DAY, FLAG, L1, L2
from labtally.functions.calendar import month_start
from labtally.functions.text import is_blank
from labtally.operators.case_master import deduplicate_flags
from labtally.operators.totals import union_by_name
from labtally.rules import STANDARD_RULES, Rules
from labtally.session import parallel_map
from labtally.sources.files import qualify_path
from labtally.sources.provenance import (
    diff_source_files,
    publish,
    record_provenance,
    require_matching_rules,
)
from labtally.sources.schema import Table
from labtally.sources.store import Store
from labtally.sources.warehouse import (
    LOADED_SHIPMENTS,
    QUARANTINED_SHIPMENTS,
    SHIPMENTS,
    Warehouse,
)

TableTransforms = Mapping[Table, Callable[[DataFrame], DataFrame]]

CASE_DIMENSION = Table(
    "dim_case",
    {
        CASE: "string",
        FLAG: "string",
        "has_conflict": "boolean",
        "source_rows": "bigint",
    },
)


def ingest_source(
    store: Store,
    warehouse: Warehouse,
    source: Table,
    transforms: TableTransforms,
    rules: Rules,
) -> None:
    """Apply each target table's row-level transform to a source's new files and append the results.

    Falls back to a full load if the tables are missing or a previously ingested file has changed.
    """
    with store.change() as txn:
        require_matching_rules(txn, transforms, rules)
        file_diff = diff_source_files(txn, transforms, warehouse, source)
        if not file_diff:
            txn.write_all(
                {
                    table: transform(warehouse.read(source))
                    for table, transform in transforms.items()
                }
            )
        elif file_diff.new_files:
            parallel_map(
                store.spark,
                lambda table: txn.append(table, transforms[table](file_diff.new)),
                transforms,
            )
        record_provenance(txn, transforms, warehouse, rules)


def ingest_shipments(
    store: Store, warehouse: Warehouse, *, rules: Rules = STANDARD_RULES
) -> None:
    """Append shipments from new files to the fact table and its quarantine table."""
    with store.change() as txn:
        ingest_source(
            txn,
            warehouse.as_delivered(),
            SHIPMENTS,
            _build_shipment_transforms(rules),
            rules,
        )
        txn.note(LOADED_SHIPMENTS, origin=qualify_path(store.spark, warehouse.data_dir))


def load_shipped_fact(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Load shipments partitioned by month, quarantine rows that no mart can use, and return counts of both.

    Rows are never modified. Any report or job can then use ``output`` as its data folder to get the same
    results with partition pruning by month.
    """
    store = Store(spark, output)
    warehouse = Warehouse(spark, data_dir).as_delivered()
    table_dfs = {
        table: transform(warehouse.shipments)
        for table, transform in _build_shipment_transforms(rules).items()
    }
    with store.change() as txn:
        publish(txn, table_dfs, warehouse, rules)
        txn.note(LOADED_SHIPMENTS, origin=qualify_path(spark, warehouse.data_dir))
    loaded_df = store.read(LOADED_SHIPMENTS).withColumn("outcome", F.lit("loaded"))
    return (
        union_by_name(loaded_df, store.read(QUARANTINED_SHIPMENTS))
        .groupBy(month_start(), "outcome")
        .agg(
            F.count("*").alias("row_count"), F.count_distinct(CASE).alias("case_count")
        )
    )


def case_flag_repair(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish a case dimension with exactly one row per case, and return it.

    A populated flag takes precedence over a missing one, and conflicting flags resolve to null. Joining a
    fact table to this dimension causes no fan-out, so row counts and sums are preserved.
    """
    store = Store(spark, output)
    store.write(CASE_DIMENSION, deduplicate_flags(Warehouse(spark, data_dir).cases))
    return store.read(CASE_DIMENSION)


def _build_shipment_transforms(rules: Rules) -> TableTransforms:
    quarantine_reason = (
        F.when(F.isnull(DAY), "no_date")
        .when(~rules.reported(), "before_floor")
        .when(is_blank(L1) & is_blank(L2), "no_unit")
    )
    return {
        LOADED_SHIPMENTS: lambda df: df.filter(
            rules.reported() & quarantine_reason.isNull()
        ),
        QUARANTINED_SHIPMENTS: lambda df: df.withColumn(
            "outcome", quarantine_reason
        ).filter(F.isnotnull("outcome")),
    }
