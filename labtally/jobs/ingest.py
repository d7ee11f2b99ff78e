"""Ingest the lab system's CSV exports into typed tables with snake-case column names."""

from collections import ChainMap
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.operators.totals import union_by_name
from labtally.session import parallel_map
from labtally.sources.csv_files import RAW_TEXT, CsvFiles, write_csv
from labtally.sources.schema import Table
from labtally.sources.scratch import ScratchDir
from labtally.sources.store import Store
from labtally.sources.warehouse import ACCOUNTS, BOOKING_LINES, CASES


@dataclass(frozen=True)
class CsvExport:
    """CSV export of a ``source`` table with the expected ``header``, stored in a folder named after the table."""

    source: Table
    header: tuple[str, ...]

    @property
    def table(self) -> Table:
        """The typed table that the export is loaded into."""
        column_names = [title.lower().replace(" ", "_") for title in self.header]
        return Table(
            self.source.name, {name: self.source.columns[name] for name in column_names}
        )

    @property
    def quarantine(self) -> Table:
        """The quarantine table that stores the raw text of malformed rows."""
        return Table(f"{self.source.name}_quarantine", {RAW_TEXT: "string"})

    def write(self, df: DataFrame, exports: str) -> None:
        """Export rows of the source table in the format that :meth:`read` expects."""
        write_csv(
            df.select(*self.table.columns).toDF(*self.header),
            f"{exports}/{self.source.name}",
        )

    def read(
        self, spark: SparkSession, exports: str, crlf: bool, scratch: ScratchDir
    ) -> dict[Table, DataFrame]:
        """Parse the export and return its valid and malformed rows, keyed by target table."""
        header_types = dict(zip(self.header, self.table.columns.values(), strict=True))
        csv_files = CsvFiles(spark, f"{exports}/{self.source.name}", header_types, crlf)
        fields_df = scratch.hold(csv_files.fields())
        return {
            self.table: csv_files.parsed(fields_df).toDF(*self.table.columns),
            self.quarantine: csv_files.rejected(fields_df),
        }


# The lab system's three exports, with the headers it writes.
CSV_EXPORTS = (
    CsvExport(CASES, ("Case Number", "Analog Digital", "Instructions")),
    CsvExport(ACCOUNTS, ("Account Number", "Market Segment")),
    CsvExport(BOOKING_LINES, ("Received Date", "Product Number", "Price Net")),
)


def ingest(store: Store, *, exports: str, crlf: bool = False) -> DataFrame:
    """Load the CSV exports of cases, accounts and booking lines, and return a profile of the loaded columns.

    Values are loaded unchanged, and malformed rows are quarantined as raw text. All files are parsed before
    anything is published, so a header mismatch fails the run and leaves the existing tables intact.
    """
    spark = store.spark
    with ScratchDir(spark, "ingest") as scratch:
        parsed_exports = parallel_map(
            spark,
            lambda export: export.read(spark, exports, crlf, scratch),
            CSV_EXPORTS,
        )
        store.write_all(ChainMap(*parsed_exports))
    return union_by_name(*(_profile_columns(store, export) for export in CSV_EXPORTS))


def _profile_columns(store: Store, export: CsvExport) -> DataFrame:
    """Return one row of statistics per column. Each is a global aggregate, so empty tables are profiled too."""
    table = export.table
    combined_df = union_by_name(store.read(table), store.read(export.quarantine))
    is_loaded = F.isnull(RAW_TEXT)

    def profile_column(column: str, is_string: bool) -> DataFrame:
        return combined_df.agg(
            F.lit(table.name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.count_if(is_loaded).alias("loaded_rows"),
            F.count(RAW_TEXT).alias("quarantined_rows"),
            F.count_if(is_loaded & F.isnull(column)).alias("null_values"),
            F.count_distinct(column).alias("distinct_values"),
            F.zeroifnull(F.sum(F.length(column) if is_string else F.lit(0))).alias(
                "total_chars"
            ),
        )

    return union_by_name(
        *(
            profile_column(column, dtype == "string")
            for column, dtype in table.columns.items()
        )
    )
