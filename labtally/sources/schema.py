"""Table definitions and schema validation."""

from collections.abc import Mapping
from dataclasses import KW_ONLY, dataclass

from pyspark.sql import DataFrame, SparkSession

from labtally.columns import PARTITION


class SchemaMismatch(ValueError):
    """A declared column is missing or has the wrong data type."""


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition whose ``columns`` map names to Spark SQL types, in order.

    A stored table may have a ``partition`` column. ``rules`` names the ``Rules`` settings that its rows
    depend on, and ``sources`` lists the tables whose files are tracked for incremental updates.
    """

    name: str
    columns: Mapping[str, str]
    _: KW_ONLY
    partition: str | None = None
    rules: tuple[str, ...] = ()
    sources: tuple["Table", ...] = ()

    @classmethod
    def like(cls, name: str, df: DataFrame) -> "Table":
        """Create a table definition from the schema of ``df``."""
        return cls(name, dict(df.dtypes))

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark's readers."""
        return ", ".join(
            f"`{column}` {dtype}" for column, dtype in self.columns.items()
        )

    def shape(self, df: DataFrame) -> DataFrame:
        """Select the declared columns from ``df`` in order, cast to their declared types."""
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.columns.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return self.shape(
            spark.range(0).selectExpr(*(f"NULL AS `{name}`" for name in self.columns))
        )

    def check(self, df: DataFrame) -> None:
        """Raise :class:`SchemaMismatch` unless ``df`` has every declared column with the expected type."""
        actual_types = dict(df.dtypes)
        mismatches = [
            f"{column} should be {dtype} but is {actual_types.get(column, 'missing')}"
            for column, dtype in self.columns.items()
            if actual_types.get(column) != dtype
        ]
        if mismatches:
            raise SchemaMismatch(f"{self.name}: {'; '.join(mismatches)}")


@dataclass(frozen=True, eq=False, kw_only=True)
class Mart(Table):
    """A daily aggregate, partitioned by month. Its size scales with the date range, not the case volume."""

    partition: str = PARTITION


@dataclass(frozen=True, eq=False, kw_only=True)
class Fact(Table):
    """A fact table of dated detail rows, partitioned by month. A partition can be arbitrarily large."""

    partition: str = PARTITION
