"""Lossless reading and writing of UTF-8 CSV files.

Null is an empty field and an empty string is ``""``. Whitespace is preserved, quotes are escaped by
doubling, backslashes are literal, and quoted values may span lines. Multiline files are not splittable,
so large exports should be spread across many files.
"""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.sources.schema import Table

RAW_TEXT = "raw_text"

_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write one CSV file per partition of ``df``, each with a header."""
    df.write.options(**_CSV_OPTIONS, header=True, lineSep="\n").csv(path)


@dataclass(frozen=True)
class CsvFiles:
    """Reader for CSV files with a declared header and types. A header mismatch fails the read.

    By default, Spark would parse "1,50" as 150, round "1.005", treat empty strings as null and
    normalize line breaks in values. To avoid this, fields are cast explicitly, the null marker is a
    unique sentinel, and the caller must specify the line ending through ``crlf``.
    """

    spark: SparkSession
    path: str
    header_types: Mapping[str, str]
    crlf: bool = False

    def fields(self, *extra_columns: str) -> DataFrame:
        """Read all fields as strings. Rows with the wrong field count keep their raw text in :data:`RAW_TEXT`."""
        string_table = Table(
            self.path,
            dict.fromkeys([*self.header_types, *extra_columns, RAW_TEXT], "string"),
        )
        reader = self.spark.read.schema(string_table.ddl).options(
            **_CSV_OPTIONS,
            header=True,
            enforceSchema=bool(extra_columns),
            multiLine=True,
            lineSep="\r\n" if self.crlf else "\n",
            nullValue=uuid.uuid4().hex,
            mode="PERMISSIVE",
            columnNameOfCorruptRecord=RAW_TEXT,
        )
        return reader.csv(self.path)

    def parsed(self, raw_df: DataFrame) -> DataFrame:
        """Return the valid rows from :meth:`fields`, cast to their declared types."""
        valid_df = raw_df.filter(F.isnull(RAW_TEXT) & ~self._has_unfit_value())
        return valid_df.select(
            *(
                F.col(name).try_cast(dtype).alias(name)
                for name, dtype in self.header_types.items()
            )
        )

    def rejected(self, raw_df: DataFrame) -> DataFrame:
        """Return the exact source text of the invalid rows. ``raw_df`` must be materialized.

        Spark populates the corrupt record column only when the field count is wrong. If any value can't
        be cast losslessly, the files are therefore re-read with an extra column to capture that row's text.
        """
        malformed_df = raw_df.select(RAW_TEXT).dropna()
        if raw_df.filter(self._has_unfit_value()).isEmpty():
            return malformed_df
        invalid_values_df = (
            self.fields("surplus")
            .filter(self._has_unfit_value())
            .select(RAW_TEXT)
            .dropna()
        )
        return malformed_df.union(
            invalid_values_df.join(malformed_df, RAW_TEXT, "left_anti")
        )

    def _has_unfit_value(self) -> Column:
        return F.greatest(
            F.lit(False),
            *(
                _is_lossy_cast(F.col(name), dtype)
                for name, dtype in self.header_types.items()
            ),
        )


def _is_lossy_cast(raw_value: Column, dtype: str) -> Column:
    """Return whether a non-empty string fails to cast losslessly to ``dtype``."""
    cast_value = raw_value.try_cast(dtype)
    if dtype.startswith("decimal"):
        is_lossless = cast_value == raw_value.try_cast("decimal(38,20)")
    else:
        is_lossless = cast_value.cast("string") == raw_value
    return (raw_value != "") & ~F.equal_null(is_lossless, F.lit(True))
