"""Validate every Parquet file of a source against the table's declared schema.

If a file is missing a column, Spark reads it as null and the marts would silently drop that file's rows.
Spark's schema inference either samples one file or merges all schemas, so it doesn't detect this.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from labtally.session import parallel_map
from labtally.sources.files import literal
from labtally.sources.schema import Table

# Up to this many files, reading footers on the driver is faster than launching a Spark job.
FILES_WITHOUT_A_JOB = 32


def validate_file_schemas(
    spark: SparkSession, table: Table, uris: Sequence[str]
) -> None:
    """Raise :class:`SchemaMismatch`, naming the file and column, if a declared column is missing or has the wrong type.

    Only footers are read, so empty files are validated too. Footers are read with Arrow, on the executors if
    there are many. Files that Arrow can't read or finds mismatched are rechecked with Spark, which is authoritative.
    """
    matches_schema = _footer_test(table)

    def filter_suspect_files(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                [not matches_schema(uri) for uri in batch["uri"].to_pylist()]
            )

    def validate_with_spark(uri: str) -> None:
        data_columns = {
            column: dtype
            for column, dtype in table.columns.items()
            if f"/{column}=" not in uri
        }
        Table(f"{table.name} in {unquote(uri)}", data_columns).check(
            spark.read.parquet(literal(unquote(uri)))
        )

    if len(uris) <= FILES_WITHOUT_A_JOB:
        suspect_uris = [uri for uri in uris if not matches_schema(uri)]
    else:
        uris_df = spark.createDataFrame(pa.table({"uri": uris})).repartition(
            spark.sparkContext.defaultParallelism
        )
        suspect_uris = [
            uri
            for (uri,) in uris_df.mapInArrow(
                filter_suspect_files, uris_df.schema
            ).collect()
        ]
    # Validate the first suspect file on its own to fail fast on a table-wide schema change.
    for uri_batch in (suspect_uris[:1], suspect_uris[1:]):
        parallel_map(spark, validate_with_spark, uri_batch)


def _footer_test(table: Table) -> Callable[[str], bool]:
    """Build a footer schema check that doesn't depend on this package. Partition columns in the path are skipped."""
    expected_types = dict(table.columns)

    def matches_schema(uri: str) -> bool:
        try:
            fs, path = pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
            file_schema = from_arrow_schema(pq.read_schema(path, filesystem=fs))
        except (OSError, pa.ArrowException, PySparkException):
            return False
        actual_types = {
            field.name: field.dataType.simpleString() for field in file_schema
        }
        return all(
            actual_types.get(column) == dtype or f"/{column}=" in uri
            for column, dtype in expected_types.items()
        )

    return matches_schema
