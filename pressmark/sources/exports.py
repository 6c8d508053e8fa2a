"""CSV and JSON exports that round-trip losslessly."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pressmark.errors import IntegrityError
from pressmark.sources.files import Folder, TemporaryFolder

MARKER = "_EXPORT"
COMMON_OPTIONS = {
    "encoding": "UTF-8",
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# RFC 4180 quoting. Null is written as an empty field, and an empty string as a pair of quotes.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
FORMAT_OPTIONS = {
    "csv": COMMON_OPTIONS | CSV_OPTIONS,
    "json": COMMON_OPTIONS | {"ignoreNullFields": "false"},
}


def _options(file_format: str) -> dict[str, str]:
    if file_format not in FORMAT_OPTIONS:
        raise ValueError(
            f"the format must be one of {', '.join(FORMAT_OPTIONS)}, not {file_format!r}"
        )
    return FORMAT_OPTIONS[file_format]


def write_export(df: DataFrame, file_format: str, root: str) -> str:
    """Export a DataFrame to the folder ``root``, replacing any previous export, and return the folder's URI.

    Files are staged in a sibling folder, so an interrupted write leaves the previous export intact. The previous export
    is then archived under the sibling folder ``_replaced``. A non-empty folder without an export marker is rejected.
    """
    if (
        file_format == "csv"
        and len(df.columns) == 1
        and not df.where(df[0].isNull()).isEmpty()
    ):
        raise ValueError(
            "a null in the only column would be a blank line of CSV, which readers skip; add the key"
        )
    spark = df.sparkSession
    target = Folder(spark, root)
    if target.names() and not target.exists(MARKER):
        raise IntegrityError(f"{target.uri} holds files that are no export")
    parent, _, name = target.uri.rpartition("/")
    staging = TemporaryFolder(spark, f"{parent}/_unfinished")
    try:
        staged_export = Folder(spark, f"{staging.uri}/{name}")
        df.write.format(file_format).options(**_options(file_format)).save(
            staged_export.uri
        )
        staged_export.create(MARKER)
        if target.exists(""):
            target.move_to(Folder(spark, f"{parent}/_replaced/{name}-{time.time_ns()}"))
        staged_export.move_to(target)
    finally:
        staging.remove()
    return target.uri


def read_export(
    spark: SparkSession, file_format: str, root: str, schema: StructType | str
) -> DataFrame:
    """Read the current export under ``root``. Malformed records fail the read instead of being parsed as nulls."""
    reader = (
        spark.read.format(file_format)
        .schema(schema)
        .options(mode="FAILFAST", **_options(file_format))
    )
    if file_format == "csv":
        # Empty fields are always read as null; the default nullValue would also turn quoted empty strings into null.
        reader = reader.options(multiLine=True, nullValue=uuid.uuid4().hex)
    return reader.load(root)
