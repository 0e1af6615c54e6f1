"""File sources and sinks: typed JSON-lines scans and report export.

Scans always use a declared schema (never inference). CSV export keeps empty strings
distinct from nulls and keeps spaces, commas, quotes and line breaks, by quoting with
'"', escaping quotes by doubling, writing nulls as ``\\N`` and trimming nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "emptyValue": "", "multiLine": "true"}
FORMATS = ("csv", "json", "parquet", "orc")


def read_typed_json(
    spark: SparkSession, path: str, schema: T.StructType, mode: str = "PERMISSIVE", keep_corrupt: bool = True
) -> DataFrame:
    """JSON-lines files under ``path`` read with ``schema``. In the default permissive mode
    a malformed line becomes a row of nulls with its raw text in ``_corrupt_record``."""
    full = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())]) if keep_corrupt else schema
    reader = spark.read.schema(full).option("mode", mode)
    if keep_corrupt:
        reader = reader.option("columnNameOfCorruptRecord", CORRUPT)
    return reader.json(path)


def write_table(df: DataFrame, path: str, fmt: str = "csv", mode: str = "errorifexists", files: int | None = 12,
                cluster_by: list[str] | None = None) -> None:
    """Write ``df`` to the folder ``path`` in ``fmt`` (CSV with header by default) as at
    most ``files`` data files, clustered by ``cluster_by`` so each group lands in one file.
    Writing to an existing folder fails unless ``mode='overwrite'``."""
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; use one of {FORMATS}")
    out = df
    if files:
        out = out.repartition(files, *cluster_by) if cluster_by else out.coalesce(files)
    writer = out.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS)
    writer.save(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "csv") -> DataFrame:
    """Read back a folder written by :func:`write_table` with its declared schema."""
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_READ_OPTIONS)
    return reader.load(path)
