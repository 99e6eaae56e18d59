"""Readers for study sources.

Every reader returns a lazy DataFrame; nothing is counted or collected here, so
Catalyst can prune columns and push filters into the scan of the jobs that use
them.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark.sources.quoted_csv import read_quoted_csv
from panelspark.sources.schemas import STUDY_SCHEMAS
from panelspark.sources.writers import source_tag
from panelspark.study import TEXT_MARKERS


def nan_to_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace floating-point NaN by SQL NULL.

    Spark treats NaN as a value: ``count`` counts it and ``avg`` returns NaN.
    Exports write a missing reading as NaN, so it is turned into NULL at the
    scan. With ``columns`` unset, every float and double column is converted.
    """
    floating = (T.DoubleType, T.FloatType)
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, floating)]
    columns = list(columns)
    if not columns:
        return df
    null = F.lit(None).cast("double")
    return df.withColumns({c: F.nanvl(F.col(c), null) for c in columns})


def _is_missing_path(exc: AnalysisException) -> bool:
    cond = getattr(exc, "getCondition", None) or getattr(exc, "getErrorClass", None)
    name = cond() if cond else None
    return name == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    lenient: bool = True,
    multi_line: bool | None = None,
) -> DataFrame:
    """Read a headed CSV file.

    With ``lenient`` a cell that does not parse as its declared type becomes
    null and the row is kept (PERMISSIVE mode); otherwise the read fails on the
    first malformed row. Without a schema the types are inferred, which costs an
    extra pass over the file.

    ``multi_line`` reads quoted line breaks, at the price of one task per file.
    By default it is on where cells may be texts. A lenient read with a schema
    then goes through ``read_quoted_csv``, which splits such files among tasks
    too.
    """
    if multi_line is None:
        multi_line = schema is None or any(isinstance(field.dataType, T.StringType) for field in schema)
        if multi_line and schema is not None and lenient:
            return read_quoted_csv(spark, path, schema)
    reader = spark.read.option("header", True).option("mode", "PERMISSIVE" if lenient else "FAILFAST")
    reader = reader.option("nanValue", "NaN").option("timestampNTZFormat", "yyyy-MM-dd[ ]['T']HH:mm:ss[.SSSSSS]")
    reader = reader.option("multiLine", multi_line).option("escape", '"')
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_source(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    fmt: str = "auto",
    nan_as_null: bool = True,
) -> DataFrame:
    """Read one source, Parquet first.

    ``fmt='auto'`` reads ``path`` as Parquet and falls back to the CSV copy
    (``path`` with a ``.csv`` suffix in place of ``.parquet``) when the Parquet
    copy does not exist. A declared schema avoids inference. Raises
    ``FileNotFoundError`` when no copy exists.
    """
    if fmt in ("parquet", "csv"):
        candidates = [(fmt, path)]
    elif path.endswith(".csv"):
        candidates = [("csv", path)]
    else:
        stem = path[: -len(".parquet")] if path.endswith(".parquet") else path
        candidates = [("parquet", path), ("csv", stem + ".csv")]
    last_error: Exception | None = None
    for kind, candidate in candidates:
        try:
            if kind == "parquet":
                reader = spark.read.schema(schema) if schema is not None else spark.read
                df = reader.parquet(candidate)
            else:
                df = read_csv(spark, candidate, schema)
            return nan_to_null(df) if nan_as_null else df
        except AnalysisException as exc:
            if not _is_missing_path(exc):
                raise
            last_error = exc
    raise FileNotFoundError(f"no readable copy of source at {path}") from last_error


def text_columns(columns: Iterable[str], markers: Iterable[str] = TEXT_MARKERS) -> list[str]:
    """Names whose lower-cased form contains one of the free-text markers."""
    markers = tuple(markers)
    return [c for c in columns if any(m in c.lower() for m in markers)]


def prune_text_columns(df: DataFrame, markers: Iterable[str] = TEXT_MARKERS) -> DataFrame:
    """Drop free-text columns (comments, notes, descriptions, sources).

    The projection reaches the Parquet scan, so the long text is never read.
    """
    drop = text_columns(df.columns, markers)
    return df.drop(*drop) if drop else df


def files_tag(spark: SparkSession, *paths: str) -> str:
    """Short tag of the files at ``paths``: it changes when a file is added, removed, resized or written anew.

    Only names, sizes and times are read. A path without files counts as absent.
    """
    seen = []
    for path in paths:
        try:
            files = spark.read.format("binaryFile").load(path).select("path", "length", "modificationTime")
            seen += [f"{r['path']} {r['length']} {r['modificationTime']}" for r in files.collect()]
        except AnalysisException as exc:
            if not _is_missing_path(exc):
                raise
    return source_tag(*sorted(seen))


@dataclass
class StudyTables:
    """Lazy access to the study tables in one folder.

    ``tables["glucose_readings"]`` reads ``<folder>/glucose_readings.parquet``
    (or its CSV copy) with the declared schema and NaN read as null.
    """

    spark: SparkSession
    folder: str
    nan_as_null: bool = True

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return read_source(
            self.spark,
            self.path(name),
            schema=STUDY_SCHEMAS.get(name),
            nan_as_null=self.nan_as_null,
        )

    def exists(self, name: str) -> bool:
        try:
            self[name]
            return True
        except FileNotFoundError:
            return False

