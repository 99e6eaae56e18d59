"""Headed CSV exports with line breaks inside quoted cells, read by many tasks.

Spark reads such a file in one task, because a line break may or may not end a
record. Whether it does follows from the number of quotes before it: an even
number means that no cell is open. So one pass counts the quotes of each block
of the file, which tells for every block whether it starts inside a cell, and
the next pass joins lines to records block by block. Only a record that spans
two blocks is put together across tasks.

Quotes within a cell must be doubled and such cells quoted, as CSV writers do.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARSING = {"mode": "PERMISSIVE", "escape": '"', "nanValue": "NaN", "timestampNTZFormat": "yyyy-MM-dd[ ]['T']HH:mm:ss[.SSSSSS]", "multiLine": "true"}


def _lines(spark: SparkSession, path: str) -> DataFrame:
    place = F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block")
    return spark.read.option("lineSep", "\n").text(path).select("value", *place)


def _open_blocks(lines: DataFrame) -> set[tuple[str, int]]:
    """The blocks that start inside a quoted cell; at most one entry for each block of the export."""
    quotes = F.sum(F.char_length("value") - F.char_length(F.replace("value", F.lit('"'), F.lit(""))))
    counted = lines.groupBy("file", "block").agg(quotes.alias("quotes"))
    before = F.sum("quotes").over(Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    return {(r["file"], r["block"]) for r in counted.withColumn("before", before).where("before % 2 = 1").collect()}


def records(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record of the export, header lines left out: ``record``, the text as written."""
    lines = _lines(spark, path)
    opened = _open_blocks(lines)

    def join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Whole records (``part`` 0), and what a block holds of a record begun before it (1) or unfinished at its end (2)."""
        place, held, inside, part, header = None, [], False, 0, False
        found: list[tuple[str, str, int, int]] = []
        for batch in batches:
            for value, *here in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if here != place:
                    if held:
                        found.append(("\n".join(held), *place, part or 2))
                    place, held, inside = here, [], tuple(here) in opened
                    part, header = int(inside), here[1] == 0
                held.append(value)
                inside ^= value.count('"') % 2 == 1
                if not inside:
                    if not header:
                        found.append(("\n".join(held), *place, part))
                    held, part, header = [], 0, False
            yield _batch(found)
            found = []
        if held:
            yield _batch([("\n".join(held), *place, part or 2)])

    pieces = lines.mapInArrow(join_lines, "record string, file string, block long, part int")
    whole = pieces.where("part = 0").select("record")
    if opened:
        # A record's pieces follow one another: its unfinished beginning, then the starts of later blocks.
        in_order = Window.partitionBy("file").orderBy("block", "part")
        numbered = pieces.where("part > 0").withColumn("number", F.sum((F.col("part") == 2).cast("int")).over(in_order))
        joined = numbered.groupBy("file", "number").agg(F.array_sort(F.collect_list(F.struct("block", "part", "record"))).alias("pieces"))
        whole = whole.unionByName(joined.select(F.array_join("pieces.record", "\n").alias("record")))
    return whole.select(F.regexp_replace("record", "\r$", "").alias("record")).where("record <> ''")


def _batch(found: list[tuple[str, str, int, int]]) -> pa.RecordBatch:
    columns = list(zip(*found, strict=True)) or [[], [], [], []]
    types = (pa.string(), pa.string(), pa.int64(), pa.int32())
    return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(columns, types, strict=True)], names=["record", "file", "block", "part"])


def read_quoted_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The columns of ``schema`` from a headed CSV file or folder, whatever order the header names them in.

    A cell that doesn't fit its type, a column that the header lacks and an
    empty text become null; the row stays. Everything else in a text survives,
    line breaks and outer white space included.
    """
    first = spark.read.option("lineSep", "\n").text(path).head()
    if first is None:
        return spark.createDataFrame([], schema)
    names = [name.strip().strip('"') for name in first[0].lstrip("\ufeff").split(",")]
    declared = {field.name: field.dataType for field in schema}
    row = ", ".join(f"`{name}` {declared.get(name, T.StringType()).simpleString()}" for name in names)
    cells = records(spark, path).select(F.from_csv("record", row, PARSING).alias("row"))

    def cell(field: T.StructField):
        if field.name not in names:
            return F.lit(None).cast(field.dataType).alias(field.name)
        value = F.col("row")[field.name]
        return (F.nullif(value, F.lit("")) if isinstance(field.dataType, T.StringType) else value).alias(field.name)

    return cells.select(*[cell(field) for field in schema])
