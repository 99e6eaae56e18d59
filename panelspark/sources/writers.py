"""Sinks and the shared work folder.

Jobs that hand tables to later stages (the scored panel, the split manifest,
audit tables, quarantined rows, streaming state) write them below one shared
folder. On a cluster that folder is the one named by ``spark.checkpoint.dir``,
which every executor can reach; it is read from the session and never replaced
when set. Only a local-mode session without the setting gets a fresh temporary
folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession

_WORK_ROOT_KEY = "panelspark.work.dir"


def shared_root(spark: SparkSession) -> str:
    """Root of the shared work folder for this session.

    Order: ``panelspark.work.dir``, then ``spark.checkpoint.dir``, then the
    SparkContext's checkpoint folder. A local-mode session with none of them
    gets a new temporary folder, which also becomes its checkpoint folder; a
    cluster session with none of them is an error, because a machine-local
    folder is not visible to the executors.
    """
    for key in (_WORK_ROOT_KEY, "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            _ensure_checkpoint_dir(spark, value)
            return value.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="panelspark-")
        spark.sparkContext.setCheckpointDir(folder)
        spark.conf.set(_WORK_ROOT_KEY, folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def _ensure_checkpoint_dir(spark: SparkSession, folder: str) -> None:
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)


def source_tag(*parts: str) -> str:
    """Short stable tag for a set of input paths, used to key saved state."""
    return hashlib.sha1("\x00".join(parts).encode()).hexdigest()[:12]


def work_path(spark: SparkSession, job: str, *parts: str) -> str:
    """A folder below the shared root for one job's outputs."""
    return "/".join([shared_root(spark), "panelspark", job, *parts])


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite", partition_by=None) -> str:
    """Write ``df`` as a table (Parquet by default, or headed CSV)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        (
            writer.option("header", True)
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("escape", '"')
            .csv(path)
        )
    else:
        writer.format(fmt).save(path)
    return path


def write_and_reload(spark: SparkSession, df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` and return a DataFrame read back from the written files.

    Reading back cuts the lineage: later stages start from the stored table
    and a lost executor does not recompute the upstream plan.
    """
    write_table(df, path, fmt=fmt)
    if fmt == "csv":
        return spark.read.option("header", True).schema(df.schema).csv(path)
    return spark.read.format(fmt).load(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a completely written table (its ``_SUCCESS`` marker)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    marker = jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/_SUCCESS")
    return bool(marker.getFileSystem(conf).exists(marker))


def csv_to_parquet(spark: SparkSession, csv_dir: str, parquet_dir: str, names, schemas=None) -> list[str]:
    """Convert each ``<name>.csv`` of ``csv_dir`` that exists to Parquet.

    CSVs are read leniently with their declared schema when one is given (a
    malformed cell becomes null, the row is kept). Returns the converted names.
    """
    from panelspark.sources.readers import read_source

    done = []
    for name in names:
        schema = (schemas or {}).get(name)
        try:
            df = read_source(spark, f"{csv_dir.rstrip('/')}/{name}.csv", schema=schema, fmt="csv")
            df.schema  # resolves the file now, so a missing one is skipped
        except FileNotFoundError:
            continue
        write_table(df, f"{parquet_dir.rstrip('/')}/{name}.parquet")
        done.append(name)
    return done
