"""Idempotent table writes: insert-if-absent for dimensions, versioned key merge for facts.

Tables are parquet folders under a path the caller passes in. Rows that depend on what a
table holds go through a reliable `checkpoint()` (in the session's checkpoint folder)
before they are appended to it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators.dedupe import keep_first
from revlens.session import checkpoint_dir


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def insert_if_absent(spark: SparkSession, path: str, rows: DataFrame, keys: list[str],
                     partition_col: str | None = None) -> DataFrame:
    """Append the rows whose key is not yet in the table at `path`; return the table.

    Re-running with the same rows adds nothing."""
    existing = read_if_exists(spark, path)
    if existing is not None:
        rows = rows.join(existing.select(*keys), keys, "left_anti").select(*rows.columns)
        checkpoint_dir(spark)
        rows = rows.checkpoint()
    if partition_col:  # few files per partition; a large partition is still split over tasks
        rows = rows.hint("rebalance", partition_col)
    writer = rows.write.mode("append")
    (writer.partitionBy(partition_col) if partition_col else writer).parquet(path)
    return spark.read.parquet(path)


def latest_versions(table: DataFrame, keys: list[str], version: list[str]) -> DataFrame:
    """One row per key of a table kept by `merge_on_key`: the greatest version."""
    return keep_first(table, keys, [F.col(c).desc() for c in version])


def merge_on_key(spark: SparkSession, path: str, batch: DataFrame, keys: list[str],
                 version: list[str], partition_col: str, versioned: list[str] | None = None) -> DataFrame:
    """Merge `batch` into the table at `path`; return the latest row of every key.

    The table keeps versions: a newer copy is added beside the stored one, also when it belongs
    to another partition, and nothing stored is rewritten. So a stop during a write loses no
    row, and a replayed batch adds only what is missing. Read the table through
    `latest_versions`. A batch adds one version per key, or per value of `versioned`."""
    insert_if_absent(spark, path, latest_versions(batch, versioned or keys, version), [*keys, *version], partition_col)
    return latest_versions(spark.read.parquet(path), keys, version)


def overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_csv_report(df: DataFrame, path: str, single_file: bool = True) -> int:
    """Write a report as CSV with header (arrays as JSON text), replacing earlier output.

    Aggregate reports go to one file (`single_file`, bounded by the report's grain);
    row-level exports keep one file per partition. Returns the written row count."""
    out = df.select([F.to_json(F.col(f.name)).alias(f.name) if f.dataType.typeName() in ("array", "map", "struct")
                     else F.col(f.name) for f in df.schema.fields])
    if single_file:
        out = out.repartition(1)  # only the write runs in one task, not the aggregation before it
    out.write.mode("overwrite").option("header", True).option("escape", '"').csv(path)
    return (out.sparkSession.read.option("header", True).option("multiLine", True)
            .option("escape", '"').csv(path).count())


def write_json_records(df: DataFrame, path: str) -> DataFrame:
    """Write rows as JSON records, one per line, replacing earlier output; return them as read back.

    Nulls are written too, and times keep their microseconds."""
    time = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    df.write.mode("overwrite").option("ignoreNullFields", False).option("timestampFormat", time).json(path)
    return df.sparkSession.read.schema(df.schema).option("mode", "FAILFAST").option("timestampFormat", time).json(path)
