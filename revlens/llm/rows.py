"""Small DataFrame helpers the corpus operators share."""

from __future__ import annotations

import os
import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import revlens
from revlens.session import checkpoint_dir

# ASCII white space, as a character set for trim and as the inside of a regex class.
WHITE = " \t\n\x0b\f\r"
WHITE_CLASS = r"\x20\x09-\x0D"
BROADCAST_ROWS = 300_000


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A table of the folder. From here on, Python workers also find this package where the driver did."""
    root, env = os.path.dirname(os.path.dirname(revlens.__file__)), spark.sparkContext.environment
    if root not in env.get("PYTHONPATH", "").split(os.pathsep):
        env["PYTHONPATH"] = os.pathsep.join(filter(None, [root, env.get("PYTHONPATH")]))
    return spark.read.parquet(f"{folder}/{table}.parquet")


def ascii_lower(c: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.translate(c, string.ascii_uppercase, string.ascii_lowercase)


def row_key(doc_id: Column, text: Column) -> Column:
    """Key of one row for joining results back to it.

    Rows with the same id and text share a key, and also share their results. A null id
    is a value like any other, so such rows join too.
    """
    return F.struct(doc_id.alias("id"), F.xxhash64(text).alias("fingerprint"))


def saved(df: DataFrame) -> DataFrame:
    """The same rows, kept in the shared checkpoint folder, with the lineage cut there."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """The same rows, written as a table to the shared checkpoint folder and read from there.

    Like saved(), but computed once, and with sizes that Spark can plan joins by.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sized(df: DataFrame, weight: Column | None = None, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Like saved(), and marked for broadcast if it turned out to be small enough.

    Small means at most `limit` rows, or `limit` in all of `weight`, for rows that hold
    arrays. A larger table joins by shuffle.
    """
    df = saved(df)
    total = df.agg(F.count("*") if weight is None else F.sum(weight)).first()[0] or 0
    return F.broadcast(df) if total <= limit else df
