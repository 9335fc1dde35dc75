"""Helpers shared by the operators of this subpackage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lifespark.session import work_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the session's shared folder and read back.

    The written table cuts the lineage: a lost executor costs only its own
    tasks, and nothing before the write runs again.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_groups(rows: DataFrame, keys: Sequence[str], values: Sequence[str], limit: int) -> DataFrame:
    """Rows of equal ``keys`` gathered into lists of at most about ``2 * limit``.

    A key with more than ``limit`` rows is dealt by hash into chunks of about
    ``limit`` rows, and every pair of chunks forms a list of its own, so any
    two rows of one key still meet in some list and no list grows with the
    data. Keys with a single row have no pair and give no list.

    Returns ``first`` and ``second`` (the chunk pair; equal for a chunk by
    itself) and ``members``, an array of structs of ``chunk`` and ``values``.
    """
    keys = list(keys)
    sizes = rows.groupBy(*keys).count().where("count > 1").withColumnRenamed("count", "_rows")
    chunks = F.ceil(F.col("_rows") / limit).cast("int")
    dealt = (
        rows.join(sizes, keys)
        .withColumn("_chunks", chunks)
        .withColumn("_own", F.pmod(F.xxhash64(*values), F.col("_chunks")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1)))
    )
    members = F.struct(F.col("_own").alias("chunk"), *values)
    return (
        dealt.groupBy(*keys, F.least("_own", "_other").alias("first"), F.greatest("_own", "_other").alias("second"))
        .agg(F.collect_list(members).alias("members"))
        .where(F.size("members") > 1)
    )


def drawn_rows(rows: DataFrame, key: str, text: str, most_rows: int, most_bytes: int, size: str | None = None) -> DataFrame:
    """About ``most_rows`` of ``rows`` at most, with about ``most_bytes`` of ``text`` at most.

    Rows are drawn by a hash of key and text, so copies under different keys are
    drawn one by one, and the choice doesn't depend on how the table is stored.
    Rows repeated as a whole count once. Smaller tables are returned whole.
    ``size`` names a column with the bytes of each text, which is left out of the
    result. If ``rows`` come from a join and it was made before (see
    :func:`with_size`), counting them doesn't shuffle their texts.
    """
    number, total = rows.agg(F.count("*"), F.coalesce(F.sum(size or F.octet_length(text)), F.lit(0))).first()
    step = max(1.0, number / most_rows, total / most_bytes)
    return rows.drop(*[size] if size else []).where(F.pmod(F.xxhash64(key, text), F.lit(1_000_000)) * step < 1_000_000).distinct()


def with_size(docs: DataFrame, name: str, text: str = "text") -> DataFrame:
    """``docs`` with the number of UTF-8 bytes of each text as column ``name``."""
    return docs.withColumn(name, F.octet_length(text_bytes(text)))


def text_bytes(text: str | Column) -> Column:
    """UTF-8 bytes of a text column; null counts as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("binary")


def fold(key: str, folds: int) -> Column:
    """CRC-32 of the key written as text, modulo ``folds``: a split into
    learning and held-out rows that never changes as the table grows."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds
