"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.session import materialize

BROADCAST_ROWS = 100_000
BATCH_BYTES = 8 * 1024 * 1024


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Write ``df`` once, count it, and mark it for broadcast up to ``rows`` rows; beyond that it joins by shuffle."""
    written = materialize(df)
    return F.broadcast(written) if written.count() <= rows else written


def bound_batches(spark: SparkSession, most_bytes: int = BATCH_BYTES) -> None:
    """Lower the session's limit on the bytes of a batch sent to Python, if it is higher.

    Text lengths vary a thousandfold, so a limit on rows alone does not bound a worker's memory.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    now = int(str(spark.conf.get(setting)).removesuffix("b"))
    if now <= 0 or now > most_bytes:
        spark.conf.set(setting, f"{most_bytes}b")


def text_key(text: Column) -> Column:
    """A 128-bit name for a text, equal for equal texts only; NULL counts as empty."""
    whole = F.coalesce(text, F.lit(""))
    return F.concat(F.hex(F.xxhash64(whole)), F.hex(F.xxhash64(F.lit("second"), whole)))


def unit_hash(*parts: Column) -> Column:
    """A repeatable number strictly between 0 and 1 from a hash of ``parts``."""
    return (F.shiftrightunsigned(F.xxhash64(*parts), 12) + F.lit(0.5)) / F.lit(float(2**52))


def packed(df: DataFrame, replaced: list[str], **added: Column) -> DataFrame:
    """``df`` as one struct ``row`` beside the ``added`` columns, so that none of its names can clash with theirs.

    ``replaced`` names the columns that the caller's result brings itself.
    """
    kept = [F.col(f"`{c}`") for c in df.columns if c not in replaced]
    return df.select(F.struct(*kept).alias("row"), *[c.alias(name) for name, c in added.items()])
