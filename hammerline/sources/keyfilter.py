"""Keeping only the rows of a large table that may have one of many keys, before a shuffle."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys of a few dozen bytes each that are sent whole to every executor.
BROADCAST_KEYS = 200_000
# Bits of the filter beyond that: 16 MB at most, whatever the number of keys. With ten
# million keys one row in fourteen passes by chance.
FILTER_BITS = 1 << 27
_BUCKET_BITS = 1 << 15


def likely_rows(rows: DataFrame, keys: DataFrame, on: Sequence[str], most_broadcast: int = BROADCAST_KEYS) -> DataFrame:
    """Rows whose columns ``on`` are those of a row in ``keys``, and few others.

    A short list of keys is sent to the rows as it is. A longer one is turned into bits, so
    that no row has to be moved to find out. No row with a key is ever lost; a join must
    follow where others matter.
    """
    keys = keys.select(*on).distinct()
    if keys.limit(most_broadcast + 1).count() <= most_broadcast:
        return rows.join(F.broadcast(keys), list(on), "left_semi")
    place = F.pmod(F.xxhash64(*on), F.lit(FILTER_BITS))
    bits = keys.select(place.alias("_place")).groupBy(F.floor(F.col("_place") / _BUCKET_BITS).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.col("_place") % _BUCKET_BITS).alias("_bits")
    )
    placed = rows.withColumn("_place", place).withColumn("_bucket", F.floor(F.col("_place") / _BUCKET_BITS))
    byte = F.conv(F.hex(F.expr("substring(_bits, cast(_place % 32768 div 8 AS int) + 1, 1)")), 16, 10).cast("int")
    bit = F.pow(F.lit(2), F.col("_place") % 8).cast("int")
    return placed.join(F.broadcast(bits), "_bucket").where(byte.bitwiseAND(bit) > 0).select(*rows.columns)
