"""Working on a few columns of a wide table, and joining long texts to short lists of keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Slots of the key filter. Its bitmaps hold one bit each, 4 MB in all, whatever the number of keys.
SLOTS = 1 << 25


def _column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def narrow(docs: DataFrame, *used: str) -> DataFrame:
    """Those of the columns ``used`` that there are, and all others as fields of ``extra``, where no name can clash."""
    others = [_column(c) for c in docs.columns if c not in used]
    return docs.select(*(c for c in used if c in docs.columns), F.struct(*others, F.lit(True).alias("")).alias("extra"))


def widen(frame: DataFrame, docs: DataFrame, *added: str) -> DataFrame:
    """Undo ``narrow``: the columns of ``docs`` in their order, then those ``added`` to the frame,
    which replace columns of the same name."""
    others = frame.schema["extra"].dataType.names
    own = lambda c: F.col("extra").getField(c).alias(c) if c in others else _column(c)
    return frame.select(*(own(c) for c in docs.columns if c not in added), *added)


def split_by_keys(rows: DataFrame, key: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``key`` may be one of ``keys``, and rows whose key is certainly none of them.

    A join with the first part alone spares shuffling all other rows. The keys are reduced to
    bitmaps of a fixed size, which are broadcast. With very many keys the first part grows towards all rows;
    what a join with it yields stays the same.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(SLOTS))
    bitmaps = (keys.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("slots_of"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("slot_bits")))
    placed = rows.join(F.broadcast(bitmaps), F.bitmap_bucket_number(slot) == F.col("slots_of"), "left")
    at = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("slot_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    possible = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    return placed.filter(possible).select(rows.columns), placed.filter(~possible).select(rows.columns)
