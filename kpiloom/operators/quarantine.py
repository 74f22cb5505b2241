"""Splitting staged tables into rows to trust and rows to set aside, by the staging checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiloom.operators.quality import ACCEPTED_VALUES, CUSTOM_CHECKS, NOT_NULL_COLUMNS, RELATIONSHIPS

TRUSTED = "trusted"
# Models whose repeated keys are set aside, all but one row each.
ONE_ROW_PER_KEY = {"stg_events": "event_id"}


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions, F.lit(False))


def with_reason(model: str, staged: DataFrame, stg_assets: DataFrame) -> DataFrame:
    """Add ``reason`` to the rows of a staged model: the first that applies, or ``trusted``.

    ``missing``: a required column is NULL. ``unexpected``: a value outside its list. ``orphan``: no
    such asset. ``interval``: an end at or before its start. ``repeated``: another row with the
    same key that has no earlier reason is kept instead; of equal rows any one is kept.
    """
    missing = _any([F.col(c).isNull() for c in NOT_NULL_COLUMNS[model]])
    unexpected = _any([~F.col(c).isin(*values) for of, c, values in ACCEPTED_VALUES if of == model])
    reversed_ = _any([F.col(c.columns[1]) <= F.col(c.columns[0]) for c in CUSTOM_CHECKS if (c.model, c.kind) == (model, "interval_order")])
    links = [column for of, column, parent, _ in RELATIONSHIPS if (of, parent) == (model, "stg_assets")]
    rows, orphan = staged, F.lit(False)
    for column in links:
        known = stg_assets.select(F.col("asset_id").alias(column)).distinct().withColumn("is_known", F.lit(True))
        rows, orphan = rows.join(known, column, "left"), F.col("is_known").isNull()
    rows = rows.select(*staged.columns, F.when(missing, "missing").when(unexpected, "unexpected").when(orphan, "orphan")
                       .when(reversed_, "interval").alias("reason"))
    if key := ONE_ROW_PER_KEY.get(model):
        others = [c for c in staged.columns if c != key]
        nth = F.row_number().over(Window.partitionBy(key, F.col("reason").isNull()).orderBy(*others))
        rows = (rows.withColumn("nth", nth).withColumn("reason", F.coalesce("reason", F.when(F.col("nth") > 1, "repeated"))).drop("nth"))
    return rows.withColumn("reason", F.coalesce("reason", F.lit(TRUSTED)))
