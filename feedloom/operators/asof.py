"""As-of join: for each question, the latest event of the same key before a moment.

Time is cut into blocks.  Within a block, questions and events are read in time
order; what came before the block is one row for each key and block.  So a key
that holds a third of all rows spreads over as many tasks as there are blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_SECONDS = 3600


def latest_before(questions: DataFrame, events: DataFrame, keys: Sequence[str], time: str, event_id: str, block: int = BLOCK_SECONDS) -> DataFrame:
    """``questions`` with ``latest``: struct(time, event_id) of the last event of equal ``keys`` strictly before ``time``.

    ``time`` is a number of seconds and a column of both tables, like the
    ``keys``.  Of several events at one time the largest id counts.  ``latest``
    is null where no event came before.  Rows with a null key or time find nothing.
    """
    asked = F.struct(*[F.col(c) for c in questions.columns])
    blocks = F.floor(F.col(time) / block).alias("_block")
    happened = events.select(*keys, time, blocks, F.struct(F.col(time), F.col(event_id)).alias("_event")).dropna()
    both = happened.unionByName(questions.select(*keys, time, blocks, asked.alias("_asked")), allowMissingColumns=True)

    earlier_blocks = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy(*keys, "_block").agg(F.max("_event").alias("_last")).select(*keys, "_block", F.max("_last").over(earlier_blocks).alias("_carried"))

    earlier = Window.partitionBy(*keys, "_block").orderBy(time).rangeBetween(Window.unboundedPreceding, -1)
    within = both.withColumn("_within", F.max("_event").over(earlier)).where("_asked is not null")
    return within.join(carried, [*keys, "_block"], "left").select("_asked.*", F.coalesce("_within", "_carried").alias("latest"))
