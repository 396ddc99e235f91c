"""Rows that arrive behind the watermark.

For each row in arrival order the watermark is the greatest event time among rows that
arrived strictly earlier, minus the delay. That is a running maximum over one global
order, computed here as a distributed prefix scan:

1. range-partition the rows by arrival order (balanced ranges even when arrivals
   bunch up in a burst) and sort each range;
2. within each range, an Arrow-batched running maximum of the earlier rows;
3. per range, the maximum of all earlier ranges, from a table of one row per range,
   which is therefore small by construction and broadcast to step 2's output.

Step 2's output is checkpointed, so steps 2 and 3 read the same ranges. No task ever
holds more than one range, and nothing passes through the driver. Building the result
runs the scan (an eager checkpoint); the rest stays lazy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from postwave.config import WATERMARK_DELAY_SECONDS
from postwave.session import checkpoint_root


def _running_max_function():
    """The per-range scan, built as a closure so it ships to workers by value."""

    def exclusive_running_max(batches):
        """Within one sorted range: max of ``_sec`` over the rows before each row."""
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        floor = np.iinfo(np.int64).min
        carry = floor
        for batch in batches:
            sec = batch.column(batch.schema.get_field_index("_sec"))
            values = pc.fill_null(sec, floor).to_numpy(zero_copy_only=False).astype(np.int64)
            previous = np.full(len(values), floor, dtype=np.int64)
            if len(values):
                running = np.maximum.accumulate(values)
                previous[1:] = running[:-1]
                previous = np.maximum(previous, carry)
                carry = max(carry, int(running[-1]))
            column = pa.array(previous, type=pa.int64(), mask=previous == floor)
            yield pa.RecordBatch.from_arrays(batch.columns + [column],
                                             names=batch.schema.names + ["_prev"])

    return exclusive_running_max


def behind_watermark(rows: DataFrame, order: list[str], time_column: str = "event_time",
                     delay_seconds: int = WATERMARK_DELAY_SECONDS,
                     partitions: int | None = None) -> DataFrame:
    """Rows whose event time is before their watermark, with ``watermark`` and
    ``lateness_seconds`` (watermark minus event time, whole seconds).

    ``rows`` must hold one row per arrival; ``order`` gives the arrival order and must
    be unique. Event times are taken at whole-second precision.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    carry_cols = [c for c in rows.columns if c != time_column]
    # Without an explicit width, adaptive execution sizes the ranges from the data
    # (merging neighbouring ranges keeps the order intact).
    ranged = (rows.repartitionByRange(partitions, *order) if partitions
              else rows.repartitionByRange(*order))
    ordered = (ranged.sortWithinPartitions(*order)
               .select(*carry_cols, F.unix_seconds(F.col(time_column)).alias("_sec"),
                       F.spark_partition_id().alias("_part")))
    out_schema = StructType(ordered.schema.fields + [StructField("_prev", LongType(), True)])
    # The scan is materialised once in the shared checkpoint folder, so the per-range
    # maxima and the rows they are joined back to come from the same ranges, and a lost
    # executor cannot make a recomputed range disagree with its maximum.
    within = ordered.mapInArrow(_running_max_function(), out_schema).checkpoint()

    per_range = within.groupBy("_part").agg(F.max("_sec").alias("_range_max"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_range.select("_part", F.max("_range_max").over(before).alias("_carry"))
    # One row per range partition, so its size is bounded by the shuffle width.
    joined = within.join(F.broadcast(carry), "_part", "left")

    mark = F.greatest(F.col("_prev"), F.col("_carry")) - F.lit(delay_seconds)
    late = joined.select(*carry_cols, "_sec", mark.alias("_mark")).where(
        F.col("_sec").isNotNull() & F.col("_mark").isNotNull() & (F.col("_sec") < F.col("_mark")))
    return late.select(*carry_cols,
                       F.timestamp_seconds("_sec").alias(time_column),
                       F.timestamp_seconds("_mark").alias("watermark"),
                       (F.col("_mark") - F.col("_sec")).alias("lateness_seconds"))
