"""Rolling aggregates on streams: a result for every row that arrives.

Each micro-batch is a small table, over which the running values are computed by
the same windows as on tables (see :mod:`rollframe.operators.rolling`).  They
continue from the totals of all earlier micro-batches, which are kept in a keyed
table: a micro-batch looks its keys up and appends what its own rows add.  A key
with many rows in a micro-batch is cut into arrival-order buckets, so no task
has to hold it.

The rows of a micro-batch are written once, below the checkpoint, and read from
there as often as the windows need them.  So the streaming part runs once per
micro-batch, and the rest is planned like any job over a table.

Between micro-batches their order rules, within one the order columns.  A stream
fed in order therefore gives the same rows as the table form.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollframe.operators.rolling import (
    Running,
    distinct_keys,
    merged_totals,
    order_buckets,
    rolling,
    rolling_totals,
)
from rollframe.streaming.keyed_tables import KeyedTable
from rollframe.streaming.sinks import newest_epoch, remove_written, run_batches

# Rows of a micro-batch that one task takes of a key.
ROWS_PER_BUCKET = 1_000_000

_BATCH = "_rf_batch"


def stream_rolling(
    stream: DataFrame,
    steps: dict[str, dict[str, Running]],
    order_by: Sequence[str],
    keep: Sequence[str],
    sink: str,
    checkpoint: str,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    derive: Callable[[DataFrame], DataFrame] | None = None,
    weight: Column | None = None,
) -> DataFrame:
    """Run a stream to the end of its input and return one row per input row.

    With ``derive`` the input rows are what it makes of the stream's rows, all
    of whose other columns it keeps; ``weight`` estimates how many it makes of each.

    ``steps`` names, per key column, the aggregates that run by it.  Each
    micro-batch writes the columns ``keep`` and the running values to
    ``<sink>/epoch=<n>``.  ``checkpoint`` keeps the stream's progress and, below
    ``totals``, what earlier rows add up to.  A micro-batch that runs again after
    a failure replaces what it wrote, so no row is lost or repeated.  Rows whose
    first order column is null come first in their micro-batch.
    """
    spark = stream.sparkSession
    order = [_BATCH, *order_by]
    derive = derive or (lambda rows: rows)
    arrived = spark.createDataFrame([], stream.schema).withColumn(_BATCH, F.lit(0).cast("long"))
    none = derive(arrived)
    names = [name for aggs in steps.values() for name in aggs]

    def merge_of(aggs: dict[str, Running]):
        return lambda rows: merged_totals(rows, none, order, aggs)

    totals = {key: KeyedTable(spark, f"{checkpoint}/totals/{key}", merge_of(aggs)) for key, aggs in steps.items()}

    def handle(batch: DataFrame, epoch: int) -> None:
        written = f"{checkpoint}/arrived/epoch={epoch}"
        batch.withColumn(_BATCH, F.lit(epoch).cast("long")).write.mode("overwrite").parquet(written)
        try:
            lines = spark.read.schema(arrived.schema).parquet(written)
            if lines.isEmpty():
                return
            bucket = order_buckets(lines, order_by[0], rows_per_bucket, weight)
            rows = batch = derive(lines)
            for key, aggs in steps.items():
                carried = totals[key].read(before=epoch, keys=distinct_keys(batch, [key]))
                rows = rolling(rows, [key], order, aggs, bucket=bucket, carried=carried, totals_from=batch)
            rows.select(*keep, *names).write.mode("overwrite").parquet(f"{sink}/epoch={epoch}")
            for key, aggs in steps.items():
                totals[key].append(rolling_totals(batch, [key], order, aggs), epoch)
        finally:
            remove_written(spark, written)

    run_batches(stream, handle, f"{checkpoint}/stream")
    if newest_epoch(spark, sink) is None:
        for key, aggs in steps.items():
            none = rolling(none, [key], order, aggs)
        return none.select(*keep, *names)
    return spark.read.parquet(sink).select(*keep, *names)
