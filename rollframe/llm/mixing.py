"""Interleaving sources so that every stretch of the corpus has target weights.

Each source has a share of a cycle of slots, which is so long that shares are
as exact as the weights.  Its k-th block of documents may
start at slot ``(k - 1) / weight`` and must be placed before ``k / weight``;
in every slot the waiting block with the earliest deadline goes first.  With
one block per slot and weights that add up to one, no deadline is missed, so
at any point a source is less than one block away from its weight.  The
driver works out one slot per block, which takes it 8 bytes and a few
microseconds each, and sends them out as a table.
"""

from __future__ import annotations

import heapq
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollframe.llm.corpus import read_corpus_table

CYCLE = 1 << 40
BLOCK_ROWS = 16
ROWS_PER_RUN = 10_000


def slot_shares(weights: dict[str, float], cycle: int = CYCLE) -> dict[str, int]:
    """Round weights to whole slots of a cycle, at least one slot each."""
    if any(not weight > 0 for weight in weights.values()):
        raise ValueError("every weight must be above zero")
    if len(weights) > cycle:
        raise ValueError(f"{len(weights)} sources do not fit into a cycle of {cycle} slots")
    free, total = cycle - len(weights), sum(weights.values())
    exact = {source: free * weight / total for source, weight in weights.items()}
    shares = {source: 1 + int(share) for source, share in exact.items()}
    by_rest = sorted(exact, key=lambda source: (int(exact[source]) - exact[source], source))
    for source in by_rest[: cycle - sum(shares.values())]:
        shares[source] += 1
    return shares


def cycle_slots(shares: dict[str, int], blocks: dict[str, int] | None = None) -> dict[str, array]:
    """Slots of each source, by earliest deadline first.

    The schedule ends when every source has its number of ``blocks``, by
    default those of one whole cycle.
    """
    cycle, blocks = sum(shares.values()), blocks or shares
    slots = {source: array("q") for source in shares}
    coming = [(0, source) for source in sorted(shares)]
    waiting: list[tuple[int, str]] = []
    slot, unfinished = 0, len(shares)
    while unfinished:
        while coming and coming[0][0] <= slot:
            _, source = heapq.heappop(coming)
            heapq.heappush(waiting, (-(-(len(slots[source]) + 1) * cycle // shares[source]), source))
        deadline, source = heapq.heappop(waiting)
        assert slot < deadline
        slots[source].append(slot)
        unfinished -= len(slots[source]) == blocks[source]
        heapq.heappush(coming, (len(slots[source]) * cycle // shares[source], source))
        slot += 1
    return slots


def smoothed_weights(counts: dict[str, int], power: float = 0.8) -> dict[str, float]:
    """Weights between natural shares (power 1) and equal ones (power 0)."""
    return {source: count**power for source, count in counts.items()}


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    id_column: str = "doc_id",
    source_column: str = "source",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Lay documents out in blocks so that sources have their target weights.

    Adds ``mix_position`` (0, 1, 2, … over the whole mix) and ``mix_epoch``,
    which replace columns of these names.
    Every document appears at least once: the mix ends when each source has
    been used up, and a source that ends sooner starts again, its documents
    then appearing once more with the next epoch.  Within a source, documents
    come in the order of a hash of their id.  A null source counts as the
    source ``""``.  Without ``weights``, ``smoothed_weights`` are taken; weights
    must name every source that occurs, and names without documents are
    left out.
    """
    spark = docs.sparkSession
    docs = docs.drop("mix_position", "mix_epoch")
    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    spread = F.xxhash64(docs[id_column])
    slim = docs.select(F.coalesce(docs[source_column], F.lit("")).alias("origin"), spread.alias("spread"))
    counts = {r["origin"]: r["rows"] for r in slim.groupBy("origin").agg(F.count("*").alias("rows")).collect()}
    if not counts:
        return docs.withColumns({"mix_position": F.lit(None).cast("long"), "mix_epoch": F.lit(None).cast("int")})
    weights = smoothed_weights(counts) if weights is None else weights
    if missing := sorted(counts.keys() - weights.keys()):
        raise ValueError(f"no weight for the sources {missing[:5]}")
    shares = slot_shares({source: weights[source] for source in counts})
    # The mix ends with the last block that a source needs to be used up once.
    slots = cycle_slots(shares, {source: -(-rows // block_rows) for source, rows in counts.items()})

    runs = max(1, sum(counts.values()) // ROWS_PER_RUN)
    run = F.pmod(F.xxhash64("spread"), F.lit(runs)).alias("run")
    sizes = slim.select("origin", run).groupBy("origin", "run").agg(F.count("*").alias("rows"))
    earlier = Window.partitionBy("origin").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("origin", "run", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"))
    sources = spark.createDataFrame(
        [(s, number, counts[s], len(slots[s]) * block_rows) for number, s in enumerate(slots)],
        "origin string, number long, source_rows long, places long",
    )
    schedule = spark.createDataFrame(pa.table({
        "number": np.repeat(np.arange(len(slots)), [len(of) for of in slots.values()]),
        "block": np.concatenate([np.arange(len(of)) for of in slots.values()]),
        "slot": np.concatenate([np.frombuffer(of, np.int64) for of in slots.values()]),
    }))
    within = Window.partitionBy("origin", "run").orderBy("spread", "id")
    return (
        docs.select(row, F.coalesce(docs[source_column], F.lit("")).alias("origin"), spread.alias("spread"),
                    docs[id_column].alias("id"))
        .select("*", run)
        .withColumn("place", F.row_number().over(within) - 1)
        .join(starts, ["origin", "run"])
        .join(F.broadcast(sources), "origin")
        .withColumn("place", F.col("start") + F.col("place"))
        .withColumn("mix_epoch", F.explode(F.expr("sequence(0, cast((places - 1 - place) div source_rows as int))")))
        .withColumn("place", F.col("place") + F.col("mix_epoch") * F.col("source_rows"))
        .withColumn("block", F.expr(f"place div {block_rows}"))
        .join(schedule, ["number", "block"])
        .select("row.*", (F.col("slot") * block_rows + F.col("place") % block_rows).alias("mix_position"), "mix_epoch")
    )


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The order of all documents in a mix with smoothed source weights."""
    docs = read_corpus_table(spark, tables, "documents")
    return mix_sources(docs.select("doc_id", "source"))
