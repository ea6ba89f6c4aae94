"""Packing documents into token sequences of a fixed capacity with minimum bin slack.

Every sequence is the fullest combination of the lengths still available that holds the
longest of them; subset sums over a bitset find it. Sequences of equal composition are
planned at once, so the plan depends on how many pieces have each length, never on the
number of documents, and applying it is a ranking of the pieces within their length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerstack.llm.tokens import portions, tokenizer_json, word_encoder
from ledgerstack.session import stored

CAPACITY = 1024


def token_pieces(docs: DataFrame, end_id: int, capacity: int = CAPACITY, tokenizer: str | None = None,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's token ids and its end id, cut where they exceed ``capacity``.

    A long document's first piece takes the remainder, all later ones are full. A null text
    counts as empty and gives the end id alone. Other columns of ``docs`` are not read.
    Returns the id column, ``piece``, ``start``, ``length`` and ``ids`` (little-endian
    unsigned 32-bit).
    """
    definition = tokenizer_json(tokenizer, "byte_bpe_50k.json")
    docs = docs.select(F.col(id_column), F.col(text_column).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition)
        for batch in batches:
            for first, texts in portions(batch.column(1)):
                rows: list[int] = []
                piece: list[int] = []
                start: list[int] = []
                ids: list[bytes] = []
                for i, found in enumerate(encoder.encode(texts), first):
                    found = np.append(found, np.uint32(end_id)).astype("<u4")
                    edges = [0, *range((len(found) - 1) % capacity + 1, len(found) + 1, capacity)]
                    for k, (a, b) in enumerate(zip(edges, edges[1:])):
                        rows.append(i)
                        piece.append(k)
                        start.append(a)
                        ids.append(found[a:b].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                     pa.array(start, pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()),
                     pa.array(ids, pa.binary())], names=names)

    names = [id_column, "piece", "start", "length", "ids"]
    kind = docs.schema[id_column].dataType.simpleString()
    return docs.mapInArrow(cut, f"`{id_column}` {kind}, piece int, start long, length long, ids binary")


def fullest_combination(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """Copies of each length in the fullest sequence that holds the longest one available.

    Among equally full combinations, longer pieces go first.
    """
    longest = max(counts)
    sums, before, limit = 1 << longest, [], (1 << (capacity + 1)) - 1
    for length in sorted(counts, reverse=True):
        before.append((length, sums))
        left, step = min(counts[length] - (length == longest), capacity // length), 1
        while left > 0:  # 1, 2, 4, ... copies reach every number of them
            step = min(step, left)
            sums |= (sums << (step * length)) & limit
            left, step = left - step, step * 2
        if sums >> capacity:
            break
    taken, total = {longest: 1}, sums.bit_length() - 1
    for length, earlier in reversed(before):
        while not earlier >> total & 1:
            taken[length] = taken.get(length, 0) + 1
            total -= length
    return taken


def packing_plan(counts: dict[int, int], capacity: int) -> Iterator[tuple[int, dict[int, int]]]:
    """(number of sequences, copies of each length in one) until all pieces are placed."""
    counts = {length: n for length, n in counts.items() if n}
    while counts:
        taken = fullest_combination(counts, capacity)
        times = min(counts[length] // copies for length, copies in taken.items())
        yield times, taken
        for length, copies in taken.items():
            counts[length] -= times * copies
            if not counts[length]:
                del counts[length]


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Place every row of ``pieces`` in a sequence: adds ``sequence_id`` and ``offset``.

    ``pieces`` needs a ``length`` from 1 to ``capacity``; all its columns are kept and written
    to the shared folder once. Only the number of pieces of each length, at most ``capacity``
    rows, reaches the driver. Repeated rows are packed as often as they occur.
    """
    spark = pieces.sparkSession
    numbered = stored(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    numbered = numbered.withColumn("_part", F.shiftright("_row", 33))
    per_part = numbered.groupBy("length", "_part").agg(F.count("*").alias("_n"))
    per_part = stored(per_part, "piece-lengths")
    counts = {r["length"]: r["n"] for r in per_part.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    slots, sequence, used = [], 0, dict.fromkeys(counts, 0)
    for times, taken in packing_plan(counts, capacity):
        offset = 0
        for length, copies in sorted(taken.items(), reverse=True):
            slots.append((length, used[length], used[length] + times * copies, times, sequence, offset))
            used[length] += times * copies
            offset += length * copies
        sequence += times
    # a few rows for each length up to the capacity, however many documents there are
    slots = F.broadcast(spark.createDataFrame(
        slots, "length long, _from long, _to long, _times long, _first long, _base long"))
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_part.select("length", "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    in_part = F.row_number().over(Window.partitionBy("length", "_part").orderBy("_row")) - 1
    ranked = (numbered.withColumn("_rank", in_part).join(before, ["length", "_part"])
              .withColumn("_rank", F.col("_rank") + F.col("_before")))
    at = F.col("_rank") - F.col("_from")
    placed = ranked.join(slots, (ranked["length"] == slots["length"]) & (F.col("_rank") >= F.col("_from"))
                         & (F.col("_rank") < F.col("_to")))
    return placed.select(
        *[ranked[c] for c in pieces.columns], (F.col("_first") + at % F.col("_times")).alias("sequence_id"),
        (F.col("_base") + ranked["length"] * F.floor(at / F.col("_times"))).alias("offset"))
