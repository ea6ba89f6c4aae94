"""Near-duplicate vectors: every pair is compared, most of them in 8 bits only.

Unit vectors are rounded to 8-bit components with a scale, and the length of what rounding
lost is kept with each. A product of two rounded vectors is then off by a known amount at
most, so only pairs that could reach the threshold are computed again in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstack.operators.components import connected_components
from ledgerstack.session import stored

#: Vectors in a block; a task compares two blocks, some rows of the first at a time.
BLOCK = 8192
_STRIP = 512
#: Room for rounding in the single-precision product itself.
_SLACK = 1e-5


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit components, scale, and length of the rounding error of each unit vector."""
    scale = np.abs(unit).max(1, initial=1e-9) / 127
    small = np.rint(unit / scale[:, None]).astype(np.int8)
    return small, scale, np.linalg.norm(unit - small * scale[:, None], axis=1)


def merge_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after linking ``a`` with ``b``; a label is the smallest index of its group."""
    while True:
        x, y = label[a], label[b]
        open_ = x != y
        if not open_.any():
            return label
        x, y = np.unique(np.stack([x[open_], y[open_]]), axis=1)
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label = label[label]


def compare_blocks(x: np.ndarray, y: np.ndarray, threshold: float,
                   same: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links of each row of ``x`` and of ``y``, and a group label over both together.

    With ``same``, ``y`` is ``x`` and a vector's link with itself doesn't count.
    """
    (qx, sx, ex), (qy, sy, ey) = quantise(x), quantise(y)
    small_x, small_y = (qx * sx[:, None]).astype(np.float32), (qy * sy[:, None]).astype(np.float32).T
    links_x, links_y = np.zeros(len(x), np.int64), np.zeros(len(y), np.int64)
    label, shift = np.arange(len(x) + len(y) * (not same)), len(x) * (not same)
    most_y = ey.max(initial=0)
    for first in range(0, len(x), _STRIP):
        rows = slice(first, first + _STRIP)
        product = small_x[rows] @ small_y
        # |x||y| <= 1 + error each, so the product is off by at most ex + ey + 3 ex ey
        widest = ex[rows].max() + most_y + 3 * ex[rows].max() * most_y + _SLACK
        i, j = np.nonzero(product >= np.float32(threshold - widest))
        value, i = product[i, j], i + first
        off = ex[i] + ey[j] + 3 * ex[i] * ey[j] + _SLACK
        sure = value - off >= threshold
        check = np.flatnonzero(~sure & (value + off >= threshold))
        for part in np.array_split(check, len(check) // 100_000 + 1):
            sure[part] = np.einsum("ij,ij->i", x[i[part]], y[j[part]]) >= threshold
        i, j = i[sure], j[sure]
        if same:
            i, j = i[i != j], j[i != j]
        links_x += np.bincount(i, minlength=len(x))
        links_y += np.bincount(j, minlength=len(y))
        label = merge_labels(label, i, j + shift)
    return links_x, links_y, label


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    Reads ``vec_id`` and ``embedding``. ``n_links`` counts the other rows with a cosine of at
    least ``threshold``; ``component_id`` is the smallest ``vec_id`` reachable through links.
    Vectors that are null, zero, or hold a null or a non-finite component link with nothing,
    nor do vectors of different lengths with each other. Repeated rows link with each other.
    """
    numbered = stored(vectors.select(F.monotonically_increasing_id().alias("row"), F.col("vec_id"),
                                     F.col("embedding").cast("array<double>")), "vectors")
    usable = numbered.where(
        "size(embedding) > 0 and forall(embedding, x -> x is not null and abs(x) < double('infinity'))"
        " and exists(embedding, x -> x <> 0)").select("row", "embedding")
    blocks = max(1, -(-usable.count() // BLOCK))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if held:
            table = pa.Table.from_batches(held)
            yield pa.RecordBatch.from_pydict({
                "block": [TaskContext.get().partitionId()], "rows": [table["row"].to_numpy().tobytes()],
                "sizes": [table["embedding"].combine_chunks().value_lengths().to_numpy().tobytes()],
                "data": [table["embedding"].combine_chunks().flatten().to_numpy().tobytes()]})

    packed = stored(usable.repartition(blocks).mapInArrow(gather, "block long, rows binary, sizes binary, data binary"),
                    "vector-blocks")
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    tiles = (packed.withColumn("other", other)
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("block")
        parts = []
        for row in group.itertuples():
            sizes = np.frombuffer(row.sizes, np.int32)
            data, ends = np.frombuffer(row.data), np.cumsum(sizes)
            parts.append((np.frombuffer(row.rows, np.int64), sizes, data, ends - sizes))
        (rows_a, *_), (rows_b, *_) = parts[0], parts[-1]
        same, out = group["low"].iloc[0] == group["high"].iloc[0], []
        if not same and len(parts) < 2:  # the other block is empty
            return pd.DataFrame({"row": [], "links": [], "group": []})
        for size in np.intersect1d(parts[0][1], parts[-1][1]):
            (ia, a), (ib, b) = (_unit_vectors(p, size) for p in (parts[0], parts[-1]))
            links_a, links_b, label = compare_blocks(a, b, threshold, same)
            rows = rows_a[ia] if same else np.concatenate([rows_a[ia], rows_b[ib]])
            links = links_a if same else np.concatenate([links_a, links_b])
            out.append(pd.DataFrame({"row": rows, "links": links, "group": rows[label]})[links > 0])
        return pd.concat(out) if out else pd.DataFrame({"row": [], "links": [], "group": []})

    found = stored(tiles.groupBy("low", "high").applyInPandas(compare, "row long, links long, group long"), "vector-links")
    links = found.groupBy("row").agg(F.sum("links").alias("n_links"))
    member = stored(connected_components(found.select("row", "group")).withColumnRenamed("node", "row")
                    .join(numbered.select("row", "vec_id"), "row"), "vector-groups")
    least = stored(member.groupBy("component").agg(F.min("vec_id").alias("component_id")), "vector-group-ids")
    return (numbered.select("row", "vec_id").join(links, "row", "left")
            .join(member.join(least, "component").select("row", "component_id"), "row", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def _unit_vectors(part: tuple, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and unit vectors of the rows with ``size`` components."""
    _, sizes, data, starts = part
    at = np.flatnonzero(sizes == size)
    x = data[starts[at][:, None] + np.arange(size)]
    x = x / np.abs(x).max(1, keepdims=True)
    return at, x / np.linalg.norm(x, axis=1, keepdims=True)
