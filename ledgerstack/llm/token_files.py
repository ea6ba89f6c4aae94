"""Token ids in bit-packed binary files with random access.

A file holds, little-endian: the magic bytes, the bits per id and ids per block (unsigned 32
bit), then the packed blocks, then the footer: each block's byte offset, each document's
first id within the file plus the total, and the document ids (64 bit each), and last the
numbers of blocks and documents (unsigned 64 bit). Every 64 ids fill as many 64-bit words
as an id has bits.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerstack.llm.storage import open_folder, spread
from ledgerstack.llm.tokens import portions, tokenizer_json, word_encoder
from ledgerstack.session import new_folder, stored

MAGIC = b"IDPACK01"
BLOCK = 16_384
#: Stands for a null document id.
NO_ID = -2**63
_HEAD, _TAIL = struct.Struct("<8sII"), struct.Struct("<QQ")


def pack_ids(ids: np.ndarray, bits: int) -> np.ndarray:
    """``ids`` (a multiple of 64 of them) at ``bits`` bits each, as 64-bit words."""
    lanes = ids.astype(np.uint64).reshape(-1, 64)
    words = np.zeros((len(lanes), bits), np.uint64)
    for lane in range(64):
        word, shift = divmod(lane * bits, 64)
        words[:, word] |= lanes[:, lane] << np.uint64(shift)
        if shift + bits > 64:
            words[:, word + 1] |= lanes[:, lane] >> np.uint64(64 - shift)
    return words.reshape(-1)


def unpack_ids(words: np.ndarray, bits: int) -> np.ndarray:
    """The ids that ``pack_ids`` was given."""
    words = words.reshape(-1, bits)
    ids = np.empty((len(words), 64), np.uint32)
    mask = np.uint64((1 << bits) - 1)
    for lane in range(64):
        word, shift = divmod(lane * bits, 64)
        value = words[:, word] >> np.uint64(shift)
        if shift + bits > 64:
            value |= words[:, word + 1] << np.uint64(64 - shift)
        ids[:, lane] = value & mask
    return ids.reshape(-1)


class TokenFileWriter:
    """Writes one file, keeping less than a block of ids and the index in memory."""

    def __init__(self, out, bits: int):
        self._out, self._bits = out, bits
        self._waiting: list[np.ndarray] = []
        self._offsets: list[int] = []
        self._starts, self._doc_ids, self.total = [0], [], 0
        self._at = out.write(_HEAD.pack(MAGIC, bits, BLOCK))

    def add(self, doc_ids: list[int], ids: list[np.ndarray]) -> None:
        self._doc_ids += doc_ids
        self._starts += (self.total + np.cumsum([len(x) for x in ids])).tolist()
        self.total = self._starts[-1]
        self._waiting += ids
        flat = np.concatenate(self._waiting)
        full = len(flat) // BLOCK * BLOCK
        self._write(flat[:full])
        self._waiting = [flat[full:]]

    def _write(self, ids: np.ndarray) -> None:
        size = BLOCK // 64 * self._bits * 8
        self._offsets += range(self._at, self._at + len(ids) // BLOCK * size, size)
        self._at += self._out.write(pack_ids(ids, self._bits).astype("<u8").tobytes())

    def finish(self) -> None:
        last = np.concatenate([*self._waiting, np.empty(0, np.uint32)])
        if len(last):
            self._write(np.pad(last, (0, BLOCK - len(last))))
        for part in (self._offsets, self._starts, self._doc_ids):
            self._out.write(np.array(part, "<i8").tobytes())
        self._out.write(_TAIL.pack(len(self._offsets), len(self._doc_ids)))


class TokenFile:
    """Random access to the ids of a file that can seek."""

    def __init__(self, source):
        self._source = source
        magic, self.bits, self._block = _HEAD.unpack(self._read(0, _HEAD.size))
        if magic != MAGIC:
            raise ValueError("not a token file")
        end = source.seek(0, 2)
        blocks, docs = _TAIL.unpack(self._read(end - _TAIL.size, _TAIL.size))
        index = np.frombuffer(self._read(end - _TAIL.size - 8 * (blocks + 2 * docs + 1),
                                         8 * (blocks + 2 * docs + 1)), "<i8")
        self._offsets, self.starts, self.doc_ids = np.split(index, [blocks, blocks + docs + 1])

    def _read(self, at: int, size: int) -> bytes:
        self._source.seek(at)
        return self._source.read(size)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the file; reads only the blocks that hold them."""
        if start >= stop:
            return np.empty(0, np.uint32)
        first, last = start // self._block, (stop - 1) // self._block
        size = self._block // 64 * self.bits * 8
        data = self._read(int(self._offsets[first]), int(self._offsets[last] - self._offsets[first]) + size)
        found = unpack_ids(np.frombuffer(data, "<u8"), self.bits)
        return found[start - first * self._block:stop - first * self._block]


def write_token_files(docs: DataFrame, end_id: int, tokenizer: str | None = None,
                      folder: str | None = None) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) and write their ids in ascending ``doc_id`` order.

    A null text counts as empty; each document ends with ``end_id``. Rows that share a
    ``doc_id`` keep their order in the input; null ids come first. Returns one row per file:
    ``part`` (its place in the order), ``path`` and ``n_ids``. A task that is run again
    writes a new file, and only the finished one is listed.
    """
    definition = tokenizer_json(tokenizer, "word_bpe_49k.json")
    folder = folder or new_folder(docs.sparkSession, "token-files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition)
        files, root = open_folder(folder)
        files.create_dir(root, recursive=True)
        part = TaskContext.get().partitionId()
        path = f"{root}/part-{part:06d}-{uuid.uuid4().hex}.ids"
        with files.open_output_stream(path) as out:
            writer = TokenFileWriter(out, (max(encoder.vocabulary - 1, end_id)).bit_length())
            for batch in batches:
                doc_ids = batch.column(0).fill_null(NO_ID).to_pylist()
                for first, texts in portions(batch.column(1)):
                    writer.add(doc_ids[first:first + len(texts)],
                               [np.append(x, np.uint32(end_id)) for x in encoder.encode(texts)])
            writer.finish()
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "n_ids": [writer.total]})

    ordered = (docs.select(F.col("doc_id").cast("long"), "text", F.monotonically_increasing_id().alias("_row"))
               .repartitionByRange("doc_id", "_row").sortWithinPartitions("doc_id", "_row")
               .select("doc_id", "text"))
    return stored(ordered.mapInArrow(write, "part long, path string, n_ids long"), "token-file-list").withColumn(
        "folder", F.lit(folder))


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document of the listed files: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before it, over all files.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_folder(row["folder"])[0].open_input_file(row["path"]) as source:
                    tokens = TokenFile(source)
                    starts, first = tokens.starts, 0
                    while first < len(tokens.doc_ids):
                        last = max(first + 1, int(np.searchsorted(starts, starts[first] + 1_000_000, "right")) - 1)
                        ids = tokens.ids(int(starts[first]), int(starts[last])).astype("<u4")
                        cuts = starts[first:last + 1] - starts[first]
                        doc_ids = tokens.doc_ids[first:last]
                        yield pa.RecordBatch.from_pydict({
                            "doc_id": pa.array(doc_ids, pa.int64(), mask=doc_ids == NO_ID),
                            "start": starts[first:last] + row["before"], "n_tokens": np.diff(cuts),
                            "ids": pa.array([ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())})
                        first = last

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    listed = files.withColumn("before", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)))
    return spread(listed, "path").mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
