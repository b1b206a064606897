"""Token-id files: documents' ids under one canonical, length-limited Huffman code.

Ids are counted over the whole corpus; the lengths of the code words follow from
the counts, and the code words from the lengths, so a file set needs only the
lengths to be read. Each document's ids are coded in blocks that decode by
themselves from their bit offset: a reader can start at any block, and all blocks
of a batch are decoded side by side, one table look-up per id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from decoupling.llm.batches import text_slices, texts_of
from decoupling.llm.encoding import TextEncoder, shared_model
from decoupling.llm.scratch import fresh_folder, written

# Longest code word in bits; the decoding table has two to this power entries.
MAX_BITS = 17

# Ids of a document between two bit offsets.
BLOCK_IDS = 1024


def encode_documents(docs: DataFrame, end_id: int | None = 0, model_path: str | None = None) -> DataFrame:
    """Each document's ids, closed by `end_id` unless that is None, as little-endian unsigned 32-bit integers.

    Returns doc_id and ids. A null text is empty.
    """
    model = shared_model(docs.sparkSession, model_path)
    end = np.zeros(0, np.uint32) if end_id is None else np.array([end_id], np.uint32)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(model.value)
        for batch in text_slices(batches):
            ids, counts = encoder.encode(texts_of(batch))
            ids = np.insert(ids, np.repeat(np.cumsum(counts), len(end)), np.tile(end, len(counts)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _binary(ids, counts + len(end))], names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary")


def _binary(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """One binary value for each count of elements."""
    ends = (np.append(0, np.cumsum(counts)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(values))])


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column without nulls, one value after the other, and where each ends."""
    column = column.cast(pa.binary())
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data or b"", np.uint8)[ends[0] : ends[-1]], ends[1:] - ends[0]


def id_counts(encoded: DataFrame) -> dict[int, int]:
    """How often each id occurs in the whole corpus; at most one entry per id of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(_bytes_of(batch.column("ids"))[0].view("<u4"), minlength=len(totals))
            found[: len(totals)] += totals
            totals = found
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[seen])], names=["id", "n"])

    counted = encoded.select("ids").mapInArrow(count, "id long, n long")
    return {row.id: row.n for row in counted.groupBy("id").agg(F.sum("n").alias("n")).collect()}


def code_lengths(counts: dict[int, int], max_bits: int = MAX_BITS) -> dict[int, int]:
    """Bits of each id's code word: the shortest total within the limit, by package-merge.

    Equal counts are ordered by id.
    """
    if len(counts) > 1 << max_bits:
        raise ValueError(f"{len(counts)} ids don't fit code words of {max_bits} bits")
    ids = np.array(sorted(counts, key=lambda i: (counts[i], i)), np.int64)
    if len(ids) < 2:
        return dict.fromkeys(ids.tolist(), 1)
    weights = np.array([counts[i] for i in ids.tolist()], np.float64)
    levels, merged = [], weights
    for _ in range(max_bits):
        levels.append(np.argsort(merged, kind="stable") < len(ids))
        merged = np.sort(merged, kind="stable")
        pairs = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate([weights, pairs])
    lengths, taken = np.zeros(len(ids), np.int64), 2 * len(ids) - 2
    for single in reversed(levels):
        singles = int(single[:taken].sum())
        lengths[:singles] += 1
        taken = 2 * (taken - singles)
    return dict(zip(ids.tolist(), lengths.tolist()))


class HuffmanCode:
    """The canonical code of the given lengths: shorter words first, equal lengths by id."""

    def __init__(self, lengths: dict[int, int]):
        order = sorted(lengths, key=lambda i: (lengths[i], i))
        self.ids = np.array(order, np.uint32)
        bits = np.array([lengths[i] for i in order], np.int64)
        self.depth = int(bits.max(initial=1))
        share = 1 << (self.depth - bits)
        words = (np.cumsum(share) - share) >> (self.depth - bits)
        size = int(self.ids.max(initial=0)) + 1
        self.word, self.bits = np.zeros(size, np.uint64), np.zeros(size, np.int64)
        self.word[self.ids], self.bits[self.ids] = words.astype(np.uint64), bits
        # A word of b bits fills the entries of all depth-bit strings that it begins.
        self.table_id = np.resize(np.append(np.repeat(self.ids, share), np.uint32(0)), 1 << self.depth)
        self.table_bits = np.resize(np.append(np.repeat(bits, share), 1), 1 << self.depth)

    def encode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Code values that each start at a byte: the bytes, each value's size, and every id's bit offset in its value."""
        bits = self.bits[ids]
        ends = np.append(0, np.cumsum(bits))
        first = np.cumsum(counts) - counts
        sizes = (ends[first + counts] - ends[first] + 7) // 8
        value_starts = (np.cumsum(sizes) - sizes) * 8
        offsets = ends[:-1] - np.repeat(ends[first], counts)
        at = offsets + np.repeat(value_starts, counts)
        # Each word is laid into 64 bits that start at a multiple of 32; words never overlap, so sums are unions.
        laid = self.word[ids] << (64 - bits - (at & 31)).astype(np.uint64)
        cells = int(sizes.sum()) // 4 + 2
        packed = np.bincount(at >> 5, (laid >> np.uint64(32)).astype(np.float64), cells)
        packed[1:] += np.bincount(at >> 5, (laid & np.uint64(0xFFFFFFFF)).astype(np.float64), cells)[:-1]
        return packed.astype(np.uint64).astype(">u4").view(np.uint8)[: int(sizes.sum())], sizes, offsets

    def decode(self, data: np.ndarray, at: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Ids of blocks that start at the given bits of `data`, all blocks in step."""
        padded = np.append(data, np.zeros(8, np.uint8)).astype(np.uint32)
        window = (padded[:-3] << 24) | (padded[1:-2] << 16) | (padded[2:-1] << 8) | padded[3:]
        out = np.zeros(int(counts.sum()), np.uint32)
        order = np.argsort(-counts, kind="stable")
        at, to, left = at[order].copy(), (np.cumsum(counts) - counts)[order], -counts[order]
        for step in range(int(counts.max(initial=0))):
            active = int(np.searchsorted(left, -step))
            bit = at[:active]
            entry = (window[bit >> 3] >> (32 - self.depth - (bit & 7)).astype(np.uint32)) & np.uint32((1 << self.depth) - 1)
            out[to[:active] + step] = self.table_id[entry]
            bit += self.table_bits[entry]
        return out


def _writing(lengths: dict[int, int], bounds: list[int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = HuffmanCode(lengths)
        for batch in text_slices(batches, "ids"):
            data, ends = _bytes_of(batch.column("ids"))
            counts = np.diff(np.append(0, ends)) // 4
            payload, sizes, offsets = code.encode(data.view("<u4"), counts)
            place = np.arange(len(offsets)) - np.repeat(np.cumsum(counts) - counts, counts)
            blocks = offsets[place % BLOCK_IDS == 0]
            block_ends = np.append(0, np.cumsum(-(-counts // BLOCK_IDS)))
            doc_ids = batch.column("doc_id")
            # A document's part is the number of bounds below its id; without an id it comes first.
            parts = np.searchsorted(bounds, doc_ids.fill_null(0).to_numpy())
            parts[doc_ids.is_null().to_numpy(zero_copy_only=False)] = 0
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(parts, pa.int32()),
                    doc_ids,
                    pa.array(counts),
                    pa.ListArray.from_arrays(pa.array(block_ends, pa.int32()), pa.array(blocks)),
                    _binary(payload, sizes),
                ],
                names=["part", "doc_id", "n_ids", "blocks", "payload"],
            )

    return write


def write_id_files(encoded: DataFrame, folder: str) -> None:
    """Write (doc_id, ids) under a new folder: `code`, the length of each id's word, and `ids`, the documents.

    The files of `ids` hold the documents in ascending doc_id order, null first, over
    as many parts as the session has shuffle partitions. Rows that share a doc_id stand
    next to each other. `encoded` is read three times, so it should be a stored table.
    """
    spark = encoded.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lengths = code_lengths(id_counts(encoded))
    spark.createDataFrame(sorted(lengths.items()), "id long, bits int").coalesce(1).write.parquet(f"{folder}/code")

    shares = [k / parts for k in range(1, parts)]
    bounds = encoded.agg(F.percentile_approx("doc_id", shares, 10 * parts)).first()[0] if shares else None
    schema = "part int, doc_id long, n_ids long, blocks array<long>, payload binary"
    coded = encoded.select("doc_id", "ids").mapInArrow(_writing(lengths, bounds or []), schema)
    coded.repartitionById(parts, F.col("part")).sortWithinPartitions("doc_id").write.parquet(f"{folder}/ids")


def read_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of `write_id_files`: part, doc_id and ids, as they were given."""
    lengths = {row.id: row.bits for row in spark.read.parquet(f"{folder}/code").collect()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = HuffmanCode(lengths)
        for batch in text_slices(batches, "payload", 4 << 20):
            data, ends = _bytes_of(batch.column("payload"))
            counts = batch.column("n_ids").to_numpy()
            blocks = -(-counts // BLOCK_IDS)
            starts = np.append(0, ends[:-1]) * 8
            at = np.repeat(starts, blocks) + batch.column("blocks").flatten().to_numpy()
            place = np.arange(len(at)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
            sizes = np.minimum(BLOCK_IDS, np.repeat(counts, blocks) - place * BLOCK_IDS)
            ids = code.decode(data, at, sizes)
            yield pa.RecordBatch.from_arrays([batch.column("part"), batch.column("doc_id"), _binary(ids, counts)], names=["part", "doc_id", "ids"])

    return spark.read.parquet(f"{folder}/ids").mapInArrow(read, "part int, doc_id long, ids binary")


def stored_ids(docs: DataFrame, end_id: int = 0, model_path: str | None = None) -> DataFrame:
    """Encode all documents, write them to fresh id files, and return what the files hold."""
    folder = fresh_folder(docs.sparkSession, "id-files")
    write_id_files(written(encode_documents(docs, end_id, model_path), "encoded"), folder)
    return read_id_files(docs.sparkSession, folder)


def with_starts(sizes: DataFrame, count: str = "n_tokens") -> DataFrame:
    """Add `start`, the sum of `count` over all documents before a row, to the rows of `read_id_files`.

    Sums run within each part; the parts' own sums are one row each.
    """
    order = Window.partitionBy("part").orderBy("doc_id", count).rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum(count).alias("held"))
    before = F.sum("held").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    start = F.col("before") + F.coalesce(F.sum(count).over(order), F.lit(0))
    return sizes.join(F.broadcast(parts), "part").withColumn("start", start).drop("before")
