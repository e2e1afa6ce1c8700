"""Packing of tokenised documents into full training sequences.

A document longer than a sequence is cut into whole sequences, with the
shorter rest in front.  Everything shorter is packed whole.  Each task first
packs its own pieces best-fit, longest first.  Sequences that are nearly full
are done.  The others are treated as items themselves: they are dealt to
fewer tasks and packed best-fit again, round after round, until one task holds
what is left or a round joins almost nothing.

Defined cases: null text counts as empty, so the document is one closing
token; repeated rows are packed once each.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from humeur.llm.shared import for_task, write_table
from humeur.llm.tokens import open_encoder
from humeur.session import table

LENGTH = 2048
#: Free places that a sequence may keep without another round.
NEARLY_FULL = 4
#: Underfull sequences that one task packs in a merging round.
ITEMS_PER_TASK = 100_000


def cut(n_ids: int, length: int = LENGTH) -> list[tuple[int, int]]:
    """Start and length of each piece of a document; only the first may be short."""
    first = n_ids % length or length
    return [(0, first), *((at, length) for at in range(first, n_ids, length))]


def tokenized_pieces(docs: DataFrame, tokenizer: str, length: int = LENGTH) -> DataFrame:
    """Pieces of at most ``length`` token ids; id 0 closes each document."""
    schema = "doc_id long, piece int, start long, length long, ids binary"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
        with for_task(open_encoder(tokenizer)) as encoder:
            for batch in batches:
                for at in range(0, batch.num_rows, 500):
                    part = batch.slice(at, 500)
                    rows = [(doc_id, k, start, n, ids[4 * start:4 * (start + n)])
                            for doc_id, ids in zip(part["doc_id"].to_pylist(), encoder.encode(part["text"].to_pylist()))
                            for ids in [ids + bytes(4)]
                            for k, (start, n) in enumerate(cut(len(ids) // 4, length))]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                                     names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, schema)


def best_fit(sizes: np.ndarray, length: int) -> list[list[int]]:
    """Items of each sequence: longest first, each where it leaves the least room."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(length + 1)]
    rooms: list[int] = []  # kinds of room that some sequence has, in order
    for i in np.argsort(-sizes, kind="stable"):
        size = int(sizes[i])
        at = bisect_left(rooms, size)
        if at == len(rooms):
            room, chosen = length, len(bins)
            bins.append([])
        else:
            room = rooms[at]
            chosen = by_room[room].pop()
            if not by_room[room]:
                del rooms[at]
        bins[chosen].append(int(i))
        room -= size
        if room:
            if not by_room[room]:
                insort(rooms, room)
            by_room[room].append(chosen)
    return bins


def _merge(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Pack the sequences of one task into each other."""
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    whole = pa.Table.from_batches(held).combine_chunks()
    pieces, fill = whole["pieces"].chunk(0), whole["fill"].to_numpy()
    offsets = pieces.offsets.to_numpy()
    bins = best_fit(fill, length)
    order = np.fromiter((i for b in bins for i in b), np.int64)
    counts = np.diff(offsets)[order]
    first = np.cumsum(counts) - counts
    take = np.arange(counts.sum()) + np.repeat(offsets[order] - first, counts)
    ends = np.cumsum([len(b) for b in bins])
    edges = np.concatenate([[0], np.cumsum(counts)])[np.concatenate([[0], ends])]
    merged = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pieces.values.take(pa.array(take)))
    fills = np.add.reduceat(fill[order], np.concatenate([[0], ends[:-1]]))
    out = pa.table({"pieces": merged, "fill": pa.array(fills, pa.int64())})
    yield from out.to_batches(max_chunksize=10_000)


def pack(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """Assign each piece (any columns, with ``length``) a ``sequence_id`` and an ``offset`` in it."""
    kind = pieces.select(F.array(F.struct("*")).alias("pieces"), F.col("length").cast("long").alias("fill"))
    schema = kind.schema

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merge(batches, length)

    packed = write_table(kind.mapInArrow(merge, schema), "packed")
    done = packed.where(F.col("fill") >= length - NEARLY_FULL)
    open_ = packed.where(F.col("fill") < length - NEARLY_FULL)
    left = open_.count()
    while left > 1:
        tasks = -(-left // ITEMS_PER_TASK)
        packed = write_table(open_.repartition(tasks).mapInArrow(merge, schema), "packed")
        done = done.unionByName(packed.where(F.col("fill") >= length - NEARLY_FULL))
        open_ = packed.where(F.col("fill") < length - NEARLY_FULL)
        before, left = left, open_.count()
        if tasks == 1 or left > 0.98 * before:
            break
    at = F.aggregate(F.slice("pieces", 1, F.col("k")), F.lit(0).cast("long"), lambda n, p: n + p["length"])
    return (done.unionByName(open_).withColumn("sequence_id", F.monotonically_increasing_id())
            .select("sequence_id", "pieces", F.posexplode("pieces").alias("k", "p"))
            .select("p.*", "sequence_id", at.alias("offset")))


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents; each piece carries the CRC-32 of its ids in place of the ids."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = tokenized_pieces(docs, tokenizer)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def packed_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place of every piece of every document in the packed training sequences."""
    return pack_documents(table(spark, sf_dir, "documents"))
