"""Variable-capacity best-fit packing of documents into training sequences.

Texts are measured in bytes, the tokens of a byte-level model, and cut only where they exceed the longest sequence.
Each task packs its share of the pieces, longest first. A piece goes where it leaves the least room; if it fits
nowhere, a new sequence opens with the length of least cost for each token expected in it. At the end each sequence
shrinks to the shortest permitted length that holds its contents. This is repeated with each permitted length as
the longest that may be opened, and the cheapest outcome counts, so that all lengths are weighed together.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.batches import raw, slices
from ledgerlake.session import stage, table_path

LENGTHS = (2048, 4096, 8192, 16384)
PIECES_PER_TASK = 100_000
EXPECTED_FILL = 0.95
FILL_BYTES = 32 << 20
OUTPUT_ROWS = 500


def sequence_cost(length: int) -> float:
    """Relative cost of training on one sequence: linear layers, attention, and a fixed part for each sequence."""
    return length * (1 + length / 65536) + 128


def _fill(sizes: list[int], lengths: Sequence[int]) -> tuple[float, list[int], list[int], list[int]]:
    """Best fit of ``sizes`` (longest first): cost, and for each piece its sequence and place; the final lengths."""
    longest = max(lengths)
    with_room: list[list[int]] = [[] for _ in range(longest + 1)]
    rooms = 0  # bit r is set where some sequence has r bytes left
    capacity: list[int] = []
    room: list[int] = []
    chosen, places = [], []
    opening: dict[int, int] = {}
    for size in sizes:
        fitting = rooms >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            k = with_room[left].pop()
            if not with_room[left]:
                rooms ^= 1 << left
        else:
            if size not in opening:
                opening[size] = min((c for c in lengths if c >= size),
                                    key=lambda c: sequence_cost(c) / (size + EXPECTED_FILL * (c - size)))
            k, left = len(capacity), opening[size]
            capacity.append(left)
            room.append(left)
        chosen.append(k)
        places.append(capacity[k] - left)
        room[k] = left - size
        if room[k]:
            with_room[room[k]].append(k)
            rooms |= 1 << room[k]
    final = [min(c for c in lengths if c >= full - free) for full, free in zip(capacity, room)]
    return sum(map(sequence_cost, final)), chosen, places, final


def best_fit(sizes: np.ndarray, lengths: Sequence[int] = LENGTHS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence, place in it and sequence length for each piece; no piece may exceed the longest length."""
    order = np.argsort(-sizes, kind="stable")
    falling = sizes[order].tolist()
    usable = [sorted(lengths)[:k + 1] for k in range(len(lengths)) if not falling or sorted(lengths)[k] >= falling[0]]
    _, chosen, places, final = min((_fill(falling, some) for some in usable), key=lambda r: r[0])
    out = np.zeros((3, len(sizes)), np.int64)
    out[0, order], out[1, order] = chosen, places
    out[2] = np.array(final or [0])[out[0]]
    return out[0], out[1], out[2]


def _place(pieces: DataFrame, key: str, lengths: Sequence[int], pieces_per_task: int) -> DataFrame:
    """``pieces``, stored rows with a ``size``, with their sequence, its length and their place in it.

    ``key`` is the schema of the other columns. Pieces are dealt evenly over tasks, whatever their ids.
    """

    def place(batches):
        pieces = list(batches)
        if pieces:
            table = pa.Table.from_batches(pieces)
            chosen, places, final = best_fit(table.column("size").to_numpy(), lengths)
            first = TaskContext.get().partitionId() << 32
            table = table.append_column("sequence_id", pa.array(chosen + first)).append_column(
                "sequence_length", pa.array(final.astype(np.int32))).append_column("place", pa.array(places.astype(np.int32)))
            yield from table.to_batches()

    return pieces.repartition(1 + pieces.count() // pieces_per_task).mapInArrow(
        place, f"{key}, size int, sequence_id bigint, sequence_length int, place int")


def pack(docs: DataFrame, lengths: Sequence[int] = LENGTHS, pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """Where every byte of every text goes: one row for each piece.

    ``sequence_id`` and ``sequence_length`` name the sequence, ``place`` is the piece's first byte in it; ``doc_id``,
    ``start`` and ``size`` say what is there. A null or empty text has nothing to place and no row. Repeated rows
    are placed each for itself. Other columns are ignored.
    """
    longest = max(lengths)
    size = F.octet_length("text")
    pieces = stage(docs.filter(size > 0).select("doc_id", size.alias("all"), F.explode(
        F.sequence(F.lit(0), size - 1, F.lit(longest))).alias("start")).select(
        "doc_id", "start", F.least(F.lit(longest), F.col("all") - F.col("start")).alias("size")), "pieces")
    return _place(pieces, f"doc_id {dict(docs.dtypes)['doc_id']}, start int", lengths, pieces_per_task)


def pack_texts(docs: DataFrame, lengths: Sequence[int] = LENGTHS, fill_bytes: int = FILL_BYTES) -> DataFrame:
    """The packed sequences themselves, one row each, with every byte of every text.

    ``content`` holds the bytes of the pieces one after another. For each piece ``doc_ids`` has its document,
    ``starts`` its first byte there and ``places`` its first byte in the sequence. Each task packs the texts it reads,
    about ``fill_bytes`` at a time, so no text is moved or stored before it is packed. Repeated and null ids keep their
    texts; null and empty texts have nothing to pack. Other columns are ignored.
    """
    longest = max(lengths)
    kind = dict(docs.dtypes)["doc_id"]

    def filled(ids: list, starts: list[int], pieces: list[bytes], first: int, id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
        """Sequences that hold these pieces, numbered from ``first`` on."""
        chosen, places, final = best_fit(np.array([len(p) for p in pieces]), lengths)
        order = np.lexsort((places, chosen))
        cuts = np.append(np.flatnonzero(np.diff(chosen[order], prepend=-1)), len(order)).tolist()
        for at in range(0, len(cuts) - 1, OUTPUT_ROWS):
            held = [order[a:b].tolist() for a, b in zip(cuts[at:at + OUTPUT_ROWS], cuts[at + 1:at + OUTPUT_ROWS + 1])]
            of = lambda values, value_type: pa.array([[values[k] for k in own] for own in held], pa.list_(value_type))
            yield pa.RecordBatch.from_arrays(
                [pa.array([first + int(chosen[own[0]]) for own in held], pa.int64()), pa.array([int(final[own[0]]) for own in held], pa.int32()),
                 pa.array([b"".join(pieces[k] for k in own) for own in held], pa.binary()),
                 of(ids, id_type), of(starts, pa.int32()), of(places, pa.int32())],
                names=["sequence_id", "sequence_length", "content", "doc_ids", "starts", "places"])

    def fill(batches):
        first, size = TaskContext.get().partitionId() << 32, 0
        ids, starts, pieces = [], [], []
        for batch in slices(batches, "text"):
            for doc, text in zip(batch.column("doc_id").to_pylist(), raw(batch, "text")):
                for start in range(0, len(text), longest):
                    ids.append(doc)
                    starts.append(start)
                    pieces.append(text[start:start + longest])
                size += len(text)
            if size >= fill_bytes:
                yield from filled(ids, starts, pieces, first, batch.schema.field("doc_id").type)
                first, size = first + len(pieces), 0
                ids, starts, pieces = [], [], []
        if pieces:
            yield from filled(ids, starts, pieces, first, batch.schema.field("doc_id").type)

    return docs.select("doc_id", "text").mapInArrow(
        fill, f"sequence_id bigint, sequence_length int, content binary, doc_ids array<{kind}>, starts array<int>, places array<int>")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Placement of every document in training sequences."""
    return pack(spark.read.parquet(table_path(source_dir, "documents")))
