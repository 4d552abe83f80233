"""Packing of tokenized documents into training sequences by best-fit decreasing.

Documents are cut into full windows of ``length`` tokens; what is left of each
is packed, longest first, into the open sequence with the least room that still
holds it.  Pieces are dealt out by a hash to groups of about ``GROUP_BYTES`` of text,
so that each task packs a bounded amount and groups are packed in
parallel; a group leaves at most a few sequences partly filled.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationpulse.sources.tables import read_table

GROUP_BYTES = 16 << 20
#: What a document counts for beside its text, so that empty ones fill groups too.
ROW_BYTES = 1 << 10
#: How the vocabulary's texts are split before byte pairs are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_encoders: dict[str, object] = {}


def _encoder(ranks_file: str):
    """The tokenizer of a rank file, read once for each Python worker."""
    if ranks_file not in _encoders:
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        _encoders[ranks_file] = tiktoken.Encoding(
            "ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={"<|endoftext|>": len(ranks)})
    return _encoders[ranks_file]


def token_ids(text: str | None, ranks_file: str) -> list[int]:
    """The ids of a text; none for null.

    The fast tokenizer gives up on very long runs of white space.  Such texts are encoded with
    the same vocabulary's ``.json`` file, which lies beside the rank file.
    """
    if text is None:
        return []
    try:
        return _encoder(ranks_file).encode(text, allowed_special="all")
    except ValueError:
        vocabulary = os.path.splitext(ranks_file)[0] + ".json"
        if vocabulary not in _encoders:
            from tokenizers import Tokenizer

            _encoders[vocabulary] = Tokenizer.from_file(vocabulary)
        return _encoders[vocabulary].encode(text, add_special_tokens=False).ids


def token_pieces(docs: DataFrame, ranks_file: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Cut each document's tokens and a closing ``end_id`` into pieces of at most ``length``.

    Returns ``doc_id, start, length, doc_tokens, ids``; ``ids`` holds the piece's
    ids as little-endian unsigned 32-bit numbers.  A null text counts as empty
    and gives one piece with ``end_id`` alone.  Rows without a ``doc_id`` and repeated rows are cut like all others.
    """
    names = ["doc_id", "start", "length", "doc_tokens", "ids"]
    kinds = pa.schema(list(zip(names, [pa.int64()] * 4 + [pa.binary()], strict=True)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = []
                part = batch.slice(at, 500)
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"], strict=True):
                    ids = np.array([*token_ids(text.as_py(), ranks_file), end_id], "<u4")
                    rows += [(doc_id, s, min(length, len(ids) - s), len(ids), ids[s : s + length].tobytes())
                             for s in range(0, len(ids), length)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k.type) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], schema=kinds)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, start long, length long, doc_tokens long, ids binary")


def best_fit(sizes: list[int], length: int) -> list[tuple[int, int]]:
    """Sequence number and offset of each piece; ``sizes`` must be in decreasing order.

    A segment tree over the capacities 0 to ``length`` marks those with an open
    sequence, so the tightest fit is found in a logarithmic number of steps.
    """
    leaves = 1 << length.bit_length()
    open_at: list[list[int]] = [[] for _ in range(length + 1)]
    marked = bytearray(2 * leaves)

    def mark(capacity: int, value: int) -> None:
        node = capacity + leaves
        marked[node] = value
        while node > 1:
            node >>= 1
            marked[node] = marked[2 * node] | marked[2 * node + 1]

    def tightest(size: int) -> int:
        """The least capacity of at least ``size`` with an open sequence, or -1."""
        node = size + leaves
        if marked[node]:
            return size
        while node > 1:
            if not node & 1 and marked[node + 1]:
                node += 1
                while node < leaves:
                    node = 2 * node + (not marked[2 * node])
                return node - leaves
            node >>= 1
        return -1

    placed, sequences = [], 0
    for size in sizes:
        room = tightest(size)
        if room < 0:
            sequence, room = sequences, length
            sequences += 1
        else:
            sequence = open_at[room].pop()
            if not open_at[room]:
                mark(room, 0)
        placed.append((sequence, length - room))
        if room > size:
            open_at[room - size].append(sequence)
            mark(room - size, 1)
    return placed


def _bucketed(pieces: DataFrame, groups: int) -> DataFrame:
    return pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)).cast("int"))


def _packed(group: pa.Table, length: int) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """The pieces of a group, longest first, with the sequence and offset of each."""
    group = group.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
    placed = np.array(best_fit(group["length"].to_pylist(), length), np.int64).reshape(-1, 2)
    return group, placed[:, 0] + (group["bucket"][0].as_py() << 32), placed[:, 1]


def assign_sequences(pieces: DataFrame, groups: int, length: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces, which need ``doc_id, start, length``."""
    def pack(group: pa.Table) -> pa.Table:
        group, sequence, offset = _packed(group, length)
        return group.drop_columns("bucket").append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    kinds = ", ".join(f"{name} {kind}" for name, kind in pieces.dtypes)
    return _bucketed(pieces, groups).groupBy("bucket").applyInArrow(pack, f"{kinds}, sequence_id long, offset long")


def packed_sequences(docs: DataFrame, ranks_file: str, length: int = 2048) -> DataFrame:
    """Training sequences: ``sequence_id, tokens``, and for each piece in them its ``doc_ids``, ``starts`` and ``lengths``."""
    def build(group: pa.Table) -> pa.Table:
        group, sequence, offset = _packed(group, length)
        order = np.lexsort((offset, sequence))
        group, sequence = group.take(order), sequence[order]
        first = np.flatnonzero(np.diff(sequence, prepend=-1))
        pieces = np.append(first, len(sequence)).astype("i4")
        sizes = np.append(0, np.cumsum(group["length"].to_numpy()))
        tokens = np.frombuffer(b"".join(group["ids"].to_pylist()), "<u4").astype("i4")

        def lists(ends: np.ndarray, values: pa.Array) -> pa.Array:
            return pa.ListArray.from_arrays(pa.array(ends.astype("i4")), values)

        return pa.table({
            "sequence_id": sequence[first], "tokens": lists(sizes[pieces], pa.array(tokens)),
            "doc_ids": lists(pieces, group["doc_id"].combine_chunks()), "starts": lists(pieces, group["start"].combine_chunks()),
            "lengths": lists(pieces, group["length"].combine_chunks())})

    return _bucketed(token_pieces(docs, ranks_file, length), group_count(docs)).groupBy("bucket").applyInArrow(
        build, "sequence_id long, tokens array<int>, doc_ids array<long>, starts array<long>, lengths array<long>")


def group_count(docs: DataFrame) -> int:
    """Groups for these documents, by the size of their texts."""
    size = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES)
    return (docs.agg(size).first()[0] or 0) // GROUP_BYTES + 1


def ranks_path() -> str:
    """The 50,000-entry byte-level vocabulary in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2048 tokens, with a checksum of its ids."""
    docs = read_table(spark, folder, "documents")
    pieces = token_pieces(docs, ranks_path()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return assign_sequences(pieces, group_count(docs))
