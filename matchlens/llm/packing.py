"""Packing tokenised documents into sequences of fixed length."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .frames import landed, numbered
from .words import by_size

END_OF_DOCUMENT = 2
#: How the byte-level vocabularies split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def load_encoding(ranks_path: str) -> tiktoken.Encoding:
    """Byte-level BPE encoding from a file of base64 tokens and their ranks."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def cut_points(n: int, length: int) -> list[int]:
    """Where pieces of ``n`` tokens start: all have ``length`` tokens, but the first may be shorter."""
    return [0, *range(n % length or length, n, length)]


def token_pieces(
    documents: DataFrame,
    ranks_path: str,
    length: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
    token_bytes: int = 4,
) -> DataFrame:
    """Tokenise every text, end it with the end-of-document id, and cut what is longer than ``length``.

    One row for each piece: the id, ``piece`` (from 0), ``start`` (tokens of
    the document before it), ``length`` and ``ids``, the token ids as
    little-endian unsigned integers of ``token_bytes`` bytes. A null text is empty and gives
    one piece with the end-of-document id alone. ``ranks_path`` must be
    readable on every executor.
    """
    ship_package(documents.sparkSession)
    kind = documents.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_path)
        for batch in by_size(batches, "_text"):
            rows = []
            for i, text in enumerate(batch["_text"].to_pylist()):
                ids = np.array([*encoding.encode_ordinary(text or ""), END_OF_DOCUMENT], f"<u{token_bytes}")
                starts = cut_points(len(ids), length)
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    rows.append((i, piece, a, b - a, ids[a:b].tobytes()))
            row, *columns = zip(*rows)
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch["_id"].take(pa.array(row)), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                names=["_id", "piece", "start", "length", "ids"],
            )

    return (
        documents.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
        .mapInArrow(cut, f"_id {kind}, piece int, start long, length long, ids binary")
        .withColumnRenamed("_id", id_col)
    )


def patterns(length: int) -> np.ndarray:
    """All ways to fill a sequence with one, two or three lengths, largest first; 0 stands for none."""
    a, b = np.meshgrid(np.arange(1, length + 1), np.arange(length + 1), indexing="ij")
    c = length - a - b
    fits = (c >= 0) & (a >= b) & (b >= c)
    return np.stack([a[fits], b[fits], c[fits]], 1)


def fit_repeats(counts: np.ndarray, rounds: int = 600) -> tuple[np.ndarray, np.ndarray]:
    """Patterns and how often to use each, by non-negative least squares on the histogram of lengths.

    ``counts[n]`` is the number of pieces with ``n`` tokens. Short pieces
    weigh less, as they fit into the gaps that are left. Accelerated
    projected gradient steps solve it; a pattern is three entries of the
    matrix, so products are sums over three lookups.
    """
    ways = patterns(len(counts) - 1)
    weight = np.arange(len(counts)) / (len(counts) - 1) + 0.05
    weight[0] = 0
    scale = max(1.0, counts.max())
    target = weight * counts / scale

    def times(x: np.ndarray) -> np.ndarray:
        return weight * np.bincount(ways.ravel(), np.repeat(x, 3), len(counts))

    def back(r: np.ndarray) -> np.ndarray:
        return (weight * r)[ways].sum(1)

    probe = np.ones(len(ways))
    for _ in range(30):  # power iteration for the step size
        probe = back(times(probe / np.linalg.norm(probe)))
    step = 0.9 / np.linalg.norm(probe)
    x, ahead, speed = np.zeros(len(ways)), np.zeros(len(ways)), 1.0
    for _ in range(rounds):
        new = np.maximum(0, ahead - step * back(times(ahead) - target))
        faster = (1 + np.sqrt(1 + 4 * speed * speed)) / 2
        ahead, x, speed = new + (speed - 1) / faster * (new - x), new, faster
    return ways, x * scale


def plan_sequences(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Contents of all sequences as (lengths, repeats), for a histogram of piece lengths.

    The fitted repeats are rounded and used as far as pieces are left, most
    used patterns first. The residual is packed best-fit, longest first. Both
    work on counts, so the effort depends on ``len(counts)`` and not on the
    number of pieces.
    """
    left, total = counts.astype(np.int64).copy(), len(counts) - 1
    plan: list[tuple[tuple[int, ...], int]] = [((total,), int(left[total]))] if left[total] else []
    left[total] = 0
    if left.any():
        ways, repeats = fit_repeats(left)
        repeats = np.rint(repeats).astype(np.int64)
        for i in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
            way = tuple(int(n) for n in ways[i] if n)
            n = min(int(repeats[i]), *(int(left[k]) // way.count(k) for k in way))
            if n > 0:
                plan.append((way, n))
                for k in way:
                    left[k] -= n
    # Open sequences by room left, each entry with how many there are.
    room: list[dict[tuple[int, ...], int]] = [{} for _ in range(total + 1)]
    for size in range(total, 0, -1):
        waiting, at = int(left[size]), size
        while waiting and at <= total:
            if not room[at]:
                at += 1
                continue
            way, n = room[at].popitem()
            used = min(n, waiting)
            waiting -= used
            if n > used:
                room[at][way] = n - used
            grown = (*way, size)
            room[at - size][grown] = room[at - size].get(grown, 0) + used
        if waiting:
            fit = total // size
            full, rest = divmod(waiting, fit)
            for n, times in ((fit, full), (rest, 1)):
                if n and times:
                    way = (size,) * n
                    room[total - n * size][way] = room[total - n * size].get(way, 0) + times
    return plan + [entry for ways_left in room for entry in ways_left.items()]


def _places(plan: list[tuple[tuple[int, ...], int]], lengths: int) -> tuple[np.ndarray, ...]:
    """For runs of pieces of one length, in order: first key, first sequence, and offset in the sequence."""
    used, rows, sequence = np.zeros(lengths, np.int64), [], 0
    for way, n in plan:
        offset = 0
        for size in way:
            rows.append(((size << 44) + int(used[size]), sequence, offset))
            used[size] += n
            offset += size
        sequence += n
    return tuple(np.array(x, np.int64) for x in zip(*sorted(rows))) if rows else (np.zeros(0, np.int64),) * 3


def pack(pieces: DataFrame, length: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``length`` tokens, using few sequences.

    Only the number of pieces of each length reaches the driver. There it
    gives a plan of patterns, each a few lengths that fill a sequence, and how
    often to use them. The pieces of one length are numbered over the whole
    cluster, and the number says which place of the plan a piece takes.
    ``pieces`` should be a stored table, as it is read twice.
    """
    spark = pieces.sparkSession
    ship_package(spark)
    counts = np.zeros(length + 1, np.int64)
    for size, n in pieces.groupBy("length").count().collect():
        counts[size] = n
    places = spark.sparkContext.broadcast(_places(plan_sequences(counts), length + 1))
    ranked = numbered(pieces.drop("sequence_id", "offset"), "length", [F.xxhash64(*pieces.columns)], "_rank")

    def put(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, sequence, offset = places.value
        for batch in batches:
            key = (batch["length"].to_numpy() << 44) + batch["_rank"].to_numpy()
            at = np.searchsorted(first, key, "right") - 1
            columns = [c for c, n in zip(batch.columns, batch.schema.names) if n != "_rank"]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(sequence[at] + key - first[at]), pa.array(offset[at])],
                names=[*(n for n in batch.schema.names if n != "_rank"), "sequence_id", "offset"],
            )

    added = {"sequence_id": F.lit(0).cast("bigint"), "offset": F.lit(0).cast("bigint")}
    return ranked.mapInArrow(put, ranked.limit(0).drop("_rank").withColumns(added).schema)


def default_ranks_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def pack_documents(documents: DataFrame, ranks_path: str | None = None, length: int = 1024) -> DataFrame:
    """Place of every piece of every document, with the CRC-32 of its token ids instead of the ids."""
    pieces = token_pieces(documents, ranks_path or default_ranks_path(), length)
    return pack(landed(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "token-pieces"), length)


def _widened(token_bytes: int):
    """Token ids with 32 bits each."""

    def widen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.frombuffer(x.as_buffer(), f"<u{token_bytes}").astype("<u4").tobytes() for x in batch["ids"]]
            yield batch.set_column(batch.schema.get_field_index("ids"), "ids", pa.array(ids, pa.binary()))

    return widen


def training_sequences(
    documents: DataFrame, ranks_path: str | None = None, length: int = 1024, id_col: str = "doc_id", token_bytes: int = 2
) -> DataFrame:
    """Packed sequences ready for training.

    One row for each sequence: ``sequence_id``, ``length``, ``ids`` (token ids
    as little-endian unsigned 32-bit integers) and ``parts``, the document,
    piece, offset and length of everything in it, in order.

    On the way, ids take ``token_bytes`` bytes each. Two are enough for
    vocabularies of up to 65,536 tokens; larger ones raise an error and need 4.
    Equal documents are packed each for itself, null texts as an empty document,
    and an empty table gives no sequence. Very long texts are cut like others.
    """
    pieces = landed(
        token_pieces(documents, ranks_path or default_ranks_path(), length, id_col, token_bytes=token_bytes).withColumn(
            "_piece", F.monotonically_increasing_id()
        ),
        "token-pieces",
    )
    placed = pack(pieces.select("_piece", "length"), length).drop("length")
    part = F.struct("offset", "length", id_col, "piece", "ids")
    joined = F.aggregate("_parts", F.lit(b""), lambda ids, p: F.concat(ids, p["ids"]))
    sequences = (
        pieces.join(placed, "_piece")
        .groupBy("sequence_id")
        .agg(F.array_sort(F.collect_list(part)).alias("_parts"), F.sum("length").alias("length"))
        .select("sequence_id", "length", joined.alias("ids"), F.transform("_parts", lambda p: p.dropFields("ids")).alias("parts"))
    )
    return sequences.mapInArrow(_widened(token_bytes), sequences.schema)
