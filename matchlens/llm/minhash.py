"""Near-duplicate documents by MinHash signatures, a multi-index join, and a check on full shingle sets."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import linked_components
from ..operators.relational import join_per_key
from ..session import ship_package
from .bits import bit_table, may_hold
from .frames import landed
from .words import Words, by_size, mix, sequence_codes

#: Values of 8 bits in a signature.
VALUES = 64
#: Near signatures differ in this many values at most. Documents with a similarity of 0.85 differ in 9.6 on
#: average, and in more than 21 once in 10,000 pairs.
MAX_ERRORS = 21
#: With 11 chunks, one has at most one error where the whole has at most 21.
CHUNKS = np.array_split(np.arange(VALUES), MAX_ERRORS // 2 + 1)
FACTORS = mix(np.arange(1, VALUES + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array, shingle: int = 5) -> Iterator[np.ndarray]:
    """Distinct codes of each text's word shingles, sorted.

    ASCII capitals count as small letters; white space separates words. A
    text of fewer words is one shingle; a text without words has none.
    """
    words = Words(texts, fold_case=True)
    codes = mix(sequence_codes(words.codes, shingle) + np.uint64(shingle))
    for start, stop in zip(words.bounds[:-1], words.bounds[1:]):
        n = int(stop - start)
        if n >= shingle:
            yield np.unique(codes[start : stop - shingle + 1])
        elif n:
            yield mix(sequence_codes(words.codes[start:stop], n) + np.uint64(n))
        else:
            yield codes[:0]


def signature(codes: np.ndarray) -> np.ndarray:
    """Eight bits of the smallest shingle code under each of 64 orders."""
    least = np.full(VALUES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(codes), 1 << 12):
        least = np.minimum(least, (codes[at : at + (1 << 12), None] * FACTORS).min(0))
    return mix(least).astype(np.uint8)


def _set_id(codes: np.ndarray) -> int:
    """The same for equal sets only, but for 64-bit collisions."""
    return int(mix(np.array([codes.sum(dtype=np.uint64) + np.uint64(len(codes))]))[0].view(np.int64))


def _signatures(shingle: int) -> Callable:
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "_text"):
            rows = [(len(s), _set_id(s) if len(s) else None, signature(s).tobytes() if len(s) else None) for s in shingle_sets(batch["_text"], shingle)]
            size, number, sign = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch["_id"], pa.array(size, pa.int64()), pa.array(number, pa.int64()), pa.array(sign, pa.binary())],
                names=["_id", "n_shingles", "set_id", "signature"],
            )

    return compute


def _chunk_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each chunk of a signature and each error allowed in it: a key of the values that are left."""
    salts = mix(np.arange(VALUES, dtype=np.uint64) << np.uint64(32))
    for batch in batches:
        values = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint8).reshape(-1, VALUES)
        codes = mix(values.astype(np.uint64) + salts)
        keys = np.concatenate([mix(codes[:, c].sum(1, keepdims=True) - codes[:, c] + salts[c]) for c in CHUNKS], 1)
        yield pa.RecordBatch.from_arrays(
            [batch["set_id"].take(pa.array(np.repeat(np.arange(len(keys)), VALUES))), pa.array(keys.ravel().view(np.int64))],
            names=["set_id", "key"],
        )


def _spanning_links(near: Callable[[int, np.ndarray], np.ndarray], count: int) -> Iterator[tuple[int, int]]:
    """Links that join all near members of a group directly or through others; ``near(i, others)`` tells which are near."""
    waiting, reached = np.arange(count), []
    while len(waiting):
        if not reached:
            reached, waiting = [int(waiting[0])], waiting[1:]
        at = reached.pop()
        hit = near(at, waiting)
        for other in waiting[hit]:
            yield at, int(other)
        reached.extend(map(int, waiting[hit]))
        waiting = waiting[~hit]


def _link_batch(groups: pa.Array, near_of: Callable[[pa.StructArray], Callable]) -> pa.RecordBatch:
    links = set()
    for group in groups:
        members = group.values
        ids = members.field("set_id").to_numpy()
        links.update((min(ids[a], ids[b]), max(ids[a], ids[b])) for a, b in _spanning_links(near_of(members), len(ids)) if ids[a] != ids[b])
    a, b = zip(*links) if links else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def _near_signatures(members: pa.StructArray) -> Callable:
    values = np.frombuffer(b"".join(members.field("signature").to_pylist()), np.uint8).reshape(-1, VALUES)
    return lambda at, others: (values[others] != values[at]).sum(1) <= MAX_ERRORS


def _near_sets(similarity: int) -> Callable:
    def near_of(members: pa.StructArray) -> Callable:
        sets = members.field("shingles")
        sizes = sets.value_lengths().to_numpy().astype(np.int64)
        values, codes = np.unique(sets.flatten().to_numpy(), return_inverse=True)
        starts = np.append(0, np.cumsum(sizes))
        marked = np.zeros(len(values), bool)

        def near(at: int, others: np.ndarray) -> np.ndarray:
            hit = np.zeros(len(others), bool)
            # Sets whose sizes are too far apart can't be near.
            close = np.flatnonzero(100 * np.minimum(sizes[others], sizes[at]) >= similarity * np.maximum(sizes[others], sizes[at]))
            if not len(close):
                return hit
            own = codes[starts[at] : starts[at + 1]]
            marked[own] = True
            picked = others[close]
            ends = np.cumsum(sizes[picked])
            where = np.arange(ends[-1]) + np.repeat(starts[picked] - ends + sizes[picked], sizes[picked])
            common = np.add.reduceat(marked[codes[where]], ends - sizes[picked], dtype=np.int64)
            marked[own] = False
            hit[close] = 100 * common >= similarity * (sizes[picked] + sizes[at] - common)
            return hit

        return near

    return near_of


def _linked(near_of: Callable) -> Callable:
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _link_batch(batch["near"], near_of)

    return link


def _in_blocks(rows: DataFrame, group: str, member: list[str]) -> DataFrame:
    """Members of each group in ``near``; a group of several ``blocks`` gives one row for each two of them."""
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (
        rows.select(group, *member, block.alias("block"), other.alias("other"))
        .groupBy(group, F.least("block", "other"), F.greatest("block", "other"))
        .agg(F.array_sort(F.collect_list(F.struct(*member))).alias("near"))  # two blocks at most
        .select("near")
    )


def signature_links(signatures: DataFrame, block_rows: int = 5_000) -> DataFrame:
    """Links ``a``-``b`` that join all sets whose signatures differ in 21 values or fewer.

    ``signatures`` has distinct ``set_id`` and their ``signature``. Each
    signature is cut into 11 chunks. Two near ones have a chunk with at most
    one error, so each is listed under every chunk with any one value left
    out. What meets in such a list is compared in whole. A list gives only as
    many links as it takes to join its near members, and one of more than
    ``block_rows`` is compared block by block.
    """
    keys = landed(signatures.mapInArrow(_chunk_keys, "set_id long, key long"), "signature-keys")
    shared = landed(
        keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key", F.ceil(F.col("n") / block_rows).alias("blocks")),
        "shared-keys",
    )
    meeting = join_per_key(keys, shared, ["key"]).join(signatures, "set_id")
    # Near documents meet under many keys; the same company is compared once.
    lists = _in_blocks(meeting, "key", ["set_id", "signature"]).distinct()
    return lists.mapInArrow(_linked(_near_signatures), "a long, b long").distinct()


def near_duplicate_sets(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 5,
    similarity: int = 85,
    block_shingles: int = 500_000,
) -> DataFrame:
    """Near-duplicate group of every document, by the share of word shingles in common.

    Two documents are linked when the shingles that both have are at least
    ``similarity`` percent of those that either has. Returns one row for each
    input row: the id, ``n_shingles`` (distinct ones), ``component_id``, the
    smallest id that links lead to, and ``kept``, true for the document that
    has it. Other columns are left out.

    Signatures only say which documents may be near (see
    ``signature_links``). Every link is confirmed on the full sets: documents
    joined by near signatures are compared in one place, those of a large
    group block by block.

    A text of fewer words than a shingle is one shingle. Null texts and texts
    without words have none and are linked with nothing. A null id never names
    a group unless all its ids are null. Repeated rows and equal texts cost
    one set, however many there are.
    """
    spark = documents.sparkSession
    ship_package(spark)
    id_type = documents.schema[id_col].dataType.simpleString()
    texts = documents.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    prints = landed(texts.mapInArrow(_signatures(shingle), f"_id {id_type}, n_shingles long, set_id long, signature binary"), "signatures")
    sets = landed(
        prints.where("set_id is not null").groupBy("set_id").agg(
            F.min("_id").alias("first"), F.min("signature").alias("signature"), F.min("n_shingles").alias("n_shingles")
        ),
        "distinct-sets",
    )
    likely = landed(linked_components(signature_links(sets.select("set_id", "signature"))).withColumnRenamed("node", "set_id"), "likely-groups")
    # One document stands for all that have the same set.
    mark = F.xxhash64("first").bitwiseXOR(F.col("set_id")).alias("mark")
    bits = spark.sparkContext.broadcast(bit_table(sets.join(likely, "set_id").select(mark), "mark"))

    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "_text"):
            sets_here = list(shingle_sets(batch["_text"], shingle))
            numbers = np.array([_set_id(s) for s in sets_here], np.int64)
            picked = np.flatnonzero(may_hold(bits.value, numbers ^ batch["_hash"].to_numpy()))
            number, codes = numbers[picked], [sets_here[i].view(np.int64) for i in picked]
            yield pa.RecordBatch.from_arrays([pa.array(number, pa.int64()), pa.array(codes, pa.list_(pa.int64()))], names=["set_id", "shingles"])

    total = sets.join(likely, "set_id").groupBy("label").agg(F.ceil(F.sum("n_shingles") / block_shingles).alias("blocks"))
    members = join_per_key(likely, total, ["label"])
    full = texts.select(F.xxhash64("_id").alias("_hash"), "_text").mapInArrow(wanted, "set_id long, shingles array<long>")
    links = _in_blocks(full.join(members, "set_id"), "label", ["set_id", "shingles"]).mapInArrow(_linked(_near_sets(similarity)), "a long, b long")
    groups = linked_components(landed(links.distinct(), "near-sets")).withColumnRenamed("node", "set_id")
    labelled = sets.select("set_id", "first").join(groups, "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
    smallest = labelled.groupBy("label").agg(F.min("first").alias("component_id"))
    component = join_per_key(labelled, smallest, ["label"]).select("set_id", "component_id")
    return join_per_key(prints, component, ["set_id"], "left").select(
        F.col("_id").alias(id_col),
        "n_shingles",
        F.when(F.col("set_id").isNull(), F.col("_id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
