"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import linked_components
from ..operators.relational import join_per_key
from ..session import ship_package
from .frames import landed

SEED = 42


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """64-bit SimHash of a text: a bit is set when over half the shingle hashes have it.

    ASCII capitals count as small letters; white space separates words. A
    text of fewer words than a shingle is one shingle; without words the
    fingerprint is 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    n = max(1, len(words) - shingle + 1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.append(0, ends[:-1])[:n].tolist()
    stops = (ends[min(shingle, len(words)) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    totals = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 14):
        part = zip(starts[at : at + (1 << 14)], stops[at : at + (1 << 14)])
        hashes = np.array([digest(joined[a:b], SEED) for a, b in part], ">u8")
        totals += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * totals > n).tobytes(), "big")


def _fingerprints(shingle: int):
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle) for t in batch["_text"]], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch["_id"], pa.array(values.view(np.int64)), batch["text_hash"]], names=["_id", "print", "text_hash"]
            )

    return compute


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _balls(bits: int, radius: int) -> list[int]:
    """All patterns of at most ``radius`` set bits."""
    return [_signed(sum(1 << b for b in flips)) for r in range(radius + 1) for flips in combinations(range(bits), r)]


def _spanning_links(max_bits: int):
    """Links that join the near members of each group directly or through others, one fewer than they are."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [np.zeros((0, 2), np.int64)]
            for group in batch["near"]:
                waiting = np.unique(group.values.to_numpy())
                reached: list[int] = []
                while len(waiting):
                    if not reached:
                        reached, waiting = [waiting[0]], waiting[1:]
                    at = reached.pop()
                    near = np.bitwise_count(waiting.view(np.uint64) ^ at.view(np.uint64)) <= max_bits
                    found = waiting[near]
                    pairs.append(np.stack([np.full(len(found), at), found], 1))
                    reached.extend(found)
                    waiting = waiting[~near]
            a, b = np.concatenate(pairs).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return link


def lookup_plan(total: int, max_bits: int = 4, segments: int = 3) -> tuple[list[tuple[int, int]], list[list[int]], int]:
    """Segments of a fingerprint, the patterns to look up in each, and how many lookups make a bucket crowded.

    The lookups of one fingerprint don't depend on ``total``, the number of
    fingerprints. A bucket is crowded when it has several times the lookups
    that even fingerprints would give it.
    """
    edges = [64 * i // segments for i in range(segments + 1)]
    places = list(zip(edges, edges[1:]))
    # If every table missed, the distance would be at least the sum of (radius + 1).
    radius = [max_bits // segments - (i > max_bits % segments) for i in range(segments)]
    balls = [_balls(high - low, r) if r >= 0 else [] for (low, high), r in zip(places, radius)]
    return places, balls, max(50, 4 * total * max(map(len, balls)) >> (64 // segments))


def fingerprint_links(
    prints: DataFrame, max_bits: int = 4, bucket_rows: int | None = None, block_rows: int = 20_000
) -> DataFrame:
    """Links ``a``-``b`` that join all fingerprints at ``max_bits`` or fewer differing bits.

    ``prints`` has distinct 64-bit values in ``print``. Their bits are cut
    into segments, and each segment has a table of the fingerprints by its
    value. Two near fingerprints have a segment in which they differ in few
    bits, so each one looks up the small Hamming ball around its own value
    in every table and checks the whole distance of what it finds.

    A value that more than ``bucket_rows`` fingerprints look up (by default as
    in ``lookup_plan``) would give all pairs of a large group of near copies. Such a bucket is compared inside
    tasks instead, and gives only as many links as it takes to join its near
    members. Beyond ``block_rows`` it is cut into blocks, and each pair of
    blocks is a task's group of its own.
    """
    places, patterns, expected = lookup_plan(prints.count(), max_bits)
    bucket_rows = bucket_rows or expected
    keys, balls = [], []
    for i, ((low, high), flipped) in enumerate(zip(places, patterns)):
        value = F.shiftrightunsigned("print", low).bitwiseAND(F.lit((1 << (high - low)) - 1))
        keys.append(F.struct(F.lit(i).alias("segment"), value.alias("value")))
        for flips in flipped:
            near = value.bitwiseXOR(F.lit(flips).cast("bigint"))
            balls.append(F.struct(F.lit(i).alias("segment"), near.alias("value")))
    table = prints.select("print", F.explode(F.array(*keys)).alias("at")).select("print", "at.*")
    lookups = prints.select("print", F.explode(F.array(*balls)).alias("at")).select("print", "at.*")
    bucket = ["segment", "value"]
    crowded = landed(
        lookups.groupBy(*bucket)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > bucket_rows)
        .select(*bucket, F.ceil(F.col("n") / block_rows).cast("int").alias("blocks")),
        "crowded-buckets",
    )
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    direct = (
        lookups.withColumnRenamed("print", "a")
        .join(table.join(crowded, bucket, "left_anti").withColumnRenamed("print", "b"), bucket)
        .where((F.col("a") != F.col("b")) & (distance <= max_bits))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    )
    block = F.pmod(F.xxhash64("print"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    within = (
        lookups.join(crowded, bucket)
        .select(*bucket, "print", block.alias("block"), other.alias("other"))
        .groupBy(*bucket, F.least("block", "other"), F.greatest("block", "other"))
        .agg(F.collect_list("print").alias("near"))  # two blocks at most
        .select("near")
        .mapInArrow(_spanning_links(max_bits), "a long, b long")
    )
    return direct.unionByName(within).distinct()


def near_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, max_bits: int = 4
) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Documents are linked when their SimHash fingerprints (see
    ``fingerprint``) differ in at most ``max_bits`` bits. Returns one row for
    each input row: the id, ``fingerprint`` (16 hexadecimal digits),
    ``component_id``, the smallest id that links lead to, the document's own
    included, ``group``, a number for the component, and ``text_hash``, the
    XXH64 of the text. Other columns are left out.

    Null, empty and blank texts have fingerprint 0 and are linked like any
    other. A null id gets a group but never names one, unless the whole group
    has none; then ``component_id`` is null. Equal texts cost one fingerprint
    in the search, however many copies there are.
    """
    ship_package(documents.sparkSession)
    id_type = documents.schema[id_col].dataType.simpleString()
    prints = landed(
        documents.select(
            F.col(id_col).alias("_id"), F.col(text_col).alias("_text"), F.xxhash64(text_col).alias("text_hash")
        ).mapInArrow(
            _fingerprints(shingle), f"_id {id_type}, print long, text_hash long"
        ),
        "fingerprints",
    )
    distinct = landed(prints.groupBy("print").agg(F.min("_id").alias("_first")), "distinct-fingerprints")
    groups = linked_components(fingerprint_links(distinct.select("print"), max_bits))
    labelled = distinct.join(groups.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "label", F.coalesce("label", "print")
    )
    smallest = labelled.groupBy("label").agg(F.min("_first").alias("component_id"))
    component = join_per_key(labelled, smallest, ["label"]).select("print", "component_id", F.col("label").alias("group"))
    return join_per_key(prints, component, ["print"]).select(
        F.col("_id").alias(id_col),
        F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        "component_id",
        "group",
        "text_hash",
    )


def drop_near_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, max_bits: int = 4
) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, with all its columns.

    Ids that are null come last, and of rows with equal id and text one stays.
    """
    found = near_duplicates(documents, id_col, text_col, shingle, max_bits)
    first = F.min(F.struct(F.col(id_col).isNull().alias("none"), F.col(id_col).alias("id"), "text_hash"))
    chosen = found.groupBy("group").agg(first.alias("first")).select(F.struct("first.id", "first.text_hash").alias("_key"))
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))
    rows = documents.select(key.alias("_key"), F.struct(*documents.columns).alias("_row"))
    return rows.join(chosen, "_key", "left_semi").dropDuplicates(["_key"]).select("_row.*")
