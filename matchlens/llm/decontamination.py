"""Benchmark passages in training documents, found by winnowing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.relational import join_per_key
from ..session import ship_package
from .bits import bit_table, may_hold
from .frames import landed
from .words import Words, by_size, byte_set, mix, sequence_codes, sliding_minimum

#: ASCII other than digits and letters separates words.
SEPARATORS = byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
GRAM = 5


def _words(texts: pa.Array) -> Words:
    return Words(texts, SEPARATORS, fold_case=True)


def _sized(codes: np.ndarray, length: int) -> np.ndarray:
    """Codes of word sequences that differ between lengths."""
    return mix(codes + np.uint64(length))


def _winnowed(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and value of its fingerprints: the smallest code of short sequences in each window."""
    gram = min(GRAM, window)
    smallest = sliding_minimum(_sized(sequence_codes(words.codes, gram), 0), window - gram + 1)
    text_of = np.repeat(np.arange(len(words.counts)), words.counts)
    if len(words.codes) < window:
        return text_of[:0], smallest[:0]
    text, inside = text_of[: len(smallest)], text_of[: len(smallest)] == text_of[window - 1 :]
    new = np.append(True, (np.diff(smallest) != 0) | (np.diff(text) != 0) | ~inside[:-1])
    keep = inside & new
    return text[keep], smallest[keep]


def _item_prints(window: int):
    """Per item: its fingerprints, the codes of its windows, and their length in words."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "_text"):
            words = _words(batch["_text"])
            text, prints = _winnowed(words, window)
            bounds = np.searchsorted(text, np.arange(batch.num_rows + 1))
            rows = []
            for i, item in enumerate(batch["_item"].to_pylist()):
                own = words.codes[words.bounds[i] : words.bounds[i + 1]]
                if not len(own):
                    continue
                length = min(window, len(own))
                windows = np.unique(_sized(sequence_codes(own, length), length))
                keys = windows if length < window else np.unique(prints[bounds[i] : bounds[i + 1]])
                rows.append((item, length, keys.view(np.int64), windows.view(np.int64)))
            columns = list(zip(*rows)) or [[]] * 4
            kinds = [pa.string(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], names=["item", "length", "prints", "windows"]
            )

    return find


def _fingerprints(window: int, short: list[int], prints, windows):
    """Words of each document, and for those that may share a fingerprint with an item, the windows that may be an item's."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "_text"):
            words = _words(batch["_text"])
            text_of = np.repeat(np.arange(batch.num_rows), words.counts)
            places = {}
            for length in {window, *short}:
                codes, inside = words.windows(length)
                at = np.flatnonzero(inside)
                places[length] = at, _sized(codes[at], length)
            found = [_winnowed(words, window), *((text_of[at], codes) for length, (at, codes) in places.items() if length < window)]
            text, values = (np.concatenate(x) for x in zip(*found))
            known = may_hold(prints.value, values)
            text, values = text[known], values[known]
            likely = np.zeros(batch.num_rows, bool)
            likely[text] = True
            hits = []
            for length, (at, codes) in places.items():
                keep = likely[text_of[at]]
                keep[keep] = may_hold(windows.value, codes[keep])
                hits.append((text_of[at[keep]], at[keep] - words.bounds[text_of[at[keep]]], np.full(np.count_nonzero(keep), length), codes[keep]))
            owner, at, length, codes = (np.concatenate(x) for x in zip(*hits))
            by_text = np.argsort(owner, kind="stable")
            spans = pa.StructArray.from_arrays(
                [pa.array(at[by_text], pa.int32()), pa.array(length[by_text], pa.int32()), pa.array(codes[by_text].view(np.int64))], ["at", "length", "code"]
            )
            in_order = np.argsort(text, kind="stable")
            rows = np.arange(batch.num_rows + 1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["_doc"],
                    batch["_copy"],
                    pa.array(words.counts),
                    pa.ListArray.from_arrays(pa.array(np.searchsorted(text[in_order], rows), pa.int32()), pa.array(values[in_order].view(np.int64))),
                    pa.ListArray.from_arrays(pa.array(np.searchsorted(owner[by_text], rows), pa.int32()), spans),
                ],
                names=["_doc", "_copy", "n_words", "prints", "spans"],
            )

    return find


def _cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of words that lie in a window which an item has."""
    for batch in batches:
        n_hit = []
        for spans, codes in zip(batch["spans"], batch["codes"]):
            at, length, code = (spans.values.field(name).to_numpy() for name in ("at", "length", "code"))
            real = np.isin(code, codes.values.to_numpy())
            change = np.zeros(int((at + length).max()) + 1, np.int64)
            np.add.at(change, at[real], 1)
            np.add.at(change, at[real] + length[real], -1)
            n_hit.append(np.count_nonzero(np.cumsum(change)))
        yield pa.RecordBatch.from_arrays(
            [batch["_doc"], batch["_copy"], pa.array(n_hit, pa.int64()), batch["items"]], names=["_doc", "_copy", "n_hit", "items"]
        )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
) -> DataFrame:
    """Words of each document that lie in a passage it shares with a benchmark item.

    A shared passage is a run of ``window`` words of an item, or the whole of
    a shorter item. Words are runs of digits, ASCII letters in either case,
    and all characters beyond ASCII. Returns one row for each input row: the
    id, ``n_words``, ``n_hit``, ``items``, the ids (as text, sorted) of the
    items found, and ``text_hash``, the XXH64 of the text. Other columns are
    left out.

    Both sides keep the smallest code of 5-word sequences in each window, so a
    shared window always shares a fingerprint. Documents that share one are
    searched for whole windows of items. Texts are read once and never
    shuffled; bit tables of fixed size sort out what no item can have. Items
    are looked up once for all documents that have the same windows.

    Null and empty texts have no words and share nothing. An item without an
    id counts as the id ''. Without documents the result is empty; without
    items nothing is hit.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.select(
        F.col(id_col).alias("_doc"), F.xxhash64(text_col).alias("_copy"), F.col(text_col).alias("_text")
    )
    id_type = documents.schema[id_col].dataType
    items = landed(
        benchmark.select(
            F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("_item"), F.col(item_text_col).alias("_text")
        ).mapInArrow(_item_prints(window), "item string, length int, prints array<long>, windows array<long>"),
        "benchmark-items",
    )
    prints = items.select(F.explode("prints").alias("print")).distinct()
    windows = items.select("item", F.explode("windows").alias("code"))
    short = [r["length"] for r in items.where(F.col("length") < window).select("length").distinct().collect()]
    tables = [spark.sparkContext.broadcast(bit_table(*x)) for x in ((prints, "print"), (windows, "code"))]
    kind = id_type.simpleString()
    found = landed(
        texts.mapInArrow(
            _fingerprints(window, short, *tables),
            f"_doc {kind}, _copy long, n_words long, prints array<long>, spans array<struct<at int, length int, code long>>",
        ),
        "fingerprints",
    )
    likely = found.where(F.size("spans") > 0)
    met = likely.select("_doc", "_copy", F.explode("prints").alias("print")).join(prints, "print", "left_semi").select("_doc", "_copy").distinct()
    codes = F.array_sort(F.array_distinct(F.transform("spans", lambda s: s["code"])))
    near = landed(
        join_per_key(likely, met, ["_doc", "_copy"], "left_semi").withColumn("codes", codes).select("_doc", "_copy", "spans", "codes", F.xxhash64("codes").alias("passage")),
        "meetings",
    )
    passages = near.groupBy("passage").agg(F.min("codes").alias("codes")).select("passage", F.explode("codes").alias("code"))
    owners = windows.groupBy("code").agg(F.collect_set("item").alias("items"))
    listed = passages.join(owners, "code").groupBy("passage").agg(
        F.collect_list("code").alias("codes"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")
    )
    hits = landed(
        join_per_key(near.drop("codes"), listed, ["passage"]).mapInArrow(_cover, f"_doc {kind}, _copy long, n_hit long, items array<string>").distinct(),
        "hits",
    )
    none = F.array().cast("array<string>")
    return join_per_key(found.select("_doc", "_copy", "n_words"), hits, ["_doc", "_copy"], "left").select(
        F.col("_doc").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", none).alias("items"), F.col("_copy").alias("text_hash")
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """Documents that share no passage with a benchmark item; takes the options of ``find_contamination``."""
    found = find_contamination(documents, benchmark, id_col, text_col, **options)
    # Stored first, so that Spark knows how few they are before it shuffles any text.
    hit = landed(found.where("n_hit > 0").select(F.struct(F.col(id_col).alias("id"), "text_hash").alias("_key")), "contaminated")
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))
    rows = documents.select(key.alias("_key"), F.struct(*documents.columns).alias("_row"))
    return rows.join(hit, "_key", "left_anti").select("_row.*")
