"""Removal of long passages that an earlier document already has.

Windows of consecutive words are compared exactly, without shipping every
window. Each window has a minimiser, the smallest code among its short word
sequences. Neighbouring windows mostly share it, so a run of them travels as
one packed piece of text to the bucket of that minimiser, where equal windows
meet. Only minimisers that occur in several documents give buckets at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.relational import join_per_key
from ..session import ship_package
from .frames import landed
from .words import Words, by_size, mix, sequence_codes, sliding_minimum

MINIMISER_WORDS = 10
LAST = (1 << 63) - 1


def _runs(window: int, minimiser: int):
    """Runs of neighbouring windows with one minimiser: bucket, document, first window, windows."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "_text"):
            words = Words(batch["_text"])
            short = mix(sequence_codes(words.codes, minimiser))
            if len(words.codes) < window:
                continue
            smallest = sliding_minimum(short, window - minimiser + 1)
            text_of = np.repeat(np.arange(batch.num_rows), words.counts)
            inside = text_of[: len(smallest)] == text_of[window - 1 :]
            at = np.flatnonzero(inside)
            if not len(at):
                continue
            new = np.ones(len(at), bool)
            new[1:] = (np.diff(at) > 1) | (np.diff(text_of[at]) > 0) | (smallest[at[1:]] != smallest[at[:-1]])
            first = np.flatnonzero(new)
            text = text_of[at[first]]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(smallest[at[first]].view(np.int64)),
                    batch["_doc"].take(pa.array(text)),
                    batch["_copy"].take(pa.array(text)),
                    pa.array((at[first] - words.bounds[text]).astype(np.int32)),
                    pa.array(np.diff(first, append=len(at)).astype(np.int32)),
                ],
                names=["bucket", "_doc", "_copy", "first", "windows"],
            )

    return find


def _slices(batch: pa.RecordBatch) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words of the batch's texts, and for each listed run its row, first word and number of windows."""
    words = Words(batch["_text"])
    runs = batch["_runs"]
    flat = runs.flatten()
    row = np.repeat(np.arange(batch.num_rows), np.asarray(runs.value_lengths().fill_null(0)))
    return words, row, flat.field("first").to_numpy() + words.bounds[row], flat.field("windows").to_numpy()


def _pack(window: int):
    """The text of each run, as it stands in the document."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "_text"):
            words, row, first, windows = _slices(batch)
            ends = np.append(words.starts[1:], 0)
            ends[words.bounds[1:][words.counts > 0] - 1] = words.text_bounds[1:][words.counts > 0]
            low, high = words.starts[first], ends[first + windows + window - 2]
            data = words.data.tobytes()
            yield pa.RecordBatch.from_arrays(
                [
                    batch["_runs"].flatten().field("bucket"),
                    batch["_doc"].take(pa.array(row)),
                    batch["_copy"].take(pa.array(row)),
                    pa.array((first - words.bounds[row]).astype(np.int32)),
                    pa.array([data[a:b] for a, b in zip(low.tolist(), high.tolist())], pa.binary()).cast(pa.string()),
                ],
                names=["bucket", "_doc", "_copy", "first", "packed"],
            )

    return cut


def _repeats(window: int, chunk_rows: int = 4096):
    """Windows of a sorted partition of packed runs that a smaller document has too.

    Whole buckets are gathered until there are ``chunk_rows`` runs. Words are
    replaced by their rank, then runs of 1, 2, 4, ... words by the rank of
    their two halves, so equal ranks mean equal windows.
    """

    def ranks(words: Words) -> np.ndarray:
        rank = np.unique(words.codes, return_inverse=True)[1]
        size = 1
        while size < window:
            step = min(size, window - size)
            pair = rank[: len(rank) - step] * np.int64(len(rank) + 1) + rank[step:]
            rank = np.unique(pair, return_inverse=True)[1]
            size += step
        return rank

    def judge(table: pa.Table) -> pa.RecordBatch:
        words = Words(table["packed"])
        rank = ranks(words)
        row = np.repeat(np.arange(table.num_rows), words.counts)
        at = np.flatnonzero(row[: len(rank)] == row[window - 1 :])
        doc = table["_doc"].to_numpy()[row[at]]
        smallest = np.full(len(rank) + 1, LAST)
        np.minimum.at(smallest, rank[at], doc)
        at = at[doc > smallest[rank[at]]]
        source = pa.array(row[at])
        place = at - words.bounds[row[at]] + table["first"].to_numpy()[row[at]]
        return _joined_up(table["_doc"].take(source), table["_copy"].take(source), place)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) < chunk_rows:
                continue
            table = pa.Table.from_batches(held).combine_chunks()
            buckets = table["bucket"].to_numpy()
            cut = int(np.searchsorted(buckets, buckets[-1]))
            if cut:
                yield judge(table.slice(0, cut))
                held = table.slice(cut).to_batches()
        if held:
            yield judge(pa.Table.from_batches(held).combine_chunks())

    return count


def _joined_up(doc, copy, place: np.ndarray) -> pa.RecordBatch:
    """Neighbouring windows of a document as one row: first window and number of windows."""
    doc, copy = (x.combine_chunks() if isinstance(x, pa.ChunkedArray) else x for x in (doc, copy))
    new = np.ones(len(place), bool)
    new[1:] = (np.diff(place) != 1) | (np.diff(doc.to_numpy()) != 0) | (np.diff(copy.to_numpy()) != 0)
    first = np.flatnonzero(new)
    pick = pa.array(first)
    return pa.RecordBatch.from_arrays(
        [
            doc.take(pick),
            copy.take(pick),
            pa.array(place[first].astype(np.int32)),
            pa.array(np.diff(first, append=len(place)).astype(np.int32)),
        ],
        names=["_doc", "_copy", "first", "windows"],
    )


def _digests(window: int):
    """One row for each window of the listed runs, with two codes of its word sequence."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "_text"):
            words, row, first, windows = _slices(batch)
            one = sequence_codes(words.codes, window)
            two = sequence_codes(mix(words.codes), window)
            inner = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
            at, row = np.repeat(first, windows) + inner, np.repeat(row, windows)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(one[at].view(np.int64)),
                    pa.array(two[at].view(np.int64)),
                    batch["_doc"].take(pa.array(row)),
                    batch["_copy"].take(pa.array(row)),
                    pa.array((at - words.bounds[row]).astype(np.int32)),
                    pa.array(np.ones(len(at), np.int32)),
                ],
                names=["one", "two", "_doc", "_copy", "first", "windows"],
            )

    return find


def _remove(window: int):
    """Texts without the words that the listed runs cover."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "_text"):
            words, row, first, windows = _slices(batch)
            edges = np.zeros(len(words.codes) + 1, np.int64)
            np.add.at(edges, first, 1)
            np.subtract.at(edges, first + windows + window - 1, 1)
            gone = np.cumsum(edges[:-1]) > 0
            gone_in = np.diff(np.append(0, np.cumsum(gone))[words.bounds])
            texts = []
            for i, text in enumerate(batch["_text"].to_pylist()):
                parts = (text or "").encode().split()
                if gone_in[i]:
                    keep = ~gone[words.bounds[i] : words.bounds[i + 1]]
                    parts = [parts[j] for j in np.flatnonzero(keep).tolist()]
                texts.append(b" ".join(parts).decode())
            yield pa.RecordBatch.from_arrays(
                [batch["_doc"], pa.array(words.counts), pa.array(gone_in.astype(np.int64)), pa.array(texts, pa.string())],
                names=["_doc", "n_words", "n_removed", "kept_text"],
            )

    return cut


def remove_repeated_passages(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 50,
    bucket_rows: int = 1_000,
) -> DataFrame:
    """Remove the words that lie in a window of ``window`` words which a smaller document has too.

    Words are what white space (space, tab, line ends, form feed) separates.
    Windows are judged on the input texts, so a passage stays in the smallest
    document that has it and goes everywhere else. Returns the id with
    ``n_words``, ``n_removed`` and ``kept_text``, the kept words joined by one
    space; one row for each input row, other columns are left out.

    A null or empty text has no words. A null id counts as larger than all
    ids. Rows that repeat an id count as one document: they never remove
    anything from each other. An empty table gives an empty result.

    Minimisers that occur more than ``bucket_rows`` times would make one
    bucket too large for a task. Their windows are dealt out one by one under
    a 128-bit digest of the window instead, with the smallest document found
    by a pre-aggregated minimum.
    """
    ship_package(documents.sparkSession)
    texts = documents.select(
        F.col(text_col).alias("_text"),
        F.coalesce(F.col(id_col).cast("bigint"), F.lit(LAST)).alias("_doc"),
        F.xxhash64(text_col).alias("_copy"),
    )
    runs = landed(
        texts.select("_doc", "_copy", "_text").mapInArrow(
            _runs(window, min(MINIMISER_WORDS, window)), "bucket long, _doc long, _copy long, first int, windows int"
        ),
        "window-runs",
    )
    shared = (
        runs.groupBy("bucket")
        .agg(F.min("_doc").alias("low"), F.max("_doc").alias("high"), F.count(F.lit(1)).alias("n"))
        .where("low < high")
        .select("bucket", (F.col("n") > bucket_rows).alias("crowded"))
    )
    wanted = landed(
        join_per_key(runs, shared, ["bucket"])
        .groupBy("_doc", "_copy")
        .agg(
            F.collect_set(F.when(~F.col("crowded"), F.struct("first", "windows", "bucket"))).alias("_packed"),
            F.collect_set(F.when(F.col("crowded"), F.struct("first", "windows", "bucket"))).alias("_single"),
        ),
        "shared-runs",
    )
    located = texts.join(wanted, ["_doc", "_copy"])

    def with_runs(name: str) -> DataFrame:
        return located.where(F.size(name) > 0).select("_doc", "_copy", "_text", F.col(name).alias("_runs"))

    repeated = (
        with_runs("_packed")
        .mapInArrow(_pack(window), "bucket long, _doc long, _copy long, first int, packed string")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_repeats(window), "_doc long, _copy long, first int, windows int")
    )
    single = with_runs("_single").mapInArrow(
        _digests(window), "one long, two long, _doc long, _copy long, first int, windows int"
    )
    earliest = single.groupBy("one", "two").agg(F.min("_doc").alias("earliest"))
    repeated_single = (
        join_per_key(single, earliest, ["one", "two"])
        .where("_doc > earliest")
        .select("_doc", "_copy", "first", "windows")
    )
    removals = (
        repeated.unionByName(repeated_single)
        .groupBy("_doc", "_copy")
        .agg(F.collect_set(F.struct("first", "windows")).alias("_runs"))
    )
    # This join reads the same shuffled texts as the one above.
    kept = texts.join(removals, ["_doc", "_copy"], "left").mapInArrow(
        _remove(window), "_doc long, n_words long, n_removed long, kept_text string"
    )
    id_type = documents.schema[id_col].dataType
    return kept.select(
        F.nullif("_doc", F.lit(LAST)).cast(id_type).alias(id_col), "n_words", "n_removed", "kept_text"
    )
