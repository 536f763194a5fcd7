"""Quality rules for documents, judged together with the hosts that they come from."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.relational import join_per_key
from ..session import ship_package
from .frames import landed
from .words import WHITE_SPACE, Words, by_size, byte_set, mix

SYMBOLS = "#*$%&|<>"
REPEAT_WORDS = 8
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _per_text(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(marks, dtype=np.int64))[bounds])


def _repeated_words(words: Words) -> np.ndarray:
    """Words of each text that lie in a window which the text has more than once."""
    codes, inside = words.windows(REPEAT_WORDS)
    at = np.flatnonzero(inside)
    text_of = np.repeat(np.arange(len(words.counts)), words.counts)[at]
    keys = codes[at] ^ mix(text_of.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    same = np.diff(keys[order]) == 0
    repeated = np.zeros(len(at), bool)
    repeated[order] = np.append(same, False) | np.append(False, same) if len(at) else False
    edges = np.zeros(len(words.codes) + 1, np.int64)
    edges[at[repeated]] += 1
    edges[at[repeated] + REPEAT_WORDS] -= 1
    return _per_text(np.cumsum(edges[:-1]) > 0, words.bounds)


def _repeated_lines(texts: pa.Array, words: Words) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line of it."""
    lines = Words(texts, byte_set((0x0A, 0x0A)))
    first_word = np.searchsorted(words.starts, lines.starts)
    with_word = np.diff(first_word, append=len(words.starts)) > 0
    text_of = np.repeat(np.arange(len(lines.counts)), lines.counts)[with_word]
    keys = lines.codes[with_word] ^ mix(text_of.astype(np.uint64) + np.uint64(1))
    distinct = text_of[np.unique(keys, return_index=True)[1]]
    n = len(lines.counts)
    return np.bincount(text_of, minlength=n) - np.bincount(distinct, minlength=n)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in by_size(batches, "_text"):
        words = Words(batch["_text"])
        characters = ~WHITE_SPACE[words.data] & ((words.data & 0xC0) != 0x80)
        symbols = byte_set(*[(ord(c), ord(c)) for c in SYMBOLS])[words.data]
        measures = [
            words.counts,
            _per_text(characters, words.text_bounds),
            _per_text(symbols, words.text_bounds),
            _repeated_lines(batch["_text"], words),
            _repeated_words(words),
        ]
        yield pa.RecordBatch.from_arrays(
            [batch["_id"], batch["_host"], *(pa.array(m.astype(np.int64)) for m in measures)],
            names=["_id", "_host", *MEASURES],
        )


def document_failed() -> Column:
    """Too few words, or over 30 % of them in repeated passages."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def _any_rule_failed() -> Column:
    """The rules of a document, and others that only count against its host."""
    return (
        document_failed()
        | (10 * F.col("n_symbols") > F.col("word_chars"))
        | (F.col("word_chars") < 2 * F.col("n_words"))
        | (F.col("word_chars") > 20 * F.col("n_words"))
    )


def _prior(hosts: DataFrame) -> tuple[float, float]:
    """Beta prior of the failure rate, from its mean and spread over all hosts."""
    rate = F.col("failed") / F.col("n")
    mean, spread = hosts.agg(F.avg(rate), F.var_pop(rate)).first()
    if not mean or not spread or mean >= 1:
        return (mean or 0.0) + 0.5, 1.5 - (mean or 0.0)
    weight = max(1.0, mean * (1 - mean) / spread - 1)
    return mean * weight, (1 - mean) * weight


def apply_quality_rules(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    max_host_rate: float = 0.5,
) -> DataFrame:
    """Measure every document and keep those that pass on hosts that mostly pass.

    Returns one row for each input row: the id, the host, ``n_words``,
    ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``host_rate`` and ``kept``. A host's
    failure rate is drawn towards that of all hosts by an empirical beta
    prior, so a few bad documents do not condemn a small host. A document is
    kept if it passes itself and its host's rate is at most ``max_host_rate``.

    A null or empty text has no words and fails. Documents without a host are
    judged as one host. An empty table gives an empty result.
    """
    ship_package(documents.sparkSession)
    types = {f.name: f.dataType.simpleString() for f in documents.schema}
    counts = ", ".join(f"{m} long" for m in MEASURES)
    measured = landed(
        documents.select(
            F.col(id_col).alias("_id"), F.col(host_col).alias("_host"), F.col(text_col).alias("_text")
        ).mapInArrow(_measure, f"_id {types[id_col]}, _host {types[host_col]}, {counts}"),
        "document-measures",
    )
    hosts = landed(
        measured.groupBy("_host").agg(F.count_if(_any_rule_failed()).alias("failed"), F.count(F.lit(1)).alias("n")),
        "hosts",
    )
    failed, passed = _prior(hosts)
    rates = hosts.select("_host", ((F.col("failed") + failed) / (F.col("n") + failed + passed)).alias("host_rate"))
    return (
        join_per_key(measured, rates, ["_host"])
        .withColumn("base_failed", document_failed())
        .withColumn("kept", ~F.col("base_failed") & (F.col("host_rate") <= max_host_rate))
        .withColumnsRenamed({"_id": id_col, "_host": host_col})
    )
