"""Language identification as a mixture of languages in each document.

A document's character n-grams are taken as draws from a mixture of language
models. Expectation-maximisation estimates the proportions, and a penalised
likelihood decides how many languages the document has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .words import by_size, mix

UNDETERMINED = "und"
GRAM = 3
BUCKETS = 1 << 16


@lru_cache(maxsize=1)
def _small_letters() -> np.ndarray:
    """For each code point its small letter, or a space if it is no letter."""
    return np.array([ord(chr(c).lower()[0]) if chr(c).isalpha() else 32 for c in range(0x110000)], np.uint32)


def _letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Small letters of the texts, spaces for all else and around each text; where each text starts and ends."""
    joined = " ".join(["", *(t or "" for t in texts.to_pylist()), ""])
    lengths = np.asarray(pc.utf8_length(texts).fill_null(0), np.int64) + 1
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    return _small_letters()[points], np.append(0, np.cumsum(lengths))


def _gram_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-gram buckets of each text: row, bucket and count. Texts without letters have none."""
    codes, bounds = _letters(texts)
    middle = np.flatnonzero(codes != 32)
    grams = np.zeros(len(middle), np.uint64)
    for step in range(GRAM):
        grams = (grams << np.uint64(21)) | codes[middle + step - GRAM // 2]
    row = np.searchsorted(bounds, middle, "right") - 1
    keys = row * BUCKETS + (mix(grams) % np.uint64(BUCKETS)).astype(np.int64)
    keys, counts = np.unique(keys, return_counts=True)
    return keys // BUCKETS, keys % BUCKETS, counts


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts of a task's documents for each language."""
    totals: dict[str, np.ndarray] = {}
    for batch in by_size(batches, "_text"):
        names = batch["_lang"].to_numpy(zero_copy_only=False)
        row, bucket, counts = _gram_counts(batch["_text"])
        for name in set(names):
            own = names[row] == name
            total = totals.setdefault(name, np.zeros(BUCKETS, np.int64))
            total += np.bincount(bucket[own], counts[own], BUCKETS).astype(np.int64)
    for name, total in totals.items():
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(total[at])], names=["lang", "bucket", "n"]
        )


@dataclass(frozen=True)
class LanguageModel:
    """Log-probability of each n-gram bucket for each language."""

    languages: list[str]
    log_probability: np.ndarray  # buckets x languages

    def mixtures(self, texts: pa.Array, penalty: float, rounds: int) -> np.ndarray:
        """Language proportions of each text; all zero where there is nothing to judge.

        Each text starts with its best single language. The language that
        raises the likelihood fastest from the current mixture is tried next,
        with shares fitted by expectation-maximisation. It is kept if it
        raises the log-likelihood by more than ``penalty`` times the log of
        the text's number of n-grams. A text is done when no language can.
        """
        n, k = len(texts), len(self.languages)
        shares = np.zeros((n, k))
        row, bucket, counts = _gram_counts(texts)
        if not len(row) or not k:
            return shares
        first = np.flatnonzero(np.diff(row, prepend=-1))
        present = row[first]
        logs = self.log_probability[bucket]
        single = np.add.reduceat(logs * counts[:, None], first)
        best = single.max(1)
        found = np.zeros(single.shape)
        found[np.arange(len(first)), single.argmax(1)] = 1
        tried = found > 0
        sizes = np.add.reduceat(counts, first)
        least = penalty * np.log(sizes)
        top = logs.max(1)
        likelihood = np.exp(logs - top[:, None])
        group = np.repeat(np.arange(len(first)), np.diff(first, append=len(row)))
        rows, active = np.arange(len(row)), np.arange(len(first))
        while len(active):
            start = np.flatnonzero(np.diff(group[rows], prepend=-1))
            like, weight = likelihood[rows], counts[rows]
            # The likelihood is concave in the shares, so its slope towards a
            # language bounds what adding that language can gain.
            slope = np.add.reduceat(like * (weight / np.einsum("ij,ij->i", found[group[rows]], like))[:, None], start)
            slope = np.where(tried[active], -np.inf, slope - sizes[active, None])
            going = slope.max(1) > least[active]
            active, new = active[going], slope.argmax(1)[going]
            if not len(active):
                break
            rows = rows[np.isin(group[rows], active)]
            start = np.flatnonzero(np.diff(group[rows], prepend=-1))
            local = np.repeat(np.arange(len(start)), np.diff(start, append=len(rows)))
            like, weight = likelihood[rows], counts[rows]
            tried[active, new] = True
            size = (found[active] > 0).sum(1) + 1
            fitted = found[active] * (1 - 1 / size)[:, None]
            fitted[np.arange(len(active)), new] = 1 / size
            for _ in range(rounds):
                mixed = fitted[local] * like
                mixed *= (weight / mixed.sum(1))[:, None]
                fitted = np.add.reduceat(mixed, start)
                fitted /= fitted.sum(1, keepdims=True)
            fit = np.add.reduceat(weight * (np.log((fitted[local] * like).sum(1)) + top[rows]), start)
            better = fit - best[active] > least[active]
            grown = active[better]
            best[grown], found[grown] = fit[better], fitted[better]
            tried[grown] = found[grown] > 0
        shares[present] = found
        return shares


def train(documents: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit one n-gram model for each value of ``lang_col``, from all rows that have one.

    Counts are summed in each task and then by language and bucket, so what
    reaches the driver is at most 65,536 numbers a language.
    """
    ship_package(documents.sparkSession)
    counts = (
        documents.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
        .select(F.col(text_col).alias("_text"), F.col(lang_col).alias("_lang"))
        .mapInArrow(_count_by_language, "lang string, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(counts["lang"].unique())
    table = np.full((BUCKETS, len(languages)), 0.1)
    table[counts["bucket"].to_numpy(int), np.searchsorted(languages, counts["lang"].to_numpy(str))] += counts["n"]
    return LanguageModel(languages, np.log(table / table.sum(0)) if languages else table)


def identify(
    documents: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    penalty: float = 8.0,
    rounds: int = 12,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_mix`` to every document.

    ``lang_mix`` maps the languages found to their shares, ``lang_pred`` is
    the largest of them and ``score`` its share, from 0 to 1. A text that is
    null or has no letter gives ``und``, score 0 and an empty map; so does
    every text when the model has seen no language. Columns of the input
    with these names are replaced.
    """
    ship_package(documents.sparkSession)
    model_on_tasks = documents.sparkSession.sparkContext.broadcast(model)
    added = ["lang_pred", "score", "lang_mix"]
    base = documents.drop(*added)
    kind = pa.map_(pa.string(), pa.float64())

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = model_on_tasks.value
        for batch in by_size(batches, text_col, 1 << 20):
            shares = known.mixtures(batch[text_col], penalty, rounds)
            some = shares.any(1) if shares.size else np.zeros(batch.num_rows, bool)
            names = np.array([*known.languages, UNDETERMINED], object)
            best = np.where(some, shares.argmax(1), len(known.languages)) if shares.size else np.full(len(some), -1)
            score = np.minimum(1, shares.max(1)) if shares.size else np.zeros(len(some))
            mix_of = [[(names[j], float(s[j])) for j in np.flatnonzero(s)] for s in shares]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names[best], pa.string()), pa.array(score), pa.array(mix_of, kind)],
                names=[*batch.schema.names, *added],
            )

    # The schema keeps the types of the input's own columns.
    schema = base.limit(0).withColumns(
        {"lang_pred": F.lit(""), "score": F.lit(0.0), "lang_mix": F.lit(None).cast("map<string,double>")}
    ).schema
    return base.mapInArrow(predict, schema)
