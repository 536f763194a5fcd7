"""Spelling variants: words one letter apart, grouped under their most frequent form.

Near words are found with an index of grams of variable length. A gram
starts at each letter and grows until few words have it, so no list of the
index is long, however many words there are. One edit changes only the
grams that span it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .frames import landed
from .runs import letter_runs
from .words import MULTIPLIER, by_size, mix

GRAMS = range(3, 8)
#: A gram that more words have than this is not used, but a longer one.
FREQUENT = 60
DICTIONARY_BITS = 24
INVERSE = np.uint64(pow(int(MULTIPLIER), -1, 1 << 64))


def count_words(documents: DataFrame, text_col: str = "text", least_length: int = 6, least_count: int = 5) -> DataFrame:
    """Words of at least ``least_length`` letters and how often they occur, if ``least_count`` times or more.

    A word is a longest run of ASCII letters and characters from U+00C0 to
    U+00FF, with only A-Z lower-cased. Null and empty texts have none.
    """
    ship_package(documents.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "_text", 16 << 20):
            runs = letter_runs(batch["_text"], latin_only=True)
            found = pc.value_counts(runs.pick(runs.code_points() >= least_length).strings)
            yield pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], names=["word", "n"])

    return (
        documents.select(F.col(text_col).alias("_text"))
        .mapInArrow(count, "word string, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= least_count)
    )


class _Letters:
    """Code points of many words in a row, with the place, word and end of each."""

    def __init__(self, words: pa.Array):
        texts = words.to_pylist()
        self.codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.uint64)
        self.sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.ends = np.cumsum(self.sizes)
        self.starts = self.ends - self.sizes
        self.word = np.repeat(np.arange(len(texts)), self.sizes)
        self.place = np.arange(len(self.codes)) - self.starts[self.word]
        self.left = self.sizes[self.word] - self.place

    def grams(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each gram length: where such grams start, and their codes."""
        codes = np.zeros(len(self.codes), np.uint64)
        scales = np.cumprod(np.append(np.uint64(1), np.full(GRAMS.stop, MULTIPLIER)))
        for size in range(1, min(GRAMS.stop, len(codes) + 1)):
            codes[: len(codes) - size + 1] += self.codes[size - 1 :] * scales[size - 1]
            if size in GRAMS:
                at = np.flatnonzero(self.left >= size)
                yield size, at, mix(codes[at] + np.uint64(size))


def _slots(codes: np.ndarray) -> np.ndarray:
    return (codes >> np.uint64(64 - DICTIONARY_BITS)).astype(np.int64)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many grams of the words fall into each slot of the dictionary."""
    for batch in batches:
        slots = [_slots(codes) for _, _, codes in _Letters(batch["word"]).grams()]
        slot, n = np.unique(np.concatenate(slots), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(n)], names=["slot", "n"])


def gram_dictionary(words: DataFrame) -> np.ndarray:
    """Bit table that says which grams are too frequent, so that longer ones stand for them.

    It has a fixed size. Grams that share a slot are counted together, which
    can only make a gram count as more frequent than it is.
    """
    frequent = words.select("word").mapInArrow(_count_grams, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).where(F.col("n") > FREQUENT)
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col("slot") % 64).cast("int"))
    blocks = frequent.groupBy(F.floor(F.col("slot") / 64).alias("block")).agg(F.bit_or(bit).alias("bits")).toPandas()
    table = np.zeros(1 << (DICTIONARY_BITS - 6), np.int64)
    table[blocks["block"].to_numpy(np.int64)] = blocks["bits"].to_numpy(np.int64)
    return np.unpackbits(table.view(np.uint8), bitorder="little")


def index_keys(words: pa.Array, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index keys of words, as (word number, key): two words one edit apart share a key.

    The first rare gram of a word is unaffected by all edits behind it, and
    the last one by all edits before it. An edit that both span leaves no rare
    gram, only the two parts beside it, whose lists are merged: the key is
    that of both parts together, the word without the letter at the edit.
    Such a key is shared with words that differ in that letter, and with the
    word that lacks it.
    """
    letters = _Letters(words)
    n = len(letters.codes)
    size, code = np.zeros(n, np.int64), np.zeros(n, np.uint64)
    for length, at, codes in letters.grams():
        new = (size[at] == 0) & (frequent[_slots(codes)] == 0)
        size[at[new]], code[at[new]] = length, codes[new]
    rare = np.flatnonzero(size)
    word, place = letters.word[rare], letters.place[rare]
    count = len(letters.sizes)
    # First rare gram: the one that ends first. Last rare gram: the one that starts last.
    by_end = np.lexsort((size[rare], place + size[rare], word))
    has_gram, head = np.unique(word[by_end], return_index=True)
    first = rare[by_end[head]]
    last = rare[np.append(np.flatnonzero(np.diff(word)), len(word) - 1)] if len(word) else rare
    spanned_from, spanned_to = np.zeros(count, np.int64), letters.sizes.copy()
    spanned_to[has_gram] = letters.place[first] + size[first]
    spanned_from[has_gram] = letters.place[last]
    before = code[first] + mix(letters.place[first].astype(np.uint64) + np.uint64(1))
    behind = code[last] - mix(letters.left[last].astype(np.uint64) + np.uint64(1))
    # Hash of a whole word, and of the word without one letter, from sums over its letters.
    powers = np.cumprod(np.append(np.uint64(1), np.full(int(letters.sizes.max(initial=0)), MULTIPLIER)))
    sums = np.append(np.uint64(0), np.cumsum(letters.codes * powers[letters.place]))
    total = sums[letters.ends] - sums[letters.starts]
    at = np.flatnonzero((letters.place >= spanned_from[letters.word]) & (letters.place < spanned_to[letters.word]))
    owner = letters.word[at]
    without = sums[at] - sums[letters.starts[owner]] + (sums[letters.ends[owner]] - sums[at + 1]) * INVERSE
    numbers = np.concatenate([has_gram, has_gram, np.arange(count), owner])
    return numbers, np.concatenate([mix(before), mix(behind), mix(total), mix(without)])


def near_words(words: DataFrame) -> DataFrame:
    """All pairs ``a`` < ``b`` of distinct values of ``word`` that one inserted, deleted or replaced letter makes equal."""
    spark = words.sparkSession
    ship_package(spark)
    frequent = spark.sparkContext.broadcast(np.packbits(gram_dictionary(words)))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(frequent.value)
        for batch in batches:
            number, key = index_keys(batch["word"], known)
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), batch["word"].take(pa.array(number))], names=["key", "word"])

    keys = landed(words.select("word").mapInArrow(index, "key long, word string"), "gram-index")
    a, b = keys.withColumnRenamed("word", "a"), keys.withColumnRenamed("word", "b")
    return a.join(b, "key").where("a < b and levenshtein(a, b, 1) = 1").select("a", "b").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """Last form that each word leads to; ``forms`` has ``word`` and ``form``.

    Each round doubles the steps taken. A form is several times as frequent
    as its word, so there are few.
    """
    leads = landed(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        ahead = leads.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = landed(leads.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        leads = further.drop("moved")
        if further.where("moved").isEmpty():
            return leads


def spelling_variants(
    documents: DataFrame, text_col: str = "text", least_length: int = 6, least_count: int = 5, ratio: int = 5
) -> DataFrame:
    """Every word with the form that it is a variant of.

    Words are those of ``count_words``. Two are near if one letter inserted,
    deleted or replaced makes them equal. A word's ``form`` is its most
    frequent near word, if that is at least ``ratio`` times as frequent, else
    null; of equally frequent ones it is the first by code point. Returns
    ``word``, ``n`` (occurrences), ``n_near`` (near words), ``form``,
    ``form_n`` and ``root``, the last word that forms lead to, or the word
    itself.

    Null and empty texts add no words; without words the result is empty.
    Repeated rows count each time. Very long runs of letters are words like
    any other.
    """
    words = landed(count_words(documents, text_col, least_length, least_count), "words")
    pairs = landed(near_words(words), "near-words")
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("other")).unionByName(
        pairs.select(F.col("b").alias("word"), F.col("a").alias("other"))
    )
    counts = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), "other", "other_n")).alias("best")
    near = both.join(counts, "other").groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    is_form = F.col("best.other_n") >= ratio * F.col("n")
    found = landed(
        words.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(is_form, F.col("best.other")).alias("form"),
            F.when(is_form, F.col("best.other_n")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
