"""Spelling variants, near-duplicate sets and source divergence against brute force, on rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from matchlens.llm import divergence, minhash, spelling
from matchlens.llm.runs import letter_runs
from matchlens.llm.transducer import build_transducer

SCHEMA = "doc_id long, text string, lang string, source string, word string, n long, key string"
SMALL = {c: c + 32 for c in range(65, 91)}


def _row(i, text, lang="en", source="a"):
    return i, text, lang, source, "kept", 1, "kept"


def _edit(rng: random.Random, word: str) -> str:
    at, letter = rng.randrange(len(word)), rng.choice("aeé")
    return rng.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]])


@pytest.fixture(scope="module")
def rows():
    """Documents of a few words with many misspellings, near copies of one text, and odd rows."""
    rng = random.Random(3)
    stems = ["".join(rng.choices("abcdeéß", k=rng.randint(6, 12))) for _ in range(40)] + ["aaaaaa", "aaaaaaa", "ÀÉÎõüÿ"]
    known = stems + [_edit(rng, w) for w in stems for _ in range(6)]
    made = [
        _row(i, ", ".join(rng.choice(known).capitalize() for _ in range(rng.choice([2, 40, 90]))), rng.choice(["en", "de"]), f"s{i % 5}")
        for i in range(300)
    ]
    base = [rng.choice(stems) for _ in range(120)]
    for i in range(60):
        copy = list(base)
        for _ in range(rng.randint(0, 4)):
            copy[rng.randrange(len(copy))] = rng.choice(stems)
        made.append(_row(400 + i, " ".join(copy), "en", "copies"))
    long_text = " ".join(rng.choice(known) for _ in range(30_000))
    odd = [None, "", " \n\t", "12 34", "ł" * 9, "x" * 5_000, long_text, long_text.upper(), "one two", "ONE\ttwo", "a b c d e"]
    made += [_row(500 + i, text, None, None) for i, text in enumerate(odd)]
    return [*made, _row(None, " ".join(base)), made[0], made[0]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_letter_runs():
    texts = ["Añ×b, łc\nD", None, "", "é", "ab" * 100_000 + " Z"]
    every = [re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(SMALL)) for t in texts]
    latin = [re.findall(r"[a-zÀ-ÿ]+", (t or "").translate(SMALL)) for t in texts]
    for latin_only, want in ((False, every), (True, latin)):
        runs = letter_runs(pa.array(texts), latin_only)
        assert runs.strings.to_pylist() == [run for text in want for run in text]
        assert runs.text_of.tolist() == [i for i, text in enumerate(want) for _ in text]
        assert runs.code_points().tolist() == [len(run) for text in want for run in text]


def test_spelling_variants(docs, rows):
    n = Counter(w for _, text, *_ in rows for w in re.findall(r"[a-zÀ-ÿ]{6,}", (text or "").translate(SMALL)))
    n = {w: k for w, k in n.items() if k >= 5}

    def near(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    others = {w: sorted((v for v in n if near(w, v)), key=lambda v: (-n[v], v)) for w in n}
    form = {w: next((v for v in found[:1] if n[v] >= 5 * n[w]), None) for w, found in others.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    want = {(w, form[w], root(w), n[w], len(others[w]), n.get(form[w])) for w in n}
    got = spelling.spelling_variants(docs).select("word", "form", "root", "n", "n_near", "form_n").collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want
    assert any(form.values()) and any(not w.isascii() for w in n)


def test_near_words_share_a_key_however_frequent_their_grams():
    rng = random.Random(8)
    words = sorted({"".join(rng.choices("ab", k=rng.randint(6, 11))) for _ in range(400)} | {"aaaaaaaa", "aaaaaaa"})
    for share in (0.0, 0.6, 1.0):
        frequent = (np.random.default_rng(1).random(1 << spelling.DICTIONARY_BITS) < share).astype(np.uint8)
        number, key = spelling.index_keys(pa.array(words), frequent)
        keys = defaultdict(set)
        for i, k in zip(number.tolist(), key.tolist()):
            keys[words[i]].add(k)
        for word in words:
            for i in range(len(word)):
                for other in {word[:i] + word[i + 1 :], word[:i] + "a" + word[i + 1 :], word[:i] + "b" + word[i + 1 :]} & keys.keys():
                    assert keys[word] & keys[other]


@pytest.mark.parametrize("block_shingles", [500_000, 2_000])
def test_near_duplicate_sets(docs, rows, block_shingles):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(SMALL))
        return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()

    sets = [(i, shingles(text)) for i, text, *_ in rows]
    distinct = {s for _, s in sets if s}
    group = {s: s for s in distinct}

    def head(s):
        while group[s] is not s:
            s = group[s]
        return s

    for a in distinct:
        for b in distinct:
            if a is not b and 100 * len(a & b) >= 85 * len(a | b):
                group[head(a)] = head(b)
    smallest = defaultdict(list)
    for i, s in sets:
        if s and i is not None:
            smallest[head(s)].append(i)
    first = [(i, s, min(smallest[head(s)], default=None) if s else i) for i, s in sets]
    want = Counter((i, len(s), c, i == c) for i, s, c in first)
    got = minhash.near_duplicate_sets(docs, block_shingles=block_shingles)
    assert Counter(map(tuple, got.collect())) == want
    assert len({c for *_, c in first}) < len(distinct)


def test_signatures_with_few_errors_share_a_key():
    rng = np.random.default_rng(4)
    one = rng.integers(0, 256, minhash.VALUES, dtype=np.uint8)
    for _ in range(200):
        other = one.copy()
        at = rng.choice(minhash.VALUES, minhash.MAX_ERRORS, replace=False)
        other[at] += 1
        batch = pa.RecordBatch.from_pydict({"set_id": [1, 2], "signature": [one.tobytes(), other.tobytes()]})
        keys = next(minhash._chunk_keys(iter([batch])))
        a, b = (set(keys.filter(pa.compute.equal(keys["set_id"], i))["key"].to_pylist()) for i in (1, 2))
        assert a & b


def test_transducer_gives_places_and_shares_endings():
    words = sorted({b"", b"a"} | {f"{a}{b}tion".encode() for a in "abcdé" for b in "xyz"} | {b"xtion", b"xt"})
    built = build_transducer(words[1:], first=7)
    asked = [*words, b"atio", b"zzz", b"axtions"]
    letters = np.frombuffer(b"".join(asked), np.uint8)
    offsets = np.append(0, np.cumsum([len(w) for w in asked]))
    assert built.ordinals(letters, offsets).tolist() == [-1, *range(7, 6 + len(words)), -1, -1, -1]
    assert len(built.entries) < 16
    assert build_transducer([]).ordinals(letters, offsets).tolist() == [-1] * len(asked)


@pytest.mark.parametrize("part_terms", [500_000, 7])
def test_source_divergence(docs, rows, part_terms, monkeypatch):
    monkeypatch.setattr(divergence, "PART_TERMS", part_terms)
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 5)
    used, counts = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(SMALL))
        used[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    want = set()
    for lang, documents in used.items():
        kept = [t for t, n in documents.items() if n >= 25]
        own = {s: c for (name, s), c in counts.items() if name == lang}

        def shares(c):
            total = sum(c[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (c[t] + 5) // total for t in kept}

        share, whole = {s: shares(c) for s, c in own.items()}, shares(sum(own.values(), Counter()))
        for s in own:
            pairs = [(sum(abs(share[s][t] - share[o][t]) for t in kept), o) for o in own if o != s]
            terms = [(share[s][t] - whole[t], t) for t in kept if own[s][t] and share[s][t] > whole[t]]
            for part, found, top in (("pair", pairs, None), ("term", terms, 12)):
                for rank, (value, item) in enumerate(sorted(found, key=lambda x: (-x[0], x[1].encode()))[:top], 1):
                    want.add((lang, s, part, item, value, rank))
    got = divergence.source_divergence(docs, least_documents=25, top=12).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_source_pairs_do_not_depend_on_row_order():
    counts = pa.array([[{"ordinal": 0, "n": 9}], None, [{"ordinal": 1, "n": 4}]])
    block = pa.table({"lang": ["en"] * 3, "source": ["a", "b", "c"], "total": [9, 0, 4], "n_terms": [2] * 3, "counts": counts})
    compare = divergence._compare(top=5)
    assert compare(block.take([2, 0, 1])).to_pylist() == compare(block).to_pylist()


def test_empty_tables(docs):
    none = docs.limit(0)
    assert spelling.spelling_variants(none).count() == 0
    assert minhash.near_duplicate_sets(none).count() == 0
    assert divergence.source_divergence(none).count() == 0
