"""Corpus operators against brute-force versions, on rows made up for the tests.

The rows hold null ids and texts, empty and very long texts, repeated rows,
equal texts, and a column whose name an operator uses itself.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from matchlens.llm import (
    decontamination,
    languages,
    packing,
    personal_data,
    quality_rules,
    sharding,
    simhash,
    substrings,
    url_filter,
    warc,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"
VOCABULARY = {
    "en": "the of and stone river window under light morning walks slowly green".split(),
    "de": "der die und über straße grün läuft fenster morgen schön zwischen fluß".split(),
}


def _sentence(rng: random.Random, lang: str, n: int) -> str:
    return " ".join(rng.choice(VOCABULARY[lang]) + rng.choice(["", "", ",", str(rng.randrange(99))]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    passage = _sentence(rng, "en", 70)
    made = []
    for i in range(120):
        lang = rng.choice(["en", "de"])
        text = _sentence(rng, lang, rng.choice([3, 40, 90, 400]))
        if i % 6 == 0:
            text += "\n" + passage + " " + _sentence(rng, lang, 5)
        made.append((i, text, lang, f"host{i % 4}", len(text), "kept"))
    made += [(200 + i, made[7][1], "en", "host0", 1, "kept") for i in range(40)]  # a large group of copies
    long_text = _sentence(rng, "en", 30_000)
    odd = [None, "", " \n\t", "...", "é" * 50, long_text, "A b\nA b\n \nA b", "no-break\u00a0space"]
    made += [(300 + i, text, None, None, None, None) for i, text in enumerate(odd)]
    made += [(None, passage, "en", "host1", 9, "kept"), made[0], made[0]]
    return made


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def words(text):
    return (text or "").encode().split()


@pytest.mark.parametrize("bucket_rows", [1000, 3])
def test_repeated_passages(docs, rows, bucket_rows):
    def place(i):
        return float("inf") if i is None else i

    first = {}
    for i, text, *_ in rows:
        w = words(text)
        for k in range(len(w) - 49):
            window = tuple(w[k : k + 50])
            first[window] = min(first.get(window, place(i)), place(i))
    want = Counter()
    for i, text, *_ in rows:
        w = words(text)
        gone = set()
        for k in range(len(w) - 49):
            if first[tuple(w[k : k + 50])] < place(i):
                gone.update(range(k, k + 50))
        want[i, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()] += 1
    got = substrings.remove_repeated_passages(docs, bucket_rows=bucket_rows)
    assert Counter(map(tuple, got.collect())) == want


def _components(prints, bits):
    parent = {p: p for p in prints}

    def root(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for a in prints:
        for b in prints:
            if a < b and (a ^ b).bit_count() <= bits:
                parent[root(a)] = root(b)
    return {p: root(p) for p in prints}


def test_near_duplicate_groups(docs, rows):
    prints = [(i, simhash.fingerprint(text)) for i, text, *_ in rows]
    group = _components({p for _, p in prints}, 4)
    smallest = defaultdict(list)
    for i, p in prints:
        smallest[group[p]] += [i] * (i is not None)
    want = Counter((i, f"{p:016x}", min(smallest[group[p]], default=None)) for i, p in prints)
    got = simhash.near_duplicates(docs).select("doc_id", "fingerprint", "component_id").collect()
    assert Counter(map(tuple, got)) == want
    left = simhash.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert left.count() == len(set(group.values()))


@pytest.mark.parametrize("limits", [{}, {"bucket_rows": 5, "block_rows": 40}])
def test_links_join_large_groups_of_near_fingerprints(spark, limits):
    from matchlens.operators.graph import linked_components

    rng = random.Random(2)
    prints = set()
    for centre in [rng.getrandbits(64) for _ in range(3)]:
        for _ in range(150):
            prints.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(4))))
    table = spark.createDataFrame([(simhash._signed(p),) for p in prints], "print long")
    got = defaultdict(set)
    for node, label in linked_components(simhash.fingerprint_links(table, **limits)).collect():
        got[label].add(node)
    want = defaultdict(set)
    for p, group in _components(prints, 4).items():
        want[group].add(simhash._signed(p))
    assert sorted(map(sorted, got.values())) == sorted(sorted(g) for g in want.values() if len(g) > 1)


def test_languages_of_held_out_texts(docs):
    held_out = F.coalesce(F.col("doc_id") % 5 == 0, F.lit(False))
    found = languages.identify(docs.drop("score"), languages.train(docs.where(~held_out))).where(held_out).collect()
    # Every sixth document also holds an English passage, so those may be in two languages.
    judged = [r for r in found if r["lang"] and len(r["text"]) > 100 and r["doc_id"] % 6]
    assert sum(r["lang"] == r["lang_pred"] for r in judged) > 0.95 * len(judged) > 0
    assert all((r["lang_pred"] == "und") == (not any(c.isalpha() for c in r["text"] or "")) for r in found)
    assert all(0 <= r["score"] <= 1 and abs(sum(r["lang_mix"].values()) - bool(r["lang_mix"])) < 1e-6 for r in found)


def test_a_text_in_two_languages_is_a_mixture(spark, docs):
    rng = random.Random(8)
    text = _sentence(rng, "en", 300) + " " + _sentence(rng, "de", 100)
    model = languages.train(docs)
    mixed = languages.identify(spark.createDataFrame([(text,)], "text string"), model).first()["lang_mix"]
    assert 0.1 < mixed["de"] < 0.45 < mixed["en"]


def test_small_languages_are_found_behind_a_relative_of_the_main_one(spark):
    # Made-up words: "near" shares most of its words with "main", the others share none.
    rng = random.Random(3)
    main = "stone river window under light morning walks slowly green".split()
    near = [*main[:7], "lentamente", "verde"]
    far, other = "žlutý kůň úpěl ďábelské ódy".split(), "мороз солнце день чудесный".split()

    def text(*parts):
        return " ".join(rng.choice(words) for words, n in parts for _ in range(n))

    known = [(text((words, 2000)), lang) for lang, words in {"main": main, "near": near, "far": far, "other": other}.items()]
    model = languages.train(spark.createDataFrame(known, "text string, lang string"))
    texts = [text((main, 380), (far, 20)), text((main, 360), (far, 20), (other, 20)), text((main, 400))]
    table = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    mixes = {r["doc_id"]: r["lang_mix"] for r in languages.identify(table, model).collect()}
    assert [set(mixes[i]) for i in range(3)] == [{"main", "far"}, {"main", "far", "other"}, {"main"}]
    assert 0.02 < mixes[0]["far"] < 0.1


def test_archives_give_back_every_payload(spark, tmp_root):
    big = "<p>ä</p>" * 40_000  # longer than a chunk
    pages = [(1, "http://a/?q=é x", big), (2, None, big), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (None, "n", big)]
    table = spark.createDataFrame([*pages, pages[0]], "page_id long, url string, html string")
    chunks = warc.read_archives(warc.write_archives(table, f"{tmp_root}/warc")).collect()
    records = defaultdict(list)
    for c in chunks:
        records[c["page_id"], c["record_type"], c["refers_to"]].append(c)
    assert sorted(records, key=str) == sorted(
        [(1, "revisit", 2), (2, "response", None), (3, "response", None), (4, "response", None), (5, "response", None),
         (None, "response", None)], key=str,
    )
    for (page, kind, _), parts in records.items():
        payload = (next(h for i, _, h in pages if i == page) or "").encode()
        last = [c for c in parts if c["last"]]
        assert {(c["payload_bytes"], c["payload_digest"]) for c in last} == {(len(payload), hashlib.sha1(payload).hexdigest())}
        if kind == "response":
            assert b"".join(c["data"] for c in sorted(parts, key=lambda c: c["chunk"])) == payload


def test_a_cut_off_archive_is_an_error(tmp_root):
    import io

    head = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <a>\r\nContent-Length: 99\r\n\r\nHTTP/1.1 200 OK\r\n\r\nhalf"
    with pytest.raises(ValueError, match="ends after"):
        list(warc.read_records(io.BytesIO(head)))


def test_shards_are_even_and_keep_copies_together(docs, rows):
    got = sharding.shard_documents(docs, shards=6).collect()
    sizes = Counter(r["shard"] for r in got)
    assert len(sizes) == 6 and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r["slot"] for r in got if r["shard"] == s) == list(range(n)) for s, n in sizes.items())
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in got) == Counter(
        (i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t, *_ in rows
    )
    places = defaultdict(Counter)
    for r in got:
        places[r["text_crc32"], r["size"]][r["shard"]] += 1
    fitting = [p for p in places.values() if 1 < sum(p.values()) <= min(sizes.values())]
    assert fitting and all(len(p) == 1 for p in fitting)


def test_groups_larger_than_a_shard_take_few_shards(spark):
    sizes = {"a": 2700, "b": 1300} | {f"pair{i}": 2 for i in range(1000)}
    rows = [(text,) for text, n in sizes.items() for _ in range(n)] + [(f"single{i}",) for i in range(2000)]
    table = spark.createDataFrame(rows, "text string").repartition(4)
    got = sharding.shard_by_links(table, ["text"], shards=20).groupBy("text", "shard").count().collect()
    together = Counter()
    for r in got:
        together[r["text"]] += r["count"] ** 2
    # A group that fills shards of 400 rows shares one with 400 rows of its own at most.
    assert all(together[g] / sizes[g] > 0.8 * 400 for g in "ab")
    assert sum(together[f"pair{i}"] == 4 for i in range(1000)) > 900


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _fixed_spans(text):
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (
                kind == "email"
                or kind == "ip" and max(map(int, m[0].split("."))) <= 255
                or kind == "card" and 16 <= len(digits) <= 19 and _luhn(digits)
                or kind == "phone" and 8 <= len(digits) <= 15
            ):
                yield kind, m.start(), m.end()


def test_personal_data(spark, docs, rows):
    # Addresses and numbers made up for the test.
    made = [
        "é a@b.c_d@e.f x@@y@z.w 1.2.3.4.5 and 300.1.1.1 or 001.2.3.4",
        "card 4111 1111 1111 1111, wrong 4111 1111 1111 1112, call +49 (30) 1234-567",
        "+1 (319) 555-5132 4111111111111111", "7" * 20_000 + "@" + "b" * 20_000, "q@r.st",
    ]
    table = docs.select("doc_id", "text").unionByName(
        spark.createDataFrame([(900 + i, t) for i, t in enumerate(made)] * 2, "doc_id long, text string")
    )
    found = personal_data.find_personal_data(table)
    texts = [(i, t) for i, t, *_ in rows] + [(900 + i, t) for i, t in enumerate(made)] * 2
    got = Counter((r["doc_id"], tuple((s["kind"], s["start"], s["end"]) for s in r["spans"] if s["fixed"])) for r in found.collect())
    assert got == Counter((i, tuple(_fixed_spans(t))) for i, t in texts)
    redacted = {r["doc_id"]: r["text"] for r in personal_data.redact(table, found).collect()}
    assert redacted[904] == "[email]" and redacted[300] is None
    assert redacted[901].startswith("card [card], wrong ") and redacted[901].endswith("call [phone]")


@pytest.mark.parametrize("with_plus", [200, 0])
def test_phone_numbers_without_a_plus_are_found_where_most_are_written_so(spark, with_plus):
    # Numbers and addresses made up for the test.
    rng = random.Random(4)

    def number():
        return f"{rng.randrange(200, 999)}-555-{rng.randrange(1000, 9999)}"

    texts = [f"reach us at +1 {number()} today" for _ in range(with_plus)]
    texts += [f"{rng.choice(['phone', 'office', 'office', 'office'])} {number()} today" for _ in range(1500)]
    texts += [f"part no{number()}x in stock" for _ in range(300)]
    texts += [f"write to ann{i} (at) mail{i % 7}.example.org or bob{i}@example.org" for i in range(300)]
    texts += [f"card 4111 1111 1111 {n} is wrong" for n in range(1112, 1120)]
    table = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: [s["kind"] for s in r["spans"]] for r in personal_data.find_personal_data(table).collect()}
    for i, text in enumerate(texts):
        want = ["email"] * 2 if "(at)" in text else [] if "part" in text or "card" in text else ["phone"]
        assert found[i] == want, text


def test_rare_kinds_get_a_threshold_of_their_own(spark, monkeypatch):
    # Numbers and addresses made up for the test.
    def fit(labelled, features):
        return lambda rows: rows.withColumn("score", F.when(F.expr("kind = 'phone' and context = 0"), 0.6).otherwise(0.9))

    monkeypatch.setattr(personal_data, "fit_trees", fit)
    texts = [f"bob{i}@example.org" for i in range(2000)] + [f"phone 319-555-{i}" for i in range(1000, 1040)] + ["lot 319-555-2000"]
    found = personal_data.find_personal_data(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), training_rows=20)
    spans = {r["doc_id"]: len(r["spans"]) for r in found.collect()}
    assert spans.pop(2040) == 0 and set(spans.values()) == {1}


def test_benchmark_passages(spark, docs, rows):
    taken = rows[3][1].upper().replace(" ", " - ", 5)
    items = [(1, taken), (2, "the, OF and"), (3, None), (4, "..."), (None, "slowly"), (1, "nothing like this " * 4)]
    split = re.compile(rb"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    windows = defaultdict(set)
    for item, text in items:
        w = split.findall((text or "").encode().lower())
        for k in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows[tuple(w[k : k + 10])].add("" if item is None else str(item))
    want = Counter()
    for i, text, *_ in rows:
        w = split.findall((text or "").encode().lower())
        hit, found = set(), set()
        for n in {len(k) for k in windows}:
            for k in range(len(w) - n + 1):
                if tuple(w[k : k + n]) in windows:
                    hit.update(range(k, k + n))
                    found |= windows[tuple(w[k : k + n])]
        want[i, len(w), len(hit), tuple(sorted(found))] += 1
    got = decontamination.find_contamination(docs, spark.createDataFrame(items, "item_id int, text string")).collect()
    assert Counter((r["doc_id"], r["n_words"], r["n_hit"], tuple(r["items"])) for r in got) == want


def test_quality_rules(docs, rows):
    want = Counter()
    for i, text, _, host, *_ in rows:
        w, lines, seen, repeated = words(text), 0, set(), set()
        windows = Counter(tuple(w[k : k + 8]) for k in range(len(w) - 7))
        for k in range(len(w) - 7):
            if windows[tuple(w[k : k + 8])] > 1:
                repeated.update(range(k, k + 8))
        for line in (text or "").split("\n"):
            if words(line):
                lines += line in seen
                seen.add(line)
        symbols = sum((text or "").count(c) for c in "#*$%&|<>")
        failed = len(w) < 20 or 100 * len(repeated) > 30 * len(w)
        want[i, host, len(w), sum(len(x.decode()) for x in w), symbols, lines, len(repeated), failed] += 1
    got = quality_rules.apply_quality_rules(docs).collect()
    columns = ("doc_id", "source", *quality_rules.MEASURES, "base_failed")
    assert Counter(tuple(r[c] for c in columns) for r in got) == want
    assert all(r["kept"] == (not r["base_failed"] and r["host_rate"] <= 0.5) for r in got)


def test_a_bad_host_takes_its_documents_along(spark):
    good = " ".join(f"word{i}" for i in range(40))
    rows = [(i, "bad " * 30, "spam") for i in range(200)] + [(999, good, "spam"), (1000, good, "tiny"), (1001, "x", "tiny")]
    rows += [(2000 + i, good, f"h{i % 9}") for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.apply_quality_rules(table).collect()}
    assert not kept[999] and kept[1000] and all(kept[2000 + i] for i in range(300))


def test_url_rules_and_learnt_verdicts(spark):
    urls = [f"http://www{i}.example.com/{'de' if i % 2 else 'fr'}/{'x' * (i % 2 * 30)}{i}" for i in range(200)]
    odd = [None, "", "no scheme", "HTTP://A.Example.ORG/en/12?x://y", "https://org", "x://example.org/es/#a", "http://notcom/de/", "http://a.com/de/?q"]
    table = spark.createDataFrame([*enumerate(urls + odd)], "page_id long, url string")
    got = {r["page_id"]: r for r in url_filter.filter_urls(table).collect()}
    assert all(got[i]["verdict"] == ("block" if i % 2 else "allow") == ("block" if got[i]["score"] > 0.5 else "allow") for i in range(200))
    assert [(got[200 + i]["host"], got[200 + i]["path"], got[200 + i]["rule"]) for i in range(len(odd))] == [
        ("", "", None), ("", "", None), ("", "", None), ("a.example.org", "/en/12", "example.org/en/1"), ("org", "", None),
        ("example.org", "/es/", "example.org/es/"), ("notcom", "/de/", None), ("a.com", "/de/", "com/de/"),
    ]


def test_suffixes_are_counted_over_all_labelled_urls(spark, monkeypatch):
    rows = [(i, "http://common.com/") for i in range(3000)] + [(5000 + i, f"http://h{i}.rare{i % 50}/") for i in range(1000)]
    rules = [("com", "/", "allow"), *((f"rare{i}", "/", "block") for i in range(50))]
    examples = []

    def fit(labelled, features):
        examples.extend(labelled.select("_url").collect())
        return lambda table: table.withColumn("score", F.col("suffix_rate"))

    monkeypatch.setattr(url_filter, "fit_trees", fit)
    table = spark.createDataFrame(rows, "page_id long, url string")
    got = url_filter.filter_urls(table, rules, training_rows=100).collect()
    assert all(r["score"] == pytest.approx(22 / 24 if r["page_id"] >= 5000 else 2 / 3004) for r in got)
    assert 50 < len(examples) < 200 and len({r["_url"] for r in examples}) < len(examples)


def test_packing_gives_back_all_tokens(docs, rows):
    encoding = packing.load_encoding(packing.default_ranks_path())
    want = Counter()
    for i, text, *_ in rows:
        ids = [*encoding.encode_ordinary(text or ""), packing.END_OF_DOCUMENT]
        want[i, tuple(ids)] += 1
    sequences = packing.training_sequences(docs, length=256).collect()
    pieces = []
    for s in sequences:
        ids = memoryview(bytes(s["ids"])).cast("I")
        assert len(ids) == s["length"] == sum(p["length"] for p in s["parts"]) <= 256
        assert [p["offset"] for p in s["parts"]] == [sum(q["length"] for q in s["parts"][:k]) for k in range(len(s["parts"]))]
        pieces += [(p["doc_id"], p["piece"], tuple(ids[p["offset"] : p["offset"] + p["length"]])) for p in s["parts"]]
    cut = Counter()
    for (i, ids), n in want.items():
        starts = packing.cut_points(len(ids), 256)
        cut.update({(i, k, ids[a:b]): n for k, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)]))})
    assert Counter(pieces) == cut
    assert len(sequences) <= 1.05 * sum(len(ids) * n for (_, ids), n in want.items()) / 256 + 1


def test_empty_tables_give_empty_results(spark, tmp_root):
    none = spark.createDataFrame([], SCHEMA)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (
        substrings.remove_repeated_passages(none),
        simhash.drop_near_duplicates(none),
        languages.identify(none, languages.train(none)),
        warc.archived_pages(pages),
        sharding.shard_documents(none),
        personal_data.redact(none, personal_data.find_personal_data(none)),
        decontamination.drop_contaminated(none, items),
        quality_rules.apply_quality_rules(none),
        url_filter.filter_urls(pages),
        packing.pack_documents(none),
    ):
        assert result.collect() == []


def test_pipeline(spark, docs, rows, tmp_root):
    import corpus_pipeline

    items = spark.createDataFrame([(1, rows[3][1])], "item_id long, text string")
    clashing = docs.withColumns({"row": F.lit(1), "_row": F.lit(2), "spans": F.lit(3), "_key": F.lit(4)})
    clashing.write.parquet(f"{tmp_root}/documents.parquet")
    items.write.parquet(f"{tmp_root}/benchmark.parquet")
    stage_docs = spark.read.parquet(f"{tmp_root}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, stage_docs, tmp_root)
        assert result.columns == clashing.columns
    sequences = corpus_pipeline.run(spark, tmp_root).collect()
    kept = {p["doc_id"] for s in sequences for p in s["parts"]}
    assert 5 in kept and 3 not in kept and not kept & {300, 301, 302, 303}


def test_contamination_with_many_items_that_share_a_phrase(spark):
    phrase = "one phrase of eleven words that very many items here share"
    documents = [(i, f"start{i} {phrase} end{i}") for i in range(2_000)] + [(-1, "nothing of the kind")]
    items = [(f"q{i:04}", f"{phrase} item{i}") for i in range(1_000)]
    got = decontamination.find_contamination(
        spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string")
    )
    counts = Counter((r["n_words"], r["n_hit"], len(r["items"])) for r in got.collect())
    assert counts == {(13, 11, 1_000): 2_000, (4, 0, 0): 1}


def test_archives_are_read_by_several_tasks(spark, tmp_root):
    pages = spark.range(40).selectExpr("id AS page_id", "'u' AS url", "repeat(cast(id AS string), 600) AS html").repartition(8)
    archives = warc.write_archives(pages, f"file://{tmp_root}/archives")
    read = warc.read_archives(archives).select("page_id", F.spark_partition_id().alias("task")).collect()
    assert sorted(r["page_id"] for r in read) == list(range(40))
    assert len({r["task"] for r in read}) > archives.count() // 2 > 1


@pytest.mark.parametrize("total", [0, 10_000_000, 10_000_000_000])
def test_fingerprints_make_as_many_lookups_at_any_size(total):
    _, patterns, _ = simhash.lookup_plan(total)
    assert sum(map(len, patterns)) == 45
