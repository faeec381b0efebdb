"""The corpus operators against plain Python versions, on small invented texts with odd rows among them."""

import collections
import hashlib
import itertools
import os
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pluvio.llm import repeats
from pluvio.llm.contamination import contamination
from pluvio.llm.fingerprints import compare_versions
from pluvio.llm.language import fit_language_model
from pluvio.llm.near_copies import near_copy_groups, signatures
from pluvio.llm.packing import choose_cuts, encode, pack_documents
from pluvio.llm import personal_data as module
from pluvio.llm.personal_data import _is_exact, personal_data, propose, redact
from pluvio.llm.quality import estimate_labellers, fit_quality_model
from pluvio.llm.repeated_bytes import common_prefixes, remove_repeated_bytes, suffix_order
from pluvio.llm.repeated_words import remove_repeated_words
from pluvio.llm.web_archive import read_archives, write_archives

# Extra columns with names that the operators use themselves.
SCHEMA = "doc_id long, text string, start int, kept string, spans int, candidates string"


def _texts():
    """Made-up documents: random words, shared passages, copies, a null, blanks and a run of one letter."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 6)))
    base = [[word() for _ in range(rng.randint(40, 160))] for _ in range(25)]
    passage = [word() for _ in range(60)]
    texts = [" ".join(w) for w in base]
    texts += [" ".join(w[:20] + passage + w[20:]) for w in base[:8]]
    texts += [texts[3], texts[3], texts[4].upper(), " ".join(base[5][:-1]), texts[6] + "\n" + texts[6], None, "", " \n\t", "one two", "One two", "a" * 400, "a " * 90]
    return texts


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i * 7 - 20, t, 1, "x", 2, None) for i, t in enumerate(texts)], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_repeated_words_match_a_count_of_all_windows(docs, texts, nothing):
    words = {i * 7 - 20: _words(t) for i, t in enumerate(texts)}
    seen = collections.Counter(tuple(w[j : j + 35]) for w in words.values() for j in range(len(w) - 34))
    found = {r.doc_id: r for r in remove_repeated_words(docs).collect()}
    assert found.keys() == words.keys()
    for i, w in words.items():
        gone = {k for j in range(len(w) - 34) if seen[tuple(w[j : j + 35])] > 1 for k in range(j, j + 35)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        assert (found[i].n_words, found[i].n_removed, found[i].kept_text) == (len(w), len(gone), kept)
    assert remove_repeated_words(nothing).count() == 0


def test_repeated_bytes_keep_the_first_occurrence(docs, texts, nothing):
    found, seen = {r.doc_id: r for r in remove_repeated_bytes(docs).collect()}, set()
    for i, text in enumerate(texts):
        data, gone = (text or "").encode(), set()
        for j in range(len(data) - 99):
            if data[j : j + 100] in seen:
                gone |= set(range(j, j + 100))
            seen.add(data[j : j + 100])
        row = found[i * 7 - 20]
        assert bytes(row.kept) == bytes(c for k, c in enumerate(data) if k not in gone)
        assert row.n_spans == sum(k - 1 not in gone for k in gone)
    assert remove_repeated_bytes(nothing).count() == 0


def test_transform_finds_which_neighbours_share_a_prefix():
    rng = random.Random(5)
    pieces = [rng.choices([2, 3, 257], k=rng.randint(1, 60)) for _ in range(40)]
    symbols = np.array([x for p in pieces + pieces[:9] + [[7] * 50] for x in [*p, 1]] + [0])
    order = suffix_order(symbols, 21)
    starts = [symbols[i : i + 21].tolist() for i in order]
    assert sorted(order.tolist()) == list(range(len(symbols))) and starts == sorted(starts)
    fewer = [True] + [a[:20] != b[:20] for a, b in itertools.pairwise(starts)]
    assert common_prefixes(symbols, order, 20).tolist() == fewer


def test_byte_pieces_are_compared_without_hashing_their_texts(monkeypatch):
    monkeypatch.setattr(repeats, "Rolling", None)
    text = b"0123456789" * 30
    found = [{"anchor": 5, "start": 20, "n": 3, "copies": 1, "crowded": False}]
    batch = pa.RecordBatch.from_pydict({"doc_id": [1], "packed": [pa.Codec("zstd").compress(text, asbytes=True)], "size": [len(text)], "found": [found]})
    (out,) = repeats._contents(repeats.Unit(words=False, window=100, gram=32))(iter([batch]))
    assert out.to_pylist() == [{"anchor": 5, "doc_id": 1, "start": 20, "n": 3, "copies": 1, "content": text[20:122]}]


def test_near_copies_match_all_pairs(docs, texts, nothing):
    sets = {}
    for i, t in enumerate(texts):
        w = _words(_lower(t))
        sets[i * 7 - 20] = {tuple(w[j : j + 5]) for j in range(max(len(w) - 4, 1))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    found = near_copy_groups(docs).collect()
    assert {r.doc_id: r.component_id for r in found} == group
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (r.doc_id == r.component_id) for r in found)
    assert near_copy_groups(nothing).count() == 0


def test_near_copies_of_a_spread_out_group_are_all_joined(spark):
    rng = random.Random(3)
    base = [str(rng.random()) for _ in range(120)]  # made-up words
    rows = []
    for i in range(300):
        gone = set(rng.sample(range(120), rng.randint(6, 9)))
        rows.append((i, [f"{i}-{j}" if j in gone else w for j, w in enumerate(base)]))
    group = list(range(300))
    for a, x in rows:
        for b, y in rows[:a]:
            common = len(set(x) & set(y))
            if group[a] != group[b] and 100 * common >= 80 * (240 - common):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_copy_groups(docs, shingle=1).collect()} == dict(enumerate(group))


def test_signatures_estimate_the_similarity():
    rng = np.random.default_rng(5)
    a = rng.integers(0, 1 << 63, 900).astype(np.uint64)
    b = np.concatenate([a[:600], rng.integers(0, 1 << 63, 300).astype(np.uint64)])
    s = signatures(np.concatenate([a, b]), np.array([0, 900, 1800]))
    assert abs((s[0] == s[1]).mean() - 600 / 1200) < 0.12


def test_contamination_matches_a_scan_for_every_window(spark, docs, texts, nothing):
    plain = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(t))
    items = [(1, " ".join(_words(texts[0])[10:30])), (2, "ONE, two!"), (3, texts[7]), (4, None), (5, ""), (10, "a"), (11, "zz yy xx")]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in contamination(docs, table).collect()}
    for i, t in enumerate(texts):
        w, hit, ids = plain(t), set(), set()
        for item, passage in items:
            p = plain(passage)
            k = min(13, len(p))
            windows = {tuple(p[j : j + k]) for j in range(len(p) - k + 1)} if p else set()
            at = {j + x for j in range(len(w) - k + 1) if tuple(w[j : j + k]) in windows for x in range(k)}
            hit |= at
            ids |= {str(item)} if at else set()
        row = found[i * 7 - 20]
        assert (row.n_words, row.n_hit, row.item_ids) == (len(w), len(hit), sorted(ids))
        assert row.items_sha256 == hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()
    assert contamination(nothing, table).count() == 0
    assert contamination(docs, table.limit(0)).where("n_hit > 0").count() == 0


def test_contamination_of_a_text_that_repeats_one_word(spark):
    table = spark.createDataFrame([(1, "na " * 1_000_000), (2, "na " * 12), (3, "ba " + "na " * 13 + "ba")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "na " * 200), (8, "na " * 20 + "ba " + "na " * 20)], "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in contamination(table, items).collect()}
    assert found == {1: (1_000_000, 1_000_000, ["7", "8"]), 2: (12, 0, []), 3: (15, 15, ["7", "8"])}


def test_fingerprints_tell_the_share_of_common_lines(spark):
    many = "\n".join(map(str, range(300)))
    pairs = [("a\nb", "a\nc"), (many, many + "\nx"), (many, "0\n1"), (None, ""), ("q", "q"), ("a\na\nb", "b\na")]
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, old string, new string")
    for r in compare_versions(table, "old", ["new"]).collect():
        a, b = (set((t or "").split("\n")) for t in pairs[r.i])
        assert r.near_new == pytest.approx(len(a & b) / len(a | b))
        assert (a != b) or r.fingerprint_old == r.fingerprint_new
    assert compare_versions(table.limit(0), "old", ["new"]).count() == 0


def test_fingerprints_keep_the_unchanged_half_of_a_long_line(spark):
    rng = random.Random(6)
    line = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(2000))
    old, other = line(), line()
    table = spark.createDataFrame([(old, old[:6000] + other[6000:], other)], "old string, new string, other string")
    (row,) = compare_versions(table, "old", ["new", "other"]).collect()
    assert 0.2 < row.near_new < 0.5 and row.near_other < 0.05


def test_language_is_found_on_texts_not_learned_from(spark, nothing):
    rng = random.Random(1)
    made = [("ab", "abcabd"), ("xy", "xyzxyw")]  # two made-up languages with letters of their own
    rows = [(lang, " ".join("".join(rng.choices(letters, k=4)) for _ in range(20))) for lang, letters in made for _ in range(40)]
    model = fit_language_model(spark.createDataFrame([*rows, (None, "abc"), ("ab", None)], "lang string, text string"))
    asked = spark.createDataFrame([("abba",), ("xyyx zw",), (None,), ("12 3 ½ ² ①",)], "text string")
    assert [r[0] for r in asked.select(model.predict(F.col("text"))["lang"]).collect()] == ["ab", "xy", "und", "und"]
    unlearned = fit_language_model(nothing.withColumn("lang", F.lit("ab")))
    assert asked.select(unlearned.predict(F.col("text"))["lang"]).distinct().collect()[0][0] == "und"


def test_personal_data_in_exact_formats(spark, nothing):
    # Invented addresses and numbers.
    text = "é jo@mail.example.com, 10.0.0.255 and 10.0.0.256; 4111 1111 1111 1111 or 4111 1111 1111 1112, +1 (555) 010-9999."
    docs = spark.createDataFrame([(1, text, 0), (2, None, 0), (3, "", 0), (4, "none", 0)], "doc_id long, text string, spans int")
    spans = personal_data(docs)
    (row,) = spans.collect()
    assert [text[s.start : s.end] for s in row.spans if s.exact] == ["jo@mail.example.com", "10.0.0.255", "4111 1111 1111 1111", "+1 (555) 010-9999"]
    clean = {r.doc_id: r.text for r in redact(docs, spans).collect()}
    assert clean[1].startswith("é [email], [ip] and 10.0.0.256; [card] or") and clean[2] is None and clean[4] == "none"
    assert personal_data(nothing).count() == 0


def test_exact_formats_equal_their_patterns_and_long_runs_take_no_time():
    """Made-up strings of the formats' own characters, against the formats as plain patterns."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    rng = random.Random(2)
    for letters in ("a1.@", "a.@_-%", "12.", "1. +-", "0123456789 -+"):
        for _ in range(1500):
            text = "".join(rng.choices(letters, k=rng.randint(0, 40)))
            plain = [(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text) if _is_exact(k, m.group())]
            assert [s[:3] for s in propose(text) if s[3]] == plain, text
    started = time.monotonic()
    for run in ("1" * 1_000_000, "a" * 1_000_000, "a@" * 300_000, "1." * 300_000, "+1" * 300_000, "555 010 9999, " * 20_000, "1.1.1.1 555 010 9999, " * 20_000):
        assert list(propose(run)) is not None
    assert time.monotonic() - started < 60


def test_personal_data_in_loose_forms(spark):
    # Invented addresses and numbers.
    rng = random.Random(4)
    number = lambda: f"({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
    rows = [(i, f"some words here u{i}.x@mail{i % 7}.example.com and more words +1 {number()} end") for i in range(300)]
    personal = ["jo at mail dot org", "ann.b [at] post [dot] example [dot] com", "(394) 555-4006", "212-555-0187"]
    harmless = ["2021-03-14", "home at last.Then", "12 40 33 51", "15 000 000"]
    rows += [(1000 + i, f"some words here {t} and more") for i, t in enumerate(personal + harmless)]
    texts = dict(rows)
    found = personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id >= 1000").collect()
    assert sorted(texts[r.doc_id][s.start : s.end] for r in found for s in r.spans) == sorted(personal)


def test_all_examples_of_the_corpus_train_the_personal_data_trees(spark, monkeypatch):
    # Invented addresses.
    rows = [(i, f"write to u{i}.x@mail{i % 7}.example.com today") for i in range(9000)]
    weights = []

    class Trees(module.GBTClassifier):
        def fit(self, examples):
            weights.append(examples.agg(F.sum("weight")).first()[0])
            assert self.getMaxBins() ** 2 >= examples.count()
            return super().fit(examples)

    monkeypatch.setattr(module, "GBTClassifier", Trees)
    personal_data(spark.createDataFrame(rows, "doc_id long, text string")).count()
    learning = sum(1 for i, text in rows for _ in module._examples("email", text, 9, text.index(" today")))
    one, other, both = weights
    assert learning > 20_000 and both == one + other == learning and 0.45 * learning < one < 0.55 * learning


def test_labellers_and_scorer_find_what_reviewers_reject(spark, nothing):
    votes = np.array([[1, 1, 0], [0, 0, 0], [1, 0, 0], [0, -1, 1]])
    posterior, _ = estimate_labellers(votes, np.array([30.0, 200, 20, 1]))
    assert posterior[0] > 0.9 > 0.1 > posterior[1]
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    rows = [(i, " ".join([word() for _ in range(30)] + ["vile"] * (i % 4 == 0))) for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(200)], "doc_id long, quality int, toxic int")
    model = fit_quality_model(docs, labels)
    judged = {r.doc_id: r.p >= 0.5 for r in docs.select("doc_id", model.score(F.col("text")).alias("p")).collect()}
    assert np.mean([judged[i] == (i % 4 == 0) for i in range(200, 400)]) > 0.95 and not judged[900] and not judged[901]
    assert docs.select(fit_quality_model(nothing, labels.limit(0)).score(F.col("text"))).count() == 402


def test_packing_holds_every_token_once(docs, texts, nothing):
    from pluvio.llm.packing import encode

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = sorted(pack_documents(docs, path, length=64).collect(), key=lambda r: (r.doc_id, r.start))
    ids, ends = encode(texts, path)
    for i in range(len(texts)):
        own, at = ids[ends[i] : ends[i + 1]], 0
        for p in (p for p in pieces if p.doc_id == i * 7 - 20):
            assert p.start == at and p.ids_crc32 == zlib.crc32(own[at : at + p.length].tobytes())
            at += p.length
        assert at == len(own)
    filled = collections.defaultdict(int)
    for p in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert p.offset == filled[p.sequence_id]
        filled[p.sequence_id] += p.length
    assert max(filled.values()) <= 64
    assert pack_documents(nothing, path).count() == 0


def test_cuts_are_the_cheapest():
    at, costs = np.array([0, 3, 7, 9, 12, 16, 20]), np.array([0.0, 5, 0, 1, 0, 2, 0])
    best = {0: 0.0}
    for i in range(1, len(at)):
        best[i] = min(best[j] + 8 - (at[i] - at[j]) + costs[i] for j in range(i) if at[i] - at[j] <= 8)
    cuts = choose_cuts(at, costs, 8)
    spent = sum(8 - (b - a) + costs[list(at).index(b)] for a, b in zip(cuts, cuts[1:]))
    assert spent == best[len(at) - 1]


def test_archives_round_trip(spark, tmp_path):
    big = "é<p>" * 700_000  # several chunks
    pages = [(1, "http://a.example/", big), (2, None, None), (3, "u", "x"), (4, "u v\r\nw", "x"), (5, "u", ""), (6, "u", big)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    chunks = read_archives(write_archives(table, str(tmp_path)), str(tmp_path)).collect()
    parts = collections.defaultdict(list)
    for c in sorted(chunks, key=lambda c: (c.page_id, c.chunk_no)):
        parts[c.page_id].append(c)
    assert {i: p[-1].refers_to for i, p in parts.items()} == {1: None, 2: None, 3: None, 4: 3, 5: 2, 6: 1}
    for i, _, html in pages:
        if parts[i][-1].refers_to is None:
            assert b"".join(bytes(c.data) for c in parts[i]).decode() == (html or "")
            assert parts[i][-1].digest_so_far == parts[i][-1].payload_digest
    assert len(parts[1]) > 2


def test_packed_ids_are_those_of_the_json_tokenizer():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = ["a <|endoftext|> b", "<|endoftext|><|endoftext|>", "<|endoftext|", "It's 12 o'clock\n\n  é½ 漢字!  ", "", None]
    ids, ends = encode(texts, os.path.join(folder, "byte_bpe_50k.tiktoken"))
    expected = [[*plain.encode(t or "", add_special_tokens=False).ids, 0] for t in texts]
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == expected


def test_archives_of_no_pages_hold_no_records(spark, tmp_path):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(write_archives(none, str(tmp_path)), str(tmp_path)).count() == 0
