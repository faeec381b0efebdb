"""License phrases and notices against a plain search through every word."""

import random
import re

from pluvio.llm.license_scan import NOTICES, PHRASES, license_scan


def _plain(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def _texts():
    """Made-up texts from few words, so that phrases form by chance, with notices among them."""
    rng = random.Random(5)
    words = "gnu general public license apache cc by CC-BY mit MIT the of GNU, Éclair é".split()
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(60)]
    return texts + [None, "", "...", "mit", "MIT\nLicense!", "cc by " * 3000, "gnu general public", "gnu general public licenses"]


def test_phrases_are_found_wherever_their_words_follow_each_other(spark):
    texts = _texts()
    rows = [(i, t, 1, "x", "y") for i, t in enumerate(texts)] + [(3, "mit license", 1, "x", "y"), (None, "cc by", 1, "x", "y"), (4, texts[4], 1, "x", "y")]
    table = spark.createDataFrame(rows, "doc_id long, text string, n int, label string, template string").repartition(3)
    expected = []
    for i, text, *_ in rows:
        words = _plain(text)
        places = [(k, label) for phrase, label in PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
        starts = [k for k, _ in places]
        expected.append((i, len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))))
    found = license_scan(table).collect()
    assert sorted((tuple(r)[:6] for r in found), key=str) == sorted(expected, key=str)
    assert all(set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1 for r in found)
    assert all(r.score == 1 for r in found if r.n_base)
    assert license_scan(table.limit(0)).count() == 0


def test_notices_are_found_with_words_added_changed_or_missing(spark):
    filler = "some words before it "
    rows, expected = [], {}
    for i, (notice, label) in enumerate(NOTICES.items()):
        words = notice.split()
        rows += [(3 * i, filler + notice + " and after"), (3 * i + 2, " ".join(words[: len(words) // 3]))]
        expected[3 * i] = label
        if len(words) > 20:
            middle = len(words) // 2
            rows.append((3 * i + 1, filler + " ".join([*words[:middle], "really", "truly", *words[middle:]])))
            expected[3 * i + 1] = label
    found = {r.doc_id: r for r in license_scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, label in expected.items():
        assert label in found[i].labels.split(","), (i, found[i])
    assert all(found[i].labels == found[i].base_labels and found[i].score < 1 or found[i].n_base for i, _ in rows if i % 3 == 2)


def test_no_worker_but_the_jvm_sees_the_texts(spark):
    plan = license_scan(spark.createDataFrame([(1, "a b")], "doc_id long, text string"))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
