"""The corpus pipeline and its stages on small made-up documents, odd rows and clashing column names among them."""

import os
import random

import pytest

import corpus_pipeline
from pluvio.llm import personal_data, stages

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, row string, spans int, id string, kept_id int, count int"
TO_TEXT = [s for _, s in corpus_pipeline.STAGES[:-1]]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up tables: 60 plain documents, a near copy, a benchmark passage, an invented address, and odd rows."""
    rng = random.Random(8)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n))
    texts = {i: prose(80) for i in range(60)}
    passage = prose(40)
    texts |= {100: texts[0] + " more", 101: prose(20) + " " + passage, 102: prose(50) + " jo@mail.example.com " + prose(5), 103: None, 104: ""}
    rows = [(i, t) for i, t in texts.items()]
    rows += [(7, texts[7]), (7, texts[7]), (8, prose(60)), (None, prose(70)), (None, texts[9]), (None, None), (None, "ann@mail.example.com " + prose(40))]
    path = tmp_path_factory.mktemp("tables")
    table = [(i, t, "web", "en", len(t or ""), "r", 1, "i", 2, 3) for i, t in rows]
    spark.createDataFrame(table, SCHEMA).write.parquet(str(path / "documents.parquet"))
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(str(path / "benchmark.parquet"))
    labels = [(i, int(i > 2), 0) for i in range(0, 60, 2)] + [(None, None, None), (4, None, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(path / "labels.parquet"))
    return str(path)


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(os.path.join(folder, "documents.parquet"))


def test_near_copies_keep_one_row_of_a_document_and_rows_without_an_id(spark, docs, folder):
    kept = stages.drop_near_copies(spark, docs, folder)
    ids = sorted(r.doc_id for r in kept.collect() if r.doc_id is not None)
    assert ids == [*range(60), 101, 102, 103, 104]
    assert kept.where("doc_id is null").count() == 3  # the copy of document 9 goes


def test_contaminated_documents_go_and_all_others_stay(spark, docs, folder):
    kept = stages.drop_contaminated(spark, docs, folder).collect()
    assert sorted(r.doc_id for r in kept if r.doc_id is not None) == [*range(60), 100, 102, 103, 104]
    assert sum(r.doc_id is None for r in kept) == 4


def test_personal_data_is_masked_with_and_without_an_id(spark, docs, folder):
    before = {r.doc_id: r.text for r in docs.where("doc_id > 8").collect()}
    after = stages.redact_personal_data(spark, docs, folder).collect()
    for r in after:
        assert "@" not in (r.text or "") and r.n_chars == (None if r.text is None else len(r.text))
        if r.doc_id is not None and r.doc_id > 8:
            assert r.text == (before[r.doc_id] and before[r.doc_id].replace("jo@mail.example.com", "[email]"))
    assert sum((r.text or "").startswith("[email]") for r in after) == 1


@pytest.mark.parametrize("stage", TO_TEXT)
def test_stages_keep_columns_and_take_empty_tables(spark, docs, folder, stage):
    assert stage(spark, docs, folder).schema.simpleString() == docs.schema.simpleString()
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_the_pipeline_packs_what_every_stage_keeps(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    ids = {p.doc_id for p in pieces}
    assert 100 not in ids and 101 not in ids and {*range(3, 60), 102} <= ids
    for i in ids - {None}:
        own = [p for p in pieces if p.doc_id == i]
        assert sum(p.length for p in own) == own[0].doc_tokens


def test_masking_learns_from_every_example(spark, folder, monkeypatch):
    # Invented addresses.
    docs = spark.createDataFrame([(i, f"write to u{i}.x@mail{i % 7}.example.com today") for i in range(12_000)], "doc_id long, text string")
    learned = []

    class Trees(personal_data.GBTClassifier):
        def fit(self, examples):
            learned.append(examples.agg({"weight": "sum"}).first()[0])
            return super().fit(examples)

    monkeypatch.setattr(personal_data, "GBTClassifier", Trees)
    masked = stages.redact_personal_data(spark, docs, folder)
    assert masked.where("text = 'write to [email] today'").count() == 12_000
    one, other, both = learned
    assert both == one + other and min(one, other) > 0.45 * both > 12_000
