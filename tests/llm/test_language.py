"""Language identification on made-up prose and on held-out documents."""

from tests.conftest import data_dir

from crowdline.llm.language import classifier, document_languages, drop_unclear, identify_languages, learn_languages
from crowdline.llm.texts import read_documents

DICTIONARIES = {"en": b"the weather was fine and they walked along the river until evening",
                "de": "das wetter war schön und sie gingen bis zum abend am fluss entlang".encode()}
GERMAN = "Am Abend gingen sie entlang am Fluss, das Wetter war schön."


def test_texts_without_letters_have_no_language():
    classify = classifier(DICTIONARIES)
    assert [classify(text)[0] for text in (None, "", " 12 ½ ² _ !", "\n")] == ["und"] * 4
    assert classify(GERMAN)[0] == "de"
    assert classify(GERMAN * 5_000)[0] == "de"


def test_without_labels_nothing_is_known(documents):
    docs = documents((1, GERMAN), (2, None), lang=None)
    assert learn_languages(docs) == {}
    assert {r.lang_pred for r in identify_languages(docs, {}).collect()} == {"und"}


def test_unclear_documents_go_and_columns_stay(documents):
    docs = documents((1, GERMAN), (2, None), (3, "12"), (4, GERMAN), (4, GERMAN), (5, "q"))
    kept = drop_unclear(docs, DICTIONARIES)
    assert kept.schema == docs.schema
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 4]
    assert drop_unclear(docs.filter("false"), DICTIONARIES).count() == 0


def test_clashing_columns_are_replaced(documents):
    row = identify_languages(documents((1, GERMAN)), DICTIONARIES).first()
    assert 0.5 < row.score <= 1
    assert row.text_hash == "extra"


def test_held_out_accuracy(spark):
    found = document_languages(spark, data_dir("sf0.01")).filter("held_out").join(
        read_documents(spark, data_dir("sf0.01")).select("doc_id", "lang"), "doc_id")
    right, total = found.filter("lang = lang_pred").count(), found.filter("lang IS NOT NULL").count()
    assert right > 0.97 * total
