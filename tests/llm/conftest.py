import pytest

SCHEMA = "doc_id long, text string, lang string, source string, id long, text_hash string, score string, size string"


@pytest.fixture
def documents(spark):
    """A function that makes a documents table of (id, text) rows, with further
    columns whose names the operators use for values of their own."""
    def make(*rows, lang="en"):
        return spark.createDataFrame(
            [(doc_id, text, lang, "made-up", -1, "extra", "extra", "extra") for doc_id, text in rows], SCHEMA)

    return make


@pytest.fixture
def vocabulary():
    from crowdline.llm.tokens import folder_vocabulary

    return folder_vocabulary()
