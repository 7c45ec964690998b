"""The stages from documents to tokens, each on odd rows and as a whole."""

import pytest
from tests.conftest import data_dir

from corpus_pipeline import STAGES, run

PROSE = "They walked along the river until the evening came and {} lamps were lit in the old town."


@pytest.mark.parametrize("name, stage", STAGES, ids=[name for name, _ in STAGES])
def test_stages_take_odd_rows_and_keep_clean_ones(spark, documents, name, stage):
    rows = [(i, PROSE.format(word) + f" {word}" * 9) for i, word in enumerate(["red", "blue", "green"])]
    docs = documents(*rows, (None, None), (7, None), (8, ""), (9, "word " * 50_000))
    kept = stage(spark, docs, data_dir("sf0.001"))
    assert {0, 1, 2} <= {r.doc_id for r in kept.select("doc_id").collect()}
    if name != STAGES[-1][0]:
        assert kept.schema == docs.schema
    assert stage(spark, docs.filter("false"), data_dir("sf0.001")).count() == 0


def test_whole_pipeline_ends_in_restorable_tokens(spark):
    rows = run(spark, data_dir("sf0.001")).collect()
    assert len(rows) > 100
    assert all(r.restored and r.n_tokens == len(r.token_ids) for r in rows)
    assert len({r.doc_id for r in rows}) == len(rows)
