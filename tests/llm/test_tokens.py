"""Token ids, compared with the tokenizers library on whole texts."""

import os
import random

import pytest
from tokenizers import Tokenizer

from crowdline.llm.tokens import chunk_encoder, decode_tokens, encode_round_trip, encode_texts, pieces, text_encoder

PASSAGE = "A passage that many documents share, with numbers (12,345) and names like Ana. " * 40


@pytest.fixture(scope="module")
def reference():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def odd_texts():
    draw = random.Random(3)
    letters = "ab  \n\t.,'s1é漢😀  ́-"
    noise = ["".join(draw.choices(letters, k=n)) for n in (1, 40, 3_000, 20_000)]
    return [None, "", " ", "a", "\n\n  x", "it's <|endoftext|> here<|endoftext|>now", "x" * 5_000, " " * 5_000,
            PASSAGE, "Before it. " + PASSAGE + "After it.", PASSAGE[7:] * 3, *noise]


def test_ids_of_texts_encoded_at_once(vocabulary, reference):
    encode = text_encoder(vocabulary)
    for text in [*odd_texts(), " " * 150_000]:
        assert encode(text).tolist() == reference(text)


def test_chunked_ids_equal_those_of_the_whole_text(vocabulary, reference):
    encode = chunk_encoder(vocabulary)
    for text in odd_texts():
        assert encode(text).tolist() == reference(text)


def test_shared_passages_give_the_same_chunks_anywhere():
    def reusable(text):
        data = text.encode()
        return {data[a:b] for a, b, again in pieces(data) if again}

    draw = random.Random(5)
    passage = " ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(3_000))
    shared = reusable("one start " + passage) & reusable("quite another beginning " + passage)
    assert sum(map(len, shared)) > 0.8 * len(passage)


def test_other_scripts_are_cut_into_chunks(vocabulary, reference):
    draw = random.Random(6)
    chinese = "".join(draw.choice("漢字文書検索大学生活時間，。、") for _ in range(20_000))
    russian = " ".join("".join(draw.choices("абвгдежзик", k=6)) for _ in range(5_000))
    encode = chunk_encoder(vocabulary)
    for text in (chinese, russian):
        assert max(end - start for start, end, _ in pieces(text.encode())) < 20_000
        assert encode(text).tolist() == reference(text)


@pytest.mark.parametrize("space", [" ", "\n"])
def test_very_long_white_space(vocabulary, reference, space):
    text = "before" + space * 2_000_000 + "after it"
    assert chunk_encoder(vocabulary)(text).tolist() == reference(text)


def test_decoding_restores_every_text(documents, vocabulary):
    docs = documents(*enumerate(odd_texts()), (3, "a"))
    encoded = encode_texts(docs, vocabulary)
    restored = sorted((r.doc_id, r.decoded_text) for r in decode_tokens(encoded, vocabulary).collect())
    assert restored == sorted((r.doc_id, r.text or "") for r in docs.collect())


def test_round_trip_reports_counts_and_replaces_clashing_columns(documents, vocabulary):
    docs = documents((1, "two words"), (2, None)).withColumnRenamed("score", "n_tokens")
    rows = {r.doc_id: r for r in encode_round_trip(docs, vocabulary).collect()}
    assert (rows[1].n_tokens, rows[2].n_tokens) == (2, 0)
    assert rows[1].restored and rows[2].restored
    assert rows[1].text_hash == "extra"
    assert encode_round_trip(docs.filter("false"), vocabulary).count() == 0
