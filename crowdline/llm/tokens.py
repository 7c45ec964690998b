"""Byte-pair encoding with reuse of content-defined chunks.

A rolling hash over the last bytes cuts a text into chunks, so that passages
shared by several documents give the same chunks wherever they stand.  Each
task encodes a chunk once and looks it up for its later documents, from a
memory of bounded size.  No text is shuffled.

A cut may fall inside a word, so chunks are not simply strung together.  Each
join is repaired: the stretch around the cut is widened on both sides to the
nearest place where no token can reach across (a space after a visible
character, or a full stop or comma after a Chinese character), where the chunk's
tokens and the whole text's tokens agree, and is encoded anew.  The ids are those
of the whole text encoded at once.

A null text counts as empty and has no ids.  Strings of special tokens inside a
text become their special ids, as the vocabulary file prescribes.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crowdline.llm.texts import map_texts, read_documents

# The split rule of byte-level vocabularies of this kind.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
           r"|\s+(?!\S)|\s+")

# A cut follows a byte where these bits of the rolling hash are zero: one in
# 1,024.  The hash covers the last 16 bytes.
CUT_BITS = np.uint32(1023 << 6)
# Each task remembers chunks that take up to this much, with about so much for the
# objects that hold one.
MEMORY_BYTES = 16 << 20
ENTRY_BYTES = 300
# The fast encoder's split rule runs out of stack within very long white space.
LONG_SPACE = 100_000

_MIX = np.random.default_rng(7).integers(0, 2**32, 256, dtype=np.uint32)


def read_vocabulary(path: str) -> str:
    """The content of a byte-level BPE file, to be shipped to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=2)
def load_encoding(vocabulary: str) -> tiktoken.Encoding:
    """An encoder with the ids and special tokens of a vocabulary file."""
    content = json.loads(vocabulary)
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    # The file spells bytes as printable characters: the visible Latin-1 ones
    # stand for themselves, the others follow from code point 256 upwards.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spelled = {chr(b): b for b in plain}
    spelled |= {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
    ranks = {bytes(spelled[c] for c in token): rank
             for token, rank in content["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("from-file", pat_str=PATTERN, mergeable_ranks=ranks,
                             special_tokens=special)


@lru_cache(maxsize=2)
def load_tokenizer(vocabulary: str) -> Tokenizer:
    """A slower encoder of the same vocabulary that takes any text."""
    return Tokenizer.from_str(vocabulary)


def cuts(data: np.ndarray) -> np.ndarray:
    """Places after which the rolling hash ends a chunk."""
    rolling = _MIX[data]
    for step in (1, 2, 4, 8):
        shifted = rolling.copy()
        shifted[step:] += rolling[:-step] << np.uint32(step)
        rolling = shifted
    return np.flatnonzero((rolling & CUT_BITS) == 0) + 1


def safe_places(codes: np.ndarray) -> np.ndarray:
    """Places that no token reaches across, in a text's UTF-8 bytes.

    A space starts a new token after any character that is not white space:
    visible ASCII, or one whose UTF-8 form is led by a byte that leads no white
    space.  So do the ideographic comma and full stop and the wide comma after a
    Chinese character.
    """
    space = codes == 32
    visible = (codes > 32) & (codes < 127)
    two = (codes >= 0xC3) & (codes <= 0xDF)
    three = (codes >= 0xE4) & (codes <= 0xED)
    places = np.zeros(len(codes), bool)
    places[1:] = space[1:] & visible[:-1]
    places[2:] |= space[2:] & two[:-2]
    places[3:] |= space[3:] & three[:-3]
    chinese = (codes[:-5] >= 0xE5) & (codes[:-5] <= 0xE8)
    first, second, third = codes[3:-2], codes[4:-1], codes[5:]
    stop = (first == 0xE3) & (second == 0x80) & ((third == 0x81) | (third == 0x82))
    comma = (first == 0xEF) & (second == 0xBC) & (third == 0x8C)
    places[3:-2] |= chinese & (stop | comma)
    return np.flatnonzero(places)


def pieces(data: bytes) -> list[tuple[int, int, bool]]:
    """Split a text into (start, end, reusable): the inner parts of its chunks
    and the stretches around the cuts between them."""
    if len(data) < 32:
        return [(0, len(data), False)]
    codes = np.frombuffer(data, np.uint8)
    safe, places = safe_places(codes), cuts(codes)
    if not len(safe) or not len(places):
        return [(0, len(data), True)]
    at = np.searchsorted(safe, places)
    before = np.where(at > 0, safe[at - 1], 0)
    after = np.where(at < len(safe), safe[np.minimum(at, len(safe) - 1)], len(data))
    out, done = [], 0
    for start, end in zip(before.tolist(), after.tolist(), strict=True):
        if start > done:
            out.append((done, start, True))
        if end > done:
            out.append((max(start, done), end, False))
            done = end
    if done < len(data):
        out.append((done, len(data), True))
    return out


def text_encoder(vocabulary: str) -> Callable[[str | None], np.ndarray]:
    """A function from a whole text to its ids, which remembers nothing."""
    encoding = load_encoding(vocabulary)

    def encode(text: str | None) -> np.ndarray:
        text = text or ""
        if len(text) > LONG_SPACE and max(map(len, re.findall(r"\s+", text)), default=0) > LONG_SPACE:
            return np.array(load_tokenizer(vocabulary).encode(text, add_special_tokens=False).ids, np.int32)
        return encoding.encode_to_numpy(text, allowed_special="all").astype(np.int32)

    return encode


def chunk_encoder(vocabulary: str) -> Callable[[str | None], np.ndarray]:
    """A function from a whole text to its ids, with a memory of chunks."""
    encode_whole = text_encoder(vocabulary)
    remembered: dict[bytes, np.ndarray] = {}
    held = 0

    def encode(piece: bytes) -> np.ndarray:
        return encode_whole(piece.decode())

    def encode_once(piece: bytes) -> np.ndarray:
        nonlocal held
        ids = remembered.get(piece)
        if ids is None:
            ids = encode(piece)
            size = len(piece) + ids.nbytes + ENTRY_BYTES
            held += size
            if held > MEMORY_BYTES:
                remembered.clear()
                held = size
            remembered[piece] = ids
        return ids

    def encode_text(text: str | None) -> np.ndarray:
        data = (text or "").encode()
        parts = [encode_once(data[start:end]) if reusable else encode(data[start:end])
                 for start, end, reusable in pieces(data)]
        return np.concatenate(parts)

    return encode_text


def encode_texts(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """Replace the text by ``token_ids``."""
    def make() -> Callable[[str | None], tuple]:
        encode = chunk_encoder(vocabulary)
        return lambda text: (encode(text),)

    return map_texts(docs, text_col, "token_ids array<int>", make)


def decode_tokens(encoded: DataFrame, vocabulary: str, ids_col: str = "token_ids") -> DataFrame:
    """Replace the ids by ``decoded_text``; bytes that are not UTF-8 become
    replacement characters."""
    def make() -> Callable[[list[int] | None], tuple]:
        encoding = load_encoding(vocabulary)
        return lambda ids: (encoding.decode(ids or []),)

    return map_texts(encoded, ids_col, "decoded_text string", make)


def folder_vocabulary(folder: str | None = None) -> str:
    """The byte-level vocabulary in a folder, or in the one ``TOKENIZER_DIR`` names."""
    return read_vocabulary(f"{folder or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


def encode_round_trip(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """Replace the text by ``n_tokens``, ``token_ids`` and ``restored``, whether
    the decoded ids give the text again."""
    def make() -> Callable[[str | None], tuple]:
        encode, encoding = chunk_encoder(vocabulary), load_encoding(vocabulary)

        def round_trip(text: str | None) -> tuple:
            ids = encode(text)
            return len(ids), ids, encoding.decode(ids.tolist()) == (text or "")

        return round_trip

    return map_texts(docs, text_col, "n_tokens long, token_ids array<int>, restored boolean", make)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text, per document."""
    vocabulary = folder_vocabulary()
    encoded = encode_texts(read_documents(spark, root).select("doc_id", "text"), vocabulary).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        "token_ids")
    return decode_tokens(encoded, vocabulary).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded_text", 256).alias("decoded_sha256"))
