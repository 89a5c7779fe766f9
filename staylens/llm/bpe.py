"""Encoding texts with a byte-level BPE vocabulary, and decoding them again.

Texts are cut where a rolling hash over their bytes says so, which puts the same cuts into every
copy of a passage. Each worker process keeps the tokens of the chunks it has seen, so a passage
that many documents share is encoded once and looked up afterwards. A cut may fall inside a token.
Every join is therefore repaired: the stretch around it is encoded anew, and widened on both sides
until it meets places where no token can cross, so the joined tokens are exactly those of the
whole text.
"""

from __future__ import annotations

import json
import os
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.corpus import map_text_blocks, prepare_workers, read_corpus, texts_of
from staylens.llm.word_hashes import GOLDEN, text_bytes

#: Splits text into the pieces within which tokens are merged.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A piece always ends before white space, and between a Chinese or Japanese mark and a letter.
CUT = r"(?<=\S)(?=[ \n])|(?<=[。，、！？；：])(?=[\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5])"
FIRST_CUT, LAST_CUT = regex.compile(CUT), regex.compile(CUT, regex.REVERSE)
WINDOW, MEAN_CHUNK, CACHED_CHARS = 8, 1024, 3_000_000


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@cache
def load_encoding(source: str) -> tiktoken.Encoding:
    """An encoder for the text of a tokenizer file with a byte-level BPE model.

    The file must split text by the usual pattern and number its tokens in the order of merging.
    """
    file = json.loads(source)
    vocabulary, special = file["model"]["vocab"], {t["content"]: t["id"] for t in file["added_tokens"]}
    split = file["pre_tokenizer"]
    if split["type"] != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"] or file["normalizer"]:
        raise ValueError("the tokenizer file must be byte-level, without a prefix space or a normalizer")
    merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in file["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the tokens must be numbered in the order of their merges")
    of = byte_characters()
    ranks = {bytes(of[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    return tiktoken.Encoding("corpus", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)


def read_tokenizer(path: str | None = None) -> str:
    """The text of a tokenizer file; by default byte_bpe_50k.json in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def chunk_ends(texts: pa.Array) -> list[list[int]]:
    """Where the rolling hash cuts each text, in bytes."""
    data, offsets = text_bytes(texts)
    rolling = data.astype(np.uint64)
    for shift in (1, 2, 4):  # the last WINDOW bytes of every place as one number
        rolling[shift:] |= rolling[:-shift] << np.uint64(8 * shift)
    cuts = np.flatnonzero((rolling * GOLDEN) >> np.uint64(40) < (1 << 24) // MEAN_CHUNK) + 1
    cuts = cuts[(cuts < len(data)) & (data[np.minimum(cuts, len(data) - 1)] & 0xC0 != 0x80)]  # not inside a character
    owner = np.searchsorted(offsets, cuts, side="right") - 1
    inside = cuts - offsets[owner] >= WINDOW  # the window must not reach into the text before
    cuts, owner = cuts[inside], owner[inside]
    edges = np.searchsorted(owner, np.arange(len(texts) + 1))
    local = (cuts - offsets[owner]).tolist()
    return [local[a:b] for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]


class ChunkEncoder:
    """Encodes texts chunk by chunk and keeps the tokens of up to CACHED_CHARS characters."""

    def __init__(self, encoding: tiktoken.Encoding) -> None:
        self.encoding, self.known, self.size = encoding, {}, 0

    def once(self, text: str) -> np.ndarray:
        found = self.known.get(text)
        if found is None:
            if self.size > CACHED_CHARS:
                self.known, self.size = {}, 0
            found = self.known[text] = self.encoding.encode_to_numpy(text, allowed_special="all")
            self.size += len(text)
        return found

    def encode(self, text: bytes, ends: list[int]) -> np.ndarray:
        tokens, rest = [], ""
        for low, high in zip([0, *ends], [*ends, len(text)]):
            chunk = text[low:high].decode()
            # The join with the chunk before reaches to the first safe place in this one.
            first = FIRST_CUT.search(chunk) if low else None
            if low and not first:
                rest += chunk
                continue
            start = first.start() if low else 0
            last = LAST_CUT.search(chunk) if high < len(text) else None
            stop = max(start, last.start() if last else 0) if high < len(text) else len(chunk)
            if low:
                tokens.append(self.once(rest + chunk[:start]))
            tokens.append(self.once(chunk[start:stop]))
            rest = chunk[stop:]
        if rest:
            tokens.append(self.once(rest))
        return np.concatenate(tokens)


@cache
def _encoder(source: str) -> ChunkEncoder:
    return ChunkEncoder(load_encoding(source))


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id and the token ids of every whole text; missing texts are empty and have no tokens.

    ``tokenizer`` is the text of a tokenizer file. Its special tokens are recognised in texts.
    """
    source = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(texts: pa.Array) -> dict[str, object]:
        encoder = _encoder(source.value)
        whole = texts.cast(pa.binary()).to_pylist()
        ids = [encoder.encode(text, ends) for text, ends in zip(whole, chunk_ends(texts))]
        return {"ids": pa.ListArray.from_arrays(np.cumsum([0, *map(len, ids)], dtype=np.int32), np.concatenate(ids).astype(np.int32))}

    return map_text_blocks(texts_of(docs), encode, {"ids": "array<int>"})


def decode_tokens(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` with one more column, decoded: the text that its token ids stand for."""
    prepare_workers(encoded.sparkSession)
    source = encoded.sparkSession.sparkContext.broadcast(tokenizer)

    def decode(batches):
        encoding = load_encoding(source.value)
        for batch in batches:
            texts = [encoding.decode_bytes(row.values.to_numpy()).decode("utf-8", "replace") for row in batch["ids"]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "decoded"])

    columns = ", ".join(f"`{name}` {kind}" for name, kind in encoded.dtypes)
    return encoded.mapInArrow(decode, f"{columns}, decoded string")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every corpus text, and return digests of the ids and of the decoded text."""
    tokenizer = read_tokenizer()
    decoded = decode_tokens(encode_texts(read_corpus(spark, data_dir, "documents"), tokenizer), tokenizer)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def encode_corpus(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document, ready for training. ``data_dir`` is not read."""
    return encode_texts(docs, read_tokenizer()).select("doc_id", F.size("ids").alias("n_tokens"), "ids")
