"""Byte-pair encoding and decoding of texts of any length.

Two bytes that stand side by side in no token of the vocabulary can never be
merged, so a text may be cut between them for certain. Cuts are made where
the second byte is a space or a line break: the tokenizer's own word pattern
breaks there as well. The pieces are encoded one by one, each distinct piece
once while a task remembers it, and their ids are strung together.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelfsight.llm.keys import extended, without

# how byte-level BPE vocabularies of this family split a text into words before merging
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 150_000  # distinct pieces that a task keeps the ids of


@functools.lru_cache(maxsize=2)
def vocabulary(path: str) -> tuple[tiktoken.Encoding, list[bytes]]:
    """The merges of a byte-level BPE file (format of the tokenizers library) and the bytes of each id."""
    with open(path, encoding="utf-8") as file:
        held = json.load(file)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves in the file; the others follow from 256 on
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    special = {t["content"]: t["id"] for t in held["added_tokens"]}
    ranks = {bytes(map(byte.__getitem__, token)): i for token, i in held["model"]["vocab"].items() if token not in special}
    tokens = {i: token for token, i in ranks.items()} | {i: token.encode() for token, i in special.items()}
    merges = tiktoken.Encoding(os.path.basename(path), pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)
    return merges, [tokens.get(i, b"") for i in range(max(tokens) + 1)]


@functools.lru_cache(maxsize=2)
def certain_pieces(path: str) -> re.Pattern[bytes]:
    """Matches pieces that end before a space or line break wherever no token holds the two bytes around the cut."""
    pairs = {pair for token in vocabulary(path)[1] for pair in zip(token, token[1:], strict=False)}
    inside = []  # a break after one of these bytes may lie inside a token
    for after in b" \n":
        if before := b"".join(b"\\x%02x" % b for b in range(256) if (b, after) in pairs):
            inside.append(b"(?<=[%s])\\x%02x[^ \n]*" % (before, after))
    return re.compile(b"(?s).[^ \n]*" + (b"(?:%s)*" % b"|".join(inside) if inside else b""))


class Pieces(dict):
    """The ids of the pieces met so far, as little-endian 32-bit numbers; a new piece is encoded when it is asked for."""

    def __init__(self, merges: tiktoken.Encoding):
        self.merges = merges

    def __missing__(self, piece: bytes) -> bytes:
        self[piece] = ids = np.array(self.merges.encode(piece.decode(), allowed_special="all"), "<u4").tobytes()
        return ids

    def encode(self, pieces: list[bytes]) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
        return b"".join(map(self.__getitem__, pieces))


def encode(docs: DataFrame, path: str, text: str = "text", out: str = "ids") -> DataFrame:
    """``docs`` with column ``out``, the text's token ids (a column of that name is replaced).

    The ids are those that the tokenizers library gives for the whole text
    without special tokens added; strings of special tokens inside a text count
    as these tokens. Null and empty texts have no ids.
    """
    docs = without(docs, out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece, known = certain_pieces(path), Pieces(vocabulary(path)[0])
        for batch in batches:
            ids = [known.encode(piece.findall((x.as_py() or "").encode())) for x in batch.column(text)]
            yield extended(batch, **{out: _lists(ids)})

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(out, T.ArrayType(T.IntegerType()))]))


def _lists(ids: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0, *(len(x) // 4 for x in ids)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))


def decode(encoded: DataFrame, path: str, ids: str = "ids") -> DataFrame:
    """``encoded`` with decoded, the text of its ids (a column of that name is replaced); null ids give an empty text.

    Bytes that are no valid UTF-8 together become replacement characters.
    """
    encoded = without(encoded, "decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = vocabulary(path)[1]
        for batch in batches:
            texts = (b"".join(map(tokens.__getitem__, x.values.to_numpy().tolist() if x.is_valid else ())) for x in batch.column(ids))
            yield extended(batch, decoded=pa.array((t.decode(errors="replace") for t in texts), pa.string()))

    return encoded.mapInArrow(run, T.StructType([*encoded.schema.fields, T.StructField("decoded", T.StringType())]))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and the text that they decode to, as digests.

    Returns doc_id, n_tokens, the SHA-256 of the ids as little-endian unsigned
    32-bit numbers and that of the decoded text.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return digests(decode(encode(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"), path), path))


def digests(decoded: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [x.values.to_numpy().astype("<u4", copy=False) for x in batch.column("ids")]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_tokens": pa.array(map(len, ids), pa.int64()),
                "ids_sha256": [hashlib.sha256(x.tobytes()).hexdigest() for x in ids],
                "decoded_sha256": [hashlib.sha256(x.as_py().encode()).hexdigest() for x in batch.column("decoded")]})

    return decoded.select("doc_id", "ids", "decoded").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
