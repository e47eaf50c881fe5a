"""Token counts of a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece in a text. Dynamic
programming keeps, for each position, only the best score of a split up to it and
the number of its pieces. Of equally good splits the one whose last piece is
longest wins, as in the common unigram tokenizers. Texts are cut before white
space wherever no piece reaches across, and a task counts each distinct part once.
"""

from __future__ import annotations

import functools
import math
import os
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from shelfsight.llm.keys import extended, without

SPACE = "▁"  # stands for a space within pieces
REMEMBERED = 500_000
UNKNOWN = 10.0  # how much worse than the worst piece a character without a piece scores


class UnigramCounter:
    """Counts the pieces of the best split of a text by a vocabulary of (piece, score)."""

    def __init__(self, vocabulary: dict[str, float]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.characters = {p for p in vocabulary if len(p) == 1}
        self.unknown = min(vocabulary.values()) - UNKNOWN
        across = any(a != SPACE and b == SPACE for piece in vocabulary for a, b in zip(piece, piece[1:], strict=False))
        self.parts = re.compile("(?s).+" if across else f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
        self.known: dict[str, int] = {}

    def count(self, text: str | None) -> int:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        total = 0
        for part in self.parts.findall((text or "").replace(" ", SPACE)):
            if part not in self.known:
                self.known[part] = self.best(part)
            total += self.known[part]
        return total

    def best(self, part: str) -> int:
        """A character without a piece of its own counts as one token for each of its UTF-8 bytes."""
        score, count = [0.0] + [-math.inf] * len(part), [0] * (len(part) + 1)
        matches = self.automaton.iter(part)
        end, found = next(matches, (len(part), None))
        for at, character in enumerate(part):
            while end == at:  # longest piece first
                size, value = found
                if score[at + 1 - size] + value > score[at + 1]:
                    score[at + 1], count[at + 1] = score[at + 1 - size] + value, count[at + 1 - size] + 1
                end, found = next(matches, (len(part), None))
            if character not in self.characters and score[at] + self.unknown > score[at + 1]:
                score[at + 1], count[at + 1] = score[at] + self.unknown, count[at] + len(character.encode())
        return count[-1]


@functools.lru_cache(maxsize=2)
def counter(path: str) -> UnigramCounter:
    """The pieces of a sentencepiece model; a piece's score is the log of its share by Zipf's law, from its rank in the file."""
    model = SentencePieceProcessor(model_file=path)
    pieces = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    return UnigramCounter({model.id_to_piece(i): -math.log(rank) for rank, i in enumerate(pieces, 1)})


def count_tokens(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """``docs`` with n_tokens (a column of that name is replaced); null and empty texts have none."""
    docs = without(docs, "n_tokens")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = counter(path)
        for batch in batches:
            yield extended(batch, n_tokens=pa.array((pieces.count(x.as_py()) for x in batch.column(text)), pa.int64()))

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("n_tokens", T.LongType())]))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document by the 32,000 pieces of the installed vocabulary: doc_id, n_tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"), path)\
        .select("doc_id", "n_tokens")
