"""Fill-in-the-middle training texts, cut and rearranged in compressed form.

A text is stored as a run of independent zstandard frames, with the number of
units (a word and the white space before it) and of characters up to the end of
each frame. To cut a text after some unit, only the frame that holds the cut is
unpacked; all other frames move to their new place as they are. A digest reads
the frames one after another, so no task needs a second copy of a long text.

The frames of a text laid end to end are a valid zstandard stream that any tool can read.
"""

from __future__ import annotations

import bisect
import hashlib
import itertools
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelfsight.llm.keys import extended, without

FRAME = 1 << 17  # bytes of text after which a frame ends with the next word
UNIT = re.compile(rb"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
WORD_END = re.compile(rb"[^\x20\x09-\x0D](?=[\x20\x09-\x0D])")
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
FRAMES = T.StructType([T.StructField("data", T.ArrayType(T.BinaryType())), T.StructField("units", T.ArrayType(T.LongType())), T.StructField("chars", T.ArrayType(T.LongType()))])
FRAMES_ARROW = pa.struct([("data", pa.list_(pa.binary())), ("units", pa.list_(pa.int64())), ("chars", pa.list_(pa.int64()))])


class Frames(NamedTuple):
    """Compressed frames of a text, and the units and characters up to the end of each."""

    data: list[bytes]
    units: list[int]
    chars: list[int]

    def total(self) -> tuple[int, int]:
        return (self.units[-1], self.chars[-1]) if self.data else (0, 0)


def to_frames(text: str | None) -> Frames:
    data, out, at = (text or "").encode(), Frames([], [], []), 0
    while at < len(data):
        found = WORD_END.search(data, at + FRAME)
        end = found.end() if found else len(data)
        _add(out, data[at:end])
        at = end
    return out


def _add(frames: Frames, part: bytes) -> None:
    """Adds a part that begins where a unit does and ends where one ends."""
    if part:
        units, chars = frames.total()
        frames.data.append(zstandard.compress(part, 1))
        frames.units.append(units + len(part.split()) + part[-1:].isspace())
        frames.chars.append(chars + len(part.decode()))


def _join(parts: list[Frames]) -> Frames:
    out = Frames([], [], [])
    for part in parts:
        units, chars = out.total()
        out.data.extend(part.data)
        out.units.extend(units + n for n in part.units)
        out.chars.extend(chars + n for n in part.chars)
    return out


def cut(frames: Frames, units: int) -> tuple[Frames, Frames]:
    """The first ``units`` units and the rest; only the frame around the cut is unpacked."""
    k = bisect.bisect_right(frames.units, units)  # frames that lie wholly before the cut
    before = Frames(*(x[:k] for x in frames))
    done, chars = before.total()
    if units == done:
        return before, Frames(frames.data[k:], [n - done for n in frames.units[k:]], [n - chars for n in frames.chars[k:]])
    part = zstandard.decompress(frames.data[k])
    at = next(itertools.islice(UNIT.finditer(part), units - done - 1, None)).end()
    _add(before, part[:at])
    after = Frames([], [], [])
    _add(after, part[at:])
    rest = Frames(frames.data[k + 1 :], [n - frames.units[k] for n in frames.units[k + 1 :]], [n - frames.chars[k] for n in frames.chars[k + 1 :]])
    return before, _join([after, rest])


def read(frames: list[bytes]) -> Iterator[bytes]:
    """The text's bytes, frame by frame."""
    unpack = zstandard.ZstdDecompressor()
    return map(unpack.decompress, frames)


def _marked(frames: Frames) -> bool:
    """Whether the text holds one of the marks. No mark spans two frames, as a frame ends between words."""
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    return any(m in part for part in read(frames.data) for m in marks)


def choose(key: object, seed: int, units: int, share: int, spm_share: int) -> tuple[str, int, int]:
    """(form, first cut, second cut), drawn from a digest of seed and key: the same in every run."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    one, two, three, four = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    form = "plain" if three % 100 >= share else "spm" if four % 100 < spm_share else "psm"
    return form, *sorted((one % (units + 1), two % (units + 1)))


def store_frames(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with column frames (replaced if it exists) in place of the text; null and empty texts have no frames."""
    docs = without(docs, "frames")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield extended(batch, (text,), frames=pa.array((to_frames(x.as_py())._asdict() for x in batch.column(text)), FRAMES_ARROW))

    return docs.mapInArrow(run, T.StructType([*(f for f in docs.schema.fields if f.name != text), T.StructField("frames", FRAMES)]))


def rearrange(stored: DataFrame, key: str = "doc_id", seed: int = 42, share: int = 50, spm_share: int = 80) -> DataFrame:
    """``stored`` with its frames in training order, and n, form, prefix_chars and middle_chars (columns of these names are replaced).

    ``share`` percent of the texts are cut in three at two random units. Of these,
    ``spm_share`` percent take the form spm, <S>suffix<P>prefix<M>middle, the others
    psm, <P>prefix<S>suffix<M>middle. The rest is plain: unchanged, with null
    lengths, as are empty texts and texts that hold a mark themselves. n counts the
    units of the text. Cuts follow from ``seed`` and key alone; a null key counts as an empty one.
    """
    added = {"n": T.LongType(), "form": T.StringType(), "prefix_chars": T.LongType(), "middle_chars": T.LongType()}
    stored = without(stored, *added)
    marks = {m: Frames([zstandard.compress(m.encode())], [1], [len(m)]) for m in (PREFIX, SUFFIX, MIDDLE)}

    def one(name: object, frames: Frames) -> tuple:
        units = frames.total()[0]
        form, first, second = choose(name, seed, units, share, spm_share)
        if form == "plain" or not units or _marked(frames):
            return frames._asdict(), units, "plain", None, None
        head, suffix = cut(frames, second)
        prefix, middle = cut(head, first)
        order = [marks[SUFFIX], suffix, marks[PREFIX], prefix] if form == "spm" else [marks[PREFIX], prefix, marks[SUFFIX], suffix]
        return _join([*order, marks[MIDDLE], middle])._asdict(), units, form, prefix.total()[1], middle.total()[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [one(k.as_py(), Frames(**f.as_py())) for k, f in zip(batch.column(key), batch.column("frames"), strict=True)]
            frames, *columns = zip(*rows, strict=True) if rows else [()] * 5
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64())
            yield extended(batch, ("frames",), frames=pa.array(frames, FRAMES_ARROW), **{c: pa.array(x, kind) for c, x, kind in zip(added, columns, kinds, strict=True)})

    kept = [f for f in stored.schema.fields if f.name != "frames"]
    return stored.mapInArrow(run, T.StructType([*kept, T.StructField("frames", FRAMES), *(T.StructField(c, kind) for c, kind in added.items())]))


def restore(text: str, form: str) -> str:
    """The text as it was before it was rearranged."""
    if form == "plain":
        return text
    head, middle = text.split(MIDDLE)
    first, second = head[len(PREFIX) :].split(PREFIX if form == "spm" else SUFFIX)
    return second + middle + first if form == "spm" else first + middle + second


def training_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half of all documents rearranged for training to fill in a middle part, as digests.

    Returns doc_id, n, form, prefix_chars, middle_chars, the SHA-256 of the
    training text and that of the text restored from it.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made, restored = [], []
            for frames, form in zip(batch.column("frames"), batch.column("form").to_pylist(), strict=True):
                digest, parts = hashlib.sha256(), []
                for part in read(frames["data"].as_py()):
                    digest.update(part)
                    parts.append(part)
                made.append(digest.hexdigest())
                restored.append(hashlib.sha256(restore(b"".join(parts).decode(), form).encode()).hexdigest())
            yield extended(batch.select(names), output_sha256=pa.array(made, pa.string()), restored_sha256=pa.array(restored, pa.string()))

    return rearrange(store_frames(docs)).mapInArrow(run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string")
