"""Fill-in-the-middle training texts, cut and rearranged as compressed frames.

A model learns to fill gaps from documents whose middle comes last. A text is stored as independent zstandard frames
with the number of units (words of ASCII letters, or single other characters) before each. So a cut needs only the one
frame it falls into: that frame is decompressed and split, and all others are put in their new order as they are.
Digests read the ordered frames one after another. No step holds a second copy of a long text.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from rivulet.llm.corpus import read_table

PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
#: What stands before each part of a rearranged text. Texts that contain one of them stay plain.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20
FRAME_BYTES = 1 << 16
LEVEL = 1

IS_LETTER = np.zeros(256, bool)
IS_LETTER[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"]] = True


def _starts(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Whether a character, and whether a unit, begins at each byte of UTF-8 ``data``."""
    raw = np.frombuffer(data, np.uint8)
    character, letter = (raw & 0xC0) != 0x80, IS_LETTER[raw]
    unit = character.copy()
    unit[1:] &= ~(letter[1:] & letter[:-1])
    return character, unit


def _frames(text: bytes, frame_bytes: int, compress) -> tuple[list[bytes], list[int], list[int]]:
    """Frames of ``text``, and the units and characters that begin before each and before the end."""
    frames, units, characters, at = [], [0], [0], 0
    while at < len(text):
        end = min(at + frame_bytes, len(text))
        while end < len(text) and text[end] & 0xC0 == 0x80:  # inside a character
            end += 1
        character, unit = _starts(text[at:end])
        goes_on = at > 0 and IS_LETTER[text[at - 1]] and IS_LETTER[text[at]]
        frames.append(compress(text[at:end]))
        units.append(units[-1] + int(unit.sum()) - goes_on)
        characters.append(characters[-1] + int(character.sum()))
        at = end
    return frames, units, characters


def frame_texts(docs: DataFrame, text_col: str = "text", frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """``docs`` with compressed ``frames`` in place of the text, and ``units`` and ``characters`` before each frame.

    These two arrays have one more entry, the total. A null text is an empty one, which has no frame. Columns that
    already have one of these names are replaced.
    """
    added = {"frames": ArrayType(BinaryType()), "units": ArrayType(LongType()), "characters": ArrayType(LongType())}
    kept = [c for c in docs.columns if c != text_col and c not in added]

    def frame(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=LEVEL).compress
        for batch in batches:
            framed = [_frames((text.as_py() or "").encode(), frame_bytes, compress) for text in batch.column(text_col)]
            columns = [pa.array([f[i] for f in framed], pa.list_(kind)) for i, kind in enumerate(
                (pa.binary(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([*batch.select(kept).columns, *columns], names=[*kept, *added])

    schema = StructType([docs.schema[c] for c in kept] + [StructField(c, kind) for c, kind in added.items()])
    return docs.select(*kept, text_col).mapInArrow(frame, schema)


def fill_in_middle(framed: DataFrame, form: Column, prefix_units: Column, middle_end: Column) -> DataFrame:
    """Rearrange the texts of :func:`frame_texts`, each by its ``form``.

    The prefix is the first ``prefix_units`` units and the middle reaches to unit ``middle_end``. ``frames`` becomes
    the new text, and ``form``, ``prefix_chars`` and ``middle_chars`` (null if plain) are added. A null form or cut
    leaves a text plain.
    """
    added = {"form": StringType(), "prefix_chars": LongType(), "middle_chars": LongType()}
    kept = [c for c in framed.columns if c not in (*added, "frames", "units", "characters", "_first", "_last")]
    formed = F.when(prefix_units.isNotNull() & middle_end.isNotNull() & form.isin(PREFIX_FIRST, SUFFIX_FIRST), form)

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress, decompress = zstandard.ZstdCompressor(level=LEVEL).compress, zstandard.ZstdDecompressor().decompress
        marks = [compress(m.encode()) for m in (PREFIX, SUFFIX, MIDDLE)]

        def place(frames: list[bytes], units: list[int], characters: list[int], unit: int) -> tuple[int, int, int]:
            """Frame, byte in it, and characters before the beginning of ``unit``."""
            if unit >= units[-1]:
                return len(frames), 0, characters[-1]
            i = bisect_right(units, unit) - 1
            character, begins = _starts(decompress(frames[i]))
            own = np.flatnonzero(begins)[units[i] - units[i + 1]:]  # without the rest of a unit from the frame before
            at = int(own[unit - units[i]])
            return i, at, characters[i] + int(character[:at].sum())

        def part(frames: list[bytes], first: tuple[int, int, int], last: tuple[int, int, int]) -> list[bytes]:
            (i, start, _), (j, end, _) = first, last
            if i == j:
                return [compress(decompress(frames[i])[start:end])] if start < end else []
            head = [compress(decompress(frames[i])[start:])] if start else [frames[i]]
            return [*head, *frames[i + 1: j], *([compress(decompress(frames[j])[:end])] if end else [])]

        for batch in batches:
            out, sizes = [], []
            for row in batch.select(["frames", "units", "characters", "form", "_first", "_last"]).to_pylist():
                frames = row["frames"]
                if row["form"] is None:
                    out.append(frames)
                    sizes.append((None, None))
                    continue
                start, end = (0, 0, 0), (len(frames), 0, row["characters"][-1])
                cuts = [place(frames, row["units"], row["characters"], row[c]) for c in ("_first", "_last")]
                prefix, middle, suffix = (part(frames, *x) for x in ((start, cuts[0]), cuts, (cuts[1], end)))
                p, s, m = marks
                out.append([p, *prefix, s, *suffix, m, *middle] if row["form"] == PREFIX_FIRST
                           else [s, *suffix, p, *prefix, m, *middle])
                sizes.append((cuts[0][2], cuts[1][2] - cuts[0][2]))
            columns = [pa.array(out, pa.list_(pa.binary())), batch.column("form").fill_null(PLAIN),
                       *(pa.array(x, pa.int64()) for x in (zip(*sizes) if sizes else ((), ())))]
            yield pa.RecordBatch.from_arrays([*batch.select(kept).columns, *columns], names=[*kept, "frames", *added])

    schema = StructType([framed.schema[c] for c in kept] + [framed.schema["frames"]]
                        + [StructField(c, kind) for c, kind in added.items()])
    chosen = framed.select(*kept, "frames", "units", "characters", formed.alias("form"), prefix_units.alias("_first"),
                           middle_end.alias("_last"))
    return chosen.mapInArrow(rearrange, schema)


def original_order(frames: list[bytes], form: str, decompress) -> Iterator[bytes]:
    """The pieces of the text as it was, from a rearranged text's frames."""
    if form == PLAIN:
        yield from map(decompress, frames)
        return
    parts: dict[bytes, list[bytes]] = {}
    marks = [m.encode() for m in (PREFIX, MIDDLE, SUFFIX)]
    for frame in frames:
        # No text holds a marker, so a frame that is one can only begin a part.
        if zstandard.frame_content_size(frame) == len(marks[0]) and (mark := decompress(frame)) in marks:
            current = parts[mark] = []
        else:
            current.append(frame)
    for mark in marks:
        yield from map(decompress, parts[mark])


def read_frames(rearranged: DataFrame, digests: bool = False) -> DataFrame:
    """``rearranged`` with the columns ``output`` (the new text) and ``restored`` (the text as it was) for its frames.

    With ``digests``, the hexadecimal SHA-256 of each takes its place, and only one frame is held at a time.
    """
    kept = [c for c in rearranged.columns if c not in ("frames", "output", "restored")]

    def digest(pieces: Iterator[bytes]) -> str:
        total = sha256()
        for piece in pieces:
            total.update(piece)
        return total.hexdigest()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor().decompress
        whole = digest if digests else lambda pieces: b"".join(pieces).decode()
        for batch in batches:
            rows = list(zip(batch.column("frames").to_pylist(), batch.column("form").to_pylist()))
            columns = [pa.array([whole(map(decompress, frames)) for frames, _ in rows], pa.string()),
                       pa.array([whole(original_order(*row, decompress)) for row in rows], pa.string())]
            yield pa.RecordBatch.from_arrays([*batch.select(kept).columns, *columns], names=[*kept, "output", "restored"])

    schema = StructType([rearranged.schema[c] for c in kept]
                        + [StructField(c, StringType()) for c in ("output", "restored")])
    return rearranged.mapInArrow(read, schema)


def rearrange_by_key(docs: DataFrame, key: str = "doc_id", seed: int = 1, text_col: str = "text",
                     frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """Rearrange every text with a form and two cuts drawn from a hash of ``seed`` and its key; ``n`` counts its units.

    Texts that are empty or contain a marker stay plain, as do rows without a key and ``PLAIN_PERCENT`` of the others.
    """
    marked = F.coalesce(F.col(text_col).rlike("|".join((PREFIX, SUFFIX, MIDDLE))), F.lit(False))
    framed = frame_texts(docs.withColumn("_marked", marked), text_col, frame_bytes)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256)
    h1, h2, h3, h4 = (F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4))
    n = F.element_at("units", -1)
    form = F.when(~F.col("_marked") & (n > 0) & (h3 % 100 < 100 - PLAIN_PERCENT),
                  F.when(h4 % 100 < SUFFIX_FIRST_PERCENT, SUFFIX_FIRST).otherwise(PREFIX_FIRST))
    cuts = h1 % (n + 1), h2 % (n + 1)
    return fill_in_middle(framed.withColumn("n", n), form, F.least(*cuts), F.greatest(*cuts)).drop("_marked")


def rearranged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form, cuts and digests of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return read_frames(rearrange_by_key(docs), digests=True).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.col("output").alias("output_sha256"),
        F.col("restored").alias("restored_sha256"))
