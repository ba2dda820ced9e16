"""Removal of repeated passages, found as windows of three successive lines.

Every three successive lines of a document form a window. A window that
occurs anywhere before is a copy, and its lines are marked; windows overlap,
so marks of neighbours merge into whole passages. The first occurrence in the
corpus stays.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplake.llm.line_frequency import line_hashes
from shoplake.llm.tables import stored
from shoplake.llm.textarrays import buffer, lines, per_text, shingles, slices

LINES = 3


def filled_lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of the lines that have a word, and each text's first."""
    starts, ends, first = lines(data, offsets)
    h, n_words = line_hashes(data, starts, ends, first)
    filled = n_words > 0
    return starts[filled], ends[filled], h[filled], np.concatenate([[0], np.cumsum(per_text(filled, first))])


def windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        _, _, h, first = filled_lines(*buffer(batch.column("text")))
        found, first_window = shingles(h, first, LINES, short=False)
        counts = np.diff(first_window)
        at = np.arange(len(found)) - np.repeat(first_window[:-1], counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(found.view(np.int64)), batch.column("row").take(pa.array(np.repeat(np.arange(len(counts)), counts))),
             pa.array(at.astype(np.int32))], names=["window", "row", "at"])


def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the lines covered by ``copies`` (window places) out of each text."""
    for batch in slices(batches, "text"):
        data, offsets = buffer(batch.column("text"))
        starts, ends, _, first = filled_lines(data, offsets)
        texts, removed = batch.column("text").to_pylist(), []
        for i, copies in enumerate(batch.column("copies").to_pylist()):
            gone = sorted({at + k for at in copies or () for k in range(LINES)})
            removed.append(len(gone))
            if gone:
                keep = np.ones(offsets[i + 1] - offsets[i] + 1, bool)
                for line in gone:  # a line goes with the break after it
                    keep[starts[first[i] + line] - offsets[i]:ends[first[i] + line] - offsets[i] + 1] = False
                texts[i] = data[offsets[i]:offsets[i + 1]][keep[:-1]].tobytes().decode()
        yield pa.RecordBatch.from_arrays([batch.column("others"), pa.array(texts, pa.string()), pa.array(np.diff(first)), pa.array(removed, pa.int64())],
                                         names=["others", "text", "n_lines", "n_removed"])


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents with copied passages taken out of ``text``, and the columns n_lines and n_removed.

    Lines are compared by their words in lower case; lines without a word are
    neither counted nor removed. "Before" is by doc_id, then by place in the
    text, null ids first. Texts under three such lines stay as they are, and
    null stays null. Rows equal in doc_id and text are one document and get the
    same result; other rows that share a doc_id are documents of their own.
    All other columns are kept; n_lines and n_removed replace any of that name.
    """
    # A row is known by its id; equal or null ids are told apart by the text.
    row = F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("h"))
    others = [c for c in docs.columns if c not in ("text", "n_lines", "n_removed")]
    rows = docs.select(row.alias("row"), "text", F.struct(*others).alias("others"))
    found = stored(rows.select("row", "text").mapInArrow(windows, "window long, row struct<doc_id:long,h:long>, at int"), "line_windows")
    place = F.struct("row", "at")
    repeated = found.groupBy("window").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = (found.join(repeated, "window").where(place != F.col("first"))
              .groupBy("row").agg(F.collect_set("at").alias("copies")))
    joined = rows.join(copies, "row", "left").select("others", "text", "copies")
    schema = StructType([joined.schema["others"], *StructType.fromDDL("text string, n_lines long, n_removed long")])
    return joined.mapInArrow(cut, schema).select(*(F.col("others")[c].alias(c) for c in others), "text", "n_lines", "n_removed")
