"""Quality rules for documents, among them how common their lines are on their host.

Within a document the rules count words, symbols, repeated lines and repeated
passages. Across documents, a line that a large share of a host's documents
carry is boilerplate: :func:`remove_common_lines` takes it out, and
:func:`judge` rejects a document that loses most of its words that way.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplake.llm.tables import stored
from shoplake.llm.textarrays import (CONTINUATION, LOWER, SPACE, buffer, lines, mix, per_text, shingles, slices,
                                     span_hashes, within_texts, words)

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
WINDOW = 5

MEASURES = ("doc_id long, host string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
            "n_repeat_words long, lines array<struct<line:long,words:int>>")


def repeats(h: np.ndarray) -> np.ndarray:
    """Which values occur more than once."""
    order = np.argsort(h)
    same = h[order][1:] == h[order][:-1]
    out = np.zeros(len(h), bool)
    out[order[1:]] = same
    out[order[:-1]] |= same
    return out


def line_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each line's words in lower case, whatever stands between them, and its number of words."""
    edges = np.append(starts, len(data))
    word_start, word_end, first_word = words(data, edges)
    h = span_hashes(LOWER[data], word_start, word_end)
    place = np.arange(len(h)) - np.repeat(first_word[:-1], np.diff(first_word))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(h + place.astype(np.uint64)))])
    return mix(total[first_word[1:]] - total[first_word[:-1]]), np.diff(first_word)


def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        data, offsets = buffer(batch.column("text"))
        starts, ends, first = words(data, offsets)
        h = span_hashes(data, starts, ends)
        n_words = np.diff(first)

        windows, first_window = shingles(h, first, WINDOW, short=False)
        again = repeats(within_texts(windows, first_window))
        owner = np.repeat(np.arange(len(n_words)), np.diff(first_window))
        at = (np.arange(len(windows)) - first_window[owner] + first[owner])[again]
        cover = np.zeros(len(h) + 1, np.int64)
        np.add.at(cover, at, 1)
        np.add.at(cover, at + WINDOW, -1)

        line_start, line_end, first_line = lines(data, offsets)
        exact = within_texts(span_hashes(data, line_start, line_end), first_line)
        normal, line_words = line_hashes(data, line_start, line_end, first_line)
        filled = line_words > 0
        _, firsts = np.unique(exact[filled], return_index=True)
        later = filled.copy()
        later[np.flatnonzero(filled)[firsts]] = False

        held = np.concatenate([[0], np.cumsum(per_text(filled, first_line))]).astype(np.int32)
        found = pa.ListArray.from_arrays(held, pa.StructArray.from_arrays(
            [pa.array(normal[filled].view(np.int64)), pa.array(line_words[filled].astype(np.int32))], ["line", "words"]))
        columns = (n_words, per_text(~SPACE[data] & ~CONTINUATION[data], offsets), per_text(SYMBOLS[data], offsets),
                   per_text(later, first_line), per_text(np.cumsum(cover[:-1]) > 0, first))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("host"), *map(pa.array, columns), found],
            names=["doc_id", "host", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lines"])


def common_lines(measured: DataFrame, most_share: float, least_documents: int) -> DataFrame:
    """The lines that too many documents of a host carry: on (the host), common_line."""
    # A line counts once per document, and is summed within tasks before the shuffle.
    per_line = (measured.select("host", F.explode(F.array_distinct("lines.line")).alias("line"))
                .groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") >= least_documents))
    per_host = measured.groupBy("host").agg(F.count("*").alias("documents"))
    return (per_line.join(per_host, per_line.host.eqNullSafe(per_host.host)).where(F.col("n") > most_share * F.col("documents"))
            .select(per_line.host.alias("on"), F.col("line").alias("common_line")))


def judge(docs: DataFrame, host: str = "source", most_share: float = 0.02, least_documents: int = 20,
          least_left: float = 0.5) -> DataFrame:
    """Measure every document and decide whether it is kept.

    Returns a row per document: doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, n_common_words, base_failed, kept. A line is
    common if at least ``least_documents`` documents of its host and more than
    ``most_share`` of them have it; lines are compared by their words in lower
    case. A document is rejected if it has under 10 words, if over a fifth of
    its words repeat, or if less than ``least_left`` of its words are outside
    common lines.

    A null text has no words; null hosts form one host. Rows with a null or
    repeated doc_id are judged each on its own; other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(host).cast("string").alias("host"), "text")
    measured = stored(rows.mapInArrow(measure, MEASURES).withColumn("row", F.monotonically_increasing_id()), "measured")
    common = common_lines(measured, most_share, least_documents)
    lost = (measured.select("row", "host", F.explode("lines").alias("l")).select("row", "host", "l.line", "l.words")
            .join(common, F.col("host").eqNullSafe(F.col("on")) & (F.col("line") == F.col("common_line")))
            .groupBy("row").agg(F.sum("words").alias("n_common_words")))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (measured.drop("lines", "host").join(lost, "row", "left").drop("row")
            .withColumn("n_common_words", F.coalesce("n_common_words", F.lit(0)).cast("long"))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("n_words") - F.col("n_common_words") >= least_left * F.col("n_words"))))


def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the lines whose hashes are in ``common`` out of each text, each with the break after it."""
    for batch in slices(batches, "text"):
        data, offsets = buffer(batch.column("text"))
        starts, ends, first = lines(data, offsets)
        h, _ = line_hashes(data, starts, ends, first)
        texts, removed = batch.column("text").to_pylist(), np.zeros(len(first) - 1, np.int64)
        for i, common in enumerate(batch.column("common").to_pylist()):
            if common:
                own = slice(first[i], first[i + 1])
                gone = np.isin(h[own].view(np.int64), common)
                kept = zip(starts[own][~gone], np.minimum(ends[own][~gone] + 1, offsets[i + 1]))
                texts[i], removed[i] = b"".join(data[a:b].tobytes() for a, b in kept).decode(), gone.sum()
        yield pa.RecordBatch.from_arrays([batch.column("others"), pa.array(texts, pa.string()), pa.array(removed)],
                                         names=["others", "text", "n_common_lines"])


def remove_common_lines(docs: DataFrame, host: str = "source", most_share: float = 0.02, least_documents: int = 20) -> DataFrame:
    """The documents without the lines that are common on their host, and how many went: n_common_lines.

    Lines are common as in :func:`judge`. Lines without a word stay, and so
    does a null text; null hosts form one host. All other columns are kept;
    n_common_lines replaces any of that name.
    """
    # Equal texts of a host lose the same lines, so no row needs an id.
    own_host = F.col(host).cast("string")
    key = F.xxhash64(own_host, "text")
    others = [c for c in docs.columns if c not in ("text", "n_common_lines")]
    rows = docs.select(key.alias("key"), "text", F.struct(*others).alias("others"))
    measured = docs.select(key.alias("doc_id"), own_host.alias("host"), "text").mapInArrow(measure, MEASURES)
    measured = stored(measured.select(F.col("doc_id").alias("key"), "host", F.array_distinct("lines.line").alias("lines")), "host_lines")
    common = common_lines(measured.withColumn("lines", F.transform("lines", lambda x: F.struct(x.alias("line")))), most_share, least_documents)
    found = (measured.select("key", "host", F.explode("lines").alias("line"))
             .join(common, F.col("host").eqNullSafe(F.col("on")) & (F.col("line") == F.col("common_line")))
             .groupBy("key").agg(F.collect_set("line").alias("common")))
    joined = rows.join(found, "key", "left").select("others", "text", "common")
    schema = StructType([joined.schema["others"], *StructType.fromDDL("text string, n_common_lines long")])
    return joined.mapInArrow(cut, schema).select(*(F.col("others")[c].alias(c) for c in others), "text", "n_common_lines")
