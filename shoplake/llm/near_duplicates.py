"""Near-duplicate documents by MinHash, with sequential Bayesian verification.

Documents with equal shingle sets are one class. Signatures of the classes are
cut into bands, and classes that agree on a band are candidates. Comparing a
pair's signatures batch by batch gives a posterior for its similarity; a pair
goes as soon as it is all but certainly below the limit, and what remains is
compared exactly.

Within a band's bucket, all members are first compared to one hub, which joins
most copies in a number of pairs linear in the bucket. Only where a bucket
still holds several components do their members meet each other, in tiles of
bounded size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.components import components
from shoplake.llm.tables import stored
from shoplake.llm.textarrays import LOWER, buffer, mix, shingles, slices, span_hashes, words

BANDS, ROWS = 24, 6
BATCH = 24
#: Chance that a pair at the limit is dropped by its signature alone.
MISS = 1e-5
#: Members of a bucket that meet in one tile, from either side.
TILE = 500

_FACTORS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
SETS = "doc_id long, n_shingles long, class binary, signature binary, shingles binary"


def sets_of(column: pa.Array, k: int) -> list[np.ndarray]:
    """Each text's distinct ``k``-word shingles as sorted 64-bit hashes."""
    data, offsets = buffer(column)
    data = LOWER[data]
    starts, ends, first = words(data, offsets)
    h, first = shingles(span_hashes(data, starts, ends), first, k)
    return [np.unique(h[a:b]) for a, b in zip(first, first[1:])]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash signatures of non-empty sets, one row each."""
    h, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), len(_FACTORS)), np.uint32)
    for i, factor in enumerate(_FACTORS):
        out[:, i] = np.minimum.reduceat((h * factor) >> np.uint64(32), starts)
    return out


def least_matches(limit: float, miss: float = MISS) -> list[tuple[int, int]]:
    """For each number of compared values, the least matches at which similarity >= ``limit`` stays possible.

    With a uniform prior the posterior after m of n matches is Beta(m+1,
    n-m+1), whose tail is a binomial sum.
    """
    out = []
    for n in range(BATCH, BANDS * ROWS + 1, BATCH):
        # P(similarity >= limit) = P(Binomial(n + 1, limit) <= m)
        tail = np.cumsum([comb(n + 1, j) * limit ** j * (1 - limit) ** (n + 1 - j) for j in range(n + 1)])
        out.append((n, int(np.searchsorted(tail, miss))))
    return out


def plausible(a: np.ndarray, b: np.ndarray, steps: list[tuple[int, int]]) -> np.ndarray:
    """Indexes of the row pairs whose signatures don't rule out the limit."""
    left, matches, done = np.arange(len(a)), np.zeros(len(a), np.int64), 0
    for n, least in steps:
        matches = matches + (a[left, done:n] == b[left, done:n]).sum(axis=1)
        keep, done = matches >= least, n
        left, matches = left[keep], matches[keep]
    return left


def linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether 100 * intersection >= percent * union, for sorted distinct values."""
    small, large = sorted((len(a), len(b)))
    if 100 * small < percent * large:
        return False
    both = np.sort(np.concatenate([a, b]), kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (small + large - shared)


def tile_links(ids: np.ndarray, groups: np.ndarray, outside: np.ndarray, signature: np.ndarray, sets: list[np.ndarray],
               steps: list[tuple[int, int]], percent: int) -> list[tuple[int, int]]:
    """Links between components in one tile: each member outside the main one against all; one link a pair of components."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while (up := root.get(x, x)) != x:
            x = up
        return x

    found = []
    for i in np.flatnonzero(outside):
        others = np.flatnonzero(groups != groups[i])
        for j in others[plausible(np.broadcast_to(signature[i], (len(others), signature.shape[1])), signature[others], steps)]:
            a, b = find(int(groups[i])), find(int(groups[j]))
            if a != b and linked(sets[i], sets[j], percent):
                root[a] = b
                found.append((int(ids[i]), int(ids[j])))
    return found


def near_duplicates(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose ``k``-word shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable
    over links) and kept (whether it is the document's own). Words are
    compared in ASCII lower case; a text of fewer than ``k`` words is one
    shingle. Texts without words have no shingles and are linked with nothing.

    Rows that share a doc_id are one node: what is linked to one is linked to
    all. A row with a null doc_id has the component of equal texts if there is
    one, else null, and is kept in the latter case. Other columns are ignored.
    """
    steps = least_matches(percent / 100)

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = sets_of(batch.column("text"), k)
            filled = [i for i, s in enumerate(sets) if len(s)]
            signed: list[bytes | None] = [None] * len(sets)
            if filled:
                for i, row in zip(filled, signatures([sets[i] for i in filled])):
                    signed[i] = row.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()), pa.array(signed, pa.binary())],
                names=["doc_id", "n_shingles", "class", "signature"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = stored(rows.mapInArrow(describe, "doc_id long, n_shingles long, class binary, signature binary"), "signatures")
    classes = stored(described.where("class IS NOT NULL AND doc_id IS NOT NULL").groupBy("class")
                     .agg(F.min(F.struct("doc_id", "signature")).alias("m")).select("class", "m.doc_id", "m.signature"), "classes")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                signed = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint32).reshape(-1, BANDS, ROWS).astype(np.uint64)
                keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[None], len(signed), axis=0)
                for i in range(ROWS):
                    keys = mix(keys + signed[:, :, i])
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch.column("doc_id").to_numpy(), BANDS)), pa.array(keys.ravel().view(np.int64))],
                                                 names=["doc_id", "bucket"])

    banded = classes.select("doc_id", "signature").mapInArrow(cut, "doc_id long, bucket long")
    hubs = banded.groupBy("bucket").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last").drop("last")
    members = stored(banded.join(hubs, "bucket"), "buckets")
    pairs = members.where("doc_id != hub").select("doc_id", "hub").distinct()

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("signature"), pa.array([s.tobytes() for s in sets_of(batch.column("text"), k)], pa.binary())],
                                             names=["doc_id", "signature", "shingles"])

    # Only candidates need their sets; they are made again from the texts.
    candidates = members.select("doc_id").distinct()
    texts = rows.join(candidates.join(classes.select("doc_id", "signature"), "doc_id"), "doc_id")
    profiles = stored(texts.select("doc_id", "signature", "text").mapInArrow(sets, "doc_id long, signature binary, shingles binary"), "profiles")

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(batch.num_rows, -1) for c in ("signature", "hub_signature"))
            left = [i for i in plausible(a, b, steps) if linked(np.frombuffer(batch.column("shingles")[i].as_py(), np.uint64),
                                                               np.frombuffer(batch.column("hub_shingles")[i].as_py(), np.uint64), percent)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(left, pa.int64())), batch.column("hub").take(pa.array(left, pa.int64()))], names=["a", "b"])

    hub_profiles = profiles.select(F.col("doc_id").alias("hub"), F.col("signature").alias("hub_signature"), F.col("shingles").alias("hub_shingles"))
    links = stored(pairs.join(profiles, "doc_id").join(hub_profiles, "hub").mapInArrow(verify, "a long, b long"), "hub_links")
    grouped = members.join(components(links), F.col("doc_id") == F.col("id"), "left").select(
        "bucket", "doc_id", F.coalesce("component", "doc_id").alias("component"))

    # Buckets with several components: members outside the largest meet everyone, tile by tile.
    sizes = grouped.groupBy("bucket", "component").agg(F.count("*").alias("n")).groupBy("bucket").agg(
        F.sum("n").alias("n"), F.count("*").alias("components"), F.max(F.struct("n", "component")).alias("main"))
    several = grouped.join(sizes.where("components > 1"), "bucket").withColumn("outside", F.col("component") != F.col("main.component"))
    across, down = F.ceil(F.col("n") / TILE), F.ceil((F.col("n") - F.col("main.n")) / TILE)
    column, line = F.pmod(F.xxhash64("doc_id"), across), F.pmod(F.xxhash64("doc_id", F.lit(1)), down)
    as_other = F.transform(F.sequence(F.lit(0), down - 1), lambda y: F.struct(column.alias("x"), y.alias("y"), F.lit(False).alias("asks")))
    as_asker = F.transform(F.sequence(F.lit(0), across - 1), lambda x: F.struct(x.alias("x"), line.alias("y"), F.lit(True).alias("asks")))
    tiles = several.select("bucket", "doc_id", "component", F.explode(F.when(F.col("outside"), F.concat(as_other, as_asker)).otherwise(as_other)).alias("t"))
    tiles = tiles.groupBy("bucket", "t.x", "t.y", "doc_id", "component").agg(F.max("t.asks").alias("asks"))
    member = F.struct("doc_id", "component", "asks", "signature", "shingles")
    tiles = tiles.join(profiles, "doc_id").groupBy("bucket", "x", "y").agg(F.collect_list(member).alias("members"))

    def meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for own in batch.column("members"):
                own = own.values
                signature = np.frombuffer(b"".join(own.field("signature").to_pylist()), np.uint32).reshape(len(own), -1)
                shingle = [np.frombuffer(s, np.uint64) for s in own.field("shingles").to_pylist()]
                found += tile_links(own.field("doc_id").to_numpy(), own.field("component").to_numpy(), own.field("asks").to_numpy(zero_copy_only=False),
                                    signature, shingle, steps, percent)
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], names=["a", "b"])

    all_links = links.unionAll(tiles.select("members").mapInArrow(meet, "a long, b long"))
    # Rows that share a doc_id may be in several classes; the id joins them.
    same = described.where("class IS NOT NULL").join(classes.select("class", F.col("doc_id").alias("head")), "class")
    all_links = all_links.unionAll(same.where("doc_id != head").select(F.col("doc_id").alias("a"), F.col("head").alias("b")))
    final = components(all_links)
    heads = (classes.join(final, F.col("doc_id") == F.col("id"), "left")
             .select(F.col("class").alias("of"), F.coalesce("component", "doc_id").alias("component_id")))
    return (described.join(heads, F.col("class") == F.col("of"), "left")
            .withColumn("component_id", F.coalesce("component_id", F.when(F.col("class").isNull(), F.col("doc_id"))))
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))
