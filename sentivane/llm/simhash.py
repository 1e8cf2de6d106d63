"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; each bit is the majority vote of the hashes of the
document's word shingles. Documents whose fingerprints differ in few bits are
near copies, and groups are what such links connect.

Close pairs are found by the pigeonhole principle: fingerprints are split into
blocks of bits, and since ``d`` differing bits touch at most ``d`` blocks, a
close pair agrees on all bits of at least ``blocks - d`` of them. Fingerprints
are brought together on every choice of that many blocks and then compared bit
by bit. Equal fingerprints are merged first, so copies cost nothing.

Within one set of candidates only as many links are returned as are needed to
connect what is close (a spanning forest), never all pairs. A set that is
larger than ``CELL`` is split into parts, and every two parts are compared in a
task of their own; so no set is too large, and no close pair is missed.

Defined results for odd input: null and blank texts have fingerprint zero;
repeated rows appear as often as they do in the input; a group of documents
without ids has a null group id; an empty table gives an empty result. Other
columns are ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sentivane.operators.components import component_roots
from sentivane.session import written

#: Most fingerprints that are compared with each other in one piece.
CELL = 4096
SEED = 42
#: Shingles whose bits are counted at once; bounds the memory for long texts.
SLICE = 1 << 16


def text_fingerprint(text: bytes, width: int) -> int:
    """Majority bits of the hashes of all ``width``-word shingles, as a signed long."""
    words = text.lower().split()
    if not words:
        return 0
    parts = zip(*(words[i:] for i in range(min(width, len(words)))))
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, parts), repeat(SEED)), np.uint64)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), SLICE):
        bits = np.unpackbits(hashes[at:at + SLICE].view(np.uint8), bitorder="little")
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column | str, width: int = 4) -> Column:
    """The SimHash of each text over lower-cased (A-Z) words split at white space."""

    def of_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.fill_null("").cast(pa.binary()).to_pylist()
        return pa.array([text_fingerprint(t, width) for t in encoded], pa.int64())

    return F.arrow_udf(of_batch, "long")(text)


def differing_bits(a: np.ndarray, b: np.ndarray | np.int64) -> np.ndarray:
    """Hamming distance of signed longs (counted unsigned, so that the sign is one bit)."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def spanning_links(prints: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Just enough close pairs of ``prints`` to connect all that close pairs connect."""
    rest, reached = prints, []
    while len(rest):
        if not reached:
            reached, rest = [rest[0]], rest[1:]
        one = reached.pop()
        near = differing_bits(rest, one) <= distance
        if near.any():
            found = rest[near]
            rest = rest[~near]
            reached.extend(found)
            yield from zip(repeat(int(one)), found.tolist())


def _links_of_sorted(distance: int):
    """Links within runs of equal ``(choice, bits, cell)``, which arrive sorted."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            new = np.column_stack([batch.column(i).to_numpy() for i in range(4)])
            rows = new if held is None else np.concatenate([held, new])
            starts = np.flatnonzero((rows[1:, :3] != rows[:-1, :3]).any(axis=1)) + 1
            last = int(starts[-1]) if len(starts) else 0
            held = rows[last:]
            yield _linked(rows[:last], np.concatenate([[0], starts]), distance)
        if held is not None:
            yield _linked(held, np.array([0, len(held)]), distance)

    return links


def _linked(rows: np.ndarray, bounds: np.ndarray, distance: int) -> pa.RecordBatch:
    prints, sizes = rows[:, 3], np.diff(bounds)
    twos = bounds[:-1][sizes == 2]
    a, b = prints[twos], prints[twos + 1]
    near = differing_bits(a, b) <= distance
    pairs = [np.column_stack([a[near], b[near]])]
    for i in np.flatnonzero(sizes > 2):
        found = list(spanning_links(prints[bounds[i]:bounds[i + 1]], distance))
        if found:
            pairs.append(np.array(found, np.int64))
    done = np.concatenate(pairs)
    return pa.RecordBatch.from_arrays([pa.array(done[:, 0]), pa.array(done[:, 1])], ["a", "b"])


def close_links(prints: DataFrame, distance: int = 4, blocks: int = 6, cell: int = CELL) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints at most ``distance`` bits apart.

    ``prints`` has one column ``fp`` of distinct longs.
    """
    if blocks <= distance:
        raise ValueError("there must be more blocks than differing bits")
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen)
             for chosen in combinations(range(blocks), blocks - distance)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    choices = F.array(*[F.struct(F.lit(i).cast("long").alias("choice"),
                                 F.col("fp").bitwiseAND(F.lit(m)).alias("bits"))
                        for i, m in enumerate(signed)])
    keyed = prints.select("fp", F.explode(choices).alias("k")).select("k.choice", "k.bits", "fp")
    # Parts of half a cell: two of them make up one comparison.
    large = (keyed.groupBy("choice", "bits").count().where(F.col("count") > cell)
             .select("choice", "bits", F.ceil(F.col("count") * 2 / cell).alias("parts")))
    part = F.pmod(F.xxhash64("fp"), F.col("parts"))
    cells = F.when(F.col("parts").isNull(), F.array(F.lit(0).cast("long"))).otherwise(
        F.transform(F.filter(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda o: o != part),
                    lambda o: F.least(o, part) * F.col("parts") + F.greatest(o, part)))
    dealt = (keyed.join(large, ["choice", "bits"], "left")
             .select("choice", "bits", F.explode(cells).alias("cell"), "fp"))
    together = (dealt.repartition("choice", "bits", "cell")
                .sortWithinPartitions("choice", "bits", "cell"))
    return together.mapInArrow(_links_of_sorted(distance), "a long, b long")


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          width: int = 4, distance: int = 4, blocks: int = 6) -> DataFrame:
    """One row per document: ``id, key1, key2, fp, root, component``.

    ``root`` names the document's group and ``component`` is the smallest id
    in it. The two keys are hashes of id and text together and identify the
    row's content.
    """
    one = [F.col(id_column), F.col(text_column)]
    rows, _ = written(docs.select(
        F.col(id_column).alias("id"), F.xxhash64(*one).alias("key1"), F.hash(*one).alias("key2"),
        fingerprint(text_column, width).alias("fp")), "fingerprints")
    prints, _ = written(rows.groupBy("fp").agg(F.min("id").alias("first")), "distinct-fingerprints")
    roots = component_roots(close_links(prints.select("fp"), distance, blocks))
    placed = (prints.join(roots.withColumnRenamed("a", "fp"), "fp", "left")
              .select("fp", "first", F.coalesce("root", "fp").alias("root")))
    least = placed.groupBy("root").agg(F.min("first").alias("component"))
    return (rows.join(placed.join(least, "root").select("fp", "root", "component"), "fp")
            .select("id", "key1", "key2", "fp", "root", "component"))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         **settings) -> DataFrame:
    """Keep one document of each group: the one with the smallest id.

    Documents without an id stay only where their whole group has none. Of
    rows with the same id and the same text, any one stays.
    """
    groups = near_duplicate_groups(docs, id_column, text_column, **settings)
    first = F.struct(F.col("id").isNull().alias("no_id"), "id", "key1", "key2")
    kept = groups.groupBy("root").agg(F.min(first).alias("k")).select("k.key1", "k.key2")
    one = [F.col(id_column), F.col(text_column)]
    keyed = docs.select(F.xxhash64(*one).alias("key1"), F.hash(*one).alias("key2"),
                        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    return (keyed.join(kept, ["key1", "key2"], "left_semi")
            .dropDuplicates(["key1", "key2"]).select("doc.*"))
