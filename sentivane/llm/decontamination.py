"""Finding benchmark passages in documents by greedy string tiling.

A document and a benchmark item are compared only if they share seeds, runs of
``SEED`` words. Their texts are then tiled: the longest run of words that both
have and that no earlier tile covers is marked, again and again, until only
runs shorter than a seed are left. Runs are compared by Karp-Rabin hashes. The
tiles may stand in any order in the document, so reordered passages are caught
as well. An item counts as leaked if its tiles cover enough of its words.

The benchmark is taken in parts of bounded size, each of which goes to all
tasks, while documents are never shuffled.

Defined results for odd input: null and empty texts match nothing; items
shorter than a seed must occur whole; repeated documents and items are reported
as often as they occur; an empty table on either side gives an empty result.
Other columns are ignored, whatever their names.
"""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentivane.llm.batches import runs

SEED = 5

#: Share of an item's words that its tiles must cover.
COVERAGE = 0.8

#: Most characters of the benchmark that are compared at once.
PART = 32_000_000

WORD = re.compile(r"\w+")

#: Base of the rolling hashes, which are taken modulo 2**64.
BASE = np.uint64(0x9E3779B97F4A7C15)


def rolling_hashes(numbers: np.ndarray, width: int) -> np.ndarray:
    """Karp-Rabin hash of every run of ``width`` numbers."""
    count = max(len(numbers) - width + 1, 0)
    found = np.zeros(count, np.uint64)
    for i in range(width):
        found = found * BASE + numbers[i:i + count]
    return found


def longest_matches(item: np.ndarray, doc: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """All runs of ``least`` numbers or more that both have and that cannot be longer: ``(place, place, length)``.

    Seeds of ``least`` numbers are found by their hashes. Seeds next to one
    another, at the same distance between both places, are one longer match.
    """
    in_item, in_doc = rolling_hashes(item, least), rolling_hashes(doc, least)
    order = np.argsort(in_item, kind="stable")
    first, last = (np.searchsorted(in_item[order], in_doc, side) for side in ("left", "right"))
    times = last - first
    j = np.repeat(np.arange(len(in_doc)), times)
    i = order[np.repeat(first - np.cumsum(times) + times, times) + np.arange(len(j))]
    for k in range(least):  # equal hashes nearly always mean equal numbers
        same = item[i + k] == doc[j + k]
        i, j = i[same], j[same]
    by_distance = np.lexsort((j, j - i))
    i, j = i[by_distance], j[by_distance]
    begins = np.flatnonzero(np.concatenate([[True], (np.diff(j - i) != 0) | (np.diff(j) != 1)])) if len(j) else j
    for start, end in zip(begins, [*begins[1:], len(j)]):
        yield int(i[start]), int(j[start]), int(end - start) + least - 1


def tiles(item: np.ndarray, doc: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Greedy tiling of two number sequences: ``(place in item, place in doc, length)``, longest first.

    Matches wait in a queue by length. If a tile covers a part of the next one,
    its free parts go back into the queue, as long as they have ``least`` numbers.
    """
    free_item, free_doc = np.ones(len(item), bool), np.ones(len(doc), bool)
    queue = [(-length, j, i) for i, j, length in longest_matches(item, doc, least)]
    heapq.heapify(queue)
    found = []
    while queue:
        length, j, i = heapq.heappop(queue)
        free = free_item[i:i - length] & free_doc[j:j - length]
        if free.all():
            free_item[i:i - length] = free_doc[j:j - length] = False
            found.append((i, j, -length))
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[False], free, [False]])))
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if end - start >= least:
                heapq.heappush(queue, (start - end, j + start, i + start))
    return found


def rolling_free(free: np.ndarray, width: int) -> np.ndarray:
    """Whether each run of ``width`` places is free throughout."""
    marked = np.concatenate([[0], np.cumsum(~free)])
    return marked[width:] == marked[:-width]


class Benchmark:
    """The items of one part, as numbered words, and where their seeds stand."""

    def __init__(self, items: list[tuple[int, str]], seed: int, coverage: float):
        self.seed, self.coverage = seed, coverage
        self.number: dict[str, int] = {}
        self.items = []
        for item_id, text in items:
            words = WORD.findall(text.lower())
            if words:
                coded = [self.number.setdefault(w, len(self.number) + 1) for w in words]
                self.items.append((item_id, np.array(coded, np.uint64)))
        self.widths = sorted({min(seed, len(words)) for _, words in self.items})
        hashes = [rolling_hashes(words, min(seed, len(words))) for _, words in self.items]
        seeds = np.concatenate([np.zeros(0, np.uint64), *hashes])
        order = np.argsort(seeds, kind="stable")
        #: Hashes of all seeds in order, with the number of the item and the place that each stands at.
        self.seeds = seeds[order]
        self.owners = np.repeat(np.arange(len(hashes), dtype=np.int32), [len(h) for h in hashes])[order]
        self.places = np.concatenate([np.zeros(0, np.int32), *[np.arange(len(h), dtype=np.int32) for h in hashes]])[order]

    def leaks(self, texts: list[str | None]) -> Iterator[tuple[int, list[tuple[int, float, int]]]]:
        """``(text number, [(item id, coverage, tiles)])`` for each text with a leaked item.

        Words that no item has are numbered 0 and end every run.
        """
        for first, part in runs(texts):
            for number, found in self._leaks(part):
                yield first + number, found

    def _leaks(self, texts: list[str | None]) -> Iterator[tuple[int, list[tuple[int, float, int]]]]:
        words = [WORD.findall((t or "").lower()) for t in texts]
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        ends = np.cumsum(lengths)
        numbers = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint64)
        for own, end, length in zip(words, ends, lengths):
            numbers[end - length:end - 1] = [self.number.get(w, 0) for w in own]
        candidates: dict[int, dict[int, set[int]]] = defaultdict(lambda: defaultdict(set))
        for width in self.widths:
            whole = np.flatnonzero(rolling_free(numbers != 0, width)) if len(numbers) >= width else []
            hashes = rolling_hashes(numbers, width)
            known = np.asarray(whole, np.int64)
            known = known[np.isin(hashes[known], self.seeds)]
            texts_of = np.searchsorted(ends, known, side="right").tolist()
            first, last = (np.searchsorted(self.seeds, hashes[known], side).tolist() for side in ("left", "right"))
            for text, start, end in set(zip(texts_of, first, last)):
                for n, at in zip(self.owners[start:end].tolist(), self.places[start:end].tolist()):
                    candidates[text][n].update(range(at, at + width))
        for text, by_item in candidates.items():
            doc = numbers[ends[text] - lengths[text]:ends[text] - 1]
            found = [hit for n, covered in by_item.items() if (hit := self._tiled(n, covered, doc))]
            if found:
                yield text, found

    def _tiled(self, n: int, covered: set[int], doc: np.ndarray) -> tuple[int, float, int] | None:
        item_id, item = self.items[n]
        if len(covered) < self.coverage * len(item):
            return None  # tiles consist of shared seeds, so they cannot cover more
        own = np.where(np.isin(doc, item), doc, 0)
        near = own != 0
        # Of the runs of foreign words one place is enough: it ends a run as well.
        own = own[near | np.concatenate([[True], near[:-1]])]
        found = tiles(item, own, min(self.seed, len(item)))
        share = sum(length for _, _, length in found) / len(item)
        return (item_id, share, len(found)) if share >= self.coverage else None


def benchmark_parts(benchmark: DataFrame, part: int = PART) -> Iterator[list[tuple[int, str]]]:
    """The items, in parts of about ``part`` characters."""
    items = benchmark.select("item_id", "text").where(F.col("text").isNotNull())
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = size // part + 1
    for n in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == n)
        if found := [(r["item_id"], r["text"]) for r in chosen.collect()]:
            yield found


def leaked_items(text: Column | str, items: Benchmark) -> Column:
    """The items that each text contains: ``array<struct<item_id, coverage, tiles>>``, else null."""
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("coverage", pa.float64()), ("tiles", pa.int32())]))

    def find(texts: pa.Array) -> pa.Array:
        out: list = [None] * len(texts)
        for number, found in items.leaks(texts.to_pylist()):
            out[number] = [dict(zip(("item_id", "coverage", "tiles"), f)) for f in sorted(found, key=str)]
        return pa.array(out, kind)

    return F.arrow_udf(find, "array<struct<item_id long, coverage double, tiles int>>")(text)


def contaminated(docs: DataFrame, benchmark: DataFrame, seed: int = SEED, coverage: float = COVERAGE) -> DataFrame:
    """One row for each document and benchmark item that it contains."""
    found = None
    for part in benchmark_parts(benchmark):
        hits = (docs.select("doc_id", F.explode(leaked_items("text", Benchmark(part, seed, coverage))).alias("hit"))
                .select("doc_id", "hit.*"))
        found = hits if found is None else found.union(hits)
    if found is None:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, coverage double, tiles int")
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, seed: int = SEED,
                      coverage: float = COVERAGE) -> DataFrame:
    """The documents that contain no benchmark item."""
    for part in benchmark_parts(benchmark):
        docs = docs.where(leaked_items("text", Benchmark(part, seed, coverage)).isNull())
    return docs
