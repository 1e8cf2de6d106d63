"""Writing a corpus as compressed token ids, in the order of document ids.

Documents are sorted by id over the whole cluster. Each task encodes its range
of texts, ends every document with an end id, and writes segments of coded ids
(see ``idcoder``) with the ids and lengths of their documents. Segments are
rows of a Parquet table, which Spark writes to any store and commits as a
whole, so a lost executor leaves no partial file.

Defined results for odd input: a null text counts as empty and leaves only its
end id; documents without an id come first; documents with the same id are in
a fixed order of their texts; an empty table gives empty files. Other columns
are ignored, whatever their names.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sentivane.llm import idcoder
from sentivane.session import written

#: Ids per segment, about. The more there are, the more blocks are coded side by side.
SEGMENT = 8_000_000

#: Bytes of text that are taken apart at once, about.
RUN = 1 << 23

#: A chunk without white space or control characters but for a space in front (for Arrow's RE2).
#: Between line ends it has the same ids as by itself.
PLAIN = r"^\x20?[^\x00-\x20\x{85}\pZ]+$"

OTHER, WORD, MARK, GAP, LONG = range(5)


def _kinds() -> np.ndarray:
    """The kind of each byte of UTF-8 text: of an ASCII word, a mark, a space or line end, or a longer character."""
    kinds = np.full(256, OTHER, np.uint8)
    kinds[0x21:0x7F], kinds[0x80:] = MARK, LONG
    kinds[[byte for byte in range(128) if chr(byte).isalnum()]] = WORD
    kinds[[0x20, 0x0A]] = GAP
    return kinds


KINDS = _kinds()

#: The last two bytes of each white space character beyond ASCII, as one number.
LONG_GAPS = np.array([int.from_bytes(chr(c).encode()[-2:]) for c in range(128, 0x3001) if chr(c).isspace()])


def borders(text: np.ndarray) -> np.ndarray:
    """Places in UTF-8 bytes that no token of a byte-level vocabulary crosses.

    These are before a space or line end after a visible character, between an
    ASCII word and a mark, and after a single line end between visible ASCII
    characters. Text cut there has the same ids as in one piece.
    """
    kind = KINDS[text]
    seen = (kind == WORD) | (kind == MARK)
    cut = np.zeros(len(text), bool)
    cut[1:] = (kind[1:] == GAP) & seen[:-1] | (kind[1:] == MARK) & (kind[:-1] == WORD)
    cut[2:] |= seen[2:] & (text[1:-1] == 0x0A) & seen[:-2]
    at = np.flatnonzero((kind[1:] == GAP) & (kind[:-1] == LONG)) + 1
    cut[at] = ~np.isin(text[at - 2] * np.int64(256) + text[at - 1], LONG_GAPS)
    return np.flatnonzero(cut)


class ChunkEncoder:
    """Encodes whole texts; words seen before are not encoded again."""

    def __init__(self, file: str, remembered: int = 1_000_000):
        self.tokenizer = Tokenizer.from_file(file)
        self.tokenizer.encode_special_tokens = True
        self.remembered = remembered
        #: The id of a line end, which byte-level vocabularies write as this letter.
        self.line_end = self.tokenizer.token_to_id("Ċ")
        #: Known chunks, where the ids of each begin, how many they are, and the ids of all.
        self.known = pa.array([], pa.string())
        self.starts, self.counts, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, "<u4")

    def encode(self, texts: pa.Array | list[str | None]) -> list[np.ndarray]:
        """The ids of each text (null: none)."""
        texts = (texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())).cast(pa.string()).fill_null("")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
        edges = [0, *(np.flatnonzero(np.diff(ends // RUN)) + 1).tolist(), len(texts)]
        return [ids for first, last in zip(edges, edges[1:]) for ids in self._encode(texts[first:last])]

    def _encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        _, offsets, data = texts.buffers()
        ends = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1]
        if not len(texts) or ends[0] == ends[-1]:
            return iter([np.zeros(0, "<u4")] * len(texts))
        cuts = borders(np.frombuffer(data, np.uint8)[ends[0]:ends[-1]]).astype(np.int32) + ends[0]
        cuts = np.sort(np.concatenate([ends, cuts]), kind="stable")
        number = self._numbers(pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), data))
        ids, starts, counts = self._listed(number)
        at = np.append(starts, starts[-1] + counts[-1])[np.searchsorted(cuts, ends)].tolist()
        return (ids[a:b] for a, b in zip(at, at[1:]))

    def _listed(self, number: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of known chunks one after the other, where those of each begin, and how many they are."""
        counts = self.counts[number]
        starts = np.cumsum(counts) - counts
        return self.ids[np.repeat(self.starts[number] - starts, counts) + np.arange(counts.sum())], starts, counts

    def _numbers(self, chunks: pa.Array) -> np.ndarray:
        """The number of each chunk among the known ones, after learning new ones."""
        found = pc.index_in(chunks, self.known)
        if not found.null_count:
            return found.to_numpy()
        new = chunks.filter(found.is_null()).dictionary_encode()
        if len(self.known) + len(new.dictionary) > self.remembered:
            # Only what is in use stays.
            used = np.unique(found.drop_null().to_numpy())
            self.ids, self.starts, self.counts = self._listed(used)
            self.known = self.known.take(pa.array(used))
            found = pc.index_in(chunks, self.known)
        number = found.fill_null(-1).to_numpy().copy()
        number[number < 0] = new.indices.to_numpy() + len(self.known)
        self._learn(new.dictionary)
        return number

    def _learn(self, chunks: pa.Array, together: int = 200) -> None:
        """Encode new chunks: plain ones ``together`` in one text, which is cut at the line ends between them."""
        is_plain = pc.match_substring_regex(chunks, PLAIN)
        plain, words = is_plain.to_numpy(zero_copy_only=False), chunks.filter(is_plain)
        groups = pa.ListArray.from_arrays(pa.array([*range(0, len(words), together), len(words)], pa.int32()), words)
        joined = self._ids([group + "\n" for group in pc.binary_join(groups, "\n").to_pylist()])
        line_ends = np.flatnonzero(joined == self.line_end)
        single = [self._ids([text]) for text in chunks.filter(pc.invert(is_plain)).to_pylist()]
        starts, counts = np.zeros(len(chunks), np.int64), np.zeros(len(chunks), np.int64)
        starts[plain] = np.append(0, line_ends + 1)[:-1]
        counts[plain] = line_ends - starts[plain]
        counts[~plain] = [len(ids) for ids in single]
        starts[~plain] = len(joined) + np.cumsum(counts[~plain]) - counts[~plain]
        self.known = pa.concat_arrays([self.known, chunks])
        self.starts = np.append(self.starts, starts + len(self.ids))
        self.counts = np.append(self.counts, counts)
        self.ids = np.concatenate([self.ids, joined, *single])

    def _ids(self, texts: list[str]) -> np.ndarray:
        coded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.concatenate([np.zeros(0, "<u4"), *(np.array(found.ids, "<u4") for found in coded)])


@lru_cache(maxsize=1)
def chunk_encoder(file: str) -> ChunkEncoder:
    return ChunkEncoder(file)


SEGMENTS = "part int, first long, doc_ids array<long>, lengths array<long>, coded binary"


def write_segments(docs: DataFrame, tokenizer_file: str, end_id: int = 0) -> DataFrame:
    """Write the ids of all documents and return the table of segments.

    ``tokenizer_file`` is the name of a file sent to the executors. ``first``
    is the number of ids before a segment within its part; parts follow each
    other in the order of document ids.
    """
    end = np.array([end_id], "<u4")

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = chunk_encoder(SparkFiles.get(tokenizer_file)), TaskContext.get().partitionId()
        first, size, held, doc_ids = 0, 0, [], []

        def segment() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([first], pa.int64()),
                pa.array([doc_ids], pa.list_(pa.int64())), pa.array([[len(h) for h in held]], pa.list_(pa.int64())),
                pa.array([idcoder.encode(np.concatenate(held))], pa.binary())], ["part", "first", "doc_ids", "lengths", "coded"])

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                held.append(np.append(ids, end))
                doc_ids.append(doc_id)
                size += len(held[-1])
                if size >= SEGMENT:
                    yield segment()
                    first, size, held, doc_ids = first + size, 0, [], []
        if held:
            yield segment()

    order = ["doc_id", F.xxhash64("text")]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = docs.select("doc_id", "text").repartitionByRange(parts, *order).sortWithinPartitions(*order, "text")
    return written(ranged.mapInArrow(code, SEGMENTS), "token-segments")[0]


def read_documents(segments: DataFrame, with_ids: bool = True) -> DataFrame:
    """Decode all segments: ``doc_id, start, n_tokens, ids_crc32`` and, if wanted, the ``ids``.

    ``start`` counts the ids of all documents before this one.
    """
    # One row per part, so as many as the table had partitions when it was written.
    totals = (segments.select("part", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
              .groupBy("part").agg(F.sum("n").alias("n")).orderBy("part").collect())
    begin, before = {}, 0
    for r in totals:
        begin[r["part"]] = before
        before += r["n"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, first, doc_ids, lengths, coded = (batch.column(c)[row] for c in range(5))
                ids = idcoder.decode(coded.as_py())
                counts = lengths.values.to_numpy()
                ends = np.cumsum(counts)
                own = [ids[a:b] for a, b in zip(ends - counts, ends)]
                columns = {"doc_id": doc_ids.values, "start": pa.array(ends - counts + first.as_py() + begin[part.as_py()]),
                           "n_tokens": pa.array(counts), "ids_crc32": pa.array(map(zlib.crc32, own), pa.int64())}
                if with_ids:
                    columns["ids"] = pa.ListArray.from_arrays(
                        pa.array(np.append(0, ends), pa.int32()), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    return segments.select("part", "first", "doc_ids", "lengths", "coded").mapInArrow(read, schema)
