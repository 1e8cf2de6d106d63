"""Byte-level BPE encoding of whole texts with the tiktoken library.

Ranks come from a local file. A long text is cut before encoding, only at
places where no token can cross: where white space follows a character that is
not white space. Encoding the pieces one after the other then gives exactly
the ids of the whole text, while the library's regular expression never has
to work on more than a piece. Decoding joins the raw bytes of the ids, so a
character that was split over several tokens comes back whole.

Defined results for odd input: a null text counts as empty and has no ids;
repeated rows give equal results; an empty table gives an empty result. A
stretch without any white space is never cut. Other columns are not read.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: How the vocabulary's texts are split into words before merging.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

#: Texts longer than this many characters are cut into pieces of about this length.
PIECE = 1 << 16

#: The place after a visible character and before a space or a line end.
SAFE = re.compile(r"(?<=\S)(?=[ \n])")


#: White space of this length or more, as the split pattern knows it.
LONG_GAP = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def pieces(text: str, length: int = PIECE) -> Iterator[str]:
    """Cut ``text`` at safe places into pieces of at least ``length`` characters."""
    at = 0
    while len(text) - at > length and (cut := SAFE.search(text, at + length)):
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:]


@lru_cache(maxsize=2)
def encoding(rank_file: str) -> tiktoken.Encoding:
    """The encoder of a local rank file (a base64 token and its rank per line)."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("local", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def encode(coder: tiktoken.Encoding, text: str) -> list[int]:
    if len(text) <= PIECE:
        return coder.encode_ordinary(text)
    ids, at = [], 0
    for gap in LONG_GAP.finditer(text):
        # The last character of a gap belongs to what follows, if anything does.
        end = gap.end() - (gap.end() < len(text))
        ids += [i for piece in pieces(text[at:gap.start()]) for i in coder.encode_ordinary(piece)]
        ids += coder._encode_single_piece(text[gap.start():end])
        at = end
    return ids + [i for piece in pieces(text[at:]) for i in coder.encode_ordinary(piece)]


def shipped(spark: SparkSession, path: str) -> str:
    """Send a local file to every executor; returns the name under which tasks find it."""
    spark.sparkContext.addFile(path)
    return path.rstrip("/").rsplit("/", 1)[-1]


def token_ids(text: Column | str, rank_file: str) -> Column:
    """The ids of each text. ``rank_file`` is a name given by ``shipped``."""

    def ids(texts: pa.Array) -> pa.Array:
        coder = encoding(SparkFiles.get(rank_file))
        rows = [np.array(encode(coder, t or ""), np.int32) for t in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, rows)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *rows]), pa.int32()))

    return F.arrow_udf(ids, "array<int>")(text)


def decoded_bytes(ids: Column | str, rank_file: str) -> Column:
    """The raw bytes that a list of ids stands for (null: none)."""

    def decode(rows: pa.Array) -> pa.Array:
        coder = encoding(SparkFiles.get(rank_file))
        return pa.array([coder.decode_bytes(r or []) for r in rows.to_pylist()], pa.binary())

    return F.arrow_udf(decode, "binary")(ids)


DIGEST = "struct<n_tokens long, ids_sha256 string, decoded_sha256 string>"


def round_trip_digest(text: Column | str, rank_file: str) -> Column:
    """Encode and decode each text; digests of its ids (as 32-bit integers) and of the bytes.

    Both steps happen where the text is, so the ids are never sent back.
    """

    def digest(texts: pa.Array) -> pa.Array:
        coder, rows = encoding(SparkFiles.get(rank_file)), []
        for text in texts.to_pylist():
            ids = encode(coder, text or "")
            rows.append((len(ids), hashlib.sha256(np.array(ids, "<u4")).hexdigest(),
                         hashlib.sha256(coder.decode_bytes(ids)).hexdigest()))
        counts, of_ids, of_bytes = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_bytes, pa.string())],
            ["n_tokens", "ids_sha256", "decoded_sha256"])

    return F.arrow_udf(digest, DIGEST)(text)
