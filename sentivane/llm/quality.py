"""Scoring the quality of texts by how well they compress.

Two zstandard dictionaries hold pieces of labelled text, one of good texts and
one of bad ones. A text is cut into short blocks, and each block is compressed
on its own with either dictionary. Text that resembles the good pieces gets
smaller with the good dictionary. The difference of both sizes, as a share of
the text's length, becomes a probability through a logistic curve, which is
fitted on labelled texts that are not in the dictionaries.

Defined results for odd input: a null or empty text has no difference and gets
the curve's value at 0; repeated rows give equal results; an empty table gives
an empty result; without labelled rows of both kinds every text gets the share
of good ones, or 0.5. Other columns are not read.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentivane.session import remove_run_dir, spread, written

#: Bytes that are compressed together. Blocks longer than most repetitions would compress
#: well with either dictionary, which hides what the dictionaries add.
BLOCK = 200

#: How hard zstandard searches the dictionaries. Lower levels miss much of what they hold.
LEVEL = 9


@dataclass(frozen=True)
class QualityModel:
    """Both dictionaries, and the curve's value at 0 and slope in log-odds."""

    good: bytes = b""
    bad: bytes = b""
    start: float = 0.0
    slope: float = 0.0


@lru_cache(maxsize=4)
def compressor(known: bytes) -> zstandard.ZstdCompressor:
    content = zstandard.ZstdCompressionDict(known, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if known else None
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=content, write_content_size=False)


def size_difference(text: str | None, good: bytes, bad: bytes) -> float:
    """Bytes that the good dictionary saves over the bad one, for each byte of the text."""
    raw = (text or "").encode()
    blocks = [raw[i:i + BLOCK] for i in range(0, len(raw), BLOCK)]
    by_good, by_bad = compressor(good).compress, compressor(bad).compress
    return sum(len(by_bad(b)) - len(by_good(b)) for b in blocks) / max(1, len(raw))


def differences(text: Column | str, good: bytes, bad: bytes) -> Column:
    """``size_difference`` of each text in a column."""

    def difference(texts: pa.Array) -> pa.Array:
        return pa.array([size_difference(t.as_py(), good, bad) for t in texts], pa.float64())

    return F.arrow_udf(difference, "double")(text)


def held_out(doc_id: Column | str) -> Column:
    """A fifth of all ids, whose labels the model never sees."""
    text = (F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string")
    return F.coalesce(F.crc32(text) % 5 == 0, F.lit(False))


def pieces(text: str, count: int = 3) -> bytes:
    """``count`` blocks at equal distances, from the whole length of a text."""
    raw = text.encode()
    starts = [len(raw) * i // count for i in range(count)] if len(raw) > count * BLOCK else [0]
    length = BLOCK if len(starts) > 1 else count * BLOCK
    return b"\n".join(raw[s:s + length] for s in starts)


def fit_curve(x: np.ndarray, good: np.ndarray, least: float = 0.05) -> tuple[float, float]:
    """Logistic regression on one input by Newton's method, held back a little.

    The penalty ``least`` on the slope, in units of the input's spread, keeps
    it finite where the input separates both kinds without error.
    """
    share = (good.sum() + 0.5) / (len(good) + 1) if len(good) else 0.5
    start, spread_of = float(np.log(share / (1 - share))), float(x.std()) if len(x) else 0.0
    if spread_of == 0 or good.min() == good.max():
        return start, 0.0
    middle = float(x.mean())
    inputs = np.column_stack([np.ones(len(x)), (x - middle) / spread_of])
    held = np.diag([1e-3, least])
    w = np.array([start, 0.0])

    def loss(w: np.ndarray) -> float:
        z = inputs @ w
        return (np.logaddexp(0, z) - good * z).sum() + w @ held @ w / 2

    for _ in range(50):
        p = 1 / (1 + np.exp(-inputs @ w))
        step = np.linalg.solve((inputs * (p * (1 - p))[:, None]).T @ inputs + held,
                               inputs.T @ (p - good) + held @ w)
        while loss(w - step) > loss(w) and np.abs(step).max() >= 1e-9:
            step = step / 2
        w = w - step
        if np.abs(step).max() < 1e-9:
            break
    return float(w[0] - w[1] * middle / spread_of), float(w[1] / spread_of)


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = 20_000, in_dictionary: int = 1_000) -> QualityModel:
    """Fit on at most ``most`` labelled documents that are not held out.

    Seven tenths of them, by a hash of the id, are for the dictionaries: each
    takes pieces of at most ``in_dictionary`` texts of its kind, 600 bytes of
    each. The curve is fitted on the rest. The driver gets only the pieces, and
    one number for each text of the curve.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull() & ~held_out("doc_id"))
    chosen = (usable.groupBy("doc_id").agg(F.min("quality").alias("good"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    joined = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text != ''")
    sample, folder = written(joined.select("text", "good", F.xxhash64("doc_id").alias("order")), "labelled-texts")

    for_curve = F.pmod("order", F.lit(10)) >= 7

    def cut(texts: pa.Array) -> pa.Array:
        return pa.array([pieces(t.as_py()) for t in texts], pa.binary())

    def dictionary(good: int) -> bytes:
        rows = sample.where(~for_curve & (F.col("good") == good)).orderBy("order", "text").limit(in_dictionary)
        return b"\n".join(r[0] for r in rows.select(F.arrow_udf(cut, "binary")("text")).collect())

    good, bad = dictionary(1), dictionary(0)
    measured = spread(sample.where(for_curve), sample).select(
        "good", differences("text", good, bad).alias("x")).collect()
    remove_run_dir(docs.sparkSession, folder)
    return QualityModel(good, bad, *fit_curve(np.array([r["x"] for r in measured]),
                                              np.array([float(r["good"]) for r in measured])))


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """How likely each text is a good one, from 0 to 1."""
    odds = F.lit(model.start) + F.lit(model.slope) * differences(text, model.good, model.bad)
    return 1 / (1 + F.exp(-odds))
