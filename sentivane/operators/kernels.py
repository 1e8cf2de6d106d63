"""Vectorised per-batch kernels that run inside Python workers.

This module depends only on NumPy and PyArrow and is shipped to executors
by value with each task, so executors need no installed copy of the package.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa


def pack_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per label with its buckets and their counts, compressed.

    ``batches`` has ``label, bucket, tf``, with each bucket of a label once, so
    the classes and buckets bound their size. Buckets are sorted and become the
    steps between them, which are small numbers where a class has seen many.
    """
    held = list(batches)
    if not held:
        return
    table = pa.Table.from_batches(held)
    label, bucket, tf = (column.to_numpy() for column in table.columns)
    order = np.lexsort((bucket, label))
    label, bucket, tf = label[order], bucket[order], tf[order]
    labels, first = np.unique(label, return_index=True)
    ends = [*first[1:], len(label)]
    yield pa.RecordBatch.from_arrays([
        pa.array(labels, pa.float64()),
        pa.array([_squeeze(np.diff(bucket[a:b], prepend=np.int32(0))) for a, b in zip(first, ends)], pa.binary()),
        pa.array([_squeeze(tf[a:b]) for a, b in zip(first, ends)], pa.binary())], ["label", "steps", "tf"])


def unpack_counts(steps: bytes, tf: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The buckets and counts of one row of :func:`pack_counts`."""
    return np.cumsum(_expand(steps, np.int32)), _expand(tf, np.float64)


def _squeeze(values: np.ndarray) -> bytes:
    """Compress numbers with their first bytes together, then their second bytes, and so on."""
    return zlib.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes())


def _expand(packed: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def score_batch(batch: pa.RecordBatch, buckets_col: str, keep: Sequence[str], payload: dict,
                prob_labels: Sequence[float], score_names: Sequence[str],
                tie_tolerance: float) -> pa.RecordBatch:
    """Naive Bayes scores of one Arrow batch.

    ``buckets_col`` holds each row's term buckets. A row's score for class c
    is ``prior[c] + n_terms * unseen[c] + sum of corrections[c, bucket]``.
    Returns the ``keep`` columns unchanged followed by the prediction (the
    lowest label within ``tie_tolerance`` of the best score) and one softmax
    probability per label of ``prob_labels`` (0 for labels the model lacks).
    Rows whose bucket list is null get null outputs.
    """
    labels = payload["labels"]
    n_rows = batch.num_rows
    lists = batch.column(batch.schema.get_field_index(buckets_col))
    valid = ~np.asarray(lists.is_null().to_numpy(zero_copy_only=False), dtype=bool)
    offsets = np.asarray(lists.offsets.to_numpy(), dtype=np.int64)
    counts = np.diff(offsets)
    counts[~valid] = 0
    values = np.asarray(lists.values.to_numpy(zero_copy_only=False), dtype=np.int64)
    starts = offsets[:-1]
    # Positions of every term of every valid row inside ``values``.
    owner = np.repeat(np.arange(n_rows), counts)
    if owner.size:
        first = np.repeat(starts, counts)
        within = np.arange(owner.size) - np.repeat(np.cumsum(counts) - counts, counts)
        buckets = values[first + within]
    else:
        buckets = np.zeros(0, dtype=np.int64)
    n_classes = len(labels)
    columns = [batch.column(batch.schema.get_field_index(name)) for name in keep]
    if n_classes == 0:
        nulls = [pa.nulls(n_rows, pa.float64()) for _ in score_names]
        return pa.RecordBatch.from_arrays(columns + nulls, list(keep) + list(score_names))
    scores = np.empty((n_classes, n_rows), dtype=np.float64)
    for c in range(n_classes):
        gathered = payload["corrections"][c][buckets]
        scores[c] = (payload["prior"][c] + counts * payload["unseen"][c]
                     + np.bincount(owner, weights=gathered, minlength=n_rows))
    best = scores.max(axis=0)
    winner = np.argmax(scores >= best - tie_tolerance, axis=0)
    shifted = np.exp(scores - best)
    probs = shifted / shifted.sum(axis=0)
    mask = ~valid
    prediction = pa.array(labels[winner], type=pa.float64(), mask=mask)
    prob_arrays = []
    for label in prob_labels:
        hit = np.nonzero(labels == label)[0]
        values_p = probs[hit[0]] if hit.size else np.zeros(n_rows)
        prob_arrays.append(pa.array(values_p, type=pa.float64(), mask=mask))
    names = list(keep) + list(score_names)
    return pa.RecordBatch.from_arrays(columns + [prediction] + prob_arrays, names)
