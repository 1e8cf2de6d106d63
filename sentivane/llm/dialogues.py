"""Repairing the structure of conversations with the cheapest edits.

A sound conversation is empty, or it has an optional system turn followed by
turns of user and assistant in pairs. Lines may be kept, given another role or
deleted, and lines without text may be inserted. Blank and repeated lines must go.

The cheapest edits of a conversation are a shortest path. Its costs are
computed from the last line back to the first, for each of the four places that
the pattern of roles can be at. Costs are stored at checkpoints only, about a
square root of the lines apart; walking forward, the lines up to the next
checkpoint are computed again, and each step takes the edit that comes first in
ASCII among the cheapest. One byte stands for a line in this, and texts are
never gathered: the conversation is read as a sorted stream, first to find its
edits, then to apply them. A very long conversation therefore costs its task a
few bytes a line.

Defined results for odd input: a null role or text counts as one space; lines of
equal turn are in order of role, then of a digest of the text, null turns first;
an identical row is a repeated line; a null conversation id is a conversation
of its own; an empty table gives an empty result. Other columns are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby
from math import isqrt
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"

#: Costs of the edits, and of leaving a truncated line in.
RENAME, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

#: Places in the pattern of roles: at the start, after the system turn, after user, after assistant.
#: From each, the place that another turn leads to.
ONWARD = (2, 2, 3, 2)
NAMES = {2: "user", 3: "assistant"}

#: A line's code is 4 times its fault plus its role.
SOUND, BLANK, REPEATED, CUT_OFF = range(4)
SYSTEM, USER, ASSISTANT, OTHER = range(4)


def kept_at(place: int, role: int) -> int | None:
    """Where a line leads that keeps its role, or None where the pattern has no such turn."""
    if role == SYSTEM:
        return 1 if place == 0 else None
    return ONWARD[place] if role == ONWARD[place] - 1 else None


KEPT = [[kept_at(place, role) for place in range(4)] for role in range(4)]

#: The least cost from each place when no line is left.
AT_END = (0, 2 * INSERT, INSERT, 0)


def costs_before(code: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """The least cost from each place with one more line to come, from the costs behind that line."""
    fault, role = divmod(code, 4)
    best = [DELETE + cost for cost in after]
    if fault not in (BLANK, REPEATED):
        extra = TRUNCATED if fault == CUT_OFF else 0
        for place, kept in enumerate(KEPT[role]):
            best[place] = min(best[place], extra + RENAME + after[ONWARD[place]])
            if kept is not None:
                best[place] = min(best[place], extra + after[kept])
    user, assistant = min(best[2], INSERT + best[3]), min(best[3], INSERT + best[2])
    return min(best[0], INSERT + user), min(best[1], INSERT + user), user, assistant


def steps(code: int | None, after: tuple[int, ...], now: tuple[int, ...], place: int) -> Iterator[tuple[str, int, int]]:
    """Edits possible at a place, in ASCII order: letter, cost with all that follows, next place."""
    if code is not None:
        fault, role = divmod(code, 4)
        yield "D", DELETE + after[place], place
    yield "I", INSERT + now[ONWARD[place]], ONWARD[place]
    if code is not None and fault not in (BLANK, REPEATED):
        extra = TRUNCATED if fault == CUT_OFF else 0
        if KEPT[role][place] is not None:
            yield "K", extra + after[KEPT[role][place]], KEPT[role][place]
        yield "R", extra + RENAME + after[ONWARD[place]], ONWARD[place]


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """The least cost of repairing the lines ``codes``, and the edits: D, I, K (keep) and R (rename)."""
    apart = isqrt(len(codes)) + 1
    stored, costs = {}, AT_END
    for i in range(len(codes) - 1, -1, -1):
        if (i + 1) % apart == 0:
            stored[i + 1] = costs
        costs = costs_before(codes[i], costs)
    total, edits, place = costs[0], [], 0
    for first in range(0, len(codes) + 1, apart):
        last = min(first + apart, len(codes))
        block = [stored.get(last, AT_END)]
        for i in range(last - 1, first - 1, -1):
            block.append(costs_before(codes[i], block[-1]))
        block.reverse()
        for i in range(first, last):
            letter = ""
            while letter not in ("D", "K", "R"):  # inserted lines come before this one
                now, after = block[i - first], block[i - first + 1]
                letter, place = next((a, to) for a, cost, to in steps(codes[i], after, now, place) if cost == now[place])
                edits.append(letter)
    while AT_END[place]:
        edits.append("I")
        place = ONWARD[place]
    return total, "".join(edits)


@lru_cache(maxsize=100_000)
def _short_report(codes: bytes) -> tuple:
    return _report(codes)


def _report(codes: bytes) -> tuple:
    faults = [sum(codes.count(4 * fault + role) for role in range(4)) for fault in (BLANK, REPEATED, CUT_OFF)]
    sound = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
    unsound = sum((a % 4, b % 4) not in sound for a, b in zip(codes, memoryview(codes)[1:]))
    return *faults, unsound, *cheapest_edits(codes)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*(c.to_pylist() for c in b.columns)) for b in batches)


def _tables(rows: Iterable[tuple], schema: pa.Schema, most: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """Rows as batches of about ``most`` characters."""

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*ready), schema)], schema=schema)

    ready, size = [], 0
    for row in rows:
        ready.append(row)
        size += 50 + sum(len(v) for v in row if isinstance(v, str))
        if size > most:
            yield batch()
            ready, size = [], 0
    if ready:
        yield batch()


def _lines(conversations: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(" "))
    return conversations.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"),
                                F.unhex(F.sha2(text, 256)).alias("digest"))


def line_codes(lines: DataFrame) -> DataFrame:
    """Each line's fault and role as one number, with what it is sorted by."""
    ending = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    slim = lines.select("conv_id", "turn", "role", "digest", ending.alias("ending"))
    same = Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))
    fault = (F.when(F.col("ending") == "", BLANK).when(F.row_number().over(same) > 1, REPEATED)
             .when(~F.col("ending").isin(".", "!", "?"), CUT_OFF).otherwise(SOUND))
    initial = F.left("role", F.lit(1))
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(OTHER)
    return slim.select("conv_id", "turn", "role", "digest", (fault * 4 + role).alias("code"))


REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def find_edits(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its gaps and faults, and the cheapest edits that repair it.

    ``gaps`` counts the numbers that are missing between the first and the last
    turn, ``illegal`` the neighbouring lines whose roles may not follow each other.
    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``.
    """
    schema = pa.schema([pa.field(n, pa.string() if n == "audit" else pa.int64())
                        for n in (c.split()[0] for c in REPORT.split(", "))])

    def reports(rows: Iterable[tuple]) -> Iterator[tuple]:
        for conv_id, lines in groupby(rows, itemgetter(0)):
            codes, first, last, different = bytearray(), None, None, 0
            for _, turn, code in lines:
                codes.append(code)
                if turn is not None and turn != last:
                    first, last, different = turn if first is None else first, turn, different + 1
            gaps = last - first + 1 - different if different else 0
            yield conv_id, gaps, *(_short_report if len(codes) < 50 else _report)(bytes(codes))

    codes = line_codes(_lines(conversations))
    # As in the sorted stream of ``repaired``; of equal lines, the first has no fault of repetition.
    in_order = codes.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest",
                                                                 (F.floor(F.col("code") / 4) == REPEATED))
    return in_order.select("conv_id", "turn", "code").mapInArrow(lambda b: _tables(reports(_rows(b)), schema), REPORT)


def repaired(conversations: DataFrame, edits: DataFrame) -> DataFrame:
    """The lines of all conversations after their ``edits`` (as ``find_edits`` gives them).

    ``line`` numbers the lines of a conversation from 0. A conversation's lines
    stay together in one partition, in order.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("line", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def edited(rows: Iterable[tuple]) -> Iterator[tuple]:
        for conv_id, lines in groupby(rows, itemgetter(0)):
            place, number = 0, 0
            for letter in next(lines)[3]:
                role, text = (None, "") if letter == "I" else next(lines)[2:]
                if letter == "D":
                    continue
                place = 1 if letter == "K" and role[:1] == "s" else ONWARD[place]
                yield conv_id, number, role if letter == "K" else NAMES[place], text
                number += 1

    lines = _lines(conversations).withColumn("is_line", F.lit(True))
    before = edits.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
                          F.col("audit").alias("text"), F.lit(None).cast("binary").alias("digest"),
                          F.lit(False).alias("is_line"))
    together = before.unionByName(lines).repartition("conv_id").sortWithinPartitions(
        "conv_id", "is_line", "turn", "role", "digest")
    return together.select("conv_id", "is_line", "role", "text").mapInArrow(
        lambda b: _tables(edited(_rows(b)), schema), "conv_id long, line long, role string, text string")


def digests(lines: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's lines (``role:text``, joined by line ends), from the output of ``repaired``.

    The digest is fed line by line, in the order in which the lines lie in their partition.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())])

    def digested(rows: Iterable[tuple]) -> Iterator[tuple]:
        for conv_id, own in groupby(rows, itemgetter(0)):
            digest = hashlib.sha256()
            for _, line, role, text in own:
                digest.update(f"{chr(10) if line else ''}{role}:{text}".encode())
            yield conv_id, digest.hexdigest()

    return lines.mapInArrow(lambda b: _tables(digested(_rows(b)), schema), "conv_id long, sha256 string")
