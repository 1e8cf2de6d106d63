"""Finding credentials in text with one automaton for all rules.

The regular expressions of all rules are compiled into a single deterministic
automaton (subset construction, then minimisation) that is stored as an array
of transitions. A batch of texts is scanned as one byte string: it is laid out
in equally long lanes, and each step moves all lanes on by one byte with one
array lookup. Every byte is thus read once for all rules together.

The automaton tells where a rule can match. Only the stretches of text around
those places are then matched by the rules themselves, which gives exact spans. A
rule's match can go on over the following lines, as private keys do.

Defined results for odd input: a null text counts as empty and has no spans;
repeated rows give equal results; an empty table gives an empty result. Other
columns of the table are not read.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from re import _constants as ops
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from sentivane.llm.batches import runs


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds candidates; those whose ``group`` is shorter than ``least`` are dropped.

    ``trigger`` is what the automaton looks for: an expression found inside
    every accepted match, short so that few counters run side by side. What
    ``rest`` matches right behind a match belongs to it, on later lines too.
    """

    kind: str
    pattern: str
    trigger: str
    group: int = 0
    least: int = 1
    rest: str = ""


#: What follows the first line of a private key: all up to its last line. A key that is cut off ends with its
#: lines of base64, the last of which may be short; they can be indented, quoted or joined by written-out line ends.
KEY_GAP = r"""(?:[\s>#*|"'+,;]|//|\\+[nrt])"""
LINE_END = r"""(?=["'\\]|[\x20\t\r]*+(?:\n|\Z))"""
KEY_BODY = (r"(?s:(?:(?!-----BEGIN ).)*?-----END [A-Z ]*PRIVATE KEY-----)"
            rf"|(?:{KEY_GAP}*+(?:Proc-Type|DEK-Info):[^\n\\]*+)*+"
            rf"(?:{KEY_GAP}*+(?:[A-Za-z0-9+/=]{{40,}}+|[A-Za-z0-9+/=]{{16,}}+{LINE_END}))++"
            rf"(?:{KEY_GAP}++[A-Za-z0-9+/=]++{LINE_END})?")

ASSIGNED = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?""")

RULES = (
    Rule("assign", ASSIGNED + r"([A-Za-z0-9+/_.=-]+)",
         ASSIGNED + r"[A-Za-z0-9+/_.=-]", group=2, least=8),
    Rule("access", r"AKIA[A-Z0-9]+", r"AKIA[A-Z0-9]", least=16),
    Rule("hex", r"[0-9a-f]+", r"[0-9a-f]{32}", least=32),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", r"BEGIN [A-Z ]*PRIVATE KEY-----",
         rest=KEY_BODY),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]+", r"gh[pousr]_[A-Za-z0-9]", least=40),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", r"eyJ[A-Za-z0-9_-]+\.eyJ"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", r"xox[abprs]-[A-Za-z0-9-]", least=20),
    Rule("login_url", r"[a-z]+://[A-Za-z0-9._%-]+:[A-Za-z0-9._%-]+@", r"://[A-Za-z0-9._%-]+:[A-Za-z0-9._%-]+@"),
)

#: Kinds whose counts and digest are reported separately.
BASE_KINDS = ("assign", "access", "hex")


class _Nfa:
    """A non-deterministic automaton over bytes, grown from parsed expressions."""

    def __init__(self):
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.jumps: list[list[int]] = []

    def state(self) -> int:
        self.moves.append([])
        self.jumps.append([])
        return len(self.moves) - 1

    def add(self, parsed: Iterable, at: int, any_case: bool = False) -> int:
        """Append a parsed expression behind state ``at``; returns the end state."""
        for op, arg in parsed:
            if op in (ops.LITERAL, ops.IN):
                end = self.state()
                self.moves[at].append((_bytes_of(op, arg, any_case), end))
                at = end
            elif op is ops.SUBPATTERN:
                _, on, _, inner = arg
                at = self.add(inner, at, any_case or bool(on & re.IGNORECASE))
            elif op is ops.BRANCH:
                end = self.state()
                for option in arg[1]:
                    self.jumps[self.add(option, at, any_case)].append(end)
                at = end
            elif op is ops.MAX_REPEAT:
                at = self._repeat(*arg, at, any_case)
            else:
                raise ValueError(f"rules cannot use {op}")
        return at

    def _repeat(self, least: int, most: int, inner, at: int, any_case: bool) -> int:
        for _ in range(least):
            at = self.add(inner, at, any_case)
        if most is ops.MAXREPEAT:
            loop = self.state()
            self.jumps[at].append(loop)
            self.jumps[self.add(inner, loop, any_case)].append(loop)
            return loop
        end = self.state()
        self.jumps[at].append(end)
        for _ in range(most - least):
            at = self.add(inner, at, any_case)
            self.jumps[at].append(end)
        return end

    def closure(self, states: Iterable[int]) -> frozenset[int]:
        found, todo = set(states), list(states)
        while todo:
            for s in self.jumps[todo.pop()]:
                if s not in found:
                    found.add(s)
                    todo.append(s)
        return frozenset(found)


def _bytes_of(op, arg, any_case: bool) -> frozenset[int]:
    found: set[int] = set()
    for kind, value in [(op, arg)] if op is ops.LITERAL else arg:
        if kind is ops.LITERAL:
            found.add(value)
        elif kind is ops.RANGE:
            found.update(range(value[0], value[1] + 1))
        else:
            raise ValueError(f"rules cannot use {kind} in a set")
    if any_case:
        found |= {ord(chr(b).swapcase()) for b in found if chr(b).isalpha()}
    return frozenset(found)


@dataclass(frozen=True)
class Automaton:
    """``table[state * 256 + byte]`` is the next state times 256; state 0 is the start.

    States numbered ``accepting`` or higher mean that some trigger ends here.
    """

    table: np.ndarray
    accepting: int
    #: Bytes that lead back to the start from everywhere, so no match holds them.
    neutral: np.ndarray


def compile_automaton(patterns: Iterable[str]) -> Automaton:
    """One minimal deterministic automaton that finds all patterns anywhere in a text."""
    nfa = _Nfa()
    start = nfa.state()
    ends = {nfa.add(_parser.parse(p), start) for p in patterns}
    first = nfa.closure([start])
    number, rows, queue = {first: 0}, [], [first]
    for states in queue:  # the queue grows while subsets are found
        targets: list[set[int]] = [set() for _ in range(256)]
        for s in states:
            for over, to in nfa.moves[s]:
                for b in over:
                    targets[b].add(to)
        row, seen = np.zeros(256, np.int64), {}
        for b, to in enumerate(targets):
            key = frozenset(to)
            if key not in seen:
                subset = nfa.closure(key | first)
                if subset not in number:
                    number[subset] = len(number)
                    queue.append(subset)
                seen[key] = number[subset]
            row[b] = seen[key]
        rows.append(row)
    table = np.array(rows)
    accepts = np.array([bool(ends & s) for s in queue])
    return _minimised(table, accepts)


def _minimised(table: np.ndarray, accepts: np.ndarray) -> Automaton:
    """Merge states that no input tells apart (partition refinement)."""
    columns = np.unique(table, axis=1)
    part = accepts.astype(np.int64)
    while True:
        seen = np.column_stack([part, part[columns]])
        _, refined = np.unique(seen, axis=0, return_inverse=True)
        refined = refined.reshape(-1)
        if refined.max() == part.max():
            break
        part = refined
    count = part.max() + 1
    a_state = np.zeros(count, np.int64)
    a_state[part] = np.arange(len(part))
    order = np.argsort([(2 * accepts[s] + (part[0] != g)) for g, s in enumerate(a_state)], kind="stable")
    rank = np.empty(count, np.int64)
    rank[order] = np.arange(count)
    small = rank[part[table[a_state[order]]]]
    return Automaton((small * 256).astype(np.int32).reshape(-1),
                     int(count - accepts[a_state].sum()), (small == 0).all(axis=0))


#: Bytes that a lane looks back before its own start to find its state there.
WARM_UP = 64


def trigger_ends(automaton: Automaton, data: np.ndarray, lane: int = 8192) -> np.ndarray:
    """Positions in ``data`` where some trigger ends (sorted; a few may be spurious).

    Each lane starts in the state that the bytes just before it lead to. A
    lane whose predecessor really ended in another state is run again from
    that state, until all agree.
    """
    lane = max(WARM_UP, min(lane, int(len(data) ** 0.5) + 1))
    count = -(-len(data) // lane)
    padded = np.zeros(count * lane, np.uint8)
    padded[:len(data)] = data
    steps = np.ascontiguousarray(padded.reshape(count, lane).T)
    bar, hits = automaton.accepting * 256, []

    def run(states: np.ndarray, lanes: np.ndarray | slice, first: int = 0, note: bool = True) -> np.ndarray:
        for i in range(first, lane):
            states = automaton.table[states + steps[i, lanes]]
            if note and states.max() >= bar:
                at = np.flatnonzero(states >= bar)
                hits.append((at if isinstance(lanes, slice) else lanes[at]) * lane + i)
        return states

    begin = np.zeros(count, np.int32)
    begin[1:] = run(begin, slice(None), lane - WARM_UP, note=False)[:-1]
    end = run(begin, slice(None))
    while len(wrong := np.flatnonzero(begin[1:] != end[:-1]) + 1):
        begin[wrong] = end[wrong - 1]
        end[wrong] = run(begin[wrong], wrong)
    return np.unique(np.concatenate(hits)) if hits else np.zeros(0, np.int64)


class SecretScanner:
    """Scans batches of texts with a set of rules."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = rules
        self.automaton = compile_automaton(r.trigger for r in rules)
        if not self.automaton.neutral[ord("\n")]:
            raise ValueError("a rule spans lines; texts could not be told apart")
        self.exact = [re.compile(r.pattern.encode()) for r in rules]
        self.rest = [re.compile(r.rest.encode()) if r.rest else None for r in rules]

    def spans(self, texts: list[bytes]) -> Iterator[tuple[int, list[tuple[int, int, str, int, int]]]]:
        """``(text number, [(start, order, kind, end, value start)])``, in code points, per text with a match."""
        for first, part in runs(texts, 8_000_000):
            for number, found in self._spans(part):
                yield first + number, found

    def _spans(self, texts: list[bytes]) -> Iterator[tuple[int, list[tuple[int, int, str, int, int]]]]:
        data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        ends = trigger_ends(self.automaton, data)
        if not len(ends):
            return
        neutral = np.flatnonzero(self.automaton.neutral[data])
        after = np.unique(np.searchsorted(neutral, ends))
        begins = np.where(after > 0, neutral[after - 1] + 1, 0)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        first = np.concatenate([[0], np.cumsum(lengths)])
        owner = np.searchsorted(first, begins, side="right") - 1
        for number in np.unique(owner):
            text, found, at, points = texts[number], [], 0, 0
            mine = owner == number
            for a, b in zip(begins[mine] - first[number], neutral[after[mine]] - first[number]):
                points += len(text[at:a].decode())
                at = a
                found += self._exact(text, a, b, points)
            if found:
                yield int(number), sorted(found)

    def _exact(self, text: bytes, a: int, b: int, offset: int) -> Iterator[tuple[int, int, str, int, int]]:
        """Matches that begin within one stretch of text, whose first byte is code point ``offset``.

        Only the rest of a match can leave the stretch or hold characters beyond ASCII.
        """
        part = text[a:b]
        for order, (rule, pattern, rest) in enumerate(zip(self.rules, self.exact, self.rest)):
            for m in pattern.finditer(part):
                if len(m[rule.group]) >= rule.least:
                    more = rest.match(text, a + m.end()) if rest else None
                    end = offset + m.end() + (len(more[0].decode()) if more else 0)
                    yield offset + m.start(), order, rule.kind, end, offset + m.start(rule.group)


@lru_cache(maxsize=4)
def scanner(rules: tuple[Rule, ...]) -> SecretScanner:
    """The compiled scanner, once per Python worker."""
    return SecretScanner(rules)


def _encoded(texts: pa.Array) -> list[bytes]:
    return texts.fill_null("").cast(pa.binary()).to_pylist()


REPORT = ("struct<n_assign long, n_access long, n_hex long, base_sha256 string, spans string>")


def secret_report(text: Column | str, rules: tuple[Rule, ...] = RULES) -> Column:
    """Counts and digest of the base kinds and all spans (``kind:start:end``) of each text."""

    def report(texts: pa.Array) -> pa.Array:
        empty = {"n_assign": 0, "n_access": 0, "n_hex": 0,
                 "base_sha256": hashlib.sha256(b"").hexdigest(), "spans": ""}
        out = [empty] * len(texts)
        for number, found in scanner(rules).spans(_encoded(texts)):
            told = [(kind, f"{kind}:{start}:{end}") for start, _, kind, end, _ in found]
            base = ",".join(t for kind, t in told if kind in BASE_KINDS)
            out[number] = {f"n_{k}": sum(kind == k for kind, _ in told) for k in BASE_KINDS} | {
                "base_sha256": hashlib.sha256(base.encode()).hexdigest(),
                "spans": ",".join(t for _, t in told)}
        return pa.array(out, pa.struct([("n_assign", pa.int64()), ("n_access", pa.int64()),
                                        ("n_hex", pa.int64()), ("base_sha256", pa.string()),
                                        ("spans", pa.string())]))

    return F.arrow_udf(report, REPORT)(text)


def redact_secrets(text: Column | str, mark: str = "[REDACTED]",
                   rules: tuple[Rule, ...] = RULES) -> Column:
    """The text with the secret part of every span replaced by ``mark`` (null stays null)."""

    def redact(texts: pa.Array) -> pa.Array:
        out = texts.to_pylist()
        for number, found in scanner(rules).spans(_encoded(texts)):
            text, parts, at = out[number], [], 0
            for start, _, _, end, value in sorted(found, key=lambda f: f[4]):
                if value >= at:
                    parts += [text[at:value], mark]
                at = max(at, end)
            out[number] = "".join(parts) + text[at:]
        return pa.array(out, pa.string())

    return F.arrow_udf(redact, "string")(text)
