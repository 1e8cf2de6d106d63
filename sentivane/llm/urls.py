"""Judging web addresses by site rules and by a weighted vocabulary.

A rule for the address's host decides first. Any other address is searched for
all terms of the vocabulary at once (Aho-Corasick). A hit counts only if it is
bounded: the characters on both sides are no letters. One strict term, or
several different soft terms, block the address.

Defined results for odd input: a null address, or one without ``://``, has an
empty host and path; its text is still searched, and null is allowed. Repeated
rows give equal results and an empty table an empty one. Other columns are
not read.
"""

from __future__ import annotations

from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: One of these is enough.
STRICT_TERMS = ("casino", "porn", "xxx", "viagra", "escort", "jackpot", "sportsbook", "camgirls",
                "torrent", "warez", "phishing", "malware", "spam")

#: These are common in honest addresses too; several different ones count.
SOFT_TERMS = ("bet", "bets", "win", "free", "cheap", "pills", "ads", "track", "farm", "click",
              "bonus", "deal", "deals", "loan", "loans", "adult", "dating", "crack", "sexy", "prize")

SOFT_LIMIT = 2

#: ``(host, start of the path, verdict)``; a host's rule holds for its subdomains.
SITE_RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
              ("net", "/es/", "block"), ("net", "/fr/", "block"))


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host(url: Column | str) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path(url: Column | str) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def site_rule(of_host: Column, of_path: Column, rules=SITE_RULES) -> Column:
    """The longest rule that fits, as ``struct<rule, verdict>``, else null."""
    found = F.lit(None)
    for site, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((of_host == site) | of_host.endswith("." + site)) & of_path.startswith(start)
        told = F.struct(F.lit(site + start).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(fits, told).otherwise(found)
    return found


@lru_cache(maxsize=4)
def vocabulary(strict: tuple[str, ...], soft: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for terms, is_strict in ((soft, False), (strict, True)):
        for term in terms:
            found.add_word(term, (term, is_strict))
    found.make_automaton()
    return found


def term_hits(url: str, terms: ahocorasick.Automaton) -> tuple[set[str], set[str]]:
    """The different strict and soft terms that stand in ``url`` between non-letters."""
    text, strict, soft = url.lower(), set(), set()
    for end, (term, is_strict) in terms.iter(text):
        before = text[end - len(term)] if end >= len(term) else ""
        if not before.isalpha() and not text[end + 1:end + 2].isalpha():
            (strict if is_strict else soft).add(term)
    return strict, soft


def vocabulary_verdict(url: Column | str, strict: tuple[str, ...] = STRICT_TERMS,
                       soft: tuple[str, ...] = SOFT_TERMS, soft_limit: int = SOFT_LIMIT) -> Column:
    """``struct<n_strict, n_soft, verdict>`` by the terms found in each address."""

    def judge(urls: pa.Array) -> pa.Array:
        terms = vocabulary(strict, soft)
        hits = [term_hits(u or "", terms) for u in urls.to_pylist()]
        return pa.StructArray.from_arrays([
            pa.array([len(s) for s, _ in hits], pa.int32()), pa.array([len(w) for _, w in hits], pa.int32()),
            pa.array(["block" if s or len(w) >= soft_limit else "allow" for s, w in hits], pa.string())],
            ["n_strict", "n_soft", "verdict"])

    return F.arrow_udf(judge, "struct<n_strict int, n_soft int, verdict string>")(url)
