"""Column functions that clean, tokenise and cut post text into classifier terms.

Every function maps ``Column -> Column`` and is built only from Spark's
native expressions, so it runs inside whole-stage code generation (the few
higher-order functions run interpreted but stay in the JVM). The same
expressions serve batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters removed by a Java-style trim: every code point up to U+0020.
JAVA_TRIM_CHARS = "".join(chr(code) for code in range(0x21))

# Host names and URLs, with or without a scheme. Dots count as part of the
# suffix, so "it..." and "end.next" are removed as well.
# A host name starts where a run of its characters starts, so a long run
# without a dot is read once.
URL_PATTERN = r"(?:https?://|(?<![0-9a-z.-]))[0-9a-z.-]+\.[a-z.]{2,6}[/A-Za-z0-9_.-]*"

# E-mail addresses. URL removal runs first and usually takes the domain.
EMAIL_PATTERN = r"[a-z0-9_.-]+@[0-9a-z.-]+\.[a-z.]{2,6}"

# The ten punctuation characters deleted before tokenising: # @ ( ) - , _ . : ;
PUNCTUATION = "#@()-,_.:;"

# A classifier token: a run of ASCII letters, digits, underscore and apostrophe.
TOKEN_PATTERN = r"[A-Za-z0-9_']+"

# A phrase word: a run of ASCII letters, digits and underscore (apostrophes split).
PHRASE_WORD_PATTERN = r"[A-Za-z0-9_]+"

# A lemma-lookup word: a run of ASCII letters, digits and apostrophes.
LEMMA_WORD_PATTERN = r"[A-Za-z0-9']+"

# A keyword-match word: a run of Unicode letters and decimal digits.
KEYWORD_WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bind(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body`` as a lambda variable.

    An expression referenced several times inside one column (the token list
    of an n-gram expression, the stripped text of ``clean_text``) would
    otherwise be evaluated once per reference.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def java_trim(c: Column | str) -> Column:
    """Remove leading and trailing characters up to U+0020 (tabs, newlines, controls)."""
    return F.btrim(_col(c), F.lit(JAVA_TRIM_CHARS))


def normalize_text(c: Column | str) -> Column:
    """Trim as Java does, then lower-case (Unicode, locale-independent)."""
    return F.lower(java_trim(c))


def strip_urls(c: Column | str) -> Column:
    """Delete URLs and anything shaped like a host name."""
    return F.regexp_replace(_col(c), URL_PATTERN, "")


def strip_emails(c: Column | str) -> Column:
    """Delete e-mail addresses."""
    return F.regexp_replace(_col(c), EMAIL_PATTERN, "")


def strip_punctuation(c: Column | str) -> Column:
    """Delete the ten characters # @ ( ) - , _ . : ; leaving no space."""
    return F.translate(_col(c), PUNCTUATION, "")


def remove_links_and_chars(c: Column | str, emails_first: bool = False) -> Column:
    """URLs, then e-mails, then the ten punctuation characters, in that order.

    URL removal usually takes an address's domain first, leaving the mailbox
    name; ``emails_first=True`` removes whole addresses before URLs.
    """
    if emails_first:
        return strip_punctuation(strip_urls(strip_emails(c)))
    return strip_punctuation(strip_emails(strip_urls(c)))


def clean_text(c: Column | str) -> Column:
    """Cleaned text: null when nothing remains, otherwise Java-trimmed.

    Whitespace-only remains trim to ``""`` rather than null.
    """
    return bind(remove_links_and_chars(c), lambda s: F.when(s != "", java_trim(s)))


def tokenize(c: Column | str) -> Column:
    """Maximal runs of ASCII word characters and apostrophes; null stays null."""
    return F.regexp_extract_all(_col(c), F.lit(TOKEN_PATTERN), F.lit(0))


def remove_stopwords(tokens: Column | str, stop_words: Iterable[str]) -> Column:
    """Drop tokens equal to a stop word, case-sensitively, keeping order and repeats.

    The stop list becomes a hashed ``InSet`` inside the lambda, so each token
    costs one lookup.
    """
    words = sorted(set(stop_words))
    tokens = _col(tokens)
    if not words:
        return tokens
    return F.filter(tokens, lambda t: ~t.isin(words))


def head_ngrams(tokens: Column | str, n: int = 2, starts: str = "head") -> Column:
    """The tokens followed by the head n-grams.

    For every start ``i`` in ``0..n`` and length ``j`` in ``2..n`` with
    ``i + j <= len(tokens)`` the ``j`` tokens from ``i`` joined by a space are
    appended, start-major. Order 2 therefore adds at most three bigrams. The
    loops are unrolled at plan time, so the expression has a fixed shape.
    ``starts="all"`` gives ordinary n-grams from every start position.
    """
    tokens = _col(tokens)
    if n < 2:
        return tokens
    if starts == "all":
        return bind(tokens, lambda t: F.concat(t, _all_ngrams(t, n)))
    if starts != "head":
        raise ValueError(f"unknown n-gram starts: {starts}")

    def with_grams(t: Column) -> Column:
        grams = [
            F.when(F.size(t) >= i + j, F.array_join(F.slice(t, i + 1, j), " "))
            for i in range(n + 1)
            for j in range(2, n + 1)
        ]
        return F.concat(t, F.filter(F.array(*grams), lambda g: g.isNotNull()))

    return bind(tokens, with_grams)


def _all_ngrams(t: Column, n: int) -> Column:
    """Every n-gram of orders 2..n, start-major, of the bound token list ``t``."""
    def grams_from(i):
        lengths = F.sequence(F.lit(2), F.lit(n))
        grams = F.transform(lengths, lambda j: F.when(i + j <= F.size(t),
                                                      F.array_join(F.slice(t, i + 1, j), " ")))
        return F.filter(grams, lambda g: g.isNotNull())

    positions = F.sequence(F.lit(0), F.greatest(F.size(t) - 1, F.lit(0)))
    return F.flatten(F.transform(positions, grams_from))


def extract_terms(text: Column | str, stop_words: Iterable[str], n: int = 2,
                  starts: str = "head", emails_first: bool = False) -> Column:
    """Classifier terms: clean, tokenise, drop stop words, append n-grams."""
    kept = remove_stopwords(tokenize(remove_links_and_chars(text, emails_first)), stop_words)
    return head_ngrams(kept, n, starts)


def phrase_words(c: Column | str) -> Column:
    """Split lemma text into words, breaking on apostrophes; empty pieces dropped."""
    return F.regexp_extract_all(_col(c), F.lit(PHRASE_WORD_PATTERN), F.lit(0))


def lemma_words(c: Column | str) -> Column:
    """Words looked up in the lemma lexicon: ASCII letters, digits and apostrophes."""
    return F.regexp_extract_all(_col(c), F.lit(LEMMA_WORD_PATTERN), F.lit(0))


def keyword_words(c: Column | str) -> Column:
    """Lower-cased runs of Unicode letters and digits, as used for keyword matching."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(KEYWORD_WORD_PATTERN), F.lit(0))


def mentioning(text: Column, keywords: Sequence[Sequence[str]], most: int = 50) -> Column:
    """``text`` where it has the letters of some keyword anywhere, else null.

    Most posts mention no keyword. Looking for a few strings is much cheaper than
    taking a text apart into words; with more than ``most`` keywords it is not, and
    every text is kept.
    """
    longest = sorted({max(keyword, key=len) for keyword in keywords})
    if not 0 < len(longest) <= most:
        return text
    return F.when(reduce(or_, [F.lower(text).contains(word) for word in longest]), text)


def keyword_match(text: Column | str, keywords: Sequence[Sequence[str]]) -> Column:
    """True when the text's words include every word of at least one keyword.

    ``keywords`` is a list of word lists, as returned by
    :func:`sentivane.sources.tables.keyword_word_lists`. An empty list matches nothing.
    """
    if not keywords:
        return F.lit(False)
    found = bind(keyword_words(mentioning(_col(text), keywords)), lambda words: reduce(or_, [
        reduce(and_, [F.array_contains(words, word) for word in keyword]) for keyword in keywords]))
    return F.coalesce(found, F.lit(False))


def matched_keywords(words: Column, keywords: Sequence[Sequence[str]]) -> Column:
    """Names of the keywords all of whose words are in ``words``; none for null.

    The words are first reduced to those that any keyword has, by one hashed
    lookup each, so the number of keywords hardly matters to most posts.
    """
    if not keywords:
        return F.array().cast(T.ArrayType(T.StringType()))
    tracked = sorted({word for keyword in keywords for word in keyword})

    def names(kept: Column) -> Column:
        hits = [F.when(reduce(and_, [F.array_contains(kept, word) for word in keyword]), F.lit(" ".join(keyword)))
                for keyword in keywords]
        return F.when(F.size(kept) > 0, F.filter(F.array(*hits), lambda h: h.isNotNull()))

    found = bind(F.filter(words, lambda w: w.isin(tracked)), names)
    return F.coalesce(found, F.array().cast(T.ArrayType(T.StringType())))


def word_count(phrase: Column | str) -> Column:
    """Number of space-separated words in a phrase."""
    return F.size(F.split(_col(phrase), " "))


def keyword_hits(text: Column, keywords: Sequence[Sequence[str]]) -> Column:
    """Array of the canonical names of the keywords a text matches."""
    return matched_keywords(keyword_words(mentioning(text, keywords)), keywords)
