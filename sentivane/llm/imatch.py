"""I-Match document fingerprints, entirely in built-in Spark functions.

Terms that are neither too common nor too rare in the corpus (a band of
document frequencies) characterise a document. Their distinct hashes are put in
order and hashed again, once for each of several random subsets of the band's
lexicon. Two documents are as alike as the share of subsets on which they
agree, so a change to a part of the text leaves the other subsets equal.

The band's lower limit is a share of all documents. Its lexicon therefore has
at most (distinct terms per document / share) members, however large the
corpus grows, and can be part of the query plan.

A text without any term of the band is characterised by all its own terms and
by the text as a whole, so that only equal ones are fully alike.

Defined results for odd input: a null text counts as empty; repeated rows give
equal results; an empty table gives an empty result. Other columns are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Random, disjoint subsets of the lexicon that are hashed on their own: groups and subsets in each.
GROUPS, IN_GROUP = 8, 8

#: The hash of no terms: stands for a subset of which the text has none.
NONE = 42


def terms(text: Column | str) -> Column:
    """Hashes of a text's lower-cased words: runs of letters (with their accents) and digits."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def characteristic_terms(text: Column | str, lexicon: list[int]) -> Column:
    """The text's different terms in the lexicon, in order; if it has none, its own and a hash of the whole text."""
    whole = F.array(F.xxhash64(F.coalesce(text, F.lit(""))))
    # The one-element arrays bind what is used twice, so that it is computed once.
    chosen = F.transform(F.array(terms(text)), lambda own: F.struct(
        own.alias("own"), F.filter(own, lambda t: t.isin(lexicon)).alias("band")))
    return F.array_sort(F.array_distinct(F.flatten(F.transform(chosen, lambda c: F.when(
        F.size(c["band"]) > 0, c["band"]).otherwise(F.concat(c["own"], whole))))))


def band_lexicon(docs: DataFrame, text_column: str = "text", rarest: float = 0.01,
                 commonest: float = 0.3, fewest: int = 2) -> list[int]:
    """Hashes of the terms that occur in ``rarest`` to ``commonest`` of all documents.

    A term must occur in at least ``fewest`` documents, which matters for
    small tables only.
    """
    total = docs.count()
    found = docs.select(F.explode(F.array_distinct(terms(F.col(text_column)))).alias("term"))
    inside = F.col("count").between(max(fewest, rarest * total), max(fewest, commonest * total))
    return sorted(r["term"] for r in found.groupBy("term").count().where(inside).select("term").collect())


def signature(text: Column | str, lexicon: list[int]) -> Column:
    """For each lexicon subset a 16-bit hash of the text's characteristic terms in it, or ``NONE``.

    The lowest bits of a term's hash choose its group and subset. Terms are
    dealt to groups first, so that a subset looks through its group only.
    """
    band = characteristic_terms(text, lexicon)

    def numbers(count: int) -> Column:
        return F.sequence(F.lit(0), F.lit(count - 1))

    def subsets(group: Column) -> Column:
        return F.transform(numbers(IN_GROUP), lambda n: F.xxhash64(F.filter(
            group, lambda t: F.shiftright(t, 3).bitwiseAND(F.lit(IN_GROUP - 1)) == n
        )).bitwiseAND(F.lit(0xFFFF)).cast("int"))

    # The one-element array binds the band's terms, so that they are computed once.
    groups = F.flatten(F.transform(F.array(band), lambda b: F.transform(
        numbers(GROUPS), lambda n: F.filter(b, lambda t: t.bitwiseAND(F.lit(GROUPS - 1)) == n))))
    return F.flatten(F.transform(groups, subsets))


def fingerprint(of_text: Column | str) -> Column:
    """A signature as text: four hexadecimal digits for each subset, dots where it has none."""
    return F.concat_ws("", F.transform(of_text, lambda h: F.when(h == NONE, "....").otherwise(
        F.lower(F.lpad(F.hex(h), 4, "0")))))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal subsets among those that either text has terms of; 1 for equal signatures."""
    pairs = F.arrays_zip(a.alias("a"), b.alias("b"))
    used = F.size(F.filter(pairs, lambda p: (p["a"] != NONE) | (p["b"] != NONE)))
    same = F.size(F.filter(pairs, lambda p: (p["a"] != NONE) & (p["a"] == p["b"])))
    return F.when(used == 0, 1.0).otherwise(same / used)
