"""Hashed term buckets compatible with the classic MLlib ``HashingTF``.

The bucket of a term is the non-negative remainder of Java's
``String.hashCode`` by the number of buckets. For a power-of-two bucket count
the remainder can be taken after every character, which keeps the running
value small:

    h = 0; for each character c: h = (31 * h + code(c)) mod D

The expression folds over the characters of the term with ``aggregate``.
Terms produced by the tokeniser are ASCII, where a character's code is its
byte value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Default number of hash buckets (2^20).
NUM_BUCKETS = 1 << 20

_TWO_32 = 1 << 32
_TWO_31 = 1 << 31


def term_bucket(term: Column | str, num_buckets: int = NUM_BUCKETS) -> Column:
    """Bucket of a term in ``num_buckets`` buckets, as an ``int`` column."""
    term = F.col(term) if isinstance(term, str) else term
    chars = F.split(term, "")
    if num_buckets & (num_buckets - 1) == 0:
        folded = F.aggregate(chars, F.lit(0), lambda h, c: (h * 31 + F.ascii(c)) % num_buckets)
        return folded.cast("int")
    # General bucket counts: keep the hash modulo 2^32, reinterpret it as a
    # signed int and take the non-negative remainder.
    unsigned = F.aggregate(chars, F.lit(0).cast("long"),
                           lambda h, c: (h * 31 + F.ascii(c)) % _TWO_32)
    signed = F.when(unsigned >= _TWO_31, unsigned - _TWO_32).otherwise(unsigned)
    return F.pmod(signed, F.lit(num_buckets)).cast("int")


def char_buckets(text: Column | str, num_buckets: int = NUM_BUCKETS) -> Column:
    """Buckets of each character of ``text``: the character's code modulo D.

    This is how a phrase handed to the hasher as a plain string is featurised
    when each character, not each word, is a term.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.transform(F.split(text, ""), lambda c: F.pmod(F.ascii(c), F.lit(num_buckets)))
