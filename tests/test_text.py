"""Hand-worked cases for cleaning, tokenising, n-grams, terms, hashing and keywords."""

from __future__ import annotations

import pytest

from sentivane.functions import text as tx
from sentivane.functions.hashing import term_bucket
from sentivane.functions.records import geo_string, label_name, label_title


def one(spark, value, expr, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr("s").alias("r")).first()["r"]


@pytest.mark.parametrize("text, expected", [
    ("see http://t.co/ab1 now", "see  now"),
    ("love it... really", "love  really"),
    ("Wow... ok", "W ok"),
    ("http://x.com/a?b=1", "?b=1"),
    ("mail bob@example.com today", "mail bob today"),
    ("good,bad well-made #fun @sam", "goodbad wellmade fun sam"),
    ("costs 3.50", "costs 350"),
    ("#@", ""),
    (" # ", "  "),
    ("end.next", ""),
])
def test_remove_links_and_chars(spark, text, expected):
    assert one(spark, text, tx.remove_links_and_chars) == expected


def test_strip_emails_alone_removes_whole_address(spark):
    assert one(spark, "x bob@a.co y", tx.strip_emails) == "x  y"


def test_url_pass_first_leaves_the_mailbox_name(spark):
    assert one(spark, "x bob@a.co y", lambda c: tx.strip_emails(tx.strip_urls(c))) == "x bob@ y"


@pytest.mark.parametrize("text, expected", [
    ("#@", None),
    (" # ", ""),
    (None, None),
    ("  keep me  ", "keep me"),
])
def test_clean_text(spark, text, expected):
    assert one(spark, text, tx.clean_text) == expected


def test_java_trim_removes_control_characters(spark):
    assert one(spark, "\t\n\x01 Hi There \r\x00", tx.normalize_text) == "hi there"


@pytest.mark.parametrize("text, tokens", [
    ("can't stop, won't stop", ["can't", "stop", "won't", "stop"]),
    ("café au lait", ["caf", "au", "lait"]),
    ("   ", []),
    (None, None),
])
def test_tokenize(spark, text, tokens):
    assert one(spark, text, tx.tokenize) == tokens


def test_remove_stopwords_is_case_sensitive(spark):
    got = one(spark, "The the THE cat the", lambda c: tx.remove_stopwords(tx.tokenize(c), ["the"]))
    assert got == ["The", "THE", "cat"]


@pytest.mark.parametrize("tokens, n, appended", [
    (list("abcdef"), 2, ["a b", "b c", "c d"]),
    (list("abcdef"), 3, ["a b", "a b c", "b c", "b c d", "c d", "c d e", "d e", "d e f"]),
    (list("abc"), 1, []),
    (["a"], 2, []),
    ([], 2, []),
])
def test_head_ngrams(spark, tokens, n, appended):
    df = spark.createDataFrame([(tokens,)], "t array<string>")
    got = df.select(tx.head_ngrams("t", n).alias("r")).first()["r"]
    assert got == tokens + appended


@pytest.mark.parametrize("text, terms", [
    ("i can't love the new lumo camera today",
     ["can't", "love", "new", "camera", "today", "can't love", "love new", "new camera"]),
    ("The Lumo rocks", ["The", "Lumo", "rocks", "The Lumo", "Lumo rocks"]),
    ("the lumo rocks", ["rocks"]),
    ("the lumo", []),
])
def test_extract_terms(spark, text, terms):
    assert one(spark, text, lambda c: tx.extract_terms(c, ["i", "the", "lumo"])) == terms


@pytest.mark.parametrize("term, bucket", [
    ("good", 32957), ("love cameras", 619328), ("can't", 53501), ("c", 99),
    ("Aa", 2112), ("BB", 2112),
])
def test_term_bucket(spark, term, bucket):
    assert one(spark, term, term_bucket) == bucket


def java_string_hash(term: str) -> int:
    h = 0
    for ch in term:
        h = (31 * h + ord(ch)) & 0xFFFFFFFF
    return h - (1 << 32) if h >= 1 << 31 else h


@pytest.mark.parametrize("num_buckets", [1 << 20, 1000, 7])
def test_term_bucket_matches_java_hash(spark, num_buckets):
    terms = ["good", "a much longer phrase of words", "x", "zz top", "can't stop", "9999"]
    df = spark.createDataFrame([(t,) for t in terms], "t string")
    got = [r[0] for r in df.select(term_bucket("t", num_buckets)).collect()]
    assert got == [java_string_hash(t) % num_buckets for t in terms]


@pytest.mark.parametrize("text, matches", [
    ("#lumo is great", True),
    ("LUMO!", True),
    ("lumo's camera", True),
    ("my lumophone", False),
    ("Lumo Pro arrived", True),
    (None, False),
    ("pro only", False),
])
def test_keyword_match(spark, text, matches):
    keywords = [["lumo"], ["lumo", "pro"], ["orbix"]]
    got = one(spark, text, lambda c: tx.keyword_match(c, keywords))
    assert got is matches


def test_two_word_keyword_needs_both_words(spark):
    got = one(spark, "Pro tips for the Lumo", lambda c: tx.keyword_match(c, [["lumo", "pro"]]))
    assert got is True
    got = one(spark, "Pro tips", lambda c: tx.keyword_match(c, [["lumo", "pro"]]))
    assert got is False


def test_label_names(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (4.0,)], "l double")
    rows = df.select(label_name("l"), label_title("l")).collect()
    assert [tuple(r) for r in rows] == [("negative", "Negative"), ("positive", "Positive"),
                                        ("neutral", "Neutral"), (None, None)]


@pytest.mark.parametrize("lat, lon, expected", [
    (40.123456, -12.5, "GeoLocation{latitude=40.123456, longitude=-12.5}"),
    (0.0, 0.0, "GeoLocation{latitude=0.0, longitude=0.0}"),
    (0.0001, 1.0, "GeoLocation{latitude=1.0E-4, longitude=1.0}"),
    (None, 3.0, ""),
])
def test_geo_string(spark, lat, lon, expected):
    df = spark.createDataFrame([(lat, lon)], "lat double, lon double")
    assert df.select(geo_string("lat", "lon")).first()[0] == expected


def test_phrase_words_split_apostrophes(spark):
    assert one(spark, "can't  stop-now", tx.phrase_words) == ["can", "t", "stop", "now"]


def test_word_count(spark):
    assert one(spark, "good camera", tx.word_count) == 2


def test_emails_first_removes_whole_addresses(spark):
    got = one(spark, "mail bob@example.com today",
              lambda c: tx.remove_links_and_chars(c, emails_first=True))
    assert got == "mail  today"


@pytest.mark.parametrize("tokens, n, appended", [
    (list("abcdef"), 2, ["a b", "b c", "c d", "d e", "e f"]),
    (list("abcd"), 3, ["a b", "a b c", "b c", "b c d", "c d"]),
    (["a"], 2, []),
    ([], 3, []),
])
def test_ngrams_from_every_start(spark, tokens, n, appended):
    df = spark.createDataFrame([(tokens,)], "t array<string>")
    got = df.select(tx.head_ngrams("t", n, starts="all").alias("r")).first()["r"]
    assert got == tokens + appended
