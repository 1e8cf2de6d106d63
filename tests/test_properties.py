"""Property checks: n-grams, the bucket hash and scoring against direct Python versions."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sentivane.functions import text as tx
from sentivane.functions.hashing import term_bucket
from sentivane.operators.bayes import FeatureSettings, fit_naive_bayes

WORDS = st.lists(st.sampled_from(["a", "b", "c", "dd", "e'f", "g_h", "9"]), max_size=8)
TERMS = st.text(alphabet="abcxyzABC019'_ ", min_size=1, max_size=12)


def head_ngrams_py(tokens, n):
    out = list(tokens)
    for i in range(n + 1):
        for j in range(2, n + 1):
            if i + j <= len(tokens):
                out.append(" ".join(tokens[i:i + j]))
    return out


def java_hash_bucket(term, num_buckets):
    h = 0
    for ch in term:
        h = (31 * h + ord(ch)) & 0xFFFFFFFF
    h = h - (1 << 32) if h >= 1 << 31 else h
    return h % num_buckets


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(WORDS, min_size=1, max_size=6), n=st.integers(min_value=1, max_value=4))
def test_head_ngrams_match_python(spark, rows, n):
    df = spark.createDataFrame([(r,) for r in rows], "t array<string>")
    got = [r[0] for r in df.select(tx.head_ngrams("t", n)).collect()]
    assert got == [head_ngrams_py(r, n) for r in rows]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(terms=st.lists(TERMS, min_size=1, max_size=10),
       num_buckets=st.sampled_from([1 << 20, 1 << 18, 1000, 97]))
def test_bucket_matches_java_hash(spark, terms, num_buckets):
    df = spark.createDataFrame([(t,) for t in terms], "t string")
    got = [r[0] for r in df.select(term_bucket("t", num_buckets)).collect()]
    assert got == [java_hash_bucket(t, num_buckets) for t in terms]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(train=st.lists(st.tuples(st.sampled_from([0.0, 1.0, 2.0]), WORDS), min_size=1, max_size=12),
       probe=st.lists(WORDS, min_size=1, max_size=5))
def test_scores_match_direct_formula(spark, train, probe):
    num_buckets = 64
    examples = spark.createDataFrame(train, "label double, terms array<string>")
    model = fit_naive_bayes(examples, FeatureSettings(num_buckets=num_buckets))
    labels = sorted({label for label, _ in train})
    n_docs = {c: sum(1 for label, _ in train if label == c) for c in labels}
    tf = {}
    for label, terms in train:
        for t in terms:
            key = (label, java_hash_bucket(t, num_buckets))
            tf[key] = tf.get(key, 0) + 1
    total = {c: sum(v for (label, _), v in tf.items() if label == c) for c in labels}

    def score(c, terms):
        prior = math.log(n_docs[c] + 1) - math.log(len(train) + len(labels))
        return prior + sum(math.log(tf.get((c, java_hash_bucket(t, num_buckets)), 0) + 1)
                           - math.log(total[c] + num_buckets) for t in terms)

    df = spark.createDataFrame([(i, p) for i, p in enumerate(probe)], "id int, terms array<string>")
    got = {r["id"]: r for r in model.predict(df, text_col=None, terms_col="terms").collect()}
    names = {0.0: "p_negative", 1.0: "p_positive", 2.0: "p_neutral"}
    for i, terms in enumerate(probe):
        scores = {c: score(c, terms) for c in labels}
        best = max(scores.values())
        expected = min(c for c in labels if scores[c] >= best - 1e-9)
        assert got[i]["prediction"] == expected
        norm = sum(math.exp(s - best) for s in scores.values())
        for c, col in names.items():
            want = math.exp(scores[c] - best) / norm if c in scores else 0.0
            assert math.isclose(got[i][col], want, rel_tol=1e-9, abs_tol=1e-12)
