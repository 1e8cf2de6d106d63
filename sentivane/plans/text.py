"""Text-cleaning and term reports over whole tables.

Each function takes a session and a folder of tables and returns a lazy
DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sentivane.functions import records as rec
from sentivane.functions import text as tx
from sentivane.plans.common import Inputs


def strip_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Post text with URLs and host-shaped words deleted."""
    return Inputs(spark, folder).posts.select("post_id", tx.strip_urls("text").alias("text_out"))


def strip_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Post text with URLs, then e-mail addresses, deleted."""
    posts = Inputs(spark, folder).posts
    return posts.select("post_id", tx.strip_emails(tx.strip_urls("text")).alias("text_out"))


def strip_punctuation(spark: SparkSession, folder: str) -> DataFrame:
    """Post text without the ten punctuation characters."""
    posts = Inputs(spark, folder).feed
    return posts.select("post_id", tx.strip_punctuation("text").alias("text_out"))


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """ASCII word tokens of each cleaned post."""
    posts = Inputs(spark, folder).posts
    return posts.select("post_id", tx.tokenize(tx.remove_links_and_chars("text")).alias("tokens"))


def remove_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each post without stop words (case-sensitive)."""
    inputs = Inputs(spark, folder)
    tokens = tx.tokenize(tx.remove_links_and_chars("text"))
    return inputs.posts.select("post_id",
                               tx.remove_stopwords(tokens, inputs.stop_words).alias("kept"))


def ngrams(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    """Kept tokens of each post followed by its head n-grams."""
    inputs = Inputs(spark, folder)
    kept = tx.remove_stopwords(tx.tokenize(tx.remove_links_and_chars("text")), inputs.stop_words)
    staged = inputs.posts.select("post_id", kept.alias("kept"))
    return staged.select("post_id", tx.head_ngrams("kept", n).alias("terms"))


def extract_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Classifier terms of each post (text not lower-cased)."""
    inputs = Inputs(spark, folder)
    return inputs.posts.select("post_id",
                               tx.extract_terms("text", inputs.stop_words, 2).alias("terms"))


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Trimmed, lower-cased text of every training row."""
    raw = Inputs(spark, folder).labelled("train_posts")
    return raw.select("post_ref", tx.normalize_text("text").alias("text_norm"))


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """Stored post text cleaned of URLs, e-mails and punctuation (null if nothing remains)."""
    stored = Inputs(spark, folder).stored
    return stored.select("text", tx.clean_text("text").alias("cleaned"))


def label_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct stored label with its report name and digest title."""
    labels = Inputs(spark, folder).stored.select("label").distinct()
    return labels.select("label", rec.label_name("label").alias("name"),
                         rec.label_title("label").alias("title"))



# Reference SQL (DuckDB) stating the same results over the tables as views.

STRIP_URLS_SQL = r"""
SELECT post_id,
       regexp_replace(text, '(https?://)?[0-9a-z.-]+\.[a-z.]{2,6}[/A-Za-z0-9_.-]*', '', 'g')
         AS text_out
FROM post_feed
"""

STRIP_EMAILS_SQL = r"""
SELECT post_id,
       regexp_replace(
         regexp_replace(text, '(https?://)?[0-9a-z.-]+\.[a-z.]{2,6}[/A-Za-z0-9_.-]*', '', 'g'),
         '[a-z0-9_.-]+@[0-9a-z.-]+\.[a-z.]{2,6}', '', 'g') AS text_out
FROM post_feed
"""

STRIP_PUNCTUATION_SQL = r"""
SELECT post_id, translate(text, '#@()-,_.:;', '') AS text_out FROM post_feed
"""

TOKENIZE_SQL = r"""
SELECT post_id,
       regexp_extract_all(
         translate(regexp_replace(
           regexp_replace(text, '(https?://)?[0-9a-z.-]+\.[a-z.]{2,6}[/A-Za-z0-9_.-]*', '', 'g'),
           '[a-z0-9_.-]+@[0-9a-z.-]+\.[a-z.]{2,6}', '', 'g'), '#@()-,_.:;', ''),
         '[A-Za-z0-9_'']+') AS tokens
FROM post_feed
"""

EXTRACT_TERMS_SQL = r"""
WITH stops AS (SELECT list(DISTINCT word) AS sw FROM stop_words),
kept AS (
  SELECT post_id,
         CASE WHEN text IS NULL THEN NULL ELSE list_filter(
           regexp_extract_all(
             translate(regexp_replace(
               regexp_replace(text, '(https?://)?[0-9a-z.-]+\.[a-z.]{2,6}[/A-Za-z0-9_.-]*', '', 'g'),
               '[a-z0-9_.-]+@[0-9a-z.-]+\.[a-z.]{2,6}', '', 'g'), '#@()-,_.:;', ''),
             '[A-Za-z0-9_'']+'),
           lambda t: NOT list_contains(sw, t)) END AS k
  FROM post_feed, stops)
SELECT post_id,
       CASE WHEN k IS NULL THEN NULL ELSE list_concat(k, list_filter([
         CASE WHEN len(k) >= 2 THEN k[1] || ' ' || k[2] END,
         CASE WHEN len(k) >= 3 THEN k[2] || ' ' || k[3] END,
         CASE WHEN len(k) >= 4 THEN k[3] || ' ' || k[4] END], lambda g: g IS NOT NULL)) END AS terms
FROM kept
"""

NORMALIZE_TEXT_SQL = r"""
SELECT post_ref, lower(regexp_replace(text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS text_norm
FROM train_posts
"""

CLEAN_TEXT_SQL = r"""
SELECT text,
       CASE WHEN c = '' THEN NULL
            ELSE regexp_replace(c, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS cleaned
FROM (SELECT text,
             translate(regexp_replace(
               regexp_replace(text, '(https?://)?[0-9a-z.-]+\.[a-z.]{2,6}[/A-Za-z0-9_.-]*', '', 'g'),
               '[a-z0-9_.-]+@[0-9a-z.-]+\.[a-z.]{2,6}', '', 'g'), '#@()-,_.:;', '') AS c
      FROM stored_posts)
"""

LABEL_NAMES_SQL = r"""
SELECT label,
       CASE label WHEN 0 THEN 'negative' WHEN 1 THEN 'positive' WHEN 2 THEN 'neutral' END AS name,
       CASE label WHEN 0 THEN 'Negative' WHEN 1 THEN 'Positive' WHEN 2 THEN 'Neutral' END AS title
FROM (SELECT DISTINCT label FROM stored_posts)
"""
