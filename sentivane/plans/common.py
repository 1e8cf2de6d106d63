"""Inputs shared by the jobs: tables of one folder, word lists and the trained model.

A folder holds one Parquet table per name (``post_feed.parquet`` and so on).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentivane.operators.bayes import FeatureSettings, NaiveBayesModel, fit_naive_bayes
from sentivane.session import run_dir, spread
from sentivane.sources.labelled import labelled_rows, read_labelled
from sentivane.sources.tables import (
    keyword_word_lists,
    read_posts,
    read_table,
    stop_word_list,
    table_path,
)


@dataclass
class Inputs:
    """Lazy access to the tables of one folder."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def feed(self) -> DataFrame:
        """The post feed as scanned, for work that starts with a shuffle or a cheap filter."""
        return read_posts(self.spark, self.path("post_feed"))

    @property
    def posts(self) -> DataFrame:
        """The post feed spread over the cores, for per-row text work."""
        return spread(self.feed)

    @property
    def stored(self) -> DataFrame:
        return spread(self.table("stored_posts"))

    @property
    def lexicon(self) -> DataFrame:
        return self.table("lemma_lexicon")

    def labelled(self, name: str) -> DataFrame:
        """Raw labelled rows (six strings) of ``train_posts`` or ``holdout_posts``."""
        return read_labelled(self.spark, self.path(name))

    def accepted(self, name: str, numbered: bool = False) -> DataFrame:
        raw = self.labelled(name)
        return spread(labelled_rows(raw, numbered=numbered), scan=raw)

    @cached_property
    def stop_words(self) -> list[str]:
        return stop_word_list(self.table("stop_words"))

    @cached_property
    def keywords(self) -> list[list[str]]:
        return [list(k) for k in keyword_word_lists(self.table("tracked_keywords"))]

    def settings(self, ngram: int = 2) -> FeatureSettings:
        return FeatureSettings(ngram=ngram, stop_words=tuple(self.stop_words))


def fit_on(rows: DataFrame, settings: FeatureSettings) -> NaiveBayesModel:
    """Fit the classifier on accepted labelled rows (``label, text``)."""
    return fit_naive_bayes(rows.select("label", settings.terms("text").alias("terms")), settings)


def trained_model(inputs: Inputs, ngram: int = 2, model_path: str | None = None) -> NaiveBayesModel:
    """The model saved at ``model_path``, else one fitted on every accepted training row."""
    if model_path is not None:
        return NaiveBayesModel.load(inputs.spark, model_path)
    return fit_on(inputs.accepted("train_posts"), inputs.settings(ngram))


def saved_model(inputs: Inputs, model_path: str | None = None) -> NaiveBayesModel:
    """The model saved at ``model_path``; without a path, one is trained and saved first."""
    if model_path is None:
        model_path = run_dir(inputs.spark, "model")
        trained_model(inputs).save(model_path)
    return NaiveBayesModel.load(inputs.spark, model_path)


def busiest_author_window(posts: DataFrame) -> tuple[int, dt.datetime, dt.timedelta]:
    """A capture window derived from the feed: its busiest author over the first week.

    Used when a capture job is run without explicit parameters. An empty feed
    gives a window in which nothing lies.
    """
    top = (posts.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col("user_id")).first())
    if top is None:
        return -1, dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc), dt.timedelta(0)
    micros = posts.agg(F.unix_micros(F.min("created_at"))).first()[0]
    start = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)
    return int(top["user_id"]), start, dt.timedelta(days=7)
