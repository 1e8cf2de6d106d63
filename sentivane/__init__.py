"""Polarity classification of short social posts on Spark.

Train a Naive Bayes classifier on labelled posts, score batches and live
streams of posts, and mine the leading opinions of stored posts. See
``sentivane.plans`` for ready-made jobs taking a session and a folder of
tables.
"""
