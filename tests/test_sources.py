"""Labelled-file reading, rejects, file-order numbering and stored-post scans."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from sentivane.sources.labelled import labelled_rejects, labelled_rows, read_labelled
from sentivane.sources.ordering import with_file_order_number
from sentivane.sources.stored import read_stored_posts

# Invented labelled rows; the fourth has embedded quotes, the fifth is short.
CSV_ROWS = '''"0","1","Mon Jan 01 10:00:00 UTC 2024","NO_QUERY","user_a","Battery died again, not happy"
"4","2","Mon Jan 01 10:00:10 UTC 2024","camera","user_b","Love the new camera http://example.com/p1"
"2","3","Mon Jan 01 10:00:20 UTC 2024","NO_QUERY","user_c","Store opens on Monday"
"0","4","Mon Jan 01 10:00:30 UTC 2024","NO_QUERY","user_d","They said ""soon"",""later"" twice"
"0","5"
" 4","6","Mon Jan 01 10:00:40 UTC 2024","NO_QUERY","user_e","  "
"5","7","Mon Jan 01 10:00:50 UTC 2024","NO_QUERY","user_f","bad code"
'''


def write_csv(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="labelled-")
    with open(os.path.join(folder, "rows.csv"), "w") as handle:
        handle.write(text)
    return folder


def test_csv_rows_are_parsed_with_quotes_and_rejected_with_reasons(spark):
    raw = read_labelled(spark, write_csv(CSV_ROWS), fmt="csv")
    accepted = {r["post_ref"]: (r["label"], r["text"]) for r in labelled_rows(raw).collect()}
    assert accepted == {
        "1": (0.0, "battery died again, not happy"),
        "2": (1.0, "love the new camera http://example.com/p1"),
        "3": (2.0, "store opens on monday"),
        "4": (0.0, 'they said "soon","later" twice'),
    }
    rejects = {r["post_ref"]: r["reason"] for r in labelled_rejects(raw, "train").collect()}
    assert rejects == {"5": "missing_text", "6": "empty_text", "7": "bad_polarity"}


def test_file_order_numbers_span_files_and_skip_rejected_rows(spark):
    folder = tempfile.mkdtemp(prefix="ordered-")
    for part in range(3):
        rows = [(f"{part}-{i}", "0" if i % 5 else "x", f"text {i}") for i in range(40)]
        (spark.createDataFrame(rows, "post_ref string, polarity string, text string")
         .coalesce(1).write.parquet(os.path.join(folder, f"part{part}")))
    paths = [os.path.join(folder, f"part{p}") for p in range(3)]
    raw = read_labelled(spark, paths)
    numbered = labelled_rows(raw, numbered=True).repartition(5).collect()
    order = [r["post_ref"] for r in sorted(numbered, key=lambda r: r["row_no"])]
    expected = [f"{p}-{i}" for p in range(3) for i in range(40) if i % 5]
    assert order == expected
    assert sorted(r["row_no"] for r in numbered) == list(range(1, len(expected) + 1))


def test_file_order_number_is_independent_of_split_size(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="splits-"), "table")
    rows = [(i, f"t{i}") for i in range(5000)]
    spark.createDataFrame(rows, "id long, text string").coalesce(1).write.parquet(folder)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = with_file_order_number(spark.read.parquet(folder).where(F.col("id") % 3 != 0))
        got = sorted((r["row_no"], r["id"]) for r in df.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    ids = [i for i in range(5000) if i % 3 != 0]
    assert got == list(zip(range(1, len(ids) + 1), ids))


def test_stored_layouts_read_by_name_from_one_or_two_folders(spark):
    base = tempfile.mkdtemp(prefix="stored-")
    author = os.path.join(base, "author")
    stream = os.path.join(base, "stream")
    spark.createDataFrame([(1.0, "nice")], "label double, text string").write.parquet(author)
    spark.createDataFrame([("GeoLocation{latitude=1.0, longitude=2.0}", 0.0, "bad", None)],
                          "loc string, label double, text string, dtm timestamp").write.parquet(stream)
    both = sorted(tuple(r) for r in read_stored_posts(spark, [author, stream]).collect())
    assert both == [(0.0, "bad"), (1.0, "nice")]
    shared = os.path.join(base, "shared")
    spark.createDataFrame([(1.0, "nice")], "label double, text string").write.parquet(shared)
    spark.createDataFrame([(0.0, "bad", None, "")], "label double, text string, dtm timestamp, loc string") \
        .write.mode("append").parquet(shared)
    assert sorted(tuple(r) for r in read_stored_posts(spark, [shared]).collect()) == both
