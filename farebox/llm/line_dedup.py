"""Removal of lines that repeat across documents.

Lines travel as hashes with their document and position, never as text.  Within
each hash the rows are sorted by document, largest first, and the first
occurrences are read off; the result is one run-length compressed keep bitmap
per document that loses lines, which is then applied to its text.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.tables import read_table, stored

BLANKS = " \t\n\x0b\f\r"


def line_key(line: Column) -> Column:
    """What makes two lines equal: blanks stripped at both ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), string.ascii_uppercase, string.ascii_lowercase)


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def keep_bitmaps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Compressed keep bitmaps of the documents that lose lines.

    A line whose key has at least ``min_chars`` code points and occurs in at
    least ``min_docs`` documents goes from all of them but the one with the
    largest ``doc_id``.  Returns ``doc_id``, ``text_hash`` (which tells apart
    different texts under one repeated id), ``n_dropped`` and ``keep``: the runs of
    lines that stay, each with its ``start`` (from 0) and ``length``, the last one
    open-ended.  Rows without ``doc_id`` neither count nor lose lines.
    """
    long_lines = (
        docs.where("doc_id IS NOT NULL")
        .select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(_lines(F.col("text"))).alias("position", "line"))
        .select("doc_id", "text_hash", "position", line_key(F.col("line")).alias("key"))
        .where(F.char_length("key") >= min_chars)
    )
    # Two differently seeded 64-bit hashes, so that no two keys of a huge corpus meet by chance.
    hashed = long_lines.select(
        F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), F.col("key")).alias("h2"), "doc_id", "text_hash", "position"
    )
    lines = stored(hashed, "line-hashes")

    # The rank limit also applies before the shuffle, so a line found in a third
    # of all documents sends only its few largest documents from each task.
    by_document = Window.partitionBy("h1", "h2").orderBy(F.desc("doc_id"))
    first_docs = lines.select("h1", "h2", "doc_id", F.dense_rank().over(by_document).alias("nth")).where(F.col("nth") <= min_docs)
    repeated = (
        first_docs.groupBy("h1", "h2")
        .agg(F.max("nth").alias("docs"), F.max("doc_id").alias("keeper"))
        .where(F.col("docs") == min_docs)
        .select("h1", "h2", "keeper")
    )
    repeated = stored(repeated, "repeated-lines")  # of known size, so that Spark can broadcast it or split a busy line
    gone = lines.join(repeated, ["h1", "h2"]).where("doc_id < keeper").select("doc_id", "text_hash", "position").distinct()

    in_text = Window.partitionBy("doc_id", "text_hash")
    runs = (
        gone.withColumn("run", F.col("position") - F.row_number().over(in_text.orderBy("position")))
        .groupBy("doc_id", "text_hash", "run")
        .agg(F.min("position").alias("start"), F.count("*").cast("int").alias("length"))
        .groupBy("doc_id", "text_hash")
        .agg(F.array_sort(F.collect_list(F.struct("start", "length"))).alias("gone"), F.sum("length").alias("n_dropped"))
    )
    keep = """transform(sequence(0, size(gone)), i -> named_struct(
        'start', if(i = 0, 0, gone[i - 1].start + gone[i - 1].length),
        'length', if(i = size(gone), 2147483647, gone[i].start) - if(i = 0, 0, gone[i - 1].start + gone[i - 1].length)))"""
    return runs.select("doc_id", "text_hash", "n_dropped", F.expr(keep).alias("keep"))


def dedup_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``docs`` with repeated lines removed from ``text``, plus ``n_lines`` and ``n_dropped``.

    Every row stays, in the worst case with an empty text; a NULL text counts as
    one empty line, and an empty table gives an empty result.  Columns other than ``doc_id`` and ``text`` pass through, except
    that earlier ``n_lines`` and ``n_dropped`` columns are replaced.
    """
    bitmaps = keep_bitmaps(docs, min_chars, min_docs).alias("b")
    marked = docs.alias("d").join(
        bitmaps,
        (F.col("d.doc_id") == F.col("b.doc_id")) & (F.xxhash64("d.text") == F.col("b.text_hash")),
        "left",
    )
    # The split text is a column of its own, so that it is split once and not once per run.
    marked = marked.withColumn("__lines", _lines(F.col("d.text")))
    kept = F.array_join(F.flatten(F.transform("b.keep", lambda run: F.slice("__lines", run["start"] + 1, run["length"]))), "\n")
    out = {c: F.col(f"d.`{c}`") for c in docs.columns} | {
        "text": F.when(F.col("b.keep").isNull(), F.coalesce("d.text", F.lit(""))).otherwise(kept),
        "n_lines": F.size("__lines").cast("long"),
        "n_dropped": F.coalesce("b.n_dropped", F.lit(0)).cast("long"),
    }
    return marked.select(*[column.alias(name) for name, column in out.items()])


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the corpus: lines, dropped lines and the hash of the text that stays."""
    kept = dedup_lines(read_table(spark, folder, "documents").select("doc_id", "text"), min_chars=40, min_docs=5)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
