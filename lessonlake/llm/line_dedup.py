"""Removal of passages that repeat earlier text, by winnowing over the hashes of lines.

A line here ends at a line break or after a sentence. A window is a run of
lines that is just long enough to count as a passage, and its fingerprint is
the line with the smallest hash. Equal windows have equal fingerprints, so a
repeated passage always shares one with its earlier copy. Fingerprints are
joined over all documents; around those that stand in several places, the
match is extended both ways, window by window, as far as the lines agree with
any earlier place. What agrees is deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lessonlake.llm.tables import narrow
from lessonlake.sources.storage import cut_lineage

#: Blank lines belong to the line before them, so they are no words of a passage.
LINE_ENDS = r"(?<=[\n ])(?<=\n|[.!?] )(?!\s{0,9}\n)"


def _lines(text: Column) -> Column:
    """The lines of a text with all that separates them, so that joining them gives the text again."""
    return F.split(text, LINE_ENDS)


def _hash(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(" \n")))


def _words(line: Column) -> Column:
    """Words of a line, which single spaces part; those around the line do not count."""
    line = F.btrim(line, F.lit(" \n"))
    return F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1


def _windows(docs: DataFrame, least_words: int) -> DataFrame:
    """(doc_id, at, lines, h, mark, place): from each line on, and up to each line, the fewest lines with ``least_words``.

    ``h`` is the hash of all lines of the window, ``mark`` the smallest hash of
    a line in it, and ``place`` tells where that line stands. Both kinds are
    needed: the first alone would leave the last lines of a run uncovered.
    Which lines they are depends on their text only, so equal runs hold equal
    windows.
    """
    rows = (docs.select("doc_id", F.posexplode(_lines(F.col("text"))).alias("at", "_l"))
            .select("doc_id", "at", _hash(F.col("_l")).alias("h"), _words(F.col("_l")).alias("_w")))
    own = Window.partitionBy("doc_id")
    line = own.orderBy("at")
    # Exact copies under one doc_id count once.
    rows = rows.withColumn("_twin", F.lag("at").over(line).eqNullSafe(F.col("at"))).filter("not _twin")
    rows = rows.withColumn("_end", F.sum("_w").over(line)).withColumn("_start", F.col("_end") - F.col("_w"))
    on, back = own.orderBy("_start").rangeBetween(0, least_words - 1), own.orderBy("_end").rangeBetween(1 - least_words, 0)
    rows = rows.withColumns({"_on": F.collect_list("h").over(on), "_on_words": F.sum("_w").over(on)})
    rows = rows.withColumns({"_back": F.collect_list("h").over(back), "_back_words": F.sum("_w").over(back)})

    def window(hashes: str, at: Column, wanted: Column) -> Column:
        return F.when(wanted, F.struct(at.cast("int").alias("at"), F.col(hashes).alias("hashes")))

    # Without its last line the second kind is still long enough, or it is the first kind of its first line.
    both = F.array(window("_on", F.col("at"), F.col("_on_words") >= least_words),
                   window("_back", F.col("at") - F.size("_back") + 1, F.col("_back_words") - F.col("_w") >= least_words))
    found = (rows.select("doc_id", F.explode(F.array_compact(both)).alias("p")).select("doc_id", "p.*")
             .withColumn("mark", F.array_min("hashes")))
    return found.select("doc_id", "at", F.size("hashes").alias("lines"), F.xxhash64("hashes").alias("h"), "mark",
                        (F.col("at") + F.array_position("hashes", F.col("mark")).cast("int") - 1).alias("place"))


def _joined(ranges: Column) -> Column:
    """Of ascending ranges [from, to), the same lines in ranges that neither overlap nor touch."""
    runs = "array<struct<from:int,to:int>>"

    def closed(s: Column) -> Column:
        run = F.array(F.struct(s["from"].alias("from"), s["to"].alias("to")))
        return F.when(s["to"] > 0, F.concat(s["runs"], run)).otherwise(s["runs"]).cast(runs)

    def step(s: Column, r: Column) -> Column:
        goes_on = r["from"] <= s["to"]
        return F.struct(F.when(goes_on, s["from"]).otherwise(r["from"]).alias("from"), F.greatest(s["to"], r["to"]).alias("to"),
                        F.when(goes_on, s["runs"]).otherwise(closed(s)).cast(runs).alias("runs"))

    return F.aggregate(ranges, F.struct(F.lit(0).alias("from"), F.lit(0).alias("to"), F.array().cast(runs).alias("runs")),
                       step, closed)


def repeated_runs(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """(doc_id, runs): the line ranges of each document that repeat earlier text and have ``least_words`` or more.

    Earlier means anywhere in a document with a smaller doc_id, or further up
    in the same one. Documents without such a run have no row.
    """
    docs = docs.filter("text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    windows = cut_lineage(_windows(docs, least_words))
    place = F.xxhash64("doc_id", "place")
    shared = cut_lineage(windows.groupBy("mark").agg(F.min(place).alias("_a"), F.max(place).alias("_b"))
                         .filter("_a <> _b").select("mark"))
    near = cut_lineage(windows.join(narrow(shared), "mark", "left_semi").select("doc_id", "at", "lines", "h"))
    known = cut_lineage(near.groupBy("h").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("_n"))
                        .filter("_n > 1").select("h", "first"))
    above = F.lag("at").over(Window.partitionBy("doc_id", "h").orderBy("at"))
    again = near.join(narrow(known), "h").withColumn("_above", above).filter("doc_id > first or _above is not null")
    ranges = F.collect_list(F.struct(F.col("at").alias("from"), (F.col("at") + F.col("lines")).alias("to")))
    return again.groupBy("doc_id").agg(_joined(F.sort_array(ranges)).alias("runs"))


def drop_repeated_lines(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """``docs`` (doc_id, text and any others) without later copies of passages, and removed_lines, their line count.

    The first occurrence of a passage stays, so a full copy of an earlier
    document is left with an empty text. Null texts stay null, and a text with
    no repeated run comes back unchanged. doc_id must not repeat; rows that
    are exact copies under one doc_id fare alike. A column named removed_lines
    is replaced.
    """
    runs = cut_lineage(repeated_runs(docs, least_words).withColumnsRenamed({"doc_id": "_id", "runs": "_runs"}))
    joined = docs.drop("removed_lines").join(narrow(runs), F.col("doc_id") == F.col("_id"), "left")
    kept = F.filter(_lines(F.col("text")), lambda x, i: ~F.exists("_runs", lambda r: (r["from"] <= i) & (i < r["to"])))
    text = F.when(F.col("_runs").isNull(), F.col("text")).otherwise(F.array_join(kept, ""))
    lines = F.when(F.col("_runs").isNull(), 0).otherwise(F.size(_lines(F.col("text"))) - F.size(kept))
    return (joined.withColumn("removed_lines", lines).withColumn("text", text)
            .select(*[c for c in docs.columns if c != "removed_lines"], "removed_lines"))
