"""Chat training texts from reply trees, and reading them back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lessonlake.sources.storage import cut_lineage

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"


def _escape(text: Column) -> Column:
    """Break up all that could be read as a control string: backslashes double, and one parts ``<`` from ``|``."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def thread_as_tree(rows: DataFrame) -> DataFrame:
    """Messages of plain conversations (conv_id, turn, role, text) as trees where each answers the one before.

    Rows count by turn, null turns last; rows that share a turn by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    number = F.row_number().over(order)
    return rows.select(F.col("conv_id").alias("tree_id"), number.cast("long").alias("message_id"), "role", "text",
                       F.lit(0.0).alias("score")).withColumn(
        "parent_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1))


def _paths(nodes: DataFrame) -> DataFrame:
    """(tree_id, leaf_id, message_id, up) for each message on the way from a leaf to its root.

    Each self-join doubles how far the known ancestors reach, so the number of
    rounds grows with the logarithm of the longest thread.
    """
    ids = nodes.select("tree_id", F.col("message_id").alias("parent_id"))
    hops = cut_lineage(nodes.select("tree_id", "message_id", "parent_id").join(ids, ["tree_id", "parent_id"])
                       .select("tree_id", "message_id", F.col("parent_id").alias("above")))
    answered = hops.select("tree_id", F.col("above").alias("message_id"))
    paths = (nodes.join(answered, ["tree_id", "message_id"], "left_anti")
             .select("tree_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).cast("long").alias("up")))
    reach, messages = 1, nodes.count()
    while reach <= messages and not hops.isEmpty():
        further = paths.join(hops, ["tree_id", "message_id"]).select(
            "tree_id", "leaf_id", F.col("above").alias("message_id"), (F.col("up") + reach).alias("up"))
        paths = cut_lineage(paths.unionByName(further))
        onward = hops.select("tree_id", F.col("message_id").alias("above"), F.col("above").alias("_next"))
        hops = cut_lineage(hops.join(onward, ["tree_id", "above"]).select(
            "tree_id", "message_id", F.col("_next").alias("above")))
        reach *= 2
    return paths


def format_trees(messages: DataFrame, branches: int = 1, learn_from: str = "assistant") -> DataFrame:
    """One chat text for each of the ``branches`` best paths from root to leaf of every reply tree.

    Takes tree_id, message_id, parent_id, role, text and score; other columns
    are ignored. A path's rank is by its summed score, then by the smaller
    leaf. Returns tree_id, leaf_id, branch (1 is the best), n_turns, formatted
    and loss, the (start, length) spans in code points of the texts by
    ``learn_from``. A null role, text or score counts as empty or 0. A message
    whose parent is missing is a root; messages that answer each other in a
    circle belong to no path. message_id must not repeat within a tree.
    """
    messages = messages.select("tree_id", "message_id", "parent_id", "role", "text", "score")
    role, text = (_escape(F.coalesce(c, F.lit(""))) for c in ("role", "text"))
    turn = F.concat(F.lit(TURN), role, F.lit(TEXT), text, F.lit(END))
    steps = _paths(messages).join(messages.select(
        "tree_id", "message_id", F.coalesce("score", F.lit(0.0)).alias("score")), ["tree_id", "message_id"])
    best = Window.partitionBy("tree_id").orderBy(F.desc("_score"), "leaf_id")
    chosen = (steps.groupBy("tree_id", "leaf_id").agg(F.sum("score").alias("_score"))
              .withColumn("branch", F.row_number().over(best)).filter(F.col("branch") <= branches).drop("_score"))
    so_far = Window.partitionBy("tree_id", "leaf_id").orderBy(F.desc("up")).rowsBetween(Window.unboundedPreceding, 0)
    turns = (steps.drop("score").join(chosen, ["tree_id", "leaf_id"])
             .join(messages.select("tree_id", "message_id", turn.alias("_turn"), F.length(text).alias("_chars"),
                                   F.col("role").eqNullSafe(learn_from).alias("_learn")), ["tree_id", "message_id"])
             .withColumn("_end", F.sum(F.length("_turn")).over(so_far)))
    span = F.struct((F.col("_end") - len(END) - F.col("_chars")).cast("int").alias("start"),
                    F.col("_chars").alias("length"))
    whole = F.sort_array(F.collect_list(F.struct((-F.col("up")).alias("_k"), "_turn")))
    return turns.groupBy("tree_id", "leaf_id", "branch").agg(
        F.count(F.lit(1)).alias("n_turns"),
        F.array_join(F.transform(whole, lambda t: t["_turn"]), "").alias("formatted"),
        F.sort_array(F.collect_list(F.when(F.col("_learn"), span))).alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The turns of a chat text as (role, text), with escapes undone."""
    parts = F.split(formatted, r"<\|turn\|>")
    fields = F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))),
                         lambda t: F.split(t, r"<\|text\|>|<\|end\|>\n"))
    return F.transform(fields, lambda f: F.struct(_unescape(f[0]).alias("role"), _unescape(f[1]).alias("text")))


def read_loss(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, in order and with escapes undone."""
    return _unescape(F.array_join(F.transform(loss, lambda s: F.substring(formatted, s["start"] + 1, s["length"])), ""))


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what the chat texts hold, for comparison with the conversations that went in."""
    text = F.concat(F.lit(""), F.array_join(F.transform(
        read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""))
    learnt = read_loss(F.col("formatted"), F.col("loss"))
    return formatted.select(
        F.col("tree_id").alias("conv_id"), F.size(read_turns(F.col("formatted"))).cast("long").alias("n_turns"),
        F.sha2(text, 256).alias("turns_sha256"), F.length(learnt).cast("long").alias("loss_chars"),
        F.sha2(learnt, 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
