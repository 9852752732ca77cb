"""Conversations as training text, from trees of messages, with Spark's own functions only.

A message replies to one earlier message, so a conversation is a path from a first message
to one without replies. Paths grow by joining the table of messages with itself, twice as
far in every round. The branches of a tree are ranked by the scores of their messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlake.llm.storage import checkpointed

START, MIDDLE, END = "<|im_start|>", "\n", "<|im_end|>\n"
#: Strings that chat templates use as marks. In a text, backslashes after the first sign keep them apart from marks.
CONTROL = r"([<\[])(\\*)(?=\|[A-Za-z_]+\|>|/?s>|/?INST\]|</?SYS>>)"
ESCAPED = r"([<\[])\\(\\*)(?=\|[A-Za-z_]+\|>|/?s>|/?INST\]|</?SYS>>)"


def escaped(text: Column) -> Column:
    """The text with one more backslash inside each control string; nulls are empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), CONTROL, r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2")


def reply_paths(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """``tree``, ``leaf``, ``rank`` and each message ``id`` with its ``depth`` on the path to the leaf.

    ``messages`` has ``tree``, ``id`` (unique), ``parent`` (null for a first message) and
    ``score``. Paths rank by their mean score, then by leaf; ``branches`` keeps the first ones.
    A message whose parent is missing starts a path. Paths that lead into a circle of replies
    have no first message and are left out.
    """
    ids = messages.select(F.col("id").alias("parent"), F.lit(True).alias("known"))
    nodes = messages.join(ids, "parent", "left").select("tree", "id", F.when(F.col("known"), F.col("parent")).alias("up"), F.coalesce("score", F.lit(0.0)).alias("score"))
    parents = nodes.where("up is not null").select(F.col("up").alias("id")).distinct()
    leaves = nodes.join(parents, "id", "left_anti")
    # ``up`` leads 2^round steps towards the root; ``found`` holds all messages up to that distance from a leaf.
    step = checkpointed(nodes.select(F.col("id").alias("at"), "up"))
    found = leaves.select("tree", F.col("id").alias("leaf"), "id", F.lit(0).alias("height"))
    reach, before = 1, None
    while True:
        further = found.join(step, F.col("id") == F.col("at")).where("up is not null").select("tree", "leaf", F.col("up").alias("id"), (F.col("height") + reach).alias("height"))
        found = checkpointed(found.union(further))
        next_ = step.select(F.col("at").alias("up"), F.col("up").alias("far"))
        step = checkpointed(step.where("up is not null").join(next_, "up").select("at", F.col("far").alias("up")))
        reach *= 2
        # Every round ends some of the paths that have a first message; if none ended, only circles are left.
        endless = step.where("up is not null")
        left = endless.count()
        if left in (0, before):
            break
        before = left
    if left:
        found = found.join(endless.select(F.col("at").alias("leaf")), "leaf", "left_anti")
    scored = found.join(nodes.select("id", "score"), "id")
    ranks = scored.groupBy("tree", "leaf").agg(F.avg("score").alias("mean"), F.max("height").alias("top"))
    ranks = ranks.withColumn("rank", F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("mean"), "leaf")))
    if branches is not None:
        ranks = ranks.where(F.col("rank") <= branches)
    return found.join(ranks.drop("mean", "tree"), "leaf").select("tree", "leaf", "rank", "id", (F.col("top") - F.col("height")).alias("depth"))


def format_conversations(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """One row per chosen path: ``tree``, ``leaf``, ``rank``, ``formatted`` and ``loss``.

    ``messages`` is as for ``reply_paths``, with ``role`` and ``text``; nulls there count as
    empty. ``loss`` holds the start and stop of each assistant text within ``formatted``, in
    code points. ``read_back`` restores roles and texts exactly.
    """
    role = F.replace(F.replace(F.coalesce("role", F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    turns = reply_paths(messages, branches).join(messages.select("id", "role", "text"), "id")
    turns = turns.withColumn("head", F.concat(F.lit(START), escaped(role), F.lit(MIDDLE))).withColumn("body", escaped(F.col("text")))
    turns = turns.withColumn("length", F.length("head") + F.length("body") + len(END))
    before = Window.partitionBy("leaf").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    turns = turns.withColumn("start", F.coalesce(F.sum("length").over(before), F.lit(0)) + F.length("head"))
    span = F.when(F.col("role") == "assistant", F.struct("start", (F.col("start") + F.length("body")).alias("stop")))
    packed = turns.select("tree", "leaf", "rank", F.struct("depth", F.concat("head", "body", F.lit(END)).alias("turn")).alias("turn"), span.alias("span"))
    rows = packed.groupBy("leaf").agg(F.first("tree").alias("tree"), F.first("rank").alias("rank"), F.array_sort(F.collect_list("turn")).alias("turns"), F.array_sort(F.collect_list("span")).alias("loss"))
    return rows.select("tree", "leaf", "rank", F.array_join("turns.turn", "").alias("formatted"), "loss")


def read_back(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``."""
    inner = F.substring(formatted, F.lit(len(START) + 1), F.length(formatted) - len(START) - len(END))
    turns = F.split(inner, r"\Q" + END + START + r"\E", -1)

    def turn(raw: Column) -> Column:
        head = F.substring_index(raw, MIDDLE, 1)
        # In a role, a doubled backslash is one, and one before n is a line break.
        role = F.replace(F.replace(F.replace(unescaped(head), F.lit("\\\\"), F.lit("\0")), F.lit("\\n"), F.lit("\n")), F.lit("\0"), F.lit("\\"))
        return F.struct(role.alias("role"), unescaped(F.substring(raw, F.length(head) + 2, F.length(raw))).alias("text"))

    return F.transform(turns, turn)


def threads(conversations: DataFrame) -> DataFrame:
    """Messages for ``format_conversations`` from rows that follow each other by ``conv_id`` and ``turn``.

    Rows of the same turn follow each other by role and text; a repeated row is a turn of its own.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = conversations.select(F.col("conv_id").alias("tree"), "role", "text", F.row_number().over(order).alias("n"))
    name = F.coalesce(F.col("tree").cast("string"), F.lit("none"))
    parent = F.when(F.col("n") > 1, F.concat_ws(":", name, F.col("n") - 1))
    return rows.select("tree", F.concat_ws(":", name, "n").alias("id"), parent.alias("parent"), F.lit(0.0).alias("score"), "role", "text")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Digests of each formatted conversation's turns and of the text that training learns from, as read back."""
    rows = format_conversations(threads(conversations)).withColumn("turns", read_back(F.col("formatted")))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform("loss", lambda s: unescaped(F.substring(F.col("formatted"), s["start"] + 1, s["stop"] - s["start"]))), "")
    rows = rows.select("tree", F.size("turns").cast("long").alias("n_turns"), whole.alias("whole"), learned.alias("learned"), "formatted")
    return rows.select(
        F.col("tree").alias("conv_id"), "n_turns", F.sha2(F.encode("whole", "UTF-8"), 256).alias("turns_sha256"), F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.encode("learned", "UTF-8"), 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
    )
