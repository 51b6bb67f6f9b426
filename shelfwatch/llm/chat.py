"""Turn trees of replies into training conversations, with DataFrame operations only.

Messages point to the message they answer.  Self-joins double the distance that is known
upwards from each message, so a thread of any depth takes a logarithmic number of
steps; from each leaf the same jumps then list every message of its path.
Branches are ranked by the mean score of their messages, and each chosen path is
written as one conversation in which control strings inside a text are escaped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.session import StoredCopy, settled

START, END = "<|im_start|>", "<|im_end|>\n"
#: Role whose texts a model is trained on.
LEARNT_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """``text`` without the two characters that open a control string; ``unescaped`` restores it."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def _above(nodes: DataFrame) -> list[StoredCopy]:
    """Per step k, each message's ancestor 2**k messages up and the sum of scores on the way there.

    Columns: tree_id, message_id, above (null: the way ended), score, n (messages on the way)
    and ``rooted`` (it ended at a root).  The last step covers the longest thread.
    """
    total = nodes.count()
    steps = [StoredCopy(nodes.select("tree_id", "message_id", F.col("parent_id").alias("above"), "score",
                                     F.lit(1).cast("long").alias("n"), F.col("parent_id").isNull().alias("rooted")), "above")]
    while 1 << (len(steps) - 1) <= total:
        last = steps[-1].df
        going = last.where("above is not null")
        if going.isEmpty():
            break
        further = last.select("tree_id", F.col("message_id").alias("above"), F.struct("above", "score", "n", "rooted").alias("next"))
        longer = going.join(further, ["tree_id", "above"], "left").select(
            "tree_id", "message_id", F.col("next.above").alias("above"),
            (F.col("score") + F.coalesce("next.score", F.lit(0.0))).alias("score"),
            (F.col("n") + F.coalesce("next.n", F.lit(0))).alias("n"), F.coalesce("next.rooted", F.lit(False)).alias("rooted"))
        steps.append(StoredCopy(last.where("above is null").select(longer.columns).union(longer), "above"))
    return steps


def reply_paths(messages: DataFrame, paths_per_tree: int = 1) -> DataFrame:
    """The best root-to-leaf paths of each tree: tree_id, path, position, message_id.

    ``messages``: tree_id, message_id, parent_id (null: a root) and score (null: 0); a message
    is named once in its tree.  ``path`` ranks a tree's leaves from 1 by the mean score of their
    path, ties by the leaf's id; ``position`` counts from the root.  Messages under a missing
    parent or in a circle hang from no root and are on no path.  Leaves are ranked first, and
    only the chosen paths are listed.
    """
    nodes = StoredCopy(messages.select("tree_id", "message_id", "parent_id", F.coalesce("score", F.lit(0.0)).alias("score")))
    steps = _above(nodes.df)
    answered = nodes.df.where("parent_id is not null").select("tree_id", F.col("parent_id").alias("message_id"))
    order = Window.partitionBy("tree_id").orderBy(F.desc(F.col("score") / F.col("n")), "message_id")
    best = (steps[-1].df.where("rooted").join(answered, ["tree_id", "message_id"], "left_anti")
            .withColumn("path", F.row_number().over(order)).where(F.col("path") <= paths_per_tree))
    members = best.select("tree_id", "path", "message_id", (F.col("n") - 1).alias("position"))
    copies = []
    for k in reversed(range(len(steps) - 1)):
        jump = steps[k].df.where("above is not null").select("tree_id", "message_id", "above")
        higher = members.join(jump, ["tree_id", "message_id"]).select(
            "tree_id", "path", F.col("above").alias("message_id"), (F.col("position") - (1 << k)).alias("position"))
        copies.append(StoredCopy(members.union(higher), "members"))
        members = copies[-1].df
    return settled(members.select("tree_id", "path", "position", "message_id"), nodes, *steps, *copies)


def format_paths(paths: DataFrame, messages: DataFrame) -> DataFrame:
    """One conversation per path: tree_id, path, formatted and ``loss``, the learnt ranges in it.

    ``messages``: tree_id, message_id, role, text; null roles and texts are empty.  ``loss`` holds
    the (start, length) in characters of every text of the learnt role, escaped as it stands.
    """
    role = F.coalesce("role", F.lit(""))
    body = escaped(F.coalesce("text", F.lit("")))
    head = F.concat(F.lit(START), F.url_encode(role), F.lit("\n"))
    turns = messages.select("tree_id", "message_id", F.concat(head, body, F.lit(END)).alias("turn"),
                            F.length(head).alias("head"), F.length(body).cast("long").alias("body"), (role == LEARNT_ROLE).alias("learnt"))
    before = Window.partitionBy("tree_id", "path").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("turn")).over(before), F.lit(0)) + F.col("head")
    return (paths.join(turns, ["tree_id", "message_id"]).withColumn("start", start).groupBy("tree_id", "path").agg(
        F.array_sort(F.collect_list(F.struct("position", "turn"))).alias("turns"),
        F.array_sort(F.collect_list(F.when(F.col("learnt"), F.struct("start", F.col("body").alias("length"))))).alias("loss"))
        .select("tree_id", "path", F.array_join("turns.turn", "").alias("formatted"), "loss"))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Back from ``formatted`` and ``loss``, per tree_id and path: turns (role, text), the texts under the loss mask
    as ``learnt``, and ``formatted_chars``.

    A turn has one range of the mask at most.  Turns and ranges are put in the order of their
    places, so each range is cut from its own turn and long conversations take linear time.
    """
    parts = F.split("formatted", r"<\|im_end\|>\n")
    turns = F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda t, i: F.struct(
        i.cast("long").alias("turn"), t.alias("held"), F.lit(None).cast("long").alias("start"), F.lit(None).cast("long").alias("length")))
    ranges = F.transform("loss", lambda s: F.struct(
        F.lit(None).cast("long").alias("turn"), F.lit(None).cast("string").alias("held"), s["start"].alias("start"), s["length"].alias("length")))
    rows = formatted.select("tree_id", "path", F.explode(F.concat(turns, ranges)).alias("part")).select("tree_id", "path", "part.*")
    own = Window.partitionBy("tree_id", "path")
    before = own.orderBy(F.asc_nulls_last("turn")).rowsBetween(Window.unboundedPreceding, -1)
    begin = F.coalesce(F.sum(F.length("held") + len(END)).over(before), F.lit(0))
    placed = rows.withColumn("at", F.coalesce("start", begin))
    following = lambda c: F.lead(c).over(own.orderBy("at"))
    masked = placed.select("*", following("start").alias("from"), following("length").alias("chars")).where("turn is not null")
    text = F.substring("held", F.position(F.lit("\n"), "held") + 1, F.length("held"))
    role = F.url_decode(F.substring(F.substring_index("held", "\n", 1), F.lit(len(START) + 1), F.length("held")))
    learnt = F.substring("held", (F.col("from") - F.col("at") + 1).cast("int"), F.col("chars").cast("int"))
    cut = masked.select("tree_id", "path", F.struct(
        "turn", role.alias("role"), unescaped(text).alias("text"), unescaped(learnt).alias("learnt"),
        (F.length("held") + len(END)).alias("chars")).alias("cut"))
    return cut.groupBy("tree_id", "path").agg(F.array_sort(F.collect_list("cut")).alias("cut"), F.sum("cut.chars").alias("formatted_chars")).select(
        "tree_id", "path", "formatted_chars", F.transform("cut", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"),
        F.array_compact("cut.learnt").alias("learnt"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation of ``turns`` (conv_id, turn, role, text) and check the output by digests.

    A conversation is a tree with one branch: each row answers the row before it by turn; null
    turns come last, and rows with the same turn follow by role and text.  Every row is kept,
    repeated ones too.  Read back from the formatted text: number and digest of the turns, and
    characters and digest of what the loss mask covers.
    """
    turns = turns.select(F.col("conv_id").cast("long").alias("tree_id"), F.col("turn").cast("long"),
                         F.col("role").cast("string"), F.col("text").cast("string"))
    order = Window.partitionBy("tree_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    messages = StoredCopy(turns.withColumn("message_id", F.row_number().over(order)), "turns")
    linked = messages.df.select("tree_id", "message_id", F.nullif(F.col("message_id") - 1, F.lit(0)).alias("parent_id"),
                                F.lit(0.0).alias("score"))
    read = read_conversations(format_paths(reply_paths(linked), messages.df))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join("learnt", "")
    digest = lambda text: F.sha2(F.encode(text, "utf-8"), 256)
    return settled(read.select(
        F.col("tree_id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), digest(whole).alias("turns_sha256"),
        F.length(learnt).cast("long").alias("loss_chars"), digest(learnt).alias("loss_sha256"),
        "formatted_chars"), messages)
