"""Reply trees as training conversations, with DataFrame operations only.

Messages name the message they answer. Self-joins that double their reach find each message's
root, depth and path score in as many steps as the depth has binary digits; the best branches
of each tree are then walked back the same way, and each becomes one formatted conversation.

A turn is written ``### <role>: <text></turn>`` and a line feed. Inside roles and texts a
backslash goes before every backslash and into every control string, so ``</turn>`` and ``###``
occur in the output as markers only, and dropping the added backslashes gives the text back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stage_table

TURN_END = "</turn>\n"


def escape(text: Column) -> Column:
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    out = F.replace(out, F.lit("</turn>"), F.lit("<\\/turn>"))
    return F.regexp_replace(out, "#(?=##)", "#\\\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def reply_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """``tree``, ``branch`` (1: best), ``depth`` (0: root) and ``id`` of every message on each
    tree's ``branches`` best root-to-leaf paths.

    ``messages`` has ``tree``, ``id`` (unique, not null), ``parent`` and ``score``. A branch's
    rank follows its mean score (null counts 0), then the smaller leaf id. A message whose
    parent is null or missing is a root; a tree with several roots ranks all their branches
    together. Messages that answer each other in a circle hang on no root and are left out.
    """
    nodes = messages.select("tree", "id", "parent", F.coalesce("score", F.lit(0.0)).alias("score"))
    known = messages.select(F.col("id").alias("parent"), F.lit(0).alias("reach"))
    # up: an ancestor; reach: how far above; total: the scores from here to below it.
    jump = stage_table(nodes.join(known, "parent", "left").select(
        "tree", "id", F.when(F.col("reach").isNotNull(), F.col("parent")).alias("up"),
        F.when(F.col("reach").isNotNull(), 1).otherwise(0).cast("long").alias("reach"),
        F.col("score").alias("total")), "reply-paths")
    answered = jump.where("up IS NOT NULL").select(F.col("up").alias("id")).distinct()
    # Messages that have reached their root rest; only the others take part in further steps.
    rooted, jumps, most = [jump.where("up IS NULL")], [], jump.count()
    climbing = jump.where("up IS NOT NULL")
    while climbing.head(1) and 2 ** len(jumps) <= most:
        jumps.append(climbing.select("id", "up"))
        above = reduce(DataFrame.unionByName, rooted, climbing).select(
            F.col("id").alias("up"), F.col("up").alias("next"),
            F.col("reach").alias("more"), F.col("total").alias("rest"))
        jump = stage_table(climbing.join(above, "up").select(
            "tree", "id", F.col("next").alias("up"), (F.col("reach") + F.col("more")).alias("reach"),
            (F.col("total") + F.col("rest")).alias("total")), "reply-paths")
        rooted.append(jump.where("up IS NULL"))
        climbing = jump.where("up IS NOT NULL")

    best = Window.partitionBy("tree").orderBy(F.desc(F.col("total") / (F.col("reach") + 1)), "id")
    leaves = (reduce(DataFrame.unionByName, rooted).join(answered, "id", "left_anti")
              .withColumn("branch", F.row_number().over(best)).where(F.col("branch") <= branches)
              .select("tree", "branch", F.col("reach").alias("depth"), "id"))
    # Walking back: every distance is one sum of powers of two, so no message comes twice.
    paths = stage_table(leaves, "reply-paths")
    for k in reversed(range(len(jumps))):
        paths = paths.unionByName(stage_table(paths.join(jumps[k], "id").select(
            "tree", "branch", (F.col("depth") - 2 ** k).alias("depth"), F.col("up").alias("id")),
            "reply-paths"))
    return paths


def as_replies(conversations: DataFrame, chat: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Plain conversations as reply trees: each turn answers the one before it.

    Turns follow ``turn`` (null first); equal ones follow role, then text. Returns ``tree``,
    ``id`` (chat and position), ``parent``, ``score`` (0), ``role`` and ``text``.
    """
    order = Window.partitionBy(chat).orderBy(turn, "role", "text")
    at = F.row_number().over(order)
    return (conversations.select(F.col(chat).alias("tree"), "role", "text", at.alias("at"))
            .select("tree", F.struct("tree", "at").alias("id"),
                    F.when(F.col("at") > 1, F.struct("tree", (F.col("at") - 1).alias("at")))
                    .alias("parent"), F.lit(0.0).alias("score"), "role", "text"))


def best_chats(messages: DataFrame, branches: int = 1, trained_role: str = "assistant") -> DataFrame:
    """Format the best branches of reply trees: ``tree``, ``branch``, ``formatted`` and
    ``loss_spans``. ``messages`` is as in :func:`reply_paths`, with ``role`` and ``text``."""
    turns = (reply_paths(messages, branches).join(messages.select("id", "role", "text"), "id")
             .select(F.struct("tree", "branch").alias("chat"), F.col("depth").alias("position"),
                     "role", "text"))
    return format_chats(turns, trained_role).select("chat.*", "formatted", "loss_spans")


def format_chats(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per ``chat`` with its ``formatted`` text and ``loss_spans``.

    ``turns`` has ``chat``, ``position``, ``role`` and ``text`` (null role or text: empty). A
    span has the first character's position (from 1) and the length, in code points, of one text
    of ``trained_role`` as it stands in ``formatted``.
    """
    head = F.concat(F.lit("### "), F.replace(
        escape(F.coalesce("role", F.lit(""))), F.lit(": "), F.lit(":\\ ")), F.lit(": "))
    body = escape(F.coalesce("text", F.lit("")))
    before = Window.partitionBy("chat").orderBy("position").rowsBetween(
        Window.unboundedPreceding, -1)
    pieces = (turns.select("chat", "position", head.alias("head"), body.alias("body"),
                           (F.coalesce("role", F.lit("")) == trained_role).alias("trained"))
              .withColumn("piece", F.concat("head", "body", F.lit(TURN_END)))
              .withColumn("at", F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0))))
    span = F.when(F.col("trained"), F.struct(
        (F.col("at") + F.length("head") + 1).alias("start"),
        F.length("body").cast("long").alias("length")))
    return (pieces.groupBy("chat").agg(
        F.sort_array(F.collect_list(F.struct("position", "piece"))).alias("pieces"),
        F.sort_array(F.collect_list(span)).alias("loss_spans"))
        .select("chat", F.array_join(F.col("pieces.piece"), "").alias("formatted"), "loss_spans"))


def read_chats(chats: DataFrame) -> DataFrame:
    """Take formatted conversations apart, replacing ``formatted`` and ``loss_spans`` by
    ``turns`` (role and text, unescaped), ``trained`` (the unescaped text under the loss mask)
    and ``formatted_chars``."""
    raw = F.filter(F.split("formatted", "</turn>\n"), lambda t: t != "")

    def turn(t: Column) -> Column:
        role = F.substring_index(t, ": ", 1)
        text = F.substring(t, F.length(role) + 3, F.length(t))
        return F.struct(unescape(F.substring(role, F.lit(5), F.length(role))).alias("role"),
                        unescape(text).alias("text"))

    masked = F.transform("loss_spans", lambda s: unescape(F.substring(
        F.col("formatted"), s["start"].cast("int"), s["length"].cast("int"))))
    others = [c for c in chats.columns if c not in ("formatted", "loss_spans")]
    return chats.select(*others, F.transform(raw, turn).alias("turns"),
                        F.array_join(masked, "").alias("trained"),
                        F.length("formatted").cast("long").alias("formatted_chars"))
