"""Reply trees flattened into conversations for chat training.

Messages that answer each other form trees. Every message's distance and summed score from its root
are found by iterative self-joins that double the distance covered each time. Branches are ranked
by mean score, the chosen ones are walked back to the root with the same steps, and each path is
written as one conversation with control strings around its turns.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycost.llm.stored import StoredTable

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"

_TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + r"\n", re.DOTALL)


def escape(text: Column) -> Column:
    """Put a backslash into every ``<|``, and one more where backslashes stand there already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _escape_role(role: Column) -> Column:
    """A role stands in one line."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def linear_replies(turns: DataFrame) -> DataFrame:
    """Messages of a table ``conv_id, turn, role, text``, each answering the one before it.

    Turns are taken in order of ``turn`` (null first); rows with equal turns by role and text. Turns
    with a null ``conv_id`` form one conversation.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    number = F.row_number().over(order).cast("long")
    return turns.select(
        F.col("conv_id").alias("tree_id"), number.alias("message_id"),
        F.when(number > 1, number - 1).alias("parent_id"), "role", "text", F.lit(1.0).alias("score"))


def branch_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Messages on the best ``branches`` root-to-leaf paths of each tree.

    ``messages`` has ``tree_id``, ``message_id`` (together a key), ``parent_id`` and ``score``. Returns
    ``tree_id, branch, depth, message_id``: branch 1 has the highest mean score, then the longer one
    and the smaller leaf come first; depth counts from 0 at the root. A null score counts as 0. A message whose
    parent is null or missing is a root; messages that answer each other in a circle are left out. A null
    ``tree_id`` is a tree as well.
    """
    tree = F.struct("tree_id").alias("tree_id")  # joins find a null in a struct equal to another
    nodes = messages.select(tree, "message_id", "parent_id", F.coalesce("score", F.lit(0.0)).alias("total"))
    known = nodes.select("tree_id", F.col("message_id").alias("parent_id"), F.lit(True).alias("_known"))
    nodes = nodes.join(known, ["tree_id", "parent_id"], "left")
    jump = nodes.select("tree_id", "message_id", F.when(F.col("_known"), F.col("parent_id")).alias("up"),
                        "total", F.lit(1).cast("long").alias("steps"))
    levels = [StoredTable(jump, "reply-jumps")]
    messages_left, waiting = levels[0].read().count(), 1
    while waiting and 2 ** (len(levels) - 1) <= messages_left:  # more steps than that: only circles are left
        lower = levels[-1].read()
        above = lower.select("tree_id", F.col("message_id").alias("up"), F.col("up").alias("_up"),
                             F.col("total").alias("_total"), F.col("steps").alias("_steps"))
        levels.append(StoredTable(lower.join(above, ["tree_id", "up"], "left").select(
            "tree_id", "message_id", F.col("_up").alias("up"),
            (F.col("total") + F.coalesce("_total", F.lit(0.0))).alias("total"),
            (F.col("steps") + F.coalesce("_steps", F.lit(0))).alias("steps")), "reply-jumps"))
        waiting = len(levels[-1].read().where("up IS NOT NULL").take(1))
    complete = levels[-1].read().where("up IS NULL")
    answered = levels[0].read().where("up IS NOT NULL").select("tree_id", F.col("up").alias("message_id"))
    rank = Window.partitionBy("tree_id").orderBy(F.desc(F.col("total") / F.col("steps")), F.desc("steps"), "message_id")
    leaves = (complete.join(answered, ["tree_id", "message_id"], "left_anti")
              .withColumn("branch", F.row_number().over(rank)).where(F.col("branch") <= branches))
    path = leaves.select("tree_id", "branch", "message_id", (F.col("steps") - 1).alias("depth"))
    for level in range(len(levels) - 1, -1, -1):  # each step doubles the part of the path that is known
        hop = levels[level].read().where("up IS NOT NULL").select("tree_id", "message_id", "up")
        found = F.explode(F.array(
            F.struct("message_id", "depth"),
            F.struct(F.col("up").alias("message_id"), (F.col("depth") - 2 ** level).alias("depth"))))
        path = (path.join(hop, ["tree_id", "message_id"], "left").select("tree_id", "branch", found.alias("_at"))
                .select("tree_id", "branch", "_at.*").where("message_id IS NOT NULL"))
    return path.select("tree_id.tree_id", "branch", "message_id", "depth")


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """One row per chosen path: ``tree_id, branch, formatted, loss_spans``.

    ``messages`` are those of :func:`branch_paths` with ``role`` and ``text`` (null: empty).
    ``loss_spans`` has start and length, in characters of ``formatted``, of each assistant text,
    which are the parts to train on. Control strings inside texts are escaped, and
    :func:`read_turns` gives the texts back. No messages give no rows. One conversation is one
    value and has to fit into a task.
    """
    tree = F.struct("tree_id").alias("tree_id")
    texts = messages.select(tree, "message_id", F.coalesce("role", F.lit("")).alias("role"),
                            F.coalesce("text", F.lit("")).alias("text"))
    turn = F.struct(
        "depth", F.concat(F.lit(START), _escape_role(F.col("role")), F.lit("\n")).alias("head"),
        escape(F.col("text")).alias("body"), (F.col("role") == TRAINED_ROLE).alias("trained"))
    turns = (branch_paths(messages, branches).withColumn("tree_id", tree).join(texts, ["tree_id", "message_id"])
             .groupBy("tree_id", "branch").agg(F.sort_array(F.collect_list(turn)).alias("turns")))
    close = END + "\n"
    formatted = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(close))), "")
    empty = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def add(state: Column, t: Column) -> Column:
        start = state["end"] + F.length(t["head"])
        size = F.length(t["body"])
        span = F.array(F.struct(start.alias("start"), size.alias("length")))
        return F.struct((start + size + len(close)).alias("end"),
                        F.when(t["trained"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return turns.select("tree_id.tree_id", "branch", formatted.alias("formatted"),
                        F.aggregate("turns", empty, add, lambda state: state["spans"]).alias("loss_spans"))


class Turn(NamedTuple):
    role: str
    text: str


def read_turns(formatted: str) -> list[Turn]:
    """Roles and texts of a formatted conversation, as they were before formatting."""
    return [Turn(_unescape_role(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Digests of what formatted conversations hold, read back from ``formatted`` and its mask.

    Returns ``tree_id``, ``n_turns``, ``turns_sha256`` (role, line feed, text, line feed for every turn),
    ``loss_chars``, ``loss_sha256`` (all text under the mask) and ``formatted_chars``.
    """
    import hashlib

    def digest(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, mask in zip(texts, spans):
            turns = read_turns(text)
            loss = "".join(unescape(text[s["start"] : s["start"] + s["length"]]) for s in mask)
            said = "".join(f"{turn.role}\n{turn.text}\n" for turn in turns)
            rows.append((len(turns), hashlib.sha256(said.encode()).hexdigest(), len(loss),
                         hashlib.sha256(loss.encode()).hexdigest(), len(text)))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    kind = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    found = formatted.withColumn("_found", F.pandas_udf(digest, kind)("formatted", "loss_spans"))
    return found.select("tree_id", "_found.*")
