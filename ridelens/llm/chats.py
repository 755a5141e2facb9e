"""Format reply trees as training conversations.

Messages answer each other and so form trees. Self-joins that double their
reach follow the replies upwards, so that a chain of n messages takes log2(n)
joins. Every way from the first message to an unanswered one is a branch;
branches are ranked by the mean score of their messages, and each chosen one
becomes one conversation.

The template marks every turn. Where a text holds a mark of the template
itself, a backslash is put after its first character, and one more where
backslashes are there already; taking one away restores the text.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.llm.tables import written

#: What opens and closes a turn, by role.
MARKS = {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
#: Turns of other roles name their role before the text.
OTHER_OPEN, OTHER_TEXT, OTHER_CLOSE = "[TURN]", "[:]", "[/TURN]"

#: The marks without their first character.
_REST = r"(/?s>|</?SYS>>|/?INST\]|/?TURN\]|:\])"
_TURN = r"(?s)<<SYS>>.*?<</SYS>>|\[INST\].*?\[/INST\]|<s>.*?</s>|\[TURN\].*?\[/TURN\]"


def escape(text: Column) -> Column:
    """``text`` without any mark of the template."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Inverse of :func:`escape`."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _REST, "$1$2$3")


def reply_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Messages of the best branches of each tree: (branch, depth, id), depth 0 being the last message.

    ``messages`` has id, parent and score. A message whose parent is null or
    missing starts a tree. Null scores count as 0, and of equal branches the one
    with the smallest last id comes first. Ids must be unique; messages that
    answer each other in a circle belong to no tree and are left out.
    """
    ids = messages.select(F.col("id").alias("parent"), F.lit(True).alias("known"))
    nodes = messages.join(ids, "parent", "left").select(
        "id", F.when(F.col("known"), F.col("parent")).alias("up"), F.col("id").alias("top"),
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("total"), F.lit(1).cast("long").alias("steps"),
    )
    reach = [written(nodes, "replies")]
    rounds = math.ceil(math.log2(reach[0].count() + 1))
    while len(reach) <= rounds and not reach[-1].where("up is not null").isEmpty():
        above = reach[-1].toDF("up", "further", "above", "more", "hops")
        step = reach[-1].join(above, "up", "left").select(
            "id", F.col("further").alias("up"), F.coalesce("above", "top").alias("top"),
            (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"),
            (F.col("steps") + F.coalesce("hops", F.lit(0))).alias("steps"),
        )
        reach.append(written(step, "replies"))
    answered = reach[0].where("up is not null").select(F.col("up").alias("id")).distinct()
    ends = reach[-1].where("up is null").join(answered, "id", "left_anti")
    best = Window.partitionBy("top").orderBy((F.col("total") / F.col("steps")).desc(), "id")
    chosen = ends.withColumn("place", F.row_number().over(best)).where(F.col("place") <= branches)
    found = chosen.select(F.col("id").alias("branch"), F.lit(0).cast("long").alias("depth"), "id")
    for k in reversed(range(len(reach) - 1)):
        higher = reach[k].where("up is not null").select("id", "up")
        found = written(found, "branches")
        found = found.union(found.join(higher, "id").select("branch", F.col("depth") + (1 << k), F.col("up").alias("id")))
    return found


def format_branches(turns: DataFrame) -> DataFrame:
    """One conversation per branch: (branch, text, loss_spans).

    ``turns`` has branch, depth (0 is the last turn), role and text. A null role
    or text is empty. ``loss_spans`` are the stretches (start, end; code points)
    of the assistant's texts, on which a model is to be trained.
    """
    role, text = F.coalesce("role", F.lit("")), escape(F.coalesce("text", F.lit("")))
    opening, closing = F.concat(F.lit(OTHER_OPEN), escape(role), F.lit(OTHER_TEXT)), F.lit(OTHER_CLOSE)
    for name, (begin, end) in MARKS.items():
        opening = F.when(role == name, F.lit(begin)).otherwise(opening)
        closing = F.when(role == name, F.lit(end)).otherwise(closing)
    pieces = turns.select("branch", (-F.col("depth")).alias("at"), opening.alias("opening"), text.alias("own"), closing.alias("closing"), (role == "assistant").alias("learnt"))
    pieces = pieces.withColumn("turn", F.concat("opening", "own", "closing"))
    upto = Window.partitionBy("branch").orderBy("at")
    pieces = pieces.withColumn("start", F.sum(F.length("turn")).over(upto) - F.length("own") - F.length("closing"))
    span = F.struct("start", (F.col("start") + F.length("own")).alias("end"))
    whole = pieces.groupBy("branch").agg(
        F.sort_array(F.collect_list(F.struct("at", "turn"))).alias("turns"),
        F.sort_array(F.collect_list(F.when(F.col("learnt"), span))).alias("loss_spans"),
    )
    return whole.select("branch", F.concat_ws("", "turns.turn").alias("text"), "loss_spans")


def parse_turns(text: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""

    def between(turn: Column, begin: str, end: str) -> Column:
        return F.substr(turn, F.lit(len(begin) + 1), F.length(turn) - len(begin) - len(end))

    def parse(turn: Column) -> Column:
        other = between(turn, OTHER_OPEN, OTHER_CLOSE)
        cut = F.instr(other, OTHER_TEXT)
        role, own = F.substr(other, F.lit(1), cut - 1), F.substr(other, cut + len(OTHER_TEXT))
        parsed = F.struct(unescape(role).alias("role"), unescape(own).alias("text"))
        for name, marks in MARKS.items():
            known = F.struct(F.lit(name).alias("role"), unescape(between(turn, *marks)).alias("text"))
            parsed = F.when(F.startswith(turn, F.lit(marks[0])), known).otherwise(parsed)
        return parsed

    return F.transform(F.regexp_extract_all(text, F.lit(_TURN), 0), parse)


def learnt_text(text: Column, loss_spans: Column) -> Column:
    """All text of a formatted conversation that a model is trained on, as it was before formatting."""
    own = F.transform(loss_spans, lambda s: unescape(F.substr(text, (s.start + 1).cast("int"), (s.end - s.start).cast("int"))))
    return F.concat_ws("", own)


def dialogue_messages(
    rows: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """Conversations without branches as messages that each answer the one before.

    Turns are ordered by number, null last, then role and text; repeated numbers
    are turns of their own. Null conversation ids form one conversation. Returns
    conversation, id, parent, score, role and text.
    """
    turns = rows.select(
        F.col(conversation_col).alias("conversation"), F.col(turn_col).alias("turn"),
        F.col(role_col).cast("string").alias("role"), F.col(text_col).cast("string").alias("text"),
    )
    order = Window.partitionBy("conversation").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    name = F.coalesce(F.col("conversation").cast("string"), F.lit(""))
    numbered = turns.withColumn("n", F.row_number().over(order))
    return numbered.select(
        "conversation", F.concat(name, F.lit(":"), "n").alias("id"),
        F.when(F.col("n") > 1, F.concat(name, F.lit(":"), F.col("n") - 1)).alias("parent"),
        F.lit(0.0).alias("score"), "role", "text",
    )


def format_replies(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Format the best branches of every reply tree: (branch, text, loss_spans), ``branch`` being the last message's id.

    ``messages`` has id, parent, score, role and text; see :func:`reply_branches`
    and :func:`format_branches`. No message gives no conversation.
    """
    chosen = reply_branches(messages.select("id", "parent", "score"), branches)
    return format_branches(chosen.join(messages.select("id", "role", "text"), "id"))
