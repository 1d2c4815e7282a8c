r"""Rebuild conversations from event logs and render them for training.

A chat product logs what happens, not what was said in the end: an answer
arrives as streamed deltas, is regenerated, or edited later.  Events are
partitioned by conversation and message, sorted by sequence and folded into
the final message; the messages of a conversation are then rendered with one
template.  Everything is a built-in Spark expression.

The template::

    <s>[INST] role\ntext [/INST]</s>      any role but assistant
    <s>text</s>                           assistant

Its control strings inside texts get a backslash after their first
character (``<\/s>``), one more if they have some already, so unescaping
gives back every text exactly.

The rendered conversation is a list of segments, each with a flag for the
training loss.  Their concatenation is the formatted text; the flagged
segments are exactly the assistant texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.llm.columns import only

#: Columns of an event log.
EVENT_COLUMNS = ("conv_id", "seq", "message_id", "kind", "role", "text")

CONTROL = r"([<\[])(\\*)(/?(?:s>|INST\]))"
ESCAPED = r"([<\[])(\\*)\\(/?(?:s>|INST\]))"
BEGIN, END = "<s>", "</s>"
ASK, ASKED = "[INST] ", " [/INST]"


def escape(text: Column) -> Column:
    """Mark the template's control strings inside a text."""
    return F.regexp_replace(text, CONTROL, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    """Exact inverse of ``escape``."""
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of each conversation: ``conv_id, seq, role, text, copies``.

    Events of one ``message_id``, in order of ``seq``:

    * ``delta``: its text is appended to the message;
    * ``edit``: its text replaces what the message said;
    * ``regenerate``: what was streamed so far is discarded, and its own text
      (if any) begins the new answer.

    Any other kind, null included, appends like a delta.  A row without
    ``message_id`` is a whole message by itself.  The role is the first one
    named in the message's events, and its place is that of its first event.

    Null texts are empty.  Messages with equal ``seq`` are ordered by role and
    text, null ``seq`` first.  Identical rows without ``message_id`` are one
    row with ``copies`` above 1; a streamed event that was logged twice with
    the same ``seq`` counts once.
    """
    log = only(events, *EVENT_COLUMNS).withColumn("text", F.coalesce("text", F.lit("")))
    whole = (
        log.where(F.col("message_id").isNull())
        .groupBy("conv_id", "seq", "role", "text").agg(F.count("*").cast("int").alias("copies")))

    restarts = F.coalesce(F.col("kind").isin("edit", "regenerate"), F.lit(False))
    parts = F.array_sort(F.collect_set(F.struct("seq", restarts.alias("restarts"), "text", "role")))
    last = F.array_max(F.transform(
        F.filter("parts", lambda e: e["restarts"]), lambda e: F.struct(e["seq"], e["text"])))
    valid = F.filter("parts", lambda e: F.col("last").isNull() | (
        F.struct(e["seq"], e["text"]) >= F.col("last")))
    streamed = (
        log.where(F.col("message_id").isNotNull())
        .groupBy("conv_id", "message_id").agg(parts.alias("parts"))
        .withColumn("last", last)
        .select(
            "conv_id", F.col("parts")[0]["seq"].alias("seq"),
            F.try_element_at(F.filter(F.transform("parts", lambda e: e["role"]),
                                      lambda r: r.isNotNull()), F.lit(1)).alias("role"),
            F.array_join(F.transform(valid, lambda e: e["text"]), "").alias("text"),
            F.lit(1).alias("copies")))
    return whole.unionByName(streamed)


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``segments`` and ``formatted``.

    ``messages`` are the rows of ``fold_events``.  ``segments`` is an array of
    (text, loss); ``formatted`` is all their texts in order.  A null role is
    rendered as an empty one.  Rows with a null ``conv_id`` form one
    conversation.  A conversation is one string, so it must fit in a row.
    """
    turn = F.struct("seq", "role", "text", "copies")
    segment = lambda text, loss: F.struct(text.alias("text"), F.lit(loss).alias("loss"))
    # A line break ends the role, so one inside a role is written %0A.
    name = lambda m: escape(F.replace(F.replace(
        F.coalesce(m["role"], F.lit("")), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))
    asked = lambda m: F.array(segment(F.concat(
        F.lit(BEGIN + ASK), name(m), F.lit("\n"), escape(m["text"]), F.lit(ASKED + END)), False))
    answered = lambda m: F.array(
        segment(F.lit(BEGIN), False), segment(escape(m["text"]), True), segment(F.lit(END), False))
    rendered = lambda m: F.when(m["role"] == "assistant", answered(m)).otherwise(asked(m))
    repeated = F.flatten(F.transform("turns", lambda m: F.array_repeat(m, m["copies"])))
    return (
        messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
        .select("conv_id", F.flatten(F.transform(repeated, rendered)).alias("segments"))
        .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), "")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: array of (role, text), unescaped."""
    body = lambda t: F.substring(t, len(BEGIN) + 1, 2**31 - 1)
    inner = lambda t: F.substr(body(t), F.lit(len(ASK) + 1),
                               F.char_length(body(t)) - len(ASK) - len(ASKED))
    role = lambda t: F.replace(F.replace(
        unescape(F.substring_index(inner(t), "\n", 1)), F.lit("%0A"), F.lit("\n")),
        F.lit("%25"), F.lit("%"))
    asked = lambda t: F.struct(role(t).alias("role"), unescape(F.substr(
        inner(t), F.char_length(F.substring_index(inner(t), "\n", 1)) + 2)).alias("text"))
    answered = lambda t: F.struct(F.lit("assistant").alias("role"), unescape(body(t)).alias("text"))
    # The last piece is what follows the last end mark: nothing.
    turns = F.filter(F.split(formatted, END, -1), lambda t: t != "")
    return F.transform(turns, lambda t: F.when(
        F.startswith(t, F.lit(BEGIN + ASK)), asked(t)).otherwise(answered(t)))


def format_chats(events: DataFrame) -> DataFrame:
    """Event log to formatted conversations: ``conv_id, segments, formatted``."""
    return render(fold_events(events))


def chat_digests(chats: DataFrame) -> DataFrame:
    """Check sums of formatted conversations, read back from the output.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn;
    ``loss_sha256`` and ``loss_chars`` cover the unescaped text under the loss
    flags; ``formatted_chars`` is the length in code points.
    """
    said = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(
        F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    return (
        chats.withColumns({"turns": read_turns(F.col("formatted")), "learned": learned})
        .select(
            "conv_id", F.size("turns").cast("long").alias("n_turns"),
            F.sha2(said, 256).alias("turns_sha256"),
            F.char_length("learned").cast("long").alias("loss_chars"),
            F.sha2("learned", 256).alias("loss_sha256"),
            F.char_length("formatted").cast("long").alias("formatted_chars")))
