"""Training text from chat logs.

A chat is logged as events: a message is opened, its answer arrives in pieces,
texts are edited, answers are generated anew.  The events of a conversation
are folded into the messages that finally stood, and these are rendered with a
chat template whose loss mask covers what the assistant said.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escaped(text: Column) -> Column:
    """Text in which no control string can occur: a backslash goes before
    every backslash and before every bar that follows '<'."""
    return F.regexp_replace(text, r"\\|(?<=<)\|", r"\\$0")


def unescaped(text: Column) -> Column:
    """The text that was given to ``escaped`` (or a role with escaped line ends)."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def final_messages(events: DataFrame) -> DataFrame:
    """Fold chat events into messages (conv_id, position, role, text).

    ``events`` holds conv_id, seq, message_id, kind, role and text.  In order
    of seq, a ``delta`` adds its text to the message, and any other kind
    (``message``, ``edit``, ``regenerate``) replaces the text so far.  An edit
    or a regeneration also ends the messages that had followed: those that lie
    after it and have no later event are gone.  Events of equal seq are taken
    by kind, role and text.  The last role given counts; null texts are empty.
    """
    event = F.struct("seq", "kind", "role", F.coalesce("text", F.lit("")).alias("text"))
    folded = events.groupBy("conv_id", "message_id").agg(F.sort_array(F.collect_list(event)).alias("events"))
    starts = F.transform("events", lambda e, i: F.when(~e["kind"].eqNullSafe("delta"), i + 1))
    standing = F.slice("events", F.coalesce(F.array_max(starts), F.lit(1)), F.size("events"))
    rewrites = F.filter("events", lambda e: e["kind"].isin("edit", "regenerate"))
    roles = F.filter("events", lambda e: e["role"].isNotNull())
    messages = folded.select(
        "conv_id",
        "message_id",
        F.col("events")[0]["seq"].alias("position"),
        F.element_at("events", -1)["seq"].alias("last"),
        F.array_max(F.transform(rewrites, lambda e: e["seq"])).alias("rewritten"),
        F.try_element_at(roles, F.lit(-1))["role"].alias("role"),
        F.array_join(F.transform(standing, lambda e: e["text"]), "").alias("text"),
    )
    earlier = Window.partitionBy("conv_id").orderBy("position", "message_id").rowsBetween(Window.unboundedPreceding, -1)
    gone = F.coalesce(F.max("rewritten").over(earlier) > F.col("last"), F.lit(False))
    return messages.withColumn("gone", gone).filter("not gone").select("conv_id", "position", "message_id", "role", "text")


def render(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """(conv_id, segments): the rendered conversation, cut into segments of
    ``text`` and ``loss``.  Joined, the segments are the whole text; those
    with ``loss`` are the texts of ``trained_role`` and nothing else."""
    role = F.coalesce("role", F.lit(""))
    # A role ends at the first line end that no backslash precedes.
    head = F.concat(F.lit(START), F.regexp_replace(escaped(role), "\n", "\\\\\n"), F.lit("\n"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    parts = F.array(
        segment(head, F.lit(False)),
        segment(escaped(F.coalesce("text", F.lit(""))), role == trained_role),
        segment(F.lit(f"{END}\n"), F.lit(False)),
    )
    turns = messages.select("conv_id", F.struct("position", "message_id", parts.alias("parts")).alias("turn"))
    rendered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return rendered.select("conv_id", F.flatten(F.col("turns.parts")).alias("segments"))


def rendered_text(segments: str = "segments") -> Column:
    """The whole text of a rendered conversation."""
    return F.array_join(F.col(f"{segments}.text"), "")


def parsed_turns(text: Column) -> Column:
    """Roles and texts read back from a rendered conversation."""
    turns = F.filter(F.split(text, r"<\|im_end\|>\n"), lambda t: t != "")
    head = r"(?s)^<\|im_start\|>((?:[^\\\n]++|\\.)*+)\n"

    def turn(t: Column) -> Column:
        role = F.regexp_extract(t, head, 1)
        body = F.substring(t, F.length(role) + len(START) + 2, F.length(t))
        return F.struct(unescaped(role).alias("role"), unescaped(body).alias("text"))

    return F.transform(turns, turn)


def turn_events(conversations: DataFrame) -> DataFrame:
    """A log of finished turns (conv_id, turn, role, text) as events, one
    message for each row.  Rows of equal turn are ordered by role and text, rows
    without a turn come last."""
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    return conversations.select(
        "conv_id", F.row_number().over(order).alias("seq"), F.lit("message").alias("kind"), "role", "text"
    ).withColumn("message_id", F.col("seq"))


def format_summary(rendered: DataFrame) -> DataFrame:
    """Sizes and checksums of rendered conversations, read back from their text."""
    said = F.filter("segments", lambda s: s["loss"])
    whole = rendered.select("conv_id", rendered_text().alias("whole"), F.transform(said, lambda s: unescaped(s["text"])).alias("said"))
    read = whole.select("conv_id", F.length("whole").cast("long").alias("formatted_chars"), parsed_turns(F.col("whole")).alias("turns"), F.array_join("said", "").alias("said"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("said").cast("long").alias("loss_chars"),
        F.sha2("said", 256).alias("loss_sha256"),
        "formatted_chars",
    )
