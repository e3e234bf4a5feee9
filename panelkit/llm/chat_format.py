"""Chat transcripts as training text, proven to read back as they were.

A turn is rendered between control strings. If a text itself holds such strings, the
transcript would read back wrongly, or a user could forge a turn. So each turn is rendered as it
is and parsed again, and where the parser does not return the same role and text, the turn's
control characters are escaped. The finished transcript is parsed once more and compared
with the source as a whole; what still differs is escaped throughout.

Only assistant texts are learned from: the result comes in segments with a loss flag.
All steps are SQL functions. A transcript is one training example, so its turns meet in one row.

Rules for odd input: null texts and roles count as empty. Turns follow their number, nulls
first; equal numbers are ordered by role and text, and repeated rows are repeated turns. A null
conversation id is a conversation of its own. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE, END = "[INST] ", " [/INST]", "</s>"
#: Characters that control strings begin with, and the escape sign itself, which comes first.
ESCAPES = (("&", "&amp;"), ("[", "&#91;"), ("<", "&lt;"))
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    for sign, code in ESCAPES:
        text = F.replace(text, F.lit(sign), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    for sign, code in reversed(ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(sign))
    return text


def parse(transcript: Column) -> Column:
    """The turns of a transcript: an array of (role, text)."""
    parts = F.split(transcript, END)
    turns = F.slice(parts, 1, F.size(parts) - 1)  # nothing follows the last end

    def turn(part: Column) -> Column:
        head_and_text = F.split(part, r" \[/INST\]", 2)
        role = F.substring(F.get(head_and_text, F.lit(0)), len(OPEN) + 1, 2**31 - 1)
        return F.struct(unescape(role).alias("role"), unescape(F.coalesce(F.get(head_and_text, F.lit(1)), F.lit(""))).alias("text"))

    return F.transform(turns, turn)


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(OPEN), role, F.lit(CLOSE), text, F.lit(END))


def format_chats(turns: DataFrame) -> DataFrame:
    """``(conv_id, n_turns, transcript, segments)``; a segment is (text as rendered, learned or not)."""
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    source = F.array(F.struct("role", "text"))
    plain = parse(_render(F.col("role"), F.col("text"))) == source
    rows = rows.withColumn("plain", plain)
    gathered = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text", "plain"))).alias("turns"))

    def rendered(escaped_throughout: bool) -> Column:
        def written(t: Column, name: str) -> Column:
            return escape(t[name]) if escaped_throughout else F.when(t["plain"], t[name]).otherwise(escape(t[name]))

        return F.transform("turns", lambda t: F.struct(written(t, "role").alias("role"), written(t, "text").alias("text"), (t["role"] == LEARNED_ROLE).alias("learned")))

    def transcript(parts: str) -> Column:
        return F.array_join(F.transform(parts, lambda t: _render(t["role"], t["text"])), "")

    first = gathered.select("conv_id", "turns", rendered(False).alias("parts"))
    first = first.select("*", transcript("parts").alias("transcript"))
    original = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    checked = first.select("conv_id", "turns", "parts", "transcript", (parse(F.col("transcript")) == original).alias("same"))
    final = checked.select("conv_id", "transcript", "same", F.when(F.col("same"), F.col("parts")).otherwise(rendered(True)).alias("parts"))
    segments = F.flatten(F.transform("parts", lambda t: F.array(
        F.struct(F.concat(F.lit(OPEN), t["role"], F.lit(CLOSE)).alias("text"), F.lit(False).alias("learned")),
        F.struct(t["text"].alias("text"), t["learned"].alias("learned")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("learned")),
    )))
    return final.select("conv_id", F.size("parts").cast("long").alias("n_turns"), F.when(F.col("same"), F.col("transcript")).otherwise(transcript("parts")).alias("transcript"), segments.alias("segments"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Counts and checksums of every formatted conversation, all read back from the transcript and its loss mask."""
    formatted = format_chats(turns)
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["learned"]), lambda s: unescape(s["text"])), "")
    read = formatted.select("conv_id", parse(F.col("transcript")).alias("turns"), learned.alias("learned"), F.length("transcript").cast("long").alias("formatted_chars"))
    content = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(content, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars",
    )
