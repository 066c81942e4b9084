"""Chat formatting: conversations of typed content parts as training text.

Every turn is ``<|im_start|>role\\ntext<|im_end|>\\n``.  Texts may contain
anything, the markers included: a backslash after each ``<`` keeps them from
reading as markers and is taken off again on reading.  Everything here is
Spark SQL functions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
#: Tokens that a model's encoder makes of an image tile, a second of audio and a document page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 1024}
PART = "struct<kind:string,text:string,ref:string,units:double>"


def escape(text: Column) -> Column:
    return F.replace(text, F.lit("<"), F.lit("<\\"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def escape_role(role: Column) -> Column:
    """A role on one line; ``%`` and line breaks become ``%25`` and ``%0A``."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def text_part(text: Column) -> Column:
    """The content of a turn that is only text."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("double").alias("units")))


def format_chats(turns: DataFrame, tokens_per_unit: Mapping[str, int] = TOKENS_PER_UNIT,
                 trained_role: str = "assistant") -> DataFrame:
    """One row per conversation, from ``conv_id``, ``turn``, ``role`` and ``parts`` (an array of ``PART``).

    - ``segments``: the formatted text in order, as (text, trained); only what ``trained_role`` says is trained on.
    - ``formatted``: all segments in one string.
    - ``attachments``: (turn, kind, ref, tokens) of each image, audio or document part, in the order of
      their placeholders ``<|image|>``, ``<|audio|>`` and ``<|document|>``; ``tokens`` is what the placeholder expands to.
    - ``attachment_tokens``: the sum of those.

    Turns are ordered by ``turn`` (null first), then role and content; repeated rows stay.  Null roles, parts and
    texts are empty, null units count as 1, and parts of any other kind are text.  Rows without ``conv_id`` form one
    conversation.  Other columns are ignored.  A conversation is one training example and so one row, whatever its length.
    """
    kinds = list(tokens_per_unit)
    per_unit = F.create_map(*[F.lit(x) for item in tokens_per_unit.items() for x in item])
    is_file = lambda p: F.coalesce(p["kind"].isin(kinds), F.lit(False))
    parts = F.coalesce("parts", F.array().cast(f"array<{PART}>"))
    shown = F.transform(parts, lambda p: F.when(is_file(p), F.concat(F.lit("<|"), p["kind"], F.lit("|>")))
                        .otherwise(escape(F.coalesce(p["text"], F.lit("")))))
    files = F.transform(F.filter(parts, is_file), lambda p: F.struct(
        F.col("turn").alias("turn"), p["kind"].alias("kind"), p["ref"].alias("ref"),
        F.ceil(F.coalesce(p["units"], F.lit(1.0)) * per_unit[p["kind"]]).alias("tokens")))
    rows = turns.select("conv_id", F.struct(
        F.col("turn").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
        F.array_join(shown, "").alias("body"), files.alias("files")).alias("t"))
    chats = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    segment = lambda text, trained: F.struct(text.alias("text"), trained.alias("trained"))
    segments = F.flatten(F.transform("t", lambda t: F.array(
        segment(F.concat(F.lit(START), escape_role(t["role"]), F.lit("\n")), F.lit(False)),
        segment(t["body"], t["role"] == trained_role),
        segment(F.lit(END), F.lit(False)))))
    attachments = F.flatten(F.transform("t", lambda t: t["files"]))
    return chats.select("conv_id", segments.alias("segments"), attachments.alias("attachments")).select(
        "conv_id", F.array_join("segments.text", "").alias("formatted"), "segments", "attachments",
        F.aggregate("attachments.tokens", F.lit(0).cast("long"), lambda a, x: a + x).alias("attachment_tokens"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) of each turn, parsed back from formatted text; attachments stay as placeholders."""
    turns = F.split(formatted, r"<\|im_start\|>", -1)
    turns = F.slice(turns, F.lit(2), F.size(turns) - 1)

    def parse(turn):
        role = F.substring_index(turn, "\n", 1)
        body = F.substr(turn, F.length(role) + 2, F.length(turn) - F.length(role) - F.lit(1 + len(END)))
        return F.struct(unescape_role(role).alias("role"), unescape(body).alias("text"))

    return F.transform(turns, parse)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Turns and trained text of each conversation as digests, read back from its formatted form.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.
    """
    chats = format_chats(turns.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["trained"]), lambda s: unescape(s["text"])), "")
    return chats.select("conv_id", read_turns(F.col("formatted")).alias("turns"), loss.alias("loss"),
                        F.length("formatted").cast("long").alias("formatted_chars")) \
        .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
