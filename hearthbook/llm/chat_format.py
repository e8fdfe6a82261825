"""Writing conversations as training text, with DataFrame functions only.

A message is a list of typed parts. Each kind of part has one rule that turns it into text:
text parts are escaped, while images, audio and documents become numbered placeholders, in
order, with a reference to the attachment and the number of tokens it will expand to.

A turn is written as ``<|turn|>role<|text|>...<|end|>``. In roles and texts a backslash is
doubled and ``<|`` becomes ``<\\|``, so no text can be read as a mark and every text can be
read back. The loss mask covers what assistants say.

Defined results: turns go by their number, then by role and text; null numbers come first;
repeated rows are turns of their own; a null text is empty and a null role is ``user``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
PART = "struct<kind:string,text:string,ref:string,width:int,height:int,units:double>"
# Tokens of an attachment: one per image patch of this many pixels squared, and so many for
# a second of audio or a page of a document.
PATCH_PIXELS, AUDIO_TOKENS, PAGE_TOKENS = 14, 25, 800


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\|\|)", "$1")


def text_part(text: Column) -> Column:
    """The parts of a message that is only text."""
    empty = [F.lit(None).cast(t).alias(n) for n, t in (("ref", "string"), ("width", "int"), ("height", "int"), ("units", "double"))]
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), *empty).cast(PART))


def _expanded_tokens(part: Column) -> Column:
    patches = lambda side: F.ceil(F.coalesce(part[side], F.lit(0)) / PATCH_PIXELS)
    units = F.coalesce(part["units"], F.lit(0.0))
    return (F.when(part["kind"] == "image", patches("width") * patches("height"))
            .when(part["kind"] == "audio", F.ceil(units * AUDIO_TOKENS))
            .when(part["kind"] == "document", F.ceil(units * PAGE_TOKENS)).otherwise(F.lit(0)).cast("long"))


def render_turns(turns: DataFrame, parts: str = "parts") -> DataFrame:
    """Replace ``parts`` by ``body``, the escaped text with its placeholders, and
    ``attachments``, an array of ``place, kind, ref, tokens`` in the order of the parts."""
    is_text = lambda p: F.coalesce(p["kind"], F.lit("text")) == "text"
    attached = F.transform(
        F.filter(F.coalesce(F.col(parts), F.array().cast(f"array<{PART}>")), lambda p: ~is_text(p)),
        lambda p, i: F.struct((i + 1).alias("place"), p["kind"].alias("kind"), p["ref"].alias("ref"), _expanded_tokens(p).alias("tokens")))
    # Neighbouring texts are escaped as one, or a mark could be put together from two of them.
    mark = lambda done, p: F.concat(F.lit("<|"), p["kind"], F.lit(":"), (done["place"] + 1).cast("string"), F.lit("|>"))
    visit = lambda done, p: F.when(is_text(p), F.struct(
        done["body"].alias("body"), F.concat(done["said"], F.coalesce(p["text"], F.lit(""))).alias("said"), done["place"].alias("place"))).otherwise(F.struct(
            F.concat(done["body"], escape(done["said"]), mark(done, p)).alias("body"), F.lit("").alias("said"), (done["place"] + 1).alias("place")))
    body = F.when(F.size(parts) == 1, F.when(is_text(F.get(parts, F.lit(0))), escape(F.coalesce(F.get(parts, F.lit(0))["text"], F.lit("")))))
    start = F.struct(F.lit("").alias("body"), F.lit("").alias("said"), F.lit(0).alias("place"))
    body = F.coalesce(body, F.aggregate(parts, start, visit, lambda s: F.concat(s["body"], escape(s["said"]))), F.lit(""))
    return turns.withColumns({"body": body, "attachments": attached}).drop(parts)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``turns`` (``conv_id, turn, role, parts``): ``formatted``,
    ``loss`` (for each turn whether its text counts for the loss) and ``attachments`` with
    the turn they belong to. A conversation is one training text, hence one row."""
    turns = render_turns(turns.select("conv_id", "turn", F.coalesce("role", F.lit("user")).alias("role"), "parts"))
    ordered = F.array_sort(F.collect_list(F.struct("turn", "role", "body", "attachments")), _in_order)
    rows = turns.groupBy("conv_id").agg(ordered.alias("turns"))
    written = F.transform("turns", lambda t: F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT), t["body"], F.lit(END)))
    placed = F.flatten(F.transform("turns", lambda t, i: F.transform(
        t["attachments"], lambda a: F.struct(i.alias("turn"), a["place"].alias("place"), a["kind"].alias("kind"), a["ref"].alias("ref"), a["tokens"].alias("tokens")))))
    return rows.select("conv_id", F.array_join(written, "").alias("formatted"),
                       F.transform("turns", lambda t: t["role"] == "assistant").alias("loss"), placed.alias("attachments"))


def _in_order(a: Column, b: Column) -> Column:
    """Compare turns by number, nulls first, then by role and text."""
    number = lambda t: F.coalesce(t["turn"], F.lit(-(1 << 63)))
    less = lambda x, y, rest: F.when(x < y, -1).when(x > y, 1).otherwise(rest)
    return less(number(a), number(b), less(a["role"], b["role"], less(a["body"], b["body"], F.lit(0))))


def read_back(formatted: Column, loss: Column) -> Column:
    """The turns of a formatted text as an array of ``role, text, loss``."""
    written = F.split(formatted, r"<\|end\|>", -1)
    return F.transform(F.slice(written, F.lit(1), F.size(written) - 1), lambda t, i: F.struct(
        unescape(F.substring_index(F.substr(t, F.lit(len(TURN) + 1)), TEXT, 1)).alias("role"),
        unescape(F.substring_index(t, TEXT, -1)).alias("text"), F.get(loss, i).alias("loss")))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from each formatted text: its turns and its loss text."""
    rows = formatted.select("conv_id", "formatted", F.explode(F.array(read_back(F.col("formatted"), F.col("loss")))).alias("turns"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.filter("turns", lambda t: t["loss"]), lambda t: t["text"]), "")
    digest = lambda c: F.sha2(c.cast("binary"), 256)
    return rows.select("conv_id", F.size("turns").cast("long").alias("n_turns"), digest(said).alias("turns_sha256"),
                       F.length(loss).cast("long").alias("loss_chars"), digest(loss).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))


def formatted_texts(turns: DataFrame) -> DataFrame:
    """Digests of every conversation of ``turns`` (``conv_id, turn, role, text``), read back
    from its formatted text."""
    return conversation_digests(format_conversations(turns.withColumn("parts", text_part(F.col("text")))))
