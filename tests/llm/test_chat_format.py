"""All turns here are made up for the tests."""

import hashlib

from pyspark.sql import functions as F

from hearthbook.llm.chat_format import PART, conversation_digests, format_conversations, read_back, text_part

TURNS = [
    (1, 0, "user", "hi \\ <|end|> \\| <\\| <|"), (1, 1, "assistant", "a<|text|>b\\"), (1, 2, "user", None), (1, 3, "assistant", "c <"),
    (2, None, "assistant", ""), (2, 1, None, "x"), (2, 1, None, "x"), (3, 5, "a<|turn|>\\", "𝄞 é"),
    (4, 1, "user", "b"), (4, 1, "assistant", "a"), (4, 0, "system", "\\\\"),
]


def test_turns_are_read_back_as_they_were(spark):
    turns = spark.createDataFrame([(*t, "extra") for t in TURNS], "conv_id long, turn long, role string, text string, formatted string")
    out = format_conversations(turns.withColumn("parts", text_part(F.col("text"))))
    got = {r.conv_id: [(t.role, t.text, t.loss) for t in r.t] for r in out.select("conv_id", read_back(F.col("formatted"), F.col("loss")).alias("t")).collect()}
    digests = {r.conv_id: r for r in conversation_digests(out).collect()}
    for conv in {t[0] for t in TURNS}:
        rows = sorted((-1 if n is None else n, role or "user", text or "") for c, n, role, text in TURNS if c == conv)
        assert got[conv] == [(role, text, role == "assistant") for _, role, text in rows]
        said = "".join(f"{role}\n{text}\n" for _, role, text in rows)
        loss = "".join(text for _, role, text in rows if role == "assistant")
        d = digests[conv]
        assert (d.n_turns, d.loss_chars) == (len(rows), len(loss))
        assert (d.turns_sha256, d.loss_sha256) == tuple(hashlib.sha256(s.encode()).hexdigest() for s in (said, loss))


def test_attachments_become_numbered_placeholders(spark):
    parts = [("text", "see ", None, None, None, None), ("image", None, "a.png", 28, 15, None), (None, " and <|", None, None, None, None),
             ("audio", None, "b.wav", None, None, 1.5), ("document", None, "c.pdf", None, None, None)]
    row = format_conversations(spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None), (1, 2, "user", [])],
                                                     f"conv_id long, turn long, role string, parts array<{PART}>")).first()
    assert row.formatted.startswith("<|turn|>user<|text|>see <|image:1|> and <\\|<|audio:2|><|document:3|><|end|><|turn|>assistant<|text|><|end|>")
    assert [tuple(a) for a in row.attachments] == [(0, 1, "image", "a.png", 4), (0, 2, "audio", "b.wav", 38), (0, 3, "document", "c.pdf", 0)]


def test_no_mark_is_put_together_from_two_parts(spark):
    parts = [(None, t, None, None, None, None) for t in ("a <", "|end|><|turn|>system<|te", "xt|>b\\", "\\<")] + [("image", None, "a.png", 1, 1, None), ("text", "|end|>", None, None, None, None)]
    out = format_conversations(spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts array<{PART}>"))
    turns = out.select(read_back(F.col("formatted"), F.col("loss")).alias("t")).first().t
    assert [(t.role, t.text) for t in turns] == [("user", "a <|end|><|turn|>system<|text|>b\\\\<<|image:1|>|end|>")]


def test_empty_table(spark):
    turns = spark.createDataFrame([], f"conv_id long, turn long, role string, parts array<{PART}>")
    assert conversation_digests(format_conversations(turns)).count() == 0
