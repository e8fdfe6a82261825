"""Finding credentials in texts with DataFrame functions only.

Fixed forms come first: assignments to a secret's name, access key ids and long
hexadecimal runs. Then every long run of one character class is scanned with a sliding
window whose Shannon entropy is kept up to date: one character enters, one leaves, and only
their two counts change. A run counts as a secret when its most random window reaches
the class's threshold, unless the allow list knows it or it holds no digit.

Defined results: a null or empty text has no spans; repeated rows and other columns stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.llm.spans import SPAN, SPANS

KINDS = ("assign", "access", "hex", "random_hex", "random_base64")
ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX_RUN = r"[0-9a-f]{32,}"
WINDOW = 20
# Character classes: the run that makes a candidate, and the bits a character from which
# a window of it counts as random.
CLASSES = {"random_hex": (r"[0-9a-fA-F]{20,}", 3.2), "random_base64": (r"[A-Za-z0-9+/]{20,}", 3.9)}
# Random-looking strings that are no secrets: placeholders, alphabets, digests by name.
ALLOWED = r"(?i)example|placeholder|0123456789|abcdefghij|^sha(1|256|384|512)|^md5"


def matches(text: Column, pattern: str, kind: str) -> Column:
    """Leftmost non-overlapping matches as structs of ``start, rank, kind, end, text``.

    The pieces between the matches and the matches themselves add up to the text, which
    gives the positions without a user-defined function."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("hit"))
    item = f"struct<start:int,rank:int,kind:string,end:int,text:string>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{item}>").alias("out"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.coalesce(F.length(pair["hit"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"), pair["hit"].alias("text"))
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(span.cast(item))).alias("out"))

    spans = F.aggregate(pairs, start, step, lambda s: F.filter(s["out"], lambda x: x["text"].isNotNull()))
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(f"array<{item}>"))


def window_entropy(text: Column, window: int = WINDOW) -> Column:
    """The greatest Shannon entropy, in bits a character, of any ``window`` characters of
    an ASCII text. ``weigh[c]`` is c * log2(c), the share of a character seen c times."""
    weigh = F.expr(f"transform(sequence(0, {window}), c -> if(c = 0, 0D, c * log2(c)))")
    code = lambda i: F.ascii(F.substring(text, i, F.lit(1)))
    start = F.struct(F.array_repeat(F.lit(0), 128).alias("seen"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("best"))

    def step(state: Column, i: Column) -> Column:
        enters = code(i)
        leaves = F.when(i > window, code(i - window)).otherwise(F.lit(-1))
        more = F.get(state["seen"], enters)
        less = F.when(leaves >= 0, F.get(state["seen"], F.greatest(leaves, F.lit(0)))).otherwise(F.lit(0))
        change = F.get(weigh, more + 1) - F.get(weigh, more) - F.get(weigh, less) + F.get(weigh, F.greatest(less - 1, F.lit(0)))
        total = state["sum"] + F.when(enters == leaves, F.lit(0.0)).otherwise(change)
        seen = F.transform(state["seen"], lambda n, k: n + (k == enters).cast("int") - (k == leaves).cast("int"))
        best = F.when(i >= window, F.greatest(state["best"], F.log2(F.lit(float(window))) - total / window)).otherwise(state["best"])
        return F.struct(seen.alias("seen"), total.alias("sum"), best.alias("best"))

    return F.aggregate(F.sequence(F.lit(1), F.length(text)), start, step, lambda s: s["best"])


def find_secrets(df: DataFrame, text: str = "text", output: str = "spans", allowed: str = ALLOWED) -> DataFrame:
    """Add ``output``, the secrets of ``text``: the fixed forms and the random runs."""
    column = F.coalesce(F.col(text), F.lit(""))
    assigned = F.filter(matches(column, ASSIGNMENT, "assign"),
                        lambda s: F.length(F.regexp_extract(s["text"], ASSIGNMENT, 2)) >= 8)
    found = [assigned, matches(column, ACCESS_KEY, "access"), matches(column, HEX_RUN, "hex")]
    for kind, (run, bits) in CLASSES.items():
        found.append(F.filter(matches(column, run, kind), lambda s, bits=bits: s["text"].rlike("[0-9]") & s["text"].rlike("[A-Za-z]")
                              & ~s["text"].rlike(allowed) & (window_entropy(s["text"]) >= bits)))
    spans = F.transform(F.array_sort(F.concat(*found)), lambda s: F.struct(*(s[f.name].alias(f.name) for f in SPAN)))
    return df.withColumn(output, spans.cast(SPANS))
