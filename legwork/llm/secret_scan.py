"""Secrets in whole texts: known forms, and strings that look random.

Random strings are found by the Shannon entropy of a window of 20 characters that slides over each candidate. The
counts of the characters in the window are updated as one enters and one leaves. Hexadecimal strings, mixed
ones and those of letters alone have limits of their own. An allow list spares identifiers that only look random: they are cut out of a candidate,
and what is left is measured, so that a secret beside them is still found.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds in the order in which spans with the same start are listed.
ASSIGN, ACCESS, HEX, RANDOM = "assign", "access", "hex", "random"
KINDS = (ASSIGN, ACCESS, HEX, RANDOM)
PATTERNS = {
    ASSIGN: r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    ACCESS: r"AKIA[A-Z0-9]{16,}",
    HEX: r"[0-9a-f]{24,}",
    # Whole runs of at least 20 characters that hold a digit and a letter, or 20 letters in a row.
    RANDOM: r"(?<![A-Za-z0-9+/_=-])(?:(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])|(?=[A-Za-z+/_=-]*?[A-Za-z]{20}))[A-Za-z0-9+/_=-]{20,}",
}
SHORTEST_VALUE = 6
WINDOW = 20
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
# Least bits a character in a window, for strings of hexadecimal digits, of letters alone and for others. Long names in
# program code are letters alone, too; few of them reach that limit.
HEX_BITS, LETTER_BITS, MIXED_BITS = 3.0, 4.0, 3.8
# Cut out: UUIDs, runs of an ordered alphabet, placeholders with the words after them, and the sample key of 40 characters
# that many manuals print.
ALLOWED = "|".join(
    (
        r"(?<![^/=])[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![^/=])",
        "(?i:0123456789|abcdefghij" + "".join(f"(?:{c}" for c in "klmnopqrstuvwxyz") + ")?" * 16 + ")",
        r"(?<![^=])[A-Za-z0-9+/]{30}EXAMPLEKEY$",
        r"(?i:(?:example|placeholder|your(?=[-_])|xxxx+)(?:[-_]+[a-z]+(?![a-z0-9]))*)",
    )
)
# Paths of several words, and their segments of under 20 characters that are words, perhaps with a number.
PATH = r"(/[A-Za-z_-]+){3,}"
PATH_WORDS = r"(?:^|/)(?![^/]{20})(?:[A-Za-z]*[0-9]{0,3}[-_])*[A-Za-z]*[0-9]{0,3}(?=/|$)"


def _running_sums(lengths: Column) -> Column:
    """The sum of each element and all before it, by doubling the reach of every sum in turn."""
    add = lambda sums, reach: F.transform(sums, lambda n, i: n + F.coalesce(F.get(sums, i - reach), F.lit(0)))
    reaches = F.array(*(F.lit(1 << k) for k in range(31)))
    return F.aggregate(reaches, lengths, lambda sums, reach: F.when(reach < F.size(sums), add(sums, reach)).otherwise(sums))


def _found(gaps: Column, matches: Column) -> Column:
    """Start, end and text of each match, from what lies between the matches; offsets in code points, ends exclusive."""
    # After the last match comes one more gap.
    ends = _running_sums(F.zip_with(gaps, matches, lambda g, m: F.length(g) + F.coalesce(F.length(m), F.lit(0))))
    span = lambda end, m: F.struct((end - F.length(m)).alias("start"), end.alias("end"), m.alias("value"))
    return F.filter(F.zip_with(ends, matches, span), lambda s: s["value"].isNotNull())


def highest_entropy(value: Column) -> Column:
    """The highest entropy, in bits a character, of any window of 20 characters of ``value``."""
    codes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    weight = F.array(*(F.lit(c * math.log2(c) if c else 0.0) for c in range(WINDOW + 2)))
    f = lambda n: F.get(weight, n)

    def slide(a: Column, code: Column) -> Column:
        gone = F.when(F.size(a["last"]) == WINDOW, F.get(a["last"], F.lit(0)))
        enters = F.get(a["counts"], code)
        total = a["total"] - f(enters) + f(enters + 1)
        # The leaving character may be the entering one, whose count is then one higher.
        leaves = F.get(a["counts"], gone) + (gone == code).cast("int")
        total = total + F.coalesce(f(leaves - 1) - f(leaves), F.lit(0.0))
        counts = F.transform(a["counts"], lambda n, i: n + (i == code).cast("int") - F.coalesce((i == gone).cast("int"), F.lit(0)))
        last = F.concat(F.when(gone.isNull(), a["last"]).otherwise(F.slice(a["last"], 2, WINDOW - 1)), F.array(code))
        full = F.size(a["last"]) >= WINDOW - 1
        return F.struct(
            counts.alias("counts"),
            last.alias("last"),
            total.alias("total"),
            F.when(full, F.greatest(a["most"], math.log2(WINDOW) - total / WINDOW)).otherwise(a["most"]).alias("most"),
        )

    start = F.struct(
        F.array_repeat(F.lit(0), len(ALPHABET)).alias("counts"),
        F.array().cast("array<int>").alias("last"),
        F.lit(0.0).alias("total"),
        F.lit(0.0).alias("most"),
    )
    return F.aggregate(codes, start, slide, lambda a: a["most"])


def _of_kind(found: Column, place: int) -> Column:
    """Matches as ``start, kind, end, value``; none for null. Only random strings keep their value, as they are still to be measured."""
    value = lambda s: s["value"] if KINDS[place] == RANDOM else F.lit(None).cast("string")
    one = lambda s: F.struct(s["start"].alias("start"), F.lit(place).alias("kind"), s["end"].alias("end"), value(s).alias("value"))
    return F.coalesce(F.transform(found, one), F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>"))


def _looks_random(value: Column) -> Column:
    """Whether any part of ``value`` that the allow list leaves is of high entropy."""
    rest = F.regexp_replace(value, ALLOWED, " ")
    rest = F.when(value.rlike(PATH), F.regexp_replace(rest, PATH_WORDS, " ")).otherwise(rest)
    parts = F.transform(F.split(rest, "/* +/*"), lambda p: F.when(p.rlike("[0-9]"), F.array(p)).otherwise(F.split(p, "[^A-Za-z]+")))
    limit = lambda p: F.when(~p.rlike("[0-9]"), LETTER_BITS).when(p.rlike("^[0-9a-fA-F]+$"), HEX_BITS).otherwise(MIXED_BITS)
    measured = lambda p: (F.length(p) >= WINDOW) & p.rlike("[A-Za-z]")
    return F.exists(F.flatten(parts), lambda p: F.when(measured(p), highest_entropy(p) >= limit(p)).otherwise(False))


def secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` for every row: ``start, kind (its place in KINDS), end`` of each secret, in that order.

    Texts are searched whole; a null text has no secrets, and other columns are ignored. Matches of one kind don't
    overlap. An assignment counts with a value of 6 characters or more; random strings are added where no other
    kind has the same span.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    for kind, pattern in PATTERNS.items():
        hit = F.col("text").rlike(pattern)
        rows = rows.withColumn(f"_{kind}", F.when(hit, F.regexp_extract_all("text", F.lit(pattern), F.lit(0))))
    for kind, pattern in PATTERNS.items():
        rows = rows.withColumn(f"_{kind}_gaps", F.when(F.col(f"_{kind}").isNotNull(), F.split("text", pattern)))
    for kind in KINDS:
        rows = rows.withColumn(f"_{kind}", _found(F.col(f"_{kind}_gaps"), F.col(f"_{kind}"))).drop(f"_{kind}_gaps")
    value = lambda s: F.regexp_extract(s["value"], PATTERNS[ASSIGN], 2)
    rows = rows.withColumn(f"_{ASSIGN}", F.filter(f"_{ASSIGN}", lambda s: F.length(value(s)) >= SHORTEST_VALUE))
    spans = [_of_kind(F.col(f"_{kind}"), place) for place, kind in enumerate(KINDS)]
    rows = rows.select("doc_id", F.array_sort(F.concat(*spans)).alias("_all"))
    # Matches of one kind don't overlap, so those that start where a random string does come right before it.
    before = lambda i: F.array(*(F.get("_all", i - k) for k in range(1, len(KINDS))))
    same = lambda s, k: F.coalesce((k["start"] == s["start"]) & (k["end"] == s["end"]), F.lit(False))
    new = lambda s, i: ~F.exists(before(i), lambda k: same(s, k)) & _looks_random(s["value"])
    kept = F.filter("_all", lambda s, i: (s["kind"] != KINDS.index(RANDOM)) | new(s, i))
    return rows.select("doc_id", F.transform(kept, lambda s: s.dropFields("value")).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    one = lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(spans, one), ",")
