"""Quality rules on whole texts, tried in the order that rejects most for its cost.

A few measures are taken of every text; a text that fails on them is out. The others go through a
cascade: each rule's running time and the share of texts that it rejects are measured on a sample, and the rules are
joined by OR, most rejections for their cost first. Spark stops at the first that holds, so most rejected texts
never reach the costly rules. The order changes no verdict.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwork.llm.frames import settled, words

WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """``rejects`` is a condition on the columns that ``measured`` adds and on ``text``."""

    name: str
    rejects: Column


def default_rules() -> list[Rule]:
    """Limits that running prose in European languages keeps with a wide margin."""
    n, text = F.col("n_words"), F.col("_text")
    share = lambda pattern: F.regexp_count(text, F.lit(pattern))
    return [
        Rule("many symbols", F.col("n_symbols") * 10 > n),
        Rule("very short or long words", (F.col("word_chars") < 2 * n) | (F.col("word_chars") > 15 * n)),
        Rule("mostly repeated lines", F.col("n_dup_lines") * 2 > F.col("n_lines")),
        Rule("mostly capitals", 2 * share("[A-Z]") > F.col("word_chars")),
        Rule("words without letters", 20 * share(r"(?<![^ \t-\r])[^\p{L} \t-\r]+(?![^ \t-\r])") > 9 * n),
        Rule("words repeated in a row", 5 * share(r"(?<![^ \t-\r])([^ \t-\r]+) \1(?![^ \t-\r])") > n),
    ]


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) as ``doc_id``, ``_text`` and the measures of each whole text.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (``#*$%&|<>``), ``n_lines`` (lines with a word),
    ``n_dup_lines`` (those equal to an earlier one) and ``n_repeat_words`` (words in runs of 5 that the text has
    twice or more). A null text counts as an empty one. Runs are compared by a 64-bit hash.
    """
    w, hashes, runs = F.col("_words"), F.col("_hashes"), F.col("_runs")
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("_text"))
    rows = rows.withColumn("_words", words(F.col("_text")))
    rows = rows.withColumn("_lines", F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[^ \t-\r]")))
    run_hash = lambda x, i: F.xxhash64(x, *(F.get(w, i + k) for k in range(1, WINDOW)))
    starts = F.slice(w, F.lit(1), F.greatest(F.lit(0), F.size(w) - (WINDOW - 1)))
    rows = rows.withColumn("_hashes", F.transform(starts, run_hash))
    # Only texts with a repeated run sort their hashes; equal ones are then neighbours.
    repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
    rows = rows.withColumn(
        "_runs", F.when(repeats, F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at")))))
    )
    twice = F.filter(runs, lambda r, i: (r["h"] == F.get(runs, i - 1)["h"]).eqNullSafe(True) | (r["h"] == F.get(runs, i + 1)["h"]).eqNullSafe(True))
    covered = F.aggregate(
        F.array_sort(F.transform(twice, lambda r: r["at"])),
        F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda a, at: F.struct((a["n"] + F.least(F.lit(WINDOW), at - a["last"])).alias("n"), at.alias("last")),
        lambda a: a["n"],
    )
    return rows.select(
        "doc_id",
        "_text",
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("_text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def base_failed() -> Column:
    """Whether the measures alone reject a text: under 10 words, or over a fifth of them in repeated runs."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def cascade(docs: DataFrame, rules: list[Rule], sample_rows: int = 2000) -> list[Rule]:
    """``rules`` in the order of rejections per second, both measured on about ``sample_rows`` documents.

    Rules that reject nothing in the sample come last, the fastest first.
    """
    share = min(1.0, sample_rows / max(1, docs.count()))
    sample = settled(measured(docs.sample(share, seed=3)))

    def trial(condition: Column) -> tuple[float, int]:
        best = float("inf")
        for _ in range(2):
            start = time.perf_counter()
            rejected = sample.agg(F.count_if(condition)).first()[0]
            best = min(best, time.perf_counter() - start)
        return best, rejected

    idle, _ = trial(F.lit(False))
    rank = {}
    for rule in rules:
        seconds, rejected = trial(rule.rejects)
        cost = max(1e-3, seconds - idle)
        rank[rule.name] = (-rejected / cost, cost)
    return sorted(rules, key=lambda r: rank[r.name])


def judged(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """The measures of every document with ``base_failed`` and ``kept``; other columns of ``docs`` are ignored."""
    rejected = base_failed()
    for rule in cascade(docs, default_rules() if rules is None else rules):
        rejected = rejected | rule.rejects
    return measured(docs).select("*", base_failed().alias("base_failed"), (~rejected).alias("kept")).drop("_text")
