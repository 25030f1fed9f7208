"""Line-first cleaning: drop bad lines, then reject documents that lost too much.

Every line of a document is judged on its own by three rules: punctuation (too
many signs other than normal punctuation), navigation (menus and tables, items between
separators) and boilerplate (short licence, cookie or account notices). Lines
that fail are removed. A document is rejected when the removed lines held too
large a share of its text, or when the base measures already rule it out: too
few words, or mostly repeated three-word windows.

All of it is built-in column functions on one row at a time: no shuffle, and a
task holds one document's words at most.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editflow.llm.tables import WORD

#: Everything but the symbols that the base measures count.
NO_SYMBOLS = r"[^#*$%&|<>]+"
#: Everything but ASCII signs. Quotation marks, brackets and sentence marks count as signs only in rows of equal ones.
NO_SIGNS = r"""\P{Punct}+|(["'().,;:-])(?!\1{3})|(?<![!?])[!?](?![!?])"""
#: Everything but the separators of menus, paths and tables.
NO_SEPARATORS = "[^|>]+"
#: Phrases of notices that are not part of a page's text, in lower case.
NOTICES = ("all rights reserved", "licensed under", "privacy policy", "cookie policy", "accept cookies",
           "terms of use", "terms of service", "enable javascript", "sign in", "log in", "sign up", "subscribe to")
#: What stands around these phrases in a notice, as patterns.
NOTICE_WORDS = (r"licensed under(?: \S+){0,6}? licen[cs]e", r"licensed under cc \S+", r"version [\d.]+", r"\d[\d.]*", "this work is",
                "copyright", "cookies?", "this (?:web)?site uses", "by (?:using|continuing)", "you (?:agree|accept)",
                "please", "here", "now", "to", "or", "our", "your", "continue", "register", "account",
                "newsletter", "password", "contact(?: us)?", "home", "help", "about(?: us)?")


def whole_words(patterns: tuple[str, ...]) -> str:
    """A pattern for any of these where no letter or digit touches it."""
    return rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(patterns)})(?![\p{{L}}\p{{N}}])"


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules and of the verdict.

    ``punctuation_share``: most signs per character, not counting normal punctuation.
    ``separators``: least number of separators that marks navigation.
    ``notice_chars``: longest line that counts as a notice.
    ``lost_share``: most of a document's characters that its removed lines may hold.
    ``min_words``, ``repeat_percent``: the base limits.
    """

    punctuation_share: float = 0.12
    separators: int = 3
    notice_chars: int = 300
    lost_share: float = 0.3
    min_words: int = 50
    repeat_percent: int = 50


def line_fails(line: Column, rules: LineRules) -> Column:
    """True where a line breaks one of the three rules."""
    # The one-element array binds the signs of the line to a name, so that they are found once.
    signs = F.regexp_replace(line, NO_SIGNS, "")
    by_signs = F.exists(F.array(signs), lambda s: (
        (F.char_length(s) >= rules.separators)
        & ((F.char_length(s) > rules.punctuation_share * F.char_length(line))
           | (F.char_length(F.regexp_replace(s, NO_SEPARATORS, "")) >= rules.separators))))
    # A phrase of a notice may stand in any sentence; in a notice little else does.
    other = F.regexp_replace(F.lower(line), whole_words(NOTICE_WORDS + NOTICES) + r"|[\s\p{Punct}]+", "")
    letters = F.regexp_replace(line, r"[\s\p{Punct}]+", "")
    notice = ((F.char_length(line) <= rules.notice_chars) & F.lower(line).rlike(whole_words(NOTICES))
              & (2 * F.char_length(other) < F.char_length(letters)))
    return by_signs | notice


def repeated_words(words: Column, windows: Column) -> Column:
    """How many words lie in a three-word window found twice or more.

    ``windows`` are the hashes of the windows by start. Sorted with their starts,
    equal windows are neighbours; each start then adds the words up to the next
    start, three at most.
    """
    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    starts = F.transform(
        F.array(ordered),
        lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, j: F.coalesce(F.get(s, j - 1)["h"] == x["h"], F.lit(False))
                     | F.coalesce(F.get(s, j + 1)["h"] == x["h"], F.lit(False))),
            lambda x: x["i"])))
    steps = F.transform(F.get(starts, F.lit(0)), lambda x: x)
    covered = F.transform(F.array(steps), lambda s: F.aggregate(
        F.transform(s, lambda x, j: F.coalesce(F.least(F.get(s, j + 1) - x, F.lit(3)), F.lit(3))),
        F.lit(0), lambda total, x: total + x))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(F.get(covered, F.lit(0)))


def judged(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """``docs`` as column ``doc`` (a struct, so that no name can clash) with measures and verdict.

    A null text counts as empty and is rejected, as is any text below the least
    number of words. Repeated rows are judged each for itself.
    Columns: doc, cleaned (the text without its failed lines), n_words,
    word_chars, n_symbols, n_dup_lines, n_repeat_words, chars, lost_chars, base_failed, kept.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = (docs.select(F.struct("*").alias("doc"), text.alias("t"))
             .select("doc", "t", F.regexp_extract_all("t", F.lit(WORD), F.lit(0)).alias("words"),
                     F.split("t", "\n").alias("lines")))
    windows = F.when(F.size("words") >= 3, F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("words") - 3, F.lit(0))),
        lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)))
        ).otherwise(F.array().cast("array<bigint>"))
    spoken = F.filter("lines", lambda line: line.rlike(WORD))
    parts = split.select(
        "doc", "t", "words", windows.alias("windows"), spoken.alias("spoken"),
        F.filter("lines", lambda line: ~line_fails(line, rules)).alias("good"))
    # A generated row is computed once; the optimizer would repeat plain columns in every filter on them.
    measured = parts.select(F.inline(F.array(F.struct(
        "doc", F.array_join("good", "\n").alias("cleaned"),
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace("t", NO_SYMBOLS, "")).cast("long").alias("n_symbols"),
        F.char_length("t").cast("long").alias("chars"),
        (F.size("spoken") - F.size(F.array_distinct("spoken"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words"), F.col("windows")).cast("long").alias("n_repeat_words")))))
    lost = F.col("chars") - F.char_length("cleaned")
    base = ((F.col("n_words") < rules.min_words)
            | (100 * F.col("n_repeat_words") > rules.repeat_percent * F.col("n_words")))
    return (measured.withColumns({"lost_chars": lost, "base_failed": base})
            .withColumn("kept", ~F.col("base_failed")
                        & (F.col("lost_chars") <= rules.lost_share * F.col("chars"))))


def clean_documents(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """The kept documents with their failed lines removed, in the columns of ``docs``.

    ``n_chars``, where there is such a column, follows the cleaned text.
    """
    columns = {c: F.col("doc")[c] for c in docs.columns} | {"text": F.col("cleaned")}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.char_length("cleaned").cast(docs.schema["n_chars"].dataType)
    return judged(docs, rules).where("kept").select(*(c.alias(name) for name, c in columns.items()))
