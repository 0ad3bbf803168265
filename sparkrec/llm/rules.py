"""Quality rules on text: a table of thresholds, compiled into one projection of built-in functions.

Each rule bounds one measure of the whole text. Measures and rules are plain data: callers may pass their own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.llm.digests import WHITE_SPACE
from sparkrec.llm.tables import read

SYMBOLS = "#*$%&|<>"
#: Words in a window that counts as repeated when it is found again.
WINDOW = 8

#: Frequent function words, in lower case, of English, German, French and Spanish.
STOP_WORDS = [
    "the", "and", "of", "to", "in", "that", "with", "is", "are", "for",
    "der", "die", "das", "und", "ist", "von", "mit", "den", "nicht", "ein", "zu", "auf", "sich", "für",
    "le", "la", "les", "et", "des", "est", "que", "une", "pour", "dans",
    "el", "los", "de", "en", "y", "por", "del", "un", "para", "no",
]


@dataclass(frozen=True)
class Rule:
    """A text passes if the measure is within the bounds. ``base`` rules are those that no other rule can outweigh."""

    measure: str
    least: float | None = None
    most: float | None = None
    base: bool = False

    def failed(self) -> Column:
        low = F.lit(False) if self.least is None else F.col(self.measure) < self.least
        return low if self.most is None else low | (F.col(self.measure) > self.most)


RULES = (
    Rule("n_words", least=20, base=True),
    Rule("repeated_share", most=0.3, base=True),
    Rule("word_length", least=2, most=12),
    Rule("symbol_share", most=0.1),
    Rule("digit_share", most=0.3),
    Rule("n_stop_words", least=2),
    Rule("duplicate_line_share", most=0.5),
)


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.translate(text, WHITE_SPACE, " " * len(WHITE_SPACE)), " "), "")


def windows(words: Column) -> Column:
    """A hash of each run of ``WINDOW`` words, from the hashes of the words."""
    def runs(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
        made = F.transform(starts, lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(WINDOW))))
        return F.when(F.size(hashes) >= WINDOW, made).otherwise(F.array().cast("array<bigint>"))

    return _once(F.transform(words, lambda w: F.xxhash64(w)), runs)


def words_repeated(hashes: Column) -> Column:
    """Words that lie in a window found at least twice, by the windows' hashes.

    Sorted by hash, equal windows are neighbours. Sorted again by place, each adds the words up to the next one.
    """
    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))

    def places(order: Column) -> Column:
        same = F.filter(order, lambda x, i: F.coalesce(F.get(order, i - 1)["hash"] == x["hash"], F.lit(False))
                        | F.coalesce(F.get(order, i + 1)["hash"] == x["hash"], F.lit(False)))
        return F.sort_array(F.transform(same, lambda x: x["at"]))

    def covered(at: Column) -> Column:
        new = F.transform(at, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW))))
        return F.aggregate(new, F.lit(0).cast("long"), lambda total, n: total + n)

    count = _once(_once(placed, places), covered)
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(count)


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value computed once: inside a lambda, a plain expression is computed for each element."""
    return F.transform(F.array(value), use)[0]


def measure(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the measures of every whole text. A null text counts as empty; shares of nothing are 0."""
    text, words = F.col("text"), F.col("words")
    rows = df.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn("words", words_of(text))
    rows = rows.withColumns({"hashes": windows(words),
                             "lines": F.filter(F.split("text", "\n"), lambda line: F.trim(F.translate(line, WHITE_SPACE, "")) != "")})

    def size(array: Column) -> Column:
        return F.size(array).cast("long")

    counted = rows.select(
        id_col, size(words).alias("n_words"), F.length(F.translate(text, WHITE_SPACE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (size(F.col("lines")) - size(F.array_distinct("lines"))).alias("n_dup_lines"),
        words_repeated(F.col("hashes")).alias("n_repeat_words"), size(F.col("lines")).alias("n_lines"),
        size(F.filter(words, lambda w: w.isin(STOP_WORDS))).alias("n_stop_words"),
        (F.length(text) - F.length(F.translate(text, "0123456789", ""))).cast("long").alias("n_digits"))

    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))

    return counted.withColumns({"word_length": share("word_chars", "n_words"), "symbol_share": share("n_symbols", "word_chars"),
                                "digit_share": share("n_digits", "word_chars"),
                                "repeated_share": share("n_repeat_words", "n_words"),
                                "duplicate_line_share": share("n_dup_lines", "n_lines")})


def apply_rules(df: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``measure`` with ``failed`` (names of the measures out of bounds), ``base_failed`` and ``kept``.

    Every row gives one row, repeated ones too.
    """
    failed = F.filter(F.array(*(F.when(rule.failed(), F.lit(rule.measure)) for rule in rules)), lambda x: x.isNotNull())
    base = F.lit(False)
    for rule in rules:
        base = base | rule.failed() if rule.base else base
    judged = measure(df, id_col, text_col).withColumns({"failed": failed.cast("array<string>"), "base_failed": base})
    return judged.withColumn("kept", F.size("failed") == 0)


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents of the corpus the quality rules keep, with the counts behind it."""
    return apply_rules(read(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed")
