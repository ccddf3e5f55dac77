"""Quality rules for text: a table of thresholds, compiled into one projection.

Every measure is a built-in column expression over the whole text, so the rules run
inside Spark's own operators. A null text has no words. Repeated rows are judged alike,
ids may be null, and other columns stay as they are, except those named like an output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = """
    the of and to in that is was with for on are by as at or this
    le la les de des et un une en que est pour dans qui pas sur par au du
    der die das und den von zu mit ist im für auf ein eine nicht dem als
    el los las y del por con para una se es al lo como más su
""".split()


@dataclass(frozen=True)
class Rule:
    """A text passes if the measure lies between low and high, both included."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


RULES = (
    Rule("length", "n_words", 50),
    Rule("word_length", "mean_word_chars", 2.5, 12),
    Rule("symbols", "symbols_per_word", None, 0.1),
    Rule("stop_words", "stop_word_share", 0.02, None),
    Rule("repeated_lines", "dup_line_share", None, 0.3),
    Rule("repeated_words", "repeat_word_share", None, 0.5),
    Rule("shouting", "upper_share", None, 0.5),
    Rule("bullets", "bullet_line_share", None, 0.9),
    Rule("ellipses", "ellipsis_line_share", None, 0.3),
)
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _bound(value: Column, body) -> Column:
    """body(value), with the value worked out once."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """How many words lie in a run of three words that the text holds twice or more."""
    starts = F.sequence(F.lit(0), F.size(words) - 3)
    hashes = F.transform(starts, lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2]))
    runs = F.transform(starts, lambda i: F.struct(
        F.concat_ws(" ", words[i], words[i + 1], words[i + 2]).alias("run"), i.alias("at")))

    def covered(a: Column, b: Column) -> Column:
        return F.when(a["run"] == b["run"], F.array(*[x["at"] + k for x in (a, b) for k in range(3)]))

    pairs = _bound(F.sort_array(runs), lambda s: F.zip_with(
        F.slice(s, 1, F.size(s) - 1), F.slice(s, 2, F.size(s) - 1), covered))
    exact = F.size(F.array_distinct(F.flatten(F.filter(pairs, lambda x: x.isNotNull()))))
    # Equal runs have equal hashes, so texts without equal hashes need no comparison.
    none = _bound(hashes, lambda h: F.size(F.array_distinct(h)) == F.size(h))
    return F.when(F.size(words) < 4, 0).when(none, 0).otherwise(exact)


def measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """docs with the counts and ratios that rules may name."""
    whole = F.coalesce(F.col(text), F.lit(""))
    split = docs.withColumns({
        "_words": F.filter(F.split(whole, "[ \\t-\\r]+"), lambda w: w != ""),
        "_lines": F.filter(F.split(whole, "\n"), lambda x: _without(x, BLANKS) != ""),
    })
    words, lines = F.col("_words"), F.col("_lines")
    bare = _without(whole, BLANKS)
    counted = split.withColumns({
        "n_words": F.size(words).cast("long"),
        "word_chars": F.char_length(bare).cast("long"),
        "n_symbols": (F.char_length(whole) - F.char_length(_without(whole, SYMBOLS))).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_repeat_words": _bound(words, _repeated_words).cast("long"),
        "_stop": F.size(F.filter(words, lambda w: w.isin([*STOP_WORDS, *map(str.capitalize, STOP_WORDS)]))),
        "_upper": F.char_length(F.regexp_replace(whole, "[^\\p{Lu}]+", "")),
        "_bullets": F.size(F.filter(lines, lambda x: F.substring(F.ltrim(x), 1, 1).isin("-", "*", "•"))),
        "_dots": F.size(F.filter(lines, lambda x: F.rtrim(x).endswith("...") | F.rtrim(x).endswith("…"))),
        "_n_lines": F.size(lines),
    })

    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0)).cast("double")

    return counted.withColumns({
        "mean_word_chars": share("word_chars", "n_words"),
        "symbols_per_word": share("n_symbols", "n_words"),
        "stop_word_share": share("_stop", "n_words"),
        "dup_line_share": share("n_dup_lines", "_n_lines"),
        "repeat_word_share": share("n_repeat_words", "n_words"),
        "upper_share": share("_upper", "word_chars"),
        "bullet_line_share": share("_bullets", "_n_lines"),
        "ellipsis_line_share": share("_dots", "_n_lines"),
    }).drop("_words", "_lines", "_stop", "_upper", "_bullets", "_dots", "_n_lines")


def failed(rule: Rule) -> Column:
    """The rule's name where a text breaks it, else null."""
    value, out = F.col(rule.measure), F.lit(False)
    if rule.low is not None:
        out = out | (value < rule.low)
    if rule.high is not None:
        out = out | (value > rule.high)
    return F.when(out, F.lit(rule.name))


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """docs with its measures, the names of the rules each text breaks, and kept."""
    broken = F.array_compact(F.array(*map(failed, rules))) if rules else F.array().cast("array<string>")
    return measures(docs, text).withColumn("broken_rules", broken).withColumn("kept", F.size("broken_rules") == 0)


def keep_passing(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """The rows of docs whose text breaks no rule, with their own columns only."""
    judged = judge(docs.select(F.struct("*").alias("_row"), F.col(text)), rules, text)
    # Spark moves no condition below the explode, so it doesn't work out the measures again for it.
    passed = judged.select("_row", F.explode(F.array("kept")).alias("_passed"))
    return passed.where("_passed").select("_row.*")
