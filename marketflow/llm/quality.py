"""Rule-based quality filter, evaluated as one projection of built-in functions.

The rules are a table of allowed ranges.  ``verdict`` compiles it into a single
expression over per-text measures: length, symbols, stop words and lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketflow.functions import computed_once
from marketflow.llm.columns import with_others_aside

MIN_WORDS = 20
WINDOW_WORDS = 8
MAX_REPEATED_PERCENT = 30

#: rule name: (measure, smallest value allowed, largest value allowed)
RULES = {
    "word_length": ("mean_word_chars", 2.0, 15.0),
    "symbols": ("symbols_per_word", None, 0.2),
    "stop_words": ("stop_word_share", 0.02, None),
    "repeated_lines": ("repeated_line_share", None, 0.5),
    "stuttering": ("stutter_share", None, 0.2),
}

#: frequent function words of English, German, French and Spanish
STOP_WORDS = (
    "the of and to in a is that it for on was as with be by are this at an from "
    "der die das und den von zu mit ist nicht ein eine auf für im sich des dem auch "
    "le la les de des un une et en que il elle dans pour qui est par sur ne pas du au "
    "el los las del y por con para se su una como al es lo más o no"
).split()

SPACES = r"[\x20\x09-\x0D]+"


def _repeated_words(df: DataFrame) -> DataFrame:
    """Append ``n_repeat_words``: words inside windows that occur twice or more in the text.

    Windows are compared by a 64-bit hash of their words.  Only texts with a
    repeated window are sorted to find where the repeats lie.
    """
    size = F.lit(WINDOW_WORDS)
    starts = F.sequence(F.lit(1), F.size("_words") - (WINDOW_WORDS - 1))
    windows = F.when(F.size("_words") > WINDOW_WORDS,
                     F.transform(starts, lambda i: F.xxhash64(F.slice("_words", i, size))))
    df = computed_once(df, _windows=windows)
    placed = F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"),
                    F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    df = computed_once(df, _placed=placed)

    def repeated(p: Column, j: Column) -> Column:
        before = F.get("_placed", j - 1)["h"]
        after = F.get("_placed", j + 1)["h"]
        return before.eqNullSafe(p["h"]) | after.eqNullSafe(p["h"])

    places = F.array_sort(F.transform(F.filter("_placed", repeated), lambda p: p["i"]))
    covered = F.aggregate(
        places, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda acc, i: F.struct((acc["n"] + i + size - F.greatest(i, acc["end"])).alias("n"), (i + size).alias("end")),
        lambda acc: acc["n"])
    return computed_once(df, n_repeat_words=F.coalesce(covered, F.lit(0)).cast("long")).drop("_windows", "_placed")


def verdict(rules: dict[str, tuple[str, float | None, float | None]]) -> Column:
    """The names of the rules that a row of measures breaks, as one expression."""
    broken = []
    for name, (measure, low, high) in rules.items():
        outside = F.lit(False)
        if low is not None:
            outside = outside | (F.col(measure) < low)
        if high is not None:
            outside = outside | (F.col(measure) > high)
        broken.append(F.when(outside, F.lit(name)))
    return F.array_compact(F.array(*broken))


#: What ``quality_report`` appends to a text.
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "broken_rules", "kept")


def quality_report(texts: DataFrame, text_col: str = "text",
                   rules: dict[str, tuple[str, float | None, float | None]] | None = None) -> DataFrame:
    """``texts`` with its measures, ``base_failed``, ``broken_rules`` and ``kept`` appended.

    A text fails the base check when it has fewer than 20 words or when more
    than 30 % of its words lie in repeated eight-word windows.  Null and empty
    texts have no words and fail.  Rows are judged alone, so repeated rows get
    equal verdicts; other columns pass through, and a column named like a
    measure is replaced.
    """
    table = RULES if rules is None else rules
    measures = [m for m in MEASURES if m != text_col]
    return with_others_aside(texts, [text_col], lambda df: _measured(df, text_col, table), measures)


def _measured(df: DataFrame, text_col: str, rules: dict[str, tuple[str, float | None, float | None]]) -> DataFrame:
    whole = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    df = computed_once(df, _words=F.array_remove(F.split(whole, SPACES), ""), _lines=lines)
    df = _repeated_words(df)
    n_words = F.size("_words")
    stops = F.size(F.filter("_words", lambda w: F.lower(w).isin(STOP_WORDS)))
    stutters = F.size(F.filter("_words", lambda w, i: w.eqNullSafe(F.get("_words", i - 1))))
    df = computed_once(
        df, n_words=n_words.cast("long"), word_chars=F.char_length(F.array_join("_words", "")).cast("long"),
        n_symbols=F.regexp_count(whole, F.lit("[#*$%&|<>]")).cast("long"),
        n_dup_lines=(F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        _stops=stops, _stutters=stutters, _n_lines=F.size("_lines"))
    at_least_one = F.greatest("n_words", F.lit(1))
    df = df.withColumns({
        "mean_word_chars": F.col("word_chars") / at_least_one,
        "symbols_per_word": F.col("n_symbols") / at_least_one,
        "stop_word_share": F.col("_stops") / at_least_one,
        "stutter_share": F.col("_stutters") / at_least_one,
        "repeated_line_share": F.col("n_dup_lines") / F.greatest("_n_lines", F.lit(1)),
        "base_failed": (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
    })
    df = df.withColumn("broken_rules", verdict(rules))
    return df.withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))


def keep_good(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``texts`` that pass every rule, with their own columns."""
    judged = quality_report(texts.select(F.struct("*").alias("row"), F.col(text_col).alias("text")))
    return judged.where("kept").select("row.*")
