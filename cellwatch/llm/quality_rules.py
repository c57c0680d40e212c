"""Quality rules for documents: a threshold table compiled into one projection.

``measures`` turns a text column into one struct of counts and ratios and
``failed_rules`` compares them with the threshold table.  Both are plain
column expressions, so a whole rule set is one projection over the scan:
nothing is shuffled and no user function runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwatch.llm.storage import text_of

SPACE = r"\x20\x09-\x0D"
WINDOW = 8

# Frequent function words of English, French, Spanish and German.
STOP_WORDS = sorted(set((
    "a an and are as at be by for from have he in is it not of on or that the this to was with "
    "au aux dans de des du elle en est et il la le les par pour qui sur un une "
    "al con del el las los lo para por que se su una y "
    "auf das dem den der des die ein eine es für im ist mit nicht sich und von zu").split()))

STOP_WORD_LANGUAGES = ["en", "fr", "es", "de"]

# measure: (lowest, highest) value of a document that is kept; None: no bound.
RULES: dict[str, tuple[float | None, float | None]] = {
    "n_words": (20, None),
    "repeated_word_ratio": (None, 0.30),
    "mean_word_length": (2.5, 12.0),
    "symbol_word_ratio": (None, 0.10),
    "stop_word_ratio": (0.06, None),
    "duplicate_line_ratio": (None, 0.30),
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often body uses it."""
    return F.transform(F.array(value), body)[0]


def _ratio(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


def _repeated_words(words: Column) -> Column:
    """Words inside any run of WINDOW words that occurs at least twice in the text."""

    def covered(starts: Column) -> Column:
        # Sorted starts: each run adds what the next one does not cover.
        steps = F.zip_with(starts, F.slice(starts, 2, F.size(starts)),
                           lambda a, b: F.least(F.lit(WINDOW), b - a))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    def repeated(runs: Column) -> Column:
        by_hash = F.sort_array(
            F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
        starts = _let(by_hash, lambda rows: F.filter(F.transform(rows, lambda row, i: F.when(
            (F.get(rows, i - 1)["run"] == row["run"]) | (F.get(rows, i + 1)["run"] == row["run"]),
            row["at"])), lambda at: at.isNotNull()))
        return _let(F.sort_array(starts), covered)

    runs = _let(F.transform(words, lambda word: F.xxhash64(word)), lambda hashes: F.transform(
        F.sequence(F.lit(0), F.size(hashes) - WINDOW),
        lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)])))
    return F.when(F.size(words) <= WINDOW, F.lit(0).cast("long")).otherwise(_let(runs, lambda found: F.when(
        F.size(F.array_distinct(found)) == F.size(found), F.lit(0).cast("long")).otherwise(repeated(found))))


def measures(text: Column) -> Column:
    """One struct of every count and ratio that the rules use, from whole texts.

    Words are maximal runs of characters other than ASCII white space.  A null
    text has no words; its ratios are 0.
    """
    text = text_of(text)
    words = F.filter(F.split(text, f"[{SPACE}]+"), lambda word: word != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    counts = _let(words, lambda w: _let(lines, lambda rows: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size(rows).cast("long").alias("n_lines"),
        (F.size(rows) - F.size(F.array_distinct(rows))).cast("long").alias("n_dup_lines"),
        _repeated_words(w).alias("n_repeat_words"),
        F.size(F.filter(w, lambda word: F.lower(word).isin(STOP_WORDS))).cast("long").alias("n_stop_words"))))
    return _let(counts, lambda c: F.struct(
        *[c[name].alias(name) for name in
          ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stop_words")],
        _ratio(c["n_repeat_words"], c["n_words"]).alias("repeated_word_ratio"),
        _ratio(c["word_chars"], c["n_words"]).alias("mean_word_length"),
        _ratio(c["n_symbols"], c["n_words"]).alias("symbol_word_ratio"),
        _ratio(c["n_stop_words"], c["n_words"]).alias("stop_word_ratio"),
        _ratio(c["n_dup_lines"], c["n_lines"]).alias("duplicate_line_ratio")))


def failed_rules(measured: Column, rules: dict[str, tuple[float | None, float | None]] = RULES) -> Column:
    """Names of the rules that a struct from ``measures`` breaks, in table order."""
    broken = []
    for name, (low, high) in rules.items():
        bounds = [measured[name] < low] if low is not None else []
        bounds += [measured[name] > high] if high is not None else []
        for bound in bounds:
            broken.append(F.when(bound, F.lit(name)))
    return F.filter(F.array(*broken), lambda name: name.isNotNull())


def _judged(docs: DataFrame, measured: Column, rules: dict[str, tuple[float | None, float | None]], lang: str) -> Column:
    """Names of the broken rules that apply: texts in other languages than the stop words' need none of these."""
    failed = failed_rules(measured, rules)
    if lang not in docs.columns:
        return failed
    known = F.coalesce(F.lower(F.substring(docs[lang], 1, 2)).isin(STOP_WORD_LANGUAGES), F.lit(True))
    return F.filter(failed, lambda name: known | (name != "stop_word_ratio"))


def with_good_quality(docs: DataFrame, text: str = "text", rules: dict[str, tuple[float | None, float | None]] = RULES,
                      lang: str = "lang") -> DataFrame:
    """The rows of ``docs`` that break no rule, with their own columns only.

    Null and empty texts have no words and go.  Repeated rows are judged alike.
    If there is a column ``lang``, texts that it says are in a language without
    stop words here are not judged by these.
    """
    return docs.where(_let(measures(docs[text]), lambda m: F.size(_judged(docs, m, rules, lang)) == 0))


def quality_report(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """One row per document: its counts, and whether the rules keep it.

    ``base_failed`` marks texts under 20 words or with over 30 percent of the
    words in repeated 8-word runs (compared in whole numbers, so that a share
    of exactly 30 percent passes); ``kept`` is false for those and for texts
    that break any rule of the table, which ``failed_rules`` names.
    """
    measured = docs.select(docs[key], *[docs[c] for c in (lang,) if c in docs.columns], measures(docs[text]).alias("m"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    base_failed = (F.col("m.n_words") < 20) | (100 * F.col("m.n_repeat_words") > 30 * F.col("m.n_words"))
    ratios = {name: bounds for name, bounds in RULES.items() if name not in ("n_words", "repeated_word_ratio")}
    failed = _judged(measured, F.col("m"), ratios, lang)
    return measured.select(key, *[f"m.{name}" for name in counts], base_failed.alias("base_failed"),
                           (~base_failed & (F.size(failed) == 0)).alias("kept"), failed.alias("failed_rules"))
