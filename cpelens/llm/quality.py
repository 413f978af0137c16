"""Quality rules: a table of thresholds compiled into one projection.

Every measure is a built-in array or string expression over the row's own text, so
the whole rule set runs inside the scan stage: no shuffle, no user function, and one
pass however many rules there are.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cpelens.llm.columns import let, words

SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8

#: Languages with stop words below. Texts in others are not judged by them.
LANGUAGES = ("en", "de", "fr", "es")
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = """
a an and are as at be by for from had has have he her his in is it its not of on or she that the their they this to
was were which with you
aber als auf auch aus bei das dem den der des die ein eine einen er es für ich im ist mit nicht sich sie sind so
und von war wie zu
au aux avec ce ces dans de des du elle en est et il ils je la le les leur mais ne nous ou par pas pour que qui sa se
ses son sur un une vous
al como con del el era esta este ha la las lo los más no para pero por se sin su sus te una y ya
""".split()


class Rule(NamedTuple):
    """A document breaks the rule when ``measure`` lies outside [least, most]; a missing bound is open."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None


#: Ratios are per word, but for repeated and list lines, which are per line.
RULES = (
    Rule("word_length", "mean_word_chars", 2.0, 14.0),
    Rule("symbols", "symbol_ratio", None, 0.3),
    Rule("stop_words", "stop_word_ratio", 0.02, None),
    Rule("repeated_lines", "repeated_line_ratio", None, 0.4),
    Rule("list_lines", "list_line_ratio", None, 0.9),
)


def _repeated_words(found: Column) -> Column:
    """Words lying in a window of eight words that occurs at least twice in the text.

    Windows are compared by a 64-bit hash, built by doubling: words to pairs, pairs to
    fours, fours to eights. Only a text with a repeated window pays for
    sorting them; the covered words are then the gaps between repeated windows, each
    counted up to the window's width.
    """

    def covered(places: Column) -> Column:
        gaps = F.transform(places, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(places, k + 1) - p, F.lit(WINDOW))))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    def repeated(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, k: F.struct(h.alias("h"), k.alias("k"))))
        twins = let(pairs, lambda s: F.filter(s, lambda e, k: F.coalesce((F.get(s, k - 1)["h"] == e["h"]) | (F.get(s, k + 1)["h"] == e["h"]), (k > 0) & (F.get(s, k - 1)["h"] == e["h"]), F.lit(False))))
        places = F.sort_array(F.transform(twins, lambda e: e["k"]))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), let(places, covered)).otherwise(F.lit(0).cast("long"))

    def paired(hashes: Column, step: int) -> Column:
        return F.transform(hashes, lambda h, k: F.xxhash64(h, F.get(hashes, k + step)))

    pairs = paired(found, 1)
    fours = let(pairs, lambda two: paired(two, 2))
    windows = let(fours, lambda four: F.slice(paired(four, 4), 1, F.size(four) - (WINDOW - 1)))
    return F.when(F.size(found) > WINDOW, let(windows, repeated)).otherwise(F.lit(0).cast("long"))


def _counts(text: Column) -> Column:
    """One struct with every count the measures need."""
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    by_line = let(
        lines,
        lambda found: F.struct(
            F.size(found).cast("long").alias("n_lines"),
            (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
            F.size(F.filter(found, lambda line: line.rlike(r"^\s*[-*•·]\s"))).cast("long").alias("n_list_lines"),
        ),
    )
    by_word = let(
        words(text),
        lambda found: F.struct(
            F.size(found).cast("long").alias("n_words"),
            F.length(F.array_join(found, "")).cast("long").alias("word_chars"),
            F.size(F.filter(found, lambda word: word.isin(STOP_WORDS + [w.capitalize() for w in STOP_WORDS]))).cast("long").alias("n_stop_words"),
            F.size(F.filter(found, lambda word: word.rlike("[A-Za-z]"))).cast("long").alias("n_latin_words"),
            _repeated_words(found).alias("n_repeat_words"),
        ),
    )
    symbols = F.regexp_count(whole, F.lit(SYMBOLS)).cast("long")
    return F.struct(by_line.alias("lines"), by_word.alias("words"), symbols.alias("n_symbols"))


def _broken(rule: Rule, measure: Column) -> Column:
    tests = [measure < rule.least] if rule.least is not None else []
    tests += [measure > rule.most] if rule.most is not None else []
    return reduce(lambda a, b: a | b, tests)


def judge(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",), rules: tuple[Rule, ...] = RULES, lang: str = "lang") -> DataFrame:
    """Counts, verdict and broken rules of each document.

    ``base_failed`` holds for texts of under 20 words and for those with over 30% of
    their words in repeated eight-word windows. ``broken_rules`` names the thresholds a
    document breaks; ``kept`` needs neither. Stop words count only for texts mostly in Latin
    letters and, where the table has a column ``lang`` that says so, in one of ``LANGUAGES``;
    for others their ratio is null and no rule on it is broken. Empty and null texts have no words and fail.
    Repeated rows each get their own row; columns not in ``keep`` are not read.
    """
    covered = F.coalesce(F.lower(F.substring(F.col(lang).cast("string"), 1, 2)).isin(*LANGUAGES), F.lit(True)) if lang in docs.columns else F.lit(True)
    rows = docs.select(*keep, _counts(F.col(text)).alias("_c"), covered.alias("_covered"))
    c, per = F.col("_c"), lambda part, whole: part / F.greatest(whole, F.lit(1))
    n_words, n_lines = c["words"]["n_words"], c["lines"]["n_lines"]
    measures = {
        "mean_word_chars": per(c["words"]["word_chars"], n_words),
        "symbol_ratio": per(c["n_symbols"], n_words),
        "stop_word_ratio": F.when(F.col("_covered") & (2 * c["words"]["n_latin_words"] >= n_words), per(c["words"]["n_stop_words"], n_words)),
        "repeated_line_ratio": per(c["lines"]["n_dup_lines"], n_lines),
        "list_line_ratio": per(c["lines"]["n_list_lines"], n_lines),
    }
    failed = (n_words < 20) | (100 * c["words"]["n_repeat_words"] > 30 * n_words)
    broken = F.array_compact(F.array(*[F.when(_broken(r, measures[r.measure]), F.lit(r.name)) for r in rules]))
    return rows.select(
        *keep,
        n_words.alias("n_words"),
        c["words"]["word_chars"].alias("word_chars"),
        c["n_symbols"].alias("n_symbols"),
        c["lines"]["n_dup_lines"].alias("n_dup_lines"),
        c["words"]["n_repeat_words"].alias("n_repeat_words"),
        failed.alias("base_failed"),
        (~failed & (F.size(broken) == 0)).alias("kept"),
        broken.alias("broken_rules"),
        *[m.alias(name) for name, m in measures.items()],
    )


def keep_good(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES, lang: str = "lang") -> DataFrame:
    """The documents that pass every rule, with all their columns.

    The verdict decides inside a generator: a filter would be moved below the counts and
    have them computed again for each rule.
    """
    spoken = F.col(lang) if lang in docs.columns else F.lit(None).cast("string")
    whole = docs.select(F.struct("*").alias("_row"), F.col(text).alias("_text"), spoken.alias("_lang"))
    return judge(whole, "_text", ("_row",), rules, "_lang").select(F.inline(F.when(F.col("kept"), F.array("_row"))))
