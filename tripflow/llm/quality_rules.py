"""Rule-based quality filter: a threshold table compiled into one Spark projection.

Every statistic is a built-in expression over the document's own text, so the
filter is a narrow projection: no shuffle, no Python, and one very long or very
frequent text costs only its own length.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.text import SPACES, chars_of, id_and_text, share, words

SYMBOLS = "#*$%&|<>"

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = tuple(
    "the of and to in is that it for on was with as be this by are from at or an not "
    "le la les de des du et un une en que qui dans pour par sur est il elle au "
    "der die das und den von zu mit dem ein eine nicht ist im auf sich für auch "
    "el los las del y a una se no con su al lo como más es".split()
)


@dataclass(frozen=True)
class Rule:
    """A document passes if ``low <= statistic <= high``; an open side is None."""

    statistic: str
    low: float | None = None
    high: float | None = None

    def passes(self) -> Column:
        value = F.col(self.statistic)
        sides = [value >= self.low] if self.low is not None else []
        sides += [value <= self.high] if self.high is not None else []
        return reduce(lambda a, b: a & b, sides, F.lit(True))


#: The production thresholds. Ratios are per word, per character or per line.
RULES = (
    Rule("n_words", low=50),
    Rule("mean_word_chars", low=2, high=15),
    Rule("symbol_share", high=0.10),
    Rule("stop_word_share", low=0.04),
    Rule("dup_line_share", high=0.50),
    Rule("repeat_word_share", high=0.50),
)


#: Low bits of a packed window that hold its position; the rest hold hash bits.
_AT_BITS = 28
_AT_MASK = (1 << _AT_BITS) - 1


def _packed_windows(tokens: Column) -> Column:
    """Every three-word window as one long, hash bits above the position, in order.

    Windows with equal words become neighbours; primitive longs sort fastest.
    """
    last = F.size(tokens) - 2
    packed = F.transform(
        F.sequence(F.lit(1), last),
        lambda i: F.xxhash64(F.get(tokens, i - 1), F.get(tokens, i), F.get(tokens, i + 1)).bitwiseAND(F.lit(~_AT_MASK))
        + i.cast("long"),
    )
    return F.when(last >= 2, F.sort_array(packed))


def _suspects(tokens: Column, packed: Column) -> Column:
    """Windows whose hash bits also occur elsewhere, as (words, position), in order."""
    near = F.filter(
        F.sequence(F.lit(1), F.size(packed) - 1),
        lambda k: F.shiftrightunsigned(F.get(packed, k).bitwiseXOR(F.get(packed, k - 1)), _AT_BITS) == 0,
    )
    places = F.array_distinct(
        F.flatten(F.transform(near, lambda k: F.array(F.get(packed, k - 1), F.get(packed, k))))
    )
    at = lambda x: x.bitwiseAND(F.lit(_AT_MASK)).cast("int")
    return F.sort_array(
        F.transform(
            places,
            lambda x: F.struct(
                F.concat_ws(" ", F.get(tokens, at(x) - 1), F.get(tokens, at(x)), F.get(tokens, at(x) + 1)).alias("w"),
                at(x).alias("at"),
            ),
        )
    )


def text_statistics(docs: DataFrame, stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """Word, character, symbol, line and repetition counts of every text, as longs and shares."""
    forms = [*stop_words, *(w.capitalize() for w in stop_words)]
    # Hash bits only nominate windows; equality of the words themselves decides, so counts are exact.
    text, tokens, lines, windows = F.col("text"), F.col("tokens"), F.col("lines"), F.col("windows")
    window = lambda k: F.get(windows, k)["w"]
    repeated = F.sort_array(
        F.transform(
            F.filter(
                F.sequence(F.lit(0), F.size(windows) - 1),
                lambda k: (window(k) == window(k - 1)) | (window(k) == window(k + 1)),
            ),
            lambda k: F.get(windows, k)["at"],
        )
    )
    covered = F.aggregate(
        repeated,
        F.struct(F.lit(-3).alias("last"), F.lit(0).alias("total")),
        lambda seen, at: F.struct(at.alias("last"), (seen["total"] + F.least(F.lit(3), at - seen["last"])).alias("total")),
        lambda seen: seen["total"],
    )
    return (
        docs.select(
            "doc_id",
            words(text).alias("tokens"),
            F.filter(F.split(text, "\n", -1), lambda x: F.length(F.btrim(x, F.lit(SPACES))) > 0).alias("lines"),
            chars_of(text, SYMBOLS).cast("long").alias("n_symbols"),
        )
        .select("*", _packed_windows(tokens).alias("packed"))
        .select("*", F.when(F.col("packed").isNotNull(), _suspects(tokens, F.col("packed"))).alias("windows"))
        .select(
            "doc_id",
            F.size(tokens).cast("long").alias("n_words"),
            F.length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
            "n_symbols",
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            F.when(F.size(windows) > 0, covered).otherwise(0).cast("long").alias("n_repeat_words"),
            F.size(lines).alias("n_lines"),
            F.size(F.filter(tokens, lambda w: w.isin(*forms))).alias("n_stop_words"),
        )
        .select(
            "*",
            share(F.col("word_chars"), F.col("n_words")).alias("mean_word_chars"),
            share(F.col("n_symbols"), F.col("n_words")).alias("symbol_share"),
            share(F.col("n_stop_words"), F.col("n_words")).alias("stop_word_share"),
            share(F.col("n_dup_lines"), F.col("n_lines")).alias("dup_line_share"),
            share(F.col("n_repeat_words"), F.col("n_words")).alias("repeat_word_share"),
        )
    )


def apply_quality_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row with its statistics, the failed rules and the verdict ``kept``.

    ``base_failed`` marks texts under 50 words and texts of which more than half
    the words repeat; ``kept`` is false for those and for any text that breaks a
    rule. A null text counts as empty (and is not kept), repeated rows are judged
    each by itself, an empty table gives an empty result, and other input columns
    are ignored whatever their names.
    """
    broken = F.array_compact(F.array(*[F.when(~r.passes(), F.lit(r.statistic)) for r in rules]))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    stats = text_statistics(id_and_text(docs, id_col, text_col))
    return stats.select("*", failed.alias("base_failed"), broken.alias("broken_rules")).select(
        "*", (~F.col("base_failed") & (F.size("broken_rules") == 0)).alias("kept")
    )
