"""Column helpers shared by the text operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word: a run of characters other than the space and the ASCII control white space.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\f\r"


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only ``doc_id`` and ``text`` (null reads as empty), whatever else the table carries."""
    return docs.select(docs[id_col].alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def n_words(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def chars_of(text: Column, characters: str) -> Column:
    """How many characters of ``text`` are among ``characters``, by one fast byte search for each."""
    rest = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), characters, text)
    return F.length(text) - F.length(rest)


def share(part: Column, whole: Column) -> Column:
    """``part / whole``; 0 where ``whole`` is 0."""
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))
