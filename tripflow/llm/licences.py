"""Licence scan: entire texts and lines looked up by the digest of their canonical form."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.text import id_and_text
from tripflow.operators.joins import bounded_broadcast

#: Spellings that mean the same in licence texts: (part of a word, its standard form).
EQUIVALENT_SPELLINGS = (
    ("licenc", "licens"),
    ("acknowledgem", "acknowledgm"),
    ("favour", "favor"),
    ("organis", "organiz"),
    ("https", "http"),
)

#: One-line notices, by licence name.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
)

#: One file for each licence text, named by licence: titles in use, text and appendix, parted by lines of ``%%``.
TEXTS = Path(__file__).parent / "licence_texts"

#: Words that follow "Copyright" in running text, where no holder is named.
_NO_HOLDER = "and|or|in|on|of|to|for|is|acts?|disclaimers?|holders?|interests?|laws?|licen[sc]es?|notices?|owners?|protection|rights?|statements?"

#: A line that states a copyright: a year, (c) or a holder's name follows the word, or the line reserves all rights.
COPYRIGHT_STATEMENT = (
    r"^[^\p{L}\p{N}(©_]*(?:"
    r"©|\([cC]\)\s*(?:(?i:copyright)|\d{4})"
    r"|(?i:copyright)[\s:,]*(?:(?:©|\([cC]\))(?!\s+(?:year\b|_))|\d{4}|[<\[{])"
    rf"|(?:Copyright|COPYRIGHT)\s+(?:(?i:by)\s+)?(?!(?i:{_NO_HOLDER})\b)\p{{Lu}}"
    r"|(?i:all rights reserved)\W*$)"
)


def _plain_words(line: Column) -> Column:
    """Lower-case words of a line in one spelling, each between single spaces."""
    form = F.regexp_replace(F.concat(F.lit(" "), F.lower(line), F.lit(" ")), r"[^\p{L}\p{N}]+", " ")
    for variant, standard in EQUIVALENT_SPELLINGS:
        form = F.replace(form, F.lit(variant), F.lit(standard))
    return form


def canonical_lines(text: Column) -> Column:
    """The canonical form of every line with words but copyright statements; joined by spaces they are that of the text."""
    lines = F.filter(F.split(text, "\n"), lambda x: ~x.rlike(COPYRIGHT_STATEMENT))
    return F.transform(F.filter(F.transform(lines, _plain_words), lambda x: x != " "), lambda x: F.btrim(x))


def licence_digests(licences: DataFrame) -> DataFrame:
    """Distinct (``licence``, ``digest``) of a table of ``licence`` names and ``text``s.

    Texts that are empty in canonical form are left out, as they would match any blank text.
    """
    nothing = F.sha2(F.lit(""), 256)
    digests = licences.select("licence", F.sha2(F.array_join(canonical_lines(F.col("text")), " "), 256).alias("digest"))
    return digests.groupBy("digest").agg(F.min("licence").alias("licence")).where(F.col("digest") != nothing)


def scan_licences(docs: DataFrame, licences: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents that are a known licence text, or hold one as an entire line.

    One row per input row with a match: ``doc_id``, ``document_licence`` (null
    unless the whole text is one) and ``line_licences``, the sorted distinct
    licences of its lines.  Null and empty texts match nothing, repeated rows are
    reported each, an empty table gives an empty result, and other columns are
    ignored.

    Only digests leave a text's row, and only matching ones are grouped again.
    """
    known = bounded_broadcast(licence_digests(licences))
    texts = id_and_text(docs, id_col, text_col).select(
        "doc_id", F.monotonically_increasing_id().alias("row"), canonical_lines(F.col("text")).alias("lines")
    )
    digest = lambda whole, form: F.struct(F.lit(whole).alias("whole"), F.sha2(form, 256).alias("digest"))
    units = texts.select(
        "doc_id",
        "row",
        # The outer form keeps Spark from adding a filter that works out every digest twice.
        F.explode_outer(
            F.concat(
                F.array(digest(True, F.array_join("lines", " "))),
                F.transform(F.array_distinct("lines"), lambda x: digest(False, x)),
            )
        ).alias("unit"),
    ).select("doc_id", "row", "unit.*")
    return (
        units.join(known, "digest")
        .groupBy("row", "doc_id")
        .agg(
            F.max(F.when(F.col("whole"), F.col("licence"))).alias("document_licence"),
            F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("licence")))).alias("line_licences"),
        )
        .drop("row")
    )


def known_licences(spark) -> DataFrame:
    """``licence`` and ``text`` of all notices and texts; texts with and without title, appendix and item numbers."""
    rows = [(name, [""], notice, "") for name, notice in NOTICES]
    for file in sorted(TEXTS.glob("*.txt")):
        titles, body, *appendix = file.read_text(encoding="utf-8").split("\n%%\n")
        rows.append((file.stem.split("_")[0], ["", *titles.split("\n\n")], body, "".join(appendix)))
    table = spark.createDataFrame(rows, "licence string, titles array<string>, body string, appendix string")
    forms = table.select("licence", F.explode("titles").alias("title"), "body", F.explode(F.array(F.lit(""), "appendix")).alias("appendix"))
    texts = forms.select("licence", F.concat_ws("\n", "title", "body", "appendix").alias("text"))
    unnumbered = F.regexp_replace("text", r"(?m)^[ \t]*\d+\.[ \t]+", "")
    return texts.select("licence", F.explode(F.array("text", unnumbered)).alias("text"))
