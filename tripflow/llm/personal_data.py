"""Personal data in texts: exact patterns, and a sequence model for what they miss.

Patterns find e-mail addresses, IP addresses, payment cards and international
phone numbers.  A conditional random field over word shapes adds what only its
surroundings tell from other words: names, street addresses, dates of birth,
telephone numbers in local notation, identity numbers, and passwords and keys.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from tripflow.llm.sequence_model import CLOSING, SequenceModel, fit_sequence_model
from tripflow.llm.text import WORD, id_and_text

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(WORD)
_DIGIT = re.compile(r"[0-9]")


def passes_luhn(digits: str) -> bool:
    """The check sum of payment cards."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Searches from each ``@``, so a long run of name characters is read once."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            yield "email", start, domain.end()
            free = domain.end()
        else:
            free = at + 1
        at = text.find("@", free)


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) in code points, by start, then kind in the order of ``KINDS``."""
    found = list(_emails(text))
    if _DIGIT.search(text):
        found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m.groups())]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", *m.span()))
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_DIGIT.findall(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


#: Sentences with one slot, its label, and made-up values for it.
_TRAINING = (
    ("local_phone", ("call me at {} today", "phone {}", "phone: {} or", "tel. {} or mail", "mobile: {}", "my number is {}", "fax {}", "reach us on {} .")),
    ("identity", ("passport {}", "passport no. {} issued", "ssn {}", "ssn: {} .", "social security number {}", "tax id {} of the", "iban {}")),
    ("name", ("my name is {} and I", "hello, my name is {} .", "Mr. {} said that", "and Mrs. {} was there", "Dr. {} will see you", "first name: {}", "full name: {} , aged", "yours sincerely, {}")),
    ("address", ("she lives at {} in the town", "lives at {} .", "lives at {} in the south", "address: {}", "my address is {} and", "home address: {} , where", "ship it to {} please", "he lives at {}")),
    ("birth_date", ("born on {} in the town", "born on {} in a house", "date of birth: {}", "date of birth {} and", "dob: {}", "dob {} .", "was born on {}")),
    ("secret", ("password: {}", "the password is {} for", "password = {} and", "api_key = {}", "api key: {} now", "token = {}", "the token = {} works", "secret = {} in", "secret key: {}", "Authorization: Bearer {}")),
    ("O", ("in {} the", "about {} people", "costs {} euros", "version {} of", "on {} we", "{} and more", "the {} was", "page {}", "order {} shipped", "of {} .", "and {} la", "commit {} fixed it", "checksum = {} the", "published on {} in", "Le {} est.", "name = {} end")),
    ("O", ("the name of the {} is", "to address {} the", "his number is {} one", "a password is needed {} by", "a token of {} thanks", "it was born {} of", "The Name {} Of The", "Mr. and {} Mrs.", "she lives {} in a", "x = {} y", "Der {} Die Und Das", "is {} to be", "Again. Again. {} Again. Again.", "Title Title Title Title Title Title Title {} Title Title Title Title", "Rd. Rd. Rd. Rd. Rd. Rd. Rd. {} Rd. Rd. Rd.", "Word. {} Is. Another. One.")),
)
_PLAIN = ("word", "Town", "the old", "Old Town", "la", "NATO", "words", "one. Two", "état")
_VALUES = {
    "local_phone": ("(020) 555 0134", "555-0187", "030 555 0122", "(212) 555-0199", "555 0143", "0171 5550 166"),
    "identity": ("X1234567", "123-45-6789", "C01X00T47", "987-65-4321", "DE00 1234 5678 9012 3456 00", "AB123456"),
    "name": ("Ada Example", "Jo", "Max Q. Sample", "Eve Test-Person", "Noor Placeholder"),
    "address": ("12 Sample Street", "7 Old Example Road", "221 Test Avenue", "5 Placeholder Lane", "36 Madeup Way", "10 Long Sample Street"),
    "birth_date": ("1970-01-01", "01/02/1980", "3 March 1991", "14 May 1962", "9 October 2001", "31.12.1969", "May 4, 1985"),
    "secret": ("hunter0", '"0a1b2c3d4e5f60718293a4b5"', "sk-0123abcd4567efgh", "'Abc123!xyz'", '"ABCD0123EF456789"', "Pa55phrase", '"1a2b3c4d5e6f7a8b"'),
    "O": ("1999", "25", "3.14", "2.0.1", "12,500", "2024-05-17", "10:30", "1,000,000", "1234123412341234", "77", "555", "1,5", "+1 (020) 555-0100", "192.0.2.17", "j.9@mail.example", '"0a1b2c3d4e5f"', '"FEDC3210AB987654"', '"1a2b3c4d"', "4321432143214321", "12%", *_PLAIN),
}
#: Words of the longest value; longer runs of capitalised words are headings or noise.
MOST_WORDS = 8
#: Characters of text whose lines are labelled side by side, unless one text has more.
SIDE_BY_SIDE = 500_000


def training_table() -> list[tuple[list[str], list[str]]]:
    """The small labelled table: every sentence pattern with the values of its label, each third one if nothing is personal."""
    rows = []
    for label, sentences in _TRAINING:
        for k, sentence in enumerate(sentences):
            for value in _VALUES[label][k % 3 :: 3] if label == "O" else _VALUES[label]:
                left, right = sentence.split("{}")
                parts = [(left.split(), "O"), (value.split(), label), (right.split(), "O")]
                rows.append(([w for ws, _ in parts for w in ws], [y for ws, y in parts for _ in ws]))
    return rows


@lru_cache(maxsize=1)
def default_model() -> SequenceModel:
    return fit_sequence_model(training_table())


def _groups(texts: list[str]) -> Iterator[range]:
    """Numbers of consecutive texts that hold a bounded number of characters together, one text at least."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if i > first and size + len(text) > SIDE_BY_SIDE:
            yield range(first, i)
            first, size = i, 0
        size += len(text)
    yield range(first, len(texts))


def model_spans(texts: list[str], model: SequenceModel) -> list[list[Span]]:
    """Spans of labelled words per text, without closing punctuation; every line is a sentence of its own."""
    found: list[list[Span]] = [[] for _ in texts]
    for group in _groups(texts):
        lines = [(i, line) for i in group for line in texts[i].split("\n")]
        offset, text = 0, -1
        for (i, line), labels in zip(lines, model.decode([_WORD.findall(line) for _, line in lines]), strict=True):
            offset, text = (0 if i != text else offset), i
            if labels.count("O") < len(labels):
                words = [(m.start(), m[0]) for m in _WORD.finditer(line)]
                at = 0
                for label, run in groupby(labels):
                    first, at = at, at + len(list(run))
                    if label != "O" and at - first <= MOST_WORDS:
                        start, word = words[at - 1]
                        found[i].append((label, offset + words[first][0], offset + start + max(1, len(word.rstrip(CLOSING)))))
            offset += len(line) + 1
    return found


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def _overlaps(span: Span, others: list[Span]) -> bool:
    return any(span[1] < end and start < span[2] for _, start, end in others)


def find_personal_data(
    docs: DataFrame, model: SequenceModel | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Personal data of every text, as one row per input row.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count the pattern spans and
    ``base_sha256`` digests them as ``kind:start:end`` joined by commas (code
    points, end exclusive).  ``spans`` also lists the model's spans that overlap
    none of them.  Null and empty texts have no spans, repeated rows repeat, other
    columns are ignored.
    """
    fitted = model or default_model()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            rows = []
            for text, added in zip(texts, model_spans(texts, fitted), strict=True):
                base = pattern_spans(text)
                extra = [s for s in added if not _overlaps(s, base)]
                counts = [sum(s[0] == kind for s in base) for kind in KINDS]
                every = _joined(sorted(base + extra, key=lambda s: (s[1], (*KINDS, s[0]).index(s[0]))))
                rows.append((*counts, hashlib.sha256(_joined(base).encode()).hexdigest(), every))
            columns = list(zip(*rows, strict=True)) if rows else [()] * 6
            kinds = [pa.int64()] * 4 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], names=names
            )

    names = ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"]
    texts = id_and_text(docs, id_col, text_col)
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(find, f"doc_id {kind}, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def mask_spans(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind in angle brackets; overlapping spans merge under the first kind."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: s[1]):
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def mask_personal_data(docs: DataFrame, model: SequenceModel | None = None, text_col: str = "text") -> DataFrame:
    """``docs`` with all its columns, personal data in ``text_col`` replaced by the kind; null stays null."""
    fitted = model or default_model()
    at, schema = docs.columns.index(text_col), docs.schema

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(at).to_pylist()]
            masked = []
            for text, added in zip(texts, model_spans(texts, fitted), strict=True):
                base = pattern_spans(text)
                masked.append(mask_spans(text, base + [s for s in added if not _overlaps(s, base)]))
            valid = batch.column(at).is_valid().to_pylist()
            column = pa.array([m if ok else None for m, ok in zip(masked, valid, strict=True)], pa.string())
            columns = [column if i == at else batch.column(i) for i in range(batch.num_columns)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.mapInArrow(mask, schema)
