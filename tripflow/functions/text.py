"""Text parsing of free-form dimension values and driver names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An unsigned number with an optional fraction: the form coordinates must take
# once their decimal comma has become a dot.
DECIMAL_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
# The first run of digits with an optional dot and fraction; a comma ends it.
FIRST_NUMBER = r"\d+\.?\d*"
# The same, but a comma may stand for the dot.
FIRST_NUMBER_COMMA = r"\d+[.,]?\d*"
EDGE_SPACE = r"^\s+|\s+$"


def parse_decimal_comma(text: Column) -> Column:
    """Read decimal-comma text such as ``-34,65`` as a double.

    Surrounding white space is ignored and a dot decimal reads the same.  Null,
    empty, ``NA`` or anything that is not a plain decimal number gives null.
    """
    cleaned = F.translate(F.regexp_replace(text, EDGE_SPACE, ""), ",", ".")
    return F.when(cleaned.rlike(DECIMAL_NUMBER), cleaned.try_cast("double"))


def extract_first_number(text: Column, decimal_comma: bool = False) -> Column:
    """First unsigned number in a text, e.g. ``10,5 l / 100 km`` gives 10.0.

    A comma is a decimal separator only with ``decimal_comma`` (then 10.5), and
    signs are ignored.  Null when the text is null or holds no ASCII digit.
    """
    if decimal_comma:
        found = F.translate(F.regexp_extract(text, FIRST_NUMBER_COMMA, 0), ",", ".")
    else:
        found = F.regexp_extract(text, FIRST_NUMBER, 0)
    return F.when(found != "", found.try_cast("double"))


def full_name(given: Column, surname: Column) -> Column:
    """Given name, one space, surname, each as stored; null if either is null."""
    return F.concat(given, F.lit(" "), surname)
