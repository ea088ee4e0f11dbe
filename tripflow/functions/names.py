"""Normalising driver names so spelling variants of one driver meet.

Spark has no Unicode normalisation function, so NFC runs in an Arrow-batched
pandas UDF; callers apply it to distinct names only.  The UDF body is built by
a factory so it travels to the workers by value and needs only the standard
library there.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normal_name(name: str | None) -> str | None:
    """NFC form, outer white space removed, inner runs of spaces made one, lower case."""
    if name is None:
        return None
    return re.sub(" +", " ", unicodedata.normalize("NFC", name).strip()).lower()


def _make_normal_name_udf():
    def normalise(names):
        import re as _re
        import unicodedata as _ud

        def one(n):
            return _re.sub(" +", " ", _ud.normalize("NFC", n).strip()).lower()

        return names.map(one, na_action="ignore")

    return F.pandas_udf(normalise, T.StringType())


def normal_name_column(name: Column) -> Column:
    """Column form of :func:`normal_name`."""
    return _make_normal_name_udf()(name)
