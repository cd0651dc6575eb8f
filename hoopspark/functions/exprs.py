"""Column expressions: portable rounding, accent folding and season labels.

Built-in Spark expressions, which stay inside whole-stage code generation,
except for the folding of names.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rnd(c: ColumnOrName, digits: int) -> Column:
    """Round half away from zero to ``digits`` decimals, in doubles.

    ``sign(x) * floor(|x| * 10^n + 0.5) / 10^n``.  Spark's ``round`` works on
    the decimal expansion of a double while most engines work on the binary
    value, so results differ at near-ties; this formula gives the same answer
    in any engine that follows IEEE doubles.  ``+ 0.0`` turns -0.0 into 0.0.
    """
    x = _col(c).cast("double")
    k = float(10**digits)
    return F.signum(x) * F.floor(F.abs(x) * F.lit(k) + F.lit(0.5)) / F.lit(k) + F.lit(0.0)


def safe_div(num: ColumnOrName, den: ColumnOrName) -> Column:
    """Double division that gives NULL for a zero or NULL denominator."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def win_int(is_win: ColumnOrName) -> Column:
    """1 for a win, 0 for a loss or an unknown result."""
    return F.when(_col(is_win), F.lit(1)).otherwise(F.lit(0))


def fold_text(s: str) -> str:
    """Case- and accent-insensitive form of a name: decomposed, without combining marks, in lower case.

    Letters without a decomposition (such as o with stroke or sharp s) stay as they are; the Greek
    sigma has one form, at the end of a word too.
    """
    return "".join(c for c in unicodedata.normalize("NFD", s) if not unicodedata.category(c).startswith("M")).lower().replace("ς", "σ")


@F.pandas_udf(StringType())
def _fold(names: pd.Series) -> pd.Series:
    return names.map(fold_text, na_action="ignore")


def fold(c: ColumnOrName) -> Column:
    """``fold_text`` of a column; Spark has no function for canonical decomposition."""
    return _fold(_col(c))


def next_season(c: ColumnOrName) -> Column:
    """The label of the following season: '1998-99' gives '1999-00'."""
    start = F.substring(_col(c), 1, 4).cast("int") + F.lit(1)
    return F.format_string("%04d-%02d", start, (start + F.lit(1)) % F.lit(100))
