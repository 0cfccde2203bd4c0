"""Text normalisation and parsing of published price strings."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Unicode-aware white space (tabs, no-break spaces and the like).
_SPACE = r"(?U)\s+"
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# Prefixes of the published average-bill text.
BILL_PREFIX = "Средний счёт:"
CUP_PREFIX = "Цена чашки капучино:"


def trim_spaces(col: Column) -> Column:
    """Remove outer white space only."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def fold_spaces(col: Column) -> Column:
    """Remove outer white space and make inner runs a single space."""
    return F.regexp_replace(F.regexp_replace(col, _EDGE_SPACE, ""), _SPACE, " ")


def norm_name(col: Column) -> Column:
    """Lower case with folded white space: case and spacing do not matter."""
    return fold_spaces(F.lower(col))


# Latin and Cyrillic letters, digits and usual punctuation: texts of these alone are composed already.
_COMPOSED = r"^[\u0000-\u02FF\u0400-\u0482\u048A-\u052F\u2010-\u2027\u20BD\u2116]*$"


@F.pandas_udf(T.StringType())
def _compose(texts: pd.Series) -> pd.Series:
    return texts.str.normalize("NFC")


def nfc(col: Column) -> Column:
    """Texts in Unicode's composed form (NFC), so that a letter typed as base
    and accent equals the single letter. Python receives a null instead of
    every text that composing cannot change, which is nearly all of them."""
    return F.coalesce(_compose(F.when(~col.rlike(_COMPOSED), col)), col)


def norm_place(col: Column) -> Column:
    """Place-name key: NFC, lower case, ё read as е, folded white space."""
    return fold_spaces(F.translate(F.lower(nfc(col)), "ё", "е"))


def bill_numbers(col: Column) -> tuple[Column, Column, Column]:
    """(low, high, is_from) of a published price text such as
    'Средний счёт:1200–1700 ₽', 'Средний счёт:от 500 ₽' or 'Цена чашки капучино:150 ₽'.

    low and high are the first and second whole numbers when a dash or en dash
    separates them; a single number gives low = high; 'от N' gives low = N
    and high null.
    """
    body = F.regexp_replace(col, r"^[^:]*:", "")
    first = F.regexp_extract(body, r"(\d+)", 1)
    second = F.regexp_extract(body, r"\d+\s*[-–]\s*(\d+)", 1)
    is_from = F.lower(body).rlike(r"^\s*от\s*\d")
    low = F.when(first != "", first.cast("double"))
    high = (F.when(is_from, F.lit(None).cast("double"))
            .when(second != "", second.cast("double"))
            .otherwise(low))
    return low, high, is_from


def bill_kind(col: Column) -> Column:
    """'bill' for an average bill, 'cup' for a cappuccino price, else null."""
    return (F.when(col.startswith(BILL_PREFIX), F.lit("bill"))
            .when(col.startswith(CUP_PREFIX), F.lit("cup")))


def bill_mid(col: Column) -> Column:
    """Midpoint of the published range; the lower bound for 'от N'."""
    low, high, _ = bill_numbers(col)
    return F.when(high.isNull(), low).otherwise((low + high) / 2)


def average_bill(col: Column) -> Column:
    """Average bill in roubles parsed from an 'Средний счёт:' text, else null."""
    return F.when(col.startswith(BILL_PREFIX), bill_mid(col))


def cup_price(col: Column) -> Column:
    """Cappuccino price parsed from a 'Цена чашки капучино:' text, else null."""
    return F.when(col.startswith(CUP_PREFIX), bill_mid(col))
