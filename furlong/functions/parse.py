"""Parsers for the text cells of racing pages.

All of them are built from Spark SQL built-ins, so they stay inside whole-stage
code generation and never fail on bad text: anything that does not match the
expected shape becomes NULL (or the documented default). Patterns are anchored
with ``\\z`` because Java's ``$`` also matches before a trailing newline.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole cell of ASCII digits: finishing places, horse numbers, popularity.
DIGITS = r"^[0-9]+\z"
# Win odds as printed: digits with an optional decimal part (3.4, 12, 105.0).
ODDS = r"^[0-9]+(\.[0-9]+)?\z"
# Body weight with its change, strict form used for training: 480(+4), 466(0), 502(-10).
STRICT_WEIGHT = r"^([0-9]+)\(([+-]?[0-9]+)\)\z"
# Lenient body weight: the first digit run, then an optional (signed change);
# the minus may be ASCII '-' or U+2212.
LENIENT_WEIGHT = "^[^0-9]*([0-9]+)\\(([+\\-−]?)([0-9]+)\\)"
# A plain decimal number as a numeric parser would accept it (sign, fraction, exponent).
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A date written as 2024年1月5日 on result pages.
KANJI_DATE = "([0-9]+)年([0-9]+)月([0-9]+)日"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_only(c: Column | str) -> Column:
    """True when the cell is one or more ASCII digits and nothing else; NULL counts as False."""
    return F.coalesce(_col(c).rlike(DIGITS), F.lit(False))


def parse_finish(c: Column | str) -> Column:
    """Finishing place as an integer when the cell is ASCII digits only, else NULL."""
    c = _col(c)
    return F.when(digits_only(c), c.try_cast("int"))


def parse_popularity(c: Column | str) -> Column:
    """Betting rank as an integer when the cell is ASCII digits only, else NULL."""
    return parse_finish(c)


def strict_odds_valid(c: Column | str) -> Column:
    """True when odds text is digits with an optional decimal part."""
    return F.coalesce(_col(c).rlike(ODDS), F.lit(False))


def parse_odds(c: Column | str) -> Column:
    """Win odds as a double; ``---.-``, ``---``, blank, NULL or junk give NULL."""
    c = _col(c)
    return F.when(strict_odds_valid(c), c.try_cast("double"))


def strict_weight_valid(c: Column | str) -> Column:
    """True when body weight is exactly ``digits(±digits)``."""
    return F.coalesce(_col(c).rlike(STRICT_WEIGHT), F.lit(False))


def split_weight_strict(c: Column | str) -> tuple[Column, Column]:
    """(weight, change) of a strictly valid body weight; NULL pair otherwise."""
    c = _col(c)
    ok = strict_weight_valid(c)
    weight = F.when(ok, F.regexp_extract(c, STRICT_WEIGHT, 1).try_cast("int"))
    delta = F.when(ok, F.regexp_extract(c, STRICT_WEIGHT, 2).try_cast("int"))
    return weight, delta


def split_weight_lenient(c: Column | str) -> tuple[Column, Column]:
    """(weight, change) read leniently, as on race cards.

    The weight is the first run of ASCII digits (NULL when there is none, as in
    ``計不``). The change is the signed number in parentheses right after that
    run; it is 0 when absent (``480``, ``480(前計不)``).
    """
    c = _col(c)
    first_run = F.regexp_extract(c, "([0-9]+)", 1)
    weight = F.when(first_run != "", first_run.try_cast("int"))
    has_change = F.coalesce(c.rlike(LENIENT_WEIGHT), F.lit(False))
    magnitude = F.regexp_extract(c, LENIENT_WEIGHT, 3).try_cast("int")
    sign = F.regexp_extract(c, LENIENT_WEIGHT, 2)
    signed = F.when(sign.isin("-", "−"), -magnitude).otherwise(magnitude)
    delta = F.coalesce(F.when(has_change, signed), F.lit(0))
    return weight, delta


def strip_space(c: Column | str) -> Column:
    """The cell without leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def _number(c: Column) -> Column:
    return F.when(F.coalesce(c.rlike(NUMBER), F.lit(False)), c.try_cast("double"))


def parse_prize(c: Column | str) -> Column:
    """Prize money: surrounding white space and all commas removed, read as a number.

    A lone ``-``, blank, NULL or anything that is not a number gives 0.
    """
    cleaned = F.regexp_replace(strip_space(c), ",", "")
    return F.coalesce(_number(cleaned), F.lit(0.0))


def parse_past_finish(c: Column | str) -> Column:
    """Finish on a history page: the trimmed cell read as a number, truncated toward zero.

    Non-finishes and blanks (``中``, ``取``, ``3(降)``, empty, NULL) count as 0.
    """
    value = _number(strip_space(c))
    return F.coalesce(value.try_cast("int"), F.lit(0))


def past_finished(c: Column | str) -> Column:
    """True when a history finish cell, trimmed, is one or more ASCII digits."""
    return F.coalesce(strip_space(c).rlike(DIGITS), F.lit(False))


def parse_slash_date(c: Column | str) -> Column:
    """History date ``YYYY/MM/DD`` as a date; NULL when it is not a valid date."""
    c = _col(c)
    ok = F.coalesce(c.rlike(r"^[0-9]{4}/[0-9]{2}/[0-9]{2}\z"), F.lit(False))
    return F.when(ok, F.try_to_date(c, "yyyy/MM/dd"))


def parse_kanji_date(c: Column | str) -> Column:
    """First ``Y年M月D日`` in a text as a date; NULL when absent or not a calendar date."""
    c = _col(c)
    y = F.regexp_extract(c, KANJI_DATE, 1)
    m = F.lpad(F.regexp_extract(c, KANJI_DATE, 2), 2, "0")
    d = F.lpad(F.regexp_extract(c, KANJI_DATE, 3), 2, "0")
    ok = (F.length(y) == 4) & (F.length(m) == 2) & (F.length(d) == 2)
    return F.when(ok, F.try_to_date(F.concat_ws("-", y, m, d), "yyyy-MM-dd"))


def link_id(href: Column | str, prefix: str | None = None) -> Column:
    """First run of digits in a link; with ``prefix``, only links whose path starts with it."""
    href = _col(href)
    run = F.regexp_extract(href, "([0-9]+)", 1)
    found = F.when(run != "", run)
    if prefix is None:
        return found
    return F.when(href.startswith(prefix), found)
