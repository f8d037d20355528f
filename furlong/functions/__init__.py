"""Column -> Column parsers for the raw text cells of result, history and card pages."""

from furlong.functions.parse import (
    digits_only,
    link_id,
    parse_finish,
    parse_kanji_date,
    parse_odds,
    parse_past_finish,
    parse_popularity,
    parse_prize,
    parse_slash_date,
    split_weight_lenient,
    split_weight_strict,
    strict_odds_valid,
    strict_weight_valid,
)

__all__ = [
    "digits_only",
    "link_id",
    "parse_finish",
    "parse_kanji_date",
    "parse_odds",
    "parse_past_finish",
    "parse_popularity",
    "parse_prize",
    "parse_slash_date",
    "split_weight_lenient",
    "split_weight_strict",
    "strict_odds_valid",
    "strict_weight_valid",
]
