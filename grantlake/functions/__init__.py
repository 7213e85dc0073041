"""Column -> Column helpers: text cleaning, numbers, dates, programme labels."""

from grantlake.functions.dates import lenient_date, lenient_timestamp, year_of
from grantlake.functions.numbers import is_number_text, to_integer, to_number
from grantlake.functions.programme import (
    call_token_list,
    call_tokens,
    call_year,
    call_year_boundary,
    erc_sublabel,
    msca_sublabel,
    programme_family,
    programme_label,
)
from grantlake.functions.text import clean_text, fold_ascii, like_contains, strip_ws

__all__ = [
    "call_token_list",
    "call_tokens",
    "call_year",
    "call_year_boundary",
    "clean_text",
    "erc_sublabel",
    "fold_ascii",
    "is_number_text",
    "lenient_date",
    "lenient_timestamp",
    "like_contains",
    "msca_sublabel",
    "programme_family",
    "programme_label",
    "strip_ws",
    "to_integer",
    "to_number",
    "year_of",
]
