"""Column -> Column functions: parsing and formatting of catalogue values."""

from cinelake.functions.text import (
    extract_year, force_https, format_list_literal, is_decimal_text,
    null_if_sentinel, normalize_year, parse_decimal, parse_money,
    parse_runtime, round_half_even, strip_list_literal, strip_outer_chars,
    strip_title_year,
)
from cinelake.functions.times import (
    duration_text, format_stamps, seconds_between, stamp,
)
from cinelake.functions.codec import decode_json_object, encode_json
