"""Column functions: JVM-side expressions used by the operators."""

from reviewlens.functions.scalar import (
    complete,
    epoch_to_timestamp,
    is_integer_text,
    parse_float,
    parse_long,
    review_year,
    review_year_text,
    split_helpfulness,
    strip_non_ascii,
    strip_ws,
    utc_text,
    utc_wall_clock,
)
