"""Column expressions shared by the jobs: week keys, lethality, ratios and text parsing."""

from crashwise.functions.expressions import (
    calendar_year,
    death_percentage,
    fold_text,
    grid_cell,
    hour_of_time_text,
    iso_week,
    iso_week_year,
    is_lethal,
    lethal_percentage,
    lethal_share,
    parse_date_text,
    parse_float_text,
    parse_int_text,
    parse_time_text,
    plain_lethal_percentage,
    strip_trailing_spaces,
    strip_white_space,
    valid_date_text,
    valid_float_text,
    valid_int_text,
    valid_time_text,
)
