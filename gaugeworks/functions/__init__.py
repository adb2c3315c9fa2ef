"""Column expressions: text cleaning, parsing and row-level derived values."""

from gaugeworks.functions.compliance import (
    composite_score,
    guarded_rate,
    month_floor,
)
from gaugeworks.functions.observations import (
    interaction_columns,
    nan_to_null,
    period_label,
    present,
    sanitize_float,
)
from gaugeworks.functions.text import clean_field, is_bad_number, parse_ymd_date, to_number

__all__ = [
    "clean_field",
    "composite_score",
    "guarded_rate",
    "interaction_columns",
    "is_bad_number",
    "month_floor",
    "nan_to_null",
    "parse_ymd_date",
    "period_label",
    "present",
    "sanitize_float",
    "to_number",
]
