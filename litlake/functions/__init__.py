"""Column-level functions: cleaning, classification, rounding and display."""

from litlake.functions.rules import (
    classify_three_way,
    classify_two_way,
    exact_mean_half_even,
    round_half_even,
    valid_score,
)
from litlake.functions.text import (
    format_rate_text,
    format_thousands,
    format_timestamp,
    tidy_spaces,
    trim_blanks,
)

__all__ = [
    "classify_three_way",
    "classify_two_way",
    "exact_mean_half_even",
    "round_half_even",
    "valid_score",
    "format_rate_text",
    "format_thousands",
    "format_timestamp",
    "tidy_spaces",
    "trim_blanks",
]
