"""Column expressions used by the warehouse: cleaning, decoding, hashing, durations."""

from wardhouse.functions.codes import decode, decode_gender, decode_marital
from wardhouse.functions.hashing import row_hash
from wardhouse.functions.temporal import (
    date_range, day_of, duration_minutes, in_days, on_day, patient_pay, whole_days, whole_hours,
)
from wardhouse.functions.text import (
    clean, clean_text, clean_text_first_only, digits_to_int, full_name, title_case, upper_case,
)

__all__ = [
    "clean", "clean_text", "clean_text_first_only", "date_range", "day_of", "decode",
    "decode_gender", "decode_marital", "digits_to_int", "duration_minutes", "full_name",
    "in_days", "on_day", "patient_pay", "row_hash", "title_case", "upper_case", "whole_days",
    "whole_hours",
]
