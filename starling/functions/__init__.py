"""Column expressions built from Spark's built-in functions.

All of them stay inside the JVM and whole-stage code generation, except
``nfc`` which needs Python's Unicode tables and runs as an Arrow-batched
Pandas UDF.
"""
from starling.functions.money import money_sum
from starling.functions.parsing import (
    calendar_date, lenient_int, month_text, title_case, wall_clock_ts,
)
from starling.functions.text import letter_words, nfc, normalize_city

__all__ = [
    "calendar_date", "lenient_int", "letter_words", "money_sum",
    "month_text", "nfc", "normalize_city", "title_case", "wall_clock_ts",
]
