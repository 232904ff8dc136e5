"""Column expressions: text cleaning, composite keys, money parsing, calendar parts."""

from tillroll.functions.text import clean, composite_key, money, nth_word, upper_or_na
from tillroll.functions.dates import calendar_columns

__all__ = ["clean", "composite_key", "money", "nth_word", "upper_or_na", "calendar_columns"]
