"""Text cleaning and tokenization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabloom.functions.sql import column

# Matches everything except lowercase ASCII letters and Unicode whitespace. Java's \s would miss the no-break space.
_NOT_LETTER_OR_SPACE = r"[^a-z \t-\r\x85\p{Z}]+"


def clean_text(text: str | Column) -> Column:
    """Lowercase text and remove everything except ASCII letters and whitespace. Null is treated as empty."""
    return F.regexp_replace(
        F.lower(F.coalesce(column(text), F.lit(""))), _NOT_LETTER_OR_SPACE, ""
    )


def split_words(text: str | Column) -> Column:
    """Split text on spaces and drop empty tokens. Tabs and line breaks are not delimiters."""
    return F.array_remove(F.split(column(text), " "), "")


def clean_words(text: str | Column) -> Column:
    """Clean text and split it into words."""
    return split_words(clean_text(text))
