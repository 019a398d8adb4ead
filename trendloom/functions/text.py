"""Column expressions for titles and other text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendloom.functions.columns import ColumnOrName, as_column

WORD_PATTERN = r"\p{L}{2,}"
HASHTAG_PATTERN = r"#[\p{L}0-9_]+"
# The lookahead is zero-width, so the second word of one bigram can start the next.
BIGRAM_PATTERN = rf"(?=({WORD_PATTERN} +{WORD_PATTERN}))\p{{L}}+|\p{{L}}+"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def fold_text(text: ColumnOrName) -> Column:
    """Lowercase text and trim surrounding spaces. Tabs and line breaks are preserved."""
    return F.trim(F.lower(text))


def words(title: ColumnOrName) -> Column:
    """Tokenize a title into lowercase words of two or more letters, preserving order and duplicates."""
    return F.regexp_extract_all(F.lower(title), F.lit(WORD_PATTERN), 0)


def distinct_words(title: ColumnOrName) -> Column:
    """Return the distinct words in a title."""
    return F.array_distinct(words(title))


def extract_bigrams(title: ColumnOrName) -> Column:
    """Extract distinct bigrams of words separated only by spaces, collapsing repeated spaces."""
    single_spaced = F.regexp_replace(F.lower(title), " {2,}", " ")
    return F.array_remove(
        F.array_distinct(F.regexp_extract_all(single_spaced, F.lit(BIGRAM_PATTERN), 1)),
        "",
    )


def extract_hashtags(title: ColumnOrName) -> Column:
    """Extract distinct lowercased hashtags from a title, including the leading '#'."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(title), F.lit(HASHTAG_PATTERN), 0)
    )


def hashtag(word: ColumnOrName) -> Column:
    """Prefix a word with '#'."""
    return F.concat(F.lit("#"), as_column(word))


def title_pattern_flags(title: ColumnOrName) -> dict[str, Column]:
    """Return boolean flags for attention-grabbing title patterns, keyed by pattern name."""
    title = as_column(title)
    return {
        "question": title.contains("?"),
        "exclamation": title.contains("!"),
        "number": title.rlike("[0-9]"),
        "bracket": title.contains("(") | title.contains("["),
        "hashtag": title.contains("#"),
    }


def parse_count(text: ColumnOrName) -> Column:
    """Parse a count string from the statistics service: 0 if withheld (null), null if not a 64-bit integer."""
    trimmed = F.trim(text)
    return F.when(trimmed.isNull(), 0).when(
        trimmed.rlike(INTEGER_PATTERN), trimmed.try_cast("long")
    )
