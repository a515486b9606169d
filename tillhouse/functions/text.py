"""Name and label normalization. Only spaces (U+0020) are trimmed or treated as word delimiters."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    lower,
    regexp_replace,
    split,
    substr,
    substring,
    transform,
    trim,
    upper,
)


def clean_label(text: Column | str) -> Column:
    """Trim and lowercase a product or channel label, preserving nulls."""
    return lower(trim(text))


def has_text(text: Column | str) -> Column:
    """Return whether the string is non-empty after trimming."""
    return trim(text) != ""


def words(text: Column | str) -> Column:
    """Trim and split on spaces. Consecutive spaces and null input produce empty tokens."""
    return split(trim(coalesce(text, lit(""))), " ")


def capitalize(word: Column | str) -> Column:
    """Uppercase the first character and lowercase the rest."""
    return concat(upper(substring(word, 1, 1)), lower(substr(word, lit(2))))


def title_case(name: Column | str) -> Column:
    """Trim a name and capitalize each word, preserving inner spaces. Null becomes ''.

    `initcap` would map to title case, which differs from upper case for digraphs such as 'ǆ'.
    """
    return array_join(transform(words(name), capitalize), " ")


def normalize_name(name: Column | str) -> Column:
    """Trim and lowercase a name, and collapse consecutive spaces."""
    return regexp_replace(clean_label(name), " {2,}", " ")
