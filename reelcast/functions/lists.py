"""Expressions for lists that the film table stores as delimited strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    lit,
    nullif,
    octet_length,
    replace,
    size,
    split,
    substring_index,
    when,
)

SEPARATOR = "; "
UNKNOWN_GENRE = "Unknown"


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def join_list(items: Column, null_replacement: str | None = None) -> Column:
    """Join an array, skipping nulls unless ``null_replacement`` is set. Return null if empty."""
    return null_if_empty(
        array_join(items.cast("array<string>"), SEPARATOR, null_replacement)
    )


def split_list(text: Column) -> Column:
    """Split a delimited string, keeping duplicates and dropping the placeholders "" and "nan"."""
    tokens = split(coalesce(text, lit("")), SEPARATOR)
    return array_remove(array_remove(tokens, ""), "nan")


def count_list_entries(text: Column) -> Column:
    """Count the entries of ``split_list``, skipping the split when there are no placeholders."""
    padded = concat(lit(SEPARATOR), text, lit(SEPARATOR))
    has_no_placeholders = ~padded.contains(2 * SEPARATOR) & ~padded.contains(
        f"{SEPARATOR}nan{SEPARATOR}"
    )
    shortened = replace(text, lit(SEPARATOR), lit(SEPARATOR[1:]))
    separator_count = octet_length(text) - octet_length(shortened)
    return coalesce(
        when(has_no_placeholders, separator_count + 1), size(split_list(text))
    )


def split_genres(genres: Column) -> Column:
    """Split a genre list, keeping every entry as is. A null or empty list becomes ["Unknown"]."""
    return split(coalesce(null_if_empty(genres), lit(UNKNOWN_GENRE)), SEPARATOR)


def primary_genre(genres: Column) -> Column:
    """Return the first entry of a genre list, or "Unknown" if it is null or empty."""
    return coalesce(
        null_if_empty(substring_index(genres, SEPARATOR, 1)), lit(UNKNOWN_GENRE)
    )
