"""String helpers matching the source systems' collation: case-insensitive, accent-sensitive, trailing spaces ignored."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(value: Column | str) -> Column:
    """Normalize a string for comparison by trimming trailing spaces and applying Unicode lowercasing."""
    return F.lower(F.rtrim(value))


def text_differs(old: Column, new: Column, *, null_safe: bool = False) -> Column:
    """Return whether two strings differ after normalization. A change to or from null counts only if ``null_safe``."""
    old_norm = normalize_text(old)
    new_norm = normalize_text(new)
    is_different = (
        ~old_norm.eqNullSafe(new_norm)
        if null_safe
        else F.coalesce(old_norm != new_norm, F.lit(False))
    )
    # Most values are identical, so compare raw bytes first to short-circuit the case conversion.
    return ~old.eqNullSafe(new) & is_different


def contains_text(value: Column | str, substring: str) -> Column:
    """Return whether ``value`` contains ``substring``, ignoring case. Wildcard characters are matched literally."""
    return F.lower(value).contains(F.lower(F.lit(substring)))


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Concatenate the first and last name with a space. Return null if either is null."""
    return F.concat(first_name, F.lit(" "), last_name)
