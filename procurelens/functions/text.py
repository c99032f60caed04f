"""Supplier names and dimension labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five dimensions that, with the normalized supplier name, make up the scorecard grain.
DIMS = ["Practice", "Category", "Subcategory", "Region", "Country"]
GRAIN = ["Supplier_Name_Normalized", *DIMS]

UNAVAILABLE = "UNAVAILABLE"
UNKNOWN = "UNKNOWN"

# Placeholder supplier names the scorecard drops, matched as case-insensitive substrings.
PLACEHOLDER_NAMES = [
    "training supplier",
    "generic supplier",
    "test supplier",
    "testing supplier",
    "various supplier",
    "consulting supplier",
    "dummy",
]

# White space as Unicode defines it, plus the four ASCII separator controls that
# Python's str.isspace also counts.
_SPACE = r"\s\x1c-\x1f"
_PLACEHOLDER_PATTERN = "(?iu)" + "|".join(PLACEHOLDER_NAMES)
_OTHER_CHARACTER_PATTERN = rf"(?U)[^a-zA-Z{_SPACE}]"


def fill_dimension(c: Column) -> Column:
    """NULL or exactly ``''`` becomes ``UNAVAILABLE``; nothing is trimmed."""
    return F.coalesce(F.nullif(c, F.lit("")), F.lit(UNAVAILABLE))


def fill_dimensions(df, dims=DIMS):
    return df.withColumns({d: fill_dimension(F.col(d)) for d in dims})


def label_blank(name: Column) -> Column:
    """``''`` becomes ``UNKNOWN``; NULL stays NULL."""
    return F.when(name == "", F.lit(UNKNOWN)).otherwise(name)


def invalid_name_reason(name: Column) -> Column:
    """Why the scorecard's name filter drops ``name``: ``placeholder``, ``characters`` or NULL.

    Placeholders are matched ignoring case. Any character other than an ASCII letter or
    white space (digits, punctuation, accented letters) drops a name.
    """
    return (F.when(name.rlike(_PLACEHOLDER_PATTERN), F.lit("placeholder"))
             .when(name.rlike(_OTHER_CHARACTER_PATTERN), F.lit("characters")))


def is_space_only(name: Column) -> Column:
    """Non-empty text made only of white space."""
    return name.rlike(rf"(?U)^[{_SPACE}]+$")


def is_padded(name: Column) -> Column:
    """Text with leading or trailing white space and some other character."""
    return name.rlike(rf"(?U)^[{_SPACE}]|[{_SPACE}]$") & ~is_space_only(name)


def collapse_region(c: Column) -> Column:
    """A region listing several values (containing ``;``) becomes ``Global``."""
    return F.when(c.contains(";"), F.lit("Global")).otherwise(c)


def collapse_country(c: Column) -> Column:
    """A country listing several values (containing ``;``) becomes ``Multiple``."""
    return F.when(c.contains(";"), F.lit("Multiple")).otherwise(c)
