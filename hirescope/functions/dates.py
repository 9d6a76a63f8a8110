"""Parse dates from strings in ISO 8601 or user-defined formats.

Spark's built-in casts can shift a late-evening timestamp to the next day and accept trailing
garbage, so the whole string is validated first and then only its date part is parsed.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    raise_error,
    regexp_replace,
    substring,
    when,
)

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]+)?"
_ZONE_PATTERN = "(?:Z|[+-][0-9]{2}(?::[0-9]{2})?)"

# Regex for each format token. Time fields are validated but not captured.
_FIELD_PATTERNS = {
    "YYYY": "((?!0000)[0-9]{4})",
    "MM": "([0-9]{2})",
    "M": "([0-9]{1,2})",
    "DD": "([0-9]{2})",
    "D": "([0-9]{1,2})",
    "hh": "(?:[01][0-9]|2[0-3])",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
}


class DateLayout(NamedTuple):
    """A date format, such as `DD.MM.YYYY hh:mm`. Defaults to ISO 8601 if no pattern is given."""

    name: str
    pattern: str | None = None

    @classmethod
    def named(cls, text: str) -> DateLayout:
        """Return the built-in `iso` or `us` layout, or use `text` as both name and pattern."""
        return {ISO.name: ISO, US.name: US}.get(text, cls(text, text))

    def read(self, text: Column) -> Column:
        """Parse the date as written; null unless the whole string matches and the date is valid."""
        if self.pattern is None:
            return _parse_date_if_matches(
                text, f"{_DATE_PATTERN}(?:[T ]{_TIME_PATTERN}{_ZONE_PATTERN}?)?"
            )
        parts = re.split(f"({'|'.join(_FIELD_PATTERNS)})", self.pattern)
        groups = [field[0] for field in parts[1::2] if field.isupper()]
        if sorted(groups) != ["D", "M", "Y"]:
            raise ValueError(
                f"The layout {self.pattern} needs a year, a month and a day"
            )
        regex = (
            r"\A"
            + "".join(_FIELD_PATTERNS.get(part, re.escape(part)) for part in parts)
            + r"\z"
        )
        iso_template = "-".join(f"${groups.index(field) + 1}" for field in "YMD")
        return when(
            text.rlike(regex),
            regexp_replace(text, regex, iso_template).try_cast("date"),
        )


ISO = DateLayout("iso")
US = DateLayout("us", "MM/DD/YYYY")
ISO_ONLY = (ISO,)


def parse_iso_date(text: Column) -> Column:
    """Parse a `YYYY-MM-DD` string as a date; null for anything else."""
    return _parse_date_if_matches(text, _DATE_PATTERN)


def to_date_or_null(text: Column, layouts: Sequence[DateLayout] = ISO_ONLY) -> Column:
    """Parse a date with the first matching layout, ignoring the time zone; null if none matches."""
    return coalesce(*(layout.read(text) for layout in layouts))


def to_date_strict(text: Column, layouts: Sequence[DateLayout] = ISO_ONLY) -> Column:
    """Like `to_date_or_null`, but fail the job on a non-null value that cannot be parsed."""
    parse_error = raise_error(concat(lit("Not a valid date or time: "), text))
    return when(text.isNotNull(), coalesce(to_date_or_null(text, layouts), parse_error))


def detect_layout(text: Column, layouts: Sequence[DateLayout] = ISO_ONLY) -> Column:
    """Return the name of the first matching layout, or else `missing` or `unreadable`."""
    matches = (when(layout.read(text).isNotNull(), layout.name) for layout in layouts)
    return coalesce(*matches, when(text != "", "unreadable").otherwise("missing"))


def month_partition(date: Column) -> Column:
    """Return the partition value for a date: `YYYY-MM`, or `undated` if it is null."""
    return coalesce(substring(date.cast("string"), 1, 7), lit("undated"))


def _parse_date_if_matches(text: Column, pattern: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), substring(text, 1, 10).try_cast("date"))
