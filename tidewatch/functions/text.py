"""Number and message formatting."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING = "n/a"


def number(value: Column | str, pattern: Column | str = "0") -> Column:
    """Format `value` with a decimal pattern such as `0.00` or `#,##0`; null becomes `n/a`.

    The double's exact value is rounded half-even. `format_string("%.2f")` would round half-up.
    """
    return F.coalesce(_format_number(value, pattern), F.lit(MISSING))


def format_percent(ratio: Column) -> Column:
    """Format a ratio as a whole percentage, such as `150%`; null becomes `n/a`."""
    return F.coalesce(
        F.concat(_format_number(ratio * 100, "0"), F.lit("%")), F.lit(MISSING)
    )


def format_thousands(value: Column) -> Column:
    """Format a count in whole thousands, such as `1,250K`; null becomes `n/a`."""
    return F.coalesce(
        F.concat(_format_number(value / 1000, "#,##0"), F.lit("K")), F.lit(MISSING)
    )


def format_template(template: str, **fields: Column) -> Column:
    """Replace each `{name}` placeholder in `template` with the matching column from `fields`."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if name is not None:
            parts.append(fields[name].cast("string"))
    return F.concat_ws("", *parts)


def lookup(mapping: Mapping, key: Column | str) -> Column:
    """Look up `key` in a small constant mapping, returning null if it is missing."""
    map_col = F.create_map(*map(F.lit, chain.from_iterable(mapping.items())))
    return F.try_element_at(map_col, key)


def _format_number(value: Column | str, pattern: Column | str) -> Column:
    return F.call_function("format_number", value, F.lit(pattern))
