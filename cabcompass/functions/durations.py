"""Parse travel durations from routing service responses."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    substring_index,
    transform,
    when,
)

from cabcompass.functions.json_text import get_json_field_strict

DURATION_PATH = ".rows[0].elements[0].duration.text"
MINUTES_PER_UNIT = {"day": 1440, "hour": 60, "min": 1}
DURATION_MODES = ("units", "first_token")


def route_duration_text(response: Column) -> Column:
    """Extract the duration string, such as `1 hour 5 mins`, or null for invalid JSON or a missing route."""
    return get_json_field_strict(response, DURATION_PATH)


def duration_minutes(text: Column, duration_mode: str = "units") -> Column:
    """Parse a duration string into whole minutes, or null if it contains no duration.

    `units` sums days, hours and minutes. The legacy mode `first_token` parses only the first
    token, so `1 hour 5 mins` counts as one minute.
    """
    if duration_mode not in DURATION_MODES:
        raise ValueError(
            f"duration_mode must be one of {DURATION_MODES}, not {duration_mode!r}"
        )
    if duration_mode == "first_token":
        return regexp_extract(text, r"^ *([+-]?\d+)(?: |\z)", 1).try_cast("int")

    def extract_minutes(unit: str, minutes_per_unit: int) -> Column:
        numbers = regexp_extract_all(text, lit(rf"(?<![\d.])(\d+)\s*{unit}s?\b"))
        return transform(
            numbers, lambda number: number.cast("double") * minutes_per_unit
        )

    parts = concat(
        *(extract_minutes(unit, minutes) for unit, minutes in MINUTES_PER_UNIT.items())
    )
    total = aggregate(
        parts, lit(None).cast("double"), lambda acc, part: coalesce(acc + part, part)
    )
    # Fast path: most drives take under an hour and do not need the per-unit parsing above.
    is_minutes_only = text.rlike(r"^\d+ mins?\z")
    return when(
        is_minutes_only, substring_index(text, " ", 1).try_cast("int")
    ).otherwise(total.try_cast("int"))
