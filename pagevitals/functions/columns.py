"""Column expressions shared by the jobs.

All of them are built-in Catalyst expressions, so they stay inside whole-stage
code generation; none calls into Python per row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagevitals.schema import SUMMARY_PARAM_KEYS

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_to_timestamp(micros: Column | str) -> Column:
    """Epoch microseconds as a TIMESTAMP."""
    return F.timestamp_micros(_col(micros))


def utc_day_of_micros(micros: Column | str) -> Column:
    """UTC calendar date of epoch microseconds, independent of the session zone."""
    return F.date_from_unix_date(F.floor(_col(micros) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_day_of_timestamp(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    return utc_day_of_micros(F.unix_micros(_col(ts)))


def local_day_of_micros(micros: Column | str, offset_minutes: Column | str) -> Column:
    """Calendar date of epoch microseconds shifted by a fixed UTC offset."""
    shifted = _col(micros) + _col(offset_minutes).cast("long") * F.lit(60_000_000)
    return utc_day_of_micros(shifted)


def yyyymmdd(day: Column | str) -> Column:
    """A DATE formatted as `yyyyMMdd` text."""
    return F.date_format(_col(day), "yyyyMMdd")


def parse_yyyymmdd(text: Column | str) -> Column:
    """`yyyyMMdd` text as a DATE (NULL when it is not such a date)."""
    return F.try_to_timestamp(_col(text), F.lit("yyyyMMdd")).cast("date")


def shard_day(table_suffix: Column | str) -> Column:
    """Day of a shard: its suffix without the `intraday_` prefix, as a DATE."""
    return parse_yyyymmdd(F.regexp_replace(_col(table_suffix), "^intraday_", ""))


def page_path(page_location: Column | str) -> Column:
    """Text of a URL before its first '?'; NULL when that text is empty.

    Scheme, host and a fragment before the first '?' are kept; nothing is
    decoded or lower-cased.
    """
    return F.nullif(F.substring_index(_col(page_location), "?", 1), F.lit(""))


def rescale_metric(metric_name: Column | str, value: Column | str) -> Column:
    """Summary units: LCP in seconds, every other metric unchanged."""
    v = _col(value)
    return F.when(_col(metric_name) == F.lit("LCP"), v / F.lit(1000.0)).otherwise(v)


def raw_metric(metric_name: Column | str, value: Column | str) -> Column:
    """Raw units from summary units: LCP back to milliseconds."""
    v = _col(value)
    return F.when(_col(metric_name) == F.lit("LCP"), v * F.lit(1000.0)).otherwise(v)


def rating(value: Column | str, good_max: Column | str, poor_above: Column | str) -> Column:
    """`good` up to good_max, `poor` above poor_above, else `needs_improvement`."""
    v = _col(value)
    return (
        F.when(v <= _col(good_max), F.lit("good"))
        .when(v > _col(poor_above), F.lit("poor"))
        .when(v.isNotNull(), F.lit("needs_improvement"))
    )


def rating_rank(r: Column | str) -> Column:
    """0 for good, 1 for needs improvement, 2 for poor."""
    rc = _col(r)
    return F.when(rc == "good", 0).when(rc == "needs_improvement", 1).when(rc == "poor", 2)


def param_entries(params: Column | str, keys: tuple[str, ...] = SUMMARY_PARAM_KEYS) -> Column:
    """The entries of a parameter list whose key is one of `keys`, as a map.

    A row holding one of `keys` more than once fails the job, because a lookup
    of that key would be ambiguous: building the map raises on the duplicate
    under Spark's default key policy, and the size check below raises under
    a last-wins policy.  Repeats of other keys and NULL keys are ignored.  A
    NULL or empty list gives a NULL or empty map.
    """
    wanted = F.filter(_col(params), lambda e: e["key"].isin(*keys))
    entries = F.map_from_entries(wanted)
    return F.when(
        F.size(entries) < F.size(wanted),
        F.raise_error(F.lit("a parameter list repeats one of the keys " + ", ".join(keys))),
    ).otherwise(entries)


def flagged_param_entries(params: Column | str, keys: tuple[str, ...] = SUMMARY_PARAM_KEYS) -> tuple[Column, Column]:
    """Like `param_entries`, but a row that would fail is flagged instead.

    That is one repeating one of `keys`, or with an engagement flag in text that is
    no number.  Returns (map, flagged).  A flagged row gets an empty map, so its values
    are NULL; callers decide what a flagged row means for its batch.
    """
    wanted = F.filter(_col(params), lambda e: e["key"].isin(*keys))
    wanted_keys = F.transform(wanted, lambda e: e["key"])
    repeated = F.coalesce(F.size(F.array_distinct(wanted_keys)) < F.size(wanted_keys), F.lit(False))
    flag = F.filter(wanted, lambda e: e["key"] == "session_engaged")
    unreadable = F.exists(flag, lambda e: F.coalesce(e["value"]["double_value"], e["value"]["int_value"].cast("double")).isNull() & e["value"]["string_value"].isNotNull() & ~is_decimal_text(e["value"]["string_value"]))
    repeated = repeated | F.coalesce(unreadable, F.lit(False))
    usable = F.when(repeated, F.filter(wanted, lambda e: F.lit(False))).otherwise(wanted)
    return F.map_from_entries(usable), repeated


def param_value(entries: Column, key: str) -> Column:
    """Value struct of `key` in a map from `param_entries`, NULL when absent."""
    return F.try_element_at(entries, F.lit(key))


def as_int(value: Column) -> Column:
    """The int slot of a value struct."""
    return value["int_value"]


def as_string(value: Column) -> Column:
    """The string slot of a value struct."""
    return value["string_value"]


def as_number(value: Column) -> Column:
    """Double slot, else int slot; a value sent as text is ignored."""
    return F.coalesce(value["double_value"], value["int_value"].cast("double"))


def as_flag(value: Column) -> Column:
    """Double slot, else int slot, else the text read strictly as a decimal.

    Text that is not a decimal number fails the job under ANSI casting, as the
    summary requires; a set numeric slot wins before the text is read.
    """
    return F.coalesce(
        value["double_value"],
        value["int_value"].cast("double"),
        value["string_value"].cast("decimal(38,9)").cast("double"),
    )


def is_decimal_text(text: Column) -> Column:
    """True when text, trimmed, reads as a decimal number (the test `as_flag` applies)."""
    return F.trim(text).try_cast("decimal(38,9)").isNotNull()


def row_hash(schema: T.StructType) -> Column:
    """A 64-bit hash of all columns and nested fields in which NULL counts as a value.

    Spark's own hash skips NULLs, so it misses a value that moves from one field to
    another; here every field says whether it is set.
    """
    return F.xxhash64(*_hashed_parts(schema, None))


def _hashed_parts(schema: T.StructType, parent: Column | None) -> list[Column]:
    parts = []
    for field in schema.fields:
        value = F.col(field.name) if parent is None else parent[field.name]
        parts.append(value.isNull())
        if isinstance(field.dataType, T.StructType):
            parts += _hashed_parts(field.dataType, value)
        elif isinstance(field.dataType, T.ArrayType) and isinstance(field.dataType.elementType, T.StructType):
            parts += [F.size(value), F.transform(value, _element_hash(field.dataType.elementType))]
        else:
            parts.append(value)
    return parts


def _element_hash(schema: T.StructType) -> Callable[[Column], Column]:
    return lambda element: F.xxhash64(element.isNull(), *_hashed_parts(schema, element))
