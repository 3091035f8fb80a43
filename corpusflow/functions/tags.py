"""Column expressions for tag lists and publication months."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing tag fields read as this text, and it also marks a placeholder tag.
MISSING_TAG = "null"


def tag_list(keywords: Column, categories: Column) -> Column:
    """Both tag fields as one ordered list.

    The fields are joined with a comma (a null field reads as ``null``) and split at
    each comma together with the spaces touching it. Empty entries at the end are
    dropped, so a trailing run of commas and spaces is deleted first; leading and inner
    empty entries stay, as do spaces at the two outer ends. Tags are not trimmed.
    """
    joined = F.concat(
        F.coalesce(keywords, F.lit(MISSING_TAG)), F.lit(","), F.coalesce(categories, F.lit(MISSING_TAG))
    )
    body = F.regexp_replace(joined, r" *,[ ,]*\z", "")
    return F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, " *, *", -1))


def clean_tag_set(tags: Column) -> Column:
    """Distinct real tags of a list (no ``''`` and no ``null``), sorted by code point."""
    real = F.filter(tags, lambda t: (t != F.lit("")) & (t != F.lit(MISSING_TAG)))
    return F.array_sort(F.array_distinct(real))


def year_month(published: Column) -> Column:
    """Publication text up to, not including, its second ``-``; null when there is no usable month.

    A date is unusable when it is null, has no ``-`` or has nothing after its first ``-``.
    The text is not checked further, so ``2019-4-01`` gives ``2019-4``.
    """
    dash = F.instr(published, "-")
    usable = published.isNotNull() & (dash > 0) & (F.length(published) > dash)
    return F.when(usable, F.substring_index(published, "-", 2))


def month_problem(published: Column) -> Column:
    """Why a row has no usable month, or null when it has one."""
    dash = F.instr(published, "-")
    return (
        F.when(published.isNull(), F.lit("null_date"))
        .when(dash == 0, F.lit("no_dash"))
        .when(F.length(published) == dash, F.lit("empty_after_dash"))
    )


def is_calendar_month(ym: Column) -> Column:
    """True for ``dddd-dd`` with a month from 01 to 12."""
    return ym.rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])$")


# A four-digit year, a month from 1 to 12 and whatever follows a second dash.
CLEAN_DATE = r"(?s)^([0-9]{4})-(0?[1-9]|1[0-2])(?:-(.*))?\z"


def calendar_month(published: Column) -> Column:
    """The month of a date text as ``yyyy-MM``, or null without a four-digit year and a month from 1 to 12.

    The month may have one digit, and anything may follow a second ``-``.
    """
    found = published.rlike(CLEAN_DATE)
    month = F.lpad(F.regexp_extract(published, CLEAN_DATE, 2), 2, "0")
    return F.when(found, F.concat(F.regexp_extract(published, CLEAN_DATE, 1), F.lit("-"), month))


def publication_day(published: Column) -> Column:
    """The date whose one- or two-digit day follows the month of ``calendar_month``, if it is in the calendar."""
    day = F.regexp_extract(F.regexp_extract(published, CLEAN_DATE, 3), r"^([0-9]{1,2})(?![0-9])", 1)
    return F.when(day != "", F.concat(calendar_month(published), F.lit("-"), F.lpad(day, 2, "0"))).try_cast("date")


def month_index(ym: Column) -> Column:
    """Months since year 0 for a calendar ``yyyy-MM`` text, so consecutive months differ by one."""
    return F.substring(ym, 1, 4).cast("int") * 12 + F.substring(ym, 6, 2).cast("int") - 1
