"""Parsing of film credit strings such as ``Title (1999/II) (TV) {episode} [role] <billing>``.

A credit is parsed with built-in regular-expression and string functions, so millions of
distinct credits parse in parallel inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusflow.functions.text import trim_controls

# Production kinds in their sort order.
KINDS = ["THEATRICAL_MOVIE", "TV_SERIES", "TV_MINI_SERIES", "TV_MOVIE", "VIDEO_MOVIE", "VIDEO_GAME"]

# A release-year marker such as (1999), (2005/II) or (2005II).
YEAR_MARKER = r"\([12][890]\d{2}/?[IVX]*\)"

# Columns a parsed credit adds, in order.
CREDIT_FIELDS = ["title", "year", "title_no", "kind", "episode", "billing", "role"]

# ``\z`` is the very end; ``$`` would also match before a final line ending.
STRICT_INT = r"^[+-]?[0-9]+\z"


def strict_int(text: Column, type_name: str = "int") -> Column:
    """The integer written in ``text`` (optional sign and digits only), null if it is not one or overflows."""
    return F.when(text.rlike(STRICT_INT), text.try_cast(type_name))


def _between(details: Column, open_char: str, close_char: str) -> Column:
    """Text between the first ``open_char`` and the next ``close_char``; null when either is missing."""
    o, c = "\\" + open_char, "\\" + close_char
    pattern = f"{o}([^{c}]*){c}"
    return F.when(details.rlike(pattern), F.regexp_extract(details, pattern, 1))


def with_parsed_credit(df: DataFrame, credit_col: str, ok_col: str = "parsed") -> DataFrame:
    """Add the seven credit fields parsed from ``credit_col`` and a boolean ``ok_col``.

    The marker is the last year marker in the text, else the first ``(????`` up to the
    next ``)``. No marker, a marker at position 0 or an unclosed ``(????`` means no
    parse; then every field is null and ``ok_col`` is false.
    """
    c = trim_controls(F.col(credit_col))
    last_marker = F.regexp_extract(c, r"(?s)^(.*)(" + YEAR_MARKER + ")", 2)
    last_pos = F.length(F.regexp_extract(c, r"(?s)^(.*)(" + YEAR_MARKER + ")", 1))
    unknown_at = F.instr(c, "(????")
    close_rel = F.instr(c.substr(unknown_at, F.lit(1 << 30)), ")")
    unknown_close = F.when((unknown_at > 0) & (close_rel > 0), unknown_at + close_rel - 1).otherwise(F.lit(0))
    has_year = last_marker != F.lit("")
    has_unknown = (unknown_at > 0) & (unknown_close > 0)
    staged = df.withColumn("_c", c).withColumn(
        "_m",
        F.when(has_year, F.struct(last_marker.alias("text"), last_pos.alias("pos"))).when(
            has_unknown,
            F.struct(
                c.substr(unknown_at, unknown_close - unknown_at + 1).alias("text"),
                (unknown_at - 1).alias("pos"),
            ),
        ),
    )
    m_text, m_pos, cc = F.col("_m.text"), F.col("_m.pos"), F.col("_c")
    ok = F.col("_m").isNotNull() & (m_pos > 0)
    series = cc.startswith('"')
    raw_title = cc.substr(F.lit(1), m_pos - 1)
    title = F.when(series, raw_title.substr(F.lit(2), F.length(raw_title) - 2)).otherwise(raw_title)
    details = cc.substr(m_pos + F.length(m_text) + 1, F.lit(1 << 30))
    kind = (
        F.when(series & cc.contains("(mini"), F.lit("TV_MINI_SERIES"))
        .when(series, F.lit("TV_SERIES"))
        .when(details.contains("(TV)"), F.lit("TV_MOVIE"))
        .when(details.contains("(V)"), F.lit("VIDEO_MOVIE"))
        .when(details.contains("(VG)"), F.lit("VIDEO_GAME"))
        .otherwise(F.lit("THEATRICAL_MOVIE"))
    )
    year_text = F.substring(m_text, 2, 4)
    year = F.when(year_text != F.lit("????"), year_text.cast("int"))
    title_no = F.when(F.length(m_text) > 6, m_text.substr(F.lit(7), F.length(m_text) - 7))
    episode = F.when(series, _between(details, "{", "}"))
    billing = strict_int(_between(details, "<", ">"))
    role = _between(details, "[", "]")
    fields = {
        "title": title,
        "year": year,
        "title_no": title_no,
        "kind": kind,
        "episode": episode,
        "billing": billing,
        "role": role,
    }
    out = staged.withColumn(ok_col, F.coalesce(ok, F.lit(False)))
    out = out.withColumns({k: F.when(F.col(ok_col), v) for k, v in fields.items()})
    return out.drop("_c", "_m")


def kind_order(kind: Column) -> Column:
    """Sort position of a kind: the six known kinds first in their order, then any other text."""
    pos = F.array_position(F.array(*[F.lit(k) for k in KINDS]), kind)
    return F.when(pos > 0, pos).otherwise(F.lit(len(KINDS) + 1))


def clean_credit_columns(df: DataFrame) -> DataFrame:
    """Turn the export placeholders of a credits table into nulls.

    A year or billing of -1 and the text ``null`` in title_no, episode or role mean missing.
    """
    return df.withColumns(
        {
            "year": F.when(F.col("year") != -1, F.col("year")),
            "billing": F.when(F.col("billing") != -1, F.col("billing")),
            "title_no": F.when(F.col("title_no") != "null", F.col("title_no")),
            "episode": F.when(F.col("episode") != "null", F.col("episode")),
            "role": F.when(F.col("role") != "null", F.col("role")),
        }
    )
