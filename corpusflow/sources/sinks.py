"""Text sinks: ``key<TAB>value`` count files and tab-separated record lines.

Writers never overwrite: an existing output folder is an error, so a finished result
is never clobbered by a rerun.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def placeholder(col: Column, missing: str = "null") -> Column:
    """A column as text with a placeholder for null (``concat_ws`` would skip it)."""
    return F.coalesce(col.cast("string"), F.lit(missing))


def write_lines(lines: DataFrame, path: str, order_by: list[str] | None = None) -> None:
    """Write a one-column ``line`` DataFrame as text files into a new folder.

    With ``order_by`` the files are written in that global order (part files in sequence).
    """
    out = lines
    if order_by:
        out = out.orderBy(*order_by)
    out.select("line").write.mode("errorifexists").text(path)


def write_keyed_text(
    df: DataFrame,
    path: str,
    keys: list[str],
    value: Column | str,
    key_sep: str = "###",
    order_by: list[str] | None = None,
) -> None:
    """Write ``key<TAB>value`` lines, keys joined by ``key_sep``, into a new folder."""
    cols = [F.col(c) for c in order_by] if order_by else []
    value_col = F.col(value) if isinstance(value, str) else value
    key_text = F.concat_ws(key_sep, *[placeholder(F.col(k)) for k in keys])
    lines = df.select(*cols, F.concat(key_text, F.lit("\t"), placeholder(value_col)).alias("line"))
    write_lines(lines, path, order_by)


def write_quarantine(rejects: DataFrame, path: str) -> None:
    """Store rejected rows, with their reason, as Parquet in a new folder."""
    rejects.write.mode("errorifexists").parquet(path)


def write_counts(counts: DataFrame, path: str) -> None:
    """Write the result of any counting job as ``key<TAB>n`` lines into a new folder.

    The key is every column but ``n``. Ranked results are written in rank order, without the rank.
    """
    places = [c for c in ("rank", "pos", "position") if c in counts.columns]
    keys = [c for c in counts.columns if c not in ("n", *places)]
    write_keyed_text(counts, path, keys, "n", order_by=places or None)


def write_with_quarantine(rows: DataFrame, rejects: DataFrame, path: str) -> None:
    """Store typed rows in ``<path>/table`` and what was rejected, with its reason, in ``<path>/quarantine``."""
    write_quarantine(rejects, f"{path}/quarantine")
    rows.write.mode("errorifexists").parquet(f"{path}/table")
