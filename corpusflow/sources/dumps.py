"""Raw filmography and ratings dumps turned into tables.

A dump table holds one row per line: ``dump_file, line_no, line``. Filmography blocks
(an actor line, then credit lines, ended by a blank line) are assembled with a
forward fill over chunks of lines, so neither a long file nor a long block lands in a
single task, and the result does not depend on how files were split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.functions.credits import CREDIT_FIELDS, strict_int, with_parsed_credit
from corpusflow.functions.text import trim_controls
from corpusflow.operators.partitioning import broadcast_if_small
from corpusflow.operators.scan import CHUNK_LINES, label_runs

# Preamble lengths of the two dump layouts.
FILMOGRAPHY_PREAMBLE = 239
RATINGS_PREAMBLE = 296

# A rating line is at least this long; a shorter line ends the ratings list.
RATING_MIN_LENGTH = 33

DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def filmography_blocks(
    dump: DataFrame, skip: int = FILMOGRAPHY_PREAMBLE, file_col: str = "dump_file", chunk_lines: int = CHUNK_LINES
) -> DataFrame:
    """One row per block line with a non-empty credit: ``dump_file, block_line, line_no, actor, credit``.

    After the preamble, a block is a maximal run of non-blank lines (blank: empty after
    trimming characters up to U+0020). Its first line holds the actor before the first
    tab and a credit after it; later lines hold one credit each. ``chunk_lines`` sets how
    many consecutive lines one window task labels.
    """
    d = dump.where(F.col("line_no") > skip).select(F.col(file_col).alias("dump_file"), "line_no", "line")
    blank = trim_controls(F.col("line")) == ""
    header_actor = trim_controls(F.substring_index("line", "\t", 1))
    d = label_runs(d, "dump_file", "line_no", blank, header_actor, skip, chunk_lines)
    d = d.withColumnRenamed("run_start", "block_line").withColumnRenamed("run_head", "actor")
    is_header = F.col("line_no") == F.col("block_line")
    has_tab = F.instr("line", "\t") > 0
    header_credit = F.when(has_tab, trim_controls(F.col("line").substr(F.instr("line", "\t") + 1, F.lit(1 << 30))))
    credit = F.when(is_header, F.coalesce(header_credit, F.lit(""))).otherwise(trim_controls(F.col("line")))
    out = d.select("dump_file", "block_line", "line_no", "actor", credit.alias("credit"))
    return out.where(F.col("credit") != "")


def parse_credit_strings(blocks: DataFrame) -> DataFrame:
    """Each distinct credit that parses, with its seven fields."""
    distinct = blocks.select("credit").distinct()
    parsed = with_parsed_credit(distinct, "credit")
    return parsed.where("parsed").select("credit", *CREDIT_FIELDS)


def keep_first_credits(parsed: DataFrame, full_key: bool = False) -> DataFrame:
    """Within a block, keep one credit per identity key: the one with the smallest line number.

    The identity is (title, year, kind, role, billing), nulls equal; ``full_key`` adds
    title_no and episode. Output: ``dump_file, block_line, line_no, actor`` and the fields.
    """
    key = ["title", "year", "kind", "role", "billing"] + (["title_no", "episode"] if full_key else [])
    rest = [c for c in ["actor"] + CREDIT_FIELDS if c not in key]
    first = parsed.groupBy("dump_file", "block_line", *key).agg(F.min(F.struct("line_no", *rest)).alias("_first"))
    kept = first.select("dump_file", "block_line", *key, "_first.*")
    return kept.select("dump_file", "block_line", "line_no", "actor", *CREDIT_FIELDS)


def split_parsed_credits(parsed: DataFrame, full_key: bool = False) -> tuple[DataFrame, DataFrame]:
    """Parsed block lines into the de-duplicated credits table and the rejected credit lines."""
    rejects = parsed.where(~F.col("parsed")).select(
        "dump_file", "line_no", "credit", F.lit("no_parse").alias("reason")
    )
    credits = keep_first_credits(parsed.where("parsed"), full_key).drop("block_line")
    return credits, rejects


def ingest_filmographies(
    dump: DataFrame, skip: int = FILMOGRAPHY_PREAMBLE, full_key: bool = False, chunk_lines: int = CHUNK_LINES
) -> tuple[DataFrame, DataFrame]:
    """The de-duplicated typed credits table and the rejected credit lines.

    Credits with no parse are rejected with reason ``no_parse``; a block without a
    valid credit simply gives no row.
    """
    parsed = with_parsed_credit(filmography_blocks(dump, skip, chunk_lines=chunk_lines), "credit")
    return split_parsed_credits(parsed, full_key)


def block_credits(dump: DataFrame, skip: int = FILMOGRAPHY_PREAMBLE) -> DataFrame:
    """Kept credits with their block: ``dump_file, block_line, line_no, actor`` and the fields."""
    parsed = with_parsed_credit(filmography_blocks(dump, skip), "credit").where("parsed")
    return keep_first_credits(parsed)


def rating_lines(
    dump: DataFrame, skip: int = RATINGS_PREAMBLE, stop_at_break: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Fixed-width rating lines cut into fields, and the lines with bad numbers.

    Columns: distribution [6,16) as is; votes [17,25), score [26,31) and the title from
    32, trimmed (0-based, half-open). With ``stop_at_break`` only lines before the first
    line shorter than 33 characters of each file are read; otherwise every long line is.
    """
    d = dump.where(F.col("line_no") > skip).select("dump_file", "line_no", "line")
    short = F.length("line") < RATING_MIN_LENGTH
    if stop_at_break:
        breaks, _ = broadcast_if_small(d.where(short).groupBy("dump_file").agg(F.min("line_no").alias("_break")))
        d = d.join(breaks, "dump_file", "left").where(F.col("_break").isNull() | (F.col("line_no") < F.col("_break")))
    d = d.where(~short)
    votes_text = trim_controls(F.substring("line", 18, 8))
    score_text = trim_controls(F.substring("line", 27, 5))
    cut = d.select(
        "dump_file",
        "line_no",
        "line",
        F.substring("line", 7, 10).alias("distribution"),
        strict_int(votes_text).alias("votes"),
        F.when(score_text.rlike(DECIMAL), score_text.cast("double")).alias("score"),
        trim_controls(F.col("line").substr(F.lit(RATING_MIN_LENGTH), F.lit(1 << 30))).alias("title"),
    )
    ok = F.col("votes").isNotNull() & F.col("score").isNotNull()
    kept = cut.where(ok).select("dump_file", "line_no", "distribution", "votes", "score", "title")
    rejects = cut.where(~ok).select("dump_file", "line_no", "line", F.lit("bad_number").alias("reason"))
    return kept, rejects


def ingest_ratings(dump: DataFrame, skip: int = RATINGS_PREAMBLE) -> tuple[DataFrame, DataFrame]:
    """Typed ratings with the title parsed as a credit (null fields when it has no parse)."""
    kept, rejects = rating_lines(dump, skip)
    parsed = with_parsed_credit(kept.withColumnRenamed("title", "_title"), "_title")
    out = parsed.select("dump_file", "line_no", "distribution", "votes", "score", *CREDIT_FIELDS)
    return out, rejects
