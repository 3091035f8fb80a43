"""Written results: lines of counts in order, casts, and typed tables next to their quarantine."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from corpusflow.plans import articles, films, ingest, tags
from corpusflow.session import table
from corpusflow.sources import dumps, feed
from corpusflow.sources.sinks import write_counts, write_with_quarantine


def in_file_order(spark, path):
    return [r.value for r in spark.read.text(path).selectExpr("value", "_metadata.file_name f", "monotonically_increasing_id() i").orderBy("f", "i").collect()]


def test_counts_are_written_in_rank_order(spark, small, scratch):
    ranked = tags.ranked_tag_counts_by_author(spark, small)
    write_counts(ranked, f"{scratch}/ranked")
    keys = [c for c in ranked.columns if c not in ("rank", "n")]
    want = ["###".join("null" if r[k] is None else r[k] for k in keys) + f"\t{r.n}" for r in ranked.orderBy("rank").collect()]
    assert in_file_order(spark, f"{scratch}/ranked") == want
    with pytest.raises(AnalysisException):
        write_counts(ranked, f"{scratch}/ranked")


def test_unranked_counts_and_casts(spark, small, scratch):
    write_counts(articles.line_word_counts(spark, small), f"{scratch}/words")
    want = {f"{r.word}\t{r.n}" for r in articles.line_word_counts(spark, small).collect()}
    assert set(in_file_order(spark, f"{scratch}/words")) == want
    films.write_film_casts(spark, small, f"{scratch}/casts")
    rows = films.film_casts(spark, small).collect()
    want = ["\t".join([f"{r.title}##{-1 if r.year is None else r.year}##{r.title_no or 'null'}", *r.actors]) for r in rows]
    assert sorted(in_file_order(spark, f"{scratch}/casts")) == sorted(want)


@pytest.mark.parametrize(
    "name, read",
    [("article_feed", feed.ingest_article_feed), ("count_lines", feed.read_count_lines), ("ratings_dump", dumps.ingest_ratings)],
)
def test_rejects_are_stored_with_their_reason(spark, odd, scratch, name, read):
    rows, rejects = read(table(spark, odd, name))
    write_with_quarantine(rows, rejects, f"{scratch}/{name}")
    assert spark.read.parquet(f"{scratch}/{name}/table").count() == rows.count()
    stored = spark.read.parquet(f"{scratch}/{name}/quarantine")
    assert stored.count() == rejects.count() and stored.where("reason IS NULL").isEmpty()


def test_content_of_rating_lines(spark, scratch):
    """A full film, an episode with missing values, and a title that names no film; all made up."""
    titles = ["Harbor (2005/II) (V)", '"Night Desk" (????) {Opening (#1.1)}', "Harbor"]
    lines = [("d", 297 + i, f"{'':6}0000012210 {1500 + i:>8} {7.5:>5} {t}") for i, t in enumerate(titles)]
    spark.createDataFrame(lines, "dump_file string, line_no long, line string").write.parquet(f"{scratch}/ratings_dump.parquet")
    ingest.write_ratings_text(spark, scratch, f"{scratch}/out")
    assert sorted(in_file_order(spark, f"{scratch}/out")) == [
        "0000012210\t1500\t7.5\tHarbor\t2005\tII\tVIDEO_MOVIE\tnull\t-1\tnull",
        "0000012210\t1501\t7.5\tNight Desk\t-1\tnull\tTV_SERIES\tOpening (#1.1)\t-1\tnull",
        "0000012210\t1502\t7.5\tnull",
    ]
