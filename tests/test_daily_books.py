"""Daily books against brute force, read at once and in steps that stop and resume."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import diff, duck, rows_of_duck, rows_of_spark
from pitenrich.plans.sql import reference_sql
from pitenrich.sources import tables
from pitenrich.streaming import daily_books, sources
from pitenrich.streaming.jobs import run_until_consumed


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_against_brute_force(spark, request, name):
    folder = request.getfixturevalue(name)
    got = rows_of_spark(daily_books.close_daily_books_job(spark, folder))
    want = rows_of_duck(duck(folder), reference_sql("daily_books"))
    assert want and got == want, diff(got, want)


def test_stopping_and_resuming_changes_no_row(spark, sf0001, tmp_path):
    """Each run lands a third of the feed; copies of some earlier bets land again in the next."""
    bets, _ = tables.feeds(spark, sf0001)
    cuts = [0, *bets.approxQuantile("seq", [0.3, 0.6], 0.0), 1 << 62]
    closed = None
    for low, high in zip(cuts, cuts[1:]):
        part = bets.filter((F.col("seq") > low) & (F.col("seq") <= high) | (F.col("seq") <= low) & (F.col("seq") % 5 == 0))
        sources.land(part, f"{tmp_path}/feed")
        books = daily_books.DailyBooks(f"{tmp_path}/books")
        run_until_consumed(sources.folder_stream(spark, f"{tmp_path}/feed", "bet_feed"), books, f"{tmp_path}/checkpoint")
        figures = {(r.day, r.team_id): (r.close_seq, r.closed_bets, r.closed_stake) for r in books.report(spark).filter("close_seq IS NOT NULL").collect()}
        assert closed is None or all(figures[key] == value for key, value in closed.items())
        closed = figures
    want = rows_of_duck(duck(sf0001), reference_sql("daily_books"))
    got = rows_of_spark(books.report(spark))
    assert got == want, diff(got, want)
