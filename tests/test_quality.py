"""Deduplication and quarantine jobs against SQL statements of their expected rows."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck, rows_of
from widen.plans import quality, quality_sql

CASES = [
    (quality.dedup_trans_job, quality_sql.DISTINCT_TRANS_SQL),
    (quality.dedup_account_job, quality_sql.DISTINCT_ACCOUNT_SQL),
    (quality.dedup_movie_roles_job, quality_sql.DISTINCT_ROLES_SQL),
    (quality.trans_conflicting_ids_job, quality_sql.CONFLICTING_TRANS_IDS_SQL),
    (quality.validate_trans_job, quality_sql.TRANS_QUARANTINE_SQL),
    (quality.validate_bank_links_job, quality_sql.BANK_LINK_ORPHANS_SQL),
    (quality.validate_movie_links_job, quality_sql.MOVIE_LINK_ORPHANS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["small", "odd"])
def test_job_matches_sql(spark, request, job, sql, where):
    base = request.getfixturevalue(where)
    assert_same_rows(job(spark, base), duck(base), sql)


def test_clean_and_quarantine_partition_the_input(spark, odd):
    from widen.sources.tables import read_table
    clean, bad, counts = quality.validate_trans_tables(spark, odd)
    trans = read_table(spark, odd, "trans")
    assert clean.count() + bad.count() == trans.count()
    assert clean.columns == trans.columns
    assert sum(counts.values()) >= bad.count() > 0
    exploded = bad.selectExpr("explode(reasons) AS r").groupBy("r").count().collect()
    assert {r["r"]: r["count"] for r in exploded} == {k: v for k, v in counts.items() if v}


def test_nulls_count_as_equal_in_dedup(spark):
    # made-up rows: two identical rows with NULLs, one differing only by case
    df = spark.createDataFrame([(1, None, "a"), (1, None, "a"), (1, None, "A")], "x long, y string, z string")
    from widen.operators.quality import distinct_rows
    assert len(rows_of(distinct_rows(df))) == 2


def test_link_checks_partition_rows(spark, odd):
    from widen.sources.tables import read_tables
    t = read_tables(spark, odd, ("account", "district", "disp", "client", "movies", "directors", "actors",
                                 "movies_directors", "movies_genres", "movie_roles", "directors_genres"))
    bad = quality.bank_link_orphans(t["account"], t["district"], t["disp"], t["client"])
    passing = quality.bank_rows_passing_links(t["account"], t["district"], t["disp"], t["client"])
    for name, key in (("disp", "disp_id"), ("account", "account_id"), ("client", "client_id")):
        broken = {r[0] for r in bad.where(f"source = '{name}'").select("row_id").collect()}
        rows = t[name].collect()
        want = [r for r in rows if r[key] not in broken]
        assert sorted(map(tuple, passing[name].collect()), key=repr) == sorted(map(tuple, want), key=repr)
    movie_passing = quality.movie_rows_passing_links(
        t["movies"], t["directors"], t["actors"], t["movies_directors"], t["movies_genres"],
        t["movie_roles"], t["directors_genres"])
    movie_ids = {r[0] for r in t["movies"].select("movie_id").collect()}
    actor_ids = {r[0] for r in t["actors"].select("actor_id").collect()}
    want_roles = [tuple(r) for r in t["movie_roles"].collect() if r["movie_id"] in movie_ids and r["actor_id"] in actor_ids]
    assert sorted(map(tuple, movie_passing["movie_roles"].collect()), key=repr) == sorted(want_roles, key=repr)


def test_every_link_row_is_passed_on_or_quarantined(spark, odd):
    broken = {(r["source"], r["row_id"]) for r in quality.validate_bank_links_job(spark, odd).collect()}
    for table, key in (("disp", "disp_id"), ("client", "client_id")):
        passed = {r[0] for r in spark.table(f"{table}_linked").select(key).collect()}
        held = {row for source, row in broken if source == table}
        everything = {r[0] for r in spark.read.parquet(f"{odd}/{table}.parquet").select(key).collect()}
        assert passed | held == everything
