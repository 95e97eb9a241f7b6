"""Approximate answers within their stated bounds, checked against exact brute force, and
the risk model against its bar on held-out rows."""

import math

import duckdb
from pyspark.sql import functions as F

from strata.plans import approximate, model
from strata.plans.common import clean
from strata.plans.screening import with_clean_sql
from tests.helpers import data_dir


def _con(base):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("screenings", "upload_files"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def test_age_quartiles_within_rank_error(spark):
    base = data_dir("sf0.01")
    got = {r.country: r for r in approximate.approx_age_quantiles_by_country(spark, base).collect()}
    ages = {}
    for country, age in _con(base).execute(with_clean_sql("SELECT country, age FROM clean WHERE age IS NOT NULL")).fetchall():
        ages.setdefault(country, []).append(age)
    assert set(got) == set(ages)
    for country, values in ages.items():
        n = len(values)
        row = got[country]
        assert row.rows == n
        assert row.p25 <= row.p50 <= row.p75
        for p, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            assert v in values
            assert sum(x < v for x in values) <= (p + 0.01) * n
            assert sum(x <= v for x in values) >= (p - 0.01) * n


def test_distinct_countries_per_site_within_five_percent(spark):
    base = data_dir("sf0.01")
    exact = dict(_con(base).execute("""
        SELECT f.site_code, count(DISTINCT trim(regexp_replace(
                 CASE WHEN trim(contry_of_res, ' ') = '?' THEN NULL ELSE contry_of_res END, '^''|''$', '', 'g'), ' '))
        FROM screenings s LEFT JOIN (SELECT DISTINCT site_code, source_file, received_at FROM upload_files) f
        USING (source_file, received_at) GROUP BY 1""").fetchall())
    got = {r.site_code: r.countries for r in approximate.approx_distinct_countries_by_site(spark, base).collect()}
    assert set(got) == set(exact)
    for site, e in exact.items():
        assert abs(got[site] - e) <= (1 if e < 20 else 0.05 * e), site


def test_heavy_hitters_bounds(spark):
    for scale in ("sf0.01", "odd"):
        base = data_dir(scale)
        counts = dict(_con(base).execute(with_clean_sql("SELECT country, count(*) FROM clean GROUP BY 1")).fetchall())
        n = sum(counts.values())
        got = {r.country: r.estimated_rows for r in approximate.approx_top_countries(spark, base).collect()}
        assert {c for c, v in counts.items() if c is not None and v >= 0.02 * n} <= set(got)
        assert not ({c for c, v in counts.items() if c is None or v < 0.01 * n} & set(got))
        for c, est in got.items():
            assert abs(est - counts[c]) <= 0.005 * n


def test_risk_model_beats_the_base_rate(spark):
    base = data_dir("sf0.01")
    scored = model.positive_risk_model(spark, base).collect()
    rows = clean(spark, base).where(F.col("is_positive").isNotNull() & F.col("taken_at").isNotNull())
    train = rows.where(F.col("taken_at") < F.lit(model.TRAIN_BEFORE))
    share = train.agg(F.avg(F.col("is_positive").cast("double"))).first()[0]
    assert len(scored) == rows.where(F.col("taken_at") >= F.lit(model.TRAIN_BEFORE)).count()

    def loss(p, y):
        p = min(max(p, 1e-6), 1 - 1e-6)
        return -math.log(p) if y else -math.log(1 - p)

    assert all(0.0 <= r.probability <= 1.0 for r in scored)
    model_loss = sum(loss(r.probability, r.is_positive) for r in scored) / len(scored)
    base_loss = sum(loss(share, r.is_positive) for r in scored) / len(scored)
    assert model_loss < base_loss
    yes = [r.probability for r in scored if r.family_history is True]
    no = [r.probability for r in scored if r.family_history is False]
    assert sum(yes) / len(yes) > sum(no) / len(no)
