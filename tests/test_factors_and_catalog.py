"""Factor analyses and questions on named tables, on the smallest tables and on made-up counts."""

import numpy as np
import pytest

from strata.plans import factors, named
from strata.plans.screening import AGE_BAND_SQL, with_clean_sql
from strata.sources.storage import Workspace
from tests.helpers import duckdb_rows


def test_associations_are_those_of_the_plain_formula(spark, sf_tiny):
    found = {r.factor: r for r in named.association_report(spark, sf_tiny).collect()}
    assert set(found) == set(named.FACTORS)
    for name, row in found.items():
        value = AGE_BAND_SQL if name == "age_band" else name
        _, groups = duckdb_rows(with_clean_sql(
            f"SELECT v, count(*), count(*) FILTER (WHERE is_positive) FROM (SELECT *, {value} AS v FROM clean) GROUP BY v"), sf_tiny)
        seen = np.array([[g[2], g[1] - g[2]] for g in groups], float)
        n, k = seen.sum(), len(seen)
        fair = seen.sum(axis=1, keepdims=True) * seen.sum(axis=0) / n
        chi = ((seen - fair) ** 2 / fair).sum()
        d = (k - 1) / (n - 1)
        strength = np.sqrt(max(0, chi / n - d) / min((k - 1) * (1 - d), 1 - 1 / (n - 1)))
        assert (row.rows, row.groups, row.smallest_group) == (n, k, seen.sum(axis=1).min())
        assert row.chi_square == pytest.approx(chi) and row.strength == pytest.approx(strength)


def test_stored_star_answers_again_without_its_input(spark, sf_tiny):
    first = named.association_report(spark, sf_tiny).collect()
    plan = named.star_associations(spark)
    assert sorted(plan.collect()) == sorted(first)
    assert not any("screenings.parquet" in f for f in plan.inputFiles())


def test_catalog_describes_every_stored_column(spark, sf_tiny):
    ws = Workspace.fresh(spark, "catalog-test")
    found = {(r.table_name, r.column_name): r for r in named.data_catalog(spark, sf_tiny, ws).collect()}
    for schema, table in [("screening_raw", "raw"), ("screening_clean", "clean"), ("screening_star", "fact")]:
        rows = spark.table(f"{schema}.{table}").drop("_ingested_at", "_processed_at").toPandas()
        assert {c for t, c in found if t == table} == set(rows.columns)
        for c in rows.columns:
            row = found[table, c]
            assert (row.rows, row.nulls, row.distinct_values) == (len(rows), rows[c].isna().sum(), rows[c].nunique())
            if row.min_value is not None:
                assert (row.min_value, row.max_value) == (rows[c].min(), rows[c].max())
    assert found["clean", "age"].data_type == "int" and found["fact", "screening_id"].min_value is None


def test_odds_of_a_single_factor_are_the_cross_ratio():
    x = np.array([[1.0, 0.0], [1.0, 1.0]])
    beta, errors = factors.fit_odds(x, np.array([50.0, 40.0]), np.array([10.0, 20.0]))
    assert np.exp(beta[1]) == pytest.approx((20 / 20) / (10 / 40))
    assert errors[1] == pytest.approx(np.sqrt(1 / 10 + 1 / 40 + 1 / 20 + 1 / 20))
    assert factors.fit_odds(x, np.array([50.0, 40.0]), np.array([0.0, 40.0])) is None
    assert factors.fit_odds(np.ones((2, 2)), np.array([5.0, 4.0]), np.array([1.0, 2.0])) is None


def test_adjusted_effects_solve_the_likelihood_equations(spark, sf_tiny):
    found = factors.adjusted_factor_effects(spark, sf_tiny).collect()
    assert [r.factor for r in found] == ["age_decades", "female", "jaundice", "family_history", "used_app_before"]
    assert all(r.low < r.odds_ratio < r.high for r in found) and len({r.rows for r in found}) == 1
