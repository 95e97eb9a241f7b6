"""Jobs that no SQL states: profiles, pairs, traits, spans of weeks and spellings, against brute force."""

import datetime as dt
import itertools
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.plans import breakpoints, corrections, profiles, quality, spellings, traits
from strata.plans.screening import ITEMS
from strata.plans.silver import silver_clean
from strata.sources.storage import Workspace
from strata.sources.tables import DELIVERY_COLUMNS
from tests.helpers import data_dir


def test_profiles_are_all_sets_of_answers_that_many_rows_share(spark, monkeypatch):
    monkeypatch.setattr(profiles, "ONE_IN", 8)
    draw = random.Random(4)
    values = {"age_band": ["18-24", "Unknown"], "gender": ["f", "m", None], "ethnicity": ["a", "b", "c"], "jaundice": [True, None],
              "family_history": [True, False], "country": list("qrstuvwxyz"), "respondent": ["Self"], "used_app_before": [None]}
    people = [{c: draw.choice(v) for c, v in values.items()} | {"is_positive": draw.choice([True, False, None])} for _ in range(120)]
    schema = ", ".join(f"{c} {'boolean' if c in ('jaundice', 'family_history', 'used_app_before') else 'string'}"
                       for c in profiles.ANSWER_COLUMNS) + ", is_positive boolean"
    text = lambda v: str(v).lower() if isinstance(v, bool) else v
    expected = {}
    for person in people:
        answers = [f"{c}={text(person[c])}" for c in profiles.ANSWER_COLUMNS if person[c] not in (None, "Unknown")]
        for n in range(1, len(answers) + 1):
            for part in itertools.combinations(answers, n):
                rows, positives = expected.get(part, (0, 0))
                expected[part] = rows + 1, positives + (person["is_positive"] is True)
    df = spark.createDataFrame([tuple(p[c] for c in [*profiles.ANSWER_COLUMNS, "is_positive"]) for p in people], schema)
    found = {tuple(r.answers): (r.rows, r.positives) for r in profiles.frequent_profiles(df).collect()}
    assert found == {k: v for k, v in expected.items() if v[0] >= 15} and len(found) > 20


def test_answer_rules_beat_every_simpler_profile(spark, tmp_path):
    base = data_dir("sf0.001")
    ws = Workspace(spark, str(tmp_path))
    rules = {tuple(r.answers): r for r in profiles.answer_rules(spark, base, ws).collect()}
    rates = {tuple(r.answers): Fraction(r.positives, r.rows) for r in ws.read("profiles").collect()}
    total, positives = ws.read("clean").agg(F.count("*"), F.count_if("is_positive")).first()
    rates[()] = Fraction(positives, total)
    simpler = lambda answers: (part for n in range(len(answers)) for part in itertools.combinations(answers, n))
    assert set(rules) == {a for a, rate in rates.items() if a and all(rate > rates[part] for part in simpler(a))}
    for answers, r in rules.items():
        assert r.pct_positive == pytest.approx(float(100 * rates[answers]))
        assert r.lift == pytest.approx(float(rates[answers] / rates[()]))


def test_pairing_by_age_finds_the_most_pairs():
    def most(exposed, controls):
        """Pairs found by looking for augmenting paths."""
        owner = {}

        def place(i, seen):
            for j, age in enumerate(controls):
                if abs(age - exposed[i]) <= profiles.YEARS_APART and j not in seen:
                    seen.add(j)
                    if j not in owner or place(owner[j], seen):
                        owner[j] = i
                        return True
            return False

        return sum(place(i, set()) for i in range(len(exposed)))

    draw = random.Random(1)
    for _ in range(300):
        exposed, controls = ([draw.randrange(15, 35) for _ in range(draw.randrange(8))] for _ in range(2))
        ages = [(a, exposed.count(a), controls.count(a)) for a in sorted({*exposed, *controls})]
        steps = profiles.pair_ages(ages)
        assert sum(s[4] for s in steps) == most(exposed, controls)
        assert all(abs(s[0] - s[2]) <= profiles.YEARS_APART for s in steps)


def test_matched_pairs_are_alike_and_nobody_is_in_two(spark, tmp_path):
    base, ws = data_dir("sf0.001"), Workspace(spark, str(tmp_path))
    pairs = profiles.matched_factor_effect(spark, base, ws).collect()
    people = {(r.source_file, r.line_no): r for r in ws.read("tests").collect()}
    used = [(p.exposed_file, p.exposed_line) for p in pairs] + [(p.control_file, p.control_line) for p in pairs]
    assert pairs and len(used) == len(set(used))
    groups = {}
    for r in people.values():
        if None not in (r.age, r.family_history, r.is_positive):
            group = groups.setdefault(tuple(r[c] for c in profiles.ALIKE), {})
            group.setdefault(r.age, [0, 0])[not r.family_history] += 1
    assert len(pairs) == sum(s[4] for g in groups.values() for s in profiles.pair_ages([(a, *n) for a, n in sorted(g.items())]))
    for p in pairs:
        one, other = people[p.exposed_file, p.exposed_line], people[p.control_file, p.control_line]
        assert one.family_history and not other.family_history and abs(one.age - other.age) <= profiles.YEARS_APART
        assert all(one[c] == other[c] for c in profiles.ALIKE)
        assert (p.exposed_positive, p.control_positive) == (one.is_positive, other.is_positive)
    effect = ws.read("effect").first()
    only = sum(p.exposed_positive and not p.control_positive for p in pairs), sum(p.control_positive and not p.exposed_positive for p in pairs)
    assert (effect.pairs, effect.only_exposed_positive, effect.only_control_positive) == (len(pairs), *only)


def test_difficulties_maximise_the_conditional_likelihood():
    def log_likelihood(d, answers):
        total = 0.0
        for a in answers:
            same_sum = [b for b in itertools.product((0, 1), repeat=len(d)) if sum(b) == sum(a)]
            total += -np.dot(a, d) - np.log(sum(np.exp(-np.dot(b, d)) for b in same_sum))
        return total

    rng = np.random.default_rng(2)
    answers = [tuple(int(rng.random() < 1 / (1 + np.exp(d - t))) for d in (-1, 0, 0.5, 1)) for t in rng.normal(size=80)]
    open_ = [a for a in answers if 0 < sum(a) < 4]
    rows = np.array([sum(sum(a) == s for a in open_) for s in range(5)], float)
    d = traits.item_difficulties(np.sum(open_, axis=0).astype(float), rows)
    best = log_likelihood(d, open_)
    assert abs(d.sum()) < 1e-9
    for i, step in itertools.product(range(4), (-1e-3, 1e-3)):
        assert log_likelihood(d + step * np.eye(4)[i], open_) < best
    for s in (1, 2, 3):
        assert (1 / (1 + np.exp(d - traits.trait_level(d, s)))).sum() == pytest.approx(s)
    # An item that everybody scores has no finite difficulty.
    assert traits.item_difficulties(np.array([9.0, 3, 6]), np.array([0, 0, 9.0, 0])) is None


def test_trait_scores_describe_items_and_sums(spark):
    base = data_dir("sf0.001")
    found = {(r.kind, r.label): r for r in traits.trait_scores(spark, base).collect()}
    answered = silver_clean(spark, base).where(" AND ".join(f"{c} IN (0, 1)" for c in ITEMS))
    scored = answered.agg(*[F.sum(c).alias(c) for c in ITEMS]).first()
    assert [found["item", c].rows for c in ITEMS] == list(scored)
    assert sum(found["sum", str(s)].rows for s in range(11)) == answered.count()
    by_difficulty = sorted(ITEMS, key=lambda c: found["item", c].value)
    assert [scored[c] for c in by_difficulty] == sorted(scored, reverse=True)
    levels = [found["sum", str(s)].value for s in range(11)]
    assert levels[0] is levels[10] is None and levels[1:10] == sorted(levels[1:10])


def test_spans_are_the_cheapest_cut():
    def cost(rows, bad, cuts):
        total = 0.0
        for a, b in itertools.pairwise([0, *cuts, len(rows)]):
            n, k = sum(rows[a:b]), sum(bad[a:b])
            total += 10 - 2 * sum(x * np.log(x / n) for x in (k, n - k) if x)
        return total

    draw = random.Random(7)
    for _ in range(60):
        weeks = draw.randrange(1, 9)
        rows = [draw.randrange(1, 400) for _ in range(weeks)]
        bad = [min(n, int(n * draw.choice((0, 0.05, 0.3, 1)))) for n in rows]
        cuts = [c for k in range(weeks) for c in itertools.combinations(range(1, weeks), k)]
        starts = breakpoints.cheapest_spans(np.array(rows), np.array(bad))
        assert starts[0] == 0 and cost(rows, bad, starts[1:]) == pytest.approx(min(cost(rows, bad, c) for c in cuts))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_spans_cover_all_weeks_and_bad_rows(spark, scale):
    base = data_dir(scale)
    spans = breakpoints.quality_breakpoints(spark, base).orderBy("site_code", "first_week").collect()
    raw = spark.read.parquet(f"{base}/screenings.parquet")
    assert sum(r.rows for r in spans) == raw.dropDuplicates(DELIVERY_COLUMNS).count()
    assert sum(r.bad_rows for r in spans) == quality.quarantine_rows(raw).select(DELIVERY_COLUMNS).distinct().count()
    for one, other in itertools.pairwise(spans):
        if one.site_code == other.site_code:
            assert one.last_week < other.first_week and other.change == pytest.approx(other.bad_pct - one.bad_pct)
        else:
            assert other.change is None
    assert all(isinstance(r.first_week, dt.date) and r.first_week.weekday() == 0 for r in spans)


def test_spellings_of_one_category_share_their_commonest_form(spark):
    counts = [("country", "Côte d'Ivoire", 3), ("country", "COTE D’IVOIRE", 9), ("country", "Cote dIvoire", 9), ("country", "-", 2),
              ("country", "?!", 1), ("country", None, 5), ("ethnicity", "Cote dIvoire", 1), ("ethnicity", "Ⅳ x", 1), ("ethnicity", "ivX", 2)]
    found = spellings.common_spellings(spark.createDataFrame(counts, "column_name string, value string, rows long"))
    assert {(r.column_name, r.value): r.unified for r in found.collect()} == {
        ("country", "Côte d'Ivoire"): "COTE D’IVOIRE", ("country", "COTE D’IVOIRE"): "COTE D’IVOIRE",
        ("country", "Cote dIvoire"): "COTE D’IVOIRE", ("country", "-"): "-", ("country", "?!"): "?!",
        ("ethnicity", "Cote dIvoire"): "Cote dIvoire", ("ethnicity", "Ⅳ x"): "ivX", ("ethnicity", "ivX"): "ivX"}


def test_unified_clean_table_has_one_spelling_per_category(spark, tmp_path):
    ws = Workspace(spark, str(tmp_path))
    found = spellings.unified_spellings(spark, data_dir("odd"), ws).collect()
    form = {(r.column_name, r.value): r.unified for r in found}
    unified = ws.read("clean_unified")
    for column in spellings.UNIFIED_COLUMNS:
        assert sum(r.rows for r in found if r.column_name == column) == ws.read("clean").where(F.col(column).isNotNull()).count()
        assert {r[0] for r in unified.select(column).distinct().collect()} - {None} == {u for (c, _), u in form.items() if c == column}
    assert unified.count() == unified.distinct().count() <= ws.read("clean").count()
    names = [r.country for r in spellings.country_names(spark, data_dir("odd")).collect()]
    assert names[0] is None and names[1:] == sorted({u for (c, _), u in form.items() if c == "country"})


def test_every_counted_test_is_a_candidate(spark):
    # The jobs above rely on one row per file line.
    tests = corrections.tests_counted_once(spark, data_dir("sf0.001"))
    assert tests.count() == tests.select("source_file", "line_no").distinct().count()


def test_large_groups_are_paired_by_counts(spark, tmp_path, monkeypatch):
    tests = corrections.tests_counted_once(spark, data_dir("sf0.001"), Workspace(spark, str(tmp_path)))
    together = profiles.matched_pairs(tests, Workspace(spark, str(tmp_path / "together")))
    # Respondents are moved once only.
    plan = together._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    monkeypatch.setattr(profiles, "GROUP_TOGETHER", 3)
    split = profiles.matched_pairs(tests, Workspace(spark, str(tmp_path / "split")))
    assert Workspace(spark, str(tmp_path / "split")).read("pairing_steps").count() > 0
    assert sorted(split.collect()) == sorted(together.collect()) != []
