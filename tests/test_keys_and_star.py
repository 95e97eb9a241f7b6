"""Dense keys, null-safe lookups and the star schema's laws."""

import random

from pyspark.sql import functions as F

from strata.operators.keys import assign_dense_keys
from strata.operators.merge import append_members, latest_per_key
from strata.operators.star import lookup_key
from strata.plans import gold, incremental, pipeline
from strata.plans.common import clean
from strata.plans.screening import CLEAN_COLUMNS
from strata.sources.storage import Workspace
from tests.helpers import data_dir


def _python_rank(rows, key):
    ordered = sorted(rows, key=key)
    return {r: i + 1 for i, r in enumerate(ordered)}


def _null_first(v):
    return (v is not None, v if v is not None else 0)


def test_dense_keys_match_a_sorted_numbering(spark):
    rnd = random.Random(7)
    rows = list({(rnd.choice([None, rnd.randint(0, 50)]), rnd.choice([None, "a", "b", "é", "Z"]))
                 for _ in range(3000)})
    df = spark.createDataFrame(rows, "x int, s string").repartition(5)
    got = {(r.x, r.s): r.id for r in assign_dense_keys(df, ["x", "s"], "id", partitions=4).collect()}
    want = _python_rank(rows, key=lambda r: (_null_first(r[0]), (r[1] is not None, r[1] or "")))
    assert got == want


def test_dense_keys_on_empty_input(spark):
    df = spark.createDataFrame([], "x int")
    assert assign_dense_keys(df, ["x"], "id").count() == 0


def test_null_safe_lookup_gives_every_row_a_key(spark):
    dim = spark.createDataFrame([(1, None, None), (2, "a", None), (3, "a", True)], "k long, a string, b boolean")
    facts = spark.createDataFrame([(None, None), ("a", None), ("a", True), ("a", True)], "a string, b boolean")
    out = lookup_key(facts, dim, ["a", "b"], "k")
    assert sorted(r.k for r in out.collect()) == [1, 2, 3, 3]


def test_append_members_keeps_existing_ids(spark):
    existing = spark.createDataFrame([(1, "b"), (2, "d")], "id long, v string")
    rows = spark.createDataFrame([("a",), ("d",), ("c",), (None,)], "v string")
    added = {r.v: r.id for r in append_members(existing, rows, ["v"], "id", ["v"]).collect()}
    assert added == {None: 3, "a": 4, "c": 5}


def test_latest_per_key_is_order_free(spark):
    rows = [("f", 1, 1, "old"), ("f", 1, 3, "new"), ("f", 2, 1, "only"), ("f", 1, 3, "new")]
    a = spark.createDataFrame(rows, "f string, line int, v int, x string")
    b = spark.createDataFrame(list(reversed(rows)), "f string, line int, v int, x string")
    got_a = sorted(tuple(r) for r in latest_per_key(a, ["f", "line"], "v").collect())
    got_b = sorted(tuple(r) for r in latest_per_key(b, ["f", "line"], "v").collect())
    assert got_a == got_b == [("f", 1, 3, "new"), ("f", 2, 1, "only")]


def test_star_round_trip(spark):
    base = data_dir("sf0.001")
    fact = pipeline.gold_star_build(spark, base)
    clean_rows = clean(spark, base)
    assert fact.count() == clean_rows.count()
    assert fact.select("screening_id").distinct().count() == fact.count()
    for c in ("demographics_id", "health_id", "location_id", "context_id"):
        assert fact.where(F.col(c).isNull()).count() == 0
    wide = pipeline.star_denormalize(spark, base).drop("age_band")
    cols = [c for c in wide.columns]
    assert wide.exceptAll(clean_rows.select(cols)).count() == 0
    assert clean_rows.select(cols).exceptAll(wide).count() == 0


def test_dimension_ids_are_one_to_n(spark):
    base = data_dir("sf0.001")
    for build in (gold.dim_demographics, gold.dim_health, gold.dim_location, gold.dim_context):
        dim = build(spark, base)
        n = dim.count()
        ids = sorted(r[0] for r in dim.select(dim.columns[0]).collect())
        assert ids == list(range(1, n + 1))


def test_incremental_star_keeps_first_load_ids(spark):
    base = data_dir("sf0.001")
    ws = Workspace.fresh(spark, "test-star-increment")
    fact = incremental.star_incremental_refresh(spark, base, ws)
    clean_rows = clean(spark, base)
    assert fact.count() == clean_rows.count()
    assert fact.select("screening_id").distinct().count() == fact.count()
    first_load_location = incremental.dimension_member_append(spark, base).where("first_load")
    stored = ws.read("dim_location")
    kept = first_load_location.select("location_id", "ethnicity", "country")
    assert kept.exceptAll(stored.select("location_id", "ethnicity", "country")).count() == 0
    # Joining the fact back to its dimensions reproduces the clean rows' attributes.
    wide = fact
    for spec in gold.DIMENSIONS:
        wide = wide.join(ws.read(spec.name), spec.id_col)
    cols = [c for c in CLEAN_COLUMNS if c not in ("item_sum", "score_mismatch", "taken_at")]
    assert wide.select(cols).exceptAll(clean_rows.select(cols)).count() == 0
    assert clean_rows.select(cols).exceptAll(wide.select(cols)).count() == 0


def test_integrity_checks_catch_broken_stars(spark):
    # A made-up, deliberately broken star: a gap and a repeated member in one dimension,
    # a dangling and a NULL key and a repeated id in the fact, one clean row too many.
    def dim(rows, ddl):
        return spark.createDataFrame(rows, ddl)

    dims = {
        "dim_demographics": dim([(1, 20, "m", "18-24"), (3, 20, "m", "18-24")],
                                "demographics_id long, age int, gender string, age_band string"),
        "dim_health": dim([(1, False, False)], "health_id long, jaundice boolean, family_history boolean"),
        "dim_location": dim([(1, "A", "Peru")], "location_id long, ethnicity string, country string"),
        "dim_context": dim([(1, "Self", False, "18 and more")],
                           "context_id long, respondent string, used_app_before boolean, age_desc string"),
    }
    items = ", ".join(f"a{i} int" for i in range(1, 11))
    fact = spark.createDataFrame(
        [(1, 1, 1, 1, 1, *[0] * 10, 0, False), (1, 9, 1, 1, 1, *[0] * 10, 0, False),
         (2, None, 1, 1, 1, *[0] * 10, 0, True)],
        f"screening_id long, demographics_id long, health_id long, location_id long, context_id long, "
        f"{items}, score int, is_positive boolean")
    clean_rows = spark.range(4)
    got = dict(tuple(r) for r in pipeline.integrity_checks(clean_rows, gold.Star(dims, fact)).collect())
    assert got == {"fact_vs_clean_rows": 1, "null_foreign_keys": 1, "dangling_foreign_keys": 1,
                   "duplicate_members": 1, "id_gaps": 1, "duplicate_fact_ids": 1}
