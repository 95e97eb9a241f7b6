"""Rules checked on rows built here: the reference's published rates from its group sizes,
top-k ties, dimension id order and NULL dimension members."""

from pyspark.sql import functions as F

from strata.operators.rates import rate_by
from strata.operators.star import build_dimension
from strata.plans import gold
from strata.plans.screening import CLEAN_COLUMNS


def _outcomes(spark, groups):
    rows = []
    for key, total, positives in groups:
        rows += [(key, True)] * positives + [(key, False)] * (total - positives)
    return spark.createDataFrame(rows, "k boolean, is_positive boolean")


def test_published_rates_follow_from_group_sizes(spark):
    # Totals and positives behind the published percentages of the three yes/no questions.
    for groups, want in (
        ([(True, 90, 42), (False, 609, 145)], {True: 46.7, False: 23.8}),
        ([(True, 69, 28), (False, 630, 159)], {True: 40.6, False: 25.2}),
        ([(True, 12, 5), (False, 687, 182)], {True: 41.7, False: 26.5}),
    ):
        got = {r.k: r.pct_positive for r in rate_by(_outcomes(spark, groups), ["k"]).collect()}
        assert got == want


def test_null_outcome_counts_in_the_denominator_only(spark):
    df = spark.createDataFrame([(1, True), (1, False), (1, None)], "k int, is_positive boolean")
    (row,) = rate_by(df, ["k"]).collect()
    assert (row.total, row.positives, row.pct_positive) == (3, 1, 33.3)


def test_top_k_breaks_ties_by_key(spark):
    rows = [(f"c{i:02d}", True) for i in range(16) for _ in range(3)]
    df = spark.createDataFrame(rows, "country string, is_positive boolean")
    top = rate_by(df, ["country"], order_by=[F.desc("total"), F.asc_nulls_first("country")], top=15).collect()
    assert [r.country for r in top] == [f"c{i:02d}" for i in range(15)]


def test_dimension_ids_follow_the_sort_order_with_null_first(spark):
    df = spark.createDataFrame([(20, "m"), (None, "m"), (20, "f")], "age int, gender string")
    got = {(r.age, r.gender): r.id for r in build_dimension(df, ["age", "gender"], "id").collect()}
    assert got == {(None, "m"): 1, (20, "f"): 2, (20, "m"): 3}
    loc = spark.createDataFrame([("A", "Z"), ("B", "Y")], "ethnicity string, country string")
    got = {r.ethnicity: r.id for r in build_dimension(loc, ["ethnicity", "country"], "id",
                                                      ["country", "ethnicity"]).collect()}
    assert got == {"A": 2, "B": 1}


def test_all_null_attributes_still_get_four_keys(spark):
    row = {c: None for c in CLEAN_COLUMNS}
    row.update({f"a{i}": 0 for i in range(1, 11)})
    ddl = ", ".join(f"{c} {t}" for c, t in [
        *[(f"a{i}", "int") for i in range(1, 11)], ("age", "int"), ("gender", "string"), ("ethnicity", "string"),
        ("jaundice", "boolean"), ("family_history", "boolean"), ("country", "string"),
        ("used_app_before", "boolean"), ("score", "int"), ("age_desc", "string"), ("respondent", "string"),
        ("is_positive", "boolean"), ("item_sum", "int"), ("score_mismatch", "boolean"), ("taken_at", "timestamp")])
    clean_rows = spark.createDataFrame([tuple(row[c] for c in CLEAN_COLUMNS)], ddl)
    bands = spark.createDataFrame([("18-24", None, 25), ("25+", 25, None)],
                                  "band_label string, min_age int, max_age_exclusive int")
    dims = {spec.name: gold.dimension(clean_rows, spec, bands) for spec in gold.DIMENSIONS}
    assert dims["dim_demographics"].first().age_band == "Unknown"
    fact = gold.assemble_fact(clean_rows, dims).collect()
    assert len(fact) == 1
    assert all(fact[0][c] == 1 for c in ("demographics_id", "health_id", "location_id", "context_id"))
