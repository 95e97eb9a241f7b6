"""Edge cases of the cleaning rules, on small rows built here."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.booleans import parse_yes_no
from strata.functions.numbers import mean_half_up, pct_half_up
from strata.functions.text import decimal_text, edge_quotes_stripped, integer_text, null_if_sentinel
from strata.operators import cleaning as C
from strata.plans.screening import CLEAN_COLUMNS, clean_rows, clean_screenings
from strata.sources.tables import SCREENING_SCHEMA


def _one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def _apply(spark, values, expr):
    df = _one_col(spark, values).withColumn("i", F.monotonically_increasing_id())
    return [r[0] for r in df.select(expr(F.col("v")), "i").orderBy("i").collect()]


def test_sentinels_before_quotes(spark):
    got = _apply(spark, ["?", " ? ", "'?'", "??", None], lambda c: null_if_sentinel(c))
    assert got == [None, None, "'?'", "??", None]


def test_edge_quotes(spark):
    got = _apply(spark, ["'South Asian '", "'Peru", "d'Ivoire", " 'x' ", "''", "'", "a "],
                 lambda c: edge_quotes_stripped(c))
    # A quote with a space outside it is not at the edge; a non-breaking space is not trimmed.
    assert got == ["South Asian", "Peru", "d'Ivoire", "'x'", "", "", "a "]


def test_integer_text(spark):
    got = _apply(spark, ["25", " 25 ", "+7", "-3", "25.0", "thirty", "", None, "99999999999", " 25"],
                 lambda c: integer_text(c))
    assert got == [25, 25, 7, -3, None, None, None, None, None, None]


def test_decimal_text(spark):
    got = _apply(spark, ["25.0", " 17 ", "-2.5", "?", "thirty", "1e3", "", None],
                 lambda c: decimal_text(c))
    assert got == [25.0, 17.0, -2.5, None, None, None, None, None]


def test_yes_no_untrimmed(spark):
    got = _apply(spark, ["YES", "y", "1", "No", "n", "0", "true", " yes", "maybe", None],
                 lambda c: parse_yes_no(c))
    assert got == [True, True, True, False, False, False, None, None, None, None]


def test_rounding_half_up_exact(spark):
    rows = [(1, 3), (1, 16), (0, 0), (1, 8), (5, 12), (3, 40), (1, 2000)]
    df = spark.createDataFrame(rows, "p long, n long").withColumn("i", F.monotonically_increasing_id())
    got = [r[0] for r in df.select(pct_half_up(F.col("p"), F.col("n")), "i").orderBy("i").collect()]
    # 1/8 = 12.5% exactly; 3/40 = 7.5%; 1/2000 = 0.05% rounds up to 0.1.
    assert got == [33.3, 6.3, None, 12.5, 41.7, 7.5, 0.1]
    means = [(23, 40), (-23, 40), (7, 2), (0, 0)]
    df = spark.createDataFrame(means, "s long, n long").withColumn("i", F.monotonically_increasing_id())
    got = [r[0] for r in df.select(mean_half_up(F.col("s"), F.col("n")), "i").orderBy("i").collect()]
    assert got == [0.58, -0.58, 3.5, None]


def test_null_outside_keeps_rows(spark):
    df = _one_col(spark, [14, 15, 100, 101, 383, None], "int")
    out = C.null_outside(df, "v", 15, 100)
    assert out.count() == 6
    assert sorted([r.v for r in out.collect()], key=lambda v: (v is None, v)) == [15, 100, None, None, None, None]


def _raw_row(**over):
    base = {f.name: None for f in SCREENING_SCHEMA.fields}
    base.update({"source_file": "f.csv", "line_no": 2, **{f"a{i}_score": 1 for i in range(1, 11)},
                 "result": 10, "age": "30", "gender": "m", "ethnicity": "Asian", "jundice": "no",
                 "austim": "no", "contry_of_res": "Peru", "used_app_before": "no",
                 "age_desc": "18 and more", "relation": "Self", "class_asd": "YES"})
    base.update(over)
    return tuple(base[f.name] for f in SCREENING_SCHEMA.fields)


def test_clean_row_rules(spark):
    rows = [
        _raw_row(ethnicity="OTHERS", gender=" F", contry_of_res="'United States'", relation="'Parent'"),
        _raw_row(line_no=3, ethnicity="'?'", age=" ? ", class_asd="maybe"),
        _raw_row(line_no=4, a3_score=None, result=9),
        _raw_row(line_no=5, result=9),
    ]
    out = clean_rows(spark.createDataFrame(rows, SCREENING_SCHEMA)).orderBy("score", "ethnicity").collect()
    by_eth = {r.ethnicity: r for r in out}
    first = by_eth["Others"]
    assert (first.gender, first.country, first.respondent, first.is_positive) == ("f", "United States", "Parent", True)
    quoted = by_eth["?"]
    assert quoted.age is None and quoted.is_positive is None
    flags = sorted([(r.item_sum, r.score, r.score_mismatch) for r in out if r.ethnicity == "Asian"],
                   key=lambda t: (t[0] is None, t))
    assert flags == [(10, 9, True), (None, 9, None)]


def test_dedup_ignores_where_rows_landed(spark):
    rows = [_raw_row(), _raw_row(line_no=9, source_file="g.csv"), _raw_row(ethnicity="others"),
            _raw_row(ethnicity="Others")]
    out = clean_screenings(spark.createDataFrame(rows, SCREENING_SCHEMA))
    assert out.columns == CLEAN_COLUMNS
    assert out.count() == 2


def test_drop_duplicates_null_equals_null(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, "a")], "k int, v string")
    assert C.drop_duplicates(df).count() == 2


def test_tasks_compare_few_rows_of_a_large_table(spark, monkeypatch):
    monkeypatch.setattr(C, "ROWS_TOGETHER", 100, raising=False)
    kept = C.drop_duplicates(spark.range(5000).selectExpr("id % 4000 AS x", "id % 2 AS y"))
    in_tasks = [r["count"] for r in kept.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(in_tasks) == 4000
    assert max(in_tasks) < 200


def test_rows_are_dealt_over_few_tasks_while_those_can_hold_them(spark, monkeypatch):
    monkeypatch.setattr(C, "ROWS_TOGETHER", 100)
    tasks = lambda: C.together(spark.range(30_000), ["id"]).rdd.getNumPartitions()
    assert tasks() == 200
    monkeypatch.setattr(C, "MOST_TOGETHER", 100)
    assert tasks() == 300
