"""Respondent profiles that go with a positive screening, and like pairs with and without a factor."""

from __future__ import annotations

import logging
from collections import deque
from collections.abc import Iterator
from itertools import combinations, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.star import null_safe_match
from strata.plans.bronze import run_start
from strata.plans.common import with_age_band
from strata.plans.corrections import tests_counted_once
from strata.plans.silver import write_clean
from strata.sources.storage import Workspace
from strata.sources.tables import InputTables

log = logging.getLogger(__name__)

ANSWER_COLUMNS = ["age_band", "gender", "ethnicity", "jaundice", "family_history", "country", "respondent", "used_app_before"]
#: A profile holds for at least one in so many clean rows.
ONE_IN = 100
#: Bits that number a column's answer within a profile.
_BITS = 7
_PLACE = (1 << _BITS) - 1

#: What two respondents have in common to be alike, and by how many years they may differ.
ALIKE = ["gender", "ethnicity", "country", "jaundice", "used_app_before", "respondent"]
YEARS_APART = 2
#: Respondents of a group that one task pairs at most.
GROUP_TOGETHER = 5_000_000
#: Tasks over which the respondents of one age are numbered in a larger group.
SHARES = 64
_PAIRS = pa.schema([("exposed_file", pa.string()), ("exposed_line", pa.int32()), ("control_file", pa.string()),
                    ("control_line", pa.int32()), ("exposed_positive", pa.bool_()), ("control_positive", pa.bool_())])
_PAIRS_DDL = ("exposed_file string, exposed_line int, control_file string, control_line int, "
              "exposed_positive boolean, control_positive boolean")
_STEP_COLUMNS = ["group", "exposed_age", "exposed_from", "control_age", "control_from", "pairs"]


def _texts(rows: DataFrame) -> DataFrame:
    """The answers of each row as ``column=value``, NULL where there is none, and the outcome."""
    known = lambda c: F.col(c).isNotNull() & (F.col(c) != "Unknown" if c == "age_band" else F.lit(True))
    return rows.select("is_positive", *[F.when(known(c), F.concat(F.lit(f"{c}="), F.col(c).cast("string"))).alias(c)
                                        for c in ANSWER_COLUMNS])


def _with_parts(profiles: DataFrame, whole: bool) -> DataFrame:
    """Each row once for every profile within its ``profile``, as ``part``: some of the answers, at least one, and
    all of them only if ``whole``."""
    places = [_PLACE << _BITS * i for i in range(len(ANSWER_COLUMNS))]
    masks = F.array(*[F.lit(sum(chosen)) for n in range(1, len(places) + 1) for chosen in combinations(places, n)])
    profile, held = F.col("profile"), F.col("held")
    taken = [F.when(profile.bitwiseAND(F.lit(p)) != 0, F.lit(p)).otherwise(F.lit(0)) for p in places]
    inside = F.filter(masks, lambda m: (m.bitwiseAND(held) == m) & (F.lit(whole) | (m != held)))
    parts = F.explode(F.transform(inside, lambda m: profile.bitwiseAND(m)))
    return profiles.withColumn("held", sum(taken[1:], taken[0])).withColumn("part", parts).drop("held")


def frequent_profiles(rows: DataFrame) -> DataFrame:
    """``profile, answers, rows, positives`` of every set of answers that enough ``rows`` have together.

    Rare answers cannot be part of a frequent set.  The others are numbered within their column, at most
    :data:`ONE_IN` of them, and a profile is one number made of those.  Rows are counted by profile first, so only few
    different profiles are taken apart.
    """
    count, texts = F.count(F.lit(1)), _texts(rows)
    least = rows.agg((count / ONE_IN).alias("least")).scalar()
    common = texts.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("answer")) for c in ANSWER_COLUMNS])))
    common = common.where("answer IS NOT NULL").groupBy("column", "answer").agg(count.alias("rows")).where(F.col("rows") >= least)
    # One row with a short list for each column.
    lists = common.agg(*[F.sort_array(F.collect_set(F.when(F.col("column") == c, F.col("answer")))).alias(f"common_{c}")
                         for c in ANSWER_COLUMNS])
    place = lambda i, c: F.call_function("shiftleft", F.coalesce(F.array_position(f"common_{c}", F.col(c)), F.lit(0)), F.lit(_BITS * i))
    profile = sum((place(i, c) for i, c in enumerate(ANSWER_COLUMNS) if i), place(0, ANSWER_COLUMNS[0]))
    combined = texts.join(F.broadcast(lists)).groupBy(profile.alias("profile")).agg(
        count.alias("rows"), F.count_if("is_positive").alias("positives"))
    found = _with_parts(combined, whole=True).groupBy(F.col("part").alias("profile")).agg(
        F.sum("rows").alias("rows"), F.sum("positives").alias("positives")).where(F.col("rows") >= least)
    number = lambda i: F.call_function("shiftright", F.col("profile"), F.lit(_BITS * i)).bitwiseAND(F.lit(_PLACE)).cast("int")
    answers = F.array_compact(F.array(*[F.get(f"common_{c}", number(i) - 1) for i, c in enumerate(ANSWER_COLUMNS)]))
    return found.join(F.broadcast(lists)).select("profile", answers.alias("answers"), "rows", "positives")


def answer_rules(spark: SparkSession, base: str, ws: Workspace | None = None) -> DataFrame:
    """Profiles screened positive more often than all rows and than every simpler profile within them."""
    ws = ws or Workspace.fresh(spark, "answer-rules")
    tables = InputTables(spark, base)
    clean = with_age_band(write_clean(tables.screenings, ws, run_start())[0], tables.age_bands)
    profiles = ws.write(frequent_profiles(clean), "profiles")
    overall = clean.agg(F.count(F.lit(1)).alias("all_rows"), F.count_if("is_positive").alias("all_positives"))
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    simpler = profiles.select(F.col("profile").alias("part"), F.col("rows").alias("part_rows"),
                              F.col("positives").alias("part_positives"))
    beaten = _with_parts(profiles, whole=False).join(simpler, "part").where(
        exact("positives") * exact("part_rows") <= exact("part_positives") * exact("rows")).select("profile").distinct()
    # One row holds the overall counts.
    rules = profiles.join(beaten, "profile", "left_anti").join(F.broadcast(overall)).where(
        exact("positives") * exact("all_rows") > exact("all_positives") * exact("rows"))
    rate = F.col("positives") / F.col("rows")
    return rules.select("answers", "rows", "positives", (F.lit(100.0) * rate).alias("pct_positive"),
                        (rate / (F.col("all_positives") / F.col("all_rows"))).alias("lift"))


def pair_ages(ages: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int, int]]:
    """The most pairs within a group, from ``(age, exposed, controls)`` in order of age.

    Both sides are paired from the youngest on; who is too young for all that is left on the other side
    stays alone.  The result is ``(exposed age, first of them, control age, first of them, pairs)``.
    """
    exposed, controls = ([[row[0], row[side], 0] for row in ages if row[side]] for side in (1, 2))
    found, i, j = [], 0, 0
    while i < len(exposed) and j < len(controls):
        one, other = exposed[i], controls[j]
        if abs(one[0] - other[0]) <= YEARS_APART:
            pairs = min(one[1] - one[2], other[1] - other[2])
            found.append((one[0], one[2], other[0], other[2], pairs))
            one[2] += pairs
            other[2] += pairs
            i, j = i + (one[2] == one[1]), j + (other[2] == other[1])
        elif one[0] < other[0]:
            i += 1
        else:
            j += 1
    return found


def _pair_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts sorted by group and age in, the steps of :func:`pair_ages` out."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    steps = ((group, *step) for group, ages in groupby(rows, key=itemgetter(0)) for step in pair_ages([a[1:] for a in ages]))
    while found := list(islice(steps, 10_000)):
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*found)], names=_STEP_COLUMNS)


def _pair_people(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Respondents sorted by group and age in, pairs out, as :func:`pair_ages` forms them.

    Those who wait for a partner are all of one side, and nobody waits for longer than :data:`YEARS_APART`."""
    waiting, current = deque(), None
    for batch in batches:
        found = []
        for group, age, exposed, *person in zip(*(column.to_pylist() for column in batch.columns)):
            if group != current:
                current = group
                waiting.clear()
            while waiting and waiting[0][0] < age - YEARS_APART:
                waiting.popleft()
            if waiting and waiting[0][1] != exposed:
                other = waiting.popleft()[2]
                (file, line, positive), (file2, line2, positive2) = (person, other) if exposed else (other, person)
                found.append((file, line, file2, line2, positive, positive2))
            else:
                waiting.append((age, exposed, person))
        yield pa.RecordBatch.from_pylist([dict(zip(_PAIRS.names, pair)) for pair in found], schema=_PAIRS)


def _share() -> Column:
    """Respondents of one age are in the order of their share, then file and line, however their group is paired."""
    return F.pmod(F.xxhash64("source_file", "line_no"), F.lit(SHARES))


def matched_pairs(tests: DataFrame, ws: Workspace) -> DataFrame:
    """As many pairs as possible of a respondent with a family history and a like one without.

    A group is paired in one task, unless it is too large for that (:func:`_pairs_of_large_groups`).
    """
    usable = tests.where("age IS NOT NULL AND family_history IS NOT NULL AND is_positive IS NOT NULL")
    # NULL is a value like any other, so groups go by one short key.
    group = F.unhex(F.md5(F.to_json(F.struct(*ALIKE), {"ignoreNullFields": "false"})))
    people = usable.select(group.alias("group"), "age", "family_history", "source_file", "line_no", "is_positive")
    sizes = people.groupBy("group").agg(F.count(F.lit(1)).alias("n"))
    # A short list, stored so that Spark knows it.
    large = ws.write(sizes.where(F.col("n") > GROUP_TOGETHER).select("group"), "large_groups")
    pairs = people.join(large, "group", "left_anti").repartition("group").sortWithinPartitions(
        "group", "age", _share(), "source_file", "line_no").mapInArrow(_pair_people, _PAIRS_DDL)
    if large.isEmpty():
        return pairs
    return pairs.unionByName(_pairs_of_large_groups(people.join(large, "group", "left_semi"), ws))


def _pairs_of_large_groups(people: DataFrame, ws: Workspace) -> DataFrame:
    """The pairs of groups that no task could hold.

    Only counts per group and age are paired.  Respondents are then numbered within their group and age, in
    shares so that a large one does not end in one task, and meet by the number of their pair.
    """
    people = people.withColumn("share", _share())
    place = ["group", "family_history", "age"]
    sizes = people.groupBy(*place, "share").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy(*place).orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    within = Window.partitionBy(*place, "share").orderBy("source_file", "line_no")
    people = people.withColumn("rank", F.row_number().over(within) - 1).join(offsets, [*place, "share"]).withColumn(
        "rank", F.col("rank") + F.col("offset"))
    people = ws.write(people.drop("offset", "share"), "numbered_people")

    of = lambda side: F.sum(F.when(F.col("family_history") == side, F.col("n")).otherwise(0))
    ages = sizes.groupBy("group", "age").agg(of(True).alias("exposed"), of(False).alias("controls"))
    steps = ages.repartition("group").sortWithinPartitions("group", "age").mapInArrow(
        _pair_groups, "group binary, exposed_age long, exposed_from long, control_age long, control_from long, pairs long")
    steps = ws.write(steps, "pairing_steps")

    def side(exposed: bool, name: str) -> DataFrame:
        own = steps.select("group", F.col(f"{name}_age").alias("age"), F.col(f"{name}_from").alias("from"), "pairs",
                           F.struct("exposed_age", "exposed_from", "control_age", "control_from").alias("step"))
        met = people.where(F.col("family_history") == exposed).join(own, ["group", "age"]).where(
            (F.col("rank") >= F.col("from")) & (F.col("rank") < F.col("from") + F.col("pairs")))
        return met.select("group", "step", (F.col("rank") - F.col("from")).alias("number"), F.col("source_file").alias(f"{name}_file"),
                          F.col("line_no").alias(f"{name}_line"), F.col("is_positive").alias(f"{name}_positive"))

    return side(True, "exposed").join(side(False, "control"), ["group", "step", "number"]).select(
        "exposed_file", "exposed_line", "control_file", "control_line", "exposed_positive", "control_positive")


def matched_factor_effect(spark: SparkSession, base: str, ws: Workspace | None = None) -> DataFrame:
    """Pair respondents who have a family history with like ones who have none, and store the pairs.

    Table ``effect`` beside them counts the pairs in which only one side is positive, and their ratio: above 1, a
    family history goes with positive screenings among otherwise like people."""
    ws = ws or Workspace.fresh(spark, "matched-pairs")
    pairs = ws.write(matched_pairs(tests_counted_once(spark, base, ws), ws), "pairs")
    only = lambda one, other: F.count_if(F.col(f"{one}_positive") & ~F.col(f"{other}_positive"))
    counts = pairs.agg(F.count(F.lit(1)).alias("pairs"), only("exposed", "control").alias("only_exposed_positive"),
                       only("control", "exposed").alias("only_control_positive"))
    ratio = F.try_divide("only_exposed_positive", "only_control_positive")
    log.info("effect of a family history: %s", ws.write(counts.withColumn("ratio", ratio), "effect").first())
    return pairs
