"""The questionnaire preset: which raw columns get which cleaning rule, and the clean layout.

``clean_screenings`` is the one definition of a clean row used by every job:

1. any string whose space-trimmed text is ``?`` becomes NULL (before quote
   stripping, so a quoted ``'?'`` survives as text);
2. on ethnicity, relation, country, gender and age description, one leading and
   one trailing single quote come off, then spaces are trimmed;
3. ethnicity ``others`` in any case becomes ``Others``; gender is lower-cased;
4. age becomes an int when its trimmed text is an integer, and NULL outside 15..100;
5. the four yes/no columns become booleans (case-blind, untrimmed);
6. columns get clear names, the item sum is recomputed and compared with the
   reported score.

Deduplication of equal clean rows is a separate step (:func:`dedup_clean`),
since streaming and batch jobs apply it differently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators import cleaning as C
from strata.sources.tables import ITEM_COLUMNS

# Raw columns whose values may carry stray single quotes and padding.
QUOTED_COLUMNS = ["ethnicity", "relation", "contry_of_res", "gender", "age_desc"]
# Raw yes/no columns.
BOOLEAN_COLUMNS = ["jundice", "austim", "used_app_before", "class_asd"]
# Category spellings unified regardless of case.
ETHNICITY_LABELS = ["Others"]
AGE_RANGE = (15, 100)

# Raw name -> clean name.
RENAMES = {
    **{f"a{i}_score": f"a{i}" for i in range(1, 11)},
    "jundice": "jaundice",
    "austim": "family_history",
    "contry_of_res": "country",
    "result": "score",
    "relation": "respondent",
    "class_asd": "is_positive",
}

ITEMS = [f"a{i}" for i in range(1, 11)]

# The clean table's columns, in order.
CLEAN_COLUMNS = ITEMS + [
    "age",
    "gender",
    "ethnicity",
    "jaundice",
    "family_history",
    "country",
    "used_app_before",
    "score",
    "age_desc",
    "respondent",
    "is_positive",
    "item_sum",
    "score_mismatch",
    "taken_at",
]

# Clean columns that came from raw text carrying missing markers.
MARKED_COLUMNS = ["age", "gender", "ethnicity", "respondent"]


def clean_rows(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Apply the cleaning rules to raw screening rows, one output row per input row.  Columns
    named in ``keep`` come first."""
    answers = raw.select(ITEM_COLUMNS + [c for c in raw.columns if c not in ITEM_COLUMNS])
    df = C.null_sentinels(answers, cols=[c for c in C.string_columns(answers)
                                         if c not in ("source_file",)])
    df = C.strip_quotes(df, QUOTED_COLUMNS)
    df = C.canonicalize(df, "ethnicity", ETHNICITY_LABELS)
    df = C.fold_case(df, ["gender"])
    df = C.parse_integers(df, ["age"])
    df = C.null_outside(df, "age", *AGE_RANGE)
    df = C.parse_booleans(df, BOOLEAN_COLUMNS)
    df = C.rename(df, RENAMES)
    df = C.item_sum(df, ITEMS, "item_sum")
    df = C.flag_mismatch(df, "item_sum", "score", "score_mismatch")
    if "taken_at" not in df.columns:
        df = df.withColumn("taken_at", F.lit(None).cast("timestamp"))
    return df.select(*keep, *CLEAN_COLUMNS)


def dedup_clean(clean: DataFrame) -> DataFrame:
    """Keep one of each set of clean rows equal in every column (NULL equals NULL)."""
    return C.drop_duplicates(clean)


def clean_screenings(raw: DataFrame) -> DataFrame:
    """The clean table's rows: cleaned, then deduplicated."""
    return dedup_clean(clean_rows(raw))


# The clean rows in DuckDB SQL over a view named ``screenings``: a second, independent
# statement of the rules above, used to check the Spark plan.  ``trim(x, ' ')`` trims
# spaces only, as Spark's ``trim`` does.
CLEAN_SQL_TEMPLATE = """
WITH unmarked AS (
  SELECT {keep}a1_score, a2_score, a3_score, a4_score, a5_score,
         a6_score, a7_score, a8_score, a9_score, a10_score, result, taken_at,
         CASE WHEN trim(age, ' ') = '?' THEN NULL ELSE age END AS age,
         CASE WHEN trim(gender, ' ') = '?' THEN NULL ELSE gender END AS gender,
         CASE WHEN trim(ethnicity, ' ') = '?' THEN NULL ELSE ethnicity END AS ethnicity,
         CASE WHEN trim(jundice, ' ') = '?' THEN NULL ELSE jundice END AS jundice,
         CASE WHEN trim(austim, ' ') = '?' THEN NULL ELSE austim END AS austim,
         CASE WHEN trim(contry_of_res, ' ') = '?' THEN NULL ELSE contry_of_res END AS contry_of_res,
         CASE WHEN trim(used_app_before, ' ') = '?' THEN NULL ELSE used_app_before END AS used_app_before,
         CASE WHEN trim(age_desc, ' ') = '?' THEN NULL ELSE age_desc END AS age_desc,
         CASE WHEN trim(relation, ' ') = '?' THEN NULL ELSE relation END AS relation,
         CASE WHEN trim(class_asd, ' ') = '?' THEN NULL ELSE class_asd END AS class_asd
  FROM {source}
), unquoted AS (
  SELECT *,
         trim(regexp_replace(ethnicity, '^''|''$', '', 'g'), ' ') AS eth1,
         trim(regexp_replace(relation, '^''|''$', '', 'g'), ' ') AS rel1,
         trim(regexp_replace(contry_of_res, '^''|''$', '', 'g'), ' ') AS cty1,
         trim(regexp_replace(gender, '^''|''$', '', 'g'), ' ') AS gen1,
         trim(regexp_replace(age_desc, '^''|''$', '', 'g'), ' ') AS desc1,
         CASE WHEN regexp_full_match(trim(age, ' '), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(age, ' ') AS INTEGER) END AS age1
  FROM unmarked
), typed AS (
  SELECT {keep}a1_score AS a1, a2_score AS a2, a3_score AS a3, a4_score AS a4, a5_score AS a5,
         a6_score AS a6, a7_score AS a7, a8_score AS a8, a9_score AS a9, a10_score AS a10,
         CASE WHEN age1 BETWEEN 15 AND 100 THEN age1 END AS age,
         lower(gen1) AS gender,
         CASE WHEN lower(eth1) = 'others' THEN 'Others' ELSE eth1 END AS ethnicity,
         CASE WHEN lower(jundice) IN ('yes', 'y', '1') THEN true
              WHEN lower(jundice) IN ('no', 'n', '0') THEN false END AS jaundice,
         CASE WHEN lower(austim) IN ('yes', 'y', '1') THEN true
              WHEN lower(austim) IN ('no', 'n', '0') THEN false END AS family_history,
         cty1 AS country,
         CASE WHEN lower(used_app_before) IN ('yes', 'y', '1') THEN true
              WHEN lower(used_app_before) IN ('no', 'n', '0') THEN false END AS used_app_before,
         result AS score,
         desc1 AS age_desc,
         rel1 AS respondent,
         CASE WHEN lower(class_asd) IN ('yes', 'y', '1') THEN true
              WHEN lower(class_asd) IN ('no', 'n', '0') THEN false END AS is_positive,
         a1_score + a2_score + a3_score + a4_score + a5_score
           + a6_score + a7_score + a8_score + a9_score + a10_score AS item_sum,
         taken_at
  FROM unquoted
)
SELECT DISTINCT {keep}a1, a2, a3, a4, a5, a6, a7, a8, a9, a10, age, gender, ethnicity, jaundice,
       family_history, country, used_app_before, score, age_desc, respondent, is_positive,
       CAST(item_sum AS INTEGER) AS item_sum, item_sum <> score AS score_mismatch, taken_at
FROM typed
"""

# The age band of a clean row in DuckDB SQL, from the ``age_bands`` view.
AGE_BAND_SQL = """
CASE WHEN age IS NULL THEN 'Unknown' ELSE (
  SELECT b.band_label FROM age_bands b
  WHERE (b.min_age IS NULL OR age >= b.min_age)
    AND (b.max_age_exclusive IS NULL OR age < b.max_age_exclusive)) END
"""


CLEAN_SCREENINGS_SQL = CLEAN_SQL_TEMPLATE.format(source="screenings", keep="")


def clean_sql(source: str, keep: Sequence[str] = ()) -> str:
    """The clean rows of ``source`` (a table name or parenthesized subquery) in DuckDB SQL,
    after the raw columns named in ``keep``."""
    return CLEAN_SQL_TEMPLATE.format(source=source, keep="".join(f"{c}, " for c in keep))


def with_clean_sql(body: str) -> str:
    """A DuckDB statement whose ``clean`` CTE holds the clean rows."""
    return f"WITH clean AS ({CLEAN_SCREENINGS_SQL})\n{body}"
