"""From raw documents to token ids: the corpus jobs one after the other.

Each stage takes the documents that the stage before kept, stored as a table, and all but the last
return documents again.  Extra columns are passed along.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import exact_dedup, language_id, near_copies, piece_codec, source_mix
from strata.llm.common import Stage, read_input


#: The key of a row, since ``doc_id`` may be NULL or shared by different texts.  The name is reserved.
ROW = "_corpus_row"


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with the row keys that the first stage gave them.  Documents from elsewhere get theirs here and are
    stored, so that keys stay the same however often they are read."""
    if ROW in docs.columns:
        return docs
    return Stage(docs.sparkSession, "row-keys").write(docs.withColumn(ROW, F.monotonically_increasing_id()))


def _by_row(docs: DataFrame) -> DataFrame:
    """The documents as an operator sees them: named by their row key."""
    return docs.withColumn("doc_id", F.col(ROW)).drop(ROW)


def _kept(docs: DataFrame, found: DataFrame) -> DataFrame:
    return docs.join(found.where("kept").select(F.col("doc_id").alias(ROW)), ROW, "left_semi")


def keep_identified(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that hold no letters.  Missing labels are filled in, if any document names its language.

    The kept rows get their keys, which hold from when the result is stored."""
    model = language_id.train(docs, ~language_id.held_out())
    found = language_id.identify(docs.where(F.col("text").rlike(r"\p{L}")), model)
    known = F.nullif("lang_pred", F.lit(language_id.UNKNOWN))
    columns = [c for c in docs.columns if c != ROW]
    return found.withColumn("lang", F.coalesce("lang", known)).select(*columns, F.monotonically_increasing_id().alias(ROW))


def drop_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    keyed = with_row_keys(docs)
    return _kept(keyed, exact_dedup.find_copies(_by_row(keyed))).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    keyed = with_row_keys(docs)
    return _kept(keyed, near_copies.link_near_copies(_by_row(keyed))).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target weights.

    Repeated documents share their row key, so it is left out from here on."""
    keyed = with_row_keys(docs)
    copies = source_mix.mix_sources(_by_row(keyed).withColumn("sources", F.array("source"))).where("copies > 0")
    uses = copies.select(F.col("doc_id").alias(ROW), F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("use"))
    return keyed.join(uses.select(ROW), ROW).select([c for c in docs.columns if c != ROW])


def encode(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The token ids of every document in the mix."""
    return piece_codec.encoded_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language", keep_identified),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    stage = Stage(spark, "corpus")
    docs = read_input(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stage.write(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
