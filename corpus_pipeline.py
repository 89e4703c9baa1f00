"""From raw documents to training sequences: filter, de-duplicate, decontaminate, redact and pack.

Each stage takes (spark, docs, data folder) and returns the documents that go on, with their columns; the last
one returns packed pieces. Stages are written as tables, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.llm.common import read_documents, written
from auditlens.llm.decontamination import covered_words, find_contamination, is_contaminated
from auditlens.llm.near_duplicates import MatchSettings, group_near_duplicates
from auditlens.llm.packing import pack, tokenizer_definition
from auditlens.llm.quality import learn_quality, score_quality
from auditlens.llm.secrets import find_secrets, learn_tagger, redact_secrets
from auditlens.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = learn_quality(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, model, into="__quality").where("__quality >= 0.3").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the least id.

    Runs of two words still tell a copy in which a few words were changed; longer runs would let it pass.
    """
    copies = group_near_duplicates(docs, settings=MatchSettings(words=2)).where("NOT kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a noteworthy share of benchmark passages."""
    found = find_contamination(docs, read_table(spark, data_dir, "benchmark"), into="__found")
    counted = found.withColumns({"__words": F.col("__found.n_words"), "__hit": covered_words("__found.spans")})
    return counted.where(~is_contaminated("__hit", "__words")).select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    clean = redact_secrets(find_secrets(docs, learn_tagger(docs), into="__secrets"), spans_col="__secrets")
    changed = F.when(F.size("__secrets") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    return clean.withColumn("n_chars", changed).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of the documents, laid out in training sequences."""
    return pack(docs, tokenizer_definition())


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name)
    return docs
