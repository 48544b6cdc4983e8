"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame.  Its result is
written as Parquet and read back before the next stage, which works on all of
it, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.llm import line_dedup, packing, quality, repeats, simhash
from creditlake.llm.shared import documents, small_batches, stored


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    small_batches(spark)
    return quality.keep_good(docs)


def _edited(docs: DataFrame, edit: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` with the texts that ``edit`` leaves; ``n_chars``, where there is one, follows the new text.

    The other columns wait in one struct, so that none can clash with what ``edit`` adds.
    """
    seen = ["doc_id", "source", "text"]
    others = F.struct(F.lit(None).alias("_none"), *[F.col(f"`{c}`") for c in docs.columns if c not in seen])
    done = edit(docs.select(*seen, others.alias("_others")))

    def column(name: str) -> Column:
        if name == "n_chars":
            return F.length("text").cast(docs.schema[name].dataType)
        return F.col(name) if name in seen else F.col("_others")[name]

    return done.select(*[column(name).alias(name) for name in docs.columns])


def drop_site_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the boilerplate lines of their source."""
    return _edited(docs, lambda rows: line_dedup.drop_boilerplate(rows, F.col("source")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    small_batches(spark)
    return simhash.keep_first_of_each(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier document has; those left without a word go."""
    small_batches(spark)
    return _edited(docs, lambda rows: repeats.remove_repeats(rows).filter("n_words > n_removed"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document goes in the training sequences."""
    small_batches(spark)
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", drop_site_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("substring dedup", drop_repeated_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
