"""Exact removal of repeated texts against an index of the texts seen before.

Two texts are equal when they are identical after every run of white space
(``[\\x20\\x09-\\x0D]+``) becomes one space; null counts as empty.  Of equal
texts the row with the smallest ``doc_id`` stays.  Rows that repeat an id and
its text are one document: each is reported as kept, and
``remove_repeats`` leaves one of them.  Rows without an id come after all
others, so one of them stays only if no row with an id has its text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from humeur.llm.perfect_hash import as_words, build_index, open_index
from humeur.llm.shared import write_table
from humeur.session import table

_LAST = (1 << 63) - 1  # stands for a missing id


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with each run of white space as one space."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ").cast("binary"), 256))


def digests(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("doc_id"),
                       text_digest(F.col("text")).alias("digest"))


def history_of(seen: DataFrame) -> DataFrame:
    """One row per digest that recurs in ``seen``: which document keeps it, and its group's size.

    Copies are counted per id first, within each task, so a text that fills
    much of the corpus reaches the shuffle as few rows.
    """
    return (seen.groupBy("digest", "doc_id").agg(F.count("*").alias("n"))
            .groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.sum("n").alias("group_size"),
                                   F.min_by("n", "doc_id").alias("repeats"))
            .where("group_size > 1"))


def assign_groups(seen: DataFrame, index: str) -> DataFrame:
    """Give each row of (doc_id, digest) the id that stays and the size of its group.

    Members of the index take both from its slots.  The other rows are
    grouped among themselves.
    """
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = open_index(index)
        for batch in batches:
            member, slot = known.find(as_words(batch["digest"]))
            columns = [pa.array(np.ascontiguousarray(slot[n]), mask=~member)
                       for n in ("keep_id", "group_size", "repeats")]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["digest"], *columns],
                                             names=["doc_id", "digest", "keep_id", "group_size", "repeats"])

    found = seen.mapInArrow(look_up, "doc_id long, digest binary, keep_id long, group_size long, repeats long")
    rest = found.where("keep_id IS NULL").select("doc_id", "digest")
    groups = (rest.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .withColumn("repeats", F.lit(1).cast("long")))
    return found.where("keep_id IS NOT NULL").unionByName(rest.join(groups, "digest"))


def find_repeats(docs: DataFrame) -> DataFrame:
    """Label every row of ``docs`` with its group of equal texts."""
    seen = write_table(digests(docs), "digests")
    return assign_groups(seen, build_index(history_of(seen)))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    index = build_index(history_of(write_table(digests(docs), "digests")))

    @F.arrow_udf("struct<stays: boolean, repeats: boolean>")
    def decide(doc_id: pa.Array, digest: pa.Array) -> pa.Array:
        member, slot = open_index(index).find(as_words(digest))
        stays = ~member | (slot["keep_id"] == doc_id.to_numpy(zero_copy_only=False))
        return pa.StructArray.from_arrays([pa.array(stays), pa.array(slot["repeats"] > 1)], names=["stays", "repeats"])

    names = docs.columns
    judged = docs.select(*docs.columns, decide(F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)),
                                               text_digest(F.col("text"))).alias("__judged"))
    stays = judged.where("__judged.stays")
    again = (stays.where("__judged.repeats").withColumn("__digest", text_digest(F.col("text")))
             .dropDuplicates(["doc_id", "__digest"]))
    return stays.where("NOT __judged.repeats").select(names).unionByName(again.select(names))


def label_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the document that keeps its text."""
    known = F.when(F.col("doc_id") != _LAST, F.col("doc_id"))
    return find_repeats(table(spark, sf_dir, "documents")).select(
        known.alias("doc_id"), F.when(F.col("keep_id") != _LAST, F.col("keep_id")).alias("keep_id"), "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
