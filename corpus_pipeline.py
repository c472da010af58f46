"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, base)`` with all documents that its predecessor kept, and returns
documents with the same columns; the last returns the pieces of packed sequences. ``run`` applies the
stages to the ``documents`` table under ``base`` and stores what each returns in the cluster's shared
folder, so that a lost executor never costs more than the stage at hand.

NULL texts have no letters, so the first stage drops them; the others treat them as empty. Repeated rows count as
separate documents until one of each group of near-duplicates stays. An empty table passes through all stages
and gives no pieces. Columns other than ``doc_id``, ``text``, ``lang`` and ``source`` go along unchanged up to the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.language import fit_languages, identify_languages
from spendlens.llm.lines import drop_common_lines, new_state
from spendlens.llm.mixing import count_words, mix_sources
from spendlens.llm.packing import pack_documents
from spendlens.llm.simhash import near_duplicates
from spendlens.llm.storage import stored


def known_language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents without letters or in no recognisable language.

    Languages are learned from the labels in ``lang``. Without any, only documents without letters are dropped.
    """
    found = identify_languages(docs, fit_languages(docs))
    return found.where("recognised").select("document.*")


def without_common_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Remove lines that ten or more documents share; ``n_chars``, if there, follows the shorter text.

    All documents stay, also those that lose every line. Texts without such lines, NULL included, are not touched.
    """
    kept = drop_common_lines(docs, new_state(docs))
    text = F.when(F.col("n_dropped") > 0, F.col("kept")).otherwise(F.col("document.text"))
    changed = F.col("document").withField("text", text)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        changed = changed.withField("n_chars", F.length(text).cast(kind))
    return kept.select(changed.alias("document")).select("document.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of every group of near-duplicates: the one with the smallest id.

    Documents without an id come last. Different texts that share an id, or have none, are told apart by
    their MD5, and only one of them is kept if they are near-duplicates. Of rows with equal id and text, any one stays.
    """
    digest = F.unhex(F.md5(F.col("text").cast("binary")))
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", digest.alias("digest"))
    groups = near_duplicates(docs.select(key.alias("doc_id"), "text"))
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("first")).distinct()
    keyed = docs.select(F.struct("*").alias("document"), key.alias("key"))
    return keyed.join(first, F.col("key") == F.col("first"), "left_semi").dropDuplicates(["key"]).select("document.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights; NULL is a source of its own.

    Documents without words add nothing to any source. They are lined up with the others and may be left out.
    """
    mixed = mix_sources(docs, count_words(F.col("text"))).where("copies > 0")
    return mixed.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def packed(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Pieces of token sequences that hold all documents, each as often as it comes; NULL texts are an end id only."""
    return pack_documents(docs)


STAGES = [
    ("language identification", known_language),
    ("line dedup", without_common_lines),
    ("near-duplicate removal", without_near_copies),
    ("source mixing", mixed_sources),
    ("sequence packing", packed),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the ``documents`` table under ``base``."""
    docs = spark.read.parquet(f"{base.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
