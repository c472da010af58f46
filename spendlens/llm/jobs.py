"""Every operator of this package applied to stored tables, as functions of ``(spark, base)``.

``base`` is a folder holding Parquet datasets ``documents`` (doc_id, text, lang, source) and
``embeddings`` (vec_id, embedding). Each function works on its whole table.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.fill_in_middle import fill_in_middle, restored_text
from spendlens.llm.genetic_packing import pack_tightly
from spendlens.llm.language import fit_languages, identify_languages
from spendlens.llm.language_model import score_documents
from spendlens.llm.lines import drop_common_lines, new_state
from spendlens.llm.manifest import FIELDS, folded, leaf_digest, manifest, proof_digest
from spendlens.llm.mixing import count_words, mix_sources
from spendlens.llm.neighbours import nearest
from spendlens.llm.packing import pack_documents
from spendlens.llm.repeats import remove_repeats
from spendlens.llm.simhash import near_duplicates
from spendlens.llm.token_counts import count_tokens
from spendlens.llm.top_scores import top_scores
from spendlens.plans.over_tables import table


def _fold(folds: int):
    """Which of ``folds`` equal parts a document belongs to, by its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones."""
    docs = table(spark, base, "documents").select("doc_id", "text", "lang")
    model = fit_languages(docs.where(_fold(5) != 0))
    found = identify_languages(docs.select("doc_id", "text"), model)
    doc_id = F.col("document.doc_id").alias("doc_id")
    return found.select(doc_id, "lang_pred", "score").select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score")


def documents_without_common_lines(spark: SparkSession, base: str) -> DataFrame:
    """Per document, how many lines it loses because ten or more documents hold them, and what stays."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    kept = drop_common_lines(docs, new_state(docs))
    return kept.select("document.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents as pieces of sequences of at most 2048 tokens."""
    return pack_documents(table(spark, base, "documents"))


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    return near_duplicates(table(spark, base, "documents"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    docs = table(spark, base, "documents").select("doc_id", "source", count_words(F.col("text")).alias("words"))
    mixed = mix_sources(docs, F.col("words"))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select("document.doc_id", "size", "source_size", "target", taken)


def _searched(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """All vectors, and those asked for: every hundredth id."""
    vectors = table(spark, base, "embeddings").select("vec_id", "embedding")
    return vectors, vectors.where(F.col("vec_id") % 100 == 0)


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector, by Euclidean distance."""
    return nearest(*_searched(spark, base), k=10)


def highest_inner_products(spark: SparkSession, base: str) -> DataFrame:
    """The ten vectors with the highest whole-number inner product with every hundredth vector."""
    return top_scores(*_searched(spark, base), k=10)


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Number of unigram tokens of every document."""
    return count_tokens(table(spark, base, "documents"))


def document_language_scores(spark: SparkSession, base: str) -> DataFrame:
    """Log10 probability of every document under a model of six sevenths of them."""
    held_out = _fold(7) == 2
    docs = table(spark, base, "documents").select("doc_id", "text")
    columns = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return score_documents(docs, ~held_out).select("doc_id", held_out.alias("held_out"), *columns)


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Per document, the bytes it loses to strings of 200 bytes that also stand elsewhere, and what stays."""
    found = remove_repeats(table(spark, base, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def documents_with_middle_last(spark: SparkSession, base: str) -> DataFrame:
    """Every document cut in three and rearranged for filling in the middle, and the text restored from that."""
    found = fill_in_middle(table(spark, base, "documents"))
    prefix, middle = F.col("prefix_units").alias("prefix_chars"), F.col("middle_units").alias("middle_chars")
    restored = F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256")
    return found.select("doc_id", "n", "form", prefix, middle, F.sha2("output", 256).alias("output_sha256"), restored)


def document_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Merkle manifest of all documents, and whether it notices that a third of them lost their capital letters."""
    touched = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    small = F.when(touched, F.translate("text", ascii_uppercase, ascii_lowercase)).otherwise(F.col("text"))
    later = leaf_digest([small if name == "text" else F.col(name) for name in FIELDS]).alias("later")
    found = manifest(table(spark, base, "documents"), keep=[later])
    found = found.withColumn("folded_root", folded(F.col("later"), F.col("witness")))
    proof = proof_digest(F.col("witness")).alias("proof_sha256")
    verified = (F.col("folded_root") == F.col("root")).alias("verified")
    return found.select("doc_id", "leaf", "subroot", "root", proof, "folded_root", verified)


def tightly_packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents as pieces of as few sequences of at most 2048 tokens as can be found."""
    return pack_tightly(table(spark, base, "documents"))
