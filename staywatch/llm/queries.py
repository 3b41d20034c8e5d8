"""Query entry points, ``function(spark, data_dir)``, that run each operator on the full tables of a data directory."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from staywatch.llm.bpe import encode_documents
from staywatch.llm.conversations import repair_conversations
from staywatch.llm.decontamination import find_contamination
from staywatch.llm.exact_dedup import find_exact_duplicates
from staywatch.llm.extraction import extract_main_text
from staywatch.llm.language import fit_language_model, identify_languages
from staywatch.llm.lexical_index import build_lexical_index
from staywatch.llm.lexical_search import search
from staywatch.llm.mixing import cycling_weights, plan_mix
from staywatch.llm.near_dedup import find_near_duplicates
from staywatch.llm.quality_model import fit_quality_model, score_quality
from staywatch.llm.repetition import apply_repetition_rules
from staywatch.llm.storage import read_corpus
from staywatch.llm.substring_dedup import remove_repeated_passages
from staywatch.llm.tasks import map_groups
from staywatch.llm.token_counts import count_tokens
from staywatch.llm.vocabulary import tokenizer_file
from staywatch.sources.storage import new_work_folder_path

SOURCE_WEIGHTS = (1, 2, 3)
ENCODING_VOCABULARY = "byte_bpe_50k.json"
COUNTING_VOCABULARY = "word_bpe_49k.json"
GOOD_QUALITY = 0.7
CONTEXT_TOKENS = 2048


def _in_fold(num_folds: int, fold: int) -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == fold, lit(False))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, using a similarity threshold of 0.8 on five-word shingles."""
    return find_near_duplicates(read_corpus(spark, data_dir))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, marking the largest id in each group as kept."""
    return find_exact_duplicates(read_corpus(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words taken from each document for a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    docs = read_corpus(spark, data_dir)
    plan = plan_mix(docs, cycling_weights(docs, SOURCE_WEIGHTS))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out of training to measure accuracy."""
    docs = read_corpus(spark, data_dir).withColumn("held_out", _in_fold(3, 1))
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(read_corpus(spark, data_dir, "pages"))
    n_chars = length("text").cast("bigint").alias("n_chars")
    return texts.select(
        "page_id", "url", "text", n_chars, "n_template_lines", "n_marked_lines"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality. A quarter of the labels are held out of training."""
    docs = read_corpus(spark, data_dir)
    held_out = _in_fold(4, 2)
    model = fit_quality_model(
        docs, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= GOOD_QUALITY).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the per-document effect of removing 20-word windows that occurred earlier in the corpus."""
    deduplicated = remove_repeated_passages(read_corpus(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repetition metrics and whether it passes the rules."""
    metrics = apply_repetition_rules(
        read_corpus(spark, data_dir).select("doc_id", "text")
    ).drop("text")
    share_cols = [name for name in metrics.columns if name.endswith("_share")]
    return metrics.select(
        *(name for name in metrics.columns if name not in share_cols), *share_cols
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SHA-256 digests of each document's token ids and of the text they decode to."""
    encoded = encode_documents(
        read_corpus(spark, data_dir),
        tokenizer_file(ENCODING_VOCABULARY),
        decode_again=True,
    )
    digests = [
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]
    return encoded.select("doc_id", "n_tokens", *digests)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed a 2,048-token context window."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    docs = read_corpus(spark, data_dir).withColumn("n_bytes", n_bytes)
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    token_counts = count_tokens(docs, tokenizer_file(COUNTING_VOCABULARY))
    return token_counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "n_whole_tokens"
    )


def _audit_and_digest(edits: Iterator[tuple]) -> Iterator[tuple]:
    """Yield one conversation's id, audit string and digest.

    SHA-256 is sequential, so a single task streams the conversation, retaining only a one-letter code per edit.
    """
    audit = bytearray()
    digest = hashlib.sha256()
    separator = ""
    for conv_id, _, edit, role, text in edits:
        audit += edit.encode()
        if text is not None:
            digest.update(f"{separator}{role}:{text}".encode())
            separator = "\n"
    yield conv_id, audit.decode(), digest.hexdigest()


def summarise_repairs(turns: DataFrame) -> DataFrame:
    """Report each conversation's violations, and the cost, ``audit`` codes and digest of its minimum-cost repair."""
    report, edits = repair_conversations(turns)
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, audit string, repaired_sha256 string"
    edit_steps = edits.select("conv_id", "position", "edit", "role", "text")
    return report.join(
        map_groups(edit_steps, ["conv_id"], ["position"], _audit_and_digest, schema),
        "conv_id",
    )


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the turns of every conversation, repaired so that user and assistant alternate."""
    return repair_conversations(read_corpus(spark, data_dir, "conversations")).turns()


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per document, the words covered by a ten-word benchmark window and the benchmark items matched."""
    contamination = find_contamination(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents for each benchmark item."""
    index = build_lexical_index(
        read_corpus(spark, data_dir), new_work_folder_path(spark, "lexical-index")
    )
    return search(index, read_corpus(spark, data_dir, "benchmark"))
