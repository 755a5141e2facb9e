"""The operators applied to whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.chats import dialogue_messages, format_replies, learnt_text, parse_turns
from ridelens.llm.collocations import find_collocations
from ridelens.llm.decontamination import find_benchmark_text
from ridelens.llm.language_model import score_text
from ridelens.llm.mixture import mix_sources
from ridelens.llm.near_duplicates import near_duplicate_groups
from ridelens.llm.page_text import extract_page_text
from ridelens.llm.personal_data import KINDS, find_personal_data, made_up_rows, sampled_contexts, train_tagger
from ridelens.llm.quality import rate_quality
from ridelens.llm.tables import written
from ridelens.llm.token_files import document_positions, write_token_files
from ridelens.llm.toxicity import labelled_sample, score_toxicity, train_toxicity
from ridelens.session import work_dir

#: Ends each document in token files.
END_ID = 2


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _fold(id_col: str = "doc_id") -> Column:
    """One of five folds by id; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % 5


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: spans of the fixed patterns counted and digested, and all spans.

    The tagger is trained on made-up data between words of some documents.
    """
    docs = _table(spark, sf_dir, "documents")
    spans = F.col("spans")
    found = find_personal_data(docs, train_tagger(made_up_rows(sampled_contexts(docs))))
    base = F.filter(spans, lambda s: s.by_pattern)
    joined = lambda some: F.array_join(F.transform(some, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    counts = [F.expr(f"cast(size(filter(spans, s -> s.by_pattern and s.kind = '{k}')) as long)").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"), joined(spans).alias("spans"))


def visible_page_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The text that a reader of each web page sees."""
    return extract_page_text(_table(spark, sf_dir, "pages"), text_col="text")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document: (doc_id, class_id, class_rows)."""
    return near_duplicate_groups(_table(spark, sf_dir, "documents")).select("doc_id", "class_id", "class_rows")


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the mix takes of every document, next to its source's size and target."""
    mixed = mix_sources(_table(spark, sf_dir, "documents"))
    return mixed.select("document.doc_id", "size", "source_size", "target", "taken")


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document also occurs in the benchmark, and in which items."""
    return find_benchmark_text(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log10 probability of every document by a backoff model learnt from four of five folds."""
    scored = score_text(_table(spark, sf_dir, "documents"), "crc32(cast(coalesce(cast(doc_id as string), '') as binary)) % 5 <> 1")
    return scored.withColumn("held_out", ~F.col("trained")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures of every document's text, and whether the quality rules keep it."""
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rated = rate_quality(_table(spark, sf_dir, "documents"), measures=measures)
    return rated.select("doc_id", *measures, failed.alias("base_failed"), F.col("rejected_by").isNull().alias("kept"))


def token_positions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every document's token ids to files, and say what they hold where."""
    path = work_dir(spark, "tokens")
    write_token_files(_table(spark, sf_dir, "documents"), path, tokenizer_path(), END_ID)
    return document_positions(spark, path)


def formatted_conversations(rows: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text), write them, and digest what the output holds."""
    messages = written(dialogue_messages(rows), "messages")
    chats = written(format_replies(messages), "chats")
    turns, learnt = parse_turns(F.col("text")), learnt_text(F.col("text"), F.col("loss_spans"))
    named = chats.join(messages.select(F.col("id").alias("branch"), "conversation"), "branch")
    said = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return named.withColumns({"turns": turns, "learnt": learnt}).select(
        F.col("conversation").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", said).cast("binary"), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is toxic, learnt from labels outside the first of five folds."""
    docs, labels = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")
    model = train_toxicity(*labelled_sample(docs, labels.where(_fold() != 0)))
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", (_fold() == 0).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )


def collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The phrases of two and three words that are most typical of each language."""
    return find_collocations(_table(spark, sf_dir, "documents"))
