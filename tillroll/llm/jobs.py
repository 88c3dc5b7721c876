"""One job for each operator, over a folder of ``<table>.parquet`` tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import exact_duplicates, hidden_markov, near_duplicates, packing, piece_lattice, repeated_passages, token_alignment, token_blocks, toxicity, vector_search
from tillroll.session import fresh_folder
from tillroll.sources.tables import read_table


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best vectors for every fiftieth one, by inner product of components in 1/256 steps."""
    vectors = vector_search.quantised(read_table(spark, folder, "embeddings"), "vec_id", "embedding", 256)
    return vector_search.top_k_inner_product(vectors, vectors.where("vec_id % 50 = 0"), 5)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of two-word shingles agree by 80 % or more."""
    return near_duplicates.near_duplicate_classes(
        read_table(spark, folder, "documents"), shingle_words=2, percent=80)


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with the same text up to white space, and the row that stays."""
    return exact_duplicates.exact_duplicate_groups(read_table(spark, folder, "documents"))


def tokenizer_file() -> str:
    """The byte-level BPE file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_block_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents' token ids as compressed blocks and reads them back."""
    path = fresh_folder(spark, "token-blocks")
    token_blocks.write_token_blocks(read_table(spark, folder, "documents"), path, tokenizer_file())
    return token_blocks.read_token_blocks(spark, path)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' token ids in sequences of at most 1024, as pieces with their checksums."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file(), 1024, with_ids=False)


def labelled_texts(spark: SparkSession, folder: str) -> DataFrame:
    """A sample of labelled texts, without those of the held-out fifth of all documents."""
    labels = read_table(spark, folder, "labels").where(~toxicity.held_out(F.col("doc_id"), 5))
    return toxicity.labelled_sample(read_table(spark, folder, "documents"), labels)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels."""
    scores = toxicity.toxicity_scores(read_table(spark, folder, "documents"), labelled_texts(spark, folder))
    return scores.select("doc_id", toxicity.held_out(F.col("doc_id"), 5).alias("held_out"), "score", "predicted")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of all documents, learnt from nine tenths of them."""
    documents, held_out = read_table(spark, folder, "documents"), toxicity.held_out(F.col("doc_id"), 10)
    scores = hidden_markov.score_texts(documents, documents.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def sentence_piece_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of all documents."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_lattice.encode_documents(read_table(spark, folder, "documents"), model)


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of both tokenizer files lie on each document."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_alignment.align_tokenizers(read_table(spark, folder, "documents"), tokenizer_file(), pieces)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that an earlier one holds."""
    return repeated_passages.remove_repeated_passages(read_table(spark, folder, "documents"))
