"""Toxicity of texts, learnt with a factorization machine over hashed terms.

Terms are a text's distinct words and the first four letters of longer ones, which insults with
varying endings share. They are hashed into 2**20 buckets, and the buckets that tell toxic from
other labelled texts best become features. Besides a weight for each feature, the machine learns
a short vector whose products weigh pairs, such as an insult beside the mention of a group.

Only the fit uses a sample of labelled texts, of bounded size; every text is scored whole.
"""

from __future__ import annotations

from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.scratch import materialise

BUCKETS, FEATURES, PREFIX = 1 << 20, 2048, 4
#: Least chi-square statistic of a feature, so that a small sample does not offer its chance words.
LEAST_DIFFERENCE = 20


def hashed_terms(text: Column) -> Column:
    """The distinct buckets of a text's terms, as strings; none for null and empty texts."""
    words = F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"))
    words = F.filter(words, lambda w: w != "")
    beginnings = F.transform(F.filter(words, lambda w: F.length(w) > PREFIX),
                             lambda w: F.concat(F.lit("^"), F.substring(w, 1, PREFIX)))
    return F.array_distinct(F.transform(F.concat(words, beginnings),
                                        lambda t: F.pmod(F.xxhash64(t), F.lit(BUCKETS)).cast("string")))


def labelled_sample(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                    text_column: str = "text", sample_rows: int = 20_000) -> DataFrame:
    """(text, toxic) of at most ``sample_rows`` labels of 0 or 1, chosen by the hash of their identifier."""
    some = labels.where("toxic in (0, 1)").select(id_column, "toxic").orderBy(F.xxhash64(id_column), "toxic").limit(sample_rows)
    return documents.select(id_column, F.col(text_column).alias("text")).join(F.broadcast(some), id_column).select("text", "toxic")


def toxicity_scores(documents: DataFrame, labelled: DataFrame, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Scores every row of ``documents`` from 0 to 1; higher means that label 1 is likelier.

    ``labelled`` holds text and toxic (0 or 1); rows with another or no label are ignored. Returns
    the identifier, ``score`` and ``predicted`` (1 from 0.5 on). Null and empty texts get the score
    of a text without known terms. Where labels of one class are missing, all scores are the share
    of label 1 (0 without any label).
    """
    sample = materialise(
        labelled.where("toxic in (0, 1)").select(F.col("toxic").cast("double").alias("label"), hashed_terms(F.col("text")).alias("terms")), "labelled")
    rows, toxic = sample.agg(F.count("*"), F.sum("label")).first()
    texts = documents.select(F.col(id_column), F.col(text_column).alias("text"))
    if not toxic or toxic == rows:
        scored = texts.withColumn("score", F.lit((toxic or 0.0) / max(rows, 1)))
    else:
        share = toxic / rows
        differs = F.pow(F.sum("label") - F.count("*") * share, 2) / (F.count("*") * share * (1 - share))
        chosen = (sample.select("label", F.explode("terms").alias("term")).groupBy("term")
                  .agg(differs.alias("differs")).where(F.col("differs") >= LEAST_DIFFERENCE)
                  .orderBy(F.desc("differs"), "term").limit(FEATURES).collect())
        vectors = CountVectorizerModel.from_vocabulary(
            [r.term for r in chosen] or ["none"], inputCol="terms", outputCol="features").setBinary(True)
        machine = FMClassifier(factorSize=4, maxIter=80, stepSize=0.05, regParam=1e-4, seed=1).fit(
            vectors.transform(sample).select("label", "features").coalesce(4).persist())
        scored = machine.transform(vectors.transform(texts.withColumn("terms", hashed_terms(F.col("text")))))
        scored = scored.withColumn("score", vector_to_array("probability")[1])
    return scored.select(id_column, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def held_out(id_column: Column, folds: int) -> Column:
    """Whether a document is kept from learning: the CRC-32 of its identifier divides by ``folds``."""
    return F.crc32(id_column.cast("string")) % folds == 0
