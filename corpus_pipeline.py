"""Training-corpus pipeline: filter, deduplicate, redact, mix and encode the documents table.

Each stage takes the documents that the stage before it kept. Between stages the result is
written as Parquet below the session's checkpoint folder and read again, so a lost executor
never costs more than the current stage. Stages keep the columns of `documents` except the
last, which returns the encoded texts. Rows with null or empty texts have a quality score
like any other; nulls in other columns pass through.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.llm import byte_pairs, minhash_dedup, mixing, quality_classifier, secrets
from clickledger.session import new_workspace
from clickledger.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below 0.5."""
    labels = read_table(spark, sf_dir, "labels")
    net = quality_classifier.fit_quality(docs, labels)
    return quality_classifier.keep_quality(docs, net)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return minhash_dedup.keep_representatives(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark, and count the characters anew."""
    clean = secrets.redact_secrets(docs, secrets.train_ratios(secrets.labelled_samples(docs)))
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fill the token budgets of domains, languages and sources; a row occurs once for each epoch it is used in."""
    weights = [mixing.DOMAIN_WEIGHTS, mixing.LANGUAGE_WEIGHTS, {}]
    chosen = mixing.mix_sources(docs, mixing.default_levels(), weights)
    copies = F.explode(F.sequence(F.lit(1), "copies"))
    return chosen.select("row", copies.alias("copy")).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids and token ends of every text, packed as unsigned 32-bit integers."""
    ranks = byte_pairs.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANKS_FILE))
    encoded = byte_pairs.encode_texts(docs, ranks)
    return encoded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("quality classifier", keep_good),
    ("near-copy removal", drop_near_copies),
    ("secret redaction", redact),
    ("source mixing", mix),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the encoded corpus."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_workspace(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
