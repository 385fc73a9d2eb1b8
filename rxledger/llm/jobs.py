"""Jobs over the corpus tables: each applies one operator to the whole of its table.

Every job is a function of the session and the folder that holds ``documents``,
``labels``, ``benchmark`` and ``embeddings``, and returns one row per document,
vector or conversation, with checksums in place of long outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.llm import alignment, benchmarks, chunks, lattice, mixing, packing, quality, secrets, simhash, token_files, toxicity
from rxledger.llm.tokens import default_tokenizer
from rxledger.sources.storage import fresh_work_dir, materialize


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def toxicity_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, from a model that never saw a quarter of the labels.

    ``held_out`` marks that quarter, by a checksum of the doc_id, so that the scores
    can be judged on it.
    """
    docs = _table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = toxicity.fit(docs, _table(spark, base_dir, "labels").filter(~held_out))
    return toxicity.toxicity_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def near_copies_by_simhash(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document: fingerprints of 3-word shingles within 2 bits."""
    groups = simhash.simhash_groups(_table(spark, base_dir, "documents"), shingle=3, radius=2)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the training mix takes from every document."""
    return mixing.mix_sizes(_table(spark, base_dir, "documents"))


def secrets_in_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets found in every document: counts by kind, all spans, and a checksum of those with a fixed form."""
    found = secrets.secret_spans(_table(spark, base_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(joined(F.filter("spans", lambda s: s["kind"] != "novel")), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"))


def packed_documents(spark: SparkSession, base_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens."""
    return packing.pack_lengths(_table(spark, base_dir, "documents"), tokenizer_file or default_tokenizer())


def quality_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality signals of every document and whether it is kept."""
    judged = quality.apply_quality_rules(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"), carry=["doc_id"])
    return judged.select("doc_id", *[f"quality.{c}" for c in [*quality.SIGNALS, "base_failed", "kept"]])


def tokenized_documents(spark: SparkSession, base_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Writes all documents' token ids to binary files and returns what the files hold of each."""
    path = fresh_work_dir(spark, "tokens")
    token_files.write_token_files(_table(spark, base_dir, "documents"), path, tokenizer_file or default_tokenizer())
    return token_files.read_token_files(spark, path)


def near_copies_by_embedding(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every embedding, among those of its label."""
    groups = lattice.embedding_groups(_table(spark, base_dir, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def shared_passages_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that share passages with others, with how much they share and which documents held it first."""
    found = chunks.shared_passages(_table(spark, base_dir, "documents"))
    return found.select(
        "doc_id", F.size("passages").cast("long").alias("n_passages"),
        F.aggregate("passages", F.lit(0).cast("long"), lambda total, p: total + p["size"]).alias("shared_bytes"),
        F.array_sort(F.array_distinct(F.flatten("passages.parts")["first_id"])).alias("first_ids"),
        F.array_join(F.transform("passages", lambda p: F.concat_ws(":", p["start"], p["start"] + p["size"])), ",").alias("spans"))


def benchmark_passages_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which of its items."""
    found = benchmarks.benchmark_passages(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["n_words"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))


def aligned_tokens_of_documents(spark: SparkSession, base_dir: str, a_file: str | None = None, b_file: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual their links are."""
    a_default, b_default = (a_file, b_file) if a_file and b_file else alignment.default_tokenizers()
    aligned = alignment.align(_table(spark, base_dir, "documents"), a_file or a_default, b_file or b_default)
    digest = F.when(F.col("n_a") == 0, "").otherwise(F.sha2("groups", 256))
    aligned = materialize(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned")
    return alignment.link_strength(aligned).select("doc_id", *alignment.COUNTS, "n_best", "count_sum", "groups_sha256")
