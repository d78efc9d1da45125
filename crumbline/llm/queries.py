"""Named queries over a folder of corpus tables, each applying one operator to a whole table."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crumbline.llm import (
    alignment,
    archives,
    decontamination,
    identifiers,
    importance,
    mixing,
    passages,
    quality_rules,
    repeated_lines,
    similarity,
    token_files,
    url_filter,
    whitening,
)
from crumbline.session import shared_dir, store
from crumbline.sources.tables import read_table


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the weighted mix of all sources takes from each document."""
    taken = mixing.taken_words(mixing.mix(read_table(spark, folder, "documents")))
    return taken.select("doc_id", "size", "source_size", "target", "taken", "source")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed, by rule or by language model."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of each document and whether the quality rules keep it."""
    judged = quality_rules.judge(read_table(spark, folder, "documents").select("doc_id", "text"))
    return judged.select(
        F.col("document.doc_id").alias("doc_id"), "n_words", "word_chars", "n_symbols",
        "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal identifiers of each document: counts and a digest of those written openly, and
    the spans of all."""
    found = identifiers.find_identifiers(read_table(spark, folder, "documents"))
    open_spans = F.filter("spans", lambda span: ~span["disguised"])

    def count(kind: str) -> Column:
        return F.size(F.filter(open_spans, lambda span: span["kind"] == kind)).cast("long")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(
            ":", span["kind"], span["start"], span["end"])), ",")

    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in identifiers.KINDS),
        F.sha2(listed(open_spans), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives in the shared folder and report what these hold."""
    path = f"{shared_dir(spark)}/archives-{uuid.uuid4().hex}"
    archives.write_archive(read_table(spark, folder, "pages"), path)
    page = r"<urn:page:([^#>]*)"
    return archives.read_records(spark, path).select(
        F.regexp_extract("record_id", page, 1).try_cast("long").alias("page_id"),
        "payload_bytes", "payload_digest", "record_type",
        F.regexp_extract("refers_to", page, 1).try_cast("long").alias("refers_to"), "intact")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    judged = decontamination.judge_matches(
        decontamination.benchmark_matches(docs, read_table(spark, folder, "benchmark")))
    items = F.array_sort(F.array_distinct("items"))
    return judged.select(
        F.col("document.doc_id").alias("doc_id"), "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), "contaminated")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return similarity.near_duplicates(read_table(spark, folder, "documents")).drop("text_key")


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words repeated passages take in each document, and a digest of the rest."""
    return passages.remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def lines_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with words of each document, how many of them nearly repeat earlier ones, and a digest of
    the text without those."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return repeated_lines.cut_repeated_lines(docs).select(
        F.col("document.doc_id").alias("doc_id"), "n_lines", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def target_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sample of documents that resemble those labelled as good and not toxic."""
    labels = read_table(spark, folder, "labels").select(
        "doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("target"))
    return importance.resample(read_table(spark, folder, "documents"), labels)


def token_ids(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write the token ids of all documents to files and report what these hold.

    ``tokenizers`` is the folder of the vocabulary files, by default ``TOKENIZER_DIR``.
    """
    path = f"{shared_dir(spark)}/token-files-{uuid.uuid4().hex}"
    token_files.write_token_files(
        read_table(spark, folder, "documents"), path,
        f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", end_id=2)
    return token_files.read_token_files(spark, path).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened components of each embedding, taken as whole numbers: 64ths, plus a million.

    ``deviation`` is null where it exceeds 64 bits.
    """
    vectors = whitening.usable(read_table(spark, folder, "embeddings").select("vec_id", "embedding"))
    bound = float(1 << 52)

    def whole(entry: Column) -> Column:
        scaled = F.greatest(F.least(entry.cast("double") * 64, F.lit(bound)), F.lit(-bound))
        return (F.floor(scaled) + 1_000_000).cast("double")

    vectors = vectors.withColumn("embedding", F.transform("embedding", whole))
    model = whitening.fit(vectors)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                     "explained double, identity_error double")

    totals = F.array(*[F.lit(int(total)) for total in model.totals])
    apart = F.zip_with("embedding", totals, lambda x, total: F.try_subtract(
        F.try_multiply(x.cast("long"), F.lit(model.count)), total))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda sum_, x: F.try_add(sum_, F.try_multiply(x, x)))
    found = whitening.whiten(vectors.withColumn("deviation", deviation), model)
    explained = F.array(*[F.lit(float(share)) for share in model.explained])
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation",
        "whitened", F.get(explained, "place").alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def token_links(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies correspond in each document, and how common that is.

    ``tokenizers`` is the folder of the vocabulary files, by default ``TOKENIZER_DIR``.
    """
    files = tokenizers or os.environ["TOKENIZER_DIR"]
    aligned = alignment.align_texts(read_table(spark, folder, "documents").select("doc_id", "text"),
                                    f"{files}/byte_bpe_50k.json", f"{files}/piece_bpe_32k.model")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    stored = store(aligned.withColumn("groups_sha256", digest).drop("groups"),
                   f"{shared_dir(spark)}/token-links-{uuid.uuid4().hex}")
    return alignment.score_links(stored).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
