"""Corpus preparation jobs over a folder of Parquet tables: documents, benchmark, pages, …"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.bpe import decode_ids, encode_texts
from martlake.llm.decontaminate import find_contamination
from martlake.llm.html_extract import extract_main_text
from martlake.llm.language_id import identify_language, train_language_model
from martlake.llm.license_scan import scan_licences
from martlake.llm.neighbours import nearest_neighbours
from martlake.llm.packing import pack, token_pieces
from martlake.llm.secret_scan import KINDS, find_secrets
from martlake.llm.simhash import near_duplicates
from martlake.llm.token_files import document_index, write_token_files
from martlake.llm.url_filter import Rule, filter_urls
from martlake.llm.vector_codes import compress_vectors
from martlake.session import cut_lineage, scratch_path

URL_RULES: list[Rule] = [
    ("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"), ("block", "net", "/fr/"),
]


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents with how many of their words lie in benchmark passages, and of which items."""
    found = find_contamination(_table(spark, source_dir, "documents"),
                               _table(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every piece of every tokenized document with its place in a training sequence."""
    return pack(token_pieces(_table(spark, source_dir, "documents")))


def token_file_index(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Write all documents' token ids to ``path`` and list what is read back from there.

    ``path`` defaults to a fresh folder below the shared checkpoint folder.
    """
    path = path or scratch_path(spark, "token-files")
    write_token_files(_table(spark, source_dir, "documents"), path)
    return document_index(spark, path)


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near copies that it belongs to."""
    groups = near_duplicates(_table(spark, source_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones.

    The documents whose crc32 of the id leaves 2 when divided by 4 are held out from training.
    """
    documents = _table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_language_model(documents.where(~held_out))
    return identify_language(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page's host, path, the rule that fits its URL best and whether to allow it."""
    return filter_urls(_table(spark, source_dir, "pages"), URL_RULES)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every web page."""
    texts = extract_main_text(_table(spark, source_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def licence_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's licence labels and where its licence phrases stand."""
    found = scan_licences(_table(spark, source_dir, "documents"))
    starts = F.col("phrases.start")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("phrases.label")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("phrases.label", "spans.label")), ",")
        .alias("labels"), "score")


def similar_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return nearest_neighbours(_table(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, all spans, and a digest of the strong ones."""
    found = find_secrets(_table(spark, source_dir, "documents"))
    strong = [n for n, kind in enumerate(KINDS) if not kind.weak]
    names = F.array(*(F.lit(kind.name) for kind in KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def count(number: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == number)).cast("bigint")

    return found.select(
        "doc_id", *(count(n).alias(f"n_{KINDS[n].name}") for n in strong),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(strong))), 256)
        .alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))


def encoded_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's number of token ids, with digests of the ids and of the text they give."""
    rows = decode_ids(encode_texts(_table(spark, source_dir, "documents")))
    return rows.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def vector_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding's code, its error and that of its label, and a digest of the codebooks."""
    codes, books = compress_vectors(_table(spark, source_dir, "embeddings"), keep=["label"])
    codes = cut_lineage(codes)
    errors = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    numbers = F.lit(",".join(map(str, books.ravel().tolist())))
    return codes.join(errors, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.array_join(F.transform("code", lambda c: F.lpad(F.hex(c), 2, "0")), ""))
        .alias("code"), "error", "label_error", F.sha2(numbers, 256).alias("codebooks_sha256"))
