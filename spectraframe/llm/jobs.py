"""Corpus jobs over a folder of input tables, each a function of (spark, tables_dir).

Tables read: ``documents`` (doc_id, text, source, ...), ``labels`` (doc_id, toxic),
``embeddings`` (vec_id, embedding), ``pages`` (page_id, url, html) and
``conversations`` (conv_id, turn, role, text), each a Parquet file or folder.
Tokenizer files come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spectraframe.llm import (
    chat_format,
    exact_dedup,
    html_text,
    near_dedup,
    personal_data,
    pieces,
    source_mixing,
    token_alignment,
    token_files,
    toxicity,
    url_filter,
    vector_search,
)
from spectraframe.plans.workspace import new_folder


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_round_trip(docs: DataFrame) -> DataFrame:
    """Token ids of each document's text and the text that they decode to."""
    model = _tokenizer("piece_bpe_32k.model")
    encoded = pieces.encode_pieces(docs.select("doc_id", "text"), model).drop("text")
    return pieces.decode_pieces(encoded, model)


def encode_and_decode_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document with the SentencePiece model and decode it again; digests of both."""
    return encode_round_trip(_table(spark, tables_dir, "documents")).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def find_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays for it, the size of its group and its text's digest."""
    keys = exact_dedup.text_keys(_table(spark, tables_dir, "documents"))
    return exact_dedup.mark_copies(keys).select(
        F.col("id").alias("doc_id"),
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def find_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its class of near copies: five-word shingles, similarity 0.8 or more."""
    signed = near_dedup.bag_signatures(_table(spark, tables_dir, "documents"))
    return near_dedup.near_copies(signed).select(F.col("id").alias("doc_id"), "class_id", "class_size", "kept")


def _held_out(id: str) -> Column:
    """Every fifth document by the checksum of its id is kept out of training."""
    return F.crc32(F.col(id).cast("string")) % 5 == 0


def toxicity_model(docs: DataFrame, spark: SparkSession, tables_dir: str) -> toxicity.ToxicityModel:
    """A classifier learnt from the labelled documents outside the held-out fifth."""
    return toxicity.fit_toxicity(docs, _table(spark, tables_dir, "labels").where(~_held_out("doc_id")))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability of being toxic, from its whole text alone."""
    docs = _table(spark, tables_dir, "documents")
    scored = toxicity_model(docs, spark, tables_dir).score(docs.select("doc_id", "text"))
    return scored.select(
        "doc_id", _held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents as a shuffled mixture in which each source weighs the root of its size."""
    docs = _table(spark, tables_dir, "documents")
    return source_mixing.mix_sources(docs, source_mixing.repetition_rates(docs), copy="copy")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, by cosine similarity."""
    vectors = _table(spark, tables_dir, "embeddings")
    return vector_search.nearest(vectors, vectors.where("vec_id % 50 = 0"))


#: Which parts of the web the corpus takes: host, path and verdict.
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def extract_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every web page."""
    return html_text.extract_text(_table(spark, tables_dir, "pages")).select("page_id", "url", "text")


def format_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation's turns with recovered speakers, in canonical form."""
    return chat_format.format_chats(_table(spark, tables_dir, "conversations"))


def store_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the documents as token-id files, read them back and return each document's place and checksum."""
    path = new_folder(spark, "token-files")
    docs = _table(spark, tables_dir, "documents")
    token_files.write_token_files(docs, path, _tokenizer("byte_bpe_50k.json"), end_id=2)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


#: Kinds of personal data that are counted apart; the others are listed among the spans.
COUNTED_KINDS = ("email", "ip", "card", "phone")


def _span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")


def list_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's personal data: counts of the common kinds, their digest, and all spans."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs).drop("text")
    counted = F.filter("spans", lambda s: s.kind.isin(*COUNTED_KINDS))
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as bigint) as n_{kind}") for kind in COUNTED_KINDS]
    return found.select("doc_id", *counts, F.sha2(_span_list(counted), 256).alias("base_sha256"), _span_list(F.col("spans")).alias("spans"))


def align_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of the byte-level and the SentencePiece tokenizer match in every document."""
    docs = _table(spark, tables_dir, "documents")
    paths = _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model")
    return token_alignment.align_tokens(docs, *paths, keep_groups=False).drop("groups")
