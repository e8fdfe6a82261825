"""The operators applied to whole corpus tables: ``(spark, folder of tables)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.llm import bpe, chat_format, decontaminate, ngram_join, pii, quality, quality_rules, secret_scan, spans, text_search, toxicity, url_filter
from hearthbook.session import configure

TOKENIZER_FILE = "byte_bpe_50k.json"


def _table(spark: SparkSession, path: str, name: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(f"{path.rstrip('/')}/{name}.parquet")


def tokenizer_definition(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """The text of a tokenizer file in ``folder`` (by default ``$TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def near_duplicate_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document with the smallest id that links of Jaccard 0.8 reach from it."""
    return ngram_join.near_duplicate_classes(_table(spark, path, "documents"))


def document_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document encoded and decoded again, with digests of both."""
    definition = tokenizer_definition()
    documents = _table(spark, path, "documents").select("doc_id", "text")
    encoded = bpe.encode_texts(documents, definition).drop("text")
    return bpe.token_digests(bpe.decode_ids(encoded, definition))


URL_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
             ("block", "net", "/es/"), ("block", "net", "/fr/")]
# Common words for trades whose pages are unwanted: gambling, drugs, adult content, spam, tracking.
BAD_TRADES = ["bet", "bets", "betting", "bingo", "casino", "gambling", "jackpot", "lottery", "poker", "roulette", "slots",
              "cannabis", "cialis", "drugs", "meds", "pharma", "pills", "steroids", "viagra",
              "adult", "cams", "dating", "erotic", "escort", "nude", "porn", "sex", "xxx",
              "linkfarm", "malware", "phishing", "scam", "spam", "warez",
              "ads", "adserver", "banner", "clicks", "popup", "track", "tracker", "tracking"]
JUNK = r"[#$%*]{3}|(&amp;){3}|!! | \| "
LEAST_WORDS = 50


def judged_urls(spark: SparkSession, path: str) -> DataFrame:
    """Every page's URL under the rules and, where none fits, under its path template.

    Pages on hosts named after a bad trade, or with junk in every twentieth word, are labelled
    bad. Pages of some length without any junk are labelled good, all others not at all."""
    words = F.length("html") - F.length(F.replace("html", F.lit(" "), F.lit("")))
    junk = F.regexp_count("html", F.lit(JUNK))
    trade = F.col("url").rlike(f"(?i)://([^/?#]*[^/?#a-z])?({'|'.join(BAD_TRADES)})([^a-z]|$)")
    bad = F.when(trade | (20 * junk > words), True).when((junk == 0) & (words >= LEAST_WORDS), False)
    pages = _table(spark, path, "pages").select("page_id", "url", bad.alias("bad"))
    return url_filter.judge_urls(pages, URL_RULES).drop("url")


def document_secrets(spark: SparkSession, path: str) -> DataFrame:
    """The credentials in every document."""
    found = secret_scan.find_secrets(_table(spark, path, "documents").select("doc_id", "text"))
    return found.select("doc_id", *spans.report(F.col("spans"), ("assign", "access", "hex")))


def document_personal_data(spark: SparkSession, path: str) -> DataFrame:
    """The personal data in every document."""
    found = pii.find_personal_data(_table(spark, path, "documents").select("doc_id", "text"))
    return found.select("doc_id", *spans.report(F.col("spans"), pii.BASE_KINDS))


def formatted_conversations(spark: SparkSession, path: str) -> DataFrame:
    """Every conversation written with the chat template and read back."""
    return chat_format.formatted_texts(_table(spark, path, "conversations"))


def benchmark_copies(spark: SparkSession, path: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how far it is edited."""
    return decontaminate.find_items(_table(spark, path, "documents"), _table(spark, path, "benchmark"))


def document_toxicity(spark: SparkSession, path: str) -> DataFrame:
    """The expected severity of toxic language in every document."""
    documents = _table(spark, path, "documents").select("doc_id", "text")
    return toxicity.score(documents, toxicity.fit(documents, _table(spark, path, "labels"))).drop("text")


def document_quality(spark: SparkSession, path: str) -> DataFrame:
    """The chance that a document is of good quality."""
    documents = _table(spark, path, "documents").select("doc_id", "text")
    scored = quality.score(documents, quality.fit(documents, _table(spark, path, "labels")))
    return scored.select("doc_id", quality.is_held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality_rules(spark: SparkSession, path: str) -> DataFrame:
    """Every document under fixed rules and rules that spare nearly all good documents of its language."""
    return quality_rules.judge_quality(_table(spark, path, "documents"), _table(spark, path, "labels"))


def similar_documents(spark: SparkSession, path: str) -> DataFrame:
    """For every twentieth document the ten others or itself that match its text best."""
    documents = _table(spark, path, "documents").select("doc_id", "text")
    queries = documents.filter("doc_id % 20 = 0").withColumnRenamed("doc_id", "query_id")
    return text_search.top_documents(documents, queries)
