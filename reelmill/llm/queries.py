"""Queries that run each corpus operator on a data directory with production settings and return a compact result.

The directory holds ``documents``, ``labels`` and ``pages`` as Parquet. Vocabularies come from ``TOKENIZER_DIR``. Large
outputs are returned as digests so that runs can be compared; call the operators directly for the full outputs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.folders import new_temp_path
from reelmill.llm import (
    byte_bpe,
    chat,
    exact_dedup,
    language,
    packing,
    pii,
    quality,
    simhash,
    token_records,
    url_rules,
)
from reelmill.llm.chat_audit import compute_conversation_digests
from reelmill.llm.corpus import read_table
from reelmill.llm.reply_trees import turns_to_messages
from reelmill.llm.tokenizing import vocabulary_path

SITE_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with byte-level BPE. Return its token count and digests of both results."""
    ranks = byte_bpe.read_ranks(spark, vocabulary_path("byte_bpe_50k.tiktoken"))
    return byte_bpe.decode(
        byte_bpe.encode(_read_document_texts(spark, data_dir), ranks), ranks
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def compute_chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations given as one row per turn, and return counts and digests of their turns and masked text."""
    return compute_conversation_digests(
        chat.format_conversations(turns_to_messages(conversations))
    ).drop("branch")


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of 1,024 byte-level BPE tokens, with end id 0. Return one row per piece."""
    pieces = packing.pack_documents(
        docs, vocabulary_path("byte_bpe_50k.json"), capacity=1024, end_id=0
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and a checksum of its token ids."""
    return pack_for_training(_read_document_texts(spark, data_dir)).drop("ids")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts and keep flag, using a line model fitted on ``labels``."""
    docs = _read_document_texts(spark, data_dir)
    model = quality.fit_line_model(docs, read_table(spark, data_dir, "labels"))
    return quality.evaluate_quality(docs, model).select(
        "doc_id", *quality.COUNTS, "base_failed", "kept", "content_share"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``SITE_RULES``, falling back to the default blocklist if no rule matches."""
    rules = url_rules.build_rule_table(
        spark, SITE_RULES, dict.fromkeys(url_rules.UNWANTED_PATTERNS, url_rules.BLOCK)
    )
    verdicts = url_rules.apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "pattern")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group size and the id to keep, which is the largest in the group."""
    return exact_dedup.find_exact_duplicates(
        _read_document_texts(spark, data_dir), keep="largest"
    ).drop("text_hash")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's email, IP, card and phone spans, plus a list of all PII spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return pii.detect_pii(_read_document_texts(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pii.BASE_PII_KINDS
        ),
        F.sha2(format_spans(filter_spans(*pii.BASE_PII_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def token_record_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents as binary token records with end id 2, then read back each offset, token count and checksum."""
    output_dir = new_temp_path(spark, "token-records")
    token_records.write_records(
        _read_document_texts(spark, data_dir),
        vocabulary_path("word_bpe_49k.json"),
        2,
        output_dir,
    )
    records = token_records.read_records(spark, output_dir)
    return records.selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the corpus; the rest is ``held_out``."""
    held_out = F.expr("crc32(binary(string(doc_id))) % 3 <=> 1")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", held_out.alias("held_out"), "text", "lang"
    )
    model = language.fit_language_model(docs.filter("NOT held_out"))
    return language.identify_languages(docs.drop("lang"), model).drop("text")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and the smallest id in its connected component.

    Documents are connected when their fingerprints are within a Hamming distance of 3.
    """
    groups = simhash.find_near_duplicates(
        _read_document_texts(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )
