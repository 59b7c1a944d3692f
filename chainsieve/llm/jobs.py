"""Corpus jobs. Each runs one operator with production settings on a full table in the data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsieve.llm.exact_dedup import exact_duplicates
from chainsieve.llm.language import fit_language_model, identify_languages
from chainsieve.llm.near_dedup import near_duplicates
from chainsieve.llm.packing import pack_documents
from chainsieve.llm.piece_transducer import PieceTransducer, encode_and_decode
from chainsieve.llm.sliced_search import top_inner_products
from chainsieve.llm.style_tree import extract_main_text
from chainsieve.llm.suffix_dedup import remove_repeated_bytes
from chainsieve.llm.texts import utf8
from chainsieve.llm.token_counts import token_count
from chainsieve.llm.vocabularies import (
    BYTE_BPE_FILE,
    SENTENCEPIECE_FILE,
    BytePairVocabulary,
    tokenizer_file,
)
from chainsieve.llm.window_dedup import remove_repeated_words
from chainsieve.llm.words import WHITESPACE_CHARS
from chainsieve.sources.tables import scan_documents, table_path

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<float>",
    "pages": "page_id long, url string, html string",
}

CONTEXT_TOKENS = 1024


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table using its schema from `TABLE_SCHEMAS`."""
    return scan_documents(
        spark, table_path(data_dir, table_name), TABLE_SCHEMAS[table_name]
    )


def _n_bytes() -> Column:
    return F.length(utf8("text")).cast("long").alias("n_bytes")


def _n_removed() -> Column:
    return F.expr(
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
    )


def sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document to SentencePiece IDs, decode them, and check that the text round-trips."""
    transducer = PieceTransducer(tokenizer_file(SENTENCEPIECE_FILE, tokenizer_dir))
    tokenized_df = read_corpus_table(spark, data_dir).withColumn(
        "coded", encode_and_decode("text", transducer)
    )
    return tokenized_df.selectExpr(
        "doc_id",
        "coded.ids",
        "bigint(size(coded.ids)) AS n_tokens",
        "coded.decoded",
        "coded.decoded = nvl(text, '') AS round_trip",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One third are ``held_out`` from training to evaluate accuracy."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)
    )
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", is_held_out)
    predictions_df = identify_languages(
        docs, fit_language_model(docs.where("NOT held_out"))
    )
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    n_tokens = token_count(
        "text", BytePairVocabulary(tokenizer_file(BYTE_BPE_FILE, tokenizer_dir))
    )
    counts_df = read_corpus_table(spark, data_dir).select(
        "doc_id", _n_bytes(), n_tokens.alias("n_tokens")
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def nearest_embeddings(
    spark: SparkSession, data_dir: str, query_every: int = 100
) -> DataFrame:
    """Find the top 10 other vectors by inner product for each vector whose ID is a multiple of ``query_every``."""
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    return top_inner_products(
        embeddings_df.where(F.col("vec_id") % query_every == 0), embeddings_df
    )


def repeated_byte_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 50+ bytes seen in an earlier document; return per-document counts and the remainder's digest."""
    return remove_repeated_bytes(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        _n_bytes(),
        _n_removed().alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the representative of its exact-duplicate group, ignoring whitespace."""
    return exact_duplicates(read_corpus_table(spark, data_dir)).withColumnRenamed(
        "digest", "text_sha256"
    )


def repeated_word_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 35+ words that occur more than once; return per-document counts and the remainder's digest."""
    normalized_text = F.trim(
        F.regexp_replace("kept_text", rf"[{WHITESPACE_CHARS}]{{2,}}|[\x09-\x0D]", " ")
    )
    deduplicated_df = remove_repeated_words(read_corpus_table(spark, data_dir))
    return deduplicated_df.select(
        "doc_id", _n_removed().alias("n_removed"), normalized_text.alias("kept")
    ).selectExpr(
        "doc_id",
        "n_removed + if(kept = '', 0, octet_length(kept) - octet_length(replace(kept, ' ')) + 1) AS n_words",
        "n_removed",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using five-word shingles and a similarity of at least 0.8."""
    return near_duplicates(read_corpus_table(spark, data_dir))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into training sequences without padding, with a checksum of each chunk's token IDs."""
    vocabulary = BytePairVocabulary(tokenizer_file(BYTE_BPE_FILE, tokenizer_dir))
    chunks_df = pack_documents(
        read_corpus_table(spark, data_dir), vocabulary, CONTEXT_TOKENS
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    extracted_df = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


JOBS = [
    page_texts,
    document_languages,
    exact_copies,
    near_copies,
    repeated_byte_spans,
    repeated_word_spans,
    token_counts,
    sentence_pieces,
    packed_sequences,
    nearest_embeddings,
]
