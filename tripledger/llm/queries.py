"""Queries that run each operator with its production settings over the full tables in a data directory.

Where a result, or its exact part, can be expressed in SQL, a DuckDB reference query follows the function.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.llm.decontamination import flag_contamination
from tripledger.llm.html_extraction import (
    extract_main_text,
    main_text_column,
    train_content_model,
)
from tripledger.llm.language import (
    EvidenceColumns,
    extract_declared_language,
    identify_languages,
)
from tripledger.llm.letter_model import train_letter_model
from tripledger.llm.lm_scoring import score_documents
from tripledger.llm.near_duplicates import find_near_duplicate_groups
from tripledger.llm.packing import split_into_pieces, pack_pieces
from tripledger.llm.quality import assess_quality
from tripledger.llm.sharding import write_shards
from tripledger.llm.starter_pages import generate_starter_pages
from tripledger.llm.token_counts import count_tokens
from tripledger.llm.vocabulary import resolve_tokenizer_path
from tripledger.scratch import create_scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS, END_ID = 1024, 2
NUM_SHARDS = 64


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and report the closest match for each."""
    flagged = flag_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    closest_match = (
        F.get("matches", 0)[name].alias(name)
        for name in ("item_id", "edit_distance", "end_word")
    )
    return flagged.select(
        "doc_id", "contaminated", F.size("matches").alias("n_items"), *closest_match
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shard directories and read them back with their slot and shard."""
    return write_shards(
        read_table(spark, data_dir, "documents"),
        create_scratch_folder(spark) / "shards",
        ["doc_id"],
        NUM_SHARDS,
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on six sevenths of the corpus."""
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_documents(read_table(spark, data_dir, "documents"), is_held_out)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept after deduplication."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


NEAR_DUPLICATE_DOCUMENTS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
        'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct(list_transform(range(greatest(len(words) - 4, least(len(words), 1))),
        lambda i: array_to_string(words[i + 1 : i + 5], ' '))) AS shingles
    FROM texts
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM postings a JOIN postings b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY one, other, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reach.doc_id, links.other FROM reach JOIN links ON reach.other = links.one
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reach GROUP BY doc_id) USING (doc_id)
"""


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length in bytes and tokens, and whether it exceeds a 2,048-token context window."""
    return count_tokens(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path(WORD_TOKENIZER)
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics, and whether it passes the quality rules."""
    return assess_quality(read_table(spark, data_dir, "documents"))


BASE_QUALITY_MEASURES_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(len(words) - 2)) AS place,
        unnest(list_transform(range(len(words) - 2), lambda i: words[i + 1 : i + 3])) AS triple
    FROM texts
), repeated AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_covered
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1), range(3) AS steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(whole, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_covered, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeated USING (doc_id)
"""


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document and page. Each row has either a ``doc_id`` or a ``page_id``.

    Document labels are used only to train the text model. Documents are classified by their text and source,
    and pages by their main text, declared language and URL.
    """
    documents = read_table(spark, data_dir, "documents")
    pages = read_table(spark, data_dir, "pages")
    letter_model = train_letter_model(documents)
    text = main_text_column(
        spark, train_content_model(generate_starter_pages(spark))
    ).alias("text")
    pages = pages.select(
        "page_id",
        "url",
        extract_declared_language(F.col("html")).alias("declared"),
        text,
    )
    doc_languages = identify_languages(
        documents, letter_model, EvidenceColumns(address="source")
    )
    page_languages = identify_languages(
        pages,
        letter_model,
        EvidenceColumns(declared="declared", address="url"),
        id_column="page_id",
    )
    return doc_languages.unionByName(page_languages, allowMissingColumns=True)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document piece in the packed training sequences."""
    return build_packing_manifest(read_table(spark, data_dir, "documents"))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each piece's sequence and offset. Token ids are replaced with a checksum to avoid shuffling them."""
    pieces = split_into_pieces(
        docs,
        resolve_tokenizer_path(BYTE_TOKENIZER),
        capacity=SEQUENCE_TOKENS,
        end_id=END_ID,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"),
        capacity=SEQUENCE_TOKENS,
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, train_content_model(generate_starter_pages(spark)))
