"""Jobs that run the corpus operators with production settings on a folder of Parquet tables.

Each job takes ``(spark, data_dir)``. The folder contains ``documents`` (doc_id, text, lang,
source), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from jobmart.llm.exact_copies import find_exact_duplicates
from jobmart.llm.language import LanguageModel, fit_language_model, identify_languages
from jobmart.llm.lattice import PieceVocabulary
from jobmart.llm.licences import fit_licence_model, scan_licences
from jobmart.llm.mixing import Corpus, Mix
from jobmart.llm.near_copies import find_near_duplicates
from jobmart.llm.packing import tokenise_and_chunk, estimate_group_count, pack_chunks
from jobmart.llm.personal_data import replace_personal_data, derive_corpus_secret
from jobmart.llm.sharding import ShardDirectory, text_bytes
from jobmart.llm.similar_vectors import find_similar_vectors
from jobmart.llm.tokens import resolve_tokenizer_path
from jobmart.llm.urls import ALLOW, BLOCK, apply_url_rules, build_rule_table
from jobmart.operators.vocabulary import add_row_index
from jobmart.sources.scratch import resolve_output_folder
from jobmart.sources.tables import table_path

URL_RULES = (
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
)
LANGUAGE_VOCABULARY = "piece_bpe_32k.model"
TRAINING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 0


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def train_language_model(
    labelled_documents: DataFrame, tokenizer_dir: str | None = None
) -> LanguageModel:
    """Train a language identification model using a public 32k SentencePiece vocabulary."""
    vocabulary_file = resolve_tokenizer_path(LANGUAGE_VOCABULARY, tokenizer_dir)
    return fit_language_model(
        labelled_documents, PieceVocabulary.from_sentencepiece(vocabulary_file)
    )


def build_default_mix(documents: DataFrame) -> Mix:
    """Build a data mix the size of the corpus, with at most three epochs per source.

    Weights cycle through 1, 2, 3 over the sources, sorted in code point order with nulls last.
    """
    corpus = Corpus(documents)
    ranked = add_row_index(corpus.sources, col("source").asc_nulls_last()).rows
    return Mix(
        corpus, ranked.selectExpr("source", "code % 3 + 1 AS weight"), max_epochs=3
    )


def build_training_chunks(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenise documents into chunks of at most 1,024 byte-level tokens."""
    tokenizer_path = resolve_tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir)
    return tokenise_and_chunk(documents, tokenizer_path, END_OF_DOCUMENT_ID)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its longest match in ``URL_RULES``, defaulting to allow."""
    return apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), build_rule_table(spark, URL_RULES)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that :func:`build_default_mix` takes from each document."""
    return build_default_mix(read_corpus_table(spark, data_dir)).allocation()


def packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 1,024-token sequences and return their positions and checksums."""
    documents = read_corpus_table(spark, data_dir)
    chunks = build_training_chunks(documents, tokenizer_dir).withColumn(
        "ids_crc32", crc32("token_ids")
    )
    return pack_chunks(
        chunks.drop("token_ids"), estimate_group_count(documents)
    ).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def document_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language. A third are ``held_out`` from training for evaluation."""
    documents = read_corpus_table(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    model = train_language_model(documents.filter(~held_out), tokenizer_dir)
    predictions = identify_languages(documents, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, keeping the largest id in each group."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir), keep="largest")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by word-bigram Jaccard similarity >= 0.8, keeping the smallest id."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir), shingle_words=2, threshold=0.8
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings by cosine similarity >= 0.95, keeping the smallest id."""
    return find_similar_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def pseudonymised_documents(
    spark: SparkSession, data_dir: str, secret: bytes | None = None
) -> DataFrame:
    """Replace personal data and secrets in each document with surrogate values.

    If ``secret`` is omitted, it is derived from all the texts, so surrogates change with the
    corpus. Pass a fixed secret to keep them stable across releases.
    """
    documents = read_corpus_table(spark, data_dir)
    return replace_personal_data(documents, secret or derive_corpus_secret(documents))


def document_shards(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    max_bytes: int = 16 << 20,
) -> DataFrame:
    """Write shards of at most ``max_bytes`` of text and return each document's shard assignment."""
    directory = ShardDirectory(read_corpus_table(spark, data_dir), max_bytes)
    written = directory.write(resolve_output_folder(spark, folder, "shards"))
    assignments = written.select(
        "doc_id", "shard_id", text_bytes("text").alias("n_bytes")
    )
    manifest = directory.manifest()
    return assignments.join(manifest, "shard_id", "left").select(
        "doc_id", "n_bytes", *manifest.columns
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence family declared in each document, or ``unknown``."""
    documents = read_corpus_table(spark, data_dir)
    return scan_licences(documents, fit_licence_model(documents))


JOBS = (
    url_verdicts,
    document_languages,
    document_licences,
    pseudonymised_documents,
    exact_copies,
    near_copies,
    similar_embeddings,
    source_mix,
    packing_layout,
    document_shards,
)
