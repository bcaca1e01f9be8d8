"""Corpus operators with production settings, exposed as ``(spark, data_dir)`` queries over full tables."""

import datetime as dt
import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from barcast.llm import warc
from barcast.llm.bpe import BytePairEncoding
from barcast.llm.centroids import KMeansClustering
from barcast.llm.collocations import CollocationMiner
from barcast.llm.decontamination import ContaminationDetector
from barcast.llm.embedding_dedup import EmbeddingDedup
from barcast.llm.frames import store
from barcast.llm.language import fit_language_model
from barcast.llm.line_dedup import LineDedup
from barcast.llm.passage_dedup import PassageDedup
from barcast.llm.sharding import assign_shards
from barcast.llm.simhash import simhash_groups
from barcast.llm.token_files import TokenEncoder, read_token_files, write_token_files
from barcast.llm.toxicity import SeverityModel, fit_severity_model
from barcast.runtime import new_work_folder

BYTE_VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_VOCABULARY_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
NUM_SHARDS = 8


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def load_byte_encoding(tokenizer_dir: str | None = None) -> BytePairEncoding:
    """Load the multilingual byte-level vocabulary from ``tokenizer_dir``, which defaults to $TOKENIZER_DIR."""
    return BytePairEncoding.from_file(
        _vocabulary_path(BYTE_VOCABULARY_FILE, tokenizer_dir)
    )


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> SeverityModel:
    """Fit a severity model on the corpus, using the ``toxic`` column of the labels table as the grade."""
    docs, labels = (
        read_input(spark, data_dir, table) for table in ("documents", "labels")
    )
    return fit_severity_model(docs, labels, grade="toxic")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training to measure accuracy."""
    docs = read_input(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = fit_language_model(docs.filter(~held_out))
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), model.identify().alias("verdict")
    )
    return predictions.select("doc_id", "held_out", "verdict.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity, most likely grade and toxicity flag."""
    prediction = fit_toxicity_model(spark, data_dir).score()
    scored = read_input(spark, data_dir, "documents").select(
        "doc_id", prediction.alias("verdict")
    )
    return scored.select(
        "doc_id", "verdict.expected_severity", "verdict.grade", "verdict.toxic"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of nearly equal byte size, keeping identical texts in the same shard."""
    assignments = assign_shards(read_input(spark, data_dir, "documents"), NUM_SHARDS)
    law_col = lit("bytes").alias("law")
    grown_shard_col = lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", law_col, "shard", "slot", grown_shard_col
    )


def byte_token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count, with digests of the token ids and the decoded text."""
    round_trip = load_byte_encoding(tokenizer_dir).round_trip().alias("coded")
    return (
        read_input(spark, data_dir, "documents")
        .select("doc_id", round_trip)
        .select(
            "doc_id",
            size("coded.ids").cast("bigint").alias("n_tokens"),
            sha2(array_join(col("coded.ids").cast("array<string>"), ","), 256).alias(
                "ids_sha256"
            ),
            sha2("coded.decoded", 256).alias("decoded_sha256"),
        )
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, then read them back and return an index of the captures."""
    folder = new_work_folder(spark, "archives")
    warc.write_archives(
        read_input(spark, data_dir, "pages"), folder, dt.datetime.now(dt.UTC)
    )
    records = store(warc.read_records(spark, folder, keep_payloads=False), "records")
    return warc.build_page_index(warc.assemble_captures(records))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges at cosine similarity >= 0.9, its connected component and whether it is kept."""
    return EmbeddingDedup().groups(read_input(spark, data_dir, "embeddings"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and highest containment score."""
    docs, benchmark = (
        read_input(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return (
        ContaminationDetector()
        .find(docs, benchmark)
        .select(
            "doc_id",
            (size("matches") > 0).alias("contaminated"),
            col("matches.item_id").alias("item_ids"),
            coalesce(array_max("matches.containment"), lit(0.0)).alias("containment"),
        )
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each document duplicates 50-byte substrings of earlier ones, and hash the remaining text."""
    deduped = PassageDedup().cut(
        read_input(spark, data_dir, "documents").select("doc_id", "text")
    )
    kept_text = coalesce("kept", lit(b""))
    removed_bytes = aggregate(
        "removed", lit(0).cast("bigint"), lambda acc, span: acc + span.stop - span.start
    )
    return deduped.select(
        "doc_id",
        (octet_length(kept_text) + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2(kept_text, 256).alias("kept_sha256"),
    )


def token_file_index(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to binary token files, then read back each document's offset and checksum."""
    encoder = TokenEncoder.from_file(
        _vocabulary_path(WORD_VOCABULARY_FILE, tokenizer_dir),
        EOS_TOKEN_ID,
        word_by_word=True,
    )
    folder = new_work_folder(spark, "tokens")
    write_token_files(read_input(spark, data_dir, "documents"), folder, encoder)
    tokenized = read_token_files(spark, folder, packed=True)
    return tokenized.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over four-word shingles and its near-duplicate group at Hamming distance <= 4."""
    groups = simhash_groups(read_input(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two to five words that occur at least 100 times."""
    return CollocationMiner().top(read_input(spark, data_dir, "documents"))


_LOWER_CASE_SQL = f"'{ascii_uppercase}', '{ascii_lowercase}'"
PHRASE_COLLOCATIONS_SQL = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(
        unnest(regexp_split_to_array(translate(text, {_LOWER_CASE_SQL}), '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+'
    ) AS words FROM documents
), places AS (
    SELECT lang, unnest(list_transform(range(1, len(words) + 1), lambda i: words[i:i + 4])) AS ahead FROM pieces
), counts AS (
    SELECT lang, ahead[:size] AS words, count(*) AS f
    FROM (SELECT *, unnest(range(1, len(ahead) + 1)) AS size FROM places) GROUP BY ALL HAVING f >= 100
), candidates AS (
    SELECT *, array_to_string(words, ' ') AS phrase FROM counts WHERE len(words) > 1
), cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k FROM candidates AS own WHERE NOT EXISTS (
        FROM candidates AS longer WHERE longer.lang = own.lang AND longer.f = own.f
            AND longer.phrase != own.phrase AND contains(' ' || longer.phrase || ' ', ' ' || own.phrase || ' ')
    )
), scored AS (
    SELECT cuts.lang, phrase, cuts.f AS a, head.f AS l, rest.f AS r, n,
        (1000 * a::HUGEINT * n // (l::HUGEINT * r))::BIGINT AS score
    FROM cuts JOIN (SELECT lang, count(*) AS n FROM places GROUP BY lang) AS sizes ON sizes.lang = cuts.lang
    JOIN counts AS head ON head.lang = cuts.lang AND head.words = cuts.words[:k]
    JOIN counts AS rest ON rest.lang = cuts.lang AND rest.words = cuts.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored QUALIFY rank <= 2000
"""


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's k-means cluster (k=8, ten iterations), with distances, inertias and centroid digests."""
    return KMeansClustering().fit(read_input(spark, data_dir, "embeddings")).report()


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines of each document that also occur in an earlier one, and hash the remaining text."""
    return (
        LineDedup()
        .cut(read_input(spark, data_dir, "documents"))
        .select(
            "doc_id",
            col("n_lines").cast("bigint"),
            size("dropped").cast("bigint").alias("n_dropped"),
            sha2(coalesce("kept", lit("")), 256).alias("kept_sha256"),
        )
    )


REPEATED_LINES_SQL = rf"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'), {_LOWER_CASE_SQL}) AS form
    FROM lines
), judged AS (
    SELECT *, length(form) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY form) AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def _vocabulary_path(filename: str, tokenizer_dir: str | None) -> str:
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{filename}"
