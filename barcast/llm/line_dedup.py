"""Cross-document line deduplication for boilerplate such as menus and notices, using only SQL functions.

Lines are aggregated as digests with their positions, never as text. The texts are shuffled only once, to
join them with the positions of the lines to drop.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from barcast.llm.frames import salted_join, store, unique_column_name

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
DIGEST_BYTES = 16


@dataclass(frozen=True)
class LineDedup:
    """Drops lines whose key has at least ``min_chars`` code points and occurs in at least ``min_documents`` documents.

    A line's key is the line with surrounding ASCII whitespace trimmed and A to Z lowercased. With
    ``keep_first``, the document with the smallest doc_id containing a key keeps all its lines with that key.
    """

    min_chars: int = 10
    min_documents: int = 2
    keep_first: bool = True

    def __post_init__(self) -> None:
        if self.min_chars < 0 or self.min_documents < 2:
            raise ValueError(
                "min_chars must not be negative, and min_documents at least 2"
            )

    def cut(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, n_lines, the zero-based ``dropped`` line numbers and the ``kept`` text for each row.

        A null or empty text counts as one empty line, and a null text stays null. Texts are never truncated.
        Rows sharing a doc_id, duplicates or not, count as one document, so ``keep_first`` applies to all of
        them and each gets an output row. Rows with a null doc_id count as one document that sorts last. Other
        columns are ignored, and empty input returns no rows.
        """
        return self._with_cut(docs.select("doc_id", "text"), "cut").select(
            "doc_id", "cut.*"
        )

    def remove(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate lines from ``text``, preserving all rows and all other columns, whatever their names."""
        result_col = unique_column_name(docs, "cut")
        return (
            self._with_cut(docs, result_col)
            .withColumn("text", col(result_col)["kept"])
            .drop(result_col)
        )

    def _with_cut(self, docs: DataFrame, result_col: str) -> DataFrame:
        key_col, lines_col, dropped_col = (
            unique_column_name(docs, base_name)
            for base_name in ("row", "lines", "lost")
        )
        joined_df = docs.withColumn(key_col, _row_key()).join(
            self._dropped_positions(docs).toDF(key_col, dropped_col), key_col, "left"
        )
        dropped_positions = coalesce(dropped_col, array().cast("array<int>"))
        kept_positions = array_except(
            sequence(lit(0), size(lines_col) - 1), dropped_positions
        )
        kept_text = array_join(
            transform(kept_positions, lambda position: get(lines_col, position)), "\n"
        )
        result = struct(
            size(lines_col).alias("n_lines"),
            dropped_positions.alias("dropped"),
            when(isnull(dropped_col), col("text").cast("string"))
            .when(isnotnull("text"), kept_text)
            .alias("kept"),
        )
        return (
            joined_df.withColumn(lines_col, _split_lines())
            .withColumn(result_col, result)
            .drop(key_col, lines_col, dropped_col)
        )

    def _dropped_positions(self, docs: DataFrame) -> DataFrame:
        """Return the row key and sorted line numbers to drop for each row that has any.

        Very frequent lines would cause skew, so they are pre-aggregated map-side and matched with a salted join.
        """
        occurrences_df = store(self._occurrences(docs), "lines")
        duplicates_df = (
            occurrences_df.select("digest", "row.doc_id")
            .distinct()
            .groupBy("digest")
            .agg(count("*").alias("documents"), F.min("doc_id").alias("first_id"))
            .filter(col("documents") >= self.min_documents)
        )
        dropped_df = salted_join(
            occurrences_df, duplicates_df, "digest", salt_by="row", how="inner"
        )
        if self.keep_first:
            dropped_df = dropped_df.filter(
                ~col("row.doc_id").eqNullSafe(col("first_id"))
            )
        return dropped_df.groupBy("row").agg(sort_array(collect_set("position")))

    def _occurrences(self, docs: DataFrame) -> DataFrame:
        keyed_df = docs.select(_row_key().alias("row"), _split_lines().alias("lines"))
        lines_df = keyed_df.select("row", posexplode("lines").alias("position", "line"))
        trimmed_df = lines_df.withColumn(
            "line", btrim("line", lit(ASCII_WHITESPACE))
        ).filter(length("line") >= self.min_chars)
        digest = unhex(substring(sha2(_lower_ascii("line"), 256), 1, 2 * DIGEST_BYTES))
        return trimmed_df.select("row", "position", digest.alias("digest"))


def _split_lines() -> Column:
    return split(coalesce(col("text").cast("string"), lit("")), "\n")


def _row_key() -> Column:
    """Build a null-safe join key that distinguishes different texts with the same doc_id."""
    return struct("doc_id", xxhash64(col("text").cast("string")).alias("content"))


def _lower_ascii(col_name: str) -> Column:
    """Lowercase only A to Z. ``lower`` is much faster than ``translate``, but also changes non-ASCII letters."""
    is_ascii = octet_length(col_name) == length(col_name)
    return when(is_ascii, lower(col_name)).otherwise(
        translate(col_name, ascii_uppercase, ascii_lowercase)
    )
