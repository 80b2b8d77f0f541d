"""Word-level vocabularies, stored as DataFrames because they grow with the corpus."""

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.functions.scalars import pad_or_truncate
from tabloom.functions.sql import quote
from tabloom.functions.text import clean_text, clean_words, split_words
from tabloom.operators.joins import Lookup
from tabloom.operators.order_statistics import order_statistics
from tabloom.operators.ranking import with_position
from tabloom.runtime import materialize
from tabloom.stages import Fitted

PADDING_ID = 0
UNKNOWN_ID = 1
FIRST_WORD_ID = 2
# Size limits for the frequent-word lookup table that is serialised into the UDF closure.
COMMON_WORDS = 100_000
MAX_COMMON_WORD_BYTES = 128


def with_word_counts(df: DataFrame, text_col: str) -> DataFrame:
    """Add ``clean_text``, ``words``, the word count ``n_words`` and its corpus-wide maximum ``max_words``."""
    counts_df = (
        df.withColumn("clean_text", clean_text(text_col))
        .withColumn("words", split_words("clean_text"))
        .withColumn("n_words", F.size("words"))
    )
    return counts_df.withColumn(
        "max_words", F.lit(counts_df.agg(F.max("n_words")).first()[0]).cast("int")
    )


def word_vocabulary(
    df: DataFrame, key_col: str, text_col: str, max_words: int | None = None
) -> DataFrame:
    """Build a vocabulary table of ``word``, ``word_id`` and ``n_occurrences``.

    Ids are assigned in order of first occurrence, by the integer ``key_col`` and then by position in the text.
    If ``max_words`` is set, only that many of the most frequent words are kept.
    """
    # Pack key and position into one decimal to get a hash aggregate; min over a struct would force a sort aggregate.
    texts = df.selectExpr(
        f"CAST({quote(key_col)} AS DECIMAL(20)) * {2**31} AS start",
        f"{quote(text_col)} AS text",
    )
    words = (
        texts.select(
            "start", F.posexplode(clean_words("text")).alias("position", "word")
        )
        .groupBy("word")
        .agg(
            F.expr("min(start + position) AS first_seen"),
            F.expr("count(1) AS n_occurrences"),
        )
    )
    if max_words is not None:
        words = with_position(words, [F.desc("n_occurrences"), "first_seen"]).filter(
            f"position < {max_words}"
        )
    return with_position(words, ["first_seen"]).selectExpr(
        "word", f"position + {FIRST_WORD_ID} AS word_id", "n_occurrences"
    )


def _collect_common_words(vocabulary: Lookup) -> pa.Table:
    """Collect up to ``COMMON_WORDS`` of the most frequent words, excluding oversized words and ties at the cutoff."""
    words = vocabulary.table.filter(f"octet_length(word) <= {MAX_COMMON_WORD_BYTES}")
    if (rank := vocabulary.n_rows - COMMON_WORDS - 1) >= 0:
        _, cutoffs = order_statistics(
            vocabulary.table.selectExpr("n_occurrences AS value"),
            lambda _: {(): [rank]},
        )
        words = words.filter(F.col("n_occurrences") > cutoffs[(), rank])
    return words.select("word", "word_id").toArrow()


def _lookup_word_ids(words_col: str, lookup_table: pa.Table) -> Column:
    """Map an array of words to their ids, returning null for words missing from ``lookup_table``."""

    @F.arrow_udf("array<bigint>")
    def lookup_ids(word_lists: pa.Array) -> pa.Array:
        ids = (
            lookup_table["word_id"]
            .combine_chunks()
            .take(pc.index_in(word_lists.values, lookup_table["word"]))
        )
        return pa.ListArray.from_arrays(word_lists.offsets, ids)

    return lookup_ids(words_col)


def _with_rare_ids(df: DataFrame, key_col: str, vocabulary: Lookup) -> DataFrame:
    """Fill null entries in ``token_ids`` by joining the corresponding ``words`` to the full vocabulary."""
    rare_words = "transform(words, (word, i) -> if(token_ids[i] IS NULL, struct(i AS position, word AS word), NULL))"
    df = materialize(df.withColumn("words", F.expr(f"array_compact({rare_words})")))
    rare_ids = (
        vocabulary.attach(df.select(key_col, F.inline("words")), [key_col])
        .groupBy(key_col)
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(position, word_id))) AS rare_ids"
            )
        )
    )
    filled_ids = F.expr(
        "transform(token_ids, (known, i) -> ifnull(known, rare_ids[i]))"
    )
    return df.join(rare_ids, key_col, "left").withColumn("token_ids", filled_ids)


def encode_words(
    df: DataFrame,
    key_col: str,
    text_col: str,
    vocabulary: Lookup,
    max_length: int,
    blank_if_unknown: bool = False,
) -> DataFrame:
    """Replace ``text_col`` with ``token_ids`` and ``n_unknown``, computed from its first ``max_length`` words.

    ``vocabulary`` wraps the output of ``word_vocabulary``. Out-of-vocabulary words map to ``UNKNOWN_ID``, or leave the
    row's ``token_ids`` empty if ``blank_if_unknown`` is set. Frequent words make up nearly all of a corpus and use a
    map-side lookup, so only occurrences of the remaining words are shuffled.
    """
    common_words = _collect_common_words(vocabulary)
    passthrough_cols = [name for name in df.columns if name != text_col]
    words_df = df.select(
        *passthrough_cols, F.slice(clean_words(text_col), 1, max_length).alias("words")
    )
    encoded_df = words_df.withColumn(
        "token_ids", _lookup_word_ids("words", common_words)
    )
    if common_words.num_rows < vocabulary.n_rows:
        encoded_df = _with_rare_ids(encoded_df, key_col, vocabulary)
    n_unknown = "size(filter(token_ids, known -> known IS NULL))"
    ids = f"transform(token_ids, known -> ifnull(known, {UNKNOWN_ID}))"
    output_ids = f"if({n_unknown} > 0, array(), {ids})" if blank_if_unknown else ids
    return encoded_df.selectExpr(
        *map(quote, passthrough_cols),
        f"{output_ids} AS token_ids",
        f"{n_unknown} AS n_unknown",
    )


@dataclass
class WordVocabulary(Fitted):
    """Pipeline stage that applies ``encode_words``. Its ``words`` table is persisted along with its parameters."""

    words: DataFrame
    key: str
    text: str
    length: int

    def _transform(self, df: DataFrame) -> DataFrame:
        return encode_words(
            df, self.key, self.text, Lookup.of(self.words, "word"), self.length
        )


def scaled_encoding(token_ids_col: str, vocabulary_size: int, length: int) -> Column:
    """Divide token ids by the vocabulary size, then pad or truncate to a float array of size ``length``."""
    scaled_ids = F.expr(
        f"transform({quote(token_ids_col)}, id -> id / {vocabulary_size})"
    )
    return pad_or_truncate(scaled_ids, length, float(PADDING_ID)).cast("array<float>")
