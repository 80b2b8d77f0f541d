"""WordPiece vocabulary training and tokenisation on Spark.

Text goes through BERT normalisation and pre-tokenisation using ``tokenizers``: control characters are removed, accents
are stripped, letters are lower-cased, and each punctuation mark and CJK ideograph becomes a separate word.
"""

import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import WordPiece
from tokenizers.normalizers import BertNormalizer
from tokenizers.pre_tokenizers import BertPreTokenizer

from tabloom.functions.sql import column
from tabloom.runtime import collect_bounded, materialize, ensure_min_partitions
from tabloom.sources.files import exists, read_bytes, write_bytes
from tabloom.stages import Fitted, Learner

PAD, UNKNOWN, START, END, MASK = SPECIAL_PIECES = (
    "[PAD]",
    "[UNK]",
    "[CLS]",
    "[SEP]",
    "[MASK]",
)
CONTINUATION_PREFIX = "##"
MAX_WORD_CHARACTERS = 100
MAX_PIECES = 1_000_000
MIN_MERGES_PER_PASS = 256
# Tokenisation uses many times its input size in memory, so limit how much a task processes at once.
TEXT_BYTES_PER_BATCH = 1 << 20
CHUNKS_PER_BATCH = 2_048

# Pre-splitting on these characters is safe, and lets the expensive normalisation run once per distinct chunk.
_WHITESPACE_PATTERN = r"[ \t\r\n]+"


def _remove_control_characters(chunks: pa.Array) -> list[str]:
    """Strip control and format characters. The normaliser's ``clean_text`` would also strip private-use characters."""
    return pc.replace_substring_regex(chunks, r"[\p{Cc}\p{Cf}\x{FFFD}]", "").to_pylist()


def _build_tokenizer(pieces: Sequence[str]) -> Tokenizer:
    """Build a greedy longest-match tokeniser whose token ids are indices into ``pieces``."""
    # Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    piece_to_index = {piece: index for index, piece in enumerate(pieces)}
    return Tokenizer(
        WordPiece(
            piece_to_index,
            unk_token=UNKNOWN,
            max_input_chars_per_word=MAX_WORD_CHARACTERS,
        )
    )


def _concat_lists_per_row(lists: pa.ListArray, sublists: pa.ListArray) -> pa.ListArray:
    """Concatenate ``sublists``, which has one list per element of ``lists``, into one list per row."""
    return pa.ListArray.from_arrays(
        sublists.offsets.take(lists.offsets), sublists.values
    )


def _iter_text_batches(texts: pa.Array) -> Iterator[pa.Array]:
    """Split ``texts`` into batches of roughly ``TEXT_BYTES_PER_BATCH`` bytes."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // TEXT_BYTES_PER_BATCH, prepend=-1)
    )
    return (texts[start:end] for start, end in zip(starts, [*starts[1:], len(texts)]))


def _encode_batches(
    batches: Iterable[pa.Array], vocabulary: Mapping[str, int], max_length: int
) -> Iterator[pa.Array]:
    """Encode each text as token ids, truncated to ``max_length``."""
    tokenizer = _build_tokenizer(list(vocabulary))
    ids = pa.array(vocabulary.values(), pa.int64())
    tokenizer.normalizer, tokenizer.pre_tokenizer = (
        BertNormalizer(clean_text=False),
        BertPreTokenizer(),
    )

    def encode_chunks(chunks):
        for start in range(0, len(chunks), CHUNKS_PER_BATCH):
            cleaned = _remove_control_characters(
                chunks[start : start + CHUNKS_PER_BATCH]
            )
            yield from (
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    cleaned, add_special_tokens=False
                )
            )

    for texts in chain.from_iterable(map(_iter_text_batches, batches)):
        chunks = pc.split_pattern(
            pc.replace_substring_regex(texts, r"[\t\r\n]", " "), " "
        )
        dict_array = chunks.values.dictionary_encode()
        encodings = pa.array(encode_chunks(dict_array.dictionary), pa.list_(pa.int32()))
        truncated = pc.list_slice(
            _concat_lists_per_row(chunks, encodings.take(dict_array.indices)),
            0,
            max_length,
        )
        yield pa.ListArray.from_arrays(truncated.offsets, ids.take(truncated.values))
    # Python workers are reused, so release Arrow's unused memory rather than holding it across tasks.
    pa.default_memory_pool().release_unused()


@dataclass
class PieceVocabulary(Fitted):
    """Tokenise text by greedy longest match and add ``token_ids``, truncated to ``length``.

    Words that are too long or cannot be tokenised map to a single ``[UNK]``. With ``add_markers``, the sequence is
    wrapped in ``[CLS]`` and ``[SEP]``; truncation may drop ``[SEP]``. Null text is treated as an empty string.
    """

    ids: dict[str, int]
    text: str = "text"
    length: int = 128
    add_markers: bool = True

    @classmethod
    def from_table(cls, pieces: DataFrame, **kwargs) -> "PieceVocabulary":
        """Build a vocabulary from ``piece`` and ``piece_id`` columns, keeping the lowest id for duplicate pieces."""
        rows = collect_bounded(
            pieces.select("piece_id", "piece"), MAX_PIECES, "word pieces"
        )
        return cls(
            {piece: piece_id for piece_id, piece in sorted(rows, reverse=True)},
            **kwargs,
        )

    def pieces(self) -> list[str]:
        """Return the pieces sorted by id."""
        return sorted(self.ids, key=self.ids.get)

    def _transform(self, df: DataFrame) -> DataFrame:
        vocabulary, max_length = self.ids, self.length

        @F.arrow_udf("array<bigint>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return _encode_batches(batches, vocabulary, max_length)

        token_ids = encode(F.coalesce(column(self.text), F.lit("")))
        if self.add_markers:
            token_ids = F.concat(
                F.lit([self.ids[START]]), token_ids, F.lit([self.ids[END]])
            )
        return df.withColumn("token_ids", F.slice(token_ids, 1, self.length))

    def coverage(
        self, encoded_df: DataFrame, group_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Compute the percentage of tokens that are not ``[UNK]``, both with and without padding."""
        return (
            encoded_df.groupBy(*group_cols)
            .agg(
                F.expr(f"count(1) * {self.length} AS n_slots"),
                F.expr("sum(size(token_ids)) AS n_pieces"),
                F.expr(
                    f"sum(size(token_ids) - size(array_remove(token_ids, {self.ids[UNKNOWN]}L))) AS n_unknown"
                ),
            )
            .selectExpr(
                "*",
                "100 * (1 - try_divide(n_unknown, n_slots)) AS coverage_with_padding",
                "100 * (1 - try_divide(n_unknown, n_pieces)) AS coverage_without_padding",
            )
        )


def count_words(df: DataFrame, text_col: str) -> DataFrame:
    """Return each normalised ``word`` and its frequency ``n`` across the untruncated texts."""

    @F.arrow_udf("array<string>")
    def pre_tokenize(chunks: pa.Array) -> pa.Array:
        normalize = BertNormalizer(clean_text=False).normalize_str
        split = BertPreTokenizer().pre_tokenize_str
        words = [
            [word for word, _ in split(normalize(chunk))]
            for chunk in _remove_control_characters(chunks)
        ]
        return pa.array(words, pa.list_(pa.string()))

    chunks = (
        df.select(
            F.explode(F.split(column(text_col), _WHITESPACE_PATTERN)).alias("chunk")
        )
        .groupBy("chunk")
        .count()
    )
    words = chunks.select(F.explode(pre_tokenize("chunk")).alias("word"), "count")
    return words.groupBy("word").agg(F.sum("count").alias("n"))


def _count_merge_candidates(word_counts: DataFrame, vocab: Sequence[str]) -> DataFrame:
    """Count each candidate ``piece`` formed by merging two adjacent pieces under the current vocabulary."""
    pieces = pa.array(vocab)
    suffixes = pa.array([piece.removeprefix(CONTINUATION_PREFIX) for piece in vocab])
    is_continuation = np.array(
        [piece.startswith(CONTINUATION_PREFIX) for piece in vocab]
    )

    def merge_pairs(batches):
        tokenizer = _build_tokenizer(pieces.to_pylist())
        for batch in batches:
            ids = np.array(
                tokenizer.encode(batch["word"].to_pylist(), is_pretokenized=True).ids,
                np.int64,
            )
            right_idx = np.flatnonzero(is_continuation[ids])
            word_idx = np.cumsum(~is_continuation[ids]) - 1
            merged = pc.binary_join_element_wise(
                pieces.take(ids[right_idx - 1]), suffixes.take(ids[right_idx]), ""
            )
            yield pa.record_batch(
                {"piece": merged, "n": batch["n"].take(word_idx[right_idx])}
            )

    return (
        word_counts.mapInArrow(merge_pairs, "piece string, n bigint")
        .groupBy("piece")
        .agg(F.sum("n").alias("n"))
    )


@dataclass
class WordPieceEstimator(Learner):
    """Train a vocabulary of up to ``size`` pieces: special tokens, the most frequent characters, then merged pairs.

    The corpus is scanned once to build a distributed word count table. Each pass tokenises the distinct words with the
    current vocabulary and adds the most frequent merges, up to half the current size or ``MIN_MERGES_PER_PASS`` if
    that is larger. Training stops at ``size`` pieces, or when no merge occurs at least ``min_count`` times.
    """

    text: str = "text"
    size: int = 10_000
    alphabet: int = 1_000
    min_count: int = 2

    def _fit(self, df: DataFrame) -> PieceVocabulary:
        words = materialize(
            ensure_min_partitions(materialize(count_words(df, self.text)))
        )
        char_counts = (
            words.selectExpr(
                "n",
                "posexplode(regexp_extract_all(word, '(?s)(.)')) AS (position, piece)",
            )
            .groupBy("piece")
            .agg(F.expr("sum(n) AS n"), F.expr("max(position) > 0 AS continues"))
        )
        alphabet = sorted(
            char_counts.orderBy(F.desc("n"), "piece").limit(self.alphabet).collect()
        )
        continuations = (
            CONTINUATION_PREFIX + row.piece for row in alphabet if row.continues
        )
        pieces = list(
            chain(SPECIAL_PIECES, (row.piece for row in alphabet), continuations)
        )
        while (n_remaining := self.size - len(pieces)) > 0:
            merges = (
                _count_merge_candidates(words, pieces)
                .filter(f"n >= {self.min_count}")
                .orderBy(F.desc("n"), "piece")
            )
            top_merges = merges.limit(
                min(n_remaining, max(MIN_MERGES_PER_PASS, len(pieces) // 2))
            ).collect()
            if not top_merges:
                break
            pieces += [row.piece for row in top_merges]
        return self._numbered(pieces)

    def load_or_fit(
        self, df: DataFrame, vocab_dir: str, force: bool = False
    ) -> PieceVocabulary:
        """Load ``vocab.txt`` from ``vocab_dir``, or fit and save it if it is missing or ``force`` is set."""
        spark = df.sparkSession
        vocab_path = f"{vocab_dir}/vocab.txt"
        success_path = f"{vocab_dir}/_SUCCESS"
        if not force and exists(spark, success_path):
            return self._numbered(
                read_bytes(spark, vocab_path).decode().removesuffix("\n").split("\n")
            )
        vocabulary = self.fit(df)
        write_bytes(
            spark,
            vocab_path,
            "".join(piece + "\n" for piece in vocabulary.pieces()).encode(),
        )
        write_bytes(spark, success_path, b"")
        return vocabulary

    def _numbered(self, pieces: Sequence[str]) -> PieceVocabulary:
        return PieceVocabulary(
            {piece: piece_id for piece_id, piece in enumerate(pieces)}, self.text
        )
