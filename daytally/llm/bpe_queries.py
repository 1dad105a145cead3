"""Byte-level BPE as DuckDB queries over the words and tokens of one Spark partition."""

from __future__ import annotations

import heapq
from collections.abc import Mapping

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from daytally.llm.batches import slice_by_size
from daytally.llm.bpe_vocabulary import Vocabulary
from daytally.llm.bpe_words import split_words

# The recursive query runs one iteration per merge, so its cost is quadratic in word length.
# Longer words use a heap-based fallback with the same merge order.
MAX_QUERY_WORD_BYTES = 128
# Per-task memory limits: input bytes per merge query, and tokens held in the word cache.
_QUERY_BYTES = 1 << 18
_REMEMBERED_TOKENS = 2_000_000
_NO_TOKEN = -1

# Each row holds a token spanning bytes `start` to `stop` of a word, plus its left neighbor.
# Rank, start and stop are packed into one integer so min() picks a word's lowest-ranked pair.
# The left row becomes the merged token and the right row is dropped, until no pair can be merged.
MERGE_WORDS = """
WITH RECURSIVE pieces(word, start, stop, token, left_start, left_token, done) AS (
    SELECT word, start, start + 1, token, start - 1, left_token, false FROM word_bytes
    UNION ALL (
        WITH lowest AS (
            SELECT word, min(rank::BIGINT * 65536 + left_start * 256 + stop) AS pair
            FROM pieces JOIN merges ON tokens = left_token * 4294967296 + token
            WHERE NOT done
            GROUP BY word
        ), chosen AS (
            SELECT word, (pair >> 16)::INT AS rank, (pair >> 8 & 255)::INT AS start,
                   (pair & 255)::INT AS stop
            FROM lowest
        )
        SELECT p.word, p.start,
               if(p.start = c.start, c.stop, p.stop),
               if(p.start = c.start, c.rank, p.token),
               if(p.start = c.stop, c.start, p.left_start),
               if(p.start = c.stop, c.rank, p.left_token),
               c.word IS NULL
        FROM pieces p LEFT JOIN chosen c ON c.word = p.word
        WHERE NOT p.done AND p.left_start IS DISTINCT FROM c.start
    )
)
SELECT word, token FROM pieces WHERE done ORDER BY word, start
"""

# Tokens are hex-encoded because an individual token may not be valid UTF-8.
DECODE_TOKENS = """
SELECT text, count(*) AS known, unhex(string_agg(hex, '' ORDER BY position)) AS spelled
FROM text_tokens JOIN spellings USING (token)
GROUP BY text
"""

# Spark allocates one core per task. The queries already use the best join order.
_SETTINGS = {"threads": 1, "disabled_optimizers": "join_order,build_side_probe_side"}


class VocabularyTables:
    """Vocabulary lookup tables for the queries, built once and shared by all tasks."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        ranks = vocabulary.ranks
        left, right, rank = (
            np.array(list(vocabulary.merges()), np.int64).reshape(-1, 3).T
        )
        self.ranks = ranks
        self.byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self.merges = pa.table(
            {"tokens": (left << 32) + right, "rank": rank.astype(np.int32)}
        )
        self.spellings = pa.table(
            {
                "token": pa.array(ranks.values(), pa.int32()),
                "hex": list(map(bytes.hex, ranks)),
            }
        )


class PartitionCodec:
    """A per-task BPE codec backed by in-process DuckDB. Caches the tokens of each distinct word."""

    def __init__(self, tables: VocabularyTables) -> None:
        self._tables = tables
        self._database = duckdb.connect(config=_SETTINGS)
        self._database.from_arrow(tables.merges).create("merges")
        self._database.from_arrow(tables.spellings).create("spellings")
        self._forget_words()

    def close(self) -> None:
        self._database.close()

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Return the token ids for each text."""
        if len(self._tokens.values) > _REMEMBERED_TOKENS:
            self._forget_words()
        words_by_text = split_words(texts)
        words = words_by_text.values.dictionary_encode()
        num_cached = len(self._numbers)
        word_to_id = self._numbers
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        word_ids = np.fromiter(
            (word_to_id.setdefault(w, len(word_to_id)) for w in distinct_words),
            np.int64,
        )
        new_words = words.dictionary.filter(word_ids >= num_cached)
        new_tokens = map(
            self._merge,
            slice_by_size(new_words, pc.binary_length(new_words), _QUERY_BYTES),
        )
        self._tokens = pa.concat_arrays([self._tokens, *new_tokens])
        tokens_by_word = self._tokens.take(word_ids).take(words.indices)
        return pa.ListArray.from_arrays(
            tokens_by_word.offsets.take(words_by_text.offsets), tokens_by_word.values
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes, or to null if it contains a null or unknown id."""
        token_counts = pc.list_value_length(ids).fill_null(0).to_numpy()
        text_ids = np.repeat(np.arange(len(ids), dtype=np.int32), token_counts)
        positions = np.arange(len(text_ids), dtype=np.int32)
        tokens = pa.table(
            {"text": text_ids, "position": positions, "token": ids.flatten()}
        )
        decoded = [None if count else b"" for count in token_counts]
        for row in self._run(DECODE_TOKENS, "text_tokens", tokens).to_pylist():
            if row["known"] == token_counts[row["text"]]:
                decoded[row["text"]] = row["spelled"]
        return pa.array(decoded, pa.binary())

    def _merge(self, words: pa.BinaryArray) -> pa.ListArray:
        """Apply BPE merges and return the token ids for each word."""
        ranks = self._tables.ranks
        word_bytes = words.to_numpy(zero_copy_only=False)
        use_query = np.array(
            [len(w) <= MAX_QUERY_WORD_BYTES and w not in ranks for w in word_bytes]
        )
        query_tokens = self._merge_by_query(word_bytes[use_query].tolist())
        fallback_tokens = [
            _encode_without_query(word, ranks) for word in word_bytes[~use_query]
        ]
        indices = (
            np.where(
                use_query,
                np.cumsum(use_query),
                len(query_tokens) + np.cumsum(~use_query),
            )
            - 1
        )
        return pa.concat_arrays(
            [query_tokens, pa.array(fallback_tokens, query_tokens.type)]
        ).take(indices)

    def _merge_by_query(self, words: list[bytes]) -> pa.ListArray:
        lengths = np.fromiter(map(len, words), np.int64)
        word_ids = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        starts = (
            np.arange(len(word_ids)) - (np.cumsum(lengths) - lengths)[word_ids]
        ).astype(np.int32)
        tokens = self._tables.byte_tokens[np.frombuffer(b"".join(words), np.uint8)]
        left_tokens = np.where(starts > 0, np.roll(tokens, 1), _NO_TOKEN)
        rows = pa.table(
            {
                "word": word_ids,
                "start": starts,
                "token": tokens,
                "left_token": left_tokens,
            }
        )
        merged = self._run(MERGE_WORDS, "word_bytes", rows)
        offsets = np.searchsorted(merged["word"].to_numpy(), np.arange(len(words) + 1))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), merged["token"].combine_chunks()
        )

    def _run(self, query: str, name: str, rows: pa.Table) -> pa.Table:
        return self._database.register(name, rows).sql(query).to_arrow_table()

    def _forget_words(self) -> None:
        self._numbers: dict[bytes, int] = {}
        self._tokens = pa.array([], pa.list_(pa.int32()))


def _encode_without_query(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a word that is already in the vocabulary or is too long for the recursive query."""
    if word in ranks:
        return [ranks[word]]
    next_boundary = list(range(1, len(word) + 2))
    prev_boundary = list(range(-1, len(word)))
    heap: list[tuple[int, int, int, int]] = []

    def push_pair(middle: int) -> None:
        start = prev_boundary[middle]
        stop = next_boundary[middle]
        if 0 < middle < len(word) and (rank := ranks.get(word[start:stop])) is not None:
            heapq.heappush(heap, (rank, start, middle, stop))

    for middle in range(1, len(word)):
        push_pair(middle)
    while heap:
        _, start, middle, stop = heapq.heappop(heap)
        if next_boundary[start] == middle and next_boundary[middle] == stop:
            next_boundary[start], next_boundary[middle], prev_boundary[stop] = (
                stop,
                0,
                start,
            )
            push_pair(start)
            push_pair(stop)
    return [
        ranks[word[start:stop]] for start, stop in enumerate(next_boundary[:-1]) if stop
    ]
