"""Byte-level BPE tokenization by replaying the merge list.

Instead of repeatedly scanning each word for its best pair, each task collects the distinct words in its partition and
applies the merge list to all of them at once. An inverted index maps each token pair to its positions, so the cost of
a merge depends only on its number of occurrences. No text is shuffled.
"""

import base64
import heapq
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate, chain, pairwise

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from reelmill.llm.blocks import BlockFunction, map_blocks, lengths_to_offsets
from reelmill.llm.corpus import repartition_for_text_processing, sanitized_text
from reelmill.llm.tokenizing import (
    TEXT_PER_BLOCK,
    WordEncoder,
    broadcast_cached_encoder,
    read_vocabulary,
)

# Pre-tokenization pattern for GPT-2 style rank files. Merges never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

Ranks = Mapping[bytes, int]


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Read a rank file. Each line holds a Base64-encoded token and its rank, which is also its id."""
    lines = (
        line.split()
        for line in read_vocabulary(spark, path).splitlines()
        if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Tokenize the full ``text`` into an ``ids`` column, replacing any existing column of that name.

    Rows are encoded independently, so duplicates are preserved and other columns may hold anything. Null or empty text
    yields no ids. There are no special tokens. Equally ranked pairs in a word merge left to right. Word length is
    unlimited, and empty input returns an empty DataFrame.
    """
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    make_encoder = broadcast_cached_encoder(
        docs.sparkSession, dict(ranks), replay_encoder
    )
    return repartition_for_text_processing(docs).withColumn(
        "ids", map_blocks(sanitized_text(), make_encoder, "array<int>", TEXT_PER_BLOCK)
    )


def make_pretokenizer() -> Callable[[str], list[str]]:
    """Return a function that splits text into matches of ``SPLIT_PATTERN``.

    Letter and digit classes depend on the regex engine's Unicode version, and ``tokenizers`` uses the same one as
    tiktoken. ASCII is identical across versions, so it goes through the faster ``regex`` module.
    """
    split_ascii = regex.compile(SPLIT_PATTERN).findall
    split_unicode = Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str
    return lambda text: (
        split_ascii(text)
        if text.isascii()
        else [match for match, _ in split_unicode(text)]
    )


def replay_encoder(ranks: Ranks) -> WordEncoder:
    pretokenize = make_pretokenizer()

    def encode_texts(texts: list[str]) -> list[list[int]]:
        words_per_text = list(map(pretokenize, texts))
        unique_words = list(dict.fromkeys(chain.from_iterable(words_per_text)))
        ids_by_word = dict(
            zip(
                unique_words,
                apply_bpe_merges([word.encode() for word in unique_words], ranks),
            )
        )
        return [
            [token_id for word in words for token_id in ids_by_word[word]]
            for words in words_per_text
        ]

    return WordEncoder(encode_texts)


def decode(df: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column, replacing any existing column of that name.

    A null or empty list decodes to empty bytes. A list containing a null or unknown id decodes to null.
    """
    broadcast_ranks = df.sparkSession.sparkContext.broadcast(dict(ranks))

    def make_decoder() -> BlockFunction:
        token_by_id = {rank: token for token, rank in broadcast_ranks.value.items()}
        unknown_id = max(token_by_id) + 1
        tokens = pa.array(
            [token_by_id.get(rank) for rank in range(unknown_id + 1)], pa.binary()
        )

        def decode_lists(id_lists: pa.ListArray) -> pa.Array:
            ids = (
                id_lists.flatten()
                .fill_null(unknown_id)
                .to_numpy()
                .view("uint32")
                .clip(max=unknown_id)
            )
            offsets = lengths_to_offsets(
                pc.list_value_length(id_lists).fill_null(0).to_numpy()
            )
            return pc.binary_join(
                pa.LargeListArray.from_arrays(offsets, tokens.take(ids)), b""
            )

        return decode_lists

    return df.withColumn(
        "decoded", map_blocks(F.col("ids").cast("array<int>"), make_decoder, "binary")
    )


def apply_bpe_merges(words: Sequence[bytes], ranks: Ranks) -> list[list[int]]:
    """Apply all merges, lowest rank first, and return each word's token ids. A word in the vocabulary is one token.

    The words are concatenated, and each token is identified by the position of its first byte. The inverted index
    stores each pair's position under the rank of the token that merging it would produce.
    """
    oov_words = [word for word in words if word not in ranks]
    text = b"".join(oov_words)
    word_offsets = list(accumulate(map(len, oov_words), initial=0))
    is_word_start = bytearray(len(text) + 1)
    for offset in word_offsets:
        is_word_start[offset] = True
    next_pos = list(range(1, len(text) + 1))
    prev_pos = list(range(-1, len(text)))
    pair_ranks: list[int | None] = [None] * len(text)
    positions_by_rank: dict[int, list[int]] = {}
    rank_heap: list[int] = []

    def index_pair(left: int) -> None:
        right = next_pos[left]
        pair_ranks[left] = rank = (
            None if is_word_start[right] else ranks.get(text[left : next_pos[right]])
        )
        if rank in positions_by_rank:
            positions_by_rank[rank].append(left)
        elif rank is not None:
            positions_by_rank[rank] = [left]
            heapq.heappush(rank_heap, rank)

    for position in range(len(text)):
        index_pair(position)
    while rank_heap:
        rank = rank_heap[0]
        positions = positions_by_rank[rank]
        positions.sort(reverse=True)
        # A merge can create an adjacent pair of lower rank, which takes priority over the remaining positions.
        while positions and rank_heap[0] == rank:
            left = positions.pop()
            if pair_ranks[left] == rank:
                right = next_pos[left]
                pair_ranks[right] = None
                next_pos[left] = end = next_pos[right]
                prev_pos[end] = left
                index_pair(left)
                if not is_word_start[left]:
                    index_pair(prev_pos[left])
        if rank_heap[0] == rank:
            del positions_by_rank[heapq.heappop(rank_heap)]

    def collect_token_ids(start: int, end: int) -> list[int]:
        token_ids = []
        while start < end:
            token_ids.append(ranks[text[start : next_pos[start]]])
            start = next_pos[start]
        return token_ids

    word_spans = pairwise(word_offsets)
    return [
        [ranks[word]] if word in ranks else collect_token_ids(*next(word_spans))
        for word in words
    ]
