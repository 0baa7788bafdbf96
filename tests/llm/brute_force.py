"""Brute-force reference implementations of the corpus operators."""

import base64
import hashlib
import re
import struct
import zlib
from collections import Counter
from functools import cache
from pathlib import Path

import tiktoken
import xxhash
from tokenizers import Tokenizer

from reelmill.llm.byte_bpe import SPLIT_PATTERN
from reelmill.llm.tokenizing import vocabulary_path

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def sha256(text):
    return hashlib.sha256((text or "").encode()).hexdigest()


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def ids_crc32(ids):
    return zlib.crc32(pack_token_ids(ids))


@cache
def ranks(name="byte_bpe_50k.tiktoken"):
    lines = Path(vocabulary_path(name)).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def bpe_encoder(vocabulary):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary, special_tokens={}
    )
    return encoding.encode_ordinary


@cache
def _load_tokenizer(name):
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def token_ids(name, text):
    return _load_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def quality_counts(text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def _passes_luhn(digits):
    return (
        sum(
            sum(map(int, str(int(digit) * (1 + i % 2))))
            for i, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def base_spans(text):
    spans = []
    for kind, pattern in PII_PATTERNS.items():
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match[0])
            if (
                kind == "email"
                or (
                    kind == "ip"
                    and all(float(octet) <= 255 for octet in match[0].split("."))
                )
                or (kind == "card" and 14 <= len(digits) <= 19 and _passes_luhn(digits))
                or (kind == "phone" and 10 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return sorted(spans, key=lambda span: span[1])


def simhash(text, shingle_words=3):
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    starts = range(max(len(words) - shingle_words + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(
            " ".join(words[start : start + shingle_words]).encode(), 42
        )
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def near_duplicate_components(fingerprints, max_distance):
    """Map each key to the smallest key in its near-duplicate component, using all-pairs Hamming distance."""
    pairs = ((a, b) for a in fingerprints for b in fingerprints if a < b)
    edges = [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]
    return connected_components(fingerprints, edges)
