"""Encode whole texts as token ids, serialized as little-endian uint32 values."""

import json
import re
import string
import struct
import unicodedata
from collections.abc import Callable, Sequence

from tokenizers import Tokenizer

ID_BYTES = 4

# Maximum number of words in each Python worker's token cache, at about 150 bytes per entry.
REMEMBERED_WORDS = 500_000

# Config of a tokenizer that lowercases, drops whitespace and never merges a run of letters with
# anything else. Encoding a text is then equivalent to concatenating the token ids of its words.
_WORD_CACHEABLE_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}

# End of the Latin, Greek, Cyrillic and Armenian blocks, whose letters never combine with each other.
_ALPHABETS_END = 0x590
_PUNCTUATION = string.punctuation.encode()


class SerializableTokenizer:
    """A ``tokenizers`` definition that can be sent to executors. Each worker loads it once."""

    def __init__(self, definition: str):
        self._definition = definition
        self._encode: Callable[[bytes], bytes] | None = None

    def encode(self, text: bytes) -> bytes:
        """Encode UTF-8 text as token ids, without added special tokens, truncation or padding."""
        self._encode = self._encode or self._load()
        return self._encode(text)

    def _load(self) -> Callable[[bytes], bytes]:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if not _supports_word_cache(json.loads(self._definition)):
            return lambda text: _ids(tokenizer, text)
        encode_word = _WordTokenCache(tokenizer).__getitem__
        return lambda text: b"".join(map(encode_word, text.split()))


class _WordTokenCache(dict):
    """Cache of token ids by word. Words repeat, so lookups are much faster than re-encoding."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        self._spellings = {}
        for letter in map(chr, range(_ALPHABETS_END)):
            if (
                unicodedata.category(letter) in ("Lu", "Ll")
                and letter.lower().isalpha()
            ):
                normalized = tokenizer.normalizer.normalize_str(letter)
                [(pretokenized, _)] = tokenizer.pre_tokenizer.pre_tokenize_str(
                    normalized
                )
                self._spellings[ord(letter)] = pretokenized
        self._are_letters = set(map(chr, self._spellings)).issuperset

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(_PUNCTUATION).lower()
        letters = stem.decode()
        if not letters or not self._are_letters(letters):
            ids = _ids(self._tokenizer, word)
        elif stem != word:
            ids = self[stem] + self[word[len(stem) :]]
        else:
            # Letters are normalized and pre-tokenized independently, so only the merges remain.
            pretokenized = (
                letters if letters.isascii() else letters.translate(self._spellings)
            )
            ids = serialize_token_ids([token.id for token in self._merge(pretokenized)])
        if len(self) >= REMEMBERED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached early.
            for _ in range(REMEMBERED_WORDS // 4):
                self.popitem()
        self[word] = ids
        return ids


def serialize_token_ids(ids: Sequence[int]) -> bytes:
    """Serialize token ids as little-endian uint32 values."""
    return struct.pack(f"<{len(ids)}I", *ids)


def _ids(tokenizer: Tokenizer, text: bytes) -> bytes:
    return serialize_token_ids(
        tokenizer.encode(text.decode(), add_special_tokens=False).ids
    )


def _supports_word_cache(definition: dict) -> bool:
    added_tokens = [token["content"] for token in definition["added_tokens"]]
    return (
        all(
            definition[step] == settings
            for step, settings in _WORD_CACHEABLE_CONFIG.items()
        )
        and all(re.fullmatch(r"<\|\w+\|>", token) for token in added_tokens)
        and not definition["model"].get("dropout")
    )
