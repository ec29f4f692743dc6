"""Tokenise each distinct word once by splitting texts at guaranteed token boundaries and caching the results."""

import re
import string
from array import array
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from matchcast.llm.texts import Texts, make_byte_mask, factorize

LETTERS = make_byte_mask(string.ascii_letters.encode())
LOWERCASE_LETTERS = string.ascii_lowercase + "".join(
    filter(str.islower, map(chr, range(0xDF, 0x100)))
)
# In UTF-8, the letters from U+00C0 to U+00FF are this lead byte followed by one of the continuation bytes below.
LATIN_LEAD_BYTE = 0xC3
LATIN_CONTINUATION_BYTES = make_byte_mask(
    bytes(chr(code).encode()[1] for code in range(0xC0, 0x100) if chr(code).isalpha())
)
PUNCTUATION = make_byte_mask(b'.,;:!?"()[]{}#$%&*')
# UTF-8 lead bytes of the non-ASCII whitespace characters.
TWO_BYTE_SPACE_LEADS = make_byte_mask(b"\xc2")
THREE_BYTE_SPACE_LEADS = make_byte_mask(b"\xe1\xe2\xe3")
COMBINING_MARK_LEADS = (b"\xcc", b"\xcd")

MEMO_BYTES = 128 << 20
CACHE_ENTRY_OVERHEAD = 130


def find_punctuation_splits(data: np.ndarray) -> np.ndarray:
    """Return a mask of the punctuation bytes that follow a Latin-1 letter."""
    split_mask = np.zeros(len(data), bool)
    prev_indices = np.flatnonzero(
        np.frombuffer(data[1:].tobytes().translate(PUNCTUATION), bool)
    )
    is_accented = (
        data.take(prev_indices - 1, mode="clip") == LATIN_LEAD_BYTE
    ) & LATIN_CONTINUATION_BYTES[data[prev_indices]]
    split_mask[prev_indices[LETTERS[data[prev_indices]] | is_accented] + 1] = True
    return split_mask


def after_words(data: np.ndarray) -> np.ndarray:
    """Return a mask of punctuation after a letter, and of spaces and newlines known not to follow other whitespace."""
    split_mask = find_punctuation_splits(data)
    prev_indices = np.flatnonzero(
        ((data[1:] == 0x20) | (data[1:] == 0x0A)) & (data[:-1] > 0x20)
    )
    maybe_whitespace = TWO_BYTE_SPACE_LEADS[data.take(prev_indices - 1, mode="clip")]
    maybe_whitespace |= THREE_BYTE_SPACE_LEADS[data.take(prev_indices - 2, mode="clip")]
    split_mask[prev_indices[~maybe_whitespace] + 1] = True
    return split_mask


def nowhere(data: np.ndarray) -> np.ndarray:
    return np.zeros(len(data), bool)


def splits_any_token(
    split_fn: Callable[[np.ndarray], np.ndarray], tokens: Iterable[str]
) -> bool:
    """Return whether ``split_fn`` would split any of the tokens."""
    token_texts = Texts.of(pa.array(list(filter(None, tokens)), pa.string()))
    return len(token_texts.cut(split_fn(token_texts.data))[0]) > len(token_texts)


class FragmentCache:
    """Encodes texts as 32-bit integers one fragment at a time, caching about ``max_bytes`` of results.

    ``encode_fn`` is called to encode a fragment on a cache miss.
    """

    def __init__(
        self,
        split_fn: Callable[[np.ndarray], np.ndarray],
        encode_fn: Callable[[str], list[int]],
        max_bytes: int | None = None,
    ):
        self._cuts = split_fn
        self._encode = encode_fn
        self._max_bytes = max_bytes or MEMO_BYTES
        self._known: dict[bytes, bytes] = {}
        self._bytes = 0

    def __call__(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the encoded texts as one flat array, along with each text's offsets into it."""
        if self._bytes > self._max_bytes:
            self._forget_newest()
        fragments, offsets = texts.cut(self._cuts(texts.data))
        codes, uniques = factorize(fragments.to_arrow())
        keys = uniques.to_numpy(zero_copy_only=False).tolist()
        packed = list(map(self._known.get, keys))
        for i in [i for i, value in enumerate(packed) if value is None]:
            packed[i] = self._known[keys[i]] = array(
                "i", self._encode(keys[i].decode())
            ).tobytes()
            self._bytes += len(keys[i]) + len(packed[i]) + CACHE_ENTRY_OVERHEAD
        encoded = Texts.of(pa.array(packed, pa.large_binary()).take(codes))
        return encoded.data.view(np.int32), encoded.bounds[offsets] // 4

    def _forget_newest(self) -> None:
        """Evict the newest entries until the cache is half full, since frequent fragments tend to be cached early."""
        while self._bytes > self._max_bytes // 2:
            key, value = self._known.popitem()
            self._bytes -= len(key) + len(value) + CACHE_ENTRY_OVERHEAD


def _build_fragment_encoder(tokenizer: Tokenizer) -> Callable[[str], list[int]]:
    """Build an encoder with a fast path for the most common fragment, a space and a lowercase word. If preprocessing
    only remaps its characters, it goes directly to the tokenizer's model, about 3x faster than the full pipeline.
    """

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return (
            [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]
            if tokenizer.pre_tokenizer
            else []
        )

    char_map = {
        ord(letter): "".join(pre_tokenize(letter)) for letter in LOWERCASE_LETTERS
    }
    space_prefix = "".join(pre_tokenize(" a")).removesuffix("a")
    is_lowercase_word = re.compile(f" [{LOWERCASE_LETTERS}]+").fullmatch
    tokenize = tokenizer.model.tokenize
    only_remaps_chars = pre_tokenize(f" {LOWERCASE_LETTERS}") == [
        space_prefix + LOWERCASE_LETTERS.translate(char_map)
    ]
    use_fast_path = only_remaps_chars and not any(
        set(token) <= {" ", *LOWERCASE_LETTERS}
        for token in _get_added_tokens(tokenizer)
    )

    def encode(fragment: str) -> list[int]:
        if use_fast_path and is_lowercase_word(fragment):
            return [
                token.id
                for token in tokenize(space_prefix + fragment[1:].translate(char_map))
            ]
        return tokenizer.encode(fragment, add_special_tokens=False).ids

    return encode


def _get_added_tokens(tokenizer: Tokenizer) -> list[str]:
    return [token.content for token in tokenizer.get_added_tokens_decoder().values()]


def _build_normalisation_table(tokenizer: Tokenizer) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps newlines to spaces, where the normaliser does too."""
    table = bytearray(range(256))
    for original, normalised in (
        (string.ascii_uppercase, string.ascii_lowercase),
        ("\n", " "),
    ):
        if (
            tokenizer.normalizer
            and tokenizer.normalizer.normalize_str(f"a{original}a") == f"a{normalised}a"
        ):
            table[ord(original[0]) : ord(original[-1]) + 1] = normalised.encode()
    return bytes(table)


def tokenizer_memo(
    definition: str, by_words: bool = True, max_bytes: int | None = None
) -> Callable[[Texts], tuple[np.ndarray, np.ndarray]]:
    """Build a caching encoder from a JSON tokenizer definition. It adds no special tokens, truncation or padding.

    ``by_words`` requires a pre-tokenizer that always splits before whitespace and between a letter and
    punctuation, and that adds no prefix to the text. When it is false, each text is encoded whole.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens = _get_added_tokens(tokenizer)
    if not by_words or splits_any_token(after_words, added_tokens):
        return FragmentCache(
            nowhere,
            lambda text: tokenizer.encode(text, add_special_tokens=False).ids,
            max_bytes,
        )
    cache = FragmentCache(after_words, _build_fragment_encoder(tokenizer), max_bytes)
    normalisation_table = _build_normalisation_table(tokenizer)
    case_sensitive_patterns = [
        *COMBINING_MARK_LEADS,
        *(token.encode().translate(normalisation_table) for token in added_tokens),
    ]

    def encode_normalised(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Normalise first to improve the cache hit rate, unless added tokens or combining marks make case significant."""
        normalised = texts.data.tobytes().translate(normalisation_table)
        if any(pattern in normalised for pattern in case_sensitive_patterns):
            return cache(texts)
        return cache(Texts(np.frombuffer(normalised, np.uint8), texts.bounds))

    return encode_normalised
