"""Byte-pair encoding and decoding with a pair occurrence index.

Instead of merging word by word, each task concatenates the distinct words of its texts and indexes
every adjacent symbol pair by merge rank. It then processes the ranks in ascending order, merges all
occurrences of a pair in one vectorized step, and indexes the newly formed pairs under their own
ranks. Each partition is processed in batches of bounded size.

Token ids match those of the ``tokenizers`` library without added special tokens, truncation or
padding. Encoding uses that library only to normalize and pre-tokenize the text, which keeps Unicode
handling identical.
"""

import heapq
import json
import re
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from launchboard.llm.batches import (
    to_byte_buffer,
    to_binary_array,
    lengths_to_offsets,
    with_arrow_columns,
)
from launchboard.llm.columns import named, sanitize_text

# Token ids are stored in the format that training code reads: packed little-endian uint32.
ID_TYPE = np.dtype("<u4")

_PHRASE_CACHE_SIZE = 400_000
_NO_RANK = -1
_IS_WHITESPACE_END_BYTE = np.isin(
    np.arange(256),
    [
        chr(code_point).encode()[-1]
        for code_point in range(0x3001)
        if chr(code_point).isspace()
    ],
)


class MergeRules:
    """BPE merge rules indexed by rank, each holding the left, right and merged symbol ids."""

    def __init__(self, rules: np.ndarray, vocab_size: int):
        self.left, self.right, self.made = rules.reshape(-1, 3).T
        # An extra sentinel symbol separates words. It never appears in a merge rule.
        self.border = vocab_size
        keys = self._keys(self.left, self.right)
        self._ranks = np.append(_NO_RANK, np.argsort(keys))
        self._sorted_keys = np.append(-1, np.sort(keys))

    def are_ordered(self) -> bool:
        """Check that each merged symbol comes from one rule, ranked before all rules that use it."""
        ranks = np.arange(len(self.made))
        rank_by_symbol = np.full(self.border, _NO_RANK)
        rank_by_symbol[self.made] = ranks
        max_input_rank = np.maximum(
            rank_by_symbol[self.left], rank_by_symbol[self.right]
        )
        return bool(
            ((rank_by_symbol[self.made] == ranks) & (max_input_rank < ranks)).all()
        )

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each symbol pair, or ``_NO_RANK`` if no rule matches."""
        keys = self._keys(left, right)
        indices = self._sorted_keys.searchsorted(keys, side="right") - 1
        return np.where(
            self._sorted_keys[indices] == keys, self._ranks[indices], _NO_RANK
        )

    def _keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left * (self.border + 1) + right


class PairIndex:
    """A doubly linked list of symbols with an index from merge rank to pair start positions.

    The symbols must begin and end with the word separator, ``MergeRules.border``. Invalidation is
    lazy: a position stays indexed after its pair changes and is skipped when its rank is processed.
    """

    def __init__(self, symbols: np.ndarray, merges: MergeRules):
        self._symbols, self._merges = symbols, merges
        self._next = np.arange(len(symbols)) + 1
        self._previous = np.arange(len(symbols)) - 1
        self._is_present = np.ones(len(symbols), bool)
        self._rank_at = np.full(len(symbols), _NO_RANK)
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active_ranks: list[int] = []
        self._file(np.arange(len(symbols) - 1))

    def merged(self) -> np.ndarray:
        """Apply merges in rank order until no rule matches, and return the remaining symbols."""
        while self._active_ranks:
            rank = heapq.heappop(self._active_ranks)
            positions = np.concatenate(self._positions.pop(rank))
            positions = positions[self._rank_at[positions] == rank]
            if len(positions):
                self._merge(rank, positions)
        return self._symbols[self._is_present]

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        merged_id = self._merges.made[rank]
        if self._merges.left[rank] == self._merges.right[rank]:
            positions = self._without_overlaps(np.sort(positions))
        removed = self._next[positions]
        following = self._next[removed]
        self._symbols[positions] = merged_id
        self._is_present[removed], self._rank_at[removed] = False, _NO_RANK
        self._next[positions], self._previous[following] = following, positions
        preceding = self._previous[positions]
        self._file(
            np.concatenate(
                [positions, preceding[self._symbols[preceding] != merged_id]]
            )
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in runs of equal symbols, keeping every other one from the left."""
        indices = np.arange(len(positions))
        continues_run = np.append(False, self._next[positions[:-1]] == positions[1:])
        run_starts = np.maximum.accumulate(np.where(continues_run, 0, indices))
        return positions[(indices - run_starts) % 2 == 0]

    def _file(self, positions: np.ndarray) -> None:
        """Index each position by the merge rank of the pair that currently starts there."""
        left = self._symbols[positions]
        right = self._symbols[self._next[positions]]
        self._rank_at[positions] = ranks = self._merges.ranks_of(left, right)
        order = ranks.argsort()
        positions, ranks = positions[order], ranks[order]
        starts = (ranks != np.concatenate([[_NO_RANK], ranks[:-1]])).nonzero()[0]
        bounds = pairwise([*starts.tolist(), len(ranks)])
        for rank, (start, stop) in zip(ranks[starts].tolist(), bounds, strict=True):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._active_ranks, rank)
            self._positions[rank].append(positions[start:stop])


class BpeTokenizer:
    """A byte-level BPE tokenizer loaded from a ``tokenizers`` JSON file.

    The pre-tokenizer must end a word before a space, as byte-level pre-tokenizers do.
    """

    def __init__(self, path: str):
        hf_tokenizer = Tokenizer.from_file(path)
        settings = json.loads(hf_tokenizer.to_str())
        _validate_settings(settings)
        self._normalizer = hf_tokenizer.normalizer
        self._splitter = hf_tokenizer.pre_tokenizer
        self._decoder = hf_tokenizer.decoder
        vocab = hf_tokenizer.get_vocab()
        tokens = [
            hf_tokenizer.id_to_token(token_id)
            for token_id in range(max(vocab.values()) + 1)
        ]
        self._tokens = pa.array(tokens, pa.string())

        rules = [
            (vocab[a], vocab[b], vocab[a + b]) for a, b in settings["model"]["merges"]
        ]
        self._merges = MergeRules(np.array(rules, np.int64), len(tokens))
        if not self._merges.are_ordered():
            raise ValueError(
                "The merges cannot be applied in the order of their ranks."
            )

        # Words use the byte-level alphabet. Each added token maps to a placeholder outside it.
        alphabet = pre_tokenizers.ByteLevel.alphabet()
        added_tokens = sorted(
            (token["content"] for token in settings["added_tokens"]), key=len
        )
        first_placeholder = ord(max(alphabet)) + 1
        self._added = {
            token: chr(first_placeholder + i) for i, token in enumerate(added_tokens)
        }
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, added_tokens[::-1])) or '(?!)'})"
        )
        suffix = settings["model"]["end_of_word_suffix"] or ""
        self._letter_ids = np.full(
            (first_placeholder + len(added_tokens), 2), self._merges.border
        )
        for char in alphabet:
            self._letter_ids[ord(char)] = vocab[char], vocab[char + suffix]
        for token, char in self._added.items():
            self._letter_ids[ord(char)] = vocab[token]

        self._known = pa.array([], pa.string()), self._merge([])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to token ids, caching the first ``_PHRASE_CACHE_SIZE`` distinct phrases."""
        phrases, (cached_phrases, cached_ids) = _split_phrases(texts), self._known
        encoded = pa.concat_arrays([cached_phrases, phrases.values]).dictionary_encode()
        ids = pa.concat_arrays(
            [
                cached_ids,
                self._encode_phrases(encoded.dictionary[len(cached_phrases) :]),
            ]
        )
        self._known = encoded.dictionary[:_PHRASE_CACHE_SIZE], ids[:_PHRASE_CACHE_SIZE]
        return _concat_lists(
            ids.take(encoded.indices[len(cached_phrases) :]), phrases.offsets
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, keeping special tokens and skipping unknown ids."""
        flat_ids = ids.flatten().to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=flat_ids >= len(self._tokens))
        )
        valid_offsets = lengths_to_offsets(
            tokens.is_valid().to_numpy(zero_copy_only=False)
        )
        offsets = valid_offsets[lengths_to_offsets(ids.value_lengths().to_numpy())]
        token_lists = pa.ListArray.from_arrays(offsets, tokens.drop_null())
        if self._decoder is None:
            return pc.binary_join(token_lists, " ")
        return pa.array(
            [self._decoder.decode(row.as_py()) for row in token_lists], pa.string()
        )

    def _encode_phrases(self, phrases: pa.Array) -> pa.ListArray:
        words = pa.array(map(self._words, phrases.to_pylist()), pa.list_(pa.string()))
        encoded = words.values.dictionary_encode()
        word_ids = self._merge(encoded.dictionary.to_pylist())
        return _concat_lists(word_ids.take(encoded.indices), words.offsets)

    def _words(self, phrase: str) -> list[str]:
        words = []
        for part in self._around_added.split(phrase):
            if part in self._added:
                words.append(self._added[part])
            else:
                part = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                words += [word for word, _ in self._splitter.pre_tokenize_str(part)]
        return words

    def _merge(self, words: list[str]) -> pa.ListArray:
        code_points = np.frombuffer(
            " ".join(["", *words, ""]).encode("utf-32-le"), np.uint32
        )
        is_word_end = np.append(code_points[1:] == ord(" "), True)
        initial_symbols = self._letter_ids[code_points, is_word_end.view(np.int8)]
        symbols = PairIndex(initial_symbols, self._merges).merged()
        is_separator = symbols == self._merges.border
        offsets = np.flatnonzero(is_separator) - np.arange(len(words) + 1)
        return pa.ListArray.from_arrays(offsets, symbols[~is_separator].astype(ID_TYPE))


def encode(
    docs: DataFrame,
    tokenizer: BpeTokenizer,
    text_col: str = "text",
    keep: Sequence[str] | None = None,
    with_decoded: bool = False,
) -> DataFrame:
    """Append ``n_tokens`` and packed ``token_ids`` to the ``keep`` columns (all by default).

    ``with_decoded`` also adds the output of :func:`decode` in the same pass. Row order and
    duplicates are preserved, and there is no shuffle. Null or empty text yields no tokens.
    """

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = tokenizer.encode(texts)
        packed_ids = to_binary_array(
            ids.values.to_numpy(), ids.offsets.to_numpy() * ID_TYPE.itemsize
        )
        columns = [ids.value_lengths().cast(pa.int64()), packed_ids]
        return [*columns, tokenizer.decode(ids)] if with_decoded else columns

    added_ddl = "n_tokens long, token_ids binary" + (
        ", decoded string" if with_decoded else ""
    )
    return with_arrow_columns(
        docs, sanitize_text(text_col), encode_batch, added_ddl, keep
    )


def decode(
    df: DataFrame,
    tokenizer: BpeTokenizer,
    token_ids_col: str = "token_ids",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Append the ``decoded`` text of packed ids to the ``keep`` columns. Null yields empty text."""

    def decode_batch(packed_ids: pa.Array) -> list[pa.Array]:
        data, offsets = to_byte_buffer(packed_ids)
        if (offsets % ID_TYPE.itemsize).any():
            raise ValueError(
                f"{token_ids_col} holds a value that is not a row of 32-bit ids."
            )
        ids = pa.ListArray.from_arrays(offsets // ID_TYPE.itemsize, data.view(ID_TYPE))
        return [tokenizer.decode(ids)]

    packed_ids = F.coalesce(named(token_ids_col), F.lit(b""))
    return with_arrow_columns(df, packed_ids, decode_batch, "decoded string", keep)


def _validate_settings(settings: dict) -> None:
    """Reject settings that would produce different ids than the ``tokenizers`` library."""
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
    pre_tokenizer = settings["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    if settings["model"]["type"] != "BPE" or last_step.get("type") != "ByteLevel":
        raise ValueError("Only BPE over bytes is supported.")
    if last_step["add_prefix_space"] or any(
        settings["model"].get(name) for name in unsupported_options
    ):
        raise ValueError(
            f"add_prefix_space, {', '.join(unsupported_options)} are not supported."
        )
    for token in settings["added_tokens"]:
        if " " in token["content"] or any(token[flag] for flag in unsupported_flags):
            raise ValueError(
                f"The added token {token['content']} depends on its surroundings."
            )


def _split_phrases(texts: pa.Array) -> pa.ListArray:
    """Split each text into phrases before every space that follows a non-whitespace character.

    No word spans such a boundary, so each distinct phrase only needs to be encoded once.
    """
    data, offsets = to_byte_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == ord(" ")) & ~_IS_WHITESPACE_END_BYTE[data[:-1]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    phrases = to_binary_array(data, boundaries).view(pa.string())
    return pa.ListArray.from_arrays(np.searchsorted(boundaries, offsets), phrases)


def _concat_lists(lists: pa.ListArray, group_offsets: pa.Array) -> pa.ListArray:
    """Concatenate the lists between consecutive ``group_offsets`` into one list per group."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)
