"""Byte-level BPE encoding and decoding in numpy.

The distinct words of many texts are encoded together.  Their symbols lie in one flat
array.  Each round looks up all neighbouring pairs by binary search in the sorted
merge table, and merges each word's lowest-ranked pair wherever the word has it.
Words without a pair to merge leave the array.

A very long word would need thousands of such rounds.  Its pairs are filed by rank instead, and
each round looks up only the pairs that the last merge changed.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import ranges, text_slices

#: How byte-level BPE splits text into words before merging.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Words a worker remembers; beyond it, it starts anew.
REMEMBERED_WORDS = 400_000

#: Bytes from which on a word is encoded by itself.
LONG_WORD = 2_000

_NO_RANK = np.int64(1 << 40)


def byte_characters() -> list[str]:
    """The character that stands for each byte in vocabulary files: printable Latin-1
    characters for themselves, and the others, in order, the characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(byte) if byte in plain else chr(next(others)) for byte in range(256)]


class BytePairCodec:
    """Encoder and decoder for the byte-level BPE of a ``tokenizers`` file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            saved = json.load(file)
        vocabulary, merges = saved["model"]["vocab"], saved["model"]["merges"]
        letters = byte_characters()
        to_byte = {character: byte for byte, character in enumerate(letters)}
        self.special = {token["content"]: token["id"] for token in saved["added_tokens"]}
        self.token_bytes = {at: bytes(to_byte[c] for c in token) for token, at in vocabulary.items()
                            if token not in self.special}
        self.token_bytes |= {at: token.encode() for token, at in self.special.items()}
        self.byte_ids = np.array([vocabulary[letter] for letter in letters], np.int64)
        pairs = [tuple(merge.split(" ")) if isinstance(merge, str) else merge for merge in merges]
        keys = np.array([(vocabulary[a] << 32) + vocabulary[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)[order]
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.split = regex.compile(SPLIT_PATTERN)
        self.known: dict[str, tuple[int, ...]] = {}

    def encode_long_word(self, word: bytes) -> tuple[int, ...]:
        """The ids of one word, in time that hardly grows with the number of rounds."""
        symbols = self.byte_ids[np.frombuffer(word, np.uint8)]
        size = len(symbols)
        after, before = np.arange(1, size + 1), np.arange(-1, size - 1)
        kept = np.ones(size, bool)
        filed: dict[int, list[np.ndarray]] = {}
        ranks: list[tuple[int, int]] = []

        def file(places: np.ndarray) -> None:
            places = places[after[places] < size]
            pairs = (symbols[places] << 32) + symbols[after[places]]
            at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
            hit = self.keys[at] == pairs
            places, at = places[hit], at[hit]
            order = np.argsort(at, kind="stable")
            places, at = places[order], at[order]
            begin = np.flatnonzero(np.diff(at, prepend=-1))
            for merge, start, end in zip(at[begin].tolist(), begin.tolist(), [*begin[1:].tolist(), len(at)]):
                if merge not in filed:
                    filed[merge] = []
                    heapq.heappush(ranks, (int(self.ranks[merge]), merge))
                filed[merge].append(places[start:end])

        file(np.arange(size))
        while ranks:
            _, merge = heapq.heappop(ranks)
            places = np.unique(np.concatenate(filed.pop(merge)))
            places = places[kept[places] & (after[places] < size)]  # earlier merges may have taken a symbol
            places = places[(symbols[places] << 32) + symbols[after[places]] == self.keys[merge]]
            if not len(places):
                continue
            # Of pairs that overlap, as in "aaa", every other one from the left is merged.
            fresh = np.flatnonzero(np.append(True, after[places[:-1]] != places[1:]))
            places = places[ranges(np.diff(np.append(fresh, len(places)))) % 2 == 0]
            taken = after[places]
            symbols[places], kept[taken], after[places] = self.merged[merge], False, after[taken]
            inner = places[after[places] < size]
            before[after[inner]] = inner
            file(np.unique(np.concatenate([places, before[places][before[places] >= 0]])))
        return tuple(symbols[kept].tolist())

    def encode_words(self, words: list[str]) -> list[tuple[int, ...]]:
        """The ids of each (not empty) word."""
        encoded = [word.encode() for word in words]
        long = {at: self.encode_long_word(word) for at, word in enumerate(encoded) if len(word) >= LONG_WORD}
        if long:
            short = iter(self.encode_words([word for at, word in enumerate(words) if at not in long]))
            return [long[at] if at in long else next(short) for at in range(len(words))]
        counts = np.array([len(word) for word in encoded], np.int64)
        symbols = self.byte_ids[np.frombuffer(b"".join(encoded), np.uint8)]
        number = np.arange(len(words))
        done: list[tuple[int, ...]] = [()] * len(words)
        while len(number):
            begin = np.cumsum(counts) - counts
            pairs = (symbols[:-1] << 32) + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
            rank = np.append(np.where(self.keys[at] == pairs, self.ranks[at], _NO_RANK), _NO_RANK)
            rank[begin + counts - 1] = _NO_RANK  # no pair reaches into the next word
            least = np.minimum.reduceat(rank, begin)
            ended = least == _NO_RANK
            for word, start, size in zip(number[ended], begin[ended], counts[ended]):
                done[word] = tuple(symbols[start:start + size].tolist())
            hit = np.flatnonzero((rank == np.repeat(least, counts)) & (rank < _NO_RANK))
            # Of pairs that overlap, as in "aaa", every other one from the left is merged.
            fresh = np.flatnonzero(np.diff(hit, prepend=-2) != 1)
            place = ranges(np.diff(np.append(fresh, len(hit))))
            hit = hit[place % 2 == 0]
            symbols[hit] = self.merged[at[hit]]
            kept = np.repeat(~ended, counts)
            kept[hit + 1] = False
            counts = np.add.reduceat(kept, begin, dtype=np.int64)[~ended]
            symbols, number = symbols[kept], number[~ended]
        return done

    def split_words(self, text: str) -> list[str]:
        """The words of a text, special tokens among them."""
        if not self.specials or not self.specials.search(text):
            return self.split.findall(text)
        return [word for part in self.specials.split(text)
                for word in ([part] if part in self.special else self.split.findall(part))]

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text."""
        if len(self.known) > REMEMBERED_WORDS or not self.known:
            self.known = {token: (at,) for token, at in self.special.items()}
        split = [self.split_words(text) for text in texts]
        fresh = list(set(chain.from_iterable(split)).difference(self.known))
        self.known.update(zip(fresh, self.encode_words(fresh)))
        return [list(chain.from_iterable(map(self.known.__getitem__, words))) for words in split]

    def decode(self, ids: list[int]) -> str:
        """The text of the ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


def _round_trips(tokenizer_path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BytePairCodec(tokenizer_path)
        decimal = {at: str(at) for at in codec.token_bytes}
        for batch in batches:
            for begin, end in text_slices(batch.column(1)):
                part = batch.slice(begin, end - begin)
                encoded = codec.encode([text or "" for text in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(ids) for ids in encoded], pa.int64()),
                     pa.array([hashlib.sha256(",".join(map(decimal.__getitem__, ids)).encode()).hexdigest() for ids in encoded], pa.string()),
                     pa.array([hashlib.sha256(codec.decode(ids).encode()).hexdigest() for ids in encoded], pa.string())],
                    ["id", "n_tokens", "ids_sha256", "decoded_sha256"])
    return run


def _ids(tokenizer_path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BytePairCodec(tokenizer_path)
        for batch in batches:
            for begin, end in text_slices(batch.column(1)):
                part = batch.slice(begin, end - begin)
                encoded = codec.encode([text or "" for text in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(encoded, pa.list_(pa.int32()))], ["id", "ids"])
    return run


def _texts(tokenizer_path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BytePairCodec(tokenizer_path)
        for batch in batches:
            texts = [codec.decode(ids or []) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["id", "text"])
    return run


def _mapped(rows: DataFrame, id_col: str, value_col: str, function, columns: str) -> DataFrame:
    source = rows.select(F.col(id_col).alias("id"), F.col(value_col))
    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(function, f"id {id_type}, {columns}").withColumnRenamed("id", id_col)


def encode_texts(docs: DataFrame, tokenizer_path: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and token ``ids`` of every whole text (none for a null text), one row for each input row."""
    return _mapped(docs, id_col, text_col, _ids(tokenizer_path), "ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer_path: str, *, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``id_col`` and the ``text`` that each row's ids stand for (empty for null ids)."""
    return _mapped(encoded, id_col, ids_col, _texts(tokenizer_path), "text string")


def check_round_trip(docs: DataFrame, tokenizer_path: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every whole text and return ``n_tokens`` and SHA-256 checksums: ``ids_sha256``
    of the decimal ids joined by commas, ``decoded_sha256`` of the decoded text.  A null text is empty."""
    return _mapped(docs, id_col, text_col, _round_trips(tokenizer_path),
                   "n_tokens long, ids_sha256 string, decoded_sha256 string")
