"""Exact token counts of every prefix of a text by dynamic programming.

In byte-pair encoding, the tokens of a prefix without its last token are the
tokens of that shorter prefix.  So the count at every prefix follows from a
shorter one, once its last token is known: the one token ending there that the
merge rules keep apart from the token before it.  One pass over a word gives the
counts of all its prefixes, and later questions about truncation or budgets are
answered from them without encoding again.

No token of the supported models holds a space after another character, so the
words of a text are counted on their own, and each distinct word only once.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tasteflow.llm.common import each_text, text_blocks

SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
CACHE_ENTRIES = 300_000
KEPT_ENTRIES = CACHE_ENTRIES // 4
LONG_WORD = 64
_WORD = re.compile(" *[^ ]+| +")
_BATCH = 1 << 14
_FILTER_BITS = 20
_MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0xD1342543DE82EF95)
_POWERS = np.cumprod(np.concatenate(([np.uint64(1)], np.full(LONG_WORD + 1, _BASE))), dtype=np.uint64)


class PrefixCounter:
    """Prefix counts of words under a SentencePiece BPE model.

    ``words`` maps a word without its leading space to the token counts of the
    word with it: entry i is the count of the space and the first i characters.
    When full, it keeps the words met first, which are the common ones.
    """

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        every = range(processor.get_piece_size())
        plain = [i for i in every if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i) or processor.is_unused(i))]
        self.pieces = [processor.id_to_piece(i).replace(SPACE, " ") for i in plain]
        self.rank = {piece: -processor.get_score(i) for piece, i in zip(self.pieces, plain)}
        if any(" " in piece.lstrip(" ") for piece in self.pieces):
            raise ValueError("the model has tokens that span words")
        self.longest = max(map(len, self.pieces))
        self.words: dict[str, bytes | array] = {}
        self.apart: dict[tuple[str, str], bool] = {}

        hashes = np.array([_hash_prefixes(np.array([list(map(ord, piece))], np.uint64))[0, -1] for piece in self.pieces])
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[hashes >> np.uint64(64 - _FILTER_BITS)] = True
        self.seen_pairs = np.full(1 << _FILTER_BITS, -1)
        self.seen_apart = np.zeros(1 << _FILTER_BITS, bool)

    def _merge(self, text: str) -> list[str]:
        """Tokens of a short text: merge the best-ranked neighbours, leftmost first."""
        parts, never = list(text), float("inf")
        ranks = [self.rank.get(a + b, never) for a, b in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < never:
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = self.rank.get(parts[at - 1] + parts[at], never)
            if at < len(ranks):
                ranks[at] = self.rank.get(parts[at] + parts[at + 1], never)
        return parts

    def _stay_apart(self, before: str, token: str) -> bool:
        """Whether ``token`` is whole, and the merges leave it apart from the token before it."""
        pair = (before, token)
        known = self.apart.get(pair)
        if known is None:
            if len(self.apart) >= CACHE_ENTRIES:
                self.apart.clear()
            known = self.apart[pair] = self._merge(before + token) == [part for part in pair if part]
        return known

    def prefixes(self, text: str) -> list[int]:
        """Token counts of all prefixes of ``text``, the empty one first."""
        last, counts = [""], [0]
        for end in range(1, len(text) + 1):
            for begin in range(max(0, end - self.longest), end):
                token = text[begin:end]
                if token in self.rank and self._stay_apart(last[begin], token):
                    counts.append(counts[begin] + 1)
                    break
            else:
                token = ""
                counts.append(counts[end - 1] + len(text[end - 1].encode("utf-8", "surrogatepass")))
            last.append(token)
        return counts

    def learn(self, words: list[str]) -> None:
        """Fill ``words`` with the prefix counts of new words, many at a time.

        The same recurrence as :meth:`prefixes`, with each step taken for all
        words in numpy.  Long words go one by one and are not kept.
        """
        if len(self.words) + len(words) > CACHE_ENTRIES:
            self.words = dict(islice(self.words.items(), KEPT_ENTRIES))
        words = sorted(words, key=len, reverse=True)
        for at in range(0, len(words), _BATCH):
            some = words[at : at + _BATCH]
            counts = self._prefix_table([" " + word for word in some])[:, 1:].astype(np.uint8)
            raw, width = counts.tobytes(), counts.shape[1]
            self.words.update((word, raw[i * width : i * width + len(word) + 1]) for i, word in enumerate(some))

    def _prefix_table(self, texts: list[str]) -> np.ndarray:
        """Prefix counts of ``texts`` (longest first) as rows, zero beyond a text's end."""
        sizes = np.array([len(text) for text in texts])
        codes = np.frombuffer("".join(text.ljust(sizes[0]) for text in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = codes.reshape(len(texts), -1).astype(np.uint64)
        hashes, none = _hash_prefixes(codes), len(self.pieces)
        last = np.full(hashes.shape, none)
        counts = np.zeros(hashes.shape, np.int64)
        for end in range(1, hashes.shape[1]):
            rows = np.arange(np.count_nonzero(sizes >= end))
            for length in range(min(end, self.longest), 0, -1):
                wanted = hashes[rows, end] - hashes[rows, end - length] * _POWERS[length]
                found = np.flatnonzero(self.maybe[wanted >> np.uint64(64 - _FILTER_BITS)])
                place = np.minimum(np.searchsorted(self.hashes, wanted[found]), none - 1)
                exact = self.hashes[place] == wanted[found]
                found, tokens = found[exact], self.order[place[exact]]
                own = self._pairs_apart(last[rows[found], end - length], tokens)
                found, tokens = found[own], tokens[own]
                done = rows[found]
                last[done, end] = tokens
                counts[done, end] = counts[done, end - length] + 1
                rows = np.delete(rows, found)
            code = codes[rows, end - 1]
            counts[rows, end] = counts[rows, end - 1] + 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)
        return counts

    def _pairs_apart(self, before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """:meth:`_stay_apart` for many pairs of token numbers, through a direct-mapped table."""
        pairs = before * (len(self.pieces) + 1) + tokens
        slots = (pairs.astype(np.uint64) * _MIX) >> np.uint64(64 - _FILTER_BITS)
        result = self.seen_apart[slots]
        new = np.flatnonzero(self.seen_pairs[slots] != pairs)
        if len(new):
            names = [*self.pieces, ""]
            result[new] = [self._stay_apart(names[a], names[b]) for a, b in zip(before[new].tolist(), tokens[new].tolist())]
            self.seen_pairs[slots[new]], self.seen_apart[slots[new]] = pairs[new], result[new]
        return result

    def counts(self, texts: list[str]) -> list[int]:
        """Number of tokens of each whole text."""
        split = [text.replace(SPACE, " ").split(" ") if text else [] for text in texts]
        found = [list(map(self.words.get, words)) for words in split]
        new = {word for words, known in zip(split, found) for word, counts in zip(words, known) if counts is None}
        self.learn([word for word in new if 0 < len(word) <= LONG_WORD])
        return [self._total(*row) for row in zip(split, found)]

    def _total(self, words: list[str], found: list[bytes | None]) -> int:
        for at in [i for i, counts in enumerate(found) if counts is None]:
            found[at] = self.words.get(words[at])
        if None not in found:
            return sum(map(itemgetter(-1), found))
        runs = _WORD.findall(" " + " ".join(words))
        return sum(self.words[run[1:]][-1] if run[1:] in self.words else self.prefixes(run)[-1] for run in runs)

    def cut(self, text: str, budget: int) -> int:
        """Length of the longest prefix of ``text`` that is reached without passing ``budget`` tokens."""
        return self.cut_all([text], budget)[0]

    def cut_all(self, texts: list[str], budget: int) -> list[int]:
        """:meth:`cut` for many texts.

        A word has at least one token, so no more than ``budget + 1`` words of a text are looked up.
        The new words of all texts are learned together.
        """
        split = [[run.group() for run in islice(_WORD.finditer(" " + text.replace(SPACE, " ")), budget + 1)] if text else [] for text in texts]
        new = {run[1:] for runs in split for run in runs}.difference(self.words)
        self.learn([word for word in new if 0 < len(word) <= LONG_WORD and word[0] != " "])
        return [self._cut(text, runs, budget) for text, runs in zip(texts, split)]

    def _cut(self, text: str, runs: list[str], budget: int) -> int:
        spent, at = 0, -1
        for run in runs:
            stored = self.words.get(run[1:])
            counts = [0, *stored] if stored else self.prefixes(run)
            if spent + max(counts) > budget:
                return max(0, at + next(i for i, n in enumerate(counts) if spent + n > budget) - 1)
            spent, at = spent + counts[-1], at + len(run)
        return len(text)


def _hash_prefixes(codes: np.ndarray) -> np.ndarray:
    """Polynomial hashes of all prefixes of the rows of ``codes``, the empty one first."""
    hashes = np.zeros((codes.shape[0], codes.shape[1] + 1), np.uint64)
    for at in range(codes.shape[1]):
        hashes[:, at + 1] = hashes[:, at] * _BASE + codes[:, at] + np.uint64(1)
    return hashes


@lru_cache(maxsize=1)
def _prefix_counter(model: bytes) -> PrefixCounter:
    """One counter per worker process, so tasks share its caches."""
    return PrefixCounter(model)


def _counter(spark: SparkSession, model_file: str):
    with open(model_file, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def count_tokens(spark: SparkSession, text: Column, model_file: str) -> Column:
    """Exact number of tokens of a text column; null counts as empty."""
    model = _counter(spark, model_file)

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _prefix_counter(model.value)
        for texts in batches:
            blocks = text_blocks(each_text(texts))
            yield pa.array([n for block in blocks for n in counter.counts(block)], pa.int64())

    return count(text)


def truncate_to_budget(spark: SparkSession, text: Column, model_file: str, budget: int) -> Column:
    """The text cut to the longest prefix reached within ``budget`` tokens; null stays null."""
    model = _counter(spark, model_file)

    @F.arrow_udf("string")
    def truncate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _prefix_counter(model.value)
        for texts in batches:
            blocks = text_blocks(each_text(texts))
            cut = [text[:end] for block in blocks for text, end in zip(block, counter.cut_all(block, budget))]
            yield pa.array(cut, pa.string(), mask=texts.is_null().to_numpy(zero_copy_only=False))

    return truncate(text)
