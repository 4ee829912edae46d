"""Personal data in texts: fixed patterns, and a character tagger for looser forms.

The patterns find e-mail addresses, IP addresses, card numbers and phone numbers
in their usual form.  A bidirectional LSTM with CRF transitions, trained from
labelled spans, adds the same kinds of data in forms that the patterns miss, such
as an address with spaces around its signs or a phone number without a country
code, and secrets such as access tokens.  It reads overlapping windows; where windows overlap, their scores are
averaged, and the tags of the whole joined stretch are decoded at once.

All kinds hold a digit or an @.  Windows without either cannot hold a span
and are not read.  A tagged span counts only if it is a valid value of its kind once
its separators are removed, and touches no span of the patterns.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tasteflow.llm.common import code_points, each_text, text_blocks
from tasteflow.llm.tagger import best_tags, tag_scores, train_tagger

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "secret")
WINDOW = 64
STRIDE = WINDOW // 2
HIDDEN = 16
TRAINING_TEXTS = 2500
TRAINING_STEPS = 260
STRETCH = 4096
SPAN_ROWS = "array<struct<kind:string,start:bigint,end:bigint,base:boolean>>"

_ADDRESS_SIGNS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL_PHONE = re.compile(r"\(?[0-9]{2,4}\)?(?:[ ./-]{1,2}[0-9]{2,4}){2,4}")
_SECRET = re.compile(r"(?=(?:[A-Za-z+/_=-]*[0-9]){4})(?=(?:[0-9+/_=-]*[A-Za-z]){4})[A-Za-z0-9+/_=-]{16,256}")
_SECRET_SIGNS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-")
_CHARACTERS = ("0123456789", "@", ".", "-", "+", "(", ")", " ", "\n\t\r", "/", ":", ",", "_%", "=\"'$#")
_OTHER, _LETTER, _CAPITAL = len(_CHARACTERS) + 1, len(_CHARACTERS) + 2, len(_CHARACTERS) + 3


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ip(text: str) -> bool:
    parts = [part.lstrip("0") or "0" for part in text.split(".")]
    return all(len(part) < 4 and int(part) < 256 for part in parts)


def _is_card(text: str) -> bool:
    digits = _digits(text)
    return 14 <= len(digits) <= 19 and luhn(digits)


def _is_phone(text: str) -> bool:
    return 10 <= len(_digits(text)) <= 15


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind number and end of every pattern match, in that order.

    Matches of a kind are taken from the left without overlap; those that fail
    the kind's check are dropped.  An address is found from its @, which takes
    time in proportion to the text also for very long words.
    """
    spans, free = [], 0
    for host in _HOST.finditer(text) if "@" in text else ():
        start = host.start()
        while start > free and text[start - 1] in _ADDRESS_SIGNS:
            start -= 1
        if start < host.start():
            spans.append((start, 0, host.end()))
            free = host.end()
    for kind, pattern, valid in ((1, _IP, _is_ip), (2, _CARD, _is_card), (3, _PHONE, _is_phone)):
        spans += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if valid(m.group())]
    return sorted(spans)


def _is_loose_form(kind: int, text: str) -> bool:
    """Whether a tagged text is a valid value of its kind without its separators."""
    if kind == 0:
        return bool(_EMAIL.fullmatch(text.replace(" ", "")))
    if kind == 1:
        joined = text.replace(" ", "")
        return bool(_IP.fullmatch(joined)) and _is_ip(joined)
    if kind == 4:
        return bool(_SECRET.fullmatch(text))
    return _is_card(text) if kind == 2 else bool(_LOCAL_PHONE.fullmatch(text)) and _is_phone(text)


def _labelled_texts(count: int) -> list[list[tuple[str, int]]]:
    """Made-up training texts as pieces with their kind; -1 is ordinary text.

    The data shows every kind in usual and loose forms, several to a text.  Dates, prices,
    versions, long numbers and plain settings appear as ordinary text.
    """
    random = np.random.default_rng(4)

    def digits(n: int) -> str:
        return "".join(map(str, random.integers(0, 10, n)))

    def word(low: int = 1, high: int = 9) -> str:
        text = "".join(map(chr, random.integers(97, 123, random.integers(low, high))))
        return text.capitalize() if random.random() < 0.2 else text

    def card() -> str:
        body = digits(15)
        return next(body + c for c in "0123456789" if luhn(body + c))

    def data(kind: int) -> str:
        gap, between = str(random.choice(["", " "])), str(random.choice([" ", "-", ".", "/"]))
        if kind == 0:
            return f"{word(2)}{random.choice(['', '.', '_'])}{word(1, 5)}{gap}@{gap}{word(2)}{gap}.{gap}{random.choice(['com', 'org', 'net', 'de'])}"
        if kind == 1:
            return f"{gap}.{gap}".join(str(n) for n in random.integers(0, 256, 4))
        if kind == 2:
            number, between = card(), str(random.choice(["", between]))
            return between.join(number[i : i + 4] for i in range(0, 16, 4))
        if kind == 3:
            area, rest = digits(3), f"{digits(3)}-{digits(4)}"
            return str(random.choice([f"+1 ({area}) {rest}", f"({area}) {rest}", between.join((area, digits(3), digits(4)))]))
        signs = str(random.choice(["0123456789abcdef", "0123456789ABCDEF", "ABCDEFGHIJabcdefghijklmnopqrstuvwxyz0123456789"]))
        return "".join(random.choice(list(signs), random.integers(20, 48)))

    def plain() -> str:
        numbers = [f"20{digits(2)}-{digits(2)}-{digits(2)}", f"${digits(2)}.{digits(2)}", f"{digits(1)}.{digits(1)}.{digits(1)}", digits(random.integers(1, 14)), f"{word()} = {digits(3)}", f"@{word()}"]
        return str(random.choice(numbers))

    texts = []
    for _ in range(count):
        pieces, length, most = [], 0, random.integers(1, 2 * WINDOW)
        while length < most:
            kind = int(random.integers(-5, len(KINDS)))
            opening = f"{random.choice(['token', 'key', 'secret', 'password', word()])}{random.choice([' = ', '=', ': '])}" if kind == 4 else ""
            quote = str(random.choice(["", '"', "'"])) if kind == 4 else ""
            value = data(kind) if kind >= 0 else plain() if kind == -1 else word()
            pieces += [(opening + quote, -1), (value, max(kind, -1)), (quote + str(random.choice([" ", " ", ", ", ". ", "\n", " - "])), -1)]
            length = sum(len(text) for text, _ in pieces)
        texts.append(pieces)
    return texts


def _character_codes() -> np.ndarray:
    """Per code point: the number of its character class; 0 is the space outside a text."""
    codes = np.full(0x110000, _OTHER, np.int8)
    for point in range(0x3000):
        if chr(point).isalpha():
            codes[point] = _CAPITAL if chr(point).isupper() else _LETTER
    for number, characters in enumerate(_CHARACTERS):
        codes[[ord(c) for c in characters]] = number + 1
    return codes


@lru_cache(maxsize=1)
def trained_tagger() -> dict[str, np.ndarray]:
    """The tagger's weights: tag 0 is ordinary text, 2k + 1 begins kind k and 2k + 2 continues it."""
    texts, known, random = _labelled_texts(TRAINING_TEXTS), _character_codes(), np.random.default_rng(5)
    codes, tags = np.zeros((len(texts), WINDOW), np.int64), np.zeros((len(texts), WINDOW), np.int64)
    for row, pieces in enumerate(texts):
        letters = known[[ord(c) for text, _ in pieces for c in text]]
        wanted = np.concatenate([np.array([2 * kind + 1] + [2 * kind + 2] * (len(text) - 1)) * (kind >= 0) for text, kind in pieces if text])
        begin = random.integers(-WINDOW // 2, max(1, len(letters) - WINDOW // 2))
        shown = slice(max(begin, 0), begin + WINDOW)
        at = slice(max(-begin, 0), max(-begin, 0) + len(letters[shown]))
        codes[row, at], tags[row, at] = letters[shown], wanted[shown]
    return train_tagger(codes, tags, _CAPITAL + 1, 2 * len(KINDS) + 1, HIDDEN, TRAINING_STEPS)


def _stretches(marked: np.ndarray, length: int) -> list[tuple[int, int]]:
    """First and end window of each run of neighbouring windows that hold a marked place.

    Long runs come in pieces that share two windows.  Window w covers ``WINDOW`` places from ``(w - 1) * STRIDE``, so every place lies in two.
    """
    first = np.unique(marked // STRIDE)
    windows = np.union1d(first, first + 1)
    cuts = np.flatnonzero(np.diff(windows) > 1) + 1
    runs = [(int(run[0]), int(run[-1]) + 1) for run in np.split(windows, cuts) if len(run)]
    most = STRETCH // STRIDE
    return [(a, min(a + most, end)) for begin, end in runs for a in range(begin, end, most - 2)]


def tagged_spans(texts: list[str], weights: dict[str, np.ndarray], known: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """Start, kind number and end of the spans that the tagger finds in each text."""
    codes, starts = code_points(texts, "\n")
    ends = np.append(starts[1:], len(codes))
    marks = np.flatnonzero((codes == ord("@")) | ((codes >= ord("0")) & (codes <= ord("9"))))
    bounds = np.searchsorted(marks, np.append(starts, len(codes)))
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    work = [(text, *run) for text in np.flatnonzero(np.diff(bounds)) for run in _stretches(marks[bounds[text] : bounds[text + 1]] - starts[text] - 1, ends[text] - starts[text] - 1)]
    work.sort(key=lambda run: run[2] - run[1])
    weight = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1)).astype(np.float32)[:, None]
    for at in range(0, len(work), 256):
        some = work[at : at + 256]
        rows = [(i, w) for i, (_, begin, end) in enumerate(some) for w in range(begin, end)]
        origin = np.array([starts[some[i][0]] + 1 + (w - 1) * STRIDE for i, w in rows])
        place = origin[:, None] + np.arange(WINDOW)
        low, high = np.array([(starts[some[i][0]] + 1, ends[some[i][0]]) for i, _ in rows]).T
        inside = (place >= low[:, None]) & (place < high[:, None])
        scores = tag_scores(np.where(inside, known[codes[np.clip(place, 0, len(codes) - 1)]], 0), weights)
        longest = (max(end - begin for _, begin, end in some) + 1) * STRIDE
        joined, total = np.zeros((len(some), longest, scores.shape[2]), np.float32), np.full((len(some), longest, 1), 1e-6, np.float32)
        for (i, w), window in zip(rows, scores):
            offset = (w - some[i][1]) * STRIDE
            joined[i, offset : offset + WINDOW] += window * weight
            total[i, offset : offset + WINDOW] += weight
        for (text, begin, _), tags in zip(some, best_tags(joined / total, weights["moves"])):
            shift = (begin - 1) * STRIDE
            for first in np.flatnonzero(tags % 2 == 1):
                last = first + 1
                while last < len(tags) and tags[last] == tags[first] + 1:
                    last += 1
                found[text].append((max(0, int(first) + shift), int(tags[first]) // 2, int(last) + shift))
    return found


def personal_data_spans(text: str, tagged: list[tuple[int, int, int]]) -> list[tuple[int, int, int, bool]]:
    """Pattern spans and the valid tagged spans beside them: start, kind, end, from a pattern."""
    spans = [(*span, True) for span in pattern_spans(text)]
    starts, reach = [span[0] for span in spans], [0]
    for _, _, end, _ in spans:
        reach.append(max(reach[-1], end))
    free = 0
    for start, kind, end in sorted(tagged):
        value = text[start:end]
        start, end = max(free, start + len(value) - len(value.lstrip())), start + len(value.rstrip())
        if KINDS[kind] == "secret":
            while start > free and text[start - 1] in _SECRET_SIGNS:
                start -= 1
            while end < len(text) and text[end] in _SECRET_SIGNS:
                end += 1
        before = bisect_right(starts, start)
        apart = reach[before] <= start and (before == len(starts) or end <= starts[before])
        if start < end and apart and _is_loose_form(kind, text[start:end]):
            spans.append((start, kind, end, False))
        if KINDS[kind] == "secret":
            free = max(free, end)
    return sorted(spans)


def find_personal_data(spark: SparkSession, text: Column) -> Column:
    """Spans of personal data in a text column, ordered by start and kind.

    Each has ``kind``, ``start``, ``end`` (code points, end exclusive) and ``base``, true
    for spans of the fixed patterns.  Null counts as an empty text.
    """
    shared = spark.sparkContext.broadcast(trained_tagger())

    @F.arrow_udf(SPAN_ROWS)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights, known = shared.value, _character_codes()
        for texts in batches:
            found = []
            for block in text_blocks(each_text(texts)):
                for own, tagged in zip(block, tagged_spans(block, weights, known)):
                    spans = personal_data_spans(own, tagged)
                    found.append([{"kind": KINDS[k], "start": a, "end": b, "base": base} for a, k, b, base in spans])
            kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_())])
            yield pa.array(found, pa.list_(kind))

    return find(text)


def mask_personal_data(spark: SparkSession, text: Column) -> Column:
    """The text with each span of personal data replaced by its kind in angle brackets."""
    shared = spark.sparkContext.broadcast(trained_tagger())

    @F.arrow_udf("string")
    def mask(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights, known = shared.value, _character_codes()
        for texts in batches:
            masked = []
            for block in text_blocks(each_text(texts)):
                for own, tagged in zip(block, tagged_spans(block, weights, known)):
                    parts, free = [], 0
                    for start, kind, end, _ in personal_data_spans(own, tagged):
                        if start >= free:
                            parts += [own[free:start], f"<{KINDS[kind]}>"]
                        free = max(free, end)
                    masked.append("".join((*parts, own[free:])))
            yield pa.array(masked, pa.string())

    return F.when(text.isNotNull(), mask(text))
