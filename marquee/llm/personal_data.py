"""Personal data in text: fixed forms, and a conditional random field for the rest.

Email addresses, IP addresses, payment cards and international phone numbers in their
usual forms are found by patterns.  Other spellings, such as phone numbers without a
country code, are labelled by a linear-chain conditional random field over the shapes
of words.  It is trained from a small labelled table and decodes all words of many
lines at once with the Viterbi algorithm.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.personal_examples import EXAMPLES
from marquee.llm.words import text_slices

KINDS = ("email", "ip", "card", "phone")

LOCAL_CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")
NOT_DIGITS = re.compile("[^0-9]+")

#: Sums of the digits of twice a digit, for the Luhn check.
DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def passes_luhn(digits: str) -> bool:
    numbers = [int(digit) for digit in reversed(digits)]
    return (sum(numbers[::2]) + sum(DOUBLED[digit] for digit in numbers[1::2])) % 10 == 0


def is_address(text: str) -> bool:
    parts = text.split(".")
    return len(parts) == 4 and all(part.isascii() and part.isdigit() and len(part.lstrip("0")) <= 3
                                   and int(part[-3:]) <= 255 for part in parts)


def fixed_forms(text: str) -> list[tuple[int, int, int]]:
    """Spans (start, kind, end) of personal data in the usual forms, in time linear in the text."""
    found = []
    before = 0
    for match in DOMAIN.finditer(text) if "@" in text else ():
        at = match.start()
        begin = max(before, text.rfind("@", before, at) + 1)
        local = text[begin:at]
        length = len(local) - len(local.rstrip(LOCAL_CHARACTERS))
        if length:
            found.append((at - length, 0, match.end()))
            before = match.end()
    if DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in ADDRESS.finditer(text) if is_address(m[0])]
        for match in CARD.finditer(text):
            if match.end() - match.start() >= 14:
                digits = NOT_DIGITS.sub("", match[0])
                if 14 <= len(digits) <= 19 and passes_luhn(digits):
                    found.append((match.start(), 2, match.end()))
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text)
                      if 10 <= len(NOT_DIGITS.sub("", m[0])) <= 15]
    return sorted(found)


# Shapes.  A word is a run of bytes other than white space.  For each group of
# characters, the number of them in the word falls into a class.
GROUPS = (("0123456789", (1, 3, 4, 5, 7, 10, 13, 20)), ("@", (1,)), (".", (1, 2, 3, 4)), ("-", (1, 2, 3)), ("+", (1,)),
          ("()", (1,)), (":/=#,", (1,)), ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", (1, 4)))
CLASSES = [len(limits) + 1 for _, limits in GROUPS]
SHAPES = int(np.prod(CLASSES))
_MEMBERS = np.zeros((len(GROUPS), 256), np.uint8)
for _row, (_characters, _) in enumerate(GROUPS):
    _MEMBERS[_row, [ord(c) for c in _characters]] = 1
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def word_shapes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and shape of every word in UTF-8 bytes.  A shape is one number below SHAPES."""
    inside = np.concatenate([[False], ~_SPACE[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    shape = np.zeros(len(start), np.int64)
    if len(start):
        for members, (_, limits), classes in zip(_MEMBERS, GROUPS, CLASSES):
            count = np.add.reduceat(members[data], start, dtype=np.int64)
            shape = shape * classes + np.searchsorted(limits, count, side="right")
    return start, end, shape


def shape_features() -> np.ndarray:
    """One row of zeros and ones for each shape: the class of each group."""
    features, rest = [], np.arange(SHAPES)
    for classes in reversed(CLASSES):
        features.insert(0, np.eye(classes)[rest % classes])
        rest //= classes
    return np.hstack(features)


class ShapeField:
    """The conditional random field.  Labels are 0 for other words and 1 + kind."""

    def __init__(self, examples: str = EXAMPLES, steps: int = 300, rate: float = 0.1, decay: float = 0.002):
        labels = len(KINDS) + 1
        lines = [self._labelled(line) for line in examples.strip().splitlines()]
        longest = max(len(shapes) for shapes, _ in lines)
        features = shape_features()
        x = np.zeros((len(lines), longest, 3 * features.shape[1]))
        y = np.zeros((len(lines), longest), np.int64)
        real = np.zeros((len(lines), longest), bool)
        for row, (shapes, marks) in enumerate(lines):
            own = np.pad(features[shapes], ((1, 1), (0, 0)))
            x[row, :len(shapes)] = np.hstack([own[1:-1], own[:-2], own[2:]])
            y[row, :len(shapes)], real[row, :len(shapes)] = marks, True
        weights, moves = np.zeros((x.shape[2], labels)), np.zeros((labels, labels))
        state = [[np.zeros_like(w), np.zeros_like(w)] for w in (weights, moves)]
        truth = np.eye(labels)[y] * real[..., None]
        both = real[:, 1:]
        true_moves = np.einsum("bti,btj->ij", truth[:, :-1] * both[..., None], truth[:, 1:])
        for step in range(1, steps + 1):
            share, pair = self._marginals(x @ weights, moves, real)
            gradients = (np.einsum("btf,btl->fl", x, truth - share) - decay * len(lines) * weights,
                         true_moves - pair - decay * len(lines) * moves)
            for value, gradient, (mean, square) in zip((weights, moves), gradients, state):  # Adam
                mean += 0.1 * (gradient - mean)
                square += 0.001 * (gradient ** 2 - square)
                value += rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        own, before, after = np.split(weights, 3)
        self.own, self.before, self.after = features @ own, features @ before, features @ after
        self.moves = moves
        self.marked = (features[:, 0] == 0) | (features[:, CLASSES[0]] == 0)  # a digit or an at sign

    @staticmethod
    def _labelled(line: str) -> tuple[np.ndarray, np.ndarray]:
        marks, plain = [], ""
        for part in re.split(r"(\[\w+ [^\]]*\])", line):
            kind, _, text = part[1:-1].partition(" ") if part.startswith("[") else ("", "", part)
            marks += [(len(plain.encode()), 1 + KINDS.index(kind) if kind else 0)]
            plain += text
        start, _, shapes = word_shapes(np.frombuffer(plain.encode(), np.uint8))
        places, labels = np.array(marks).T
        return shapes, labels[np.searchsorted(places, start, side="right") - 1]

    @staticmethod
    def _marginals(scores: np.ndarray, moves: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chance of each label at each word, and expected number of moves between labels."""
        rows, longest, labels = scores.shape
        ahead, back = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, longest):
            step = np.logaddexp.reduce(ahead[:, t - 1, :, None] + moves, axis=1) + scores[:, t]
            ahead[:, t] = np.where(real[:, t, None], step, ahead[:, t - 1])
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        pairs = np.zeros_like(moves)
        for t in range(longest - 2, -1, -1):
            later = (scores[:, t + 1] + back[:, t + 1])[:, None, :] + moves
            on = real[:, t + 1]
            back[:, t] = np.where(on[:, None], np.logaddexp.reduce(later, axis=2), 0)
            pairs += np.exp(ahead[on, t][:, :, None] + later[on] - total[on, None, None]).sum(axis=0)
        return np.exp(ahead + back - total[:, None, None]) * real[..., None], pairs

    def labels(self, shapes: np.ndarray, line: np.ndarray) -> np.ndarray:
        """The best labels of all words; ``line`` is the number of each word's line.

        Words without a digit or an at sign are never personal data.  With their labels
        fixed, each stretch of other words can be decoded by itself.
        """
        result = np.zeros(len(shapes), np.int8)
        words = np.flatnonzero(self.marked[shapes])
        if not len(words):
            return result
        neighbours = np.append(line[1:] == line[:-1], False)  # the next word is in the same line
        before, after = neighbours[words - 1] & (words > 0), neighbours[words]
        scores = self.own[shapes[words]]
        scores += self.before[shapes[words - 1]] * before[:, None]
        scores += self.after[shapes[(words + 1) % len(shapes)]] * after[:, None]
        begin = np.flatnonzero(~((np.diff(words, prepend=-2) == 1) & before))
        sizes = np.diff(np.append(begin, len(words)))
        end = begin + sizes - 1
        scores[begin] += self.moves[0] * before[begin, None]
        scores[end] += self.moves[:, 0] * after[end, None]
        # Long stretches first: at word t, those that still go on are the first ones.
        order = np.argsort(-sizes, kind="stable")
        begin, sizes = begin[order], sizes[order]
        going = np.searchsorted(-sizes, -np.arange(sizes.max()), side="left")
        best, source = scores[begin], np.zeros(scores.shape, np.int8)
        for t in range(1, len(going)):
            n = going[t]
            paths = best[:n, :, None] + self.moves
            source[begin[:n] + t] = paths.argmax(axis=1)
            best[:n] = paths.max(axis=1) + scores[begin[:n] + t]
        last = best.argmax(axis=1)
        for t in range(len(going) - 1, -1, -1):
            n = going[t]
            result[words[begin[:n] + t]] = last[:n]
            last[:n] = source[begin[:n] + t, last[:n]]
        return result


def is_plausible(kind: int, text: str) -> bool:
    """Whether a labelled span can be what its label says."""
    if kind < 2:
        return is_address(text) if kind else "@" in text[1:-1]
    digits = NOT_DIGITS.sub("", text)
    return 7 <= len(digits) <= 15 if kind == 3 else 13 <= len(digits) <= 19 and passes_luhn(digits)


def labelled_spans(texts: list[str], field: ShapeField) -> list[list[tuple[int, int, int]]]:
    """Spans that the field labels in each text.  Neighbouring words of one kind are one span."""
    encoded = [text.encode() for text in texts]
    data = np.frombuffer(b"\n".join(encoded), np.uint8)
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    start, end, shapes = word_shapes(data)
    if not len(start):
        return found
    line = np.searchsorted(np.flatnonzero(data == 10), start)
    labels = field.labels(shapes, line)
    marked = np.flatnonzero(labels)
    if not len(marked):
        return found
    joined = (np.diff(marked, prepend=-2) == 1) & (labels[marked] == labels[marked - 1]) & (line[marked] == line[marked - 1])
    first = np.flatnonzero(~joined)
    offsets = np.cumsum([0] + [len(text) + 1 for text in encoded])
    for a, b in zip(marked[first], marked[np.append(first[1:], len(marked)) - 1]):
        row = int(np.searchsorted(offsets, start[a], side="right")) - 1
        raw = encoded[row][start[a] - offsets[row]:end[b] - offsets[row]].decode()
        text = raw.rstrip(".,;:!?\"'").lstrip("\"'")
        kind = int(labels[a]) - 1
        if is_plausible(kind, text):
            begin = len(encoded[row][:start[a] - offsets[row]].decode()) + len(raw) - len(raw.lstrip("\"'"))
            found[row].append((begin, kind, begin + len(text)))
    return found


Spans = list[tuple[int, int, int]]


def personal_spans(texts: list[str], field: ShapeField) -> list[tuple[Spans, Spans]]:
    """For each text the fixed forms, and the labelled spans that overlap none of them."""
    result = []
    for text, extra in zip(texts, labelled_spans(texts, field)):
        known = fixed_forms(text)
        extra = [span for span in extra if all(span[2] <= start or end <= span[0] for start, _, end in known)]
        result.append((known, extra))
    return result


def _find(field: ShapeField):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            for begin, end in text_slices(batch.column(1)):
                part = batch.slice(begin, end - begin)
                found = personal_spans([text or "" for text in part.column(1).to_pylist()], field)
                spans = [sorted(known + [(a, kind + len(KINDS), b) for a, kind, b in extra]) for known, extra in found]
                rows = [[dict(zip(("start", "kind", "end"), s)) for s in own] for own in spans]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(rows, span)], ["id", "spans"])
    return run


def _redact(field: ShapeField, column: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in text_slices(batch.column(column)):
                part = batch.slice(begin, end - begin)
                texts = part.column(column).to_pylist()
                cleaned = []
                for text, (known, extra) in zip(texts, personal_spans([text or "" for text in texts], field)):
                    at, pieces = 0, []
                    for start, kind, stop in sorted(known + extra):
                        if start >= at:
                            pieces += [text[at:start], f"[{KINDS[kind].upper()}]"]
                        at = max(at, stop)
                    cleaned.append(text if not pieces else "".join(pieces) + text[at:])
                columns = list(part.columns)
                columns[column] = pa.array(cleaned, pa.string())
                yield pa.RecordBatch.from_arrays(columns, part.schema.names)
    return run


def find_personal_data(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``spans`` for every row: an array of (start, kind, end), ordered by start and
    kind.  Kinds 0 to 3 index ``KINDS`` for fixed forms, and 4 to 7 for spans the field adds.

    Positions count code points; ends are exclusive.  A null or empty text has no
    spans.  Rows are not combined, whatever their ids.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(_find(ShapeField()), f"id {id_type}, spans array<struct<start:int,kind:int,end:int>>"
                             ).withColumnRenamed("id", id_col)


def redact_personal_data(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in brackets.  Null texts stay null."""
    return docs.mapInArrow(_redact(ShapeField(), docs.columns.index(text_col)), docs.schema)
