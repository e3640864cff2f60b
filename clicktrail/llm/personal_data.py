"""Personal data in texts: fixed patterns, and a linear-chain CRF for what they miss.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers in
their usual form. Their finds in a small sample of documents label its words, and
a conditional random field learns from these how such words and their neighbours
are shaped. Over all documents its Viterbi path then adds spans of the same shape
that the patterns don't accept, such as a phone number without its country code.
Added spans are named ``likely_email`` and so on, so both sorts stay apart.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.tables import small_batches, texts_of

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, kind, end

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[^ \t-\r]+")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """From each @ outwards, which takes linear time on any text."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def fixed_spans(text: str) -> list[Span]:
    """What the patterns find, in order of start and kind."""
    found = [(a, 0, b) for a, b in emails(text)]
    for m in IP.finditer(text):
        parts = [p.lstrip("0") or "0" for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p) <= 255 for p in parts):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


# Word shapes

SHAPE_OF = str.maketrans({**{c: "9" for c in "0123456789"}, **{chr(c): "a" for c in range(97, 123)}, **{chr(c): "A" for c in range(65, 91)}})
PLAIN = "a"
N_FEATURES = 32


def fails_check(word: str) -> bool:
    """Whether a word is a number as long as a card's, too long for most phones, whose check digit is wrong."""
    digits = word.strip(".,;:!?\"'()").replace("-", "")
    return 13 <= len(digits) <= 19 and digits.isascii() and digits.isdigit() and not luhn(digits)


def shape(word: str) -> str:
    """Digits as 9 and letters as a or A, with runs of letters as one. Words of letters alone are all ``a``.

    Digits of a number that fails its check are 0, so the field can tell order and
    account numbers from those of cards.
    """
    if word.isalpha() or word.strip(".,;:!?").isalpha():
        return PLAIN
    if fails_check(word):
        return re.sub("[0-9]", "0", word)
    return re.sub(r"([^\x00-\x7f]|a|A)+", "a", word.translate(SHAPE_OF))


def shape_features(s: str) -> np.ndarray:
    """What the CRF knows of a word."""
    core = s.strip(".,;:!?\"'()")
    digits = s.count("9")
    flags = [
        s == PLAIN, digits == 0, 1 <= digits <= 2, 3 <= digits <= 4, 5 <= digits <= 7, 8 <= digits <= 11, 12 <= digits <= 19, digits > 19,
        "a" in s, "@" in s, s.find(".", s.find("@") + 1) > 0 and "@" in s, s.startswith("+"), s.startswith("("), ")" in s, "-" in core, "=" in s,
        core.count(".") == 1, core.count(".") == 2, core.count(".") == 3, core.count(".") > 3, core.isdigit(), core.replace("-", "").isdigit() and "-" in core,
        core.replace(".", "").isdigit() and "." in core, "/" in s, "_" in s, "\"" in s or "'" in s, len(s) > 30, digits > 0 and "a" in s and "@" not in s,
        "0" in s,
    ]
    return np.array([1.0, *flags] + [0.0] * (N_FEATURES - 1 - len(flags)))


class ShapeField:
    """A linear-chain CRF: tag 0 is other text, tag ``k + 1`` the kind ``KINDS[k]``.

    ``emit`` weighs features of the word before, the word itself and the word after;
    ``move`` weighs each tag after each other.
    """

    def __init__(self) -> None:
        self.emit = np.zeros((3, N_FEATURES, len(KINDS) + 1))
        self.move = np.zeros((len(KINDS) + 1,) * 2)

    @staticmethod
    def around(x: np.ndarray) -> np.ndarray:
        """(lines, words, features) with a further axis for the word before, itself, the word after."""
        blank = np.zeros_like(x[:, :1])
        return np.stack([np.concatenate([blank, x[:, :-1]], 1), x, np.concatenate([x[:, 1:], blank], 1)], 2)

    def fit(self, lines: list[np.ndarray], tags: list[tuple[int, ...]], times: np.ndarray, steps: int = 200, rate: float = 0.1, decay: float = 1e-4) -> ShapeField:
        """Adam on the mean log likelihood, by forward and backward sums over all lines at once.

        ``times`` says how often each line with its tags occurs.
        """
        longest = max(map(len, lines))
        x, y, real = np.zeros((len(lines), longest, N_FEATURES)), np.zeros((len(lines), longest), int), np.zeros((len(lines), longest), bool)
        for i, (line, tag) in enumerate(zip(lines, tags)):
            x[i, : len(line)], y[i, : len(line)], real[i, : len(line)] = line, tag, True
        share = times / times.sum()
        x, n = self.around(x), len(KINDS) + 1
        gold = np.eye(n)[y] * real[..., None]
        gold_moves = np.einsum("l,lti,ltj->ij", share, gold[:, :-1], gold[:, 1:])
        weights = [self.emit, self.move]
        mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        for step in range(1, steps + 1):
            score = np.exp(np.tensordot(x, self.emit, 2).clip(-30, 30))
            move = np.exp(self.move)
            ahead, behind = np.zeros_like(score), np.ones_like(score)
            ahead[:, 0] = score[:, 0] / score[:, 0].sum(1, keepdims=True)
            for t in range(1, longest):
                a = ahead[:, t - 1] @ move * score[:, t]
                ahead[:, t] = np.where(real[:, t, None], a / a.sum(1, keepdims=True), ahead[:, t - 1])
            for t in range(longest - 2, -1, -1):
                b = (behind[:, t + 1] * score[:, t + 1]) @ move.T
                behind[:, t] = np.where(real[:, t + 1, None], b / b.sum(1, keepdims=True), 1.0)
            tag = ahead * behind
            tag *= real[..., None] / tag.sum(2, keepdims=True)
            pair = ahead[:, :-1, :, None] * move * (score[:, 1:] * behind[:, 1:])[:, :, None]
            pair *= (real[:, 1:] / pair.sum((2, 3)))[..., None, None]
            missed = (gold - tag) * share[:, None, None]
            slopes = [np.tensordot(x, missed, ((0, 1), (0, 1))), gold_moves - np.tensordot(share, pair.sum(1), 1)]
            for w, g, m, s in zip(weights, slopes, mean, square):
                g -= decay * w
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w += rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
        return self

    def decode(self, shapes: np.ndarray, lengths: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Best tag of each word (Viterbi). Lines lie one after another in ``shapes``, row numbers of ``features``."""
        by_shape = np.einsum("sf,wfk->wsk", features, self.emit)
        starts = np.cumsum(lengths) - lengths
        score = by_shape[1][shapes]
        inner = np.ones(len(shapes), bool)
        inner[starts] = False
        score[inner] += by_shape[0][shapes[np.flatnonzero(inner) - 1]]
        score[np.flatnonzero(inner) - 1] += by_shape[2][shapes[inner]]
        order = np.argsort(-lengths, kind="stable")  # so that lines still going on come first
        starts, lengths = starts[order], lengths[order]
        going = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
        back = np.zeros((len(shapes), score.shape[1]), np.int8)
        best = score[starts]
        for t in range(1, lengths[0]):
            n = going[t]
            paths = best[:n, :, None] + self.move
            at = starts[:n] + t
            back[at] = paths.argmax(1)
            best[:n] = paths.max(1) + score[at]
        tags = np.zeros(len(shapes), np.int8)
        last = best.argmax(1)
        for t in range(lengths[0] - 1, -1, -1):
            n = going[t]
            at = starts[:n] + t
            tags[at] = last[:n]
            last[:n] = back[at, last[:n]]
        return tags


class Finder:
    """Spans of a batch of texts by patterns and, where there is a trained one, by the field."""

    def __init__(self, field: ShapeField | None, remembered: int = 300_000):
        self.field, self.remembered = field, remembered
        self.forget()

    def forget(self) -> None:
        self.shape_of_word: dict[str, int] = {}
        self.shapes: dict[str, int] = {PLAIN: 0}
        self.features = [shape_features(PLAIN)]

    def number(self, word: str) -> int:
        s = shape(word)
        if s not in self.shapes:
            self.shapes[s] = len(self.features)
            self.features.append(shape_features(s))
        n = self.shape_of_word[word] = self.shapes[s]
        return n

    def spans(self, texts: list[str]) -> Iterator[tuple[list[Span], list[Span]]]:
        """For each text what the patterns find, and what the field adds."""
        if len(self.shape_of_word) > self.remembered:
            self.forget()
        fixed = [fixed_spans(t) for t in texts]
        added: list[list[Span]] = [[] for _ in texts]
        lines, shapes, lengths = [], [], []
        known = self.shape_of_word
        for i, text in enumerate(texts if self.field else []):
            at = 0
            for line in text.split("\n"):
                numbers = [known[w] if w in known else self.number(w) for w in WORD.findall(line)]
                if any(numbers):  # plain words alone are no personal data
                    lines.append((i, at, line))
                    shapes += numbers
                    lengths.append(len(numbers))
                at += len(line) + 1
        if lines:
            sizes = np.array(lengths)
            tags = self.field.decode(np.array(shapes), sizes, np.array(self.features))
            for (i, at, line), part in zip(lines, np.split(tags, np.cumsum(sizes)[:-1])):
                if part.any():
                    added[i] += [s for s in tagged_spans(line, part, at) if plausible(s[1] - len(KINDS), texts[i][s[0] : s[2]]) and all(s[2] <= a or b <= s[0] for a, _, b in fixed[i])]
        return zip(fixed, added)


def tagged_spans(line: str, tags: np.ndarray, at: int) -> Iterator[Span]:
    """Runs of words with the same tag, without punctuation around them."""
    words = list(WORD.finditer(line))
    edges = np.flatnonzero(np.diff(tags, prepend=0, append=0))
    for a, b in zip(edges, edges[1:]):
        if tags[a]:
            start, end = words[a].start(), words[b - 1].end()
            core = line[start:end].rstrip(".,;:!?\"'")
            start, end = start + len(core) - len(core.lstrip(".,;:!?\"'")), start + len(core)
            if start < end:
                yield at + start, int(tags[a]) - 1 + len(KINDS), at + end


def plausible(kind: int, text: str) -> bool:
    """Whether a span of the field has what its kind can't do without."""
    digits, letters = "".join(c for c in text if c in "0123456789"), any(c.isalpha() for c in text)
    if kind == 2:
        return not letters and 12 <= len(digits) <= 19 and luhn(digits)
    return ("@" in text, not letters and text.count(".") == 3, None, not letters and 7 <= len(digits) <= 15 and not fails_check(text))[kind]


def labelled_runs(text: str, beside: int = 3, longest: int = 50) -> Iterator[tuple[str, str]]:
    """Shapes and tags, each joined by spaces, of the words around those that aren't plain.

    A run is left out if it has a word of five digits or more that no pattern accepts.
    That may be personal data in another form, which the field is there to find. Long
    numbers that fail their check digit are not, and stay as examples of other text.
    """
    spans, at = fixed_spans(text), 0
    for line in text.split("\n"):
        words = list(WORD.finditer(line))
        shapes = [shape(w[0]) for w in words]
        odd = [i for i, s in enumerate(shapes) if s != PLAIN]
        while odd:
            start = end = max(0, odd[0] - beside)
            while odd and odd[0] - beside <= end and end - start < longest:
                end = odd.pop(0) + beside + 1
            part = slice(start, end)
            tags = [next((k + 1 for a, k, b in spans if a < at + w.end() and at + w.start() < b), 0) for w in words[part]]
            if all(t or s.count("9") < 5 for s, t in zip(shapes[part], tags)):
                yield " ".join(shapes[part]), " ".join(map(str, tags))
        at += len(line) + 1


def train(table: list[tuple[str, str, int]], plain: int = 50) -> ShapeField | None:
    """A field from rows of shapes, tags and how often they occur; None if none is personal data.

    A run of plain words, tagged as other text, is added ``plain`` times.
    """
    if not any(set(tags) - {"0", " "} for _, tags, _ in table):
        return None
    rows = [(s.split(" "), tuple(map(int, t.split(" "))), n) for s, t, n in sorted(table)] + [([PLAIN] * 7, (0,) * 7, plain)]
    return ShapeField().fit([np.array([shape_features(s) for s in shapes]) for shapes, _, _ in rows], [t for _, t, _ in rows], np.array([n for *_, n in rows], float))


def find_personal_data(docs: DataFrame, sample_rows: int = 2000, table_rows: int = 3000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, the number of pattern finds of each kind, base_sha256 and spans.

    ``spans`` lists all finds as kind:start:end, by start, in code points with the end
    exclusive; ``base_sha256`` is the SHA-256 of that list without the added ones. The
    field learns from the ``table_rows`` most frequent labelled runs of words in at most
    ``sample_rows`` documents with a digit or an @, taken by a seeded hash of the id. Null counts as the empty text. Repeated rows have the
    same finds.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    ids = rows.where(F.col("text").rlike("[0-9@]")).select("doc_id").dropna().distinct().orderBy(F.xxhash64("doc_id", F.lit(13)), "doc_id").limit(sample_rows)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [run for t in texts_of(batch) for run in labelled_runs(t)]
            yield pa.RecordBatch.from_pydict({"shapes": pa.array([r[0] for r in found], pa.string()), "tags": pa.array([r[1] for r in found], pa.string())})

    table = rows.join(F.broadcast(ids), "doc_id").mapInArrow(runs, "shapes string, tags string").groupBy("shapes", "tags").count()
    field = train([tuple(r) for r in table.orderBy(F.desc("count"), "shapes", "tags").limit(table_rows).collect()])
    names = (*KINDS, *(f"likely_{k}" for k in KINDS))

    def listed(spans: list[Span]) -> str:
        return ",".join(f"{names[k]}:{a}:{b}" for a, k, b in sorted(spans))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Finder(field)
        for batch in small_batches(batches):
            found = list(finder.spans(texts_of(batch)))
            counts = [[sum(s[1] == k for s in fixed) for fixed, _ in found] for k in range(len(KINDS))]
            digests = [sha256(listed(fixed).encode()).hexdigest() for fixed, _ in found]
            spans = [listed(fixed + added) for fixed, added in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in counts), pa.array(digests), pa.array(spans)],
                ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"],
            )

    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return rows.mapInArrow(find, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {counts}, base_sha256 string, spans string")
