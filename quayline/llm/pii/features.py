"""Extract candidate segments from text and compute segment-level features.

Every entity contains or closely follows an *anchor*: a digit, an `@`, or a trigger word such as
`Mrs`. The full text is scanned for anchors, and the passages around them are tokenised.
"""

import re
import zlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

from quayline.llm import arrays
from quayline.llm.pii.patterns import BASE_KINDS, Span

MAX_TOKENS = 8
HASH_BUCKETS = 2**17

# Words that precede or form part of PII, in English, German, French and Spanish.
WORD_CLASSES = {
    "title": "Mr Mrs Ms Miss Dr Prof Herr Frau Mme Mlle Monsieur Madame Sr Sra Señor Señora",
    "greeting": "Dear Name Regards Sincerely Signed Patient Attn",
    "street": "Street St Avenue Ave Road Rd Lane Drive Boulevard Blvd Way rue Straße Weg Calle",
    "month": (
        "January February March April May June July August September October November December"
    ),
    "birth": "born birth DOB birthday geboren né née nacido",
    "call": "phone tel telephone mobile fax call Telefon téléphone teléfono",
    "document": "SSN passport NIF DNI",
    "secret": "password passwd passphrase token Passwort contraseña",
}
_WORD_TO_CLASS = {
    word.lower(): name for name, words in WORD_CLASSES.items() for word in words.split()
}
_ANCHOR_CLASSES = ("title", "greeting", "secret")
_ANCHOR_WORDS = [
    word for word, name in _WORD_TO_CLASS.items() if name in _ANCHOR_CLASSES
] + ["dot"]

# Must be valid in both the Python and Arrow regex engines.
ANCHOR = rf"(?i)[0-9]+|@|\b(?:{'|'.join(_ANCHOR_WORDS)})\b"

_ANCHOR = re.compile(ANCHOR, re.ASCII)
_TOKEN = re.compile(r"[+(]?[0-9]\w*|\w+")
_MARGIN = 96
_TOKENS_AFTER_ANCHOR = 2


class Passages:
    """Tokenised passages around the anchors in a batch of texts, delimited by sentinel tokens.

    `rows`, `starts` and `ends` give each token's row and character offsets. Sentinels have row -1.
    """

    def __init__(self, texts: Sequence[str], base: Sequence[Iterable[Span]]):
        sentinel = (-1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0)
        tokens = [sentinel, sentinel]
        for row, (text, spans) in enumerate(zip(texts, base)):
            kind_by_start = {
                span.start: 1 + BASE_KINDS.index(span.kind) for span in spans
            }
            kind_by_end = {span.end: 1 + BASE_KINDS.index(span.kind) for span in spans}
            for start, end in _find_passages(text):
                for match in _TOKEN.finditer(text, start, end):
                    boundary_kinds = kind_by_start.get(
                        match.start(), 0
                    ), kind_by_end.get(match.end(), 0)
                    token_features = _token_features(
                        text[start : match.start()], match[0]
                    )
                    tokens.append(
                        (row, *match.span(), *boundary_kinds, *token_features)
                    )
                    start = match.end()
                tokens.append(sentinel)
        columns = np.array(tokens, np.int64).T
        self.rows, self.starts, self.ends, self._opens, self._closes = columns[:5]
        self._word, self._shape, self._form, self._gap, self._digits, self._anchor = (
            columns[5:]
        )

    def segments(self, length: int) -> np.ndarray:
        """Return the first token index of each candidate segment with `length` tokens."""
        starts = np.arange(_TOKENS_AFTER_ANCHOR, len(self.rows) - length)
        sentinel_cumsum = arrays.bounds(self.rows < 0)
        anchor_cumsum = arrays.bounds(self._anchor)
        in_one_passage = sentinel_cumsum[starts + length] == sentinel_cumsum[starts]
        has_anchor = (
            anchor_cumsum[starts + length]
            > anchor_cumsum[starts - _TOKENS_AFTER_ANCHOR]
        )
        return starts[in_one_passage & has_anchor]

    def features(self, first: np.ndarray, length: int) -> np.ndarray:
        """Return each segment's hashed features as row indices into the weight matrix."""
        last = first + length - 1
        before = first - 1
        after = first + length
        word = self._word
        shape = self._shape
        form = self._form
        gap = self._gap
        token_indices = [first + offset for offset in range(length)]
        inner_gaps = [gap[token] for token in token_indices[1:]]
        shapes = arrays.combine(*(shape[token] for token in token_indices), *inner_gaps)
        forms = arrays.combine(*(form[token] for token in token_indices), *inner_gaps)
        digit_counts = sum(self._digits[token] for token in token_indices)
        templates = [
            (np.full(len(first), length),),
            (shapes,),
            (forms,),
            (forms, digit_counts),
            (form[first], form[last], digit_counts.clip(max=24)),
            (self._opens[first], self._closes[last]),
            (form[before], forms),
            (form[before], gap[first], form[first]),
            (form[before - 1], word[before], form[first]),
            (gap[first], form[first]),
            (form[last], gap[after]),
            (form[last], gap[after], form[after]),
        ]
        hashes = [
            arrays.combine(*parts) + index for index, parts in enumerate(templates)
        ]
        return (np.column_stack(hashes) % HASH_BUCKETS).astype(np.int32)


def _find_passages(text: str) -> Iterator[tuple[int, int]]:
    """Yield merged (start, end) windows extending `_MARGIN` characters around each anchor."""
    start = end = 0
    for anchor in _ANCHOR.finditer(text):
        if anchor.start() - _MARGIN > end:
            if end:
                yield start, end
            start = anchor.start() - _MARGIN
        end = anchor.end() + _MARGIN
    if end:
        yield start, end


def _token_features(gap: str, token: str) -> tuple[int, ...]:
    """Return a token's word, shape, form and preceding-gap hashes, digit count and anchor flag.

    The form is the token's word class or character pattern. The shape also includes the length of
    non-alphabetic tokens such as numbers.
    """
    word = token.lower()
    if token.isalpha():
        case = "lower" if token.islower() else "upper" if token.isupper() else "capital"
        shape = form = _WORD_TO_CLASS.get(word, word if word in ("at", "dot") else case)
        digit_count = 0
    else:
        digit_count = sum(map(str.isdigit, token))
        first_char_class = (
            "9" if token[0].isdigit() else "A" if token[0].isupper() else "a"
        )
        form = (first_char_class if token[0].isalnum() else token[0]) + (
            "9" if token[1:].isdigit() else "x"
        )
        form = "9" if token.isdigit() else form
        shape = f"{form}:{len(token)}"
    is_anchor = digit_count > 0 or "@" in gap or word in _ANCHOR_WORDS
    return (
        *(zlib.crc32(part.encode()) for part in (word, shape, form, gap)),
        digit_count,
        is_anchor,
    )
