"""Brute-force reference implementations used to verify the operators."""

from __future__ import annotations

import hashlib
import re
import struct
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from fractions import Fraction
from functools import cache
from itertools import combinations

from tokenizers import Tokenizer

from roadledger.llm.tokens import default_tokenizer_path
from tests.llm.corpus import Doc


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_component_min_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    components = [{i} for i in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for i in merged:
                components[i] = merged
    return [
        min((ids[i] for i in component if ids[i] is not None), default=None)
        for component in components
    ]


def build_shingles(text: str | None, n: int) -> set[bytes]:
    lowercase_words = [word.encode().lower() for word in split_words(text)]
    return {
        b" ".join(lowercase_words[i : i + n])
        for i in range(max(len(lowercase_words) - n + 1, bool(lowercase_words)))
    }


def find_jaccard_pairs(sets: Sequence[set], threshold: str) -> list[tuple[int, int]]:
    numerator, denominator = Fraction(threshold).as_integer_ratio()

    def meets_threshold(a: set, b: set) -> bool:
        overlap = len(a & b)
        return overlap > 0 and overlap * denominator >= numerator * (
            len(a) + len(b) - overlap
        )

    return [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if meets_threshold(sets[a], sets[b])
    ]


def cluster_by_jaccard(docs: Sequence[Doc], n: int, threshold: str) -> list[tuple]:
    ids = [doc_id for doc_id, _ in docs]
    shingle_sets = [build_shingles(text, n) for _, text in docs]
    return list(
        zip(
            ids,
            map(len, shingle_sets),
            get_component_min_ids(ids, find_jaccard_pairs(shingle_sets, threshold)),
        )
    )


def compute_quality_metrics(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def remove_duplicate_substrings(docs: Sequence[Doc], length: int) -> list[tuple]:
    contents = [(text or "").encode() for _, text in docs]
    counts = Counter(
        content[i : i + length]
        for content in contents
        for i in range(len(content) - length + 1)
    )
    rows = []
    for (doc_id, _), content in zip(docs, contents):
        duplicate_mask = bytearray(len(content))
        for i in range(len(content) - length + 1):
            if counts[content[i : i + length]] > 1:
                duplicate_mask[i : i + length] = b"x" * length
        deduplicated = bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask)
            if not is_duplicate
        )
        rows.append(
            (
                doc_id,
                [match.span() for match in re.finditer(b"x+", duplicate_mask)],
                deduplicated,
            )
        )
    return rows


def is_luhn_valid(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _extract_digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


DetectionRules = dict[str, tuple[str, Callable[[re.Match], bool]]]

PII_RULES: DetectionRules = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 14 <= len(_extract_digits(match)) <= 19
        and is_luhn_valid(_extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(_extract_digits(match)) <= 15,
    ),
}
SECRET_RULES: DetectionRules = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}


def spans(text: str | None, rules: DetectionRules) -> list[tuple[str, int, int]]:
    detected_spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(detected_spans, key=lambda span: span[1])


def build_span_report(doc: Doc, rules: DetectionRules) -> tuple:
    detected_spans = spans(doc[1], rules)
    serialized = ",".join(":".join(map(str, span)) for span in detected_spans)
    counts = Counter(kind for kind, _, _ in detected_spans)
    return (
        doc[0],
        *(counts[kind] for kind in rules),
        hashlib.sha256(serialized.encode()).hexdigest(),
    )


@cache
def tokenizer(path: str | None = None) -> Tokenizer:
    return Tokenizer.from_file(path or default_tokenizer_path())


def encode_text(text: str | None, end_id: int) -> list[int]:
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, end_id]


def pack_token_ids(token_ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def checksum(token_ids: Sequence[int]) -> int:
    return zlib.crc32(pack_token_ids(token_ids))
