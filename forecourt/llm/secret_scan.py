"""Secret detection in text: prefilter by keyword, match regexes at the keyword positions, then validate checksums."""

import base64
import json
import re
import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256
from zlib import crc32

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.texts import apply_text_udf

_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_BASE58 = "".join(digit for digit in _BASE62 if digit not in "0OIl")

# Secrets without a keyword are matched on the text's shape: lowercase hex digits map to "h", other bytes to a space.
_HEX_SHAPE_TABLE = bytes(
    ord("h") if chr(code) in "0123456789abcdef" else ord(" ") for code in range(256)
)
_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, value_start: long>>"


def _decode_base_n(digits: str, alphabet: str) -> int:
    return sum(
        alphabet.index(digit) * len(alphabet) ** power
        for power, digit in enumerate(reversed(digits))
    )


def _has_crc32_checksum(token: str) -> bool:
    body = token.partition("_")[2]
    return _decode_base_n(body[-6:], _BASE62) == crc32(body[:-6].encode())


def _has_double_sha256_checksum(token: str) -> bool:
    number = _decode_base_n(token, _BASE58)
    raw = number.to_bytes((number.bit_length() + 7) // 8, "big")
    return sha256(sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


def _passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _has_jwt_alg_header(token: str) -> bool:
    try:
        return "alg" in json.loads(
            base64.urlsafe_b64decode(token.partition(".")[0] + "==")
        )
    except (ValueError, RecursionError):
        return False


@dataclass(frozen=True)
class SecretKind:
    """Detection rule for one kind of secret.

    ``pattern`` is matched wherever one of the ``keywords`` (case-insensitive) or ``shapes`` starts. The secret value
    is the last capture group, or the whole match if there is none, and must pass ``check``.
    """

    name: str
    pattern: str
    keywords: Sequence[str] = ()
    shapes: Sequence[str] = ()
    check: Callable[[str], bool] = bool


# Secrets detected by pattern and length alone.
BASE_KINDS = (
    SecretKind(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        ["password", "passwd", "secret", "token", "apikey", "api_key"],
        check=lambda value: len(value) >= 12,
    ),
    SecretKind(
        "access", r"AKIA[A-Z0-9]+", ["AKIA"], check=lambda value: len(value) >= 18
    ),
    SecretKind("hex", r"[0-9a-f]+", shapes=[" " + "h" * 16]),
)

# Published token and key formats, validated by checksum or structure where the format defines one.
FORMAT_KINDS = (
    SecretKind(
        "github",
        r"gh[pousr]_[A-Za-z0-9]{36}\b",
        ["ghp_", "gho_", "ghu_", "ghs_", "ghr_"],
        check=_has_crc32_checksum,
    ),
    SecretKind("npm", r"npm_[A-Za-z0-9]{36}\b", ["npm_"], check=_has_crc32_checksum),
    SecretKind(
        "wallet",
        rf"xprv[{_BASE58}]{{107}}\b",
        ["xprv"],
        check=_has_double_sha256_checksum,
    ),
    SecretKind(
        "card",
        r"\b(?:[2-6]\d{15}|3[47]\d{13}|[2-6]\d{3}(?:[ -]\d{4}){3})\b",
        shapes=[" " + "h" * 15, " hhhh hhhh hhhh hhhh"],
        check=_passes_luhn,
    ),
    SecretKind(
        "jwt",
        r"(?<![\w-])eyJ[\w-]+\.[\w-]+\.[\w-]{16,}",
        ["eyJ"],
        check=_has_jwt_alg_header,
    ),
    SecretKind(
        "slack",
        r"xox[abprs]-\d{6,}-[A-Za-z0-9-]{16,}",
        ["xoxa-", "xoxb-", "xoxp-", "xoxr-", "xoxs-"],
    ),
    SecretKind("stripe", r"[rs]k_live_[A-Za-z0-9]{24,}", ["sk_live_", "rk_live_"]),
    SecretKind("url_password", r"://[^\s:/@]+:([^\s/@\[\]<>{}]+)(?=@)", ["://"]),
    SecretKind(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[^-]++|-(?!----))++-----END [A-Z ]*PRIVATE KEY-----",
        ["-----BEGIN "],
    ),
)
ALL_KINDS = BASE_KINDS + FORMAT_KINDS


def _automaton(words_by_kind: Sequence[Sequence[str]]) -> ahocorasick.Automaton:
    """Build an Aho-Corasick automaton mapping each lowercased word to its length and the indices of its kinds."""
    automaton = ahocorasick.Automaton()
    for kind_index, words in enumerate(words_by_kind):
        for word in map(str.lower, words):
            automaton.add_word(
                word, (len(word), [*automaton.get(word, (0, []))[1], kind_index])
            )
    automaton.make_automaton()
    return automaton


def _iter_matches(
    automaton: ahocorasick.Automaton, text: bytes
) -> Iterator[tuple[int, int]]:
    for end_index, (length, kind_indices) in (
        automaton.iter(text.decode()) if len(automaton) else ()
    ):
        yield from ((end_index + 1 - length, kind_index) for kind_index in kind_indices)


class _Scanner:
    def __init__(self, kinds: Sequence[SecretKind]):
        self._kinds = kinds
        self._patterns = [re.compile(kind.pattern) for kind in kinds]
        self._keywords = _automaton([kind.keywords for kind in kinds])
        self._shapes = _automaton([kind.shapes for kind in kinds])

    def scan(self, text: str) -> list[tuple[str, int, int, int]]:
        # Use one byte per code point to preserve offsets and stop non-ASCII letters from matching as ASCII.
        ascii_bytes = text.encode("ascii", "replace")
        ascii_text = ascii_bytes.decode()
        # Shapes start with the space before the first digit. Prepending a space aligns the hit with the digit's offset.
        hits = [
            *_iter_matches(self._keywords, ascii_bytes.lower()),
            *_iter_matches(
                self._shapes, b" " + ascii_bytes.translate(_HEX_SHAPE_TABLE)
            ),
        ]
        spans, last_match_end = [], [0] * len(self._kinds)
        for start, kind_index in sorted(hits):
            if start >= last_match_end[kind_index] and (
                match := self._patterns[kind_index].match(ascii_text, start)
            ):
                last_match_end[kind_index] = match.end()
                kind = self._kinds[kind_index]
                value_group = match.lastindex or 0
                if kind.check(match[value_group]):
                    spans.append(
                        (kind.name, start, match.end(), match.start(value_group))
                    )
        return spans


def find_secrets(
    documents: DataFrame, kinds: Sequence[SecretKind] = ALL_KINDS
) -> DataFrame:
    """Scan the full ``text`` and add a ``secrets`` array of spans, ordered by start and kind.

    Each span has ``kind``, ``start``, ``end`` and ``value_start``. Offsets are zero-based code point positions, and
    ``end`` is exclusive. Matches of one kind are leftmost and non-overlapping, and a match that fails validation still
    consumes its characters. Different kinds may overlap. Null or empty text gives an empty array. All rows and columns
    are preserved, except that an existing ``secrets`` column is overwritten.
    """
    return documents.withColumn(
        "secrets", apply_text_udf(_Scanner(kinds).scan, "text", _SPANS_SCHEMA)
    )


def redact_secrets(
    documents: DataFrame,
    mask: str = "[SECRET]",
    kinds: Sequence[SecretKind] = ALL_KINDS,
) -> DataFrame:
    """Replace each secret value in ``text`` with ``mask``, merging overlapping values into a single mask.

    All rows and other columns are preserved. Text that is null or has no secrets is unchanged.
    """
    scanner = _Scanner(kinds)

    def redact(text: str) -> str | None:
        segments, position = [], 0
        for start, end in sorted(
            (value_start, end) for _, _, end, value_start in scanner.scan(text)
        ):
            if start >= position:
                segments.append(text[position:start])
            position = max(position, end)
        return mask.join([*segments, text[position:]]) if segments else None

    return documents.withColumn(
        "text", F.coalesce(apply_text_udf(redact, "text", "string"), "text")
    )
