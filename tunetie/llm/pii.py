"""Detection and masking of personally identifiable information (PII).

A regular expression finds candidate spans, a validator such as the Luhn or mod-97 checksum confirms
them, and context words raise or lower their scores. PII types with a distinctive format are
detected in any context; those that resemble ordinary numbers or tokens need a supporting context
word. Each text is scanned in full, in linear time and without a shuffle.
"""

from __future__ import annotations

import ipaddress
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tunetie.llm.documents import unique_column_name, replace_text

_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "score": pa.float64()}
)
_SCAN_RESULT_TYPE = pa.struct(
    {"spans": pa.list_(_SPAN_TYPE), "masked_text": pa.string()}
)


def passes_luhn(number: str) -> bool:
    """Return whether `number` has a payment card's 12 to 19 digits and a valid Luhn checksum."""
    digits = [int(digit) for digit in reversed(_extract_digits(number))]
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 12 <= len(digits) <= 19 and (sum(digits[::2]) + doubled_sum) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Return whether `account` has a valid IBAN length and mod-97 checksum."""
    compact = account.replace(" ", "")
    digits = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(digits) % 97 == 1


def _is_formatted_card(number: str) -> bool:
    return len(_extract_digits(number)) >= 15 and passes_luhn(number)


def _is_ipv4(address: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in address.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(address: str) -> bool:
    try:
        return not ipaddress.IPv6Address(address).is_unspecified
    except ValueError:
        return False


def _is_phone(number: str) -> bool:
    return 9 <= len(_extract_digits(number)) <= 15


def _is_social_security_number(number: str) -> bool:
    area, group, serial = map(int, number.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _mixes_digits_and_letters(token: str) -> bool:
    return any(map(str.isdigit, token)) and any(map(str.isalpha, token))


def _extract_digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


@dataclass(frozen=True)
class Recognizer:
    """Detects one `kind` of PII.

    Matches of `pattern` are taken left to right without overlap, and those that fail `validator`
    are dropped. For space-separated formats (`grouped`), a match may include adjacent text, so a
    failed match is retried without its trailing groups, and then starting from its next group.
    `hint` is a cheap pattern contained in every match, used to prefilter a whole batch at once.
    `supporting` and `opposing` list lowercase context words.
    """

    kind: str
    pattern: str
    hint: str
    score: float
    validator: Callable[[str], bool] = bool
    supporting: str = ""
    opposing: str = ""
    grouped: bool = False

    def confirmed(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start and end offsets of each match that passes validation."""
        last_end = 0
        for match in regex.finditer(self.pattern, text, overlapped=self.grouped):
            candidate = match[0] if match.start() >= last_end else ""
            while candidate and not self.validator(candidate):
                candidate = candidate.rpartition(" ")[0] if self.grouped else ""
            if candidate:
                last_end = match.start() + len(candidate)
                yield match.start(), last_end


_CARD_CONTEXT_WORDS = "card credit debit payment carte karte tarjeta"
_NEGATIVE_CONTEXT_WORDS = "order isbn imei serial tracking"
_PHONE_CONTEXT_WORDS = (
    "phone tel telephone mobile cell fax call téléphone telefon teléfono"
)
_FORMATTED_CARD_PATTERN = (
    r"(?:[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}|[0-9]{15,16})"
)

RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        score=0.9,
        supporting="email mail mailto contact courriel correo",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        hint=r"\.[0-9]+\.[0-9]",
        score=0.8,
        validator=_is_ipv4,
        supporting="ip address host client server",
        opposing="version release build section",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        hint=r"(?:[0-9][ -]?){12}",
        score=0.8,
        validator=passes_luhn,
        supporting=_CARD_CONTEXT_WORDS,
        opposing=_NEGATIVE_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        hint=r"\+[0-9]",
        score=0.8,
        validator=_is_phone,
        supporting=_PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        hint="[A-Z]{2}[0-9]{2}",
        score=0.8,
        validator=passes_mod_97,
        supporting="iban account bank compte konto cuenta",
        grouped=True,
    ),
    # Adjacent digits, such as an expiry date, are matched with the card and break its checksum.
    Recognizer(
        "card_in_digits",
        rf"(?<![0-9])(?:(?<=[0-9][ -]){_FORMATTED_CARD_PATTERN}(?![0-9])|{_FORMATTED_CARD_PATTERN}(?=[ -][0-9]))",
        hint=r"(?:[0-9][ -]?){16}",
        score=0.4,
        validator=_is_formatted_card,
        supporting=f"{_CARD_CONTEXT_WORDS} visa mastercard amex cvv cvc exp expires",
        opposing=_NEGATIVE_CONTEXT_WORDS,
        grouped=True,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        hint=":[0-9A-Fa-f]{0,4}:",
        score=0.6,
        validator=_is_ipv6,
        supporting="ip ipv address host client server",
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        hint="-[0-9]{2}-",
        score=0.4,
        validator=_is_social_security_number,
        supporting="ssn social security taxpayer",
        opposing="part order serial",
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+(-]|[0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        hint="[0-9]{3}[ .-][0-9]{4}",
        score=0.4,
        supporting=_PHONE_CONTEXT_WORDS,
        opposing="part order serial",
    ),
    Recognizer(
        "secret",
        r"""[=:] ?["']?\K[A-Za-z0-9_+/-]{12,}+""",
        hint=r"""[=:] ?["']?[A-Za-z0-9_+/-]{12}""",
        score=0.3,
        validator=_mixes_digits_and_letters,
        supporting="password passwd pwd secret token key apikey credential",
        opposing="checksum commit digest",
    ),
)


@dataclass(frozen=True)
class PiiScanner:
    """Reports PII spans with a score of at least `threshold`.

    A supporting word within `context_chars` of a span adds `support` to its score, capped at 1, and
    an opposing word subtracts `doubt`. Spans of different kinds may overlap. Rows are scanned
    independently, regardless of ID, and null text has no spans.
    """

    recognizers: Sequence[Recognizer] = RECOGNIZERS
    threshold: float = 0.5
    context_chars: int = 40
    support: float = 0.3
    doubt: float = 0.25

    def find(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and `spans` (`kind`, `start`, exclusive `end`, `score`) per row.

        Offsets are in code points. Spans are sorted by start offset, then by recognizer order.
        """
        return docs.select("doc_id", self._findings()["spans"].alias("spans"))

    def mask(self, docs: DataFrame) -> DataFrame:
        """Replace each span with a placeholder for its kind, such as `[EMAIL]`.

        All rows and columns are preserved. Overlapping spans are merged, `n_chars` is updated if
        present, and null text stays null.
        """
        masked_col = unique_column_name(docs, "masked")
        masked_df = docs.withColumn(masked_col, self._findings()["masked_text"])
        return replace_text(masked_df, F.col(masked_col)).drop(masked_col)

    def _findings(self) -> Column:
        @F.arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
        def find_personal_data(texts: pa.Array) -> pa.Array:
            spans = [[] for _ in range(len(texts))]
            for recognizer in self.recognizers:
                is_candidate = pc.match_substring_regex(texts, recognizer.hint)
                for row_index in pc.indices_nonzero(is_candidate).to_pylist():
                    spans[row_index] += self._spans(
                        recognizer, texts[row_index].as_py()
                    )
            sorted_spans = (
                sorted(row_spans, key=lambda span: span[1]) for row_spans in spans
            )
            rows = [
                (s, _mask_spans(text.as_py(), s) if s else None)
                for text, s in zip(texts, sorted_spans)
            ]
            return pa.array(rows, _SCAN_RESULT_TYPE)

        return find_personal_data(F.make_valid_utf8("text"))

    def _spans(
        self, recognizer: Recognizer, text: str
    ) -> Iterator[tuple[str, int, int, float]]:
        context_chars = self.context_chars
        for start, end in recognizer.confirmed(text):
            context = f"{text[max(0, start - context_chars) : start]} {text[end : end + context_chars]}"
            words = set(regex.findall(r"\p{L}+", context.lower()))
            score = recognizer.score
            score += (
                0 if words.isdisjoint(recognizer.supporting.split()) else self.support
            )
            score -= 0 if words.isdisjoint(recognizer.opposing.split()) else self.doubt
            if (score := round(min(score, 1.0), 6)) >= self.threshold:
                yield recognizer.kind, start, end, score


def _mask_spans(text: str, spans: Sequence[tuple[str, int, int, float]]) -> str:
    parts, last_end = [], 0
    for kind, start, end, _ in spans:
        if start >= last_end:
            parts += [text[last_end:start], f"[{kind.upper()}]"]
        last_end = max(last_end, end)
    return "".join(parts) + text[last_end:]
