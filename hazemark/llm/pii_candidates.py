"""Generate candidate PII spans and extract their format and context features.

The generators favour recall and their spans may overlap; the model filters out false positives. All
patterns run in linear time and without recursion, even on arbitrarily long runs of letters or digits.
"""

from collections.abc import Callable
from operator import add
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    conv,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
)

from hazemark.llm.arrays import let, prefix_scan

FORMAT_VERIFIED_KINDS = ("email", "ip", "card", "phone")
KINDS = (*FORMAT_VERIFIED_KINDS, "iban", "ssn", "birthdate")

# Context keywords preceding a match: `CUES` suggest a PII kind, `NEGATIVE_CUES` suggest a non-PII number.
CUES = {
    "email": ("email", "e-mail", "mail", "write to", "contact", "courriel", "correo"),
    "ip": ("ip", "ipv6", "address", "client", "host", "login from"),
    "card": ("card", "visa", "mastercard", "amex", "kreditkarte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "telephone",
        "call",
        "mobile",
        "cell",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "ssn": ("ssn", "social security", "taxpayer"),
    "birthdate": (
        "born",
        "birth",
        "birthday",
        "dob",
        "geboren",
        "naissance",
        "nacimiento",
    ),
}
NEGATIVE_CUES = (
    "order",
    "invoice",
    "serial",
    "isbn",
    "version",
    "build",
    "tracking",
    "ticket",
    "sku",
    "total",
    "checksum",
    "part",
)

_CONTEXT_CHARACTERS = 32


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    terms = transform(regexp_extract_all(reverse(value), lit("[0-9]"), 0), weight_digit)
    return aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0


def passes_iban_check(value: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = regexp_replace(value, "^(.{4})(.*)", "$2$1")
    return (
        aggregate(
            regexp_extract_all(rotated, lit("[A-Z0-9]"), 0), lit(0), update_remainder
        )
        == 1
    )


def _is_long_card(value: Column) -> Column:
    return length(_extract_digits(value)).between(16, 19) & passes_luhn(value)


def _has_phone_length(value: Column) -> Column:
    return length(_extract_digits(value)).between(8, 15)


def _regex_validator(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(pattern)


class CandidateGenerator(NamedTuple):
    """Generates candidates matching `pattern`. `needs` is a prefilter: a character class present in every match.

    `is_valid` applies format-specific validation. If `proves` is set, valid matches are accepted without the model.
    """

    kind: str
    needs: str
    pattern: str
    is_valid: Callable[[Column], Column]
    proves: bool = False


_SPELLED_AT, _SPELLED_DOT = (rf" ?[\[({{]{word}[\])}}] ?" for word in ("at", "dot"))

CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        "[@]",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _regex_validator("@"),
        proves=True,
    ),
    CandidateGenerator(
        "ip",
        "[0-9]",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _regex_validator(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})(?:\.|$)){4}$"),
        proves=True,
    ),
    CandidateGenerator(
        "card", "[0-9]", r"[0-9](?:[\x20-]?+[0-9])++", _is_long_card, proves=True
    ),
    CandidateGenerator(
        "phone", "[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", _has_phone_length, proves=True
    ),
    CandidateGenerator(
        "email",
        r"[ \[({]",
        rf"(?i)(?<![\w.+-])[\w.+-]++(?:{_SPELLED_AT}| at | @ )[\w-]++(?:(?:{_SPELLED_DOT}| dot |\.)[\w-]++)++",
        _regex_validator(rf"(?i){_SPELLED_AT}|{_SPELLED_DOT}| dot | @ "),
    ),
    CandidateGenerator(
        "ip",
        "[:]",
        r"(?i)(?<![\w:])[0-9a-f]{1,4}+(?::[0-9a-f]{0,4}+){2,7}+(?![\w:])",
        _regex_validator(r"^[^:]+(?::[^:]+){7}$|^[23f][^:]{3}(?::[^:]+)*:(?::[^:]+)+$"),
    ),
    CandidateGenerator(
        "card",
        "[0-9]",
        r"[0-9](?<![0-9]{2})[0-9]{3}([ .-]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{1,4}|[0-9]{6}\1[0-9]{4,5})(?![0-9])",
        passes_luhn,
    ),
    CandidateGenerator(
        "phone",
        "[0-9]",
        r"[+(0-9](?<![0-9].)[0-9 ()./-]{5,18}[0-9](?![0-9])",
        _has_phone_length,
    ),
    CandidateGenerator(
        "phone",
        "[0-9]",
        r"(?=[+(0-9])(?<![0-9])(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9])",
        _has_phone_length,
    ),
    CandidateGenerator(
        "iban",
        "[0-9]",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        passes_iban_check,
    ),
    CandidateGenerator(
        "ssn",
        "[0-9]",
        r"[0-9](?<![0-9]{2})[0-9]{2}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])",
        _regex_validator(
            r"^(?!000|666|9)[0-9]{3}.??(?!00)[0-9]{2}.??(?!0000)[0-9]{4}$"
        ),
    ),
    CandidateGenerator(
        "birthdate",
        "[0-9]",
        r"[0-9](?<![0-9]{2})[0-9]{0,3}([./-])[0-9]{1,2}\1[0-9]{2,4}(?![0-9])",
        _regex_validator(r"^(?:19|20)[0-9]{2}|(?:19|20)[0-9]{2}$"),
    ),
)


def candidates(text: Column) -> Column:
    """Return all candidates in non-null text as structs of `kind`, `start`, `end`, `certain` and numeric `features`."""
    matches_by_prefilter: dict[str, list[Column]] = {}
    for generator_id, generator in enumerate(CANDIDATE_GENERATORS):
        matches_by_prefilter.setdefault(generator.needs, []).append(
            _find_matches(text, generator, generator_id)
        )
    match_arrays = [
        when(text.rlike(prefilter), concat(*matches)).otherwise(array())
        for prefilter, matches in matches_by_prefilter.items()
    ]
    return transform(concat(*match_arrays), _build_candidate)


def _find_matches(
    text: Column, generator: CandidateGenerator, generator_id: int
) -> Column:
    """Return a generator's matches with their context. Offsets are prefix sums of the match and gap lengths."""

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, index: Column) -> Column:
            value = values[index]
            left_context = substring(
                gaps[index], -_CONTEXT_CHARACTERS, _CONTEXT_CHARACTERS
            )
            return struct(
                lit(generator_id).alias("generator"),
                value.alias("value"),
                end.alias("end"),
                generator.is_valid(value).alias("valid"),
                lower(left_context).alias("before"),
                substring(gaps[index + 1], 1, _CONTEXT_CHARACTERS).alias("after"),
            )

        segment_lengths = transform(
            values, lambda value, index: length(gaps[index]) + length(value)
        )
        return transform(prefix_scan(segment_lengths, add), build_match)

    def locate_if_nonempty(values: Column) -> Column:
        matches = let(
            split(text, generator.pattern), lambda gaps: locate_matches(values, gaps)
        )
        return when(size(values) > 0, matches).otherwise(array())

    return let(regexp_extract_all(text, lit(generator.pattern), 0), locate_if_nonempty)


def _build_candidate(match: Column) -> Column:
    value = match.value
    left_context = match.before
    right_context = match.after
    generator_id = match.generator
    kind = lit([generator.kind for generator in CANDIDATE_GENERATORS])[generator_id]

    def is_preceded_by(cues: tuple[str, ...]) -> Column:
        return left_context.rlike(rf"(?U)\b(?:{'|'.join(cues)})\b")

    has_cue = coalesce(
        *[when(kind == name, is_preceded_by(cues)) for name, cues in CUES.items()]
    )
    features = [
        *[generator_id == index for index in range(len(CANDIDATE_GENERATORS))],
        match.valid,
        length(value),
        length(_extract_digits(value)),
        regexp_count(value, lit("[0-9]+")),
        length(regexp_extract(reverse(value), "^[0-9]*", 0)),
        value.startswith("+"),
        value.rlike(r"^\(?0"),
        value.rlike("^[3-6]"),
        value.rlike(r"\([0-9]{2,5}\)"),
        value.contains("."),
        value.contains("-"),
        value.contains(" "),
        left_context.rlike(r"(?:[\p{L}\p{N}_]|[\p{L}\p{N}][-/]|[0-9][.,])\z"),
        right_context.rlike(r"^(?:[\p{L}\p{N}_]|[-/.,][0-9])"),
        has_cue,
        is_preceded_by(NEGATIVE_CUES),
    ]
    return struct(
        kind.alias("kind"),
        (match.end - length(value)).cast("bigint").alias("start"),
        match.end.cast("bigint").alias("end"),
        (
            match.valid
            & lit([generator.proves for generator in CANDIDATE_GENERATORS])[
                generator_id
            ]
        ).alias("certain"),
        array(*[feature.cast("int") for feature in features]).alias("features"),
    )
