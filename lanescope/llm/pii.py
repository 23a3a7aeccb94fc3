"""PII detection and redaction using only Spark built-in functions, with no shuffle.

A regex finds candidate spans, a validator such as a checksum confirms them, and context keywords raise or lower each
span's score. The patterns use possessive quantifiers and match only from the start of a run of their characters,
so a megabyte of digits causes neither a stack overflow nor quadratic backtracking.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    flatten,
    forall,
    get,
    left,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from lanescope.llm.corpus import repartition_small_input, select_texts
from lanescope.llm.expressions import bind_once, merge_overlapping_spans, prefix_scan
from lanescope.operators.materialize import with_columns_evaluated_once

MIN_SCORE = 50
CUE_BONUS, DOUBT_PENALTY = 30, 20
CHARACTERS_BEFORE, CHARACTERS_AFTER = 40, 30

# Context keywords suggesting that a number is a non-personal identifier.
NEGATIVE_CONTEXT_PATTERN = (
    "version|release|build|commit|checksum|order|invoice|isbn|sku|serial|tracking"
)

# Maps each IBAN length to the country codes that use it.
IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FO|GL|NL",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST",
    26: "IS|TR",
    27: "FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU",
    31: "MT|SC",
    32: "LC",
}


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]+", "")


def _split_characters(text: Column) -> Column:
    return regexp_extract_all(text, lit("."), 0)


def _always_valid(_: Column) -> Column:
    return lit(True)


def is_card_number(match: Column) -> Column:
    """Check that the match has 14 to 19 digits and passes the Luhn check."""

    def luhn_term(digit: Column, index_from_right: Column) -> Column:
        weighted = digit.cast("int") * (1 + index_from_right % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    digits = _extract_digits(match)
    checksum = aggregate(
        transform(_split_characters(reverse(digits)), luhn_term),
        lit(0),
        lambda acc, x: acc + x,
    )
    return when(F.length(digits).between(14, 19), checksum % 10 == 0).otherwise(False)


def is_iban(match: Column) -> Column:
    """Apply the ISO 13616 mod-97 check: with the first four characters moved to the end, the remainder must be 1."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    rotated = regexp_replace(replace(match, lit(" ")), "^(.{4})(.*)$", "$2$1")
    return aggregate(_split_characters(rotated), lit(0), update_remainder) == 1


def is_ip_address(match: Column) -> Column:
    """Check that every octet is at most 255."""
    return forall(
        split(match, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def is_phone_number(match: Column) -> Column:
    """Check that the match has 10 to 15 digits."""
    return F.length(_extract_digits(match)).between(10, 15)


def is_social_security_number(match: Column) -> Column:
    """Reject area, group and serial numbers that are never issued."""
    return ~match.rlike("^(000|666|9)|-00-|0000$")


@dataclass(frozen=True)
class Detector:
    """Detection rule for one type of PII.

    Matches of ``pattern`` are leftmost and non-overlapping; a match that fails the ``validator`` is dropped without
    a retry. ``score`` is the base confidence from 0 to 100, boosted when a context keyword from ``cues`` is nearby.
    ``trigger`` is a cheap prefilter regex: ``pattern`` only runs on texts that match it.
    """

    kind: str
    pattern: str
    score: int
    cues: str
    validator: Callable[[Column], Column] = _always_valid
    trigger: str = "[0-9]"


_PHONE_CONTEXT_PATTERN = (
    "phone|telephone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono"
)
_IBAN_PATTERN = "|".join(
    f"(?:{codes})(?: ?[A-Z0-9]){{{length - 2}}}"
    for length, codes in IBAN_COUNTRIES_BY_LENGTH.items()
)

# These types are identified by format alone: they reach MIN_SCORE even with the negative-context penalty.
CORE_DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        70,
        "e-?mail|mailto|contact|courriel|correo",
        trigger="@",
    ),
    Detector(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        70,
        "ip|address|host|client|server",
        is_ip_address,
    ),
    Detector(
        "card",
        "[0-9](?:[ -]?[0-9])++",
        70,
        "card|credit|visa|mastercard|amex|carte|tarjeta",
        is_card_number,
    ),
    Detector(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", 70, _PHONE_CONTEXT_PATTERN, is_phone_number
    ),
)

# Detectors with a base score below MIN_SCORE only report matches that are near a context keyword.
DETECTORS = (
    *CORE_DETECTORS,
    Detector(
        "iban",
        rf"(?=[A-Z]{{2}}[0-9]{{2}})\b(?:{_IBAN_PATTERN})\b",
        70,
        "iban|account|bank|konto",
        is_iban,
    ),
    Detector(
        "ssn",
        r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
        40,
        "ssn|social security",
        is_social_security_number,
    ),
    Detector(
        "local_phone",
        r"(?<![\w+)-]|\d[ .])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}\b",
        40,
        _PHONE_CONTEXT_PATTERN,
    ),
    Detector(
        "access_key",
        r"\b(?:AKIA[A-Z0-9]{16}|ghp_[A-Za-z0-9]{36})\b",
        70,
        "key|token",
        trigger="AKIA|ghp_",
    ),
    Detector(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+\d)[\w-]{24,}+",
        30,
        "key|apikey|token|secret|password|bearer",
    ),
)


def detect_pii_spans(
    text: Column, detectors: Sequence[Detector] = DETECTORS, min_score: int = MIN_SCORE
) -> Column:
    """Return the PII spans in a text, sorted by start offset, then detector. Spans of different kinds may overlap.

    Each span has a ``kind``, a ``score``, zero-based code point offsets ``start`` and ``end``, and UTF-8 offsets
    ``byte_start`` and ``byte_end``. End offsets are exclusive. A null or empty text has no spans.
    """
    triggers = sorted({detector.trigger for detector in detectors})

    def split_per_detector(trigger_flags: Column) -> Column:
        splits = [
            when(
                trigger_flags[triggers.index(detector.trigger)],
                _split_on_matches(text, detector.pattern, index),
            )
            for index, detector in enumerate(detectors)
        ]
        return F.filter(array(*splits), lambda cut: cut.isNotNull())

    splits = bind_once(
        array(*[text.rlike(trigger) for trigger in triggers]), split_per_detector
    )
    scored = transform(
        flatten(transform(splits, _build_candidates)),
        lambda candidate: _score_candidate(candidate, detectors),
    )
    accepted = sort_array(F.filter(scored, lambda span: span["score"] >= min_score))
    return transform(accepted, lambda span: span.dropFields("detector"))


def _split_on_matches(text: Column, pattern: str, detector_index: int) -> Column:
    """Split the text into pattern matches and the gaps around them. Return null if nothing matches."""

    def with_gaps(matches: Column) -> Column:
        gaps = split(text, pattern).alias("gaps")
        return when(
            size(matches) > 0,
            struct(
                lit(detector_index).alias("detector"), matches.alias("matches"), gaps
            ),
        )

    return bind_once(regexp_extract_all(text, lit(pattern), 0), with_gaps)


def _build_candidates(cut: Column) -> Column:
    """Return each match with its context and end offsets, computed as a prefix sum of gap and match lengths."""
    matches, gaps = cut["matches"], cut["gaps"]

    def end_offsets(length_fn: Callable[[Column], Column]) -> Column:
        return prefix_scan(
            transform(matches, lambda match, i: length_fn(gaps[i]) + length_fn(match)),
            operator.add,
        )

    def build_candidate(ends: Column, i: Column) -> Column:
        before = right(gaps[i], lit(CHARACTERS_BEFORE))
        after = left(gaps[i + 1], lit(CHARACTERS_AFTER))
        return struct(
            cut["detector"].alias("detector"),
            matches[i].alias("match"),
            concat_ws(" ", before, after).alias("context"),
            ends[0].alias("end"),
            ends[1].alias("byte_end"),
        )

    return transform(
        zip_with(
            end_offsets(F.length), end_offsets(octet_length), lambda a, b: array(a, b)
        ),
        build_candidate,
    )


def _score_candidate(candidate: Column, detectors: Sequence[Detector]) -> Column:
    """Convert a candidate to a scored span. The score is null if validation fails."""
    match = candidate["match"]
    detector_index = candidate["detector"]

    def context_contains(keywords: str) -> Column:
        return (
            candidate["context"]
            .rlike(rf"(?iu)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})")
            .cast("int")
        )

    scores = [
        when(
            detector_index == i,
            when(
                detector.validator(match),
                detector.score + CUE_BONUS * context_contains(detector.cues),
            ),
        )
        for i, detector in enumerate(detectors)
    ]
    return struct(
        (candidate["end"] - F.length(match)).alias("start"),
        detector_index.alias("detector"),
        candidate["end"].alias("end"),
        lit([detector.kind for detector in detectors])[detector_index].alias("kind"),
        (
            coalesce(*scores)
            - DOUBT_PENALTY * context_contains(NEGATIVE_CONTEXT_PATTERN)
        ).alias("score"),
        (candidate["byte_end"] - octet_length(match)).alias("byte_start"),
        candidate["byte_end"].alias("byte_end"),
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. A text without spans is unchanged, and null
    stays null.
    """

    def to_byte_span(span: Column) -> Column:
        placeholder = concat(lit("["), upper(span["kind"]), lit("]")).alias(
            "placeholder"
        )
        return struct(
            span["byte_start"].alias("start"),
            span["byte_end"].alias("end"),
            placeholder,
        )

    # Slice by byte offset, which takes constant time; locating a code point requires scanning from the start.
    def replace_spans(data: Column, byte_spans: Column) -> Column:
        def text_before(span_index: Column, end: Column) -> Column:
            start = coalesce(get(byte_spans, span_index - 1)["end"], lit(0))
            return substring(data, start + 1, end - start).cast("string")

        segments = transform(
            byte_spans,
            lambda span, i: concat(text_before(i, span["start"]), span["placeholder"]),
        )
        return concat(
            array_join(segments, ""), text_before(size(byte_spans), F.length(data))
        )

    merged = merge_overlapping_spans(transform(spans, to_byte_span))
    return bind_once(
        text.cast("binary"),
        lambda data: bind_once(
            merged, lambda byte_spans: replace_spans(data, byte_spans)
        ),
    )


def find_pii(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    min_score: int = MIN_SCORE,
) -> DataFrame:
    """Return ``doc_id`` and a ``spans`` column computed by :func:`detect_pii_spans` for every row.

    Rows are processed independently, so null and duplicate IDs pass through. Other columns are ignored.
    """
    return with_columns_evaluated_once(
        select_texts(docs), spans=detect_pii_spans(col("text"), detectors, min_score)
    ).drop("text")


def redact_pii(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    min_score: int = MIN_SCORE,
) -> DataFrame:
    """Redact PII in the ``text`` column with :func:`redact_spans`, preserving all rows and columns."""
    valid_text = make_valid_utf8(col("text").cast("string"))
    return repartition_small_input(docs).withColumn(
        "text",
        bind_once(
            valid_text,
            lambda t: redact_spans(t, detect_pii_spans(t, detectors, min_score)),
        ),
    )
