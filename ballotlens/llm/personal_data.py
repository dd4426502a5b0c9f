"""Personal data found by anchor expansion.

One pass of an Aho-Corasick automaton over each whole text finds the anchors: at
signs, digits, plus signs before digits, URL schemes and cues such as "iban" or
"account". At each anchor a local parser expands to the boundaries of the value
and validates it. Parsers look at the text around their anchor only, so the
result does not depend on how texts are dealt to tasks.

Kinds: ``email``, ``ip``, ``card`` (Luhn), ``phone``, and, beyond these,
``url`` (a scheme with a host), ``iban`` (checked by its remainder) and
``account`` (a number after a cue).
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlens.llm.words import text_or_empty

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "url", "iban", "account")
SCHEMES = ("http://", "https://", "ftp://", "sftp://", "ssh://")
CUES = ("iban", "account", "acct", "konto", "cuenta", "compte", "passport", "ssn")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_URL_REST = re.compile(r"(?:[^\s/@\"'<>]+@)?[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*(?::[0-9]+)?(?:/[^\s\"'<>]*)?")
_IBAN = re.compile(r"[\s:#.]{0,5}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
_ACCOUNT = re.compile(r"(?: ?(?:no|nr|number|id)\b\.?)?[\s:#]{0,5}((?=[A-Za-z-]{0,4}[0-9])[A-Za-z0-9-]{6,34})(?![A-Za-z0-9])")


def anchors() -> ahocorasick.Automaton:
    """Finds every anchor; the value names what to parse and how long the anchor is."""
    found = ahocorasick.Automaton()
    found.add_word("@", ("at", 1))
    for digit in "0123456789":
        found.add_word(digit, ("digit", 1))
        found.add_word("+" + digit, ("plus", 2))
    for scheme in SCHEMES:
        found.add_word(scheme, ("scheme", len(scheme)))
    for cue in CUES:
        found.add_word(cue, ("cue", len(cue)))
    found.make_automaton()
    return found


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def valid_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return 15 <= len(compact) <= 34 and int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def find_spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, int, str]]:
    """(start, end, kind) in code points, by start and then in the order of KINDS.

    Values of one kind do not overlap: each starts at or after the end of what
    was last parsed for that kind, valid or not.
    """
    # ASCII letters only, so that positions stay those of the text.
    lowered = text if text.islower() else text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
    free = dict.fromkeys(KINDS, 0)
    spans = []
    for last, (anchor, size) in automaton.iter(lowered):
        start = last + 1 - size
        if anchor == "digit":
            in_run = start > 0 and text[start - 1] in "0123456789"
            if start >= free["ip"] and not in_run and (match := _IP.match(text, start)):
                free["ip"] = match.end()
                # Zeros may lead, also more of them than int() reads.
                parts = [part.lstrip("0") or "0" for part in match[0].split(".")]
                if all(len(part) <= 3 and int(part) <= 255 for part in parts):
                    spans.append((start, match.end(), "ip"))
            if start >= free["card"] and (match := _CARD.match(text, start)):
                free["card"] = match.end()
                digits = match[0].replace(" ", "").replace("-", "")
                if 14 <= len(digits) <= 19 and passes_luhn(digits):
                    spans.append((start, match.end(), "card"))
        elif anchor == "plus":
            if start >= free["phone"] and (match := _PHONE.match(text, start)):
                free["phone"] = match.end()
                if 10 <= sum(c in "0123456789" for c in match[0]) <= 15:
                    spans.append((start, match.end(), "phone"))
        elif anchor == "at":
            first = start
            while first > free["email"] and text[first - 1] in _LOCAL:
                first -= 1
            if first < start and (match := _DOMAIN.match(text, start + 1)):
                free["email"] = match.end()
                spans.append((first, match.end(), "email"))
        elif anchor == "scheme":
            if start >= free["url"] and (match := _URL_REST.match(text, last + 1)):
                free["url"] = match.end()
                spans.append((start, match.end(), "url"))
        elif not (start and text[start - 1].isalnum()):
            iban = _IBAN.match(text, last + 1)
            if iban and start >= free["iban"] and valid_iban(iban[1]):
                free["iban"] = iban.end()
                spans.append((*iban.span(1), "iban"))
            elif start >= free["account"] and (match := _ACCOUNT.match(text, last + 1)):
                free["account"] = match.end()
                spans.append((*match.span(1), "account"))
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[2])))


def personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for every document: spans of (start, end, kind) in code points.

    A null or empty text has no spans. Rows that repeat or have a null doc_id are
    searched like others; other columns are left out.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = anchors()
        for batch in batches:
            found = [
                [{"start": start, "end": end, "kind": kind} for start, end, kind in find_spans(text, automaton)]
                for text in batch["text"].to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, kind)], names=["doc_id", "spans"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty())
    return texts.mapInArrow(of_batches, "doc_id long, spans array<struct<start:long,end:long,kind:string>>")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts of the base kinds, a digest of their spans, and all spans as text."""
    return span_report(personal_data(docs), BASE_KINDS)


def span_report(found: DataFrame, base_kinds: tuple[str, ...]) -> DataFrame:
    """doc_id, n_<kind> for each base kind, base_sha256 and spans, from (doc_id, spans)
    with spans in order."""

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in base_kinds]
    digest = F.sha2(joined(of_kind(*base_kinds)), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, joined(F.col("spans")).alias("spans"))
