"""Personal data: find anchors with one automaton, then expand each by a local parser.

An Aho-Corasick automaton passes over the text once and reports at-signs, plus
signs, digits, address schemes and account cues. Each anchor is expanded to its
boundaries and validated where it stands, so text without anchors costs one
pass. Per kind, matches are leftmost and do not overlap; a candidate that fails
its validation is passed over as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableshift.llm.tables import column, free_name, read_table

KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("address", "account")
SPANS_TYPE = T.ArrayType(T.StructType().add("kind", T.StringType()).add("start", T.IntegerType()).add("end", T.IntegerType()))

LOCAL_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# An address that names a person's login: scheme, user, optional password, host.
LOGIN_ADDRESS = re.compile(r"[A-Za-z0-9._%+~-]+(?::[^\s/@]*)?@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*(?::[0-9]+)?(?:/[^\s<>\"]*)?")
# Characters in an IBAN of each country.
IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
        21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
        24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR",
        27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
        29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
# An IBAN: country, two check digits and the country's number of characters, in groups or not.
# Codes of other countries take up to 30 more characters. A few linking words may stand before it.
IBAN = re.compile(
    r"(?:[\s:=#.-]|is|[Nn]umber|N[or]|n[or]){0,6}((?:"
    + "|".join(
        rf"(?:{'|'.join(c for c, n in IBAN_LENGTHS.items() if n == length)})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length in sorted(set(IBAN_LENGTHS.values()))
    )
    + rf"|(?!{'|'.join(IBAN_LENGTHS)})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]){{11,30}}))(?![A-Za-z0-9])"
)

SCHEMES = ("http://", "https://", "ftp://", "sftp://", "ssh://")
ACCOUNT_CUES = ("IBAN", "iban", "Iban", "ACCOUNT", "account", "Account")


@cache
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for sign in "@+0123456789":
        found.add_word(sign, (sign if sign in "@+" else "digit", 1))
    for kind, cues in (("scheme", SCHEMES), ("cue", ACCOUNT_CUES)):
        for cue in cues:
            found.add_word(cue, (kind, len(cue)))
    found.make_automaton()
    return found


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _iban(code: str) -> bool:
    code = code.replace(" ", "")
    return 15 <= len(code) <= 34 and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def personal_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of the personal data in ``text``, by kind and then start.

    Offsets count code points; ``end`` is exclusive.
    """
    spans: dict[str, list[tuple[int, int]]] = {kind: [] for kind in (*KINDS, *ADDED_KINDS)}
    past = dict.fromkeys(spans, 0)  # where the next match of a kind may start
    sign_before = 0
    for last, (anchor, length) in _anchors().iter(text):
        at, after = last - length + 1, last + 1
        if anchor == "@":
            start = at - _local_length(text, max(past["email"], sign_before), at)
            sign_before = after
            if start < at and (domain := DOMAIN.match(text, after)):
                spans["email"].append((start, domain.end()))
                past["email"] = domain.end()
        elif anchor == "+":
            if at >= past["phone"] and (phone := PHONE.match(text, at)):
                past["phone"] = phone.end()
                if 9 <= sum(map(str.isdigit, phone[0])) <= 15:
                    spans["phone"].append(phone.span())
        elif anchor == "digit":
            if at >= past["ip"]:
                run = DOTTED.match(text, at)
                past["ip"] = run.end()
                spans["ip"] += _addresses(run[0], at)
            if at >= past["card"]:
                card = CARD.match(text, at)
                past["card"] = card.end() if card else after
                if card and len(digits := card[0].replace(" ", "").replace("-", "")) in range(13, 20) and _luhn(digits):
                    spans["card"].append(card.span())
        elif anchor == "scheme":
            if at >= past["address"] and (login := LOGIN_ADDRESS.match(text, after)):
                spans["address"].append((at, login.end()))
                past["address"] = login.end()
        elif (account := IBAN.match(text, after)) and account.start(1) >= past["account"] and _iban(account[1]):
            spans["account"].append(account.span(1))
            past["account"] = account.end(1)
    return [(kind, start, end) for kind, found in spans.items() for start, end in found]


def _local_length(text: str, lowest: int, at: int) -> int:
    """Characters just before ``at``, from ``lowest`` on, that may stand before an at-sign."""
    start = at
    while start > lowest and text[start - 1] in LOCAL_CHARS:
        start -= 1
    return at - start


def _addresses(run: str, start: int) -> Iterator[tuple[int, int]]:
    """IP addresses in a run of dotted numbers: each four numbers in turn, if none is above 255."""
    parts = run.split(".")
    for first in range(0, len(parts) - 3, 4):
        four = parts[first : first + 4]
        end = start + sum(map(len, four)) + 3
        if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in four):
            yield start, end
        start = end + 1


@F.pandas_udf(SPANS_TYPE)
def _find(texts: pd.Series) -> pd.Series:
    return texts.map(
        lambda text: [{"kind": k, "start": s, "end": e} for k, s, e in personal_spans(text)] if text else []
    )


def find_personal_data(docs: DataFrame, text_col: str = "text", spans_col: str = "spans") -> DataFrame:
    """``docs`` with an array of ``(kind, start, end)`` structs added for its personal data.

    The array is empty for a NULL or empty text. If ``docs`` already has a
    column ``spans_col``, an underscore is appended to the new name. Repeated
    rows each get their spans, and an empty table stays empty.
    """
    return docs.withColumn(free_name(docs, spans_col), _find(column(docs, text_col)))


def _joined(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in all ``documents``: counts per kind, a digest of the spans, and the spans."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs).select("doc_id", "spans")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, KINDS),
        F.sha2(_joined(F.filter("spans", lambda s: s["kind"].isin(*KINDS))), 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"),
    )
