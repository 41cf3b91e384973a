"""Personal data in texts: patterns propose spans, validators confirm them, and nearby words adjust their score.

Every detector has a pattern, a check and a score for what passes it. Words that belong to the kind (such as "call" for
a telephone number) within ``CONTEXT_CHARS`` before a span raise its score. A span counts from ``THRESHOLD``. E-mail
addresses, IP addresses, card numbers and international telephone numbers reach it by themselves. National telephone
numbers and secrets, whose forms are common among other numbers and identifiers, need such a word.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .corpus import corpus_table, text_slices

THRESHOLD = 0.5
CONTEXT_CHARS = 40
CONTEXT_SCORE = 0.3
SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                  T.StructField("end", T.IntegerType()), T.StructField("score", T.DoubleType())]))


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(number: str) -> bool:
    """Check digit of payment cards: every second digit from the right counts double, less 9 above 9."""
    back = [int(d) for d in reversed(number)]
    return (sum(back[::2]) + sum(d * 2 - 9 * (d > 4) for d in back[1::2])) % 10 == 0


def mod97(account: str) -> bool:
    """Check digits of international bank accounts: country and check digits last, letters as 10 to 35, 1 modulo 97."""
    own = account.replace(" ", "")
    return 15 <= len(own) <= 34 and int("".join(str(int(c, 36)) for c in own[4:] + own[:4])) % 97 == 1


def is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def is_card(text: str) -> bool:
    own = digits(text)
    return 14 <= len(own) <= 19 and luhn(own)


def is_phone(text: str) -> bool:
    return 10 <= len(digits(text)) <= 15


def is_random(text: str) -> bool:
    """Letters and digits mixed, with few repeats: passwords and tokens rather than words, numbers or rulers."""
    return len(set(text)) >= 6 and any(map(str.isdigit, text)) and any(map(str.isalpha, text))


def matches(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    find = re.compile(pattern).finditer
    return lambda text: (m.span() for m in find(text))


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses: from each @ with a domain after it, back over the characters of a local part. Time stays
    linear in the length of a text without any @."""
    end = 0
    for m in re.finditer(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", text):
        start = m.start()
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < m.start():
            end = m.end()
            yield start, end


LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def accounts(text: str) -> Iterator[tuple[int, int]]:
    """International bank accounts. Upper-case words or numbers may follow one, so every end at a word boundary is tried,
    the longest first, and the next account may start within what was tried."""
    end = 0
    for m in re.finditer(r"[A-Z](?<!\w[A-Z])[A-Z][0-9]{2}(?=((?: ?[A-Z0-9]){11,30})\b)", text):
        start, stop = m.start(), m.end(1)
        while start >= end and stop > m.end():
            if mod97(text[start:stop]):
                end = stop
                yield start, stop
            stop = text.rfind(" ", m.end(), stop)


@dataclass(frozen=True)
class Detector:
    kind: str
    find: Callable[[str], Iterator[tuple[int, int]]]
    valid: Callable[[str], bool]
    score: float
    context: str


#: In the order in which spans with the same start are listed. Patterns begin with a character and look behind it only
#: then: so ``re`` skips to the places where that character stands, instead of trying the pattern everywhere.
DETECTORS = (
    Detector("email", emails, lambda text: True, 0.7, r"mail|contact|write"),
    Detector("ip", matches(r"[0-9](?<![0-9]{2})[0-9]*\.[0-9]+\.[0-9]+\.[0-9]+"), is_ip, 0.6, r"\bip\b|address|host|server"),
    Detector("card", matches(r"[0-9](?:[ -]?[0-9])+"), is_card, 0.7, r"card|visa|credit|pay"),
    Detector("phone", matches(r"\+[0-9][ ().0-9-]+[0-9]"), is_phone, 0.6, r"phone|call|tel|mobile|fax"),
)
#: Spans of these are reported where none of the above is.
FURTHER = (
    Detector("iban", accounts, lambda text: True, 0.7, r"iban|account|bank|konto|cuenta"),
    Detector("national_phone", matches(r"[(0-9](?<![0-9+.-][(0-9])(?:(?<=\()[0-9]{3}|(?<=[0-9])[0-9]{2})\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9]|[.-][0-9])"), is_phone, 0.3,
             r"phone|call|tel|mobile|fax"),
    Detector("access_key", matches(r"(?:A(?<!\wA)[KS]IA[A-Z0-9]{16}|g(?<!\wg)h[opsu]_[A-Za-z0-9]{36}|x(?<!\wx)ox[abp]-[A-Za-z0-9-]{10,})\b"), is_random, 0.7, r"key|token"),
    Detector("secret", matches(r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{10,}={0,2}"), is_random, 0.3,
             r"passw(?:or)?d|secret|token|credential|(?:api|access|private|auth)\W?key"),
)
CONTEXTS = {d.kind: re.compile(d.context, re.IGNORECASE) for d in DETECTORS + FURTHER}


def personal_spans(text: str | None) -> list[dict]:
    """Spans of one text by start, then kind; offsets count characters, the end is exclusive."""
    if not text:
        return []

    def scored(detector: Detector) -> Iterator[tuple[int, int, str, float]]:
        for start, end in detector.find(text):
            if detector.valid(text[start:end]):
                near = CONTEXTS[detector.kind].search(text, max(0, start - CONTEXT_CHARS), start)
                score = min(1.0, detector.score + CONTEXT_SCORE * bool(near))
                if score >= THRESHOLD:
                    yield start, end, detector.kind, round(score, 2)

    found = [s for d in DETECTORS for s in scored(d)]
    free = sorted((s[:2] for s in found), reverse=True)
    for span in sorted(s for d in FURTHER for s in scored(d)):
        while free and free[-1][1] <= span[0]:
            free.pop()
        if not free or free[-1][0] >= span[1]:
            found.append(span)
    order = {d.kind: i for i, d in enumerate(DETECTORS + FURTHER)}
    return [{"kind": k, "start": a, "end": b, "score": x} for a, b, k, x in sorted(found, key=lambda s: (s[0], order[s[2]], s[1]))]


@F.arrow_udf(SPANS)
def find_personal_data(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Spans of personal data in a text column; none in a NULL text."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
    for texts in arrays:
        yield pa.array([personal_spans(t) for part in text_slices(texts) for t in part.to_pylist()], kind)


def masked(text: str | None) -> str | None:
    """The text with each span replaced by its kind in brackets; spans that overlap are replaced as one."""
    if not text:
        return text
    out, at = [], 0
    for s in personal_spans(text):
        if s["start"] >= at:
            out += [text[at:s["start"]], f"[{s['kind'].upper()}]"]
        at = max(at, s["end"])
    return "".join([*out, text[at:]])


@F.arrow_udf(T.StringType())
def mask_personal_data(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """A text column without its personal data; NULL stays NULL."""
    for texts in arrays:
        yield pa.array([masked(t) for part in text_slices(texts) for t in part.to_pylist()], pa.string())


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = corpus_table(spark, data_dir, "documents").select("doc_id", find_personal_data(F.col("text").cast("string")).alias("found"))
    kinds = [d.kind for d in DETECTORS]

    def of_kinds(some: list[str]) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(some))

    return found.select(
        "doc_id", *[F.size(of_kinds([k])).cast("long").alias(f"n_{k}") for k in kinds],
        F.sha2(listed(of_kinds(kinds)).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"))


def mask_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with personal data masked in ``text``; ``n_chars`` follows where it is a column."""
    clean = docs.withColumn("text", mask_personal_data(F.col("text").cast("string")))
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean
