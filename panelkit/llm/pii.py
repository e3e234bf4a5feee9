"""Replaces personal data by keyed surrogates of the same kind and form.

Detected are e-mail addresses, telephone, card, bank account and social security numbers, IP addresses,
secrets in assignments, access keys with a known beginning, and names after a form of address. Every entity has a canonical form
(digits only, lower case), so its mentions share one surrogate in the whole corpus, however each is
written. Given and family names are entities of their own: once a form of address has told a name, each
of its parts is replaced wherever it stands in the document, so "Mr. John Smith", "Mr. Smith" and "Smith" stay one person. The surrogate is drawn by a keyed hash, keeps the kind's structure (a card number's
check digit, a name's gender and script) and is laid into the format of each mention.

Distinct entities must stay distinct: all draws are compared with each other and with
the entities found in the corpus, and those that collide draw again until none does.

Only entities are gathered and joined. Documents in which a cheap test finds nothing pass
through untouched, without a shuffle.

Rules for odd input: null texts stay null and empty ones empty. Repeated rows get equal
results. A null ``doc_id`` is allowed. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import hmac
import ipaddress
import re
from collections.abc import Callable, Iterator
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.llm.storage import stored
from panelkit.session import table_path

#: Forms of address, with the gender they tell (n: none).
TITLES = {"Dr": "n", "Prof": "n", "Mr": "m", "Herr": "m", "Monsieur": "m", "Señor": "m", "Господин": "m", "Mrs": "f", "Ms": "f", "Miss": "f", "Frau": "f", "Madame": "f", "Señora": "f", "Госпожа": "f"}
FIRST_NAMES = {
    ("latin", "m"): ("Adam", "Boris", "Carl", "David", "Emil", "Felix", "Hugo", "Ivan", "Jonas", "Leon", "Martin", "Oscar"),
    ("latin", "f"): ("Alice", "Bella", "Clara", "Diana", "Emma", "Flora", "Greta", "Irene", "Julia", "Laura", "Maria", "Nora"),
    ("latin", "n"): ("Alex", "Andrea", "Charlie", "Chris", "Kim", "Luca", "Noel", "Robin", "Sam", "Toni"),
    ("cyrillic", "n"): ("Валя", "Женя", "Саша", "Слава", "Шура"),
    ("cyrillic", "m"): ("Антон", "Борис", "Виктор", "Глеб", "Денис", "Егор", "Иван", "Лев", "Максим", "Олег"),
    ("cyrillic", "f"): ("Алина", "Вера", "Дарья", "Елена", "Ирина", "Лидия", "Мария", "Нина", "Ольга", "Софья"),
}
SYLLABLES = {"latin": ("ba", "do", "fe", "gi", "ku", "la", "mo", "ne", "pi", "ra", "su", "to", "va", "we", "zo", "lin"), "cyrillic": ("ба", "до", "фе", "ги", "ку", "ла", "мо", "не", "пи", "ра", "су", "то", "ва", "ви", "зо", "лин")}
#: Offices that follow a form of address like a name; elsewhere in the document they are plain words.
OFFICES = {"president", "speaker", "chairman", "secretary", "minister", "justice", "mayor", "doktor", "professor", "präsident", "президент", "министр"}
#: Up to this many signs that are neither letters nor digits may stand between the groups of a number, but none that ends a clause.
GAP = r"(?:(?!\.\s)[^\w\n,;!?]){0,6}"
#: Ten digits, written without the country code or with a bare 1.
NORTH_AMERICAN = r"(?:1[ .-])?(?:\(\d{3}\) ?|[2-9]\d\d[ .-])\d{3}[ .-]\d{4}"
PHONES = (
    rf"\+1{GAP}\d{{3}}{GAP}\d{{3}}{GAP}\d{{4}}",
    rf"\+\d{{1,3}}{GAP}\d{{2,4}}{GAP}\d{{3,4}}(?:{GAP}\d{{2,4}}){{1,2}}",
    NORTH_AMERICAN,
    r"8[ -]?\(?\d{3}\)?[ -]?\d{3}-\d\d-\d\d",
    # An area code that begins with 0; nine digits at least, and no date.
    r"(?!\d\d[ /-]\d\d[ /-]\d{4}(?!\d))(?=\(?0(?:[ ()/-]{0,3}\d){8})\(?0\d{1,4}\)?(?: ?[/-] ?| )\d{2,8}(?:[ -]\d{2,4}){0,3}",
)
#: Country calling codes: those of one and two digits; all others have three.
CALLING_CODE = re.compile(r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}")
#: How access keys of widely used services begin.
KEY_SIGNS = ("AKIA", "ASIA", "ghp_", "gho_", "github_pat_", "sk-", "xoxb-", "xoxp-")
#: A word; a capital letter and an apostrophe may begin it.
NAME = r"(?:[^\W\d_a-zа-я]['’])?[^\W\d_]+"
CAPITALISED = r"[^\W\d_a-zа-я](?:['’][^\W\d_])?[^\W\d_]+"
PATTERNS = {
    "email": r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+",
    "secret": r"(?i:\b(?:token|secret|password|passwd|api[_-]?key|access[_-]?key)\b)\W{1,12}(?P<secret_value>[A-Za-z0-9_/+-]{12,})",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)",
    "ipv6": r"(?<![\w:.])(?:[0-9A-Fa-f]{1,4}:){2,7}(?::?[0-9A-Fa-f]{1,4}){1,6}(?![\w:])",
    "key": rf"(?<![\w-])(?:{'|'.join(KEY_SIGNS)})[A-Za-z0-9_-]{{16,}}",
    "iban": r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "ssn": r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])",
    "card": r"(?<!\w)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3})(?!\w)",
    "phone": rf"(?<![\w.,/-])(?=[+(\d])(?:{'|'.join(PHONES)})(?!\w)|(?<!\w)(?=\+)(?:{'|'.join(PHONES[:2])})(?!\w)",
    "name": rf"\b(?P<title>{'|'.join(TITLES)})\.? (?P<full_name>{CAPITALISED}(?: {CAPITALISED})?)",
}
ENTITY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
#: A text without any of these holds no entity: signs, words in any case, forms of address, or digits in this form.
SIGNS, SECRET_WORDS = ("@", "+", "::", *KEY_SIGNS), ("token", "secret", "passw", "key")
DIGITS = r"\p{Nd}(?:\p{Nd}{3}|\.\p{Nd}{1,3}\.\p{Nd}|[ ()/-]{1,3}\p{Nd}{2,3}[ -]\p{Nd}{2})|(?:[0-9A-Fa-f]{1,4}:){7}"
WORD = re.compile(NAME)
Found = tuple[int, int, str, str]


def detect(text: str | None) -> Iterator[Found]:
    """(start, end, kind, canonical form) of each entity in order."""
    found: list[Found] = []
    titled: list[tuple[str, list[re.Match]]] = []
    for m in ENTITY.finditer(text or ""):
        kind = m.lastgroup if m.lastgroup in PATTERNS else next(k for k in PATTERNS if m.group(k) is not None)
        if kind == "name":
            titled.append((TITLES[m.group("title")], list(WORD.finditer(text, *m.span("full_name")))))
            continue
        start, end = m.span("secret_value" if kind == "secret" else kind)
        value = text[start:end]
        if kind in ("card", "phone", "ssn"):
            digits = "".join(str(int(c)) for c in value if c.isdecimal())
            value = "1" + digits if kind == "phone" and len(digits) == 10 and re.fullmatch(NORTH_AMERICAN, value) else digits
        elif kind == "iban":
            value = value.replace(" ", "")
        elif kind == "ipv6":
            try:
                value = ipaddress.IPv6Address(value).exploded
            except ValueError:
                continue  # a time of day, for example
        elif kind == "email":
            value = value.lower()
        found.append((start, end, kind, value))
    return iter(sorted(found + _names(text, titled, found)) if titled else found)


def _names(text: str, titled: list[tuple[str, list[re.Match]]], others: list[Found]) -> list[Found]:
    """All mentions of the names that follow a form of address, outside the other entities."""
    parts: dict[str, tuple[str, str]] = {}
    for gender, words in titled:
        for word in words[:-1]:
            parts[word.group().lower()] = "given", f"{gender}:{word.group().lower()}"
    for _, words in titled:
        if len(words) > 1 or words[0].group().lower() not in parts:
            parts[words[-1].group().lower()] = "family", words[-1].group().lower()
    after_title = {w.start() for _, words in titled for w in words}
    mentions, at = [], 0
    for start, end, *_ in [*others, (len(text), len(text))]:
        for word in WORD.finditer(text, at, start):
            name = word.group().lower()
            if name in parts and word.group()[0].isupper() and (name not in OFFICES or word.start() in after_title):
                mentions.append((*word.span(), *parts[name]))
        at = end
    return mentions


def _digits(seed: int, count: int) -> str:
    return str(seed % 10**count).zfill(count)


def luhn_sum(digits: str) -> int:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10


def iban_rest(account: str) -> int:
    """1 for a valid international bank account number."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97


def surrogate(kind: str, entity: str, key: bytes, attempt: int = 0) -> str:
    """The keyed replacement of a canonical form, itself canonical."""
    seed = int.from_bytes(hmac.new(key, f"{kind}\0{attempt}\0{entity}".encode(), hashlib.sha512).digest(), "big")
    if kind == "card":  # same first digit and length, and valid if the original is
        body = entity[0] + _digits(seed, len(entity) - 2)
        return body + str((10 - luhn_sum(body + "0") + luhn_sum(entity)) % 10)
    if kind == "phone":
        code = CALLING_CODE.match(entity).group() if entity[0] != "0" else "0"  # the country code or trunk prefix stays
        own = _digits(seed, len(entity) - len(code))
        if code == "1" and len(own) == 10:  # neither area nor exchange begins with 0 or 1
            own = f"{2 + int(own[0]) % 8}{own[1:3]}{2 + int(own[3]) % 8}{own[4:]}"
        return code + own
    if kind == "ssn":
        return f"{1 + seed % 665:03}{1 + (seed >> 16) % 99:02}{1 + (seed >> 32) % 9999:04}"
    if kind == "ipv6":  # within the range for documentation
        return ipaddress.IPv6Address((0x20010DB8 << 96) + seed % 2**96).exploded
    if kind == "iban":
        draws = hashlib.shake_256(seed.to_bytes(64, "big")).digest(len(entity))
        body = "".join(_like(c, d) for c, d in zip(entity[4:], draws, strict=False))
        return f"{entity[:2]}{98 - iban_rest(entity[:2] + '00' + body):02}{body}"
    if kind == "key":
        kept = next(s for s in KEY_SIGNS if entity.startswith(s))
        draws = hashlib.shake_256(seed.to_bytes(64, "big")).digest(len(entity))
        return kept + "".join(map(_like, entity[len(kept) :], draws))
    if kind == "ip":
        return ".".join(str(1 + (seed >> 16 * i) % 254) for i in range(4))
    if kind == "secret":
        signs = next((s for s in ("0123456789abcdef", "0123456789ABCDEF") if set(entity) <= set(s)), None)
        draws = hashlib.shake_256(seed.to_bytes(64, "big")).digest(len(entity))
        return "".join(signs[d % 16] if signs else _like(c, d) for c, d in zip(entity, draws, strict=True))
    if kind == "email":
        name = "".join(SYLLABLES["latin"][(seed >> 4 * i) % 16] for i in range(6))
        return f"{name}.{_digits(seed >> 64, 4)}@example.{('com', 'org', 'net')[(seed >> 32) % 3]}"
    script = "cyrillic" if re.search("[а-яё]", entity) else "latin"
    if kind == "family":
        return "".join(SYLLABLES[script][(seed >> 4 * i) % 16] for i in range(4 + attempt))
    first = FIRST_NAMES[script, entity[0]]
    # The list is short, so names drawn again get an ending of their own.
    ending = "".join(SYLLABLES[script][(seed >> 4 * i) % 16] for i in range(attempt and 1 + attempt))
    return f"{entity[:2]}{first[(seed >> 128) % len(first)].lower()}{ending}"


def _like(sign: str, draw: int) -> str:
    if sign.isdigit():
        return str(draw % 10)
    return chr(ord("A" if sign.isupper() else "a") + draw % 26) if sign.isalpha() else sign


def in_format(kind: str, mention: str, replacement: str) -> str:
    """Lay a canonical surrogate into the format of a mention."""
    if kind in ("card", "phone", "ssn"):
        digits = iter(replacement[-sum(c.isdecimal() for c in mention) :])  # a mention may leave out the country code
        return "".join(chr(ord(c) - int(c) + int(next(digits))) if c.isdecimal() else c for c in mention)  # in the mention's own script
    if kind == "iban":
        signs = iter(replacement)
        return "".join(c if c == " " else next(signs) for c in mention)
    if kind == "ipv6":
        return ipaddress.IPv6Address(replacement).compressed
    if kind in ("given", "family"):
        replacement = replacement.split(":")[-1].capitalize()
    return replacement.upper() if kind in ("email", "given", "family") and mention.isupper() else replacement


def replace(text: str | None, find: Callable[[str, str], str]) -> str | None:
    if text is None:
        return None
    parts, at = [], 0
    for start, end, kind, entity in detect(text):
        parts += [text[at:start], in_format(kind, text[start:end], find(kind, entity))]
        at = end
    return "".join([*parts, text[at:]])


def entities(docs: DataFrame) -> DataFrame:
    """``(row, kind, entity)``: the distinct entities of each document, ``row`` being the hash of its text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(row, *found) for row, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True) for found in {f[2:] for f in detect(text)}]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["row", "kind", "entity"])

    return docs.select(F.xxhash64("text"), "text").mapInArrow(run, "row long, kind string, entity string")


def assign(found: DataFrame, key: bytes) -> DataFrame:
    """One surrogate for each distinct entity; no two alike, and none that is itself an entity of the corpus."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds, names, attempts = (batch.column(i).to_pylist() for i in range(3))
            drawn = [surrogate(k, e, key, a) for k, e, a in zip(kinds, names, attempts, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(drawn, pa.string())], ["kind", "entity", "attempt", "surrogate"])

    distinct = stored(found.select("kind", "entity").distinct(), "entities")
    open_, settled = distinct.withColumn("attempt", F.lit(0)), None
    while True:
        drawn = open_.mapInArrow(draw, "kind string, entity string, attempt int, surrogate string")
        drawn = drawn.withColumn("settled", F.lit(False)) if settled is None else drawn.withColumn("settled", F.lit(False)).unionByName(settled)
        real = distinct.select("kind", F.col("entity").alias("surrogate"), F.lit(True).alias("real"))
        # Of equal draws the one settled before stays, or else the smallest entity.
        first = drawn.groupBy("kind", "surrogate").agg(F.min(F.struct(~F.col("settled"), "entity"))["entity"].alias("owner"))
        checked = drawn.join(first, ["kind", "surrogate"]).join(real, ["kind", "surrogate"], "left")
        checked = stored(checked.select("kind", "entity", "attempt", "surrogate", (F.col("real").isNull() & (F.col("owner") == F.col("entity"))).alias("settled")), "surrogates")
        settled, open_ = checked.where("settled"), checked.where("not settled").select("kind", "entity", (F.col("attempt") + 1).alias("attempt"))
        if open_.isEmpty():
            return settled.select("kind", "entity", "surrogate")


def may_hold_entity(text: Column) -> Column:
    """False only for texts in which ``detect`` finds nothing; plain substring searches come first, as they cost least."""
    # The one-element array lets Spark lower the text once for all the words.
    secret = F.exists(F.array(F.lower(text)), lambda lowered: reduce(or_, [lowered.contains(w) for w in SECRET_WORDS]))
    return F.coalesce(reduce(or_, [text.contains(s) for s in (*SIGNS, *TITLES)]) | text.rlike(DIGITS) | secret, F.lit(False))


def with_surrogates(docs: DataFrame, key: bytes) -> DataFrame:
    """The documents with every detected entity replaced, in their own columns."""
    has_hint = may_hold_entity(F.col("text"))
    found = stored(entities(docs.where(has_hint)), "mentions")
    mapping = found.distinct().join(assign(found, key), ["kind", "entity"])
    # A text's entities are as many as its length allows, so one row holds them.
    by_row = stored(mapping.groupBy("row").agg(F.collect_list(F.struct("kind", "entity", "surrogate")).alias("mapping")), "surrogates-by-text")

    @F.pandas_udf(T.StringType())
    def rewrite(texts, mappings):
        out = []
        for text, rows in zip(texts, mappings, strict=True):
            known = {(r["kind"], r["entity"]): r["surrogate"] for r in rows}
            out.append(replace(text, lambda kind, entity, known=known: known[kind, entity]))
        return type(texts)(out, dtype=object)

    touched = docs.where(has_hint).select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.xxhash64("text").alias("row"))
    joined = touched.join(by_row, "row", "left")
    text = F.when(F.col("mapping").isNull(), F.col("doc.text")).otherwise(rewrite(F.col("doc.text"), F.coalesce("mapping", F.array().cast(by_row.schema["mapping"].dataType))))
    changed = joined.select(*[(text if c == "text" else F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])
    return docs.where(~has_hint).unionAll(changed)


def pseudonymous_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus with its personal data replaced; the key here is for trial runs."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return with_surrogates(docs, b"trial key").select("doc_id", "text")
