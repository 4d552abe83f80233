"""Replacement of personal data and secrets by keyed surrogates of the same form.

Found are e-mail addresses, phone and card numbers, IPv4 addresses, IBANs, social-security
numbers, passwords and tokens after their name, access keys, and people's names after a title.
A surrogate keeps length, punctuation, letter case and script; names keep their gender,
as far as the title tells it.

A name after a title goes on over initials, particles such as "van" and all further capitalised
words, up to a word that is never part of a name ("The").  Each of its words is then replaced wherever the
document has it, with or without a title, by the same surrogate.  Initials and particles stay.

The same value gets the same surrogate in every document, drawn from a hash with
the secret ``key``.  Surrogates of all distinct values are checked together: two
values never share one, and none is a value that occurs itself.  Whichever fails is drawn again,
and grows by a character after every ``SAME_LENGTH`` attempts, so that short forms do not run out.
"""

from __future__ import annotations

import hashlib
import re
import secrets
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationpulse.config import ensure_checkpoint_dir
from stationpulse.sources.tables import read_table

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_CAPITAL = f"[{''.join(c for c in map(chr, range(0x530)) if c.isupper())}]"
_MALE = ("Mr", "Herr", "Monsieur", "Señor", "Sr", "г-н")
_FEMALE = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "г-жа")
_OTHER = ("Dr", "Prof")
_TITLE = rf"(?:{'|'.join(_MALE + _FEMALE + _OTHER)})(?!\w)\.?[ \u00a0]"
#: Capitalised in headings and at the start of sentences, but hardly ever part of a name. They end a name, except right after a title.
_NO_NAME = (
    "The|And|Or|But|If|Of|On|In|At|By|For|From|With|About|As|Is|Was|Are|Were|Has|Had|Have|He|She|It|We|You|They|His|Her|Their|Our|"
    "This|That|These|Those|Who|What|When|Where|Why|How|Not|Der|Die|Ein|Eine|Und|Oder|Ist|War|Hat|Mit|Er|Sie|Es|Wir|Ich|"
    "Les|Une|Et|Est|Il|Elle|Dans|Pour|Avec|Los|Las|Una|Para|Por|И|В|На|Он|Она|Не|Что|Это")
#: One word of a name; the parts of "Meier-Schmidt" and "O'Brien" count as words of their own.
_WORD = rf"(?!{_TITLE})(?:{_CAPITAL}['’])?{_CAPITAL}[^\W\d_]+(?:-{_CAPITAL}[^\W\d_]+)*"
_BETWEEN = rf"(?:{_CAPITAL}(?:\.[ \u00a0]?|[ \u00a0])|(?:van|von|vom|der|den|de|del|della|di|da|do|dos|du|la|le|zu|zur|ten|ter|bin|ibn|al|el)[ \u00a0])*"
_NAME_WORD = re.compile(rf"(?<![^\W\d_]){_CAPITAL}[^\W\d_]+")
#: Each pattern's group of the same name is what gets replaced. Repetitions are bounded, as texts may be one long word.
_FOUND = re.compile("|".join((
    r"(?<![\w.+-])(?P<email>[\w.+-]{1,64}@[\w-]{1,63}(?:\.[\w-]{1,63}){1,8})",
    rf"(?<![\d.])(?P<ip>{_OCTET}(?:\.{_OCTET}){{3}})(?!\.?\d)",
    r"(?P<phone>(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?|(?<!\d)\(\d{3}\) ?|(?<![\d-])\d{3}-(?=\d{3}-))\d{2,4}(?:[ .-]?\d{2,4}){1,3})(?!\d)",
    r"(?<![\w-])(?P<ssn>\d{3}-\d{2}-\d{4})(?![\w-])",
    r"(?<![\w-])(?P<card>[3-6]\d{3}(?:[ -]?\d{3,6}){2,4}|\d{4}(?:[ -]?\d{4}){3})(?![\w-])",
    r"(?<!\w)(?P<iban>[A-Z]{2}\d{2}[A-Z0-9]{11,30})(?!\w)",
    r"(?<!\w)(?P<access>AKIA[0-9A-Z]{16})(?!\w)",
    rf"(?<!\w)(?P<titles>(?:{_TITLE}){{1,4}})(?P<name>{_BETWEEN}{_WORD}(?:[ \u00a0]{_BETWEEN}(?!(?:{_NO_NAME})(?!\w)){_WORD})*)",
)))
#: A secret runs to the next space or quote. What it is made of is tested afterwards, so that no run is read twice.
_SECRET = re.compile(r"(?i:(?P<password>password|passwd)|token|secret|api[_-]?key)\s{0,3}[=:]\s{0,3}[\"']?(?P<secret>[^\s\"']{6,})")
#: What tells a password without a digit from a plain word.
_MIXED = re.compile(r"[^\W\d_][^\w\s.,;:!?)]+\w|[a-z][A-Z]|\w_\w")
#: A cheap test: texts without any of these hold nothing to replace.
_MAYBE = re.compile(r"\d|@|AKIA|(?i:passw)|(?<!\w)(?:" + "|".join(_MALE + _FEMALE + _OTHER) + r")(?!\w)")
SAME_LENGTH = 8


def entities(text: str | None) -> list[tuple[int, int, str, str]]:
    """Start, end, kind and value of each place to replace, in order."""
    if not isinstance(text, str) or not _MAYBE.search(text):
        return []
    found, at = [], 0
    for secret in _SECRET.finditer(text):
        if re.search(r"\d", secret["secret"]) or (secret["password"] and _MIXED.search(secret["secret"])):
            found += _FOUND.finditer(text, at, secret.start("secret"))
            found.append(secret)
            at = secret.end()
    found += _FOUND.finditer(text, at)

    names: dict[str, tuple[str, str]] = {}
    for m in found:
        if m.lastgroup == "name":
            titles = re.findall(r"[^\s.]+", m["titles"])
            gender = " m" if any(t in _MALE for t in titles) else " f" if any(t in _FEMALE for t in titles) else ""
            words = _NAME_WORD.findall(m["name"])
            last = re.split(r"[ \u00a0]", m["name"])[-1]
            for k, word in enumerate(words):
                kind = "surname" if k >= len(words) - len(_NAME_WORD.findall(last)) else f"given{gender}"
                # A word has one surrogate in a document; a title that tells the gender decides.
                if names.get(word.upper(), ("given",))[0] == "given":
                    names[word.upper()] = kind, word.capitalize() if word.isupper() else word
    places = [(*m.span(m.lastgroup), m.lastgroup, m[m.lastgroup]) for m in found if m.lastgroup != "name"]
    if not names:
        return places
    out, at = [], 0
    for place in [*places, (len(text), len(text), "", "")]:
        for m in _NAME_WORD.finditer(text, at, place[0]):
            if m[0].upper() in names:
                out.append((*m.span(), *names[m[0].upper()]))
        out.append(place)
        at = place[1]
    return out[:-1]


def _name(draw: Iterator[int], like: str, kind: str, syllables: int) -> str:
    cyrillic = "А" <= like[0].upper() <= "Я"
    consonants, vowels = ("бвгдклмнпрст", "аеио") if cyrillic else ("bdfgklmnprstv", "aeio")
    name = "".join(consonants[next(draw) % len(consonants)] + vowels[next(draw) % len(vowels)] for _ in range(syllables))
    if kind == "given f":
        name = name[:-1] + ("а" if cyrillic else "a")
    elif kind != "given":
        name += consonants[next(draw) % len(consonants)]
    return name.capitalize()


def surrogate(key: str, kind: str, value: str, attempt: int) -> str:
    """A value of the same form, which depends on all arguments."""
    seed = hashlib.blake2b(f"{kind}\0{value}\0{attempt}".encode("utf-8", "surrogatepass"), key=key.encode()[:64]).digest()
    longer = attempt // SAME_LENGTH
    draw = iter(hashlib.shake_256(seed).digest(4 * (len(value) + longer) + 64))
    if kind == "surname" or kind.startswith("given"):
        return _name(draw, value, kind, 3 + attempt // 2)
    if kind == "ip":
        return ".".join(str(1 + next(draw) % 254) for _ in range(4))
    # What says where a value belongs stays: country codes, top-level domains, the kind of card or key.
    keep = {"phone": re.match(r"\+\d{1,3}(?=[ .(-])|", value).end(), "card": 1, "iban": 2, "access": 4}.get(kind, 0)
    end = value.rindex(".") if kind == "email" else len(value)
    hexadecimal = re.fullmatch(r"[0-9a-f]+", value) is not None
    changes = value[keep:end]
    out = []
    for c in next(filter(str.isalnum, changes), "") * longer + changes:
        n = next(draw) + 256 * next(draw)
        if c.isdigit():
            out.append(str(n % 10))
        elif not c.isalpha():
            out.append(c)
        elif "а" <= c.lower() <= "я":
            out.append(chr(ord("а") + n % 32).upper() if c.isupper() else chr(ord("а") + n % 32))
        else:
            letter = chr(97 + n % (6 if hexadecimal else 26))
            out.append(letter.upper() if c.isupper() else letter)
    return value[:keep] + "".join(out) + value[end:]


def _surrogates(values: DataFrame, key: str) -> DataFrame:
    """``kind, value, surrogate`` for distinct values; no surrogate occurs twice or as a value."""
    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(surrogate=[surrogate(key, *row) for row in batch.itertuples(index=False, name=None)])

    columns = "kind string, value string, attempt int, surrogate string"
    drawn = values.withColumn("attempt", F.lit(0)).mapInPandas(draw, columns).checkpoint()
    while True:
        claims = drawn.select("surrogate", F.concat(F.lit("1"), "kind", F.lit("\n"), "value").alias("owner")).unionByName(
            drawn.select(F.col("value").alias("surrogate"), F.lit("0").alias("owner")))  # values come first
        taken = claims.groupBy("surrogate").agg(F.min("owner").alias("owner"), F.count(F.lit(1)).alias("n")).where("n > 1")
        own = F.concat(F.lit("1"), "kind", F.lit("\n"), "value")
        checked = drawn.join(taken.select("surrogate", "owner"), "surrogate", "left").withColumn(
            "again", F.coalesce(F.col("owner") != own, F.lit(False)))
        clashes = checked.where("again").select("kind", "value", (F.col("attempt") + 1).alias("attempt"))
        if clashes.isEmpty():
            return drawn.select("kind", "value", "surrogate")
        drawn = checked.where("not again").select("kind", "value", "attempt", "surrogate").unionByName(
            clashes.mapInPandas(draw, columns)).checkpoint()


def _detect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame([(i, o, *e) for i, o, t in zip(batch["id"], batch["other"], batch["text"], strict=True)
                            for e in sorted({e[2:] for e in entities(t)})], columns=["id", "other", "kind", "value"])


def _replace(text: str, known: dict[tuple[str, str], str]) -> tuple[str, int]:
    parts, last, n = [], 0, 0
    for a, b, kind, value in entities(text):
        new = known[kind, value]
        parts += text[last:a], new.upper() if text[a:b].isupper() else new
        last, n = b, n + 1
    return "".join(parts) + text[last:], n


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """``doc_id, text, n_replaced``: the texts with surrogates, and how many places changed.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null text stays null.  Rows
    without a ``doc_id`` and rows that share one are each replaced by what their text holds.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    # A row without an id is known by its text.
    docs = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(0)).cast("long").alias("id"),
                       F.when(F.col("doc_id").isNull(), F.coalesce(F.sha2("text", 256), F.lit("null"))).otherwise("").alias("other"))
    found = docs.select("id", "other", "text").mapInPandas(_detect, "id long, other string, kind string, value string").checkpoint()
    known = found.join(_surrogates(found.select("kind", "value").distinct(), key), ["kind", "value"]).groupBy("id", "other").agg(
        F.collect_set(F.struct("kind", "value", "surrogate")).alias("known"))

    @F.pandas_udf("text string, n_replaced int")
    def apply(texts: pd.Series, known: pd.Series) -> pd.DataFrame:
        done = [(t, 0) if k is None else _replace(t, {(x["kind"], x["value"]): x["surrogate"] for x in k})
                for t, k in zip(texts, known, strict=True)]
        return pd.DataFrame(done, columns=["text", "n_replaced"])

    return docs.join(known, ["id", "other"], "left").select("doc_id", apply("text", "known").alias("done")).select("doc_id", "done.*")


def documents_with_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with surrogates; the session setting ``stationpulse.surrogate.key`` holds the key.

    Without it each run draws a key of its own and keeps it nowhere, so its surrogates match no other run's.
    """
    key = spark.conf.get("stationpulse.surrogate.key", None) or secrets.token_hex(32)
    return pseudonymize(read_table(spark, folder, "documents"), key)
