"""Surrogates for personal data.

Detected entities are replaced by others of their kind.  A keyed permutation
of digits and letters changes numbers and addresses and keeps their format, so
the same entity gets the same surrogate everywhere and two different ones never
share one.  A person gets given names of the same gender and script and a
surname built from a keyed hash, each from its own part of the name, so that
"Mr John Miller" and "Mr Miller" stay one person.  Parts that clash are found
in the whole corpus and told apart.  A name is found behind a title; then its
parts are replaced wherever the same text has them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm.common import ship_with_tasks
from hourglass.sources.tables import read_table

#: Patterns of entities, in the order of precedence where they overlap.
PATTERNS = {
    "email": re.compile(r"(?<![\w.+-])[\w+-][\w.+-]{0,63}@[\w-]{1,63}(?:\.[\w-]{1,63}){1,8}"),
    "iban": re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"),
    "secret": re.compile(r"(?<![A-Za-z0-9])(?=[0-9A-Fa-f]{0,30}[0-9])(?=[0-9]{0,30}[A-Fa-f])[0-9A-Fa-f]{32,128}(?![A-Za-z0-9])"),
    "ip": re.compile(r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)"),
    "card": re.compile(r"(?<![\d.-])\d(?:[ -]?\d){12,18}(?![\d-])"),
    "id_number": re.compile(r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"),
    "phone": re.compile(r"(?<![\w(+])(?:(?:\+\d{1,3}[ .-]?)?\(\d{1,5}\)[ .-]?\d{2,4}(?:[ .-]?\d{2,4}){1,3}|\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}"
                        r"|\d{3}[ .-]\d{3}[ .-]\d{4})(?!\d)"),
    "person": re.compile(r"(?<!\w)(Mr|Mister|Mrs|Ms|Miss|Herrn?|Frau|Monsieur|Madame|Mme|Mlle|Señora?|Sra?|Dra?|Doctor|Prof|Professor|г-н|г-жа|господин|госпожа)\.? "
                         r"(?:(?:Dr|Prof)\.? ){0,2}"
                         r"([^\W\d_a-zà-ÿа-я][^\W\d_]+(?:[ -][^\W\d_a-zà-ÿа-я][^\W\d_]+){0,2})(?!\w)"),
}
#: Titles before a person's name; a text without them isn't searched for persons.
TITLES = ("Mr", "Mister", "Ms", "Miss", "Herr", "Frau", "Monsieur", "Madame", "Mme", "Mlle", "Señor", "Sr", "Dr", "Doctor", "Prof", "г-", "господин", "госпожа")
FEMALE_TITLES = frozenset("Mrs Ms Miss Frau Madame Mme Mlle Señora Sra Dra г-жа госпожа".split())
DIGIT = re.compile("[0-9]")
WORD = re.compile(r"[^\W\d_]+(?:-[^\W\d_]+)*")
#: Given names by script and gender.
GIVEN = {
    ("latin", "female"): "Anna Maria Laura Sofia Julia Emma Clara Elena Nina Eva Lena Marta Alice Irene Paula Diana".split(),
    ("latin", "male"): "Peter Martin Daniel David Thomas Paul Simon Victor Adam Felix Oscar Robert Max Leon Hugo Bruno".split(),
    ("cyrillic", "female"): "Анна Мария Елена Ольга Ирина Вера Нина Софья Юлия Дарья Алла Инна Лидия Зоя Тамара Раиса".split(),
    ("cyrillic", "male"): "Иван Пётр Павел Олег Игорь Юрий Антон Денис Роман Максим Глеб Егор Артём Борис Марк Лев".split(),
}
#: Sounds of surnames: 16 consonants and 4 vowels of each script.
SOUNDS = {"latin": ("bdfghjklmnprstvz", "aeio"), "cyrillic": ("бвгджзклмнпрстфх", "аеио")}
SYLLABLES = 5


def _random(key: bytes, *parts: object) -> int:
    """A 128-bit number that only the key's holder can foresee."""
    return int.from_bytes(hashlib.blake2b(repr(parts).encode(), key=key, digest_size=16).digest(), "big")


def permuted(values: list[int], sizes: list[int], key: bytes) -> list[int]:
    """A keyed permutation of all lists whose i-th value lies below ``sizes[i]``: alternately shift one half by a hash of the other."""
    values, middle = list(values), (len(values) + 1) // 2
    for round_ in range(8):
        change = range(middle) if round_ % 2 else range(middle, len(values))
        other = values[middle:] if round_ % 2 else values[:middle]
        shift = _random(key, round_, sizes, other)
        for i in change:
            values[i] = (values[i] + shift) % sizes[i]
            shift = shift // sizes[i] or _random(key, round_, i, other)
    return values


def same_format(text: str, key: bytes) -> str:
    """``text`` with its ASCII digits and letters permuted and everything else, and the case, as it was."""
    kinds = [("0", 10) if c in "0123456789" else ("a", 26) if "a" <= c <= "z" else ("A", 26) if "A" <= c <= "Z" else None for c in text]
    at = [i for i, kind in enumerate(kinds) if kind]
    new = permuted([ord(text[i]) - ord(kinds[i][0]) for i in at], [kinds[i][1] for i in at], key)
    out = list(text)
    for i, value in zip(at, new):
        out[i] = chr(ord(kinds[i][0]) + value)
    return "".join(out)


def name_parts(name: str) -> tuple[list[str], str]:
    """Given names and surname: the last word is the surname."""
    *given, surname = name.split(" ")
    return given, surname


def script_of(name: str) -> str:
    return "cyrillic" if re.search("[а-яё]", name, re.I) else "latin"


def given_surrogate(title: str, name: str, key: bytes, clash: int = 0) -> str:
    """Another given name of the title's gender; ``clash`` joins more names to it, which no surrogate without a clash has."""
    names = GIVEN[script_of(name), "female" if title in FEMALE_TITLES else "male"]
    found = [names[_random(key, "given", name.casefold()) % 16]]
    while clash:
        found, clash = [*found, names[clash % 16]], clash // 16
    return "-".join(found)


def surname_surrogate(name: str, key: bytes, clash: int = 0) -> str:
    """Another surname; ``clash`` adds syllables, which no surrogate without a clash has."""
    number = _random(key, "surname", name.casefold())
    consonants, vowels = SOUNDS[script_of(name)]
    surname = ""
    for _ in range(SYLLABLES):
        surname += consonants[number % 16] + vowels[number // 16 % 4]
        number //= 64
    while clash:
        surname, clash = surname + consonants[clash % 16] + vowels[0], clash // 16
    return surname.capitalize()


def person_surrogate(title: str, name: str, key: bytes, clash: int = 0, given_clashes: dict[str, int] | None = None) -> str:
    """Another person's name with as many words, of the title's gender and the name's script."""
    given, surname = name_parts(name)
    return " ".join([given_surrogate(title, x, key, (given_clashes or {}).get(x.casefold(), 0)) for x in given] + [surname_surrogate(surname, key, clash)])


def surrogate(kind: str, text: str, key: bytes) -> str:
    """The replacement of an entity that isn't a person."""
    if kind == "ip":
        return ".".join(map(str, permuted([int(x) for x in text.split(".")], [256] * 4, key)))
    if kind == "email":  # ".example" is reserved, so the address reaches nobody
        return same_format(text.lower(), key) + ".example"
    if kind == "secret":
        digits = "0123456789abcdef"
        new = "".join(digits[i] for i in permuted([digits.index(c) for c in text.lower()], [16] * len(text), key))
        return new.upper() if text.isupper() else new
    if kind == "phone" and text.startswith("+") and (country := re.match(r"\+\d{1,3}(?=[ .(-])", text)):
        return country[0] + same_format(text[country.end():], key)
    if kind == "iban":
        return text[:2] + same_format(text[2:], key)
    return same_format(text, key)


def names_somebody(text: str) -> bool:
    """Whether the text has any title, a quick test before the pattern."""
    return any(title in text for title in TITLES)


def other_mentions(text: str, named: list[re.Match]) -> Iterator[tuple[int, int, str, str]]:
    """Where ``text`` has parts of the names found behind titles: start, end, role and the title that tells the gender."""
    roles: dict[str, tuple[str, str]] = {}
    for role in ("surname", "given"):
        for m in named:
            given, surname = name_parts(m[2])
            for part in given if role == "given" else [surname]:
                roles.setdefault(part, (role, m[1]))
    if roles:
        # Whole words are looked up, so a text with many names takes no longer.
        for m in WORD.finditer(text):
            if m[0] in roles:
                yield (*m.span(), *roles[m[0]])


def find_entities(text: str) -> list[tuple[int, int, str, str, str]]:
    """Entities in text order without overlaps: start, end, kind, role of a person's name (full, given or surname) and title."""
    found, left = [], text
    digits = DIGIT.search(text) is not None
    for kind, pattern in PATTERNS.items():
        if "@" in text if kind == "email" else names_somebody(text) if kind == "person" else digits:
            matches = list(pattern.finditer(left))
            person = kind == "person"
            new = [(*m.span(2 if person else 0), kind, "full" if person else "", m[1] if person else "") for m in matches]
            for start, end, *_ in new:  # later kinds don't see it
                left = left[:start] + "\0" * (end - start) + left[end:]
            found += new
            if person:
                found += [(start, end, kind, role, title) for start, end, role, title in other_mentions(left, matches)]
    return sorted(found, key=lambda entity: entity[0])


def pseudonymized(text: str, key: bytes, clashes: dict[str, dict[str, int]]) -> tuple[str, list[tuple[str, int, int]]]:
    """The text with surrogates, and each one's kind, start and end in it."""
    out, spans, at, length = [], [], 0, 0
    for start, end, kind, role, title in find_entities(text):
        old = text[start:end]
        if role == "given":
            new = given_surrogate(title, old, key, clashes["given"].get(old.casefold(), 0))
        elif role:
            new = person_surrogate(title, old, key, clashes["surname"].get(name_parts(old)[1].casefold(), 0), clashes["given"])
        else:
            new = surrogate(kind, old, key)
        length += start - at
        out += [text[at:start], new]
        spans.append((kind, length, length + len(new)))
        at, length = end, length + len(new)
    return "".join([*out, text[at:]]), spans


def name_clashes(docs: DataFrame, key: bytes) -> dict[str, dict[str, int]]:
    """Given names and surnames whose surrogate another one of the corpus has, too, with a number that tells them apart.

    Of n distinct surnames, about n * n / 2**31 are expected, and of the given names all but a few.
    """
    def names(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = set()
            for text in batch["text"]:
                if text and names_somebody(text):
                    for m in PATTERNS["person"].finditer(text):
                        given, surname = name_parts(m[2])
                        found |= {("surname", surname.casefold()), *(("given", x.casefold()) for x in given)}
            yield pd.DataFrame([(role, x, given_surrogate("", x, key) if role == "given" else surname_surrogate(x, key)) for role, x in found],
                               columns=["role", "name", "new"])

    people = docs.select("text").mapInPandas(names, "role string, name string, new string").distinct()
    groups = people.groupBy("role", "new").agg(F.sort_array(F.collect_set("name")).alias("names")).where("size(names) > 1")
    clashes: dict[str, dict[str, int]] = {"given": {}, "surname": {}}
    for r in groups.select("role", F.posexplode("names").alias("pos", "name")).where("pos > 0").collect():
        clashes[r.role][r.name] = r.pos
    return clashes


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace the personal data of every text.

    ``docs`` needs doc_id and text.  Returns one row per row: doc_id, text,
    n_replaced, and entities (kind, start and end of each surrogate in the new
    text).  A text without personal data stays as it is, and null stays null.
    Other columns are ignored.
    """
    ship_with_tasks(__name__)
    clashes = name_clashes(docs, key)

    def replace(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = [(None, []) if text is None else pseudonymized(text, key, clashes) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text": [t for t, _ in done], "entities": [
                [{"kind": kind, "start": start, "end": end} for kind, start, end in spans] for _, spans in done]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    done = docs.select("doc_id", "text").mapInPandas(replace, f"doc_id {kind}, text string, entities array<struct<kind: string, start: int, end: int>>")
    return done.select("doc_id", "text", F.size("entities").alias("n_replaced"), "entities")


def pseudonymize_job(spark: SparkSession, tables_dir: str, key: bytes = b"replace this key in production") -> DataFrame:
    """The stored documents with surrogates in place of personal data."""
    return pseudonymize(read_table(spark, tables_dir, "documents"), key)
