"""Personal data replaced by surrogates that keep its type and format.

Mail addresses, phone numbers, IP addresses and card numbers are found by pattern,
names by a title or a common given name before them. Each distinct entity of the corpus gets one surrogate, drawn
with a secret key: the same person or number reads the same everywhere, and two
different ones never fall together. A surrogate that another entity has, or that
occurs as a real entity, is drawn again.

Names are drawn part by part, so that a full name and its short forms agree. A
name found once is replaced in the whole text, also where it stands without its
title or in part. An initial follows the given name that it stands
for, if the text has just one that fits.

A name keeps its title, script, length class of parts and, where the given name
or the title tells it, its gender; numbers keep their layout, country code and checksum.
"""

from __future__ import annotations

import hashlib
import hmac
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.corpus import checkpointed, read_corpus

#: Used where no key is given. Keep your own secret: with it, surrogates can be matched to originals.
DEFAULT_KEY = "surrogates"

_MAIL = re.compile(r"(?<![\w.+-])[\w.+-]++@[\w-]+(?:\.[\w-]+)+")
#: Titles before names, by the gender that they tell.
TITLES = {
    "female": ["Mrs.", "Ms.", "Miss", "Frau", "Señora", "Señorita", "Sra.", "Srta.", "Doña", "Madame", "Mme.", "Mme", "Mademoiselle", "Mlle"],
    "male": ["Mr.", "Herr", "Herrn", "Señor", "Sr.", "Monsieur"],
    None: ["Dr.", "Dra.", "Prof.", "Professor"],
}
_GENDER = {title: gender for gender, titles in TITLES.items() for title in titles}
#: One title or several, as in "Frau Dr. ".
_TITLE = re.compile(rf"(?<![\w.])(?:(?:{'|'.join(map(re.escape, _GENDER))}) )+")
#: Letters with their combining accents.
_LETTERS = re.compile(r"(?:[^\W\d_][\u0300-\u036f]*)+")
#: Initials, or a word with its hyphens and apostrophes but without a genitive's.
_PART = re.compile(rf"(?:[^\W\d_]\.-?)+|{_LETTERS.pattern}(?:[-'’](?![sS]\b){_LETTERS.pattern})*")
#: Small words within a name; they tell nobody apart and stay.
PARTICLES = frozenset("af al av bin da das de degli dei del della den der di do dos du el ibn la las le los van vom von y zu zum zur".split())
#: Stretches of digits and separators; only these are looked at for numbers.
_DIGITS = re.compile(r"[+(\d][\d .()+-]{5,}\d")
#: Kinds of numbers; at one place the first that matches wins.
_NUMBER = re.compile(
    r"(?P<ip>(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d))"
    r"|(?P<card>(?<!\w)\d(?:[ -]?\d){12,18}(?!\w))"
    # With a country code; in pairs, as in France and Spain; or in two or three groups.
    r"|(?P<phone>(?<!\w)\+(?=(?:[ .()-]{0,2}\d){8})\d{1,3}(?:[ .-]?\(?\d{1,4}\)?){2,5}(?!\w)"
    r"|(?<![\w+])(?:0\d|[6-9]\d\d)(?:[ .-]\d\d){3,4}(?![\w]|[ .-]\d)"
    r"|(?<![\w+])(?:\d{1,3}[ .-])?(?:\(\d{2,4}\)|\d{2,4})[ .-]\d{3,4}[ .-]?\d{3,4}(?!\w))"
)
#: Country codes of one and two digits; all others have three.
_COUNTRY = re.compile(r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})")
#: Given names by gender, for replacing one by another of the same gender and script.
GIVEN_NAMES = {
    "female": [
        "Alice", "Amelie", "Ana", "Anna", "Barbara", "Carmen", "Chloe", "Clara", "Elena", "Elizabeth", "Emily", "Emma", "Eva", "Hannah", "Isabel",
        "Jennifer", "Jessica", "Julia", "Julie", "Laura", "Lena", "Linda", "Lucy", "Maria", "Marie", "Martina", "Monika", "Nathalie", "Petra", "Sarah", "Sophie", "Susan",
    ],
    "male": [
        "Adam", "Andreas", "Antonio", "Carlos", "Charles", "David", "Diego", "Fernando", "François", "Hans", "Henri", "James", "Jean", "John", "Jorge",
        "José", "Lukas", "Luis", "Martin", "Matthias", "Michael", "Miguel", "Paul", "Pedro", "Peter", "Philippe", "Pierre", "Robert", "Stefan", "Thomas", "William", "Wolfgang",
    ],
    "female, Cyrillic": ["Анна", "Вера", "Елена", "Мария", "Ольга"],
    "male, Cyrillic": ["Борис", "Иван", "Олег", "Павел", "Сергей"],
}
#: Letters for new names and addresses, by script; vowels and consonants take turns.
LETTERS = {"Latin": ("aeiou", "bdfgklmnprstv"), "Cyrillic": ("аеиоу", "бвгдзклмнпрст"), "Greek": ("αεηιου", "βγδζκλμνπρστ")}

_GIVEN = frozenset(name for names in GIVEN_NAMES.values() for name in names)
#: Two capitalised words in a row, where a full name without a title may start.
_CAPITALS = re.compile(r"(?<![\w-])([A-ZÀ-ÞА-Я][^\W\d_]+)(?= [A-ZÀ-ÞА-Я])")


def _name_end(text: str, at: int) -> int:
    """Where the name that starts at ``at`` ends; ``at`` itself if there is none.

    Any word can be the first. Capitalised words and initials follow, also after
    particles. In scripts without capitals, one more word belongs to the name.
    """
    end, n = at, 0
    while part := _PART.match(text, at):
        word = part[0]
        if word not in PARTICLES:
            cased = word.lower() != word.upper()
            if n and (word[0] == word[0].lower() if cased else n > 1):
                break
            end, n = part.end(), n + 1
        at = part.end() if word.endswith(".") and text[part.end() : part.end() + 1] != " " else part.end() + 1
        if at > part.end() and text[part.end() : at] != " ":
            break
    return end


def name_parts(name: str) -> list[str]:
    """The parts of a name that get surrogates, as written."""
    return [part for part in _LETTERS.findall(name) if part not in PARTICLES]


def _find_names(text: str) -> list[tuple[int, int, str, str]]:
    """Names after a title or with a common given name, and every other mention of their parts; told apart by their parts in lower case."""
    starts = {m.end() for m in _TITLE.finditer(text)} | {m.start() for m in _CAPITALS.finditer(text) if m[1] in _GIVEN}
    places: list[tuple[int, int]] = []
    for start in sorted(starts):
        end = _name_end(text, start)
        if end > start and (not places or start >= places[-1][1]):
            places.append((start, end))
    known = {form for start, end in places for part in name_parts(text[start:end]) if len(part) > 1 for form in (part, part.upper())}
    if known:
        part = f"(?:{'|'.join(map(re.escape, sorted(known, key=lambda x: (-len(x), x))))})(?![\\w\u0300-\u036f])"
        again = re.compile(rf"(?<!\w)(?:[^\W\d_]\.[ -]?)*{part}(?:(?: |-|'|’| (?:[^\W\d_]\. ?)+){part})*")
        titled = iter([*places, (len(text), len(text))])
        start, end, at = *next(titled), 0
        while m := again.search(text, at):
            while end <= m.start() and start < len(text):
                start, end = next(titled)
            if m.end() <= start:
                places.append(m.span())
            at = max(m.end(), end) if m.end() > start else m.end()
    each = [(start, end, [part.lower() for part in name_parts(text[start:end])]) for start, end in places]
    given: dict[tuple[str, str], set[str]] = {}
    for _, _, parts in each:
        for part in parts[:-1]:
            if len(part) > 1:
                given.setdefault((part[0], parts[-1]), set()).add(part)
    full = lambda part, family: next(iter(given[part, family])) if len(given.get((part, family), ())) == 1 else part
    return [(start, end, "name", " ".join([*(full(part, parts[-1]) for part in parts[:-1]), parts[-1]])) for start, end, parts in each if parts]


def find_entities(text: str | None) -> list[tuple[int, int, str, str]]:
    """``start``, ``end``, ``kind`` and what tells the entity apart: its letters in lower case, or its digits, after a plus if there is one."""
    text = text or ""
    found = [(m.start(), m.end(), "mail", m[0].lower()) for m in _MAIL.finditer(text)] if "@" in text else []
    # Names within mail addresses are replaced with the address.
    found += _find_names(_MAIL.sub(lambda m: "@" * len(m[0]), text) if found else text)
    for stretch in _DIGITS.finditer(text):
        for m in _NUMBER.finditer(text, stretch.start(), stretch.end() + 1):
            found.append((m.start(), m.end(), m.lastgroup, m[0] if m.lastgroup == "ip" else re.sub(r"(?!^\+)\D", "", m[0])))
    apart: list[tuple[int, int, str, str]] = []
    for x in sorted(found):
        if not apart or x[0] >= apart[-1][1]:
            apart.append(x)
    return apart


def told_gender(text: str, start: int) -> str | None:
    """The gender that the title before a name tells, if any."""
    before = text[max(0, start - 24) : start].split(" ")[:-1]
    while before and before[-1] in _GENDER:
        if gender := _GENDER[before.pop()]:
            return gender
    return None


class _Draws:
    """An endless stream of choices that depends only on the key and what it is drawn for."""

    def __init__(self, key: str, *what: object):
        self.key, self.what, self.count = key.encode(), "\0".join(map(str, what)), 0

    def below(self, n: int) -> int:
        self.count += 1
        return int.from_bytes(hmac.digest(self.key, f"{self.what}\0{self.count}".encode("utf-8", "surrogatepass"), hashlib.sha256)[:8], "big") % n


def _script(text: str) -> str:
    if re.search("[Ѐ-ӿ]", text):
        return "Cyrillic"
    return "Greek" if re.search("[Ͱ-Ͽ]", text) else "Latin"


def _new_letters(word: str, draws: _Draws) -> str:
    """Letters for letters and digits for digits; other characters stay."""
    sounds, out = LETTERS[_script(word)], []
    for i, c in enumerate(word):
        out.append(str(draws.below(10)) if c.isdigit() else sounds[i % 2][draws.below(len(sounds[i % 2]))] if c.isalpha() else c)
    return "".join(out)


def _luhn_digit(digits: str) -> str:
    total = sum(sum(divmod(2 * int(d), 10)) if i % 2 == 0 else int(d) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def surrogate(kind: str, entity: str, key: str, attempt: int = 0, gender: str | None = None) -> str:
    """A replacement for an entity, or for one part of a name, in lower case; another one for each attempt.

    From the fifth attempt on, numbers get longer, as those of the same length may be used up.
    """
    draws, more = _Draws(key, kind, entity, attempt), max(0, attempt - 3)
    if kind == "ip":
        # Private addresses of the newer kind never run out.
        return "fd" + ":".join(f"{draws.below(1 << 16):04x}" for _ in range(8))[2:] if more else ".".join(str(1 + draws.below(254)) for _ in range(4))
    if kind == "card":
        body = entity[0] + "".join(str(draws.below(10)) for _ in range(len(entity) - 2 + more))
        valid = _luhn_digit(entity[:-1]) == entity[-1]
        return body + (_luhn_digit(body) if valid else str(draws.below(10)))
    if kind == "phone":
        code = _COUNTRY.match(entity)
        kept = code[0] if code else entity[:1] if entity.startswith("0") else ""
        return kept + "".join(str(draws.below(10)) for _ in range(len(entity) - len(kept) + more))
    if kind == "mail":
        name, _, domain = entity.rpartition("@")
        host, _, top = domain.rpartition(".")
        # One more letter for each attempt: very short addresses would run out of others.
        return f"{_new_letters(name + 'x' * attempt, draws)}@{_new_letters(host, draws)}.{top}"
    group = next((group for group, names in GIVEN_NAMES.items() if entity.title() in names), None)
    if gender and group is None:
        group = {"Latin": gender, "Cyrillic": f"{gender}, Cyrillic"}.get(_script(entity))
    if group:
        # Double names, and longer ones, once the single ones are likely to be taken.
        return "-".join(GIVEN_NAMES[group][draws.below(len(GIVEN_NAMES[group]))].lower() for _ in range(1 + attempt // 2))
    return _new_letters(entity + "x" * attempt, draws)


def in_format_of(original: str, kind: str, new: str) -> str:
    """The surrogate with the original's separators or capitals; for an initial, its first letter."""
    if kind in ("card", "phone"):
        digits = iter(new.lstrip("+"))
        return re.sub(r"\d", lambda _: next(digits), original) + "".join(digits)
    if kind == "name" and len(original) == 1:
        new = new[0]
    if original.isupper() and any(c.isalpha() for c in original):
        return new.upper()
    return new.title() if kind == "name" else new


def assign_surrogates(entities: DataFrame, key: str = DEFAULT_KEY) -> DataFrame:
    """``kind``, ``entity`` and ``surrogate`` for distinct entities; no two share a surrogate, and none is a real entity.

    A column ``gender``, if there is one, tells that of given names.
    """
    if "gender" not in entities.columns:
        entities = entities.withColumn("gender", F.lit(None).cast("string"))

    def draw(attempt: int):
        @F.pandas_udf("string")
        def drawn(kinds: pd.Series, values: pd.Series, genders: pd.Series) -> pd.Series:
            return pd.Series([surrogate(k, v, key, attempt, g) for k, v, g in zip(kinds, values, genders, strict=True)], dtype=object)

        return drawn("kind", "entity", "gender")

    real = entities.select("kind", F.col("entity").alias("surrogate"))
    done, open_, attempt = None, entities, 0
    while True:
        tried = checkpointed(open_.select("kind", "entity", "gender", draw(attempt).alias("surrogate")))
        taken = real if done is None else real.unionByName(done.select("kind", "surrogate"))
        # Of those that drew the same surrogate, the first in order keeps it.
        firsts = tried.groupBy("kind", "surrogate").agg(F.min("entity").alias("entity")).join(taken, ["kind", "surrogate"], "left_anti")
        settled = checkpointed(firsts.select("kind", "entity", "surrogate"))
        done = settled if done is None else checkpointed(done.unionByName(settled))
        open_ = checkpointed(tried.join(settled, ["kind", "entity"], "left_anti").select("kind", "entity", "gender"))
        if open_.isEmpty():
            return done
        attempt += 1


def replace_personal_data(docs: DataFrame, key: str = DEFAULT_KEY) -> DataFrame:
    """``docs`` with surrogates in ``text`` and a column ``n_replaced``, which replaces one of that name.

    Null and empty texts, and texts without personal data, stay as they are.
    Every row is changed by its own text, whatever its id. ``n_chars``, if there
    is such a column, is not brought up to date.
    """

    def distinct(text: str | None) -> list[dict]:
        genders: dict[tuple[str, str], str | None] = {}
        for start, _, kind, entity in find_entities(text):
            gender = told_gender(text, start) if kind == "name" else None
            genders[kind, entity] = genders.get((kind, entity)) or gender
        return [{"kind": kind, "entity": entity, "gender": genders[kind, entity]} for kind, entity in sorted(genders)]

    @F.pandas_udf("array<struct<kind: string, entity: string, gender: string>>")
    def entities(texts: pd.Series) -> pd.Series:
        return texts.map(distinct, na_action=None)

    def rewrite(text: str, names: dict[tuple[str, str], str]) -> str:
        out, at = [], 0
        for start, end, kind, entity in find_entities(text):
            old = text[start:end]
            if kind == "name":
                parts = iter(entity.split(" "))
                new = _LETTERS.sub(lambda m: m[0] if m[0] in PARTICLES else in_format_of(m[0], "name", names["name", next(parts)]), old)
            else:
                new = in_format_of(old, kind, names[kind, entity])
            out += [text[at:start], new]
            at = end
        return "".join([*out, text[at:]])

    @F.pandas_udf("string")
    def rewritten(texts: pd.Series, given: pd.Series) -> pd.Series:
        return pd.Series([rewrite(t, {(g["kind"], g["entity"]): g["surrogate"] for g in own}) for t, own in zip(texts, given, strict=True)], dtype=object)

    # The documents' own columns are kept apart, whatever their names.
    with_any = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), entities("text").alias("found"))
    some = with_any.where(F.size("found") > 0).withColumn("row", F.struct("doc.doc_id", F.xxhash64("doc.text")))
    found = some.select("row", F.explode("found").alias("found")).select("row", "found.*")
    drawn_for = F.when(F.col("kind") == "name", F.split("entity", " ")).otherwise(F.array("entity"))
    parts = found.select("row", "kind", "gender", F.size(drawn_for).alias("n"), F.posexplode(drawn_for).alias("at", "entity"))
    # A title tells the gender of the first of several parts, the given name.
    gender = F.when((F.col("at") == 0) & (F.col("n") > 1), F.col("gender"))
    mentions = checkpointed(parts.groupBy("row", "kind", "entity").agg(F.max(gender).alias("gender")))
    drawn = assign_surrogates(checkpointed(mentions.groupBy("kind", "entity").agg(F.mode("gender", True).alias("gender"))), key)
    given = mentions.join(drawn, ["kind", "entity"]).groupBy("row").agg(F.collect_list(F.struct("kind", "entity", "surrogate")).alias("given"))
    changed = some.join(given, "row").select("doc", rewritten("doc.text", "given").alias("new"), F.size("found").alias("n"))
    same = with_any.where(F.size("found") == 0).select("doc", F.col("doc.text").alias("new"), F.lit(0).alias("n"))
    own = [F.col("new").alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns if c != "n_replaced"]
    return changed.unionByName(same).select(*own, F.col("n").alias("n_replaced"))


def run_pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced."""
    return replace_personal_data(read_corpus(spark, data_dir)).select("doc_id", "text", "n_replaced")
