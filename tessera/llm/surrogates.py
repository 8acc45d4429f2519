"""Replacing personal data and secrets by keyed surrogates of the same type and format.

Equal entities get equal surrogates in every document, different ones get
different surrogates, and no surrogate is another real value of the corpus.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from itertools import takewhile

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.llm.common import stored
from tessera.sources.tables import read_table

TITLES = {"f": ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Signora", "Госпожа", "г-жа"),
          "m": ("Mr", "Herr", "Monsieur", "Señor", "Signor", "Господин", "г-н"),
          "": ("Dr", "Doctor", "Prof", "Professor", "Доктор", "Профессор")}
GIVEN_NAMES = {
    "f": tuple("""Alice Amanda Amy Andrea Angela Anna Anne Ashley Barbara Betty Brenda Carmen Carol Caroline Catherine Charlotte Christina Christine Claudia
        Cynthia Deborah Diana Donna Dorothy Elena Elizabeth Emily Emma Eva Fatima Hannah Heather Helen Isabel Isabella Jennifer Jessica Joanna Julia Julie
        Karen Katharina Katherine Kathleen Kimberly Laura Linda Lisa Lucia Margaret Maria Marie Martha Mary Melissa Michelle Monika Nancy Natalie Nicole
        Olga Olivia Pamela Patricia Petra Rachel Rebecca Ruth Sabine Samantha Sandra Sarah Sharon Silvia Sofia Sophie Stephanie Susan Ursula Victoria
        Анна Елена Ирина Мария Наталья Ольга Светлана Татьяна""".split()),
    "m": tuple("""Adam Ahmed Alexander Andreas Andrew Anthony Antonio Benjamin Brian Carlos Charles Christian Christopher Daniel David Dmitri Donald Edward Eric
        Francisco François Frank George Gregory Hans Heinrich Henry Jacob James Javier Jason Jeffrey Joseph José John Jonathan Juan Jürgen Kenneth Kevin Klaus
        Larry Louis Luis Manuel Martin Matthew Michael Miguel Mohammed Nicholas Oliver Pablo Patrick Paul Pedro Peter Philippe Pierre Richard Robert Ronald
        Ryan Samuel Scott Sebastian Stefan Stephen Steven Thomas Timothy Walter Werner William Wolfgang
        Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Пётр Сергей""".split())}
# Syllables to build names from, and the letters that end a woman's and a man's given name, by script.
SCRIPTS = {"latin": (("ba", "de", "fi", "go", "ka", "le", "mi", "no", "ra", "se", "ti", "vo", "lu", "za", "pe", "ri"), {"f": "a", "m": "n", "": "ck"}),
           "cyrillic": (("ба", "де", "фи", "го", "ка", "ле", "ми", "но", "ра", "се", "ти", "во", "лу", "за", "пе", "ри"), {"f": "я", "m": "н", "": "ко"})}

_name = r"[^\W\d_](?:\w|-(?=\w)|['’](?=\w)(?!s(?!\w)))+"  # without a possessive ending
_any = lambda table: "|".join(sorted({re.escape(x) for names in table.values() for x in names}, key=len, reverse=True))
NAME = re.compile(rf"(?<!\w){_name}")
PERSON = re.compile(rf"(?<!\w)(?:(?P<title>{_any(TITLES)})\.?[ ](?P<rest>{_name}(?:[ ]{_name})?)|(?P<given>{_any(GIVEN_NAMES)})[ ](?P<last>{_name}))")
EMAIL = re.compile(r"[\w.+%-]*\w@\w[\w-]*(?:\.[\w-]*\w)+")
# Quick looks that spare most texts the slower patterns.
DIGIT, LETTERS = re.compile(r"\d"), re.compile(r"[^\W\d_]+")
NAME_CUES = {LETTERS.match(x)[0] for table in (TITLES, GIVEN_NAMES) for names in table.values() for x in names}
SECRET_CUES = ("token", "secret", "api", "passw")
SECRET = re.compile(r"(?i)(?<![a-z])(?:token|secret|api[_-]?key|password|passwd)[\"']?\s*[:=]\s*[\"']?(?P<value>[\w/+.-]{8,}=*)")
NUMBER = re.compile(
    r"(?<![\w.@])(?:(?P<ip>(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d))"
    r"|(?P<iban>[A-Z]{2}\d{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?\b)"
    r"|(?P<card>\d{4}([ -]?)\d{4}\4\d{4}\4\d{1,7}(?!\w))"
    r"|(?P<ssn>\d{3}-\d{2}-\d{4}(?![\w-]))"
    r"|(?P<phone>(?:\+\d{1,3}[ .-]?(?:\(\d{1,5}\)[ .-]?)?|\(\d{3}\)[ .-]?|\d{3}[ .-](?=\d{3}[ .-]\d{4}(?!\w)))\d{2,5}(?:[ .-]?\d{2,5}){1,4}(?!\w)))")


def entities(text: str) -> list[tuple[int, int, str, str]]:
    """``(start, end, kind, spelling)`` of each entity, in text order and without overlaps.

    A person's name gives one entity for each of its parts, and each part is
    found wherever the text has it with a capital, so that a full name and a
    later surname alone stay connected.
    """
    found, people = [], {}
    if "@" in text:
        found += [(*m.span(), "email", m[0]) for m in EMAIL.finditer(text)]
    if DIGIT.search(text):
        found += [(*m.span(), m.lastgroup, m[0]) for m in NUMBER.finditer(text)]
    small = text.lower()
    if any(cue in small for cue in SECRET_CUES):
        found += [(*m.span("value"), "secret", m["value"]) for m in SECRET.finditer(text)]
    for m in () if NAME_CUES.isdisjoint(LETTERS.findall(text)) else PERSON.finditer(text):
        gender = next((g for g in "fm" if (m["title"] or "") in TITLES[g] or (m["given"] or "") in GIVEN_NAMES[g]), "")
        part = "rest" if m["title"] else "given"
        names = [(m.start(part) + n.start(), n[0]) for n in re.finditer(r"\S+", m[0][m.start(part) - m.start():])]
        names = list(takewhile(lambda name: name[1][0].isupper(), names))
        if m["given"] and len(names) < 2:
            continue  # a given name alone is not enough to go by
        for k, (at, n) in enumerate(names):
            kind = f"given-{gender}" if k < len(names) - 1 else "surname"
            found.append((at, at + len(n), kind, n))
            people.setdefault(n.lower(), kind)
    if people:
        named = {start for start, *_ in found}
        found += [(*m.span(), people[m[0].lower()], m[0]) for m in NAME.finditer(text)
                  if m.start() not in named and m[0][0].isupper() and m[0].lower() in people]
    found.sort(key=lambda e: (e[0], -e[1]))
    kept, end = [], 0
    for e in found:
        if e[0] >= end:
            kept.append(e)
            end = e[1]
    return kept


def canonical(kind: str, spelling: str) -> str:
    """What two spellings of one entity have in common: letters regardless of case, digits regardless of separators."""
    if kind in ("card", "ssn", "phone"):
        return ("+" if spelling[0] == "+" else "") + re.sub(r"\D", "", spelling)
    if kind == "iban":
        return spelling.replace(" ", "")
    return spelling if kind == "secret" else spelling.lower()


def _draws(key: bytes, *what: object) -> Iterator[int]:
    """Endless repeatable numbers below 65,521 for a value, which only the key's holder can make."""
    block = 0
    while True:
        digest = hashlib.blake2b(json.dumps([*what, block]).encode(), key=key).digest()
        yield from (int.from_bytes(digest[i:i + 2]) for i in range(0, 64, 2))
        block += 1


def _alike(value: str, draw: Iterator[int]) -> str:
    """Digits for digits and letters for letters; hexadecimal values stay hexadecimal."""
    letters = "abcdef" if re.fullmatch(r"[0-9a-fA-F]+", value) and re.search(r"\d", value) else "abcdefghijklmnopqrstuvwxyz"
    out = []
    for c in value:
        if c.isdigit():
            out.append(str(next(draw) % 10))
        elif c.isalpha():
            new = letters[next(draw) % len(letters)]
            out.append(new.upper() if c.isupper() else new)
        else:
            out.append(c)
    return "".join(out)


def _luhn(digits: str) -> int:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10


def surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """The replacement of a canonical value; each ``attempt`` gives another, and later ones a little longer."""
    draw, longer = _draws(key, kind, value, attempt), attempt // 8
    more = "0" * longer  # a format may have no free values left
    if kind == "email":
        local, _, domain = value.partition("@")
        host = _draws(key, "domain", domain)
        syllables = SCRIPTS["latin"][0]
        name = "".join(syllables[next(host) % 16] for _ in range(4))
        return f"{_alike(local + 'x' * longer, draw)}@{name}.example"
    if kind == "ip":
        return ".".join(str(1 + next(draw) % 254) for _ in range(4 + longer // 4))
    if kind == "phone":
        fixed = 0 if value[0] != "+" else 2 if value[1] in "17" else 3
        return value[:fixed] + _alike(value[fixed:] + more, draw)
    if kind == "card":
        new = str(1 + next(draw) % 9) + _alike(value[1:-1] + more, draw)
        valid = next(d for d in "0123456789" if _luhn(new + d) == 0)
        return new + (valid if _luhn(value) == 0 else str((int(valid) + 1 + next(draw) % 9) % 10))
    if kind == "iban":
        body = _alike(value[4:] + more, draw)
        rest = int("".join(str(int(c, 36)) for c in body + value[:2] + "00")) % 97
        return f"{value[:2]}{98 - rest:02d}{body}"
    if kind == "surname" or kind.startswith("given-"):
        syllables, endings = SCRIPTS["cyrillic" if re.search("[а-яё]", value) else "latin"]
        length = 2 + next(draw) % 2 + longer
        return "".join(syllables[next(draw) % 16] for _ in range(length)) + endings[kind[6:] if kind != "surname" else ""]
    return _alike(value + more, draw)


def in_format(kind: str, new: str, spelling: str) -> str:
    """A surrogate written like the spelling that it replaces: its separators, spaces and capitals."""
    if kind in ("card", "ssn", "phone", "iban"):
        left = iter(new.lstrip("+"))
        return "".join(next(left, "") if c.isalnum() else c for c in spelling) + "".join(left)
    if kind == "secret":
        return new
    return new.upper() if spelling.isupper() and len(spelling) > 1 else new.capitalize() if kind != "email" and spelling[0].isupper() else new


def _assigned(values: DataFrame, key: bytes) -> DataFrame:
    """``kind, value, attempt, surrogate``: tries again for each surrogate that is taken until all differ."""

    @F.pandas_udf("string")
    def draw(kind: pd.Series, value: pd.Series, attempt: pd.Series) -> pd.Series:
        return pd.Series([surrogate(key, *x) for x in zip(kind, value, attempt)], dtype=object)

    table = stored(values.withColumn("attempt", F.lit(0)).withColumn("surrogate", draw("kind", "value", "attempt")), "surrogates")
    while True:
        first = table.groupBy("kind", "surrogate").agg(F.min(F.struct("attempt", "value")).alias("first"), F.count("*").alias("n")).where("n > 1")
        shared = table.join(first, ["kind", "surrogate"]).where(F.struct("attempt", "value") != F.col("first")).select("kind", "value")
        real = table.select("kind", F.col("surrogate").alias("real"), F.col("value").alias("owner")).join(
            values.withColumnRenamed("value", "real"), ["kind", "real"]).select("kind", F.col("owner").alias("value"))
        again = stored(shared.union(real).distinct(), "taken-surrogates")
        if again.isEmpty():
            return table
        retry = table.join(again, ["kind", "value"], "left_semi").withColumn("attempt", F.col("attempt") + 1)
        table = stored(table.join(again, ["kind", "value"], "left_anti")
                       .union(retry.withColumn("surrogate", draw("kind", "value", "attempt"))), "surrogates")


def with_surrogates(docs: DataFrame, key: str, counted: bool = True) -> DataFrame:
    """The documents with their entities replaced in ``text``, and, if ``counted``, ``n_replaced`` (replacing a column of that name).

    One pass lists the entities; their surrogates are checked against each
    other and against the real values; a second pass writes the texts.  Only the
    few surrogates that needed another attempt are joined to the documents, by
    a hash of the text.  The same key always gives the same surrogates for the
    same corpus.  A null text stays null.
    """
    secret = key.encode()

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(at, kind, canonical(kind, spelling)) for at, text in zip(batch["at"], batch["text"]) if text
                    for _, _, kind, spelling in entities(text)]
            if rows:
                yield pd.DataFrame(rows, columns=["at", "kind", "value"])

    key_of_text = F.xxhash64(docs["text"])
    seen = stored(docs.select(key_of_text.alias("at"), "text").mapInPandas(listed, "at long, kind string, value string").distinct(), "entities")
    table = _assigned(stored(seen.select("kind", "value").distinct(), "distinct-entities"), secret)
    retried = (seen.join(table.where("attempt > 0"), ["kind", "value"]).groupBy("at")
               .agg(F.to_json(F.map_from_entries(F.collect_list(F.struct(F.concat_ws(" ", "kind", "value"), "attempt")))).alias("attempts")))

    @F.pandas_udf("text string, n long")
    def replace(texts: pd.Series, attempts: pd.Series) -> pd.DataFrame:
        rows = []
        for text, changed in zip(texts, attempts):
            changed, parts, end = json.loads(changed) if changed else {}, [], 0
            found = entities(text) if text else []
            for start, stop, kind, spelling in found:
                value = canonical(kind, spelling)
                new = surrogate(secret, kind, value, changed.get(f"{kind} {value}", 0))
                parts += [text[end:start], in_format(kind, new, spelling)]
                end = stop
            rows.append(("".join(parts) + text[end:] if found else text, len(found)))
        return pd.DataFrame(rows, columns=["text", "n"])

    own = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), key_of_text.alias("at"))
    done = own.join(stored(retried, "attempts"), "at", "left").select("doc", replace("doc.text", "attempts").alias("new"))
    kept = [F.col("new.text").alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns if not counted or c != "n_replaced"]
    return done.select(*kept, *[F.col("new.n").alias("n_replaced")] * counted)


def surrogates_job(spark: SparkSession, data_dir: str, key: str = "tessera") -> DataFrame:
    """Every document's text with personal data and secrets replaced, and how many entities it held."""
    return with_surrogates(read_table(spark, data_dir, "documents").select("doc_id", "text"), key)
