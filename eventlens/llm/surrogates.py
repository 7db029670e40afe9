"""Personal data in texts replaced by keyed surrogates of the same type and format.

A surrogate depends on the key and the entity alone, so every mention of an
entity, in any document and notation, gets the same one. Given names keep their
gender and script, numbers their grouping and checksum, addresses their shape.
Before texts are rewritten, the surrogates of all distinct entities are checked
against each other and against all real entities. Whatever collides gets the
next surrogate of its sequence; these few exceptions are kept in a sorted file
that tasks memory-map.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cache
from hashlib import blake2b
from typing import NamedTuple
from unicodedata import combining, normalize

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from eventlens.llm.components import saved
from eventlens.llm.files import Table, new_folder, write_file
from eventlens.llm.memory import lean
from eventlens.session import table_path

# Common given names by script and gender, for recognition and as surrogates.
GIVEN_NAMES = {
    ("latin", "f"): "Abigail Adriana Agnes Aisha Alexandra Alice Alicia Alison Amanda Amelia Amina Amy Ana "
                    "Anastasia Andrea Angela Angelica Anita Ann Anna Anne Annette Annie Antonia Ashley Astrid "
                    "Audrey Ayesha Barbara Beatrice Beatriz Bella Beth Betty Beverly Bianca Birgit Brenda "
                    "Brigitte Camila Camille Carmen Carol Carolina Caroline Carolyn Catherine Cecilia Charlotte "
                    "Cheryl Chiara Chloe Christina Christine Cindy Claire Clara Claudia Colleen Cristina Cynthia "
                    "Daniela Deborah Debra Deepa Denise Diana Diane Donna Doris Dorothy Edith Eileen Elaine "
                    "Eleanor Elena Elisa Elizabeth Ella Ellen Emily Emma Erica Erin Esther Eva Evelyn Fatima "
                    "Fiona Frances Francesca Gabriela Gabrielle Gertrude Giulia Gloria Greta Hannah Heather Heidi "
                    "Helen Helena Hilda Ingrid Irene Irina Isabel Isabella Jacqueline Jane Janet Janice Jasmine "
                    "Jean Jennifer Jessica Jill Joan Joanna Josephine Joyce Judith Judy Julia Julie Karen Karin "
                    "Katarzyna Kate Katherine Kathleen Kathryn Katie Kavita Kelly Kimberly Lakshmi Laura Lauren "
                    "Leila Lena Leslie Lillian Linda Lisa Lois Lorraine Louise Lucia Lucy Lydia Magdalena "
                    "Margaret Maria Mariam Marie Marilyn Marta Martha Mary Maureen Megan Mei Melissa Mercedes "
                    "Michelle Mildred Miriam Monica Monika Nadia Nancy Naomi Natalia Natalie Natasha Neha Nicole "
                    "Nina Noor Nora Olga Olivia Pamela Patricia Paula Pauline Phyllis Pooja Priya Rachel Rebecca "
                    "Renata Renee Rita Roberta Rosa Rosemary Ruth Sabine Samantha Sandra Sara Sarah Shannon "
                    "Sharon Sheila Shirley Silvia Simone Sofia Sonia Sophia Sophie Stella Stephanie Sunita Susan "
                    "Susanne Suzanne Svetlana Sylvia Tamara Tanya Tara Tatiana Teresa Theresa Tiffany Tina Tracy "
                    "Ursula Valentina Valerie Vanessa Vera Veronica Wendy Yasmin Yolanda Yuki Yvonne Zainab Zoe".split(),
    ("latin", "m"): "Aaron Abdul Abdullah Abraham Adam Adrian Ahmed Alan Albert Alejandro Alessandro Alex "
                    "Alexander Alfred Ali Allen Amit Anders Andre Andreas Andrew Andrzej Anil Anthony Antoine "
                    "Antonio Arjun Arnold Arthur Arun Ashok Barry Benjamin Bernard Bernd Bill Bob Boris Brandon "
                    "Brian Bruce Bruno Bryan Carl Carlos Charles Chen Chris Christian Christopher Claude Craig "
                    "Curtis Daniel Dave David Deepak Dennis Derek Diego Dieter Dmitri Donald Douglas Edgar "
                    "Eduardo Edward Edwin Emil Emmanuel Enrique Eric Erik Ernest Eugene Fabio Felix Ferdinand "
                    "Fernando Francesco Francis Francisco Frank Franz Fred Frederick Gabriel Gary Geoffrey George "
                    "Gerald Gerard Giorgio Giovanni Giuseppe Glenn Gordon Greg Gregory Guillermo Gustav Hans "
                    "Harold Harry Hassan Hector Heinrich Henri Henry Herbert Hiroshi Howard Hugo Ian Ibrahim Igor "
                    "Isaac Ivan Jack Jacob Jacques Jakob James Jamal Jan Jason Javier Jeff Jeffrey Jeremy Jerome "
                    "Jerry Jesse Jim Joe Johann Johannes John Jonathan Jorge Jose Joseph Joshua Juan Julian "
                    "Jürgen Karl Keith Kenji Kenneth Kevin Klaus Krzysztof Kumar Kurt Kyle Lars Laurent Lawrence "
                    "Leo Leonard Leonardo Louis Luca Lucas Luis Lukas Manuel Marc Marcel Marco Marcus Mario Mark "
                    "Martin Marvin Matteo Matthew Matthias Maurice Max Michael Michel Miguel Mike Mikhail Mohamed "
                    "Mohammad Mohammed Muhammad Nathan Nathaniel Neil Nicholas Nicolas Nikolai Norman Olaf Oliver "
                    "Omar Oscar Otto Pablo Pascal Patrick Paul Pavel Pedro Peter Philip Philippe Phillip Pierre "
                    "Piotr Rafael Rahul Raj Rajesh Ralph Ramesh Ramon Raymond Ricardo Richard Robert Roberto "
                    "Rodrigo Roger Roland Ronald Roy Rudolf Russell Ryan Salvatore Sam Samuel Sanjay Santiago "
                    "Scott Sean Sebastian Sergei Sergio Simon Stanley Stefan Stephen Steve Steven Stuart Sunil "
                    "Suresh Sven Takashi Terry Theodore Thomas Tim Timothy Todd Tom Tomasz Tony Travis Tyler Umar "
                    "Victor Vijay Vikram Vincent Vladimir Walter Wayne Wei Werner Wilhelm William Wolfgang Yusuf "
                    "Zachary".split(),
    ("cyrillic", "f"): "Анна Мария Елена Ольга Наталья Татьяна Ирина Светлана Екатерина Юлия".split(),
    ("cyrillic", "m"): "Александр Сергей Дмитрий Андрей Алексей Иван Михаил Николай Владимир Пётр".split(),
    ("greek", "f"): "Μαρία Ελένη Κατερίνα Σοφία Άννα Βασιλική".split(),
    ("greek", "m"): "Γιώργος Δημήτρης Κώστας Νίκος Γιάννης Παναγιώτης".split(),
}
TITLES = {"f": "Mrs Ms Miss Frau Señora Sra Madame Mme Госпожа Κυρία".split(),
          "m": "Mr Herr Señor Sr Monsieur Господин Κύριος".split(), "": "Dr Prof".split()}

# Beginnings and endings that make up common surnames.
SURNAMES = {
    "latin": ("Ash Barn Birch Black Brad Bran Brook Burn Carl Clay Clif Crom Dal Den Ed Elm Fair Farn Green Hal Hamp Hart "
              "Hasel Haw Hazel Hol Horn Kings Lang Lin Lock Long Marsh Mil New North Oak Old Pem Ray Red Rock Row Rush San "
              "Shel Stan Sten Sut Thorn Wake Wal War Web West Whit Wil Win Wood".split(),
              "berg bourne bridge brook burn bury by croft dale den don field ford gate grove ham hurst land ley low man mere "
              "more ridge shaw stead stein stone ton wald wall way well wick wood worth".split()),
    "cyrillic": ("Иван Петр Волк Сидор Смирн Кузнец Федор Павл Семён Егор Макар Никит Борис Антон Яковл Тимофе Белк Орл Комар "
                 "Жук".split(), ["ов", "овский"]),
    "greek": ("Παπαδ Δημητρ Γιανν Νικολ Κωστ Αντων Γεωργ Βασιλ Μιχαλ Πετρ".split(), ["άκης", "ίδης", "όπουλος"]),
}
_INITIALS = {"latin": "abcdefghijklmnopqrstuvwxyz", "cyrillic": "абвгдежзийклмнопрстуфхцчшщэюя",
             "greek": "αβγδεζηθικλμνξοπρστυφχψω"}


def _plain(word: str) -> str:
    """Lower-case letters without accents."""
    return "".join(c for c in normalize("NFD", word.lower()) if not combining(c))


_GENDER = {_plain(name): (script, gender) for (script, gender), names in GIVEN_NAMES.items() for name in names}
_TITLE = {title: gender for gender, titles in TITLES.items() for title in titles}

_UPPER = "A-ZÀ-ÖØ-ÞΆ-ΏΑ-ΫА-ЯЁ"
# Small words inside names.
_SMALL = "(?:(?:van|von|der|den|de|del|della|di|da|dos|du|la|le|ter|ten|bin|al|el|y) ){0,3}"
_NAMES = re.compile(rf"\b[{_UPPER}][\w'’-]*(?:\.? {_SMALL}[{_UPPER}][\w'’-]*)+")
_CAPITALISED = re.compile(rf"\b[{_UPPER}][\w'’-]+")
# Capitalised words that are no part of a name, and those that follow a whole name but may be a surname too.
_NO_NAMES = set("a an the and or nor but of in on at to for from by with as is was are were has had have will would can "
                "could may did does do said says he she it they we you i his her its their our your my this that these "
                "those if when then there who what where why how which not no yes after before about into over under "
                "monday tuesday wednesday thursday friday saturday sunday january february march april june july august "
                "september october november december jr sr ii iii iv phd md inc ltd llc".split())
_AFTER_NAMES = set("university college school institute foundation center centre hospital museum library airport street "
                   "avenue road square park bridge island county company corporation group award prize president "
                   "director manager chairman professor minister senator editor author phone email tel".split())
_NAME = re.compile(r"[\w'’-]+")
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_NUMBERS = re.compile(
    rf"(?P<address>(?<![\d.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\d))"
    r"|(?P<phone>(?<!\w)\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,3}(?!\d)"
    r"|(?<!\w)\(\d{3}\) ?\d{3}-\d{4}(?!\d)|(?<![\w-])\d{3}-\d{3}-\d{4}(?![\w-])"
    r"|(?<![\w.+-])(?<!\d )(?:1[ .-])?(?:\([2-9]\d\d\)[ .-]?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]\d{4}(?![\w-]|[ .]\d))"
    r"|(?P<card>(?<!\w)\d{4}(?:[ -]\d{4}){3}(?!\w)|(?<!\w)\d{13,19}(?!\w))"
    r"|(?P<person>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))")
# Quick to search for: what any of the above begins with or holds.
_DIGITS = re.compile(r"[0-9][0-9.() +-]{6,}")
_TWO_NAMES = re.compile(rf"[{_UPPER}][\w'’-]*\.? (?={_SMALL}[{_UPPER}])")
_LOCAL = re.compile(r"[\w.%+-]+$")
_DOMAIN = re.compile(r"(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}")
_SECRET_WORDS = ("token", "secret", "password", "key", "TOKEN", "SECRET", "PASSWORD", "KEY", "Token", "Password", "Key")
_SECRET = re.compile(r"""(?i)(?:token|secret|password|key)["']?\s*[:=]\s*["']?([\w+/.~-]{8,})""")

Batches = Iterator[pa.RecordBatch]


class Entity(NamedTuple):
    """One mention: where it stands, its type, and its value without notation."""

    start: int
    end: int
    kind: str
    value: str


def find_entities(text: str) -> list[Entity]:
    """Names, e-mail and IP addresses, phone, card and person numbers, and secrets, in order and without overlap."""
    found = []
    at = text.find("@")
    while at >= 0:
        domain, reach = _DOMAIN.match(text, at + 1), 64
        local = domain and _LOCAL.search(text, max(0, at - reach), at)
        while local and 0 < local.start() == at - reach:
            reach *= 2
            local = _LOCAL.search(text, max(0, at - reach), at)
        if local:
            found.append(Entity(local.start(), domain.end(), "email", text[local.start():domain.end()].lower()))
        at = text.find("@", at + 1)
    for digits in _DIGITS.finditer(text):
        for match in _NUMBERS.finditer(text, max(0, digits.start() - 2), digits.end() + 1):
            value = match[0] if match.lastgroup == "address" else re.sub(r"\D", "", match[0])
            found.append(Entity(*match.span(), match.lastgroup, value))
    if any(word in text for word in _SECRET_WORDS):
        found += [Entity(*match.span(1), "secret", match[1].lower()) for match in _SECRET.finditer(text)]
    at, names = 0, []
    for two in _TWO_NAMES.finditer(text):
        match = _NAMES.match(text, two.start()) if two.start() >= at else None
        if match:
            names += _names(match)
            at = match.end()
    found += names
    kinds = {x.value: x.kind for x in reversed(names) if not x.kind.startswith("initial")}
    for word in _CAPITALISED.finditer(text) if kinds else ():
        value = _bare(word[0])
        if value.lower() not in kinds:
            value = re.split("['’-]", value)[0]
        if value.lower() in kinds:
            found.append(Entity(word.start(), word.start() + len(value), kinds[value.lower()], value.lower()))
    found.sort(key=lambda x: (x.start, -x.end))
    kept: list[Entity] = []
    for entity in found:
        if not kept or entity.start >= kept[-1].end:
            kept.append(entity)
    return kept


def _bare(word: str) -> str:
    """A word without the ending of a possessive."""
    return re.sub("['’-]+(?:[sS]['’-]*)?$", "", word)


def _names(match: re.Match) -> Iterator[Entity]:
    """Names in a run of capitalised words: all words after a title, or from a known given name on.

    A name ends at a full stop, unless that follows an initial, and at words that are no names.
    """
    text, words = match.string, list(_NAME.finditer(match.string, *match.span()))
    i = 0
    while i < len(words) - 1:
        first, gender = i, None
        while first < len(words) - 1 and words[first][0] in _TITLE:
            gender = _TITLE[words[first][0]] or gender or ""
            first += 1
        if gender is None and _plain(words[i][0]) not in _GENDER:
            i += 1
            continue
        end, surname = first, False
        while end < len(words):
            word = words[end][0]
            initial = len(word) == 1 and text[words[end].end():words[end].end() + 1] == "."
            if (end > first and len(words[end - 1][0]) > 1 and text[words[end - 1].end()] == "."
                    or word.lower() in _NO_NAMES and not initial or surname and word.lower() in _AFTER_NAMES):
                break
            surname |= word[0].isupper() and not initial and end > first and _plain(word) not in _GENDER
            end += 1
        while end > first and words[end - 1][0][0].islower():
            end -= 1
        if end - first < (2 if gender is None else 1):
            i = first + 1
            continue
        for at in range(first, end):
            word = _bare(words[at][0])
            if word[0].islower():
                continue
            given = _GENDER.get(_plain(word)) or at == first and gender and (_script(word), gender)
            kind = (f"initial {_script(word)}" if len(word) == 1 else
                    f"given {given[0]} {given[1]}" if given and at < end - 1 else f"surname {_script(word)}")
            yield Entity(words[at].start(), words[at].start() + len(word), kind, word.lower())
        i = end


def _script(word: str) -> str:
    return "cyrillic" if "Ѐ" <= word[0] <= "ӿ" else "greek" if "Ͱ" <= word[0] <= "Ͽ" else "latin"


def _stream(key: bytes, *about) -> Iterator[int]:
    """Endless keyed numbers for one entity and attempt."""
    block = 0
    while True:
        data = blake2b("\0".join(map(str, (*about, block))).encode(), key=key).digest()
        yield from (int.from_bytes(data[i:i + 4], "little") for i in range(0, 64, 4))
        block += 1


def _alike(text: str, numbers: Iterator[int]) -> str:
    """Random characters of the same classes; lower-case hexadecimal text stays that."""
    letters = "abcdef" if re.fullmatch(r"[0-9a-f]+", text) else "abcdefghijklmnopqrstuvwxyz"
    return "".join(str(next(numbers) % 10) if c.isdigit() else letters[next(numbers) % len(letters)] if c.isalpha()
                   else c for c in text)


def _luhn(digits: str) -> int:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10


@cache
def _other_names(key: bytes, script: str, gender: str) -> dict[str, str]:
    """For each listed given name another one, so that different names stay different."""
    names = sorted(GIVEN_NAMES[script, gender], key=lambda x: blake2b(x.encode(), key=key).digest())
    return {_plain(name): other.lower() for name, other in zip(names, names[1:] + names[:1])}


def surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """The surrogate of an entity's value; further attempts give others, from spaces that grow where they are small."""
    numbers = _stream(key, kind, value, attempt)
    if kind == "email":
        local, _, domain = value.partition("@")
        *labels, top = domain.split(".")
        host = _stream(key, "domain", domain)
        return f"{_alike(local, numbers)}{_alike('x' * attempt, numbers)}@{'.'.join(_alike(x, host) for x in labels)}.{top}"
    if kind == "address":
        return ".".join(str(1 + next(numbers) % 254) for _ in range(4))
    if kind == "card":
        digits = _alike(value, numbers)
        body = digits[:-1]
        check = (10 - _luhn(body + "0")) % 10
        return body + str(check if _luhn(value) == 0 else (check + 1 + next(numbers) % 9) % 10)
    if kind == "phone":
        digits = list(value[0] + _alike(value[1:], numbers))
        for at in (-10, -7) if len(digits) >= 10 else ():
            # Area codes and exchanges begin with 2 to 9.
            if value[at] > "1" >= digits[at]:
                digits[at] = str(2 + next(numbers) % 8)
        return "".join(digits)
    what, *about = kind.split(" ")
    if what == "initial":
        letters = _INITIALS[about[0]]
        return letters[(letters.find(value) + 1 + next(_stream(key, kind)) % (len(letters) - 1)) % len(letters)]
    # With each attempt there are more names to choose from: double ones, then longer ones.
    count = 1 + attempt // 2 + (attempt > 0)
    if what == "given":
        listed = _other_names(key, *about)
        if not attempt and _plain(value) in listed:
            return listed[_plain(value)]
        names = GIVEN_NAMES[about[0], about[1]]
        return "-".join(names[next(numbers) % len(names)].lower() for _ in range(max(2, count)))
    if what == "surname":
        first, last = SURNAMES[about[0]]
        name = "-".join(first[next(numbers) % len(first)] + last[next(numbers) % len(last)] for _ in range(count)).lower()
        if about[0] == "cyrillic" and value.endswith("а"):
            name = re.sub("ов(?=-|$)", "ова", name.replace("овский", "овская"))
        return name
    return _alike(value, numbers)


def _written(mention: str, kind: str, new: str) -> str:
    """A surrogate in the notation of the mention: its separators, or its upper and lower case."""
    if kind in ("phone", "card", "person"):
        digits = iter(new)
        return "".join(next(digits) if c.isdigit() else c for c in mention)
    if kind.startswith(("given", "surname", "initial")):
        return new.upper() if len(mention) > 1 and mention.isupper() else "-".join(x.capitalize() for x in new.split("-"))
    if len(new) == len(mention):
        return "".join(n.upper() if c.isupper() else n for n, c in zip(new, mention))
    return new.upper() if mention.isupper() else new


def _entities(batches: Batches) -> Batches:
    for batch in batches:
        found = {x[2:] for text in batch.column(0).to_pylist() if text for x in find_entities(text)}
        yield pa.RecordBatch.from_pylist([{"kind": kind, "value": value} for kind, value in found],
                                         pa.schema([("kind", pa.string()), ("value", pa.string())]))


def _entity_key(kind: str, value: str) -> int:
    return int.from_bytes(blake2b(f"{kind}\0{value}".encode(), digest_size=8).digest(), "little")


def _write_attempts(folder: str) -> Callable[[pa.Table], pa.Table]:
    def write(table: pa.Table) -> pa.Table:
        keys = np.array([_entity_key(*x) for x in zip(*(table.column(c).to_pylist() for c in ("kind", "value")))],
                        np.uint64)
        order = np.argsort(keys)
        attempts = table.column("attempt").to_numpy().astype(np.uint64)
        return pa.table({"first": keys[order][:1].view(np.int64),
                         "file": [write_file(folder, "attempts", keys[order], attempts[order])]})
    return write


def later_attempts(texts: DataFrame, key: bytes) -> list[str]:
    """Files of the entities in one text column whose first surrogate collides, each with the attempt that doesn't."""
    def name(batches: Batches) -> Batches:
        for batch in batches:
            new = [surrogate(key, *x) for x in zip(*(batch.column(i).to_pylist() for i in range(3)))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(new, pa.string())],
                                             ["kind", "value", "attempt", "new"])

    schema = "kind string, value string, attempt int, new string"
    # Initials are too few to avoid those of others; each alphabet is shifted as a whole.
    real = saved(texts.mapInArrow(lean(_entities), "kind string, value string").where("kind not like 'initial%'").distinct())
    named = saved(real.withColumn("attempt", F.lit(0)).mapInArrow(name, schema))
    while True:
        first = named.groupBy("kind", "new").agg(F.min(F.struct("attempt", "value")).alias("first"), F.count("*").alias("n"))
        # Many people share a given name, so a surrogate may be one that is in use.
        used = real.where("kind not like 'given%'").select("kind", F.col("value").alias("new"), F.lit(True).alias("real"))
        taken = (first.join(used, ["kind", "new"], "left")
                 .where("n > 1 or real"))
        clashing = named.join(taken, ["kind", "new"]).where("real or value <> first.value").select("kind", "value")
        clashing = saved(clashing)
        if clashing.isEmpty():
            break
        again = named.join(clashing, ["kind", "value"]).select("kind", "value", (F.col("attempt") + 1).alias("attempt"))
        named = saved(named.join(clashing, ["kind", "value"], "left_anti").select("kind", "value", "attempt", "new")
                      .union(again.mapInArrow(name, schema)))
    folder = new_folder(texts.sparkSession, "surrogates")
    files = (named.where("attempt > 0").groupBy(F.substring(F.sha1(F.concat("kind", "value")), 1, 2))
             .applyInArrow(_write_attempts(folder), "first long, file string"))
    return [row.file for row in files.collect()]


def _replace(key: bytes, files: list[str], text_column: str) -> Callable[[Batches], Batches]:
    """Replace the named text column; the last two columns get what was found."""
    def emit(batches: Batches) -> Batches:
        tables = [Table([file], 1) for file in files]
        known: dict[tuple[str, str], str] = {}
        for batch in batches:
            texts, counts, kinds = [], [], []
            for text in batch.column(text_column).to_pylist():
                parts, at, found = [], 0, find_entities(text) if text else []
                for entity in found:
                    about = entity.kind, entity.value
                    if about not in known:
                        if len(known) >= 100_000:
                            known.clear()
                        wanted = np.array([_entity_key(*about)], np.uint64)
                        attempt = sum(int(table.find(wanted)[1][0, 0]) for table in tables)
                        known[about] = surrogate(key, *about, attempt)
                    parts += text[at:entity.start], _written(text[entity.start:entity.end], entity.kind, known[about])
                    at = entity.end
                texts.append("".join(parts) + text[at:] if found else text)
                counts.append(len(found))
                kinds.append(sorted({x.kind.split(" ")[0] for x in found}))
            columns = [pa.array(texts, pa.string()) if name == text_column else batch.column(name)
                       for name in batch.schema.names]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(counts, pa.int64()), pa.array(kinds, pa.list_(pa.string()))],
                [*batch.schema.names, "n_replaced", "kinds"])
    return emit


def replace_entities(documents: DataFrame, key: bytes, text_column: str = "text") -> DataFrame:
    """``documents`` with surrogates in the text column, and the new columns ``n_replaced`` and ``kinds``.

    Different entities of a kind have different surrogates, and all mentions of
    an entity share one. None is a real entity of these documents, but for
    initials and given names, which many people share. A part of a name also counts where it stands alone in the
    same text.
    ``key`` must be kept secret: who has it can tell which surrogate a guessed
    value gets. Null texts stay null and texts without entities unchanged. All
    rows and other columns are carried along, but for ones that are already
    named ``n_replaced`` or ``kinds``.
    """
    documents = documents.drop("n_replaced", "kinds")
    files = later_attempts(documents.select(text_column), key)
    schema = StructType([*documents.schema.fields, StructField("n_replaced", LongType()),
                         StructField("kinds", ArrayType(StringType()))])
    return documents.mapInArrow(lean(_replace(key, files, text_column)), schema)


def run_surrogates(spark: SparkSession, tables_dir: str, key: bytes = b"replace this key") -> DataFrame:
    """All documents with surrogates for the personal data in them."""
    return replace_entities(spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text"), key)
