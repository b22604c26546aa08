"""Replace personal data by keyed surrogates of the same type and format.

E-mail addresses, phone and card numbers, IP addresses, secrets and names after a title are
found in whole texts, and so is every other mention of such a name in the same text, with or
without its first name. A surrogate is drawn from a keyed hash of type and value, so the same
person or number gets the same surrogate in every document, while nothing leads back
without the key. It has the original's format: digits stay digits, letters stay letters of
the same script and case, card numbers keep a valid check digit, names keep their gender.
All distinct values are checked together: where two would share a surrogate, or a surrogate
is somebody's real value, another one is drawn.
"""

from __future__ import annotations

import hashlib
import re
import secrets
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winscore.llm.runtime import put_back, read_documents, set_aside, ship_package, with_fields, written

_TITLES = {
    "male": r"Mr\.?|Sir|Herr|Monsieur|Señor|Sr\.|Г-н|Господин",
    "female": r"Mrs\.?|Ms\.?|Miss|Frau|Madame|Mme|Mlle|Señora|Sra\.|Г-жа|Госпожа",
}
_NAME = r"[^\W\d_a-zа-яß-ÿ][^\W\d_]+(?:-[^\W\d_]+)?"
# National numbers: area code in brackets or not, then the subscriber's number in usual groups.
_AREA = r"(?:\(0[1-9]\d{0,4}\) ?|0[1-9]\d{0,4}(?: ?[/-] ?| ))"
# A subscriber's number alone is one only after such a word.
_CALLED = "|".join(f"(?<=[{w[0]}{w[0].lower()}]{w[1:]}{end})" for w in ("Call", "Phone", "Tel", "Fax", "Mobile") for end in (" ", ": ", r"\. "))
_NATIONAL = "|".join([
    r"\(\d{3}\)[ .-]?\d{3}[ .-]\d{4}",
    r"\d{3}[ .-]\d{3}[ .-]\d{4}",
    rf"(?:{_CALLED})\d{{3}}[.-]\d{{4}}",
    r"(?:8[ -]?)?\(\d{3,4}\)[ -]?\d{2,3}-\d\d-\d\d",
    r"(?<!\d[.,:/-])0[1-9](?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4})",
    rf"(?<!\d[.,:/-]){_AREA}(?:\d{{5,9}}(?:-\d{{1,4}})?|\d{{3,4}}[ -]\d{{3,5}}|\d{{3}} \d\d \d\d|\d\d(?: \d\d){{2,3}})",
    r"(?<!\d[.,:/-])0[1-9]\d{8,9}",
])
_PATTERNS = {
    "email": r"(?<![\w.+%-])(?P<email>[\w.+%-]++@[\w-]+(?:\.[\w-]+)*\.[A-Za-z]{2,})",
    "secret": r"(?i:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key)[\"']?\s*[=:]\s*[\"']?(?P<secret>(?=[+/=.a-zA-Z_-]*\d)[\w+/=.-]{6,})",
    "key": r"\b(?P<key>(?:AKIA|ghp_|sk_|sk-)\w{12,})",
    "ip": r"(?<![\d.])(?P<ip>(?:\d{1,3}\.){3}\d{1,3})(?![\d.]*\d)",
    "card": r"(?<!\d)(?P<card>\d{4}([ -]?)\d{4}\7\d{4}\7\d{1,7})(?!\d)",
    "phone": rf"(?<![\w.])(?P<phone>\+\d{{1,3}}[ .-]?(?:\(\d{{1,4}}\)[ .-]?)?\d{{2,4}}(?:[ .-]?\d{{2,4}}){{1,3}}|{_NATIONAL})(?!\w)",
    "male": rf"(?<!\w)(?:{_TITLES['male']})\s(?P<male>{_NAME}(?:\s{_NAME})?)",
    "female": rf"(?<!\w)(?:{_TITLES['female']})\s(?P<female>{_NAME}(?:\s{_NAME})?)",
}
_SEPARATED = _PATTERNS["card"].replace(r"([ -]?)", r"(?P<gap>[ -]?)").replace(r"\7", r"(?P=gap)")
FINDER = re.compile("|".join({**_PATTERNS, "card": _SEPARATED}.values()))
_MAYBE = re.compile(rf"[\d@=:]|\b(?:{_TITLES['male']}|{_TITLES['female']})\s")

# First names to choose from, by gender and script.
FIRST_NAMES = {
    ("male", "latin"): "Adam Ben Carl David Emil Felix Hugo Ivan Jonas Karl Leo Max Noah Oscar Paul Simon Tom Victor",
    ("female", "latin"): "Ada Bella Clara Diana Emma Flora Greta Helen Ida Julia Lena Maria Nora Olga Paula Rosa Sara Vera",
    ("male", "cyrillic"): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Максим Олег Павел Роман",
    ("female", "cyrillic"): "Алла Вера Галина Дарья Елена Зоя Ирина Ксения Мария Нина Ольга Татьяна",
}
_SYLLABLES = {"latin": "ba ber dal den for gar hol kin lan mar nor pel ros sel tan vel win zor".split(),
              "cyrillic": "бар вол гор дан зор кал лев мар нов пет ром сол тар фед шув".split()}
_LETTERS = {"latin": "abcdefghijklmnopqrstuvwxyz", "cyrillic": "абвгдежзиклмнопрстуфхцчшэюя"}


def canonical(kind: str, value: str) -> str:
    """What makes two mentions the same entity: digits of numbers, lower-cased words otherwise."""
    return re.sub(r"\D", "", value) if kind in ("card", "phone") else value.lower() if kind in ("email", "male", "female", "surname") else value


def entity_parts(kind: str, value: str) -> list[tuple[str, str]]:
    """What of a mention has a surrogate of its own: first names and the surname of a person, else all of it."""
    if kind not in ("male", "female"):
        return [(kind, value)]
    *first, last = value.split()
    return [*[(kind, f) for f in first], ("surname", last)]


def _draws(key: str, *parts: object) -> Callable[[int], int]:
    """Numbers below a bound, drawn one after another from a keyed hash."""
    seed = hashlib.blake2b("\x1f".join(map(str, parts)).encode(), key=key.encode()[:64], digest_size=32).digest()
    state = [int.from_bytes(seed, "big"), 0]

    def draw(bound: int) -> int:
        if state[0] < bound << 64:
            state[1] += 1
            state[0] = int.from_bytes(hashlib.blake2b(seed + state[1].to_bytes(4, "big"), digest_size=32).digest(), "big")
        state[0], drawn = divmod(state[0], bound)
        return drawn

    return draw


def _script(text: str) -> str:
    return "cyrillic" if re.search("[Ѐ-ӿ]", text) else "latin"


def _same_format(value: str, draw: Callable[[int], int]) -> str:
    out = []
    for ch in value:
        letters = _LETTERS[_script(ch)]
        new = str(draw(10)) if ch.isdigit() else letters[draw(len(letters))] if ch.isalpha() else ch
        out.append(new.upper() if ch.isupper() else new)
    return "".join(out)


def _luhn(digits: str) -> int:
    doubled = [int(d) * (2 if k % 2 else 1) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10


def _put_digits(value: str, digits: str) -> str:
    it = iter(digits)
    return "".join(next(it) if ch.isdigit() else ch for ch in value)


def surrogate(kind: str, value: str, attempt: int, key: str) -> str:
    """The ``attempt``-th surrogate of a value (a part of a mention), in its format."""
    same = canonical(kind, value)
    if kind in ("male", "female", "surname"):
        return _other_name(kind, same, _script(value), attempt, key)
    draw = _draws(key, kind, same, attempt)
    if kind == "email":
        name, _, domain = value.partition("@")
        host, _, top = domain.rpartition(".")
        return f"{_same_format(name, draw)}@{_same_format(host, draw)}.{top}"
    if kind == "ip":
        return ".".join(str(1 + draw(254)) for _ in range(4))
    if kind == "card":
        digits = same[0] + "".join(str(draw(10)) for _ in same[1:])
        if _luhn(same) == 0:
            digits = digits[:-1] + str((10 - _luhn(digits[:-1] + "0")) % 10)
        return _put_digits(value, digits)
    if kind == "phone":
        kept = re.match(r"\+\d+(?=\D)|\(?0", value)
        country = kept[0].lstrip("+(") if kept else ""
        return _put_digits(value, country + "".join(str(2 + draw(8)) if not k else str(draw(10)) for k in range(len(same) - len(country))))
    return _same_format(value, draw)


def _other_name(kind: str, name: str, script: str, attempt: int, key: str) -> str:
    """A first name of the same gender, or a surname, in the same script; later attempts are longer."""
    draw = _draws(key, kind, name, attempt)
    if kind == "surname":
        return "".join(_SYLLABLES[script][draw(len(_SYLLABLES[script]))] for _ in range(3 + attempt)).capitalize()
    names = FIRST_NAMES[kind, script].split()
    return "-".join(names[draw(len(names))] for _ in range(1 + attempt))


def replacement(kind: str, value: str, attempts: dict[str, int], key: str) -> str:
    """What a mention becomes; ``attempts`` has those of "kind:value" parts that are not 0."""
    return " ".join(surrogate(k, v, attempts.get(f"{k}:{canonical(k, v)}", 0), key) for k, v in entity_parts(kind, value))


def find_entities(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of personal data, in order."""
    if not _MAYBE.search(text):
        return []
    return [(k := m.lastgroup if m.lastgroup != "gap" else "card", *m.span(k)) for m in FINDER.finditer(text)]


def _bare_names(names: dict[str, str]) -> re.Pattern[str]:
    """Finds the names as whole words in any case that begin with a capital letter."""
    longest_first = sorted(names, key=lambda n: (-len(n), n))
    return re.compile(rf"(?<!\w)(?=[^\W\d_a-zа-яß-ÿ])(?i:{'|'.join(map(re.escape, longest_first))})(?!\w)")


def with_surrogates(text: str, attempts: dict[str, int], key: str) -> tuple[str, int]:
    """The text with surrogates, and their number; ``attempts`` has those of "kind:value" that are not 0.

    Names found after a title are replaced wherever else they stand, by the same surrogate or
    the part of it that belongs to the first name or surname. A word that is one person's
    surname and another's first name counts as the surname.
    """
    found, surnames, others = [], {}, {}
    for kind, a, b in find_entities(text):
        value = text[a:b]
        new = replacement(kind, value, attempts, key)
        found.append((a, b, new))
        if kind in ("male", "female"):
            *first, last = value.split()
            # On the next line, a word that the text also has in lower case may just begin a sentence.
            if "\n" not in value or not re.search(rf"(?<!\w){re.escape(last.lower())}(?!\w)", text):
                surnames.setdefault(last, new.split()[-1])
            if first:
                others.setdefault(f"{first[0]} {last}", new)
                others.setdefault(first[0], new.split()[0])
    names = others | surnames
    bare = _bare_names(names) if names else None
    names = {name.lower(): new for name, new in names.items()}
    parts, at, n = [], 0, len(found)
    for a, b, new in [*found, (len(text), len(text), "")]:
        for m in bare.finditer(text, at, a) if bare else ():
            parts += [text[at : m.start()], names.get(m[0].lower(), m[0])]
            at, n = m.end(), n + 1
        parts += [text[at:a], new]
        at = b
    return "".join(parts), n


def _entities(docs: DataFrame) -> DataFrame:
    """Distinct (doc_id, kind, value) with values in canonical form."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = set()
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                parts = (part for kind, a, b in find_entities(text) for part in entity_parts(kind, text[a:b]))
                rows.update((doc_id, kind, canonical(kind, value)) for kind, value in parts)
            columns = [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.string(), pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "kind", "value"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, "doc_id long, kind string, value string")


def redrawn(entities: DataFrame, key: str) -> DataFrame:
    """Values (kind, value, attempt) whose first surrogate is taken, with the attempt that is free.

    Rounds go on until no two values of a kind share a surrogate and none is a real value.
    """

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            drawn = [canonical(k, surrogate(k, v, a, key)) for k, v, a in zip(b["kind"], b["value"], b["attempt"])]
            yield b.assign(drawn=drawn)

    values = entities.select("kind", "value").distinct().withColumn("attempt", F.lit(0))
    while True:
        drawn = written(values.mapInPandas(draw, "kind string, value string, attempt int, drawn string"), "surrogates")
        first = drawn.groupBy("kind", "drawn").agg(F.min(F.struct("attempt", "value")).alias("first"), F.count("*").alias("n"))
        shared = first.where("n > 1").select("kind", "drawn", F.col("first.value").alias("winner"))
        real = drawn.select("kind", F.col("value").alias("drawn"), F.lit(None).cast("string").alias("winner"))
        taken = shared.union(real.join(first.select("kind", "drawn"), ["kind", "drawn"], "left_semi"))
        losers = taken.join(drawn, ["kind", "drawn"]).where(~F.col("value").eqNullSafe(F.col("winner")))
        losers = written(losers.select("kind", "value").distinct().withColumn("again", F.lit(1)), "shared-surrogates")
        if losers.isEmpty():
            return drawn.where("attempt > 0").select("kind", "value", "attempt")
        values = drawn.join(losers, ["kind", "value"], "left").select(
            "kind", "value", (F.col("attempt") + F.coalesce("again", F.lit(0))).alias("attempt")
        )


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """The documents with surrogates in ``text`` and the number of replacements in ``n_replaced``.

    The key decides all surrogates, and with it guesses at the original values can be tested:
    keep it secret, and use it again only where surrogates have to match. Needs doc_id and text;
    other columns stay. Texts are searched whole, in time that grows with their length. Texts without personal data are unchanged,
    null texts stay null. An input column ``n_replaced`` is replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("n_replaced", "_attempts")
    entities = written(_entities(docs), "entities")
    again = redrawn(entities, key)
    pair = F.struct(F.concat_ws(":", "kind", "value").alias("entity"), "attempt")
    attempts = entities.join(again, ["kind", "value"]).groupBy("doc_id").agg(F.map_from_entries(F.collect_set(pair)).alias("_attempts"))
    attempts = written(attempts.withColumnRenamed("doc_id", "_doc"), "surrogate-attempts")
    marked = docs.join(attempts, F.col("doc_id").eqNullSafe(F.col("_doc")), "left").drop("_doc")

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for text, own in zip(batch.column("text"), batch.column("_attempts")):
                text = text.as_py()
                new, n = with_surrogates(text or "", dict(own.as_py() or ()), key)
                texts.append(new if n else text)
                counts.append(n)
            names = [n for n in batch.schema.names if n != "_attempts"]
            columns = [pa.array(texts, pa.string()) if n == "text" else batch.column(n) for n in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64())], [*names, "n_replaced"])

    return marked.mapInArrow(replace, with_fields(docs.schema, {"n_replaced": "long"}))


def without_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """The documents with surrogates in ``text``, with the input's own columns."""
    aside, renamed = set_aside(docs, ["n_replaced", "_attempts", "_doc"])
    return put_back(replace_personal_data(aside, key), docs.columns, renamed)


def new_key() -> str:
    """A random key, for surrogates that need not match those of other runs."""
    return secrets.token_hex(32)


def pseudonymous_documents(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Every document of the folder with surrogates for personal data, by a new key unless one is given."""
    return replace_personal_data(read_documents(spark, folder, "doc_id", "text"), key or new_key())
