"""Replacing personal data by surrogates of the same kind and shape.

A surrogate is the entity itself under a keyed permutation.  Each character is
moved within its own class (digits, vowels or consonants of its script and
case), so the format stays.  The permutation is a Feistel network over the
characters: two entities of one shape never get the same surrogate, and an
entity gets the same surrogate wherever it occurs, without any shared table.

First name and surname are exchanged each for itself.  A document that calls someone
"Mr. John Smith" may later say "Mr. Smith" or only "Smith": both get the same new
surname.  A card number's last digit is set so that its check digit stays as right or
wrong as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.text import free_name

# Characters are exchanged within a class: digits, then vowels and consonants by case and script.
CLASSES = [
    "0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
    "áàâäãéèêëíîïóôöõúùûü", "ÁÀÂÄÃÉÈÊËÍÎÏÓÔÖÕÚÙÛÜ", "çñß", "ÇÑ",
    "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЫЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ",
    "αεηιουω", "βγδζθκλμνξπρστφχψ", "ΑΕΗΙΟΥΩ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ",
]
ROUNDS = 6

_ALONE, _OVER = r"(?<![\p{L}\p{N}])", r"(?![\p{L}\p{N}])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
# Titles tell a name's gender; they stay, and so does the last letter of each name.
TITLES = "Mr|Mrs|Ms|Miss|Herr|Frau|Monsieur|Madame|Mme|Señor|Señora|Господин|Госпожа"
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+",
    "ip": rf"(?<![\p{{L}}\p{{N}}.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)",
    "card": rf"{_ALONE}(?:\d{{4}}[ -]\d{{4}}[ -]\d{{4}}[ -]\d{{4}}|\d{{13,19}}){_OVER}",
    "phone": rf"(?:\+\d{{1,3}}[ .-]?(?:\(\d{{1,4}}\)|\d{{1,4}})|{_ALONE}(?:\(\d{{3}}\)|\d{{3}}(?=[.-])))(?:[ .-]?\d{{2,4}}){{2,4}}{_OVER}",
    "name": rf"{_ALONE}(?:{TITLES})\.? \p{{Lu}}\p{{Ll}}+(?: \p{{Lu}}\p{{Ll}}+)?",
}
ANY = "|".join(PATTERNS.values())
# Nearly every text without one of these characters and titles holds no entity: a quick first look.
HINT = rf"[@\d]|{TITLES}"
# What stays of an entity before and behind the part that is exchanged.
# Country codes have one to three digits, and none starts another.
_COUNTRY = r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3})"
KEPT_START = {"phone": rf"^({_COUNTRY})"}
KEPT_END = {"email": r"(\.[^.]+)$"}


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def permute(numbers: Column, sizes: Column, key: str) -> Column:
    """A keyed permutation of all arrays with ``numbers[i]`` from 0 to ``sizes[i] - 1``.

    Each round shifts every other number by a hash of those between, which a
    reversed round could take back: no two arrays meet.
    """
    def one_round(values: Column, k: Column) -> Column:
        def moves(i: Column) -> Column:
            return (i + k) % 2 == 0

        others = F.array_join(F.transform(values, lambda v, i: F.when(moves(i), "").otherwise(v.cast("string"))), ",")
        return _let(F.sha2(F.concat_ws("|", F.lit(key), k.cast("string"), others), 256), lambda digest: F.transform(
            values, lambda v, i: F.when(moves(i), F.pmod(v + F.pmod(F.xxhash64(digest, i), F.get(sizes, i)), F.get(sizes, i)))
            .otherwise(v)))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), numbers, one_round)


def _exchange(text: Column, key: str) -> Column:
    """Permutes the characters of ``text`` within their classes; other characters stay."""
    classes = F.array(*[F.lit(c) for c in CLASSES])
    own = F.transform(F.split(text, ""), lambda c: F.struct(
        c.alias("c"), F.coalesce(F.get(F.filter(classes, lambda x: F.contains(x, c) & (c != "")), F.lit(0)), c).alias("of")))

    def spell(chars: Column) -> Column:
        numbers = F.transform(chars, lambda x: F.greatest(F.instr(x["of"], x["c"]) - 1, F.lit(0)).cast("bigint"))
        sizes = F.transform(chars, lambda x: F.greatest(F.length(x["of"]), F.lit(1)).cast("bigint"))
        return _let(permute(numbers, sizes, key), lambda moved: F.array_join(F.transform(
            chars, lambda x, i: F.substr(x["of"], (F.get(moved, i) + 1).cast("int"), F.lit(1))), ""))

    return _let(own, spell)


def _exchange_ip(address: Column, key: str) -> Column:
    octets = F.transform(F.split(address, r"\."), lambda x: x.cast("bigint"))
    return F.array_join(F.transform(permute(octets, F.array_repeat(F.lit(256).cast("bigint"), 4), key),
                                    lambda x: x.cast("string")), ".")


def _exchange_names(names: Column, key: str) -> Column:
    """Each word of ``names`` for itself, up to its last letter."""
    return F.array_join(F.transform(F.split(names, " "), lambda word: F.concat(
        _exchange(F.substr(word, F.lit(1), F.length(word) - 1), key), F.right(word, F.lit(1)))), " ")


def check_digit(number: Column) -> Column:
    """The digit that completes ``number`` by the Luhn formula; other characters don't count."""
    digits = F.reverse(F.split(F.regexp_replace(number, r"\D", ""), ""))
    weighed = F.transform(digits, lambda d, i: F.when(i % 2 == 0, (2 * d.cast("int")) % 10 + F.floor(d.cast("int") / 5))
                          .otherwise(d.cast("int")).cast("int"))
    return (10 - F.aggregate(weighed, F.lit(0), lambda a, x: a + x) % 10) % 10


def _exchange_card(number: Column, key: str) -> Column:
    body, last = F.substr(number, F.lit(1), F.length(number) - 1), F.right(number, F.lit(1)).cast("int")
    return _let(_exchange(body, key), lambda new: F.concat(
        new, F.pmod(check_digit(new) + last - check_digit(body), F.lit(10)).cast("string")))


def kind_of(entity: Column) -> Column:
    """The first kind whose pattern is the whole entity; null for a name without its title."""
    return F.coalesce(*[F.when(entity.rlike(f"^(?:{p})$"), F.lit(k)) for k, p in PATTERNS.items()])


def surrogate(entity: Column, key: str) -> Column:
    """The replacement of one entity, the same for the same ``key`` everywhere."""
    kind = kind_of(entity)

    def kept(patterns: dict[str, str]) -> Column:
        found = [F.when(kind == k, F.regexp_extract(entity, p, 1)) for k, p in patterns.items()]
        return F.coalesce(*found, F.lit(""))

    def inner(ends: Column) -> Column:
        body = F.substr(entity, F.length(ends["a"]) + 1,
                        F.length(entity) - F.length(ends["a"]) - F.length(ends["b"]))
        return F.concat(ends["a"], _exchange(body, key), ends["b"])

    title = F.regexp_extract(entity, rf"^((?:{TITLES})\.? )", 1)
    return F.when(kind == "ip", _exchange_ip(entity, key)).when(kind == "card", _exchange_card(entity, key)).when(
        kind == "name", F.concat(title, _exchange_names(F.substr(entity, F.length(title) + 1), key))).when(
        kind.isNull(), _exchange_names(entity, key)).otherwise(
        _let(F.struct(kept(KEPT_START).alias("a"), kept(KEPT_END).alias("b")), inner))


def _pattern(text: Column) -> Column:
    """What to look for in a text: all kinds, and the names that it gives with a title."""
    names = F.array_distinct(F.flatten(F.transform(
        F.regexp_extract_all(text, F.lit(f"({PATTERNS['name']})"), 1),
        lambda x: F.split(F.regexp_replace(x, rf"^(?:{TITLES})\.? ", ""), " "))))
    return F.when(text.rlike(PATTERNS["name"]), F.concat(F.lit(f"{ANY}|{_ALONE}(?:"), F.array_join(names, "|"), F.lit(f"){_OVER}"))
                  ).otherwise(F.lit(ANY))


def replace_entities(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced, and the number of entities in ``n_entities``.

    ``key`` is a secret: who knows it can undo the replacement.  All other text
    stays as it is.  A null text stays null with no entities.
    """
    text, pattern, found = F.col("text"), free_name(docs, "_pattern"), free_name(docs, "_found")
    entities = F.regexp_extract_all(text, F.concat(F.lit("("), F.col(pattern), F.lit(")")), F.lit(1))
    rows = (docs.withColumn(pattern, F.when(text.rlike(HINT), _pattern(text)))
            .withColumn(found, F.when(F.size(entities) > 0, entities)))
    replaced = _let(F.split(text, F.col(pattern)), lambda gaps: F.array_join(F.transform(gaps, lambda gap, i: F.concat(
        gap, F.when(i < F.size(found), surrogate(F.get(F.col(found), i), key)).otherwise(""))), ""))
    return (rows.withColumn("text", F.when(F.col(found).isNotNull(), replaced).otherwise(text))
            .withColumn("n_entities", F.coalesce(F.size(found), F.lit(0)))
            .drop(found, pattern))


def colliding_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """Surrogates that stand for more than one entity of ``docs``: none, unless a pattern breaks the rule."""
    entities = (docs.where(F.col("text").rlike(HINT))
                .select(F.explode(F.regexp_extract_all("text", F.lit(f"({ANY})"), 1)).alias("entity")).distinct())
    return (entities.groupBy(surrogate(F.col("entity"), key).alias("surrogate"))
            .agg(F.count(F.lit(1)).alias("n_entities")).where("n_entities > 1"))


def documents_without_pii(spark, base_dir: str, key: str = "reelrank") -> DataFrame:
    """Every document with surrogates in place of personal data."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return replace_entities(docs, key)
