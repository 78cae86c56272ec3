import re

from pyspark.sql import functions as F

from reelrank.llm import pii

# Personal data made up for the tests.
TEXT = ("Write to Ana.Ruiz9@mail.example.com or call +1 (743) 555-3824. Card 4111 1111 1111 1111 or 2390409500648960, "
        "from 227.5.221.1. Mr. John Smith met Frau Anna Krause; version 4.0. of 2019-01-02.")


def replaced(make_docs, *texts):
    docs = make_docs([(i, t, None, None) for i, t in enumerate(texts)])
    return [(r.text, r.n_entities) for r in pii.replace_entities(docs, "k").orderBy("doc_id").collect()]


def test_each_entity_changes_and_keeps_its_shape(make_docs):
    (text, n), = replaced(make_docs, TEXT)
    assert n == 7
    address, = re.findall(r"from ([\d.]+)\.", text)  # an address keeps its four numbers, not their digits
    assert address != "227.5.221.1" and len(text) - len(address) == len(TEXT) - len("227.5.221.1")
    for value in ("Ana.Ruiz9", "743) 555", "4111 1111", "2390409500648960", "John", "Smith", "Anna", "Krause"):
        assert value not in text
    for kept in ("Write to ", ".com or call +1 (", "Mr. ", "Frau ", "; version 4.0. of 2019-01-02."):
        assert kept in text


def test_a_person_stays_one_person(make_docs):
    (text, n), (other, _) = replaced(make_docs, "Mr. John Smith came. Mr. Smith sat; Smith left John's Smithy.", "Frau Smith")
    assert n == 4
    first, last, again, bare, john = re.fullmatch(
        r"Mr\. (\p{Lu}\p{Ll}+) (\p{Lu}\p{Ll}+) came\. Mr\. (\w+) sat; (\w+) left (\w+)'s Smithy\.".replace(
            "\\p{Lu}\\p{Ll}+", "[A-Z][a-z]+"), text).groups()
    assert last == again == bare == other.removeprefix("Frau ") and first == john
    assert last != "Smith" and first != "John" and (first[-1], last[-1]) == ("n", "h")


def test_check_digits_stay_as_they_were(spark):
    """Made-up numbers, one in ten with a right check digit."""
    cards = spark.range(4_000_000_000_000_000, 4_000_000_000_002_000).select(F.col("id").cast("string").alias("old"))
    rows = cards.select("old", pii.surrogate(F.col("old"), "k").alias("new")).select(
        "new", F.expr("luhn_check(old)").alias("was"), F.expr("luhn_check(new)").alias("now")).collect()
    assert all(r.was == r.now for r in rows) and sum(r.was for r in rows) == 200
    assert len({r.new for r in rows}) == 2000


def test_phone_numbers_without_separators_keep_only_the_country_code(make_docs):
    for code, rest in (("+1", "4155552671"), ("+49", "15112345678"), ("+351", "912345678")):
        (text, n), = replaced(make_docs, f"call {code}{rest} now")
        assert n == 1 and re.fullmatch(rf"call \{code}\d{{{len(rest)}}} now", text) and rest not in text


def test_one_surrogate_for_an_entity_and_one_entity_for_a_surrogate(spark):
    phones = spark.range(100_000).select(F.format_string("%05d", "id").alias("n"))
    digits = F.transform(F.split("n", ""), lambda c: c.cast("bigint"))
    new = F.array_join(F.transform(pii.permute(digits, F.array_repeat(F.lit(10).cast("bigint"), 5), "k"), lambda x: x.cast("string")), "")
    assert phones.select(new.alias("s")).distinct().count() == 100_000


def test_same_entity_in_other_texts(make_docs, documents):
    rows = replaced(make_docs, "at 10.1.2.3", "10.1.2.3 again", None, "", "plain words 12 only")
    assert rows[0][0].removeprefix("at ") == rows[1][0].removesuffix(" again")
    assert rows[2:] == [(None, 0), ("", 0), ("plain words 12 only", 0)]
    assert pii.colliding_surrogates(documents, "k").isEmpty()


def test_odd_rows(odd_docs, make_docs):
    new = pii.replace_entities(odd_docs, "k")
    assert new.columns == [*odd_docs.columns, "n_entities"] and new.count() == odd_docs.count()
    assert pii.replace_entities(make_docs([]), "k").count() == 0
