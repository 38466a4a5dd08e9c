"""Surrogates for personal data: each person, address or number gets another of its kind.

A surrogate depends on a secret key and what it replaces, so the same entity reads the same in
every document and in every notation.  It keeps the format: digits stay digits, a card number's
checksum stays right or wrong, names keep their script, case and grammatical gender.  No two
entities share a surrogate, and no surrogate is an entity of the corpus.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from followgraph.llm.workspace import saved

MALE, FEMALE = r"Mr|MR|Herr|Herrn|Monsieur|Señor|Sr", r"Mrs|MRS|Ms|Miss|Frau|Madame|Mme|Señora|Sra"
#: What counts as personal, by kind.  Each starts where no such word or number could have begun
#: before and never gives back what it took, so long texts take time in proportion.
KINDS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}_%+-]++(?:\.[\p{L}\p{N}_%+-]++)*+@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "phone": r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]?\d{4}(?!\d)|(?<![\d+])\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\d)",
    "national_id": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "card": r"(?<!\d)\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\d)",
    "secret": r"(?<![\p{L}\p{N}])(?:AKIA[0-9A-Z]{16}|[0-9a-f]{24,128}|[0-9A-F]{24,128})(?![\p{L}\p{N}])",
    "person": rf"(?<![\p{{L}}\p{{N}}])(?:{MALE}|{FEMALE})\.? \p{{Lu}}[\p{{L}}'-]++(?: \p{{Lu}}[\p{{L}}'-]++)?",
}
ANY = "|".join(KINDS.values())

_SYLLABLES = ["ba", "de", "fi", "go", "ka", "le", "mi", "no", "pa", "re", "si", "to", "va", "lu", "ro", "ne"]
_ENDINGS = {"given_male": ["n", "s", "r", "d"], "given_female": ["a", "na", "la", "ra"], "family": ["ler", "son", "man", "rt"]}


def _pick(values: list[str], digest: Column, place: int) -> Column:
    """One of 4 or 16 values, by a hexadecimal digit of a digest."""
    digit = F.conv(F.substring(digest, place, 1), 16, 10).cast("int")
    return F.element_at(F.array(*map(F.lit, values)), digit % len(values) + 1)


def _filled(pattern: Column, digest: Column) -> Column:
    """Other digits for digits, letters for letters; hexadecimal texts stay hexadecimal."""
    hexadecimal = pattern.rlike("^[0-9a-f]{24,}$")

    def other(char: Column, place: Column) -> Column:
        number = F.conv(F.substring(digest, place * 2 % 127 + 1, F.lit(2)), 16, 10).cast("int")
        letter = F.char(F.lit(97) + number % F.when(hexadecimal, 6).otherwise(26))
        return F.when(char.rlike("[0-9]"), (number % 10).cast("string")).when(char.rlike(r"\p{Lu}"), F.upper(letter)).when(char.rlike(r"\p{L}"), letter).otherwise(char)

    return F.array_join(F.transform(F.split(pattern, ""), other), "")


def _luhn(digits: Column) -> Column:
    """The checksum of card numbers: 0 for a valid one."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(values, F.lit(0), lambda total, v: total + F.when(v > 9, v - 9).otherwise(v)) % 10


def surrogate(kind: Column, value: Column, key: str, attempt: int) -> Column:
    """Another value of the same kind, in the notation-free form that ``_parts`` gives."""
    digest = F.sha2(F.concat_ws("\0", F.lit(key), kind, value, F.lit(str(attempt))), 512)
    octets = [(F.conv(F.substring(digest, n, 2), 16, 10).cast("int") % 254 + 1).cast("string") for n in (1, 3, 5, 7)]
    digits = _filled(value, digest)
    last = F.pmod(F.substring(digits, -1, 1).cast("int") + _luhn(value) - _luhn(digits), F.lit(10)).cast("string")
    stem = F.concat(*(_pick(_SYLLABLES, digest, n) for n in range(1, 4 + min(attempt, 8))))
    name = F.concat(stem, F.coalesce(*(F.when(kind == k, _pick(v, digest, 30)) for k, v in _ENDINGS.items()), F.lit("")))
    cyrillic = F.translate(name, "abdefgiklmnoprstuv", "абдефгиклмнопрстув")
    return (F.when(kind == "ip", F.concat_ws(".", *octets))
            .when(kind == "card", F.concat(F.substring(digits, F.lit(1), F.length(digits) - 1), last))
            .when(kind == "phone", F.concat(F.substring(value, 1, 1), F.substring(digits, F.lit(2), F.length(digits))))
            .when(kind == "email", F.concat(F.regexp_extract(digits, r"^(.*)\.", 1), F.regexp_extract(value, r"\.[^.]*$", 0)))
            .when(kind.isin(*_ENDINGS), F.when(value.rlike(r"\p{IsCyrillic}"), cyrillic).otherwise(name))
            .otherwise(digits))


def _parts(found: Column) -> Column:
    """The entities of a found text: ``kind``, ``value`` free of notation, and ``shown`` as written.
    A person's title is a part of kind null, which stays."""
    kind = F.coalesce(*(F.when(found.rlike(f"^(?:{p})$"), F.lit(k)) for k, p in KINDS.items()))
    value = F.when(kind.isin("phone", "card", "national_id"), F.regexp_replace(found, r"\D", "")).when((kind == "email") | (kind == "secret") & ~found.startswith("AKIA"), F.lower(found)).otherwise(found)
    words = F.split(found, " ")
    given = F.when(words[0].rlike(rf"^(?:{MALE})\.?$"), "given_male").otherwise("given_female")
    names = F.transform(words, lambda w, i: F.struct(F.when(i == F.size(words) - 1, "family").when(i > 0, given).alias("kind"), F.lower(w).alias("value"), w.alias("shown")))
    return F.when(kind == "person", names).otherwise(F.array(F.struct(kind.alias("kind"), value.alias("value"), found.alias("shown"))))


def _written(shown: Column, value: Column) -> Column:
    """A surrogate in the notation of what it replaces."""
    digit = F.transform(F.split(shown, ""), lambda c, i: F.when(c.rlike("[0-9]"), F.substring(value, F.length(F.regexp_replace(F.substring(shown, F.lit(1), i + 1), r"\D", "")), F.lit(1))).otherwise(c))
    return (F.when(F.col("kind").isin("phone", "card", "national_id"), F.array_join(digit, ""))
            .when((F.col("kind") == "secret") & (shown == F.upper(shown)), F.upper(value))
            .when(F.col("kind").isin(*_ENDINGS), F.when(shown == F.upper(shown), F.upper(value)).otherwise(F.initcap(value))).otherwise(value))


def surrogate_table(spark: SparkSession, entities: DataFrame, key: str) -> DataFrame:
    """``kind``, ``value`` and ``surrogate`` for distinct entities.

    Of entities with the same surrogate the smallest keeps it; the others, and any whose surrogate
    is itself an entity, try again until none is left.
    """
    entities = saved(spark, entities.select("kind", "value").distinct(), "entities")
    pending, done = entities, None
    for attempt in count():
        tried = pending.withColumn("surrogate", surrogate(F.col("kind"), F.col("value"), key, attempt))
        taken = entities.select("kind", F.col("value").alias("surrogate"))
        taken = taken.union(done.select("kind", "surrogate")) if done else taken
        first = tried.join(taken, ["kind", "surrogate"], "left_anti").groupBy("kind", "surrogate").agg(F.min("value").alias("value"))
        first = saved(spark, first.select("kind", "value", "surrogate"), "surrogates")
        done = done.union(first) if done else first
        pending = saved(spark, pending.join(first, ["kind", "value"], "left_anti"), "clashes")
        if pending.isEmpty():
            return done


def replace_personal_data(spark: SparkSession, docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text``, and ``n_replaced``, the number of places.

    All other columns and rows stay, repeated rows too; a null text stays null.  A column
    ``n_replaced`` that is there already gives way.  ``key``: the secret that the surrogates
    depend on.
    """
    docs = docs.drop("n_replaced")
    found = F.regexp_extract_all("text", F.lit(ANY), F.lit(0))
    clean = docs.where(F.coalesce(~F.col("text").rlike(ANY), F.lit(True))).withColumn("n_replaced", F.lit(0))
    rows = saved(spark, docs.where(F.col("text").rlike(ANY)).select(F.struct(*docs.columns).alias("doc"), found.alias("found"), F.monotonically_increasing_id().alias("row")), "personal")
    places = rows.select("row", F.posexplode("found").alias("place", "entity"))
    parts = saved(spark, places.select("row", "place", F.posexplode(_parts(F.col("entity"))).alias("part", "entity")).select("row", "place", "part", "entity.*"), "entity-places")
    table = surrogate_table(spark, parts.where("kind is not null"), key)

    written = parts.join(table, ["kind", "value"], "left").select("row", "place", "part", F.coalesce(_written(F.col("shown"), F.col("surrogate")), "shown").alias("shown"))
    texts = written.groupBy("row", "place").agg(F.array_sort(F.collect_list(F.struct("part", "shown"))).alias("parts"))
    texts = texts.select("row", F.struct("place", F.array_join("parts.shown", " ").alias("shown")).alias("entry"))
    texts = texts.groupBy("row").agg(F.array_sort(F.collect_list("entry"))["shown"].alias("shown"))
    between = F.split("doc.text", ANY, -1)
    text = F.array_join(F.flatten(F.zip_with(between, "shown", lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    replaced = rows.join(texts, "row").select(*(text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns), F.size("shown").alias("n_replaced"))
    return clean.union(replaced)
