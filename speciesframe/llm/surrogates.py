"""Replace personal data and secrets by surrogates of the same form.

Patterns find e-mail addresses, IP addresses, card and phone numbers, and quoted secrets. Each distinct
entity gets one surrogate for the whole corpus, drawn from a keyed hash: the same entity is replaced
alike everywhere, digits by digits, letters by letters of their case, and names by names of the same
gender and script. Entities whose surrogates collide, with each other or with an entity that exists,
draw again until all are distinct. Everything runs in built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from speciesframe.config import materialize

# First names to draw from, by script and gender.
NAMES = {
    "latin_f": ["Anna", "Clara", "Elena", "Julia", "Laura", "Maria", "Nora", "Paula", "Sofia", "Vera"],
    "latin_m": ["Adam", "Bruno", "Daniel", "Felix", "Hugo", "Leon", "Martin", "Oscar", "Paul", "Simon"],
    "cyrillic_f": ["Анна", "Вера", "Елена", "Ирина", "Мария", "Нина", "Ольга", "Софья"],
    "cyrillic_m": ["Антон", "Борис", "Иван", "Лев", "Михаил", "Олег", "Павел", "Юрий"],
}
# Family names to draw from, by script.
FAMILY = {
    "latin": ["Archer", "Berger", "Castell", "Dorn", "Falk", "Garner", "Holt", "Keller", "Linden", "Moreau", "Novak", "Ortega"],
    "cyrillic": ["Белых", "Гринько", "Дюма", "Живаго", "Лысенко", "Мороз", "Седых", "Черных"],
}
# Titles that tell a gender.
TITLES = {"f": ["Mrs.", "Ms.", "Frau", "Mme", "Señora", "Г-жа"], "m": ["Mr.", "Herr", "Monsieur", "Señor", "Г-н"]}
_TITLE = "|".join(t.replace(".", r"\.") for g in TITLES.values() for t in g)
# A quoted secret has any length and ends at its closing quote, or with the line where that is missing.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}_%+.-])[\p{L}\p{N}_%+.-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
    "secret": r"(?i:token|secret|password|passwd|api_?key)\s{0,9}[=:]\s{0,9}(?:\"[^\"\r\n]{8,}+\"?|'[^'\r\n]{8,}+'?)",
    "ip": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d.]*\d)",
    "phone": r"(?<![\w+])\+\d{1,3}[ -]?(?:\(\d{1,4}\)[ -]?)?\d{2,4}(?:[ -]?\d{2,4}){1,4}(?!\d)",
    "card": r"(?<![\w.])\d{4}(?:[ -]?\d{4}){3}(?![\w])",
    "name": rf"(?:{_TITLE}) \p{{Lu}}\p{{Ll}}++(?: \p{{Lu}}\p{{Ll}}++)?",
}
# A text without any of these characters next to each other can hold no entity.
_HINT = r"@|\d{2}|\d\.\d|[\"']|" + _TITLE
ENTITY = "|".join(f"(?:{p})" for p in PATTERNS.values())


def _kind(entity: Column) -> Column:
    """The first pattern that the whole entity fits."""
    return F.coalesce(*[F.when(entity.rlike(f"^(?:{p})$"), F.lit(k)) for k, p in PATTERNS.items()], F.lit("secret"))


def _pick(digest: Column, at: int, names: list[str]) -> Column:
    number = F.conv(F.substring(digest, at, 8), 16, 10).cast("long")
    return F.element_at(F.array(*map(F.lit, names)), (number % len(names) + 1).cast("int"))


def _name(entity: Column, digest: Column) -> Column:
    """The title stays; the first name follows the title's gender and the entity's script."""
    title, parts = F.substring_index(entity, " ", 1), F.split(entity, " ")
    woman, cyrillic = title.isin(TITLES["f"]), parts[1].rlike(r"\p{IsCyrillic}")
    first = F.when(cyrillic, F.when(woman, _pick(digest, 1, NAMES["cyrillic_f"])).otherwise(_pick(digest, 1, NAMES["cyrillic_m"])))
    first = first.otherwise(F.when(woman, _pick(digest, 1, NAMES["latin_f"])).otherwise(_pick(digest, 1, NAMES["latin_m"])))
    family = F.when(cyrillic, _pick(digest, 9, FAMILY["cyrillic"])).otherwise(_pick(digest, 9, FAMILY["latin"]))
    # A longer name where short ones run out: a second letter-by-letter drawn part keeps names apart.
    return F.concat_ws(" ", title, F.when(F.size(parts) > 2, first), F.concat(family, F.translate(F.substring(digest, 17, 4), "0123456789", "ghijklmnop")))


def _characters(entity: Column, digest: Column) -> Column:
    """Digits, capitals and small letters drawn anew one by one; everything else stays.

    Each 16 characters have a hash of their own, so the work grows with the length only.
    """
    def draw(c: Column, i: Column) -> Column:
        block = F.sha2(F.concat_ws("\n", digest, F.floor(i / 16).cast("string")), 256)
        n = F.conv(F.substring(block, i % 16 * 4 + 1, 4), 16, 10).cast("int")
        number, upper = (n % 10).cast("string"), F.char(n % 26 + 65)
        return F.when(c.rlike("^[0-9]$"), number).when(c.rlike(r"^\p{Lu}$"), upper).when(c.rlike(r"^\p{L}$"), F.lower(upper)).otherwise(c)

    return F.array_join(F.transform(F.split(entity, ""), draw), "")


def _digest(key: str) -> Column:
    """What a surrogate is drawn from: the key, the entity and how often it drew before."""
    return F.sha2(F.concat_ws("\n", F.lit(key), "kind", "entity", F.col("draw").cast("string")), 256)


def _surrogate() -> Column:
    """A value of the same form as ``entity``, drawn from ``digest``."""
    entity, digest = F.col("entity"), F.col("digest")
    octet = lambda i: (F.conv(F.substring(digest, 4 * i + 1, 4), 16, 10).cast("int") % 254 + 1).cast("string")
    # The part of a secret before its quotes says what it is and stays.
    quoted, named = F.regexp_extract(entity, "(?s)[\"'].*$", 0), F.regexp_replace(entity, "(?s)[\"'].*$", "")
    # Hosts lie under names that are reserved for examples, so no surrogate is anybody's address.
    last = F.lower(F.substring_index(entity, ".", -1))
    host = F.concat(F.lit("@h"), F.substring(digest, 1, 8), F.lit(".example."), F.when(last.isin("net", "org"), last).otherwise("com"))
    return (
        F.when(F.col("kind") == "ip", F.concat_ws(".", *[octet(i) for i in range(4)]))
        .when(F.col("kind") == "name", _name(entity, digest))
        .when(F.col("kind") == "secret", F.concat(named, _characters(quoted, digest)))
        .when(F.col("kind") == "email", F.concat(_characters(F.substring_index(entity, "@", 1), digest), host))
        .otherwise(_characters(entity, digest))
    )


def surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``entity, kind, surrogate`` for distinct ``entity`` values; no surrogate is used twice or is itself an entity."""
    left = materialize(entities.select("entity", _kind(F.col("entity")).alias("kind"), F.lit(0).alias("draw")), "entities")
    known, done = left.select(F.col("entity").alias("surrogate")), None
    while True:
        drawn = materialize(left.withColumn("digest", _digest(key)).withColumn("surrogate", _surrogate()).drop("digest"), "drawn")
        taken = known if done is None else known.union(done.select("surrogate"))
        # The lowest entity keeps a surrogate that several drew.
        owner = drawn.groupBy("surrogate").agg(F.min("entity").alias("entity")).join(taken, "surrogate", "left_anti")
        won = drawn.join(owner, ["surrogate", "entity"], "left_semi")
        done = materialize(won if done is None else done.unionByName(won), "surrogates")
        left = materialize(drawn.drop("surrogate").join(done, "entity", "left_anti").withColumn("draw", F.col("draw") + 1), "entities")
        if left.isEmpty():
            return done.select("entity", "kind", "surrogate")


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with its ``text`` changed and nothing else.

    Null and empty texts stay as they are, and repeated rows stay repeated and equal. Each row is read
    apart from its id, so null and repeated ids do no harm.
    """
    entities = F.when(F.col("text").rlike(_HINT), F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0)))
    entities = F.coalesce(F.array_distinct(entities), F.array().cast("array<string>"))
    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    # Only the rows to change are written aside and joined; the others pass from the input to the result.
    some = docs.select(row, F.sha2("text", 256).alias("same"), entities.alias("entities")).where(F.size("entities") > 0)
    some = materialize(some, "marked")
    drawn = surrogates(some.select(F.explode("entities").alias("entity")).distinct(), key).select("entity", "surrogate")
    by_text = (
        some.groupBy("same").agg(F.first("entities").alias("entities")).select("same", F.explode("entities").alias("entity"))
        .join(drawn, "entity").groupBy("same")
        .agg(F.map_from_entries(F.collect_list(F.struct("entity", "surrogate"))).alias("new"))
    )
    parts = F.split(F.regexp_replace("row.text", f"({ENTITY})", "\u0001\u0002$1\u0001"), "\u0001")
    text = F.array_join(F.transform(parts, lambda p: F.when(p.startswith("\u0002"), F.coalesce(F.col("new")[p.substr(F.lit(2), F.length(p))], p)).otherwise(p)), "")
    changed = some.join(by_text, "same").withColumn("row", F.col("row").withField("text", text))
    return docs.where(F.size(entities) == 0).unionByName(changed.select("row.*"))


def documents_without_personal_data(spark: SparkSession, tables: str, key: str = "corpus") -> DataFrame:
    """Every document with surrogates in place of personal data."""
    return replace_personal_data(spark.read.parquet(f"{tables}/documents.parquet"), key)
