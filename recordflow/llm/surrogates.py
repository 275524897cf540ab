"""Replacing personal data by surrogates of the same kind and shape.

Every detected entity gets a replacement derived from a secret key, so that the
same entity has the same surrogate in all documents and another key gives other
ones. Digits stay digits and letters keep their case and script; phone numbers
keep their country code, people their title and a name of the same gender. The
surrogates of all distinct entities are compared with each other and with the
entities themselves; those that clash are derived anew.
"""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.llm.staging import staged

TITLES_OF_MEN = ("Mr", "Herr", "Herrn", "Señor", "Sr", "Monsieur", "Г-н", "Κύριος")
TITLES_OF_WOMEN = ("Mrs", "Ms", "Miss", "Frau", "Señora", "Sra", "Srta", "Madame", "Mme", "Mlle", "Г-жа", "Κυρία")
OTHER_TITLES = ("Dr", "Dra", "Doctor", "Prof", "Professor", "Professeur", "Profesor", "Profesora")

# Common given names in English, German, French and Spanish that are no other words. One of them
# before a capitalized word marks a person without a title.
NAMES_OF_WOMEN = """
    Alice Amelia Amy Andrea Angela Anna Anne Barbara Beatriz Birgit Brigitte Camille Carmen Carolina Catherine Charlotte
    Chloé Christine Claudia Cristina Deborah Diana Elena Elisabeth Elizabeth Emily Emma Françoise Gabriele Hannah Heike
    Helen Inès Isabel Isabella Jennifer Jessica Julia Julie Karen Karin Katharina Kimberly Laura Lena Linda Lisa Lucía Léa
    Manon Margaret María Maria Marie Martina Mary Michelle Monika Nancy Nathalie Nicole Olivia Patricia Petra Rachel Raquel
    Rebecca Renate Sabine Sandra Sarah Sofía Sophie Stephanie Susan Susanne Sylvie Teresa Ursula Valentina Valérie Yolanda
""".split()
NAMES_OF_MEN = """
    Alejandro Alexander Andreas Andrew Anthony Antoine Antonio Benjamin Bernd Brian Carlos Charles Christian Christopher
    Daniel David Diego Edward Eduardo Fernando Florian François George Guillaume Hans Heinz Henri James Javier Jean Johannes
    John Jorge Joseph José Joshua Juan Jürgen Kenneth Kevin Klaus Laurent Louis Luis Lukas Manuel Martin Mathieu Matthew
    Michael Michel Miguel Nicolas Olivier Pablo Patrick Paul Pedro Peter Philippe Pierre Rafael Richard Robert Ronald Sebastian
    Sergio Stefan Steven Thomas Timothy Tobias Uwe William Wolfgang Xavier
""".split()
# Names that also begin sentences as other words: alone they count as names only within a sentence.
ALSO_WORDS = """
    Baker Banks Bauer Bell Berg Bishop Black Blanc Brown Bush Carpenter Cook Cruz Day Field Fields Fisher Flores Fox Glass Gold
    Grant Gray Green Groß Hill Hope Jung Kaiser Kaufmann Klein Koch König Lang Leblanc Little Long May Meier Miller Moreau
    Neumann Noir Page Park Parks Petit Price Read Rich Richter Rose Schneider Schwarz Short Stern Stone Summers Sommer Taylor
    Weber Weiß West White Will Winter Wolf Wood Woods Young
""".split()

_OTHER_TITLE = rf"(?:(?:{'|'.join(OTHER_TITLES)})\.? )"
_TITLE = rf"(?:(?:{'|'.join((*TITLES_OF_WOMEN, *TITLES_OF_MEN, *OTHER_TITLES))})\.? ){{1,4}}"
_GIVEN = rf"(?=\p{{Lu}})(?:{'|'.join((*NAMES_OF_WOMEN, *NAMES_OF_MEN))})(?=[ -]\p{{L}})"
_WOMAN = (
    rf"^(?:{_OTHER_TITLE}*(?:{'|'.join(TITLES_OF_WOMEN)})\.? "
    rf"|(?:{_OTHER_TITLE}+(?=\p{{Lu}})|(?=\p{{Lu}}\p{{L}}+[ -]))(?:{'|'.join(NAMES_OF_WOMEN)})(?!\p{{L}}))"
)
_LETTER = r"[\p{L}\p{M}]"
# An initial or a capitalized word; a possessive "'s" is no part of it.
_NAME = rf"(?:(?:\p{{Lu}}\.)+|\p{{Lu}}{_LETTER}*+(?:['’-]{_LETTER}{{2,}}+)*+)"
_PARTICLES = r"(?:(?:von|van|der|den|de|del|della|di|da|dos|du|la|le|al|bin|ibn|zu|ter|ten) ){0,3}"
# Without capitals nothing marks a name's end: four Han characters or two words are taken at most.
_UNCASED = rf"\p{{IsHan}}{{1,4}}|(?!\p{{IsHan}})\p{{Lo}}{_LETTER}*+(?: \p{{Lo}}{_LETTER}*+)?"
_SECRET = r"(?i:password|passwd|secret|token|api[_ -]?key)[\"']? ?[=:] ?[\"']?"
_IPV4 = r"(?:\d{1,3}\.){3}\d{1,3}"
_HEX4 = "[0-9A-Fa-f]{1,4}"
_IPV6 = (
    rf"(?<![\w:.])(?=[A-Fa-f:]*\d)(?:(?:{_HEX4}:){{7}}{_HEX4}|(?:{_HEX4}:){{1,6}}(?::{_HEX4}){{1,6}})(?![\w:])"
)
#: What counts as personal data, by kind. Bounded and possessive parts keep each search linear.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
    "secret": _SECRET + r"[^\s\"',;]{6,}",
    "person": rf"\b{_TITLE}(?:{_NAME}(?: {_PARTICLES}{_NAME}){{0,40}}|{_PARTICLES}{_NAME}|{_UNCASED})"
    rf"|\b{_GIVEN}(?:-{_NAME})?(?: {_PARTICLES}{_NAME}){{1,40}}",
    "ip": rf"(?<![\d.]){_IPV4}(?![\d.]*\d)|{_IPV6}",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)"
    r"|(?<!\d)\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)|(?<![\d-])\d{3}[.-]\d{3}[.-]\d{4}(?![\d-])",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "card": r"(?<!\d)\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\d)",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
}
_ANY = "|".join(f"(?:{pattern})" for pattern in PATTERNS.values())
# Texts without any of these hold no entity, which is faster to tell.
_HINT = rf"[@\d]|{_SECRET}|{_TITLE}|\b{_GIVEN}"

#: Sixteen letters for the hexadecimal digits of a hash, by script: at odd and at even places of a
#: word, and the endings of women's and men's names.
SCRIPTS = {
    r"\p{IsCyrillic}": ("бвгдзклмнпрстфхш", "аеиоуаеиоуаеиоуа", "а", "н"),
    r"\p{IsGreek}": ("βγδζθκλμνπρστφχξ", "αεηιοαεηιοαεηιοα", "α", "ς"),
    r"\p{IsHan}": ("王李张刘陈杨黄赵吴周徐孙马朱胡林", "明华文平安宁乐和光新春秋山川海天", "芳", "伟"),
    r"\p{L}": ("bcdfghklmnprstvz", "aeiouaeiouaeioua", "a", "o"),
}
_HEX = "0123456789abcdef"
#: Derivations tried at the entity's own length; later ones add a character each.
SAME_LENGTH = 4


def _kind(entity: Column) -> Column:
    found = F.when(entity.rlike(f"^{_SECRET}"), "secret").when(entity.contains("@"), "email")
    for kind in ("ip", "phone", "ssn", "card", "iban"):
        found = found.when(entity.rlike(f"^(?:{PATTERNS[kind]})$"), kind)
    return found.otherwise("person")


def _names(people: Column) -> Column:
    """The words of people's names by which a text may mention them again."""
    words = F.flatten(F.transform(people, lambda found: F.split(F.regexp_replace(found, f"^{_TITLE}", ""), " ")))
    return F.array_distinct(F.filter(words, lambda word: word.rlike(r"^[\p{Lu}\p{Lo}][^.]+$")))


def _with_mentions(text: Column, names: Column) -> Column:
    """The pattern of all entities and of ``names`` on their own; Han names need no gap around them.

    A name that is also a word, listed or used in the text without a capital, counts only
    after a small letter or a comma: elsewhere the capital may just begin a sentence.
    """
    is_word = lambda name: name.isin(ALSO_WORDS) | (name.rlike(r"^\p{Lu}") & F.contains(text, F.concat(F.lit(" "), F.lower(name), F.lit(" "))))
    alone = F.transform(
        names,
        lambda name: F.when(name.rlike(r"^\p{IsHan}"), name).otherwise(
            F.concat(F.when(is_word(name), r"(?<=[\p{Ll},] )").otherwise(r"(?<![\p{L}\p{M}\p{N}])"), name, F.lit(r"(?![\p{L}\p{M}\p{N}])"))
        ),
    )
    return F.when(F.size(names) > 0, F.concat(F.lit(f"{_ANY}|"), F.array_join(alone, "|"))).otherwise(F.lit(_ANY))


def _is_minor(kind: Column, part: Column) -> Column:
    """Whether a part of a name is an initial or a particle such as "von"."""
    return (kind == "person") & part.rlike(r"^(?:\p{Lu}|(?:\p{Lu}\.)+|\p{Ll}.*)$")


def _other_initials(key: str, part: Column) -> Column:
    """``part`` with its capitals exchanged one to one within their alphabet, so that initials stay distinct."""
    alphabets = defaultdict(list)
    for code in range(0x10000):
        if chr(code).isupper() and chr(code).isalpha():
            alphabets[code >> 7].append(chr(code))
    dice = random.Random(key)
    orders = ["".join(dice.sample(letters, len(letters))) for letters in alphabets.values()]
    # Each letter becomes the next one in a shuffled order, so none stays.
    return F.translate(part, "".join(orders), "".join(order[1:] + order[:1] for order in orders))


def _kept(kind: Column, entity: Column) -> Column:
    """The start of an entity that stays: title, secret's name, country or card network."""
    return (
        F.when(kind == "secret", F.regexp_extract(entity, f"^{_SECRET}", 0))
        .when(kind == "person", F.regexp_extract(entity, f"^{_TITLE}", 0))
        .when(kind == "phone", F.regexp_extract(entity, r"^\+\d{1,3}(?=[ .(-])", 0))
        .when(kind == "card", F.substring(entity, 1, 1))
        .when(kind == "iban", F.substring(entity, 1, 2))
        .otherwise("")
    )


def _plain(kind: Column, part: Column) -> Column:
    """What makes two spellings the same entity: letters and digits in any case; secrets as they are."""
    bare = F.lower(F.regexp_replace(part, r"[^\p{L}\p{N}]", ""))
    return F.when(kind == "secret", part).when(kind == "email", F.lower(part)).otherwise(bare)


def _surrogate(key: str, kind: Column, part: Column, woman: Column, attempt: Column) -> Column:
    """``part`` with each letter and digit replaced by one of its own type."""
    entity = _plain(kind, part)
    code = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, entity, attempt.cast("string")), 256)
    octet = lambda i: (F.conv(F.substring(code, 2 * i + 1, 2), 16, 10).cast("int"))
    # Addresses from 240 on are reserved and belong to nobody.
    address = F.concat_ws(".", 240 + octet(0) % 15, octet(1), octet(2), octet(3))
    # So is this block, which is set aside for examples.
    longer_address = F.concat_ws(":", F.lit("2001:db8"), *(F.substring(code, 4 * i + 1, 4) for i in range(6)))
    local = F.when(kind == "email", F.substring_index(part, "@", 1)).otherwise(part)
    hexadecimal = (kind == "secret") & part.rlike("^[0-9a-f]+$")

    def letter(char: Column, place: Column) -> Column:
        """The replacement of ``char``, the letter or digit number ``place`` of the part."""
        digit = F.substring(code, place % 64 + 1, F.lit(1))
        new = F.when(hexadecimal, digit).when(char.rlike(r"\p{N}"), F.translate(digit, "abcdef", "012345"))
        for script, (odd, even, _, _) in SCRIPTS.items():
            new = new.when(
                char.rlike(script), F.when(place % 2 == 0, F.translate(digit, _HEX, odd)).otherwise(F.translate(digit, _HEX, even))
            )
        return F.when(char.rlike(r"\p{Lu}"), F.upper(new)).otherwise(new)

    longer = F.repeat(F.substring(local, -1, 1), F.greatest(F.lit(0), attempt - SAME_LENGTH + 1).cast("int"))
    whole = F.concat(local, F.regexp_replace(longer, r"[^\p{L}\p{N}]", "x"))
    chars = F.regexp_extract_all(whole, F.lit("(?s)."), F.lit(0))
    # The number of letters and digits so far, so that punctuation doesn't change the surrogate.
    shaped = F.aggregate(
        chars,
        F.struct(F.lit("").alias("text"), F.lit(0).alias("place")),
        lambda done, char: F.when(
            char.rlike(r"[\p{L}\p{N}]"),
            F.struct(F.concat(done["text"], letter(char, done["place"])).alias("text"), (done["place"] + 1).alias("place")),
        ).otherwise(F.struct(F.concat(done["text"], char).alias("text"), done["place"].alias("place"))),
        lambda done: done["text"],
    )
    named = shaped
    for script, (_, _, of_women, of_men) in reversed(SCRIPTS.items()):
        ending = F.when(woman, of_women).otherwise(of_men)
        named = F.when(part.rlike(script + "$"), F.regexp_replace(shaped, F.lit(".$"), ending)).otherwise(named)
    return (
        F.when(kind == "ip", F.when(part.contains(":"), longer_address).otherwise(address))
        .when(kind == "email", F.concat(shaped, F.lit("@example.com")))
        .when((kind == "person") & (F.length(part) > 2), named)
        .otherwise(shaped)
    )


def _rederived(key: str, entities: DataFrame) -> DataFrame:
    """The entities whose first surrogate clashes, with the attempt that gives a distinct one.

    In each round the smallest entity keeps a surrogate that several derive,
    unless an entity of the table has that form itself. A name that women and
    men bear has a row for each form; it is settled once both are free.
    """
    new = _surrogate(key, F.col("kind"), F.col("part"), F.col("woman"), F.col("attempt"))
    real = entities.select(F.col("kind").alias("_kind"), F.col("entity").alias("_taken")).distinct()
    tried = entities.withColumn("attempt", F.lit(0))
    settled = None
    while True:
        tried = staged(tried.withColumn("_new", _plain(F.col("kind"), new)), "surrogates")
        taken = real if settled is None else real.union(settled.select("kind", "_new"))
        first = tried.groupBy(F.col("kind").alias("_k"), F.col("_new").alias("_n")).agg(F.min("entity").alias("_winner"))
        free = first.join(taken, (F.col("_k") == F.col("_kind")) & (F.col("_n") == F.col("_taken")), "left_anti")
        forms = Window.partitionBy("kind", "entity")
        judged = staged(
            tried.join(free, (F.col("kind") == F.col("_k")) & (F.col("_new") == F.col("_n")), "left")
            .withColumn("_wins", F.min(F.coalesce(F.col("_winner") == F.col("entity"), F.lit(False))).over(forms))
            .select(*entities.columns, "attempt", "_new", "_wins"),
            "surrogates",
        )
        won = judged.where("_wins")
        settled = won if settled is None else settled.union(won)
        tried = judged.where("not _wins").select(*entities.columns, (F.col("attempt") + 1).alias("attempt"))
        if tried.isEmpty():
            return settled.where("attempt > 0").select(
                F.col("kind").alias("_kind"), F.col("entity").alias("_entity"), F.col("attempt").alias("_attempt")
            ).distinct()


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text``, and ``n_replaced``, the entities replaced in each.

    All other columns stay; ``n_chars``, where there is one, is counted anew. A
    null text stays null, with nothing replaced. The parts of a person's name
    are replaced one by one, so a surname keeps its surrogate beside any first
    name, also where the text mentions it again on its own. People are found by a title or a common
    given name before theirs. Only documents that hold entities are shuffled.
    """
    text = F.col("text")
    entities = F.when(text.rlike(_HINT), F.regexp_extract_all(text, F.lit(_ANY), F.lit(0)))
    has_any = F.coalesce(text.rlike(_HINT) & text.rlike(_ANY), F.lit(False))
    kept = [name for name in docs.columns if name != "n_replaced"]
    docs = docs.select(*kept)
    clean = docs.where(~has_any).withColumn("n_replaced", F.lit(0))

    people = lambda start: F.filter("_entities", lambda found: found.rlike(start))
    marked = staged(
        docs.where(has_any)
        .withColumn("_entities", entities)
        .withColumn("_women", _names(people(_WOMAN)))
        .withColumn("_pattern", _with_mentions(text, _names(people(f"^(?:{_TITLE}|{_GIVEN})"))))
        .withColumn("_entities", F.regexp_extract_all(text, F.col("_pattern"), F.lit(0)))
        .withColumn("_around", F.split(text, F.col("_pattern"), -1))
        .drop("text", "_pattern")
        .withColumn("_row", F.monotonically_increasing_id()),
        "personal-data",
    )
    kind, body = F.col("kind"), F.expr("substring(_found, length(_kept) + 1)")
    parts = (
        marked.select("_row", "_women", F.posexplode("_entities").alias("_place", "_found"))
        .withColumn("kind", _kind(F.col("_found")))
        .withColumn("_kept", _kept(kind, F.col("_found")))
        .withColumn("woman", F.col("_found").rlike(_WOMAN) | ((F.col("_kept") == "") & F.array_contains("_women", F.col("_found"))))
        .select(
            "_row", "_place", "kind", "_kept", "woman",
            F.posexplode(F.when(kind == "person", F.split(body, " ")).otherwise(F.array(body))).alias("_number", "part"),
        )
        .withColumn("entity", _plain(kind, F.col("part")))
    )
    parts = staged(parts, "personal-data-parts")
    distinct = parts.where(~_is_minor(kind, F.col("part"))).groupBy("kind", "entity", "woman").agg(F.min("part").alias("part"))
    again = _rederived(key, staged(distinct, "entities"))
    new = _surrogate(key, kind, F.col("part"), F.col("woman"), F.coalesce("_attempt", F.lit(0)))
    new = F.when(_is_minor(kind, F.col("part")), _other_initials(key, F.col("part"))).otherwise(new)
    replaced = (
        parts.join(again, (kind == F.col("_kind")) & (F.col("entity") == F.col("_entity")), "left")
        .withColumn("_new", F.concat(F.when(F.col("_number") == 0, F.col("_kept")).otherwise(" "), new))
        .groupBy("_row", "_place").agg(F.sort_array(F.collect_list(F.struct("_number", "_new")))["_new"].alias("_news"))
        .groupBy("_row").agg(
            F.sort_array(F.collect_list(F.struct("_place", F.array_join("_news", "").alias("_new"))))["_new"].alias("_news")
        )
    )
    rebuilt = F.array_join(
        F.zip_with("_around", F.concat("_news", F.array(F.lit(""))), lambda before, surrogate: F.concat(before, surrogate)), ""
    )
    changed = (
        marked.join(replaced, "_row").withColumn("text", rebuilt).withColumn("n_replaced", F.size("_entities"))
        .select(*kept, "n_replaced")
    )
    if "n_chars" in kept:
        size = docs.schema["n_chars"].dataType
        changed = changed.withColumn("n_chars", F.length("text").cast(size))
    return clean.union(changed)
