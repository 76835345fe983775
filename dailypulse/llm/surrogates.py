"""Replace personal data in texts by surrogates of the same kind and form.

A surrogate depends on a secret key and on what the mention stands for, however it is
written, so mentions of one person, number or address stay recognisable as one.  All
distinct entities are listed once, and those whose surrogates collide with each other or
with a real entity draw again, until different entities have different surrogates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dailypulse.llm.staging import written

# Titles that mark a name, by gender.
TITLES = {
    "female": ["Mrs.", "Ms.", "Miss", "Mrs", "Ms", "Frau", "Madame", "Mme", "Señora", "Sra.", "Signora", "госпожа", "κυρία"],
    "male": ["Mr.", "Mr", "Herr", "Monsieur", "Señor", "Sr.", "Signor", "господин", "κύριος"],
}

# Given names for surrogates, by script and gender.
GIVEN_NAMES = {
    ("latin", "female"): ["Anna", "Clara", "Elena", "Greta", "Irene", "Julia", "Laura", "Maria", "Nina", "Paula", "Sara", "Vera"],
    ("latin", "male"): ["Adam", "Bruno", "David", "Felix", "Hugo", "Jonas", "Leo", "Martin", "Oscar", "Paul", "Simon", "Victor"],
    ("cyrillic", "female"): ["Анна", "Вера", "Елена", "Ирина", "Мария", "Нина", "Ольга", "София"],
    ("cyrillic", "male"): ["Антон", "Борис", "Виктор", "Иван", "Максим", "Олег", "Павел", "Роман"],
    ("greek", "female"): ["Άννα", "Ειρήνη", "Ελένη", "Μαρία", "Νίκη", "Σοφία"],
    ("greek", "male"): ["Γιώργος", "Δημήτρης", "Κώστας", "Νίκος", "Παύλος", "Πέτρος"],
}

# Syllables of surrogate family names, by script.
SYLLABLES = {
    "latin": "ba be da de fa fe ga ka ke la le ma me na ne pa ra re sa se ta te va ve".split(),
    "cyrillic": "ба ве га де жа за ка ле ма не па ра се та фе ха".split(),
    "greek": "βα γε δα ζε θα κα λε μα νε πα ρε σα τα φε χα ψε".split(),
}

ALL_TITLES = [t for titles in TITLES.values() for t in titles]
NAME = r"\p{Lu}\p{L}+(?:[-' ]\p{Lu}\p{L}+){0,2}"
# What counts as personal data, in the order tried at each place of a text.
PATTERNS = {
    "email": r"[\p{L}\p{N}._%+-]+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "address": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d.]*\d)",
    "address6": r"(?<![\w:])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){2,6}(?::[0-9A-Fa-f]{1,4}){1,5})(?![\w:])",
    "account": r"(?<![\p{L}\d])[A-Z]{2}\d{2} ?[A-Z\d]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?(?![\p{L}\d])",
    "card": r"(?<!\d)\d{4}(?:[ -]?\d{4}){3}(?!\d)",
    "phone": r"\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)|\(\d{3}\) ?\d{3}-\d{4}(?!\d)"
    r"|(?<![\d.-])(?:\d{3}-\d{3}-|\d{3}\.\d{3}\.)\d{4}(?![\d-])|(?<![\d.-])0\d{2,4} \d{3,4} \d{3,4}(?![\d-])",
    "social": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "name": r"(?<!\p{L})(?:" + "|".join(t.replace(".", r"\.") for t in ALL_TITLES) + r") " + NAME,
}
NUMBERS = ["account", "card", "phone", "social"]
ANY = "|".join(PATTERNS.values())
TITLE = "^(?:" + "|".join(t.replace(".", r"\.") for t in ALL_TITLES) + ") "


def may_hold_data(text: Column) -> Column:
    """False for texts without any of the above, found by a much quicker search."""
    found = F.contains(text, F.lit("@")) | F.regexp_like(text, F.lit(r"\d[\d.() -]{6}|[0-9A-Fa-f]:[0-9A-Fa-f]{1,4}:"))
    for title in ALL_TITLES:
        found = found | F.contains(text, F.lit(title + " "))
    return F.coalesce(found, F.lit(False))


def kind_of(mention: Column) -> Column:
    """Which of the patterns a found mention fits."""
    return (
        F.when(F.contains(mention, F.lit("@")), "email")
        .when(F.contains(mention, F.lit(":")), "address6")
        .when(F.regexp_like(mention, F.lit(r"^\d+\.\d+\.\d+\.")), "address")
        .when(F.regexp_like(mention, F.lit(r"^[+(]")), "phone")
        .when(F.regexp_like(mention, F.lit(r"^\d{3}-\d{2}-")), "social")
        .when(F.regexp_like(mention, F.lit(r"^[A-Z]{2}\d")), "account")
        .when(F.regexp_like(mention, F.lit(r"^(?:\d[ -]?){16}$")), "card")
        .when(F.regexp_like(mention, F.lit(r"^\d")), "phone")
        .otherwise("name")
    )


def entity_of(kind: Column, mention: Column) -> Column:
    """What a mention stands for: the digits of a number, an address in lower case, a name
    with its gender but without its title."""
    titles = "|".join(t.replace(".", r"\.") for t in ALL_TITLES)
    female = "|".join(t.replace(".", r"\.") for t in TITLES["female"])
    name = F.lower(F.regexp_replace(mention, f"^(?:{titles}) ", ""))
    gender = F.when(F.regexp_like(mention, F.lit(f"^(?:{female}) ")), "female").otherwise("male")
    return (
        F.when(kind.isin(*NUMBERS), F.regexp_replace(mention, r"\D", ""))
        .when(kind == "name", F.concat(gender, F.lit(" "), name))
        .otherwise(F.lower(mention))
    )


def pattern_with_names(found: Column) -> Column:
    """A pattern that also finds names without a title, for a text where ``found`` fit the above.

    These are the names that have a title elsewhere in the text, and their family names.
    Null if there are none.
    """
    names = F.transform(F.filter(found, lambda m: F.regexp_like(m, F.lit(TITLE))), lambda m: F.regexp_replace(m, TITLE, ""))
    known = F.array_distinct(F.concat(names, F.transform(names, lambda n: F.substring_index(n, " ", -1))))
    longest_first = F.array_sort(known, lambda a, b: F.length(b) - F.length(a))
    pattern = F.concat(F.lit(ANY + r"|(?<!\p{L})(?=\p{Lu})(?:"), F.array_join(longest_first, "|"), F.lit(r")(?!\p{L})"))
    return F.when(F.size(known) > 0, pattern)


def with_people(names: DataFrame) -> DataFrame:
    """``names`` with the person that each stands for in its text as ``entity``.

    A family name after a title stands for the last person before it with that family name
    and gender whose full name is given, or else for the first after it.  A name without a
    title stands for the person with that name, or else with that family name, found alike.
    """

    def nearest(person: Column, *same: str) -> Column:
        text = Window.partitionBy("digest", *same).orderBy("place")
        whole = text.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        return F.coalesce(F.last(person, ignorenulls=True).over(text), F.first(person, ignorenulls=True).over(whole))

    has_title = F.regexp_like("mention", F.lit(TITLE))
    full = F.when(has_title & F.contains("words", F.lit(" ")), F.col("entity"))
    return (
        names.withColumn("gender", F.when(has_title, F.substring_index("entity", " ", 1)))
        .withColumn("words", F.regexp_replace("entity", "^(female|male) ", ""))
        .withColumn("family", F.substring_index("words", " ", -1))
        .withColumn("person", F.when(has_title, F.coalesce(full, nearest(full, "gender", "family"), "entity")))
        .withColumn("entity", F.coalesce("person", nearest(F.col("person"), "words"), nearest(F.col("person"), "family"), "entity"))
        .drop("gender", "words", "family", "person")
    )


def with_surrogates(drawn: DataFrame, key: str) -> DataFrame:
    """``drawn`` with the surrogate of each ``entity`` of its ``kind`` at draw number ``attempt``."""
    digest = F.sha2(F.concat_ws("\x00", F.lit(key), "kind", "entity", F.col("attempt").cast("string")), 256)
    script = F.when(F.regexp_like("entity", F.lit(r"\p{IsCyrillic}")), "cyrillic").when(F.regexp_like("entity", F.lit(r"\p{IsGreek}")), "greek").otherwise("latin")
    gender = F.when(F.startswith("entity", F.lit("female ")), "female").otherwise("male")
    # The word lists of a name's script and gender become columns, so that each is looked up once.
    given, syllables = F.array(), F.array()
    for (of_script, of_gender), names in GIVEN_NAMES.items():
        given = F.when((script == of_script) & (gender == of_gender), F.array(*map(F.lit, names))).otherwise(given)
    for of_script, parts in SYLLABLES.items():
        syllables = F.when(script == of_script, F.array(*map(F.lit, parts))).otherwise(syllables)
    drawn = (
        drawn.withColumns({"digest": digest, "given": given, "syllables": syllables})
        .withColumn("long", F.concat("digest", F.sha2("digest", 256)))
        .withColumn("draws", F.transform(F.sequence(F.lit(0), F.lit(15)), lambda k: F.conv(F.substr("long", 8 * k + 1, F.lit(8)), 16, 10).cast("bigint")))
        .withColumn("digits", F.translate("long", "abcdef", "012345"))
    )
    # Numbers keep their first digit, which in phone numbers belongs to the country.
    number = F.concat(F.substring("entity", 1, 1), F.substr("digits", F.lit(2), F.length("entity") - 1))
    again = F.when(F.col("attempt") > 0, F.col("attempt").cast("string")).otherwise("")
    email = F.concat(F.lit("user"), F.substring("digits", 1, 9), again, F.lit("@example."), F.regexp_extract("entity", r"[^.]+$", 0))
    # Addresses from 240 on are reserved and belong to nobody.
    address = F.concat_ws(".", (F.get("draws", F.lit(0)) % 16 + 240).cast("string"), *((F.get("draws", F.lit(k)) % 256).cast("string") for k in (1, 2, 3)))
    # This prefix is reserved for examples.
    address6 = F.concat(F.lit("2001:db8"), *(F.concat(F.lit(":"), F.substring("long", 4 * k + 1, 4)) for k in range(6)))
    pick = lambda words, k: F.get(words, (F.get("draws", k) % F.size(words)).cast("int"))
    # Each further attempt adds a syllable, so that there are enough names for any number of people.
    length = F.least(F.col("attempt") + 4, F.lit(15))
    family = F.array_join(F.transform(F.sequence(F.lit(1), length), lambda k: pick("syllables", k)), "")
    family = F.concat(F.upper(F.substring(family, 1, 1)), F.substr(family, F.lit(2)))
    # A name of one word gets a family name, one of more words also a given name.
    name = F.when(F.size(F.split("entity", " ")) > 2, F.concat_ws(" ", pick("given", F.lit(0)), family)).otherwise(family)
    found = F.when(F.col("kind") == "email", email).when(F.col("kind") == "address", address).when(F.col("kind") == "address6", address6).when(F.col("kind") == "name", name).otherwise(number)
    return drawn.select("kind", "entity", "attempt", found.alias("surrogate"))


def told_apart_by(name: str) -> Column:
    """What must differ between entities of a ``kind``: of people the family name, which may stand alone."""
    return F.when(F.col("kind") == "name", F.substring_index(name, " ", -1)).otherwise(F.col(name))


def assign(entities: DataFrame, key: str, attempts: int = 200) -> DataFrame:
    """A surrogate for each distinct ``kind`` and ``entity``, different for all of a kind.

    Different people also get different family names.  Of entities that draw the same, the
    first keeps it.  A draw that is a real entity of the kind, or a real family name, is given
    up as well.  Only numbers so dense that they leave no room for others can run out of draws.
    """
    real = entities.select("kind", told_apart_by("entity").alias("real")).distinct()
    drawn = entities.withColumn("attempt", F.lit(0))
    for _ in range(attempts):
        drawn = written(with_surrogates(drawn, key).withColumn("mark", told_apart_by("surrogate")), "surrogates")
        holder = drawn.groupBy("kind", "mark").agg(F.min_by("entity", F.struct("attempt", "entity")).alias("holder"), F.count(F.lit(1)).alias("n"))
        taken = holder.filter("n > 1").select("kind", "mark", "holder").union(
            holder.join(real, (holder.kind == real.kind) & (F.lower(holder.mark) == real.real), "left_semi")
            .select("kind", "mark", F.lit(None).cast("string"))
        )
        clashes = drawn.join(taken, ["kind", "mark"]).filter("holder is null or entity != holder").select("kind", "entity").distinct()
        clashes = written(clashes, "clashes")
        if clashes.isEmpty():
            return drawn.drop("attempt", "mark")
        drawn = drawn.join(clashes.withColumn("again", F.lit(1)), ["kind", "entity"], "left").withColumn(
            "attempt", F.col("attempt") + F.coalesce("again", F.lit(0))
        )
    raise RuntimeError("surrogates still collide; the numbers leave no room for others")


def written_like(mention: Column, kind: Column, replacement: Column) -> Column:
    """``replacement`` in the form of ``mention``: digits take the places of digits, a title
    stays, and capitals throughout stay so."""
    nth = lambda place: F.length(F.regexp_replace(F.substr(mention, F.lit(1), place + 1), r"\D", ""))
    digits = F.array_join(
        F.transform(
            F.split(mention, ""),
            lambda c, place: F.when(c.between("0", "9"), F.substr(replacement, nth(place), F.lit(1))).otherwise(c),
        ),
        "",
    )
    title = F.regexp_extract(mention, "^(" + "|".join(t.replace(".", r"\.") for t in ALL_TITLES) + ") ", 0)
    bare = F.substr(mention, F.length(title) + 1)
    cased = F.when((bare == F.upper(bare)) & (bare != F.lower(bare)), F.upper(replacement)).otherwise(replacement)
    return F.when(kind.isin(*NUMBERS), digits).otherwise(F.concat(title, cased))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``doc_id``, ``text`` with surrogates, and ``replaced`` mentions of every row.

    Found are e-mail and IP addresses, account, card, phone and social security numbers, names
    after a title, and the same names and family names elsewhere in the text.  Takes ``doc_id`` and ``text``; other columns are left out.  Texts without
    personal data come back as they are; a null text stays null.  Equal texts get equal
    results, whatever their ids.
    """
    rows = docs.select("doc_id", "text")
    has_hint = may_hold_data(F.col("text"))
    digest = F.unhex(F.sha2("text", 256))
    found = rows.filter(has_hint).select(digest.alias("digest"), "text", F.regexp_extract_all("text", F.lit(ANY), F.lit(0)).alias("found")).filter(F.size("found") > 0)
    all_found = F.when(F.col("pattern").isNull(), F.col("found")).otherwise(F.regexp_extract_all("text", F.col("pattern"), F.lit(0)))
    mentions = written(
        found.withColumn("pattern", pattern_with_names(F.col("found")))
        .select("digest", "pattern", F.posexplode(all_found).alias("place", "mention"))
        # One mention of each text keeps the pattern that found them.
        .withColumn("pattern", F.when(F.col("place") == 0, F.col("pattern"))).distinct()
        .withColumn("kind", kind_of(F.col("mention")))
        .withColumn("entity", entity_of(F.col("kind"), F.col("mention"))),
        "mentions",
    )
    mentions = written(mentions.filter("kind != 'name'").union(with_people(mentions.filter("kind = 'name'"))), "mentions-of-people")
    known = assign(mentions.select("kind", "entity").distinct(), key)
    # A family name alone gets only the family name of the surrogate.
    is_short = (F.col("kind") == "name") & ~F.contains(F.regexp_replace("mention", TITLE, ""), F.lit(" "))
    surrogate = F.when(is_short, F.substring_index("surrogate", " ", -1)).otherwise(F.col("surrogate"))
    by_text = (
        mentions.join(known, ["kind", "entity"])
        .select("digest", "place", "pattern", written_like(F.col("mention"), F.col("kind"), surrogate).alias("new"))
        .groupBy("digest").agg(F.sort_array(F.collect_list(F.struct("place", "new", "pattern"))).alias("all"))
        .select("digest", F.col("all")["new"].alias("new"), F.coalesce(F.col("all")[0]["pattern"], F.lit(ANY)).alias("pattern"))
    )
    gaps = F.split("text", F.col("pattern"), -1)
    rebuilt = F.array_join(F.flatten(F.zip_with(gaps, F.col("new"), lambda gap, new: F.array(gap, F.coalesce(new, F.lit(""))))), "")
    hinted = rows.filter(has_hint).withColumn("digest", digest).join(by_text, "digest", "left").select(
        "doc_id", F.when(F.col("new").isNull(), F.col("text")).otherwise(rebuilt).alias("text"),
        F.coalesce(F.size("new"), F.lit(0)).alias("replaced"),
    )
    return rows.filter(~has_hint).withColumn("replaced", F.lit(0)).union(hinted)
