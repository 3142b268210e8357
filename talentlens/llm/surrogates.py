"""Replacing personal data by made-up values of the same kind."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentlens.llm.scratch import ROW, Scratch

# How each kind of entity is written. The first kind that fits a stretch of text wins.
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]{1,63}(?:\.[\p{L}\p{N}-]{1,63}){1,8}"
SECRET = r"(?<![\p{L}\p{N}])[0-9A-Fa-f]{32,}+(?![\p{L}\p{N}])"
ADDRESS = r"(?<![\p{N}.])\d{1,3}(?:\.\d{1,3}){3}(?![\p{N}]|\.\p{N})"
GROUP = "[0-9A-Fa-f]{1,4}"
ADDRESS_6 = rf"(?<![\p{{L}}\p{{N}}:])(?:(?:{GROUP}:){{7}}{GROUP}|(?:[0-9A-Fa-f]{{4}}:|(?:{GROUP}:){{2,6}})(?::{GROUP}){{1,6}})(?![\p{{L}}\p{{N}}:])"
PHONE = r"\+\d{1,3}\W{1,6}\d{2,4}\W{1,6}\d{3,4}\W{1,6}\d{3,4}(?!\p{N})|\+\d{8,15}(?!\p{N})"
# Country codes of phone numbers: all others have three digits.
COUNTRY = r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
# Numbers without a country code: an area code in brackets or with a leading zero, or three groups of 3, 3 and 4 digits.
NATIONAL = r"(?=[(\d])(?<![\p{L}\p{N}]|\b(?:order|invoice|ticket|article|item|part) )(?:\(\d{2,5}\)[ -]?\d{3,4}[ .-]?\d{3,4}|0\d{1,4}[ /-]\d{3,4}[ -]?\d{3,4}|0\d{9,10}|\d{3}(?:-\d{3}-|\.\d{3}\.| \d{3} )\d{4})(?![\p{L}\p{N}])"
NUMBER = r"(?<![\p{L}\p{N}])(?:\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{1,7}|3[47]\d{2}[ -]?\d{6}[ -]?\d{5})(?!\p{N})"
IDENTITY = r"(?<![\p{L}\p{N}-])\d{3}-\d{2}-\d{4}(?![\p{L}\p{N}-])"
# Access keys that show their kind by how they begin, and signed tokens.
KEY_START = r"(?:sk|pk|rk)[-_]|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|AKIA|ASIA|AIza|eyJ"
KEY = rf"(?<![\p{{L}}\p{{N}}])(?:{KEY_START})(?=[\w.-]*\d)[\w-]{{16,}}+(?:\.[\w-]{{8,}}+){{0,2}}"


def _titles(names: str) -> str:
    """A pattern for titles, also in capitals throughout."""
    return rf"\b(?:{'|'.join([*names.split(), *names.upper().split()])})\b"


MALE, FEMALE = _titles("Mr Sir Lord Herr Monsieur Señor Господин"), _titles("Mrs Ms Miss Lady Dame Frau Madame Señora Госпожа")
EITHER = _titles("Mx Dr Doctor Prof Professor Rev Reverend Capt Captain Доктор Профессор")
TITLES = rf"(?=\p{{Lu}})(?:(?:{MALE}|{FEMALE}|{EITHER})\.?\s{{1,2}})+"
WORD = r"\p{Lu}(?:['’]\p{Lu})?\p{L}+(?:-\p{Lu}\p{L}+)*"
NAME = rf"{TITLES}(?:(?:{WORD}|\p{{Lu}}\.) ){{0,2}}{WORD}"
KINDS = [EMAIL, SECRET, KEY, ADDRESS, ADDRESS_6, PHONE, NUMBER, IDENTITY, NATIONAL, NAME]
ENTITY = "|".join(KINDS)

# Given names by gender and script; surnames are put together from syllables.
GIVEN = {
    ("latin", "male"): "Adam Bruno Carl David Erik Felix Georg Hugo Ivan Jonas Karl Leon Martin Oscar Paul Simon",
    ("latin", "female"): "Anna Berta Clara Diana Emma Flora Greta Helena Irene Julia Karla Laura Maria Nora Olga Sonia",
    ("cyrillic", "male"): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Леонид Максим Никита Олег Павел Роман Семён Фёдор",
    ("cyrillic", "female"): "Анна Вера Галина Дарья Елена Жанна Зоя Инна Лариса Мария Нина Ольга Полина Раиса Софья Юлия",
}
GIVEN |= {(script, "either"): f"{GIVEN[script, 'male']} {GIVEN[script, 'female']}" for script in ("latin", "cyrillic")}
SYLLABLES = {"latin": "ba de fi go ka le mi no pa re si to va we zi lu", "cyrillic": "ба де фи го ка ле ми но па ре си то ва ве зи лу"}
#: After so many collisions a value gets more characters than the original.
TRIES = 8


def replace_entities(
    docs: DataFrame, scratch: Scratch, key: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with e-mail and IP addresses, phone, card, account and identity numbers, secrets and titled names replaced.

    The words of a titled name are also replaced where they stand alone in the
    same document. Not detected: people who are never named with a title, street
    addresses, dates of birth, passwords, keys without a known beginning that are
    not hexadecimal, and phone or identity numbers in other national formats.

    A replacement is computed from ``key`` and the original, so the same value
    becomes the same surrogate everywhere, however it is spaced or capitalised, and
    nobody without the key can redo it. It keeps the kind and format: digits become digits, letters become
    letters of the same case and script, names keep gender and title. All
    distinct values of the corpus are checked against each other: where two
    would get the same surrogate, or one equals a real value, it is drawn again.

    Long numbers count as card numbers only if their check digit is right.
    All columns and rows stay, in no fixed order; only ``text_col`` changes, and
    only where something was found. Null and empty texts stay as they are.
    """
    text, pattern = F.col(text_col), F.lit(ENTITY)
    # Java searches for single kinds much faster than for all at once, which is left for texts that hold any.
    holds_any = reduce(or_, [text.rlike(kind) for kind in KINDS])
    entities = F.when(holds_any, F.regexp_extract_all(text, pattern, F.lit(0))).otherwise(F.array().cast("array<string>"))
    # Texts with entities are kept as the stretches between them.
    read = docs.withColumn("__entities", entities)
    has_any = F.size("__entities") > 0
    read = read.withColumn("__between", F.when(has_any, F.split(text, ENTITY, -1))).withColumn(text_col, F.when(~has_any, text))
    read = scratch.table("read", read.withColumn(ROW, F.monotonically_increasing_id()))
    touched = read.filter(has_any)
    found = scratch.table("entities", touched.select(ROW, F.posexplode("__entities").alias("pos", "entity")))
    private = found.select("entity").distinct().filter(is_private(F.col("entity")))
    drawn = found.join(surrogates(private, scratch, key), "entity", "left").withColumn("surrogate", F.coalesce("surrogate", "entity"))
    ordered = F.sort_array(F.collect_list(F.struct("pos", "surrogate", "entity")))
    by_row = drawn.groupBy(ROW).agg(ordered.alias("__found"))
    by_row = by_row.select(ROW, F.transform("__found", lambda x: x["surrogate"]).alias("__new"), _name_words(F.col("__found")).alias("__names"))
    touched = touched.join(by_row, ROW)
    between = F.transform("__between", lambda x: _without_names(x, F.col("__names")))
    parts = F.zip_with(between, F.col("__new"), lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    columns = [F.col(f"`{c}`") for c in docs.columns]
    return read.filter(~has_any).select(*columns).unionByName(touched.withColumn(text_col, F.array_join(parts, "")).select(*columns))


def is_private(entity: Column) -> Column:
    """False for numbers that only look private: card numbers with a wrong check digit, book numbers, section numbers like 4.3.2.1."""
    digits = F.regexp_replace(entity, r"\D", "")
    card = (F.pmod(_digit_sum(digits), F.lit(10)) == 0) & ~digits.rlike(r"^97[89]\d{10}$")
    return F.when(entity.rlike(f"^(?:{NUMBER})$"), card).otherwise(~entity.rlike(r"^\d(?:\.\d){3}$"))


def _digit_sum(digits: Column) -> Column:
    """The sum behind a card's check digit: every second digit from the right is doubled, and its own digits are added."""
    doubled = lambda d, i: d * (i % 2 + 1) - F.when((i % 2 == 1) & (d > 4), 9).otherwise(0)
    found = F.regexp_extract_all(F.reverse(digits), F.lit(r"\d"), F.lit(0))
    return F.aggregate(F.transform(found, lambda c, i: doubled(c.cast("int"), i)), F.lit(0), lambda total, d: total + d)


def _name_words(found: Column) -> Column:
    """``word, new`` for the words of all names among a document's entities, longer ones before their beginnings."""
    split = lambda name: F.split(F.regexp_replace(name, f"^{TITLES}", ""), " ")
    pairs = lambda x: F.zip_with(split(x["entity"]), split(x["surrogate"]), lambda a, b: F.struct(a.alias("word"), b.alias("new")))
    names = F.filter(found, lambda x: x["entity"].rlike(f"^(?:{NAME})$"))
    words = F.filter(F.flatten(F.transform(names, pairs)), lambda x: ~x["word"].endswith("."))
    return F.sort_array(F.array_distinct(words), asc=False)


def _without_names(text: Column, names: Column) -> Column:
    """``text`` with the words of ``names`` replaced, all in one pass, as a surrogate may be another person's real given name."""
    words = F.transform(names, lambda x: x["word"])
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), F.array_join(words, "|"), F.lit(r")(?![\p{L}\p{N}])"))
    new = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda w: F.element_at(names, F.array_position(words, w).cast("int"))["new"])
    parts = F.zip_with(F.split(text, pattern, -1), new, lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    return F.when(F.size(names) > 0, F.array_join(parts, "")).otherwise(text)


def surrogates(entities: DataFrame, scratch: Scratch, key: str) -> DataFrame:
    """``entity, surrogate`` for distinct entities; no two share a surrogate, and none is itself an entity.

    Names are drawn word by word, so a surname stays the same under every title and after every given name.
    """
    parts = entities.select("entity", F.posexplode(_parts(F.col("entity"))).alias("pos", "part")).select("entity", "pos", "part.*")
    parts = scratch.table("parts", parts)
    drawn = parts.join(settled_words(parts.select("kind", "word").distinct(), scratch, key), ["kind", "word"])
    written = _like_original(F.col("kind"), F.col("original"), F.col("surrogate")).alias("surrogate")
    ordered = drawn.groupBy("entity").agg(F.sort_array(F.collect_list(F.struct("pos", written))).alias("new"))
    title = F.when(F.col("entity").rlike(f"^(?:{NAME})$"), F.regexp_extract("entity", f"^{TITLES}", 0)).otherwise("")
    return ordered.select("entity", F.concat(title, F.array_join(F.transform("new", lambda x: x["surrogate"]), " ")).alias("surrogate"))


def _is_number(value: Column) -> Column:
    return value.rlike(r"^[\d\W]+$") & ~value.rlike(f"^(?:{ADDRESS})$")


def _normal(value: Column) -> Column:
    """The same for all ways to write a value: numbers without separators, all but access keys in small letters."""
    digits = F.regexp_replace(value, r"[^\d+]", "")
    return F.when(_is_number(value), digits).when(value.rlike(f"^(?:{KEY})$"), value).otherwise(F.lower(value))


def _like_original(kind: Column, original: Column, new: Column) -> Column:
    """``new`` with the separators and capitals of ``original``."""
    joined = lambda a, b: F.concat(F.coalesce(a, F.lit("")), F.coalesce(b, F.lit("")))
    number = F.zip_with(F.split(original, r"\d", -1), F.regexp_extract_all(new, F.lit(r"\d"), F.lit(0)), joined)
    letters = F.zip_with(F.split(original, ""), F.split(new, ""), lambda a, b: F.when(a.rlike(r"^\p{Lu}$"), F.upper(b)).otherwise(b))
    name = F.when(original.rlike(r"^[^\p{Ll}]*\p{Lu}[^\p{Ll}]*\p{Lu}[^\p{Ll}]*$"), F.upper(new)).otherwise(F.initcap(new))
    value = F.when(_is_number(original), F.array_join(number, "")).when(F.length(original) == F.length(new), F.array_join(letters, "")).otherwise(new)
    return F.when(kind == "value", value).otherwise(name)


def _parts(entity: Column) -> Column:
    """The words of a name after its title, each with its kind; anything else is one value."""
    titles = F.regexp_extract(entity, f"^{TITLES}", 0)
    words = F.split(F.regexp_replace(entity, f"^{TITLES}", ""), " ")
    gender = F.when(titles.rlike(MALE), "male").when(titles.rlike(FEMALE), "female").otherwise("either")
    script = F.when(entity.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    # Only Cyrillic surnames have endings by gender.
    surname = F.when(script == "latin", "surname latin").otherwise(F.concat(F.lit("surname cyrillic "), gender))
    part = lambda kind, word, original: F.struct(kind.alias("kind"), word.alias("word"), original.alias("original"))
    given = F.transform(F.slice(words, F.lit(1), F.size(words) - 1), lambda w: part(F.concat_ws(" ", F.lit("given"), script, gender), F.lower(w), w))
    last = F.element_at(words, -1)
    name = F.concat(given, F.array(part(surname, F.lower(last), last)))
    return F.when(entity.rlike(f"^(?:{NAME})$"), name).otherwise(F.array(part(F.lit("value"), _normal(entity), entity)))


def settled_words(words: DataFrame, scratch: Scratch, key: str) -> DataFrame:
    """``kind, word, surrogate`` for distinct words; those of one kind have different surrogates."""
    real = words.filter("kind NOT LIKE 'given%'").select(F.col("word").alias("surrogate")).distinct()
    settled, waiting, step = None, words.withColumn("tries", F.lit(0)), 0
    while True:
        drawn = scratch.table(f"drawn-{step}", waiting.withColumn("surrogate", surrogate(F.col("kind"), F.col("word"), F.col("tries"), key)))
        first = drawn.filter("surrogate != word").groupBy("kind", "surrogate").agg(F.min("word").alias("word")).join(real, "surrogate", "left_anti")
        if settled is not None:
            first = first.join(settled, ["kind", "surrogate"], "left_anti")
        good = scratch.table(f"settled-{step}", first.select("kind", "word", "surrogate"))
        settled = good if settled is None else settled.union(good)
        waiting = drawn.join(good, ["kind", "word"], "left_anti").select("kind", "word", (F.col("tries") + 1).alias("tries"))
        if waiting.isEmpty():
            return settled
        step += 1


def surrogate(kind: Column, entity: Column, tries: Column, key: str) -> Column:
    """A keyed value of the entity's kind and format."""
    secret = F.lit(key)
    draw = lambda *what: F.sha2(F.concat_ws("|", secret, tries.cast("string"), *what), 256)
    longer = F.when(tries >= TRIES, F.substring(F.translate(draw(entity), "abcdef", "012345"), 1, 8)).otherwise("")
    octets = F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: F.pmod(F.xxhash64(draw(entity), i), F.lit(256)).cast("string"))
    chars = F.transform(F.split(entity, ""), lambda c, i: _like(c, F.pmod(F.xxhash64(draw(entity), i), F.lit(2**31)), entity.rlike(f"^(?:{SECRET}|{ADDRESS_6})$")))
    # A country code and the beginning of an access key tell the kind.
    kept = F.regexp_extract(entity, rf"^(?:{COUNTRY}|(?:{KEY_START})(?=[\w.-]+$))", 0)
    ending = F.when(entity.contains("@"), F.regexp_extract(entity, r"\.[^.]*$", 0)).otherwise("")
    same_format = F.array_join(chars, "")
    inner = F.substr(same_format, F.length(kept) + 1, F.length(entity) - F.length(kept) - F.length(ending))
    # A card number gets the check digit that it needs.
    body = F.substr(inner, F.lit(1), F.length(inner) - 1)
    check = F.pmod(-_digit_sum(F.concat(body, F.lit("0"))), F.lit(10)).cast("string")
    inner = F.when(entity.rlike(r"^\d{12,19}$"), F.concat(body, check)).otherwise(inner)
    formatted = F.concat(kept, F.when(entity.contains("@"), longer).otherwise(""), inner, ending, F.when(entity.contains("@"), "").otherwise(longer))
    return F.when(kind != "value", _name(kind, entity, tries, draw)).when(entity.rlike(f"^(?:{ADDRESS})$"), F.array_join(octets, ".")).otherwise(formatted)


def _like(char: Column, number: Column, is_hex: Column) -> Column:
    """Another character of the same class."""
    pick = lambda signs: F.substr(F.lit(signs), (number % len(signs) + 1).cast("int"), F.lit(1))
    small, large = "abcdefghijklmnopqrstuvwxyz", "абвгдежзиклмнопрстуфхцчшщэюя"
    return (
        F.when(char.rlike(r"^\d$"), pick("0123456789"))
        .when(is_hex & char.rlike("^[a-f]$"), pick("abcdef"))
        .when(is_hex & char.rlike("^[A-F]$"), pick("ABCDEF"))
        .when(char.rlike(r"^[\p{IsCyrillic}&&\p{Lu}]$"), F.upper(pick(large)))
        .when(char.rlike(r"^\p{IsCyrillic}$"), pick(large))
        .when(char.rlike(r"^\p{Lu}$"), pick(small.upper()))
        .when(char.rlike(r"^\p{L}$"), pick(small))
        .otherwise(char)
    )


def _name(kind: Column, word: Column, tries: Column, draw) -> Column:
    """A given name of the same gender, or a surname. Each further try adds syllables, so there are always more names than words."""

    def picked(names: str, salt: Column) -> Column:
        options = F.array(*map(F.lit, names.split()))
        return F.element_at(options, (F.pmod(F.xxhash64(draw(word), salt), F.lit(len(names.split()))) + 1).cast("int"))

    def syllables(script: str, first: int, more: int) -> Column:
        places = F.slice(F.sequence(F.lit(0), first + more + 2 * tries), F.lit(first + 1), more + 2 * tries)
        return F.array_join(F.transform(places, lambda i: picked(SYLLABLES[script], i)), "")

    found = F.when(kind == "surname latin", F.concat(syllables("latin", 0, 4), F.lit("n")))
    for gender, ending in (("male", "в"), ("female", "ва"), ("either", "в")):
        found = found.when(kind == f"surname cyrillic {gender}", F.concat(syllables("cyrillic", 0, 4), F.lit(ending)))
    for (script, gender), names in GIVEN.items():
        found = found.when(kind == f"given {script} {gender}", F.concat(picked(names.lower(), F.lit(0)), syllables(script, 1, 0)))
    return found
