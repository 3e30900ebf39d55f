"""Personal data replaced by surrogates of the same kind, the same one wherever a value recurs.

Everything here is DataFrame expressions: entities are found by regular expressions, each distinct
value gets one surrogate from a keyed hash, and texts are put together again around them.
"""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.llm.names import GIVEN, TITLES
from feedlens.llm.tables import read

#: Syllables of made-up surnames.
LATIN = "bar den fol gar hel kin lan mor nel por ral sen tol var wen zim"
CYRILLIC = "бар ден фол гар хел кин лан мор нел пор рал сен тол вар вен зим"


def _any(words: list[str]) -> str:
    """A pattern for any of ``words`` that shares their beginnings, so that its cost hardly grows with them."""
    tails: dict[str, list[str]] = {}
    for word in filter(None, words):
        tails.setdefault(word[0], []).append(word[1:])
    parts = [letter + (_any(rest) if any(rest) else "") for letter, rest in tails.items()]
    return f"(?:{'|'.join(parts)})" + "?" * ("" in words)


ALL_TITLES, ALL_GIVEN = _any(TITLES.split()), _any(" ".join(GIVEN.values()).split())
LEFT, RIGHT = r"(?<![\p{L}\p{N}_])", r"(?![\p{L}\p{N}_])"
#: One part of a name: Smith, McDonald, O'Brien, Smith-Jones.
NAME = r"(?:\p{Lu}['’])?\p{Lu}\p{L}{1,20}(?:-\p{Lu}\p{L}{1,20})?"
#: A given name, also a double one such as Jean-Pierre.
FIRST = rf"{ALL_GIVEN}(?:-\p{{Lu}}\p{{L}}{{1,20}})?"
#: What stands between given name and surname: a space, then up to three initials or particles, written
#: out because a look-behind takes no counted repeats of alternatives.
LINK = " " + r"(?:(?:\p{Lu}\.?|van|von|de|der|den|del|della|di|da|dos|du|la|le) )?" * 3
OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
#: Beginnings that mark an access key of a well-known service.
KEY_HEAD = (
    r"(?:A[KS]IA|AIza|gh[opusr]_|github_pat_|glpat-|[spr]k_(?:live|test)_|sk-|xox[abeprs]-|hf_|npm_|SG\.|eyJ)"
)
#: What each kind of entity looks like. Names are taken word by word, so that "Mr Smith" and
#: "John Smith" share a surrogate for Smith. Open-ended repeats are possessive: they need no stack,
#: however long the match.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}_%+.-])[\p{L}\p{N}_%+-]++(?:\.[\p{L}\p{N}_%+-]++)*+@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
    "ip": r"(?=\d)" + LEFT + rf"(?<!\d\.){OCTET}(?:\.{OCTET}){{3}}(?!\.?\d)" + RIGHT,
    "iban": r"(?=[A-Z]{2}\d\d)" + LEFT + r"(?=(?:[A-Z ]{0,7}\d){10})[A-Z]{2}\d\d"
    r"(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)" + RIGHT,
    "secret": rf"(?=[A-Za-z0-9]){LEFT}(?:(?=[A-Za-z0-9]{{32}})(?=[A-Za-z]*\d)(?=\d*[A-Za-z])[A-Za-z0-9]++{RIGHT}"
    rf"|{KEY_HEAD}(?=[A-Za-z_.-]{{0,99}}\d)(?=[\w.-]{{16}})[\w-]++(?:\.[\w-]++)*+)",
    "card": r"(?=\d)" + LEFT + r"\d(?:[ -]?\d){12,18}" + RIGHT,
    "phone": rf"(?=[+(\d])(?<![\p{{L}}\p{{N}}_+])(?:(?:\+\d{{1,3}}[ .-]?)?\(\d{{2,4}}\)[ .-]?\d{{3,4}}[ .-]?\d{{3,4}}"
    rf"|\+\d{{1,3}}(?:[ .-]?\d{{2,4}}){{2,5}}|\d{{3}}[ .-]\d{{3}}[ .-]\d{{4}}"
    # National numbers: 01 23 45 67 89, 01.23.45.67.89, 020 7946 0958, 0171/2345678, 07911123456, 612 34 56 78.
    r"|(?<!\d[ ./-])(?:0\d(?:[.-]\d\d){4}|0\d[ /-]\d(?: ?\d){6,8}|0\d{2,4}[ /-]\d(?: ?\d){4,8}|0[1-9]\d{8,9}"
    rf"|[679]\d\d(?: \d\d){{3}}|8 ?\(?\d{{3}}\)? ?\d{{3}}-\d\d-\d\d)(?![ ./-]?\d)){RIGHT}",
    "number": r"(?=\d)" + LEFT + r"\d{3}-\d{2}-\d{4}" + RIGHT,
    "given": r"(?=\p{Lu})" + LEFT + rf"{FIRST}(?={LINK}{NAME})",
    "name": r"(?=\p{Lu})" + LEFT + rf"(?<= )(?!{ALL_TITLES}{RIGHT}){NAME}{RIGHT}"
    rf"(?<=(?=[\p{{Lu}}гдп]){LEFT}(?:{ALL_TITLES}\.?{LINK}(?:{NAME} )?|{FIRST}{LINK}){NAME})",
}
ENTITY = "|".join(PATTERNS.values())
#: A quick test that every text with an entity passes.
HINT = rf"[@\d]|(?=[\p{{Lu}}гдп])(?:{ALL_TITLES}|{ALL_GIVEN}){RIGHT}"


def entity_kind(value: Column) -> Column:
    """Kind of a found entity; one without digits or @ is a given name or another name."""
    kind = F.when(value.isin(" ".join(GIVEN.values()).split()), "given").otherwise("name")
    for name in ("number", "phone", "card", "secret", "iban", "ip", "email"):
        kind = F.when(value.rlike(f"^(?:{PATTERNS[name]})$"), name).otherwise(kind)
    return kind


def _draw(seed: Column, place: Column, below: int) -> Column:
    """A number under ``below`` that depends on the keyed ``seed`` and the place it is for."""
    return F.pmod(F.xxhash64(seed, place), F.lit(below)).cast("int")


def _pick(names: str, at: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, names.split())), at + 1)


def _same_format(text: Column, seed: Column) -> Column:
    """``text`` with each digit and letter exchanged for one of its sort, all else kept."""
    sorts = {r"\d": "0123456789", "[a-f]": "abcdef", r"\p{Lu}": "ABCDEFGHJKLMNPQRSTUVWXYZ", r"\p{L}": "ghijkmnopqrstuvwxyz"}

    def exchanged(letter: Column, place: Column) -> Column:
        out = letter
        for pattern, letters in reversed(sorts.items()):
            new = F.substring(F.lit(letters), _draw(seed, place, len(letters)) + 1, F.lit(1))
            out = F.when(letter.rlike(f"^{pattern}$"), new).otherwise(out)
        return out

    return F.array_join(F.transform(F.split(text, ""), exchanged), "")


def _luhn_sum(number: Column) -> Column:
    """Luhn checksum of the digits in ``number``: 0 for a valid card number."""
    digits = F.split(F.reverse(F.regexp_replace(number, r"\D", "")), "")
    worth = lambda digit, place: F.when(place % 2 == 0, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))
    values = F.transform(digits, lambda x, i: worth(F.coalesce(x.try_cast("int"), F.lit(0)), i))
    return F.aggregate(values, F.lit(0), lambda a, x: a + x) % 10


def _with_check_digits(account: Column) -> Column:
    """``account``, an IBAN, with the two check digits that make it valid."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    moved = F.split(F.concat(F.substring(plain, 5, 34), F.substring(plain, 1, 2), F.lit("00")), "")
    step = lambda rest, x: F.when(x.rlike("[0-9]"), rest * 10 + x.try_cast("int")).otherwise(rest * 100 + F.ascii(x) - 55) % 97
    check = F.lpad((98 - F.aggregate(moved, F.lit(0), step)).cast("string"), 2, "0")
    return F.concat(F.substring(account, 1, 2), check, F.substring(account, 5, 50))


def _surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``surrogate`` for rows of ``value``, ``kind`` and ``attempt``; another attempt gives another."""
    value, kind = F.col("value"), F.col("kind")
    rows = entities.withColumn("seed", F.sha2(F.concat_ws("|", F.lit(key), "kind", "attempt", "value"), 256))
    seed = F.col("seed")

    given = value
    for names in GIVEN.values():
        # In an order that only the key gives, each name is followed by its surrogate.
        order = sorted(names.split(), key=lambda name: hashlib.sha256(f"{key}|{name}".encode()).digest())
        place = F.array_position(F.array(*map(F.lit, order)), value).cast("int")
        given = F.when(value.isin(order), _pick(" ".join(order[1:] + order[:1]), place - 1)).otherwise(given)

    def made_up(syllables: str, endings: str) -> Column:
        places = F.sequence(F.lit(0), F.when(F.col("attempt") > 1, F.col("attempt") + 2).otherwise(2))
        parts = F.transform(places, lambda at: _pick(syllables, _draw(seed, at, len(syllables.split()))))
        return F.initcap(F.concat(F.array_join(parts, ""), F.regexp_extract(value, f"{endings}$", 0)))

    name = F.when(value.rlike(r"\p{IsCyrillic}"), made_up(CYRILLIC, "(?:ова|ов|ева|ев|ина|ин|а)?"))
    name = name.otherwise(made_up(LATIN, "a?"))

    heads = {"phone": r"^(?:\+\d{1,3}(?!\d)|0)", "secret": f"^{KEY_HEAD}", "iban": "^[A-Z]{2}"}
    kept_head = F.lit("")
    for name_of_kind, head in heads.items():
        kept_head = F.when(kind == name_of_kind, F.regexp_extract(value, head, 0)).otherwise(kept_head)
    kept_tail = F.when(kind == "email", F.regexp_extract(value, r"\.[^.]+$", 0)).otherwise("")
    middle = F.substring(value, F.length(kept_head) + 1, F.length(value) - F.length(kept_head) - F.length(kept_tail))
    # Where all values of a format are taken, longer ones are free.
    longer = F.repeat(F.when(kind == "email", "x").otherwise("0"), F.greatest(F.lit(0), F.col("attempt") - 2))
    same = F.concat(kept_head, _same_format(F.concat(longer, middle), seed), kept_tail)
    zeroed = F.concat(F.expr("left(same, length(same) - 1)"), F.lit("0"))
    card = F.concat(F.expr("left(same, length(same) - 1)"), ((10 - _luhn_sum(zeroed)) % 10).cast("string"))
    address = F.concat_ws(".", *((_draw(seed, F.lit(i), 254) + 1).cast("string") for i in range(4)))
    long_address = F.concat(F.lit("fd00"), F.regexp_replace(F.left(seed, F.lit(28)), "(.{4})", ":$1"))
    return rows.withColumn("same", same).select(
        "value",
        "kind",
        "attempt",
        F.when(kind == "given", given)
        .when(kind == "name", name)
        .when(kind == "ip", F.when(F.col("attempt") > 8, long_address).otherwise(address))
        .when(kind == "iban", _with_check_digits(F.col("same")))
        .when((kind == "card") & (_luhn_sum(value) == 0), card)
        .otherwise(F.col("same"))
        .alias("surrogate"),
    )


def assign_surrogates(values: DataFrame, key: str) -> DataFrame:
    """One ``surrogate`` for every distinct ``value``, no two alike and none a value itself.

    Where two values draw the same surrogate, or one draws a value that occurs, the earlier or
    smaller keeps it and the others draw again until nothing clashes. From the third time on, each
    draw is a letter, digit or syllable longer, so it ends even where every value of a format occurs.
    Given names only change places within their row, which cannot clash.
    """
    made = _surrogates(values.select("value", entity_kind(F.col("value")).alias("kind"), F.lit(0).alias("attempt")), key)
    made = made.checkpoint()
    taken = made.select(F.col("value").alias("surrogate"), F.lit(True).alias("taken"))
    rank = F.row_number().over(Window.partitionBy("surrogate").orderBy("attempt", "value"))
    while True:
        judged = made.withColumn("rank", rank).join(taken, "surrogate", "left")
        clash = (F.col("kind") != "given") & (F.col("taken").isNotNull() | (F.col("rank") > 1))
        judged = judged.select("value", "kind", "attempt", "surrogate", clash.alias("clash")).checkpoint()
        again = judged.where("clash")
        if again.isEmpty():
            return judged.select("value", "surrogate")
        again = _surrogates(again.select("value", "kind", (F.col("attempt") + 1).alias("attempt")), key)
        made = judged.where("not clash").drop("clash").unionByName(again)


def pseudonymise(documents: DataFrame, key: str | None = None) -> DataFrame:
    """``documents`` with every entity in ``text`` replaced by its surrogate.

    E-mail and network addresses, card, account (IBAN), phone and identity numbers, access keys and
    names of people are replaced. A name is known by a title or a listed given name before it, a key
    by its service's prefix or by 32 letters and digits; a national phone number without a leading 0
    only in the usual groups. Text around them, and texts without any, stay as they are. A surrogate follows the
    original's kind, script, gender and format (valid card and account numbers stay valid), and a value has the
    same one in every document. Who lacks ``key`` cannot link them; without one, each call draws its
    own. All rows and columns are kept, repeated ones too; a null text stays null, and an empty table
    gives an empty result.
    """
    key = key or secrets.token_hex(16)
    marked = F.coalesce(F.col("text").rlike(HINT) & F.col("text").rlike(ENTITY), F.lit(False))
    rows = documents.where(marked).select(F.struct("*").alias("row"), F.sha2("text", 256).alias("text_key"))
    found = F.posexplode(F.regexp_extract_all("row.text", F.lit(f"({ENTITY})"), F.lit(1))).alias("place", "value")
    found = rows.select("text_key", found).distinct().checkpoint()
    chosen = found.join(assign_surrogates(found.select("value").distinct(), key), "value")
    chosen = chosen.groupBy("text_key").agg(F.sort_array(F.collect_list(F.struct("place", "surrogate"))).alias("new"))
    between = F.split("row.text", ENTITY, -1)
    text = F.zip_with(between, "new.surrogate", lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    changed = rows.join(chosen, "text_key").select(F.col("row").withField("text", F.array_join(text, "")).alias("row"))
    return documents.where(~marked).unionByName(changed.select("row.*"))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` with surrogates in place of personal data."""
    return pseudonymise(read(spark, folder, "documents")).withColumn("n_chars", F.length("text").cast("long"))
