"""Personal data replaced by surrogates of the same type and format.

Each detected entity gets a replacement drawn from a keyed hash of the entity
itself, so it is the same wherever the entity occurs, however it is written.
Digits stay digits, vowels vowels and consonants consonants of the same script,
and separators, titles, country codes and top-level domains stay. Given names
end as names of the title's gender do. Once a text names a person with a title,
the surname is replaced wherever else it stands in that text.

A check over all distinct entities finds surrogates that two of them share, or
that are themselves an entity of the corpus. Those entities draw again. Only
they need a lookup when texts are rewritten; all other texts are rewritten
where they are. Texts are searched once: those that hold entities are kept, cut
at them, for both the check and the rewriting.
"""

from __future__ import annotations

import functools
import os
import secrets
import unicodedata
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from indicator_lake.llm.tables import blocks_for, cell_of, filter_of_cells, read_table, stored, tested

FEMALE = "Mrs|Ms|Miss|Dame|Lady|Frau|Madame|Mme|Mademoiselle|Mlle|Señora|Señorita|Sra|Srta|Doña|Dra|Doctora|Profesora"
MALE = "Mr|Sir|Herrn?|Monsieur|Señor|Sr|Don"
OTHER = "Mx|Dr|Doctor|Doktor|Docteur|Prof|Professor|Professeur|Profesor|Rev|Reverend|Judge|Captain|Capt"

# A name: titles, given names and initials, particles such as "van der", and the surname.
TITLES = rf"(?:(?:{FEMALE}|{MALE}|{OTHER})\.?\h|M\.\h)"
WORD = r"\p{Lu}[\p{L}\p{M}]*+(?:['’-]\p{Lu}[\p{L}\p{M}]*+)*+"
GIVEN = rf"(?:(?:\p{{Lu}}\.[\h-]?|{WORD}\h)*)"
PARTICLES = r"(?:(?:van|von|vom|zu|zur|der|den|ter|de|del|della|di|da|dos|du|la|las|los|le|el|al|bin|ibn|y)\h)*"
SURNAME = rf"(?!(?:Jr|Sr|II|III|IV)\b)(?=\p{{Lu}}['’-]?\p{{L}}){WORD}"
NAME = rf"^({TITLES}*)({GIVEN})({PARTICLES})({SURNAME})$"

# Country codes of phone numbers; what stands before a number's own digits.
COUNTRY = r"(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
DIALLED_FIRST = rf"^(?:(?:\+|00)[ .-]?{COUNTRY}\D*0?|1\D*(?=(?:\d\D*){{10}}$)|\(?0)?"

# What is detected, the more specific first. An address is tried only where a run of its characters starts or the
# last match ended: trying each character of a long run would take time with the square of its length. Looking at the
# first character of numbers and titles spares most words the longer patterns.
PATTERNS = {
    "email": r"(?:(?<![\p{L}\p{N}._%+-])|\G)[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "access key": r"\bAKIA[0-9A-Z]{16}\b",
    "password": r"\b[Pp]assword[=:]\S+",
    "token": r"\b[0-9a-f]{40}\b",
    # 16 to 19 digits in fours, 15 and 14 as some issuers group them, 13 to 15 in one run.
    "card": (r"(?=\d)(?<![\d.+-])(?:\d{4}(?:[ -]?\d{4}){3}(?:[ -]?\d{1,3})?|3[47]\d\d[ -]?\d{6}[ -]?\d{5}|3[0689]\d\d[ -]?\d{6}[ -]?\d{4}"
             r"|4\d{12}|(?:5[0678]|6\d)\d{11,13})(?![\d-])"),
    # With a country code; ten digits in groups or one run; national numbers that start with 0.
    "phone": (r"(?=[\d+(])(?<![\d.+-])(?:(?:\+|00[1-9])(?:[ ./-]?\(?\d\)?){7,15}|(?:\+?\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
              r"|1?[2-9]\d\d[2-9]\d{6}|0[1-9](?<gap>[ .-]?)\d\d(?:\k<gap>\d\d){3}|\(?0\d{2,4}\)?[ /-]\d{3,4}[ -]?\d{3,4})(?![\d-]|\.\d)"),
    "social security number": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "address": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d.]\d)",
    "name": rf"(?=[CDFHJLMPRS])\b{TITLES}+{GIVEN}{PARTICLES}{SURNAME}",
}
# No match starts inside a Latin word, but at a digit, + or (, or where the last match ended; all other places fail fast.
ANY = r"(?:(?<![a-zA-Z])|(?=[\d+(])|\G)(?:" + "|".join(f"(?:{p})" for p in PATTERNS.values()) + ")"

# Every text with a match of ANY has a match of one of these, few others do. Each fails at the first character of most
# places, so texts without personal data are passed over for a fraction of what ANY takes.
SIGNS = (
    r"@[\p{L}\p{N}-]+\.",
    r"[0-9a-f]{40}",
    r"(?=[\d+(])(?:" + "|".join(f"(?:{PATTERNS[kind]})" for kind in ("card", "phone", "social security number", "address")) + ")",
    r"(?=[ACDFHJLMPRSp])(?:" + "|".join(f"(?:{PATTERNS[kind]})" for kind in ("access key", "password", "name")) + ")",
)

# Characters are replaced by others of the same group, letters and digits outside them by others of their script.
GROUPS = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "áéíóúàèìòùâêîôûäëïöü", "çñšžčřńśźł", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ",
          "αεηιουω", "βγδζθκλμνξπρστφχψ", "!#$&*?^~")
# After so many draws an entity's format counts as full, and each further surrogate is one character longer.
MOST_DRAWS = 20


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` reads it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _piece(head: Column | str, kind: Column | str, body: Column | str, scope: Column | str = "", own: Column | None = None) -> Column:
    """Text that stays, then text to replace: ``plain`` is what its spellings share, ``key`` tells it from all others."""
    head, kind, body, scope = (F.lit(x) if isinstance(x, str) else x for x in (head, kind, body, scope))
    plain = F.when(kind.isin("card", "phone", "social security number"), F.regexp_replace(body, r"[^\p{L}\p{N}]", "")).otherwise(F.lower(body))
    scope = F.concat_ws(" ", kind, scope)
    return F.struct(head.alias("head"), kind.alias("kind"), body.alias("body"), plain.alias("plain"), scope.alias("scope"),
                    F.when(body != "", F.concat_ws("\u0001", scope, plain if own is None else own)).alias("key"))


def _name_pieces(entity: Column) -> Column:
    title, given, particles, surname = (F.regexp_extract(entity, NAME, i) for i in (1, 2, 3, 4))
    female = F.when(title.rlike(rf"\b(?:{FEMALE})\b"), True).when(title.rlike(rf"\b(?:{MALE}|M\.)"), False).otherwise(given.rlike(r"[aáая]\h$"))
    ending = F.when(given.rlike(r"\p{IsCyrillic}"), F.when(female, "а ").otherwise("н ")).when(female, "a ").otherwise("o ")
    whole = given.rlike(r"\p{L}\p{L}\h$")  # not an initial
    stem = F.when(whole, F.left(given, F.length(given) - 2)).otherwise(given)
    return F.array(_piece(title, "given name", stem, F.lower(surname), F.concat(F.lower(given), F.lit("="))),
                   _piece(F.concat(F.when(whole, ending).otherwise(""), particles), "name", surname))


def pieces(entity: Column) -> Column:
    """An entity cut into pieces (see ``_piece``). A name without a title counts as a name."""
    def cut(entity: Column) -> Column:
        kind = F.lit("name")
        for name in reversed([k for k in PATTERNS if k != "name"]):
            kind = F.when(entity.rlike(f"^(?:{PATTERNS[name]})$"), name).otherwise(kind)
        return _bound(kind, split)

    def split(kind: Column) -> Column:
        domain = F.when(kind == "email", F.regexp_extract(entity, r"\.[^.]+$", 0)).otherwise("")
        stays = (F.when(kind == "access key", 4).when(kind == "password", 9).when(kind == "card", 1)
                 .when(kind == "phone", F.length(F.regexp_extract(entity, DIALLED_FIRST, 0))).otherwise(0))
        body = F.substring(entity, stays + 1, F.length(entity) - stays - F.length(domain))
        return F.when(kind == "name", _name_pieces(entity)).otherwise(F.array(_piece(F.left(entity, stays), kind, body), _piece(domain, "", "")))

    return cut(entity)


def _number(digest: Column, place: Column, digits: int = 2) -> Column:
    """The number in a hexadecimal digest at a place, counted round."""
    return F.conv(F.substring(digest, place % 60 * 2 + 1, F.lit(digits)), 16, 10).cast("int")


@functools.cache
def _scripts() -> tuple[str, str, str]:
    """Ranges of code points: where each starts, and the first and number of the characters that replace its own.

    These are the longest run of letters, or of digits, of the same script.
    """
    runs: list[list] = []
    for code in range(128, 0x32000):
        char = chr(code)
        name = unicodedata.name(char, "").split(" ")[0]
        kind = (name, unicodedata.category(char)[0]) if unicodedata.category(char)[0] in "LN" else None
        kind = kind if char.lower() == char else "capital"  # never looked up
        if runs and runs[-1][0] == kind:
            runs[-1][2] += 1
        else:
            runs.append([kind, code, 1])
    longest = {kind: (first, n) for kind, first, n in sorted((r for r in runs if isinstance(r[0], tuple)), key=lambda r: r[2])}
    longest["LATIN", "L"] = (ord("a"), 26)
    to: list[tuple[int, int]] = []
    for kind, _, _ in runs:
        if kind == "capital":
            to.append(to[-1])
        else:
            to.append((0, 0) if kind is None else longest[kind] if longest[kind][1] > 4 else (ord("a"), 26))
    starts = [i for i in range(len(runs)) if i == 0 or to[i] != to[i - 1]]
    return tuple(",".join(map(str, x)) for x in ([runs[i][1] for i in starts], [to[i][0] for i in starts], [to[i][1] for i in starts]))


def _of_script(char: Column, number: Column) -> Column:
    """A character of the same script; other than letters and digits stay."""
    starts, firsts, sizes = (F.split(F.lit(x), ",").cast("array<int>") for x in _scripts())

    def other(run: Column) -> Column:
        code = F.element_at(firsts, run) + number % F.element_at(sizes, run)
        return (F.when((run == 0) | (F.element_at(sizes, F.greatest(run, F.lit(1))) == 0), char)
                .otherwise(F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")))

    return _bound(F.size(F.filter(starts, lambda start: start <= F.ascii(char))), other)


def _redraw(word: Column, digest: Column) -> Column:
    """``word`` with its letters and digits replaced, by their places from the end."""
    def add(done: Column, char: Column) -> Column:
        small, group = F.lower(char), F.lit("")
        for letters in GROUPS:
            group = F.when(F.instr(F.lit(letters), small) > 0, letters).otherwise(group)

        def new(group: Column) -> Column:
            other = (F.when(group == "", _of_script(small, _number(digest, done["after"], 4)))
                     .otherwise(F.substring(group, _number(digest, done["after"]) % F.length(group) + 1, F.lit(1))))
            return F.when(char == small, other).otherwise(F.upper(other))

        return F.struct((done["after"] + char.rlike(r"[\p{L}\p{N}]").cast("int")).alias("after"),
                        F.concat(_bound(group, new), done["text"]).alias("text"))

    start = F.struct(F.lit(0).alias("after"), F.lit("").alias("text"))
    return F.aggregate(F.reverse(F.split(word, "")), start, add, lambda done: done["text"])


def replacement(kind: Column, text: Column, key: Column, draw: Column, secret: str) -> Column:
    """What stands for a piece's ``text`` at its ``draw``-th attempt (from 0)."""
    more = F.greatest(draw - (MOST_DRAWS - 1), F.lit(0))

    def by(own: Column) -> Column:
        def octet(o: Column, i: Column) -> Column:
            length = F.length(o) + more
            return (F.when(length >= 3, 100 + _number(own, i) % 156).when(length == 2, 10 + _number(own, i) % 90)
                    .otherwise(1 + _number(own, i) % 9)).cast("string")

        first = F.left(text, F.lit(1))
        filler = F.when(first.rlike(r"[\p{L}\p{N}]"), F.lower(first)).otherwise("x")
        longer = F.when(more == 0, text).otherwise(F.concat(first, F.repeat(filler, more), F.substring(text, 2, 1 << 30)))
        # Where even three digits in each place are not enough, places are added.
        octets = F.concat(F.split(text, r"\."), F.array_repeat(F.lit("0"), F.greatest(more - 3, F.lit(0))))
        return (F.when(kind == "token", F.left(own, 40 + more))
                .when(kind == "address", F.array_join(F.transform(octets, octet), ".")).otherwise(_redraw(longer, own)))

    return _bound(F.sha2(F.concat_ws("\u0001", F.lit(secret), key, draw.cast("string"), F.lit(secret)).cast("binary"), 512), by)


def repeated_draws(found: DataFrame, secret: str) -> DataFrame:
    """``key`` and ``draw`` of the pieces whose first surrogates are taken, from a table of ``key``, ``kind``, ``scope`` and ``plain``.

    Of pieces that draw the same surrogate the first keeps it. A surrogate must
    not be an entity of the corpus either. Given names are compared within
    their surname. The search ends when all are distinct: where a format has
    no values left, surrogates get longer.
    """
    left = stored(found.groupBy("key").agg(*(F.min(c).alias(c) for c in ("kind", "scope", "plain"))), "entities")
    used, again, draw = left.select(F.col("key").alias("used")), [], 0
    new = F.concat_ws("\u0001", "scope", replacement(F.col("kind"), F.col("plain"), F.col("key"), F.col("draw"), secret))
    while True:
        drawn = stored(left.withColumn("draw", F.lit(draw)).withColumn("new", new), "draws")
        hits = used.join(drawn.select("new"), F.col("used") == F.col("new"), "left_semi")
        turn = F.row_number().over(Window.partitionBy("new").orderBy("key"))
        judged = stored(drawn.withColumn("turn", turn).join(hits, F.col("new") == F.col("used"), "left")
                        .withColumn("taken", (F.col("turn") > 1) | F.col("used").isNotNull()).drop("turn", "used"), "judged")
        settled = judged.where("not taken")
        again.append(settled.select("key", "draw"))
        left = judged.where("taken").drop("draw", "new", "taken")
        if left.isEmpty():
            break
        used, draw = used.unionByName(settled.select(F.col("new").alias("used"))), draw + 1
    out = again[0].where("false")
    for settled in again[1:]:
        out = out.unionByName(settled)
    return out


def _with_mentions(found: Column) -> Column:
    """The pattern of all that is replaced in a text: ``ANY``, and the people among its matches where they stand without a title."""
    def pattern(names: Column) -> Column:
        surnames = F.transform(names, lambda name: F.regexp_extract(name, NAME, 4))
        untitled = F.transform(names, lambda name: F.regexp_replace(name, f"^{TITLES}+", ""))
        # A longer name comes before its own beginning.
        people = F.sort_array(F.array_distinct(F.concat(untitled, surnames, F.transform(surnames, F.upper))), asc=False)
        listed = F.array_join(F.transform(people, lambda name: F.concat(F.lit(r"\Q"), name, F.lit(r"\E"))), "|")
        return F.when(F.size(names) > 0, F.concat(F.lit(ANY + r"|(?<![\p{L}\p{N}])(?:"), listed, F.lit(r")(?![\p{L}\p{N}])"))).otherwise(ANY)

    return _bound(F.filter(found, lambda e: e.rlike(f"^{PATTERNS['name']}$")), pattern)


def replace_entities(docs: DataFrame, secret: str, text: str = "text") -> DataFrame:
    """All rows as a column ``row`` of structs, with ``new_text`` and ``n_replaced``.

    Texts without a detected entity stay as they are, null ones null. Equal
    texts get equal replacements, and every row gives one row, whatever its
    other columns hold.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    has = F.coalesce(functools.reduce(Column.__or__, [F.col("text").rlike(sign) for sign in SIGNS]), F.lit(False))
    clean = rows.where(~has).select("row", F.col("text").alias("new_text"), F.lit(0).alias("n_replaced"))
    found = (rows.where(has).withColumn("first", F.regexp_extract_all("text", F.lit(ANY), F.lit(0))).withColumn("pattern", _with_mentions(F.col("first")))
             .withColumn("entities", F.when(F.col("pattern") == ANY, F.col("first")).otherwise(F.regexp_extract_all("text", F.col("pattern"), F.lit(0)))))
    found = stored(found.select("row", F.sha2("text", 256).alias("own"), F.split("text", F.col("pattern"), -1).alias("gaps"),
                                F.transform("entities", pieces).alias("found")), "texts-with-entities")
    each = found.select(F.col("own").alias("of"), F.explode(F.flatten("found")).alias("piece")).select("of", "piece.*").where("key is not null")
    again = stored(repeated_draws(each.select("key", "kind", "scope", "plain"), secret), "redrawn")

    # Texts that hold an entity drawn again, each with its draws.
    draws = stored(each.select("of", "key").join(again, "key").distinct()
                   .groupBy("of").agg(F.map_from_entries(F.collect_list(F.struct("key", "draw"))).alias("draws")), "texts-redrawn")
    blocks = blocks_for(draws.count())
    told = tested(found, cell_of(F.col("own"), blocks), filter_of_cells(draws.select(cell_of(F.col("of"), blocks).alias("cell")).distinct()))
    plain = told.where("not _maybe").withColumn("draws", F.lit(None).cast("map<string,int>"))
    looked = told.where("_maybe").join(draws, F.col("own") == F.col("of"), "left").drop("of")

    def new(piece: Column) -> Column:
        draw = F.coalesce(F.try_element_at("draws", piece["key"]), F.lit(0))
        return F.concat(piece["head"], F.when(piece["key"].isNull(), "").otherwise(replacement(piece["kind"], piece["body"], piece["key"], draw, secret)))

    entities = F.transform("found", lambda cut: F.array_join(F.transform(cut, new), ""))
    joined = F.array_join(F.zip_with("gaps", F.concat(entities, F.array(F.lit(""))), lambda gap, name: F.concat(gap, name)), "")
    return clean.unionByName(plain.unionByName(looked).select("row", joined.alias("new_text"), F.size("found").alias("n_replaced")))


def documents_without_personal_data(spark: SparkSession, folder: str, secret: str | None = None) -> DataFrame:
    """Every document with its personal data and credentials replaced.

    Whoever knows the secret can work out the surrogate of a guessed entity. It
    comes from the caller or from SURROGATE_SECRET; without either, every call
    draws a new one, and surrogates of different calls don't match.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    secret = secret or os.environ.get("SURROGATE_SECRET") or secrets.token_hex(32)
    return replace_entities(docs, secret=secret).select("row.doc_id", F.col("new_text").alias("text"), "n_replaced")
