"""Personal data replaced by invented data of the same kind.

Detected entities - e-mail addresses, IP, card and telephone numbers, and names
after a form of address - get a surrogate derived from a secret key.  A name
found that way is replaced wherever the document repeats it.  A surrogate keeps
the entity's type, the punctuation of numbers, and for names the gender and the
script.  One entity has one surrogate in the whole corpus, however it is
written, so mentions still refer to each other.  Surrogates are checked against
each other and against the real entities; where one is taken, its entity draws
again, so distinct entities stay distinct.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import tables

WOMEN, MEN = "Mrs|Ms|Miss|Frau|Mme|Sra|г-жа", "Mr|Herr|Sr|г-н"
#: Small words within names, which stay, and words that a capital does not make part of a name.
PARTICLES = "[Dd]e|[Dd]el|[Dd]er|[Dd]en|[Dd]i|[Dd]u|[Dd]a|[Dd]os|[Dd]as|[Ll]a|[Ll]as|[Ll]os|[Ll]e|[Vv]an|[Vv]on|[Zz]u|y"
NO_NAMES = (
    "The|And|Or|But|In|On|At|To|Of|For|From|By|With|As|If|He|She|It|We|They|You|His|Her|This|That|When|Is|Was|"
    "El|En|Con|Un|Una|Die|Das|Und|Im|Ein|Eine|Er|Sie|Es|Les|Des|Et|Il|Elle|Une|Est|Dr|Prof|Ing"
)
CAPITALISED = r"(?:\p{Lu}['’])?\p{Lu}[\p{L}\p{M}]++"
WORD = (
    rf"(?<![\p{{L}}\p{{M}}\d])(?!(?:{PARTICLES}|{NO_NAMES}|{WOMEN}|{MEN})(?![\p{{L}}\p{{M}}'’])){CAPITALISED}"
)
#: A form of address, and with it all the names that follow: initials and small words may stand between.
TITLE = rf"(?<![\p{{L}}\p{{M}}\d])(?:{WOMEN}|{MEN})\.? (?:(?:Dr|Prof|Ing)\.? )*+"
BETWEEN = rf"(?:(?:{PARTICLES}) |\p{{Lu}}(?:\. ?| ))*+"
ADDRESSED = rf"{TITLE}(?:{BETWEEN}{WORD}|{CAPITALISED})(?:[ -]{BETWEEN}{WORD})*+"
#: The names in what follows a form of address; a single word there is one in any case.
NAMES = rf"^{CAPITALISED}$|{WORD}"

#: Telephone numbers: three, three and four digits; with a country code; and as written within European countries.
GROUPED = r"(?:\+\d{1,3}[ -]?)?(?:\(\d{3}\)|\d{3})[ .-]\d{3}[ .-]\d{4}"
GAP = r"[ ()./-]{0,3}"
ABROAD = rf"(?<![\p{{L}}.,+])(?:\+|00)(?:" + "|".join(
    (
        rf"(?:3[134]|4[018]|351|380|42[01])(?:{GAP}\(0\))?(?:{GAP}\d){{9}}",
        rf"(?:1|7|30|44|90)(?:{GAP}\(0\))?(?:{GAP}\d){{10}}",
        rf"[1-9](?:{GAP}\d){{8,14}}",
    )
) + r")(?!\d)"
AT_HOME = r"(?<![\p{L}.,+]|\d[ .,-])(?:" + "|".join(
    (
        r"0[1-9]([ .-])\d\d(?:\1\d\d){3}",
        r"(?=(?:[() /-]{0,2}\d){9,12}(?![ -]?\d))\(?0[1-9]\d{1,4}\)?[ /-]{1,2}\d{3,8}(?:[ -]\d{2,5}){0,2}",
        r"[6-9]\d\d([ .-])\d\d(?:\2\d\d){2}",
        r"[6-9]\d\d([ -])\d{3}\3\d{3}",
    )
) + r")(?![ .,-]?\d)"
COUNTRY = r"^(?:\+|00)(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"

#: Pattern of each kind but names, in the order in which they are replaced.
KINDS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    "card": r"(?<!\d)\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}(?!\d)",
    "phone": rf"(?<![\d(])(?:{AT_HOME}|{GROUPED}(?!\d))|(?<!\d){ABROAD}",
}

#: Plain text that must occur for a name, or a cheap pattern that others need.
TITLES = [f"{title}{end}" for title in f"{WOMEN}|{MEN}".split("|") for end in (" ", ". ")]
NUMBERS = r"\d[\d. ()/-]{5}"

#: What invented names are made of, by script: sixteen syllables, and endings.
LATIN = "ba de fi go lu ma ne ri so tu va ke li no pa se".split()
CYRILLIC = "ба де фи го лу ма не ри со ту ва ке ли но па се".split()
ENDINGS = {
    "woman": ("lina", "лина"),
    "man": ("bert", "слав"),
    "family": ("mer", "ин"),
}

ENTITIES = "array<struct<kind:string,real:string>>"


def identity(kind: str, found: Column) -> Column:
    """One form for all ways of writing an entity: digits only, or lower case."""
    digits = F.regexp_replace(found, r"\D", "")
    if kind == "phone":
        # Without the country code, and without the zero that stands for it at home.
        national = F.regexp_replace(F.regexp_replace(F.regexp_replace(found, COUNTRY, ""), r"\D", ""), "^0", "")
        return F.when(found.rlike(f"^{GROUPED}$"), F.right(digits, F.lit(10))).otherwise(national)
    return digits if kind == "card" else F.lower(F.translate(found, "’", "'"))


def may_hold(kind: str, text: Column) -> Column:
    """Whether ``text`` holds an entity of this kind, seen from cheap signs first."""
    if kind == "email":
        sign = text.contains("@")
    elif kind == "name":
        return reduce(lambda a, b: a | b, map(text.contains, TITLES)) & text.rlike(ADDRESSED)
    else:
        sign = text.rlike(NUMBERS)
    return sign & text.rlike(KINDS[kind])


def entities_of(kind: str, text: Column) -> Column:
    pattern = KINDS[kind]
    found = F.transform(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda x: F.struct(F.lit(kind).alias("kind"), identity(kind, x).alias("real")),
    )
    return F.when(may_hold(kind, text), found.cast(ENTITIES)).otherwise(F.array().cast(ENTITIES))


def names_after_title(addressed: Column) -> Column:
    """The names in one match of ``ADDRESSED``: a given name if others follow, then family names."""
    words = F.regexp_extract_all(F.regexp_replace(addressed, f"^{TITLE}", ""), F.lit(NAMES), F.lit(0))
    given = F.when(addressed.rlike(rf"^(?:{WOMEN})\.? "), "woman").otherwise("man")
    return F.transform(
        words,
        lambda word, at: F.struct(
            F.when((at == 0) & (F.size(words) > 1), given).otherwise("family").alias("kind"),
            identity("name", word).alias("real"),
        ),
    )


def names_of(text: Column) -> Column:
    found = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(ADDRESSED), F.lit(0)), names_after_title))
    return F.when(may_hold("name", text), found.cast(ENTITIES)).otherwise(F.array().cast(ENTITIES))


def entities(text: Column) -> Column:
    """The distinct entities in ``text``."""
    return F.array_distinct(F.concat(*(entities_of(kind, text) for kind in KINDS), names_of(text)))


def check_digit(digits: Column) -> Column:
    """The last digit that makes a card number of 15 further digits valid."""
    doubled = F.transform(
        F.split(digits, ""),
        lambda d, i: F.when(i % 2 == 0, (d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5)).otherwise(
            d.cast("int")
        ).cast("int"),
    )
    total = F.aggregate(doubled, F.lit(0), lambda a, d: a + d)
    return ((10 - total % 10) % 10).cast("string")


def draw(key: str) -> Column:
    """Surrogate of the row's ``kind, real`` at its ``attempt``, in identity form."""
    seed = F.sha2(F.concat_ws("\n", F.lit(key), "kind", "real", F.col("attempt").cast("string")), 256)
    digits = F.concat(
        *(F.lpad(F.right(F.conv(F.substring(seed, at, 12), 16, 10), F.lit(7)), 7, "0") for at in (1, 13, 25))
    )
    card = F.concat(F.left("real", F.lit(1)), F.left(digits, F.lit(14)))
    part = lambda at: (F.conv(F.substring(seed, at, 4), 16, 10).cast("int") % 254 + 1).cast("string")
    letters = F.translate(seed, "0123456789", "ghijkmnprs")

    def name(kind: str) -> Column:
        def spelt(syllables: list[str], ending: str) -> Column:
            table = F.array(*map(F.lit, syllables))
            nibbles = F.split(F.substring(seed, F.lit(1), F.least(F.col("attempt") + 3, F.lit(60))), "")
            sounds = F.transform(nibbles, lambda n: F.get(table, F.conv(n, 16, 10).cast("int")))
            return F.concat(F.array_join(sounds, ""), F.lit(ending))

        latin, cyrillic = ENDINGS[kind]
        return F.when(F.col("real").rlike(r"\p{IsCyrillic}"), spelt(CYRILLIC, cyrillic)).otherwise(
            spelt(LATIN, latin)
        )

    drawn = {
        "email": F.concat(F.left(letters, F.lit(10)), F.lit("@"), F.right(letters, F.lit(4)), F.lit(".example.org")),
        "ip": F.concat_ws(".", *map(part, (1, 5, 9, 13))),
        "card": F.concat(card, check_digit(card)),
        "phone": F.left(digits, F.char_length("real")),
        **{kind: name(kind) for kind in ENDINGS},
    }
    chosen = F.lit(None).cast("string")
    for kind, value in drawn.items():
        chosen = F.when(F.col("kind") == kind, value).otherwise(chosen)
    return chosen


def assign(found: DataFrame, key: str) -> DataFrame:
    """``kind, real, surrogate`` for every distinct entity, all surrogates distinct.

    An entity that loses a surrogate to a real entity, or to one that held it
    earlier, draws again.  The loop ends when nothing collides.
    """
    drawn = found.select("kind", "real", F.lit(0).alias("attempt"))
    while True:
        drawn = drawn.withColumn("surrogate", draw(key))
        claims = drawn.select("kind", F.col("surrogate").alias("name"), "attempt", "real").union(
            found.select("kind", F.col("real").alias("name"), F.lit(-1), "real")
        )
        first = claims.groupBy(F.col("kind").alias("k"), "name").agg(
            F.min(F.struct("attempt", "real")).alias("first")
        )
        own = F.col("first") == F.struct("attempt", "real")
        checked = tables.stored(
            drawn.join(first, (F.col("kind") == F.col("k")) & (F.col("surrogate") == F.col("name"))).select(
                "kind", "real", "attempt", "surrogate", own.alias("own")
            ),
            "surrogates",
        )
        if checked.where("not own").isEmpty():
            return checked.select("kind", "real", "surrogate")
        drawn = checked.select("kind", "real", (F.col("attempt") + F.when(F.col("own"), 0).otherwise(1)).alias("attempt"))


def dressed(kind: str, found: Column, surrogate: Column) -> Column:
    """``surrogate`` in the punctuation or capitals of ``found``."""
    if kind == "name":
        return F.when(found == F.upper(found), F.upper(surrogate)).otherwise(F.initcap(surrogate))
    if kind not in ("card", "phone"):
        return surrogate
    # The last digits are replaced; a country code before them stays.
    kept = F.char_length(F.regexp_replace(found, r"\D", "")) - F.char_length(surrogate)
    start = F.struct(F.lit(1).alias("at"), F.lit("").alias("text"))

    def write(done: Column, c: Column) -> Column:
        digit = c.rlike(r"\d")
        new = F.when(digit & (done["at"] > kept), F.substring(surrogate, done["at"] - kept, F.lit(1))).otherwise(c)
        return F.struct(
            (done["at"] + F.when(digit, 1).otherwise(0)).alias("at"), F.concat(done["text"], new).alias("text")
        )

    return F.aggregate(F.split(found, ""), start, write)["text"]


def replaced(kind: str, text: Column, known: Column) -> Column:
    """``text`` with the entities of one kind replaced."""
    pattern = KINDS[kind]

    def put(gap: Column, found: Column) -> Column:
        surrogate = known[F.concat(F.lit(f"{kind}:"), identity(kind, found))]
        return F.concat(gap, F.coalesce(dressed(kind, found, surrogate), found, F.lit("")))

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.zip_with(F.split(text, pattern, -1), found, put)
    return F.when(may_hold(kind, text), F.array_join(pieces, "")).otherwise(text)


def names_replaced(text: Column, known: Column) -> Column:
    """``text`` with its names replaced, after a form of address and wherever else they occur."""

    def after_title(found: Column) -> Column:
        names = F.regexp_replace(found, f"^{TITLE}", "")
        words = F.zip_with(
            F.regexp_extract_all(names, F.lit(NAMES), F.lit(0)),
            names_after_title(found),
            lambda word, name: F.coalesce(dressed("name", word, known[F.concat_ws(":", name["kind"], name["real"])]), word),
        )
        gaps = F.split(names, NAMES, -1)
        joined = F.array_join(F.zip_with(gaps, words, lambda gap, word: F.concat(gap, F.coalesce(word, F.lit("")))), "")
        return F.concat(F.regexp_extract(found, f"^{TITLE}", 0), joined)

    def alone(found: Column) -> Column:
        real = identity("name", found)
        surrogate = F.coalesce(*(known[F.concat(F.lit(f"{kind}:"), real)] for kind in ("family", "woman", "man")))
        return F.coalesce(dressed("name", found, surrogate), found)

    def put(gap: Column, found: Column) -> Column:
        new = F.when(found.rlike(f"^{TITLE}"), after_title(found)).otherwise(alone(found))
        return F.concat(gap, F.coalesce(new, F.lit("")))

    pattern = f"{ADDRESSED}|{WORD}"
    pieces = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), put)
    return F.when(may_hold("name", text), F.array_join(pieces, "")).otherwise(text)


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``doc_id, text, n_entities`` for every row of ``docs`` (``doc_id, text``).

    The text has surrogates for all entities; ``n_entities`` counts distinct
    ones in the document.  The same ``key`` gives the same surrogates for the
    same corpus.  Null texts stay null and have no entities.  Rows that share a
    document id share ``n_entities``.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = tables.stored(
        rows.select(F.col("doc_id").alias("id"), F.explode(entities(F.col("text"))).alias("x"))
        .select("id", "x.kind", "x.real")
        .distinct(),
        "entities",
    )
    known = (
        found.join(assign(found.select("kind", "real").distinct(), key), ["kind", "real"])
        .groupBy("id")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct(F.concat_ws(":", "kind", "real"), "surrogate"))
            ).alias("known")
        )
    )
    joined = rows.join(known, F.col("doc_id").eqNullSafe(F.col("id")), "left").withColumn("original", F.col("text"))
    for kind in KINDS:
        joined = joined.withColumn("text", replaced(kind, F.col("text"), F.col("known")))
    joined = joined.withColumn("text", names_replaced(F.col("text"), F.col("known")))
    return joined.select(
        "doc_id",
        F.when(F.col("known").isNull(), F.col("original")).otherwise(F.col("text")).alias("text"),
        F.coalesce(F.size("known"), F.lit(0)).alias("n_entities"),
    )


def document_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data replaced in every whole text of ``documents``.

    The key is read from ``ledgerline.surrogate.key`` and should be kept secret.
    """
    key = spark.conf.get("ledgerline.surrogate.key", "unset")
    return replace_personal_data(tables.read(spark, data_dir, "documents"), key)
