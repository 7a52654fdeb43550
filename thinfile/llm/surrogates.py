"""Replace personal data by consistent surrogates.

Every detected entity gets a replacement of its own type and format, drawn
from a keyed hash of its normal form: the same person, address or number
always becomes the same surrogate, in every document and spelling, and
without the key nobody can repeat the draw. People are found by a form of
address; their names are then replaced wherever else the text has them, and a
surname has one surrogate whatever stands before it. A check over all entities makes
those draw again whose surrogate another entity has or is. All of it is
built-in SQL functions; texts are not shuffled unless very many entities had
to draw again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thinfile.session import ensure_checkpoint_dir

#: Texts with a later draw up to which those draws are sent to every task.
SENT_TEXTS = 50_000
#: Forms of address by the gender of the names after them.
TITLES = {"m": ("Mr", "Herr", "Señor", "Monsieur", "Господин"), "f": ("Mrs", "Ms", "Frau", "Señora", "Madame", "Госпожа")}
GIVEN = {
    ("m", "latin"): ("Adam", "Boris", "Carl", "David", "Emil", "Felix", "Hugo", "Ivan", "Jonas", "Leo", "Martin", "Oscar", "Paul", "Simon", "Tomas", "Victor"),
    ("f", "latin"): ("Alice", "Bella", "Clara", "Diana", "Elena", "Flora", "Hanna", "Irene", "Julia", "Laura", "Maria", "Nina", "Olivia", "Paula", "Sofia", "Vera"),
    ("m", "cyrillic"): ("Антон", "Борис", "Виктор", "Глеб", "Денис", "Егор", "Иван", "Кирилл", "Лев", "Максим", "Никита", "Олег", "Павел", "Роман", "Степан", "Юрий"),
    ("f", "cyrillic"): ("Алла", "Белла", "Вера", "Галина", "Дарья", "Елена", "Жанна", "Зоя", "Ирина", "Кира", "Лидия", "Мария", "Нина", "Ольга", "Полина", "Юлия"),
}
#: Family names are built from four of these syllables, and one more at each later draw.
SYLLABLES = {
    "latin": ("ba", "de", "fi", "go", "hal", "ke", "lin", "mor", "na", "per", "ri", "sol", "ta", "ven", "wil", "zu"),
    "cyrillic": ("ба", "ве", "го", "да", "зи", "ка", "ле", "ми", "но", "па", "ро", "са", "ту", "фе", "хо", "ша"),
}
#: A capitalised word without a genitive ending or a closing quote.
WORD = r"\p{Lu}(?:\p{L}|['-](?!s(?!\p{L}))\p{L})+"
NAME = rf"\x20{WORD}(?:\x20{WORD})?"
TITLE = "(?:" + "|".join(t for titles in TITLES.values() for t in titles) + r")\b\.?"
#: Patterns of each kind, tried in this order at each place.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])",
    "phone": r"\+[0-9]{1,3}[\x20.-]?\(?[0-9]{2,4}\)?(?:[\x20.-]?[0-9]{2,4}){2,3}(?![0-9])",
    "card": r"(?<![0-9A-Za-z])[0-9]{4}(?:[\x20-]?[0-9]{4}){2}[\x20-]?[0-9]{1,7}(?![0-9A-Za-z])",
    "name": rf"(?<!\p{{L}}){TITLE}{NAME}",
}
ENTITY = "|".join(f"(?:{p})" for p in PATTERNS.values())


def kind_of(entity: Column) -> Column:
    kind = F.lit("name")
    for name in ("card", "phone", "ip", "email"):
        kind = F.when(entity.rlike(f"^(?:{PATTERNS[name]})$"), name).otherwise(kind)
    return kind


def title_of(name: Column) -> Column:
    """The form of address before a name, or an empty string."""
    return F.regexp_extract(name, rf"^({TITLE})\x20", 1)


def gender_of(name: Column) -> Column:
    return F.when(F.regexp_replace(title_of(name), r"\.$", "").isin(*TITLES["f"]), "f").otherwise("m")


def untitled(name: Column) -> Column:
    return F.regexp_replace(name, rf"^{TITLE}\x20", "")


def surname(name: Column) -> Column:
    return F.substring_index(name, " ", -1)


def parts(entity: Column) -> Column:
    """What surrogates are drawn for, as structs of ``kind`` and ``entity``: of a
    titled name the surname (``family``) and, if there is one, the given name
    (``given``, as the whole name); any other entity itself."""
    kind = kind_of(entity)
    part = lambda kind, entity: F.struct(kind.alias("kind"), entity.alias("entity"))
    family, given = part(F.lit("family"), surname(entity)), part(F.lit("given"), entity)
    return F.when(kind != "name", F.array(part(kind, entity))).when(untitled(entity).contains(" "), F.array(family, given)).otherwise(F.array(family))


def normal_form(kind: Column, entity: Column) -> Column:
    """What all spellings of a part share."""
    person = F.concat_ws(" ", gender_of(entity), F.lower(untitled(entity)))
    return F.when(kind.isin("email", "family"), F.lower(entity)).when(kind == "ip", entity).when(kind == "given", person).otherwise(F.regexp_replace(entity, r"[^0-9]", ""))


def surrogate(kind: Column, entity: Column, draw: Column, key: str) -> Column:
    """The replacement of a part at its ``draw``-th attempt; of a ``given`` part only the given name changes."""
    drawn = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, normal_form(kind, entity), draw.cast("string")), 256)
    number = lambda start, size: F.conv(F.substring(drawn, start, size), 16, 10).cast("long")
    digits = F.concat(*[F.lpad((number(start, 13) % 10**9).cast("string"), 9, "0") for start in (1, 14, 27)])
    email = F.concat(F.translate(F.substring(drawn, 1, 12), "0123456789", "ghijklmnop"), F.lit("@example."), F.when(number(20, 2) % 2 == 0, "com").otherwise("org"))
    # addresses of the private range: no real host is named
    ip = F.concat_ws(".", F.lit("10"), *[(number(start, 6) % 256).cast("string") for start in (1, 7, 13)])
    # digits of numbers change in place, so separators stay; a leading country code stays too
    fixed = F.when(kind == "phone", F.length(F.regexp_extract(entity, r"^\+[0-9]{1,3}(?=[^0-9])", 0))).otherwise(0)
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))

    def change(done, char):
        free = char.rlike("[0-9]") & (F.length(done["text"]) >= fixed)
        return F.struct(F.concat(done["text"], F.when(free, F.substr(digits, done["next"], F.lit(1))).otherwise(char)).alias("text"), (done["next"] + free.cast("int")).alias("next"))

    numbers = F.aggregate(F.split(entity, ""), start, change, lambda done: done["text"])
    pick = lambda values, i: F.get(F.array(*map(F.lit, values)), (F.conv(F.substr(drawn, i % 29 * 2 + 5, F.lit(2)), 16, 10).cast("long") % len(values)).cast("int"))
    several = lambda values, last, between: F.array_join(F.transform(F.sequence(F.lit(0), last), lambda i: pick(values, i)), between)
    cyrillic = surname(entity).rlike(r"^\p{IsCyrillic}")
    family = F.initcap(F.when(cyrillic, several(SYLLABLES["cyrillic"], draw + 3, "")).otherwise(several(SYLLABLES["latin"], draw + 3, "")))
    given = F.lit(None).cast("string")
    for (gender, script), names in GIVEN.items():
        given = F.when((gender_of(entity) == gender) & (cyrillic == (script == "cyrillic")), several(names, draw, "-")).otherwise(given)
    given = F.concat_ws(" ", title_of(entity), given, surname(entity))
    return F.when(kind == "email", email).when(kind == "ip", ip).when(kind == "family", family).when(kind == "given", given).otherwise(numbers)


def draws_again(entities: DataFrame, key: str) -> DataFrame:
    """``kind``, ``form`` and ``draw`` of the parts that may not keep their first surrogate.

    ``entities`` has distinct pairs of ``kind`` and ``entity``. Spellings of one
    part count as one. Of parts that share a surrogate the first by normal form
    keeps it; one whose surrogate is a real entity always draws again. Given
    names only have to differ among people of one surname.
    """
    rows = entities.select("kind", "entity", normal_form(F.col("kind"), F.col("entity")).alias("form"))
    rows = rows.groupBy("kind", "form").agg(F.min("entity").alias("entity")).withColumn("draw", F.lit(0)).checkpoint()
    real = rows.where("kind <> 'given'").select("kind", F.col("form").alias("drawn"), F.lit(True).alias("real"))
    while True:
        drawn = rows.withColumn("drawn", normal_form(F.col("kind"), surrogate(F.col("kind"), F.col("entity"), F.col("draw"), key)))
        same = Window.partitionBy("kind", "drawn").orderBy("draw", "form")
        checked = drawn.withColumn("place", F.row_number().over(same)).join(real, ["kind", "drawn"], "left")
        again = (F.col("place") > 1) | F.col("real").isNotNull()
        rows = checked.select("kind", "form", "entity", (F.col("draw") + again.cast("int")).alias("draw"), again.alias("again")).checkpoint()
        if not rows.where("again").limit(1).count():
            return rows.where("draw > 0").select("kind", "form", "draw")
        rows = rows.drop("again")


def with_repeated_names(titled: Column) -> Column:
    """The pattern of all entities in a text that has these titled names: their
    full names and surnames count without a title too, in any case but lower."""
    people = F.transform(titled, lambda t: F.lower(untitled(t)))
    # in falling order a name comes before its own beginnings
    names = F.sort_array(F.array_distinct(F.concat(people, F.transform(people, surname))), asc=False)
    again = F.concat(F.lit(rf"{ENTITY}|(?<!\p{{L}})(?=\p{{Lu}})(?iu:"), F.array_join(names, "|"), F.lit(r")(?!\p{L}|[A-Za-z0-9._%+-]*@)"))
    return F.when(F.size(titled) > 0, again).otherwise(ENTITY)


def replace_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with surrogates in the text, and ``n_entities``, how many were replaced.

    Null and empty texts stay as they are. An input column named
    ``n_entities`` is replaced.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    body = F.col(f"`{text}`")
    matches = lambda pattern: F.coalesce(F.regexp_extract_all(body, pattern, F.lit(0)), F.array().cast("array<string>"))
    found = matches(F.lit(ENTITY))
    listed = docs.select(F.xxhash64(body).alias("text_hash"), found.alias("found")).where(F.size("found") > 0)
    listed = listed.select("text_hash", F.explode(F.flatten(F.transform(F.array_distinct("found"), parts))).alias("part")).select("text_hash", "part.*").distinct().checkpoint()
    redrawn = draws_again(listed.select("kind", "entity").distinct(), key)
    spelled = listed.withColumn("form", normal_form(F.col("kind"), F.col("entity")))
    label = lambda kind, form: F.concat_ws(":", kind, form)
    # texts that hold a part with a later draw, and those draws
    later = spelled.join(redrawn, ["kind", "form"]).groupBy("text_hash").agg(F.map_from_entries(F.collect_set(F.struct(label("kind", "form").alias("part"), "draw"))).alias("__draws")).checkpoint()
    later = F.broadcast(later) if later.count() <= SENT_TEXTS else later
    kept = [c for c in docs.columns if c != "n_entities"]
    own = [F.col(f"`{c}`") for c in kept]
    rows = docs.select(*own, F.filter(found, lambda e: title_of(e) != "").alias("__titled"), F.xxhash64(body).alias("__hash"))
    rows = rows.select(*own, "__titled", "__hash", with_repeated_names(F.col("__titled")).alias("__pattern"))
    rows = rows.select(*own, "__titled", "__hash", "__pattern", matches(F.col("__pattern")).alias("__found"))
    rows = rows.join(later, F.col("__hash") == F.col("text_hash"), "left")

    def new(kind: Column, entity: Column) -> Column:
        draw = F.coalesce(F.try_element_at("__draws", label(kind, normal_form(kind, entity))), F.lit(0))
        return surrogate(kind, entity, draw, key)

    def new_name(name: Column) -> Column:
        # a full name without a title belongs to the first titled one that it ends
        person = F.when(title_of(name) != "", name).otherwise(F.get(F.filter("__titled", lambda t: F.endswith(F.lower(t), F.concat(F.lit(" "), F.lower(name)))), F.lit(0)))
        given = F.when(untitled(name).contains(" "), F.get(F.split(new(F.lit("given"), person), " "), F.lit(1)))
        return F.concat_ws(" ", F.nullif(title_of(name), F.lit("")), given, new(F.lit("family"), surname(name)))

    kinds = F.transform("__found", lambda e: F.struct(kind_of(e).alias("kind"), e.alias("entity")))
    replaced = F.transform(kinds, lambda e: F.when(e["kind"] == "name", new_name(e["entity"])).otherwise(new(e["kind"], e["entity"])))
    gaps = F.split(body, F.col("__pattern"), -1)
    # a gap before each entity and one after the last
    whole = F.array_join(F.flatten(F.zip_with(gaps, replaced, lambda gap, new: F.array(F.coalesce(gap, F.lit("")), F.coalesce(new, F.lit(""))))), "")
    clean = F.when(F.size("__found") > 0, whole).otherwise(body)
    return rows.select(*[clean.alias(c) if c == text else F.col(f"`{c}`") for c in kept], F.size("__found").cast("long").alias("n_entities"))
