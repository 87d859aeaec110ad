"""Personal data replaced by keyed surrogates of the same kind, format, gender and script.

Mail and network addresses, phone, card, bank and security numbers, secrets and names behind a title are found in whole texts. Each
distinct value gets one surrogate, derived from a secret key, wherever it occurs; a name's
parts are replaced one by one, so "Mr. Jo Poe" and "Mrs. Poe" still share a surname. The
parts are then also replaced where they stand without a title in the same text, except those
that are spelled like a common word ("He", "Le"). A surrogate that another value already
has, or that is itself a real value of the data, is drawn again until none is left, so
different values stay different.

Null texts stay null. Rows that repeat an id are replaced each for themselves. A column of
the input that is named like the result column ``n_entities`` is overwritten.
"""

from __future__ import annotations

from hashlib import sha256
from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.joins import broadcast_if_small
from tessera.session import scratch_path
from tessera.sources.sinks import write_table
from tessera.sources.tables import read_table

KEY_SETTING = "tessera.surrogate.key"

MALE, FEMALE = "Mr|Herr|Monsieur|Señor|Sr|Don|господин|κύριος", "Mrs|Ms|Miss|Frau|Madame|Señora|Sra|Doña|госпожа|κυρία"
TITLE = f"{MALE}|{FEMALE}|Dr|Prof|Professor"
# A name part may have inner capitals and apostrophes (McDonald, O'Brien), but no ending like 's.
APOSTROPHE = r"['’](?!(?i:s|d|m|t|ll|re|ve)(?!\p{L}))"
NAME = rf"\p{{Lu}}(?:{APOSTROPHE})?[\p{{L}}\p{{M}}]++(?:{APOSTROPHE}[\p{{L}}\p{{M}}]++)*+"
PARTICLES = "al bin bint da das de del della den der di do dos du el ibn la las le los ten ter van vom von y zu zum zur".split()
BEFORE_NAME = rf"(?:(?:{'|'.join(PARTICLES)})[ -]|[dl]['’]|\p{{Lu}}(?:\.[ -]?|[ -])){{0,8}}"
NO_NAME = rf"(?!(?:Jr|Sr|II|III|IV)(?!\p{{L}})|(?:{TITLE})(?<!Don)\.? \p{{Lu}})"
BARE_NAME = rf"(?<![\p{{L}}\p{{N}}]){NAME}(?!\p{{N}})"
COMMON_WORDS = PARTICLES + """an and are as at but by for from had has have he her his if in is it my no not of on or our she so that the
their then there they this to was we were what when who will with you your""".split()
KINDS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@[\p{L}\p{N}-]{1,63}(?:\.[\p{L}\p{N}-]{1,63}){1,8}",
    "secret": r"[0-9A-Fa-f]{32,}+(?![\p{L}\p{N}])",
    "access": r"(?:AKIA|ASIA)[0-9A-Z]{16}(?![\p{L}\p{N}])",
    "bank": r"[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?![\p{L}\p{N}])",
    "card": r"(?:(?:[0-9]{4}[ -]?){3}[0-9]{4}|3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5})(?![0-9])",
    "host": r"(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\p{L}\p{N}:])",
    "number": r"[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])",
    "address": r"(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\.?[0-9])",
    "phone": r"(?:(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\) ?|[0-9]{3}-)[0-9]{3,4}[ -][0-9]{4}|\+[0-9]{1,3}(?:[ .-][0-9]{2,5}){2,5}|"
             r"[0-9]{3}\.[0-9]{3}\.[0-9]{4})(?![0-9])",
    "person": rf"(?:{TITLE})\.? {BEFORE_NAME}{NAME}(?:[ -]{NO_NAME}{BEFORE_NAME}{NAME})*+",
}
ENTITY = r"(?<![\p{L}\p{N}])(?:" + "|".join(KINDS.values()) + ")"

# Syllables that invented names are made of, by script; names of women end in the last string.
SYLLABLES = {
    "Cyrillic": ("ба ве го да зо ки ла ми но па ре са ти ву ше".split(), "н", "на"),
    "Greek": ("βα γε δο θα κι λα μι νο πα ρε σα τι φω χε".split(), "ς", "να"),
    "Latin": ("ba de fo ga hi ko la mi no pa re sa ti vu we zo".split(), "n", "na"),
}


def _draw(seed: Column, place: Column | int, size: int) -> Column:
    """A number below ``size`` that depends on the secret seed and a place."""
    return F.pmod(F.xxhash64(seed, place if isinstance(place, Column) else F.lit(place)), F.lit(size)).cast("int")


def _same_shape(value: Column, seed: Column, letters: str = "abcdefghijklmnopqrstuvwxyz") -> Column:
    """``value`` with every digit and letter exchanged for another of its class."""
    def other(c: Column, i: Column) -> Column:
        lower = F.substring(F.lit(letters), _draw(seed, i, len(letters)) + 1, F.lit(1))
        return (F.when(c.rlike("[0-9]"), _draw(seed, i, 10).cast("string"))
                .when(c.rlike(r"\p{Lu}"), F.upper(lower)).when(c.rlike(r"\p{L}"), lower).otherwise(c))

    return F.array_join(F.transform(F.split(value, ""), other), "")


def _check_sum(number: Column) -> Column:
    """The Luhn sum of a number's digits, modulo 10."""
    digits = F.split(F.reverse(F.regexp_replace(number, "[^0-9]", "")), "")

    def weigh(d: Column, i: Column) -> Column:
        double = d.cast("int") * 2
        return F.when(i % 2 == 0, d.cast("int")).otherwise(F.when(double > 9, double - 9).otherwise(double))

    return F.aggregate(F.transform(digits, weigh), F.lit(0), lambda a, b: a + b) % 10


def _name(value: Column, seed: Column, attempt: Column, end: Column) -> Column:
    """An invented name in the script of ``value``; it grows when draws keep colliding."""
    def made(script: str) -> Column:
        parts, man, woman = SYLLABLES[script]
        choice = F.array(*map(F.lit, parts))
        body = F.transform(F.sequence(F.lit(1), 2 + F.floor(attempt / 2).cast("int")), lambda i: choice[_draw(seed, i, len(parts))])
        return F.initcap(F.concat(F.array_join(body, ""), F.when(end == "woman", F.lit(woman)).when(end == "man", F.lit(man)).otherwise("")))

    return (F.when(value.rlike(r"\p{IsCyrillic}"), made("Cyrillic")).when(value.rlike(r"\p{IsGreek}"), made("Greek"))
            .otherwise(made("Latin")))


def surrogate(kind: Column, value: Column, attempt: Column, key: str) -> Column:
    """One keyed draw of a replacement for ``value``; every attempt gives another."""
    seed = F.sha2(F.concat_ws("|", F.lit(key), kind, value, attempt.cast("string")), 256)
    shape = _same_shape(value, seed)
    host = F.regexp_extract(shape, r"@([^.]+)", 1)
    top = F.when(value.rlike(r"\.(com|net|org)$"), F.substring_index(value, ".", -1)).otherwise("org")
    wrong = (_check_sum(shape) - _check_sum(value) + 10) % 10
    last = (F.right(shape, F.lit(1)).cast("int") - wrong + 10) % 10
    octets = F.transform(F.sequence(F.lit(1), F.lit(4)), lambda i: (_draw(seed, i, 254) + 1).cast("string"))
    prefix = F.regexp_extract(value, r"^\+[0-9]+", 0)
    return (F.when(kind == "email", F.concat(F.substring_index(shape, "@", 1), F.lit("@"), host, F.lit(".example."), top))
            .when(kind.isin("secret", "host"), _same_shape(value, seed, "abcdef"))
            .when(kind == "access", F.concat(F.left(value, F.lit(4)), F.substring(shape, 5, 16)))
            .when(kind == "bank", F.concat(F.left(value, F.lit(2)), F.substring(shape, F.lit(3), F.length(shape))))
            .when(kind == "number", shape)
            .when(kind == "card", F.concat(F.left(shape, F.length(shape) - 1), last.cast("string")))
            .when(kind == "address", F.array_join(octets, "."))
            .when(kind == "phone", F.concat(prefix, F.substring(shape, F.length(prefix) + 1, F.length(shape))))
            .otherwise(_name(value, seed, attempt, kind)))


def distinct_surrogates(values: DataFrame, key: str) -> DataFrame:
    """(kind, value, surrogate) for distinct (kind, value), free of collisions.

    Of values that draw the same surrogate the smallest keeps it; the others, and those that
    drew a real value, draw again. Each round concerns a small share of the one before.
    """
    spark = values.sparkSession
    pending, attempt, done = values.select("kind", "value"), 0, None
    while True:
        drawn = pending.select("kind", "value", surrogate(F.col("kind"), F.col("value"), F.lit(attempt), key).alias("surrogate"))
        drawn = write_table(drawn, scratch_path(spark, "drawn"))
        first = drawn.groupBy("kind", "surrogate").agg(F.min("value").alias("value"))
        first = first.join(values.select("kind", F.col("value").alias("surrogate")), ["kind", "surrogate"], "left_anti")
        if done is not None:
            first = first.join(done, ["kind", "surrogate"], "left_anti")
        kept = write_table(first.select("kind", "value", "surrogate"), scratch_path(spark, "surrogates"))
        done = kept if done is None else done.unionByName(kept)
        pending = write_table(drawn.join(kept, ["kind", "value"], "left_anti"), scratch_path(spark, "pending"))
        if pending.isEmpty():
            return done
        attempt += 1


def _changed_initials(text: Column, key: str) -> Column:
    """``text`` with every capital letter exchanged for another; different letters stay different."""
    for letters in ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЩЭЮЯ", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ"):
        order = "".join(sorted(letters, key=lambda c: sha256(f"{key}|{c}".encode()).digest()))
        text = F.translate(text, order, order[1:] + order[0])
    return text


def entity_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """(entity, replacement, names) for distinct ``entity`` strings, names being replaced part by part.

    ``names`` lists the (value, surrogate) of each part of a person's name.
    """
    entity = F.col("entity")
    kind = F.lit("person")
    for name, pattern in reversed([*KINDS.items()][:-1]):
        kind = F.when(entity.rlike(f"^(?:{pattern})$"), name).otherwise(kind)
    title = F.regexp_extract(entity, r"^\P{Z}+ ", 0)
    full_name = F.substring(entity, F.length(title) + 1, F.length(entity))
    names = F.regexp_extract_all(full_name, F.lit(NAME), F.lit(0))
    given = F.when(entity.rlike(f"^(?:{FEMALE})[. ]"), "woman").when(entity.rlike(f"^(?:{MALE})[. ]"), "man").otherwise("person")
    parts = F.when(F.col("kind") != "person", F.array(F.struct(F.col("kind"), entity.alias("value")))).otherwise(F.reverse(
        F.transform(F.reverse(names), lambda n, i: F.struct(F.when(i == 0, F.lit("surname")).otherwise(given).alias("kind"), n.alias("value")))))
    split = entities.withColumn("kind", kind).select("entity", F.posexplode(parts).alias("place", "part")).select("entity", "place", "part.*")
    split = write_table(split, scratch_path(entities.sparkSession, "entities"))
    drawn = distinct_surrogates(split.select("kind", "value").distinct(), key)
    whole = split.join(drawn, ["kind", "value"]).groupBy("entity").agg(
        F.array_sort(F.collect_list(F.struct("place", "value", "surrogate"))).alias("parts"), F.max("kind").alias("kind"))
    person = F.col("kind").isin("surname", "man", "woman", "person")
    between = F.transform(F.split(full_name, NAME), lambda gap: _changed_initials(gap, key))
    renamed = F.zip_with(between, F.col("parts")["surrogate"], lambda gap, put: F.concat(gap, F.coalesce(put, F.lit(""))))
    pairs = F.transform("parts", lambda p: F.struct(p["value"].alias("value"), p["surrogate"].alias("surrogate")))
    return whole.select("entity", F.when(person, F.concat(title, F.array_join(renamed, ""))).otherwise(F.col("parts")[0]["surrogate"]).alias("replacement"),
                        F.when(person, pairs).otherwise(F.slice(pairs, 1, 0)).alias("names"))


def replace_entities(df: DataFrame, key: str, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` with personal data in ``text`` replaced, and ``n_entities``, how many places that were."""
    spark = df.sparkSession
    df = df.drop(*[c for c in df.columns if c.lower() == "n_entities"])
    digest = F.xxhash64(F.col(text))
    found = df.select(F.col(id_col).alias("_id"), digest.alias("_digest"), F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0)).alias("all"))
    found = found.filter(F.size("all") > 0).dropDuplicates(["_id", "_digest"])
    places = write_table(found.select("_id", "_digest", F.posexplode("all").alias("place", "entity")), scratch_path(spark, "places"))
    drawn = write_table(entity_surrogates(places.select("entity").distinct(), key), scratch_path(spark, "replacements"))
    new = places.join(broadcast_if_small(drawn), "entity").groupBy("_id", "_digest").agg(
        F.array_sort(F.collect_list(F.struct("place", "replacement", "names"))).alias("_found"))
    parts = F.flatten(F.transform("_found", lambda e: F.transform(e["names"], lambda n: F.struct(
        n["value"].alias("value"), e["place"].alias("place"), n["surrogate"].alias("surrogate")))))
    parts = F.filter(parts, lambda p: ~F.lower(p["value"]).isin(COMMON_WORDS))
    first = F.filter("_parts", lambda p, i: (i == 0) | (F.get("_parts", i - 1)["value"] != p["value"]))
    new = new.select("_id", "_digest", F.col("_found")["replacement"].alias("_new"), F.array_sort(parts).alias("_parts")).select(
        "_id", "_digest", "_new", F.map_from_entries(F.transform(first, lambda p: F.struct(p["value"], p["surrogate"]))).alias("_names"))

    # Only texts with something to replace are moved; the others pass by.
    has_any = F.coalesce(F.col(text).rlike(ENTITY), F.lit(False))
    mended = df.filter(has_any).join(new, F.col(id_col).eqNullSafe(F.col("_id")) & (digest == F.col("_digest")))

    def bare_names(gap: Column) -> Column:
        return F.regexp_extract_all(gap, F.lit(BARE_NAME), F.lit(0))

    def rename(gap: Column) -> Column:
        return F.array_join(F.zip_with(F.split(gap, BARE_NAME), bare_names(gap), lambda other, name: F.concat(
            other, F.coalesce(F.try_element_at("_names", name), name, F.lit("")))), "")

    gaps, named = F.split(text, ENTITY), F.size("_names") > 0
    joined = F.array_join(F.zip_with(gaps, "_new", lambda gap, put: F.concat(
        F.when(named, rename(gap)).otherwise(gap), F.coalesce(put, F.lit("")))), "")
    n_bare = F.when(named, F.aggregate(gaps, F.lit(0), lambda n, gap: n + F.size(
        F.filter(bare_names(gap), lambda name: F.map_contains_key("_names", name))))).otherwise(0)
    columns = [joined.alias(c) if c == text else F.col(c) for c in df.columns]
    return mended.select(*columns, (F.size("_new") + n_bare).cast("long").alias("n_entities")).unionByName(
        df.filter(~has_any).withColumn("n_entities", F.lit(0).cast("long")))


def surrogate_key(spark: SparkSession) -> str:
    """The secret of the session's ``tessera.surrogate.key``; whoever knows it can test guesses.

    Without that setting, the session draws a secret of its own: its surrogates agree with each
    other, but not with those of other sessions.
    """
    if not spark.conf.get(KEY_SETTING, None):
        spark.conf.set(KEY_SETTING, token_hex(32))
    return spark.conf.get(KEY_SETTING)


def private_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced by surrogates."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_entities(docs, surrogate_key(spark))
