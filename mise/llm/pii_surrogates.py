"""Replaces personal data by keyed surrogates of the same type.

E-mail addresses, phone, card, identity and bank account numbers, IP addresses and secrets are found by one
pattern.  Names are found after a title or by a common given name, with all their parts, and then replaced wherever
the same document mentions them.  Each distinct value gets one surrogate for the whole corpus, drawn from a keyed
digest: names keep gender and script, numbers keep their format and cards their check digit.  A surrogate that two values would share, or that is itself a value
of the corpus, is drawn again, so that different values stay different and mentions of one value stay together.
Everything is plain DataFrame expressions.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.llm.common import materialize, read_table

FEMALE = "(?:Mrs|Ms|Miss|Frau|Mme|Madame|Sra|Señora|Госпожа)"
#: Titles of men, and those that don't tell.
MALE = "(?:Mr|Herrn?|Monsieur|Sr|Señor|Господин|Dr|Prof|Professor)"
#: Given names by which people are found without a title, if a capitalised word follows.
WOMEN = ("Alice Amanda Andrea Anita Anna Anne Barbara Camille Carmen Caroline Catherine Charlotte Christine Claudia Elena Elizabeth "
         "Emily Emma Eva Fatima Hannah Helen Ines Ingrid Isabel Jane Jennifer Jessica Julia Karen Katharina Laura Linda Lisa Lucia "
         "Margaret Maria Marie Martina Mary Monica Monika Nathalie Olivia Patricia Rebecca Sabine Sandra Sarah Sofia Sophie Susan "
         "Teresa Ursula Анна Елена Ирина Мария Наталья Ольга Татьяна").split()
MEN = ("Ahmed Alexander Andreas Andrew Antonio Benjamin Carlos Charles Christian Christopher Daniel David Edward Eric Fernando "
       "François Frank George Hans James Jean Jeffrey John José Joseph Jürgen Juan Karl Kevin Klaus Luis Manuel Matthew Michael "
       "Miguel Mohammed Nicolas Patrick Paul Pedro Peter Philippe Pierre Richard Robert Stefan Stephen Steven Thomas William "
       "Wolfgang Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей").split()
#: Words that start a sentence after an abbreviation's full stop rather than go on with a name.
_STARTS = "(?:The|This|That|He|She|It|They|We|You|But|And|Then|When|After|Der|Die|Das|Les|Elle|El|Los|Las|Он|Она|Это)"
_PARTICLES = "(?:(?:van|von|vom|zu|zur|der|den|de|del|della|di|da|dos|du|la|le|el|al|bin|ibn|ben|ten|ter|y) |[dl]['’])*"
_INITIAL = r"\p{Lu}(?![\p{L}\p{M}])"
_NAME = r"\p{Lu}[\p{L}\p{M}]+"
_PART = rf"{_PARTICLES}(?:{_INITIAL}(?:\.(?!\s+{_STARTS}\b))?|{_NAME})"
#: A woman's title in group 1 or her given name in group 2, and the whole name, without a title, in group 3.
TITLED = (rf"(?=[A-WА-Т])(?<![\p{{L}}\p{{M}}\p{{N}}_])(?:(?:({FEMALE})|{MALE})(?:\.\s*(?!{_STARTS}\b)|\s+)(?:(?:Dr|Prof)\.\s*)*"
          rf"|(?=(?:({'|'.join(WOMEN)})|{'|'.join(MEN)})(?:-{_NAME})? (?:{_INITIAL}\.? )?{_PARTICLES}(?!{_STARTS}\b){_NAME}))"
          rf"({_PART}(?:(?:[  '’-]|(?<=\.)){_PART})*)")
#: Words that a secret follows, after = or a colon.
_KEYWORD = "(?:password|passwd|pwd|secret|token|api[_-]?key|access_key)"
#: How keys of well-known services begin; surrogates begin alike.
KEY_PREFIX = r"(?:A[KS]IA|gh[oprsu]_|github_pat_|xox[abprs]-|sk-)"
ENTITIES = [
    r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    rf"(?<![A-Za-z0-9]){KEY_PREFIX}[0-9A-Za-z_-]{{16,}}",
    rf"(?<=[=:]|[=:][ \"']|[=:] [\"'])(?<=(?i:{_KEYWORD})[\"']? ?[=:] ?[\"']?)(?=[^\s\"'<>,;]*[A-Za-z0-9])[^\s\"'<>,;]{{7,}}[^\s\"'<>,;.)]",
    r"(?<=\b[Bb]earer )[A-Za-z0-9._~+/-]{16,}=*",
    r"(?<![\w.])(?<!\b(?i:version|release|ver|v)[. ]{0,2})(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)",
    r"(?<![\w:])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?=[A-Fa-f:]*\d)(?:[0-9A-Fa-f]{1,4}:){2,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\w:])",
    r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    r"(?<!\w)(?:[3-6]\d{3}[ -]?\d{4}[ -]?\d{4}[ -]?\d{1,7}|3[47]\d{2}[ -]\d{6}[ -]\d{5})(?!\w)",
    r"(?<!\w)\+\d{1,3}[ .-]?(?:\(0\)[ .-]?)?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,5}(?!\w)",
    r"(?<!\w)(?<!\d[.-])0\d(?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4}|\d{8})(?!\w|[.-]\d)",
    r"(?<![\w(])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)",
    r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
]
PATTERN = "|".join(ENTITIES)
#: A quick test that every text with an entity of the pattern passes.
QUICK = rf"[0-9@]|{KEY_PREFIX}|[Bb]earer |::|(?i:{_KEYWORD})"
#: For documents with names: also every capitalised word, in group 1, and initials with the next such word in group 2.
WITH_NAMES = (rf"{PATTERN}|(?<![\p{{L}}\p{{M}}\p{{N}}_])(?:({_NAME})"
              rf"|{_INITIAL}(?=(?:\.? ?|-)(?:{_INITIAL}\.?[ -]?)*+{_PARTICLES}({_NAME})))")
#: Letters of initials; each is replaced by another one of its line.
ALPHABETS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "ÀÁÂÄÅÇÈÉÊÍÎÑÓÔÖØÚÜ", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ")

#: Country codes have one digit in zones 1 and 7, and two or three elsewhere.
COUNTRY_CODE = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
#: Attempts at a number or secret that keep its length; later ones are longer, so that there is always a free one.
SAME_LENGTH = 8

#: Surrogate names are built from these parts: how a name begins, goes on, and ends, by script and by kind.
BEGINS = {False: "Al Be Bri Ca Da De El Fa Ga Ha Jo Ka La Le Ma Mi No Or Pe Ra Sa Ta Va Wi".split(),
          True: "Ар Бе Ва Га Да Зо Ка Ла Ле Ма Ми Но Ор Па Ра Са Та Фе".split()}
MIDDLES = {False: "da di la le li lo ma mi na ne ra ri ro sa ta ti".split(), True: "да ди ла ле ли ма ми на ра ри ро са та ти".split()}
ENDS = {
    ("given_f", False): "lia na nia ra ssa ya".split(), ("given_m", False): "lo n rd rt s x".split(),
    ("given_f", True): "лия на ния ра".split(), ("given_m", True): "к л н р".split(),
    ("family", False): "berg dale feld ford ham ley man mont ner sen son stein ton well wick wood".split(),
    ("family", True): "дов ков лев нин ров сов тин хин".split(),
}


def _number(digest: Column, i: Column) -> Column:
    """The i-th number from 0 to 65,535 of a hexadecimal digest of 128 digits; i counts from 1 and wraps."""
    return F.conv(F.substring(digest, F.pmod(i * 4 - 4, F.lit(124)).cast("int") + 1, F.lit(4)), 16, 10).cast("long")


def _same_format(value: Column, digest: Column) -> Column:
    """``value`` with every letter and digit drawn anew; hexadecimal stays hexadecimal."""
    is_hex = value.rlike("^[0-9a-f]+$")

    def draw(i: Column) -> Column:
        char, n = F.substring(value, i, F.lit(1)), _number(digest, i)
        return (F.when(char.rlike("[0-9]"), (n % 10).cast("string"))
                .when(char.rlike(r"\p{Ll}"), F.char(F.lit(97) + n % F.when(is_hex, 6).otherwise(26)))
                .when(char.rlike(r"\p{L}"), F.char(F.lit(65) + n % 26)).otherwise(char))

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), draw), "")


def _name(kind: str, cyrillic: bool, digest: Column, middles: Column) -> Column:
    """A name with the ending of its kind and so many parts between; with two there are tens of thousands of each."""
    part = lambda parts, i: F.get(F.array(*map(F.lit, parts)), (_number(digest, i) % len(parts)).cast("int"))
    between = F.array_join(F.transform(F.sequence(F.lit(1), middles), lambda i: part(MIDDLES[cyrillic], i)), "")
    return F.concat(part(BEGINS[cyrillic], F.lit(30)), between, part(ENDS[kind, cyrillic], F.lit(31)))


def draw_surrogate(kind: Column, value: Column, attempt: Column, key: str) -> Column:
    """The surrogate of a value at an attempt; later attempts draw from more values."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), kind, value, attempt.cast("string")), 512)
    cyrillic = value.rlike(r"\p{IsCyrillic}")
    local, domain = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    host = _same_format(F.substring_index(domain, ".", 1), F.sha2(F.concat_ws("|", F.lit(key), domain), 512))
    more = F.when(attempt > 0, F.substring(digest, F.lit(1), F.least(attempt, F.lit(100)))).otherwise("")
    longer = F.greatest(attempt - SAME_LENGTH, F.lit(0))
    extra = F.substring(digest, F.lit(1), F.least(longer, F.lit(100)))
    digits = F.translate(extra, "abcdef", "012345")
    octets = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(4)), lambda i: (_number(digest, i) % 254 + 1).cast("string")), ".")
    ip = F.when(longer == 0, octets).otherwise(  # an IPv6 address of the range for documentation
        F.concat(F.lit("2001:db8:"), F.regexp_replace(F.substring(digest, 1, 24), "(.{4})(?=.)", "$1:")))
    body = F.concat(F.substring(value, 1, 1), _same_format(F.substring(value, F.lit(2), F.length(value) - 2), digest), digits)
    card = F.get(F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(body, d.cast("string"))),
                          lambda number: F.call_function("luhn_check", number)), F.lit(0))
    drawn = F.when(kind == "email", F.concat(_same_format(local, digest), more, F.lit("@"), host, F.lit(".example.com")))
    for (name_kind, is_cyrillic) in ENDS:
        drawn = drawn.when((kind == name_kind) & (cyrillic == F.lit(is_cyrillic)), _name(name_kind, is_cyrillic, digest, attempt + 1))
    prefix = F.when(kind == "iban", F.substring(value, 1, 2)).otherwise(F.regexp_extract(value, f"^{KEY_PREFIX}", 0))
    rest = F.concat(prefix, _same_format(F.substring(value, F.length(prefix) + 1, F.length(value)), digest))
    return (drawn.when(kind == "ip", ip).when(kind == "card", card)
            .when(kind == "phone", F.concat(_same_format(value, digest), digits))
            .when(kind == "iban", F.concat(rest, digits)).otherwise(F.concat(rest, extra)))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """(kind, value, surrogate) for distinct (kind, value): no surrogate is shared or a value of the corpus."""
    taken = entities.select("kind", F.col("value").alias("surrogate"))
    left, settled, attempt = entities, None, 0
    while True:
        drawn = left.withColumn("surrogate", draw_surrogate(F.col("kind"), F.col("value"), F.lit(attempt), key))
        good = materialize(drawn.groupBy("kind", "surrogate").agg(F.min("value").alias("value"))
                           .join(taken, ["kind", "surrogate"], "left_anti").select("kind", "value", "surrogate"), "surrogates")
        settled = good if settled is None else settled.union(good)
        taken = taken.union(good.select("kind", "surrogate"))
        left = materialize(left.join(good, ["kind", "value"], "left_anti"), "clashes")
        if left.isEmpty():
            return settled
        attempt += 1


def _kind(shown: Column) -> Column:
    """The kind of a match; "other" for numbers that only look like a card's."""
    return (F.when(shown.rlike(r"^[^@]+@[\p{L}\p{N}.-]+$"), "email").when(shown.rlike(r"^\d+\.\d+\.\d+\.\d+$|^[0-9A-Fa-f]*:[0-9A-Fa-f:]+$"), "ip")
            .when(shown.rlike("^[A-Z]{2}[0-9]{2}[A-Z0-9 ]{12,}$"), "iban")
            .when(shown.rlike(r"^[3-6]\d{3}[ -]?\d{4}[ -]?\d{4}[ -]?\d{1,7}$|^3[47]\d{2}[ -]\d{6}[ -]\d{5}$"),
                  F.when(F.call_function("luhn_check", F.regexp_replace(shown, r"\D", "")), "card").otherwise("other"))
            .when(shown.rlike(r"^[+(\d][\d ().-]+$") & shown.rlike(r"[ ().+-]|^0\d{9}$"), "phone").otherwise("secret"))


def _value(kind: Column, shown: Column) -> Column:
    """What mentions of one value have in common: no case in addresses, no punctuation, country code or leading 0 in numbers."""
    digits = F.regexp_replace(shown, r"\D", "")
    national = F.regexp_replace(F.regexp_replace(shown, COUNTRY_CODE, ""), r"^\D*0|\D", "")
    return (F.when(kind == "email", F.lower(shown)).when(kind == "card", digits).when(kind == "iban", F.replace(shown, F.lit(" "), F.lit("")))
            .when(kind == "phone", national).otherwise(shown))


def _show(kind: Column, shown: Column, value: Column, surrogate: Column) -> Column:
    """The surrogate in the format of the mention it replaces; digits beyond the value's length follow at the end."""
    same, rest = (F.substring(surrogate, a, F.length(n)) for a, n in ((F.lit(1), value), (F.length(value) + 1, surrogate)))

    def fill(i: Column) -> Column:
        char = F.substring(shown, i, F.lit(1))
        from_end = F.length(F.regexp_replace(F.substring(shown, i, F.length(shown)), r"\D", ""))
        return F.when(char.rlike("[0-9]") & (from_end <= F.length(same)),
                      F.substring(same, F.length(same) - from_end + 1, F.lit(1))).otherwise(char)

    numbers = F.concat(F.array_join(F.transform(F.sequence(F.lit(1), F.length(shown)), fill), ""), rest)
    return (F.when(kind.isin("card", "phone"), numbers)
            .when((kind == "iban") & shown.contains(" "), F.regexp_replace(surrogate, "(.{4})(?=.)", "$1 "))
            .when(kind.isin("email", "given_f", "given_m", "family") & (shown == F.upper(shown)), F.upper(surrogate)).otherwise(surrogate))


def _other_initial(letter: Column, key: str) -> Column:
    shift = int(hashlib.sha256(key.encode()).hexdigest(), 16)
    turned = [a[k:] + a[:k] for a in ALPHABETS for k in [1 + shift % (len(a) - 1)]]
    return F.translate(letter, "".join(ALPHABETS), "".join(turned))


def document_names(titled: DataFrame) -> DataFrame:
    """(row, name, name_kind) for every part of the names in ``titled`` (row, titled), once for each document."""
    parts = (titled.select("row", F.explode("titled").alias("t"))
             .select("row", F.concat("t.title", "t.given").alias("female"), F.regexp_extract_all("t.name", F.lit(rf"(?<![\p{{L}}\p{{M}}]){_NAME}"), F.lit(0)).alias("parts")))
    kind = (F.when(F.col("at") == F.size("parts") - 1, "family").when((F.col("female") != "") | F.col("part").isin(WOMEN), "given_f")
            .otherwise("given_m"))
    return (parts.select("row", "female", "parts", F.posexplode("parts").alias("at", "part"))
            .groupBy("row", F.initcap("part").alias("name")).agg(F.min(kind).alias("name_kind")))


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text, n_replaced), one row per row of ``docs``.

    The same ``key`` gives the same surrogates for the same corpus; keep it secret.  Texts without personal
    data, empty texts and nulls stay as they are.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    named = F.coalesce(F.col("text").rlike(TITLED), F.lit(False))
    has = named | F.coalesce(F.col("text").rlike(QUICK) & F.col("text").rlike(PATTERN), F.lit(False))

    def matches(pattern: str, **groups: int) -> Column:
        return F.arrays_zip(*[F.regexp_extract_all("text", F.lit(pattern), F.lit(i)).alias(name) for name, i in groups.items()])

    plain = F.transform(F.regexp_extract_all("text", F.lit(PATTERN), F.lit(0)),
                        lambda shown: F.struct(shown.alias("shown"), F.lit("").alias("word"), F.lit("").alias("next")))
    marked = materialize(texts.where(has).select(
        F.monotonically_increasing_id().alias("row"), "id",
        F.when(named, F.split("text", WITH_NAMES, -1)).otherwise(F.split("text", PATTERN, -1)).alias("between"),
        F.when(named, matches(WITH_NAMES, shown=0, word=1, next=2)).otherwise(plain).alias("found"),
        F.when(named, matches(TITLED, title=1, given=2, name=3)).alias("titled")), "personal-data")
    # A capitalised word is a name if the same document has it after a title; an initial, if such a name follows.
    found = marked.select("row", F.posexplode("found").alias("at", "m")).select(
        "row", "at", "m.shown", F.initcap(F.concat("m.word", "m.next")).alias("name"), (F.col("m.next") != "").alias("initial"))
    kind = (F.when(F.col("name") == "", _kind(F.col("shown"))).when(F.col("name_kind").isNull(), "other")
            .when(F.col("initial"), "initial").otherwise(F.col("name_kind")))
    mentions = (found.join(document_names(marked), ["row", "name"], "left").withColumn("kind", kind)
                .select("row", "at", "kind", "shown", F.when(F.col("name") == "", _value(F.col("kind"), F.col("shown")))
                        .otherwise(F.col("name")).alias("value")))
    surrogates = assign_surrogates(materialize(mentions.where("kind not in ('other', 'initial')").select("kind", "value").distinct(), "entities"), key)
    new = (F.when(F.col("kind") == "initial", _other_initial(F.col("shown"), key)).when(F.col("surrogate").isNull(), F.col("shown"))
           .otherwise(_show(F.col("kind"), F.col("shown"), F.col("value"), F.col("surrogate"))))
    shown = (mentions.join(surrogates, ["kind", "value"], "left")
             .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("at", new.alias("text")))).alias("new"),
                                 F.count_if(F.col("kind") != "other").cast("int").alias("n_replaced")))
    joined = F.array_join(F.zip_with("between", "new", lambda a, b: F.concat(a, F.coalesce(b["text"], F.lit("")))), "")
    replaced = marked.join(shown, "row").select("id", joined.alias("text"), "n_replaced")
    return texts.where(~has).select("id", "text", F.lit(0).alias("n_replaced")).union(replaced).toDF(id_col, "text", "n_replaced")


def documents_without_personal_data(spark: SparkSession, folder: str, key: str = "corpus") -> DataFrame:
    """Every document with its personal data replaced."""
    return replace_personal_data(read_table(spark, folder, "documents"), key)
