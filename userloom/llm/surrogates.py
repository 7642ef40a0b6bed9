"""Personal data replaced by keyed surrogates of the same kind and format.

Mail addresses, phone, card, account and social security numbers, IP
addresses, access tokens and names of people are found by pattern. Each is
replaced by a value computed from a secret key and the value itself, so one
person's address gets the same surrogate in all documents, whatever its case or
punctuation. Digits stay digits in the same layout, card and account numbers
have right check digits, names keep gender and script, capitals stay capitals.

A name shows by a title or a common given name before it. Its words are replaced
one by one, and everywhere in that document, so "Novak" stays the person that
"Mrs. Ada Novak" is.

Surrogates are checked over the whole corpus: where two values would get the
same one, or one that really occurs, all but the first are drawn again.
Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from userloom.llm.batches import written

# Titles that go before a name; most tell the gender.
FEMALE_TITLES = "Mrs|Ms|Miss|Madam|Lady|Frau|Madame|Mme|Mlle|Señora|Señorita|Sra|Госпожа|г-жа|Κυρία|κυρία|κα"
MALE_TITLES = "Mr|Mister|Sir|Herr|Herrn|Monsieur|Señor|Sr|Господин|г-н|Κύριος|κύριος|κ"
OTHER_TITLES = "Dr|Prof|Professor|Doctor|Доктор|Профессор"
# Common given names by which a name without a title is found. Names that are also words or places are left out.
FEMALE_GIVEN = ("Ada|Alice|Amanda|Amelia|Andrea|Angela|Anna|Anne|Barbara|Carmen|Catherine|Christine|Claire|Claudia|Daniela"
                "|Deborah|Elena|Elizabeth|Emily|Emma|Eva|Fatima|Hannah|Helen|Ingrid|Isabel|Jane|Jennifer|Jessica|Julia"
                "|Karen|Katharina|Laura|Linda|Lisa|Lucia|Margaret|Maria|María|Marie|Martha|Mary|Michelle|Monika|Nancy"
                "|Natalia|Nicole|Olivia|Patricia|Petra|Rachel|Rebecca|Sabine|Sandra|Sarah|Sofia|Sophie|Stephanie|Susan|Ursula"
                "|Анна|Екатерина|Елена|Ирина|Мария|Наталья|Ольга|Светлана|Татьяна|Ελένη|Κατερίνα|Μαρία")
MALE_GIVEN = ("Ahmed|Alexander|Andreas|Andrew|Anthony|Antonio|Brian|Carlos|Charles|Christopher|Daniel|David|Edward|Eric"
              "|Fernando|François|Frank|George|Hans|Heinrich|Henry|Jacques|James|Javier|Jean|John|Jonathan|José|Joseph"
              "|Juan|Jürgen|Karl|Kevin|Klaus|Luis|Manuel|Martin|Matthew|Michael|Miguel|Mohammed|Nicolas|Patrick|Paul|Pedro"
              "|Peter|Philippe|Pierre|Richard|Robert|Stefan|Stephen|Steven|Thomas|Timothy|William|Wolfgang"
              "|Александр|Алексей|Андрей|Дмитрий|Иван|Михаил|Николай|Сергей|Γιάννης|Γιώργος|Δημήτρης|Νίκος")
FEMALE_NAMES = {"latin": "Anna Clara Elena Julia Laura Maria Nora Paula Sofia Vera",
                "cyrillic": "Анна Вера Дарья Елена Ирина Мария Нина Ольга София Юлия",
                "greek": "Άννα Βέρα Δήμητρα Ειρήνη Ελένη Ιωάννα Μαρία Νίκη Σοφία Χριστίνα"}
MALE_NAMES = {"latin": "Adam Bruno Daniel Felix Hugo Leon Martin Oscar Simon Victor",
              "cyrillic": "Антон Борис Виктор Денис Иван Лев Максим Олег Павел Роман",
              "greek": "Ανδρέας Γιώργος Δημήτρης Ηλίας Κώστας Μάριος Νίκος Πέτρος Σπύρος Χρήστος"}
SYLLABLES = {"latin": "ba de fi go hu ka le mi no pu ra se ti vo wen zar",
             "cyrillic": "ба де фи го ву ка ле ми но пу ра се ти во мен зар",
             "greek": "βα δε φι γο θυ κα λε μι νο που ρα σε τι βο μεν ζαρ"}
# Given names beyond the lists above are built of syllables and end like this.
FEMALE_ENDING = {"latin": "na", "cyrillic": "на", "greek": "να"}
MALE_ENDING = {"latin": "n", "cyrillic": "н", "greek": "νος"}
NAME_KINDS = ("surname", "female", "male", "given")


def _any_of(words: str) -> str:
    """A pattern for words parted by ``|``: those with one first letter stand together, which is faster to test."""
    firsts = sorted({w[0] for w in words.split("|")})
    return "|".join(f"{f}(?:{'|'.join(w[1:] for w in words.split('|') if w[0] == f)})" for f in firsts)


_EMAIL = r"(?<![\w.+-])[\w+-][\w.+-]*+@[\w-]++(?:\.[\w-]++)+"
_TOKEN_NAME = r"(?i:access[_-]?token|auth[_-]?token|token|secret|password|passwd|api[_-]?key|access[_-]?key)"
_TOKEN = rf"(?<![\p{{L}}\p{{N}}]){_TOKEN_NAME}\s{{0,3}}[=:]\s{{0,3}}[\"']?[A-Za-z0-9_/+.~-]{{8,}}+"
_IP = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)"
# The digits of a phone number may stand in any groups. Where a country's numbers all
# have one length, a number that follows in the text is not taken for a part.
_DIGIT = r"(?:[ .-]?\(?\d(?:\)(?=[ .-]?\d))?)"
_PHONE = (rf"(?<!\w)\+(?:(?:[17]|44|91)(?: ?\(0\))?{_DIGIT}{{10}}|(?:3[34]|4[18]|61|351)(?: ?\(0\))?{_DIGIT}{{9}}"
          rf"|[1-9]\d{{0,2}}{_DIGIT}{{7,12}})(?!\d)"
          r"|(?<!\w)\(\d{3}\) ?\d{3}-\d{4}(?!\d)|(?<![\w-])\d{3}-\d{3}-\d{4}(?![\w-])")
_IBAN = r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"
_NUMBER = (r"(?<![\w.])(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}[ -]\d{6}[ -]\d{5})(?!\w)"
           r"|(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])")
_TITLES = _any_of(f"{FEMALE_TITLES}|{MALE_TITLES}|{OTHER_TITLES}")
_GIVEN = _any_of(f"{FEMALE_GIVEN}|{MALE_GIVEN}")
_NO_LETTER_BEFORE = r"(?<![\p{L}\p{N}_])"
_NAME = r"(?i:access[_-]?token|auth[_-]?token|token|secret|password|passwd|api[_-]?key|access[_-]?key)"
_TOKEN = rf"(?<![\p{{L}}\p{{N}}]){_TOKEN_NAME}\s{{0,3}}[=:]\s{{0,3}}[\"']?[A-Za-z0-9_/+.~-]{{8,}}+"
_IP = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)"
# The digits of a phone number may stand in any groups. Where a country's numbers all
# have one length, a number that follows in the text is not taken for a part.
_DIGIT = r"(?:[ .-]?\(?\d(?:\)(?=[ .-]?\d))?)"
_PHONE = (rf"(?<!\w)\+(?:(?:[17]|44|91)(?: ?\(0\))?{_DIGIT}{{10}}|(?:3[34]|4[18]|61|351)(?: ?\(0\))?{_DIGIT}{{9}}"
          rf"|[1-9]\d{{0,2}}{_DIGIT}{{7,12}})(?!\d)"
          r"|(?<!\w)\(\d{3}\) ?\d{3}-\d{4}(?!\d)|(?<![\w-])\d{3}-\d{3}-\d{4}(?![\w-])")
_IBAN = r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"
_NUMBER = (r"(?<![\w.])(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}[ -]\d{6}[ -]\d{5})(?!\w)"
           r"|(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])")
_TITLES = _any_of(f"{FEMALE_TITLES}|{MALE_TITLES}|{OTHER_TITLES}")
_GIVEN = _any_of(f"{FEMALE_GIVEN}|{MALE_GIVEN}")
# A quick test that fails at most places: a title or given name begins with a capital (or κ, г; both lie in
# the second range) and another capital or a particle follows it.
_NAME_START = r"(?=[A-ZΆ-г][\p{L}-]{0,11}+\.? [\p{Lu}vdl])(?<![\p{L}\p{N}_])"
_NAME = r"(?i:access[_-]?token|auth[_-]?token|token|secret|password|passwd|api[_-]?key|access[_-]?key)"
_TOKEN = rf"(?<![\p{{L}}\p{{N}}]){_TOKEN_NAME}\s{{0,3}}[=:]\s{{0,3}}[\"']?[A-Za-z0-9_/+.~-]{{8,}}+"
_IP = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)"
# The digits of a phone number may stand in any groups. Where a country's numbers all
# have one length, a number that follows in the text is not taken for a part.
_DIGIT = r"(?:[ .-]?\(?\d(?:\)(?=[ .-]?\d))?)"
_PHONE = (rf"(?<!\w)\+(?:(?:[17]|44|91)(?: ?\(0\))?{_DIGIT}{{10}}|(?:3[34]|4[18]|61|351)(?: ?\(0\))?{_DIGIT}{{9}}"
          rf"|[1-9]\d{{0,2}}{_DIGIT}{{7,12}})(?!\d)"
          r"|(?<!\w)\(\d{3}\) ?\d{3}-\d{4}(?!\d)|(?<![\w-])\d{3}-\d{3}-\d{4}(?![\w-])")
_IBAN = r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"
_NUMBER = (r"(?<![\w.])(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}[ -]\d{6}[ -]\d{5})(?!\w)"
           r"|(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])")
_TITLES = _any_of(f"{FEMALE_TITLES}|{MALE_TITLES}|{OTHER_TITLES}")
_GIVEN = _any_of(f"{FEMALE_GIVEN}|{MALE_GIVEN}")
# Letters with which a title or given name begins, then what may not stand before it.
_FIRSTS = "".join(sorted({w[0] for w in "|".join(
    (FEMALE_TITLES, MALE_TITLES, OTHER_TITLES, FEMALE_GIVEN, MALE_GIVEN)).split("|")}))
_NAME_START = rf"(?=[{_FIRSTS}])(?<![\p{{L}}\p{{N}}_])"
_NAME = r"\p{Lu}(?:\.|[\p{L}\p{M}'’-]++)"
_LAST = r"(?: (?:van|von|der|den|de|la|di|del)){0,3} \p{Lu}[\p{L}\p{M}'’-]++"
_PERSON = rf"{_NO_LETTER_BEFORE}(?:(?:{_TITLES})\.? {_NAME}(?:{_LAST}| {_NAME}){{0,2}}|(?:{_GIVEN})(?: {_NAME})?{_LAST})"
# No value starts inside a word; the first test skips most places of a text at once.
PATTERN = (rf"(?<!\w)(?:(?=[0-9+(])(?:{_IP}|{_PHONE}|{_NUMBER})|(?=[\w+-])(?:{_EMAIL})"
           rf"|(?=\p{{L}})(?:{_TOKEN}|{_IBAN}|{_PERSON}))")

# A text without a match of this holds none of PATTERN; it costs far less to test, as most places fail at the
# first class of characters. Its second range holds the Greek and Cyrillic letters that begin a title or given name.
_HINT = rf"[0-9@=:A-ZΆ-г](?<=[0-9@=:]|{_NO_LETTER_BEFORE}(?=(?:{_TITLES}|{_GIVEN})\.? ).)"


def _has(value: Column, pattern: str) -> Column:
    return value.rlike(f"^(?:{pattern})$")


def kind_of(value: Column) -> Column:
    """``email``, ``token``, ``ip``, ``person``, ``iban`` or ``number``."""
    return (F.when(F.contains(value, F.lit("@")) & _has(value, _EMAIL), "email")
            .when(_has(value, _TOKEN), "token").when(_has(value, _IP), "ip")
            .when(_has(value, _PERSON), "person").when(_has(value, _IBAN), "iban").otherwise("number"))


def canonical(value: Column, kind: Column) -> Column:
    """One form for all spellings of a value, its kind first."""
    form = (F.when(kind == "email", F.lower(value))
            .when(kind == "token", F.regexp_extract(value, r"[=:]\s*[\"']?(.*)$", 1))
            .when(kind == "ip", value)
            .when(kind.isin(*NAME_KINDS), F.lower(value))
            .otherwise(F.regexp_replace(value, "[^0-9A-Z]", "")))
    return F.concat_ws(":", kind, form)


def _digest(key: str, value: Column, attempt: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), attempt.cast("string"), value), 512)


def _digits(hexadecimal: Column) -> Column:
    return F.translate(hexadecimal, "abcdef", "830527")


def _letters(hexadecimal: Column) -> Column:
    return F.translate(hexadecimal, "0123456789abcdef", "abdefgiklmnoprtu")


def _pick(words: str, digest: Column, at: int) -> Column:
    options = words.split()
    number = F.conv(F.substring(digest, at, 4), 16, 10).cast("int")
    return F.element_at(F.array(*map(F.lit, options)), number % len(options) + 1)


def _fill(layout: Column, digits: Column, kept: Column) -> Column:
    """``layout`` with its digits after the first ``kept`` replaced in order."""
    def one(char: Column, at: Column) -> Column:
        nth = F.length(F.regexp_replace(F.substr(layout, F.lit(1), at + 1), "[^0-9]", ""))
        # The digest has 128 places; longer values go round.
        new = F.substr(digits, (nth - 1) % 128 + 1, F.lit(1))
        return F.when(char.between("0", "9") & (nth > kept), new).otherwise(char)

    return F.array_join(F.transform(F.split(layout, ""), one), "")


def name_words(value: Column) -> Column:
    """Kind and small form of each word of a found name: its last word is the
    surname, the others are given names, with their gender where it shows."""
    title = F.regexp_extract(value, rf"^(?:{_TITLES})\.? ", 0)
    words = F.regexp_extract_all(F.substr(value, F.length(title) + 1), F.lit(r"\p{Lu}[\p{L}\p{M}]+"), F.lit(0))

    def one(word: Column, at: Column) -> Column:
        kind = (F.when(at == F.size(words) - 1, "surname")
                .when(title.rlike(f"^(?:{FEMALE_TITLES})[. ]"), "female")
                .when(title.rlike(f"^(?:{MALE_TITLES})[. ]"), "male")
                .when(_has(word, FEMALE_GIVEN), "female").when(_has(word, MALE_GIVEN), "male").otherwise("given"))
        return F.struct(kind.alias("kind"), F.lower(word).alias("value"))

    return F.transform(words, one)


def _new_name(value: Column, kind: Column, digest: Column, attempt: Column) -> Column:
    """A name word of the same kind and script; each attempt adds a syllable."""
    def written_in(script: str) -> Column:
        more = [F.when(attempt > n, _pick(SYLLABLES[script], digest, 17 + 4 * n)).otherwise("") for n in range(8)]
        built = F.concat(*(_pick(SYLLABLES[script], digest, at) for at in (1, 5, 9)), *more)
        listed = F.when(kind == "female", _pick(FEMALE_NAMES[script], digest, 1)).when(
            kind == "male", _pick(MALE_NAMES[script], digest, 1))
        ending = F.when(kind == "female", FEMALE_ENDING[script]).when(kind == "male", MALE_ENDING[script]).otherwise(
            _pick(SYLLABLES[script], digest, 13))
        return F.coalesce(F.when(attempt == 0, listed), F.initcap(F.concat(built, ending)))

    return (F.when(value.rlike(r"\p{IsCyrillic}"), written_in("cyrillic"))
            .when(value.rlike(r"\p{IsGreek}"), written_in("greek")).otherwise(written_in("latin")))


def _with_account_check(number: Column) -> Column:
    """An account number with the two check digits that its other places ask for."""
    bare = F.regexp_replace(number, " ", "")
    moved = F.concat(F.substr(bare, F.lit(5)), F.substring(bare, 1, 2), F.lit("00"))
    rest = F.aggregate(F.split(moved, ""), F.lit(0), lambda left, c: (
        left * F.when(c.between("0", "9"), 10).otherwise(100) + F.conv(c, 36, 10).cast("int")) % 97)
    return F.concat(F.substring(number, 1, 2), F.lpad((98 - rest).cast("string"), 2, "0"), F.substr(number, F.lit(5)))


def surrogate(value: Column, kind: Column, form: Column, attempt: Column, key: str) -> Column:
    """The replacement of one found value; another ``attempt`` gives another one."""
    digest = _digest(key, form, attempt)
    local, domain = F.split_part(value, F.lit("@"), F.lit(1)), F.split_part(value, F.lit("@"), F.lit(2))
    host = _digest(key, F.lower(domain), F.lit(0))
    email = F.concat(F.substring(_letters(digest), 1, 10),
                     _fill(F.regexp_extract(local, r"[._-]?\d*$", 0), F.substring(_digits(digest), 20, 100), F.lit(0)),
                     F.lit("@"), F.substring(_letters(host), 1, 8), F.lit(".example.org"))
    octets = [(F.conv(F.substring(digest, at, 4), 16, 10).cast("int") % 254 + 1).cast("string")
              for at in (1, 5, 9, 13)]
    name = F.regexp_extract(value, r"^([^=:]*[=:]\s*[\"']?)", 1)
    secret = F.substr(value, F.length(name) + 1)
    # Long secrets repeat the digest; hexadecimal ones stay hexadecimal.
    body = F.substr(F.repeat(digest, (F.length(secret) / 128 + 1).cast("int")), F.lit(1), F.length(secret))
    kept = F.when(value.startswith("+"), F.length(F.regexp_extract(value, r"^\+(\d{1,3})(?=\D)", 1))).when(
        value.rlike(r"^\d{4}"), 1).otherwise(0)
    number = _fill(value, _digits(digest), kept)
    checked = F.element_at(F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(9)),
                    lambda d: F.concat(F.substr(number, F.lit(1), F.length(number) - 1), d.cast("string"))),
        lambda n: F.call_function("luhn_check", F.regexp_replace(n, "[^0-9]", ""))), 1)
    is_card = value.rlike(r"^\d{4}") & F.call_function("luhn_check", F.regexp_replace(value, "[^0-9]", ""))
    new = (F.when(kind == "email", email).when(kind == "ip", F.concat_ws(".", *octets))
           .when(kind == "token", F.concat(name, body))
           .when(kind.isin(*NAME_KINDS), _new_name(value, kind, digest, attempt))
           .when(kind == "iban", _with_account_check(number)).when(is_card, checked).otherwise(number))
    capitals = (value == F.upper(value)) & (value != F.lower(value)) & kind.isin("email", "token")
    return F.when(capitals, F.upper(new)).otherwise(new)


def draw_surrogates(values: DataFrame, key: str) -> DataFrame:
    """``kind``, ``value`` and ``new``: the surrogate of each distinct ``value``.

    The kind of a value is taken from ``values`` or, without such a column, from
    its form. Spellings of one value share a form and so a surrogate. Where two
    forms get the same one, or one that is itself a found value, the later is
    drawn again, until all surrogates differ.
    """
    kind = F.col("kind") if "kind" in values.columns else kind_of(F.col("value"))
    spelled = written(values.select("value", kind.alias("kind"))
                      .withColumn("form", canonical(F.col("value"), F.col("kind"))), "personal-values")
    new = surrogate(*map(F.col, ("value", "kind", "form", "attempt")), key)
    forms = spelled.groupBy("form").agg(F.min("value").alias("value"), F.min("kind").alias("kind"))
    drawn = forms.withColumn("attempt", F.lit(0))
    while True:
        named = written(drawn.withColumn("new", new).withColumn("taken", canonical(F.col("new"), F.col("kind"))),
                        "surrogates")
        owners = named.groupBy("taken").agg(F.min(F.struct("attempt", "form"))["form"].alias("owner"))
        real = forms.select(F.col("form").alias("real"))
        checked = (named.join(owners, "taken").join(real, F.col("taken") == F.col("real"), "left")
                   .withColumn("clash", F.col("real").isNotNull() | (F.col("form") != F.col("owner"))))
        if checked.where("clash").isEmpty():
            return (spelled.join(named.select("form", "attempt"), "form")
                    .select("kind", "value", new.alias("new")))
        drawn = checked.select("form", "value", "kind", (F.col("attempt") + F.col("clash").cast("int")).alias("attempt"))


def _renamed(text: Column, names: Column) -> Column:
    """``text`` with each capitalised word that is a key of ``names`` replaced."""
    def one(word: Column) -> Column:
        new = names[F.lower(word)]
        capitals = (F.length(word) > 1) & (word == F.upper(word))
        return F.when(word.rlike(r"^\p{Lu}"), F.coalesce(F.when(capitals, F.upper(new)).otherwise(new), word)).otherwise(word)

    words = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}]+|[^\p{L}\p{M}]+"), F.lit(0))
    return F.array_join(F.transform(words, one), "")


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """The documents with every value found in ``text`` replaced; other columns stay.

    Equal values get equal surrogates under one ``key``, different values
    different ones. The words of a name change in the whole document, but for
    words that it also writes small ("Young", "young"): these change only in the
    name itself. Null and empty texts and texts without such values stay as
    they are. Rows with equal or null ``doc_id`` are all kept. Only texts that
    hold personal data are moved between partitions.
    """
    found = F.regexp_extract_all("text", F.lit(PATTERN), F.lit(0))
    kind = kind_of(F.col("value"))
    # The text itself, by its hash, stands for the row: equal texts hold equal values.
    held = written(docs.where(F.col("text").rlike(_HINT)).select("text", found.alias("found")).where(F.size("found") > 0)
                   .select(F.xxhash64("text").alias("text_hash"), F.explode(F.array_distinct("found")).alias("value"))
                   .select("text_hash", "value", kind.alias("kind"))
                   .select("text_hash", F.inline(F.when(F.col("kind") == "person", name_words(F.col("value")))
                                                 .otherwise(F.array(F.struct("kind", "value")))))
                   .distinct(), "personal-data")
    drawn = written(draw_surrogates(held.select("kind", "value").distinct(), key), "drawn-surrogates")
    # A word may be a surname and a given name in one text; one of them then stands for both.
    is_name = F.col("kind").isin(*NAME_KINDS)
    maps = (held.join(drawn, ["kind", "value"]).groupBy("text_hash", "value", is_name.alias("is_name"))
            .agg(F.max(F.struct("kind", "new"))["new"].alias("new")).groupBy("text_hash")
            .agg(*(F.map_from_entries(F.collect_list(F.when(chosen, F.struct("value", "new")))).alias(name)
                   for name, chosen in (("new", ~F.col("is_name")), ("names", F.col("is_name"))))))
    private = F.coalesce(F.col("text").rlike(_HINT) & F.col("text").rlike(PATTERN), F.lit(False))
    rows = (docs.where(private).select(F.struct("*").alias("doc"), F.xxhash64("text").alias("text_hash"))
            .join(maps, "text_hash"))
    small = F.regexp_extract_all("doc.text", F.lit(r"(?<![\p{L}\p{M}])\p{Ll}[\p{L}\p{M}]*+"), F.lit(0))
    rows = rows.withColumn("everywhere", F.when(F.size("names") == 0, F.col("names")).otherwise(
        F.map_filter("names", lambda word, _: ~F.array_contains(small, word))))
    parts = F.transform(F.split(F.col("doc.text"), PATTERN, -1), lambda p: F.when(F.size("everywhere") == 0, p).otherwise(
        _renamed(p, F.col("everywhere"))))
    values = F.transform(F.regexp_extract_all("doc.text", F.lit(PATTERN), F.lit(0)),
                         lambda v: F.coalesce(F.col("new")[v], _renamed(v, F.col("names"))))
    text = F.array_join(F.flatten(F.zip_with(parts, values, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    changed = rows.select(*(text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))
    return docs.where(~private).unionByName(changed)
