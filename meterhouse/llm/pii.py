"""Replace PII with keyed surrogates of the same type, format, script and gender.

Mentions that differ only in case or punctuation resolve to one entity, which has one surrogate
across the corpus. Surrogates are unique per entity, and generated surrogates never match a real
value in the corpus. Uses only built-in Spark expressions and shuffles only documents with PII.
"""

import hashlib
import hmac
from collections.abc import Mapping
from itertools import count, groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    array_prepend,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    element_at,
    format_string,
    inline,
    length,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    repeat,
    reverse,
    right,
    row_number,
    sha2,
    sort_array,
    split,
    str_to_map,
    struct,
    transform,
    upper,
    when,
    zeroifnull,
    zip_with,
)

from meterhouse.errors import SettingsError
from meterhouse.functions.cases import first_match
from meterhouse.llm.columns import unique_column_name, let, positions, row_key, total
from meterhouse.llm.entities import (
    NAME_STOPWORDS,
    ALPHABETS,
    CAPITALISED_WORD,
    DETECTORS,
    GIVEN_NAMES,
    TRIGGER_CHAR,
    SURNAME_PARTICLES,
    SURNAME_DETECTOR,
    SURNAME_PREFIXES,
    TITLES,
    WORD_CHAR,
    PiiDetector,
)
from meterhouse.operators.joins import join_lookup
from meterhouse.sources.scratch import materialize

# After this many collisions, treat the entity's format as exhausted and lengthen its surrogate.
SAME_FORMAT_ATTEMPTS = 6

_ENTITY_KEY = ["kind", "issuer", "value"]
_ALPHANUMERIC = r"[\p{L}\p{N}]"
_TITLE = "|".join(TITLES.split())
_PARTICLES = f"(?:(?:{'|'.join(SURNAME_PARTICLES.split())}) ){{0,2}}"
_FAMILY_NAME = (
    f"{_PARTICLES}(?:{'|'.join(SURNAME_PREFIXES.split())})?{CAPITALISED_WORD}"
)

# Maps (script, gender) to whitespace-separated names.
GivenNames = Mapping[tuple[str, str], str]


def pseudonymise(
    docs: DataFrame,
    key: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    count_col: str | None = "n_replaced",
    given_names: GivenNames = GIVEN_NAMES,
) -> DataFrame:
    """Replace PII in each text with surrogates, counting replacements in ``count_col`` if set.

    Covers e-mail, IP and street addresses, phone, card, bank account and social security
    numbers, credentials and names. A name is a title or one of ``given_names`` followed by up to
    three capitalised words, optionally preceded by initials or particles, which are preserved.
    Standalone occurrences of a name's words in the same text are also replaced.

    The result is deterministic for a given key and corpus. Texts without PII, including null and
    empty ones, are unchanged. Rows with null or duplicate ids are all processed, other columns
    pass through, and empty input returns an empty DataFrame.
    """
    row_key_col = unique_column_name(docs, "row")
    replacements_col = unique_column_name(docs, "replacements")
    text = col(text_col)
    pii_pattern = _with_word_boundaries(
        f"{_identifier_pattern()}|{_full_name_pattern(given_names)}"
    )
    passes_prefilter = text.rlike(_prefilter_pattern(given_names))
    has_pii = coalesce(passes_prefilter & text.rlike(pii_pattern), lit(False))
    pii_docs = materialize(
        docs.filter(has_pii).withColumn(row_key_col, row_key(id_col, text_col))
    )

    mentions = find_mentions(pii_docs, row_key_col, text_col, given_names)
    mentions = materialize(mentions.withColumnRenamed(row_key_col, "row"))
    surrogates = assign_surrogates(mentions.select("entity.*"), key, given_names)
    surrogate_lookup = surrogates.select(
        struct(*_ENTITY_KEY).alias("entity"), "surrogate"
    )
    sorted_replacements = sort_array(
        collect_set(struct("place", _format_surrogate().alias("text")))
    )
    replacements = (
        join_lookup(mentions, surrogate_lookup, "entity", spread_by="row")
        .groupBy(col("row").alias(row_key_col))
        .agg(sorted_replacements["text"].alias(replacements_col))
    )
    segments = split(text, _mention_pattern(text, given_names))
    new_text = coalesce(_interleave(segments, col(replacements_col)), text)
    rewritten = pii_docs.join(replacements, row_key_col, "left").withColumn(
        text_col, new_text
    )
    result = docs.filter(~has_pii).unionByName(
        rewritten.drop(row_key_col), allowMissingColumns=True
    )
    if count_col:
        result = result.withColumn(
            count_col, zeroifnull(array_size(replacements_col)).cast("long")
        )
    return result.drop(replacements_col)


def find_mentions(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    given_names: GivenNames = GIVEN_NAMES,
) -> DataFrame:
    """Return one row per mention: id, index (``place``), three parsed parts and ``entity``."""
    text = col(text_col)
    kind = col("kind")
    pii_value = col("private")
    matches = regexp_extract_all(text, _mention_pattern(text, given_names), 0)
    given_name_detector = PiiDetector(
        "given_name", "", _given_name_pattern(given_names)
    )
    parts = coalesce(
        *map(_parse_mention, (*DETECTORS, given_name_detector, SURNAME_DETECTOR))
    )
    needs_exact_match = kind.isin("secret", "ipv4", "given_name")
    entity = struct(
        kind,
        when(kind.isin("card", "iban"), col("before")).otherwise("").alias("issuer"),
        when(needs_exact_match, pii_value).otherwise(_folded(pii_value)).alias("value"),
    )
    return (
        docs.select(
            col(id_col).alias("id"), posexplode(matches).alias("place", "mention")
        )
        .select("id", "place", inline(array(parts)))
        .select("id", "place", "before", "private", "after", entity.alias("entity"))
        .withColumnRenamed("id", id_col)
    )


def assign_surrogates(
    entities: DataFrame, key: str, given_names: GivenNames = GIVEN_NAMES
) -> DataFrame:
    """Return ``kind``, ``issuer``, ``value`` and ``surrogate`` for each distinct entity.

    Candidates are derived from the key. An entity retries if its candidate collides with a real
    value, an assigned surrogate or the candidate of an entity that sorts earlier. Given names
    instead map to the next name in a keyed cyclic permutation of their script and gender's list.
    The result can reverse the pseudonymisation, so protect it like the key.
    """
    if not key:
        raise SettingsError("surrogates need a secret key")
    entities = materialize(entities.select(*_ENTITY_KEY).distinct())
    is_given_name = col("kind") == "given_name"
    next_name = _build_name_mapping(key, given_names)[col("value")]
    assigned = entities.filter(is_given_name).withColumn("surrogate", next_name)
    pending = entities.filter(~is_given_name)
    real_value = when(col("kind") == "ipv4", col("value")).otherwise(
        _folded(col("value"))
    )
    reserved = pending.withColumn("surrogate", real_value)

    collision_window = Window.partitionBy("kind", "issuer", "surrogate").orderBy(
        "is_new", "value"
    )
    for attempt in count():
        candidates = pending.withColumns(
            {"surrogate": _generate_candidate(key, attempt), "is_new": lit(True)}
        )
        existing = reserved.unionByName(assigned).withColumn("is_new", lit(False))
        ranked = candidates.unionByName(existing).withColumn(
            "won", row_number().over(collision_window) == 1
        )
        ranked = materialize(ranked.filter("is_new"))
        assigned = assigned.unionByName(ranked.filter("won").select(*assigned.columns))
        pending = ranked.filter("NOT won").select(*_ENTITY_KEY)
        if pending.isEmpty():
            return assigned


def _with_word_boundaries(pattern: str) -> str:
    # The first lookbehind is implied by the second, but is much cheaper inside a Latin word.
    return f"(?<![a-z])(?<!{WORD_CHAR})(?:{pattern})(?!{WORD_CHAR})"


def _with_trigger_lookahead(pattern: str) -> str:
    return f"(?={TRIGGER_CHAR})(?:{pattern})"


def _identifier_pattern() -> str:
    """Combine the detectors in order; adjacent ones that start at a trigger share a lookahead."""
    alternatives = []
    for has_prefilter, detectors in groupby(
        DETECTORS, key=lambda detector: bool(detector.clue)
    ):
        patterns = "|".join(detector.pattern for detector in detectors)
        alternatives.append(
            patterns if has_prefilter else _with_trigger_lookahead(patterns)
        )
    return "|".join(alternatives)


def _given_name_pattern(given_names: GivenNames) -> str:
    groups = [names.split() for names in given_names.values()]
    names = [name for group in groups for name in group]
    if min(map(len, groups), default=0) < 2 or len(set(names)) < len(names):
        raise SettingsError(
            "list two or more given names for each script and gender, each once"
        )
    if invalid_names := [
        name for name in names if not (name.isalpha() and name.istitle())
    ]:
        raise SettingsError(
            f"a given name must be one capitalised word: {invalid_names}"
        )
    return "|".join(names)


def _full_name_pattern(given_names: GivenNames) -> str:
    """Build a regex that matches a full name without consuming a name that directly follows it."""
    given_name = _given_name_pattern(given_names)
    surname = rf"(?:\p{{Lu}}\. ){{0,2}}{_FAMILY_NAME}(?:-{CAPITALISED_WORD})?"
    stop_pattern = rf"(?:{_TITLE}|{given_name})\.? (?:\p{{Lu}}|{_FAMILY_NAME})"
    stop_pattern += "|" + _with_word_boundaries("|".join(NAME_STOPWORDS.split()))
    return (
        rf"(?={CAPITALISED_WORD}\.? (?:\p{{Lu}}|{_FAMILY_NAME}))"
        rf"(?:(?:(?:{_TITLE})\.? ){{1,3}}|(?:{given_name}) )"
        rf"(?:(?:{given_name}) ){{0,2}}{surname}(?: (?!{stop_pattern}){surname}){{0,2}}"
    )


def _prefilter_pattern(given_names: GivenNames) -> str:
    """Build a regex that matches every text with PII and skips most characters in one check."""
    prefilters = dict.fromkeys(detector.clue for detector in DETECTORS if detector.clue)
    full_patterns = [detector.pattern for detector in DETECTORS if not detector.clue]
    return _with_trigger_lookahead(
        "|".join(
            [
                *prefilters,
                _with_word_boundaries(
                    "|".join([*full_patterns, _full_name_pattern(given_names)])
                ),
            ]
        )
    )


def _mention_pattern(text: Column, given_names: GivenNames) -> Column:
    """Build a per-row regex matching any identifier or any word of the text's full names."""
    full_names = regexp_extract_all(
        text,
        lit(
            _with_trigger_lookahead(
                _with_word_boundaries(_full_name_pattern(given_names))
            )
        ),
        0,
    )
    words = regexp_extract_all(array_join(full_names, " "), lit(r"\p{Lu}\p{L}+"), 0)
    alternatives = array_prepend(
        array_except(words, lit(TITLES.split())), _identifier_pattern()
    )
    return format_string(_with_word_boundaries("%s"), array_join(alternatives, "|"))


def _parse_mention(detector: PiiDetector) -> Column:
    pattern = f"^({detector.before})({detector.private})({detector.after})$"
    names = enumerate(("before", "private", "after"), start=1)
    parts = [
        regexp_extract("mention", pattern, group).alias(name) for group, name in names
    ]
    parsed = struct(lit(detector.kind).alias("kind"), *parts)
    return when(col("mention").rlike(pattern), parsed)


def _extract_alphanumerics(text: Column) -> Column:
    return regexp_extract_all(text, lit(_ALPHANUMERIC), 0)


def _folded(text: Column) -> Column:
    return array_join(_extract_alphanumerics(lower(text)), "")


def _interleave(segments: Column, replacements: Column) -> Column:
    return array_join(
        zip_with(segments, replacements, lambda x, y: concat_ws("", x, y)), ""
    )


def _format_surrogate() -> Column:
    """Format a surrogate with the case and punctuation of the original mention."""

    def match_case(old: Column, new: Column) -> Column:
        return when(old != lower(old), upper(new)).otherwise(new)

    pii_value = col("private")
    surrogate = col("surrogate")
    chars = zip_with(
        _extract_alphanumerics(pii_value), _extract_alphanumerics(surrogate), match_case
    )
    is_preformatted = col("entity.kind").isin("ipv4", "given_name")
    formatted = _interleave(split(pii_value, _ALPHANUMERIC), chars)
    return concat(
        "before", when(is_preformatted, surrogate).otherwise(formatted), "after"
    )


def _hmac_sha256(key: str, message: str) -> str:
    return hmac.new(key.encode(), message.encode(), hashlib.sha256).hexdigest()


def _build_name_mapping(key: str, given_names: GivenNames) -> Column:
    groups = map(str.split, given_names.values())
    cycles = [
        sorted(names, key=lambda name: _hmac_sha256(key, name)) for names in groups
    ]
    entries = (
        f"{old}:{new}"
        for names in cycles
        for old, new in zip(names, names[1:] + names[:1])
    )
    return str_to_map(lit(",".join(entries)))


def _generate_candidate(key: str, attempt: int) -> Column:
    """Generate a candidate surrogate: lowercase alphanumerics, or a full address for IPv4."""
    kind, value = col("kind"), col("value")
    extra_length = max(0, attempt - SAME_FORMAT_ATTEMPTS + 1)
    template = _extract_alphanumerics(
        lower(concat(value, repeat(right(_folded(value), lit(1)), extra_length)))
    )
    is_hex = kind.isin("secret", "ipv6") & value.rlike("^[0-9a-fA-F-]+$")
    seed = sha2(
        concat_ws("\n", lit(_hmac_sha256(key, f"draw {attempt}")), *_ENTITY_KEY), 256
    )

    def generate(params: Column) -> Column:
        def random_int(limit: Column, index: Column) -> Column:
            digest = sha2(concat_ws(":", params["seed"], index), 256)
            return (conv(digest.substr(1, 12), 16, 10).cast("long") % limit).cast("int")

        def replace_char(char: Column, index: Column) -> Column:
            def sample_char(alphabet: Column) -> Column:
                return alphabet.substr(random_int(length(alphabet), index) + 1, lit(1))

            return let(
                _replacement_alphabet(char, index, params["is_hex"]), sample_char
            )

        def generate_octet(old: Column, index: Column) -> Column:
            lower_bound = element_at(lit([0, 10, 100]), length(old))
            return lower_bound + random_int(
                element_at(lit([10, 90, 156]), length(old)), index
            )

        def generate_hextet(index: Column) -> Column:
            return lower(F.hex(random_int(lit(1 << 16), index)))

        address = array_join(
            transform(split(value, r"\."), generate_octet).cast("array<string>"), "."
        )
        if extra_length:
            hextets = transform(positions(lit(6)), generate_hextet)
            address = concat_ws(":", lit("2001:db8"), hextets)
        chars = transform(template, replace_char)
        return when(kind == "ipv4", address).otherwise(let(chars, _with_check_digits))

    return let(struct(seed.alias("seed"), is_hex.alias("is_hex")), generate)


def _replacement_alphabet(char: Column, index: Column, is_hex: Column) -> Column:
    """Return the allowed replacements for one character of an entity."""
    is_leading_digit = col("kind").isin("phone", "ssn", "street") & (index == 0)
    is_leading_digit &= char.between("0", "9")
    special_cases = [
        (is_leading_digit, "234578"),
        (is_hex & char.between("a", "f"), "abcdef"),
    ]
    default_cases = [
        (char.rlike(pattern), alphabet) for pattern, alphabet in ALPHABETS.items()
    ]
    return first_match(special_cases + default_cases)


def _with_check_digits(symbols: Column) -> Column:
    """Join the generated characters, setting valid check digits for card numbers and IBANs."""

    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (2 - index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    def mod_97(acc: Column, char: Column) -> Column:
        number = conv(char, 36, 10).cast("int")
        return (acc * when(number > 9, 100).otherwise(10) + number) % 97

    issuer = _extract_alphanumerics(col("issuer"))
    size = F.size(symbols)
    digits = F.slice(symbols, 1, size - 1)
    account = F.slice(symbols, 3, size)
    luhn_sum = total(
        transform(reverse(concat(issuer, digits)), luhn_term), lambda term: term
    )
    remainder = aggregate(concat(account, issuer, lit(["0", "0"])), lit(0), mod_97)
    return (
        when(
            col("kind") == "card",
            concat_ws("", digits, pmod(-luhn_sum, 10).cast("string")),
        )
        .when(
            col("kind") == "iban",
            concat_ws("", format_string("%02d", 98 - remainder), account),
        )
        .otherwise(array_join(symbols, ""))
    )
