"""Column expressions that pseudonymize PII with surrogates derived from a secret key.

A mention is split into a preserved ``head`` and ``tail`` (a country code, a top-level domain, a
gendered suffix) and a ``core`` that is replaced. The core is normalized to an ``entity``, which is
independent of the mention's formatting. Each entity gets a canonical surrogate of the same kind,
which is then formatted to match each mention.
"""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat,
    concat_ws,
    conv,
    format_string,
    greatest,
    initcap,
    left,
    length,
    lit,
    lower,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    reverse,
    sha2,
    split,
    substr,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from lull.llm.names import GIVEN_NAME_POOLS, SCRIPTS

_DIGIT_KINDS = ("card", "ssn", "phone")
_DIGITS = "0123456789"
_NUM_HEXTETS = 8
_COUNTRY_CODE = r"^(?:\+\d{1,3}(?=\D)|\+[17]|\+\d\d|1(?=\D))"
_TOP_LEVEL_DOMAIN = r"\.[^.]+$"
_FAMILY_ENDING = f"(?<=..)(?:{'|'.join(script.family_ending for script in SCRIPTS)})$"
_SHA256_BLOCK_BYTES = 64
# Lengthen generated words after this many collisions to enlarge the space of possible values.
_ATTEMPTS_PER_LENGTH = 2


def parse_mentions(mentions: DataFrame) -> DataFrame:
    """Add ``head``, ``core``, ``tail`` and ``entity`` to rows of ``kind`` and ``mention``."""
    kind = col("kind")
    mention = col("mention")
    core = col("core")
    head = when(kind == "phone", regexp_extract(mention, _COUNTRY_CODE, 0)).otherwise(
        ""
    )
    tail = (
        when(kind == "email", regexp_extract(mention, _TOP_LEVEL_DOMAIN, 0))
        .when(kind == "family_name", regexp_extract(mention, _FAMILY_ENDING, 0))
        .when(kind == "street", regexp_extract(mention, r" \w+$", 0))
        .otherwise("")
    )
    affix_length = length("head") + length("tail")
    entity = (
        when(kind.isin(*_DIGIT_KINDS), regexp_replace(core, r"\D", ""))
        .when(kind == "given_name", core)
        .when(kind == "iban", replace(core, lit(" ")))
        .when(kind == "ipv6", _expand_ipv6(lower(core)))
        .otherwise(lower(core))
    )
    return (
        mentions.withColumns({"head": head, "tail": tail})
        .withColumn(
            "core", mention.substr(length("head") + 1, length(mention) - affix_length)
        )
        .withColumn("entity", entity)
    )


def build_given_name_mapping(key: bytes) -> dict[str, str]:
    """Map each given name to another of the same script and gender using a keyed permutation."""
    mapping = {}
    for pool in GIVEN_NAME_POOLS:
        shuffled = sorted(
            pool, key=lambda name: hmac.digest(key, name.encode(), "sha256")
        )
        mapping.update(zip(shuffled, shuffled[1:] + shuffled[:1]))
    return mapping


def hmac_sha256(key: bytes, message: Column) -> Column:
    """Compute the hex-encoded HMAC-SHA256 of a string column."""
    short_key = hashlib.sha256(key).digest() if len(key) > _SHA256_BLOCK_BYTES else key
    padded_key = short_key.ljust(_SHA256_BLOCK_BYTES, b"\0")
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    inner_digest = unhex(sha2(concat(inner_key, message.cast("binary")), 256))
    return sha2(concat(outer_key, inner_digest), 256)


def propose_surrogates(entities: DataFrame, key: bytes, attempt: int) -> DataFrame:
    """Add a ``surrogate`` to rows of ``kind`` and ``entity``; each attempt uses a new seed."""
    kind = col("kind")
    entity = col("entity")
    randomized = col("drawn")
    extra_length = 2 * (attempt // _ATTEMPTS_PER_LENGTH)
    # Stems have an odd length, so they end in a consonant and can take any suffix.
    stem_length = greatest(length(entity), lit(5)).bitwiseOR(1) + extra_length
    template = (
        when(kind == "family_name", repeat(left(entity, lit(1)), stem_length))
        .when(
            kind == "email", concat(repeat(left(entity, lit(1)), extra_length), entity)
        )
        .otherwise(entity)
    )
    octets = (
        _seeded_randint(lit(i), limit) + 1
        for i, limit in enumerate((223, 254, 254, 254))
    )
    first_hextet = _seeded_randint(lit(0), 0x1000) + 0x2000
    hextets = (
        first_hextet,
        *(_seeded_randint(lit(i), 0x10000) for i in range(1, _NUM_HEXTETS)),
    )
    mac_octets = (substring("seed", 2 * i + 1, 2) for i in range(6))
    surrogate = (
        when(kind == "ipv4", concat_ws(".", *octets))
        .when(kind == "ipv6", lower(concat_ws(":", *map(F.hex, hextets))))
        .when(kind == "mac", concat_ws(":", *mac_octets))
        .when(kind == "iban", _make_iban_surrogate(entity, randomized))
        .when(kind == "street", regexp_replace(randomized, "^0", "1"))
        .when(kind == "card", _make_card_surrogate(entity, randomized))
        .otherwise(randomized)
    )
    seed = hmac_sha256(key, concat_ws(":", lit(attempt), kind, entity))
    seeded = entities.withColumn("seed", seed).withColumn(
        "drawn", _map_characters(template, _randomize_char)
    )
    return seeded.select("kind", "entity", surrogate.alias("surrogate"))


def format_surrogate(surrogate: Column) -> Column:
    """Format a canonical surrogate with the separators, case, head and tail of its mention."""
    kind, core = col("kind"), col("core")

    def replace_digit(char: Column, index: Column) -> Column:
        digit_position = regexp_count(left(core, index + 1), lit(r"\d"))
        return when(
            char.rlike(r"\d"), surrogate.substr(digit_position, lit(1))
        ).otherwise(char)

    def match_case(char: Column, index: Column) -> Column:
        # Index from the end, because lengthened surrogates have characters prepended.
        original_char = core.substr(index - length(surrogate), lit(1))
        return when(original_char.rlike(r"\p{Lu}"), upper(char)).otherwise(char)

    spaced_iban = regexp_replace(surrogate, "(....)(?=.)", "$1 ")
    body = (
        when(kind.isin(*_DIGIT_KINDS), _map_characters(core, replace_digit))
        .when(kind.isin("email", "street"), _map_characters(surrogate, match_case))
        .when(kind.isin("ipv6", "mac") & core.rlike("[A-F]"), upper(surrogate))
        .when((kind == "iban") & core.contains(" "), spaced_iban)
        .when(kind == "family_name", initcap(surrogate))
        .otherwise(surrogate)
    )
    return concat("head", body, "tail")


def _map_characters(
    text: Column, function: Callable[[Column, Column], Column]
) -> Column:
    return array_join(transform(split(text, ""), function), "")


def _seeded_randint(index: Column, upper_bound: Column | int) -> Column:
    return pmod(xxhash64("seed", index), lit(upper_bound)).cast("int")


def _randomize_char(char: Column, index: Column) -> Column:
    """Replace a digit with a random digit, and a letter with a random letter of the same script.

    Consonants and vowels alternate to keep the word pronounceable.
    """
    latin_letters, *other_letters = (
        when(index % 2 == 0, script.consonants).otherwise(script.vowels)
        for script in SCRIPTS
    )
    choices = when(char.rlike(r"\p{N}"), _DIGITS)
    for script, letters in zip(SCRIPTS[1:], other_letters):
        choices = choices.when(char.rlike(rf"\p{{Is{script.name}}}"), letters)
    choices = choices.when(char.rlike(r"\p{L}"), latin_letters).otherwise(char)
    return choices.substr(_seeded_randint(index, length(choices)) + 1, lit(1))


def _expand_ipv6(address: Column) -> Column:
    """Expand an IPv6 address to all eight groups and strip leading zeros."""
    zeros = repeat(lit(":0"), _NUM_HEXTETS - regexp_count(address, lit(":")))
    expanded = replace(address, lit("::"), concat(zeros, lit(":")))
    return regexp_replace(expanded, r":0+(?=\w)", ":")


def _make_iban_surrogate(number: Column, randomized: Column) -> Column:
    """Build an IBAN with the original country code, a randomized account and valid check digits."""
    country = left(number, lit(2))
    account = upper(substr(randomized, lit(5)))

    def update_mod97(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    remainder = aggregate(
        split(concat(account, country, lit("00")), ""), lit(0), update_mod97
    )
    return format_string("%s%02d%s", country, 98 - remainder, account)


def _make_card_surrogate(number: Column, randomized: Column) -> Column:
    """Build a card number that preserves the original's network digit and Luhn checksum."""
    body = concat(left(number, lit(1)), randomized.substr(lit(2), length(number) - 2))
    check_digit = pmod(_luhn_sum(number) - _luhn_sum(concat(body, lit("0"))), lit(10))
    return concat(body, check_digit.cast("string"))


def _luhn_sum(number: Column) -> Column:
    def weight_digit(char: Column, index: Column) -> Column:
        doubled = translate(char, _DIGITS, "0246813579")
        return when(index % 2 == 1, doubled).otherwise(char).cast("int")

    digits = transform(split(reverse(number), ""), weight_digit)
    return aggregate(digits, lit(0), lambda acc, digit: acc + digit)
