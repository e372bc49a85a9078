"""Replace PII with keyed, format-preserving surrogates using only built-in Spark functions.

Each entity maps to one surrogate across the corpus, however it is spelled, and different entities
map to different surrogates, so relationships between them are preserved. Names keep their script
and gender, numbers their format, card numbers their network and checksum, and bank accounts their
country and checksum.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_prepend,
    array_size,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    format_string,
    inline,
    lit,
    map_from_arrays,
    posexplode,
    regexp_extract_all,
    size,
    split,
    struct,
    when,
    xxhash64,
    zip_with,
)

from lull.llm.corpus import ROW_KEY, attach
from lull.llm.names import GIVEN_NAMES, STREET_TYPES, TITLES
from lull.llm.surrogates import (
    build_given_name_mapping,
    hmac_sha256,
    format_surrogate,
    propose_surrogates,
    parse_mentions,
)
from lull.session import materialize, scratch_scope

_WORD_START = r"(?<![\p{L}\p{N}])"
_WORD_END = r"(?![\p{L}\p{N}])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = "[0-9A-Fa-f]"
_HEXTET = rf"{_HEX}{{1,4}}"
_CAPITALISED = r"\p{Lu}\p{Ll}\p{L}{0,40}+"

# Maps each IBAN length to the European countries that use it.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE",
    24: "CZ|ES|RO|SE|SK",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC",
    28: "CY|HU|PL",
    29: "UA",
    31: "MT",
}

# If several patterns match at the same position, the first takes precedence.
PATTERNS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,127}+@(?:[\p{L}\p{N}-]{1,63}\.){1,12}\p{L}{2,24}",
    "card": r"\d{14,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "phone": (
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:[ .()-]{0,2}\d){7,14}"
    ),
    "ipv4": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    # Only global addresses, which begin with 2 or 3, can identify a person.
    "ipv6": (
        rf"[23]{_HEX}{{3}}(?:(?::{_HEXTET}){{7}}|(?::{_HEXTET}){{1,5}}:(?::{_HEXTET}){{1,5}})"
    ),
    "mac": rf"(?<!{_HEX}{{2}}:){_HEX}{{2}}(?::{_HEX}{{2}}){{5}}(?!:{_HEX})",
    "iban": "|".join(
        rf"(?:{countries})\d\d(?: ?[A-Z\d]{{4}}){{{(length - 5) // 4}}}"
        rf" ?[A-Z\d]{{{length % 4 or 4}}}"
        for length, countries in _IBAN_COUNTRIES.items()
    ),
    "street": rf"\d{{1,5}}[A-Z]?(?: {_CAPITALISED}){{1,3}} (?:{'|'.join(STREET_TYPES)})",
}
# Matches the start of every kind but e-mail. As a lookahead, it lets most words skip the full regex.
_MENTION_PREFIX = rf"[\d+(]|[A-Z]{{2}}\d|{_HEX}{{2}}:"

_TITLE = rf"(?:{'|'.join(TITLES)})\.?"
_FULL_NAME = (
    rf"(?=\p{{Lu}}){_WORD_START}(?:{_TITLE}(?: {_TITLE})?|{'|'.join(GIVEN_NAMES)})"
    rf"(?: \p{{Lu}}\.)?(?:[ -](?:O')?{_CAPITALISED}){{1,3}}"
)
_MAX_ATTEMPTS = 12


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Pseudonymise ``text`` in ``docs`` and set ``n_replaced`` to the number of mentions replaced.

    Detects e-mail, IP, MAC and English street addresses, card, social security and phone numbers,
    IBANs, and names that follow a title or begin with a known given name. Parts of a detected name
    are also replaced where they appear alone in the same document.

    Surrogates never collide with each other or with an entity in the corpus, except that given
    names are permuted among themselves. If a format runs out of unused values, the mention becomes
    ``[kind-digest]``. Output is deterministic for a given ``key`` and corpus. The key is visible in
    Spark's query plans and event logs.

    Texts without personal data, including null and empty ones, are unchanged, as are all other
    columns. Duplicate rows are all rewritten, and rows with a null ``doc_id`` are skipped.
    """
    if not key:
        raise ValueError("The key must not be empty")
    rows = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"),
        xxhash64("text").alias("text_hash"),
        struct("*").alias("row"),
    )
    text = col("row.text")
    with scratch_scope() as keep:
        extracted = materialize(_extract_mentions(rows.select(*ROW_KEY, text)))
        exploded = extracted.select(
            *ROW_KEY, posexplode("mentions").alias("number", "mention")
        )
        mentions = materialize(
            parse_mentions(
                exploded.withColumn("kind", _classify_mention(col("mention")))
            )
        )
        replacements = _build_replacements(mentions, key)
        edits = keep(extracted.select(*ROW_KEY, "names").join(replacements, ROW_KEY))
    gaps = split(text, _build_mention_pattern(col("names")))
    pieces = zip_with(gaps, "replacements", lambda gap, repl: concat_ws("", gap, repl))
    rewritten = array_join(pieces, "")
    updated_row = col("row").withField("text", coalesce(rewritten, text))
    output_row = updated_row.withField(
        "n_replaced", coalesce(array_size("replacements"), lit(0))
    )
    return attach(rows, edits, ROW_KEY).select(inline(array(output_row)))


def _build_mention_pattern(names: Column) -> Column:
    """Build a per-document regex that matches any PII pattern or any of the person ``names``."""
    non_email = "|".join(
        pattern for kind, pattern in PATTERNS.items() if kind != "email"
    )
    base_pattern = lit(
        rf"{_WORD_START}(?:{PATTERNS['email']}|(?={_MENTION_PREFIX})(?:{non_email})"
    )
    return concat(
        array_join(array_prepend(names, base_pattern), "|"), lit(f"){_WORD_END}")
    )


def _extract_mentions(rows: DataFrame) -> DataFrame:
    """Extract person ``names`` and all ``mentions`` for each distinct row that contains PII."""
    full_names = array_join(regexp_extract_all("text", lit(_FULL_NAME), 0), " ")
    names = array_except(
        regexp_extract_all(full_names, lit(_CAPITALISED), 0), lit(TITLES)
    )
    # Using explode stops the optimiser from duplicating the regex search in the following filter.
    with_names = rows.select("*", explode(array(names)).alias("names"))
    candidates = with_names.filter((size("names") > 0) | col("text").rlike(r"[@:\d]"))
    mentions = regexp_extract_all("text", _build_mention_pattern(col("names")), 0)
    extracted = candidates.select(
        *ROW_KEY, "names", explode(array(mentions)).alias("mentions")
    )
    return extracted.filter(size("mentions") > 0).distinct()


def _classify_mention(mention: Column) -> Column:
    kind = when(mention.isin(*GIVEN_NAMES), "given_name")
    for name, pattern in PATTERNS.items():
        kind = kind.when(mention.rlike(f"^(?:{pattern})$"), name)
    return kind.otherwise("family_name")


def _build_replacements(mentions: DataFrame, key: bytes) -> DataFrame:
    """Build each row's ``replacements`` array in mention order."""
    entities = (
        mentions.filter("kind != 'given_name'").select("kind", "entity").distinct()
    )
    assigned = mentions.join(
        assign_surrogates(entities, key), ["kind", "entity"], "left"
    )
    name_map = build_given_name_mapping(key)
    mapped_name = map_from_arrays(lit(list(name_map)), lit(list(name_map.values())))[
        col("entity")
    ]
    fallback = format_string("[%s-%.32s]", "kind", hmac_sha256(key, col("entity")))
    replacement = (
        when(col("kind") == "given_name", mapped_name)
        .when(col("surrogate").isNotNull(), format_surrogate(col("surrogate")))
        .otherwise(fallback)
    )
    numbered = assigned.select(*ROW_KEY, "number", replacement.alias("text"))
    sorted_replacements = array_sort(collect_list(struct("number", "text")))
    return numbered.groupBy(*ROW_KEY).agg(
        sorted_replacements.text.alias("replacements")
    )


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign a unique ``surrogate`` to each of the distinct ``kind, entity`` rows.

    A candidate is rejected if it collides with an entity, a given name or an assigned surrogate.
    If several entities have the same candidate, the smallest one gets it. The others are retried,
    and are omitted from the result if every attempt fails.
    """
    pending = materialize(entities)
    reserved = pending.select(col("entity").alias("surrogate"))
    assignments = []
    for attempt in range(_MAX_ATTEMPTS):
        candidates = materialize(propose_surrogates(pending, key, attempt))
        eligible = candidates.filter(
            ~col("surrogate").isin([n.lower() for n in GIVEN_NAMES])
        )
        available = eligible.join(reserved, "surrogate", "left_anti").groupBy(
            "surrogate"
        )
        accepted = available.agg(F.min(struct("kind", "entity")).alias("winner"))
        assignments.append(materialize(accepted.select("winner.*", "surrogate")))
        pending = materialize(
            pending.join(assignments[-1], ["kind", "entity"], "left_anti")
        )
        if pending.isEmpty():
            break
        reserved = reserved.union(assignments[-1].select("surrogate"))
    return reduce(DataFrame.union, assignments)
