"""Rule-based licence detection using built-in Spark functions, with no shuffle.

Based on German, Manabe and Inoue (2010): a text is split into normalised sentences, each sentence is
replaced by the identifiers of the known licence sentences that it matches, and the resulting
sequence is matched against ordered rules. The patterns and rules are defined in `license_rules`.

Negated and conditional grants are ignored, and a grant for a photo or another part does not override
an "all rights reserved" notice for the whole work.

A null or empty text has no licence. Rows are scanned independently and never truncated, and duplicate rows
produce duplicate results. Empty input produces empty output. Existing columns with the output names are replaced.
"""

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_remove,
    array_sort,
    coalesce,
    col,
    concat,
    expr,
    flatten,
    get,
    inline,
    lit,
    lower,
    nullif,
    nvl2,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    when,
)

from tidegraph.llm.license_rules import (
    PREFILTER_PATTERN,
    FULL_TEXT_GRANTS,
    COPYRIGHT_HEADER,
    QUALIFIERS,
    LICENSE_RULES,
    SENTENCE_PATTERNS,
    TERMS_BY_RESTRICTIVENESS,
    UNKNOWN_LICENSE_PATTERN,
    EXCLUSION_PATTERNS,
    LicenseRule,
)

# A sentence ends at terminal punctuation, at a line without words, or at the end of a licence identifier line.
SENTENCE_END = r"[.!?](?=\s|$)|\n[^\p{L}\p{N}\n]*+\n|\n(?<=identifier:[^\n]{1,80}\n)"
SHORT_VERSION = r"(?:\b|(?<=gpl))v\.? ?(?=\d)"
TOKEN = r"\d+\.\d+|[\p{L}\p{N}]+"


def scan_licenses(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """Add `licenses` (sorted names), `license_terms` and `license_sentences` columns.

    `license_terms` is the most restrictive category found, as ranked by `TERMS_BY_RESTRICTIVENESS`.
    """
    results = inline(array(_detect_licenses(col(text))))
    return docs.drop("licenses", "license_terms", "license_sentences").select(
        "*", results
    )


def filter_by_license_terms(
    docs: DataFrame,
    allowed: Collection[str] = ("none", "public_domain", "permissive"),
    *,
    text: str = "text",
) -> DataFrame:
    """Return the rows of `docs` whose most restrictive licence terms are in `allowed`."""
    if unknown_terms := set(allowed) - set(TERMS_BY_RESTRICTIVENESS):
        raise ValueError(
            f"Unknown kinds of terms: {sorted(unknown_terms)}. Choose from {TERMS_BY_RESTRICTIVENESS}."
        )
    return docs.filter(_detect_licenses(col(text))["license_terms"].isin(*allowed))


def normalised_sentences(text: Column) -> Column:
    """Split text into lower-case sentences, removing punctuation, comment markers, line wrapping and list numbers."""
    normalised = regexp_replace(
        replace(lower(text), lit("licenc"), lit("licens")), SHORT_VERSION, " version "
    )
    sentences = transform(
        split(normalised, SENTENCE_END),
        lambda raw: array_join(regexp_extract_all(raw, lit(TOKEN), 0), " "),
    )
    return F.filter(sentences, lambda sentence: sentence.rlike(r"\p{L}\p{L}"))


def _detect_licenses(text: Column) -> Column:
    identifiers = flatten(transform(normalised_sentences(text), _classify_sentence))
    return _evaluate_once(
        when(lower(text).rlike(PREFILTER_PATTERN), identifiers).otherwise(array()),
        _match_rules,
    )


def _classify_sentence(sentence: Column) -> Column:
    def match_patterns(patterns: Mapping[str, str]) -> Column:
        match_exprs = (
            when(sentence.rlike(rf"\b(?:{pattern})\b"), name)
            for name, pattern in patterns.items()
        )
        return array_compact(array(*match_exprs))

    def resolve_identifiers(matched: Column) -> Column:
        is_unknown_license = (
            size(array_except(matched, lit(list(QUALIFIERS)))) == 0
        ) & sentence.rlike(UNKNOWN_LICENSE_PATTERN)
        identifiers = when(is_unknown_license, array_append(matched, "unknown")).when(
            size(matched) > 0, matched
        )
        exclusion = nullif(F.slice(match_patterns(EXCLUSION_PATTERNS), 1, 1), array())
        return nvl2(identifiers, coalesce(exclusion, identifiers), array(lit("other")))

    return when(
        sentence.rlike(PREFILTER_PATTERN),
        _evaluate_once(match_patterns(SENTENCE_PATTERNS), resolve_identifiers),
    ).otherwise(array(lit("other")))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once however many times `func` references it."""
    return transform(array(value), func)[0]


def _match_rules(identifiers: Column) -> Column:
    """Apply the rules in order to the identifiers, encoded as `<one><two>`. Each rule consumes what it matches."""
    rule_structs = (
        f"struct({TERMS_BY_RESTRICTIVENESS.index(rule.terms)} AS rank, '{rule.name}' AS name, '{_build_rule_pattern(rule)}' AS pattern)"
        for rule in LICENSE_RULES
    )
    rules = expr(f"array({', '.join(rule_structs)})")

    def apply_rule(state: Column, rule: Column) -> Column:
        remaining = regexp_replace(state["left"], rule["pattern"], lit("<>"))
        next_state = struct(
            remaining.alias("left"), array_append(state["found"], rule).alias("found")
        )
        return when(regexp_like(state["left"], rule["pattern"]), next_state).otherwise(
            state
        )

    def build_result(state: Column) -> Column:
        return struct(
            array_sort(array_distinct(state["found"]["name"])).alias("licenses"),
            get(
                lit(list(TERMS_BY_RESTRICTIVENESS)),
                coalesce(array_max(state["found"]["rank"]), lit(0)),
            ).alias("license_terms"),
            matched_identifiers.alias("license_sentences"),
        )

    matched_identifiers = array_remove(identifiers, "other")
    sequence = concat(lit("<"), array_join(identifiers, "><"), lit(">"))
    initial_state = struct(sequence.alias("left"), F.slice(rules, 1, 0).alias("found"))
    return aggregate(
        when(size(matched_identifiers) > 0, rules).otherwise(F.slice(rules, 1, 0)),
        initial_state,
        apply_rule,
        build_result,
    )


def _build_rule_pattern(rule: LicenseRule) -> str:
    header = (
        COPYRIGHT_HEADER
        if rule.sentences.split()[0] in FULL_TEXT_GRANTS
        else f"{COPYRIGHT_HEADER} whole_work"
    )
    return f"(?:{_build_sequence_pattern(header)})?{_build_sequence_pattern(rule.sentences)}"


def _build_sequence_pattern(sequence: str) -> str:
    return "".join(
        f"(?:<{token[:-1]}>)?" if token.endswith("?") else f"<{token}>"
        for token in sequence.split()
    )
