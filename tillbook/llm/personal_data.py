"""Information-theoretic sanitisation of personal data (Sánchez and Batet, 2016), in Spark SQL.

Protected entities are detected with regular expressions. Masking them is not enough if a nearby
term, such as a rare name, lets a reader who knows the corpus infer the masked value. The fraction
of an entity's information content that a term discloses is estimated from document frequencies as

    disclosure = PMI(entity, term) / IC(entity) = log(p(entity | term) / p(entity)) / -log p(entity)

which is 0 for an unrelated term and 1 for a term that never occurs without the entity.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    element_at,
    explode,
    expr,
    format_string,
    greatest,
    inline,
    least,
    lit,
    log,
    lower,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tillbook.llm.expressions import Slicer, let, matches, running, with_slicer
from tillbook.llm.tables import prefilter_by_keys, row_key, staged, text_or_empty
from tillbook.operators.joins import join_aggregate

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]++"
_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, replacement: string>>"


@dataclass(frozen=True)
class RedactionPolicy:
    """Thresholds for redacting terms that disclose an entity.

    A term co-occurs with an entity if it is within `context_chars` of it. A pair is scored only if
    it appears in at least `min_support` documents and as many distinct contexts, so duplicate texts
    add no support. A term is generalised when its disclosure reaches `generalise_at`, and removed
    when it reaches `remove_at`.
    """

    generalise_at: float = 0.9
    remove_at: float = 0.99
    min_support: int = 3
    context_chars: int = 120


@dataclass(frozen=True)
class _EntityRule:
    pattern: str
    is_valid: Callable[[Column], Column]
    # Prefilter regex: occurs in every valid match and is much cheaper than the full pattern.
    clue: str


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")


def _is_card_number(value: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    luhn_values = transform(
        regexp_extract_all(reverse(value), lit("[0-9]"), 0), luhn_value
    )
    checksum = aggregate(luhn_values, lit(0), lambda acc, x: acc + x)
    return F.length(_extract_digits(value)).between(13, 19) & (checksum % 10 == 0)


# The lookbehinds and possessive quantifiers do not change what matches. They prevent quadratic
# backtracking and regex stack overflows on long runs of letters or digits.
ENTITY_RULES = {
    "email": _EntityRule(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
        clue="@",
    ),
    "ip": _EntityRule(
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ipv4_address, clue=r"\.[0-9]"
    ),
    "card": _EntityRule(
        r"[0-9](?:[ -]?[0-9])++", _is_card_number, clue="[0-9][0-9 -]{12}"
    ),
    "phone": _EntityRule(
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
        clue=r"\+[0-9]",
    ),
}


def find_entities(text: Column) -> Column:
    """Return the valid entity matches as (kind, start, end, value), ordered by kind, then start."""

    def find_rule_matches(kind: str, rule: _EntityRule) -> Column:
        valid = F.filter(
            matches(text, rule.pattern), lambda match: rule.is_valid(match.value)
        )
        entities = transform(
            valid,
            lambda match: struct(
                lit(kind).alias("kind"),
                *(match[f].alias(f) for f in ("start", "end", "value"))
            ),
        )
        return when(text.rlike(rule.clue), entities).otherwise(array())

    return concat(
        *(find_rule_matches(kind, rule) for kind, rule in ENTITY_RULES.items())
    )


def sanitise(
    documents: DataFrame,
    policy: RedactionPolicy = RedactionPolicy(),
    taxonomy: DataFrame | None = None,
) -> DataFrame:
    """Redact personal data, adding `spans` and `sanitised_text` columns.

    A span is (kind, start, end, replacement), with code point offsets and an exclusive end. Entity
    spans come first and are replaced by their kind, e.g. `[EMAIL]`. Spans of kind `term` follow,
    one per occurrence of a term that discloses one of the document's entities. Such terms are
    removed or generalised according to `policy`. Generalisation uses the `broader` term from
    `taxonomy` (term, broader) if that term is not itself disclosing, and `[TERM]` otherwise.

    Documents without entities have no spans and keep their text, even if null. Where entities of
    different kinds overlap, the union of their spans is replaced. Duplicate rows each get the same
    result. Existing columns with the same names as the added ones are overwritten.
    """
    input_df = documents.drop("spans", "sanitised_text")
    may_contain_entities = text_or_empty().rlike("[0-9@]")
    scanned = staged(
        input_df.filter(may_contain_entities).select(
            struct("*").alias("row"),
            row_key().alias("key"),
            find_entities(text_or_empty()).alias("entities"),
        ),
        "entities",
    )
    pii_docs = scanned.filter("size(entities) > 0").withColumn("text", col("row.text"))
    mentions = staged(_extract_entity_contexts(pii_docs, policy), "mentions")
    disclosing_terms = staged(
        _find_disclosing_terms(documents, mentions, policy), "revealing-terms"
    )
    replacements = _with_replacements(disclosing_terms, policy, taxonomy)
    doc_replacements = staged(
        _replacements_by_document(pii_docs, mentions, replacements), "replacements"
    )

    text = col("row.text")
    result = let(
        _build_redaction_spans(text, col("entities"), col("replacements")),
        lambda spans: struct(
            spans.alias("spans"), _replace_spans(text, spans).alias("sanitised_text")
        ),
    )
    redacted = scanned.join(doc_replacements, "key", "left").select(
        "row", inline(array(result))
    )
    default_columns = {
        "spans": array().cast(_SPANS_TYPE),
        "sanitised_text": col("text").cast("string"),
    }
    passthrough = input_df.filter(~may_contain_entities).withColumns(default_columns)
    return passthrough.union(redacted.select("row.*", *default_columns))


def _extract_terms(text: Column) -> Column:
    return array_distinct(regexp_extract_all(lower(text), lit(_TERM_PATTERN), 0))


def _extract_entity_contexts(pii_docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Collect the terms in each mention's context window, grouped by document and `entity`."""
    text = col("text")
    context_chars = policy.context_chars

    def build_mention(match: Column, slice_text: Slicer) -> Column:
        is_number = match.kind.isin("card", "phone")
        normalised = when(is_number, _extract_digits(match.value)).otherwise(
            lower(match.value)
        )
        context = slice_text(
            greatest(match.start - context_chars, lit(0)), match.end + context_chars
        )
        return struct(
            xxhash64(match.kind, normalised).alias("entity"),
            match.start.alias("start"),
            _extract_terms(context).alias("terms"),
        )

    mentions = with_slicer(
        text,
        lambda slice_text: transform(
            "entities", lambda entity: build_mention(entity, slice_text)
        ),
    )
    by_mention = pii_docs.select("key", inline(mentions)).groupBy(
        "key", "entity", "start", "terms"
    )
    return (
        by_mention.count()
        .groupBy("key", "entity")
        .agg(F.max("count").alias("copies"), collect_set("terms").alias("contexts"))
    )


def _find_disclosing_terms(
    documents: DataFrame, mentions: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return (entity, term, disclosure) rows whose corpus-wide score reaches `generalise_at`."""
    cooccurrences = (
        mentions.select("key", "entity", "copies", explode("contexts").alias("terms"))
        .withColumn("wording", xxhash64("terms"))
        .select("key", "entity", "copies", "wording", explode("terms").alias("term"))
        .groupBy("key", "entity", "term")
        .agg(F.max("copies").alias("copies"), F.min("wording").alias("wording"))
    )
    pairs = cooccurrences.groupBy("entity", "term").agg(
        F.sum("copies").alias("together"), count_distinct("wording").alias("support")
    )
    pairs = staged(pairs.filter(col("support") >= policy.min_support), "co-occurrences")

    occurrences = documents.select(
        explode(_extract_terms(text_or_empty())).alias("term")
    )
    by_term = prefilter_by_keys(occurrences, pairs, "term").groupBy("term")
    entity_counts = mentions.groupBy("entity").agg(F.sum("copies").alias("with_entity"))
    pair_stats = join_aggregate(
        pairs, by_term.agg(count("*").alias("with_term")), ["term"], "inner"
    )
    pair_stats = join_aggregate(pair_stats, entity_counts, ["entity"], "inner")

    prior = col("with_entity") / documents.count()
    posterior = least(col("together") / col("with_term"), lit(1.0))
    disclosure = try_divide(log(posterior / prior), -log(prior))
    scored = pair_stats.select("entity", "term", disclosure.alias("disclosure"))
    return scored.filter(col("disclosure") >= policy.generalise_at)


def _with_replacements(
    disclosing_terms: DataFrame, policy: RedactionPolicy, taxonomy: DataFrame | None
) -> DataFrame:
    generalised = lit("[TERM]")
    if taxonomy is not None:
        risky_terms = disclosing_terms.select(col("term").alias("risky"))
        safe_taxonomy = taxonomy.join(
            risky_terms, lower("broader") == risky_terms["risky"], "left_anti"
        )
        broader = safe_taxonomy.groupBy(lower("term").alias("term")).agg(
            F.min("broader").alias("broader")
        )
        disclosing_terms = disclosing_terms.join(broader, "term", "left")
        generalised = coalesce("broader", generalised)
    replacement = when(col("disclosure") >= policy.remove_at, "").otherwise(generalised)
    return disclosing_terms.select("entity", "term", replacement.alias("replacement"))


def _replacements_by_document(
    pii_docs: DataFrame, mentions: DataFrame, replacements: DataFrame
) -> DataFrame:
    """Build a term-to-replacement map per document, for terms that disclose its own entities."""
    terms = pii_docs.select("key", explode(_extract_terms(col("text"))).alias("term"))
    return (
        prefilter_by_keys(terms, replacements, "term")
        .join(replacements, "term")
        .join(mentions, ["key", "entity"], "left_semi")
        .groupBy("key", "term")
        .agg(F.min("replacement").alias("replacement"))
        .groupBy("key")
        .agg(
            expr(
                "map_from_entries(collect_list(struct(term, replacement))) AS replacements"
            )
        )
    )


def _build_redaction_spans(
    text: Column, entities: Column, replacements: Column
) -> Column:
    def build_span(kind: Column, match: Column, replacement: Column) -> Column:
        return struct(kind, match.start, match.end, replacement)

    entity_spans = transform(
        entities,
        lambda match: build_span(match.kind, match, format_string("[%S]", match.kind)),
    ).cast(_SPANS_TYPE)
    # Blank out the entities before matching terms, since terms inside them are already redacted.
    blanked = _replace_spans(
        text, entity_spans, lambda span, length: repeat(lit(" "), length)
    )
    term_spans = transform(
        let(blanked, lambda blanked_text: matches(blanked_text, _TERM_PATTERN)),
        lambda match: build_span(lit("term"), match, replacements[lower(match.value)]),
    ).cast(_SPANS_TYPE)
    disclosing_spans = F.filter(term_spans, lambda span: span.replacement.isNotNull())
    return when(replacements.isNull(), entity_spans).otherwise(
        concat(entity_spans, disclosing_spans)
    )


def _replace_spans(
    text: Column,
    spans: Column,
    replacer: Callable[
        [Column, Column], Column
    ] = lambda span, length: span.replacement,
) -> Column:
    """Replace each span with `replacer(span, length)`; `length` omits overlap with earlier spans."""

    def rebuild_text(
        sorted_spans: Column, max_ends: Column, slice_text: Slicer
    ) -> Column:
        def build_fragment(span: Column, index: Column) -> Column:
            cursor = max_ends[index]
            length = span.end - greatest(span.start, cursor)
            return when(
                length > 0,
                concat(slice_text(cursor, span.start), replacer(span, length)),
            )

        tail = slice_text(element_at(max_ends, -1), F.length(text))
        return concat(array_join(transform(sorted_spans, build_fragment), ""), tail)

    by_start = array_sort(
        spans,
        lambda a, b: when(a.start == b.start, b.end - a.end).otherwise(
            a.start - b.start
        ),
    )
    return let(
        by_start,
        lambda sorted_spans: let(
            running(concat(array(lit(0)), sorted_spans.end), greatest),
            lambda max_ends: with_slicer(
                text,
                lambda slice_text: rebuild_text(sorted_spans, max_ends, slice_text),
            ),
        ),
    )
