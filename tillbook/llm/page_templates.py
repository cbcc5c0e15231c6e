"""Extract the main text of web pages by inferring host templates (Arasu and Garcia-Molina, 2003).

Tokens generated by the same part of a template occur equally often on any given page, so they share
an occurrence vector and form an equivalence class. A frequent class is valid if its tokens always
appear in the same order and it nests properly with the other classes. The valid classes form the
template, and the gaps between their tokens are its slots. The article is the innermost slot that
contains most of the host's prose.
"""

from collections import Counter, defaultdict
from collections.abc import Hashable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    trim,
    when,
)

from tillbook.llm.chunks import to_utf8_bytes
from tillbook.llm.markup import CONTAINER, KIND_MASK, TEXT, Element, Page
from tillbook.llm.tables import staged, text_or_empty
from tillbook.operators.joins import join_aggregate

_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
_METRIC_COLUMNS = ["token", "occurrence", "ordering", "prose", "page_prose"]
_TOKEN_METRICS_TYPE = pa.struct(
    {"host": pa.string(), **dict.fromkeys(_METRIC_COLUMNS, pa.int64())}
)


@dataclass(frozen=True)
class TemplateThresholds:
    """Thresholds for treating a token as part of a template.

    A tag must appear on at least `min_pages` and `tag_share` of a host's distinct pages. Template
    text is dropped from the output, so a text block must meet `min_text_pages` and `text_share`.
    The article slot must contain more than `article_share` of the prose on the pages that have it.
    """

    min_pages: int = 2
    tag_share: float = 0.2
    min_text_pages: int = 5
    text_share: float = 0.9
    article_share: float = 0.65


def extract_main_text(
    pages: DataFrame, evidence: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Return each page's `page_id`, `url` and the article `text` extracted from its `html`.

    The text has one line per block, with character references decoded and whitespace collapsed.
    It is empty if the page is null or has no article. If no template matches a page, because its
    host has too few pages or its url is null, the slot is chosen from that page's prose alone.
    Pages with identical prose count once towards a template, and duplicate rows each get a result.
    Other columns are ignored.

    Templates are built from aggregates over pages and tokens, so no task has to hold all of a
    host's pages.
    """
    host = nullif(regexp_extract(lower(trim("url")), _HOST_PATTERN, 1), lit(""))
    df = pages.select(
        "page_id", "url", host.alias("host"), text_or_empty("html").alias("html")
    )
    templates = staged(infer_templates(df.dropna(subset="host"), evidence), "templates")
    output_schema = df.select("page_id", "url", col("host").alias("text")).schema
    return df.join(templates, "host", "left").mapInArrow(
        partial(_extract_text_batches, evidence), output_schema
    )


def infer_templates(pages: DataFrame, evidence: TemplateThresholds) -> DataFrame:
    """Infer a template per `host`: its `fixed_text` tokens and the `slots` with most of the prose.

    A slot is the content of a container, identified by its opening token and occurrence number.
    """
    tokenised = pages.select("host", "html").mapInArrow(
        _tokenise, "host string, page long, tokens array<long>, prose array<long>"
    )
    deduplicated = tokenised.groupBy("host", "page").agg(
        expr("min(struct(tokens, prose)) AS first")
    )
    tokenised = staged(deduplicated.select("host", "page", "first.*"), "page-tokens")

    token_classes = staged(
        _find_equivalence_classes(tokenised, evidence), "token-classes"
    )
    host_classes = token_classes.groupBy("host").agg(
        expr("collect_list(struct(token, vector, has_fixed_count)) AS classes")
    )
    page_metrics = tokenised.join(
        staged(host_classes, "host-classes"), "host"
    ).mapInArrow(
        _compute_token_metrics,
        "host string, " + ", ".join(f"{name} long" for name in _METRIC_COLUMNS),
    )
    host_metrics = page_metrics.groupBy("host", "token", "occurrence").agg(
        expr(
            "count(ordering) = count(*) AND min(ordering) = max(ordering) AS is_valid"
        ),
        expr("try_divide(sum(prose), sum(page_prose)) AS share"),
    )
    is_text = f"(token & {KIND_MASK}) = {TEXT}"
    is_slot = f"has_fixed_count AND share > {evidence.article_share}"
    return (
        host_metrics.filter("is_valid")
        .join(token_classes, ["host", "token"])
        .groupBy("host")
        .agg(
            expr(f"collect_set(token) FILTER (WHERE {is_text}) AS fixed_text"),
            expr(
                f"collect_list(array(token, occurrence)) FILTER (WHERE {is_slot}) AS slots"
            ),
        )
    )


def hash_class_orderings(
    members: Sequence[tuple[Hashable, int]],
) -> dict[int, int | None]:
    """Hash each class's token order from a page's (token, class) pairs; invalid classes get None.

    A valid class repeats its tokens in the same order any number of times. A run that starts
    between two tokens of another class must also end between them; otherwise the smaller class is
    marked invalid.
    """
    sequences = defaultdict(list)
    for token, class_id in members:
        sequences[class_id].append(token)
    orders = {
        class_id: list(dict.fromkeys(sequence))
        for class_id, sequence in sequences.items()
    }
    valid_classes = {
        class_id
        for class_id, order in orders.items()
        if sequences[class_id] == order * (len(sequences[class_id]) // len(order))
    }

    open_runs = []
    for token, class_id in members:
        if class_id in valid_classes and token == orders[class_id][0]:
            open_runs.append(class_id)
        while class_id in valid_classes and open_runs[-1] != class_id:
            invalid_class = min(open_runs[-1], class_id, key=lambda c: len(orders[c]))
            valid_classes.remove(invalid_class)
            open_runs.remove(invalid_class)
        if class_id in valid_classes and token == orders[class_id][-1]:
            open_runs.pop()
    return {
        class_id: hash(tuple(order)) if class_id in valid_classes else None
        for class_id, order in orders.items()
    }


def _find_equivalence_classes(
    tokenised: DataFrame, evidence: TemplateThresholds
) -> DataFrame:
    """Return each host's frequent tokens, with their hashed occurrence `vector` as the class id.

    A token that always occurs n times is treated as n distinct roles that each occur once.
    """
    counts = tokenised.mapInArrow(
        _count_tokens, "host string, page long, token long, count long"
    )
    vectors = counts.groupBy("host", "token").agg(
        expr("count(*) AS support"),
        expr("min(count) = max(count) AS has_fixed_count"),
        when(expr("min(count) = max(count)"), expr("bit_xor(xxhash64(page, 1L))"))
        .otherwise(expr("bit_xor(xxhash64(page, count))"))
        .alias("vector"),
    )
    page_counts = tokenised.groupBy("host").agg(expr("count(*) AS pages"))
    min_support = when(
        col("token").bitwiseAND(KIND_MASK) == TEXT,
        greatest(lit(evidence.min_text_pages), col("pages") * evidence.text_share),
    ).otherwise(col("pages") * evidence.tag_share)
    candidates = vectors.filter(col("support") >= evidence.min_pages)
    return join_aggregate(candidates, page_counts, ["host"]).filter(
        col("support") >= min_support
    )


def _parse_pages(batch: pa.RecordBatch) -> Iterator[Page]:
    return (
        Page(html.decode(errors="replace")) for html in to_utf8_bytes(batch["html"])
    )


def _prose_lengths(page: Page) -> list[int]:
    lengths = [0] * len(page.tokens)
    for block in page.prose:
        lengths[block.position] = len(block.text)
    return lengths


def _tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each page's tokens and their prose lengths, with a hash of the prose as the `page` key."""
    for batch in batches:
        columns = {"host": batch["host"], "page": [], "tokens": [], "prose": []}
        for page in _parse_pages(batch):
            columns["page"].append(
                hash(tuple(page.tokens[b.position] for b in page.prose))
            )
            columns["tokens"].append(page.tokens)
            columns["prose"].append(_prose_lengths(page))
        yield pa.record_batch(columns)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = batch["tokens"]
        exploded = pa.table(
            {"row": tokens.value_parent_indices(), "token": tokens.flatten()}
        )
        grouped = exploded.group_by(["row", "token"], use_threads=False)
        counts = grouped.aggregate([([], "count_all")])
        page_keys = pa.table(batch.select(["host", "page"])).take(counts["row"])
        columns = [*page_keys.columns, counts["token"], counts["count_all"]]
        yield from pa.table(columns, ["host", "page", "token", "count"]).to_batches()


def _compute_token_metrics(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the class ordering and prose length for each page's frequent texts and containers."""
    for batch in batches:
        classes_by_host, metrics = {}, []
        for row, host in enumerate(batch["host"].to_pylist()):
            if host not in classes_by_host:
                members = batch["classes"][row].as_py()
                classes_by_host[host] = (
                    {member["token"]: member["vector"] for member in members},
                    {
                        member["token"]
                        for member in members
                        if member["has_fixed_count"]
                    },
                )
            classes, fixed_count_tokens = classes_by_host[host]
            tokens, prose_lengths = (
                batch[c][row].values.to_numpy().tolist() for c in ("tokens", "prose")
            )
            orderings = hash_class_orderings(
                _assign_token_roles(tokens, classes, fixed_count_tokens)
            )
            cumulative_chars = list(
                accumulate(
                    0 if t in classes else n for t, n in zip(tokens, prose_lengths)
                )
            )
            start_positions, occurrences = {}, Counter()
            for position, token in enumerate(tokens):
                kind = token & KIND_MASK if token in classes else None
                if kind == TEXT:
                    metrics.append((host, token, 0, orderings[classes[token]], 0, 0))
                elif kind == CONTAINER:
                    start_positions[token] = position
                elif kind == CONTAINER + 1:
                    occurrences[token] += 1
                    slot_chars = (
                        cumulative_chars[position]
                        - cumulative_chars[start_positions[token - 1]]
                    )
                    ordering = orderings[classes[token]]
                    metrics.append(
                        (
                            host,
                            token - 1,
                            occurrences[token],
                            ordering,
                            slot_chars,
                            cumulative_chars[-1],
                        )
                    )
        yield pa.RecordBatch.from_struct_array(pa.array(metrics, _TOKEN_METRICS_TYPE))


def _assign_token_roles(
    tokens: Sequence[int], classes: Mapping[int, int], fixed_count_tokens: set[int]
) -> list[tuple[tuple[int, int], int]]:
    """Pair each frequent token with its class, numbering the occurrences of `fixed_count_tokens`."""
    members, occurrences = [], Counter()
    for token in tokens:
        if token in classes:
            occurrences[token] += token in fixed_count_tokens
            members.append(((token, occurrences[token]), classes[token]))
    return members


def _extract_text_batches(
    evidence: TemplateThresholds, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        templates = zip(batch["fixed_text"].to_pylist(), batch["slots"].to_pylist())
        for page, (fixed_text, slots) in zip(_parse_pages(batch), templates):
            slot = _find_template_slot(page, slots or []) or _find_fallback_slot(
                page, evidence.article_share
            )
            texts.append(_extract_slot_text(page, slot, set(fixed_text or [])))
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )


def _find_template_slot(page: Page, slots: list[list[int]]) -> Element | None:
    innermost, occurrences = None, Counter()
    for element in page.elements:
        if element.token & KIND_MASK == CONTAINER:
            occurrences[element.token] += 1
            if [element.token, occurrences[element.token]] in slots:
                innermost = element
    return innermost


def _find_fallback_slot(page: Page, article_share: float) -> Element:
    """Return the innermost container with a unique token and most of the prose, or else the root."""
    lengths = _prose_lengths(page)
    token_counts = Counter(page.tokens)
    cumulative_chars = list(accumulate(lengths))
    cumulative_blocks = list(accumulate(map(bool, lengths)))
    for element in reversed(page.elements):
        if (
            element.token & KIND_MASK == CONTAINER
            and token_counts[element.token] == 1
            and cumulative_blocks[element.end] - cumulative_blocks[element.start] > 1
            and cumulative_chars[element.end] - cumulative_chars[element.start]
            > article_share * cumulative_chars[-1]
        ):
            return element
    return page.elements[0]


def _extract_slot_text(page: Page, slot: Element, fixed_text: set[int]) -> str:
    """Return the headline and the slot's prose, excluding template text.

    If an article's own headline was classified as template text, the host's pages are
    near-duplicates of that article, so their shared text is not treated as boilerplate.
    """
    slot, headline = slot.article or slot, page.headline
    if (
        headline
        and headline.element.article
        and page.tokens[headline.position] in fixed_text
    ):
        fixed_text = set()
    return "\n".join(
        block.text
        for block in page.prose
        if (slot.holds(block.position) or block is headline)
        and page.tokens[block.position] not in fixed_text
    )
