"""Pseudonymizes PII with keyed surrogates, using only built-in DataFrame functions.

A surrogate preserves the type, script and format of the original, and the gender of a name. Each entity maps
to one surrogate across the corpus regardless of spelling, surrogates are unique, and no surrogate equals another
entity's real value. Known given names are the exception to the last rule: they are permuted among themselves.

Texts are scanned once. Only the mentions and the texts that contain them are shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    exists,
    explode,
    length,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    str_to_map,
    struct,
    transform,
    when,
)

from tickloom.llm import entities
from tickloom.llm.entities import GIVEN_NAME, SURNAME
from tickloom.llm.staging import (
    column,
    bind_once,
    materialize,
    unique_column_name,
    with_struct_fields,
)
from tickloom.llm.surrogates import (
    dispatch_by_kind,
    canonicalize_entity,
    build_given_name_mapping,
    hmac_sha256,
    generate_surrogate,
    match_surface_format,
)

_PATTERNS = (entities.MENTION, entities.MENTION_OR_NAME_WORD)
_CANDIDATES_PER_PASS = 4
# If an entity is still unassigned after this many passes, each further pass adds one character to its candidates.
_FORMAT_PRESERVING_PASSES = 3
_MAX_PASSES = 24


def _contains_person(matches: Column) -> Column:
    return exists(matches, lambda match: match.rlike(f"^{entities.PERSON}$"))


def _extract_mentions(text: Column) -> Column:
    """Extract mentions in order. If any is a person, also include all other capitalised words."""
    mentions, with_name_words = (
        regexp_extract_all(text, lit(pattern), 0) for pattern in _PATTERNS
    )
    return bind_once(
        mentions,
        lambda matches: when(_contains_person(matches), with_name_words).otherwise(
            matches
        ),
    )


def _split_around_mentions(text: Column, matches: Column) -> Column:
    """Return the text segments before, between and after the matches from :func:`_extract_mentions`."""
    around_mentions, around_name_words = (split(text, pattern) for pattern in _PATTERNS)
    return when(_contains_person(matches), around_name_words).otherwise(around_mentions)


def _parse_mention(match: Column, given_names: list[str]) -> Column:
    """Parse a match into (surface, kind, sure) structs.

    ``kind`` is null for context, and ``sure`` is false for a standalone capitalised word.
    """

    def make_part(
        surface: Column, kind: Column | str | None, is_certain: bool = True
    ) -> Column:
        return struct(
            surface.alias("surface"),
            lit(kind).cast("string").alias("kind"),
            lit(is_certain).alias("sure"),
        )

    def make_name_part(word: Column, is_certain: bool) -> Column:
        kind = when(lower(word).isin(given_names), GIVEN_NAME.name).when(
            length(word) > 1, SURNAME.name
        )
        return make_part(word, kind, is_certain)

    def parse_with_pattern(pattern: entities.EntityPattern) -> Column:
        regex = rf"^({pattern.context})({pattern.value})\z"
        context, value = (regexp_extract(match, regex, group) for group in (1, 2))
        return when(
            match.rlike(regex),
            array(make_part(context, None), make_part(value, pattern.kind.name)),
        )

    words = regexp_extract_all(
        regexp_replace(match, entities.TITLES, ""), lit("[ -]|[^ -]+"), 0
    )
    person_parts = array_prepend(
        transform(words, lambda word: make_name_part(word, True)),
        make_part(regexp_extract(match, entities.TITLES, 0), None),
    )
    is_person = match.rlike(f"^{entities.PERSON}$")
    return coalesce(
        *map(parse_with_pattern, entities.ENTITY_PATTERNS),
        when(is_person, person_parts),
        array(make_name_part(match, False)),
    )


def assign_surrogates(mentions: DataFrame, secret: str) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct (kind, value) in ``mentions``.

    Each pass generates a few candidates per pending entity and discards those that collide with a real value or
    an assigned surrogate. A candidate generated for several entities is assigned to at most one of them.
    Entities left without a candidate are retried in the next pass.
    """
    given_name_mapping = build_given_name_mapping(secret)
    originals = materialize(mentions.select("kind", "value").distinct())
    is_given_name = col("kind") == GIVEN_NAME.name
    mapped_name = str_to_map(lit(",".join(map(":".join, given_name_mapping.items()))))[
        col("value")
    ]
    assignments = [originals.where(is_given_name).withColumn("surrogate", mapped_name)]
    pending = originals.where(~is_given_name)
    reserved = originals.select(col("value").alias("surrogate"))
    for pass_index in range(_MAX_PASSES):
        if pending.isEmpty():
            return materialize(reduce(DataFrame.unionByName, assignments))
        draws = pending.withColumn(
            "draw", explode(sequence(lit(1), lit(_CANDIDATES_PER_PASS)))
        )
        seed = hmac_sha256(
            secret, concat_ws("\0", lit(pass_index), "draw", "kind", "value")
        )
        extra_chars = max(0, pass_index + 1 - _FORMAT_PRESERVING_PASSES)
        candidate = bind_once(
            seed,
            lambda seed: generate_surrogate(
                col("kind"), col("value"), seed, extra_chars
            ),
        )
        candidates = with_struct_fields(draws, struct(candidate), "surrogate").where(
            ~col("surrogate").isin(list(given_name_mapping))
        )
        assigned = materialize(
            candidates.join(reserved, "surrogate", "left_anti")
            .groupBy("surrogate")
            .agg(F.min(struct("draw", "kind", "value")).alias("claim"))
            .groupBy("claim.kind", "claim.value")
            .agg(min_by("surrogate", "claim.draw").alias("surrogate"))
        )
        assignments.append(assigned)
        reserved = reserved.union(assigned.select("surrogate"))
        pending = materialize(pending.join(assigned, ["kind", "value"], "left_anti"))
    raise ValueError(
        "Some entities have no free surrogate: the corpus holds nearly every value of their format"
    )


def replace_personal_data(
    docs: DataFrame, secret: str, text_col: str = "text"
) -> DataFrame:
    """Replace PII in ``text_col`` with surrogates, adding ``n_replaced`` (mention count) and ``kinds`` (sorted types).

    See :mod:`tickloom.llm.entities` for the detected entity types. If a text names a person in full or with a
    title, standalone words of that name are also replaced in that text. The same ``secret`` produces the same
    surrogates across corpora, except where a collision forces another candidate. Query plans expose the secret.

    Null texts, empty texts and texts without mentions are unchanged. Each input row produces one output row, and
    duplicate rows are rewritten identically. Other columns pass through, including nulls, but existing
    ``n_replaced`` and ``kinds`` columns are overwritten.
    """
    docs = docs.drop("n_replaced", "kinds")
    row_id_col, matches_col, pieces_col = (
        unique_column_name(docs, name) for name in ("row", "matches", "pieces")
    )
    scanned = materialize(
        docs.withColumns(
            {
                row_id_col: monotonically_increasing_id(),
                matches_col: _extract_mentions(column(text_col)),
            }
        )
    )

    exploded_matches = scanned.select(
        col(row_id_col).alias("row"), posexplode(matches_col).alias("place", "match")
    )
    exploded_parts = exploded_matches.select(
        "row",
        "place",
        posexplode(
            _parse_mention(col("match"), list(build_given_name_mapping(secret)))
        ),
    )
    canonical_value = dispatch_by_kind(
        col("kind"), lambda kind: canonicalize_entity(kind, col("surface"))
    )
    is_confirmed = bool_or("sure").over(Window.partitionBy("row", "kind", "value"))
    parts = materialize(
        exploded_parts.select("row", "place", "pos", "col.*")
        .withColumn("value", canonical_value)
        .withColumn("kind", when(is_confirmed, col("kind")))
    )

    mentions = parts.where(col("kind").isNotNull())
    formatted_surrogate = dispatch_by_kind(
        col("kind"),
        lambda kind: match_surface_format(kind, col("surface"), col("surrogate")),
    )
    replaced = mentions.join(
        assign_surrogates(mentions, secret), ["kind", "value"]
    ).withColumn("surface", formatted_surrogate)
    rewrites = materialize(
        replaced.drop("surrogate")
        .unionByName(parts.where(col("kind").isNull()))
        .groupBy(col("row").alias(row_id_col))
        .agg(
            collect_list(struct("place", "pos", "surface")).alias(pieces_col),
            count("kind").alias("n_replaced"),
            sort_array(collect_set("kind")).alias("kinds"),
        )
    )

    gaps = transform(
        _split_around_mentions(column(text_col), col(matches_col)),
        lambda gap, index: struct(
            index.alias("place"), lit(-1).alias("pos"), gap.alias("surface")
        ),
    )
    rewritten_text = array_join(sort_array(concat(gaps, pieces_col))["surface"], "")
    has_matches = coalesce(size(matches_col) > 0, lit(False))
    rewritten_docs = (
        scanned.where(has_matches)
        .join(rewrites, row_id_col)
        .withColumn(text_col, rewritten_text)
        .drop(pieces_col)
    )
    unchanged_docs = scanned.where(~has_matches).withColumns(
        {"n_replaced": lit(0).cast("long"), "kinds": array().cast("array<string>")}
    )
    return unchanged_docs.unionByName(rewritten_docs).drop(row_id_col, matches_col)
