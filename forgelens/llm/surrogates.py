"""Pseudonymize personal data with keyed surrogates, using only DataFrame operations.

Placeholders would teach a model that every name is ``[NAME]``. A surrogate preserves the kind,
format, script and gender of the original value, so the text stays natural. The mapping from
entities to surrogates is one-to-one across the corpus.
"""

import hmac
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    isnotnull,
    lit,
    mode,
    posexplode,
    regexp_extract_all,
    row_number,
    sha2,
    sort_array,
    split,
    str_to_map,
    struct,
    unhex,
    when,
    zeroifnull,
    zip_with,
)

from forgelens.llm import entities
from forgelens.llm.frames import DeriveFn, stage, with_lookup_columns
from forgelens.llm.names import SCRIPTS
from forgelens.operators.frames import union_all
from forgelens.operators.joins import lookup_join
from forgelens.workspace import self_contained

MAX_ATTEMPTS = 64


def with_surrogates(
    documents: DataFrame, key: str, known_names: DataFrame | None = None
) -> DataFrame:
    """Replace the personal data in ``text``; add ``n_replaced`` and the sorted ``kinds`` found.

    The result depends only on the set of texts and on ``key``. A guessed original value cannot be
    verified without the key, but Spark's plans and event logs contain an equally sensitive derived
    secret. Texts without mentions, including null and empty ones, are unchanged. Identical texts
    get identical replacements regardless of other columns. Empty input produces empty output, and
    cost is linear in text and word length.

    Names are detected using titles and a short list of given names. ``known_names``, a table of any
    size, extends that list with the first word of each ``name`` and an optional ``gender`` column
    (``female`` or ``male``). Passing it adds one scan and one join.
    """

    def derive_columns(edit: Column) -> dict[str, Column]:
        return {
            "text": _apply_replacements(edit),
            "n_replaced": zeroifnull(edit["n_replaced"]),
            "kinds": coalesce(edit["kinds"], array()),
        }

    return _with_edits(documents, key, known_names, derive_columns)


def replace_personal_data(
    documents: DataFrame, key: str, known_names: DataFrame | None = None
) -> DataFrame:
    """Replace personal data like ``with_surrogates``, without adding columns.

    If an ``int`` or ``bigint`` column ``n_chars`` exists, adjust it by the change in text length.
    """
    length_type = dict(documents.dtypes).get("n_chars")

    def derive_columns(edit: Column) -> dict[str, Column]:
        if length_type not in ("int", "bigint"):
            return {"text": _apply_replacements(edit)}
        length = col("n_chars") + zeroifnull(edit["growth"])
        return {"text": _apply_replacements(edit), "n_chars": length.cast(length_type)}

    return _with_edits(documents, key, known_names, derive_columns)


def assign_surrogates(originals: DataFrame, key: str) -> DataFrame:
    """Assign a collision-free ``surrogate`` to each distinct ``kind`` and ``entity``.

    A candidate is rejected if it is a real entity in the corpus, is already assigned, or is also
    proposed for an entity that sorts earlier. Entities with rejected candidates are retried. Given
    name lists are too short for rejection sampling, so those names are permuted within each gender
    and script: no name maps to itself and no two names share a surrogate.
    """
    secret = _sign(key, "surrogates")
    pending = stage(originals.select("kind", "entity").distinct()).rows
    real_entities = pending.filter(col("kind") != entities.GIVEN_NAME.name)
    reserved = real_entities.selectExpr("kind", "entity AS surrogate")
    collision_window = Window.partitionBy("kind", "surrogate").orderBy("entity")
    assigned: list[DataFrame] = []
    for attempt in range(MAX_ATTEMPTS):
        seed_input = concat_ws(
            " ", lit(secret), "kind", "entity", lit(f"{attempt} {secret}")
        )
        widening = attempt // entities.ATTEMPTS_PER_FORMAT
        sampler = entities.SurrogateSampler(col("entity"), col("seed"), widening)
        candidates = pending.withColumn("seed", sha2(seed_input, 256)).select(
            "kind",
            "entity",
            entities.dispatch_by_kind(
                partial(_propose_surrogate, sampler, secret)
            ).alias("surrogate"),
        )
        # Reserved and assigned values have a null entity, so they rank ahead of new candidates.
        combined = union_all(
            [candidates, reserved, *(df.drop("entity") for df in assigned)]
        )
        ranked = stage(
            combined.withColumn("won", row_number().over(collision_window) == 1).filter(
                "entity IS NOT NULL"
            ),
            lost=count_if(~col("won")),
        )
        assigned.append(ranked.rows.filter("won").drop("won"))
        if not ranked.metrics["lost"]:
            return union_all(assigned)
        pending = ranked.rows.filter("NOT won").select("kind", "entity")
    raise RuntimeError(
        "the corpus uses nearly all values of one format, so none is left to give"
    )


def _propose_surrogate(
    draw: entities.SurrogateSampler, secret: str, kind: entities.EntityKind
) -> Column:
    if kind.invent:
        return kind.invent(draw)
    names, successors = [], []
    for pool in (pool for script in SCRIPTS for pool in (script.female, script.male)):
        shuffled = sorted(pool.split(), key=partial(_sign, secret))
        names += map(str.upper, shuffled)
        successors += [*shuffled[1:], shuffled[0]]
    pairs = ",".join(map(":".join, zip(names, successors, strict=True)))
    return str_to_map(lit(pairs))[draw.entity]


def _sign(key: str, message: str) -> str:
    return hmac.digest(key.encode(), message.encode(), "sha256").hex()


def _text_hash() -> Column:
    return unhex(sha2("text", 256))


def _with_edits(
    documents: DataFrame,
    key: str,
    known_names: DataFrame | None,
    derive_columns: DeriveFn,
) -> DataFrame:
    """Search each text once and apply its edits. Most rows have no mentions and skip shuffles."""
    matches = regexp_extract_all(
        "text", entities.build_mention_pattern(col("names")), 0
    )
    scanned = stage(
        _with_names(documents, known_names)
        .withColumn("mentions", explode(array(matches)))
        .selectExpr(
            "if(array_size(mentions) > 0, NULL, row) AS plain",
            "if(array_size(mentions) > 0, row, NULL) AS marked",
            "names",
            "mentions",
        )
    ).rows
    unmatched, matched = (
        scanned.filter(isnotnull(column)) for column in ("plain", "marked")
    )
    edits = _build_edits(
        matched.select("marked.text", "names", "mentions"), key, known_names
    )
    edited = with_lookup_columns(
        matched.select("marked.*"), _text_hash(), edits, derive_columns
    )
    null_edit = lit(None).cast(edits.schema)
    return (
        unmatched.select("plain.*").withColumns(derive_columns(null_edit)).union(edited)
    )


@self_contained
def _build_edits(
    marked: DataFrame, key: str, known_names: DataFrame | None
) -> DataFrame:
    """Build a lookup table of ``names`` and mention ``replacements`` per distinct ``text``."""
    has_names = array_size("names") > 0
    titled_names = (
        when(has_names, entities.extract_titled_names(col("text"), gender)).alias(
            gender
        )
        for gender in entities.GENDERED_NAME_KINDS
    )
    keyed_texts = marked.select(
        _text_hash().alias("key"), "names", "mentions", *titled_names
    )
    distinct_texts = stage(keyed_texts.distinct()).rows
    exploded = distinct_texts.select(
        "key", posexplode("mentions").alias("place", "mention")
    )
    parsed = exploded.withColumn(
        "mention", explode(array(entities.parse_mention(col("mention"))))
    )
    gendered = lookup_join(
        parsed.select("key", "place", "mention.*"),
        _infer_gendered_kinds(distinct_texts, known_names),
        ["kind", "entity"],
        "left",
    )
    mentions = stage(gendered.withColumn("kind", coalesce("gendered", "kind"))).rows
    surrogates = assign_surrogates(mentions.filter("kind IS NOT NULL"), key)
    rendered = entities.dispatch_by_kind(
        lambda kind: kind.render(col("written"), col("surrogate"))
    )
    edits_per_text = (
        lookup_join(mentions, surrogates, ["kind", "entity"], "left")
        .withColumn("replacement", concat("lead", coalesce(rendered, "written")))
        .groupBy("key")
        .agg(
            expr(
                "sort_array(collect_list(struct(place, replacement))).replacement replacements"
            ),
            sort_array(collect_set("kind")).alias("kinds"),
            count("kind").alias("n_replaced"),
            expr("sum(length(replacement) - length(lead || written)) AS growth"),
        )
    )
    return edits_per_text.join(distinct_texts.select("key", "names"), "key")


def _with_names(documents: DataFrame, known_names: DataFrame | None) -> DataFrame:
    """Return each document as a ``row`` struct, with its ``text`` and detected ``names``."""
    # A generator evaluates its argument once per text, even if the optimizer collapses projections.
    detected_names = explode(array(entities.extract_names(col("text"))))
    annotated = documents.select(struct("*").alias("row"), "text").withColumn(
        "names", detected_names
    )
    if known_names is None:
        return annotated
    candidates = documents.select(
        _text_hash().alias("key"), entities.extract_candidate_names(col("text"))
    )
    candidates = candidates.toDF("key", "runs").select(
        "key", explode_outer("runs").alias("run")
    )
    given_names = known_names.select(
        entities.first_name_entity(col("name")).alias("given")
    ).distinct()
    matched_names = (
        lookup_join(
            candidates.withColumn("given", entities.first_name_entity(col("run"))),
            given_names,
            "given",
            "semi",
        )
        .groupBy("key")
        .agg(sort_array(entities.extract_name_words(collect_set("run"))).alias("names"))
    )

    def merge_names(match: Column) -> dict[str, Column]:
        return {"names": array_union("names", coalesce(match["names"], array()))}

    return with_lookup_columns(annotated, _text_hash(), matched_names, merge_names)


def _infer_gendered_kinds(texts: DataFrame, known_names: DataFrame | None) -> DataFrame:
    """Infer each presumed surname's ``gendered`` kind by majority vote of titles and known names."""
    votes = [
        texts.select(explode(gender).alias("name"), lit(gender).alias("gender"))
        for gender in entities.GENDERED_NAME_KINDS
    ]
    if known_names is not None and "gender" in known_names.columns:
        votes.append(known_names.select("name", "gender"))
    return (
        union_all(votes)
        .filter(col("gender").isin(*entities.GENDERED_NAME_KINDS))
        .groupBy(entities.first_name_entity(col("name")).alias("entity"))
        .agg(concat(mode("gender", deterministic=True), lit("_name")).alias("gendered"))
        .withColumn("kind", lit(entities.SURNAME.name))
    )


def _apply_replacements(edit: Column) -> Column:
    """Split the text on its mentions and interleave the segments with the replacements."""
    segments = split("text", entities.build_mention_pattern(edit["names"]))
    parts = zip_with(segments, edit["replacements"], lambda x, y: concat_ws("", x, y))
    return when(edit.isNotNull(), array_join(parts, "")).otherwise(col("text"))
