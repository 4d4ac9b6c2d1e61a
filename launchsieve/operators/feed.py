"""Discovery feed: landing raw responses, filtering, batching, first-arrival dedup, store documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StructField, StructType

from launchsieve import schemas as S
from launchsieve.config import DEFAULTS, HOME_CHAIN_ID
from launchsieve.functions.columns import empty_to_null
from launchsieve.functions.ordered import with_position

PAIR_TYPE = S.struct_of(S.PAIR_DDL)
BODY_TYPE = StructType([StructField("data", ArrayType(PAIR_TYPE), True), StructField("end", BooleanType(), True)])
ARRIVAL_ORDER = ("fetched_at", "response_id", "pos")
LANDED_COLUMNS = ["response_id", "fetched_at", "pos", *S.PAIR_FIELDS]
REJECT_COLUMNS = ["response_id", "pos", "reason"]


def _object_text(body: Column) -> Column:
    """The body if it is one JSON object with nothing after it, else null.

    The parser stops at the end of a value, so a closing mark put behind the body
    shows whether the body itself ends there.
    """
    parts = F.from_json(F.concat(F.lit("["), body, F.lit(',"end"]')), "array<string>")
    whole = (F.size(parts) == 2) & (F.get(parts, F.lit(1)) == "end") & body.rlike(r"^\s*\{")
    return F.when(whole, F.get(parts, F.lit(0)))


def _pair_elements(body: Column) -> Column:
    """Typed elements of the body's ``data`` array; null if the body has none.

    A body of well-formed pairs is parsed once. In any other, each element is
    judged alone, so a bad one becomes a pair without an id and its neighbours stay.
    """
    typed = F.from_json(F.concat(F.lit("["), body, F.lit(',{"end":true}]')), ArrayType(BODY_TYPE))
    well_formed = (F.size(typed) == 2) & F.get(typed, F.lit(1)).getField("end")
    whole = _object_text(body)
    texts = F.from_json(whole, "data array<string>").getField("data")
    kinds = F.transform(F.from_json(whole, "data array<variant>").getField("data"), F.schema_of_variant)

    def pair(text: Column, place: Column) -> Column:
        # A string that holds an object's text reads like that object, but is none.
        return F.when(F.get(kinds, place).startswith("OBJECT"), F.from_json(text, PAIR_TYPE))

    return F.coalesce(F.when(well_formed, F.get(typed, F.lit(0)).getField("data")), F.transform(texts, pair))


def _body_reason(data: Column, body: Column) -> Column:
    """Why a body yields no pairs, or null for a good body.

    Only bodies whose ``data`` did not parse as an array of pairs reach the
    extra JSON checks, so good bodies are parsed once.
    """
    keys = F.json_object_keys(_object_text(body))
    why = (
        F.when(keys.isNull(), F.lit("malformed_body"))
        .when(~F.array_contains(keys, "data"), F.lit("no_data_field"))
        .when(F.get_json_object(body, "$.data").isNull(), F.lit("null_data"))
        .otherwise(F.lit("data_not_pair_array"))
    )
    return F.when(data.isNull(), why)


def land_feed(responses: DataFrame) -> DataFrame:
    """One row per pair element or rejected body, from landed response bodies.

    Bodies are parsed with an explicit schema. Good pair rows have a null
    ``reason``; a bad body gives one row with its reason and null ``pos``; an
    element without an id, or that is no object, keeps its ``pos`` and gets reason
    ``missing_id``. Text after the body's closing brace makes it malformed.
    ``{"data": []}`` gives no row at all.
    """
    parsed = responses.select(
        "response_id",
        "fetched_at",
        _pair_elements(F.col("body")).alias("_data"),
        "body",
    ).withColumn("_body_reason", _body_reason(F.col("_data"), F.col("body")))
    one_null = F.array(F.lit(None).cast(PAIR_TYPE))
    elements = F.when(F.col("_body_reason").isNull(), F.col("_data")).otherwise(one_null)
    exploded = parsed.select(
        "response_id", "fetched_at", "_body_reason", F.posexplode(elements).alias("pos", "_pair")
    )
    reason = F.coalesce(
        F.col("_body_reason"), F.when(F.col("_pair.id").isNull(), F.lit("missing_id"))
    )
    return exploded.select(
        "response_id",
        "fetched_at",
        F.when(F.col("_body_reason").isNull(), F.col("pos")).cast("int").alias("pos"),
        *[F.col("_pair").getField(f).alias(f) for f in S.PAIR_FIELDS],
        reason.alias("reason"),
    )


def pairs_of(landed: DataFrame) -> DataFrame:
    """Typed pair rows of a landed feed."""
    return landed.filter(F.col("reason").isNull()).select(*LANDED_COLUMNS)


def rejects_of(landed: DataFrame) -> DataFrame:
    """Quarantined bodies and id-less elements of a landed feed, with their reasons."""
    return landed.filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def read_pairs(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs and rejects of landed responses."""
    landed = land_feed(responses)
    return pairs_of(landed), rejects_of(landed)


def last_pair(responses: DataFrame) -> DataFrame:
    """The last element of each good, non-empty body (id-less elements count)."""
    data = _pair_elements(F.col("body"))
    with_data = responses.select("response_id", "fetched_at", data.alias("_data")).filter(
        F.size("_data") > 0
    )
    last = F.try_element_at(F.col("_data"), F.lit(-1))
    return with_data.select(
        "response_id",
        "fetched_at",
        (F.size("_data") - 1).cast("int").alias("pos"),
        *[last.getField(f).alias(f) for f in S.PAIR_FIELDS],
    )


def discovery_filter(
    pairs: DataFrame,
    chain_ids: tuple[int, ...] = (HOME_CHAIN_ID,),
    created_min: int | None = None,
    created_max: int | None = None,
    liquidity_min: float | None = None,
    liquidity_max: float | None = None,
    volume_min: float | None = None,
    volume_max: float | None = None,
    market_cap_min: float | None = None,
    market_cap_max: float | None = None,
) -> DataFrame:
    """Pairs matching the discovery request.

    Home chain, mint and freeze authority disabled (null fails), and optional
    inclusive bounds that a null value fails once set.
    """
    cond = (
        F.col("chainId").isin(list(chain_ids))
        & (F.col("mint_authority") == F.lit(False))
        & (F.col("freeze_authority") == F.lit(False))
    )
    bounds = [
        ("poolCreationBlockTimestamp", created_min, created_max),
        ("liquidityUSD", liquidity_min, liquidity_max),
        ("volumeUSD5m", volume_min, volume_max),
        ("marketCapUSD", market_cap_min, market_cap_max),
    ]
    for column, lo, hi in bounds:
        if lo is not None:
            cond = cond & (F.col(column) >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col(column) <= F.lit(hi))
    return pairs.filter(cond)


def normalize_pairs(pairs: DataFrame, use_volume: bool = False) -> DataFrame:
    """The 14-field slim records the store receives, with arrival-order columns carried."""
    volume = F.col("volumeUSD5m") if use_volume else F.lit(None).cast("double")
    extra = [c for c in ("batch_start",) if c in pairs.columns]
    return pairs.select(
        *extra,
        "response_id",
        "fetched_at",
        "pos",
        F.col("id"),
        volume.alias("volume"),
        F.col("buys").alias("buys_count"),
        F.col("sells").alias("sells_count"),
        F.col("address"),
        F.col("marketCapUSD").alias("marketCap"),
        F.col("name"),
        F.col("symbol"),
        F.col("liquidityUSD").alias("cur_liq_usd"),
        F.col("liquidityPoolBurnPercentage").alias("lp_burned_perc"),
        F.col("top10HoldersSupplyPerc").alias("top_holders_perc"),
        empty_to_null(F.col("links.twitter")).alias("twitter"),
        empty_to_null(F.col("links.website")).alias("website"),
        F.col("poolCreationBlockTimestamp").alias("created_timestamp"),
    )


def batch_start(ts: str | Column, seconds: int = DEFAULTS.batch_seconds) -> Column:
    """Start of the epoch-aligned window of ``seconds`` that contains a timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(step)) * F.lit(step))


def assign_batches(pairs: DataFrame, seconds: int = DEFAULTS.batch_seconds) -> DataFrame:
    """Every pair with the start of its epoch-aligned arrival batch."""
    return pairs.withColumn("batch_start", batch_start("fetched_at", seconds))


def dedup_first(batched: DataFrame) -> DataFrame:
    """The first arrival of each id within each batch (smallest fetched_at, response_id, pos).

    One partial aggregation per (batch, id), so a hot id is combined map-side.
    """
    others = [c for c in batched.columns if c not in ("batch_start", "id")]
    first = F.min_by(F.struct(*others), F.struct(*[F.col(c) for c in ARRIVAL_ORDER]))
    return batched.groupBy("batch_start", "id").agg(first.alias("_first")).select(
        "batch_start", "id", "_first.*"
    )


def batch_dedup_counts(batched: DataFrame) -> DataFrame:
    """Per batch: pairs arrived, pairs kept by first-arrival dedup, pairs dropped."""
    per_id = batched.groupBy("batch_start", "id").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_id.groupBy("batch_start")
        .agg(F.sum("_n").alias("pairs"), F.count(F.lit(1)).alias("kept"))
        .withColumn("dropped", F.col("pairs") - F.col("kept"))
        .select("batch_start", F.col("pairs").cast("long"), F.col("kept").cast("long"), "dropped")
    )


def store_documents(records: DataFrame, max_rows: int = DEFAULTS.max_rows_per_document) -> DataFrame:
    """One ``{"tokens": [...]}`` document per batch and chunk of normalised records.

    Records keep arrival order; chunk k holds positions k*max_rows to
    (k+1)*max_rows-1 of its batch, so no group exceeds ``max_rows`` records.
    Nulls are written explicitly. No credential is part of a document.
    """
    placed = with_position(records, "batch_start", list(ARRIVAL_ORDER), "_idx")
    record = F.struct(*[F.col(c) for c in S.SLIM_FIELDS])
    chunk = F.floor(F.col("_idx") / F.lit(max_rows)).cast("int")
    grouped = placed.groupBy("batch_start", chunk.alias("chunk")).agg(
        F.sort_array(F.collect_list(F.struct(F.col("_idx"), record.alias("r")))).alias("_recs")
    )
    tokens = F.transform(F.col("_recs"), lambda x: x.getField("r"))
    doc = F.to_json(F.struct(tokens.alias("tokens")), {"ignoreNullFields": "false"})
    return grouped.select(
        "batch_start",
        "chunk",
        F.size("_recs").cast("int").alias("n_records"),
        doc.alias("doc"),
    )


def _json_structure() -> str:
    duck = {"string": "VARCHAR", "bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE", "boolean": "BOOLEAN"}
    parts = []
    for f in PAIR_TYPE.fields:
        if f.name == "links":
            parts.append('"links": {"twitter": "VARCHAR", "website": "VARCHAR"}')
        else:
            parts.append(f'"{f.name}": "{duck[f.dataType.simpleString()]}"')
    return '{"data": [{' + ", ".join(parts) + "}]}"


_PAIR_COLUMNS_SQL = ", ".join(f'p."{f}" AS "{f}"' for f in S.PAIR_FIELDS)

# SQL stating the feed jobs' results: good bodies are JSON objects whose data is an array.
GOOD_BODIES_SQL = f"""
SELECT response_id, fetched_at, json_transform(body, '{_json_structure()}').data AS data
FROM pair_responses
WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY'
"""

LANDED_PAIRS_SQL = f"""
WITH el AS (
  SELECT response_id, fetched_at, unnest(data) AS p, unnest(generate_series(0, len(data) - 1)) AS pos
  FROM ({GOOD_BODIES_SQL}))
SELECT response_id, fetched_at, pos::INT AS pos, {_PAIR_COLUMNS_SQL}
FROM el WHERE p.id IS NOT NULL
"""

LAST_PAIRS_SQL = f"""
SELECT response_id, fetched_at, (len(data) - 1)::INT AS pos, {_PAIR_COLUMNS_SQL}
FROM (SELECT response_id, fetched_at, data, data[len(data)] AS p FROM ({GOOD_BODIES_SQL}) WHERE len(data) > 0)
"""

DISCOVERED_PAIRS_SQL = f"""
SELECT * FROM ({LANDED_PAIRS_SQL})
WHERE chainId = 1399811149 AND mint_authority = false AND freeze_authority = false
"""

NORMALIZED_PAIRS_SQL = f"""
SELECT response_id, fetched_at, pos, id, NULL::DOUBLE AS volume, buys AS buys_count, sells AS sells_count,
       address, marketCapUSD AS marketCap, name, symbol, liquidityUSD AS cur_liq_usd,
       liquidityPoolBurnPercentage AS lp_burned_perc, top10HoldersSupplyPerc AS top_holders_perc,
       nullif(links.twitter, '') AS twitter, nullif(links.website, '') AS website,
       poolCreationBlockTimestamp AS created_timestamp
FROM ({LANDED_PAIRS_SQL})
"""

BATCHED_PAIRS_SQL = f"""
SELECT *, make_timestamp((floor(epoch_us(fetched_at) / 5000000) * 5000000)::BIGINT) AS batch_start
FROM ({LANDED_PAIRS_SQL})
"""

FIRST_ARRIVALS_SQL = f"""
SELECT batch_start, response_id, fetched_at, pos, {", ".join(f'"{f}"' for f in S.PAIR_FIELDS)}
FROM ({BATCHED_PAIRS_SQL})
QUALIFY row_number() OVER (PARTITION BY batch_start, id ORDER BY fetched_at, response_id, pos) = 1
"""

BATCH_COUNTS_SQL = f"""
SELECT batch_start, count(*) AS pairs, count(DISTINCT id) AS kept, count(*) - count(DISTINCT id) AS dropped
FROM ({BATCHED_PAIRS_SQL}) GROUP BY batch_start
"""

FEED_REJECTS_SQL = f"""
WITH bodies AS (
  SELECT response_id, body,
         CASE WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'malformed_body'
              WHEN json_type(body, '$.data') IS NULL THEN 'no_data_field'
              WHEN json_type(body, '$.data') = 'NULL' THEN 'null_data'
              WHEN json_type(body, '$.data') <> 'ARRAY' THEN 'data_not_pair_array' END AS reason
  FROM pair_responses),
elements AS (
  SELECT response_id, unnest(data) AS p, unnest(generate_series(0, len(data) - 1)) AS pos
  FROM ({GOOD_BODIES_SQL}))
SELECT response_id, NULL::INT AS pos, reason FROM bodies WHERE reason IS NOT NULL
UNION ALL
SELECT response_id, pos::INT, 'missing_id' FROM elements WHERE p.id IS NULL
"""
