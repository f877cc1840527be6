"""Parse raw provider responses into typed listing records.

A response is accepted if its status is below 400 and its body is a single well-formed, non-empty
JSON array. These operators never fail on body content: an invalid body gets a rejection verdict,
and an invalid value becomes null. Records are never dropped for length or nesting depth, although a
string field holding JSON nested almost a thousand levels deep has its deepest levels truncated.
"""

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from coinassay import schemas
from coinassay.functions.text import sql_string_literal

ACCEPTED = "accepted"
# Error message for a run, keyed by the verdict of its last attempt; %s is the HTTP status.
REJECTION_MESSAGES = {
    "no_response": "ConnectionError: no response from the provider",
    "http_error": "HTTPError: the provider answered with status %s",
    "malformed": "JSONDecodeError: the body is not well-formed JSON",
    "not_array": "ValueError: the body is not a JSON array",
    "empty": "ValueError: the listing is empty",
}
MIN_HTTP_ERROR_STATUS = 400

# Sort keys: processing order for the records of runs, and arrival order for those of a stream.
RUN_ORDER = ("fetched_at", "payload_id", "position")
LANDING_ORDER = ("payload_id", "position")

# Accept standard JSON only, and lift the parser's limits on depth and length.
STRICT_JSON_OPTIONS = {
    **dict.fromkeys(("allowSingleQuotes", "allowNonNumericNumbers"), "false"),
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
}
JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'

_CORRUPT_RECORD_OPTIONS = {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "flaw"}
_RECORD_ARRAY_TYPE = ArrayType(schemas.LISTING_RECORD)
_STRING_ARRAY_TYPE = ArrayType(schemas.STRING)
_STRING_FIELDS = [
    field.name for field in schemas.LISTING_RECORD if field.dataType == schemas.STRING
]
_NUMERIC_FIELDS = [
    f.name for f in schemas.LISTING_RECORD if f.dataType == schemas.DOUBLE
]
_ARRAY_START_PATTERN = r"\A\s*\["
# Matches possible parser output when a number, or a value with nested numbers, is read as a string.
_REFORMATTED_VALUE_PATTERN = (
    r'(?s)\A(?:0|-?\d+\.\d[-\dE]*|"-?Infinity"|\[.*\]|\{.*\})\z'
)
_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)([-\d][-+.\deE]*+)'
_BRACKET_TOKEN_PATTERN = rf'[\[\]{{}}]|(?:[^\[\]{{}}"]++|{JSON_STRING_PATTERN})++'
_MAX_JSON_DEPTH = 990
_QUOTED_BRACE_PATTERN = r'"(?:\{|\\u007[bB])'


def deduplicate_payloads(payloads: DataFrame) -> DataFrame:
    """Deduplicate by `payload_id`. Redelivered payloads are combined map-side, before the shuffle."""
    return payloads.dropDuplicates(["payload_id"])


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """Add a `verdict` to each response, plus `n_records` and typed `records` for accepted ones.

    A listing that conforms to the schema is validated and typed in a single parse. Any other is
    split into per-element JSON strings that are parsed individually, so one bad element cannot
    affect the rest. `body` is retained only for rejected responses, for the quarantine table.
    """
    status, body = F.col("http_status"), F.col("body")
    typed_records = F.col("_flawless")
    raw_elements = F.col("_texts")
    is_listing = (status < MIN_HTTP_ERROR_STATUS) & body.rlike(_ARRAY_START_PATTERN)
    typed_parse = F.when(is_listing, _parse_single_value(body, _RECORD_ARRAY_TYPE)[0])
    fallback_parse = F.when(
        typed_records.isNull() & is_listing,
        _parse_single_value(body, _STRING_ARRAY_TYPE)[0],
    )
    is_unparsed = (
        (status < MIN_HTTP_ERROR_STATUS)
        & typed_records.isNull()
        & raw_elements.isNull()
    )
    is_too_deep = F.col("_other_json") & is_listing
    truncated_body = F.expr(_truncate_nesting_sql("body"))
    parsed_df = (
        payloads.withColumn("_flawless", typed_parse)
        .withColumn("_texts", fallback_parse)
        .withColumn("_other_json", F.when(is_unparsed, _is_valid_json("body")))
        .withColumn("body", F.when(is_too_deep, truncated_body).otherwise(body))
        .withColumn(
            "_texts",
            F.when(is_too_deep, parse_array_elements("body")).otherwise(raw_elements),
        )
    )

    n_elements = F.coalesce(F.array_size(typed_records), F.array_size(raw_elements))
    verdict = (
        F.when(status.isNull(), "no_response")
        .when(status >= MIN_HTTP_ERROR_STATUS, "http_error")
        .when(n_elements > 0, ACCEPTED)
        .when(n_elements == 0, "empty")
        .when(F.col("_other_json"), "not_array")
        .otherwise("malformed")
    )
    fallback_records = F.transform(
        _nullify_non_objects(raw_elements, body),
        lambda element: F.from_json(
            element, schemas.LISTING_RECORD, STRICT_JSON_OPTIONS
        ),
    )
    validated_df = parsed_df.withColumns(
        {
            "verdict": verdict,
            "n_records": F.coalesce(n_elements, F.lit(0)),
            "records": F.coalesce(typed_records, fallback_records),
        }
    )
    rejected_body = F.when(F.col("verdict") != ACCEPTED, body)
    result_df = _restore_number_literals(validated_df).withColumns(
        {"body": rejected_body, "records": _nullify_overflow("records")}
    )
    return result_df.drop("_flawless", "_texts", "_other_json")


def rejected_payloads(validated_df: DataFrame) -> DataFrame:
    """Return the responses to quarantine, with their body and verdict."""
    return validated_df.filter(F.col("verdict") != ACCEPTED).select(
        schemas.REJECTED_PAYLOADS.names
    )


def select_first_accepted_and_rejected(validated_df: DataFrame) -> DataFrame:
    """Keep each run's first accepted response and all rejected ones, deduplicated in one shuffle."""
    rejected_id = F.when(F.col("verdict") != ACCEPTED, F.col("payload_id"))
    first_attempt = F.min_by(
        F.struct(*validated_df.columns), F.struct("attempt", "payload_id")
    )
    return (
        validated_df.groupBy("run_id", rejected_id)
        .agg(first_attempt.alias("first"))
        .select("first.*")
    )


def select_payload_per_run(validated_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per run with its first accepted response, or else its last attempt's error."""
    attempt_order = F.struct("attempt", "payload_id")
    runs = validated_df.groupBy("run_id").agg(
        F.min_by(
            F.struct("payload_id", "fetched_at", *extra_cols),
            F.when(F.col("verdict") == ACCEPTED, attempt_order),
        ).alias("chosen"),
        F.max_by(_rejection_message(), attempt_order).alias("last_error"),
    )
    error = F.when(F.col("chosen").isNull(), F.col("last_error"))
    return runs.select("run_id", "chosen.*", error.alias("error_message"))


def explode_records(listings: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode `records` into one row per element, with a 1-based `position` and `extra_cols`."""
    elements = listings.select(
        *extra_cols,
        "payload_id",
        "fetched_at",
        F.posexplode_outer("records").alias("index", "record"),
    )
    # A non-outer explode would make Spark parse each body again just to check that it is non-empty.
    return elements.filter(F.col("index").isNotNull()).select(
        *extra_cols,
        "payload_id",
        (F.col("index") + 1).alias("position"),
        "fetched_at",
        "record.*",
    )


def parse_feed_records(payloads: DataFrame) -> DataFrame:
    """Deduplicate and parse responses, returning a typed record per element of each accepted one."""
    return explode_records(validate_payloads(deduplicate_payloads(payloads)))


def parse_array_elements(column: str) -> Column:
    """Parse a well-formed JSON array into an array with one string per element."""
    json_exprs = (column, _truncate_nesting_sql(column))
    return F.expr(
        f"coalesce({', '.join(_from_json_sql(expr, 'array<string>') for expr in json_exprs)})"
    )


def _truncate_nesting_sql(column: str) -> str:
    """Build SQL that empties the arrays and objects at depth 990 of well-formed JSON.

    Spark parses JSON of any depth, but can only serialize a value up to a thousand levels deep.
    """
    depth_delta = "CASE WHEN token IN ('[', '{') THEN 1 WHEN token IN (']', '}') THEN -1 ELSE 0 END"
    is_within_limit = f"so_far.depth + least({depth_delta}, 0) < {_MAX_JSON_DEPTH}"
    return f"""
        reduce(
            regexp_extract_all({column}, {sql_string_literal(_BRACKET_TOKEN_PATTERN)}, 0),
            struct(0 AS depth, '' AS text),
            (so_far, token) -> struct(
                so_far.depth + {depth_delta} AS depth,
                if({is_within_limit}, so_far.text || token, so_far.text) AS text
            )
        ).text
    """


def _is_valid_json(column: str) -> Column:
    """Check that a body is exactly one JSON value.

    Only a single value parses both as an object member's value and as an array element.
    """
    sentinel = f"xxhash64({column})"

    def build_sentinel_check(value_sql: str) -> str:
        wrapped_json = (
            f"""concat('{{"body":', {value_sql}, ',"seal":', {sentinel}, '}}')"""
        )
        return f"{_from_json_sql(wrapped_json, 'seal long, flaw string')} <=> ({sentinel}, string(NULL))"

    return F.expr(
        " AND ".join(map(build_sentinel_check, [column, f"'[' || {column} || ']'"]))
    )


def _parse_single_value(body: Column, value_type: DataType) -> Column:
    """Return an array starting with the parsed body, or null unless it is one `value_type` value.

    `from_json` stops after the first value and ignores trailing content. To detect that, the body
    is parsed as the first element of a pair whose second element must also be parsed: a sentinel
    hash that the body cannot contain.
    """
    sentinel = F.xxhash64(body).cast("string")
    parsed = F.from_json(
        F.concat(
            F.lit('{"pair":['), body, F.lit(',[{"id":"'), sentinel, F.lit('"}]]}')
        ),
        schemas.build_schema(pair=ArrayType(value_type), flaw=schemas.STRING),
        _CORRUPT_RECORD_OPTIONS,
    )

    def extract_valid_pair(result: Column) -> Column:
        pair = result["pair"]
        has_sentinel = (F.array_size(pair) == 2) & F.get(pair, 1).cast(
            "string"
        ).contains(sentinel)
        return F.when(result["flaw"].isNull() & has_sentinel, pair)

    # Binding the result to a lambda argument parses the body once, however often it is referenced.
    return F.transform(F.array(parsed), extract_valid_pair)[0]


def _restore_number_literals(listings: DataFrame) -> DataFrame:
    """Restore number literals that the parser reformatted in string fields, e.g. 1.50 to 1.5.

    For the rare listing that may be affected, the string fields are parsed again from a copy of the
    body in which each number is quoted and tagged with a marker.
    """
    needs_reparse = " OR ".join(
        f"r.{name} RLIKE {sql_string_literal(_REFORMATTED_VALUE_PATTERN)}"
        for name in _STRING_FIELDS
    )
    marker = "hex(xxhash64(body))"
    quoted_body = f"""regexp_replace(body, {sql_string_literal(_NEXT_NUMBER_PATTERN)}, '$1"<' || {marker} || '<$2>"')"""
    field_exprs = (
        (
            f"""regexp_replace(w.{name}, '"?<' || {marker} || '<([^>]*)>"?', '$1') AS {name}"""
            if name in _STRING_FIELDS
            else f"r.{name}"
        )
        for name in schemas.LISTING_RECORD.names
    )
    reparsed_fields = _from_json_sql(
        "text", ", ".join(f"{name} string" for name in _STRING_FIELDS)
    )
    restored_records = f"""zip_with(
        records, transform(_marked, text -> {reparsed_fields}), (r, w) -> struct({", ".join(field_exprs)})
    )"""
    marked_body = F.expr(
        f"if(exists(records, r -> {needs_reparse}), {quoted_body}, NULL)"
    )
    return (
        listings.withColumn("_marked", marked_body)
        .withColumn("_marked", parse_array_elements("_marked"))
        .withColumn(
            "records", F.expr(f"if(_marked IS NULL, records, {restored_records})")
        )
        .drop("_marked")
    )


def _from_json_sql(json_expr: str, schema: str) -> str:
    """Build SQL for a strict `from_json`. Rare paths use SQL as it makes queries cheaper to build."""
    options = ", ".join(
        sql_string_literal(part)
        for option in _CORRUPT_RECORD_OPTIONS.items()
        for part in option
    )
    return f"from_json({json_expr}, '{schema}', map({options}))"


def _nullify_overflow(column: str) -> Column:
    """Replace numbers that overflow a double with null in an array of records."""
    max_double = f"{sys.float_info.max}D"
    magnitudes = {name: f"abs(r.{name})" for name in _NUMERIC_FIELDS}
    field_exprs = (
        (
            f"if({magnitudes[name]} > {max_double}, NULL, r.{name}) AS {name}"
            if name in magnitudes
            else f"r.{name}"
        )
        for name in schemas.LISTING_RECORD.names
    )
    has_overflow = f"greatest({', '.join(magnitudes.values())}) > {max_double}"
    return F.expr(
        f"transform({column}, r -> if({has_overflow}, struct({', '.join(field_exprs)}), r))"
    )


def _nullify_non_objects(elements: Column, body: Column) -> Column:
    """Replace every element that is not a JSON object with null.

    String elements are already unquoted, so one that contains a serialized object would be mistaken
    for an object. The rare body that may hold such a string is parsed again with all strings masked.
    """
    masked_elements = F.from_json(
        F.regexp_replace(body, JSON_STRING_PATTERN, '""'),
        _STRING_ARRAY_TYPE,
        STRICT_JSON_OPTIONS,
    )
    type_probes = F.when(body.rlike(_QUOTED_BRACE_PATTERN), masked_elements).otherwise(
        elements
    )
    return F.zip_with(
        elements,
        type_probes,
        lambda element, probe: F.when(probe.startswith("{"), element),
    )


def _rejection_message() -> Column:
    templates = F.map_from_arrays(
        F.lit(list(REJECTION_MESSAGES)), F.lit(list(REJECTION_MESSAGES.values()))
    )
    return F.printf(F.try_element_at(templates, "verdict"), "http_status")
