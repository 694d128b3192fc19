"""Lenient consumer-side validation: accept Avro or JSON, coerce types and validate each trade."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    transform,
    try_validate_utf8,
    when,
)

from tickflow.functions.columns import evaluate_once
from tickflow.functions.json_values import (
    is_object,
    get_field,
    to_codes,
    to_double,
    to_integer,
    to_text,
)
from tickflow.operators.envelopes import (
    TRADE_FIELDS,
    WHOLE_RECORD,
    to_dead_letters,
    decode_records,
    fault,
    with_envelope,
)
from tickflow.operators.frames import (
    validate_frames,
    data_elements,
    parse_frames,
    parse_texts,
    plain_envelope,
)
from tickflow.schemas.avro_schema import envelope_schema
from tickflow.sources.topics import POSITION_COLUMNS

_REQUIRED_KEYS = ("s", "p", "v", "t")
_NUMERIC_KEYS = ("p", "v", "t")
_CONVERSIONS = {
    "s": to_text,
    "p": to_double,
    "v": to_double,
    "t": to_integer,
    "c": to_codes,
}
# Default values for missing keys when trades are built without validation.
_DEFAULTS = {"s": "", "p": 0.0, "v": 0.0, "t": 0}


def read_messages(
    records: DataFrame, schema: dict | None = None, *, has_copies: bool = True
) -> DataFrame:
    """Deduplicate topic records, decode them as Avro with a JSON fallback, and validate their trades.

    Adds ``encoding`` (``avro``, ``json`` or ``none``) and ``elements``, which is null unless the
    payload is a message. Each element is a typed trade whose ``fault`` is null if it is valid.
    Pass ``has_copies=False`` to skip the deduplication shuffle for records known to be distinct.
    """
    schema = schema or envelope_schema()
    decoded = (
        decode_records(records, schema)
        if has_copies
        else with_envelope(records, schema)
    )
    is_avro = isnotnull("envelope")
    is_json = isnotnull("plain_text") | isnotnull("document")
    text = when(~is_avro, try_validate_utf8(col("payload").cast("string")))
    typed_trades = coalesce("envelope", plain_envelope(schema))["data"]
    elements = coalesce(
        transform(typed_trades, _build_valid_element),
        _validate_elements(data_elements()),
    )
    return parse_texts(
        decoded.withColumn("text", evaluate_once(text)), "text", schema
    ).select(
        *records.columns,
        when(is_avro, "avro").when(is_json, "json").otherwise("none").alias("encoding"),
        evaluate_once(elements).alias("elements"),
    )


def valid_trades(messages: DataFrame, *keep_columns: str) -> DataFrame:
    """Return one typed row per valid element, with its ``pos`` and the columns in ``keep_columns``."""
    elements = messages.select(
        *keep_columns, posexplode("elements").alias("pos", "element")
    )
    return (
        elements.filter(isnull("element.fault"))
        .select(*keep_columns, "pos", "element.*")
        .drop("fault")
    )


def dead_letters(messages: DataFrame) -> DataFrame:
    """Return one dead-letter row per invalid record or trade, with the reason and the raw payload."""
    reason = when(col("encoding") == "none", "undecodable").otherwise("invalid_message")
    record_errors = array(fault(reason).withField("pos", lit(WHOLE_RECORD)))
    trade_errors = array_compact(
        transform("elements", lambda element, pos: element.fault.withField("pos", pos))
    )
    return to_dead_letters(messages, coalesce(trade_errors, record_errors))


def classify_messages(messages: DataFrame) -> DataFrame:
    """Classify each record as ``ok``, ``failed`` (has invalid trades) or ``rejected`` (not a message)."""
    counted = messages.withColumn(
        "valid",
        array_size(F.filter("elements", lambda element: element.fault.isNull())),
    )
    invalid_count = array_size("elements") - col("valid")
    status = (
        when(invalid_count == 0, "ok")
        .when(invalid_count > 0, "failed")
        .otherwise("rejected")
    )
    return counted.select(
        *POSITION_COLUMNS,
        "encoding",
        status.alias("status"),
        coalesce("valid", lit(0)).alias("valid_trades"),
        coalesce(invalid_count, lit(0)).alias("invalid_trades"),
    )


def count_messages(messages: DataFrame) -> DataFrame:
    """Return one row counting processed messages, failed messages, rejected records and valid trades."""
    status = col("status")
    return classify_messages(messages).agg(
        count_if(status != "rejected").alias("messages_processed"),
        count_if(status == "failed").alias("errors"),
        count_if(status == "rejected").alias("rejected"),
        coalesce(F.sum("valid_trades"), lit(0)).alias("valid_trades"),
    )


def recover_trades(frames: DataFrame, schema: dict) -> DataFrame:
    """Return the trades that pass lenient validation from frames that fail strict validation."""
    rejected = validate_frames(frames, schema).filter(isnotnull("reason"))
    revalidated = rejected.withColumn(
        "elements", evaluate_once(_validate_elements(data_elements()))
    )
    return valid_trades(revalidated, "frame_id", "received_at")


def coerce_trades(frames: DataFrame, schema: dict) -> DataFrame:
    """Build a typed trade from every object in the frames' ``data``, without validation.

    A missing key takes its default and is counted in ``defaulted``. A value that is present but
    cannot be converted becomes null, so that it is not mistaken for a real zero.
    """
    canonical = transform(
        plain_envelope(schema)["data"],
        lambda trade: _build_element(trade, defaulted=lit(0)),
    )
    trades = coalesce(canonical, transform(data_elements(), _coerce_element))
    elements = parse_frames(frames, schema).select(
        "frame_id", posexplode(trades).alias("pos", "trade")
    )
    return elements.filter(isnotnull("trade")).select("frame_id", "pos", "trade.*")


def _coerce_element(element: Column) -> Column:
    raw_values = {key: get_field(element, key) for key in TRADE_FIELDS}
    typed_values = {
        key: when(value.isNull(), _DEFAULTS.get(key)).otherwise(
            _CONVERSIONS[key](value)
        )
        for key, value in raw_values.items()
    }
    defaulted_count = sum(raw_values[key].isNull().cast("int") for key in _DEFAULTS)
    return when(
        is_object(element), _build_element(typed_values, defaulted=defaulted_count)
    )


def _build_element(trade: Column | dict[str, Column], **extra_fields: Column) -> Column:
    """Build a struct of a trade's fields under their column names, followed by ``extra_fields``."""
    fields = {name: trade[key] for key, name in TRADE_FIELDS.items()} | extra_fields
    return struct(*(value.alias(name) for name, value in fields.items()))


def _build_valid_element(trade: Column) -> Column:
    """Build an element with a null ``fault``, since a trade that matches the schema is always valid."""
    return _build_element(
        trade, fault=lit(None).cast("struct<reason: string, field_name: string>")
    )


def _validate_elements(elements: Column) -> Column:
    return transform(transform(elements, _convert_element), _with_value_error)


def _convert_element(element: Column) -> Column:
    typed_values = {
        key: convert(get_field(element, key)) for key, convert in _CONVERSIONS.items()
    }
    first_error = when(~is_object(element), fault("not_an_object"))
    for key in _REQUIRED_KEYS:
        first_error = first_error.when(
            get_field(element, key).isNull(), fault("missing_field", key)
        )
    return _build_element(typed_values, fault=first_error)


def _with_value_error(trade: Column) -> Column:
    value_errors = (
        when(trade[TRADE_FIELDS[key]].isNull(), fault("bad_value", key))
        for key in _NUMERIC_KEYS
    )
    return trade.withField("fault", coalesce(trade.fault, *value_errors))
