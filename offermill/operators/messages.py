"""Offer message decoding, payload validation (gate 1) and encoding."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offermill.functions.payloads import (
    json_text,
    is_valid_number,
    is_valid_supplier_id,
    is_within_image_limit,
)
from offermill.functions.pictures import (
    to_data_uri,
    decode_image_entries,
    offer_image_names,
)
from offermill.operators.distribution import with_column_no_pushdown, skew_join
from offermill.operators.rules import with_rule_verdict
from offermill.policy import MAX_PICTURES_PER_OFFER
from offermill.schemas import DELIVERY_KEY, OFFER_FIELDS, RAW_OFFER

IMAGES_FIELD = "images_base64"
_IMAGE_ENTRIES = f"try_variant_get(fields['{IMAGES_FIELD}'], '$', 'array<variant>')"
_NO_LIMIT = (1 << 31) - 1
_STRICT_JSON_OPTIONS = f"""map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'maxStringLen', '{_NO_LIMIT}', 'maxNumLen', '{_NO_LIMIT}')"""
_STRING_OR_NUMBER_PATTERN = r'"((?:[^"\\]++|\\.)*+)"|(-?[0-9][0-9.eE+-]*+)'


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add `fields`, the payload's top-level keys and values as a map of variants.

    `fields` is null unless the payload is exactly one JSON object in valid UTF-8. Duplicate keys
    resolve to the last value. Spark only supports that through a session config, enabled here.
    """
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Spark's parser ignores trailing content after the first value. To detect it, wrap the payload
    # in an array and append its checksum, which must then parse as the second element.
    checksum = "crc32(payload)"
    text = "try_validate_utf8(CAST(payload AS STRING))"
    frame_expr = f"from_json(concat('[', {text}, ',', {checksum}, ']'), 'array<variant>', {_STRICT_JSON_OPTIONS})"
    fields_expr = f"""CASE WHEN try_cast(get(frame, 1) AS BIGINT) = {checksum}
        THEN try_variant_get(frame[0], '$', 'map<string,variant>') END"""
    framed = messages.selectExpr("*", f"{frame_expr} AS frame")
    return with_column_no_pushdown(framed, "fields", fields_expr).drop("frame")


def validate_payloads(
    messages: DataFrame, max_pictures: int = MAX_PICTURES_PER_OFFER
) -> DataFrame:
    """Validate each payload and add `verdict`: `accepted`, or the first failed check.

    Also adds `supplier_id` if it passed validation, the other offer fields as strings,
    `pictures` (name and content of each entry) and `image_paths` (their distinct names).
    Supports streaming DataFrames.
    """
    decoded = decode_messages(messages).selectExpr("*", f"{_IMAGE_ENTRIES} AS entries")
    has_required_fields = " AND ".join(
        f"fields['{name}'] IS NOT NULL" for name in OFFER_FIELDS
    )
    error_expr = f"""CASE
        WHEN fields IS NULL THEN 'bad_json'
        WHEN NOT ({has_required_fields}) THEN 'missing_key'
        WHEN NOT {is_valid_supplier_id("fields['supplier_id']")} THEN 'bad_supplier_id'
        WHEN NOT {is_valid_number("fields['price']")} THEN 'bad_price'
        WHEN NOT {is_valid_number("fields['delivery_days']")} THEN 'bad_delivery_days'
        WHEN NOT {is_within_image_limit("entries", max_pictures)} THEN 'too_many_images' END"""
    # Images dominate the payload size, so decode them only after the cheap checks pass.
    images_expr = f"CASE WHEN fault IS NULL THEN {decode_image_entries('entries')} END"
    verdict_expr = f"""CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN fields['{IMAGES_FIELD}'] IS NULL
          OR forall(pictures, picture -> picture.image_name IS NOT NULL) THEN 'accepted'
        ELSE 'bad_image' END"""
    validated = with_column_no_pushdown(
        with_column_no_pushdown(decoded, "fault", error_expr), "pictures", images_expr
    )
    validated = with_column_no_pushdown(validated, "verdict", verdict_expr)
    validated = validated.selectExpr("*", f"{_raw_fields_expr()} AS written")
    return validated.selectExpr(*messages.columns, "verdict", *_project_fields())


def _raw_fields_expr() -> str:
    """Build SQL returning the offer fields as strings if variants lost precision, otherwise null.

    Variants round numbers with an exponent or more than 38 digits to a double. These rare payloads
    are parsed again with their numbers quoted.
    """
    types = ", ".join(f"schema_of_variant(fields['{name}'])" for name in OFFER_FIELDS)
    quoted = (
        f"""regexp_replace(string(payload), r'{_STRING_OR_NUMBER_PATTERN}', '"$1$2"')"""
    )
    return f"IF('DOUBLE' IN ({types}), from_json({quoted}, '{RAW_OFFER}', {_STRICT_JSON_OPTIONS}), NULL)"


def _project_fields() -> list[str]:
    field_exprs = {
        name: f"coalesce(written.{name}, {json_text(f"fields['{name}']")})"
        for name in OFFER_FIELDS
    }
    return [
        f"""CASE WHEN verdict NOT IN ('bad_json', 'missing_key', 'bad_supplier_id')
            THEN try_cast({field_exprs.pop("supplier_id")} AS BIGINT) END AS supplier_id""",
        *[f"nullif({expr}, '') AS {name}" for name, expr in field_exprs.items()],
        "CASE WHEN verdict = 'accepted' THEN pictures END AS pictures",
        f"CASE WHEN verdict = 'accepted' THEN {offer_image_names('pictures')} END AS image_paths",
    ]


def filter_accepted_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that pass gate 1, with the columns added by `validate_payloads`."""
    return validate_payloads(messages).filter("verdict = 'accepted'")


def screen_messages(
    messages: DataFrame, max_pictures: int = MAX_PICTURES_PER_OFFER
) -> DataFrame:
    """Apply payload validation (gate 1, `verdict`) and business rules (gate 2, `rule_verdict`).

    Offer fields are cast to the mart's types. `rule_verdict` is null for gate 1 rejects.
    The gates are separate because passing gate 1 is enough to store the images and replace the
    supplier's price list.
    """
    return with_rule_verdict(
        validate_payloads(messages, max_pictures), "verdict = 'accepted'"
    )


def split_rejects(screened: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the messages that pass gate 1, and quarantine rows for rejects from either gate."""
    rejected = screened.filter("rule_verdict IS DISTINCT FROM 'ok'").selectExpr(
        *DELIVERY_KEY,
        "IF(verdict = 'accepted', 2, 1) AS gate",
        "coalesce(rule_verdict, verdict) AS reject_reason",
        "supplier_id",
        "payload",
    )
    return screened.filter("verdict = 'accepted'"), rejected


def drop_valid_payloads(screened: DataFrame) -> DataFrame:
    """Null out `payload` on valid rows to reduce cache size. Only quarantined rows need it."""
    return screened.withColumn(
        "payload", F.expr("IF(rule_verdict = 'ok', NULL, payload)")
    )


def extract_feed_images(messages: DataFrame) -> DataFrame:
    """Return one row per image entry, including those in messages that fail validation.

    `image_name` and `content` are null for entries that cannot be decoded.
    """
    decoded = decode_messages(messages).selectExpr(
        *DELIVERY_KEY,
        f"posexplode({decode_image_entries(_IMAGE_ENTRIES)}) AS (place, picture)",
    )
    return decoded.selectExpr(
        *DELIVERY_KEY,
        "place + 1 AS entry_no",
        "picture.image_name",
        "IF(picture.image_name IS NULL, NULL, picture.content) AS content",
    )


def encode_messages(offers: DataFrame, files: DataFrame) -> DataFrame:
    """Serialize each offer to a JSON `payload`, embedding any of its images found in `files`.

    Images are aggregated once per distinct image list, so offers need no key and may be duplicated.
    """
    offers = offers.selectExpr("*", "sha2(to_json(image_paths), 256) AS list_key")
    entries = (
        offers.select("list_key", "image_paths")
        .distinct()
        .selectExpr("list_key", "posexplode(image_paths) AS (place, image_name)")
    )
    image_lists = (
        skew_join(entries, files.select("image_name", "content"), ["image_name"])
        .groupBy("list_key")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(place, image_name, content))) AS gallery"
            )
        )
    )
    uris_expr = (
        f"transform(gallery, file -> {to_data_uri('file.image_name', 'file.content')})"
    )
    offer_expr = f"struct({', '.join(OFFER_FIELDS)}, coalesce({uris_expr}, array()) AS {IMAGES_FIELD})"
    return skew_join(offers, image_lists, ["list_key"], "left").selectExpr(
        f"CAST(to_json({offer_expr}, map('ignoreNullFields', 'false')) AS BINARY) AS payload"
    )
