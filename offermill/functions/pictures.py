"""SQL expressions for embedded images, content-addressed file names and image name arrays."""

from string import ascii_letters, digits

from offermill.functions.payloads import json_string
from offermill.functions.sql import regex_full_match
from offermill.policy import DEFAULT_PICTURE_EXTENSION

EXTENSION_PATTERN = r"[A-Za-z0-9.+-]{1,32}"
IMAGE_NAME_PATTERN = rf"[0-9a-f]{{32}}\.{EXTENSION_PATTERN}"
# List each character explicitly: Java regexes use a lookup table for characters but not ranges.
_PLAIN_BASE64_PATTERN = f"[{ascii_letters}{digits}+/]*+={{0,2}}"


def split_data_uri(uri: str) -> str:
    """Parse a data URI into an (`extension`, `data`) struct. Raw Base64 gets the default extension."""
    comma_pos = f"instr({uri}, ',')"
    media_type = f"substring_index(substring_index({uri}, ',', 1), ';', 1)"
    return f"""CASE WHEN {comma_pos} > 0
        THEN named_struct('extension', substring_index({media_type}, '/', -1),
                          'data', substr({uri}, {comma_pos} + 1))
        ELSE named_struct('extension', '{DEFAULT_PICTURE_EXTENSION}', 'data', {uri}) END"""


def decode_image(data: str) -> str:
    """Decode Base64 to bytes, or null if invalid. Ignores ASCII whitespace; padding is optional."""
    # Plain, padded Base64 bypasses the validating decoder, which is several times slower. That
    # decoder also ignores Unicode whitespace, so its input is restricted to ASCII.
    return f"""CASE
        WHEN octet_length({data}) % 4 = 0 AND {regex_full_match(data, _PLAIN_BASE64_PATTERN)} THEN unbase64({data})
        WHEN {regex_full_match(data, r"[!-~\s]*+")}
            THEN try_to_binary(regexp_replace({data}, r'\\s++', ''), 'base64') END"""


def image_name(content: str, extension: str) -> str:
    """Return `<md5>.<extension>`, or null if the content is empty or the extension is invalid."""
    return f"""CASE WHEN length({content}) > 0 AND {regex_full_match(extension, EXTENSION_PATTERN)}
        THEN concat(md5({content}), '.', {extension}) END"""


def decode_image_entries(entries: str) -> str:
    """Decode JSON entries to (`image_name`, `content`) structs. Invalid entries get a null name."""
    uris = f"transform({entries}, entry -> {json_string('entry')})"
    parts = f"transform({uris}, uri -> {split_data_uri('uri')})"
    decoded = f"""transform({parts}, part ->
        named_struct('extension', part.extension, 'content', {decode_image("part.data")}))"""
    return f"""transform({decoded}, file -> named_struct(
        'image_name', {image_name("file.content", "file.extension")}, 'content', file.content))"""


def to_data_uri(name: str, content: str) -> str:
    """Encode a stored image as a single-line `data:image/<extension>;base64,...` URI."""
    data = f"replace(base64({content}), '\\r\\n', '')"
    return (
        f"concat('data:image/', substring_index({name}, '.', -1), ';base64,', {data})"
    )


def offer_image_names(images: str) -> str:
    """Return the distinct names of decoded images in ascending order."""
    return f"sort_array(array_distinct(coalesce({images}.image_name, array())))"


def has_image(names: str) -> str:
    """Check whether an array contains at least one non-null image name."""
    return f"(array_max({names}) IS NOT NULL)"


def join_names(names: str) -> str:
    """Join non-null names with commas. A null array yields an empty string."""
    return f"concat_ws(',', {names})"


def to_array_literal(names: str) -> str:
    """Serialize an array to the `{a,b}` literal format used in batch files."""
    return f"concat('{{', {join_names(names)}, '}}')"


def is_array_literal(text: str) -> str:
    """Check whether a string is an array literal in `{a,b}` format."""
    return f"(startswith({text}, '{{') AND endswith({text}, '}}'))"


def parse_array_literal(text: str) -> str:
    """Parse a `{a,b}` literal into an array of names."""
    return f"""CASE WHEN {text} = '{{}}' THEN array()
        ELSE split(substr({text}, 2, length({text}) - 2), ',') END"""
