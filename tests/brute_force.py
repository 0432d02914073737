"""Pure-Python reference implementations of message validation and number and CSV parsing."""

import base64
import csv
import hashlib
import json
import re
from decimal import MAX_EMAX, MIN_EMIN, ROUND_HALF_UP, Context, Decimal

from offermill.schemas import OFFER_FIELDS

WHITESPACE = " \t\n\r\f\v"
EXACT_DECIMAL_CONTEXT = Context(prec=200, Emax=MAX_EMAX, Emin=MIN_EMIN)


def read_id(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text.strip(WHITESPACE)):
        return None
    return int(text) if -(2**63) <= int(text) < 2**63 else None


def parse_number(text):
    text = (text or "").strip(WHITESPACE).replace(",", ".")
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return EXACT_DECIMAL_CONTEXT.create_decimal(text)
    return None


def read_price(text):
    number = parse_number(text)
    if number is None or number.copy_abs() >= Decimal("9999999999999.995"):
        return None
    return number.quantize(Decimal("0.01"), ROUND_HALF_UP, EXACT_DECIMAL_CONTEXT)


def read_days(text):
    number = parse_number(text)
    if number is None or not -(2**31) - 1 < number < 2**31:
        return None
    return 0 if number.copy_abs() < 1 else int(number)


def picture_name(entry):
    if not isinstance(entry, str):
        return None
    header, data = entry.split(",", 1) if "," in entry else ("jpg", entry)
    extension = header.partition(";")[0].rpartition("/")[2]
    data = "".join(character for character in data if character not in WHITESPACE)
    if not re.fullmatch(
        "(xxxx)*(xx|xx==|xxx|xxx=)?", re.sub("[A-Za-z0-9+/]", "x", data)
    ):
        return None
    if not data or not re.fullmatch(r"[A-Za-z0-9.+-]{1,32}", extension):
        return None
    content = base64.b64decode(data + "=" * (-len(data) % 4))
    return f"{hashlib.md5(content).hexdigest()}.{extension}"


def validate_message(body):
    """Validate a payload and return its status, supplier id and image filenames."""
    try:
        fields = json.loads(body.decode(), parse_float=Decimal, parse_constant=int)
    except (AttributeError, ValueError):
        fields = None
    if not isinstance(fields, dict):
        return "bad_json", None, None
    if not fields.keys() >= set(OFFER_FIELDS):
        return "missing_key", None, None
    supplier_id = fields["supplier_id"]
    is_digits = isinstance(supplier_id, str) and re.fullmatch(
        "[0-9]+", supplier_id.strip(WHITESPACE)
    )
    if (
        not (is_digits or type(supplier_id) is int and supplier_id > 0)
        or int(supplier_id) >= 2**63
    ):
        return "bad_supplier_id", None, None
    for name in ("price", "delivery_days"):
        value = fields[name]
        if type(value) not in (int, Decimal, str) or parse_number(str(value)) is None:
            return f"bad_{name}", int(supplier_id), None
    images = fields.get("images_base64", [])
    if isinstance(images, list) and len(images) > 3:
        return "too_many_images", int(supplier_id), None
    if not isinstance(images, list) or None in map(picture_name, images):
        return "bad_image", int(supplier_id), None
    return "accepted", int(supplier_id), tuple(sorted(set(map(picture_name, images))))


def read_csv_records(folder):
    """Yield the records of all CSV files under `folder`, parsed with the `csv` module."""
    for path in sorted(folder.rglob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            yield from map(tuple, csv.reader(file, strict=True))


def recover_csv_records(content, line_sep):
    """Parse sequentially, yielding each record's start line number, line count, status and text."""
    field = r'(?:"(?:[^"]|"")*"|[^,"\r\n]*)'
    images_field = r'(?:|""|\{[^,"\r\n]*\}|"\{(?:[^"]|"")*\}")'
    pattern = re.compile(rf"(?:{field},){{8}}{images_field}(?={line_sep})")
    start = 0
    line_no = 1
    while start < len(content):
        match = pattern.match(content, start)
        text = match[0] if match else content[start : content.index(line_sep, start)]
        n_lines = text.count(line_sep) + 1
        yield line_no, n_lines, "ok" if match else "malformed", text
        start = start + len(text + line_sep)
        line_no = line_no + n_lines
