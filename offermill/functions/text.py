"""SQL expressions for escaping and tokenizing supplier free text."""


def escape_html(text: str) -> str:
    """Escape text for use as HTML element content."""
    return f"replace(replace(replace({text}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"


def words(text: str) -> str:
    """Extract distinct lowercase tokens of Unicode letters. Null input yields an empty array."""
    return f"array_distinct(regexp_extract_all(lower(coalesce({text}, '')), r'\\p{{L}}++', 0))"


def tokenize_offer(title: str, description: str) -> str:
    """Tokenize an offer. Description tokens get a `+` prefix because they are less informative."""
    return f"concat({words(title)}, transform({words(description)}, word -> concat('+', word)))"
