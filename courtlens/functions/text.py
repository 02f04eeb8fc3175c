"""Column expressions for the text rules of the case-law model.

Everything here builds JVM-side Spark expressions, so they stay inside
whole-stage code generation; nothing runs row-at-a-time in Python.

Two different notions of "word" live side by side and must not be mixed:

* containment (``like_contains``) follows SQL ``LIKE '%W%'``: ASCII letters
  fold, ``%`` and ``_`` are wildcards, everything else is literal;
* token equality (``tokens``/``count_token``) splits on Unicode whitespace and
  compares tokens exactly, case and punctuation included.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 code points Python's ``str.split()`` treats as whitespace, written as a
# Java regex character class: TAB..CR, FS..US and SPACE, NEL, NO-BREAK SPACE,
# OGHAM SPACE MARK, EN QUAD..HAIR SPACE, LINE SEPARATOR, PARAGRAPH SEPARATOR,
# NARROW NO-BREAK SPACE, MEDIUM MATHEMATICAL SPACE, IDEOGRAPHIC SPACE.
WHITESPACE_CLASS = (
    "[\\t-\\r\\x1c-\\x20\\x85\\xa0\\x{1680}\\x{2000}-\\x{200a}"
    "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"
)
# The same set as Python characters, for the few checks made on parameters.
WHITESPACE_CHARS = frozenset(
    [chr(c) for c in range(0x09, 0x0E)]
    + [chr(c) for c in range(0x1C, 0x21)]
    + [chr(c) for c in (0x85, 0xA0, 0x1680)]
    + [chr(c) for c in range(0x2000, 0x200B)]
    + [chr(c) for c in (0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
)
TOKEN_PATTERN = "[^" + WHITESPACE_CLASS[1:-1] + "]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


_WS_STRING = "".join(sorted(WHITESPACE_CHARS))


def _spaced(text: Column) -> Column:
    """Every whitespace character mapped to a plain space (a cheap per-char map)."""
    return F.translate(text, _WS_STRING, " " * len(_WS_STRING))


def tokens(text: Column) -> Column:
    """Maximal runs of non-whitespace characters; null text gives [].

    Mapping the whitespace set to spaces and splitting on one literal space
    is several times faster than a regex over the Unicode class.
    """
    parts = F.filter(F.split(_spaced(text), " ", -1), lambda t: t != F.lit(""))
    return F.coalesce(parts, F.array().cast("array<string>"))


def n_tokens(text: Column) -> Column:
    """Number of whitespace tokens; null gives 0."""
    return F.size(tokens(text)).cast("long")


def _java_literal(piece: str) -> str:
    """Escape ASCII punctuation so a Java regex reads ``piece`` literally.

    Letters, digits and non-ASCII characters are never special in Java regex and
    must not be escaped (a backslash before a letter would start a construct).
    """
    out = []
    for ch in piece:
        if ord(ch) < 128 and not ch.isalnum():
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)


def count_token(text: Column, word: str) -> Column:
    """How many tokens of ``text`` are exactly ``word``.

    A token can hold no whitespace and is never empty, so such words count 0.
    The match is a whitespace-delimited occurrence, counted with one regex scan
    instead of exploding the token list.
    """
    if word == "" or any(ch in WHITESPACE_CHARS for ch in word):
        return F.lit(0).cast("long")
    non_ws = "[^" + WHITESPACE_CLASS[1:-1] + "]"
    lit = _java_literal(word)
    # The literal comes first so the regex engine can search for it directly;
    # the look-behind then checks the character before it, the look-ahead the one after.
    pattern = lit + "(?<!" + non_ws + lit + ")(?!" + non_ws + ")"
    return F.coalesce(F.regexp_count(text, F.lit(pattern)), F.lit(0)).cast("long")


def _like_piece(piece: str) -> str:
    """One '%'-free piece of a LIKE pattern as Java regex: '_' is any character."""
    return "".join("." if ch == "_" else _java_literal(ch) for ch in piece)


def like_regex(word: str) -> str:
    """Java regex equivalent to SQL ``LIKE '%word%'`` with ASCII-only folding.

    ``(?i)`` without ``u`` folds only US-ASCII letters; ``(?s)`` lets ``_`` match
    a newline. A word with ``%`` becomes an anchored chain of atomic lazy
    searches, which finds the pieces in order without backtracking blow-up.
    """
    converted = [_like_piece(p) for p in word.split("%")]
    if len(converted) == 1:
        return "(?is)" + converted[0]
    chain = "".join("(?>.*?" + c + ")" for c in converted if c)
    return "(?is)\\A" + chain


def like_contains(text: Column, word: str) -> Column:
    """True when ``text LIKE '%word%'`` (ASCII case folding); null text is false."""
    return F.coalesce(text.rlike(like_regex(word)), F.lit(False))


def ascii_fold(col: Column) -> Column:
    """Lower-case ASCII letters only; accents and other scripts stay as they are."""
    return F.translate(col, _UPPER, _LOWER)


def has_like_wildcard(pattern: Column) -> Column:
    """True when a LIKE pattern holds '%' or '_' (null is false)."""
    return F.coalesce(pattern.rlike("[%_]"), F.lit(False))


def like_pattern_regex(pattern: Column) -> Column:
    """Per-row Java regex for ``value LIKE pattern`` (whole value, no escape char).

    Used only for the rare lookup keys that carry ``%`` or ``_``; plain keys go
    through an equi-join on ``ascii_fold``.
    """
    escaped = F.regexp_replace(pattern, r"([\x00-\x24\x26-\x2f\x3a-\x40\x5b-\x5e\x60\x7b-\x7f])", r"\\$1")
    converted = F.regexp_replace(F.regexp_replace(escaped, "%", ".*"), "_", ".")
    return F.concat(F.lit("(?is)\\A"), converted, F.lit("\\z"))


def like_matches(value: Column, pattern: Column) -> Column:
    """``value LIKE pattern`` with ASCII folding and no escape character."""
    plain = ascii_fold(value) == ascii_fold(pattern)
    wild = F.regexp_like(value, like_pattern_regex(pattern))
    return F.when(has_like_wildcard(pattern), wild).otherwise(plain)


def strip_unicode(col: Column) -> Column:
    """Strip the 29 whitespace characters from both ends (``trim`` keeps newlines)."""
    ws = WHITESPACE_CLASS
    return F.regexp_replace(col, "^" + ws + "+|" + ws + "+$", "")


def state_from_court(court_name: Column) -> Column:
    """State name implied by a district court's name.

    'District of Columbia' for a last token 'Columbia'; otherwise the last two
    tokens unless the second-last is 'of', in which case the last token alone.
    No tokens, or a single token other than 'Columbia', gives null.
    """
    t = tokens(court_name)
    n = F.size(t)
    last = F.try_element_at(t, F.lit(-1))
    second = F.try_element_at(t, F.lit(-2))
    return (
        F.when(n == 0, F.lit(None).cast("string"))
        .when(last == "Columbia", F.lit("District of Columbia"))
        .when(n < 2, F.lit(None).cast("string"))
        .when(second != "of", F.concat_ws(" ", second, last))
        .otherwise(last)
    )


def circuit_number(appeals: Column) -> Column:
    """Remove lower-case ASCII letters from both ends: '11th' -> '11', 'D.C.' kept."""
    return F.regexp_replace(appeals, "^[a-z]+|[a-z]+$", "")


def parse_int(raw: Column, type_name: str = "int") -> Column:
    """Whole-text base-10 integer (optional sign, ASCII digits) that fits, or null."""
    return F.when(raw.rlike("^[+-]?[0-9]+$"), raw.try_cast(type_name))


def label(name: Column, code: Column) -> Column:
    """'name (code)'; null when either part is null."""
    return F.concat(name, F.lit(" ("), code, F.lit(")"))


def ratio(k: Column, n: Column) -> Column:
    """k / n as a double, null when n is 0 or null."""
    return F.try_divide(k.cast("double"), n.cast("double"))


# Python's round(x, 2) acts on the exact binary value of x. A ratio k/n can only
# sit on a decimal tie when 200*k/n is an odd integer j; for those 100 ties the
# answer depends on which side of j/200 the nearest double falls, so it is
# computed here once with Python's own rounding rather than written out.
_TIE_ROUNDING = {j: round(j / 200, 2) for j in range(1, 200, 2)}


def round_ratio(k: Column, n: Column) -> Column:
    """round(k / n, 2) with Python's rounding of the exact binary value.

    Off the ties, Spark's HALF_UP ``round`` of the shortest decimal form agrees
    with Python; on a tie the precomputed table decides.
    """
    k2 = k.cast("long") * F.lit(200)
    nn = n.cast("long")
    on_tie = (nn > 0) & (k2 % nn == 0) & (F.try_divide(k2, nn).cast("long") % 2 == 1)
    table = F.create_map(*[x for j, r in _TIE_ROUNDING.items() for x in (F.lit(j), F.lit(r))])
    return F.when(on_tie & (k2 < nn * 200), F.element_at(table, (k2 / nn).cast("int"))).otherwise(
        F.round(ratio(k, n), 2)
    )
