"""Text functions over columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eolaudit.config import DEFAULT, AuditConfig

# Characters that count as white space when stripping: the same set as
# Python's str.isspace(), i.e. tab, line feed, vertical tab, form feed,
# carriage return, the file/group/record/unit separators U+001C-U+001F,
# space, U+0085, no-break space U+00A0, U+1680, U+2000-U+200A, U+2028,
# U+2029, U+202F, U+205F and U+3000. Written so that both Java regex and
# RE2 accept it.
WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_NON_WS_RUN = rf"(?:(?!{WHITESPACE_CLASS}).)+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The same characters as WHITESPACE_CLASS, as a plain set for btrim.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def str_strip(c) -> Column:
    """Remove Unicode white space from both ends; inner characters stay.

    Spark's one-argument trim only removes spaces, so tabs and no-break
    spaces that the exports carry would survive it; btrim with the whole
    white-space set removes them without a regular expression.
    """
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def str_first_token(c) -> Column:
    """Text before the first '.', over the whole value; the value if it has none."""
    return F.substring_index(_col(c), ".", 1)


def tokens(c) -> Column:
    """Array of the maximal runs of non-white-space characters."""
    return F.regexp_extract_all(_col(c), F.lit(f"({_NON_WS_RUN})"), 1)


def str_title(c) -> Column:
    """Title case that starts a new word after every character that is not a cased letter.

    'ann-marie' gives 'Ann-Marie' and "d'arcy" gives "D'Arcy", where Spark's
    initcap, which splits on white space only, would give 'Ann-marie'.
    """
    runs = F.regexp_extract_all(
        _col(c), F.lit(r"([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)"), 1
    )
    titled = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^[\p{Lu}\p{Ll}\p{Lt}]"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(r.substr(F.lit(2), F.length(r)))),
        ).otherwise(r),
    )
    return F.when(_col(c).isNotNull(), F.array_join(titled, ""))


def str_cast_length(c, null_text: str = "nan") -> tuple[Column, Column]:
    """(text, length) of a value after casting to text and stripping.

    A null becomes the text 'nan', as the exports' reader turns a missing
    value into NaN and then into its text form, so it has length 3.
    """
    text = str_strip(F.coalesce(_col(c).cast("string"), F.lit(null_text)))
    return text, F.length(text)


def family_of(serial, cfg: AuditConfig = DEFAULT) -> Column:
    """'tractor' for serials starting with the primary prefix, 'cab' for other
    non-null serials, null for a null serial. Case matters and nothing is trimmed."""
    s = _col(serial)
    return F.when(s.startswith(cfg.primary_prefix), F.lit("tractor")).when(
        s.isNotNull(), F.lit("cab")
    )


def serial_label(serial, cfg: AuditConfig = DEFAULT) -> Column:
    """The serial without its model code: the matrix column label.

    A serial of label_offset characters or fewer gives ''.
    """
    return F.substring(_col(serial), cfg.label_offset + 1, 1 << 30)


def row_digest(columns: list[str]) -> Column:
    """SHA-256 of a row's values: two rows share it exactly if all columns are equal, nulls counting as equal.

    It stands for the row where rows are counted or compared, at 32 bytes however wide the row is.
    """
    texts = [F.col(f"`{c}`").cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))
